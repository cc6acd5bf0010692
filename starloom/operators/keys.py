"""Primary-key checks computed as one aggregate per table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_check_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """The two key checks of one table from a single grouping on the key:
    'id uniqueness' counts distinct key values (NULL one value) held by more than one
    row; 'id not null' counts rows whose key is NULL. Returns two rows
    ``table_name, check, violations``."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.agg(
        F.count(F.when(F.col("n") > 1, True)).alias("dup"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
    )
    return totals.select(
        F.lit(table).alias("table_name"),
        F.explode(
            F.array(
                F.struct(F.lit("id uniqueness").alias("check"), F.col("dup").cast("bigint").alias("violations")),
                F.struct(F.lit("id not null").alias("check"), F.col("nulls").cast("bigint").alias("violations")),
            )
        ).alias("c"),
    ).select("table_name", "c.check", "c.violations")


def key_check_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """``table_name, check, violations, passed`` for (name, DataFrame, key) triples.
    Every check runs; none stops the others; an empty table passes."""
    parts = [key_check_counts(df, name, key) for name, df, key in tables]
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)
