"""What changed between two versions of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_changes(after: DataFrame, before: DataFrame) -> DataFrame:
    """One row ``rows_added, rows_removed``: rows of ``after`` beyond those of ``before``, and the reverse.

    Rows compare in all columns, by position, NULLs as equal. A row that stands three times in
    one and once in the other counts twice. Rows are told apart by 128 bits of hashes over all
    columns, so wide ones are neither shuffled nor kept whole. Equal rows are counted before
    they are shuffled, so a row with very many copies is one row per task. Where rows were only
    added to a table, or only some taken out, it is enough to pass those.
    """
    names = [f"c{i}" for i in range(len(after.columns))]
    signed = after.toDF(*names).withColumn("_n", F.lit(1)).unionAll(before.toDF(*names).withColumn("_n", F.lit(-1)))
    # Hashing passes over NULLs, so their places are hashed too.
    values = [*names, *[F.col(c).isNull() for c in names]]
    surplus = signed.groupBy(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values)).agg(F.sum("_n").alias("_n"))
    return surplus.agg(
        F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_removed"),
    )
