"""Keeping large rows out of joins with few ids.

A join of whole documents with the ids of a few of them shuffles all texts. A filter of
fixed size tells first which documents can't match; only the others need the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 23  # the filter has two to this many bits, in words of 64 bits


def split_by_ids(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` is surely not among ``ids`` (its only column), and all others.

    ``ids`` is read here and should be a stored table. The filter has at most 2**17 rows of
    two numbers at any size of ``ids``, so it is safe to broadcast; beyond some tens of
    millions of ids it lets more and more rows through to the second part, and the join
    with that part stays right. NULL is a value like others.
    """

    def place(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value, F.lit(1)), 64 - BITS)

    bit = F.expr("shiftleft(1L, cast(_at % 64 AS int))")
    spark = rows.sparkSession
    at = ids.select(place(F.col(ids.columns[0])).alias("_at"))
    words = at.groupBy(F.floor(F.col("_at") / 64).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    held = F.broadcast(spark.createDataFrame(words.toArrow(), "_word long, _bits long"))
    looked_up = rows.withColumn("_at", place(F.col(column))).withColumn("_word", F.floor(F.col("_at") / 64)).join(held, "_word", "left")
    likely = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return looked_up.where(~likely).select(*rows.columns), looked_up.where(likely).select(*rows.columns)


def without_ids(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is not among ``ids`` (its only column, a stored table); NULL matches NULL."""
    sure, likely = split_by_ids(rows, column, ids)
    gone = ids.select(F.col(ids.columns[0]).alias("_gone")).distinct()
    return sure.unionByName(likely.join(gone, likely[column].eqNullSafe(gone["_gone"]), "left_anti"))
