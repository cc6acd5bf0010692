"""Exact duplicates by progressive refinement, in Spark expressions only.

Documents are compared on their text without white space. Rows whose length no other row
has are done after the first step; of the rest, those whose length and opening no other
row shares are done after the second. Only groups that survive both have their whole
texts hashed and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPENING = 64  # characters of the normalised text that the second step compares


def without_space(text: Column) -> Column:
    """The text without tabs, line feeds, form feeds, carriage returns and spaces; NULL is empty."""
    plain = F.coalesce(text.cast("string"), F.lit(""))
    for space in (" ", "\n", "\t", "\r", "\x0b", "\x0c"):
        plain = F.replace(plain, F.lit(space), F.lit(""))
    return plain


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters in its original text stays, then the
    smallest id. NULL text is empty, and empty texts are equal to each other. Fully
    repeated rows (same id, same text) count in group_size, and one of them is kept. A
    NULL id is kept only if no other row of its group ranks before it. Other columns are
    ignored, whatever their names.

    Counts per length, opening and hash are combined before they are shuffled, and rows
    meet them in left joins that adaptive execution splits, so one text may hold any
    share of all rows.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    plain = without_space(F.col("text"))
    openings = rows.select(F.octet_length(plain).alias("size"), F.xxhash64(F.substring(plain, 1, OPENING)).alias("opening"))
    lengths = openings.groupBy("size").agg(F.count("*").alias("n")).where("n > 1").select("size")
    suspects = (
        openings.join(lengths, "size", "left_semi")
        .groupBy("size", "opening")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
        .select("size", "opening")
    )
    hashed = rows.select(
        "id",
        F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.octet_length(plain).alias("size"),
        F.xxhash64(F.substring(plain, 1, OPENING)).alias("opening"),
        F.sha2(plain.cast("binary"), 256).alias("text_sha256"),
    )
    first = F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"))
    groups = (
        hashed.join(suspects, ["size", "opening"], "left_semi")
        .groupBy("text_sha256")
        .agg(F.count("*").alias("n"), F.min(first).alias("first"))
        .where("n > 1")
        .select("text_sha256", "n", F.col("first")["id"].alias("first_id"))
    )
    found = hashed.join(groups, "text_sha256", "left").select(
        "id",
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        "text_sha256",
        "n_chars",
    )
    # A repeated row has the id of the row that stays: number such rows, and keep the first.
    copy = F.row_number().over(Window.partitionBy("id", "text_sha256").orderBy(F.desc("n_chars")))
    return found.withColumn("copy", copy).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept").select(F.col(id_column).alias("_id"), F.col("text_sha256").alias("_hash"))
    hashed = docs.withColumn("_text_hash", F.sha2(without_space(docs[text_column]).cast("binary"), 256))
    same = hashed[id_column].eqNullSafe(kept["_id"]) & (hashed["_text_hash"] == kept["_hash"])
    ranked = Window.partitionBy("_id", "_hash").orderBy(F.desc(F.char_length(docs[text_column])))
    joined = hashed.join(kept, same).withColumn("_copy", F.row_number().over(ranked))
    return joined.where("_copy = 1").select(*docs.columns)
