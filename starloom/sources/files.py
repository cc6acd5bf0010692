"""Reading raw text files under a prefix (any Hadoop-compatible URI), nested folders
included, as the line or file tables the JSON staging works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.session import new_run_dir


def read_text_files(spark: SparkSession, uri: str) -> DataFrame:
    """One row per file under ``uri``: ``file_path`` (relative to ``uri``) and ``body``.

    Whole-file reads suit small files such as one JSON document per song file.
    """
    # ``text`` sets its own wholetext option, so it is passed there, not via ``option``.
    raw = spark.read.option("recursiveFileLookup", "true").text(uri, wholetext=True)
    return raw.select(_relative_path(uri).alias("file_path"), F.col("value").alias("body"))


def read_text_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row per line of every file under ``uri``: ``file_path`` (relative to
    ``uri``), 1-based ``line_no`` and ``line`` (without its line break).

    Files of any size are read in blocks, by as many tasks. A line's number is its place in
    its block plus the lines of the file's earlier blocks. Lines are stored in the shared
    folder first, because another scan may cut the files into other blocks. A final line
    break does not start an extra line.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(uri, lineSep="\n")
    lines = raw.select(
        _relative_path(uri).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    folder = new_run_dir(spark, "text-lines")
    lines.write.parquet(folder)
    stored = spark.read.schema(lines.schema).parquet(folder)
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        stored.groupBy("file_path", "block")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    number = F.col("place") - F.col("first") + F.col("before") + 1
    return stored.join(blocks, ["file_path", "block"]).select("file_path", number.cast("int").alias("line_no"), "line")


def _relative_path(uri: str):
    base = uri.rstrip("/")
    # The metadata path is URL-encoded, where a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # The metadata path is fully qualified (file:/..., s3a://...); keep the part after the prefix.
    return F.regexp_replace(full, r"^.*?" + _escape(base.split("://")[-1].lstrip("/")) + "/", "")


def _escape(text: str) -> str:
    special = set(r".^$*+?{}[]\|()")
    return "".join("\\" + ch if ch in special else ch for ch in text)
