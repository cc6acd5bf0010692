"""Physical layout: bucketed, range-sorted and Z-ordered (interleaved) tables.

Layout changes which file a row lands in and the order inside files, never the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.storage import Warehouse


def write_bucketed(df: DataFrame, wh: Warehouse, table: str, key: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` as a catalog table hashed on ``key`` into ``buckets`` buckets, each
    sorted on the key. Grouping or joining the stored table on ``key`` then needs no
    exchange. The number defaults to the shuffle partitions. Rows are first hash-partitioned the same way the buckets are, so every
    task writes exactly one bucket file. Returns the stored table."""
    buckets = _file_count(df.sparkSession, buckets)
    (
        df.repartition(buckets, key)
        .write.mode("overwrite")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(wh.qualified(table))
    )
    return wh.table(table)


def _file_count(spark: SparkSession, files: int | None) -> int:
    return files or int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_sorted(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None, max_rows_per_file: int = 5_000_000) -> None:
    """Store ``df`` as Parquet in key order: rows are range-partitioned on ``keys``
    (from a sample Spark bounds itself) and sorted within each partition, so every file
    covers its own key range and its min/max statistics let filters skip it."""
    n = _file_count(df.sparkSession, files)
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )


def sorted_report(stored: DataFrame, key: str) -> DataFrame:
    """One row ``row_count, sorted``: the stored rows, and whether every file's rows are
    in ``key`` order (NULL first) with the files' key ranges not overlapping. Works from
    per-file figures: a window per file over row positions, then a window over one
    summary row per file."""
    rows = stored.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
        F.struct(F.col(key).isNotNull().alias("present"), F.col(key).alias("v")).alias("k"),
    )
    in_file = Window.partitionBy("file").orderBy("pos")
    steps = rows.withColumn("prev", F.lag("k").over(in_file))
    per_file = steps.groupBy("file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("k").alias("lo"),
        F.max("k").alias("hi"),
        F.count(F.when(F.col("prev") > F.col("k"), True)).alias("disorder"),
    )
    # One row per file: the number of files, not of rows, bounds this window.
    across = Window.orderBy("lo", "hi")
    ordered = per_file.withColumn("prev_hi", F.lag("hi").over(across))
    return ordered.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(
            (F.sum("disorder") == 0) & (F.count(F.when(F.col("prev_hi") >= F.col("lo"), True)) == 0),
            F.lit(True),
        ).alias("sorted"),
    )


def _bucket_of(value: Column, bounds: list) -> Column:
    """Index of ``value`` among sorted ``bounds`` (number of bounds <= value), written
    as a balanced tree of comparisons so each row makes log2(len(bounds)) of them."""

    def build(lo: int, hi: int) -> Column:
        # Result lies in [lo, hi]; bounds[lo:hi] decide it.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(value >= F.lit(bounds[mid - 1]), build(mid, hi)).otherwise(build(lo, mid - 1))

    return F.coalesce(build(0, len(bounds)), F.lit(0))


def _quantile_bounds(values: list, count: int) -> list:
    distinct = sorted(set(values))
    if len(distinct) <= count:
        return distinct[1:]
    step = len(distinct) / (count + 1)
    return sorted({distinct[int(step * (i + 1))] for i in range(count)})


def _row_bounds(values: list, count: int) -> tuple[int, list]:
    """Bounds that cut the rows, not the distinct values, into equal parts, NULL lowest:
    how many of them are NULL, and the others. A frequent value may be several of them."""
    ordered = sorted(values, key=lambda v: (v is not None, v))
    bounds = [ordered[(i + 1) * len(ordered) // (count + 1)] for i in range(count)] if ordered else []
    nulls = sum(b is None for b in bounds)
    return nulls, bounds[nulls:]


def zorder_value(
    df: DataFrame, keys: Sequence[str], bits: int = 6, sample_rows: int = 20_000, seed: int = 7, by_rows: bool = False
) -> DataFrame:
    """Add ``_zorder``: the bits of each key's order-preserving bucket (0 to
    2**bits - 1), interleaved so every key weighs the same. Six bits per key give
    2**24 cells for four keys, far more than files, while keeping each bucket lookup a
    tree of 63 comparisons that stays inside generated code.

    Buckets come from quantiles of a uniform random sample of at most ``sample_rows``
    rows. A share of the rows, drawn to twice that number, is all that leaves the
    executors, however many partitions there are. ``df`` should be a stored table. Timestamps are compared as epoch microseconds.
    NULL falls in bucket 0. With ``by_rows`` the buckets hold equal numbers of rows instead
    of distinct values, so that each bit halves the rows where frequent values allow it.
    """
    if bits * len(keys) > 62:
        raise ValueError("keys times bits must fit in 62 bits")
    comparable = {k: (F.unix_micros(F.col(k)) if dict(df.dtypes)[k] == "timestamp" else F.col(k)) for k in keys}
    tagged = df.select(*[comparable[k].alias(k) for k in keys], F.rand(seed).alias("_tag"))
    # A share of about twice the sample is drawn first, so that no more leaves the executors.
    share = 2 * sample_rows / max(df.count(), 1)
    sample = tagged.where(F.col("_tag") < share).orderBy("_tag").limit(sample_rows).collect()
    slots = (1 << bits) - 1
    ranks = {}
    for i, k in enumerate(keys):
        if by_rows:
            nulls, bounds = _row_bounds([row[i] for row in sample], slots)
            ranks[k] = F.when(comparable[k].isNotNull(), _bucket_of(comparable[k], bounds) + nulls).otherwise(0)
            continue
        bounds = _quantile_bounds([row[i] for row in sample if row[i] is not None], slots)
        ranks[k] = _bucket_of(comparable[k], bounds) if bounds else F.lit(0)
    width = len(keys)
    terms = []
    for b in range(bits):
        for j, k in enumerate(keys):
            bit = F.shiftright(ranks[k], b).bitwiseAND(F.lit(1)).cast("long")
            terms.append(F.shiftleft(bit, b * width + (width - 1 - j)))
    z = reduce(lambda a, c: a.bitwiseOR(c), terms)
    return df.withColumn("_zorder", z)


def write_interleaved(
    df: DataFrame, path: str, keys: Sequence[str], bits: int = 6, files: int | None = None, max_rows_per_file: int = 5_000_000
) -> None:
    """Store ``df`` clustered with equal weight on ``keys`` (a Z-order): files hold
    ranges of the interleaved value, so a filter on any one key skips files."""
    n = _file_count(df.sparkSession, files)
    clustered = zorder_value(df, keys, bits=bits)
    (
        clustered.repartitionByRange(n, "_zorder")
        .sortWithinPartitions("_zorder")
        .drop("_zorder")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )


def write_bucketed_interleaved(
    df: DataFrame, wh: Warehouse, table: str, key: str, cluster_keys: Sequence[str], buckets: int | None = None, rows_per_block: int | None = None
) -> DataFrame:
    """Store ``df`` (a stored table) hashed on ``key`` and, inside each bucket, clustered with
    equal weight on ``cluster_keys``. Returns the stored table.

    Grouping or joining on ``key`` needs no exchange, as each bucket is one file, and a
    filter on any cluster key skips blocks (Parquet row groups) inside the files. By default a
    bucket has 64 blocks, or more where they would exceed a million rows.
    """
    buckets = _file_count(df.sparkSession, buckets)
    rows_per_block = rows_per_block or block_rows(df, buckets)
    # The write sorts each bucket by stored columns only, so the clustering value is stored too.
    # The table is then declared over the same files without it.
    files, name = wh.path(f"{table}-{uuid.uuid4().hex[:12]}"), wh.qualified(f"{table}_files")
    (
        zorder_value(df, cluster_keys, by_rows=True)
        .repartition(buckets, key)
        .write.format("parquet")
        .option("path", files)
        .option("parquet.block.row.count.limit", rows_per_block)
        .bucketBy(buckets, key)
        .sortBy("_zorder")
        .saveAsTable(name)
    )
    wh.drop(f"{table}_files")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    df.sparkSession.sql(f"CREATE TABLE {wh.qualified(table)} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{files}'")
    return wh.table(table)


def block_rows(df: DataFrame, buckets: int, blocks: int = 64, most: int = 1_000_000) -> int:
    """Rows per block that give each bucket ``blocks`` blocks, ``most`` at the utmost."""
    return min(max(df.count() // (buckets * blocks), 1), most)


def blocks_read(stored: DataFrame, keys: Sequence[str], rows_per_block: int) -> DataFrame:
    """How many blocks a filter on the rarest value of each key reads.

    One row ``key_column, value, row_count, blocks, blocks_read`` per key with a non-NULL
    value; ties go to the least text. A block must be read when the value lies between its
    least and greatest, which is what Parquet keeps for each row group.
    """
    block = F.col("_metadata.file_path").alias("file"), F.floor(F.col("_metadata.row_index") / rows_per_block).alias("block")
    ranges = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("lo", F.min), ("hi", F.max))]
    blocks = stored.groupBy(*block).agg(*ranges)
    rows = []
    for k in keys:
        per_value = stored.where(F.col(k).isNotNull()).groupBy(F.col(k).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        rarest = per_value.agg(F.min(F.struct("n", F.col("v").cast("string").alias("text"), "v")).alias("r"))
        value = rarest.select("r.v").scalar()
        counted = blocks.agg(F.count(F.lit(1)).alias("blocks"), F.count_if((F.col(f"lo_{k}") <= value) & (F.col(f"hi_{k}") >= value)).alias("blocks_read"))
        rows.append(
            counted.select(
                F.lit(k).alias("key_column"), rarest.select("r.text").scalar().alias("value"), rarest.select("r.n").scalar().alias("row_count"), "blocks", "blocks_read"
            ).where("value IS NOT NULL")
        )
    return reduce(DataFrame.unionAll, rows)


def files_touched(stored: DataFrame, column: str, value) -> DataFrame:
    """How many files a point filter ``column = value`` must read, parsed from each
    file's min and max of the column, against the total number of files."""
    per_file = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(column).alias("lo"), F.max(column).alias("hi")
    )
    hit = (F.col("lo") <= F.lit(value)) & (F.col("hi") >= F.lit(value))
    return per_file.agg(F.count(F.when(hit, True)).alias("touched"), F.count(F.lit(1)).alias("files"))
