"""Reading stored Parquet tables by name from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Only a schema-on-read scan: filters and column choices made later reach the file
    scan, so a report that needs two columns reads two columns.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (any Hadoop-compatible URI) is a directory."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` as a file stream with its stored schema.

    A table stored as a folder streams its files as they arrive; a table stored as a
    single file is streamed from its parent folder with a file-name filter, since a
    file stream needs a folder to watch.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` committed (it holds a ``_SUCCESS`` marker)."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def committed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the subfolders of ``path`` starting with ``prefix`` whose write committed
    (they hold a ``_SUCCESS`` marker), from a directory listing: no data is read."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    names = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)
