"""Running the package's Arrow functions inside Spark tasks."""

from __future__ import annotations

import ctypes
import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_archives: dict[str, tempfile.TemporaryDirectory] = {}  # one per application, until the process ends


def ship_package(spark: SparkSession) -> None:
    """Send the package's code to the tasks, once per application.

    Does nothing where the package already runs from an archive given with ``--py-files``.
    """
    context = spark.sparkContext
    if context.applicationId in _archives or not os.path.isdir(PACKAGE):
        return
    folder = tempfile.TemporaryDirectory(prefix="starloom-code-", ignore_cleanup_errors=True)
    parent, name = os.path.split(PACKAGE)
    context.addPyFile(shutil.make_archive(f"{folder.name}/{name}-code", "zip", parent, name))
    _archives[context.applicationId] = folder


def _release_memory() -> None:
    """Give freed memory back to the system; Python workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``rows.mapInArrow`` with the package available to the tasks."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        _release_memory()

    return rows.mapInArrow(run, schema)
