"""Exactly-once loading of source files, with a ledger of committed batches.

A load takes the files not yet committed, in batches. Each batch writes its rows
under a new batch id (a partition of the data folder), and only after that write has
committed appends the batch's file names to the ledger. Readers see the rows of
ledgered batches only, so a batch cut short by a failure is invisible, and its files,
absent from the ledger, are loaded again on the next run. A file is therefore present
in full or not at all, and never twice. Nothing is deleted: an abandoned partial batch
stays unread in the data folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import IntegerType, StructType

from starloom.operators.modeling import broadcast_if_small

BATCH = "batch_id"
GROUP = "_load_group"


class FileLedger:
    """Committed batches of one or more row sets (for example rows and rejects)
    derived from source files, stored under ``location``."""

    def __init__(self, spark: SparkSession, location: str, outputs: tuple[str, ...] = ("rows",), key: str = "file_path"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.outputs = outputs
        self.key = key

    def _path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def ledger(self) -> DataFrame:
        """``file_path, batch_id`` of every committed file."""
        found = self._read("_ledger")
        if found is None:
            return self.spark.createDataFrame([], f"`{self.key}` string, {BATCH} string")
        return found

    def pending(self, source: DataFrame) -> DataFrame:
        """Rows of ``source`` whose file is not committed yet.

        The ledger holds one short row per file, so it is normally broadcast and the
        source is filtered where it is read; a ledger too large to prove small is
        joined by Spark's own choice instead.
        """
        done = broadcast_if_small(self.ledger().select(self.key).distinct(), max_bytes=64 * 1024 * 1024)
        return source.join(done, self.key, "left_anti")

    def commit(self, outputs: dict[str, DataFrame], files: DataFrame) -> str:
        """Write one batch: every output under a new batch id, then its files to the ledger."""
        batch = uuid.uuid4().hex
        for name in self.outputs:
            df = outputs[name].withColumn(BATCH, F.lit(batch))
            df.write.mode("append").partitionBy(BATCH).parquet(self._path(name))
        files.select(self.key).distinct().withColumn(BATCH, F.lit(batch)).write.mode("append").parquet(
            self._path("_ledger")
        )
        return batch

    def read(self, name: str = "rows") -> DataFrame:
        """The committed rows of one output (without the batch id)."""
        data = self._read(name)
        if data is None:
            raise FileNotFoundError(f"nothing committed yet for {name}")
        # File and batch must both match: a ledger write cut short may name only some files of
        # its batch, and the others come again in a later one.
        committed = self.ledger().select(BATCH, self.key).distinct()
        return data.join(committed, [BATCH, self.key], "left_semi").drop(BATCH)

    def load(
        self,
        source: DataFrame,
        build: Callable[[DataFrame], dict[str, DataFrame]],
        batches: int = 4,
        stop_after: int | None = None,
    ) -> int:
        """Load every pending file of ``source`` in up to ``batches`` batches of whole
        files (files are assigned to batches by a hash of their name). ``build`` turns
        a batch's source rows into the outputs. ``stop_after`` ends the run after that
        many batches, as an interrupted run would. Returns the number of batches written.
        """
        # One pass over the source deals the pending rows out by batch; each batch then
        # reads its own part only.
        group = F.pmod(F.xxhash64(F.col(self.key)), F.lit(batches))
        dealt = f"{self.location}/_pending-{uuid.uuid4().hex}"
        schema = StructType(list(source.schema))
        self.pending(source).select(*source.columns, group.cast("int").alias(GROUP)).write.partitionBy(GROUP).parquet(dealt)
        pending = self.spark.read.schema(schema.add(GROUP, IntegerType())).parquet(dealt)
        # The batch numbers that still have files: at most ``batches`` values.
        todo = sorted(r[0] for r in pending.select(GROUP).distinct().collect())
        written = 0
        for b in todo:
            if stop_after is not None and written >= stop_after:
                break
            part = pending.where(F.col(GROUP) == b).drop(GROUP)
            files = part.select(self.key).distinct()
            outputs = build(part)
            self.commit(outputs, files)
            written += 1
        return written
