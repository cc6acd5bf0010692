"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that change results, not just speed: keys hash the text of UTC timestamps,
# and bad numeric text must fail rather than silently become NULL.
RESULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Min/max statistics on timestamps need INT64 microseconds; INT96 carries none.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings for runtime re-planning: coalesce small shuffles, split skewed join
# partitions (one user or one title may hold a large share of all rows).
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# A task that writes to few folders keeps a file open in each instead of sorting its rows.
WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the result-defining, adaptive and write settings to a session and return it."""
    for key, value in {**RESULT_SETTINGS, **ADAPTIVE_SETTINGS, **WRITE_SETTINGS}.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    When the session names none (a local run), a folder under the session's table
    warehouse is chosen and set as the checkpoint folder, so later ``checkpoint()``
    calls and streaming checkpoints land in the same place.
    """
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        checkpoint = f"{warehouse}/_starloom_checkpoints"
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
