"""Streaming jobs give the batch answers, on the single-file tables and on a copy of
the log split into one file per log date, streamed one file per trigger so windows
close while later files (holding late rows) still arrive."""

from __future__ import annotations

import glob
import shutil
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.plans import jobs, star
from starloom.plans.sql import statement
from starloom.streaming import jobs as streams
from tests.compare import assert_same


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_log(spark, sf001):
    """The sf0.01 play_log rewritten as a folder of files holding consecutive log-file
    dates, and the log lines likewise; the other tables are copied."""
    folder = tempfile.mkdtemp(prefix="starloom-split-")
    configure_session(spark)
    for name in ["play_log", "log_lines"]:
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        (
            df.withColumn("_d", F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})", 1))
            .repartitionByRange(12, "_d")
            .sortWithinPartitions("_d")
            .drop("_d")
            .write.parquet(f"{folder}/{name}.parquet")
        )
        # A file stream takes files oldest first: date the files in log-date order.
        parts = sorted(glob.glob(f"{folder}/{name}.parquet/part-*.parquet"))
        for i, part in enumerate(parts):
            os.utime(part, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    for name in ["song_catalog", "path_manifest"]:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stream_songplays_equals_batch(spark, sf001):
    got = streams.stream_songplays(spark, sf001)
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    catalogue = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    assert _rows(got) == _rows(star.build_songplays(events, catalogue))


def test_stream_songplays_many_files(spark, split_log, sf001):
    got = streams.stream_songplays(spark, split_log, files_per_batch=3)
    assert_same(got, sf001, statement("songplays"))


def test_stream_stage_log_lines_equals_batch(spark, split_log, sf001):
    got = streams.stream_stage_log_lines(spark, split_log, files_per_batch=4)
    assert _rows(got) == _rows(jobs.load_staging_events(spark, sf001))


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_stream_hourly_plays(spark, split_log, sf001, files_per_batch):
    folder = sf001 if files_per_batch is None else split_log
    assert_same(streams.stream_hourly_plays(spark, folder, files_per_batch), sf001, statement("hourly_plays"))


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_stream_session_windows(spark, split_log, sf001, files_per_batch):
    folder = sf001 if files_per_batch is None else split_log
    got = streams.stream_session_windows(spark, folder, files_per_batch)
    assert_same(got, sf001, statement("activity_sessions"))


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_stream_user_state(spark, split_log, sf001, files_per_batch):
    folder = sf001 if files_per_batch is None else split_log
    assert_same(streams.stream_user_state(spark, folder, files_per_batch), sf001, statement("users"))


def test_batch_sessions_match_sql(spark, odd):
    configure_session(spark)
    events = spark.read.parquet(f"{odd}/play_log.parquet")
    assert_same(streams.batch_sessions(events), odd, statement("activity_sessions"))


def test_stream_staging_picks_up_new_files_once(spark, split_log, sf001):
    """Run on half of the log files, then again after the rest arrive, with the same
    checkpoint: every file is staged exactly once."""
    from starloom.plans import staging

    configure_session(spark)
    incoming = tempfile.mkdtemp(prefix="starloom-incoming-")
    parts = sorted(glob.glob(f"{split_log}/log_lines.parquet/part-*.parquet"))
    for part in parts[: len(parts) // 2]:
        shutil.copy2(part, incoming)
    root = tempfile.mkdtemp(prefix="starloom-stage-run-")
    paths = staging.manifest_paths(spark.read.parquet(f"{sf001}/path_manifest.parquet"))
    schema = spark.read.parquet(f"{sf001}/log_lines.parquet").schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(incoming)
        streams.stage_log_lines(stream, paths, root)

    run()
    first = spark.read.parquet(f"{root}/staging_events").count()
    for part in parts[len(parts) // 2 :]:
        shutil.copy2(part, incoming)
    run()
    run()
    got = spark.read.parquet(f"{root}/staging_events").drop("_batch")
    assert 0 < first < got.count()
    assert _rows(got) == _rows(jobs.load_staging_events(spark, sf001))


def test_hourly_windows_are_emitted_once_and_final(spark, split_log, sf001):
    """Across a run of many micro-batches the sink receives each closed window once,
    already with its final counts; the open windows are the newest ones."""
    configure_session(spark)
    root = tempfile.mkdtemp(prefix="starloom-hourly-")
    stream = streams.read_stream(spark, split_log, "play_log", files_per_batch=1)
    query = (
        streams.hourly_plays(stream)
        .writeStream.format("parquet")
        .option("path", f"{root}/hourly")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emitted = spark.read.parquet(f"{root}/hourly")
    assert emitted.count() > 0
    assert emitted.groupBy("window_start").count().where("count > 1").count() == 0
    exact = {r.window_start: (r.plays, r.users) for r in streams.final_hourly(emitted.limit(0), spark.read.parquet(f"{sf001}/play_log.parquet")).collect()}
    for r in emitted.collect():
        assert exact[r.window_start] == (r.plays, r.users)
    newest_emitted = emitted.agg(F.max("window_start")).first()[0]
    assert newest_emitted < max(exact)
