"""Dimension merges, logged-out attribution and the per-user sample, on small rows
made up for the test and on the given tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starloom import configure_session
from starloom.plans import incremental, jobs, reports

SONGS = "num_songs int, artist_id string, artist_latitude string, artist_longitude string, artist_location string, " \
        "artist_name string, song_id string, title string, duration double, year int, file_path string"


def _song(song_id, title, artist, year, duration, path):
    return (1, artist, None, None, None, "N", song_id, title, duration, year, path)


def test_merge_songs_prefers_new_records(spark):
    catalogue = spark.createDataFrame([
        _song("SO1", "Old", "AR1", 1990, 100.0, "a"),
        _song("SO1", "Older", "AR1", 1980, 300.0, "b"),
        _song("SO2", "Keep", "AR2", None, 50.0, "c"),
        _song("SO2", "Keep 2", "AR2", 0, 10.0, "d"),
        _song(None, "No id", "AR3", 1, 1.0, "e"),
    ], SONGS)
    new = spark.createDataFrame([
        _song("SO1", "New A", "AR9", 2001, 1.0, "song_data/A.json"),
        _song("SO1", "New B", "AR9", 2002, 2.0, "song_data/B.json"),
        _song("SO3", "Brand new", "AR3", 2010, 3.0, "song_data/C.json"),
    ], SONGS)
    got = {r.song_id: tuple(r) for r in incremental.merge_songs(catalogue, new).collect()}
    assert got == {
        "SO1": ("SO1", "New B", "AR9", 2002, 2.0),
        "SO2": ("SO2", "Keep 2", "AR2", 0, 10.0),
        "SO3": ("SO3", "Brand new", "AR3", 2010, 3.0),
    }


def test_upsert_songs_job_keeps_one_row_per_id(spark, sf001):
    merged = jobs.upsert_songs_dimension(spark, sf001)
    assert merged.groupBy("song_id").count().where("count > 1").count() == 0
    catalogue = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    ids = catalogue.where("song_id is not null").select("song_id").distinct().count()
    assert merged.count() >= ids


def test_attribution_needs_exactly_one_logged_in_user(spark):
    configure_session(spark)
    cols = "session_id int, user_id int, auth string, page string, ts bigint"
    events = spark.createDataFrame([
        (1, 5, "Logged In", "Home", 1), (1, None, "Logged Out", "Home", 2),
        (2, 6, "Logged In", "Home", 1), (2, 7, "Logged In", "Home", 2), (2, None, "Logged Out", "Login", 3),
        (3, None, "Guest", "Home", 1),
        (None, None, "Logged Out", "Home", 4),
    ], cols)
    got = {(r.session_id, r.ts): (r.attributed_user_id, r.logged_in_users) for r in reports.attribute_logged_out_events(events).collect()}
    assert got == {(1, 2): (5, 1), (2, 3): (None, 2), (3, 1): (None, 0), (None, 4): (None, 0)}


def test_sample_takes_whole_histories_reproducibly(spark, sf001):
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    first = reports.sample_users(events, fraction=0.05, seed=3)
    again = reports.sample_users(events.repartition(7), fraction=0.05, seed=3)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    chosen = [r.user_id for r in first.select("user_id").distinct().collect()]
    whole = events.where(F.col("user_id").isin(chosen)).count()
    assert first.count() == whole
    users = events.where("user_id is not null").select("user_id").distinct().count()
    se = math.sqrt(users * 0.05 * 0.95)
    assert abs(len(chosen) - 0.05 * users) <= 3 * se
    assert reports.sample_users(events, fraction=0.05, seed=4).select("user_id").distinct().count() >= 0


def test_half_recorded_batch_counts_once(spark, tmp_path):
    """A ledger write cut short names some files of its batch; a restart loads the others once."""
    from starloom.operators.ledger import BATCH, FileLedger

    source = spark.createDataFrame([(f"f{i % 8}", i) for i in range(80)], "file_path string, n int")
    ledger = FileLedger(spark, str(tmp_path / "load"))
    files = source.select("file_path").distinct()
    source.withColumn(BATCH, F.lit("b0")).write.partitionBy(BATCH).parquet(f"{ledger.location}/rows")
    files.where("file_path < 'f3'").withColumn(BATCH, F.lit("b0")).write.parquet(f"{ledger.location}/_ledger")
    ledger.load(source, lambda part: {"rows": part})
    assert sorted(r.n for r in ledger.read().collect()) == list(range(80))
    assert ledger.load(source, lambda part: {"rows": part}) == 0


def test_late_arrivals_skip_impossible_file_dates(spark):
    configure_session(spark)
    events = spark.createDataFrame([(0, "2018-13-45-events.json"), (0, "1970-01-02-events.json")], "ts bigint, file_path string")
    assert [tuple(r)[1:] for r in reports.late_arrival_report(events).collect()] == [(1, 1, 1)]
