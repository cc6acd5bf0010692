"""Stored layouts keep every row and change plans and file statistics as intended."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.operators import layout
from starloom.operators.changes import count_changes
from starloom.plans import jobs, star


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_bucketed_fact_keeps_rows_and_skips_the_shuffle(spark, sf001):
    stored = jobs.write_songplays_bucketed(spark, sf001, buckets=4)
    configure_session(spark)
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    catalogue = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    assert _rows(stored) == _rows(star.build_songplays(events, catalogue))
    assert stored.dtypes == [(f.name, f.dataType.simpleString()) for f in star.SONGPLAYS.schema.fields]
    plan = stored.groupBy("songplay_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    per_bucket = stored.groupBy(F.col("_metadata.file_path")).agg(F.count_distinct("songplay_id").alias("n"))
    ids_in_files = stored.groupBy("songplay_id").agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert ids_in_files.where("files > 1").count() == 0
    assert per_bucket.count() <= 4


def test_sorted_dimensions_report(spark, sf001):
    report = {r.table_name: r for r in jobs.write_dimensions_sorted(spark, sf001, files=4).collect()}
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    assert report["users"].row_count == star.build_users(events).count()
    assert all(r.sorted for r in report.values())


def test_sorted_report_detects_disorder(spark):
    path = tempfile.mkdtemp(prefix="starloom-unsorted-") + "/t"
    df = spark.createDataFrame([(i,) for i in [5, 1, 4, 2, 3, 9, 7]], "k int")
    df.repartition(2).write.parquet(path)
    assert spark.read.parquet(path).transform(lambda d: layout.sorted_report(d, "k")).first().sorted is False
    sorted_path = path + "_sorted"
    layout.write_sorted(df, sorted_path, ["k"], files=2)
    assert layout.sorted_report(spark.read.parquet(sorted_path), "k").first().sorted is True


def test_zorder_lets_each_key_skip_files(spark):
    """On a 64 x 64 grid in 16 files, a point filter on either key reads few files,
    where a plain sort on the first key would read all of them for the second."""
    configure_session(spark)
    grid = spark.range(64 * 64).select(F.floor(F.col("id") / 64).alias("a"), (F.col("id") % 64).alias("b"))
    base = tempfile.mkdtemp(prefix="starloom-z-")
    layout.write_interleaved(grid, f"{base}/z", ["a", "b"], bits=6, files=16)
    layout.write_sorted(grid, f"{base}/s", ["a"], files=16)
    z, s = spark.read.parquet(f"{base}/z"), spark.read.parquet(f"{base}/s")
    assert _rows(z) == _rows(grid)
    z_a = layout.files_touched(z, "a", 20).first()
    z_b = layout.files_touched(z, "b", 20).first()
    s_b = layout.files_touched(s, "b", 20).first()
    assert z_a.touched <= z_a.files // 2 and z_b.touched <= z_b.files // 2
    assert s_b.touched == s_b.files


def test_interleaved_fact_keeps_rows(spark, sf001):
    stored = jobs.write_songplays_interleaved(spark, sf001, files=4)
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    catalogue = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    assert _rows(stored) == _rows(star.build_songplays(events, catalogue))


def test_salted_join_equals_plain_join_under_skew(spark):
    """A key holding a third of the left rows, with identical copies, and a right side
    with repeated keys: the salted join returns exactly the plain left join's rows."""
    from starloom.operators.modeling import hot_keys, salted_left_join

    left_rows = [("hot", 1)] * 3000 + [(f"k{i % 50}", i) for i in range(6000)] + [(None, 7)]
    right_rows = [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k1", "c"), ("zz", "d"), (None, "e")]
    left = spark.createDataFrame(left_rows, "k string, v int").repartition(4)
    right = spark.createDataFrame(right_rows, "rk string, w string")
    assert [r._hot_key for r in hot_keys(left, "k", 0.1).collect()] == ["hot"]
    salted = salted_left_join(left, right, "k", "rk", hot_share=0.1, salts=8)
    plain = left.join(right, left.k == right.rk, "left")
    assert _rows(salted) == _rows(plain)
    # At this size adaptive execution would merge everything into one task; turn that
    # off to see where the hot key's rows are joined, as they would be at scale.
    saved = {k: spark.conf.get(k) for k in ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold"]}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_left_join(left, right, "k", "rk", hot_share=0.1, salts=8)
        per_task = joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert len(per_task) > 4


def test_plans_stay_in_the_jvm_and_limit_groups(spark, sf001):
    """Star builds and reports run without Python; the per-user top-k is limited on
    both sides of its shuffle."""
    from starloom.plans import reports

    configure_session(spark)
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    catalogue = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    for df in [star.build_songplays(events, catalogue), star.build_users(events), star.build_artists(catalogue),
               reports.top_artists(events, catalogue), reports.user_level_changes(events)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    top = reports.top_songs_per_user(events)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in top
    users = star.build_users(events)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in users
    scan = reports.plays_by_hour(events)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in scan
    assert "ReadSchema: struct<page:string,ts:bigint,user_id:int>" in scan


def test_row_number_desc_matches_a_plain_window_under_skew(spark):
    """A key with most rows, NULL orders and NULL keys: the balanced numbering gives each
    key's rows 1..n in the same order as one window per key would."""
    from pyspark.sql import Window

    from starloom.operators.modeling import row_number_desc

    rows = [(1, i % 997, f"t{i % 3}") for i in range(5000)] + [(2, None, "a"), (2, 5, "b"), (None, 1, "c")]
    rows += [(k, i, "x") for k in range(3, 40) for i in range(20)]
    df = spark.createDataFrame(rows, "k int, ts int, t string").repartition(3)
    got = row_number_desc(df, "k", "ts", tiebreak=["t"], span=100)
    w = Window.partitionBy("k").orderBy(F.col("ts").desc_nulls_first(), F.col("t").desc_nulls_first())
    want = df.where("k is not null").withColumn("row_number", F.row_number().over(w))
    # Exact ties (same k, ts, t) may be numbered either way; compare numbers per value.
    def summary(d):
        return sorted(map(tuple, d.groupBy("k", "ts", "t").agg(F.sort_array(F.collect_list("row_number")).alias("n")).collect()), key=repr)

    assert summary(got) == summary(want)
    assert got.columns == df.columns + ["row_number"]


@pytest.mark.parametrize("partitions", [3, 16, 200])
def test_row_numbers_are_complete_with_all_columns(spark, sf001, partitions):
    """Every event comes back with all its columns, and each user's numbers run from 1 to n."""
    from starloom.plans import operator_jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = operator_jobs.row_number_desc(spark, sf001).toPandas()
        events = spark.read.parquet(f"{sf001}/play_log.parquet").where("user_id IS NOT NULL")
        assert len(got) == events.count()
        numbers = got.groupby("user_id")["row_number"].agg(["min", "max", "count", "nunique"])
        assert (numbers["min"] == 1).all() and (numbers["max"] == numbers["count"]).all() and (numbers["nunique"] == numbers["count"]).all()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_buckets_clustered_on_four_keys(spark, odd):
    """The stored rows are the fact's, a count per key needs no exchange, and the reported
    blocks are those whose Parquet statistics admit the value."""
    for folder in ("odd", "sf0.01"):
        data = odd.replace("odd", folder)
        report = {r.key_column: r for r in jobs.store_songplays_as_declared(spark, data, buckets=4, rows_per_block=20).collect()}
        assert list(report) == ["start_time", "user_id", "song_id", "artist_id"]
        databases = [d for d in spark.catalog.listDatabases() if d.name.startswith("songplays_declared")]
        database = max(databases, key=lambda d: os.path.getmtime(d.locationUri.removeprefix("file:")))
        stored = spark.table(f"{database.name}.songplays_declared")
        fact = jobs.build_songplays(spark, data)
        assert stored.schema == fact.schema and tuple(count_changes(stored, fact).first()) == (0, 0)
        assert "Exchange" not in stored.groupBy("songplay_id").count()._jdf.queryExecution().executedPlan().toString()
        files = glob.glob(f"{database.locationUri.removeprefix('file:')}/songplays_declared-*/*.parquet")
        assert len(files) == 4
        groups = [m.row_group(i) for m in (pq.ParquetFile(f).metadata for f in files) for i in range(m.num_row_groups)]
        place = {groups[0].column(i).path_in_schema: i for i in range(groups[0].num_columns)}
        for key, r in report.items():
            assert r.blocks == len(groups) and 1 <= r.blocks_read < r.blocks
            assert r.row_count == stored.where(f"cast({key} as string) = '{r.value}'").count()
            if key != "start_time":
                ranges = [g.column(place[key]).statistics for g in groups]
                assert r.blocks_read == sum(s.has_min_max and s.min <= r.value <= s.max for s in ranges)
