"""Approximate reports checked against exact answers within their stated bounds."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.plans import jobs, reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_listeners_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.play_date: r for r in jobs.approx_daily_listeners(spark, data_dir).collect()}
    events = spark.read.parquet(f"{data_dir}/play_log.parquet")
    exact = (
        events.where("page = 'NextSong' and user_id is not null and ts is not null")
        .groupBy(F.to_date(F.timestamp_millis("ts")).alias("d"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.d].plays == r.plays
        assert abs(got[r.d].listeners - r.users) <= 0.05 * r.users


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_length_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.level: r for r in jobs.approx_song_length_quantiles(spark, data_dir).collect()}
    configure_session(spark)
    events = spark.read.parquet(f"{data_dir}/play_log.parquet").where("page = 'NextSong' and length is not null")
    groups: dict = {}
    for r in events.select(F.lower(F.trim("level")).alias("level"), "length").collect():
        groups.setdefault(r.level, []).append(r.length)
    assert set(groups) == set(got)
    for level, values in groups.items():
        values.sort()
        n = len(values)
        assert got[level].plays == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[level], name)
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_titles_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.song: r.plays for r in jobs.approx_top_titles(spark, data_dir).collect()}
    events = spark.read.parquet(f"{data_dir}/play_log.parquet").where("page = 'NextSong' and song is not null")
    exact = {r.song: r["count"] for r in events.groupBy("song").count().collect()}
    total = sum(exact.values())
    assert len(got) == min(50, len(exact))
    for song, est in got.items():
        assert exact[song] <= est <= exact[song] + 0.001 * total
    for song, n in exact.items():
        if n > 0.005 * total:
            assert song in got


def test_top_titles_never_undercount_with_few_counters(spark):
    """With fewer counters than titles the sketch must estimate; it still never undercounts."""
    # Made-up skewed plays: 'hot' in a third of the rows, the rest spread out.
    titles = ["hot"] * 3000 + [f"v{i % 700}" for i in range(6000)]
    events = spark.createDataFrame([("NextSong", t) for t in titles], "page string, song string").repartition(4)
    got = {r.song: r.plays for r in reports.approx_top_titles(events, top=5, counters=64).collect()}
    assert got["hot"] >= 3000
    assert all(plays >= titles.count(song) for song, plays in got.items())
