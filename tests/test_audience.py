"""Peaks, suggestions, lapse predictions and erasure on the given tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.operators.storage import Warehouse
from starloom.plans import audience, erasure, etl, jobs, star
from starloom.plans.sql import statement
from starloom.sources.tables import read_table
from tests.compare import assert_same

CUTOFF = 1_715_990_400_000  # 2024-05-18 00:00 UTC


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [(jobs.peak_concurrent_listeners, "peak_listeners"), (jobs.recommend_songs, "recommended_songs"), (jobs.erase_users, "erased_user_counts")],
)
def test_equals_sql(spark, odd, folder, job, sql):
    data = odd.replace("odd", folder)
    assert assert_same(job(spark, data), data, statement(sql)) > 0


def test_lapse_predictions_beat_the_mean(spark, sf001):
    configure_session(spark)
    log = read_table(spark, sf001.replace("sf0.01", "sf0.1"), "play_log")
    plays = star.song_plays(log).where("user_id IS NOT NULL")
    back = {r.user_id for r in plays.where((F.col("ts") >= CUTOFF) & (F.col("ts") < CUTOFF + 14 * 86_400_000)).select("user_id").distinct().collect()}
    got = audience.lapse_probabilities(log.where(F.col("ts") < CUTOFF)).collect()
    assert len(got) == len({r.user_id for r in got}) == plays.where(F.col("ts") < CUTOFF).select("user_id").distinct().count()
    outcome = [(r.lapse_probability, float(r.user_id not in back)) for r in got]
    mean = sum(y for _, y in outcome) / len(outcome)
    assert sum((p - y) ** 2 for p, y in outcome) <= 0.85 * sum((mean - y) ** 2 for _, y in outcome)


def test_lapse_predictions_without_history(spark, odd):
    configure_session(spark)
    log = read_table(spark, odd, "play_log")
    assert all(0 <= r.lapse_probability <= 1 for r in jobs.predict_lapsing_users(spark, odd).collect())
    start = log.agg(F.min("ts")).first()[0]
    assert {r.lapse_probability for r in audience.lapse_probabilities(log.where(F.col("ts") < start + 5 * 86_400_000)).collect()} <= {0.5}
    assert audience.lapse_probabilities(log.limit(0)).count() == 0


def test_erasing_shuffles_no_table(spark, odd, monkeypatch):
    plans, save = [], Warehouse.save

    def record(wh, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        save(wh, df, *args)

    monkeypatch.setattr(Warehouse, "save", record)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.erase_users(spark, odd)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


def test_erased_star_equals_one_built_without_the_users(spark, odd):
    configure_session(spark)
    events, catalogue = read_table(spark, odd, "play_log"), read_table(spark, odd, "song_catalog")
    wh, other = Warehouse.for_run(spark, "erased"), Warehouse.for_run(spark, "never_there")
    etl.run_etl(wh, events, catalogue)
    requests = events.where("page = 'Downgrade' AND user_id IS NOT NULL").select("user_id")
    gone = [r.user_id for r in requests.distinct().collect()]
    assert gone and erasure.tables_naming(wh, requests)
    erasure.erase_users(wh, requests)
    etl.run_etl(other, events.where(F.col("user_id").isNull() | ~F.col("user_id").isin(gone)), catalogue)
    for name in erasure.TABLES:
        assert sorted(map(repr, wh.table(name).collect())) == sorted(map(repr, other.table(name).collect())), name
    assert all(r.rows_removed == 0 for r in erasure.erase_users(wh, requests).collect())
    assert not any("kept" in t.name for t in spark.catalog.listTables(wh.database))
