"""The whole load from raw JSON files, the table specs' column rules, and reruns."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.operators.modeling import broadcast_dimension_join
from starloom.operators.storage import Warehouse
from starloom.plans import etl, jobs, quality, star

# Made-up events and songs for the test, in the raw JSON shape of the log and catalogue.
EVENTS = [
    {"artist": "Ann", "auth": "Logged In", "firstName": "Al", "gender": "M", "itemInSession": 0, "lastName": "Ro",
     "length": 200.5, "level": "free", "location": "Austin, TX", "method": "PUT", "page": "NextSong",
     "registration": 1540919166796.0, "sessionId": 5, "song": "Alpha", "status": 200, "ts": 1541106106796,
     "userAgent": "UA", "userId": "7"},
    {"auth": "Logged In", "firstName": "Al", "gender": "M", "itemInSession": 1, "lastName": "Ro", "level": "paid",
     "location": "Austin, TX", "method": "GET", "page": "Home", "sessionId": 5, "status": "200",
     "ts": 1546214400500, "userAgent": "UA", "userId": "7"},
    {"auth": "Logged Out", "itemInSession": 0, "level": "free", "page": "NextSong", "song": "Twin",
     "sessionId": 6, "status": 200, "ts": 1541289600000, "userId": ""},
]
SONGS = [
    {"num_songs": 1, "artist_id": "AR1", "artist_latitude": 9.5, "artist_longitude": -97.7, "artist_location": "Austin",
     "artist_name": "Ann", "song_id": "SO1", "title": "Alpha", "duration": 200.5, "year": 1999},
    {"num_songs": 1, "artist_id": "AR2", "artist_latitude": None, "artist_longitude": None, "artist_location": None,
     "artist_name": "Bo", "song_id": "SO2", "title": "Twin", "duration": 100.0, "year": 0},
    {"num_songs": 1, "artist_id": "AR1", "artist_latitude": 35.10, "artist_longitude": -120.2, "artist_location": "",
     "artist_name": "Ann & Co", "song_id": "SO3", "title": "Twin", "duration": 99.0, "year": 2001},
]
MANIFEST = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
            "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    os.makedirs(f"{root}/log_data/2018/11")
    with open(f"{root}/log_data/2018/11/2018-11-01-events.json", "w") as f:
        f.write("\n".join(json.dumps(e) for e in EVENTS) + "\n")
        f.write('{"userId": "9", "ts": 1\n')  # a cut-off line, quarantined
    for i, song in enumerate(SONGS):
        os.makedirs(f"{root}/song_data/A/{i}")
        with open(f"{root}/song_data/A/{i}/TR{i}.json", "w") as f:
            json.dump(song, f, indent=2)
    return root


def _manifest(spark):
    return spark.createDataFrame([(i + 1, f"$['{k}']") for i, k in enumerate(MANIFEST)], "position int, json_path string")


def test_raw_etl_fills_the_star(spark, raw):
    configure_session(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-etl-"), "raw_etl_test")
    counts = {r.table_name: r.row_count for r in etl.run_raw_etl(wh, f"{raw}/log_data", _manifest(spark), f"{raw}/song_data").collect()}
    assert counts == {"staging_events": 3, "staging_songs": 3, "songplays": 3, "users": 1, "songs": 3, "artists": 2, "time": 2}
    assert wh.table("staging_events_rejects").first().reason == "malformed"
    users = wh.table("users").collect()
    assert [(u.user_id, u.level) for u in users] == [("7", "paid")]
    artists = {a.artist_id: a for a in wh.table("artists").collect()}
    assert artists["AR1"].latitude == "9.5" and artists["AR1"].name == "Ann & Co"
    fact = wh.table("songplays")
    assert fact.where("song_id is null").count() == 0
    assert sorted(r.song_id for r in fact.collect()) == ["SO1", "SO2", "SO3"]
    # A second overwriting run changes nothing.
    again = {r.table_name: r.row_count for r in etl.run_raw_etl(wh, f"{raw}/log_data", _manifest(spark), f"{raw}/song_data").collect()}
    assert again == counts


def test_raw_load_stages_what_the_single_loads_stage(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.run_raw_etl(spark, sf0001).collect()}
    assert list(counts) == etl.REPORT_ORDER
    assert counts["staging_events"] == jobs.load_staging_events(spark, sf0001).count()
    assert counts["staging_songs"] == counts["songs"] == jobs.load_staging_songs(spark, sf0001).count()
    assert all(counts.values())


def test_orphans_planted_in_a_stored_star_are_found(spark, raw):
    configure_session(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-orphans-"), "orphans_test")
    etl.run_raw_etl(wh, f"{raw}/log_data", _manifest(spark), f"{raw}/song_data")
    stored = lambda: {s.name: wh.table(s.name) for s in star.STAR_SPECS}
    before = quality.star_checks(stored()).collect()
    assert len(before) == 15
    assert {(r.table_name, r.check) for r in before if not r.passed} == set()
    row = wh.table("songplays").limit(1).withColumn("user_id", F.lit("404")).withColumn("song_id", F.lit(None).cast("string"))
    wh.insert(row.unionByName(row), "songplays")
    found = {(r.table_name, r.check): r.violations for r in quality.star_checks(stored()).collect() if not r.passed}
    assert found == {("songplays", "id uniqueness"): 1, ("songplays", "foreign key user_id"): 2}


def test_reset_drops_and_recreates(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-reset-"), "reset_test")
    etl.prepare(wh)
    wh.insert(spark.createDataFrame([("1", "a", "b", "F", "free")], star.USERS.schema), "users")
    etl.reset(wh)
    assert all(wh.table(s.name).count() == 0 for s in star.ALL_SPECS)


def test_column_rules_fail_the_write(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-rules-"), "rules_test")
    etl.prepare(wh)
    with pytest.raises(Exception, match="must not be NULL"):
        wh.insert(spark.createDataFrame([(None, "a", "b", "F", "free")], star.USERS.schema), "users")
    events = spark.createDataFrame([("FF",)], "gender string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name != "gender" else F.col("gender") for f in star.STAGING_EVENTS.schema.fields]
    )
    with pytest.raises(Exception, match="longer than 1"):
        wh.insert(events, "staging_events")


def test_insert_is_positional(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starloom-pos-"), "pos_test")
    wh.create(star.SONGS)
    df = spark.createDataFrame([("SO1", "T", "AR1", 1999, 1.5)], "a string, b string, c string, d int, e double")
    wh.insert(df, "songs")
    assert tuple(wh.table("songs").first()) == ("SO1", "T", "AR1", 1999, 1.5)


def test_broadcast_dimension_join_checks_size(spark):
    fact = spark.range(100).select(F.col("id").alias("k"))
    dim = spark.range(10).select(F.col("id").alias("dk"), F.lit("x").alias("v"))
    small = broadcast_dimension_join(fact, dim, [("k", "dk")])
    assert "Broadcast" in small._jdf.queryExecution().executedPlan().toString()
    big = broadcast_dimension_join(fact, dim, [("k", "dk")], max_rows=5)
    assert small.count() == big.count() == 100
