"""Hand-worked edge cases: fan-out on a shared title, a repeated event, an anonymous
play, a NULL title, a NULL timestamp, a late-December ISO week and a Sunday. All rows
are made up for the test; the expected keys and values were worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from starloom import configure_session
from starloom.operators.quality import check_foreign_key
from starloom.plans import quality, star

EVENT_COLUMNS = [f.name for f in star.STAGING_EVENTS.schema.fields][:18]

# (user_id, level, page, song, ts); other columns hold constants.
EVENTS = [
    (7, "free", "NextSong", "Alpha", 1541106106796),
    (7, "free", "NextSong", "Twin", 1541289600000),
    (7, "paid", "Home", None, 1546214400500),
    (8, "free", "NextSong", "Unknown", 1541106106796),
    (8, "free", "NextSong", "Unknown", 1541106106796),
    (None, "free", "NextSong", "Alpha", 1546214400120),
    (9, "paid", "Home", None, None),
    (9, "free", "NextSong", None, 1541289600000),
]

# (song_id, title, artist_id, artist_name, artist_location, artist_latitude, artist_longitude)
SONGS = [
    ("SO1", "Alpha", "AR1", "Ann", "Austin", "9.5", "-97.7"),
    ("SO2", "Twin", "AR2", "Bo", None, None, None),
    ("SO3", "Twin", "AR1", "Ann & Co", "", "35.1", "-120.2"),
    ("SO4", None, None, "Nobody", None, None, None),
    ("SO4", None, None, "Nobody", None, None, None),
]


@pytest.fixture(scope="module")
def star_tables(spark):
    configure_session(spark)
    rows = []
    for user_id, level, page, song, ts in EVENTS:
        rows.append(("A", "Logged In", "F", "M", 0, "L", 1.0, level, "X, TX", "GET", page, 1.0, 1, song, 200, ts, "UA", user_id))
    events = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(EVENT_COLUMNS, [
        "string", "string", "string", "string", "int", "string", "double", "string", "string", "string", "string",
        "double", "int", "string", "int", "bigint", "string", "int"])))
    catalogue = spark.createDataFrame(
        [(1, aid, lat, lon, loc, name, sid, title, 1.0, 0) for sid, title, aid, name, loc, lat, lon in SONGS],
        "num_songs int, artist_id string, artist_latitude string, artist_longitude string, artist_location string, "
        "artist_name string, song_id string, title string, duration double, year int",
    )
    fact = star.build_songplays(events, catalogue)
    return {
        "songplays": fact,
        "users": star.build_users(events),
        "songs": star.build_songs(catalogue),
        "artists": star.build_artists(catalogue),
        "time": star.build_time(fact),
        "time_all": star.build_time(fact, distinct=False),
    }


def test_songplay_keys(star_tables):
    got = sorted((r.songplay_id, r.start_time, r.user_id, r.song_id) for r in star_tables["songplays"].collect())
    want = sorted([
        ("988f03cca37e250715fa37438d4877db", datetime(2018, 11, 1, 21, 1, 46, 796000), "7", "SO1"),
        ("aea966c96f80b3bdfb536f445fb0e4c5", datetime(2018, 11, 4, 0, 0, 0), "7", "SO2"),
        ("bed771b22008beab2e0d9c48c0a1183a", datetime(2018, 11, 4, 0, 0, 0), "7", "SO3"),
        ("5bbe91dc71f64c615963dc5ac9d2aff3", datetime(2018, 11, 1, 21, 1, 46, 796000), "8", None),
        ("5bbe91dc71f64c615963dc5ac9d2aff3", datetime(2018, 11, 1, 21, 1, 46, 796000), "8", None),
        ("a2271e64a9002e907a48a548335cd398", datetime(2018, 12, 31, 0, 0, 0, 120000), None, "SO1"),
        ("b0e91e3ac7cb2e1f60c6228627c30a0f", datetime(2018, 11, 4, 0, 0, 0), "9", None),
    ], key=repr)
    assert sorted(got, key=repr) == want


def test_users_take_latest_event_on_any_page(star_tables):
    assert {r.user_id: r.level for r in star_tables["users"].collect()} == {"7": "paid", "8": "free", "9": "paid"}


def test_artists_take_maxima_separately(star_tables):
    got = sorted((tuple(r) for r in star_tables["artists"].collect()), key=repr)
    want = sorted([("AR1", "Ann & Co", "Austin", "9.5", "-97.7"), ("AR2", "Bo", None, None, None),
                   (None, "Nobody", None, None, None)], key=repr)
    assert got == want


def test_time_parts(star_tables):
    got = sorted(tuple(r)[1:] for r in star_tables["time"].collect())
    assert got == sorted([(21, 1, 44, 11, 2018, "4"), (0, 4, 44, 11, 2018, "0"), (0, 31, 1, 12, 2018, "1")])
    as_written = star_tables["time_all"]
    assert as_written.count() == 7
    assert as_written.groupBy("start_time").count().where("count > 1").count() == 2


def test_three_checks_fail(star_tables):
    report = quality.star_key_checks(star_tables).collect()
    failed = sorted((r.table_name, r.check, r.violations) for r in report if not r.passed)
    assert len(report) == 10
    assert failed == [("artists", "id not null", 1), ("songplays", "id uniqueness", 1), ("songs", "id uniqueness", 1)]


def test_foreign_keys(star_tables):
    assert quality.songplays_foreign_key_orphans(star_tables).count() == 0
    without_8 = star_tables["users"].where("user_id <> '8'")
    assert check_foreign_key(star_tables["songplays"], ["user_id"], without_8).count() == 2


def test_failing_checks_raise_only_on_request(spark, sf001):
    from starloom.plans import jobs

    report = jobs.run_quality_checks(spark, sf001)
    assert report.count() == 10
    if report.where("not passed").count():
        with pytest.raises(AssertionError, match="quality checks failed"):
            jobs.run_quality_checks(spark, sf001, fail=True)
