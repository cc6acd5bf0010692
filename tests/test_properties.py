"""Properties of the fact and the builds on generated inputs (made up for the test)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom import configure_session
from starloom.plans import star

TITLES = ["Alpha", "alpha", "Alpha ", "Twin", "Solo", None]

play = st.tuples(
    st.one_of(st.none(), st.integers(1, 5)),
    st.sampled_from(["NextSong", "Home", None]),
    st.sampled_from(TITLES),
    st.one_of(st.none(), st.integers(1_700_000_000_000, 1_700_000_900_000)),
)
song = st.tuples(st.sampled_from(["SO1", "SO2", "SO3", None]), st.sampled_from(TITLES), st.sampled_from(["AR1", "AR2", None]))

EVENTS = (
    "artist string, auth string, first_name string, gender string, item_in_session int, last_name string, "
    "length double, level string, location string, method string, page string, registration double, "
    "session_id int, song string, status int, ts bigint, user_agent string, user_id int"
)
SONGS = (
    "num_songs int, artist_id string, artist_latitude string, artist_longitude string, artist_location string, "
    "artist_name string, song_id string, title string, duration double, year int"
)


def _frames(spark, plays, songs, parts):
    events = spark.createDataFrame(
        [(None, "Logged In", "F", "M", 0, "L", 1.0, "free", "X, TX", "PUT", page, 1.0, 1, title, 200, ts, "UA", uid)
         for uid, page, title, ts in plays],
        EVENTS,
    ).repartition(parts)
    catalogue = spark.createDataFrame(
        [(1, aid, None, None, None, "N", sid, title, 1.0, 0) for sid, title, aid in songs], SONGS
    ).repartition(parts)
    return events, catalogue


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(play, max_size=25), st.lists(song, max_size=8), st.integers(1, 4))
def test_fact_rows_are_sum_of_matches(spark, plays, songs, parts):
    configure_session(spark)
    events, catalogue = _frames(spark, plays, songs, parts)
    expected = 0
    for _, page, title, _ in plays:
        if page == "NextSong":
            matches = sum(1 for _, t, _ in songs if title is not None and t == title)
            expected += max(1, matches)
    fact = star.build_songplays(events, catalogue)
    assert fact.count() == expected
    one_part = star.build_songplays(*_frames(spark, plays, songs, 1))
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(map(tuple, one_part.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(play, max_size=25), st.integers(1, 4))
def test_users_ignore_order_and_partitioning(spark, plays, parts):
    configure_session(spark)
    events, _ = _frames(spark, plays, [], parts)
    reversed_events, _ = _frames(spark, list(reversed(plays)), [], 1)
    a = sorted(map(tuple, star.build_users(events).collect()), key=repr)
    b = sorted(map(tuple, star.build_users(reversed_events).collect()), key=repr)
    assert a == b
    assert len(a) == len({uid for uid, _, _, _ in plays if uid is not None})


def _brute_sessions(rows):
    """Reference sessionizer over distinct (user, ts, page) rows."""
    by_user: dict = {}
    for uid, ts, page in set(rows):
        by_user.setdefault(uid, []).append((ts, page))
    out = []
    for uid, items in by_user.items():
        items.sort()
        start = prev = None
        events = plays = 0
        for ts, page in items:
            if prev is not None and ts - prev > 30 * 60 * 1000:
                out.append((uid, start, prev, events, plays))
                start, events, plays = None, 0, 0
            if start is None:
                start = ts
            events += 1
            plays += page == "NextSong"
            prev = ts
        out.append((uid, start, prev, events, plays))
    return sorted(out)


minute = 60 * 1000
session_row = st.tuples(
    st.integers(1, 3),
    st.integers(0, 600).map(lambda m: 1_700_000_000_000 - 1_700_000_000_000 % 3_600_000 + m * minute // 4 * 4),
    st.sampled_from(["NextSong", "Home"]),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(session_row, min_size=1, max_size=40))
def test_batch_sessions_match_brute_force(spark, rows):
    from pyspark.sql import functions as F

    from starloom.streaming.jobs import batch_sessions

    configure_session(spark)
    df = spark.createDataFrame(rows, "user_id int, ts bigint, page string")
    got = sorted(
        (r.user_id, r.s, r.e, r.events, r.plays)
        for r in batch_sessions(df)
        .select(
            "user_id",
            F.unix_millis("session_start").alias("s"),
            (F.unix_millis("session_end") - F.lit(30 * 60 * 1000)).alias("e"),
            "events",
            "plays",
        )
        .collect()
    )
    assert got == _brute_sessions(rows)
