"""Song matching, users' histories and the neighbour operators against brute force."""

from __future__ import annotations

import random

import pytest

from starloom import configure_session
from starloom.operators.neighbours import last_before, nearest_value
from starloom.plans import jobs, listening
from starloom.plans.sql import statement
from starloom.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(jobs.match_plays_to_songs, "plays_matched_to_songs"), (jobs.build_users_history, "users_history")])
def test_equals_sql(spark, odd, folder, job, sql):
    data = odd.replace("odd", folder)
    assert assert_same(job(spark, data), data, statement(sql)) > 0


def test_histories_have_no_gaps_and_end_in_the_users_dimension(spark, sf001):
    history = jobs.build_users_history(spark, sf001).collect()
    by_user = {}
    for r in sorted(history, key=lambda r: (r.user_id, r.valid_from)):
        by_user.setdefault(r.user_id, []).append(r)
    for runs in by_user.values():
        assert [r.valid_to for r in runs] == [*[r.valid_from for r in runs[1:]], None]
    untimed = {str(r.user_id) for r in read_table(spark, sf001, "play_log").where("ts is null and user_id is not null").collect()}
    users = {r.user_id: tuple(r) for r in jobs.build_users(spark, sf001).collect() if r.user_id not in untimed}
    assert users == {u: tuple(runs[-1])[:5] for u, runs in by_user.items() if u not in untimed}


def test_nearest_value_equals_brute_force(spark):
    dice = random.Random(5)
    numbers = [None, 0.0, 1.5, 2.0, 2.5, 3.0, 7.25, -40.0, 1e6]
    # A third of all rows, wanted and offered, have the key "a".
    keys = ["a", "a", "b", "c", "d", None]
    wanted = [(dice.choice(keys), dice.choice(numbers + [dice.uniform(0, 9)])) for _ in range(400)]
    offered = [(dice.choice(keys[:4] + [None]), dice.choice(numbers + [dice.uniform(0, 9)]), dice.randrange(9)) for _ in range(200)]
    offered = [o for o in offered if o[0] != "c" or o[1] is None]  # "c" is offered without numbers only
    got = nearest_value(
        spark.createDataFrame(wanted, "k string, x double"), spark.createDataFrame(offered, "k string, x double, c int"), ["k"], "x", "c", span=1.0
    )
    expected = {}
    for k, x in set(wanted):
        mine = [(o[1] is None or x is None, abs(o[1] - x) if None not in (o[1], x) else 0.0, o[2]) for o in offered if o[0] == k and k is not None]
        if mine:
            expected[k, x] = min(mine)[2]
    assert {(r.k, r.x): r.c for r in got.collect()} == expected and got.count() == len(expected)


def test_last_before_in_both_directions(spark):
    rows = [(u, t, None if t % 3 == 0 else t * 10) for u in (1, None) for t in range(0, 60, 4)]
    df = spark.createDataFrame(rows, "u int, t int, v int")
    for descending in (False, True):
        found = {(r.u, r.t): r.near for r in last_before(df, ["u"], ["t"], "v", "near", 10, descending).collect()}
        for u, t, _ in rows:
            side = [b for a, b, v in rows if a == u and v is not None and (b > t if descending else b < t)]
            assert found[u, t] == ((min(side) if descending else max(side)) * 10 if side else None)


def test_one_title_with_a_third_of_all_plays(spark, sf0001, tmp_path):
    configure_session(spark)
    plays = read_table(spark, sf0001, "play_log").where("page = 'NextSong'")
    catalogue = read_table(spark, sf0001, "song_catalog")
    hot = catalogue.where("title is not null").first()
    copies = plays.limit(5).selectExpr("* except (song, length)", f"'{hot.title}' as song", "cast(0 as double) as length").crossJoin(spark.range(200).selectExpr("id / 4.0 as more"))
    both = plays.unionByName(copies.selectExpr("* except (more, length)", "more as length").select(plays.columns))
    both.write.parquet(str(tmp_path / "p"))
    catalogue.write.parquet(str(tmp_path / "c"))
    sql = statement("plays_matched_to_songs").replace("play_log", f"'{tmp_path}/p/*.parquet'").replace("song_catalog", f"'{tmp_path}/c/*.parquet'")
    assert assert_same(listening.match_plays_to_songs(both, catalogue), sf0001, sql) == plays.count() + 1000
