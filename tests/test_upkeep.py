"""New files taken into a finished star, and stars replaced as a whole."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.operators.changes import count_changes
from starloom.operators.releases import Releases
from starloom.operators.storage import conform, flat_schema
from starloom.plans import jobs, staging, star, upkeep
from starloom.sources.tables import read_table


def built(events, catalogue):
    fact = star.build_songplays(events, catalogue)
    tables = {
        star.SONGPLAYS: fact, star.USERS: star.build_users(events), star.SONGS: star.build_songs(catalogue),
        star.ARTISTS: star.build_artists(catalogue), star.TIME: star.build_time(fact),
    }
    return {spec.name: conform(df, spec) for spec, df in tables.items()}


def assert_equals_rebuild(version):
    for name, table in built(version.table("staging_events"), version.table("staging_songs")).items():
        assert tuple(count_changes(upkeep.star_table(version, name), table).first()) == (0, 0), name


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_new_files_give_the_star_of_a_full_rebuild(spark, odd, folder, tmp_path):
    configure_session(spark)
    data = odd.replace("odd", folder)
    events, catalogue = read_table(spark, data, "play_log"), read_table(spark, data, "song_catalog")
    lines, files = read_table(spark, data, "log_lines"), read_table(spark, data, "song_files")
    paths = staging.manifest_paths(read_table(spark, data, "path_manifest"))
    store = upkeep.StarStore(spark, str(tmp_path))
    before = upkeep.replace_star(store, events, catalogue)
    assert_equals_rebuild(before)

    # Made-up song files: one for a title that plays have missed so far, one without ids for
    # another such title, and later one more for that.
    missed = before.table("unmatched_songplays").where("song is not null").groupBy("song").count().orderBy(F.desc("count"), "song").limit(2).collect()
    song = {"num_songs": 1, "artist_id": "AR0", "artist_name": "Ann", "song_id": "SO0", "title": missed[0].song, "duration": 9.5, "year": 0}
    bare = {"num_songs": 1, "title": missed[1].song}
    made = spark.createDataFrame([("song_data/new1.json", json.dumps(song)), ("song_data/new2.json", json.dumps(bare))], "file_path string, body string")
    report = upkeep.add_files(store, lines, files.unionByName(made), paths)
    after = store.current()
    assert_equals_rebuild(after)
    rows = {r.table_name: (r.row_count, r.rows_added, r.rows_removed) for r in report.collect()}
    for name, (count, added, removed) in rows.items():
        table = upkeep.star_table(after, name)
        assert count == table.count()
        assert (added, removed) == tuple(count_changes(table, upkeep.star_table(before, name)).first()), name
    assert rows["songplays"][2] >= missed[0]["count"]
    assert after.table("rejected_lines").where("reason is null").isEmpty()

    # The same files again change nothing; one more file takes part again.
    again = upkeep.add_files(store, lines, files.unionByName(made), paths).collect()
    assert store.current().number == after.number
    assert {(r.row_count, r.rows_added, r.rows_removed) for r in again} == {(count, 0, 0) for count, _, _ in rows.values()}
    late = made.limit(1).select(F.lit("song_data/new3.json").alias("file_path"), F.lit(json.dumps({**song, "song_id": "SO9", "title": missed[1].song})).alias("body"))
    upkeep.add_files(store, lines, late, paths)
    assert_equals_rebuild(store.current())


def test_an_interrupted_load_leaves_the_old_star(spark, odd, tmp_path):
    configure_session(spark)
    events, catalogue = read_table(spark, odd, "play_log"), read_table(spark, odd, "song_catalog")
    store = upkeep.StarStore(spark, str(tmp_path))
    old = upkeep.replace_star(store, events.where("user_id < 50"), catalogue.where("year > 0"))
    counts = {r.table_name: r.row_count for r in upkeep.star_row_counts(old).collect()}
    for stop_after in range(5):
        assert upkeep.replace_star(store, events, catalogue, stop_after) is None
        assert store.current().number == old.number
    assert {r.table_name: r.row_count for r in upkeep.star_row_counts(store.current()).collect()} == counts
    new = upkeep.replace_star(store, events, catalogue)
    assert {r.table_name: r.row_count for r in upkeep.star_row_counts(store.current()).collect()} == {k: t.count() for k, t in built(events, catalogue).items()}
    # A reader that opened the old star keeps it.
    assert new.number > old.number and upkeep.star_table(old, "users").count() == counts["users"]


def test_replacing_reports_both_loads(spark, sf0001):
    rows = {(r.load, r.table_name): r.row_count for r in jobs.replace_star_at_once(spark, sf0001).collect()}
    raw = {r.table_name: r.row_count for r in jobs.run_raw_etl(spark, sf0001).collect()}
    given = {r.table_name: r.row_count for r in jobs.run_etl(spark, sf0001).collect()}
    names = ["songplays", "users", "songs", "artists", "time"]
    assert rows == {(load, t): counts[t] for load, counts in ((1, raw), (2, given)) for t in names}


def test_a_second_load_at_the_same_time_is_refused(spark, tmp_path):
    store = Releases(spark, str(tmp_path), {"t": flat_schema("a int")})
    one, two = store.begin(), store.begin()
    one.add("t", spark.range(3))
    two.add("t", spark.range(5))
    assert store.current().table("t").isEmpty()
    one.publish()
    with pytest.raises(RuntimeError, match="another load"):
        two.publish()
    assert store.current().table("t").count() == 3


def test_changes_count_repeats_and_nulls(spark):
    rows = lambda *v: spark.createDataFrame(v, "a int, b string")
    after, before = rows((1, None), (1, None), (1, None), (2, "x")), rows((1, None), (2, "y"), (2, "y"))
    assert tuple(count_changes(after, before).first()) == (3, 2)
    assert tuple(count_changes(rows((1, "a")).limit(0), rows((1, "a")).limit(0)).first()) == (0, 0)


def test_changes_tell_places_of_nulls_apart_and_shuffle_no_text(spark):
    rows = lambda *v: spark.createDataFrame(v, "a string, b string")
    changed = count_changes(rows(("x", None), ("y", None)), rows((None, "x"), ("y", None)))
    assert tuple(changed.first()) == (1, 1)
    plan = changed._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" in plan and not any("hashpartitioning(c" in line for line in plan.splitlines())


def test_rows_kept_by_month_are_written_without_a_shuffle(spark, tmp_path):
    configure_session(spark)
    files = {}
    for many_parts in (True, False):
        store = Releases(spark, str(tmp_path / str(many_parts)), {"t": flat_schema("a int")}, many_parts)
        load = store.begin()
        rows = spark.range(0, 90, 1, 3).select("id", (F.col("id") % 2).cast("string").alias("part"))
        load.add("t", rows, "part")
        table = load.publish().table("t")
        assert sorted(r.a for r in table.collect()) == list(range(90))
        files[many_parts] = len(table.inputFiles())
    # Each of the three tasks wrote its own rows of both parts.
    assert files == {True: 2, False: 6}


def test_a_corrected_file_changes_only_its_own_rows(spark, odd, tmp_path):
    configure_session(spark)
    events, catalogue = read_table(spark, odd, "play_log"), read_table(spark, odd, "song_catalog")
    lines, files = read_table(spark, odd, "log_lines"), read_table(spark, odd, "song_files")
    store = upkeep.StarStore(spark, str(tmp_path), period="day")
    upkeep.replace_star(store, events, catalogue)
    upkeep.add_files(store, lines, files, staging.manifest_paths(read_table(spark, odd, "path_manifest")))
    before = store.current()
    staged = before.table("staging_events")
    paths = [r.file_path for r in staged.where("page = 'NextSong'").select("file_path").distinct().orderBy("file_path").limit(2).collect()]
    # One file comes with its rows in another order, the other with one song corrected and the last row twice.
    row = staged.where((F.col("file_path") == paths[1]) & (F.col("page") == "NextSong") & F.col("song").isNotNull()).orderBy("ts", "user_id").first()
    fixed = F.when(F.struct("ts", "user_id", "song").eqNullSafe(F.struct(F.lit(row.ts), F.lit(row.user_id), F.lit(row.song))), "Made Up").otherwise(F.col("song"))
    delivered = staged.where(F.col("file_path").isin(paths)).orderBy(F.desc("ts")).withColumn("song", F.when(F.col("file_path") == paths[1], fixed).otherwise(F.col("song")))
    report = {r.table_name: r for r in upkeep.reload_files(store, delivered).collect()}
    after = store.current()
    assert_equals_rebuild(after)
    touched = staged.where(F.struct("file_path", "ts", "user_id", "song").eqNullSafe(F.struct(F.lit(row.file_path), F.lit(row.ts), F.lit(row.user_id), F.lit(row.song)))).count()
    assert report["staging_events"].rows_added == report["staging_events"].rows_removed == touched > 0
    assert report["songplays"].rows_added == touched and report["users"].rows_added == 0
    for name, r in report.items():
        assert (r.rows_added, r.rows_removed) == tuple(count_changes(upkeep.star_table(after, name), upkeep.star_table(before, name)).first())
    # The rows of other days are the same stored files.
    kept = set(before.loads["songplays"]) & set(after.loads["songplays"])
    assert len(kept) >= len(before.loads["songplays"]) - 2
    again = upkeep.reload_files(store, delivered).collect()
    assert store.current().number == after.number and {(r.rows_added, r.rows_removed) for r in again} == {(0, 0)}


def test_a_new_star_writes_its_fact_once(spark, odd, tmp_path):
    events, catalogue = (read_table(spark, odd, name) for name in ("play_log", "song_catalog"))
    store = upkeep.StarStore(spark, str(tmp_path / "star"))
    star_now = upkeep.replace_star(store, events, catalogue)
    assert not (tmp_path / "star" / "_aside").exists()
    unmatched = star_now.table("unmatched_songplays")
    assert unmatched.where("song_id IS NOT NULL OR artist_id IS NOT NULL OR log_period IS NULL").isEmpty()
    assert star_now.table("songplays").where("song_id IS NULL AND artist_id IS NULL").isEmpty()
    assert upkeep.star_table(star_now, "songplays").count() == star.build_songplays(events, catalogue).count()
