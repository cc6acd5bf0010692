"""Checks on the music star: primary keys, declared foreign keys, and the fact's
reconciliation against the catalogue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import timestamp_text
from starloom.operators.keys import key_check_report
from starloom.operators.quality import check_foreign_key, check_unique
from starloom.plans import star


def star_key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The ten key checks (uniqueness and not-NULL of each star table's key)."""
    order = [star.SONGPLAYS, star.USERS, star.SONGS, star.ARTISTS, star.TIME]
    return key_check_report([(spec.name, tables[spec.name], spec.key[0]) for spec in order])


def star_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The ten key checks and every declared foreign key: ``table_name, check, violations,
    passed``. A foreign key's violations are the rows whose non-NULL key has no parent row.

    Rows are counted per key before they meet the parent's keys, so a user or song with a
    large share of the fact is one row in the join.
    """
    parts = [star_key_checks(tables).drop("passed")]
    for spec in (star.SONGPLAYS, star.SONGS):
        for columns, parent, parent_columns in spec.foreign_keys:
            per_key = tables[spec.name].groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            orphans = check_foreign_key(per_key, columns, tables[parent], parent_columns)
            parts.append(
                orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                    F.lit(spec.name).alias("table_name"), F.lit(f"foreign key {columns[0]}").alias("check"), "violations"
                )
            )
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("violations") == 0)


def songplays_foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL user, song, artist or start time has no parent row.
    One output row per orphan fact row and key: ``fk, songplay_id, key_value``."""
    fact = tables["songplays"]
    parts = []
    for columns, parent, parent_columns in star.SONGPLAYS.foreign_keys:
        column = columns[0]
        orphans = check_foreign_key(fact, columns, tables[parent], parent_columns)
        value = timestamp_text(column) if column == "start_time" else F.col(column)
        parts.append(orphans.select(F.lit(column).alias("fk"), "songplay_id", value.alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def songs_artist_orphans(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Songs whose non-NULL artist id is missing from the artists dimension."""
    return check_foreign_key(songs, ["artist_id"], artists).select("song_id", "artist_id")


def songplay_id_collisions(songplays: DataFrame) -> DataFrame:
    """Songplay keys (NULL one value) held by more than one fact row, with the count."""
    return check_unique(songplays, ["songplay_id"])


def reconcile_fact_rows(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per log file with plays: plays, plays matching a catalogue title, the fact rows
    expected (sum over plays of max(1, matching records)), the fact rows actually
    built from the file, and whether the two agree.

    The expectation comes from per-title record counts and per-(file, title) play
    counts; the actual count from the real fact build, so a join that loses or
    duplicates rows shows up as an unbalanced file.
    """
    records = catalogue.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("records"))
    per_title = star.song_plays(events).groupBy("file_path", "song").agg(F.count(F.lit(1)).alias("n"))
    expected = (
        per_title.join(records, per_title["song"] == records["title"], "left")
        .groupBy("file_path")
        .agg(
            F.sum("n").alias("plays"),
            F.coalesce(F.sum(F.when(F.col("records").isNotNull(), F.col("n"))), F.lit(0)).alias("matched_plays"),
            F.sum(F.col("n") * F.coalesce(F.col("records"), F.lit(1))).alias("expected_rows"),
        )
    )
    actual = (
        star.build_songplays(events, catalogue, keep=("file_path",))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    joined = expected.join(actual, "file_path", "left")
    fact_rows = F.coalesce(F.col("fact_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_path",
        F.col("plays").cast("bigint").alias("plays"),
        F.col("matched_plays").cast("bigint").alias("matched_plays"),
        F.col("expected_rows").cast("bigint").alias("expected_rows"),
        fact_rows.alias("fact_rows"),
        (fact_rows == F.col("expected_rows")).alias("balanced"),
    )
