"""The whole load: stage the inputs, then fill the star from the staged tables.

Staging is written once, so the raw input is parsed once and the five builds read
columnar Parquet. ``songplays`` is written before ``time``, which is derived from the
stored fact, so the time dimension is never built from an empty fact. Writes replace
earlier contents by default; ``mode='append'`` accumulates as repeated plain inserts
would (a second append run re-inserts everything built from the doubled staging).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from starloom.operators.storage import Warehouse
from starloom.plans import staging, star
from starloom.plans.staging import with_lineage
from starloom.sources.files import read_text_files, read_text_lines

STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]
REPORT_ORDER = ["staging_events", "staging_songs", *STAR_ORDER]


def prepare(wh: Warehouse) -> None:
    """Create every table that does not exist yet (existing rows are kept)."""
    for spec in star.ALL_SPECS:
        wh.create(spec)


def reset(wh: Warehouse) -> None:
    """Drop all seven tables, then recreate them empty."""
    wh.reset(star.ALL_SPECS)


def load_staging(wh: Warehouse, events: DataFrame, catalogue: DataFrame, mode: str = "overwrite") -> None:
    """Write the staged events and catalogue, matched to the staging columns by name
    (lineage columns the input lacks are NULL)."""
    wh.insert(with_lineage(events, star.STAGING_EVENTS), "staging_events", mode)
    wh.insert(with_lineage(catalogue, star.STAGING_SONGS), "staging_songs", mode)


def fill_star(wh: Warehouse, mode: str = "overwrite") -> None:
    """Build the five star tables from the staged tables and write them."""
    write_star(wh, wh.table("staging_events"), wh.table("staging_songs"), mode)


def write_star(wh: Warehouse, events: DataFrame, catalogue: DataFrame, mode: str = "overwrite") -> None:
    """Build the five star tables and write them, fact before time."""
    wh.insert(star.build_songplays(events, catalogue), "songplays", mode)
    wh.insert(star.build_users(events), "users", mode)
    wh.insert(star.build_songs(catalogue), "songs", mode)
    wh.insert(star.build_artists(catalogue), "artists", mode)
    wh.insert(star.build_time(wh.table("songplays")), "time", mode)


def row_counts(wh: Warehouse, tables: list[str] = REPORT_ORDER) -> DataFrame:
    """``table_name, row_count`` for the given tables, counted by the executors."""
    return reduce(DataFrame.unionByName, [wh.row_count(t) for t in tables])


def run_etl(wh: Warehouse, events: DataFrame, catalogue: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Stage both inputs, fill the star, and report each table's row count."""
    prepare(wh)
    load_staging(wh, events, catalogue, mode)
    fill_star(wh, mode)
    return row_counts(wh)


def load_raw_staging(
    wh: Warehouse,
    log_uri: str,
    manifest: DataFrame,
    song_uri: str,
    mode: str = "overwrite",
) -> None:
    """Stage raw JSON from two prefixes: every log file under ``log_uri`` through the
    path manifest, every song file under ``song_uri`` by key name. Bad lines and files
    go to ``staging_events_rejects`` and ``staging_songs_rejects``. The manifest is
    checked before any file is read."""
    paths = staging.manifest_paths(manifest)
    stage_texts(wh, read_text_lines(wh.spark, log_uri), paths, read_text_files(wh.spark, song_uri), mode)


def stage_texts(wh: Warehouse, lines: DataFrame, paths: list[list[str]], files: DataFrame, mode: str = "overwrite") -> None:
    """Stage log lines through the manifest's ``paths`` and song files by key name; bad
    lines and files go to the two quarantine tables. Each text is parsed once."""
    parsed_events = staging.parse_event_lines(lines, paths)
    wh.save(parsed_events, "staging_events_parsed")
    parsed_events = wh.table("staging_events_parsed")
    parsed_songs = staging.parse_song_files(files)
    wh.save(parsed_songs, "staging_songs_parsed")
    parsed_songs = wh.table("staging_songs_parsed")
    wh.insert(staging.stage_events(parsed_events), "staging_events", mode)
    wh.insert(staging.stage_songs(parsed_songs), "staging_songs", mode)
    wh.save(staging.event_rejects(parsed_events), "staging_events_rejects", mode)
    wh.save(staging.song_rejects(parsed_songs), "staging_songs_rejects", mode)


def run_raw_etl(
    wh: Warehouse,
    log_uri: str,
    manifest: DataFrame,
    song_uri: str,
    mode: str = "overwrite",
) -> DataFrame:
    """The whole load from raw JSON: stage both prefixes, fill the star, report counts."""
    prepare(wh)
    load_raw_staging(wh, log_uri, manifest, song_uri, mode)
    fill_star(wh, mode)
    return row_counts(wh)
