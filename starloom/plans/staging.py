"""Staging the raw music JSON: event log lines through a path manifest, song files by
key name, each with a quarantine of rejected texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.storage import flat_schema
from starloom.sources.jsontext import parse_records, path_keys, rejected_texts, staged_rows

EVENT_COLUMNS = flat_schema(
    "artist string, auth string, first_name string, gender string, item_in_session int, "
    "last_name string, length double, level string, location string, method string, page string, "
    "registration double, session_id int, song string, status int, ts bigint, user_agent string, user_id int"
)
SONG_COLUMNS = flat_schema(
    "num_songs int, artist_id string, artist_latitude string, artist_longitude string, "
    "artist_location string, artist_name string, song_id string, title string, duration double, year int"
)
# Declared column rule of the event staging table: gender holds at most one character.
EVENT_MAX_LENGTH = {"gender": 1}


def manifest_paths(manifest: DataFrame, expected: int = len(EVENT_COLUMNS.fields)) -> list[list[str]]:
    """The manifest's JSON paths in position order, as key lists.

    The manifest is configuration (one row per staging column), so it is counted first
    and fetched only when it has exactly one path per column; any other length fails
    before a single log line is read.
    """
    count = manifest.count()
    if count != expected:
        raise ValueError(f"manifest has {count} paths; the staging table has {expected} columns")
    rows = manifest.orderBy("position").select("position", "json_path").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(1, expected + 1)):
        raise ValueError(f"manifest positions must be 1..{expected}, got {positions}")
    return [path_keys(r["json_path"]) for r in rows]


def parse_event_lines(lines: DataFrame, paths: list[list[str]]) -> DataFrame:
    """Every record of every log line, typed and checked (see ``parse_records``)."""
    return parse_records(lines, "line", EVENT_COLUMNS, paths, keep=["file_path", "line_no"], max_length=EVENT_MAX_LENGTH)


def stage_events(parsed: DataFrame) -> DataFrame:
    """Staged event rows: the 18 staging columns, then ``file_path`` and ``line_no``."""
    return staged_rows(parsed, EVENT_COLUMNS, keep=["file_path", "line_no"])


def event_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined log lines: ``file_path, line_no, reason, line``."""
    return rejected_texts(parsed, "line", keep=["file_path", "line_no"])


def parse_song_files(files: DataFrame) -> DataFrame:
    """Every record of every song file, typed and checked; keys match column names exactly."""
    paths = [[f.name] for f in SONG_COLUMNS.fields]
    return parse_records(files, "body", SONG_COLUMNS, paths, keep=["file_path"])


def stage_songs(parsed: DataFrame) -> DataFrame:
    """Staged song rows: the 10 staging columns, then ``file_path``."""
    return staged_rows(parsed, SONG_COLUMNS, keep=["file_path"])


def song_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined song files: ``file_path, reason, body``."""
    return rejected_texts(parsed, "body", keep=["file_path"])


def with_lineage(df: DataFrame, spec) -> DataFrame:
    """``df`` shaped to a staging spec by name; lineage columns it lacks are NULL."""
    cols = []
    for field in spec.schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


__all__ = [
    "EVENT_COLUMNS",
    "SONG_COLUMNS",
    "event_rejects",
    "parse_event_lines",
    "parse_song_files",
    "manifest_paths",
    "song_rejects",
    "stage_events",
    "stage_songs",
    "with_lineage",
]
