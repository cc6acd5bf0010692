"""Incremental loads: staging file by file with restarts, appending the fact for new
files only, and merging new users and songs into existing dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.ledger import FileLedger
from starloom.operators.modeling import latest_per_key
from starloom.plans import star, staging


class ResumableEventLoad:
    """Stage raw log lines file by file: each file's parsed lines are committed in
    full or not at all, so a stopped load restarted any number of times stages every
    file exactly once. Parsed lines are stored once; staged rows and the quarantine
    are read from them."""

    def __init__(self, spark, location: str, paths: list[list[str]]):
        self.ledger = FileLedger(spark, location, outputs=("lines",))
        self.paths = paths

    def _parse(self, lines: DataFrame) -> dict[str, DataFrame]:
        return {"lines": staging.parse_event_lines(lines, self.paths)}

    def run(self, lines: DataFrame, batches: int = 4, stop_after: int | None = None) -> int:
        return self.ledger.load(lines, self._parse, batches=batches, stop_after=stop_after)

    def staged(self) -> DataFrame:
        return staging.stage_events(self.ledger.read("lines"))

    def rejects(self) -> DataFrame:
        return staging.event_rejects(self.ledger.read("lines"))

    def file_status(self) -> DataFrame:
        """Per committed log file: its batch, records staged, and lines quarantined as
        malformed or with bad values. One aggregate over the stored parsed records,
        joined to the ledger's one row per file."""
        rejects = self.rejects().groupBy("file_path").agg(
            F.count(F.when(F.col("reason") == "malformed", True)).alias("malformed_lines"),
            F.count(F.when(F.col("reason") == "bad_value", True)).alias("bad_value_lines"),
        )
        staged = self.staged().groupBy("file_path").agg(F.count(F.lit(1)).alias("staged_records"))
        files = self.ledger.ledger().select("file_path", "batch_id")
        report = files.join(staged, "file_path", "left").join(rejects, "file_path", "left")
        return report.select(
            "file_path",
            "batch_id",
            F.coalesce("staged_records", F.lit(0)).cast("bigint").alias("staged_records"),
            F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
            F.coalesce("bad_value_lines", F.lit(0)).cast("bigint").alias("bad_value_lines"),
        )


class FileIncrementalFact:
    """Append songplays for log files not seen before. Rows of one file are built
    against the whole catalogue and committed with the file, so reruns add nothing."""

    def __init__(self, spark, location: str):
        self.ledger = FileLedger(spark, location, outputs=("songplays",))

    def run(self, events: DataFrame, catalogue: DataFrame, batches: int = 4, stop_after: int | None = None) -> int:
        def build(part: DataFrame) -> dict[str, DataFrame]:
            return {"songplays": star.build_songplays(part, catalogue, keep=("file_path",))}

        return self.ledger.load(events, build, batches=batches, stop_after=stop_after)

    def rows(self) -> DataFrame:
        return self.ledger.read("songplays").select(*star.SONGPLAYS_COLUMNS, "file_path")


def merge_users(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Users from the log replace or join the existing dimension; users only in the
    dimension keep one row (the greatest values, NULL greatest). Ids compare as text."""
    values = list(star.USER_VALUES)
    from_log = star.build_users(events)
    kept = latest_per_key(existing.where(F.col("user_id").isNotNull()), ["user_id"], [], values)
    only_existing = kept.join(from_log.select("user_id"), "user_id", "left_anti")
    return from_log.unionByName(only_existing.select("user_id", *values))


def merge_songs(catalogue: DataFrame, new_records: DataFrame) -> DataFrame:
    """One row per non-NULL song id: new records win (the one from the greatest file
    path when several share an id); otherwise the catalogue record with the greatest
    (year, duration, title, artist_id), NULL lowest."""
    cols = ["title", "artist_id", "year", "duration"]
    fresh = (
        new_records.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.max(F.struct("file_path", *cols)).alias("_pick"))
        .select("song_id", *[F.col(f"_pick.{c}").alias(c) for c in cols])
    )
    old = (
        catalogue.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.max(F.struct("year", "duration", "title", "artist_id")).alias("_pick"))
        .select("song_id", *[F.col(f"_pick.{c}").alias(c) for c in cols])
    )
    merged = fresh.unionByName(old.join(fresh.select("song_id"), "song_id", "left_anti"))
    return merged.select("song_id", "title", "artist_id", "year", "duration")


__all__ = ["FileIncrementalFact", "ResumableEventLoad", "merge_songs", "merge_users"]
