"""The ten key checks of the star, kept current while it grows from the event stream.

Spark's own streaming state counts the fact rows of every key. What a batch changed is
folded into a report of ten rows, stored per batch, so that each report needs only the one
before it, the keys the batch touched, and the keys already known to be repeated. A batch
that runs again after a failure writes the same partition again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_timestamp, surrogate_key
from starloom.operators.keys import key_check_report
from starloom.plans import star
from starloom.session import configure_session, new_run_dir
from starloom.sources.tables import committed_subfolders, read_table, stream_table

UNIQUE, NOT_NULL = "id uniqueness", "id not null"
REPORT = "table_name string, check string, violations bigint, passed boolean, first_batch bigint"
#: Copies of the catalogue over which the plays of one title, or of none, are spread.
SPREAD = 8


def growing_keys(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Running number of rows per ``table_name, key`` for the keys that can break a check.

    These are the fact's keys, and NULL in the time dimension. Users and time hold each key
    once, as they are grouped by it, and users without an id aren't taken in.
    """
    plays = star.song_plays(events).select(
        "user_id", "song", epoch_ms_to_timestamp("ts").alias("start_time"), F.pmod(F.xxhash64("user_id", "session_id", "ts"), F.lit(SPREAD)).alias("_part")
    )
    parts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    songs = catalogue.select("title", "song_id", parts.alias("_copy"))
    fact = plays.join(songs, (plays["song"] == songs["title"]) & (plays["_part"] == songs["_copy"]), "left")
    of_fact = F.struct(F.lit("songplays").alias("table_name"), surrogate_key("user_id", "song_id", "start_time").alias("key"))
    of_time = F.struct(F.lit("time").alias("table_name"), F.lit(None).cast("string").alias("key"))
    keys = F.when(F.col("start_time").isNull(), F.array(of_fact, of_time)).otherwise(F.array(of_fact))
    return fact.select(F.explode(keys).alias("k")).groupBy("k.table_name", "k.key").agg(F.count(F.lit(1)).alias("rows"))


class KeyCheckReport:
    """The report under ``root`` and how a batch of changed keys updates it."""

    def __init__(self, spark: SparkSession, catalogue: DataFrame, root: str):
        self.spark, self.catalogue, self.root = spark, catalogue, root

    def first(self) -> dict[tuple[str, str], tuple[int, int | None]]:
        """Violations before any event: songs and artists are complete from the start."""
        tables = [("songs", star.build_songs(self.catalogue), "song_id"), ("artists", star.build_artists(self.catalogue), "artist_id")]
        found = {(spec.name, check): (0, None) for spec in (star.SONGPLAYS, star.USERS, star.SONGS, star.ARTISTS, star.TIME) for check in (UNIQUE, NOT_NULL)}
        for r in key_check_report(tables).collect():
            found[r["table_name"], r["check"]] = (r["violations"], None if r["passed"] else 0)
        return found

    def _stored(self, batch: int) -> dict[tuple[str, str], tuple[int, int | None]]:
        rows = self.spark.read.schema(REPORT).parquet(f"{self.root}/report/batch={batch}").collect()
        return {(r["table_name"], r["check"]): (r["violations"], r["first_batch"]) for r in rows}

    def update(self, changed: DataFrame, batch: int) -> None:
        """Fold one batch of ``growing_keys`` into the report."""
        report = self._stored(batch - 1) if batch else self.first()
        changed = changed.persist()
        repeated = changed.where("table_name = 'songplays' AND rows > 1").select("key")
        if batch:
            earlier = [f"{self.root}/repeated/batch={b}" for b in range(batch)]
            known = self.spark.read.schema("key string").parquet(*earlier)
            repeated = repeated.join(known, repeated["key"].eqNullSafe(known["key"]), "left_anti")
        folder = f"{self.root}/repeated/batch={batch}"
        repeated.write.mode("overwrite").parquet(folder)
        fresh = {("songplays", UNIQUE): report["songplays", UNIQUE][0] + self.spark.read.schema("key string").parquet(folder).count()}
        for r in changed.where("key IS NULL").collect():  # two rows at most
            # The time dimension holds NULL once, however many plays have no time.
            fresh[r["table_name"], NOT_NULL] = 1 if r["table_name"] == "time" else r["rows"]
        changed.unpersist()
        for check, violations in fresh.items():
            first = report[check][1]
            report[check] = violations, batch if violations and first is None else first
        self._rows(report).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/report/batch={batch}")

    def _rows(self, report: dict[tuple[str, str], tuple[int, int | None]]) -> DataFrame:
        return self.spark.createDataFrame([(*check, n, n == 0, first) for check, (n, first) in report.items()], REPORT)

    def newest(self) -> DataFrame:
        """The report after the last finished batch, or before any event."""
        batches = [int(name.removeprefix("batch=")) for name in committed_subfolders(self.spark, f"{self.root}/report", "batch=")]
        return self._rows(self._stored(max(batches)) if batches else self.first())


def follow_key_checks(events: DataFrame, catalogue: DataFrame, root: str) -> DataFrame:
    """Read all events the stream holds now and return the report after them.

    Progress, counts and reports are kept under ``root``: called again with the same folder,
    it goes on with the events that arrived since.
    """
    report = KeyCheckReport(events.sparkSession, catalogue, root)
    query = (
        growing_keys(events, catalogue)
        .writeStream.outputMode("update")
        .foreachBatch(report.update)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return report.newest()


def stream_quality_checks(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ten key checks after the whole event stream, and the batch that first broke each."""
    configure_session(spark)
    catalogue = read_table(spark, data_dir, "song_catalog")
    return follow_key_checks(stream_table(spark, data_dir, "play_log", files_per_batch), catalogue, new_run_dir(spark, "stream_checks"))
