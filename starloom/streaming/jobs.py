"""Streaming jobs over the staged log and the raw log lines.

Each job reads its input table as a file stream, keeps progress (and any aggregation
state) in a checkpoint folder, and writes to its sink either with Spark's file sink
(exactly-once through the sink's own log) or from ``foreachBatch`` into a partition
named by the batch id, overwritten on replay, so a restarted batch never duplicates
rows. Jobs run with an available-now trigger: they process everything present and
stop; run again, they pick up only files that arrived since.

Windowed jobs emit in append mode: a window (or activity session) is written once,
when the watermark has passed its end and it can no longer change. When the input is
bounded and finished, the windows the watermark has not yet closed are still open;
``final_*`` helpers report them by computing, in batch, only the events that no
emitted window covers, so the full answer is emitted windows plus open ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_timestamp
from starloom.operators.modeling import broadcast_if_small
from starloom.plans import staging, star
from starloom.session import configure_session, new_run_dir
from starloom.sources.tables import committed_subfolders, is_committed, read_table, stream_table

LATENESS = "4 days"
SESSION_GAP = "30 minutes"
SESSION_GAP_MS = 30 * 60 * 1000


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a file stream with the stored schema."""
    return stream_table(spark, data_dir, name, files_per_batch)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_partition(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch as its own partition; a replay of the batch overwrites it."""
    (
        df.withColumn("_batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_batch")
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("_batch")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------------ staging the raw log


def stage_log_lines(lines: DataFrame, paths: list[list[str]], root: str) -> None:
    """Stage a stream of log lines into ``root``/staging_events, quarantining bad
    lines in ``root``/staging_events_rejects, with progress in ``root``/_checkpoint."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = staging.parse_event_lines(batch, paths).persist()
        _batch_partition(staging.stage_events(parsed), batch_id, f"{root}/staging_events")
        _batch_partition(staging.event_rejects(parsed), batch_id, f"{root}/staging_events_rejects")
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/_checkpoint"))


def stream_stage_log_lines(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stage the raw log lines continuously; return the staged rows."""
    configure_session(spark)
    paths = staging.manifest_paths(read_table(spark, data_dir, "path_manifest"))
    root = new_run_dir(spark, "stream_stage")
    stage_log_lines(read_stream(spark, data_dir, "log_lines", files_per_batch), paths, root)
    return _read_batches(spark, f"{root}/staging_events", star.STAGING_EVENTS.schema)


# ------------------------------------------------------------------ the fact


def stream_songplays(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Build songplays from the event stream against the static catalogue and append
    each micro-batch to the fact; return the fact's rows.

    The fact is built per micro-batch in ``foreachBatch``, where the batch is an
    ordinary DataFrame: hot titles of the batch are salted exactly as in the batch
    build, and the batch's rows land in a partition named by its id, which a replay
    overwrites, so every source row is appended once across restarts.
    """
    configure_session(spark)
    root = new_run_dir(spark, "stream_songplays")
    catalogue = read_table(spark, data_dir, "song_catalog")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _batch_partition(star.build_songplays(batch, catalogue), batch_id, f"{root}/songplays")

    events = read_stream(spark, data_dir, "play_log", files_per_batch)
    _run(events.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/_checkpoint"))
    return _read_batches(spark, f"{root}/songplays", star.SONGPLAYS.schema).select(*star.SONGPLAYS_COLUMNS)


# ------------------------------------------------------------------ hourly plays


def _timed_stream_plays(events: DataFrame) -> DataFrame:
    return star.song_plays(events).where(F.col("ts").isNotNull()).withColumn("event_time", epoch_ms_to_timestamp("ts"))


def hourly_plays(events: DataFrame) -> DataFrame:
    """Per UTC clock hour: plays and distinct users, as two chained window
    aggregations (per hour and user, then per hour), since a streaming aggregate
    cannot count distinct values directly."""
    per_user = (
        _timed_stream_plays(events)
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_hour = per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("w")).agg(
        F.sum("n").alias("plays"), F.count("user_id").alias("users")
    )
    return per_hour.select(F.col("w.start").alias("window_start"), "plays", "users")


def _batch_hourly(events: DataFrame) -> DataFrame:
    plays = _timed_stream_plays(events)
    return plays.groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users")
    )


def final_hourly(emitted: DataFrame, events: DataFrame) -> DataFrame:
    """Emitted windows plus the still-open ones, computed from the events whose hour
    no emitted window covers."""
    hour = F.window(epoch_ms_to_timestamp("ts"), "1 hour").start
    open_events = events.withColumn("_hour", hour).join(
        emitted.select(F.col("window_start").alias("_hour")), "_hour", "left_anti"
    )
    return emitted.unionByName(_batch_hourly(open_events.drop("_hour")))


def stream_hourly_plays(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Plays and users per UTC hour from the event stream, windows emitted once closed."""
    configure_session(spark)
    root = new_run_dir(spark, "stream_hourly")
    _run(
        hourly_plays(read_stream(spark, data_dir, "play_log", files_per_batch))
        .writeStream.format("parquet")
        .option("path", f"{root}/hourly")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
    )
    emitted = spark.read.parquet(f"{root}/hourly")
    return final_hourly(emitted, read_table(spark, data_dir, "play_log"))


# ------------------------------------------------------------------ activity sessions


def _session_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "event_time", epoch_ms_to_timestamp("ts")
    )


def activity_sessions(events: DataFrame) -> DataFrame:
    """Each user's events grouped into sessions closed by 30 minutes of silence, exact
    repeated rows counted once. Session end is the last event plus the gap."""
    rows = _session_events(events).withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark()
    sessions = rows.groupBy("user_id", F.session_window("event_time", SESSION_GAP).alias("s")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("page") == "NextSong", True)).alias("plays")
    )
    return sessions.select(
        "user_id",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "events",
        "plays",
    )


def batch_sessions(events: DataFrame) -> DataFrame:
    """The same sessions computed in batch: a gap over 30 minutes between consecutive
    distinct events of a user starts a new session.

    Events are first handled per (user, UTC hour), so no task holds more than one hour
    of one user: inside an hour, an event starts a session when it follows the hour's
    previous event by more than the gap. The first event of an hour is a start only if
    it is more than the gap after the user's last event of an earlier hour, found from
    one summary row per active hour. Each event then belongs to the latest start at or
    before it: within its hour if there is one, else the start carried in from earlier
    hours (again from the hour summaries).
    """
    from pyspark.sql import Window

    rows = (
        _session_events(events)
        .drop("event_time")
        .distinct()
        .select("user_id", "ts", "page")
        .withColumn("_hour", F.floor(F.col("ts") / F.lit(3_600_000)))
    )
    in_hour = Window.partitionBy("user_id", "_hour").orderBy("ts")
    local = rows.withColumn("_gap", F.col("ts") - F.lag("ts").over(in_hour))

    hours = rows.groupBy("user_id", "_hour").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    by_hour = Window.partitionBy("user_id").orderBy("_hour")
    hours = hours.withColumn("_prev_last", F.lag("_last").over(by_hour))
    hours = hours.withColumn(
        "_first_starts", F.col("_prev_last").isNull() | (F.col("_first") - F.col("_prev_last") > SESSION_GAP_MS)
    )

    marked = local.join(hours.select("user_id", "_hour", "_first", "_first_starts"), ["user_id", "_hour"], "inner")
    # Decided by timestamps only, so events sharing an instant always agree.
    is_start = ((F.col("ts") == F.col("_first")) & F.col("_first_starts")) | (F.col("_gap") > SESSION_GAP_MS)
    marked = marked.withColumn("_start_ts", F.when(is_start, F.col("ts")))
    # A range frame makes events with the same timestamp peers of each other.
    upto = in_hour.rangeBetween(Window.unboundedPreceding, 0)
    marked = marked.withColumn("_local_start", F.max("_start_ts").over(upto))

    # Start of the session still open when each hour begins: the latest start of any
    # earlier hour (per hour, its latest start), carried forward over the hour summaries.
    last_start = marked.groupBy("user_id", "_hour").agg(F.max("_start_ts").alias("_hour_last_start"))
    carried = last_start.withColumn(
        "_carried", F.max("_hour_last_start").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    ).select("user_id", "_hour", "_carried")
    placed = marked.join(carried, ["user_id", "_hour"], "inner").withColumn(
        "_session", F.coalesce(F.col("_local_start"), F.col("_carried"))
    )
    return placed.groupBy("user_id", "_session").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("session_start"),
        (epoch_ms_to_timestamp(F.max("ts")) + F.expr("INTERVAL 30 MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", True)).alias("plays"),
    ).drop("_session")


def final_sessions(emitted: DataFrame, events: DataFrame) -> DataFrame:
    """Emitted sessions plus the open ones. Sessions of a user are disjoint and close
    in time order, so the events not yet in an emitted session are those after the
    last emitted session's last event; only they are sessionized in batch."""
    cutoff = emitted.groupBy("user_id").agg(
        (F.unix_millis(F.max("session_end")) - F.lit(SESSION_GAP_MS)).alias("_done_ms")
    )
    # One row per user: broadcast when measured small, so events are not shuffled by user.
    rest = events.join(broadcast_if_small(cutoff, max_bytes=128 * 1024 * 1024), "user_id", "left").where(
        F.col("_done_ms").isNull() | (F.col("ts") > F.col("_done_ms"))
    )
    return emitted.unionByName(batch_sessions(rest.drop("_done_ms")))


def stream_session_windows(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Activity sessions per user from the event stream, each emitted once closed."""
    configure_session(spark)
    root = new_run_dir(spark, "stream_sessions")
    _run(
        activity_sessions(read_stream(spark, data_dir, "play_log", files_per_batch))
        .writeStream.format("parquet")
        .option("path", f"{root}/sessions")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .outputMode("append")
    )
    emitted = spark.read.parquet(f"{root}/sessions")
    return final_sessions(emitted, read_table(spark, data_dir, "play_log"))


# ------------------------------------------------------------------ users state


def current_users(events: DataFrame) -> DataFrame:
    """Running latest state per user (latest ts, NULL latest; ties to the greatest
    values), as a streaming aggregate whose state lives in the checkpoint."""
    return star.build_users(events)


USER_INDEX = "bucket int, version long, buckets int"


def _newest_versions(spark: SparkSession, root: str, before: int | None = None) -> tuple[dict[int, int], int | None]:
    """The newest version of each bucket of the users table, and the table's number of buckets.

    Every batch writes a full index of at most one row per bucket, so a batch reads that of the
    batch before it. Folders are listed only where there is none, or to find the last one.
    """
    index = f"{root}/users_index"
    last = None if before is None else f"v={before - 1:012d}"
    if last is None or not is_committed(spark, f"{index}/{last}"):
        earlier = [name for name in committed_subfolders(spark, index, "v=") if before is None or int(name[2:]) < before]
        if not earlier:
            return {}, None
        last = earlier[-1]
    rows = spark.read.schema(USER_INDEX).parquet(f"{index}/{last}").collect()
    return {r["bucket"]: r["version"] for r in rows}, rows[0]["buckets"] if rows else None


def _bucket_paths(root: str, versions: dict[int, int]) -> list[str]:
    return [f"{root}/users/v={v:012d}/bucket={b}" for b, v in sorted(versions.items())]


def upsert_users(updates: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch of updated users into the users table.

    The table is kept in hash buckets of user id, each bucket in versions. A batch reads
    only the newest versions of the buckets its updates fall in, replaces the updated
    users there, and writes those buckets as version ``batch_id`` (a replayed batch
    rewrites the same version). Buckets the batch does not touch are neither read nor
    written, so a batch costs in proportion to the buckets it touches. The first users
    fix the number of buckets, as many as there are shuffle partitions. A version counts
    once the index written after it names it.
    """
    spark = updates.sparkSession
    versions, buckets = _newest_versions(spark, root, before=batch_id)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    updates = updates.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")).persist()
    touched = [r[0] for r in updates.select("bucket").distinct().collect()]
    paths = _bucket_paths(root, {b: versions[b] for b in touched if b in versions})
    merged = updates
    if paths:
        previous = spark.read.option("basePath", f"{root}/users").parquet(*paths).drop("v")
        kept = previous.join(updates.select("user_id"), "user_id", "left_anti")
        merged = kept.unionByName(updates)
    (
        merged.select(*star.USERS.columns, "bucket")
        .repartition("bucket")
        .write.mode("overwrite")
        .partitionBy("bucket")
        .parquet(f"{root}/users/v={batch_id:012d}")
    )
    updates.unpersist()
    versions |= dict.fromkeys(touched, batch_id)
    index = spark.createDataFrame([(b, v, buckets) for b, v in versions.items()], USER_INDEX)
    index.coalesce(1).write.mode("overwrite").parquet(f"{root}/users_index/v={batch_id:012d}")


def current_users_table(spark: SparkSession, root: str) -> DataFrame:
    """The users table as of the newest committed version of every bucket."""
    paths = _bucket_paths(root, _newest_versions(spark, root)[0])
    if not paths:
        return spark.createDataFrame([], star.USERS.schema)
    return spark.read.option("basePath", f"{root}/users").parquet(*paths).select(*star.USERS.columns)


def stream_user_state(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the users dimension current from the event stream; return its final state."""
    configure_session(spark)
    root = new_run_dir(spark, "stream_users")
    users = current_users(read_stream(spark, data_dir, "play_log", files_per_batch))
    _run(
        users.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: upsert_users(df, bid, root))
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    return current_users_table(spark, root)

