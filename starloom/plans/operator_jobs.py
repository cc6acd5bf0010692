"""One job per library operator, each run over the given tables so that every
building block of the star can be exercised and checked on its own.

Each job takes a session and the folder holding the tables and returns a DataFrame.
Jobs that touch storage use a fresh warehouse in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import calendar_parts, surrogate_key, timestamp_text
from starloom.functions import epoch_ms_to_timestamp as millis_to_timestamp
from starloom.operators import layout
from starloom.operators.modeling import (
    broadcast_dimension_join as broadcast_join_op,
    group_max as group_max_op,
    latest_per_key as latest_per_key_op,
    left_lookup_join as left_lookup_join_op,
    row_number_desc as row_number_desc_op,
)
from starloom.operators.quality import check_foreign_key as check_foreign_key_op
from starloom.operators.quality import check_not_null as check_not_null_op
from starloom.operators.quality import check_unique as check_unique_op
from starloom.operators.quality import count_rows as count_rows_op
from starloom.operators.storage import Warehouse, conform
from starloom.plans import etl, staging, star
from starloom.session import configure_session, new_run_dir
from starloom.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "play_log")


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "song_catalog")


def _staging_columns(events: DataFrame) -> DataFrame:
    return events.select(*[f.name for f in staging.EVENT_COLUMNS.fields])


# ------------------------------------------------------------------ sources and storage


def load_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines typed through the path manifest (the i-th path fills the i-th
    column); bad lines are left out."""
    configure_session(spark)
    paths = staging.manifest_paths(read_table(spark, data_dir, "path_manifest"))
    return staging.stage_events(staging.parse_event_lines(read_table(spark, data_dir, "log_lines"), paths))


def load_json_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw song files typed by key name; bad files are left out."""
    configure_session(spark)
    return staging.stage_songs(staging.parse_song_files(read_table(spark, data_dir, "song_files")))


def coerce_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every well-formed log line with its values converted to the
    staging types, and ``values_ok`` telling whether every value converted."""
    configure_session(spark)
    paths = staging.manifest_paths(read_table(spark, data_dir, "path_manifest"))
    records = staging.parse_event_lines(read_table(spark, data_dir, "log_lines"), paths)
    return records.where(F.col("_well_formed") & (F.col("_records") > 0)).select(
        *[f.name for f in staging.EVENT_COLUMNS.fields], "file_path", "line_no", F.col("_good").alias("values_ok")
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged events stored as a catalog table and scanned back."""
    events = _log(spark, data_dir)
    wh = Warehouse.for_run(spark, "scan_table")
    wh.create(star.STAGING_EVENTS)
    wh.insert(staging.with_lineage(events, star.STAGING_EVENTS), "staging_events", mode="overwrite")
    return wh.table("staging_events")


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the seven tables, fill staging, then create them again: creating an
    existing table changes nothing. Reports each table's row count afterwards."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    wh = Warehouse.for_run(spark, "create_table")
    etl.prepare(wh)
    etl.load_staging(wh, events, catalogue)
    etl.prepare(wh)
    return etl.row_counts(wh)


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill staging, drop the staging tables (twice: dropping an absent table does
    nothing), and report each table's rows before the drop and whether it still exists."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    wh = Warehouse.for_run(spark, "drop_table")
    etl.prepare(wh)
    etl.load_staging(wh, events, catalogue)
    before = {name: wh.table(name).count() for name in ["staging_events", "staging_songs"]}
    for _ in range(2):
        for name in before:
            wh.drop(name)
    rows = [(name, n, wh.exists(name)) for name, n in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, exists_after boolean")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue columns under other names, inserted by position into songs."""
    catalogue = _catalogue(spark, data_dir)
    wh = Warehouse.for_run(spark, "insert_select")
    wh.create(star.SONGS)
    renamed = catalogue.select(
        F.col("song_id").alias("a"), F.col("title").alias("b"), F.col("artist_id").alias("c"),
        F.col("year").alias("d"), F.col("duration").alias("e"),
    )
    wh.insert(renamed, "songs", mode="overwrite")
    return wh.table("songs")


def reset_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole load, then drop and recreate all seven tables: every table exists
    again, empty. Reports rows before and after the reset."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    wh = Warehouse.for_run(spark, "reset_schema")
    before = {r.table_name: r.row_count for r in etl.run_etl(wh, events, catalogue).collect()}
    etl.reset(wh)
    after = etl.row_counts(wh)
    return after.select(
        "table_name",
        F.create_map(*[x for name, n in before.items() for x in (F.lit(name), F.lit(n))])[F.col("table_name")]
        .cast("bigint")
        .alias("rows_before"),
        F.col("row_count").alias("rows_after"),
    )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged events and catalogue into the staging tables; report counts."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    wh = Warehouse.for_run(spark, "load_staging")
    etl.prepare(wh)
    etl.load_staging(wh, events, catalogue)
    return etl.row_counts(wh, ["staging_events", "staging_songs"])


# ------------------------------------------------------------------ projections and filters


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five catalogue columns, selected, reordered and renamed as the songs table has them."""
    return star.build_songs(_catalogue(spark, data_dir))


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged event with its UTC start time added after the other columns."""
    events = _staging_columns(_log(spark, data_dir))
    return events.withColumn("start_time", millis_to_timestamp("ts"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song plays: events whose page equals 'NextSong' (NULL pages dropped)."""
    return star.song_plays(_staging_columns(_log(spark, data_dir)))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of identified users (user id not NULL)."""
    return _staging_columns(_log(spark, data_dir)).where(F.col("user_id").isNotNull())


def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with no user id (logged-out and guest events)."""
    return _staging_columns(_log(spark, data_dir)).where(F.col("user_id").isNull())


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays fact written as a chain of named steps: plays, start time, title
    lookup, key. Catalyst inlines the chain into one plan."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    songs = catalogue.select(F.col("title").alias("_title"), "song_id", "artist_id")

    def only_plays(df: DataFrame) -> DataFrame:
        return star.song_plays(df)

    def with_start_time(df: DataFrame) -> DataFrame:
        return df.withColumn("start_time", millis_to_timestamp("ts"))

    def joined(df: DataFrame) -> DataFrame:
        return left_lookup_join_op(df, songs, [("song", "_title")])

    def keyed(df: DataFrame) -> DataFrame:
        return df.select(
            surrogate_key(F.col("user_id").cast("string"), "song_id", "start_time").alias("songplay_id"),
            "start_time",
            F.col("user_id").cast("string").alias("user_id"),
            "level",
            "song_id",
            "artist_id",
            F.col("session_id").cast("string").alias("session_id"),
            "location",
            "user_agent",
        )

    return events.transform(only_plays).transform(with_start_time).transform(joined).transform(keyed)


def assignment_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play rows in the event's own types (integer ids, timestamp) converted by position
    to the songplays table's types (text ids)."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    plays = star.song_plays(events).withColumn("start_time", millis_to_timestamp("ts"))
    raw = left_lookup_join_op(plays, catalogue.select(F.col("title").alias("_t"), "song_id", "artist_id"), [("song", "_t")])
    positional = raw.select(
        surrogate_key(F.col("user_id").cast("string"), "song_id", "start_time"),
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
    )
    return conform(positional, star.SONGPLAYS)


# ------------------------------------------------------------------ joins, aggregates, windows


def left_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with the id and artist of every catalogue record of the same title;
    unmatched plays once with NULLs."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    plays = star.song_plays(_staging_columns(events))
    return left_lookup_join_op(plays, catalogue.select(F.col("title").alias("_title"), "song_id", "artist_id"), [("song", "_title")]).drop("_title")


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist id, the maximum of each artist attribute taken separately."""
    return group_max_op(
        _catalogue(spark, data_dir),
        ["artist_id"],
        {"name": "artist_name", "location": "artist_location", "latitude": "artist_latitude", "longitude": "artist_longitude"},
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue records per title (NULL one group)."""
    return _catalogue(spark, data_dir).groupBy("title").count()


def having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by more than one catalogue record, with their count."""
    return _catalogue(spark, data_dir).groupBy("title").count().where(F.col("count") > 1)


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many titles are held by more than one record, counted by the executors."""
    return count_rows_op(check_unique_op(_catalogue(spark, data_dir), ["title"]))


def row_number_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified user's events numbered from newest to oldest (NULL ts first,
    ties by names and level), balanced even for a user with most of the events."""
    events = _staging_columns(_log(spark, data_dir))
    return row_number_desc_op(events, "user_id", "ts", tiebreak=["first_name", "last_name", "gender", "level"])


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each identified user's latest event (NULL ts latest, ties to the greatest values)."""
    events = _staging_columns(_log(spark, data_dir))
    values = [c for c in events.columns if c != "user_id"]
    return latest_per_key_op(events, ["user_id"], ["ts"], ["first_name", "last_name", "gender", "level"] + [
        v for v in values if v not in ("first_name", "last_name", "gender", "level")
    ])


# ------------------------------------------------------------------ scalar functions


def _instants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir).select("ts", millis_to_timestamp("ts").alias("start_time"))


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's epoch milliseconds as a UTC timestamp, milliseconds kept."""
    return _instants(spark, data_dir)


def _part(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    instants = _instants(spark, data_dir)
    parts = dict(zip(["hour", "day", "week", "month", "year", "weekday"], calendar_parts("start_time")))
    return instants.select("ts", "start_time", parts[name])


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour 0-23 of each event in UTC."""
    return _part(spark, data_dir, "hour")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month of each event in UTC."""
    return _part(spark, data_dir, "day")


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-8601 week of each event in UTC."""
    return _part(spark, data_dir, "week")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of each event in UTC."""
    return _part(spark, data_dir, "month")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year of each event in UTC."""
    return _part(spark, data_dir, "year")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each event in UTC as text, '0' for Sunday."""
    return _part(spark, data_dir, "weekday")


def cast_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's user id and start time rendered as text."""
    instants = _log(spark, data_dir).select("user_id", millis_to_timestamp("ts").alias("start_time"))
    return instants.select(F.col("user_id").cast("string").alias("user_id_text"), timestamp_text("start_time").alias("start_time_text"))


def coalesce_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's song title with NULL replaced by the empty string."""
    return _log(spark, data_dir).select("song", F.coalesce(F.col("song"), F.lit("")).alias("song_or_empty"))


def _key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cte_chain(spark, data_dir).select("user_id", "song_id", "start_time")


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text the songplay key hashes: user id, song id and start time joined."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["user_id", "song_id", "start_time"]]
    return _key_parts(spark, data_dir).select(F.concat(*parts).alias("key_text"))


def md5_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key text and its MD5 digest as 32 lowercase hex characters."""
    text = concat_text(spark, data_dir)
    return text.select("key_text", F.md5("key_text").alias("digest"))


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songplays key of every fact row with the parts it is made of."""
    return _key_parts(spark, data_dir).select(
        surrogate_key("user_id", "song_id", "start_time").alias("songplay_id"), "user_id", "song_id", "start_time"
    )


# ------------------------------------------------------------------ checks and layout


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles held by more than one record, with the count: the join key's
    uniqueness check."""
    return check_unique_op(_catalogue(spark, data_dir), ["title"])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with no song id (plays that matched no catalogue title)."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    return check_not_null_op(star.build_songplays(events, catalogue), "song_id")


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose user is not among the users currently on the paid level: the
    foreign-key check against a filtered parent."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    paid = star.build_users(events).where(F.col("level") == "paid")
    return check_foreign_key_op(star.build_songplays(events, catalogue), ["user_id"], paid).select(
        "songplay_id", "user_id", "level"
    )


def write_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """The songs dimension stored in buckets on song_id; returns the stored table."""
    songs = conform(star.build_songs(_catalogue(spark, data_dir)), star.SONGS)
    return layout.write_bucketed(songs, Warehouse.for_run(spark, "songs_bucketed"), "songs", "song_id", buckets)


def write_sorted(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """The users dimension stored sorted on user_id; reports rows and sortedness."""
    users = conform(star.build_users(_log(spark, data_dir)), star.USERS)
    path = f"{new_run_dir(spark, 'users_sorted')}/users"
    layout.write_sorted(users, path, ["user_id"], files=files)
    return layout.sorted_report(spark.read.parquet(path), "user_id")


def write_interleaved(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """The songs dimension stored Z-ordered on artist_id and song_id; returns the rows."""
    songs = conform(star.build_songs(_catalogue(spark, data_dir)), star.SONGS)
    path = f"{new_run_dir(spark, 'songs_interleaved')}/songs"
    songs.write.parquet(f"{path}-built")
    songs = spark.read.schema(songs.schema).parquet(f"{path}-built")
    layout.write_interleaved(songs, path, star.SONGS.cluster_keys, files=files)
    return spark.read.parquet(path)


def broadcast_dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its user's names, joining the users dimension by broadcast
    when its measured size allows, so the fact is not shuffled."""
    events, catalogue = _log(spark, data_dir), _catalogue(spark, data_dir)
    users = star.build_users(events).select(F.col("user_id").alias("u_id"), "first_name", "last_name")
    joined = broadcast_join_op(star.build_songplays(events, catalogue), users, [("user_id", "u_id")])
    return joined.select("songplay_id", "user_id", "first_name", "last_name")

