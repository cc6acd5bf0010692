"""The music star schema: seven table specs and the five star builds.

Staging keeps the log's and catalogue's own column order, followed by lineage columns
(the source file, and the line within it for the log) so any staged row can be traced
to its source and reloaded per file. The star is one fact,
``songplays`` (one row per song play and catalogue record of the same title), and four
dimensions: ``users`` (latest state of each user), ``songs`` (every catalogue record),
``artists`` (per-artist maxima) and ``time`` (calendar parts of each play instant).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import calendar_parts, epoch_ms_to_timestamp, surrogate_key
from starloom.operators.modeling import group_max, latest_per_key, salted_left_join
from starloom.operators.storage import TableSpec, flat_schema

STAGING_EVENTS = TableSpec(
    name="staging_events",
    schema=flat_schema(
        "artist string, auth string, first_name string, gender string, item_in_session int, "
        "last_name string, length double, level string, location string, method string, page string, "
        "registration double, session_id int, song string, status int, ts bigint, user_agent string, "
        "user_id int, file_path string, line_no int"
    ),
    max_length=(("gender", 1),),
)

STAGING_SONGS = TableSpec(
    name="staging_songs",
    schema=flat_schema(
        "num_songs int, artist_id string, artist_latitude string, artist_longitude string, "
        "artist_location string, artist_name string, song_id string, title string, duration double, year int, "
        "file_path string"
    ),
)

SONGPLAYS = TableSpec(
    name="songplays",
    schema=flat_schema(
        "songplay_id string, start_time timestamp, user_id string, level string, song_id string, "
        "artist_id string, session_id string, location string, user_agent string"
    ),
    key=("songplay_id",),
    foreign_keys=(
        (("user_id",), "users", ("user_id",)),
        (("song_id",), "songs", ("song_id",)),
        (("artist_id",), "artists", ("artist_id",)),
        (("start_time",), "time", ("start_time",)),
    ),
    bucket_key="songplay_id",
    cluster_keys=("start_time", "user_id", "song_id", "artist_id"),
)

USERS = TableSpec(
    name="users",
    schema=flat_schema("user_id string, first_name string, last_name string, gender string, level string"),
    key=("user_id",),
    not_null=("user_id",),
    sort_keys=("user_id",),
    replicated=True,
)

SONGS = TableSpec(
    name="songs",
    schema=flat_schema("song_id string, title string, artist_id string, year int, duration double"),
    key=("song_id",),
    foreign_keys=((("artist_id",), "artists", ("artist_id",)),),
    bucket_key="song_id",
    cluster_keys=("artist_id", "song_id"),
)

ARTISTS = TableSpec(
    name="artists",
    schema=flat_schema("artist_id string, name string, location string, latitude string, longitude string"),
    key=("artist_id",),
    sort_keys=("artist_id",),
    replicated=True,
)

TIME = TableSpec(
    name="time",
    schema=flat_schema(
        "start_time timestamp, hour int, day int, week int, month int, year int, weekday string"
    ),
    key=("start_time",),
    sort_keys=("start_time",),
    replicated=True,
)

STAGING_SPECS = [STAGING_EVENTS, STAGING_SONGS]
# Referenced tables before the tables that reference them.
STAR_SPECS = [USERS, ARTISTS, SONGS, TIME, SONGPLAYS]
ALL_SPECS = STAGING_SPECS + STAR_SPECS

SONGPLAYS_COLUMNS = SONGPLAYS.columns

# A title counts as hot in the fact's title join when it holds more than this share of
# all plays (so at most 1,000 titles are hot, and their list is safe to broadcast).
HOT_TITLE_SHARE = 0.001


def song_plays(events: DataFrame) -> DataFrame:
    """Log events that are song plays: page exactly 'NextSong' (NULL pages are not)."""
    return events.where(F.col("page") == "NextSong")


def build_songplays(events: DataFrame, catalogue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The songplays fact from staged events and the staged catalogue.

    Every play is joined to every catalogue record whose title equals its song byte for
    byte; a play with no match (or a NULL song) stays once with NULL song and artist.
    ``start_time`` keeps milliseconds; ``songplay_id`` is the MD5 of user id, song id and
    start time text, each NULL as ''. ``keep`` names extra event columns to carry along
    (for example the source file).
    """
    plays = song_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("user_id").cast("string").alias("user_id"),
        "level",
        "song",
        F.col("session_id").cast("string").alias("session_id"),
        "location",
        "user_agent",
        *keep,
    )
    songs = catalogue.select(F.col("title").alias("_title"), "song_id", "artist_id")
    # A popular title may take a large share of all plays: its plays are spread over
    # salt buckets instead of landing in one join task.
    joined = salted_left_join(plays, songs, "song", "_title", hot_share=HOT_TITLE_SHARE)
    return joined.select(
        surrogate_key("user_id", "song_id", "start_time").alias("songplay_id"),
        "start_time",
        "user_id",
        "level",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
        *keep,
    )


USER_VALUES = ("first_name", "last_name", "gender", "level")


def build_users(events: DataFrame) -> DataFrame:
    """The users dimension: each identified user's values from their latest event on any
    page. Latest is the greatest ts with NULL ts latest; ties go to the greatest
    (first_name, last_name, gender, level), NULL greatest."""
    latest = latest_per_key(events, keys=["user_id"], order_by=["ts"], values=list(USER_VALUES))
    return latest.select(F.col("user_id").cast("string").alias("user_id"), *USER_VALUES)


def build_songs(catalogue: DataFrame) -> DataFrame:
    """The songs dimension: five columns of every catalogue record, unfiltered."""
    return catalogue.select("song_id", "title", "artist_id", "year", "duration")


def build_artists(catalogue: DataFrame) -> DataFrame:
    """The artists dimension: per artist id (NULL ids form one group), the byte-wise
    maximum of name, location, latitude and longitude, each taken on its own."""
    return group_max(
        catalogue,
        ["artist_id"],
        {
            "name": "artist_name",
            "location": "artist_location",
            "latitude": "artist_latitude",
            "longitude": "artist_longitude",
        },
    )


def build_time(songplays: DataFrame, distinct: bool = True) -> DataFrame:
    """The time dimension from the fact's ``start_time``: hour, day, ISO week, month,
    year and weekday text ('0' is Sunday). ``distinct=False`` keeps one row per fact
    row, as a plain insert-select of the fact would."""
    instants = songplays.select("start_time")
    if distinct:
        instants = instants.distinct()
    return instants.select("start_time", *calendar_parts("start_time"))
