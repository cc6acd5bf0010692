"""Wide analysis rows over the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.modeling import left_lookup_join, salted_left_join


def enrich_songplays(tables: dict[str, DataFrame]) -> DataFrame:
    """Each fact row joined (left, exact equality) to its user, song, artist and time
    rows. NULL keys match nothing; a song id repeated in ``songs`` fans the row out.

    The tables should be stored ones. One song can take a large share of the plays, so
    its join salts hot song ids; it comes first, where the fact's rows are scanned and
    their order is the same if a task runs again. Spark broadcasts the other dimensions
    where their stored size allows, and splits skewed partitions where it doesn't.
    """
    fact = tables["songplays"]
    users = tables["users"].select(F.col("user_id").alias("_u_id"), "first_name", "last_name")
    songs = tables["songs"].select(F.col("song_id").alias("_s_id"), "title", "duration")
    artists = tables["artists"].select(F.col("artist_id").alias("_a_id"), "name")
    time = tables["time"].select(F.col("start_time").alias("_t_start"), "hour", "weekday")
    with_songs = salted_left_join(fact, songs, "song_id", "_s_id")
    with_users = left_lookup_join(with_songs, users, [("user_id", "_u_id")])
    with_artists = left_lookup_join(with_users, artists, [("artist_id", "_a_id")])
    with_time = left_lookup_join(with_artists, time, [("start_time", "_t_start")])
    return with_time.select(
        "songplay_id",
        "start_time",
        "user_id",
        "song_id",
        "artist_id",
        "level",
        "first_name",
        "last_name",
        "title",
        "duration",
        "name",
        "hour",
        "weekday",
    )
