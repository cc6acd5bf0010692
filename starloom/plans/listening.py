"""Which song each play was, and the states each user went through."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_timestamp
from starloom.operators.modeling import greatest_first, salted_left_join
from starloom.operators.neighbours import last_before, nearest_value
from starloom.plans import star

DAY_MS = 86_400_000


def _loosely(text: str) -> Column:
    """Text without blanks at either end, in lower case."""
    return F.lower(F.trim(F.col(text)))


def match_plays_to_songs(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per play with the one catalogue song it most likely was.

    Candidates share the title. A song by the play's artist goes before any other, then the
    duration closest to the played length, then the least song id and artist id. Titles and
    artists compare without outer blanks and case. Plays without a candidate have NULLs.

    Plays are reduced to their distinct (title, artist, length) before songs are looked up,
    and joined back afterwards, spread out where one song has a large share of them.
    """
    plays = star.song_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), "user_id", "session_id", "song", "artist", "length",
        F.struct(_loosely("song").alias("title"), _loosely("artist").alias("by"), F.col("length").alias("seconds")).alias("_heard"),
    )
    # NULL ids come last among equals, so they are marked before the ids are compared.
    ids = greatest_first("song_id", "artist_id")
    songs = catalogue.select(_loosely("title").alias("title"), _loosely("artist_name").alias("by"), F.col("duration").alias("seconds"), ids.alias("_song"))
    heard = plays.select("_heard.*").where("title IS NOT NULL").distinct()
    same = nearest_value(heard, songs, ["title", "by"], "seconds", "_song", span=1.0).withColumnRenamed("_song", "_same")
    other = nearest_value(heard, songs, ["title"], "seconds", "_song", span=1.0).withColumnRenamed("_song", "_other")

    found = heard.alias("h").join(other.alias("o"), (F.col("h.title") == F.col("o.title")) & F.col("h.seconds").eqNullSafe(F.col("o.seconds")))
    by_artist = (F.col("h.title") == F.col("s.title")) & (F.col("h.by") == F.col("s.by")) & F.col("h.seconds").eqNullSafe(F.col("s.seconds"))
    found = found.join(same.alias("s"), by_artist, "left").select(
        F.struct("h.title", "h.by", "h.seconds").alias("_known"),
        F.coalesce("_same", "_other").alias("_pick"),
        F.col("_same").isNotNull().alias("same_artist"),
    )
    matched = salted_left_join(plays, found, "_heard", "_known")
    return matched.select(
        "start_time", "user_id", "session_id", "song", "artist", "length",
        F.col("_pick.v0").alias("song_id"), F.col("_pick.v1").alias("artist_id"), "same_artist",
    )


def users_history(events: DataFrame) -> DataFrame:
    """Every state of a user's name, gender and level, with the time it held.

    One row per unbroken run of equal states; ``valid_to`` is the start of the user's next
    run, NULL for the last. Of several states at one instant the greatest counts, as in the
    users dimension. Events without user or time are left out. Runs are found day by day and
    joined across days, so one user's events are not one task.
    """
    timed = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    states = timed.groupBy("user_id", "ts").agg(F.max(greatest_first(*star.USER_VALUES)).alias("_state"))
    states = last_before(states, ["user_id"], ["ts"], "_state", "_before", DAY_MS)
    starts = states.where(~F.col("_state").eqNullSafe(F.col("_before"))).select("user_id", "ts", "_state", F.col("ts").alias("_start"))
    runs = last_before(starts, ["user_id"], ["ts"], "_start", "_next", DAY_MS, descending=True)
    return runs.select(
        F.col("user_id").cast("string").alias("user_id"),
        *[F.col(f"_state.v{i}").alias(name) for i, name in enumerate(star.USER_VALUES)],
        epoch_ms_to_timestamp("ts").alias("valid_from"),
        epoch_ms_to_timestamp("_next").alias("valid_to"),
    )
