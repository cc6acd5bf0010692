"""What listeners do next and all at once: peaks of listening, songs to suggest, users about to leave."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import epoch_ms_to_timestamp
from starloom.operators.modeling import salted_left_join
from starloom.plans import star

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
SUGGESTIONS = 10
LAPSE_DAYS = 14


def peak_listeners(events: DataFrame) -> DataFrame:
    """Per UTC hour with listening, the greatest number of users who listen at one instant, and the first such instant.

    A play lasts from its ts for its length in whole seconds, rounded up. Plays are cut at
    the hours and a user's overlapping plays joined within each, so that no task holds more
    than an hour of one user, or one row per millisecond of an hour. Plays without user,
    time or a finite length above 0 are left out.
    """
    timed = star.song_plays(events).where("user_id IS NOT NULL AND ts IS NOT NULL AND length > 0 AND length < double('Infinity')")
    plays = timed.select("user_id", "ts", (F.col("ts") + F.ceil("length") * 1000).alias("stop")).distinct()
    hour = lambda ms: F.floor(ms / F.lit(HOUR_MS))
    cut = plays.withColumn("hour", F.explode(F.sequence(hour(F.col("ts")), hour(F.col("stop") - 1))))
    opens, closes = F.col("hour") * HOUR_MS, (F.col("hour") + 1) * HOUR_MS
    cut = cut.select("user_id", "hour", F.greatest("ts", opens).alias("ts"), F.least("stop", closes).alias("stop"))

    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts", "stop")
    reached = F.max("stop").over(in_hour.rowsBetween(Window.unboundedPreceding, -1))
    # What a play adds to the time its user has listened so far in the hour.
    added = cut.withColumn("ts", F.greatest("ts", reached)).where("ts < stop")
    ends = added.where(F.col("stop") < closes).select("hour", F.col("stop").alias("at"), F.lit(-1).alias("change"))
    changes = added.select("hour", F.col("ts").alias("at"), F.lit(1).alias("change")).unionAll(ends)
    by_instant = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = by_instant.withColumn("n", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    peaks = running.groupBy("hour").agg(F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.select(
        epoch_ms_to_timestamp(opens).alias("hour_start"),
        F.col("peak.n").alias("peak_listeners"),
        epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_at"),
    )


def _numbered_songs(heard: DataFrame) -> DataFrame:
    """``song`` and ``place``, from 1: most listeners first, then the byte-wise least title.

    Songs are numbered in groups of equal listeners and first letters, after the groups before them.
    """
    group = ["listeners", "letters"]
    songs = heard.groupBy("song").agg(F.count("*").alias("listeners")).withColumn("letters", F.substring("song", 1, 3))
    order = Window.orderBy(F.desc("listeners"), "letters").rowsBetween(Window.unboundedPreceding, -1)
    before = songs.groupBy(*group).agg(F.count("*").alias("n")).select(*group, F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy(*group).orderBy("song"))
    return songs.withColumn("own", own).join(before, group).select("song", (F.col("before") + F.col("own")).alias("place"))


def recommend_songs(events: DataFrame) -> DataFrame:
    """For each listener, the ten songs most listeners play among those they have not played.

    A song's listeners, rather than its plays, say how likely another one takes it up: one
    who repeats a song all day counts once. Fewer songs only where fewer exist.

    Songs are numbered by that order. How many of a user's own songs stand before the k-th
    gap in their numbers gives the k-th suggestion, so users never meet all songs.
    """
    heard = star.song_plays(events).where("user_id IS NOT NULL AND song IS NOT NULL").select("user_id", "song").distinct()
    songs = _numbered_songs(heard)
    own = heard.join(songs, "song").select("user_id", "place")
    gaps = own.withColumn("gaps", F.col("place") - F.row_number().over(Window.partitionBy("user_id").orderBy("place")))
    passed = [F.count_if(F.col("gaps") < k).alias(str(k)) for k in range(1, SUGGESTIONS + 1)]
    places = [F.struct(F.lit(k).alias("rank"), (F.col(str(k)) + k).alias("wanted")) for k in range(1, SUGGESTIONS + 1)]
    wanted = gaps.groupBy("user_id").agg(*passed).select("user_id", F.inline(F.array(*places)))
    return salted_left_join(wanted, songs, "wanted", "place").where("song IS NOT NULL").select("user_id", "rank", "song")


def _habits(events: DataFrame, periods: int) -> DataFrame:
    """What each user had done by the end of the log and by ``periods`` earlier dates, a fortnight apart.

    ``back`` counts the fortnights from the end; ``lapsed`` is 1 if no play followed in the next one.
    """
    end = events.agg(F.max("ts").alias("end"))
    plays = star.song_plays(events).where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", "ts").distinct()
    day = F.floor((F.col("end") - F.col("ts")) / F.lit(DAY_MS)).cast("int")
    days = plays.join(F.broadcast(end)).select("user_id", day.alias("day")).groupBy("user_id", "day").agg(F.count("*").alias("n"))
    # A day counts for every date after it, and as outcome of the date just before.
    latest = F.least(F.floor(F.col("day") / F.lit(LAPSE_DAYS)) + 1, F.lit(periods)).cast("int")
    seen = days.withColumn("back", F.explode(F.sequence(F.lit(0), latest))).withColumn("age", F.col("day") - F.col("back") * LAPSE_DAYS)

    def within(value: Column, least: int, most: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("age").between(least, most - 1), value)), F.lit(0))

    past = F.when(F.col("age") >= 0, F.col("age"))
    one = F.lit(1)
    return seen.groupBy("user_id", "back").agg(
        F.min(past).alias("_recent"),
        F.log1p(F.min(past)).alias("recency"),
        F.log1p(F.max(past)).alias("tenure"),
        *[F.log1p(within(F.col("n"), 0, d)).alias(f"plays_{d}") for d in (14, 42)],
        *[F.log1p(within(one, 0, d)).alias(f"days_{d}") for d in (7, 14, 28, 42)],
        F.when(within(one, -LAPSE_DAYS, 0) > 0, 0.0).otherwise(1.0).alias("lapsed"),
    ).where("_recent IS NOT NULL").drop("_recent")


def lapse_probabilities(events: DataFrame, periods: int = 6) -> DataFrame:
    """For each listener, the chance of no play in the 14 days after the log's last event.

    A logistic regression learns from up to ``periods`` earlier dates, a fortnight apart,
    what users had done by then and whether they came back. The log must reach back a
    fortnight before such a date; where there is none, every chance is one half.
    """
    span = events.agg(((F.max("ts") - F.min("ts")) / F.lit(DAY_MS * LAPSE_DAYS)).cast("int")).first()[0] or 0
    habits = _habits(events, max(min(periods, span - 1), 0))
    features = [c for c in habits.columns if c not in ("user_id", "back", "lapsed")]
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(habits).select("user_id", "back", "lapsed", "features")
    now, earlier = rows.where("back = 0"), rows.where("back > 0")
    if earlier.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("lapse_probability"))
    model = LogisticRegression(labelCol="lapsed", regParam=0.001, maxIter=50).fit(earlier)
    return model.transform(now).select("user_id", vector_to_array("probability")[1].alias("lapse_probability"))
