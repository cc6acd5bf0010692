"""Reports over the staged log, the catalogue and the star.

Each report is a function of DataFrames. Reports on the fact that only need counts
aggregate the plays by title first and join the (much smaller) aggregate to the
catalogue: a fact row is one (play, catalogue record) pair, so a song's fact rows are
the sum, over its records, of the plays of the record's title. The shuffle then moves
one row per title instead of one row per play, and a title that takes a third of all
plays is combined map-side before it reaches any exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import (
    epoch_ms_to_timestamp,
    normalized_level,
    state_code,
    utc_date,
    weekday_sunday_first,
)
from starloom.operators.modeling import latest_per_key
from starloom.plans import star
from starloom.plans.star import build_artists, song_plays


def _timed_plays(events: DataFrame) -> DataFrame:
    return song_plays(events).where(F.col("ts").isNotNull())


def plays_by_hour(events: DataFrame) -> DataFrame:
    """Plays and distinct listening users per UTC hour of day (hours with plays only)."""
    return (
        _timed_plays(events)
        .groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    )


def plays_by_weekday(events: DataFrame) -> DataFrame:
    """Plays per UTC day of week, as text '0' (Sunday) to '6'."""
    return (
        _timed_plays(events)
        .groupBy(weekday_sunday_first(epoch_ms_to_timestamp("ts")).cast("string").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def daily_plays_by_level(events: DataFrame) -> DataFrame:
    """Plays and distinct users per UTC day and normalised level (NULL its own group)."""
    return (
        _timed_plays(events)
        .groupBy(utc_date("ts").alias("play_date"), normalized_level("level").alias("level"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct identified users with any event, those with a play, and events."""
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return known.groupBy(utc_date("ts").alias("activity_date")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("page") == "NextSong", F.col("user_id"))).alias("listening_users"),
        F.count(F.lit(1)).alias("events"),
    )


def page_counts_daily(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day, exact page text and auth value."""
    return (
        events.where(F.col("ts").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"), "page", "auth")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Per UTC day, events with a status, those with status 400 or above, and their share."""
    return (
        events.where(F.col("ts").isNotNull() & F.col("status").isNotNull())
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("status") >= 400, True)).alias("errors"),
        )
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


def anonymous_play_share(events: DataFrame) -> DataFrame:
    """Per UTC day, plays, plays with no user (logged out) and their share."""
    return (
        _timed_plays(events)
        .groupBy(utc_date("ts").alias("play_date"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(F.col("user_id").isNull(), True)).alias("anonymous_plays"),
        )
        .withColumn("share", F.col("anonymous_plays") / F.col("plays"))
    )


def plays_by_location(events: DataFrame) -> DataFrame:
    """Plays and distinct listeners per state code of the user's location."""
    return (
        song_plays(events)
        .groupBy(state_code("location").alias("state"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))
    )


def user_listening_summary(events: DataFrame) -> DataFrame:
    """Per identified user: plays, distinct songs, first and last play, paid share."""
    plays = song_plays(events).where(F.col("user_id").isNotNull())
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("song").alias("distinct_songs"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_play"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_play"),
        (F.count(F.when(normalized_level("level") == "paid", True)) / F.count(F.lit(1))).alias("paid_share"),
    )


def top_songs_per_user(events: DataFrame, k: int = 3) -> DataFrame:
    """Per identified user, the ``k`` titles played most (ties by title, byte-wise).

    The per-user window is preceded by a partial group limit on each side of the
    shuffle, so a very active user sends at most ``k`` rows per partition.
    """
    counts = (
        song_plays(events)
        .where(F.col("user_id").isNotNull() & F.col("song").isNotNull())
        .groupBy("user_id", "song")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    w = Window.partitionBy("user_id").orderBy(F.desc("plays"), F.asc("song"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "song", "plays")
    )


def repeat_listens(events: DataFrame, min_plays: int = 3) -> DataFrame:
    """Users who played one exact title at least ``min_plays`` times in one UTC day,
    counting exact repeated log rows once."""
    plays = (
        song_plays(events)
        .where(F.col("user_id").isNotNull() & F.col("song").isNotNull() & F.col("ts").isNotNull())
        .distinct()
    )
    return (
        plays.groupBy("user_id", utc_date("ts").alias("play_date"), "song")
        .agg(F.count(F.lit(1)).alias("plays"))
        .where(F.col("plays") >= min_plays)
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per (session_id, user_id) (NULL user its own value): first and last ts, events,
    plays and distinct songs played, counting exact repeated rows once."""
    rows = events.where(F.col("session_id").isNotNull()).distinct()
    is_play = F.col("page") == "NextSong"
    return rows.groupBy("session_id", "user_id").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("started_at"),
        epoch_ms_to_timestamp(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(is_play, True)).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Per user who saw 'Upgrade' or 'Submit Upgrade': visited, submitted, first submit
    time, and whether any later event is on the paid level.

    One aggregate per user: a paid event after the first submit exists exactly when the
    latest paid event is later than the first submit, so no join back to the events.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    submit = F.col("page") == "Submit Upgrade"
    summary = known.groupBy("user_id").agg(
        F.max(F.col("page") == "Upgrade").alias("visited"),
        F.max(submit).alias("submitted"),
        F.max((F.col("page") == "Upgrade") | submit).alias("in_funnel"),
        F.min(F.when(submit, F.col("ts"))).alias("first_submit_ms"),
        F.max(F.when(normalized_level("level") == "paid", F.col("ts"))).alias("last_paid_ms"),
    )
    return summary.where("in_funnel").select(
        "user_id",
        "visited",
        "submitted",
        epoch_ms_to_timestamp("first_submit_ms").alias("first_submit"),
        F.when(
            F.col("first_submit_ms").isNotNull(),
            F.coalesce(F.col("last_paid_ms") > F.col("first_submit_ms"), F.lit(False)),
        ).alias("paid_after"),
    )


def user_level_changes(events: DataFrame) -> DataFrame:
    """Each change of normalised level between consecutive events of a user.

    Events are distinct rows with user, ts and level, ordered by ts and then level.
    The window runs per (user, UTC hour) so a user with a third of all events is spread
    over many tasks; the first event of each hour is then paired with the last event of
    the user's previous active hour through a second window over one row per active
    hour, which stays small however many events a user has.
    """
    rows = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("level").isNotNull())
        .select("user_id", "ts", normalized_level("level").alias("level"))
        .distinct()
        .withColumn("chunk", F.floor(F.col("ts") / F.lit(3_600_000)))
    )
    inner = Window.partitionBy("user_id", "chunk").orderBy("ts", "level")
    within = rows.withColumn("prev_level", F.lag("level").over(inner))
    changes_inside = within.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))

    # One row per (user, hour): first and last event of the hour by (ts, level).
    ends = rows.groupBy("user_id", "chunk").agg(
        F.min(F.struct("ts", "level")).alias("first"),
        F.max(F.struct("ts", "level")).alias("last"),
    )
    outer = Window.partitionBy("user_id").orderBy("chunk")
    across = ends.withColumn("prev_last", F.lag("last").over(outer)).where(
        F.col("prev_last").isNotNull() & (F.col("prev_last.level") != F.col("first.level"))
    )
    changes_across = across.select(
        "user_id",
        F.col("first.ts").alias("ts"),
        F.col("prev_last.level").alias("prev_level"),
        F.col("first.level").alias("level"),
    )
    changes = changes_inside.select("user_id", "ts", "prev_level", "level").unionByName(changes_across)
    return changes.select(
        "user_id",
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per log file date: rows, rows whose UTC event date is before the file date, and
    the greatest lateness in days (0 when none)."""
    date_text = F.regexp_extract("file_path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    # A path without a date, or with an impossible one, gives no file date (and is not counted), never an error.
    file_date = F.try_to_date(date_text)
    days_late = F.datediff(F.col("file_date"), utc_date("ts"))
    late = F.col("ts").isNotNull() & (days_late > 0)
    return (
        events.select("ts", file_date.alias("file_date"))
        .where(F.col("file_date").isNotNull())
        .groupBy("file_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(late, True)).alias("late_rows"),
            F.coalesce(F.max(F.when(late, days_late)), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


# ---------------------------------------------------------------- catalogue and join reports


def duplicate_song_titles(catalogue: DataFrame) -> DataFrame:
    """Titles (NULL one value) held by more than one catalogue row: rows and distinct ids."""
    return (
        catalogue.groupBy("title")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("song_id").alias("songs"))
        .where(F.col("records") > 1)
    )


def artist_record_conflicts(catalogue: DataFrame) -> DataFrame:
    """Artists whose records disagree on name, location or latitude text, with the
    number of distinct values of each, and whether the byte-wise greatest latitude text
    differs from the latitude text of greatest numeric value."""
    lat = F.col("artist_latitude")
    lat_num = F.expr("try_cast(artist_latitude AS double)")
    summary = (
        catalogue.where(F.col("artist_id").isNotNull())
        .groupBy("artist_id")
        .agg(
            F.count_distinct("artist_name").alias("names"),
            F.count_distinct("artist_location").alias("locations"),
            F.count_distinct(lat).alias("latitudes"),
            F.max(lat).alias("max_text"),
            F.max(F.when(lat_num.isNotNull(), F.struct(lat_num.alias("v"), lat.alias("t")))).alias("max_num"),
        )
    )
    return summary.where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("latitudes") > 1)).select(
        "artist_id",
        "names",
        "locations",
        "latitudes",
        F.when(F.col("max_num").isNotNull(), F.col("max_text") != F.col("max_num.t")).alias("text_numeric_differ"),
    )


def _title_records(catalogue: DataFrame) -> DataFrame:
    return catalogue.where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("records"))


def title_fanout_report(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Play titles matching several catalogue rows: records, plays and the fact rows
    they turn into (plays times records)."""
    multi = _title_records(catalogue).where(F.col("records") > 1)
    plays = song_plays(events).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))
    joined = plays.join(multi, plays["song"] == multi["title"], "inner")
    return joined.select("song", "records", "plays", (F.col("plays") * F.col("records")).alias("fact_rows"))


def unmatched_play_titles(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Play titles equal to no catalogue title, with plays, distinct users, and whether a
    catalogue title matches after trimming and lower-casing both."""
    plays = (
        song_plays(events)
        .where(F.col("song").isNotNull())
        .groupBy("song")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"))
    )
    titles = catalogue.where(F.col("title").isNotNull()).select("title").distinct()
    unmatched = plays.join(titles, plays["song"] == titles["title"], "left_anti")
    loose = catalogue.where(F.col("title").isNotNull()).select(F.lower(F.trim("title")).alias("loose")).distinct()
    flagged = unmatched.join(loose, F.lower(F.trim(unmatched["song"])) == loose["loose"], "left")
    return flagged.select("song", "plays", "users", F.col("loose").isNotNull().alias("near_match"))


def _song_title_plays(events: DataFrame, catalogue: DataFrame, *group: str) -> DataFrame:
    """Per (title, *group) plays of matched plays joined to the catalogue records of that
    title: one row per (catalogue record, group) with the plays it receives."""
    per_title = (
        song_plays(events)
        .where(F.col("song").isNotNull())
        .groupBy("song", *group)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    records = catalogue.where(F.col("title").isNotNull()).select("title", "song_id", "artist_id")
    return per_title.join(records, per_title["song"] == records["title"], "inner")


def top_songs(events: DataFrame, catalogue: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` song ids with most fact rows (ties by id), with rank and greatest title."""
    per_song = (
        _song_title_plays(events, catalogue)
        .where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.sum("n").alias("plays"))
    )
    top = per_song.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    # ``top`` holds at most k rows, so broadcasting it to pick the catalogue rows it needs is safe.
    wanted = catalogue.join(F.broadcast(top.select("song_id")), "song_id", "left_semi")
    titles = wanted.groupBy("song_id").agg(F.max("title").alias("title"))
    ranked = top.join(titles, "song_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("song_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "song_id", "title", "plays")


def top_artists(events: DataFrame, catalogue: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` artist ids with most fact rows (ties by id), with distinct listeners
    and the artists dimension name."""
    pairs = _song_title_plays(events, catalogue, "user_id").where(F.col("artist_id").isNotNull())
    per_artist = pairs.groupBy("artist_id").agg(
        F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
    top = per_artist.orderBy(F.desc("plays"), F.asc("artist_id")).limit(k)
    # At most k rows: safe to broadcast when picking the records of the chosen artists.
    wanted = catalogue.join(F.broadcast(top.select("artist_id")), "artist_id", "left_semi")
    names = build_artists(wanted).select("artist_id", "name")
    ranked = top.join(names, "artist_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("plays"), F.asc("artist_id")))
    )
    return ranked.select(F.col("rank").cast("int"), "artist_id", "name", "plays", "listeners")


def monthly_song_popularity(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per UTC month and song id: fact rows and distinct listeners."""
    month = F.trunc(F.to_date(epoch_ms_to_timestamp("ts")), "month")
    dated = song_plays(events).where(F.col("ts").isNotNull()).withColumn("month_start", month)
    pairs = _song_title_plays(dated, catalogue, "month_start", "user_id").where(F.col("song_id").isNotNull())
    return pairs.groupBy("month_start", "song_id").agg(
        F.sum("n").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )


# ---------------------------------------------------------------- staging maintenance reports


def dedupe_events(events: DataFrame) -> DataFrame:
    """Staged events with exact repeated rows removed (all columns, NULLs equal)."""
    return events.distinct()


def _value_text(column: str, data_type: str) -> Column:
    """A non-NULL value as text: integers in decimal, doubles as their shortest
    round-trip digits written out in plain decimal ('1677620207721.0', '227.04285')."""
    col = F.col(column)
    return plain_number(col.cast("string")) if data_type == "double" else col.cast("string")


def plain_number(text: Column) -> Column:
    """A double's text without an exponent: '1.5E-5' becomes '0.000015', its digits unchanged.
    Other text (NaN, Infinity) stays as it is. Spark writes doubles with the fewest digits that
    read back, but for a few below 1E-322 that get one more ('4.9E-324')."""
    parts = r"^(-?)(\d+)\.(\d+)(?:E(-?\d+))?$"
    part = lambda i: F.regexp_extract(text, parts, i)
    digits = F.concat(part(2), part(3))
    # Where the point stands among the digits; left of them all when negative.
    point = F.length(part(2)) + F.coalesce(F.nullif(part(4), F.lit("")).cast("int"), F.lit(0))
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits) + 1, F.lit(0))))
    at = F.greatest(point, F.lit(1))
    number = F.concat(part(1), F.substr(padded, F.lit(1), at), F.lit("."), F.substr(padded, at + 1))
    return F.when(text.rlike(parts), F.regexp_replace(number, r"(\.\d+?)0+$", "$1")).otherwise(text)


def profile_events(events: DataFrame) -> DataFrame:
    """One row per column: table rows, NULLs, distinct non-NULL values, and the least
    and greatest values as text (numbers compared as numbers, text byte-wise).

    Two passes, both map-side combined: one aggregate computes every column's NULL
    count, minimum and maximum in its own type; distinct values are counted from a
    long form of (column, value text) pairs deduplicated per partition before the
    shuffle. Distinct counting column by column inside one aggregate would instead
    copy every row once per column through a single huge expression.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in events.schema.fields]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, _ in fields:
        aggs += [F.count(name).alias(f"{name}__n"), F.min(name).alias(f"{name}__min"), F.max(name).alias(f"{name}__max")]
    summary = events.agg(*aggs)
    figures = summary.select(
        F.col("_rows").alias("rows"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        (F.col("_rows") - F.col(f"{name}__n")).alias("nulls"),
                        _value_text(f"{name}__min", data_type).alias("min_value"),
                        _value_text(f"{name}__max", data_type).alias("max_value"),
                    )
                    for name, data_type in fields
                ]
            )
        ).alias("p"),
    ).select("p.column_name", "rows", "p.nulls", "p.min_value", "p.max_value")
    pairs = events.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("v")) for name, _ in fields])
        ).alias("p")
    ).select("p.column_name", "p.v")
    distinct = (
        pairs.where(F.col("v").isNotNull())
        .select("column_name", "v")
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    # Both sides hold one row per column of the table (a fixed, small number).
    joined = figures.join(F.broadcast(distinct), "column_name", "left")
    return joined.select(
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        "min_value",
        "max_value",
    )


def sample_users(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of a reproducible sample of users: a user is chosen when a 64-bit hash
    of (user_id, seed) falls in the lowest ``fraction`` of its range. The choice depends
    on the id and seed only, never on partitioning or scale; logged-out rows (NULL user)
    are never chosen. A plain filter: no shuffle."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    unit = F.xxhash64(F.col("user_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) / F.lit(float(2**63))
    return events.where(F.col("user_id").isNotNull() & (unit < F.lit(fraction)))


def attribute_logged_out_events(events: DataFrame) -> DataFrame:
    """Logged-out events (NULL user) with the user logged in during the same session.

    Per session id, the least and greatest logged-in user id are one aggregate; the
    session has exactly one logged-in user when they agree. ``attributed_user_id`` is
    that user, NULL when the session has none or several; ``logged_in_users`` says
    which case (0, 1, or 2 for 'two or more').
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
    sessions = known.groupBy("session_id").agg(
        F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi")
    )
    anonymous = events.where(F.col("user_id").isNull())
    joined = anonymous.join(sessions, "session_id", "left")
    logged_in = (
        F.when(F.col("_lo").isNull(), F.lit(0)).when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.lit(2))
    )
    return joined.select(
        *[c for c in events.columns],
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("attributed_user_id"),
        logged_in.alias("logged_in_users"),
    )


# ---------------------------------------------------------------- approximate reports


def approx_daily_listeners(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact plays by identified users, and distinct listeners estimated
    with HyperLogLog++ at relative standard deviation ``rsd``."""
    plays = _timed_plays(events).where(F.col("user_id").isNotNull())
    return plays.groupBy(utc_date("ts").alias("play_date")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.approx_count_distinct("user_id", rsd=rsd).alias("listeners"),
    )


def approx_song_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per normalised level (NULL its own group): exact plays and the 50th, 90th and
    99th percentile of played length, each within rank error plays/``accuracy``."""
    plays = song_plays(events).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    summary = plays.groupBy(normalized_level("level").alias("level")).agg(
        F.count(F.lit(1)).alias("plays"), q.alias("q")
    )
    return summary.select(
        "level", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_titles(events: DataFrame, top: int = 50, counters: int = 10_000) -> DataFrame:
    """The ``top`` most played exact titles from Spark's frequent-items sketch of up to
    ``counters`` titles; estimates are never below the true number of plays."""
    plays = song_plays(events).where(F.col("song").isNotNull()).select("song")
    found = plays.agg(F.expr(f"approx_top_k(song, {int(top)}, {int(counters)})").alias("found"))
    return found.select(F.explode("found").alias("title")).select(
        F.col("title.item").alias("song"), F.col("title.count").cast("bigint").alias("plays")
    )


def song_id_conflicts(catalogue: DataFrame) -> DataFrame:
    """Song ids held by several catalogue records that disagree on title, artist, year
    or duration, with how many distinct non-NULL values each attribute takes. This is
    the detail behind a failed uniqueness check on the songs dimension: exact copies
    of one record are not listed, only records that really differ."""
    per_id = catalogue.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("title").alias("titles"),
        F.count_distinct("artist_id").alias("artists"),
        F.count_distinct("year").alias("years"),
        F.count_distinct("duration").alias("durations"),
        F.count_distinct(F.struct("title", "artist_id", "year", "duration")).alias("_versions"),
    )
    return per_id.where(F.col("_versions") > 1).drop("_versions")


def user_dim_changes(existing: DataFrame, events: DataFrame) -> DataFrame:
    """For each user in both an earlier users dimension and the log, the earlier and
    latest level and last name, and which of the four attributes changed (NULL-safe).
    An earlier dimension that holds a user twice is reduced to its greatest row first."""
    values = list(star.USER_VALUES)
    latest = star.build_users(events)
    earlier = latest_per_key(existing.where(F.col("user_id").isNotNull()), ["user_id"], [], values)
    joined = earlier.alias("e").join(latest.alias("l"), "user_id", "inner")
    changed = [(~F.col(f"e.{v}").eqNullSafe(F.col(f"l.{v}"))).alias(f"{v}_changed") for v in values]
    return joined.select(
        "user_id",
        F.col("e.level").alias("earlier_level"),
        F.col("l.level").alias("latest_level"),
        F.col("e.last_name").alias("earlier_last_name"),
        F.col("l.last_name").alias("latest_last_name"),
        *changed,
    )


def listening_streaks(events: DataFrame) -> DataFrame:
    """Per identified user with plays, the longest run of consecutive UTC days with at
    least one play (ties to the earliest run), with its first and last day.

    Plays are reduced to distinct (user, day) pairs first, so the per-user window that
    numbers days handles one row per active day, however many plays a user has.
    """
    days = (
        song_plays(events)
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", utc_date("ts").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = islands.groupBy("user_id", "_island").agg(
        F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    best = runs.groupBy("user_id").agg(
        F.max(F.struct(F.col("days"), F.negative(F.datediff("first_day", F.lit("1970-01-01"))).alias("_early"), "first_day", "last_day")).alias("_b")
    )
    return best.select(
        "user_id",
        F.col("_b.days").cast("bigint").alias("longest_streak_days"),
        F.col("_b.first_day").alias("first_day"),
        F.col("_b.last_day").alias("last_day"),
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per cohort (the Monday of each user's first week with a play) and week in which some
    of it played: weeks since, users who played, all users of the cohort, and their share.

    Plays are reduced to one row per user and week before any of it is ordered.
    """
    weeks = (
        song_plays(events)
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", F.trunc(utc_date("ts"), "week").alias("week"))
        .distinct()
    )
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("users"))
    own = F.max(F.when(F.col("weeks_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.withColumn("cohort_users", own).withColumn("share", F.col("users") / F.col("cohort_users"))
