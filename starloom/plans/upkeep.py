"""Keeping a finished star current: new files go into it without building it again.

The star's tables are released together (see ``operators.releases``). Next to the five
tables the store keeps what later loads need: the staged rows, the time of each user's
latest event, and the plays that match no song yet, apart from the others, since a song
that arrives later takes their rows back. What comes from the log is kept by the month or day
of its file, so that a corrected file touches the rows of that period only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.changes import count_changes
from starloom.operators.modeling import group_max, latest_per_key
from starloom.operators.releases import Load, Release, Releases
from starloom.operators.storage import conform, flat_schema
from starloom.plans import staging, star

STAR = [star.SONGPLAYS, star.USERS, star.SONGS, star.ARTISTS, star.TIME]

SCHEMAS = {
    **{spec.name: spec.schema for spec in star.ALL_SPECS},
    # Fact rows without song and artist, with the title that found none and the period of the log file.
    "unmatched_songplays": flat_schema(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in star.SONGPLAYS.schema) + ", song string, log_period string"),
    # The users dimension with the time of the event that each row comes from.
    "latest_users": flat_schema(", ".join(f"{c} string" for c in star.USERS.columns) + ", ts bigint"),
    "period_users": flat_schema(", ".join(f"{c} string" for c in star.USERS.columns) + ", ts bigint"),
    # How many rows a staged log file gave, and two sums of their hashes.
    "file_contents": flat_schema("file_path string, n bigint, low bigint, high bigint"),
    "loaded_files": flat_schema("kind string, file_path string"),
    "rejected_lines": flat_schema("file_path string, line_no int, reason string, line string"),
    "rejected_files": flat_schema("file_path string, reason string, body string"),
}


#: The part of a log file's name by which its rows are kept together.
PERIODS = {"month": r"\d{4}-\d{2}", "day": r"\d{4}-\d{2}-\d{2}"}


class StarStore(Releases):
    """The releases of a star kept under ``location``.

    Choose the shorter ``period`` where a month's log is too much to build again for one
    corrected file. It stays the same for the life of the store.
    """

    def __init__(self, spark: SparkSession, location: str, period: str = "month"):
        super().__init__(spark, location, SCHEMAS, many_parts=period == "day")
        self.pattern = PERIODS[period]

    def period(self) -> Column:
        """The period of a row's log file; 'none' where its name has no date."""
        found = F.regexp_extract("file_path", self.pattern, 0)
        return F.when(found != "", found).otherwise("none")

    def with_period(self, events: DataFrame) -> DataFrame:
        return events.withColumn("_period", self.period())


def star_table(version: Release | Load, name: str) -> DataFrame:
    """One of the five star tables, with exactly its declared columns."""
    if name == "users":
        return version.table("latest_users").drop("ts")
    if name == "songplays":
        return version.table("songplays").unionAll(version.table("unmatched_songplays").drop("song", "log_period"))
    return version.table(name)


def _no_ids() -> Column:
    return F.col("song_id").isNull() & F.col("artist_id").isNull()


def _songplays(store: StarStore, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows with the title that was played and the period of the log file."""
    titled = store.with_period(events).withColumn("_played", F.col("song"))
    return star.build_songplays(titled, songs, keep=("_played", "_period")).withColumnRenamed("_played", "song")


def _matched(fact: DataFrame) -> DataFrame:
    return fact.where(~_no_ids()).drop("song")


def _unmatched(fact: DataFrame) -> DataFrame:
    return fact.where(_no_ids()).withColumn("log_period", F.col("_period"))


def _period_users(store: StarStore, events: DataFrame) -> DataFrame:
    """Each user's state at their latest event in the log files of a period, by the rule of the
    users dimension, with its time."""
    rows = store.with_period(events).where("user_id IS NOT NULL")
    # The latest time of each state a user was in decides. Finding it first leaves few rows to sort.
    states = rows.groupBy(F.col("user_id").cast("string").alias("user_id"), "_period", *star.USER_VALUES)
    states = states.agg(F.max("ts").alias("ts"), F.max(F.col("ts").isNull()).alias("untimed"))
    rows = states.withColumn("ts", F.when(~F.col("untimed"), F.col("ts")))
    latest = latest_per_key(rows, ["user_id", "_period"], ["ts"], [*star.USER_VALUES, "ts"])
    return latest.select(*SCHEMAS["period_users"].names, "_period")


def _latest_users(users: DataFrame) -> DataFrame:
    """The latest of several states of each user."""
    return latest_per_key(users, ["user_id"], ["ts"], [*star.USER_VALUES, "ts"])


def _contents(events: DataFrame) -> DataFrame:
    """What tells one version of a log file from another, whatever the order of its rows."""
    code = F.xxhash64(*[c for c in star.STAGING_EVENTS.columns if c != "file_path"])
    # Sums of 32-bit halves can't overflow, and repeated rows don't cancel out.
    low, high = code.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(code, 32)
    return events.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high"))


def replace_star(store: StarStore, events: DataFrame, catalogue: DataFrame, stop_after: int | None = None) -> Release | None:
    """Build the whole star from staged rows and release its tables together.

    Readers keep the old star until the last table is written. ``stop_after`` ends the load
    when that many star tables are written in full, as a failure there would; nothing is
    released then and None is returned.
    """
    load = store.begin()
    events = load.replace("staging_events", store.with_period(staging.with_lineage(events, star.STAGING_EVENTS)), "_period")
    catalogue = load.replace("staging_songs", staging.with_lineage(catalogue, star.STAGING_SONGS))

    def songplays() -> None:
        fact = _songplays(store, events, catalogue)
        # Only rows without a song need the title and the period again.
        fact = fact.withColumns({"song": F.when(_no_ids(), F.col("song")), "log_period": F.when(_no_ids(), F.col("_period"))})
        load.replace_several({"songplays": ~_no_ids(), "unmatched_songplays": _no_ids()}, fact, "_period")

    def users() -> None:
        load.replace("latest_users", _latest_users(load.replace("period_users", _period_users(store, events), "_period")))

    steps = [
        songplays,
        users,
        lambda: load.replace("songs", star.build_songs(catalogue)),
        lambda: load.replace("artists", star.build_artists(catalogue)),
        lambda: load.replace("time", star.build_time(star_table(load, "songplays"))),
    ]
    for done, step in enumerate(steps):
        if done == stop_after:
            return None
        step()
    load.replace("file_contents", _contents(events))
    for name in ("loaded_files", "rejected_lines", "rejected_files"):
        load.loads.pop(name, None)
    return load.publish()


def _not_loaded(rows: DataFrame, loaded: DataFrame, kind: str) -> DataFrame:
    return rows.join(loaded.where(F.col("kind") == kind).select("file_path"), "file_path", "left_anti").select(*rows.columns)


def _without_existing(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Rows whose key, NULL being a value like any other, isn't in ``existing``."""
    known = existing.select(F.col(key).alias("_known"))
    return rows.join(known, rows[key].eqNullSafe(known["_known"]), "left_anti")


def add_files(store: StarStore, lines: DataFrame, files: DataFrame, paths: list[list[str]]) -> DataFrame:
    """Take new log files (``lines``) and song files into the star; report what changed.

    Files that an earlier call took in are left out. Bad lines and files go to the
    quarantine with their reason. The star then equals one built from all staged rows, but
    only what the new files touch is computed:

    - new plays are matched to all songs, and old plays to new songs only;
    - old plays that had no song until now lose the row that said so;
    - users and artists are merged from their stored rows, songs and time get the new ones.

    Returns ``table_name, row_count, rows_added, rows_removed`` for the five star tables.
    """
    before = store.current()
    load = store.begin()
    loaded = before.table("loaded_files")
    new_lines, new_files = _not_loaded(lines, loaded, "log"), _not_loaded(files, loaded, "song")
    arrived = new_lines.select(F.lit("log"), "file_path").unionAll(new_files.select(F.lit("song"), "file_path")).distinct()
    if load.add("loaded_files", arrived).isEmpty():
        return changes(before, before)

    parsed = load.aside("parsed_lines", staging.parse_event_lines(new_lines, paths))
    events = load.add("staging_events", store.with_period(conform(staging.stage_events(parsed), star.STAGING_EVENTS)), "_period")
    load.add("file_contents", _contents(events))
    load.add("rejected_lines", staging.event_rejects(parsed))
    parsed = load.aside("parsed_files", staging.parse_song_files(new_files))
    songs = load.add("staging_songs", staging.stage_songs(parsed))
    load.add("rejected_files", staging.song_rejects(parsed))

    titles = songs.where("title IS NOT NULL").select(F.col("title").alias("song")).distinct()
    old_plays = star.song_plays(before.table("staging_events"))
    met_again = load.aside("met_again", old_plays.join(titles, "song", "left_semi").select(*old_plays.columns))
    added = load.aside("added_songplays", _songplays(store, events, load.table("staging_songs")).unionAll(_songplays(store, met_again, songs)))
    # A title that an old song without ids holds was matched before: its rows stay.
    first_titles = _without_existing(titles, before.table("staging_songs").withColumnRenamed("title", "song"), "song")
    first_titles = load.aside("first_titles", first_titles)
    unmatched = before.table("unmatched_songplays")
    columns = SCHEMAS["unmatched_songplays"].names
    withdrawn = unmatched.join(first_titles, "song", "left_semi").select(*columns)
    kept = unmatched.join(first_titles, "song", "left_anti").select(*columns, F.col("log_period").alias("_period"))
    load.add("songplays", _matched(added), "_period")
    load.replace("unmatched_songplays", kept.unionByName(_unmatched(added)), "_period")

    users = load.add("period_users", _period_users(store, events), "_period")
    load.replace("latest_users", _latest_users(before.table("latest_users").unionByName(users)))
    artists = before.table("artists").unionByName(star.build_artists(songs))
    load.replace("artists", group_max(artists, ["artist_id"], {c: c for c in star.ARTISTS.columns[1:]}))
    new_songs = load.add("songs", star.build_songs(songs))
    new_time = load.add("time", _without_existing(star.build_time(added), before.table("time"), "start_time"))
    after = load.publish()

    none = {spec.name: before.store.read(spec.name, []) for spec in STAR}
    return changes(
        before,
        after,
        {
            "songplays": (added.drop("song", "_period"), withdrawn.drop("song", "log_period")),
            "songs": (new_songs, none["songs"]),
            "time": (new_time, none["time"]),
        },
    )


def reload_files(store: StarStore, delivered: DataFrame) -> DataFrame:
    """Take new versions of log files into the star; report what changed.

    ``delivered`` holds the staged rows of whole files. A file whose rows are those it had,
    in any order, is left alone. The others' old rows go and their new ones come in the same
    release, and only the periods with such files are built again. A file that was not there
    before only adds rows; one that has no row left can't be delivered.

    Returns ``table_name, row_count, rows_added, rows_removed`` for the staged log and the star.
    """
    before = store.current()
    load = store.begin()
    delivered = load.aside("delivered", staging.with_lineage(delivered, star.STAGING_EVENTS))
    contents, known = load.aside("contents", _contents(delivered)), before.table("file_contents")
    changed = load.aside("changed", contents.join(known, known.columns, "left_anti"))
    periods = [r[0] for r in changed.select(store.period()).distinct().collect()]
    if not periods:
        return changes(before, before, log=True)

    old = before.table("staging_events", periods)
    withdrawn = old.join(changed, "file_path", "left_semi").select(*old.columns)
    corrected = delivered.join(changed, "file_path", "left_semi").select(*old.columns)
    rest = old.join(changed, "file_path", "left_anti").select(*old.columns)
    events = load.replace("staging_events", store.with_period(rest.unionAll(corrected)), "_period", periods)
    load.replace("file_contents", known.join(changed, "file_path", "left_anti").unionByName(changed))

    fact = load.aside("rebuilt_songplays", _songplays(store, events, load.table("staging_songs")))
    load.replace("songplays", _matched(fact), "_period", periods)
    load.replace("unmatched_songplays", _unmatched(fact), "_period", periods)
    load.replace("period_users", _period_users(store, events), "_period", periods)
    load.replace("latest_users", _latest_users(load.table("period_users")))
    load.replace("time", star.build_time(star_table(load, "songplays")))
    after = load.publish()

    old_fact = before.table("songplays", periods).unionAll(before.table("unmatched_songplays", periods).drop("song", "log_period"))
    same = {name: (before.store.read(name, []),) * 2 for name in ("songs", "artists")}
    return changes(before, after, {"staging_events": (corrected, withdrawn), "songplays": (fact.drop("song", "_period"), old_fact), **same}, log=True)


def changes(before: Release, after: Release, known: dict[str, tuple[DataFrame, DataFrame]] | None = None, log: bool = False) -> DataFrame:
    """``table_name, row_count, rows_added, rows_removed`` from one release to another, for the
    star tables and, with ``log``, the staged log.

    Where ``known`` gives the rows that were added and removed, only they are compared.
    """
    rows = []
    for spec in [star.STAGING_EVENTS, *STAR] if log else STAR:
        table = star_table(after, spec.name)
        if after.number == before.number:
            changed = table.limit(0).agg(*[F.count(F.lit(1)).alias(c) for c in ("rows_added", "rows_removed")])
        else:
            changed = count_changes(*(known or {}).get(spec.name, (table, star_table(before, spec.name))))
        count = table.select(F.count(F.lit(1))).scalar()
        rows.append(changed.select(F.lit(spec.name).alias("table_name"), count.alias("row_count"), "rows_added", "rows_removed"))
    return reduce(DataFrame.unionAll, rows)


def star_row_counts(version: Release) -> DataFrame:
    """``table_name, row_count`` of the five star tables as a reader of this release finds them."""
    counts = [star_table(version, s.name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(s.name).alias("table_name"), "row_count") for s in STAR]
    return reduce(DataFrame.unionAll, counts)
