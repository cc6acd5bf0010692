"""Star-schema jobs over a folder of given tables.

Each job takes a session and the folder holding the tables (``play_log``,
``song_catalog``, ...), applies the session settings the results depend on, and
returns a DataFrame. Jobs that store tables write them to a fresh warehouse in the
cluster's shared folder and return what they stored, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import layout
from starloom.operators.quality import raise_on_failure
from starloom.operators.storage import Warehouse, conform
from starloom.plans import analysis, audience, erasure, etl, incremental, listening, quality, reports, staging, star, upkeep
from starloom.session import configure_session, new_run_dir
from starloom.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    configure_session(spark)
    return read_table(spark, data_dir, "play_log"), read_table(spark, data_dir, "song_catalog")


def build_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the songplays fact; return the stored table."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "songplays")
    wh.create(star.SONGPLAYS)
    wh.insert(star.build_songplays(events, catalogue), "songplays", mode="overwrite")
    return wh.table("songplays")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the users dimension (a NULL user id fails the write)."""
    events, _ = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "users")
    wh.create(star.USERS)
    wh.insert(star.build_users(events), "users", mode="overwrite")
    return wh.table("users")


def build_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the songs dimension."""
    _, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "songs")
    wh.create(star.SONGS)
    wh.insert(star.build_songs(catalogue), "songs", mode="overwrite")
    return wh.table("songs")


def build_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the artists dimension."""
    _, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "artists")
    wh.create(star.ARTISTS)
    wh.insert(star.build_artists(catalogue), "artists", mode="overwrite")
    return wh.table("artists")


def build_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, store it, then fill the time dimension from the stored fact."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "time")
    wh.create(star.SONGPLAYS)
    wh.create(star.TIME)
    wh.insert(star.build_songplays(events, catalogue), "songplays", mode="overwrite")
    wh.insert(star.build_time(wh.table("songplays")), "time", mode="overwrite")
    return wh.table("time")


def build_time_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension with one row per fact row (repeated instants kept)."""
    events, catalogue = _inputs(spark, data_dir)
    return star.build_time(star.build_songplays(events, catalogue), distinct=False)


# ------------------------------------------------------------------ reports on the staged log


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "play_log")


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_session(spark)
    return read_table(spark, data_dir, "song_catalog")


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listening users per UTC hour of day."""
    return reports.plays_by_hour(_events(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC weekday, Sunday first."""
    return reports.plays_by_weekday(_events(spark, data_dir))


def daily_plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and users per UTC day and subscription level."""
    return reports.daily_plays_by_level(_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and listening users per UTC day."""
    return reports.daily_active_users(_events(spark, data_dir))


def page_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per UTC day, page and auth state."""
    return reports.page_counts_daily(_events(spark, data_dir))


def error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of error statuses per UTC day."""
    return reports.error_rate_daily(_events(spark, data_dir))


def anonymous_play_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged-out plays per UTC day."""
    return reports.anonymous_play_share(_events(spark, data_dir))


def plays_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per location state code."""
    return reports.plays_by_location(_events(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user play totals, first and last play, paid share."""
    return reports.user_listening_summary(_events(spark, data_dir))


def top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most played titles."""
    return reports.top_songs_per_user(_events(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users playing one title three or more times in a day."""
    return reports.repeat_listens(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged session: span, events, plays, distinct songs."""
    return reports.session_summary(_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user in the upgrade funnel: visited, submitted, paid afterwards."""
    return reports.upgrade_funnel(_events(spark, data_dir))


def user_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of subscription level between consecutive events of a user."""
    return reports.user_level_changes(_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file date, events that arrived in a later-dated file."""
    return reports.late_arrival_report(_events(spark, data_dir))


def duplicate_song_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue titles held by more than one record (the join key's uniqueness check)."""
    return reports.duplicate_song_titles(_catalogue(spark, data_dir))


def artist_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists whose catalogue records disagree."""
    return reports.artist_record_conflicts(_catalogue(spark, data_dir))


def title_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play titles that fan out to several catalogue records."""
    events, catalogue = _inputs(spark, data_dir)
    return reports.title_fanout_report(events, catalogue)


def unmatched_play_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play titles with no catalogue match."""
    events, catalogue = _inputs(spark, data_dir)
    return reports.unmatched_play_titles(events, catalogue)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 songs with most fact rows."""
    events, catalogue = _inputs(spark, data_dir)
    return reports.top_songs(events, catalogue)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 artists with most fact rows."""
    events, catalogue = _inputs(spark, data_dir)
    return reports.top_artists(events, catalogue)


def monthly_song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per UTC month and song."""
    events, catalogue = _inputs(spark, data_dir)
    return reports.monthly_song_popularity(events, catalogue)


# ------------------------------------------------------------------ the load and its checks


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage play_log and song_catalog, fill the star, report row counts."""
    events, catalogue = _inputs(spark, data_dir)
    return etl.run_etl(Warehouse.for_run(spark, "etl"), events, catalogue)


def rerun_etl_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load twice in append mode without a reset; report the row counts."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "etl_append")
    etl.run_etl(wh, events, catalogue, mode="append")
    return etl.run_etl(wh, events, catalogue, mode="append")


def run_raw_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole load from raw JSON: stage log lines and song files (quarantining bad
    ones), fill the star from them, report row counts. A manifest of the wrong length
    fails before any line is read."""
    configure_session(spark)
    paths = _manifest(spark, data_dir)
    wh = Warehouse.for_run(spark, "raw_etl")
    etl.prepare(wh)
    etl.stage_texts(wh, read_table(spark, data_dir, "log_lines"), paths, read_table(spark, data_dir, "song_files"))
    etl.fill_star(wh)
    return etl.row_counts(wh)


def run_incremental_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the raw log lines and song files into a star built from play_log and
    song_catalog; report per table its rows and how many were added and removed."""
    events, catalogue = _inputs(spark, data_dir)
    paths = _manifest(spark, data_dir)
    store = upkeep.StarStore(spark, new_run_dir(spark, "star"))
    upkeep.replace_star(store, events, catalogue)
    return upkeep.add_files(store, read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "song_files"), paths)


def replace_star_at_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a star built from raw files by one from play_log and song_catalog, with a
    first load that breaks off after three tables; report the rows readers find after each."""
    events, catalogue = _inputs(spark, data_dir)
    paths = _manifest(spark, data_dir)
    store = upkeep.StarStore(spark, new_run_dir(spark, "star"))
    lines, files = read_table(spark, data_dir, "log_lines"), read_table(spark, data_dir, "song_files")
    upkeep.add_files(store, lines, files, paths)
    found = []
    for number, stop_after in ((1, 3), (2, None)):
        upkeep.replace_star(store, events, catalogue, stop_after)
        found.append(upkeep.star_row_counts(store.current()).select(F.lit(number).alias("load"), "table_name", "row_count"))
    return reduce(DataFrame.unionAll, found)


def _stored_star(spark: SparkSession, data_dir: str, job: str) -> dict[str, DataFrame]:
    """The five star tables, built and written once, as stored."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, job)
    for spec in star.STAR_SPECS:
        wh.create(spec)
    etl.write_star(wh, events, catalogue)
    return {spec.name: wh.table(spec.name) for spec in star.STAR_SPECS}


def run_quality_checks(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Store the star, then run the ten key checks on the stored tables and report them;
    every check runs even when another fails. With ``fail=True`` a failed check raises
    after the whole report is computed."""
    report = quality.star_key_checks(_stored_star(spark, data_dir, "quality_checks"))
    if fail:
        report = report.cache()
        raise_on_failure(report)
    return report


def check_songplays_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose user, song, artist or start time has no dimension row."""
    return quality.songplays_foreign_key_orphans(_stored_star(spark, data_dir, "foreign_keys"))


def check_songs_artist_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose artist id has no artists row."""
    catalogue = _catalogue(spark, data_dir)
    return quality.songs_artist_orphans(star.build_songs(catalogue), star.build_artists(catalogue))


def songplay_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songplay keys held by more than one fact row."""
    events, catalogue = _inputs(spark, data_dir)
    return quality.songplay_id_collisions(star.build_songplays(events, catalogue))


def reconcile_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file, built fact rows against the rows the catalogue implies."""
    events, catalogue = _inputs(spark, data_dir)
    return quality.reconcile_fact_rows(events, catalogue)


def enrich_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its user, song, artist and time attributes."""
    return analysis.enrich_songplays(_stored_star(spark, data_dir, "enrich"))


def dedupe_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log without exact repeated rows."""
    return reports.dedupe_events(_events(spark, data_dir))


def profile_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged column: NULLs, distinct values, least and greatest value."""
    return reports.profile_events(_events(spark, data_dir))


def sample_events_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events of about one user in a hundred, chosen reproducibly (seed 42)."""
    return reports.sample_users(_events(spark, data_dir), fraction=0.01, seed=42)


def attribute_logged_out_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-out events with the single user logged in during their session."""
    return reports.attribute_logged_out_events(_events(spark, data_dir))


def match_plays_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with the one catalogue song it most likely was."""
    return listening.match_plays_to_songs(*_inputs(spark, data_dir))


def build_users_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the history of every user's name, gender and level."""
    wh = Warehouse.for_run(spark, "users_history")
    wh.save(listening.users_history(_events(spark, data_dir)), "users_history")
    return wh.table("users_history")


def peak_concurrent_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most users listening at one moment of each hour."""
    return audience.peak_listeners(_events(spark, data_dir))


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for each listener that they have not played yet."""
    return audience.recommend_songs(_events(spark, data_dir))


def predict_lapsing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each listener is to stop listening in the two weeks after the log."""
    return audience.lapse_probabilities(_events(spark, data_dir))


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star, then erase every user who ever opened the page to downgrade from all its tables."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "erase_users")
    etl.run_etl(wh, events, catalogue)
    return erasure.erase_users(wh, events.where("page = 'Downgrade' AND user_id IS NOT NULL").select("user_id"))


# ------------------------------------------------------------------ staging raw JSON


def _manifest(spark: SparkSession, data_dir: str) -> list[list[str]]:
    return staging.manifest_paths(read_table(spark, data_dir, "path_manifest"))


def load_staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw log lines through the path manifest into staging_events, with
    rejected lines written to a quarantine table."""
    configure_session(spark)
    paths = _manifest(spark, data_dir)
    parsed = staging.parse_event_lines(read_table(spark, data_dir, "log_lines"), paths)
    wh = Warehouse.for_run(spark, "stage_events")
    wh.create(star.STAGING_EVENTS)
    # Parse once: the parsed lines are written, and rows and rejects are read from them.
    wh.save(parsed, "staging_events_parsed")
    parsed = wh.table("staging_events_parsed")
    wh.insert(staging.stage_events(parsed), "staging_events", mode="overwrite")
    wh.save(staging.event_rejects(parsed), "staging_events_rejects")
    return wh.table("staging_events")


def validate_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the event load: each rejected log line with its reason."""
    configure_session(spark)
    paths = _manifest(spark, data_dir)
    return staging.event_rejects(staging.parse_event_lines(read_table(spark, data_dir, "log_lines"), paths))


def load_staging_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw song files by key name into staging_songs, with rejected files
    written to a quarantine table."""
    configure_session(spark)
    wh = Warehouse.for_run(spark, "stage_songs")
    wh.save(staging.parse_song_files(read_table(spark, data_dir, "song_files")), "staging_songs_parsed")
    parsed = wh.table("staging_songs_parsed")
    wh.create(star.STAGING_SONGS)
    wh.insert(staging.stage_songs(parsed), "staging_songs", mode="overwrite")
    wh.save(staging.song_rejects(parsed), "staging_songs_rejects")
    return wh.table("staging_songs")


def validate_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the song load: each rejected song file with its reason."""
    configure_session(spark)
    return staging.song_rejects(staging.parse_song_files(read_table(spark, data_dir, "song_files")))


def resume_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log file by file with a commit ledger; a second run finds every file
    committed and adds nothing. Returns the committed staged rows."""
    configure_session(spark)
    load = incremental.ResumableEventLoad(spark, new_run_dir(spark, "resume_stage"), _manifest(spark, data_dir))
    lines = read_table(spark, data_dir, "log_lines")
    load.run(lines)
    load.run(lines)
    return load.staged()


def file_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the log file by file with the commit ledger, then report per file its
    committing batch, records staged and lines quarantined by reason."""
    configure_session(spark)
    load = incremental.ResumableEventLoad(spark, new_run_dir(spark, "file_status"), _manifest(spark, data_dir))
    load.run(read_table(spark, data_dir, "log_lines"))
    return load.file_status()


def append_songplays_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build songplays for new log files only; a rerun over the same files adds nothing."""
    events, catalogue = _inputs(spark, data_dir)
    fact = incremental.FileIncrementalFact(spark, new_run_dir(spark, "append_fact"))
    fact.run(events, catalogue)
    fact.run(events, catalogue)
    return fact.rows()


def upsert_users_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log's users into the existing users dimension and rewrite it."""
    configure_session(spark)
    merged = incremental.merge_users(read_table(spark, data_dir, "user_dim"), read_table(spark, data_dir, "play_log"))
    wh = Warehouse.for_run(spark, "upsert_users")
    wh.create(star.USERS)
    wh.insert(merged, "users", mode="overwrite")
    return wh.table("users")


def upsert_songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage newly arrived song files (quarantining bad ones), merge them into the
    songs dimension by song id, and rewrite it."""
    configure_session(spark)
    wh = Warehouse.for_run(spark, "upsert_songs")
    wh.save(staging.parse_song_files(read_table(spark, data_dir, "song_files")), "staging_songs_parsed")
    parsed = wh.table("staging_songs_parsed")
    wh.create(star.STAGING_SONGS)
    wh.insert(staging.stage_songs(parsed), "staging_songs", mode="overwrite")
    wh.save(staging.song_rejects(parsed), "staging_songs_rejects")
    merged = incremental.merge_songs(read_table(spark, data_dir, "song_catalog"), wh.table("staging_songs"))
    wh.create(star.SONGS)
    wh.insert(merged, "songs", mode="overwrite")
    return wh.table("songs")


# ------------------------------------------------------------------ stored layouts


def write_songplays_bucketed(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Store the fact bucketed on songplay_id; return the stored table."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "songplays_bucketed")
    fact = conform(star.build_songplays(events, catalogue), star.SONGPLAYS)
    return layout.write_bucketed(fact, wh, "songplays", "songplay_id", buckets)


def write_dimensions_sorted(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Store users, artists and time sorted on their keys; report rows and sortedness."""
    events, catalogue = _inputs(spark, data_dir)
    root = new_run_dir(spark, "sorted_dimensions")
    built = {
        "users": (star.USERS, star.build_users(events)),
        "artists": (star.ARTISTS, star.build_artists(catalogue)),
        "time": (star.TIME, star.build_time(star.build_songplays(events, catalogue))),
    }
    reports_ = []
    for name, (spec, df) in built.items():
        path = f"{root}/{name}"
        layout.write_sorted(conform(df, spec), path, spec.sort_keys, files=files)
        check = layout.sorted_report(spark.read.parquet(path), spec.sort_keys[0])
        reports_.append(check.select(F.lit(name).alias("table_name"), "row_count", "sorted"))
    return reduce(DataFrame.unionByName, reports_)


def write_songplays_interleaved(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Store the fact Z-ordered on start_time, user_id, song_id and artist_id; return
    the stored rows."""
    events, catalogue = _inputs(spark, data_dir)
    path = f"{new_run_dir(spark, 'songplays_interleaved')}/songplays"
    fact = conform(star.build_songplays(events, catalogue), star.SONGPLAYS)
    fact.write.parquet(f"{path}-built")
    fact = spark.read.schema(fact.schema).parquet(f"{path}-built")
    layout.write_interleaved(fact, path, star.SONGPLAYS.cluster_keys, files=files)
    return spark.read.parquet(path)


def store_songplays_as_declared(spark: SparkSession, data_dir: str, buckets: int | None = None, rows_per_block: int | None = None) -> DataFrame:
    """Store the fact in buckets of songplay_id, each clustered on its four keys; report how
    many blocks a filter on the rarest value of each key reads."""
    events, catalogue = _inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "songplays_declared")
    wh.create(star.SONGPLAYS)
    wh.insert(star.build_songplays(events, catalogue), "songplays", mode="overwrite")
    built = wh.table("songplays")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_block = rows_per_block or layout.block_rows(built, buckets)
    keys = star.SONGPLAYS.cluster_keys
    stored = layout.write_bucketed_interleaved(built, wh, "songplays_declared", star.SONGPLAYS.bucket_key, keys, buckets, rows_per_block)
    return layout.blocks_read(stored, keys, rows_per_block)


# ------------------------------------------------------------------ approximate reports


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and estimated distinct listeners per UTC day."""
    return reports.approx_daily_listeners(_events(spark, data_dir))


def approx_song_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of played length per level."""
    return reports.approx_song_length_quantiles(_events(spark, data_dir))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most played titles from a compact frequent-items summary."""
    return reports.approx_top_titles(_events(spark, data_dir))


# ------------------------------------------------------------------ further checks


def song_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song ids whose catalogue records disagree."""
    return reports.song_id_conflicts(_catalogue(spark, data_dir))


def user_dim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user known to the earlier users dimension and the log: what changed."""
    configure_session(spark)
    return reports.user_dim_changes(read_table(spark, data_dir, "user_dim"), read_table(spark, data_dir, "play_log"))


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest run of consecutive days with plays."""
    return reports.listening_streaks(_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first play, the share of its users who play again in each later week."""
    return reports.retention_cohorts(_events(spark, data_dir))
