"""Star builds and reports compared with DuckDB statements of the same results, on the
regular tables and on the odd copy (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from starloom.plans import jobs, operator_jobs
from starloom.plans.sql import statement
from tests.compare import assert_same

CASES = [
    (jobs.build_songplays, "songplays"),
    (jobs.build_users, "users"),
    (jobs.build_songs, "songs"),
    (jobs.build_artists, "artists"),
    (jobs.build_time, "time"),
    (jobs.build_time_as_written, "time_as_written"),
    (jobs.plays_by_hour, "plays_by_hour"),
    (jobs.plays_by_weekday, "plays_by_weekday"),
    (jobs.daily_plays_by_level, "daily_plays_by_level"),
    (jobs.daily_active_users, "daily_active_users"),
    (jobs.page_counts_daily, "page_counts_daily"),
    (jobs.error_rate_daily, "error_rate_daily"),
    (jobs.anonymous_play_share, "anonymous_play_share"),
    (jobs.plays_by_location, "plays_by_location"),
    (jobs.user_listening_summary, "user_listening_summary"),
    (jobs.top_songs_per_user, "top_songs_per_user"),
    (jobs.repeat_listens, "repeat_listens"),
    (jobs.session_summary, "session_summary"),
    (jobs.upgrade_funnel, "upgrade_funnel"),
    (jobs.user_level_changes, "user_level_changes"),
    (jobs.late_arrival_report, "late_arrival_report"),
    (jobs.duplicate_song_titles, "duplicate_song_titles"),
    (jobs.artist_record_conflicts, "artist_record_conflicts"),
    (jobs.title_fanout_report, "title_fanout_report"),
    (jobs.unmatched_play_titles, "unmatched_play_titles"),
    (jobs.top_songs, "top_songs"),
    (jobs.top_artists, "top_artists"),
    (jobs.monthly_song_popularity, "monthly_song_popularity"),
    (jobs.songplay_id_collisions, "songplay_id_collisions"),
    (jobs.reconcile_fact_rows, "reconcile_fact_rows"),
    (jobs.enrich_songplays, "enrich_songplays"),
    (jobs.dedupe_staging_events, "dedupe_events"),
    (jobs.profile_staging_events, "profile_events"),
    (jobs.run_etl, "etl_row_counts"),
    (jobs.rerun_etl_append, "etl_append_row_counts"),
    (jobs.run_quality_checks, "star_key_checks"),
    (jobs.song_id_conflicts, "song_id_conflicts"),
    (jobs.user_dim_changes, "user_dim_changes"),
    (jobs.listening_streaks, "listening_streaks"),
    (jobs.retention_cohorts, "retention_cohorts"),
    (jobs.upsert_users_dimension, "merged_users"),
    (jobs.append_songplays_by_file, "songplays_by_file"),
    (jobs.write_dimensions_sorted, "sorted_dimensions"),
    (operator_jobs.project_columns, "songs"),
    (operator_jobs.derive_column, "events_with_start_time"),
    (operator_jobs.filter_equals, "play_events"),
    (operator_jobs.filter_not_null, "identified_events"),
    (operator_jobs.filter_null, "anonymous_events"),
    (operator_jobs.cte_chain, "songplays"),
    (operator_jobs.assignment_cast, "songplays"),
    (operator_jobs.left_lookup_join, "plays_with_catalogue_ids"),
    (operator_jobs.group_max, "artists"),
    (operator_jobs.group_count, "title_counts"),
    (operator_jobs.having_filter, "repeated_titles"),
    (operator_jobs.check_unique, "repeated_titles"),
    (operator_jobs.count_rows, "repeated_title_count"),
    (operator_jobs.latest_per_key, "latest_events"),
    (operator_jobs.epoch_ms_to_timestamp, "event_instants"),
    (operator_jobs.extract_hour, "event_hour"),
    (operator_jobs.extract_day, "event_day"),
    (operator_jobs.extract_week, "event_week"),
    (operator_jobs.extract_month, "event_month"),
    (operator_jobs.extract_year, "event_year"),
    (operator_jobs.extract_weekday, "event_weekday"),
    (operator_jobs.cast_to_text, "event_text"),
    (operator_jobs.coalesce_default, "titles_or_empty"),
    (operator_jobs.concat_text, "key_text"),
    (operator_jobs.md5_hex, "key_digest"),
    (operator_jobs.surrogate_key_job, "songplay_keys"),
    (operator_jobs.load_staging, "staging_counts"),
    (operator_jobs.create_table, "created_table_counts"),
    (operator_jobs.drop_table, "dropped_tables"),
    (operator_jobs.reset_schema, "reset_counts"),
    (operator_jobs.insert_select, "songs"),
    (operator_jobs.write_bucketed, "songs"),
    (operator_jobs.write_interleaved, "songs"),
    (operator_jobs.write_sorted, "sorted_users"),
    (operator_jobs.check_not_null, "fact_rows_without_song"),
    (operator_jobs.check_foreign_key, "fact_rows_without_paid_user"),
    (operator_jobs.broadcast_dimension_join, "fact_with_user_names"),
    (operator_jobs.scan_table, "stored_events"),
]

# Checks whose result is empty on consistent data: compared, but allowed to be empty.
EMPTY_OK = [
    (jobs.check_songplays_foreign_keys, "songplays_foreign_key_orphans"),
    (jobs.check_songs_artist_key, "songs_artist_orphans"),
]


@pytest.mark.parametrize("job,sql", EMPTY_OK, ids=[c[1] for c in EMPTY_OK])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_oracle(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, statement(sql))


def test_numbers_are_written_without_exponents(spark):
    """The text reads back as the same double and has no digit too many."""
    from decimal import Decimal

    from pyspark.sql import functions as F

    from starloom.plans.reports import plain_number

    values = [0.0, -0.0, 1.0, 241.3, 1e-5, 1e25, 1e-20, 1.2345678901234567e-5, -1.5e300, 1677620207721.0, 100.0, 12345678.9, 0.001]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_number(F.col("v").cast("string")).alias("t")).collect()
    for v, text in rows:
        assert float(text) == v and "E" not in text
        plain = format(Decimal(repr(v)), "f")
        assert text == (plain if "." in plain else plain + ".0")
    least = spark.createDataFrame([(5e-324,)], "v double").select(plain_number(F.col("v").cast("string"))).first()[0]
    assert float(least) == 5e-324 and "E" not in least
    assert spark.sql("select double('NaN') v").select(plain_number(F.col("v").cast("string"))).first()[0] == "NaN"
