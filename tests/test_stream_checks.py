"""The streamed key checks against the checks of a star built in one go."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom import configure_session
from starloom.plans import quality, star
from starloom.sources.tables import read_table, stream_table
from starloom.streaming.checks import follow_key_checks, stream_quality_checks


def expected_checks(events, catalogue):
    fact = star.build_songplays(events, catalogue)
    tables = {
        "songplays": fact, "users": star.build_users(events), "songs": star.build_songs(catalogue),
        "artists": star.build_artists(catalogue), "time": star.build_time(fact),
    }
    return {(r.table_name, r.check): r.violations for r in quality.star_key_checks(tables).collect()}


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_report_after_every_part_and_restart(spark, odd, tmp_path, files_per_batch):
    configure_session(spark)
    events, catalogue = read_table(spark, odd, "play_log"), read_table(spark, odd, "song_catalog")
    day = F.regexp_extract("file_path", r"(\d{4}-\d{2})-\d{2}-", 1)
    months = ["2024-03", "2024-04", "2024-05"]
    folder, batches, first = tmp_path / "play_log.parquet", 0, {}
    for i in range(len(months)):
        # Each restart finds two more files; one holds no rows.
        part = events.where(day == months[i]).coalesce(1)
        part.write.mode("append").parquet(str(folder))
        part.limit(0).coalesce(1).write.mode("append").parquet(str(folder))
        report = follow_key_checks(stream_table(spark, str(tmp_path), "play_log", files_per_batch), catalogue, str(tmp_path / "state"))
        rows = report.collect()
        seen = events.where(day.isin(months[: i + 1]))
        assert {(r.table_name, r.check): r.violations for r in rows} == expected_checks(seen, catalogue)
        assert len(rows) == 10 and all(r.passed == (r.violations == 0) == (r.first_batch is None) for r in rows)
        for r in rows:
            if not r.passed:
                number = first.setdefault((r.table_name, r.check), r.first_batch)
                assert number == r.first_batch and (number >= batches or i > 0)
                assert r.table_name not in ("songs", "artists") or number == 0
        batches += 2 // files_per_batch
    assert first["songplays", "id uniqueness"] <= 1


def test_whole_table(spark, sf0001):
    configure_session(spark)
    rows = stream_quality_checks(spark, sf0001).collect()
    expected = expected_checks(read_table(spark, sf0001, "play_log"), read_table(spark, sf0001, "song_catalog"))
    assert {(r.table_name, r.check): r.violations for r in rows} == expected
    assert all(r.first_batch == (None if r.passed else 0) for r in rows)
