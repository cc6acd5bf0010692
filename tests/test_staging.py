"""JSON staging checked against a brute-force per-text reference, plus the edge cases
of the ingestion rules, the file readers on nested folders, and restartable loads."""

from __future__ import annotations

import json
import math
import os
import re
import tempfile

import pytest

from starloom import configure_session
from starloom.plans import incremental, jobs, staging
from starloom.sources.files import read_text_files, read_text_lines
from starloom.sources.jsontext import path_keys, split_records

INT_TEXT = re.compile(r"^-?[0-9]+$")
NUM_TEXT = re.compile(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _objects(text):
    """Reference splitter: a list of dicts (numbers kept as text) or None if malformed."""
    dec = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    out, pos = [], 0
    while True:
        while pos < len(text) and text[pos] in " \t\n\r":
            pos += 1
        if pos == len(text):
            return out
        if text[pos] != "{":
            return None
        try:
            obj, pos = dec.raw_decode(text, pos)
        except ValueError:
            return None
        out.append(obj)


def _typed(value, kind):
    """(ok, value) for one raw JSON value and a column kind."""
    if value is None:
        return True, None
    if kind == "string":
        if isinstance(value, bool):
            return True, "true" if value else "false"
        return True, value if isinstance(value, str) else json.dumps(value)
    if isinstance(value, (bool, dict, list)):
        return False, None
    if value == "":
        return True, None
    if kind in ("int", "bigint"):
        if not INT_TEXT.match(value):
            return False, None
        n = int(value)
        limit = 2**31 if kind == "int" else 2**63
        return (-limit <= n < limit), (n if -limit <= n < limit else None)
    if not NUM_TEXT.match(value):
        return False, None
    return True, float(value)


def reference_stage(texts, columns, paths, max_length):
    good, bad = [], []
    for keep, text in texts:
        objs = _objects(text)
        if objs is None:
            bad.append((*keep, "malformed"))
            continue
        rows, ok = [], True
        for obj in objs:
            row = []
            for (name, kind), keys in zip(columns, paths):
                raw = obj.get(keys[0]) if isinstance(obj, dict) else None
                fine, value = _typed(raw, kind)
                if name in max_length and value is not None and len(value) > max_length[name]:
                    fine = False
                ok &= fine
                row.append(value)
            rows.append((*row, *keep))
        if ok:
            good.extend(rows)
        else:
            bad.append((*keep, "bad_value"))
    return good, bad


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return "nan" if math.isnan(x) else repr(x)
        return repr(x)

    return sorted(tuple(v(x) for x in r) for r in rows)


def _columns(schema):
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_lines_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    configure_session(spark)
    lines = spark.read.parquet(f"{data_dir}/log_lines.parquet")
    paths = staging.manifest_paths(spark.read.parquet(f"{data_dir}/path_manifest.parquet"))
    parsed = staging.parse_event_lines(lines, paths)
    got_rows = [tuple(r) for r in staging.stage_events(parsed).collect()]
    got_bad = [(r.file_path, r.line_no, r.reason) for r in staging.event_rejects(parsed).collect()]
    texts = [((r.file_path, r.line_no), r.line) for r in lines.collect()]
    want_rows, want_bad = reference_stage(texts, _columns(staging.EVENT_COLUMNS), paths, {"gender": 1})
    assert _norm(got_bad) == _norm(want_bad)
    assert _norm(got_rows) == _norm(want_rows)
    assert len(want_rows) > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_song_files_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    configure_session(spark)
    files = spark.read.parquet(f"{data_dir}/song_files.parquet")
    parsed = staging.parse_song_files(files)
    got_rows = [tuple(r) for r in staging.stage_songs(parsed).collect()]
    got_bad = [(r.file_path, r.reason) for r in staging.song_rejects(parsed).collect()]
    texts = [((r.file_path,), r.body) for r in files.collect()]
    cols = _columns(staging.SONG_COLUMNS)
    want_rows, want_bad = reference_stage(texts, cols, [[c] for c, _ in cols], {})
    assert _norm(got_bad) == _norm(want_bad)
    assert _norm(got_rows) == _norm(want_rows)


def test_ingestion_rules(spark):
    """Each rule on hand-made lines (all values made up for the test)."""
    configure_session(spark)
    paths = [[k] for k in ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
                           "level", "location", "method", "page", "registration", "sessionId", "song",
                           "status", "ts", "userAgent", "userId"]]
    lines = [
        ("f", 1, '{"userId": "39", "ts": 1, "extra": 5, "status": "200"}'),
        ("f", 2, '{"userId": "", "length": 1540919166796.0}'),
        ("f", 3, '{"userId": "x"}'),
        ("f", 4, '{"gender": "FF"}'),
        ("f", 5, '{"userId": "1"'),
        ("f", 6, ""),
        ("f", 7, '{"userId": "2"} {"userId": "3"}'),
        ("f", 8, '{"sessionId": 1.5}'),
        ("f", 9, '{"song": null, "location": 12.50}'),
        ("f", 10, '[1, 2]'),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    parsed = staging.parse_event_lines(df, paths)
    rows = {(r.line_no, r.user_id): r for r in staging.stage_events(parsed).collect()}
    bad = {r.line_no: r.reason for r in staging.event_rejects(parsed).collect()}
    assert bad == {3: "bad_value", 4: "bad_value", 5: "malformed", 8: "bad_value", 10: "malformed"}
    assert rows[(1, 39)].status == 200 and rows[(1, 39)].ts == 1
    assert rows[(2, None)].length == 1540919166796.0
    assert (7, 2) in rows and (7, 3) in rows
    assert rows[(9, None)].song is None and rows[(9, None)].location == "12.50"
    assert not any(k[0] == 6 for k in rows)


def test_song_text_keeps_number_text(spark):
    configure_session(spark)
    body = '{"artist_latitude": 35.10, "artist_longitude": "-97.7431", "Title": "x", "year": "", "duration": "1.5"}'
    df = spark.createDataFrame([("a/b.json", body)], "file_path string, body string")
    row = staging.stage_songs(staging.parse_song_files(df)).collect()[0]
    assert row.artist_latitude == "35.10" and row.artist_longitude == "-97.7431"
    assert row.title is None and row.year is None and row.duration == 1.5


def test_split_records_and_paths():
    assert split_records('  {"a": 1}\n{"b": "x"}  ') == (True, ['{"a": "1"}', '{"b": "x"}'])
    assert split_records('{"a": NaN}')[0] is False
    assert split_records("") == (True, [])
    assert path_keys("$['firstName']") == ["firstName"]
    assert path_keys("$.a.b") == ["a", "b"]
    with pytest.raises(ValueError):
        path_keys("firstName")


def test_manifest_length_is_checked_first(spark):
    manifest = spark.createDataFrame([(1, "$['a']")], "position int, json_path string")
    with pytest.raises(ValueError, match="manifest has 1 paths"):
        staging.manifest_paths(manifest)


def test_file_readers_walk_nested_folders(spark):
    root = tempfile.mkdtemp(prefix="starloom-json-")
    os.makedirs(f"{root}/log_data/2024/03")
    os.makedirs(f"{root}/song_data/A/B")
    with open(f"{root}/log_data/2024/03/2024-03-01-events.json", "w") as f:
        f.write('{"userId": "1"}\n{"userId": "2"}\n')
    with open(f"{root}/log_data/top.json", "w") as f:
        f.write('{"userId": "3"}\n\n')
    with open(f"{root}/song_data/A/B/TR1.json", "w") as f:
        f.write('{\n  "song_id": "SO1",\n  "artist_latitude": 35.10\n}\n')
    lines = sorted(tuple(r) for r in read_text_lines(spark, f"{root}/log_data").collect())
    assert lines == [
        ("2024/03/2024-03-01-events.json", 1, '{"userId": "1"}'),
        ("2024/03/2024-03-01-events.json", 2, '{"userId": "2"}'),
        ("top.json", 1, '{"userId": "3"}'),
        ("top.json", 2, ""),
    ]
    files = read_text_files(spark, f"{root}/song_data")
    row = staging.stage_songs(staging.parse_song_files(files)).collect()[0]
    assert row.file_path == "A/B/TR1.json" and row.song_id == "SO1" and row.artist_latitude == "35.10"


def test_lines_of_a_file_read_in_blocks(spark, tmp_path):
    """Every line keeps its number and its file's exact path, however the file is cut."""
    lines = [f"{i} " + "x" * (i % 97) for i in range(5000)]
    (tmp_path / "day one").mkdir()
    (tmp_path / "day one" / "a b+c%20.json").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "empty.json").write_bytes(b"")
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.option("recursiveFileLookup", "true").text(str(tmp_path)).rdd.getNumPartitions() > 5
        got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert got == sorted(("day one/a b+c%20.json", i, line) for i, line in enumerate(lines, 1))


def test_resumed_load_equals_one_load(spark, sf001):
    """A load stopped after one batch and restarted twice stages each file once."""
    configure_session(spark)
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    paths = staging.manifest_paths(spark.read.parquet(f"{sf001}/path_manifest.parquet"))
    load = incremental.ResumableEventLoad(spark, tempfile.mkdtemp(prefix="starloom-resume-"), paths)
    assert load.run(lines, batches=4, stop_after=1) == 1
    partial = load.staged().count()
    assert 0 < partial
    load.run(lines, batches=4)
    assert load.run(lines, batches=4) == 0
    whole = staging.stage_events(staging.parse_event_lines(lines, paths))
    got = sorted((tuple(r) for r in load.staged().collect()), key=repr)
    want = sorted((tuple(r) for r in whole.collect()), key=repr)
    assert got == want and partial < len(want)
    assert load.rejects().count() == staging.event_rejects(staging.parse_event_lines(lines, paths)).count()


def test_incremental_fact_equals_full_build(spark, sf001):
    configure_session(spark)
    events = spark.read.parquet(f"{sf001}/play_log.parquet")
    catalogue = spark.read.parquet(f"{sf001}/song_catalog.parquet")
    fact = incremental.FileIncrementalFact(spark, tempfile.mkdtemp(prefix="starloom-fact-"))
    fact.run(events, catalogue, batches=3, stop_after=2)
    fact.run(events, catalogue, batches=3)
    fact.run(events, catalogue, batches=3)
    from starloom.plans import star

    want = sorted(map(tuple, star.build_songplays(events, catalogue, keep=("file_path",)).collect()), key=repr)
    got = sorted(map(tuple, fact.rows().collect()), key=repr)
    assert got == want


def test_registered_staging_jobs_agree(spark, sf001):
    staged = jobs.load_staging_events(spark, sf001)
    resumed = jobs.resume_staging_load(spark, sf001)
    assert sorted(map(tuple, staged.collect()), key=repr) == sorted(map(tuple, resumed.collect()), key=repr)


def test_file_load_status_accounts_for_every_line(spark, sf001):
    """Per file, staged records plus quarantined lines cover the file's non-blank
    lines, and every file appears once with its batch."""
    from pyspark.sql import functions as F

    status = jobs.file_load_status(spark, sf001)
    lines = spark.read.parquet(f"{sf001}/log_lines.parquet")
    assert status.count() == lines.select("file_path").distinct().count()
    assert status.where("batch_id is null").count() == 0
    totals = status.agg(F.sum("staged_records"), F.sum("malformed_lines"), F.sum("bad_value_lines")).first()
    configure_session(spark)
    paths = staging.manifest_paths(spark.read.parquet(f"{sf001}/path_manifest.parquet"))
    records = staging.parse_event_lines(lines, paths)
    assert totals[0] == staging.stage_events(records).count()
    rejects = staging.event_rejects(records)
    assert totals[1] == rejects.where("reason = 'malformed'").count()
    assert totals[2] == rejects.where("reason = 'bad_value'").count()


def test_texts_that_python_cannot_encode_or_nest_are_malformed():
    """Half an emoji's escape and a very deep value (made up) are quarantined, not raised."""
    from starloom.sources.jsontext import split_records

    assert split_records('{"artist":"a\\ud83d"}') == (False, [])
    assert split_records('{"a":' + "[" * 200_000 + "]" * 200_000 + "}") == (False, [])
    assert split_records('{"a":"\\ud83d\\ude00"}')[0]


def test_many_records_carry_their_text_once(spark):
    from pyspark.sql.types import LongType, StructField, StructType

    from starloom.sources.jsontext import parse_records

    body = " ".join('{"n": %d}' % i for i in range(2000))
    texts = spark.createDataFrame([("f", body)], "file_path string, body string")
    found = parse_records(texts, "body", StructType([StructField("n", LongType())]), [["n"]], ["file_path"])
    assert found.count() == 2000
    assert found.where("body IS NOT NULL").count() == 1
