"""Removal of passages that several documents share, found as runs of sentences.

Every run of consecutive sentences with enough words is hashed, and runs are joined over
the whole corpus. Of equal runs the first stays; the sentences of all others go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.id_filter import split_by_ids
from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import BY_SPACE, Words, find_words, mix, powers, slices
from starloom.session import new_run_dir

LONGEST = 12  # words; longer sentences are cut, so that any passage of some length holds several
NEAR = 4  # words on each side that decide where a long sentence is cut
LEAST_WORDS = 20  # in a run


def find_sentences(words: Words, breaks: int) -> np.ndarray:
    """First word of every sentence.

    A sentence ends after ``.``, ``!`` or ``?`` at the end of a word, at ``breaks`` or more
    line breaks in a row and at the end of its text. One of more than ``LONGEST`` words is cut after each word whose hash
    is the least among its neighbours: a passage is then cut alike wherever it begins.
    """
    n = len(words.row)
    if not n:
        return np.empty(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 10, dtype=np.int32)])
    ends = np.isin(words.data[words.end - 1], list(b".!?"))
    ends[-1] = True
    ends[:-1] |= (words.row[1:] != words.row[:-1]) | (lines[words.start[1:]] - lines[words.end[:-1]] >= breaks)
    sizes = np.diff(np.flatnonzero(ends), prepend=-1)
    least = np.repeat(sizes > LONGEST, sizes)
    for step in range(1, NEAR + 1):
        left, right = words.hash[:-step], words.hash[step:]
        apart = words.row[:-step] != words.row[step:]
        least[:-step] &= apart | (left <= right)
        least[step:] &= apart | (right <= left)
    return np.append(0, np.flatnonzero(ends | least)[:-1] + 1)


def divide(words: Words) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """First word and number of words of every part, and the parts that begin sentences, in two ways.

    Lines of a list are sentences of their own, lines of wrapped prose are not. Texts don't
    tell which they hold, so sentences are found both with single line breaks as ends and
    without, and parts are what both ways leave whole.
    """
    ways = [find_sentences(words, breaks) for breaks in (1, 2)]
    first = np.union1d(*ways)
    return first, np.diff(np.append(first, len(words.row))), [np.searchsorted(first, way) for way in ways]


def shortest_runs(row: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of every run, from each sentence's row and number of words.

    From each sentence on, and up to each sentence, the shortest run of at least two
    sentences and ``LEAST_WORDS`` words: together they cover any repeated passage.
    """
    n = len(row)
    before = np.concatenate([[0], np.cumsum(sizes)])
    each = np.arange(n)
    forward = np.maximum(np.searchsorted(before, before[:-1] + LEAST_WORDS) - 1, each + 1)
    backward = np.minimum(np.searchsorted(before, before[1:] - LEAST_WORDS, "right") - 1, each - 1)
    start = np.concatenate([each, backward])
    end = np.concatenate([forward, each])
    inside = (start >= 0) & (end < n)
    start, end = start[inside], end[inside]
    inside = row[start] == row[end]
    return start[inside], end[inside]


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last part (from 0 in each row) and hash of every run of sentences."""
    first, sizes, ways = divide(words)
    n = len(first)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    row = words.row[first]
    found = []
    for way in ways:
        start, end = shortest_runs(row[way], np.diff(np.append(first[way], len(words.row))))
        found.append(way[start] * n + np.append(way, n)[end + 1] - 1)
    runs = np.unique(np.concatenate(found))
    start, end = runs // n, runs % n
    # A run's hash covers its words alone, so that it is the same however they are divided.
    place = np.arange(len(words.row)) - np.repeat(first, sizes)
    hashes = np.add.reduceat(words.hash * powers()[0][place], first)
    value = np.zeros(len(start), np.uint64)
    left = np.arange(len(start))
    step = 0
    while len(left):
        part = start[left] + step
        value[left] += hashes[part] * powers()[0][first[part] - first[start[left]]]
        step += 1
        left = left[start[left] + step <= end[left]]
    base = np.searchsorted(row, row[start])
    return row[start], start - base, end - base, mix(value)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and with n_sentences, n_removed and removed_words.

    Runs are compared with A-Z lower-cased and white space ignored. The first of equal runs
    is the one of the smallest id, then the earliest. Texts without repeats stay as they
    are; removed sentences go with the white space after them, and a text may end up empty.
    NULL texts stay NULL. Rows that share id and text count as one document; other rows under
    one id are documents of their own. A NULL id comes first. Columns with the names of the added ones are replaced.
    The line breaks of wrapped prose don't matter; sentences are counted as they divide it.
    Runs and the places of repeats are stored in the shared folder.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()

    names = ["run", "id", "key", "first", "last"]

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                row, first, last, run = find_runs(find_words(batch.column(1), BY_SPACE))
                of_row = batch.select(["id", "key"]).take(pa.array(row))
                yield pa.record_batch([pa.array(run.view(np.int64)), *of_row.columns, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("key"))
    schema = f"run long, id {id_type}, key long, first int, last int"
    folder = new_run_dir(spark, "sentence-runs")
    map_batches(rows, list_runs, schema).write.parquet(folder)
    runs = spark.read.schema(schema).parquet(folder)
    repeated = (
        runs.groupBy("run")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "key", "first")).alias("kept"))
        .where("n > 1")
        .select("run", "kept")
    )
    # Stored, so that the join deals both sides anew and can split a run with very many copies.
    repeated.write.parquet(f"{folder}-repeated")
    repeated = spark.read.schema(repeated.schema).parquet(f"{folder}-repeated")
    covered = (
        runs.join(repeated, "run")
        .where(~F.struct("id", "key", "first").eqNullSafe(F.col("kept")))
        .groupBy(F.col("id").alias("_covered_id"), F.col("key").alias("_covered_key"))
        .agg(F.collect_set(F.struct("first", "last")).alias("_covered"))
    )
    covered.write.parquet(f"{folder}-covered")
    covered = spark.read.schema(covered.schema).parquet(f"{folder}-covered")
    columns = [c for c in docs.columns if c not in ("n_sentences", "n_removed", "removed_words")]
    whole, likely = split_by_ids(docs.select(*columns), id_column, covered.select("_covered_id"))
    same = F.col(id_column).eqNullSafe(F.col("_covered_id")) & (F.xxhash64(text_column) == F.col("_covered_key"))
    joined = likely.join(covered, same, "left").drop("_covered_id", "_covered_key")
    joined = joined.unionByName(whole.withColumn("_covered", F.lit(None).cast(covered.schema["_covered"].dataType)))
    place = columns.index(text_column)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_column):
                texts = batch.column(place)
                words = find_words(texts, BY_SPACE)
                first, sizes, _ = divide(words)
                per_row = np.bincount(words.row[first], minlength=len(texts)) if len(first) else np.zeros(len(texts), np.int64)
                before = np.cumsum(per_row) - per_row
                gone = np.zeros(len(first), bool)
                lists = batch.column(len(columns))
                hit = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
                result = texts
                if len(hit):
                    text_start = np.cumsum([0, *(len(t) if t else 0 for t in texts.cast(pa.binary()).to_pylist())])
                    changed = {}
                    for row in hit:
                        begin, end = before[row], before[row] + per_row[row]
                        for run in lists[row].as_py():
                            gone[begin + run["first"] : begin + run["last"] + 1] = True
                        cuts = np.append(words.start[first[begin:end]], text_start[row + 1]) - text_start[row]
                        text = texts[row].as_py().encode()
                        kept = [text[: cuts[0]], *(text[a:b] for a, b, x in zip(cuts, cuts[1:], gone[begin:end], strict=False) if not x)]
                        changed[row] = b"".join(kept).decode()
                    result = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type)
                of_row = np.repeat(np.arange(len(texts)), per_row)
                arrays = [*batch.columns[:place], result, *batch.columns[place + 1 : len(columns)], pa.array(per_row)]
                arrays += [pa.array(np.bincount(of_row, x, len(texts)).astype(np.int64)) for x in (gone, gone * sizes)]
                yield pa.record_batch(arrays, [*columns, "n_sentences", "n_removed", "removed_words"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return map_batches(joined, remove, f"{fields}, n_sentences long, n_removed long, removed_words long")
