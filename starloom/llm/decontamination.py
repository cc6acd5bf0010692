"""Documents that hold benchmark items, found in a latent semantic space.

Passages of documents are TF-IDF vectors over the benchmark's words. A randomised
singular value decomposition over all passages gives a space of few dimensions, in which
passages near an item are candidates. A candidate is a leak if the longest common
subsequence with the item covers nearly all of the item, or much of it together with the
item's answer (a paraphrase). Where items come without answers, the end of the item stands
for it, and most of its words must be there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import ALPHANUMERIC, find_words, slices
from starloom.session import new_run_dir

STEP = 32  # words; a passage is two steps, and passages overlap by one
RANK = 64
RAREST = 8  # words of each item that always count, however often they stand in documents
ITEMS = 2_000  # benchmark items handled together, which bounds what every task holds
VERBATIM, PARAPHRASE = 0.85, 0.6  # least shares of an item in the common subsequence
ANSWER, STAND_IN = 0.9, 0.5  # least shares of a given answer, and of the words that stand for one


class Items(NamedTuple):
    """Benchmark items as word numbers (from 1; 0 is any other word)."""

    ids: list
    terms: list[np.ndarray]
    answers: list[np.ndarray]
    answer_shares: np.ndarray  # how much of each answer a paraphrase must hold
    words: np.ndarray  # hashes, sorted; a word's number is its place plus 1


def last_sentence(text: str) -> str:
    """The last of several sentences; nothing if there is only one."""
    sentences = [s for s in text.replace("\n", ". ").split(". ") if s.strip(" .")]
    return sentences[-1] if len(sentences) > 1 else ""


def read_items(rows: list) -> Items:
    """Items from (id, text, answer) rows.

    Without an answer, the last of several sentences stands for it. For a single sentence it
    is the tenth of its words that fewest items hold, of equally rare ones the last.
    """
    texts = [r[1] or "" for r in rows]
    answers = [r[2] or last_sentence(t) for r, t in zip(rows, texts, strict=True)]
    shares = np.array([ANSWER if r[2] else STAND_IN for r in rows])
    found = find_words(pa.array(texts + answers, pa.string()), ALPHANUMERIC)
    words = np.unique(found.hash)
    numbers = np.split(np.searchsorted(words, found.hash) + 1, np.searchsorted(found.row, np.arange(1, 2 * len(rows))))
    terms, answers = numbers[: len(rows)], numbers[len(rows) :]
    held = np.bincount(np.concatenate([np.unique(t) for t in terms]), minlength=len(words) + 1)
    for i, own in enumerate(terms):
        if not len(answers[i]):
            order = np.lexsort((-np.arange(len(own)), held[own]))
            answers[i] = own[np.sort(order[: -(-len(own) // 10)])]
    return Items([r[0] for r in rows], terms, answers, shares, words)


def weigh_terms(items: Items, counts: np.ndarray) -> np.ndarray:
    """Weight of every term from the number of steps it stands in; ``counts[0]`` is that of all steps.

    Words of many steps tell little and get none. A leak in many documents makes an item's
    own words as common, so the rarest words of every item keep theirs.
    """
    weight = np.log1p((counts[0] + 1) / (counts + 1))
    kept = (counts <= counts[0] / 300) | (counts <= 5)
    for terms in items.terms:
        own = np.unique(terms)
        kept[own[np.argsort(counts[own], kind="stable")[:RAREST]]] = True
    kept[0] = False
    return weight * kept


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with ``a``'s places as bits of one number."""
    places: dict[int, int] = {}
    for at, term in enumerate(a.tolist()):
        places[term] = places.get(term, 0) | 1 << at
    full = (1 << len(a)) - 1
    row = full
    for term in b.tolist():
        if match := places.get(term, 0) & row:
            row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def steps_of(terms: np.ndarray, sizes: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weighted terms and the step each stands in; the row of every step, and its first word in the row."""
    per_row = -(-sizes // STEP)
    first_step = np.cumsum(per_row) - per_row
    before = np.cumsum(sizes) - sizes
    at = np.flatnonzero(weight[terms] > 0)
    row = np.repeat(np.arange(len(sizes)), sizes)[at]
    step_row = np.repeat(np.arange(len(sizes)), per_row)
    return terms[at], first_step[row] + (at - before[row]) // STEP, step_row, (np.arange(len(step_row)) - first_step[step_row]) * STEP


def sum_by(values: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """Sums of rows of ``values`` by ``group``, which is in order."""
    out = np.zeros((count, values.shape[1]), np.float32)
    if len(group):
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        out[group[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def term_type(n_terms: int) -> np.dtype:
    """The smallest number type that holds every term, in which sequences are stored."""
    return np.min_scalar_type(n_terms)


def term_batches(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of stored term sequences: the rows, all their terms, and the number per row."""
    kind = term_type(n_terms)
    for whole in batches:
        for batch in slices(whole, "terms", 2 << 20):
            sizes = np.array([len(x) // kind.itemsize for x in batch.column("terms").to_pylist()], np.int64)
            yield batch, np.frombuffer(b"".join(batch.column("terms").to_pylist()), kind), sizes


def latent_space(sequences: DataFrame, weight: np.ndarray, seed: int = 5) -> np.ndarray:
    """Directions (terms by ``RANK``) of most variance among all passages, by randomised SVD.

    Each is scaled halfway to equal variance: common topics then don't drown rare ones, nor
    chance words an item that many documents hold.
    One pass multiplies a random matrix by the passages and back, a second one measures the
    passages within its range. Sums over passages are made by the tasks and by Spark.
    """
    n_terms = len(weight)
    names = [f"v{i}" for i in range(RANK)]
    sums = [F.sum(c).alias(c) for c in names]

    def multiply(matrix: np.ndarray, back: bool) -> np.ndarray:
        matrix = (matrix * weight[:, None]).astype(np.float32)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_terms if back else RANK, RANK))
            for _, terms, sizes in term_batches(batches, n_terms):
                term, step, step_row, _ = steps_of(terms, sizes, weight)
                passages = sum_by(matrix[term], step, len(step_row))
                if back:
                    order = np.argsort(term, kind="stable")
                    total += sum_by(passages[step[order]], term[order], n_terms)
                else:
                    total += passages.T @ passages
            used = np.flatnonzero(total.any(1))
            yield pa.record_batch([pa.array(used.astype(np.int32)), *map(pa.array, np.ascontiguousarray(total[used].T))], ["place", *names])

        schema = ", ".join(["place int", *(f"{c} double" for c in names)])
        found = map_batches(sequences.select("terms"), add_up, schema).groupBy("place").agg(*sums).toArrow()
        result = np.zeros((n_terms if back else RANK, RANK))
        if found.num_rows:
            result[found.column("place").to_numpy()] = np.stack([found.column(c).to_numpy() for c in names], axis=1)
        return result * weight[:, None] if back else result

    start = np.random.default_rng(seed).normal(size=(n_terms, RANK))
    basis, _ = np.linalg.qr(multiply(start, True))
    if basis.shape[1] < RANK:
        basis = np.pad(basis, ((0, 0), (0, RANK - basis.shape[1])))
    variance, turn = np.linalg.eigh(multiply(basis, False))
    return basis @ (turn / np.maximum(variance, variance.max(initial=0) * 1e-6 + 1e-12) ** 0.25)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    least_cosine: float = 0.35,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    answer_column: str | None = None,
) -> DataFrame:
    """One row per document and benchmark item it holds.

    Columns: ``id_column``, ``item_id_column``, cosine (in the latent space), item_share
    (of the item's words in the longest common subsequence), has_answer and first_word
    (where the passage begins). Words are alphanumeric runs, A-Z lower-cased. NULL or empty
    texts and items match nothing; repeated rows and NULL ids count as one document.

    The benchmark is read in blocks of about ``ITEMS`` rows, each compared with all
    documents. The documents' words are stored in the shared folder as numbers first.
    """
    spark = docs.sparkSession
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_id_column), F.col(item_text_column).alias("text"), answer.alias("answer")).where("trim(text) != ''")
    blocks = -(-items.count() // ITEMS)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(*items.columns), F.lit(blocks)) == block).collect()
        leaks = _find_block(docs.select(F.col(id_column), F.col(text_column).alias("text")), read_items(rows), least_cosine, benchmark.schema[item_id_column])
        found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        schema = f"{item_id_column} {benchmark.schema[item_id_column].dataType.simpleString()}, cosine double, item_share double, has_answer boolean, first_word long"
        return spark.createDataFrame([], f"{id_column} {docs.schema[id_column].dataType.simpleString()}, {schema}")
    return found


def _find_block(docs: DataFrame, items: Items, least_cosine: float, item_field) -> DataFrame:
    spark, id_column = docs.sparkSession, docs.columns[0]
    id_type, item_type = docs.schema[id_column].dataType.simpleString(), item_field.dataType.simpleString()
    words = items.words
    kind = term_type(len(words) + 1)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << 20, bool)
        slots[words >> np.uint64(44)] = True
        for whole in batches:
            for batch in slices(whole):
                found = find_words(batch.column(1), ALPHANUMERIC)
                terms = np.zeros(len(found.hash), kind)
                likely = np.flatnonzero(slots[found.hash >> np.uint64(44)])
                place = np.minimum(np.searchsorted(words, found.hash[likely]), len(words) - 1)
                terms[likely] = np.where(words[place] == found.hash[likely], place + 1, 0)
                ends = np.append(0, np.cumsum(np.bincount(found.row, minlength=batch.num_rows)) * kind.itemsize)
                raw = terms.tobytes()
                yield pa.record_batch([batch.column(0), pa.array([raw[a:b] for a, b in zip(ends, ends[1:], strict=False)], pa.binary())], ["id", "terms"])

    folder = new_run_dir(spark, "benchmark-terms")
    map_batches(docs, number, f"id {id_type}, terms binary").write.parquet(folder)
    sequences = spark.read.schema(f"id {id_type}, terms binary").parquet(folder)

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for _, terms, sizes in term_batches(batches, len(words) + 1):
            term, step, step_row, _ = steps_of(terms, sizes, np.append(0, np.ones(len(words))))
            order = np.argsort(term, kind="stable")
            term, step = term[order], step[order]
            new = np.append(True, (term[1:] != term[:-1]) | (step[1:] != step[:-1]))[: len(term)]
            total += np.bincount(term[new], minlength=len(total))
            total[0] += len(step_row)
        yield pa.record_batch({"term": np.arange(len(total), dtype=np.int32), "n": total})

    counts = np.zeros(len(words) + 1)
    for term, n in map_batches(sequences.select("terms"), count_passages, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    weight = weigh_terms(items, counts)
    space = (latent_space(sequences, weight) * weight[:, None]).astype(np.float32)

    # Items as passages of their own, each with its vector, its item and its place in it.
    lengths = np.array([len(t) for t in items.terms])
    term, step, item_of, place_of = steps_of(np.concatenate(items.terms), lengths, weight)
    halves = sum_by(space[term], step, len(item_of))
    follows = np.append(item_of[1:] == item_of[:-1], False)
    queries = halves.copy()
    queries[follows] += halves[np.flatnonzero(follows) + 1]
    whole = follows | (place_of == 0)  # a last half alone is part of the passage before it
    queries, item_of, place_of = queries[whole], item_of[whole], place_of[whole]
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-9)
    holds = np.zeros((len(items.ids), len(weight) // 8 + 1), np.uint8)  # a bit per item and term
    for i, terms in enumerate(items.terms):
        np.bitwise_or.at(holds[i], terms >> 3, (1 << (terms & 7)).astype(np.uint8))
    own_weight = np.array([weight[np.unique(t)].sum() for t in items.terms])
    shared = spark.sparkContext.broadcast((items, weight, space, queries, item_of, place_of, holds, own_weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weight, space, queries, item_of, place_of, holds, own_weight = shared.value
        for batch, terms, sizes in term_batches(batches, len(weight)):
            before = np.cumsum(sizes) - sizes
            term, step, step_row, step_word = steps_of(terms, sizes, weight)
            n = len(step_row)
            halves = sum_by(space[term], step, n)
            follows = np.flatnonzero(step_row[1:] == step_row[:-1])
            passages = halves.copy()
            passages[follows] += halves[follows + 1]
            passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)
            leaks = {}
            for first in range(0, n, 1 << 13):
                cosines = passages[first : first + (1 << 13)] @ queries.T
                at, query = np.nonzero(cosines >= least_cosine)
                cosine = cosines[at, query]
                at += first
                item = item_of[query]
                # The words that count must be largely those of the item before the exact comparison.
                begin, end = np.searchsorted(step, at), np.searchsorted(step, at + 2)
                size = end - begin
                pair = np.repeat(np.arange(len(at)), size)
                near = term[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[pair]]
                common = np.bincount(pair, weight[near] * (holds[item[pair], near >> 3] >> (near & 7) & 1), len(at))
                whole = np.minimum(own_weight[item], np.bincount(pair, weight[near], len(at)))
                for k in np.flatnonzero(common >= 0.3 * whole):
                    row, i = step_row[at[k]], item[k]
                    size = len(items.terms[i])
                    guess = step_word[at[k]] - place_of[query[k]]
                    low, high = max(guess - STEP, 0), min(guess + size + 2 * STEP, sizes[row])
                    key = (row, i, low)
                    if key in leaks:
                        continue
                    region = terms[before[row] + low : before[row] + high]
                    share = common_length(items.terms[i], region) / size
                    answer = items.answers[i]
                    has_answer = bool(len(answer)) and common_length(answer, region) >= items.answer_shares[i] * len(answer)
                    leaks[key] = (float(cosine[k]), share, has_answer, share >= VERBATIM or (share >= PARAPHRASE and has_answer))
            kept = [(row, i, low, *x[:3]) for (row, i, low), x in leaks.items() if x[3]]
            columns = list(zip(*kept, strict=True)) if kept else [[]] * 6
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(columns[0], pa.int64())),
                    pa.array(columns[1], pa.int32()),
                    pa.array(columns[3], pa.float64()),
                    pa.array(columns[4], pa.float64()),
                    pa.array(columns[5], pa.bool_()),
                    pa.array(columns[2], pa.int64()),
                ],
                ["id", "item", "cosine", "item_share", "has_answer", "first_word"],
            )

    found = map_batches(sequences, search, f"id {id_type}, item int, cosine double, item_share double, has_answer boolean, first_word long")
    best = found.groupBy("id", "item").agg(
        F.max("cosine").alias("cosine"),
        F.max("item_share").alias("item_share"),
        F.bool_or("has_answer").alias("has_answer"),
        F.max_by("first_word", "item_share").alias("first_word"),
    )
    names = spark.createDataFrame(list(enumerate(items.ids)), f"item int, `{item_field.name}` {item_type}")
    return best.join(F.broadcast(names), "item").select(F.col("id").alias(id_column), item_field.name, "cosine", "item_share", "has_answer", "first_word")
