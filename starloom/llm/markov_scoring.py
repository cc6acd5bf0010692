"""Likelihood of texts under a hidden Markov model learnt from the corpus.

Hidden states emit symbols. Each of the most frequent words is a symbol of its own; all
others share symbols by hash, and such a symbol then gives a word in proportion to its
count, with one unseen word per symbol. The model is thus a distribution over all texts.

Word counts are exact over all learning texts. The most frequent words are looked up in
the tasks; the others are joined to their counts, once per word and text, and no frequent
word is left that could crowd one partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import BY_SPACE, find_words, mix, slices
from starloom.session import new_run_dir

END = np.uint64(0x454E44)  # the token that ends each text
FREQUENT = 1 << 18  # words whose counts every task holds
OWN_SYMBOL = 4000  # of those, words with a symbol of their own
SHARED = 96  # symbols for all other words
SEGMENT = 1024  # tokens that learning takes as one sequence; scoring takes whole texts
_SLOT = np.uint64(64 - 22)


class Chain(NamedTuple):
    """Chances of the first state, of the next state by state, and of symbols by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Lexicon:
    """The most frequent words by hash, with their counts and symbols."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        slots = np.full(1 << 22, -1, np.int32)
        slots[(words >> _SLOT)[::-1]] = np.arange(len(words), dtype=np.int32)[::-1]
        held = slots[words >> _SLOT] == np.arange(len(words))  # the rest share a slot and count as rare
        self.words, self.counts = words[held], counts[held]

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each token's word, -1 for rare ones, and each token's symbol."""
        if not hasattr(self, "slots"):
            self.slots = np.full(1 << 22, -1, np.int32)
            self.slots[self.words >> _SLOT] = np.arange(len(self.words), dtype=np.int32)
        index = self.slots[tokens >> _SLOT]
        if len(self.words):
            index[self.words[index] != tokens] = -1
        shared = (tokens % np.uint64(SHARED)).astype(np.int32) + OWN_SYMBOL
        return index, np.where((index >= 0) & (index < OWN_SYMBOL), index, shared)

    def __getstate__(self) -> dict:
        return {"words": self.words, "counts": self.counts}


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text closed by END, and the number per text."""
    words = find_words(texts, BY_SPACE)
    sizes = np.bincount(words.row, minlength=len(texts)) + 1
    tokens = np.full(len(words.row) + len(texts), END)
    tokens[np.arange(len(words.row)) + words.row] = words.hash
    return tokens, sizes


def forward(chain: Chain, symbols: np.ndarray, sizes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list, np.ndarray]:
    """Log10 likelihood of each sequence by the scaled forward recursion over all at once.

    ``symbols`` holds the sequences one after another. With ``keep``, also the state
    chances and scales per step, for the sequences in the returned order (longest first).
    """
    order = np.argsort(-sizes, kind="stable")
    begin = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(1, int(sizes.max(initial=0)) + 1), "right")
    emit = np.ascontiguousarray(chain.emit.T)
    total, steps, state = np.zeros(len(sizes)), [], None
    for t, n in enumerate(active):
        now = emit[symbols[begin[:n] + t]]
        now = now * (chain.start if t == 0 else state[:n] @ chain.move)
        scale = now.sum(1)
        state = now / scale[:, None]
        total[:n] += np.log10(scale)
        if keep:
            steps.append((state, scale))
    result = np.empty(len(sizes))
    result[order] = total
    return result, steps, begin


def expected_counts(chain: Chain, symbols: np.ndarray, sizes: np.ndarray) -> Chain:
    """How often the sequences start in, move between and emit from the states, as expected."""
    _, steps, begin = forward(chain, symbols, sizes, keep=True)
    emit, n_states = np.ascontiguousarray(chain.emit.T), len(chain.start)
    move, at, share = np.zeros((n_states, n_states)), [], []
    later, ahead = np.ones((0, n_states)), None
    for t in range(len(steps) - 1, -1, -1):
        state, scale = steps[t]
        n = len(state)
        after = np.ones((n, n_states))
        if len(later):
            after[: len(later)] = ahead @ chain.move.T
            move += state[: len(later)].T @ ahead
        places = begin[:n] + t
        at.append(symbols[places])
        share.append(state * after)
        later = after
        ahead = emit[at[-1]] * after / scale[:, None]
    where, shares = np.concatenate(at), np.concatenate(share)
    emitted = np.stack([np.bincount(where, shares[:, s], chain.emit.shape[1]) for s in range(n_states)])
    return Chain(share[-1].sum(0), move * chain.move, emitted)


def learn_chain(texts: DataFrame, lexicon: Lexicon, states: int = 6, rounds: int = 3, seed: int = 3) -> Chain:
    """A chain fitted to all rows of ``text`` by ``rounds`` of Baum-Welch.

    Each task adds up the expected counts of its texts; Spark sums them over tasks.
    """
    n_symbols = OWN_SYMBOL + SHARED
    random = np.random.default_rng(seed)
    usual = np.full(n_symbols, 1.0)
    usual[: min(len(lexicon.counts), OWN_SYMBOL)] += lexicon.counts[:OWN_SYMBOL]
    usual[OWN_SYMBOL:] += lexicon.counts[OWN_SYMBOL:].sum() / SHARED
    emit = usual * np.exp(random.normal(0, 0.7, (states, n_symbols)))
    chain = Chain(np.full(states, 1 / states), np.full((states, states), 0.3 / states) + 0.7 * np.eye(states), emit / emit.sum(1, keepdims=True))
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], chain: Chain = chain) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros_like(part) for part in chain]
            for whole in batches:
                for batch in slices(whole):
                    tokens, sizes = text_tokens(batch.column(0))
                    pieces = -(-sizes // SEGMENT)
                    lengths = np.full(pieces.sum(), SEGMENT)
                    lengths[np.cumsum(pieces) - 1] = sizes - SEGMENT * (pieces - 1)
                    for part, found in zip(sums, expected_counts(chain, shared.value.look_up(tokens)[1], lengths), strict=True):
                        part += found
            flat = np.concatenate([part.ravel() for part in sums])
            yield pa.record_batch({"place": np.arange(len(flat), dtype=np.int32), "n": flat})

        found = map_batches(texts.select("text"), add_up, "place int, n double").groupBy("place").agg(F.sum("n").alias("n"))
        flat = np.zeros(states * (1 + states + n_symbols))
        for place, n in found.collect():  # one row per parameter of the model
            flat[place] = n
        start, move, emit = np.split(flat, [states, states + states**2])
        start, move, emit = start + 1, move.reshape(states, states) + 1, emit.reshape(states, -1) + 0.01 * usual / usual.mean()
        chain = Chain(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    return chain


def score_texts(docs: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document, scored by models learnt from the rows for which ``may_learn`` holds.

    Columns: ``id_column``; n_tokens (words between white space, A-Z lower-cased, and one
    end); n_known (tokens seen in learning); train_tokens; base_score, the sum of
    log10((count + 1) / (train_tokens + distinct tokens + 1)); and score, the log10
    likelihood of the whole text under the hidden Markov model. ``may_learn`` may name
    ``id_column``; NULL counts as false. NULL and empty texts are an end alone. Repeated
    rows and NULL ids give a row each; other columns are ignored. Word counts are stored
    in the shared folder.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    learning = rows.where(may_learn).select("text")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                word, n = np.unique(text_tokens(batch.column(0))[0], return_counts=True)
                yield pa.record_batch({"word": word.view(np.int64), "n": n})

    folder = new_run_dir(spark, "word-counts")
    map_batches(learning, count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(folder)
    counts = spark.read.schema("word long, n long").parquet(folder)
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    lexicon = Lexicon(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy())
    chain = learn_chain(learning, lexicon)

    # Weight of all words behind each shared symbol, and one unseen word.
    weight = np.ones(SHARED)
    low, high = F.col("word").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("word", 32)
    shared_symbol = ((high % SHARED) * ((1 << 32) % SHARED) + low % SHARED) % SHARED
    for symbol, total in counts.groupBy(shared_symbol.cast("int")).agg(F.sum(F.col("n") + 1)).collect():
        weight[symbol] += total
    own = lexicon.words[:OWN_SYMBOL]
    np.subtract.at(weight, (own % np.uint64(SHARED)).astype(int), lexicon.counts[:OWN_SYMBOL] + 1)
    log_weight = np.concatenate([np.zeros(OWN_SYMBOL), np.log10(weight)])
    shared = spark.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, seen = shared.value, TaskContext.get().partitionId() << 40
        log_count = np.log10(lexicon.counts + 1.0)
        for whole in batches:
            for batch in slices(whole):
                n = batch.num_rows
                tokens, sizes = text_tokens(batch.column(1))
                row = np.repeat(np.arange(n), sizes)
                index, symbols = lexicon.look_up(tokens)
                likelihood = forward(chain, symbols, sizes)[0] - np.bincount(row, log_weight[symbols], n)
                known = index >= 0
                logs = np.bincount(row[known], log_count[index[known]], n).astype(float)  # counts are integers where no token is known
                within = known & (symbols >= OWN_SYMBOL)
                likelihood += np.bincount(row[within], log_count[index[within]], n)
                yield pa.record_batch(
                    {
                        "row": seen + np.arange(n),
                        "id": batch.column(0),
                        "word": mix((seen + np.arange(n)).astype(np.uint64)).view(np.int64),  # any word, to spread these rows
                        "times": pa.nulls(n, pa.int64()),
                        "n_tokens": sizes,
                        "n_known": np.bincount(row[known], minlength=n),
                        "log_counts": logs,
                        "likelihood": likelihood,
                    }
                )
                rare_row, rare = row[~known], tokens[~known]
                order = np.lexsort((rare, rare_row))
                rare_row, rare = rare_row[order], rare[order]
                new = np.flatnonzero(np.append(True, (rare_row[1:] != rare_row[:-1]) | (rare[1:] != rare[:-1]))[: len(rare)])
                m = len(new)
                yield pa.record_batch(
                    {
                        "row": seen + rare_row[new],
                        "id": pa.nulls(m, batch.column(0).type),
                        "word": rare[new].view(np.int64),
                        "times": np.diff(np.append(new, len(rare))),
                        **{c: pa.nulls(m, pa.int64()) for c in ("n_tokens", "n_known")},
                        **{c: pa.nulls(m, pa.float64()) for c in ("log_counts", "likelihood")},
                    }
                )
                seen += n

    schema = f"row long, id {id_type}, word long, times long, n_tokens long, n_known long, log_counts double, likelihood double"
    parts = map_batches(rows, score, schema)
    of_rare = F.coalesce(F.sum(F.col("times") * F.log10(F.col("n") + 1)), F.lit(0.0))
    return (
        parts.join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_column),
            F.max("n_tokens").alias("n_tokens"),
            (F.max("n_known") + F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))), F.lit(0))).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (F.max("log_counts") + of_rare - F.max("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1)))).alias("base_score"),
            (F.max("likelihood") + of_rare).alias("score"),
        )
        .drop("row")
    )
