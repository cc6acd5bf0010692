"""Toxic texts, learnt from confirmed toxic examples and unlabelled text.

Nobody labels all toxic documents, so the rest can't serve as clean examples. The model
minimises the non-negative positive-unlabelled risk instead: the loss of unlabelled text
as clean, less the share of it that the class prior says is toxic, held at zero or above.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import ALPHANUMERIC, find_words, mix, range_hashes, slices

STEMS = (4, 5)  # bytes of a word's opening that count as features besides the word
#: Occurrences in a text from which a feature counts once more, and what marks its hash then.
REPEATS = ((2, np.uint64(0x5851F42D4C957F2D)), (4, np.uint64(0x14057B7EF767814F)))


class Model(NamedTuple):
    """Weights by feature hash (sorted), and the score of a text without features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature hash) pairs, by row: words, word openings and their repeats.

    One such word may stand in a clean text by chance, several rarely do. With ``known``,
    only those features are listed.
    """
    words = find_words(texts, ALPHANUMERIC)
    rows, hashes = [words.row], [words.hash]
    for size in STEMS:
        long = words.end - words.start > size
        start = words.start[long]
        rows.append(words.row[long])
        hashes.append(mix(range_hashes(words.data, start, start + size) + np.uint64(size)))
    row, feature = np.concatenate(rows), np.concatenate(hashes)
    if known is not None:
        plain = np.unique(np.concatenate([known, *(known ^ mark for _, mark in REPEATS)]))
        likely = np.zeros(1 << 20, bool)
        likely[plain >> np.uint64(44)] = True
        some = np.flatnonzero(likely[feature >> np.uint64(44)])
        some = some[np.isin(feature[some], plain)]
        row, feature = row[some], feature[some]
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(row)))
    again = [(first[times >= least], mark) for least, mark in REPEATS]
    row = np.concatenate([row[first], *(row[at] for at, _ in again)])
    feature = np.concatenate([feature[first], *(feature[at] ^ mark for at, mark in again)])
    if known is not None:
        some = np.isin(feature, known)
        row, feature = row[some], feature[some]
    order = np.argsort(row, kind="stable")
    return row[order], feature[order]


def document_counts(docs: DataFrame, known: np.ndarray | None = None) -> DataFrame:
    """``feature`` (hash as long) and the number ``n`` of texts that hold it, over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                feature, n = np.unique(text_features(batch.column("text"), known)[1], return_counts=True)
                yield pa.record_batch({"feature": feature.view(np.int64), "n": n})

    return map_batches(docs, count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def fit_risk(
    row: np.ndarray, feature: np.ndarray, toxic: np.ndarray, n_features: int, prior: float, steps: int = 400, rate: float = 0.1, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model by the non-negative positive-unlabelled risk.

    ``row`` and ``feature`` list the features of each example; ``toxic`` tells positive
    examples from unlabelled ones. Adam steps over all examples; where the corrected risk
    of the clean class turns negative, the step undoes it. As these steps can leave the bias
    anywhere when examples are few, it is set in the end so that the mean score of unlabelled
    text is the prior.
    """
    weights, bias = np.zeros(n_features), -1.0
    first, second = np.zeros(n_features + 1), np.zeros(n_features + 1)
    positive, unlabelled = toxic / max(toxic.sum(), 1), ~toxic / max((~toxic).sum(), 1)
    for step in range(1, steps + 1):
        score = np.bincount(row, weights[feature], len(toxic)) + bias
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        clean_loss = np.logaddexp(0, score)
        clean_risk = unlabelled @ clean_loss - prior * (positive @ clean_loss)
        slope = (unlabelled - prior * positive) * chance
        slope = prior * positive * (chance - 1) + slope if clean_risk >= 0 else -slope
        gradient = np.append(np.bincount(feature, slope[row], n_features) + decay * weights, slope.sum())
        first += 0.1 * (gradient - first)
        second += 0.001 * (gradient**2 - second)
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights -= move[:-1]
        bias -= move[-1]
    scores = np.bincount(row, weights[feature], len(toxic))[~toxic]
    low, high = -30.0 - np.abs(scores).max(initial=0), 30.0 + np.abs(scores).max(initial=0)
    while high - low > 1e-9:
        bias = (low + high) / 2
        low, high = (low, bias) if np.mean(1 / (1 + np.exp(-np.clip(scores + bias, -30, 30)))) > prior else (bias, high)
    return weights, float(low)


def train(
    docs: DataFrame,
    labels: DataFrame,
    may_learn: Column,
    max_toxic: int = 10_000,
    max_unlabelled: int = 30_000,
    max_features: int = 20_000,
    prior: float | None = None,
    seed: int = 7,
) -> Model:
    """A model from up to ``max_toxic`` toxic and ``max_unlabelled`` unlabelled documents.

    ``docs`` has id and text, ``labels`` id and toxic (0, 1 or NULL). Both samples are the
    smallest seeded hashes of the ids for which ``may_learn`` holds; these bounds keep the
    examples small enough for one machine, whatever the size of the corpus. ``prior``, the
    toxic share of unlabelled text, defaults to the toxic share of the labelled rows.
    Features are words and openings that toxic examples hold clearly more often than all
    documents for which ``may_learn`` holds, every one of which is counted.
    With no toxic example the model scores every text 0.
    """
    spark = docs.sparkSession
    order = F.xxhash64(F.col("id"), F.lit(seed)), F.col("id")
    known = labels.where(may_learn & F.col("toxic").isNotNull() & F.col("id").isNotNull())
    if prior is None:
        prior = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    toxic_ids = known.where("toxic = 1").select("id").distinct().orderBy(*order).limit(max_toxic)
    other_ids = docs.where(may_learn & F.col("id").isNotNull()).select("id").orderBy(*order).limit(max_unlabelled)
    picked = spark.createDataFrame(
        [(r[0], True) for r in toxic_ids.collect()] + [(r[0], False) for r in other_ids.collect()],
        f"id {docs.schema['id'].dataType.simpleString()}, is_toxic boolean",
    )
    examples = docs.join(F.broadcast(picked), "id").select("id", "is_toxic", "text")

    n_toxic, n_other = (examples.groupBy().agg(F.count_if("is_toxic"), F.count_if(~F.col("is_toxic")))).first()
    if not n_toxic or not n_other:
        return Model(np.empty(0, np.uint64), np.empty(0), -30.0)
    toxics = document_counts(examples.where("is_toxic").select("text")).where(F.col("n") >= 3)
    # A feature that several toxic examples share: their number bounds these.
    shared = toxics.toArrow()
    candidates, held = shared.column("feature").to_numpy().view(np.uint64), shared.column("n").to_numpy()
    order = np.argsort(candidates)
    candidates, held = candidates[order], held[order]
    learnable = docs.where(may_learn).select("text")
    everywhere = np.zeros(len(candidates))
    for r in document_counts(learnable, candidates).toArrow().to_batches() if len(candidates) else []:
        everywhere[np.searchsorted(candidates, r.column("feature").to_numpy().view(np.uint64))] = r.column("n").to_numpy()
    expected = everywhere * (n_toxic / learnable.count())
    surplus = (held - expected) / np.sqrt(expected + 0.5)
    useful = np.flatnonzero((surplus >= 4) & (held >= 3 * expected))
    best = useful[np.lexsort((candidates[useful], -surplus[useful]))][:max_features]
    features = np.sort(candidates[best])
    if not len(features):
        return Model(features, np.empty(0), -30.0)

    def example_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                row, feature = text_features(batch.column("text"), features)
                at = np.searchsorted(features, feature).astype(np.int32)
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.record_batch({"is_toxic": batch.column("is_toxic"), "features": pa.ListArray.from_arrays(ends, at)})

    table = map_batches(examples, example_weights, "is_toxic boolean, features array<int>").toArrow()
    lists = table.column("features").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.empty(0, int)
    row = np.repeat(np.arange(len(sizes)), sizes)
    toxic = table.column("is_toxic").to_numpy().astype(bool)
    weights, bias = fit_risk(row, lists.flatten().to_numpy(), toxic, len(features), prior)
    return Model(features, weights, bias)


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and score (0 to 1, higher is likelier toxic) of every row's whole text.

    NULL and empty texts get the score of a text without features. Repeated rows and NULL
    ids give a row each; other columns are ignored.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).alias("_text"))
    scored = score_rows(rows, model, "_text")
    return scored.select(id_column, F.col(scored.columns[-1]).alias("score"))


def score_rows(docs: DataFrame, model: Model, text_column: str) -> DataFrame:
    """``docs`` with the score as one more column at the end, under a name not yet taken."""
    name = "_score"
    while name in docs.columns:
        name = f"_{name}"
    place = docs.columns.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, text_column):
                total = np.full(batch.num_rows, model.bias)
                if len(model.features):
                    row, feature = text_features(batch.column(place), model.features)
                    total += np.bincount(row, model.weights[np.searchsorted(model.features, feature)], batch.num_rows)
                yield batch.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30)))))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, score, f"{fields}, {name} double")


def drop_toxic(docs: DataFrame, model: Model, limit: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model scores below ``limit``, with all their columns."""
    scored = score_rows(docs, model, text_column)
    return scored.where(F.col(scored.columns[-1]) < limit).drop(scored.columns[-1])
