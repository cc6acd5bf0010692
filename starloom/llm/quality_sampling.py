"""Documents sampled to resemble a target, by importance weights.

Two models give the chance of a hashed one- or two-token sequence: one from target
documents, one from all. A document's weight is the ratio of its chance under the two.
Adding Gumbel noise to the log weights and keeping the k largest draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import WITH_PUNCTUATION, find_words, rolling, slices
from starloom.session import new_run_dir

BUCKETS = 1 << 14
_SHIFT = np.uint64(64 - 14)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every token and pair of tokens; a token after itself has one bucket for all tokens."""
    words = find_words(texts, WITH_PUNCTUATION)
    pairs, at = rolling(words, 2)
    bucket = (pairs >> _SHIFT).astype(np.int32)
    bucket[words.hash[at] == words.hash[at + 1]] = 0
    return np.concatenate([words.row, words.row[at]]), np.concatenate([(words.hash >> _SHIFT).astype(np.int32), bucket])


def sequence_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of ``text``; tasks add up their own rows first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for whole in batches:
            for batch in slices(whole):
                total += np.bincount(sequences(batch.column(0))[1], minlength=BUCKETS)
        yield pa.record_batch({"bucket": np.arange(BUCKETS, dtype=np.int32), "n": total})

    found = map_batches(texts.select("text"), count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS)
    for bucket, n in found.collect():  # BUCKETS rows at any size
        counts[bucket] = n
    return counts


def mark_largest(rows: DataFrame, key: str, tie: str, count: int) -> DataFrame:
    """``rows`` with ``kept``: whether the row is among the ``count`` largest by ``key``, smallest ``tie`` first.

    The border is found by histograms of 1,024 bins over an ever smaller range, so only
    those and the last few rows reach the driver. ``rows`` should be a stored table. NULL
    keys are never kept.
    """
    low, high, total = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    if count >= total or count <= 0:
        return rows.withColumn("kept", F.lit(count > 0) & F.col(key).isNotNull())
    above = 0  # rows over ``high``, all of them kept
    while True:
        inside = rows.where(F.col(key).between(low, high))
        step = (high - low) / 1024
        if step == 0 or low + step == low:
            break
        place = F.least(F.floor((F.col(key) - low) / step), F.lit(1023))
        bins = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high"))
        for found in sorted(bins.collect(), key=lambda r: -r["bin"]):
            if above + found["n"] >= count:
                break
            above += found["n"]
        narrower = found["high"] - found["low"] < high - low
        low, high = found["low"], found["high"]
        if found["n"] <= 1000 or not narrower:
            break
    if low < high:
        border = [r[0] for r in rows.where(F.col(key).between(low, high)).select(key).orderBy(F.desc(key)).limit(count - above).collect()]
        above += sum(value > border[-1] for value in border)
        low = border[-1]
    ties = rows.where(F.col(key) == low).select(tie).orderBy(F.col(tie).asc_nulls_last()).limit(count - above)
    # Rows alike in key and tie are kept together. NULL comes last, so with one, all are in.
    last, any_null = ties.agg(F.max(tie), F.count_if(F.col(tie).isNull()) > 0).first()
    tied = (F.col(key) == low) & (F.lit(any_null) | F.coalesce(F.col(tie) <= F.lit(last), F.lit(False)))
    return rows.withColumn("kept", F.coalesce((F.col(key) > low) | tied, F.lit(False)))


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    share: float,
    max_target: int = 20_000,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``id_column``, log_weight, sample_key (with Gumbel noise) and kept.

    ``share`` of all rows are kept. The target model reads up to ``max_target`` documents
    of ``target_ids`` (the smallest seeded hashes), the raw model every document. A NULL or
    empty text has log weight 0. Repeated rows share their noise; NULL ids share one too;
    other columns are ignored. Scores are stored in the shared folder before sampling.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ids = target_ids.select(F.col(target_ids.columns[0]).alias("id")).where("id IS NOT NULL").distinct()
    id_type = docs.schema[id_column].dataType.simpleString()
    picked = ids.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_target).collect()
    target = sequence_counts(rows.join(F.broadcast(spark.createDataFrame([(r[0],) for r in picked], f"id {id_type}")), "id"))
    raw = sequence_counts(rows)
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                row, bucket = sequences(batch.column(1))
                weight = np.bincount(row, ratio[bucket], batch.num_rows).astype(float)  # counts are integers where no text has words
                yield pa.record_batch({"id": batch.column(0), "log_weight": weight})

    uniform = (F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = map_batches(rows, weigh, f"id {id_type}, log_weight double")
    scored = scored.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    folder = new_run_dir(spark, "quality-scores")
    scored.write.parquet(folder)
    stored = spark.read.schema(scored.schema).parquet(folder)
    return mark_largest(stored, "sample_key", "id", round(share * stored.count())).withColumnRenamed("id", id_column)
