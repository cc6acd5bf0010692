"""The corpus operators applied to a folder of tables.

Each job takes the session and the folder that holds ``documents.parquet`` and, where
needed, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, exact_dedup, lexical_search, license_scan, markov_scoring, near_duplicates, passage_dedup, quality_sampling, source_mixing, token_counts, toxicity, vector_search, whitening
from starloom.llm.vectors import as_integers, is_usable
from starloom.sources.tables import read_table

TOKEN_LIMIT = 4096

#: The one source that is a broad crawl; all others count as curated.
CRAWL = "src0"
#: Relative weights in the training mix by domain, and by language within a domain.
MIX = {
    ("crawl",): 1,
    ("curated",): 2,
    **{(domain, lang): weight for domain in ("crawl", "curated") for lang, weight in {"en": 5, "de": 2, "fr": 2, "es": 2}.items()},
}


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another's text but for white space, and which row of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens.

    The vocabulary is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names, unless given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = token_counts.count_tokens(read_table(spark, sf_dir, "documents"), model_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of licence names in every document, and the licences whose names or notices it holds."""
    return license_scan.scan_licenses(read_table(spark, sf_dir, "documents")).drop("spans")


def by_remainder(column: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of the id's text, which assigns documents to folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The toxicity model learnt from labels outside the held-out fifth of the ids."""
    return toxicity.train(
        docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"), by_remainder("id", 5) != 0
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; ids with remainder 0 are held out from learning."""
    docs = read_table(spark, sf_dir, "documents")
    scores = toxicity.score_texts(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))
    held_out = F.coalesce(by_remainder("doc_id", 5) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn to resemble those labelled as good, as many as the good share of the labels."""
    labels = read_table(spark, sf_dir, "labels").where("quality IS NOT NULL")
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0] or 0.0
    good = labels.where("quality = 1").select("doc_id")
    return quality_sampling.resample(read_table(spark, sf_dir, "documents"), good, share)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 likelihood of every document, by models that never saw the held-out seventh of the ids."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(by_remainder("doc_id", 7) == 2, F.lit(False))
    return markov_scoring.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds."""
    return passage_dedup.remove_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, verbatim or paraphrased."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near duplicates of every document (five-word runs, similarity of 0.8 or more)."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def training_mix(docs: DataFrame) -> DataFrame:
    """Documents and epochs of a mix that keeps the number of tokens and follows ``MIX``."""
    domain = F.when(F.col("source") == CRAWL, "crawl").otherwise("curated")
    return source_mixing.mix_sources(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, MIX)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents the training mix takes, and in which epochs."""
    return training_mix(read_table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, in steps of 1/1024."""
    vectors = read_table(spark, sf_dir, "embeddings").where(is_usable("embedding"))
    return whitening.whitened_components(vectors.select("vec_id", as_integers("embedding", 1024, 100_000).alias("steps")), "vec_id", "steps")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner product, in steps of 1/256, for every fiftieth id."""
    vectors = read_table(spark, sf_dir, "embeddings").where(is_usable("embedding"))
    rows = vectors.select(F.col("vec_id").alias("id"), as_integers("embedding", 256).alias("vector"))
    return vector_search.top_k(rows, rows.where(F.col("id") % 50 == 0), k=5)


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that rank highest for the words of each benchmark item."""
    docs, items = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    found = lexical_search.rank_documents(docs.withColumn("id", F.col("doc_id")), items.withColumn("id", F.col("item_id")))
    return found.withColumnRenamed("id", "doc_id")
