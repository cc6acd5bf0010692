"""A training corpus from raw documents, in stages that each read the last one's table.

Every stage takes the session, the documents left so far and the folder of tables, and
returns the documents it keeps; the last one adds the epoch each is taken in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontamination, exact_dedup, jobs, near_duplicates, toxicity
from starloom.llm.id_filter import without_ids
from starloom.session import new_run_dir
from starloom.sources.tables import read_table


def without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``decisions``, whose ids are stored first."""
    folder = new_run_dir(docs.sparkSession, "dropped")
    ids = decisions.select("doc_id").distinct()
    ids.write.parquet(folder)
    return without_ids(docs, "doc_id", docs.sparkSession.read.schema(ids.schema).parquet(folder))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id of each class of near duplicates."""
    return without(docs, near_duplicates.near_duplicates(docs).where("doc_id != class_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the training mix, a row per ``epoch`` they are taken in.

    A column of that name in the documents is replaced.
    """
    taken = jobs.training_mix(docs).select(F.col("doc_id").alias("_id"), "epoch").distinct()
    docs = docs.drop("epoch")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])).drop(taken["_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
