"""Single cases that the corpus operators must get right, on texts made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import jobs, license_scan, passage_dedup, quality_sampling, source_mixing, toxicity
from tests.llm.test_corpus import table, words


def test_a_repeated_phrase_is_no_notice(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    broken = notice.replace("granted", "freely granted")
    texts = ["free of charge " * 6, "free of charge to any person " * 9, notice, f"{notice} {notice}", broken]
    got = {r.doc_id: (r.labels, r.score) for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert got[0] == got[1] == ("", 0.0)
    assert got[2] == got[3] == ("mit-text", 1.0) and got[4][0] == "mit-text" and got[4][1] < 1


def test_rows_under_one_id_keep_their_own_text(spark):
    sentence = lambda seed: " ".join(words(seed, 12)) + ". "
    shared, own = "".join(map(sentence, range(6))), "".join(map(sentence, range(20, 26)))
    rows = [(1, shared), (5, shared), (5, own), (None, own + "End."), (7, None)]
    got = passage_dedup.remove_repeated_passages(table(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    kept = sorted((r.doc_id or 0, r.text or "") for r in got)
    # Each passage stays once: in the row without id, which comes first, and in row 1.
    assert kept == sorted([(1, shared), (5, ""), (5, ""), (0, own + "End."), (7, "")])
    alone = passage_dedup.remove_repeated_passages(table(spark, [shared, shared, own], [1, 5, 5])).collect()
    assert sorted((r.doc_id, r.text) for r in alone) == sorted([(1, shared), (5, ""), (5, own)])


def test_rows_without_id_can_be_sampled(spark):
    rows = spark.createDataFrame([(1.0, None)] * 3 + [(0.5, 1)], "k double, t long")
    assert quality_sampling.mark_largest(rows, "k", "t", 2).where("kept").count() == 3
    rows = spark.createDataFrame([(1.0, None), (1.0, 4), (1.0, 2), (0.5, 1)], "k double, t long")
    assert [r.t for r in quality_sampling.mark_largest(rows, "k", "t", 1).where("kept").collect()] == [2]


def test_a_leaf_of_weight_zero_leaves_its_budget_to_others(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "ab"[i % 2], "xyz"[i % 3]) for i in range(300)], "doc_id long, text string, top string, leaf string")
    levels = {"top": F.col("top"), "leaf": F.col("leaf")}
    taken = source_mixing.mix_sources(docs, levels, {("a", "x"): 0, ("a",): 5}, budget=2400, max_epochs=1)
    total = {r.top: r.n for r in taken.groupBy("top").agg(F.sum("n_tokens").alias("n")).collect()}
    assert taken.where("top = 'a' and leaf = 'x'").isEmpty()
    # Each of the three leaves of b may exceed its share by less than a document of ten words.
    assert total["a"] == 1000 and 0 <= total["b"] - 1400 < 30


def test_toxic_share_of_few_examples_stays_near_the_prior():
    rng = np.random.default_rng(2)
    toxic = np.arange(200) < 12
    holds = rng.random((200, 6)) < np.where(toxic, 0.5, 0.03)[:, None]
    row, feature = np.nonzero(holds)
    weights, bias = toxicity.fit_risk(row, feature, toxic, 6, prior=0.1)
    chance = 1 / (1 + np.exp(-(holds @ weights + bias)))
    assert abs(chance[~toxic].mean() - 0.1) < 1e-3 and (chance[~toxic] >= 0.5).mean() < 0.2
    assert chance[toxic].mean() > 3 * chance[~toxic].mean()


def test_few_documents_are_not_all_toxic(spark, sf0001):
    scores = jobs.document_toxicity(spark, sf0001).join(spark.read.parquet(f"{sf0001}/labels.parquet"), "doc_id")
    clean, toxic = (scores.where(F.col("toxic") == t).agg(F.avg("predicted")).first()[0] for t in (0, 1))
    assert clean < 0.05 and toxic > 0.4


def test_pipeline_keeps_most_documents(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf0001)
    assert kept.columns == [*documents.columns, "epoch"]
    assert kept.select("doc_id").distinct().count() > 0.4 * documents.count()
    again = corpus_pipeline.mix_sources(spark, documents.withColumn("epoch", F.lit("x")).withColumn("_id", F.lit(1)), sf0001)
    assert dict(again.dtypes)["epoch"] == "bigint" and "_id" in again.columns
