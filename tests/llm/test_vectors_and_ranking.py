"""Whitening and both searches against brute force, on small rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import jobs, lexical_search, vector_search, whitening
from starloom.llm.vectors import is_usable

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def vector_table(spark, rows, kind="long"):
    """Vectors with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, 1, 0.5, "x") for i, v in rows], f"id long, vector array<{kind}>, pivot int, distance double, rank string")


def test_factor_and_rotation_diagonalise():
    rng = np.random.default_rng(3)
    for shape in ((40, 7), (5, 12), (30, 1)):
        data = rng.normal(size=shape) * 10.0 ** rng.integers(-4, 3, shape[1])
        covariance = data.T @ data
        factor = whitening.cholesky_factor(covariance)
        assert factor.shape[1] == min(shape)
        assert np.allclose(factor @ factor.T, covariance, rtol=0, atol=1e-12 * covariance.max())
        norms = np.linalg.norm(whitening.rotate_orthogonal(factor), axis=0) ** 2
        assert np.allclose(np.sort(norms)[::-1], np.linalg.eigvalsh(covariance)[::-1][: min(shape)], rtol=1e-6, atol=1e-13 * covariance.max())
    assert whitening.cholesky_factor(np.zeros((3, 3))).shape == (3, 0)


def test_whitening_equals_numpy_and_leaves_odd_vectors_out(spark):
    rng = np.random.default_rng(4)
    data = rng.integers(0, 50, (60, 5)).tolist()
    data += data[:1] * 30  # a third of all rows are one vector
    odd = [None, [], [1, None, 3, 4, 5], [1, 2], [7] * 6]
    table = vector_table(spark, [(i % 80, v) for i, v in enumerate([*data, *odd])])
    rows = whitening.whitened_components(table, "id", "vector", 8).toPandas()
    x = np.array(data)
    centred = x - x.mean(0)
    e, u = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ u[:, ::-1] / np.sqrt(e[::-1])
    assert len(rows) == len(x) * 5 and set(rows.component) == {1, 2, 3, 4, 5} and set(rows.n) == {len(x)}
    assert np.allclose(sorted(rows[rows.component == 2].whitened.abs()), np.sort(np.abs(want[:, 1])))
    assert sorted(rows[rows.component == 1].deviation) == sorted(((len(x) * x - x.sum(0)) ** 2).sum(1))
    assert np.allclose(rows[rows.component == 3].explained, e[::-1][2] / e.sum()) and rows.identity_error.max() < 1e-9


def test_whitening_of_tables_without_variance(spark):
    for rows in ([], [(1, None)], [(1, [3, 4])], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whitened_components(vector_table(spark, rows), "id", "vector").collect() == []
    flat = whitening.whitened_components(vector_table(spark, [(i, [i, 5, 2 * i]) for i in range(9)]), "id", "vector")
    assert {r.component for r in flat.collect()} == {1}
    huge = whitening.whitened_components(vector_table(spark, [(i, [i * 10**12]) for i in range(9)]), "id", "vector").collect()
    assert {r.deviation is None for r in huge} == {True, False}  # the middle row alone fits a long


def test_unusable_vectors(spark):
    rows = [None, [], [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf], [0.0, -2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i int, v array<double>")
    assert [r.i for r in table.where(is_usable("v")).collect()] == [6]


def nearest(rows, asked, k):
    """Answers per query row by comparing it with every other."""
    usable = [(i, v) for i, v in rows if i is not None and v and None not in v]
    found = []
    for q, a in asked:
        if q is None or not a or None in a:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q)
        found += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("spread", [3, 1000, 10**9])
def test_top_k_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "RING", 8)
    dice = random.Random(spread)
    rows = [(i, [dice.randint(-spread, spread) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 450)]  # a third of all rows are one vector
    rows += [(7, rows[7][1]), (451, None), (452, []), (453, [1, None]), (454, [2, 1]), (None, [1] * 6), (455, [0] * 6)]
    asked = [r for r in rows if r[0] is None or r[0] % 25 == 1 or r[0] > 449] + [(7, rows[7][1]), (999, [1])]
    got = vector_search.top_k(vector_table(spark, rows), vector_table(spark, asked), 5, pivots=4, sample=64, block=16, rows_per_task=100)
    assert sorted(map(tuple, got.collect())) == nearest(rows, asked, 5)


def test_top_k_of_few_rows(spark):
    two = vector_table(spark, [(1, [1, 2]), (2, [3, 4])])
    none = two.limit(0)
    assert vector_search.top_k(none, two, 3).collect() == vector_search.top_k(two, none, 3).collect() == []
    assert sorted(map(tuple, vector_search.top_k(two, two, 3).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]


def ranked(docs, items, k):
    """Ranks by scoring every document for every item."""
    split = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOW)))
    held = [(i, c) for i, c in ((i, split(t)) for i, t in docs) if c]
    n, total, df = len(held), sum(sum(c.values()) for _, c in held), Counter(w for _, c in held for w in c)
    found = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w, times in split(text).items() if w in c
            )
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        found += [(item, place + 1, i, -s) for place, (s, _, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=repr)


@pytest.mark.parametrize("leaf", [2, 64])
def test_ranking_equals_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    dice = random.Random(leaf)
    vocabulary = ["the", "The", "of", "Ärger", "ärger", "x1", *[f"w{i}" for i in range(60)]]
    text = lambda n: dice.choice(" .-_").join(dice.choices(vocabulary, weights=[90 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, text(dice.randint(1, 40))) for i in range(200)] + [(i, "the w5 w6 the") for i in range(200, 300)]
    docs += [(None, "w5 w6"), (3, "w5 w6 w6"), (301, None), (302, ""), (303, " ?! "), (304, "w7 " * 5000)]
    items = [(i, text(12)) for i in range(12)] + [(5, "w5 w6 w6"), (5, "w5 w6 w6"), (None, "w7"), (20, None), (21, ""), (22, "unknown")]
    extra = "id long, text string, n long, terms string, item int"
    got = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1, "x", 1) for d in docs], extra), spark.createDataFrame([(*i, 1, "x", 1) for i in items], extra), k=20, block=7
    )
    assert sorted(map(tuple, got.collect()), key=repr) == ranked(docs, items, 20)


def test_ranking_of_empty_tables(spark):
    table = spark.createDataFrame([(1, "a b")], "id long, text string")
    for docs, items in ((table.limit(0), table), (table, table.limit(0)), (table, table.selectExpr("id", "cast(null as string) as text"))):
        assert lexical_search.rank_documents(docs, items).collect() == []


def test_jobs_over_odd_tables(spark, odd):
    """Every usable vector is whitened and every fiftieth searched for."""
    usable = [r.vec_id for r in spark.read.parquet(f"{odd}/embeddings.parquet").where(is_usable("embedding")).collect()]
    assert Counter(r.vec_id for r in jobs.whitened_embeddings(spark, odd).collect()) == dict.fromkeys(usable, 8)
    assert Counter(r.query_id for r in jobs.nearest_embeddings(spark, odd).collect()) == dict.fromkeys([i for i in usable if i % 50 == 0], 5)
    docs = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, jobs.ranked_documents(spark, odd).collect()), key=repr) == ranked(docs, items, 20)
