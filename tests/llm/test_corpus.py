"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm import (
    decontamination,
    exact_dedup,
    license_scan,
    markov_scoring,
    near_duplicates,
    passage_dedup,
    quality_sampling,
    source_mixing,
    textarrays,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int"


def words(seed: int, n: int) -> list[str]:
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", f"s{k % 3}", "x", 1) for k, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


ODD = [None, "", " \n\t", "a", "a", "é é", "A  b\nc.", " ".join(words(0, 5000)), "x" * 40_000]


def test_words_match_a_pattern():
    texts = [t for t in ODD if t] + ["Ab,c-1 ÄÖ\x00z", "😀 ok"]
    found = textarrays.find_words(pa.array(texts), textarrays.ALPHANUMERIC)
    got = [(r, found.data[a:b].tobytes().decode()) for r, a, b in zip(found.row, found.start, found.end, strict=True)]
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = [(i, w) for i, t in enumerate(texts) for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(low))]
    assert got == want
    by_word = {}
    for (_, word), value in zip(got, found.hash.tolist(), strict=True):
        assert by_word.setdefault(word, value) == value
    assert len(set(by_word.values())) == len(by_word)


def test_exact_duplicates(spark):
    texts = [*ODD, "ab c", "a bc", "abc ", "abd"]
    ids = [*range(len(texts) - 1), None]
    rows = table(spark, texts, ids).unionByName(table(spark, ["abc "], [11]))
    got = exact_dedup.exact_duplicates(rows).collect()
    plain = [(i, t or "") for i, t in zip([*ids, 11], [*texts, "abc "], strict=True)]
    groups = {}
    for i, t in plain:
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t).encode()).hexdigest(), []).append((-len(t), i is None, i))
    assert len(got) == len(plain)
    for r in got:
        group = groups[r.text_sha256]
        assert (r.keep_id, r.group_size) == (min(group)[2], len(group))
    assert sum(r.kept for r in got) == len(groups)
    assert exact_dedup.drop_exact_duplicates(rows).count() == len(groups)
    assert exact_dedup.exact_duplicates(rows.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD, "  two  spaces ", "<s> ▁ x", "界" * 300, "Hello, world!!! 👍🏽\x00"]
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, texts), path).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_repeated_passages_go_and_others_stay(spark):
    passage = " ".join(f"{' '.join(words(s, 9))}." for s in range(7))  # 63 words
    own = [f"{' '.join(words(50 + i, 30))}." for i in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\n{own[3]}", own[1][:40], None, ""]
    got = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[2].text == texts[2] and got[3].text is None and got[4].text == ""
    assert got[1].text == f"{own[2]}\n{own[3]}" and got[1].removed_words == 63


def test_repeated_passages_wrapped_at_other_columns(spark):
    passages = [" ".join(f"{' '.join(words(10 * k + s, 15))}." for s in range(6)) for k in range(20)]
    texts = passages + [textwrap.fill(p, 30 + k) for k, p in enumerate(passages)]
    got = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert all(got[i].text == texts[i] and got[20 + i].text == "" for i in range(20))


def test_repeated_lines_without_full_stops(spark):
    lines = "\n".join(" ".join(words(s, 11)) for s in range(2))
    texts = [f"{' '.join(words(50 + i, 30))}\n{lines}\n{' '.join(words(60 + i, 30))}" for i in range(2)]
    got = {r.doc_id: r for r in passage_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[1].text == texts[1].replace(lines + "\n", "")


def test_leaks_verbatim_and_paraphrased(spark):
    items = [" ".join(words(100 + i, 40)) for i in range(12)]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(98, None), (99, "")], "item_id int, text string")
    texts = [" ".join(words(i, 300)) for i in range(30)]
    texts[3] += " " + items[5].upper() + " " + " ".join(words(77, 100))
    changed = items[7].split()
    changed[2], changed[11] = "other", "word"
    texts[4] = " ".join(changed)
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, [*texts, None, ""]), bench).collect()}
    assert got == {(3, 5), (4, 7)}
    assert decontamination.find_leaks(table(spark, texts), bench.limit(0)).count() == 0


@pytest.mark.parametrize("n_docs", [1, 30, 600])
def test_leaks_in_many_documents(spark, n_docs):
    items = [" ".join(words(100 + i, 40)) for i in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [" ".join([*words(1000 + i, i % 50), items[5], *words(2000 + i, 100 * (i % 3))]) for i in range(n_docs)]
    others = [" ".join(words(5000 + i, 200)) for i in range(n_docs // 2)]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts + others), bench).collect()}
    assert got == {(i, 5) for i in range(n_docs)}


def test_paraphrase_of_a_single_sentence(spark):
    items = [words(100 + i, 40) for i in range(12)]
    bench = spark.createDataFrame([(i, " ".join(t) + ".") for i, t in enumerate(items)], "item_id int, text string")
    texts = [" ".join(words(i, 300)) for i in range(30)]
    texts[3] += " " + " ".join(w if i % 4 or i > 30 else "other" for i, w in enumerate(items[5]))
    texts[4] += " " + " ".join(w if i < 30 else "other" for i, w in enumerate(items[7]))  # without its last words
    got = decontamination.find_leaks(table(spark, texts), bench).collect()
    assert [(r.doc_id, r.item_id, r.has_answer) for r in got] == [(3, 5, True)]
    assert 0.6 <= got[0].item_share < 0.85


def test_items_with_a_fifth_of_their_words_replaced(spark):
    items = [" ".join(words(100 + i, 30)) + ". " + " ".join(words(300 + i, 12)) + "." for i in range(100)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = []
    for i, item in enumerate(items):
        changed, rng = item.split(), random.Random(i)
        for at in rng.sample(range(42), 8):
            changed[at] = "other"
        texts.append(" ".join([*words(900 + i, 50), *changed, *words(1900 + i, 50)]))
    clean = [" ".join(words(5000 + i, 200)) for i in range(100)]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts + clean), bench).collect()}
    assert all(doc == item for doc, item in got) and len(got) >= 90


def test_leaks_with_70_000_distinct_words(spark):
    items = [" ".join(f"w{70 * i + k}" for k in range(70)) for i in range(1000)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = [" ".join(words(i, 100)) + " " + items[i] for i in range(0, 1000, 50)]
    got = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), bench).collect()}
    assert got == {(i, 50 * i) for i in range(20)}


def test_common_length_is_the_longest_common_subsequence():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, rng.integers(0, 30))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert decontamination.common_length(a, b) == best[-1, -1]


def test_quality_sample_keeps_what_resembles_the_target(spark):
    good = [" ".join(random.Random(i).choices(words(1, 50), k=80)) for i in range(60)]
    junk = [" ".join(f"{w}***" for w in random.Random(i).choices(words(1, 50), k=80)) for i in range(20)]
    target = spark.createDataFrame([(i,) for i in range(30)], "doc_id long")
    got = quality_sampling.resample(table(spark, good + junk), target, 0.75).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(60))


@pytest.mark.parametrize("count", [0, 1, 7, 1500, 2999, 3000])
def test_largest_rows(spark, count):
    rows = spark.range(3000).selectExpr("id", "CAST(pmod(id * 7919, 1000) AS double) AS k")
    got = {r.id for r in quality_sampling.mark_largest(rows, "k", "id", count).where("kept").collect()}
    assert got == {i for _, i in sorted((-(i * 7919 % 1000), i) for i in range(3000))[:count]}


def test_mix_gives_siblings_first(spark):
    rows = [(i, "w " * 10, "en" if i % 2 else "de", "big" if i < 80 else "small", "x", 1) for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    levels = {"source": F.col("source"), "lang": F.col("lang")}
    got = source_mixing.mix_sources(docs, levels, {("small", "de"): 3.0}, budget=800, max_epochs=2)
    sums = {(r.source, r.lang): r.n for r in got.groupBy("source", "lang").agg(F.sum("n_tokens").alias("n")).collect()}
    # 400 for each source; 'small' has 200 tokens and so 400 in two epochs, all used.
    assert sums == {("big", "en"): 200, ("big", "de"): 200, ("small", "en"): 200, ("small", "de"): 200}


def test_near_duplicates_match_brute_force(spark):
    base = words(9, 200)
    texts = [*ODD]
    for i in range(60):
        rng, copy = random.Random(i), list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(200)] = "zz"
        texts.append(" ".join(copy))
    texts += [" ".join(words(200 + i, 100)) for i in range(10)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    same = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    distinct = {t: i for i, t in enumerate(texts)}
    for i, t in enumerate(texts):
        links = sum(same(sets[i], sets[j]) for u, j in distinct.items() if u != t)
        assert got[i].n_links == links, i
        assert all(got[i].class_id == got[j].class_id for j in range(len(texts)) if same(sets[i], sets[j]))
    assert got[0].class_id == 0 and got[1].class_id == 1


def test_prefixes_shorten_until_enough_pairs_meet(spark):
    few = np.zeros(near_duplicates.LONGEST + 1, int)
    by_formula = near_duplicates.prefix_length(few, 0, 0.8, 0.995)
    assert 1 - (1 - 0.8**by_formula) ** near_duplicates.TRIES >= 0.995 > 1 - (1 - 0.8 ** (by_formula + 1)) ** near_duplicates.TRIES
    n = 100_000
    assert near_duplicates.prefix_length(np.full(9, n), n, 0.8, 0.995) == near_duplicates.LONGEST  # all meet on full signatures
    assert near_duplicates.prefix_length(np.array([n, n, n, *[n * 9 // 10] * 6]), n, 0.8, 0.995) == 2

    # Pairs of texts with 8 of 10 runs in common, as whole signatures: the measured share fits the calculated one.
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 30, (4000, near_duplicates.TRIES * near_duplicates.LONGEST))
    b = np.where(rng.random(a.shape) < 0.81, a, a + 1)
    rows = [(int(k), list(map(int, h))) for k, h in enumerate(np.concatenate([a, b]))]
    signed = spark.createDataFrame(rows, "words long, hashes array<int>")
    found, pairs = near_duplicates.matched_prefixes(signed, 0.8)
    assert pairs > 2000 and found[4] / pairs > 0.99 and 0.8 < found[8] / pairs < 0.95


def test_every_text_of_a_node_is_measured(spark):
    # Five texts with the same signatures in all tries but two.
    tries = np.arange(near_duplicates.TRIES * near_duplicates.LONGEST) // near_duplicates.LONGEST
    rows = [(k, [int(k if trie >= near_duplicates.TRIES - 2 else -1) for trie in tries]) for k in [0, 1, 2, 3, 4, 4]]
    found, pairs = near_duplicates.matched_prefixes(spark.createDataFrame(rows, "words long, hashes array<int>"), 0.8)
    assert pairs == 10 * (near_duplicates.TRIES - 2) and (found == pairs).all()


def test_recall_is_measured_on_every_pair_of_a_node_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    tries = np.arange(near_duplicates.TRIES * near_duplicates.LONGEST) // near_duplicates.LONGEST
    rows = [(k, [int(k if trie >= near_duplicates.TRIES - 2 else -1) for trie in tries]) for k in range(30)]
    found, pairs = near_duplicates.matched_prefixes(spark.createDataFrame(rows, "words long, hashes array<int>"), 0.8)
    assert pairs == 30 * 29 // 2 * (near_duplicates.TRIES - 2) and (found == pairs).all()


def test_licenses(spark):
    texts = [
        "The MIT License, or the mit-license. GNU General Public License",
        "Licensed under the Apache License, Version 2.0.",
        "general public", None, "mit", "mit licensed",
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (11, 3, 1, 8, "gpl,mit")
    assert (got[1].base_labels, got[1].labels, got[1].score) == ("apache", "apache,apache-2.0", 1.0)
    assert all((got[i].n_base, got[i].first_word, got[i].labels) == (0, None, "") for i in range(2, 6))


def test_likelihoods(spark):
    texts = [*ODD, *(" ".join(random.Random(i).choices(words(i % 2, 30), k=60)) for i in range(40))]
    got = {r.doc_id: r for r in markov_scoring.score_texts(table(spark, texts), F.col("doc_id") % 5 != 0).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 5 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
    held_out = [i for i in range(len(ODD), len(texts)) if i % 5 == 0]
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_likelihoods_without_texts_to_learn_from(spark):
    got = markov_scoring.score_texts(table(spark, ["a b", None]), F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == [(0, 3, 0, 0, 0.0), (1, 1, 0, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in got)


def test_forward_equals_the_sum_over_paths():
    rng = np.random.default_rng(4)
    chain = markov_scoring.Chain(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)), rng.random((2, 3)))))
    symbols, total = [0, 2, 1, 1], 0.0
    for path in np.ndindex(2, 2, 2, 2):
        chance = chain.start[path[0]] * chain.emit[path[0], symbols[0]]
        for a, b, s in zip(path, path[1:], symbols[1:], strict=False):
            chance *= chain.move[a, b] * chain.emit[b, s]
        total += chance
    found, _, _ = markov_scoring.forward(chain, np.array([1, *symbols]), np.array([1, 4]))
    assert found[1] == pytest.approx(math.log10(total))


def test_toxicity_on_texts_never_seen(spark):
    """Insults stand for toxic words; only half of the toxic texts are labelled."""
    texts = [" ".join(words(i, 40)) + (" stupid idiot" if i % 4 == 0 else "") for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 300, 2)], "id long, toxic int")
    model = toxicity.train(docs, labels, F.col("id") < 300, prior=0.25)
    scores = {r.id: r.score for r in toxicity.score_texts(docs, model, "id").collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.drop_toxic(docs, model).count() == 300
    nothing = toxicity.train(docs, labels.where("toxic = 0"), F.lit(True))
    assert toxicity.score_texts(docs.limit(3), nothing, "id").where("score < 0.5").count() == 3


OPERATORS = {
    "exact duplicates": lambda docs, bench: exact_dedup.exact_duplicates(docs),
    "token counts": lambda docs, bench: token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "repeated passages": lambda docs, bench: passage_dedup.remove_repeated_passages(docs),
    "benchmark leaks": decontamination.find_leaks,
    "quality sample": lambda docs, bench: quality_sampling.resample(docs, docs.select("doc_id"), 0.5),
    "source mix": lambda docs, bench: source_mixing.mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, {("en",): 2.0}),
    "near duplicates": lambda docs, bench: near_duplicates.near_duplicates(docs),
    "licences": lambda docs, bench: license_scan.scan_licenses(docs),
    "likelihoods": lambda docs, bench: markov_scoring.score_texts(docs, F.col("doc_id") % 5 != 0),
    "toxicity": lambda docs, bench: toxicity.score_texts(
        docs, toxicity.train(docs.drop("id").withColumnRenamed("doc_id", "id"), docs.selectExpr("doc_id AS id", "row AS toxic"), F.lit(True))
    ),
}
#: Those that return a row for every row they are given.
ROW_FOR_ROW = set(OPERATORS) - {"benchmark leaks", "source mix"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_of_nulls(spark, name):
    bench = spark.createDataFrame([(1, " ".join(words(3, 40))), (None, None)], "item_id int, text string")
    nothing = table(spark, ["a"]).limit(0)
    assert OPERATORS[name](nothing, bench).collect() == []
    nulls = spark.createDataFrame([(None,) * 6] * 3 + [(1, "a b c", "en", "s", "x", 1)] * 2 + [(2, None, None, None, None, None)], SCHEMA)
    got = OPERATORS[name](nulls, bench).collect()
    assert len(got) == nulls.count() or name not in ROW_FOR_ROW
