"""The documents that rank highest for each of a set of short texts, by the words they share.

Documents are reduced to the words that any of the texts holds. Ordered by frequency, these
form paths in a tree, so documents with the same common words share their beginnings. Each
subtree knows the highest count of every word and the least length factor below it, which
bound any score in it. For each text the tree is searched depth first, the most promising
branch ahead, and branches that can't reach its best documents so far are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import ALPHANUMERIC, find_words, slices
from starloom.session import new_run_dir

LEAF = 64  # documents in a leaf
DEPTH = 48  # words of a path that branch


class Items(NamedTuple):
    """Texts to search for: the places of their distinct words in the vocabulary, and the weight of each."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]


class Tree(NamedTuple):
    """Documents in tree order. Nodes stand before their children; ``after`` is the node behind a subtree.

    ``entry`` gives each document's first word in ``term`` and ``gain``, and ends with their number.
    """

    documents: np.ndarray
    entry: np.ndarray
    term: np.ndarray
    gain: np.ndarray
    first: np.ndarray
    last: np.ndarray
    after: np.ndarray
    most: np.ndarray
    least: np.ndarray


def saturation(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """What a word's occurrences add, in millionths of its weight: rising ever slower, less in long documents."""
    return 1_000_000_000 * count // (1000 * count + 12 * factor)


def build_tree(row: np.ndarray, term: np.ndarray, count: np.ndarray, factor: np.ndarray, n_terms: int) -> Tree:
    """The tree of documents given by (row, term, count), sorted by row and then term.

    Terms are numbered from the most frequent on; ``factor`` has one entry per document.
    """
    n = len(factor)
    start = np.searchsorted(row, np.arange(n + 1))
    paths = np.full((n, DEPTH), n_terms, np.int32)
    place = np.arange(len(row)) - start[row]
    paths[row[place < DEPTH], place[place < DEPTH]] = term[place < DEPTH]
    order = np.lexsort(paths.T[::-1])
    paths = paths[order]

    first, last, after = [], [], []

    def grow(a: int, b: int, depth: int) -> None:
        node = len(first)
        first.append(a), last.append(b), after.append(0)
        if b - a > LEAF:
            while depth < DEPTH and paths[a, depth] == paths[b - 1, depth]:
                depth += 1
            if depth < DEPTH:
                cuts = a + 1 + np.flatnonzero(np.diff(paths[a:b, depth]))
            else:
                cuts = np.arange(a + LEAF, b, LEAF)
            # Small branches next to each other stay together, so that leaves are worth a visit.
            low = a
            for cut, following in zip(cuts, [*cuts[1:], b]):
                if following - low > LEAF:
                    grow(low, int(cut), depth)
                    low = int(cut)
            grow(low, b, depth)
        after[node] = len(first)

    if n:
        grow(0, n, 0)
    sizes = np.diff(start)[order]
    entry = np.concatenate([[0], np.cumsum(sizes)])
    at = np.repeat(start[:-1][order] - entry[:-1], sizes) + np.arange(entry[-1])
    term, count, factor = term[at], count[at], factor[order]
    most = np.zeros((len(first), n_terms), np.int32)
    least = np.empty(len(first), np.int64)
    for node in range(len(first) - 1, -1, -1):
        a, b = first[node], last[node]
        least[node] = factor[a:b].min()
        if after[node] == node + 1:
            np.maximum.at(most[node], term[entry[a] : entry[b]], count[entry[a] : entry[b]])
        child = node + 1
        while child < after[node]:
            np.maximum(most[node], most[child], out=most[node])
            child = after[child]
    gain = saturation(count.astype(np.int64), np.repeat(factor, sizes))
    return Tree(order, entry, term, gain, np.array(first), np.array(last), np.array(after), most, least)


def search_tree(tree: Tree, terms: np.ndarray, weights: np.ndarray, k: int, reached: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of the k best above 0 that score ``reached`` or more; ties go to the lower ``rank``."""
    bounds = saturation(tree.most[:, terms].astype(np.int64), tree.least[:, None]) @ weights
    weight = np.zeros(tree.most.shape[1], np.int64)
    weight[terms] = weights
    documents, scores = np.empty(0, np.int64), np.empty(0, np.int64)
    stack, reached = [0] if len(tree.first) else [], max(reached, 1)
    while stack:
        node = stack.pop()
        if bounds[node] < reached:
            continue
        if tree.after[node] > node + 1:
            children, child = [], node + 1
            while child < tree.after[node]:
                children.append(child)
                child = tree.after[child]
            stack += sorted(children, key=bounds.__getitem__)
            continue
        a, b = tree.first[node], tree.last[node]
        part = slice(tree.entry[a], tree.entry[b])
        sums = np.concatenate([[0], np.cumsum(tree.gain[part] * weight[tree.term[part]])])
        score = np.diff(sums[tree.entry[a : b + 1] - tree.entry[a]])
        good = np.flatnonzero(score >= reached)
        if len(good):
            documents, scores = np.concatenate([documents, tree.documents[a + good]]), np.concatenate([scores, score[good]])
            best = np.lexsort((rank[documents], -scores))[:k]
            documents, scores = documents[best], scores[best]
            if len(scores) == k:
                reached = max(reached, int(scores[-1]))
    return documents, scores


def restricted_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id``, number of words ``n``, and the documents' words out of the sorted hashes ``vocabulary`` with their counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words = find_words(batch.column("text"), ALPHANUMERIC)
                at = np.minimum(np.searchsorted(known.value, words.hash), len(known.value) - 1)
                held = known.value[at] == words.hash
                pair, times = np.unique(words.row[held] * len(known.value) + at[held], return_counts=True)
                row, term = np.divmod(pair, len(known.value))
                ends = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
                yield pa.record_batch(
                    {
                        "id": batch.column("id"),
                        "n": np.bincount(words.row, minlength=batch.num_rows),
                        "terms": pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                        "counts": pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                    }
                )

    return map_batches(docs, count, f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, counts array<int>")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, block: int = 1000) -> DataFrame:
    """For each row of ``items`` the k documents with the highest score above 0: ``item_id, rank, id, score``.

    ``docs`` and ``items`` have ``id`` and ``text``; other columns are ignored. Words are runs
    of letters, digits and non-ASCII characters, ASCII letters in lower case. A word's weight
    is floor(1000 * ln((2N + 2) / (2df + 1))), with N documents that have words, df of them
    with this one. It counts by ``saturation``, where a document of n words has the factor
    75 + 25nN div L, L being the words of all documents. Scores are exact; equal ones go by
    rising id, NULL first. NULL and empty texts have no words: such documents rank nowhere,
    such items have no rows. Repeated rows, of either table, count and rank as rows of their own.

    Items are searched in blocks of about ``block``; a task and the driver hold no more of them.
    """
    spark = docs.sparkSession
    docs, items = docs.select("id", "text"), items.select("id", "text")
    folder = new_run_dir(spark, "lexical_search")
    blocks = -(-items.count() // block)
    id_type, item_type = (t.schema["id"].dataType.simpleString() for t in (docs, items))
    numbered = items.withColumn("block", F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(max(blocks, 1))).cast("int"))
    numbered.write.partitionBy("block").parquet(f"{folder}/items")
    stored = spark.read.schema(f"id {item_type}, text string, block int").parquet(f"{folder}/items")
    schema = f"item_id {item_type}, item int, id {id_type}, score long"
    found = spark.createDataFrame([], f"{schema}, block int")
    for number in range(blocks):
        part = stored.where(F.col("block") == number).select("id", "text").toArrow().combine_chunks()
        best = _search_block(docs, part, f"{folder}/documents/{number}", k, schema) if part.num_rows else None
        found = found.unionAll(best.withColumn("block", F.lit(number))) if best else found
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def _search_block(docs: DataFrame, items: pa.Table, folder: str, k: int, schema: str) -> DataFrame | None:
    """The best documents of every task for one block of items, as ``schema``; None if these have no words."""
    spark = docs.sparkSession
    words = find_words(items.column("text").combine_chunks(), ALPHANUMERIC)
    vocabulary = np.unique(words.hash)
    if not len(vocabulary):
        return None
    restricted = restricted_terms(docs, vocabulary)
    restricted.write.parquet(folder)
    stored = spark.read.schema(restricted.schema).parquet(folder).where("n > 0")
    n_docs, n_words = stored.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for r in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the block's words at most
        held[r["term"]] = r["count"]
    by_frequency = np.argsort(-held, kind="stable")
    number = np.empty(len(vocabulary), np.int32)
    number[by_frequency] = np.arange(len(vocabulary))
    worth = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held[by_frequency]], np.int64)
    terms, weights = [], []
    for item in range(items.num_rows):
        own, times = np.unique(number[np.searchsorted(vocabulary, words.hash[words.row == item])], return_counts=True)
        terms.append(own)
        weights.append(worth[own] * times)
    asked = spark.sparkContext.broadcast(Items(terms, weights))
    item_ids = items.column("id").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        reached = np.zeros(len(asked.value.terms), np.int64)
        for batch in batches:
            lists = batch.column("terms")
            row = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            term, count = number[lists.flatten().to_numpy()], batch.column("counts").flatten().to_numpy()
            order = np.lexsort((term, row))
            factor = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_words
            tree = build_tree(row, term[order], count[order], factor, len(number))
            rank = np.empty(batch.num_rows, np.int64)
            rank[pc.sort_indices(batch.column("id"), null_placement="at_start").to_numpy()] = np.arange(batch.num_rows)
            found = [search_tree(tree, t, w, k, r, rank) for t, w, r in zip(asked.value.terms, asked.value.weights, reached)]
            item = np.repeat(np.arange(len(found)), [len(d) for d, _ in found])
            rows = pa.table({"item": pa.array(item, pa.int32()), "id": batch.column("id").take(pa.array(np.concatenate([d for d, _ in found]))), "score": np.concatenate([s for _, s in found])})
            rows = pa.concat_tables([best, rows]) if best is not None else rows
            keys = [("item", "ascending"), ("score", "descending"), ("id", "ascending")]
            rows = rows.take(pc.sort_indices(rows, sort_keys=keys, null_placement="at_start"))
            item = rows.column("item").to_numpy()
            place = np.arange(len(item)) - np.searchsorted(item, item)
            last = np.flatnonzero(place == k - 1)
            reached[item[last]] = rows.column("score").to_numpy()[last]
            best = rows.filter(pa.array(place < k))
        if best is not None and best.num_rows:
            named = best.append_column("item_id", item_ids.take(best.column("item").combine_chunks()))
            yield from named.select(["item_id", "item", "id", "score"]).combine_chunks().to_batches()

    return map_batches(stored, search, schema)
