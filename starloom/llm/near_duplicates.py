"""Near duplicates: documents whose sets of word n-grams overlap largely.

Each distinct text gets a MinHash signature per trie of a forest. Texts that share a
prefix of a trie's signature meet in one of its nodes. Prefixes are shortened from the full
signature, hash by hash, until enough pairs of the threshold's similarity meet in some trie.
That share is measured on every pair of these texts whose signatures meet. Only texts that
meet are compared, on their exact sets, and each pair once: in the first node that both are
in. A node of any size is split into blocks, and comparing gives link counts and spanning
links, never a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.id_filter import split_by_ids
from starloom.llm.tasks import map_batches
from starloom.llm.textarrays import ALPHANUMERIC, find_words, mix, rolling, slices
from starloom.session import new_run_dir

TRIES = 12
LONGEST = 8  # hashes in a full signature of one trie
PROBE = 4  # hashes that the pairs share on which recall is measured
PRIOR = 1000  # pairs that the calculated recall counts for
BLOCK = 1000  # texts of a node compared with each other at once


def prefix_keys(length: int) -> Column:
    """Per trie, the key of the node that a text's first ``length`` hashes lead to."""
    return F.transform(F.sequence(F.lit(0), F.lit(TRIES - 1)), lambda trie: F.xxhash64(trie, F.slice("hashes", trie * LONGEST + 1, length)))


def meetings(texts: DataFrame) -> DataFrame:
    """``words, trie, node, n``: the nodes of ``n`` texts, two or more, that each of ``texts`` (words, keys) is in.

    Nodes of different tries with the same texts have the same ``node``.
    """
    entries = texts.select("words", F.posexplode("keys").alias("trie", "key"))
    members = F.struct(F.count("*").alias("n"), F.bit_xor("words"), F.bit_xor(F.xxhash64("words")))
    nodes = entries.groupBy("key").agg(members.alias("members")).where("members.n > 1")
    nodes = nodes.select("key", F.xxhash64("members").alias("node"), F.col("members.n").alias("n"))
    return entries.join(nodes, "key").select("words", "trie", "node", "n")


def in_blocks(texts: DataFrame) -> DataFrame:
    """Texts of nodes (words, node, n), together with those of the same ``node, low, high``.

    Every two texts of a node meet in one such group: that of their blocks, ``low`` and ``high``.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    texts = texts.withColumn("block", F.pmod(F.xxhash64("words", F.lit(1)), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rest = [c for c in texts.columns if c not in ("node", "n", "block", "other")]
    texts = texts.select("node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *rest)
    return texts.repartition("node", "low", "high").sortWithinPartitions("node", "low", "high", "block")


def matched_prefixes(signed: DataFrame, threshold: float) -> tuple[np.ndarray, int]:
    """How many pairs near the threshold meet in some trie, by prefix length from 0, and the number of pairs.

    Every pair of texts in every node of prefixes of ``PROBE`` hashes counts, once for each
    trie with such a node. That trie brought them together, so only the other tries tell how
    similar they are and whether they meet.
    """
    texts = signed.select("words", prefix_keys(PROBE).alias("keys")).dropDuplicates(["words"])
    met = meetings(texts).groupBy("words", "node", "n").agg(F.bit_or(F.expr("shiftleft(1, trie)")).alias("tries"))
    hashes = signed.join(met.select("words").distinct(), "words", "left_semi").select("words", "hashes").dropDuplicates(["words"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LONGEST + 1, np.int64)
        for group in groups_of(batches, 3):
            low, high, tries = (group.column(name)[0].as_py() for name in ("low", "high", "tries"))
            hashes = group.column("hashes").combine_chunks().flatten().to_numpy().reshape(-1, TRIES, LONGEST)
            hashes = np.ascontiguousarray(hashes.transpose(1, 2, 0))
            first = int((group.column("block").to_numpy() == low).sum())
            for i in range(first):
                same = hashes[:, :, i + 1 if low == high else first :] == hashes[:, :, i, None]
                by_trie = same.sum(1, dtype=np.int16)
                in_all = by_trie.sum(0)
                for trie in range(TRIES):
                    if tries >> trie & 1:
                        similar = (in_all - by_trie[trie]) / (LONGEST * (TRIES - 1))
                        near = np.flatnonzero((similar >= threshold) & (similar <= threshold + 0.02))
                        if len(near):
                            depth = np.logical_and.accumulate(same[:, :, near], axis=1).sum(1)
                            deepest = np.delete(depth, trie, 0).max(0)
                            total += (deepest[:, None] >= np.arange(LONGEST + 1)).sum(0)
        yield pa.record_batch({"length": np.arange(LONGEST + 1, dtype=np.int32), "n": total})

    found = np.zeros(LONGEST + 1, np.int64)
    pairs = in_blocks(met.join(hashes, "words"))
    for length, n in map_batches(pairs, measure, "length int, n long").groupBy("length").agg(F.sum("n")).collect():
        found[length] = n
    return found, int(found[0])


def prefix_length(found: np.ndarray, pairs: int, threshold: float, recall: float) -> int:
    """The longest prefix at which ``recall`` of the pairs at the threshold meet in some trie.

    ``found`` of ``pairs`` were seen to meet in all tries but one. What independent hashes
    would give counts as ``PRIOR`` pairs more, which decides where few pairs were seen.
    """
    for length in range(LONGEST, 1, -1):
        missed = PRIOR * (1 - threshold**length) ** TRIES
        if pairs:
            missed += pairs * (1 - found[length] / pairs) ** (TRIES / (TRIES - 1))
        if missed <= (1 - recall) * (PRIOR + pairs):
            return length
    return 1


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every run of ``size`` words, and a hash of each text's words (0: none).

    A text of fewer words has one run, of all its words.
    """
    words = find_words(texts, ALPHANUMERIC)
    runs, at = rolling(words, size)
    row = words.row[at]
    counts = np.bincount(words.row, minlength=len(texts))
    place = np.arange(len(words.row)) - np.repeat(np.cumsum(counts) - counts, counts)
    spread = mix(words.hash + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    whole = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        whole[full] = mix(np.add.reduceat(spread, (np.cumsum(counts) - counts)[full]))
    short = np.flatnonzero((counts > 0) & (counts < size))
    row, runs = np.concatenate([row, short]), np.concatenate([runs, whole[short]])
    order = np.argsort(row, kind="stable")
    return row[order], runs[order], whole


def signatures(row: np.ndarray, runs: np.ndarray, n_rows: int) -> np.ndarray:
    """The hashes of every row that has runs, ``LONGEST`` for each trie in turn."""
    starts = np.searchsorted(row, np.arange(n_rows))
    starts = starts[np.append(starts[1:], len(row)) > starts]
    factors = np.random.default_rng(1).integers(1, 1 << 63, TRIES * LONGEST, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = np.empty((len(starts), len(factors)), np.int32)
    for at, factor in enumerate(factors):
        least = np.minimum.reduceat((runs * factor) ^ (factor >> np.uint64(7)), starts) if len(starts) else np.empty(0, np.uint64)
        hashes[:, at] = mix(least).astype(np.uint32).view(np.int32)
    return hashes


def compare(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets have at least the threshold's Jaccard similarity, as a square matrix."""
    sizes = np.array([len(s) for s in sets])
    value, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    number = np.full(len(value), -1)
    number[shared] = np.arange(len(shared))
    owner, code = np.repeat(np.arange(len(sets)), sizes), number[code]
    owner, code = owner[code >= 0], code[code >= 0]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(shared), 4096):
        low, high = np.searchsorted(code, [first, first + 4096])
        member = np.zeros((len(sets), min(4096, len(shared) - first)), np.float32)
        member[owner[low:high], code[low:high] - first] = 1
        common += member @ member.T
    return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4


def spanning_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected group."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def connected(links: DataFrame, name: str = "components") -> DataFrame:
    """``node`` and ``root``, the smallest node reachable over ``links`` (a, b), for every linked node.

    Every round replaces each link to a node by links to that node's smallest neighbour,
    until the links are stars. Rounds are stored in the shared folder; neighbours are never
    gathered in one place, so a node may have any number.
    """
    spark = links.sparkSession
    folder, before = new_run_dir(spark, name), None
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for step in range(100):
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.schema(links.schema).parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        # Towards each node's smallest neighbour, first among all neighbours, then among smaller ones.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a")
        links = narrow.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct()
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def near_duplicates(
    docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.995, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id_column``, class_id, n_links and n_copies.

    Two texts are linked if their sets of ``size``-word runs (alphanumeric words, A-Z
    lower-cased) have at least ``threshold`` Jaccard similarity. class_id is the smallest id
    that links and copies lead to; n_links counts the other texts linked to this one, and
    n_copies the documents with the same words. ``recall`` is the share of pairs right at
    the threshold that are found; of more similar pairs, more are.

    A text of fewer words is one run. NULL texts and texts without words link to nothing and
    form classes of their own. Repeated rows are copies. Other columns are ignored.
    Signatures and links are stored in the shared folder.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                row, runs, words = shingles(batch.column(1), size)
                hashes = signatures(row, runs, batch.num_rows)
                some = words != 0
                ends = np.append(0, np.cumsum(some * hashes.shape[1])).astype(np.int32)
                yield pa.record_batch(
                    {"id": batch.column(0), "words": pa.array(words.view(np.int64), mask=~some), "hashes": pa.ListArray.from_arrays(ends, hashes.ravel())}
                )

    folder = new_run_dir(spark, "near-duplicates")
    signed_schema = f"id {id_type}, words long, hashes array<int>"
    map_batches(rows, sign, signed_schema).write.parquet(f"{folder}/signed")
    signed = spark.read.schema(signed_schema).parquet(f"{folder}/signed")
    full = signed.where("words IS NOT NULL")
    length = prefix_length(*matched_prefixes(full, threshold), threshold, recall)
    texts = full.select("id", "words", prefix_keys(length).alias("keys")).groupBy("words").agg(F.min("id").alias("id"), F.count("*").alias("n_copies"), F.first("keys").alias("keys"))

    # Nodes with several texts; nodes of different tries with the same texts count once.
    met = meetings(texts).groupBy("words").agg(F.collect_set(F.struct("node", "n")).alias("nodes"))
    met.join(texts.select("words", "id"), "words").write.parquet(f"{folder}/met")

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                row, runs, words = shingles(batch.column("text"), size)
                own = words.view(np.int64) == batch.column("words").to_numpy()
                starts = np.searchsorted(row, np.arange(batch.num_rows + 1))
                sets = [np.unique(runs[a:b]).tobytes() if x else None for a, b, x in zip(starts, starts[1:], own, strict=False)]
                yield batch.select(["words", "nodes"]).append_column("runs", pa.array(sets, pa.binary())).filter(pa.array(own))

    met = spark.read.schema(f"words long, nodes array<struct<node long, n long>>, id {id_type}").parquet(f"{folder}/met")
    _, likely = split_by_ids(rows, "id", met.select("id"))
    candidates = likely.join(met, "id").select("words", "nodes", "text")
    sets = map_batches(candidates, list_runs, "words long, nodes array<struct<node long, n long>>, runs binary").dropDuplicates(["words"])
    texts_of_nodes = sets.select("words", "runs", F.col("nodes.node").alias("nodes"), F.explode("nodes").alias("at")).select("words", "nodes", "runs", "at.*")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, 3):
            words = group.column("words").to_numpy()
            node = group.column("node")[0].as_py()
            linked = compare([np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("runs")], threshold)
            np.fill_diagonal(linked, False)
            if group.column("low")[0] != group.column("high")[0]:
                own = group.column("block").to_numpy()
                linked &= own[:, None] != own[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            # A pair belongs to the smallest node that both texts are in.
            lists = group.column("nodes").to_pylist()
            table = np.full((len(words), TRIES), np.iinfo(np.int64).max)
            for i, own in enumerate(lists):
                table[i, : len(own)] = sorted(own)
            earlier = [np.array([x for x in own if x < node], np.int64) for own in lists]
            if any(map(len, earlier)):
                twice = np.zeros(linked.shape, bool)
                for value in np.unique(np.concatenate(earlier)):
                    within = np.flatnonzero((table == value).any(1))
                    twice[np.ix_(within, within)] = True
                counted = linked & ~twice
            else:
                counted = linked
            some = np.flatnonzero(linked.any(1))
            roots = spanning_roots(linked)
            yield pa.record_batch({"words": words[some], "root": words[roots[some]], "n": counted.sum(1)[some]})

    schema = "words long, root long, n long"
    map_batches(in_blocks(texts_of_nodes), link, schema).write.parquet(f"{folder}/links")
    links = spark.read.schema(schema).parquet(f"{folder}/links")
    roots = connected(links.select(F.col("words").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("words").agg(F.sum("n").alias("n_links"))
    known = texts.join(counts, "words", "left").join(roots, texts["words"] == roots["node"], "left")
    known = known.select("words", "id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "words").alias("root"))
    classes = known.groupBy("root").agg(F.min("id").alias("class_id"))
    of_text = known.join(classes, "root").select("words", "class_id", "n_links", "n_copies")
    spread = F.coalesce("words", F.xxhash64("id"))  # texts without words match nothing, wherever they go
    result = signed.select("id", "words", spread.alias("at")).join(of_text.withColumnRenamed("words", "_words"), F.col("at") == F.col("_words"), "left")
    own = F.col("words").isNull()
    return result.select(
        F.col("id").alias(id_column),
        F.when(own, F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(own, F.lit(0)).otherwise(F.col("n_links")).alias("n_links"),
        F.when(own, F.lit(1)).otherwise(F.col("n_copies")).alias("n_copies"),
    )


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` columns, from batches in their order."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        change = np.zeros(batch.num_rows - 1, bool)
        for column in columns:
            change |= column[1:] != column[:-1]
        edges = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
        for first, end in zip(edges, edges[1:], strict=False):
            key = tuple(column[first] for column in columns)
            if held and key != last:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(first, end - first))
            last = key
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
