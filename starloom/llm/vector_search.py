"""Exact search for the vectors with the greatest inner product, through a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. Around a pivot, vectors
thus lie in rings, and by the triangle inequality a ring can't be closer to a query than the
difference of their distances to the pivot. Rings are searched from the closest outwards
until that bound rules out the rest.

The greatest inner product becomes the least distance by one more coordinate, which brings
all vectors to the same length: |q - x|**2 = |q|**2 + length**2 - 2 * (q . x).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tasks import map_batches
from starloom.llm.vectors import is_usable, matrix
from starloom.session import new_run_dir

RING = 512  # vectors in a ring
EXACT = 2.0**53  # integers below are exact in doubles


class Pivots(NamedTuple):
    """Pivots as rows, and the common length of all vectors with the added coordinate."""

    points: np.ndarray
    length: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors with the coordinate that brings them to the common length."""
        rest = np.maximum(self.length**2 - np.einsum("ij,ij->i", vectors, vectors), 0.0)
        return np.concatenate([vectors, np.sqrt(rest)[:, None]], axis=1)

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        """Distance of every row to every pivot."""
        squares = np.einsum("ij,ij->i", lifted, lifted)[:, None] + np.einsum("ij,ij->i", self.points, self.points)
        return np.sqrt(np.maximum(squares - 2 * lifted @ self.points.T, 0.0))


class Queries(NamedTuple):
    """A block of queries, and per query a score that its k best surely reach."""

    ids: np.ndarray
    vectors: np.ndarray
    reached: np.ndarray


def choose_pivots(sample: np.ndarray, length: float, count: int) -> Pivots:
    """Pivots out of the sample, each as far as possible from those before."""
    rows = Pivots(np.empty((0, sample.shape[1] + 1)), length).lifted(sample.astype(float))
    chosen = rows[:1]
    nearest = np.full(len(rows), np.inf)
    while len(chosen) < min(count, len(rows)):
        nearest = np.minimum(nearest, np.linalg.norm(rows - chosen[-1], axis=1))
        if nearest.max() <= 0:
            break
        chosen = np.concatenate([chosen, rows[[np.argmax(nearest)]]])
    return Pivots(chosen, length)


def best_first(query: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k greatest scores, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; by the fast routine for doubles where they fit."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def search_rings(
    pivots: Pivots, queries: Queries, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of the k best of these vectors for each query.

    The vectors stand in order of pivot and distance. Each step takes twice as many of a
    query's closest rings as the one before, and drops the query when none of its remaining
    rings can hold a score as high as its k-th best so far. ``queries.reached`` rises on the way.
    """
    edges = np.concatenate([[0], np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)]])
    starts = np.concatenate([np.arange(a, b, RING) for a, b in zip(edges[:-1], edges[1:])])
    ends = np.append(starts[1:], len(ids))
    lifted = np.concatenate([queries.vectors, np.zeros((len(queries.ids), 1))], axis=1).astype(float)
    to_pivot = pivots.distances(lifted)[:, pivot[starts]]
    gap = np.maximum(np.maximum(distance[starts] - to_pivot, to_pivot - distance[ends - 1]), 0.0)
    squares = np.einsum("ij,ij->i", lifted, lifted)[:, None] + pivots.length**2
    highest = (squares - gap**2) / 2 + 1e-9 * squares + 1.0  # the margin covers rounding
    order = np.argsort(gap, axis=1, kind="stable")
    reached = queries.reached
    found = [np.empty(0, np.int64)] * 3
    done, step = 0, 1
    while done < len(starts):
        for ring in range(len(starts)):
            # Rings come in each query's own order; those in this step are worked off together.
            asks = np.flatnonzero((order[:, done : done + step] == ring).any(axis=1) & (highest[:, ring] >= reached))
            if not len(asks):
                continue
            part = slice(starts[ring], ends[ring])
            scores = products(queries.vectors[asks], vectors[part])
            q, v = np.nonzero((scores >= reached[asks][:, None]) & (queries.ids[asks][:, None] != ids[part]))
            found = [np.concatenate(x) for x in zip(found, (asks[q], ids[part][v], scores[q, v]))]
        keep = best_first(found[0], found[2], found[1], k)
        found = [x[keep] for x in found]
        full, at = np.unique(found[0], return_index=True)
        counts = np.diff(np.append(at, len(found[0])))
        last = (at + counts - 1)[counts == k]
        reached[full[counts == k]] = np.maximum(reached[full[counts == k]], found[2][last])
        done, step = done + step, step * 2
    return found[0], found[1], found[2]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, pivots: int = 32, sample: int = 4096, block: int = 4096, rows_per_task: int = 1 << 16) -> DataFrame:
    """For each query the k vectors with the greatest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``id`` (long) and ``vector`` (array of long); shorter vectors count as
    filled up with zeros. The result is exact, ties go to the smaller id, and a query's own
    row, any row with its id, is no answer. Vectors or ids that are NULL, and vectors that
    are empty or hold NULLs, take no part; repeated rows are answers of their own. Other
    columns are ignored. Fewer than k rows give fewer answers, an empty table none.

    Pivots, and the scores that a query's best surely reach, come from at most ``sample``
    vectors; every vector is indexed. Queries are searched in blocks of about ``block``, which
    is all that the driver and each task hold of them.
    """
    spark = vectors.sparkSession
    usable = F.col("id").isNotNull() & is_usable("vector")
    rows = vectors.select("id", "vector").where(usable)
    square = F.aggregate("vector", F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.max(square).alias("square"), F.max(F.size("vector")).alias("width")).first()
    schema = "query_id long, rank int, vec_id long, score long"
    asked = queries.select("id", "vector").where(usable)
    n_asked, asked_width = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not stats["n"] or not n_asked:
        return spark.createDataFrame([], schema)
    width = max(stats["width"], asked_width)
    length = float(np.sqrt(stats["square"])) * (1 + 1e-9)
    seeds = rows.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()
    seed_ids, seed_vectors = seeds.column("id").to_numpy(), matrix(seeds.column("vector").combine_chunks(), width)
    index = choose_pivots(seed_vectors, length, pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = index.distances(index.lifted(matrix(batch.column("vector"), width).astype(float)))
            pivot = distances.argmin(axis=1)
            near = distances[np.arange(len(pivot)), pivot]
            yield batch.append_column("pivot", pa.array(pivot, pa.int32())).append_column("distance", pa.array(near))

    folder = new_run_dir(spark, "vector_index")
    tasks = -(-stats["n"] // rows_per_task)
    keyed = map_batches(rows, key, "id long, vector array<long>, pivot int, distance double")
    # The id splits rings of equal vectors, however many there are.
    keyed.repartitionByRange(max(tasks, 1), "pivot", "distance", F.xxhash64("id")).sortWithinPartitions("pivot", "distance").write.parquet(f"{folder}/index")
    stored = spark.read.schema(keyed.schema).parquet(f"{folder}/index")
    blocks = -(-n_asked // block)
    numbered = asked.withColumn("block", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
    numbered.write.partitionBy("block").parquet(f"{folder}/queries")
    asked = spark.read.schema("id long, vector array<long>, block int").parquet(f"{folder}/queries")

    for number in range(blocks):
        part = asked.where(F.col("block") == number).toArrow()
        if not part.num_rows:
            continue
        ids, wanted = part.column("id").to_numpy(), matrix(part.column("vector").combine_chunks(), width)
        _search_block(stored, index, ids, wanted, seed_ids, seed_vectors, k, width).write.parquet(f"{folder}/found/block={number}")
    found = spark.read.schema("query_id long, query int, vec_id long, score long, block int").option("basePath", f"{folder}/found").parquet(f"{folder}/found")
    best = Window.partitionBy("block", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(
    stored: DataFrame, index: Pivots, ids: np.ndarray, wanted: np.ndarray, seed_ids: np.ndarray, seed_vectors: np.ndarray, k: int, width: int
) -> DataFrame:
    """The best of every task for one block of queries."""
    reached = np.full(len(ids), np.iinfo(np.int64).min)
    for first in range(0, len(ids), 512):
        part = slice(first, first + 512)
        scores = np.where(ids[part][:, None] == seed_ids, np.iinfo(np.int64).min, products(wanted[part], seed_vectors))
        if len(seed_ids) >= k:
            reached[part] = np.partition(scores, -k, axis=1)[:, -k]
    block = stored.sparkSession.sparkContext.broadcast(Queries(ids, wanted, reached))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = block.value._replace(reached=block.value.reached.copy())
        for batch in batches:
            if batch.num_rows:
                rows, pivot, distance = (batch.column(c).to_numpy() for c in ("id", "pivot", "distance"))
                query, found, score = search_rings(index, queries, rows, matrix(batch.column("vector"), width), pivot, distance, k)
                yield pa.record_batch({"query_id": queries.ids[query], "query": pa.array(query, pa.int32()), "vec_id": found, "score": score})

    return map_batches(stored, search, "query_id long, query int, vec_id long, score long")
