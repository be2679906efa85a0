"""Exact search for the highest inner products with cover trees over queries and vectors.

Vectors travel in blocks, each with a cover tree: a node has a centre and a radius that
covers its vectors, and its children cover them with smaller radii. Queries form blocks
with trees of their own. A pair of nodes is skipped when centres, norms and radii prove
that no vector below one can beat the worst k-th score of any query below the other.
Every block of queries meets every block of vectors once, spread over all tasks; a task
keeps the best k it has found for the queries at hand and passes on only these.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reefcast.llm.columns import read
from reefcast.storage import materialize

BLOCK = 8192
QUERY_BLOCK = 1024
# Query blocks that a task holds at a time.
HELD = 32
LEAF = 128
# A node's vectors are covered by children of at most this share of its radius, but by no
# more than so many of them: with hundreds of dimensions hardly any vector is near another.
SHRINK = 0.5
FAN_OUT = 8
SCALE = 1024
TOP = 10


@dataclass
class CoverTree:
    """Vectors in tree order; node i holds rows `start[i]` to `stop[i]` and `children[i]`."""

    ids: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    start: list[int]
    stop: list[int]
    children: list[list[int]]


def cover_tree(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Splits nodes by farthest-first traversal until `LEAF` vectors or one point are left."""
    order = np.arange(len(ids))
    centres, radii, start, stop, children = [], [], [], [], []

    def node(a: int, b: int, centre: np.ndarray) -> int:
        centres.append(centre)
        radii.append(float(np.sqrt(((vectors[order[a:b]] - centre) ** 2).sum(1).max())))
        start.append(a)
        stop.append(b)
        children.append([])
        return len(centres) - 1

    todo = [node(0, len(ids), vectors.mean(0))] if len(ids) else []
    while todo:
        i = todo.pop()
        a, b = start[i], stop[i]
        if b - a <= LEAF or radii[i] == 0:
            continue
        own = vectors[order[a:b]]
        squares = (own**2).sum(1)
        chosen, nearest, owner = [], np.full(b - a, np.inf), np.zeros(b - a, np.int64)
        at = int(((own - centres[i]) ** 2).sum(1).argmax())
        while True:
            away = squares - 2 * (own @ own[at]) + squares[at]
            closer = away < nearest
            owner[closer], nearest[closer] = len(chosen), away[closer]
            nearest[at] = 0.0
            chosen.append(own[at])
            at = int(nearest.argmax())
            if nearest[at] <= (SHRINK * radii[i]) ** 2 or len(chosen) >= FAN_OUT:
                break
        sort = np.argsort(owner, kind="stable")
        order[a:b] = order[a:b][sort]
        ends = a + np.cumsum(np.bincount(owner, minlength=len(chosen)))
        for centre, c, d in zip(chosen, [a, *ends[:-1].tolist()], ends.tolist()):
            if d > c:
                children[i].append(node(c, d, centre))
        todo += children[i] if len(children[i]) > 1 else []
    centres_ = np.array(centres).reshape(len(centres), -1)
    return CoverTree(ids[order], vectors[order], centres_, np.array(radii), np.sqrt((centres_**2).sum(1)), start, stop, children)


class Best:
    """The k best scores of each query so far, ties to the smaller id."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), -np.inf)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        all_scores = np.hstack((self.scores[rows], scores))
        all_ids = np.hstack((self.ids[rows], np.broadcast_to(ids, scores.shape)))
        first = np.lexsort((all_ids, -all_scores))[:, :k]
        self.scores[rows] = np.take_along_axis(all_scores, first, 1)
        self.ids[rows] = np.take_along_axis(all_ids, first, 1)


def search(queries: CoverTree, data: CoverTree, best: Best) -> None:
    """Adds the vectors of `data` to the best of `queries`; an id is never its own match.

    Node pairs are taken by their highest possible score, so good matches come early and
    raise the bar for the rest.
    """
    if not len(queries.ids) or not len(data.ids):
        return
    # Scores are sums of products of whole numbers, exact in doubles below 2**53.
    slack = 1e-9 * (queries.norms.max() + queries.radii.max()) * (data.norms.max() + data.radii.max())

    def bounds(q: int, nodes: list[int]) -> np.ndarray:
        r, d = queries.radii[q], np.array(nodes)
        return data.centres[d] @ queries.centres[q] + queries.norms[q] * data.radii[d] + r * data.norms[d] + r * data.radii[d] + slack

    heap = [(-float(bounds(0, [0])[0]), 0, 0)]
    while heap:
        bound, q, d = heapq.heappop(heap)
        a, b = queries.start[q], queries.stop[q]
        if -bound < best.scores[a:b, -1].min():
            continue
        if data.children[d] and (not queries.children[q] or data.radii[d] >= queries.radii[q]):
            for x, child in zip(bounds(q, data.children[d]).tolist(), data.children[d]):
                heapq.heappush(heap, (-x, q, child))
        elif queries.children[q]:
            for child in queries.children[q]:
                heapq.heappush(heap, (-float(bounds(child, [d])[0]), child, d))
        else:
            c, e = data.start[d], data.stop[d]
            scores = queries.vectors[a:b] @ data.vectors[c:e].T
            scores[queries.ids[a:b, None] == data.ids[None, c:e]] = -np.inf
            good = (scores >= best.scores[a:b, -1:]) & (scores > -np.inf)
            rows, columns = np.flatnonzero(good.any(1)), np.flatnonzero(good.any(0))
            if len(rows):
                best.add(a + rows, scores[np.ix_(rows, columns)], data.ids[c:e][columns])


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Packed cover trees of up to `size` vectors of one length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dim: int) -> pa.RecordBatch:
            parts = held.pop(dim)
            tree = cover_tree(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["block"])

        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for dim in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == dim))
                ids = own.column(0).to_numpy(zero_copy_only=False)
                values = np.floor(own.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dim) * SCALE)
                for at in range(0, len(ids), size):
                    held.setdefault(dim, []).append((ids[at : at + size], values[at : at + size]))
                    if sum(len(p[0]) for p in held[dim]) >= size:
                        yield block(dim)
        for dim in list(held):
            yield block(dim)

    return vectors.mapInArrow(pack, "block binary")


def top_products(vectors: DataFrame, is_query: Column, k: int = TOP, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row its k highest inner products with other rows, all if fewer.

    Components count as floor(1024 * x). Returns query_id, rank (from 1), vec_id, score;
    ties go to the smaller id. Rows with a null id or vector, an empty vector, or a null or
    non-finite component take no part; vectors of different length are never compared.
    Rows that share an id are not matches of each other.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & F.coalesce(usable, F.lit(False))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q")
    )
    data = _blocks(rows.select("id", "v"), BLOCK)
    queries = _blocks(rows.where("q").select("id", "v").repartition(F.floor(F.col("id") / (100 * QUERY_BLOCK))), QUERY_BLOCK)
    queries = materialize(queries)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, -(-queries.count() // HELD))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def found() -> Iterator[pa.RecordBatch]:
            for tree, best in held:
                kept = np.isfinite(best.scores)
                ids = np.broadcast_to(tree.ids[:, None], kept.shape)
                yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(best.ids[kept]), pa.array(best.scores[kept].astype(np.int64))], ["query_id", "vec_id", "score"])

        for batch in batches:
            for cell, is_data, block in zip(*(batch.column(i) for i in range(3))):
                if cell.as_py() != now:
                    yield from found()
                    now, held = cell.as_py(), []
                tree = pickle.loads(block.as_py())
                if not is_data.as_py():
                    held.append((tree, Best(len(tree.ids), k)))
                    continue
                for query, best in held:
                    if query.vectors.shape[1] == tree.vectors.shape[1]:
                        search(query, tree, best)
        yield from found()

    # A grid of cells: each has one group of queries and one share of the vectors, so every
    # query block meets every vector block once and no cell depends on a single key.
    def cells(blocks: DataFrame, is_data: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("block"), F.lit(tasks if is_data else groups))
        others = F.explode(F.sequence(F.lit(0), F.lit((groups if is_data else tasks) - 1)))
        share, group = (own, F.col("other")) if is_data else (F.col("other"), own)
        return blocks.select("block", others.alias("other")).select((share * groups + group).alias("cell"), F.lit(is_data).alias("is_data"), "block")

    dealt = cells(queries, False).unionByName(cells(data, True)).repartition(tasks * groups, "cell")
    ranked = dealt.sortWithinPartitions("cell", "is_data").mapInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
