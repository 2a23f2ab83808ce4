"""Exact top-k search by inner product: a dual-tree search over cover trees.

Vectors are dealt into blocks and queries into groups. Each pair of a block and
a group is one task: it builds a cover tree over each and walks both together.
The radii around two nodes limit the inner product of anything below them; a
pair of nodes whose limit is below the worst k-th score of its queries is left
out with all that it covers. The best candidates of the blocks are then merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.storage import saved

SCALE = 256
BLOCK_VECTORS = 20_000
GROUP_QUERIES = 5_000
LEAF = 64


@dataclass
class Node:
    """A ball around one of its vectors that holds the rows [start, stop) of its tree."""

    center: np.ndarray
    radius: float
    start: int
    stop: int
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray) -> tuple[Node, np.ndarray]:
    """A cover tree over the rows of ``vectors``, and the order in which it holds them.

    The children of a node are the centers of balls of half its radius that are farther apart than that.
    A node stays a leaf if it is small, or if nearly every vector would be a child of its own.
    """
    order = np.arange(len(vectors))

    def distances(center: np.ndarray, start: int, stop: int) -> np.ndarray:
        return np.sqrt(((vectors[order[start:stop]] - center) ** 2).sum(axis=1))

    root = Node(vectors[0], float(distances(vectors[0], 0, len(order)).max()), 0, len(order))
    todo = [root]
    while todo:
        node = todo.pop()
        size = node.stop - node.start
        if size <= LEAF or not node.radius:
            continue
        rows, cover, groups = order[node.start : node.stop], node.radius / 2, []
        while len(rows) and len(groups) <= size // 16 + 4:
            center = vectors[rows[0]]
            away = np.sqrt(((vectors[rows] - center) ** 2).sum(axis=1))
            near = away <= cover
            groups.append((center, float(away[near].max()), rows[near]))
            rows = rows[~near]
        if len(rows):
            # No balls of half the radius: split by the nearer of two distant vectors, which covers as well.
            own = order[node.start : node.stop]
            one = vectors[own[distances(node.center, node.start, node.stop).argmax()]]
            to_one = ((vectors[own] - one) ** 2).sum(axis=1)
            other = vectors[own[to_one.argmax()]]
            near = to_one <= ((vectors[own] - other) ** 2).sum(axis=1)
            if near.all() or size <= 8 * LEAF:
                continue
            halves = [(own[near].copy(), one), (own[~near].copy(), other)]
            groups = [(c, float(np.sqrt(((vectors[r] - c) ** 2).sum(axis=1)).max()), r) for r, c in halves]
        at = node.start
        for center, radius, rows in groups:
            order[at : at + len(rows)] = rows
            node.children.append(Node(center, radius, at, at + len(rows)))
            at += len(rows)
        todo += node.children
    return root, order


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of each query, without those that carry its own id: number of the query, id, score."""
    query_root, query_order = cover_tree(queries)
    data_root, data_order = cover_tree(vectors)
    queries, query_ids = queries[query_order], query_ids[query_order]
    vectors, ids = vectors[data_order], ids[data_order]
    scores = np.full((len(queries), k), -np.inf)
    best = np.full((len(queries), k), np.iinfo(np.int64).max)

    def limit(q: Node, d: Node) -> float:
        reach = q.radius * np.linalg.norm(d.center) + d.radius * np.linalg.norm(q.center) + q.radius * d.radius
        return float(q.center @ d.center) + reach + 1e-6 * (1 + reach)

    def compare(q: Node, d: Node) -> None:
        rows, columns = slice(q.start, q.stop), slice(d.start, d.stop)
        found = queries[rows] @ vectors[columns].T
        found[query_ids[rows, None] == ids[None, columns]] = -np.inf
        all_scores = np.hstack([scores[rows], found])
        all_ids = np.hstack([best[rows], np.broadcast_to(ids[columns], found.shape)])
        kth = -np.partition(-all_scores, k - 1, axis=1)[:, k - 1]
        for i in np.flatnonzero((found >= scores[rows, -1:]).any(axis=1)):
            able = np.flatnonzero(all_scores[i] >= kth[i])
            top = able[np.lexsort((all_ids[i, able], -all_scores[i, able]))[:k]]
            scores[q.start + i], best[q.start + i] = all_scores[i, top], all_ids[i, top]

    heap, turn = [(-limit(query_root, data_root), 0, query_root, data_root)], 0
    while heap:
        above, _, q, d = heapq.heappop(heap)
        if -above < scores[q.start : q.stop, -1].min():
            continue
        if not q.children and not d.children:
            compare(q, d)
            continue
        split_query = q.children and (not d.children or q.radius > d.radius)
        for x, y in [(c, d) for c in q.children] if split_query else [(q, c) for c in d.children]:
            turn += 1
            heapq.heappush(heap, (-limit(x, y), turn, x, y))
    rows, columns = np.nonzero(np.isfinite(scores))
    return query_order[rows], best[rows, columns], scores[rows, columns].astype(np.int64)


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the vector in whole numbers; without vectors that are null, empty or not finite throughout."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter("vec_id IS NOT NULL AND size(embedding) > 0").filter(usable).select(F.col("vec_id").cast("long"), scaled.alias("v"))


def top_k(vectors: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring vectors for each vector whose vec_id is divisible by ``every``.

    Returns query_id, rank, vec_id, score. Components are scaled by 256 and rounded down; the score is their
    inner product, which is exact below 2^53. Ties go to the smaller vec_id. Only vectors of equal length are
    compared. A query with fewer than ``k`` others gets all of them.
    """
    rows = saved(_whole_vectors(vectors).withColumn("length", F.size("v")))
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    asked = rows.filter(F.col("vec_id") % every == 0)
    groups = max(1, -(-asked.count() // GROUP_QUERIES))
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block")
    group = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(groups)).alias("query_group")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    data = rows.select("length", block, everywhere(groups).alias("query_group"), "vec_id", "v")
    queries = asked.select("length", everywhere(blocks).alias("block"), group, "vec_id", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = np.asarray(table.column("v").combine_chunks().flatten())
        return flat.reshape(table.num_rows, -1), np.asarray(table.column("vec_id").combine_chunks())

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.empty(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            (q, query_ids), (v, ids) = matrix(left), matrix(right)
            number, found, scores = search(q, query_ids, v, ids, k)
            columns = [query_ids[number], found, scores]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ("length", "block", "query_group")
    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
