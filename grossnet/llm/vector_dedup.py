"""Near-duplicate vectors by cross-polytope hashing, verified by their exact cosine.

A fast random rotation flips signs and applies the Hadamard transform, three
times over. The coordinate that is then largest in size, with its sign, is the
corner of the cross-polytope nearest to the vector. ``HASHES`` such corners make
a bucket, and each of ``TABLES`` tables has its own rotations. Besides its own
bucket a vector also goes into those it misses most narrowly. Two vectors
at the threshold share a bucket of one table with a chance of 0.73, so all but about
one pair in 40,000 share one of eight.

Equal vectors are reduced to one beforehand. All members of a bucket are compared:
small buckets many at a time, large ones in blocks of bounded size. A pair counts only
in the first bucket it shares, and a block gives out numbers of links and a spanning
forest, never all its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.components import connected
from grossnet.llm.storage import saved
from grossnet.llm.word_arrays import mix

SIMILARITY = 0.95
TABLES, HASHES, PROBES = 8, 3, 4
#: For each hash, the corners that a probe may take instead of the nearest.
CORNERS = 3
#: Vectors in each side of a block comparison.
BLOCK = 1_000
#: Buckets of at most so many vectors are compared together, in groups of about so many members.
SMALL, TOGETHER = 32, 10_000
#: Rows hashed, and rows of a block compared, at once.
ROWS_AT_ONCE = 2_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; their length is a power of two."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return x / np.sqrt(size)


def buckets(vectors: np.ndarray) -> np.ndarray:
    """The ``PROBES`` buckets of each row in each table: rows x tables x probes, as 64-bit hashes."""
    length = vectors.shape[1]
    size = max(CORNERS, 1 << (length - 1).bit_length()) if length > 2 else 4
    padded = np.zeros((len(vectors), size))
    padded[:, :length] = vectors
    draw = np.random.default_rng(length)
    choices = np.array(list(itertools.product(range(CORNERS), repeat=HASHES)))
    out = np.empty((len(vectors), TABLES, PROBES), dtype=np.uint64)
    for table in range(TABLES):
        cost = np.zeros((len(vectors), len(choices)))
        code = np.full(cost.shape, mix(np.uint64([length * TABLES + table]))[0])
        for hash in range(HASHES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * draw.choice([-1.0, 1.0], size))
            away = np.abs(turned)
            corners = np.argpartition(-away, CORNERS - 1, axis=1)[:, :CORNERS]
            reach = np.take_along_axis(away, corners, axis=1)
            order = np.argsort(-reach, axis=1, kind="stable")
            corners, reach = np.take_along_axis(corners, order, axis=1), np.take_along_axis(reach, order, axis=1)
            signed = (2 * corners + (np.take_along_axis(turned, corners, axis=1) < 0)).astype(np.uint64)
            cost += ((reach[:, :1] - reach) ** 2)[:, choices[:, hash]]
            code = mix(code * np.uint64(31) + signed[:, choices[:, hash]])
        best = np.argsort(cost, axis=1, kind="stable")[:, :PROBES]
        out[:, table] = np.take_along_axis(code, best, axis=1)
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _hashed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (node, copies, v) with their vectors scaled to length 1, and their buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(2).value_lengths())
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                for at in range(0, part.num_rows, ROWS_AT_ONCE):
                    some = part.slice(at, ROWS_AT_ONCE)
                    vectors = _matrix(some.column(2))
                    # The largest component is divided out first, so that no square overflows or vanishes.
                    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                    found = buckets(vectors).reshape(some.num_rows, -1).view(np.int64)
                    yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), _lists(vectors), _lists(found)], names=["node", "copies", "v", "buckets"])

    return nodes.select("node", "copies", "v").mapInArrow(run, "node long, copies long, v array<double>, buckets array<long>")


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def _first_shared(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The smallest bucket that each pair of bucket lists (tables x probes) shares in the first table where it shares any."""
    found = np.zeros(len(one), dtype=one.dtype)
    open = np.arange(len(one))
    for table in range(TABLES):
        same = (one[open, table, :, None] == other[open, table, None, :]).any(axis=2)
        some = same.any(axis=1)
        found[open[some]] = np.where(same[some], one[open[some], table], np.iinfo(one.dtype).max).min(axis=1)
        open = open[~some]
    return found


def _block_links(block: pa.Table, similarity: float) -> pa.Table:
    """Of the members of a block: node and n_links (linked vectors); and node and other, links that connect all that is linked."""
    block = block.sort_by([("bucket", "ascending"), ("node", "ascending")]).combine_chunks()
    get = lambda name: np.asarray(block.column(name).combine_chunks())
    node, copies, bucket = get("node"), get("copies"), get("bucket")
    vectors = _matrix(block.column("v").combine_chunks())
    lists = _matrix(block.column("buckets").combine_chunks()).reshape(len(node), TABLES, PROBES)
    links, tree = np.zeros(len(node), np.int64), []
    if get("i")[0] < 0:
        pairs = _small_bucket_pairs(bucket, vectors, similarity)
    else:
        pairs = _large_bucket_pairs(get("part"), get("i")[0], get("j")[0], vectors, similarity)
    label = np.arange(len(node))
    for x, y in pairs:
        own = np.concatenate([_first_shared(lists[x[k : k + 50_000]], lists[y[k : k + 50_000]]) == bucket[x[k : k + 50_000]] for k in range(0, len(x), 50_000)] or [np.empty(0, bool)])
        x, y = x[own], y[own]
        np.add.at(links, x, copies[y])
        np.add.at(links, y, copies[x])
        if get("i")[0] < 0:
            tree.append(np.stack([node[x], node[y]], axis=1))
            continue
        for row, first, last in zip(*_runs(x)):
            linked = y[first:last]
            labels, place = np.unique(label[linked], return_index=True)
            if (new := labels != label[row]).any():
                tree.append(np.stack([np.full(new.sum(), node[row]), node[linked[place[new]]]], axis=1))
                label[np.isin(label, labels)] = label[row]
    counted = np.flatnonzero(links)
    tree = np.concatenate([np.empty((0, 2), np.int64), *tree])
    names = ["node", "other", "n_links"]
    numbers = pa.table([pa.array(node[counted]), pa.nulls(len(counted), pa.int64()), pa.array(links[counted])], names=names)
    return pa.concat_tables([numbers, pa.table([pa.array(tree[:, 0]), pa.array(tree[:, 1]), pa.array(np.zeros(len(tree), np.int64))], names=names)])


def _small_bucket_pairs(bucket: np.ndarray, vectors: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Similar pairs within each of many small buckets, whose members follow each other."""
    for apart in range(1, SMALL):
        x = np.flatnonzero(bucket[apart:] == bucket[:-apart])
        if not len(x):
            return
        x = x[np.einsum("ij,ij->i", vectors[x], vectors[x + apart]) >= similarity]
        yield x, x + apart


def _large_bucket_pairs(part: np.ndarray, i: int, j: int, vectors: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Similar pairs between the parts i and j of one bucket, or within one part if they are the same."""
    rows, columns = np.flatnonzero(part == i), np.flatnonzero(part == j)
    for at in range(0, len(rows), 200):
        some = rows[at : at + 200]
        x, y = np.nonzero(vectors[some] @ vectors[columns].T >= similarity)
        x, y = some[x], columns[y]
        yield (x[y > x], y[y > x]) if i == j else (x, y)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run of equal values: the value, its first place, and the place after its last."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], first, np.append(first[1:], len(values))[: len(first)]


def _blocks(hashed: DataFrame) -> DataFrame:
    """Members of shared buckets, dealt to blocks (``block``, i, j) so that each two of a bucket meet in one.

    A block of small buckets holds whole ones of equal vector length, and its i and j are -1.
    """
    rows = hashed.select("node", F.size("v").alias("length"), F.explode("buckets").alias("bucket"))
    shared = saved(rows.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"))
    together = 1 + (shared.filter(F.col("n") <= SMALL).agg(F.sum("n")).first()[0] or 0) // TOGETHER
    parts = F.when(F.col("n") > SMALL, F.ceil(F.col("n") / BLOCK)).otherwise(0).cast("int")
    members = rows.join(shared, "bucket").select("bucket", "node", "length", parts.alias("parts"))
    members = members.withColumn("part", F.when(F.col("parts") > 0, F.pmod(F.xxhash64("node"), F.greatest("parts", F.lit(1)))).otherwise(-1).cast("int"))
    members = members.withColumn("k", F.explode(F.when(F.col("parts") > 0, F.sequence(F.lit(0), F.greatest("parts", F.lit(1)) - 1)).otherwise(F.array(F.lit(-1)))))
    block = F.when(F.col("parts") > 0, F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(together)))
    members = members.select(block.alias("block"), "length", F.least("part", "k").alias("i"), F.greatest("part", "k").alias("j"), "part", "bucket", "node")
    return members.join(hashed, "node")


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors linked directly), component_id, kept.

    Vectors with a cosine of at least ``similarity`` are linked. component_id is the smallest vec_id that links
    reach, and the vector with that id is kept. A vector that is null, empty, zero, or holds a null or non-finite component
    links with nothing; so do vectors of different length, and rows without a vec_id, which have no component and are
    kept. Rows that repeat are linked with each other. Other columns are ignored.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    # A hash stands for a vector where only equality matters.
    rows = rows.select("vec_id", F.when(F.col("vec_id").isNotNull() & usable, F.xxhash64("v")).alias("node"), "v")
    nodes = saved(rows.filter("node IS NOT NULL").groupBy("node").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("v").alias("v")))
    hashed = saved(_hashed(nodes))
    compare = lambda block: _block_links(block, similarity)
    found = saved(_blocks(hashed).groupBy("block", "length", "i", "j").applyInArrow(compare, "node long, other long, n_links long"))
    roots = connected(found.filter("other IS NOT NULL").select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined = nodes.select("node", "least", "copies").join(links, "node", "left").join(roots, "node", "left")
    joined = saved(joined.select("node", "least", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    smallest = saved(joined.groupBy("root").agg(F.min("least").alias("component_id")))
    classes = saved(joined.join(smallest, "root").select("node", "n_links", "component_id"))
    out = rows.select("vec_id", "node").join(classes, "node", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
