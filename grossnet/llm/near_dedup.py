"""Near-duplicate texts by ProbMinHash over sets of word shingles.

A text's shingles are its distinct runs of five words, all of weight 1, so a passage
that one copy repeats does not hide it. Every shingle sends out random arrivals at the
same rate, each to a random register; a register keeps the earliest arrival. Two texts
agree in a register with the Jaccard similarity of their sets of shingles.
A shingle stops sending once its next arrival is later than all registers.

Bands of registers find candidates, which are verified on their full sets of
shingles. Equal texts are reduced to one beforehand. Within a band's bucket,
texts are first compared with the member that shares most buckets with others,
which is the least changed of a group of edited copies, and in small buckets also
with a random one that differs from band to band. That joins most of a group.
Then all members of a bucket that are still in different classes are compared,
block by block, so every pair that shares a bucket is either in one class or was compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.components import connected
from grossnet.llm.storage import saved, small_side
from grossnet.llm.word_arrays import LOWER, Texts, mix, slices, span_hashes

WORDS = 5
BANDS = 24
ROWS = 4
REGISTERS = BANDS * ROWS
SIMILARITY = 0.8
#: In buckets with at most so many members, the first comparison also takes a random member.
LARGE = 16
#: Texts in each side of a block comparison; a text counts once more for every ``LONG`` shingles.
BLOCK = 500
LONG = 4_000
#: Candidates whose registers agree less often by this much than their similarity asks for are not looked up.
TOLERANCE = 0.18
_DOC_BITS = np.uint64(48)
_HASH = np.uint64((1 << 48) - 1)


def _u64(value: int) -> np.uint64:
    return np.uint64(value & (1 << 64) - 1)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: number of the text, 48-bit hash; and a hash of each text's words.

    Letters A to Z count as lower case. A text of one to four words is one shingle; one without words has none.
    """
    words = texts.words()
    hashes = span_hashes(LOWER[texts.data], words.starts, words.ends)
    n = words.counts
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.zeros(len(texts), np.uint64)
    place = np.arange(len(hashes)) - words.first[words.doc]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place.astype(np.uint64))), dtype=np.uint64)])
    whole = mix(sums[words.first[1:]] - sums[words.first[:-1]] + n.astype(np.uint64))
    begins = np.flatnonzero(place < np.maximum(n - WORDS + 1, 1)[words.doc])
    doc, last = words.doc[begins], words.first[1:][words.doc[begins]]
    found = np.zeros(len(begins), np.uint64)
    for k in range(WORDS):
        at = begins + k
        own = hashes[np.minimum(at, len(hashes) - 1)]
        found = mix(found * np.uint64(31) + np.where(at < last, own, np.uint64(k)))
    keys = np.unique((doc.astype(np.uint64) << _DOC_BITS) | (found & _HASH))
    return (keys >> _DOC_BITS).astype(np.int64), keys & _HASH, whole


def signatures(docs: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts, the shingle that arrived first in each register."""
    first = np.full(n * REGISTERS, np.inf)
    winner = np.zeros(n * REGISTERS, np.uint64)
    time = np.zeros(len(hashes))
    turn = 0
    while len(hashes):
        turns = min(64, max(1, 40_000 // len(hashes)))
        salt = mix(np.arange(turn + 1, turn + turns + 1, dtype=np.uint64) * _u64(0xD1342543DE82EF95))
        random = mix(hashes[:, None] + salt)
        wait = -np.log(((random >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52)
        wait[:, 0] += time
        times = np.cumsum(wait, axis=1)
        where = docs[:, None] * REGISTERS + (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, where.ravel(), times.ravel())
        won = times == first[where]
        winner[where[won]] = np.broadcast_to(hashes[:, None], where.shape)[won]
        time = times[:, -1]
        active = time < first.reshape(n, REGISTERS).max(axis=1)[docs]
        docs, hashes, time = docs[active], hashes[active], time[active]
        turn += turns
    return winner.reshape(n, REGISTERS)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of registers."""
    parts = signature.reshape(len(signature), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(ROWS):
        out = mix(out * np.uint64(31) + parts[:, :, k])
    return out


def _signed(docs: DataFrame) -> DataFrame:
    """Of each text: doc_id, node (hash of the words, null if there are none), bands, 16 bits of each register, number of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                doc, hashes, whole = shingles(texts)
                sizes = np.bincount(doc, minlength=len(texts))
                used, doc = np.unique(doc, return_inverse=True)
                registers = signatures(doc, hashes, len(used))
                bands, sketches = _bands(registers), np.full(len(texts), None)
                sketches[used] = [r.tobytes() for r in registers.astype("<u2")]
                counts = np.zeros(len(texts), np.int32)
                counts[used] = BANDS
                limits = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                columns = [
                    batch.column(0).slice(row, len(texts)),
                    pa.array(whole.view(np.int64), mask=counts == 0),
                    pa.ListArray.from_arrays(limits, pa.array(bands.ravel().view(np.int64))),
                    pa.array(sketches, pa.binary()),
                    pa.array(sizes),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "node", "bands", "sketch", "size"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, node long, bands array<long>, sketch binary, size long")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs a < b of texts that share a bucket, each text with one or two members of the bucket."""
    pull = members.groupBy("node").agg(F.sum(F.log2("n")).alias("pull"))
    drawn = F.min(F.when(F.col("n") <= LARGE, F.struct(F.xxhash64("node", "band").alias("draw"), "node")))
    chosen = members.join(pull, "node").groupBy("band").agg(F.max(F.struct("pull", "node")).alias("hub"), drawn.alias("drawn"))
    picks = chosen.select("band", F.array("hub.node", "drawn.node").alias("picks"))
    pairs = members.join(picks, "band").select("node", F.explode("picks").alias("other")).filter("node != other")
    return _ordered(pairs, "node", "other")


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _blocks(members: DataFrame, roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, dealt to blocks: band, i, j, node, root, inner, row.

    Members outside the bucket's largest class (``inner`` is false) are the rows of a grid, and all members its columns.
    Each cell (i, j) is a block; together the blocks hold every pair of members from different classes.
    """
    weight = (1 + F.col("size") / LONG).alias("weight")
    classed = members.filter("n > 2").join(roots, "node", "left").join(nodes.select("node", weight), "node")
    classed = saved(classed.select("band", "node", F.coalesce("root", "node").alias("root"), "weight"))
    classes = classed.groupBy("band", "root").agg(F.sum("weight").alias("weight"))
    largest = F.max(F.struct("weight", "root"))
    buckets = classes.groupBy("band").agg(F.count("*").alias("classes"), F.sum("weight").alias("all"), largest.alias("largest")).filter("classes > 1")
    parts = lambda weight: F.ceil(weight / BLOCK).cast("int")
    buckets = buckets.select("band", F.col("largest.root").alias("main"), parts(F.col("all") - F.col("largest.weight")).alias("rows"), parts(F.col("all")).alias("columns"))
    placed = classed.join(buckets, "band").withColumn("inner", F.col("root") == F.col("main")).withColumn("at", F.xxhash64("node"))
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    across = F.transform(numbers("columns"), lambda j: F.struct(F.pmod("at", "rows").cast("int").alias("i"), j.alias("j"), F.lit(True).alias("row")))
    down = F.transform(numbers("rows"), lambda i: F.struct(i.alias("i"), F.pmod("at", "columns").cast("int").alias("j"), F.lit(False).alias("row")))
    cells = F.explode(F.when(F.col("inner"), down).otherwise(F.concat(across, down))).alias("cell")
    return placed.select("band", "node", "root", "inner", cells).select("band", "cell.*", "node", "root", "inner")


def _block_links(block: pa.Table, similarity: float) -> pa.Table:
    """Links a, b that join all classes of a block which similar texts connect.

    Each row is compared with all columns of other classes whose registers agree often enough, on the full sets of
    shingles. A pair is left to the first bucket that it shares.
    """
    block = block.sort_by([("node", "ascending"), ("row", "ascending")]).combine_chunks()
    get = lambda name: np.asarray(block.column(name).combine_chunks())
    node, inner, is_row, band = get("node"), get("inner"), get("row"), get("band")[0]
    sketches = np.frombuffer(b"".join(block.column("sketch").to_pylist()), "<u2").reshape(-1, REGISTERS)
    bands = np.asarray(block.column("bands").combine_chunks().flatten()).reshape(-1, BANDS)
    lists = block.column("shingles").combine_chunks()
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    ends = np.cumsum(sizes)
    flat = np.asarray(lists.flatten()).view(np.uint32)
    label = np.unique(get("root"), return_inverse=True)[1]
    columns = np.flatnonzero(~is_row)
    least = (similarity - TOLERANCE) * REGISTERS
    found: list[tuple[int, int]] = []
    for x in np.flatnonzero(is_row):
        # Two rows meet in two cells; the one with the smaller node compares them.
        y = columns[(label[columns] != label[x]) & (inner[columns] | (node[columns] > node[x]))]
        y = y[(sketches[y] == sketches[x]).sum(axis=1) >= least]
        y = y[np.minimum(sizes[y], sizes[x]) >= similarity * np.maximum(sizes[y], sizes[x])]
        y = y[bands[x][(bands[y] == bands[x]).argmax(axis=1)] == band]
        if not len(y):
            continue
        own = flat[ends[x] - sizes[x] : ends[x]]
        others = np.concatenate([flat[ends[k] - sizes[k] : ends[k]] for k in y])
        same = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        common = np.add.reduceat(same.astype(np.int64), np.cumsum(sizes[y]) - sizes[y])
        y = y[common >= similarity * (sizes[y] + sizes[x] - common)]
        joined, first = np.unique(label[y], return_index=True)
        found += [(min(node[x], node[k]), max(node[x], node[k])) for k in y[first]]
        label[np.isin(label, joined)] = label[x]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose registers agree often enough to be that similar."""
    least = (similarity - TOLERANCE) * REGISTERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), "<u2").reshape(-1, REGISTERS) for c in batch.columns[2:])
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= least))

    of = lambda end: nodes.select(F.col("node").alias(end), F.col("sketch").alias(f"of_{end}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _sets(docs: DataFrame) -> DataFrame:
    """The node of each ``text``, and 32-bit hashes of its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(0)):
                doc, hashes, whole = shingles(texts)
                limits = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
                found = pa.ListArray.from_arrays(limits, pa.array((hashes >> np.uint64(16)).astype(np.uint32).view(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), found], names=["node", "shingles"])

    return docs.mapInArrow(run, "node long, shingles array<int>")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sets of shingles have at least this Jaccard similarity.

    Sets are compared row by row in Spark, so very long texts never gather in one batch.
    """
    both = pairs.join(sets.selectExpr("node AS a", "shingles AS of_a"), "a").join(sets.selectExpr("node AS b", "shingles AS of_b"), "b")
    small, large = F.least(F.size("of_a"), F.size("of_b")), F.greatest(F.size("of_a"), F.size("of_b"))
    common = F.when(small >= similarity * large, F.size(F.array_intersect("of_a", "of_b")))
    return both.select("a", "b", common.alias("common"), (small + large).alias("total")).filter(F.col("common") >= similarity * (F.col("total") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its class: doc_id, class_id (the smallest doc_id of the class), n_links.

    n_links counts the verified links of the text to other texts. Documents are in one class if a chain of links
    or equal texts connects them. A null text, or one without words, is alone in its class. Rows that repeat are in one class.
    """
    signed = saved(_signed(docs))
    one = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "bands", "sketch", "size")).alias("one")
    nodes = saved(signed.filter("node IS NOT NULL").groupBy("node").agg(one).select("node", "one.*").drop("nameless"))

    def sets(wanted: DataFrame) -> DataFrame:
        needed = small_side(wanted.distinct().join(nodes, "node").select("node", "doc_id"))
        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
        # Ids only narrow the search: different texts may share one, and a text may have none.
        likely = texts.join(needed, "doc_id", "left_semi").union(texts.filter("doc_id IS NULL"))
        return saved(_sets(likely.select("text")).join(needed, "node", "left_semi").dropDuplicates(["node"]))

    rows = nodes.select("node", F.explode("bands").alias("band"))
    members = saved(rows.join(rows.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"), "band"))
    pairs = saved(_likely(_candidates(members), nodes, similarity))
    found = saved(_verified(pairs, sets(pairs.select(F.explode(F.array("a", "b")).alias("node"))), similarity))
    roots = saved(connected(found))
    blocks = saved(_blocks(members, roots, nodes))
    if not blocks.isEmpty():
        full = nodes.select("node", "bands", "sketch").join(sets(blocks.select("node")), "node")
        compare = lambda block: _block_links(block, similarity)
        new = saved(blocks.join(full, "node").groupBy("band", "i", "j").applyInArrow(compare, "a long, b long"))
        found = found.union(new)
        roots = saved(connected(new.union(roots.select("root", "node"))))
    degree = found.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    roots = roots.join(nodes.select("node", "doc_id"), "node")
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    linked = roots.join(smallest, "root").join(degree, "node").select("node", "class_id", "n_links")
    classes = nodes.select("node", "doc_id").join(linked, "node", "left")
    classes = classes.select("node", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    out = signed.select("doc_id", "node").join(classes, "node", "left")
    return out.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def deduplicated(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class. Documents without a doc_id are all kept; rows that repeat a doc_id become one."""
    classes = saved(near_duplicates(docs, similarity).filter("doc_id IS NOT NULL"))
    repeated = classes.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    others = classes.filter("doc_id != class_id").select("doc_id")
    if repeated.isEmpty():
        return docs.join(small_side(others), "doc_id", "left_anti").select(*docs.columns)
    once = docs.join(small_side(others.union(repeated).distinct()), "doc_id", "left_anti").select(*docs.columns)
    again = docs.join(small_side(repeated.join(others, "doc_id", "left_anti")), "doc_id", "left_semi").select(*docs.columns)
    return once.unionByName(again.dropDuplicates(["doc_id"]))
