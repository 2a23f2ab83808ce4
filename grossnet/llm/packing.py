"""Packing tokenized texts into training sequences of a fixed length, by hierarchical best fit.

Each text becomes token ids and a closing id. A text longer than a sequence is
cut into full sequences, of which the first piece may be shorter. Full pieces
are sequences as they are. The others are packed in rounds: each partition
packs its items best fit, largest first, and gives out the sequences that are
nearly full; those that are not become the items of the next round, which
merges several partitions into one. An item never grows beyond a sequence, so
a row never holds more than ``capacity`` texts.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.storage import saved

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
#: Beside the ranks: the tokenizer's description, which lists the strings that are one token wherever they occur.
ADDED_FILE = "byte_bpe_50k.json"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Items that one task packs, and how many partitions a round merges into one.
ITEMS_PER_TASK = 50_000
FAN_IN = 4
#: Longer texts are encoded in parts, cut before white space, where no token can span.
PART_CHARS = 1_000_000
_PART = re.compile(r"\S(?=\s)")
#: White space longer than this is left to the slower tokenizer, whose splitting has no limit.
_LONG_SPACE = re.compile(r"(?<!\s)\s{10000}")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_MEMBER = "struct<doc_id:long,length:int,ids_crc32:long,offset:int>"


@lru_cache(maxsize=2)
def _encoder(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(os.path.dirname(path), ADDED_FILE), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _slow_encoder(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.path.dirname(path), ADDED_FILE))


def _encode(text: str, path: str) -> np.ndarray:
    if _LONG_SPACE.search(text):
        return np.array(_slow_encoder(path).encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    return _encoder(path).encode_to_numpy(text, allowed_special="all")


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of ``text`` as unsigned 32-bit integers."""
    parts, at = [], 0
    while len(text) - at > PART_CHARS:
        found = _PART.search(text, at + PART_CHARS)
        if not found:
            break
        parts.append(_encode(text[at : found.end()], path))
        at = found.end()
    parts.append(_encode(text[at:] if at else text, path))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


def pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize ``text`` and cut it: one row per piece, with the checksum of its ids.

    A null text counts as empty and is the closing id alone.
    """
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            out: list[tuple] = []
            text = None
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([token_ids(text.as_py() or "", path).astype("<u4", copy=False), end])
                first = (len(ids) - 1) % capacity + 1
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
            del text, batch, out, columns
            pa.default_memory_pool().release_unused()  # long texts leave room that Arrow would keep

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, each into the fullest bin that has room.

    Bins with room are kept by free space, and a bit for each such space finds the tightest in one step.
    """
    bins = np.empty(len(sizes), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, made = 0, 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = spaces >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                spaces ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item] = chosen
        if left := room - size:
            free[left].append(chosen)
            spaces |= 1 << left
    return bins


def _merge(members: pa.ListArray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, pa.ListArray]:
    """Pack items, which are lists of texts, and return the size and the texts of each bin."""
    bins = best_fit(sizes, capacity)
    order = np.argsort(bins, kind="stable")
    taken = members.take(pa.array(order))
    flat = taken.flatten()
    counts = np.diff(np.asarray(taken.offsets))
    per_bin = np.bincount(bins[order], weights=counts).astype(np.int64)
    limits = np.concatenate([[0], np.cumsum(per_bin)])
    lengths = np.asarray(flat.field("length")).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    offsets = ends[:-1] - np.repeat(ends[limits[:-1]], per_bin)
    kept = [flat.field(n) for n in ("doc_id", "length", "ids_crc32")]
    texts = pa.StructArray.from_arrays([*kept, pa.array(offsets, pa.int32())], names=["doc_id", "length", "ids_crc32", "offset"])
    return np.diff(ends[limits]), pa.ListArray.from_arrays(pa.array(limits, pa.int32()), texts)


def pack(parts: DataFrame, capacity: int = 1024, slack: int = 4) -> DataFrame:
    """Place each piece of ``parts`` (see ``pieces``) in a sequence.

    Adds sequence_id and offset: pieces of a sequence follow each other without
    a gap. Sequences within ``slack`` tokens of full are given out early.
    Pieces with a null or repeated doc_id are packed like any other; an empty
    table gives an empty result.
    """
    parts = saved(parts)
    full = F.col("length") >= capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        if not found:
            return
        table = pa.Table.from_batches(found).combine_chunks()
        if not table.num_rows:
            return
        sizes, members = _merge(table.column("members").chunk(0), np.asarray(table.column("size")), capacity)
        for at in range(0, len(sizes), 10_000):
            rows = [pa.array(sizes[at : at + 10_000], pa.int32()), members.slice(at, 10_000)]
            yield pa.RecordBatch.from_arrays(rows, names=["size", "members"])

    member = F.struct("doc_id", F.col("length").cast("int").alias("length"), "ids_crc32", F.lit(0).alias("offset"))
    items = parts.filter(~full).select(F.col("length").cast("int").alias("size"), F.array(member).alias("members"))
    done, left = [], items.count()
    tasks = -(-left // ITEMS_PER_TASK)
    while tasks:
        spread = items.repartition(tasks, F.xxhash64("members"))
        packed = saved(spread.mapInArrow(run, f"size int, members array<{_MEMBER}>"))
        if tasks == 1:
            done.append(packed)
            break
        near = F.col("size") >= capacity - slack
        done.append(packed.filter(near))
        items, before = packed.filter(~near), left
        left = items.count()
        fewer = max(-(-tasks // FAN_IN), -(-left // ITEMS_PER_TASK))
        if fewer >= tasks and left > 0.99 * before:  # what is left does not fit together
            done.append(items)
            break
        tasks = min(fewer, tasks) if left else 0
    whole = parts.filter(full).select(F.struct("*").alias("whole"), F.lit(None).cast(f"array<{_MEMBER}>").alias("members"))
    for bins in done:
        whole = whole.unionByName(bins.select("members"), allowMissingColumns=True)
    numbered = whole.withColumn("sequence_id", F.monotonically_increasing_id())
    one = F.struct(F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"))
    alone = F.array(F.struct(*[F.col(f"whole.{c}").alias(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")], F.lit(0).cast("long").alias("offset")))
    several = F.transform(
        "members",
        lambda m: F.struct(m.doc_id.alias("doc_id"), one.piece.alias("piece"), one.start.alias("start"), m.length.cast("long").alias("length"), m.ids_crc32.alias("ids_crc32"), m.offset.cast("long").alias("offset")),
    )
    placed = numbered.select("sequence_id", F.explode(F.when(F.col("members").isNull(), alone).otherwise(several)).alias("p"))
    return placed.select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack every text of ``docs`` into sequences of at most ``capacity`` tokens."""
    return pack(pieces(docs, tokenizer_dir, capacity), capacity)
