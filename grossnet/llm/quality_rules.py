"""Quality rules: word and repetition limits per text, and lines that many documents of a host repeat.

A normalised line is boilerplate of a host if over ``MOST_SHARE`` of the host's
documents have it, and at least ``LEAST_DOCUMENTS``. Such lines are taken out, and a
document that loses more than half its words this way is rejected. The limit follows
the size of each host, so other hosts never change a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.storage import saved, small_side
from grossnet.llm.word_arrays import LOWER, Texts, mix, slices, span_hashes

WINDOW = 3
MOST_SHARE = 0.2
LEAST_DOCUMENTS = 10
LEAST_LEFT = 0.5
MIN_WORDS = 50
MOST_REPEATED = 0.5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of values within their texts: whether each occurs more than once, and whether it occurred before."""
    keys = mix(hashes + mix(doc.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = True
    later[order[1:][same]] = True
    return often, later


def _measure(texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each text; and of its lines with words the number of the text, a hash and the number of words."""
    words, lines, n = texts.words(), texts.lines(), len(texts)
    hashes = span_hashes(texts.data, words.starts, words.ends)
    inside = words.ends - words.starts
    later_bytes = np.concatenate([[0], np.cumsum((texts.data & 0xC0) == 0x80)])
    chars = inside - (later_bytes[words.ends] - later_bytes[words.starts])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[texts.data])])

    repeated = np.zeros(len(hashes) + WINDOW, dtype=bool)
    place = np.arange(len(hashes))
    at = place[place + WINDOW <= words.first[1:][words.doc]]
    windows = hashes[at]
    for k in range(1, WINDOW):
        windows = mix(windows) + hashes[at + k]
    often = at[_repeats(words.doc[at], windows)[0]]
    for k in range(WINDOW):
        repeated[often + k] = True

    per_line = np.diff(np.append(np.searchsorted(words.starts, lines.starts), len(hashes)))
    full = np.flatnonzero(per_line)
    exact = span_hashes(texts.data, lines.starts[full], lines.ends[full])
    again = _repeats(lines.doc[full], exact)[1]
    count = lambda doc, of=None: np.bincount(doc, weights=of, minlength=n).astype(np.int64)
    facts = (words.counts, count(words.doc, chars), np.diff(symbols[texts.offsets]), count(lines.doc[full], again), count(words.doc, repeated[: len(hashes)]))

    # Normalised: words in lower case, so that white space and capitals don't matter.
    lower = span_hashes(LOWER[texts.data], words.starts, words.ends)
    first = np.searchsorted(words.starts, lines.starts[full])
    turn = np.arange(len(lower)) - np.repeat(first, per_line[full])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lower + mix(turn.astype(np.uint64))), dtype=np.uint64)])
    normal = mix(sums[first + per_line[full]] - sums[first])
    return dict(zip(_FACTS, facts)), lines.doc[full], normal, per_line[full]


def _measured(docs: DataFrame, host: str) -> DataFrame:
    """Counts of every text, and its lines as hash and number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(2)):
                facts, doc, lines, words = _measure(texts)
                limits = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
                found = pa.StructArray.from_arrays([pa.array(lines.view(np.int64)), pa.array(words, pa.int64())], names=["line", "words"])
                columns = [c.slice(row, len(texts)) for c in batch.columns[:2]] + [pa.ListArray.from_arrays(limits, found)]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, facts.values())], names=["doc_id", "host", "lines", *_FACTS])

    rows = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, host string, lines array<struct<line:long,words:long>>, " + ", ".join(f"{c} long" for c in _FACTS))


def quality_rules(docs: DataFrame, host: str = "source", most_share: float = MOST_SHARE, least_documents: int = LEAST_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """One row per document with its counts, base_failed, kept, and boilerplate_words.

    A document fails the base rules with fewer than 50 words, or if over half its words are in
    three-word windows that occur again. It is kept if it passes them and at least ``least_left`` of its words
    are not in boilerplate lines. A null or empty text has no words and fails. Documents without a host are
    one host of their own. Rows that repeat are documents of their own, and judged alike. An empty table gives an
    empty result, and other columns are ignored.
    """
    measured = saved(_measured(docs, host).withColumn("row", F.monotonically_increasing_id()))
    own = F.array_distinct(F.transform("lines", lambda x: x.line))
    counts = measured.select("host", F.explode(own).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n")).filter(F.col("n") >= least_documents)
    sizes = measured.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("documents"))
    common = counts.join(sizes, F.col("host").eqNullSafe(F.col("of_host"))).filter(F.col("n") > most_share * F.col("documents"))
    common = small_side(common.select("of_host", F.col("line").alias("of_line")))
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
    same = F.col("host").eqNullSafe(F.col("of_host")) & (F.col("line") == F.col("of_line"))
    lost = lines.join(common, same).groupBy("row").agg(F.sum("words").alias("boilerplate_words"))
    judged = measured.join(lost, "row", "left").withColumn("boilerplate_words", F.coalesce("boilerplate_words", F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_words") - F.col("boilerplate_words") >= least_left * F.col("n_words")
    return judged.select("doc_id", *_FACTS, failed.alias("base_failed"), (~failed & left).alias("kept"), "boilerplate_words")
