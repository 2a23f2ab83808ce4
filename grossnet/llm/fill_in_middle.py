"""Fill-in-the-middle texts: cut each text in three and move its middle to the end.

A text's bytes fall into four classes: inside a word, end of a word, white
space, and white space that ends the text. Units (a word with the white space
before it, or white space at the end) finish with the second and fourth class.
A wavelet matrix over the classes answers how often each occurs before any
place. The sum of two such ranks counts the finished units, and bisection on it
finds the place where a given number of them has passed, for both cuts of all
texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grossnet.llm.word_arrays import SPACE, Texts, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
INSIDE, WORD_END, WHITE, TEXT_END = range(4)


class WaveletMatrix:
    """Counts of each two-bit symbol before any place of a sequence.

    Each level keeps one bit of every symbol, in the order that the level above leaves: zeros first, then ones.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for bit in (1, 0):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros(len(ones) // 64 + 1, dtype="<u8")
            words.view(np.uint8)[: len(packed)] = packed
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(before[-1])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How many of the symbols before each place equal ``symbol``."""
        ends = np.append(places, 0)
        for bit, (words, before, zeros) in zip((1, 0), self.levels):
            below = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[ends >> 6] + np.bitwise_count(words[ends >> 6] & below)
            ends = zeros + ones if symbol >> bit & 1 else ends - ones
        return ends[:-1] - ends[-1]


def byte_classes(texts: Texts) -> np.ndarray:
    """The class of every byte."""
    white = SPACE[texts.data]
    ends_word = np.append(white[1:], True)
    last = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    ends_word[last] = True
    classes = np.where(white, WHITE, np.where(ends_word, WORD_END, INSIDE)).astype(np.uint8)
    classes[last[white[last]]] = TEXT_END
    return classes


class Units:
    """The units of the texts of a slice."""

    def __init__(self, texts: Texts):
        self.matrix, self.offsets = WaveletMatrix(byte_classes(texts)), texts.offsets
        self.before = self.passed(self.offsets)

    def passed(self, places: np.ndarray) -> np.ndarray:
        """Units that end before each place, over all texts."""
        return self.matrix.rank(WORD_END, places) + self.matrix.rank(TEXT_END, places)

    def counts(self) -> np.ndarray:
        return np.diff(self.before)

    def cuts(self, wanted: np.ndarray) -> np.ndarray:
        """The place in each text after its first ``wanted`` units."""
        low, high = self.offsets[:-1].copy(), self.offsets[1:].copy()
        goal = self.before[:-1] + wanted
        while (low < high).any():
            half = (low + high) // 2
            enough = self.passed(half) >= goal
            high = np.where(enough, half, high)
            low = np.where(enough, low, np.minimum(half + 1, high))
        return low


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 for each document, from a digest of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, changed: int = 50, suffix_first: int = 80) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars, output.

    ``changed`` percent of the texts are cut after two random numbers of units. Of these, ``suffix_first`` percent
    get the form spm (suffix, prefix, middle), the others psm (prefix, suffix, middle), each part after its mark.
    All others are plain: the output is the text, and the numbers of characters are null. So are texts that are
    null (an empty output), empty, or contain a mark. Equal rows get equal results; a null doc_id draws like an
    empty one. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                size, data = len(texts), texts.data.tobytes()
                one, two, change, order = (np.asarray(batch.column(k).slice(row, size)) for k in range(2, 6))
                units = Units(texts)
                n = units.counts()
                one, two = one % (n + 1), two % (n + 1)
                first, second = units.cuts(np.minimum(one, two)), units.cuts(np.maximum(one, two))
                chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                forms, outputs = [], []
                for start, end, a, b, c, o in zip(texts.offsets, texts.offsets[1:], first, second, change, order):
                    text = data[start:end]
                    if start == end or c % 100 >= changed or any(m in text for m in marks):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix, middle, suffix = marks[0] + data[start:a], marks[2] + data[a:b], marks[1] + data[b:end]
                    forms.append("spm" if o % 100 < suffix_first else "psm")
                    outputs.append(b"".join([suffix, prefix, middle] if forms[-1] == "spm" else [prefix, suffix, middle]))
                plain = np.array(forms) == "plain"
                columns = [
                    batch.column(0).slice(row, size),
                    pa.array(n),
                    pa.array(forms),
                    pa.array(chars[first] - chars[texts.offsets[:-1]], mask=plain),
                    pa.array(chars[second] - chars[first], mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    numbers = [d.alias(f"draw{k}") for k, d in enumerate(draws(F.col("doc_id"), seed))]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *numbers)
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    changed = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(changed)
