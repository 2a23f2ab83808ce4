"""Quality of texts from a linear-chain conditional random field over their lines.

Each line is good or bad. Its features, those of the lines before and after it,
and the label of its neighbour decide. Only whole texts are labelled, so in training
every line has its text's label. The forward-backward algorithm gives each line's
probability of being good; their mean, weighted by length, is calibrated
against the labels to a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grossnet.llm.storage import small_side
from grossnet.llm.word_arrays import LOWER, Texts, slices, span_hashes

#: Labelled texts that the model is trained on, chosen by hash.
TRAINING_TEXTS = 6_000
#: In training, longer texts are cut into chains of so many lines, and at most so many chains, evenly spread, are taken of each.
CHAIN, CHAINS = 64, 3
THRESHOLD = 0.7
#: Texts judged together: chains are followed line by line, so many at once save steps.
SLICE_BYTES = 4 << 20


def _kinds() -> np.ndarray:
    """A row per kind of byte: capital, small or other letter, digit, symbol, exclamation or question mark, other mark."""
    kinds = np.zeros((7, 256), dtype=bool)
    kinds[0, 65:91] = kinds[1, 97:123] = kinds[2, 128:] = kinds[3, 48:58] = True
    kinds[4, np.frombuffer(b"#*$%&|<>=_~^\\{}[]@", np.uint8)] = True
    kinds[5, [33, 63]] = True
    kinds[6, np.frombuffer(b".,;:\"'()-", np.uint8)] = True
    return kinds


_KINDS = _kinds()
_END = np.zeros(256, dtype=bool)
_END[np.frombuffer(b".!?:\"')", np.uint8)] = True
OWN_FEATURES = 14


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all lines with words: number of the text, length in bytes, and features."""
    words, lines = texts.words(), texts.lines()
    first = np.searchsorted(words.starts, lines.starts)
    n = np.diff(np.append(first, len(words.starts)))
    full = np.flatnonzero(n)
    if not len(full):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3 * OWN_FEATURES))
    first, n, doc = first[full], n[full], lines.doc[full]
    starts, ends = words.starts[first], words.ends[first + n - 1]
    size = (ends - starts).astype(np.float64)
    shares = [np.diff(np.concatenate([[0], np.cumsum(kind[texts.data])])[np.stack([starts, ends])], axis=0)[0] / size for kind in _KINDS]
    hashes = span_hashes(LOWER[texts.data], words.starts, words.ends)
    line = np.repeat(np.arange(len(full)), n)
    repeated = []
    for k in (1, 2):
        same = np.zeros(len(hashes))
        same[k:] = (hashes[k:] == hashes[:-k]) & (line[k:] == line[:-k])
        repeated.append(np.add.reduceat(same, first) / n)
    capital = np.add.reduceat(_KINDS[0][texts.data[words.starts]].astype(np.float64), first) / n
    own = np.column_stack([np.ones(len(full)), np.log1p(n) / 5, np.minimum(size / n, 30) / 10, *shares, *repeated, capital, _END[texts.data[ends - 1]]])
    before, after = np.zeros_like(own), np.zeros_like(own)
    linked = (doc[1:] == doc[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * linked, own[1:] * linked
    return doc, (ends - starts), np.hstack([own, before, after])


def _soft(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.logaddexp(a, b)


def marginals(odds: np.ndarray, chain: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    odds: each line's own log odds for good; chain: the number of its chain, in order; steps: 2 x 2 log weights
    of a label after a label (0 bad, 1 good). Returns each line's probability of being good, and the expected
    number of each step.
    """
    begins = np.flatnonzero(np.concatenate([[True], chain[1:] != chain[:-1]]))
    lengths = np.diff(np.append(begins, len(chain)))
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # chains longer than t
    emission = np.stack([np.zeros_like(odds), odds])
    forward, backward = emission.copy(), np.zeros_like(emission)
    for t in range(1, lengths[0]):
        at = begins[: active[t]] + t
        past = forward[:, at - 1]
        for y in (0, 1):
            forward[y, at] = emission[y, at] + _soft(past[0] + steps[0, y], past[1] + steps[1, y])
    for t in range(lengths[0] - 1, 0, -1):
        at = begins[: active[t]] + t
        ahead = backward[:, at] + emission[:, at]
        for y in (0, 1):
            backward[y, at - 1] = _soft(ahead[0] + steps[y, 0], ahead[1] + steps[y, 1])
    both = forward + backward
    total = _soft(both[0], both[1])
    later = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    expected = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            expected[a, b] = np.exp(forward[a, later - 1] + steps[a, b] + emission[b, later] + backward[b, later] - total[later]).sum()
    return np.exp(both[1] - total), expected


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Model:
    """Weights of line features and label steps, and the calibration of a text's mean."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float
    offset: float
    prior: float

    def means(self, doc: np.ndarray, length: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        """Log odds of the length-weighted mean of each text's lines; those of the prior for texts without lines."""
        mean = np.full(n, self.prior)
        if len(doc):
            good, _ = marginals(features @ self.weights, doc, self.steps)
            weight = np.bincount(doc, weights=length, minlength=n)
            some = weight > 0
            mean[some] = np.bincount(doc, weights=length * good, minlength=n)[some] / weight[some]
        mean = np.clip(mean, 1e-5, 1 - 1e-5)
        return np.log(mean / (1 - mean))

    def scores(self, doc: np.ndarray, length: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        return _sigmoid(self.slope * self.means(doc, length, features, n) + self.offset)


def fit(texts: list[tuple[np.ndarray, np.ndarray, int]], turns: int = 150, rate: float = 0.1, penalty: float = 1e-3) -> Model:
    """Train on (line lengths, line features, label) of texts, by gradient ascent of the labels' likelihood."""
    labels = np.array([label for _, _, label in texts], dtype=np.float64)
    prior = float((labels.sum() + 1) / (len(labels) + 2))
    model = Model(np.zeros(3 * OWN_FEATURES), np.zeros((2, 2)), 1.0, 0.0, prior)
    sizes = [len(length) for length, _, _ in texts]
    if not sum(sizes) or len(set(labels)) < 2:
        return model
    features = np.vstack([f for _, f, _ in texts])
    length = np.concatenate([x for x, _, _ in texts])
    doc = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(doc)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    chain = np.cumsum(np.concatenate([[0], (doc[1:] != doc[:-1]) | (place[1:] % CHAIN == 0)]))
    truth = labels[doc]
    weight = 1 / np.array(sizes)[doc]  # each text counts once, however many lines it has
    seen = np.zeros((2, 2))
    later = np.flatnonzero(chain[1:] == chain[:-1]) + 1
    np.add.at(seen, (truth[later - 1].astype(int), truth[later].astype(int)), 1)
    parts = [model.weights, model.steps]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    for turn in range(1, turns + 1):
        good, expected = marginals(features @ model.weights, chain, model.steps)
        slopes = [features.T @ ((truth - good) * weight) / len(texts), (seen - expected) / len(doc)]
        for part, slope, (m, v) in zip(parts, slopes, moments):
            slope = slope - penalty * part
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            part += rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
    x = model.means(doc, length, features, len(texts))
    line = np.array([1.0, 0.0])
    inputs = np.column_stack([x, np.ones_like(x)])
    for _ in range(25):  # logistic regression on the means, by Newton's method
        p = _sigmoid(inputs @ line)
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line += np.linalg.solve(curve, inputs.T @ (labels - p) - 1e-3 * line)
    model.slope, model.offset = map(float, line)
    return model


def train(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, quality: 1 good, 0 bad) marks.

    About ``training_texts`` labels, chosen by hash, are joined with their texts; other values of quality don't count.
    Of a long text only ``CHAINS`` stretches of lines train the model, so what the driver receives does not grow with texts.
    Null and empty texts only count in the share of good ones. Without labels every text gets the score 0.5. Other
    columns are ignored.
    """

    def spread(first: int, last: int) -> np.ndarray:
        """Rows of the lines taken from a text that has the rows [first, last)."""
        chains = -(-(last - first) // CHAIN)
        if chains <= CHAINS:
            return np.arange(first, last)
        starts = first + np.linspace(0, chains - 1, CHAINS).astype(int) * CHAIN
        return np.concatenate([np.arange(s, min(s + CHAIN, last)) for s in starts])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(0), SLICE_BYTES):
                doc, length, features = line_features(texts)
                limits = np.searchsorted(doc, np.arange(len(texts) + 1))
                taken = [spread(a, b) for a, b in zip(limits, limits[1:])]
                cut = lambda values: pa.array([values[rows].tobytes() for rows in taken], pa.binary())
                columns = [batch.column(1).slice(row, len(texts)), cut(length.astype("<i8")), cut(features.astype("<f4"))]
                yield pa.RecordBatch.from_arrays(columns, names=["quality", "lengths", "features"])

    known = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int"))
    share = training_texts / max(1, known.count())
    chosen = small_side(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select("text", "quality")
    rows = texts.mapInArrow(run, "quality int, lengths binary, features binary").collect()
    rows.sort()  # so that reruns train alike
    return fit([(np.frombuffer(r.lengths, "<i8"), np.frombuffer(r.features, "<f4").reshape(-1, 3 * OWN_FEATURES), r.quality) for r in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from a score of 0.7) of every text.

    Only the text is looked at, and all of it. Null texts and texts without words get the score of an average text.
    Rows that repeat are scored each, an empty table gives an empty result, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), SLICE_BYTES):
                found = model.scores(*line_features(texts), len(texts))
                columns = [batch.column(0).slice(row, len(texts)), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double, predicted int")
