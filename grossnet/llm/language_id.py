"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of letters and word gaps, four characters deep,
learned from labelled texts. Spark counts all n-grams of all orders; a model leaves out those that are
too rare to matter, whose weight goes to the next lower order. All languages share one sorted array of n-gram
hashes per order, beside which stands the log probability of the n-gram in each
language. A text goes to the language with the lowest cross-entropy per
character. A text whose cross-entropy is far above what labelled texts of that
language have is rejected: it is in none of the learned languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from grossnet.llm.storage import saved

ORDER = 4
#: The least share of a language's n-grams of one order that an n-gram must have to be kept. Leaving one out changes the
#: cross-entropy by less than this share times the logarithm of how far the lower order misjudges it. A language keeps at
#: most 1 / LEAST_SHARE n-grams of an order, however many languages there are.
LEAST_SHARE = 5e-7
#: Medians and quantiles of a language's texts are off by at most one in so many ranks.
RANKS = 10_000
#: Characters of text handled at once.
SLICE_CHARS = 1 << 19
#: Beyond so many characters, a longer text no longer makes its cross-entropy more certain.
CERTAIN = 400
UNKNOWN = "und"
_BITS = np.uint64(16)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point the 16-bit code of its lower-case letter, or 0 for all that is no letter."""
    out = np.zeros(0x110000, dtype=np.uint16)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            out[code] = (ord(c.lower()[0]) & 0xFFFF) or 1
    return out


def _characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, runs of anything else as one 0, and where each text begins.

    Each text has a 0 at both ends.
    """
    joined = "\x00" + "\x00".join(texts) + "\x00"
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    keep = np.ones(len(codes), dtype=bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0)
    keep[begins] = True
    places = np.cumsum(keep) - 1
    return codes[keep], places[begins]


def _grams(codes: np.ndarray) -> np.ndarray:
    """At each character, the hash of the n-gram that ends there: its last four codes, packed."""
    wide = codes.astype(np.uint64)
    out = wide.copy()
    for k in range(1, ORDER):
        out[k:] |= wide[:-k] << np.uint64(16 * k)
    return out


def _batches_of_texts(column: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about ``SLICE_CHARS`` characters; nulls are empty."""
    texts, size = [], 0
    for row in range(0, len(column), 100):
        some = pc.fill_null(column.slice(row, 100), "").to_pylist()
        texts += some
        size += sum(map(len, some))
        if size >= SLICE_CHARS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in the texts of each language: lang, gram, n.

    Counts are summed within a task before they are shuffled. Rows without a text or a language count for nothing.
    """

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(where, weights=np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for texts in _batches_of_texts(own):
                    codes, _ = _characters(texts)
                    parts = found.setdefault(lang, [])
                    parts.append(np.unique(_grams(codes)[ORDER - 1 :], return_counts=True))
                    if len(parts) > 8:
                        found[lang] = [merged(parts)]
        for lang, parts in found.items():
            grams, n = merged(parts)
            for at in range(0, len(grams), 50_000):
                block = grams[at : at + 50_000].view(np.int64)
                rows = [pa.array([lang] * len(block), pa.string()), pa.array(block), pa.array(n[at : at + 50_000])]
                yield pa.RecordBatch.from_arrays(rows, names=["lang", "gram", "n"])

    rows = docs.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    return rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _find(sorted_codes: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``codes`` in the sorted array, and whether they are there."""
    if not len(sorted_codes):
        return np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_codes, codes), len(sorted_codes) - 1)
    return at, sorted_codes[at] == codes


@dataclass
class Models:
    """Sorted n-gram hashes of each order with their log probabilities by language.

    contexts and backoffs: for each shorter context, the log weight by which a language passes
    on to the next lower order when the n-gram after that context was never seen.
    """

    langs: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    floor: float
    limits: np.ndarray | None = None
    usual: np.ndarray | None = None

    def log_probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of each n-gram's last character after those before it: a row per n-gram, a column per language."""
        if not order:
            return np.full((len(codes), len(self.langs)), self.floor, dtype=np.float32)
        at, found = _find(self.grams[order - 1], codes)
        out = self.logs[order - 1][at] if len(self.grams[order - 1]) else np.empty((len(codes), len(self.langs)), np.float32)
        if not found.all():
            rest = codes[~found]
            lower = self.log_probability(rest & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
            at, known = _find(self.contexts[order - 1], rest >> _BITS)
            if known.any():
                lower = lower + np.where(known[:, None], self.backoffs[order - 1][at], np.float32(0))
            out[~found] = lower
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text in each language, and the number of letters."""
        codes, begins = _characters(texts)
        grams = _grams(codes)
        letters = np.add.reduceat((codes != 0).astype(np.int64), begins[:-1])
        out = np.zeros((len(texts), len(self.langs)))
        for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
            if letters[i]:
                own = np.sort(grams[a + 1 : b + 1])
                new = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                counts = np.diff(np.append(new, len(own)))
                out[i] = -(counts @ self.log_probability(own[new])) / len(own)
        return out, letters

    def excess(self, lowest: np.ndarray, best: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """How far a text's cross-entropy is above the usual, in units that suit its length."""
        return (lowest - self.usual[best]) * np.sqrt(np.minimum(letters, CERTAIN))


def fit(counts: DataFrame, least_share: float = LEAST_SHARE) -> Models:
    """Models from the n-gram counts (lang, gram, n) of all labelled texts.

    Lower orders count how many different characters an n-gram follows. Counts, discounts and the totals of contexts cover all
    n-grams; the driver receives only those with at least ``least_share`` of their language's.
    """
    level, orders = counts, []
    for order in range(ORDER, 0, -1):
        every = level.groupBy("lang").agg(F.sum("n").alias("every"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        about = {r.lang: r for r in every.collect()}
        context = F.shiftrightunsigned("gram", 16)
        totals = level.groupBy("lang", context.alias("context")).agg(F.sum("n").alias("total"))
        frequent = level.join(every.select("lang", "every"), "lang").where(F.col("n") >= least_share * F.col("every")).withColumn("context", context)
        found = frequent.join(totals, ["lang", "context"]).select("lang", "gram", "n", "total").toPandas()
        parts = []
        for lang in sorted(about):
            own = found[found["lang"] == lang]
            grams = own["gram"].to_numpy(np.int64).view(np.uint64)
            sort, r = np.argsort(grams), about[lang]
            discount = r.once / (r.once + 2 * r.twice) if r.once and r.twice else 0.5
            parts.append((grams[sort], ((own["n"].to_numpy(np.float64) - discount) / own["total"].to_numpy(np.float64))[sort]))
        orders.append(parts)
        if order > 1:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1)).alias("gram")
            level = saved(level.select("lang", shorter).groupBy("lang", "gram").agg(F.count("*").alias("n")))
    return _interpolate(sorted(about), orders[::-1])


def _interpolate(langs: list[str], orders: list[list[tuple[np.ndarray, np.ndarray]]]) -> Models:
    """Models from the n-grams of each order and language, with their discounted shares of what follows their context.

    What the shares of a context leave is spread as the next lower order says.
    """
    alphabet = len(np.unique(np.concatenate([g for g, _ in orders[0]]))) if langs else 0
    models = Models(langs, [], [], [], [], float(-np.log(alphabet + 1)))
    for order, counted in enumerate(orders, 1):
        union = np.unique(np.concatenate([g for g, _ in counted])) if langs else np.empty(0, np.uint64)
        contexts = np.unique(union >> _BITS)
        below = np.exp(models.log_probability(union & np.uint64((1 << 16 * (order - 1)) - 1), order - 1))
        logs = np.empty((len(union), len(langs)), np.float32)
        backoffs = np.zeros((len(contexts), len(langs)), np.float32)
        at = np.searchsorted(contexts, union >> _BITS)
        for k, (grams, shares) in enumerate(counted):
            taken = np.bincount(np.searchsorted(contexts, grams >> _BITS), weights=shares, minlength=len(contexts))
            passed = np.maximum(1 - taken, 1e-9)
            own = np.zeros(len(union))
            own[np.searchsorted(union, grams)] = shares
            logs[:, k] = np.log(own + passed[at] * below[:, k])
            backoffs[:, k] = np.log(passed)
        models.grams.append(union)
        models.logs.append(logs)
        models.contexts.append(contexts)
        models.backoffs.append(backoffs)
    return models


def _own_entropies(labelled: DataFrame, models: Models) -> DataFrame:
    """Of each labelled text the number of its language, its cross-entropy in it and its letters."""
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {lang: k for k, lang in enumerate(shared.value.langs)}
        for batch in batches:
            own = np.array([index[lang] for lang in batch.column(0).to_pylist()], dtype=np.int64)
            row = 0
            for texts in _batches_of_texts(batch.column(1)):
                entropies, letters = shared.value.entropies(texts)
                mine = own[row : row + len(texts)]
                row += len(texts)
                columns = [pa.array(mine), pa.array(entropies[np.arange(len(texts)), mine]), pa.array(letters)]
                yield pa.RecordBatch.from_arrays(columns, names=["own", "entropy", "letters"])

    return labelled.select("lang", "text").mapInArrow(run, "own long, entropy double, letters long")


def calibrate(models: Models, labelled: DataFrame, passing: float = 0.999, margin: float = 2.5) -> None:
    """Set how high a cross-entropy each language accepts, from all its labelled texts.

    The limit is ``margin`` times what ``passing`` of a language's texts stay below, so that texts of a learned
    language are kept.
    """
    scored = saved(_own_entropies(labelled, models).filter("letters > 0"))
    models.usual = np.zeros(len(models.langs))
    models.limits = np.full(len(models.langs), np.inf)
    usual = scored.groupBy("own").agg(F.percentile_approx("entropy", 0.5, RANKS).alias("usual"))
    over = (F.col("entropy") - F.col("usual")) * F.sqrt(F.least("letters", F.lit(CERTAIN)))
    limits = scored.join(F.broadcast(usual), "own").groupBy("own", "usual").agg(F.percentile_approx(over, passing, RANKS).alias("over"))
    for row in limits.collect():
        models.usual[row.own] = row.usual
        models.limits[row.own] = margin * max(row.over, 1.0)


def train(labelled: DataFrame, least_share: float = LEAST_SHARE) -> Models:
    """Learn from the ``text`` and ``lang`` of ``labelled``.

    Every labelled text is counted, and every one helps to set its language's limit for rejection.
    """
    models = fit(saved(count_grams(labelled)), least_share)
    calibrate(models, labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna())
    return models


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_rejected.

    Whole texts are scored, and only the text is looked at. A text that is null
    or has no letter is 'und' with score 0 and is rejected. A tie goes to the
    language that sorts first. Without any learned language every text is 'und'.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    added = ["lang_pred", "lang_score", "lang_rejected"]
    columns = [c for c in docs.columns if c not in added]
    at = columns.index("text")

    def judge(texts: list[str]) -> tuple[list[str], list[float], list[bool]]:
        known = shared.value
        if not known.langs:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        entropies, letters = known.entropies(texts)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(texts)), best]
        weight = np.minimum(letters, 100)[:, None]
        score = 1 / np.exp((lowest[:, None] - entropies) * weight).sum(axis=1)
        rejected = known.excess(lowest, best, letters) > known.limits[best]
        names = [known.langs[k] if n else UNKNOWN for k, n in zip(best, letters)]
        return names, np.where(letters > 0, score, 0.0).tolist(), (rejected | (letters == 0)).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [judge(texts) for texts in _batches_of_texts(batch.column(at).cast(pa.string()))]
            new = [[x for part in found for x in part[k]] for k in range(3)]
            arrays = [*batch.columns, pa.array(new[0], pa.string()), pa.array(new[1], pa.float64()), pa.array(new[2], pa.bool_())]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *added])

    schema = StructType([docs.schema[c] for c in columns])
    for name, kind in zip(added, (StringType(), DoubleType(), BooleanType())):
        schema = schema.add(name, kind)
    return docs.select(*columns).mapInArrow(run, schema)
