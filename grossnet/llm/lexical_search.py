"""Ranked word search: the best documents for each of a set of queries.

Documents are scored term at a time, rarest terms first. A term's largest
possible share of a score bounds what a document can still gain; once the
remaining terms together cannot lift a document from nothing to the k-th best
partial score, no new document gets an accumulator. Those that have one are
followed exactly to the end. Common terms, whose lists of documents are long, are
therefore only looked up for the few documents that are still in the race.

Every task scores the documents it holds and carries each query's k-th best score
from one batch to the next; the best of all tasks are merged. Only numbers of
terms are moved, never texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grossnet.llm.storage import saved
from grossnet.llm.word_arrays import LOWER, slices, span_hashes

#: Bytes between terms: all ASCII characters but letters and digits.
BETWEEN = np.ones(256, dtype=bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Characters of queries that are answered in one pass over the documents.
QUERY_CHARS = 10_000_000
#: How fast repeats of a term in a document lose worth, and how much the length of documents matters.
DAMPING, LENGTH_PERCENT = 12, 25


def query_terms(texts: list[str | None]) -> list[Counter]:
    """The terms of each query, as hashes, with their number."""
    found = [Counter() for _ in texts]
    for row, part in slices(pa.array(texts, pa.string())):
        terms = part.words(BETWEEN)
        for doc, term in zip(terms.doc.tolist(), span_hashes(LOWER[part.data], terms.starts, terms.ends).tolist()):
            found[row + doc][term] += 1
    return found


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Of each document: doc_id, n (terms), and the places in ``vocabulary`` of its terms there, with how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                terms = texts.words(BETWEEN)
                hashes = span_hashes(LOWER[texts.data], terms.starts, terms.ends)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                keys, times = np.unique(terms.doc[known] * len(vocabulary) + place[known], return_counts=True)
                limits = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
                columns = [
                    batch.column(0).slice(row, len(texts)),
                    pa.array(terms.counts.astype(np.int64)),
                    pa.ListArray.from_arrays(limits, pa.array((keys % len(vocabulary)).astype(np.int32))),
                    pa.ListArray.from_arrays(limits, pa.array(times.astype(np.int32))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Best:
    """The k best documents of one query so far: scores, and ids for equal ones."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self, more: np.ndarray) -> int:
        """The k-th best score if documents with the scores ``more`` join, 1 if there are fewer: a score must be above 0."""
        scores = np.concatenate([self.scores, more])
        return max(1, int(np.partition(scores, len(scores) - self.k)[-self.k])) if len(scores) >= self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        top = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top], scores[top]


def search_batch(best: Best, weights: list[tuple[int, int]], lists: dict[int, tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> int:
    """Score the documents ``ids`` for one query and add the best of them to ``best``; returns how many got an accumulator.

    weights: the query's terms, rarest first, with their weights; lists: each term's documents and the worth of
    the term in each.
    """
    weights = [(term, weight) for term, weight in weights if term in lists]
    most = [weight * int(lists[term][1].max()) for term, weight in weights]
    ahead = np.cumsum([0, *most[::-1]])[::-1]  # what all terms from this one on can add
    totals = np.zeros(len(ids), np.int64)
    alive, least, open = np.empty(0, np.int64), best.least(np.empty(0, np.int64)), True
    for (term, weight), gain in zip(weights, ahead):
        docs, worth = lists[term]
        if open and gain < least:
            open = False
        if open:
            totals[docs] += weight * worth
            alive = np.flatnonzero(totals)
        else:
            alive = alive[totals[alive] + gain >= least]
            place = np.minimum(np.searchsorted(docs, alive), len(docs) - 1)
            own = docs[place] == alive
            totals[alive[own]] += weight * worth[place[own]]
        least = best.least(totals[alive])
    made = np.count_nonzero(totals)
    alive = alive[totals[alive] >= least]
    best.add(ids[alive], totals[alive])
    return made


def _ranked(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents of queries that fit into memory."""
    asked = queries.collect()
    wanted = query_terms([q.text for q in asked])
    vocabulary = np.array(sorted(set().union(*wanted)), dtype=np.uint64)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    postings = saved(_postings(docs, vocabulary).filter("n > 0"))
    n_docs, n_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = lambda df: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    number = {int(term): i for i, term in enumerate(vocabulary)}
    terms = [sorted((held[number[t]], number[t], times) for t, times in q.items() if number[t] in held) for q in wanted]
    weights = [[(term, times * weight(df)) for df, term, times in q if weight(df)] for q in terms]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in weights]
        for batch in batches:
            ids, n = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            doc = np.repeat(np.arange(len(ids)), np.asarray(batch.column(2).value_lengths()))
            term, times = np.asarray(batch.column(2).flatten()), np.asarray(batch.column(3).flatten()).astype(np.int64)
            size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms
            worth = 1_000_000_000 * times // (1000 * times + DAMPING * size[doc])
            order = np.argsort(term, kind="stable")
            found, first = np.unique(term[order], return_index=True)
            cut = lambda values: np.split(values[order], first[1:])
            lists = dict(zip(found.tolist(), zip(cut(doc), cut(worth))))
            for own, query in zip(best, weights):
                search_batch(own, query, lists, ids)
        sizes = [len(b.ids) for b in best]
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([getattr(b, c) for b in best]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    found = postings.filter("doc_id IS NOT NULL").mapInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(i, q.item_id) for i, q in enumerate(asked)], "query long, item_id long")
    return top.join(names, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each query of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of letters, digits and characters beyond ASCII; letters A to Z count as lower case. Documents with
    score 0 are left out, and equal scores are ranked by doc_id. A null or empty query has no result, and null or empty
    documents count nowhere. Documents without a doc_id count in the statistics but cannot be named. Rows that repeat
    are ranked one by one, and repeated queries are answered each.
    """
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + chars // QUERY_CHARS
    parts = [queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == p) for p in range(passes)]
    found = [_ranked(docs, part, k) for part in parts]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]
