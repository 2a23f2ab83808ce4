"""Fill-in-the-middle texts, near-duplicate vectors and ranked word search against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from rows import ODD, SCHEMA, text

from grossnet.llm import fill_in_middle, lexical_search, runs, vector_dedup

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_cut(doc_id: int, value: str) -> tuple:
    units = UNIT.findall(value)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not value or re.search("<[PSM]>", value) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, value
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_like_a_plain_version(spark):
    draw = random.Random(3)
    odd = ["", " ", "\n\n", "a", "a ", " a", "é ü  \U0001f600 x\t", "<", "<S", "S> <", "a<P>b c d", "x\x0b\x0cy\x1cz"]
    rows = ODD + [(100 + i, odd[i % len(odd)] if i < 60 else "".join(draw.choices("ab é\n \t<PS>", k=i % 90)), "en", "a") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("output", F.lit("clash")).withColumn("n", F.lit("clash"))
    made = fill_in_middle.fill_in_middle(docs).withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    texts = {doc_id: value or "" for doc_id, value, *_ in rows}
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(r.doc_id, texts[r.doc_id])
        assert r.text == texts[r.doc_id]
    assert {r.form for r in made} == {"plain", "spm", "psm"}


def test_ranks_of_a_wavelet_matrix():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = fill_in_middle.WaveletMatrix(symbols), np.arange(1001)
    for symbol in range(4):
        assert (matrix.rank(symbol, places) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()


def vectors() -> list[tuple]:
    """Groups of near and equal vectors, pairs around the limit, loose ones, and unusable ones."""
    draw, rows = np.random.default_rng(5), []
    unit = lambda x: x / np.linalg.norm(x)
    for _ in range(6):
        center = unit(draw.normal(size=64))
        rows += [center + draw.normal(size=64) * 0.015 for _ in range(60)] + [center] * 20
    for i in range(300):
        one, other = unit(draw.normal(size=64)), draw.normal(size=64)
        other = unit(other - (other @ one) * one)
        c = 0.93003 + 0.0002 * i
        rows += [one, 1e200 * (c * one + math.sqrt(1 - c * c) * other)]
    odd = [None, [], [0.0] * 64, [1.0, None], [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1.0], [2.0], [1.0, 2.0, 3.0]]
    return [(7000 - i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(8000 + i, v) for i, v in enumerate(odd)]


def check_classes(spark, rows):
    usable = [(i, np.array(v) / np.abs(v).max()) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links, root = Counter(), {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for length in {len(v) for _, v in usable}:
        ids = [i for i, v in usable if len(v) == length]
        x = np.array([v for _, v in usable if len(v) == length])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(np.triu(x @ x.T >= 0.95, 1))):
            links[ids[a]] += 1
            links[ids[b]] += 1
            low, high = sorted((top(ids[a]), top(ids[b])))
            root[high] = low
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("node", F.lit("clash"))
    found = vector_dedup.near_duplicate_vectors(docs).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found) == sorted((i, links[i], top(i), top(i) == i) for i, _ in rows)


def test_near_duplicate_vectors_equal_all_pairs(spark):
    check_classes(spark, vectors())


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 15)
    monkeypatch.setattr(vector_dedup, "SMALL", 10)
    check_classes(spark, vectors()[:480])


def test_vectors_without_ids_and_repeated_rows(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0]
    rows = [(None, one), (5, one), (5, one), (5, other), (3, other)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found) == [(0, 0, 0), (3, 1, 3), (5, 1, 3), (5, 1, 5), (5, 1, 5)]
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def plain_ranks(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    split = lambda value: [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(value or "")]
    docs = [(i, Counter(t)) for i, value, *_ in rows if (t := split(value))]
    df = Counter(t for _, c in docs for t in c)
    total, out = sum(sum(c.values()) for _, c in docs), []
    for item, value in queries:
        scored = []
        for i, c in docs:
            m = 75 + 25 * sum(c.values()) * len(docs) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(value) if c[t])
            if score:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranks_equal_scoring_every_document(spark):
    draw = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    often = [1 / (i + 1) for i in range(400)]
    rows = ODD[:5] + ODD[6:] + [(100 + i, " ".join(draw.choices(words, often, k=5 + i % 60)).replace("w3", "W3"), "en", "a") for i in range(1500)]
    rows += [(5000 + i, rows[200][1], "en", "a") for i in range(40)]  # ties
    queries = [(i, " ".join(draw.choices(words, [x**0.5 for x in often], k=12))) for i in range(30)] + [(50, None), (51, ""), (52, "unknown term"), (53, "W0 w0, w3-w3"), (54, rows[200][1])]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for k in (3, 20):
        found = lexical_search.ranked_documents(docs, asked, k).collect()
        assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found) == sorted(plain_ranks(rows, queries, k))
    assert lexical_search.ranked_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.ranked_documents(docs, asked.limit(0)).count() == 0


def test_many_queries_take_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 20)
    rows = [(i, f"common word{i % 7} other{i}", "en", "a") for i in range(50)]
    queries = [(i, f"word{i} other{i}") for i in range(6)]
    found = lexical_search.ranked_documents(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, "item_id long, text string"), 4).collect()
    assert sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found) == sorted(plain_ranks(rows, queries, 4))


def test_common_terms_create_no_accumulators():
    best, ids = lexical_search.Best(2), np.arange(1000)
    lists = defaultdict(tuple, {0: (np.arange(5), np.full(5, 900)), 1: (ids, np.full(1000, 500))})
    assert lexical_search.search_batch(best, [(0, 100), (1, 1)], lists, ids) == 5
    assert best.ids.tolist() == [0, 1] and best.scores.tolist() == [90_500, 90_500]


def test_digests_of_outputs(spark, tmp_path):
    rows = [(i, text(i), "en", "a") for i in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    for r in runs.cut_texts(spark, str(tmp_path)).collect():
        value = text(r.doc_id)
        assert r.restored_sha256 == hashlib.sha256(value.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(plain_cut(r.doc_id, value)[-1].encode()).hexdigest()
