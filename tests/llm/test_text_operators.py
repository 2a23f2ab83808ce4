"""Packing, mixing, quality rules, near-duplicates and licenses against plain versions over small tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from rows import ODD, SCHEMA, edited, text

from grossnet.llm import components, license_scan, mixing, near_dedup, packing, quality_rules, word_arrays

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def tokenizer_dir():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def test_pieces_have_the_tokenizers_ids(spark, tokenizer_dir):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    rows = ODD + [(9, "it's  two   spaces and breaks \r\n\r\n'll 12345 ẞ漢字  ", "en", "d")]
    rows += [(10, "Texts end with <|endoftext|>, or <|endoftext|><|endoftext|> twice <|endof", "en", "d")]
    found = defaultdict(list)
    for r in packing.pack_documents(frame(spark, rows), tokenizer_dir).collect():
        found[r.doc_id].append(r)
    for doc_id, value, _, _ in rows:
        ids = np.array([*reference.encode(value or "", add_special_tokens=False).ids, 2], dtype="<u4")
        parts = sorted(found[doc_id], key=lambda r: r.piece)[:: 2 if doc_id == 5 else 1]
        assert sum(r.length for r in parts) == len(ids)
        for r in parts:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])
        assert all(r.length == 1024 for r in parts[1:])


def test_sequences_are_gapless_and_few(spark, tokenizer_dir):
    rows = [(i, text(i, 20 + i * 7 % 900), "en", "a") for i in range(400)]
    placed = packing.pack_documents(frame(spark, rows), tokenizer_dir).collect()
    bins = defaultdict(list)
    for r in placed:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(bins) <= 1.03 * sum(r.length for r in placed) / 1024 + 1


def test_packing_merges_what_partitions_leave(spark, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 50)
    rows = [(i, 0, 0, 1 + i * 37 % 700, i) for i in range(1000)]
    parts = spark.createDataFrame(rows, packing.PIECES)
    placed = packing.pack(parts).collect()
    assert Counter(r.doc_id for r in placed) == Counter(range(1000))
    at_once = packing.best_fit(np.array([r[3] for r in rows]), 1024).max() + 1
    assert len({r.sequence_id for r in placed}) <= 1.03 * at_once


def test_packing_nothing(spark, tokenizer_dir):
    assert packing.pack_documents(frame(spark, []), tokenizer_dir).count() == 0


def plain_targets(sizes: dict, share=1.5, most=2.0) -> dict:
    """Share out by weight; take what is above a limit and share it out again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left, able = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and able:
        total = sum(weight[s] for s in able)
        given = {s: left * weight[s] / total for s in able}
        left = 0.0
        for s, words in given.items():
            target[s] += words
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                able.discard(s)
    return target


def test_mix_meets_targets_to_the_word(spark):
    rows = ODD + [(100 + i, text(i, 10 + i % 90), "en", "abcde"[i % 7 % 5]) for i in range(300)]
    docs = frame(spark, rows)
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, value, _, source in rows:
        sizes[source] += len(WORD.findall(value or ""))
    goals, taken = plain_targets(sizes), Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(goals[r.source])
        assert 0 <= r.taken <= 2 * r.size
    for source, goal in goals.items():
        assert abs(taken[source] - goal) <= 2  # equal rows share the cut
    key = lambda r: (r.doc_id, r.taken, r.size)
    assert sorted(map(key, found)) == sorted(map(key, mixing.mix(docs.repartition(5)).collect()))
    mixed = mixing.mixed_documents(docs.withColumnRenamed("lang", "size"))
    assert mixed.columns == ["doc_id", "text", "size", "source"]
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_mix_of_nothing(spark):
    assert mixing.mix(frame(spark, [])).count() == 0


def plain_counts(value: str) -> tuple:
    words = WORD.findall(value)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in value.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in value), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_count_like_a_plain_version(spark):
    rows = ODD + [(20, "a b c a b c\n\nx #|\nx #|\n x #|", "en", "a"), (21, "é é é é\r\né", "en", "a")]
    want = {doc_id: plain_counts(value or "") for doc_id, value, _, _ in rows}
    found = quality_rules.quality_rules(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def plain_kept(rows: list[tuple]) -> Counter:
    """The rows that both kinds of rules keep, as (doc_id, kept)."""
    split = lambda value: [tuple(w) for line in (value or "").split("\n") if (w := WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), line)))]
    held, size = Counter(), Counter(host for *_, host in rows)
    for _, value, _, host in rows:
        held.update({(host, line) for line in split(value)})
    out = Counter()
    for i, value, _, host in rows:
        n, _, _, _, repeated = plain_counts(value or "")
        lost = sum(len(line) for line in split(value) if held[host, line] >= 10 and held[host, line] > 0.2 * size[host])
        out[i, n >= 50 and 2 * repeated <= n and 2 * lost <= n] += 1
    return out


def test_boilerplate_lines_deplete_documents(spark):
    footer = " ".join(f"imprint{i}" for i in range(60))
    rows = [(i, f"{text(i, 20)} {i}\n{footer}", "en", "host") for i in range(30)]
    rows += [(100 + i, f"{text(100 + i, 200)} {i}\n{footer.upper()}", "en", "host") for i in range(5)]
    rows += [(200, f"{text(200, 20)} 200\n{footer}", "en", "other host")]
    rows += [(300 + i, text(300), "en", "host") for i in range(9)]  # some copies, below the limit
    rows += [(400 + i, f"{text(i, 20)} {i}\n{footer}", "en", None) for i in range(11)] + ODD
    kept = lambda some: Counter((r.doc_id, r.kept) for r in quality_rules.quality_rules(frame(spark, some)).collect())
    found = kept(rows)
    assert found == plain_kept(rows)
    assert all(found[i, False] for i in [*range(30), *range(400, 411)]) and all(found[i, True] for i in [*range(100, 105), 200, *range(300, 309)])
    more = kept(rows + [(1000 + i, text(1000 + i), "en", "new host") for i in range(200)])
    assert {k: n for k, n in more.items() if k[0] < 1000} == found
    assert not kept([])


def test_near_duplicates_lose_no_link(spark):
    base = [text(i, 120) for i in range(12)]
    texts = [*base, *(edited(base[i % 4], 1000 + i, i % 6) for i in range(120)), base[0], "one two", "one two", "one three"]
    rows = [(i, t, "en", "a") for i, t in enumerate(texts)]
    rows += [(900, None, None, None), (901, "", None, None), (902, " ", None, None)]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(frame(spark, rows)).collect()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} for i, t, _, _ in rows if (w := (t or "").lower().split())}
    root = {i: i for i, *_ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    assert {i: r.class_id for i, r in found.items()} == {i: top(i) for i in found}
    kept = near_dedup.deduplicated(frame(spark, rows + rows[:20] + [(None, "no id", None, None)]))
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted({top(i) for i in found} | {-1})


def in_one_bucket(monkeypatch, sketch):
    """Let all texts share all buckets, with a given column as their registers."""
    signed, bands = near_dedup._signed, F.array(*[F.lit(i).cast("long") for i in range(near_dedup.BANDS)])
    same = lambda docs: signed(docs).withColumn("bands", F.when(F.col("node").isNotNull(), bands)).withColumn("sketch", sketch)
    monkeypatch.setattr(near_dedup, "_signed", same)


def classes(spark, rows):
    return {r.doc_id: r.class_id for r in near_dedup.near_duplicates(frame(spark, rows)).collect()}


@pytest.mark.parametrize("pairs", [5, 30])
def test_near_duplicates_compare_all_classes_of_a_bucket(spark, monkeypatch, pairs):
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    in_one_bucket(monkeypatch, F.lit(bytes(2 * near_dedup.REGISTERS)))
    rows = [(2 * i + k, text(i, 120) + " end" * k, "en", "a") for i in range(pairs) for k in range(2)]
    assert classes(spark, rows) == {i: i - i % 2 for i in range(2 * pairs)}


def test_similar_texts_with_few_equal_registers_are_compared(spark, monkeypatch):
    n = near_dedup.REGISTERS
    # Odd documents differ from even ones in 34 of 96 registers.
    in_one_bucket(monkeypatch, F.when(F.col("doc_id") % 2 == 0, F.lit(bytes(2 * n))).otherwise(F.lit(bytes(2 * (n - 34)) + b"\1\0" * 34)))
    rows = [(2 * i + k, text(i, 120) + " end" * k, "en", "a") for i in range(10) for k in range(2)]
    assert classes(spark, rows) == {i: i - i % 2 for i in range(20)}


def test_a_copy_that_repeats_a_passage_is_a_near_duplicate(spark):
    start, passage = " ".join(f"word{i}" for i in range(90)), " ".join(f"again{i}" for i in range(10))
    rows = [(i, " ".join([start, *[passage] * times]), "en", "a") for i, times in enumerate((2, 50))]
    assert classes(spark, rows) == {0: 0, 1: 0}


def test_near_duplicates_with_missing_and_shared_ids(spark):
    one, two = text(1, 120), text(2, 120)
    rows = [(None, one, "en", "a"), (3, one, "en", "a"), (4, one, "en", "a"), (5, one + " end", "en", "a")]
    rows += [(None, two, "en", "a"), (6, two + " end", "en", "a")]
    rows += [(7, text(i, 120), "en", "a") for i in range(10, 20)] + [(20 + i, text(i, 120) + " end", "en", "a") for i in range(10, 20)]
    found = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.class_id) for r in found) == sorted([(0, 3), (3, 3), (4, 3), (5, 3), (0, 6), (6, 6), *[(7, 7)] * 10, *((i, 7) for i in range(30, 40))])


def test_equal_texts_have_one_hash_wherever_they_stand():
    texts = [text(i, 120) for i in range(5)]
    hashes = lambda some: [h for _, part in word_arrays.slices(pa.array(some)) for h in near_dedup.shingles(part)[-1].tolist()]
    assert hashes(texts) == [h for t in texts for h in hashes([t])]


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(frame(spark, [])).count() == 0
    assert near_dedup.deduplicated(frame(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(200, 201), (201, 200), (300, 300)]
    found = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 120), 100), 200: 200, 201: 200}


def test_licenses_despite_changes(spark):
    mit = next(t for name, t in license_scan.PASSAGES if name == "MIT")
    changed = mit.replace("free of charge", "at no charge").replace("copy of this", "copy\n * of this")
    rows = ODD + [
        (20, f"{text(1)}\n{changed}\n{text(2)}", "en", "a"),
        (21, "Licensed under CC BY 4.0. Then: licensed under CC BY-NC 4.0! Licensed under CC BY 4.0.", "en", "a"),
        (22, "The software was released to the public, and licensed drivers may use it.", "en", "a"),
    ]
    found = defaultdict(list)
    docs = frame(spark, rows).withColumn("license", F.lit("clash"))
    for r in license_scan.scan_licenses(docs).collect():
        found[r.doc_id].append(r)
    assert set(found) == {20, 21}
    assert [r.license for r in found[20]] == ["MIT"] and found[20][0].notice.startswith("Permission is")
    assert sorted((r.start, r.license) for r in found[21]) == [(0, "CC-BY-4.0"), (32, "CC-BY-NC-4.0"), (61, "CC-BY-4.0")]
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_no_license_is_left_out(spark):
    # Made-up texts: notices side by side, and notices without the word license.
    texts = {
        1: "a b c d licensed under MIT License licensed under MIT License e f g h",
        2: "This photo was released under Creative Commons Attribution 4.0 last year.",
        3: "The code is available under GPL v3 now.",
        4: "one: Licensed under the MIT License. two: Licensed under the MIT License. three: Licensed under the MIT License.",
    }
    docs = frame(spark, [(i, t, "en", "a") for i, t in texts.items()])
    found = sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert found == [(1, "MIT")] * 2 + [(2, "CC-BY-4.0"), (3, "GPL-3.0")] + [(4, "MIT")] * 3


BSD = dict(license_scan.PASSAGES)


@pytest.mark.parametrize(
    "notice, license",
    [
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("Licensed under the Creative Commons Attribution-NonCommercial 4.0 License", "CC-BY-NC-4.0"),
        ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
        ("available under CC BY-ND 4.0", "CC-BY-ND-4.0"),
        ("Licensed under CC BY 3.0", "CC-BY-3.0"),
        ("Released under the GNU Affero General Public License, version 3", "AGPL-3.0"),
        ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "LGPL"),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "GPL"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
        ("distributed under the Eclipse Public License 2.0", "EPL-2.0"),
        ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
        ("Licensed under the Apache License, Version 2.0 (the License)", "Apache-2.0"),
        ("Licensed under the BSD License 2.0", "BSD"),
        ("Licensed under the Example License, Version 2.0", None),
        ("Licensed under the Apache License, Version 3.0", None),
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        (BSD["BSD"], "BSD"),
        (BSD["BSD-2-Clause"], "BSD-2-Clause"),
        (BSD["BSD-3-Clause"].replace("the copyright holder", "Example Inc.").translate({123: None, 125: None}), "BSD-3-Clause"),
    ],
)
def test_license_names_are_told_apart(notice, license):
    known = [license_scan.Notice(name, t, license_scan.COVERAGE) for name, t in license_scan.known_notices()]
    found = license_scan.scan_text(f"Some words first. {notice} And then more words follow here.", known, license_scan.COVERAGE)
    assert [f[0] for f in found] == ([license] if license else [])


def test_alignment_of_distinct_words_is_the_longest():
    draw = random.Random(2)
    for _ in range(300):
        a, b = draw.sample("abcdefghijkl", draw.randint(0, 9)), draw.sample("abcdefghijkl", draw.randint(0, 9))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        pairs = license_scan.align(a, b)
        assert len(pairs) == best[-1][-1] and all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_very_long_white_space_has_the_tokenizers_ids(tokenizer_dir):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    for value in ("start" + " " * 2_000_000 + "end", "\n" * 1_000_001, "a b " * 300_000 + "\t" * 1_200_000 + "c"):
        ids = packing.token_ids(value, os.path.join(tokenizer_dir, packing.TOKENIZER_FILE))
        assert ids.tolist() == reference.encode(value, add_special_tokens=False).ids
