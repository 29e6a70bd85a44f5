"""Vector codes and source divergence against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedlens.llm import bitmask_codes, jobs, level_products
from feedlens.llm.bitmask_codes import PartBook, compressed_vectors
from feedlens.llm.level_products import source_divergence


def plain_codes(rows):
    """Codes by trying every entry, with whole numbers of any size."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 16
    parts = {i: [v[p * width : (p + 1) * width] for p in range(16)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:64]] for p in range(16)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), j) for j, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(16):
            members = defaultdict(list)
            for v in parts.values():
                members[nearest(p, v[p])[1]].append(v[p])
            for j, m in members.items():
                books[p][j] = [sum(c) // len(m) for c in zip(*m)]
    found = {i: [nearest(p, v[p]) for p in range(16)] for i, v in parts.items()}
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


def test_codes_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(32)], rng.choice([None, 1, 2])) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1], 1) for i in range(40)]
    rows += [(900, None, 1), (901, [None] * 32, 2), (902, [float("nan")] * 32, 2), (-5, [float("inf")] * 32, None)]
    found = compressed_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected, digest = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == expected
    assert {r.codebooks_sha256 for r in found} == {digest}
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += expected[i][1] if i in expected else 0
    labels = {i: label for i, _, label in rows}
    assert all(r.label_error == by_label[labels[r.vec_id]] for r in found)


def test_masks_never_lose_the_nearest_entry():
    rng = np.random.default_rng(8)
    for entries in (1, 7, 64):
        book = rng.integers(-9, 9, (entries, 4))
        points = rng.integers(-30, 30, (500, 4))
        apart = np.square(points[:, None] - book[None]).sum(axis=2)
        at, distance = PartBook(book).nearest(points)
        assert (at == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, code int, error int"
    assert compressed_vectors(spark.createDataFrame([], schema)).count() == 0
    assert compressed_vectors(spark.createDataFrame([(1, None, 1, 1, 1)], schema)).count() == 0
    twice = compressed_vectors(spark.createDataFrame([(1, [0.5] * 16, None, 7, 7)] * 2, schema)).collect()
    assert [(r.code, r.error, r.label_error) for r in twice] == [("00" * 16, 0, 0)] * 2


def plain_divergence(rows, least_docs):
    pattern = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    upper = {c: c + 32 for c in range(65, 91)}
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ((t or "", la or "", s or "") for t, la, s in rows):
        terms = pattern.findall(text.translate(upper))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        others = [s for la, s in groups if la == lang]
        whole = sum((counts[lang, s] for s in others), Counter())

        def share(c):
            whole_count = sum(c[k] for k in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // whole_count for t in kept}

        own, all_ = share(counts[lang, source]), share(whole)
        pairs = [(-sum(abs(own[t] - q) for t, q in share(counts[lang, s]).items()), s.encode()) for s in others if s != source]
        terms = [(all_[t] - own[t], t.encode()) for t in kept if counts[lang, source][t] and own[t] > all_[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            out |= {(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("columns", [2048, 8])
def test_divergence_equals_brute_force(spark, monkeypatch, columns):
    # With few columns allowed, blocks are cut down and tiles hold one source each.
    rng = random.Random(4)
    words = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"] + ["Été", "été", "–", "Ab'c"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 60))), rng.choice(["en", "de", None]), rng.choice(["x", "y", "z", None])) for _ in range(200)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("only here", "fr", "b"), ("12 !", None, "x")] + rows[:3]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    if columns == 8:
        levels = np.array([[rng.randint(0, 5) for _ in range(7)] for _ in range(300)])
        monkeypatch.setattr(level_products, "BLOCK_COLUMNS", columns)
        monkeypatch.setattr(level_products, "FEW_TERMS", 4)
        cells = Counter()
        for parts in level_products.joint_tables(levels):
            for *cell, n in zip(*(p.tolist() for p in parts)):
                cells[tuple(cell)] += n
        assert cells == Counter((a, b, r[a], r[b]) for r in levels.tolist() for a in range(7) for b in range(a + 1, 7))
    else:
        found = [tuple(r) for r in source_divergence(docs, least_docs=12).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 12)


def test_divergence_of_nothing(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_jobs_on_whole_tables(spark, sf001):
    codes = jobs.vector_codes(spark, sf001)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.count() == spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert {tuple(r) for r in jobs.source_divergence(spark, sf001).collect()} == plain_divergence(rows, 30)
    assert bitmask_codes.PARTS * 2 == len(codes.first().code)


def _broadcast_sides(plan):
    for i in range(plan.children().length()):
        yield from _broadcast_sides(plan.children().apply(i))
    if plan.nodeName() == "BroadcastHashJoin":
        yield (plan.left() if plan.buildSide().toString() == "BuildLeft" else plan.right()).toString()


def test_divergence_never_broadcasts_terms(spark):
    rows = [(f"word{i % 50} other{i % 7}", "en", f"s{i % 3}") for i in range(200)]
    found = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), least_docs=2)
    sides = list(_broadcast_sides(found._jdf.queryExecution().sparkPlan()))
    assert sides and not [s for s in sides if "explode(found" in s]
