"""The language model on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import jobs, restaurant_lm
from feedlens.llm.restaurant_lm import reseated, seatings, text_scores


def plain_base(rows):
    """Token figures and add-one scores of (id, text, learn)."""
    upper = {c: c + 32 for c in range(65, 91)}
    tokens = {i: [*re.findall("[^\x20\x09-\x0d]+", (t or "").translate(upper)), None] for i, t, _ in rows}
    count = Counter(w for i, _, learn in rows if learn for w in tokens[i])
    n, v = sum(count.values()), len(count)
    return {i: (len(ts), sum(count[w] > 0 for w in ts), n, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in ts)) for i, ts in tokens.items()}


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 1000])
def test_counts_and_base_scores_equal_brute_force(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(restaurant_lm, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(2)
    words = ["The", "the", "É", "é", "a\x00b", "x.", " ", *(f"w{i}" for i in range(40))]
    rows = [(i, rng.choice([" ", "\n\t", "\x0b"]).join(rng.choices(words, k=rng.choice([0, 1, 5, 80]))), i % 3 > 0) for i in range(120)]
    rows += [(500, None, True), (501, "", False), (502, " \n ", True), (503, "unseen words", False)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id int, text string, learn boolean, score int")
    found = {r.doc_id: r for r in text_scores(docs, F.col("learn")).collect()}
    for i, (n, known, total, base) in plain_base(rows).items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (n, known, total)
        assert found[i].base_score == pytest.approx(base, rel=1e-6) and found[i].score < 0


def test_own_and_passed_shares_make_a_distribution():
    rng = np.random.default_rng(1)
    pairs, count = np.unique(rng.zipf(1.6, (5000, 2)) % 50, axis=0, return_counts=True)
    _, context = np.unique(pairs[:, 0], return_inverse=True)
    _, word = np.unique(pairs[:, 1], return_inverse=True)
    tables = seatings(context, word, count, seed=1)
    assert (tables >= 1).all() and (tables <= count).all() and (tables[count == 1] == 1).all()
    d, s = restaurant_lm.DISCOUNT, restaurant_lm.STRENGTH
    guests = s + np.bincount(context, count)
    own = np.bincount(context, count - d * tables) / guests
    passed = (s + d * np.bincount(context, tables)) / guests
    root = np.append(np.bincount(word, tables), restaurant_lm.ROOT_DISCOUNT) / (tables.sum() + restaurant_lm.ROOT_DISCOUNT)
    assert own + passed * root.sum() == pytest.approx(np.ones(len(own)))


def test_seating_many_customers_at_once_equals_one_by_one():
    rng = np.random.default_rng(7)
    n, weight, grows, discount = 60, 0.8, 0.05, 0.75
    slow = []
    for _ in range(4000):
        t = 1
        for seated in range(1, n):
            opens = weight + t * grows
            t += rng.random() < opens / (opens + seated - t * discount)
        slow.append(t)
    fast = reseated(rng, np.full(4000, n), np.full(4000, weight), np.full(4000, grows), discount)
    assert fast.mean() == pytest.approx(np.mean(slow), rel=0.05)


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf001):
    rows = jobs.text_scores(spark, sf001).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(docs)
    expected = plain_base([(i, t, zlib.crc32(str(i).encode()) % 7 != 2) for i, t in docs.items()])
    assert all((r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3] and r.base_score == pytest.approx(expected[r.doc_id][3], rel=1e-6) for r in rows)
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_no_texts(spark):
    assert text_scores(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0
