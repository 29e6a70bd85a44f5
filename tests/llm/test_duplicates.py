"""Exact, near and partial duplicates against brute force on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pandas as pd
import pytest

from feedlens.llm import repeated_spans
from feedlens.llm.containment import benchmark_matches
from feedlens.llm.exact_sort import exact_groups
from feedlens.llm.order_minhash import near_groups
from feedlens.llm.repeated_spans import without_repeats

SCHEMA = "doc_id long, text string, keep_id string, entry int"


def table(spark, texts):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_exact_groups_equal_brute_force(spark):
    long = words(random.Random(1), 30_000)
    texts = [None, "", " ", "a b", "a \t\n b", "a\u00a0b", "A b", long, long.replace(" ", "\n"), *["copy"] * 60]
    rows = [(len(texts) - i, t) for i, t in enumerate(texts)]
    plain = {i: re.sub("[ \t-\r]+", " ", t or "") for i, t in rows}
    found = {r["doc_id"]: r for r in exact_groups(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i, text in plain.items():
        group = [j for j, other in plain.items() if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, min(group), len(group), i == min(group), digest)


def test_near_copies_are_grouped_and_others_left_alone(spark):
    rng = random.Random(2)
    base = words(rng, 300).split()
    edited = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(5, 300, 30)]
    texts = [" ".join(base), *edited, words(rng, 300), words(rng, 20_000), "two words", "Two, words!", None, ""]
    found = {r["doc_id"]: r["group_id"] for r in near_groups(table(spark, enumerate(texts))).collect()}
    n = len(edited)
    assert found == {**dict.fromkeys(range(n + 1), 0), n + 1: n + 1, n + 2: n + 2, n + 3: n + 3, n + 4: n + 3, n + 5: n + 5, n + 6: n + 5}


def test_near_copies_are_found_behind_a_partly_similar_text(spark):
    rng = random.Random(5)
    texts, expected = [], {}
    for first in range(0, 60, 3):
        base = words(rng, 300).split()
        edited = [w if k % 100 else "changed" for k, w in enumerate(base)]
        texts += [" ".join(base[:220]) + " " + words(rng, 80), " ".join(edited), " ".join(base)]
        expected |= {first: first, first + 1: first + 1, first + 2: first + 1}
    assert {r["doc_id"]: r["group_id"] for r in near_groups(table(spark, enumerate(texts))).collect()} == expected


def test_benchmark_items_are_found_inside_long_documents(spark):
    rng = random.Random(3)
    items = [words(rng, n) for n in (12, 40, 150)]
    docs = [words(rng, 4000) + f" {item} " + words(rng, 3000) for item in items]
    docs += [words(rng, 5000), None, "", items[0]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (0, items[0])], "item_id long, text string")
    found = benchmark_matches(table(spark, enumerate(docs)), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 1), (2, 2), (6, 0)}
    assert len(found) == 4 and all(r["containment"] == 1 for r in found)


def test_short_benchmark_items_are_found_inside_long_documents(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in range(1, 9) for _ in range(40)]
    docs = [words(rng, 300 + n % 24) + f" {item}. " + words(rng, 300) for n, item in enumerate(items)]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    found = benchmark_matches(table(spark, enumerate(docs)), benchmark).collect()
    held = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if f" {item} " in f" {doc.replace('.', '')} "}
    assert {(r["doc_id"], r["item_id"]) for r in found} == held
    assert held >= {(n, n) for n in range(len(items))}


def brute_repeats(rows, size=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - size + 1):
            string = data[at : at + size]
            if string in seen:
                covered[at : at + size] = b"\1" * size
            seen.add(string)
        runs = len(re.findall(b"\1+", bytes(covered)))
        out[i] = (i, len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered, strict=True) if not c))
    return out


def test_repeated_bytes_equal_brute_force(spark):
    rng = random.Random(4)
    shared = words(rng, 40)
    texts = [shared, "x" + shared[:99], "é" + shared + "é" + words(rng, 30) + shared[7:120], "ab" * 200, "b" + "ab" * 60, None, "", "ü" * 90]
    texts += [words(rng, 10) + shared[a : a + 130] for a in range(0, 100, 9)]
    rows = list(enumerate(texts))
    found = {r["doc_id"]: (*r[:4], bytes(r["kept"])) for r in without_repeats(table(spark, rows)).collect()}
    assert found == brute_repeats(rows)


@pytest.mark.parametrize("job", [exact_groups, near_groups, without_repeats])
def test_tables_without_rows(spark, job):
    assert job(table(spark, []).limit(0)).count() == 0


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two three four five six")], none.schema)
    assert benchmark_matches(table(spark, [(1, "one two three four five six")]), none).count() == 0
    assert benchmark_matches(table(spark, []), some).count() == 0


def test_common_passages_leave_a_task_once(spark):
    rng = random.Random(9)
    passage = words(rng, 60)
    rows = [(i, words(rng, 15) + " " + passage + " " + words(rng, 15)) for i in range(30)] + [(30, "Is one. " * 200), (31, "Is one. " * 90)]
    rng.shuffle(rows)
    expected = brute_repeats(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    assert {r["doc_id"]: (*r[:4], bytes(r["kept"])) for r in without_repeats(docs).collect()} == expected

    every_anchor = np.full(repeated_spans.ANCHOR_BITS // 8, 255, np.uint8)
    for most in (40_000, 7):
        texts = pd.DataFrame(rows, columns=["doc_id", "text"])
        handed = pd.concat(repeated_spans._surroundings(every_anchor, most)(iter([texts]))).sort_values(["anchor", "doc_id", "start"])
        batches = (handed.iloc[i : i + 50] for i in range(0, len(handed), 50))
        removed = {i: set() for i, _ in rows}
        for doc_id, start, end in pd.concat(repeated_spans._repeats(batches)).itertuples(index=False):
            removed[doc_id].update(range(start, end))
        assert {i: len(places) for i, places in removed.items()} == {i: row[2] for i, row in expected.items()}
        inside = [piece for piece in handed["bytes"].dropna() if piece in passage.encode()]
        # One document's worth of the passage, as long as the task can keep it in mind.
        assert (len(inside) == len(set(inside)) > 0) == (most > 7)


def test_long_texts_reach_workers_in_small_batches(spark):
    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "repeat('made up for the test ', 800) AS text")
    without_repeats(docs.limit(2))

    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [int(batch["text"].str.len().sum())]})

    found = [r["n"] for r in docs.mapInPandas(sizes, "n long").collect()]
    assert sum(found) == 2000 * 800 * 21 and max(found) < 5_000_000
