"""Near duplicates and the cleaning pipeline on texts made up for the tests."""

from __future__ import annotations

import itertools
import random

import corpus_pipeline
from feedlens.llm.order_minhash import near_groups


def in_order(a, b):
    """Words that two texts share in the same order."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        first = rng.choices(vocabulary, k=rng.randint(60, 120))
        texts.append(first)
        for changes in (0.02, 0.05, 0.08, 0.4):
            texts.append([rng.choice(vocabulary) if rng.random() < changes else w for w in first])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_groups(docs).collect()}
    near = far = found = 0
    for i, j in itertools.combinations(range(len(texts)), 2):
        if i // 5 == j // 5:
            shared = in_order(texts[i], texts[j])
            if shared >= 0.9 * max(len(texts[i]), len(texts[j])):
                near += 1
                found += group[i] == group[j]
            elif shared < 0.8 * min(len(texts[i]), len(texts[j])):
                far += 1
                assert group[i] != group[j]
        else:
            assert group[i] != group[j]
    assert near > 50 and far > 50 and found >= 0.9 * near


def test_all_stages_keep_clean_documents_and_add_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.run(spark, sf001)
    assert kept.columns == [*docs.columns, "token_ids", "n_tokens"]
    rows = kept.select("doc_id", "text", "n_tokens").collect()
    assert len({r.doc_id for r in rows}) == len({r.text for r in rows}) == len(rows) > 0.4 * docs.count()
    assert all(r.n_tokens > 0 for r in rows if (r.text or "").strip())


def test_stages_on_odd_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert 0 < corpus_pipeline.run(spark, odd).count() <= docs.count()
