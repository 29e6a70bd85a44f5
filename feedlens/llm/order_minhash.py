"""Near-duplicate documents by order min-hash.

A sketch of a text takes, for each of several random orders, the few smallest of its
occurrence-labelled five-word shingles and keeps them in text order. Two texts share such an
entry more often the smaller the edit distance between them, so texts with a common entry are
candidates, and a banded alignment of their shingles decides.

Candidates are not spelled out as pairs. Every text is first compared with one early text that
it shares an entry with, which joins most groups. Texts that share an entry but are still in
different groups meet in one task, a block of them at a time, where bit signatures rule out
most comparisons; only links that join two groups come out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.bitmaps import bitmap_of, may_hold
from feedlens.llm.tables import stored, use_small_batches
from feedlens.llm.words import mixed, shingles_of, word_hashes

SIMILARITY = 0.8
# Two texts at similarity 0.8 differ in one word of nine. If these lie apart, every other shingle
# survives and a pair of them is common with probability 0.15, so 24 entries miss 2 % of such texts.
ENTRIES = 24
SHINGLES_PER_ENTRY = 2
_MATRIX = 1 << 20
# Texts of one bucket that a task compares at once, and the bits of their signatures in which
# two texts may differ: at similarity 0.8 up to 79 of 256 do, and over 100 in 1 of 300 cases.
# Of texts without common shingles 128 bits differ, and up to 100 in 1 of 3,000 cases.
BLOCK_TEXTS = 1000
SIGNATURE_BITS = 256
BITS_APART = 100


def occurrence_labels(shingles: np.ndarray) -> np.ndarray:
    """Tell repeats apart: the second occurrence of a shingle gets another value than the first."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    if len(starts) == len(shingles):
        return shingles
    nth = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.append(starts, len(ranked))))
    labels = np.empty_like(shingles)
    labels[order] = mixed(ranked + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return labels


def order_sketch(shingles: np.ndarray, entries: int = ENTRIES, per_entry: int = SHINGLES_PER_ENTRY) -> np.ndarray:
    """``entries`` hashes, each of the ``per_entry`` smallest labelled shingles in text order."""
    if not len(shingles):
        return np.empty(0, np.int64)
    labels = occurrence_labels(shingles)
    factors = mixed(np.arange(1, entries + 1, dtype=np.uint64)) | np.uint64(1)
    take = min(per_entry, len(labels))
    picked = np.empty((entries, take), np.int64)
    rows = max(1, _MATRIX // len(labels))
    for i in range(0, entries, rows):
        ranks = labels[None, :] * factors[i : i + rows, None]
        picked[i : i + rows] = np.argpartition(ranks, take - 1, axis=1)[:, :take]
    picked.sort(axis=1)
    total = factors.copy()
    for column in labels[picked].T:
        total = mixed(total * np.uint64(0xC2B2AE3D27D4EB4F) + column)
    return total.astype(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Words matched by the best alignment over all words of both texts.

    Only matches that a similarity of ``least`` allows are tried: the band around the diagonal
    is as wide as the words that may stay unmatched. Below ``least`` the value may be too low.
    """
    n, m = len(a), len(b)
    if not n or not m:
        return float(n == m)
    need = least * (n + m) / (1 + least)
    if min(n, m) < need - 1e-9:
        return 0.0
    band = int(max(n, m) - need) + 1
    short = min(n, m)
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    differs = np.flatnonzero(a[n - short + head :][::-1] != b[m - short + head :][::-1])
    tail = int(differs[0]) if len(differs) else short - head
    a, b = a[head : n - tail].tolist(), b[head : m - tail].tolist()
    places: dict[int, int] = {}
    wanted = set(a)
    for j, s in enumerate(b):
        if s in wanted:
            places[s] = places.get(s, 0) | 1 << j
    # Bit j of open is 0 where the best alignment of b up to j gains a match.
    full = (1 << len(b)) - 1
    open_, window = full, (1 << (2 * band + 1)) - 1
    for i, s in enumerate(a):
        at = places.get(s)
        if at:
            at &= window << (i - band) if i >= band else window >> (band - i)
            hit = open_ & at
            open_ = ((open_ + hit) | (open_ - hit)) & full
    matched = head + tail + len(b) - open_.bit_count()
    return matched / (n + m - matched)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys, entries = [], []
        for words in word_hashes(batch["text"].tolist()):
            shingles = shingles_of(words)
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            entries.append(order_sketch(shingles))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": keys, "entries": entries})


def _aligned(similarity: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = (word_hashes(batch[c].tolist()) for c in ("text", "near_text"))
            found = [aligned_similarity(a, b, similarity) for a, b in zip(*sides, strict=True)]
            yield pd.DataFrame({"node": batch["node"], "near": batch["near"], "similarity": found})

    return run


def _verified(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (node, near) whose texts are similar enough."""
    ends = pairs.select(F.explode(F.array("node", "near")).alias("id"))
    used = texts.filter(may_hold(bitmap_of(ends, "id"), "doc_id"))
    both = pairs.join(used.select(F.col("doc_id").alias("node"), "text"), "node").join(
        used.select(F.col("doc_id").alias("near"), F.col("text").alias("near_text")), "near"
    )
    checked = both.select("node", "near", "text", "near_text").mapInPandas(_aligned(similarity), "node long, near long, similarity double")
    return stored(checked.filter(F.col("similarity") >= similarity).select("node", "near"), "near-links")


def _signature(shingles: np.ndarray) -> np.ndarray:
    """One bit of the smallest labelled shingle in each of 256 bins, as four words."""
    labels = np.sort(mixed(occurrence_labels(shingles)))
    bins, at = np.unique((labels & np.uint64(SIGNATURE_BITS - 1)).astype(np.int64), return_index=True)
    bits = np.zeros(SIGNATURE_BITS, np.uint8)
    bits[bins] = (labels[at] >> np.uint64(8)) & np.uint64(1)
    return np.packbits(bits).view(np.uint64)


def _block_links(block: list[tuple], entry: int, within: bool, similarity: float) -> list[tuple[int, int]]:
    """Links that join groups among the members (node, label, side, entries, text) of a block."""
    nodes, labels, sides, entries, texts = zip(*block, strict=True)
    words = list(word_hashes(list(texts)))
    sizes = np.array([len(x) for x in words])
    bits = np.stack([_signature(shingles_of(x)) for x in words])
    entries, sides = np.stack(entries), np.array(sides)
    place = int(np.flatnonzero((entries == entry).any(axis=0))[0])
    group, out = np.array(labels), []
    for i in range(len(nodes) - 1):
        rest = slice(i + 1, None)
        open_ = (group[rest] != group[i]) & (within | (sides[rest] != sides[i]))
        open_ &= np.minimum(sizes[rest], sizes[i]) >= similarity * np.maximum(sizes[rest], sizes[i])
        # Two texts with several common entries are compared where they share the first.
        open_ &= ~(entries[rest, :place] == entries[i, :place]).any(axis=1)
        apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1)
        near = np.flatnonzero(open_ & (apart <= BITS_APART))
        for j in near[np.argsort(apart[near], kind="stable")] + i + 1:
            if group[i] != group[j] and aligned_similarity(words[i], words[j], similarity) >= similarity:
                group[group == group[j]] = group[i]
                out.append((nodes[i], nodes[j]))
    return out


def _bucket_links(similarity: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, block = None, []

        def links() -> pd.DataFrame:
            found = _block_links(block, key[0], key[1] == key[2], similarity) if len(block) > 1 else []
            return pd.DataFrame(found, columns=["node", "near"], dtype="int64")

        for batch in batches:
            for entry, low, high, *member in batch.itertuples(index=False, name=None):
                if (entry, low, high) != key:
                    if block:
                        yield links()
                    key, block = (entry, low, high), []
                block.append(tuple(member))
        if block:
            yield links()

    return run


def _remaining_links(texts: DataFrame, distinct: DataFrame, labels: DataFrame, compared: DataFrame, similarity: float) -> DataFrame:
    """Links between different groups among texts that share a sketch entry.

    ``compared`` has the pairs (node, near), the greater first, that need no second look.
    """
    members = distinct.select("node", F.explode("entries").alias("entry")).join(labels, "node")
    open_ = members.groupBy("entry").agg(
        F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), F.max("node").alias("node"), F.min("node").alias("near")
    )
    # A bucket of two is left out only if just that pair has been compared.
    known = compared.select("node", "near", F.lit(2).cast("long").alias("n"))
    open_ = open_.filter("n > 1 AND low != high").join(known, ["node", "near", "n"], "left_anti")
    open_ = open_.select("entry", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks"))
    open_ = members.join(open_, "entry").checkpoint()
    used = texts.filter(may_hold(bitmap_of(open_, "node"), "doc_id")).select(F.col("doc_id").alias("node"), "text")
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = open_.select("*", side.alias("side")).select("*", other.alias("other"))
    placed = placed.join(distinct.select("node", "entries"), "node").join(used, "node")
    placed = placed.select(
        "entry", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "node", "label", "side", "entries", "text"
    )
    dealt = placed.repartition("entry", "low", "high").sortWithinPartitions("entry", "low", "high", "node")
    return stored(dealt.mapInPandas(_bucket_links(similarity), "node long, near long"), "near-links")


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join the groups in ``labels`` (node, label) that ``links`` (node, near) connect.

    Each group hooks onto its smallest linked neighbour, chains of hooks are shortened by
    doubling, and this repeats until no link crosses groups. A label is the group's least node.
    """
    while True:
        ends = links.join(labels, "node").select("near", F.col("label").alias("a"))
        ends = ends.join(labels.withColumnRenamed("node", "near"), "near").filter(F.col("a") != F.col("label"))
        hooks = ends.groupBy(F.greatest("a", "label").alias("label")).agg(F.min(F.least("a", "label")).alias("to"))
        hooks = hooks.checkpoint()
        if hooks.isEmpty():
            return labels
        while True:
            further = hooks.select(F.col("label").alias("to"), F.col("to").alias("end"))
            longer = hooks.join(further, "to", "left").select("label", F.coalesce("end", "to").alias("to"), F.col("end").isNotNull().alias("moved"))
            longer = longer.checkpoint()
            hooks = longer.select("label", "to")
            if longer.filter("moved").isEmpty():
                break
        labels = labels.join(hooks, "label", "left").select("node", F.coalesce("to", "label").alias("label")).checkpoint()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Every document with its group of near duplicates.

    Returns ``doc_id``, ``group_id`` (smallest id of the group), ``group_size`` and ``kept``,
    true for one document of each group. Groups are connected: a chain of similar texts is one
    group. Texts with the same words are copies; null texts and texts without words are copies
    of each other. A text of fewer than five words only equals a text with the same words.
    Rows with a null id are left out; other columns of ``docs`` are ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL")
    sketched = stored(texts.mapInPandas(_sketches, "doc_id long, text_key binary, entries array<long>"), "near-sketches")
    # Copies are one node, named by its smallest id.
    distinct = stored(sketched.groupBy("text_key").agg(F.min("doc_id").alias("node"), F.first("entries").alias("entries")), "near-texts")
    members = distinct.select("node", F.explode("entries").alias("entry"))
    first = members.groupBy("entry").agg(F.min("node").alias("near"), F.count("*").alias("n")).filter("n > 1")
    pairs = members.join(first, "entry").filter("node != near").groupBy("node").agg(F.min("near").alias("near")).checkpoint()
    labels = distinct.select("node", F.col("node").alias("label"))
    labels = merged(labels, _verified(texts, pairs, similarity))

    labels = merged(labels, _remaining_links(texts, distinct, labels, pairs, similarity))
    named = sketched.join(distinct.select("text_key", "node"), "text_key").select("doc_id", "node")
    named = named.join(labels, "node").select("doc_id", F.col("label").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return named.join(sizes, "group_id").select("doc_id", "group_id", "group_size", (F.col("doc_id") == F.col("group_id")).alias("kept"))
