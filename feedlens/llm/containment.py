"""Benchmark items inside documents, by min-hash containment search.

Benchmark items are short and documents long, so their plain similarity is near zero. Items
are therefore parted by size, and for each size class documents are cut into overlapping
windows little longer than its items. There a contained item makes up a fair share of the
window, and some of 32 min-hashes agree. Items of up to 16 shingles are looked up by a few exact
shingles instead, so many that a match can't lack them all. Every candidate is then checked by
counting the item's five-word shingles in the window. Items of fewer than five words are found
as runs of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.bitmaps import bitmap_of, held
from feedlens.llm.tables import stored, use_small_batches
from feedlens.llm.words import SHINGLE_WORDS, mixed, shingle_hashes

CONTAINMENT = 0.8
# Item and window share at least a quarter of their shingles: all 32 differ in 1 of 10,000 cases.
HASHES = 32
SMALLEST_CLASS = 4  # items of up to 2**4 shingles, found by exact shingles
_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_TEXTS_AT_ONCE = 16


def _keys(minima: np.ndarray, size_class: int) -> np.ndarray:
    return mixed(minima + _FACTORS[:, None] * np.uint64(size_class))


def size_class(shingles: int) -> int:
    """Smallest class whose bound, a power of two, holds an item of so many shingles."""
    return max(SMALLEST_CLASS, (max(1, shingles) - 1).bit_length())


def _starts(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where blocks of ``size`` values start if none may reach over a text: the position, the
    text, and the number of blocks of each text."""
    blocks = -(-counts // size)
    text = np.repeat(np.arange(len(counts)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return (np.cumsum(counts) - counts)[text] + nth * size, text, blocks


def _windows(texts: list[np.ndarray], classes: list[int], bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window with a hash that an item may have: its text, those hashes, its shingles.

    For the smallest class a window reaches equally far to both sides of a shingle. For others a
    block is half a class's bound; an item lies within three blocks in a row, the window. One
    more block on either side is handed on, for items that edits have stretched.
    """
    counts = np.array([len(x) for x in texts])
    if not counts.sum():
        return
    values = np.concatenate(texts)
    ends = np.cumsum(counts)
    size = 1 << (SMALLEST_CLASS - 1)
    if SMALLEST_CLASS in classes:
        owner = np.repeat(np.arange(len(texts)), counts)
        for i in np.flatnonzero(held(bitmap, values)):
            end = ends[owner[i]]
            start = max(i - 4 * size, end - counts[owner[i]])
            yield owner[i], values[i : i + 1].astype(np.int64), values[start : min(i + 4 * size + 1, end)].astype(np.int64)
    if max(classes) <= SMALLEST_CLASS:
        return
    at, text, counts = _starts(counts, size)
    minima = np.minimum.reduceat(values * _FACTORS[:, None], at, axis=1)
    for level in range(SMALLEST_CLASS + 1, max(classes) + 1):
        size *= 2
        merged, text, counts = _starts(counts, 2)
        minima, at = np.minimum.reduceat(minima, merged, axis=1), at[merged]
        if level not in classes:
            continue
        window = minima.copy()
        for ahead in (1, 2):
            same = np.flatnonzero(text[ahead:] == text[:-ahead])
            window[:, same] = np.minimum(window[:, same], minima[:, same + ahead])
        keys = _keys(window, level)
        found = held(bitmap, keys)
        for i in np.flatnonzero(found.any(axis=0)):
            start, end = at[i] - size, min(at[i] + 4 * size, ends[text[i]])
            start = max(start, ends[text[i] - 1] if text[i] else 0)
            yield text[i], keys[found[:, i], i].astype(np.int64), values[start:end].astype(np.int64)


def _word_runs(texts: list[str], sizes: list[int], bitmap: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each text the runs of so many words that may be an item."""
    for size in sizes:
        for n, runs in enumerate(shingle_hashes(texts, size)):
            found = np.unique(runs[held(bitmap, runs)])
            if len(found):
                yield n, found.astype(np.int64)


def _item_keys(containment: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts = [], batch["text"].tolist()
            for item, words, shingles in zip(batch["item_id"], shingle_hashes(texts, 1), shingle_hashes(texts), strict=True):
                if not len(shingles):
                    continue
                own = np.unique(shingles)
                if len(words) < SHINGLE_WORDS:
                    level, keys = -len(words), own
                elif (level := size_class(len(shingles))) == SMALLEST_CLASS:
                    # A match may lack all but the needed shingles, so one more than that is looked up.
                    needed = max(1, math.ceil(containment * len(own) - 1e-9))
                    keys = own[: len(own) - needed + 1]
                else:
                    keys = _keys((shingles * _FACTORS[:, None]).min(axis=1, keepdims=True), level)[:, 0]
                rows += [(item, level, int(k), own.astype(np.int64)) for k in keys.astype(np.int64)]
            yield pd.DataFrame(rows, columns=["item_id", "size_class", "key", "item"])

    return run


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = CONTAINMENT
) -> DataFrame:
    """Pairs (``doc_id``, ``item_id``) where a document holds at least that share of an item's
    five-word shingles in one place, with the ``containment`` found.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than five words matches
    every text with just those words in a row; empty and null texts match nothing. Repeated items with one id
    give one pair. Rows without an id are not searched. A table without rows gives no pairs. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL AND text IS NOT NULL")
    items = stored(items.mapInPandas(_item_keys(containment), "item_id long, size_class int, key long, item array<long>"), "item-keys")
    classes = [r["size_class"] for r in items.select("size_class").distinct().collect()]
    # Classes below zero are the numbers of words of items too short for a shingle.
    runs, classes = [-c for c in classes if c < 0], [c for c in classes if c > 0]
    bitmap = np.frombuffer(bitmap_of(items, "key"), np.uint8)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches if classes or runs else ():
            ids, texts, waiting = batch["doc_id"].tolist(), batch["text"].tolist(), []
            rows = [(ids[n], found, found) for n, found in _word_runs(texts, runs, bitmap)]

            def flush(upto: int) -> None:
                first = upto - len(waiting)
                rows.extend((ids[first + t], keys, shingles) for t, keys, shingles in _windows(waiting, classes, bitmap))
                waiting.clear()

            for n, shingles in enumerate(shingle_hashes(texts) if classes else (), 1):
                waiting.append(shingles)
                if len(waiting) == _TEXTS_AT_ONCE or n == len(ids):
                    flush(n)
            yield pd.DataFrame(rows, columns=["doc_id", "keys", "shingles"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    windows = texts.mapInPandas(search, "doc_id long, keys array<long>, shingles array<long>")
    candidates = windows.select("doc_id", "shingles", F.explode("keys").alias("key")).join(items, "key")
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    return (
        candidates.select("doc_id", "item_id", share.alias("containment"))
        .filter(F.col("containment") >= containment)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
