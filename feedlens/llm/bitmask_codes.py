"""Compression of vectors to short codes, with exact nearest entries found by bitmasks.

Vectors become integers and are cut into equal parts; every part position has a codebook of up to
64 entries. To find the nearest entry of a part, the entries' coordinates are kept sorted in every
dimension, each prefix of that order with a 64-bit mask of its entries. An entry known to be near
gives a radius; in each dimension the coordinates within the radius are one range, whose mask is
the difference of two prefix masks. Only entries left after ANDing the dimensions can be nearest,
and their distances are computed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Distances stay exact in 64 bits up to this size of a component before scaling.
LARGEST = 1 << 20


class PartBook:
    """The entries of one part position, indexed for exact search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.order = order
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.masks = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.masks[1:])

    def _distance(self, points: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.square(points - self.entries[at]).sum(axis=1)

    def _radius(self, points: np.ndarray) -> np.ndarray:
        # The neighbour in each dimension is a guess; the best of them bounds the distance.
        best = np.full(len(points), np.iinfo(np.int64).max)
        for d in range(points.shape[1]):
            near = np.minimum(np.searchsorted(self.sorted[:, d], points[:, d]), len(self.entries) - 1)
            best = np.minimum(best, self._distance(points, self.order[near, d]))
        return np.sqrt(best).astype(np.int64) + 1

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry; ties go to the lower index."""
        radius = self._radius(points)
        open_ = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            open_ &= self.masks[high, d] ^ self.masks[low, d]
        found = np.zeros(len(points), np.int64)
        best = np.full(len(points), np.iinfo(np.int64).max)
        live = np.flatnonzero(open_)
        while len(live):
            lowest = open_[live] & (~open_[live] + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = self._distance(points[live], entry)
            better = distance < best[live]
            found[live[better]], best[live[better]] = entry[better], distance[better]
            open_[live] ^= lowest
            live = live[open_[live] != 0]
        return found, best


def _parts(vectors: pd.Series, parts: int, size: int) -> np.ndarray:
    """(vector, part, position) of scaled integers."""
    if any(len(v) != size for v in vectors):
        raise ValueError(f"every vector must have {size} components, a multiple of {parts}")
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    if np.abs(rows).max() > LARGEST:
        raise ValueError(f"a component exceeds {LARGEST}")
    return np.floor(rows * SCALE).astype(np.int64).reshape(len(rows), parts, -1)


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def _sums(books: np.ndarray, size: int):
    parts, entries, width = books.shape

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        indexed = [PartBook(b) for b in books]
        for batch in batches:
            if len(batch):
                points = _parts(batch["vector"], parts, size)
                for p, book in enumerate(indexed):
                    at, _ = book.nearest(points[:, p])
                    np.add.at(total[p], at, np.insert(points[:, p], width, 1, axis=1))
        part, entry = np.nonzero(total[:, :, width])
        slots = np.arange(width + 1)
        yield pd.DataFrame({
            "part": np.repeat(part, width + 1), "entry": np.repeat(entry, width + 1), "slot": np.tile(slots, len(part)), "total": total[part, entry].ravel(),
        })

    return run


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) from the vectors of the smallest ids, moved ``rounds`` times.

    Each round assigns all vectors and replaces every used entry by the floor of its members' mean.
    What reaches the coordinating process is one sum per part, entry and position, however many
    vectors there are. Without vectors the codebooks are empty.
    """
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable("vector"))
    first = [r["vector"] for r in kept.orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    size = len(first[0])
    if not size or size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    books = _parts(pd.Series(first), parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        found = kept.select("vector").mapInPandas(_sums(books, size), "part int, entry int, slot int, total long")
        totals = np.zeros((parts, len(first), size // parts + 1), np.int64)
        for r in found.groupBy("part", "entry", "slot").agg(F.sum("total").alias("total")).collect():
            totals[r["part"], r["entry"], r["slot"]] = r["total"]
        used = totals[:, :, -1] > 0
        books[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_codes(vectors: DataFrame, vector_col: str, books: np.ndarray, into: str = "coded") -> DataFrame:
    """The usable rows of ``vectors`` with the column ``into``: ``code``, two hex digits for each
    part's nearest entry, and ``error``, the squared distances summed over the parts."""
    parts, _, width = books.shape

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        indexed = [PartBook(b) for b in books] if width else []
        for batch in batches:
            codes, errors = np.zeros((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            if len(batch):
                points = _parts(batch, parts, parts * width)
                for p, book in enumerate(indexed):
                    at, distance = book.nearest(points[:, p])
                    codes[:, p] = at
                    errors += distance
            yield pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": errors})

    return vectors.filter(usable(vector_col)).withColumn(into, F.pandas_udf(run, "code string, error long")(F.col(vector_col)))


def compressed_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Codes of all usable vectors and how much they lose.

    Returns the id, ``code``, ``error``, ``label_error`` (the error of all vectors with the same
    label; null labels belong together) and ``codebooks_sha256``. Vectors that are null or hold a
    null or non-finite component are dropped; repeated rows are coded alike and each counts. All
    vectors must have the same length. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    books = fit_codebooks(rows, "vec_id", "vector")
    coded = stored(with_codes(rows, "vector", books).select("vec_id", "label", "coded.code", "coded.error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
