"""Quality scores from compression.

Two Zstandard dictionaries are built from labelled good and bad texts. Text that looks like
the bad examples compresses better with their dictionary; the difference of the two compressed
sizes over their sum, turned into a probability by a logistic curve, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tables import use_small_batches

# Texts are compressed in blocks, so that the dictionary, and not what the text has said before,
# decides the size at every place of a long text.
BLOCK_BYTES = 512
DICTIONARY_BYTES = 112_640
LEVEL = 3
# The fitted sample: so many labelled texts of each class, none longer than this.
SAMPLE_TEXTS = 800
SAMPLE_CHARS = 50_000


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstd.ZstdError:  # too few texts to choose from: take them as they are
        return b"".join(blocks)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def compressors(self) -> list[zstd.ZstdCompressor]:
        out = []
        for content in (self.good, self.bad):
            known = zstd.ZstdCompressionDict(content)
            if content:
                known.precompute_compress(level=LEVEL)
            out.append(zstd.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        return out

    def differences(self, texts) -> np.ndarray:
        """Above 0 where the bad dictionary compresses better; 0 for empty texts."""
        good, bad = self.compressors()
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            blocks = _blocks(text)
            g = sum(len(good.compress(b)) for b in blocks)
            b = sum(len(bad.compress(b)) for b in blocks)
            out[i] = (g - b) / max(1, g + b)
        return out

    def scores(self, texts) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.slope * self.differences(texts) - self.intercept, -500, 500)))


def _curve(x: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a weighted logistic regression with a slight pull to zero."""
    scale = max(float(np.std(x)), 1e-9)
    a = np.stack([-x / scale, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        gradient = a.T @ (weight * (good - p)) - 0.01 * beta
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_texts: int = SAMPLE_TEXTS
) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``label`` 1 for good and 0 for bad; others are ignored).

    At most ``sample_texts`` texts of each class, chosen by a hash of their id, reach the
    driver. The curve is fitted on texts left out of the dictionaries, by two folds. Without
    examples of both classes every text scores the share of good labels, or 0.5.
    """
    known = labels.filter(F.col("label").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("_label"))
    totals = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count("*").alias("n")).collect()}
    texts: dict[int, list[str]] = {}
    for label in (0, 1):
        # The ids are bounded by the sample size, so they can go to every executor.
        chosen = known.filter(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(sample_texts)
        rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        rows = rows.filter(F.length("_text").between(1, SAMPLE_CHARS)).join(F.broadcast(chosen), "_id")
        texts[label] = [r["_text"] for r in sorted(rows.select("_id", "_text").collect())]
    bad, good = texts[0], texts[1]
    if min(len(good), len(bad)) < 2:
        share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    x, y, w = [], [], []
    for fold in (0, 1):
        model = QualityModel(_dictionary(good[fold::2]), _dictionary(bad[fold::2]))
        for label, left_out in ((1, good[1 - fold :: 2]), (0, bad[1 - fold :: 2])):
            x.append(model.differences(left_out))
            y.append(np.full(len(left_out), float(label)))
            w.append(np.full(len(left_out), totals[label] / len(texts[label]) / sum(totals.values())))
    weight = np.concatenate(w)
    slope, intercept = _curve(np.concatenate(x), np.concatenate(y), weight * len(weight) / weight.sum())
    return QualityModel(_dictionary(good), _dictionary(bad), max(0.0, slope), intercept)


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the column ``into``: how likely each whole text is good, from 0 to 1.

    Null and empty texts show no difference and get the curve's value at zero. An existing
    column of that name is replaced; nothing is shuffled.
    """
    use_small_batches(docs.sparkSession)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts))

    return docs.withColumn(into, F.pandas_udf(run, "double")(F.col(text_col)))
