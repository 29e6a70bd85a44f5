"""Language identification with high-dimensional letter vectors.

Each letter has a fixed random vector of +1 and -1. The vectors of three letters in a row,
shifted by their place, are multiplied into one vector for the trigram; the sum over a text is
its profile. A language's prototype is the sum over its texts, and the prototype at the
smallest angle to a profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
_SYMBOLS = 64
_CHUNK = 2048


@cache
def _symbol_table() -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, 1 to 26 for a to z in either case,
    and one of 37 more for any other letter."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


@cache
def _letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = np.random.default_rng(20).choice(np.array([-1, 1], np.float32), (_SYMBOLS, DIMENSIONS))
    return np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters


def trigrams(text: str | None) -> np.ndarray:
    """Codes of the letter trigrams of a text; a run of other characters is one word border.
    Empty if the text has no letter."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbol_table()[points].astype(np.int32)
    if not symbols.any():
        return np.empty(0, np.int32)
    symbols = np.concatenate(([0], symbols, [0]))
    symbols = symbols[np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0)))]
    return (symbols[:-2] * _SYMBOLS + symbols[1:-1]) * _SYMBOLS + symbols[2:]


def profile(codes: np.ndarray) -> np.ndarray:
    """Sum of the vectors of all trigrams."""
    first, second, third = _letter_vectors()
    kinds, counts = np.unique(codes, return_counts=True)
    total = np.zeros(DIMENSIONS)
    for i in range(0, len(kinds), _CHUNK):
        k = kinds[i : i + _CHUNK]
        bound = first[k // (_SYMBOLS * _SYMBOLS)] * second[k // _SYMBOLS % _SYMBOLS]
        bound *= third[k % _SYMBOLS]
        total += counts[i : i + _CHUNK].astype(np.float32) @ bound
    return total


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """One unit vector per language from all given texts; rows without a language are ignored.

    Tasks add up their own rows first, so a task sends one vector per language.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for i in range(0, len(texts), 256):
                    codes = np.concatenate([trigrams(t) for t in texts.iloc[i : i + 256]])
                    sums[lang] = sums.get(lang, 0) + profile(codes)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS, dtype=np.int32), "value": total})

    named = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    parts = named.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).mapInPandas(run, "lang string, at int, value double")
    rows = parts.groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for lang, group in rows.groupby("lang"):
        vector = group.sort_values("at")["value"].to_numpy()
        if np.any(vector):
            out[str(lang)] = vector / np.linalg.norm(vector)
    return out


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the struct ``into``: ``lang_pred`` and ``score``, the cosine between the
    text and that language, at least 0.

    A null text, one without letters, or any text when no language was learned, gets ``und``
    and 0. Of equally near languages the first in alphabetical order wins.
    """
    langs = sorted(prototypes)
    matrix = np.stack([prototypes[x] for x in langs]) if langs else np.zeros((0, DIMENSIONS))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = [], []
            for text in texts:
                codes = trigrams(text)
                if not len(codes) or not langs:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                own = profile(codes)
                cosines = matrix @ own / max(float(np.linalg.norm(own)), 1e-12)
                best = int(np.argmax(cosines))
                names.append(langs[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return docs.withColumn(into, F.pandas_udf(run, "lang_pred string, score double")(F.col(text_col)))
