"""Removal of long byte strings that occur earlier in the corpus.

Every string of 100 bytes is filed under an anchor inside it, the 50-byte gram with the smallest
hash. The choice depends on the bytes alone, so equal strings have equal anchors at equal
offsets, and about one position in 26 is an anchor. The surroundings of anchors that occur more
than once are sorted by anchor and place in the corpus; a string is repeated if the same string
came before it under its anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.bitmaps import bitmap_of, held, may_hold
from feedlens.llm.tables import stored, use_small_batches
from feedlens.llm.words import Powers, mixed

SPAN_BYTES = 100
GRAM_BYTES = 50
# Long texts are read in steps of this many strings, which also bounds a task's memory.
STEP = 1 << 18
# Surroundings and spans that a task keeps before it hands them on.
HELD_ROWS = 40_000
# Bits of the map of repeated anchors: 4 MB however many there are.
ANCHOR_BITS = 1 << 25


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    up, down = Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=sums[1:])
    n = max(0, len(data) - size + 1)
    return mixed((sums[size : size + n] - sums[:n]) * down[:n])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hashes with the first and the last string filed under each, for steps of a text."""
    width = SPAN_BYTES - GRAM_BYTES + 1
    for base in range(0, max(0, len(data) - SPAN_BYTES + 1), STEP):
        grams = rolling_hashes(data[base : base + STEP + SPAN_BYTES - 1], GRAM_BYTES)
        # The low bits hold the place, so that the first of equal grams is chosen.
        place = np.uint64(2 * STEP - 1)
        chosen = (_least((grams & ~place) | np.arange(len(grams), dtype=np.uint64), width) & place).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.append(first[1:], len(chosen)) - 1
        yield grams[chosen[first]], first + base, last + base


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _anchor_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [grams for text in batch["text"] for grams, _, _ in anchors(_bytes(text))]
        if found:
            yield pd.DataFrame({"anchor": np.concatenate(found).astype(np.int64)})


def _merged(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(doc_id, start, end) with overlapping spans of a document joined."""
    found: list[tuple[int, int, int]] = []
    for doc_id, start, end in sorted(spans):
        if found and found[-1][0] == doc_id and start <= found[-1][2]:
            found[-1] = (doc_id, found[-1][1], max(end, found[-1][2]))
        else:
            found.append((doc_id, start, end))
    return found


def _surroundings(bitmap: np.ndarray, most: int = HELD_ROWS):
    """The bytes around repeated anchors. Of equal surroundings that a task meets, only those with
    the first place are handed on: all strings of the others start earlier, so these are spans
    already, marked by null ``bytes``. A passage in every document thus leaves a task once."""

    def handed_on(places: dict, spans: list[tuple[int, int, int]]) -> pd.DataFrame:
        rows = [(g, doc_id, start, 0, piece) for (g, piece), (doc_id, start) in places.items()]
        # Spans go wherever their document's number leads them.
        rows += [(doc_id, doc_id, start, end, None) for doc_id, start, end in _merged(spans)]
        return pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "end", "bytes"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, spans = {}, []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                data = _bytes(text)
                whole = data.tobytes()
                for grams, first, last in anchors(data):
                    use = held(bitmap, grams)
                    for g, a, b in zip(grams[use].astype(np.int64).tolist(), first[use].tolist(), last[use].tolist(), strict=True):
                        piece = whole[a : b + SPAN_BYTES]
                        place = (doc_id, a)
                        known = places.setdefault((g, piece), place)
                        if known is not place:
                            places[g, piece] = min(known, place)
                            later = max(known, place)
                            spans.append((*later, later[1] + len(piece)))
                    if len(spans) > most:
                        spans = _merged(spans)
                    if len(places) + len(spans) > most:
                        yield handed_on(places, spans)
                        places, spans = {}, []
        yield handed_on(places, spans)

    return run


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # Rows come sorted by anchor and place, so the first of equal strings is the one to keep.
    open_anchor, seen = None, np.empty(0, np.uint64)
    for batch in batches:
        known = batch["bytes"].isna()
        if known.any():
            yield batch.loc[known, ["doc_id", "start", "end"]]
            batch = batch[~known]
        if not len(batch):
            continue
        anchor = batch["anchor"].to_numpy()
        data = np.frombuffer(b"".join(batch["bytes"]), np.uint8)
        lengths = batch["bytes"].str.len().to_numpy()
        row = np.repeat(np.arange(len(batch)), lengths - SPAN_BYTES + 1)
        begin = np.cumsum(lengths) - lengths
        strings = lengths - SPAN_BYTES + 1
        nth = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        keys = mixed(rolling_hashes(data, SPAN_BYTES)[begin[row] + nth] ^ anchor.astype(np.uint64)[row])
        repeated = np.ones(len(keys), bool)
        repeated[np.unique(keys, return_index=True)[1]] = False
        if anchor[0] == open_anchor:
            same = anchor[row] == open_anchor
            repeated[same] |= np.isin(keys[same], seen)
        else:
            seen = seen[:0]
        if anchor[-1] != open_anchor:
            open_anchor, seen = anchor[-1], seen[:0]
        seen = np.union1d(seen, keys[anchor[row] == open_anchor])
        at = np.flatnonzero(repeated)
        if len(at):
            cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0)) + 1
            first, last = at[np.concatenate(([0], cut))], at[np.concatenate((cut - 1, [len(at) - 1]))]
            start = batch["start"].to_numpy()
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].to_numpy()[row[first]],
                    "start": start[row[first]] + nth[first],
                    "end": start[row[last]] + nth[last] + SPAN_BYTES,
                }
            )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the UTF-8 bytes of a text lie in a 100-byte string that also starts earlier: in a
    document with a smaller id, or further up in the same one.

    Returns ``doc_id``, ``start`` and ``end`` in bytes; spans of a document may overlap.
    Matches never reach over a document's end, and shorter or null texts have none. Rows that
    share an id count as one place; rows without an id are not searched.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= SPAN_BYTES))
    counts = texts.select("text").mapInPandas(_anchor_hashes, "anchor long").groupBy("anchor").agg(F.count("*").alias("n"))
    bitmap = np.frombuffer(bitmap_of(counts.filter("n > 1"), "anchor", ANCHOR_BITS), np.uint8)
    around = texts.mapInPandas(_surroundings(bitmap), "anchor long, doc_id long, start long, end long, bytes binary")
    ordered = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return ordered.mapInPandas(_repeats, "doc_id long, start long, end long")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document less its repeated bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate removed runs) and
    ``kept``, the remaining bytes in order; a cut may part a character, so they stay bytes.
    All matches are judged on the input, not on what other removals leave.
    """
    spans = stored(repeated_spans(docs, id_col, text_col), "repeated-spans")
    cuts = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # Only texts that lose bytes travel to the join.
    some = may_hold(bitmap_of(spans, "doc_id"), "doc_id")
    cut = texts.filter(some).join(cuts, "doc_id", "left")
    whole = texts.filter(~some).withColumn("cuts", F.lit(None).cast(cut.schema["cuts"].dataType))

    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, cuts in batches:
            rows = []
            for text, own in zip(texts, cuts, strict=True):
                data, kept, at, removed, runs, end = _bytes(text).tobytes(), [], 0, 0, 0, -1
                for span in sorted((c["start"], c["end"]) for c in (own if own is not None else ())):
                    runs += span[0] > end
                    kept.append(data[at : max(at, span[0])])
                    removed += max(0, span[1] - max(at, span[0]))
                    at = end = max(at, span[1])
                rows.append((len(data), removed, runs, b"".join([*kept, data[at:]])))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = F.pandas_udf(run, "n_bytes long, n_removed long, n_spans long, kept binary")
    return cut.unionByName(whole).select("doc_id", cleaned("text", "cuts").alias("c")).select("doc_id", "c.*")


