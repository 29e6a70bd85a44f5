"""Language-model scores from a hierarchical Pitman-Yor model of word pairs.

Each word is the context of the words after it, and each context a restaurant: the occurrences of a
next word are customers, seated at tables that serve it. A table's first customer is also a customer
of the root restaurant, which all contexts share. A context so learns from its own counts as far as
it has any, and from the root for the rest.

Texts pass two shuffles up the hierarchy and one for their sums. First all pairs of a context meet; their seating is drawn
by Gibbs sweeps, and each pair gets what the context itself gives it (``own``) and the share left to
the root (``passed``). Then all pairs of a word meet, which completes the word's tables in the root
and so the probability of each occurrence. Between the steps, pairs travel as packed arrays per group
of texts, so a frequent pair is one entry per group and no key collects raw occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.words import Powers, mixed

DISCOUNT = 0.75
STRENGTH = 1.0
# With its strength equal to its discount, the root leaves one unseen word exactly the discount.
ROOT_DISCOUNT = 0.5
SWEEPS = 4
SETTLING = 1
# Mean tables are whole numbers of this part, as they average so many sweeps.
TABLE_PARTS = SWEEPS - SETTLING
# Text that one task's restaurants hold, in bytes, and tokens packed together before the first shuffle.
BUCKET_BYTES = 8 << 20
# The later steps hold less of each text, so their tasks take the text of several buckets.
ROOT_BUCKETS = 3
SUM_BUCKETS = 8
TOKENS_AT_ONCE = 1 << 20
BYTES_AT_ONCE = 1 << 20
# Words are told apart by 56 bits of a hash; two of a million words collide in one of 100,000 corpora.
HASH_BYTES = 7
END = (1 << 55) + 1
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text closed by ``END``, and each token's text number."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = np.concatenate(([False], ~_IS_SPACE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts]) >> np.uint64(64 - 8 * HASH_BYTES)
    borders = np.cumsum([len(t) + 1 for t in texts])
    last = np.searchsorted(starts, borders)
    of = np.repeat(np.arange(len(texts)), np.diff(last, prepend=0) + 1)
    return np.insert(hashes, last, np.uint64(END)), of


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def _small(counts: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the greatest needs, after a byte that says how many."""
    kind = np.min_scalar_type(int(counts.max(initial=0)))
    return bytes([kind.itemsize]) + counts.astype(kind).tobytes()


def _counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def _differences(ids: np.ndarray) -> bytes:
    """Ascending ids as the first one and the steps between them."""
    return ids[:1].tobytes() + _small(np.diff(ids)) if len(ids) else b""


def _summed(data: bytes) -> np.ndarray:
    return np.cumsum(np.append(np.frombuffer(data[:8], np.int64), _counts(data[8:]))) if data else np.empty(0, np.int64)


def _logs(shares: np.ndarray) -> bytes:
    """Shares of at most 1 as 16-bit logarithms, right to 0.04 %."""
    return np.round(np.log2(np.maximum(shares, 2.0**-32)) * 1023).astype(np.int16).tobytes()


def _shares(data: bytes) -> np.ndarray:
    logs = np.frombuffer(data, np.int16)
    return np.where(logs <= -32 * 1023, 0.0, np.exp2(logs / 1023.0))


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the keys starts."""
    if not len(sorted_keys[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0))))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    # Grows with the hash, so arrays sorted by hash are sorted by bucket.
    return ((hashes >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(8 * HASH_BYTES - 24)).astype(np.int64)


_ENTRIES = "entries binary, docs binary, places binary, times binary"
UP = f"bucket int, contexts binary, context_pairs binary, words binary, {_ENTRIES}, learned binary"
ROOT = f"bucket int, tables_below double, words binary, word_pairs binary, word_tables binary, word_count binary, own binary, passed binary, {_ENTRIES}"


def _pack_entries(entries: np.ndarray, docs: np.ndarray, times: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Columns of the documents that hold each pair: how many, which and how often."""
    ids, first, places = np.unique(docs, return_index=True, return_inverse=True)
    columns = {
        "entries": _small(entries), "docs": _differences(ids), "places": _small(places), "times": _small(times),
    }
    return columns, ids, first


def _unpack_entries(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return _counts(row.entries), _summed(row.docs)[_counts(row.places)], _counts(row.times)


def _pairs_of(buckets: int):
    def packed(tokens: list[np.ndarray], docs: list[np.ndarray], learned: list[np.ndarray]) -> pd.DataFrame:
        words, doc, learn = np.concatenate(tokens), np.concatenate(docs), np.concatenate(learned)
        contexts = np.concatenate((np.array([END], np.uint64), words[:-1]))
        order = np.lexsort((doc, words, contexts))
        words, doc, learn, contexts = words[order], doc[order], learn[order], contexts[order]
        entry = _runs(contexts, words, doc)
        times = np.diff(entry, append=len(words))
        words, doc, learn, contexts = words[entry], doc[entry], learn[entry], contexts[entry]
        borders = np.searchsorted(_bucket(contexts, buckets), np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(borders)):
            part = slice(borders[b], borders[b + 1])
            pair, context = _runs(contexts[part], words[part]), _runs(contexts[part])
            columns, _, first = _pack_entries(np.diff(pair, append=part.stop - part.start), doc[part], times[part])
            rows.append({
                "bucket": b, "contexts": _packed(contexts[part][context]),
                "context_pairs": _small(np.diff(np.searchsorted(pair, context), append=len(pair))),
                "words": _packed(words[part][pair]), **columns, "learned": learn[part][first].tobytes(),
            })
        return pd.DataFrame(rows)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = ([], [], []), 0
        for batch in batches:
            texts = [t.encode("utf-8", "replace").lower() for t in batch["text"]]
            ids, learn = batch["doc_id"].to_numpy(), batch["learn"].to_numpy()
            ends = np.cumsum([len(t) + 1 for t in texts])
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BYTES_AT_ONCE)))
                tokens, of = token_hashes(texts[first:last])
                for part, values in zip(held, (tokens, ids[first + of], learn[first + of]), strict=True):
                    part.append(values)
                size += len(tokens)
                first = last
                if size >= TOKENS_AT_ONCE:
                    yield packed(*held)
                    held, size = ([], [], []), 0
        if size:
            yield packed(*held)

    return run


def reseated(rng: np.random.Generator, customers: np.ndarray, weight: np.ndarray, grows: np.ndarray, discount: float) -> np.ndarray:
    """Tables after seating each dish's customers anew, one after the other.

    The first customer opens a table. With ``t`` tables of the dish, a further one opens another with
    weight ``weight + t * grows`` against ``seated - t * discount`` for joining one. The number of
    customers who join before the next table opens is drawn at once, from the ratio of gamma
    functions that their probabilities multiply to.
    """
    tables = np.ones(len(customers))
    seated = np.ones(len(customers))
    live = np.flatnonzero(customers > 1)
    while len(live):
        t = tables[live]
        opens = np.maximum(weight[live] + t * grows[live], 1e-300)
        shift = (opens - 1.0) / 2.0
        at = np.maximum(seated[live] - t * discount + shift, 1e-9)
        with np.errstate(over="ignore", divide="ignore"):
            joined = np.floor(at * np.power(rng.random(len(live)), -1.0 / opens) - at)
        seated[live] += joined + 1
        live = live[seated[live] <= customers[live]]
        tables[live] += 1
    return tables


def seatings(context: np.ndarray, word: np.ndarray, count: np.ndarray, seed: int, discount: float = DISCOUNT, strength: float = STRENGTH) -> np.ndarray:
    """Mean number of tables of each pair (context, word) over the Gibbs sweeps after settling.

    A sweep takes the customers of every repeated pair out and seats them given all other tables, each
    customer knowing only those before. This approximates a draw from the joint posterior; any number
    of tables it gives keeps the probabilities a distribution. The contexts at hand are a random share
    of all, so their tables also stand for the root here.
    """
    rng = np.random.default_rng(seed)
    tables = (count > 0).astype(float)
    again = np.flatnonzero(count > 1)
    mean = np.zeros(len(count))
    for sweep in range(SWEEPS):
        in_context, in_root = np.bincount(context, tables), np.bincount(word, tables)
        own = tables[again]
        others = np.maximum(in_root[word[again]] - own, ROOT_DISCOUNT / len(in_root))
        root = others / (tables.sum() + ROOT_DISCOUNT)
        weight = (strength + discount * (in_context[context[again]] - own)) * root
        tables[again] = reseated(rng, count[again], weight, discount * root, discount)
        if sweep >= SETTLING:
            mean += tables / TABLE_PARTS
    return mean


def _seat(buckets: int, discount: float, strength: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        contexts, words, entries, docs, times, learned = [], [], [], [], [], []
        for r in rows.itertuples(index=False):
            contexts.append(np.repeat(_unpacked(r.contexts), _counts(r.context_pairs)))
            words.append(_unpacked(r.words))
            n, doc, t = _unpack_entries(r)
            entries.append(n)
            docs.append(doc)
            times.append(t)
            learned.append(np.frombuffer(r.learned, bool)[_counts(r.places)])
        entries, docs, times, learned = (np.concatenate(x) for x in (entries, docs, times, learned))
        contexts, words = np.repeat(np.concatenate(contexts), entries), np.repeat(np.concatenate(words), entries)
        order = np.lexsort((contexts, words))
        contexts, words, docs, times, learned = (x[order] for x in (contexts, words, docs, times, learned))

        pair = _runs(words, contexts)
        count = np.add.reduceat(times * learned, pair, dtype=np.int64)
        entries = np.diff(pair, append=len(words))
        _, context = np.unique(contexts[pair], return_inverse=True)
        words = words[pair]
        word = _runs(words)
        tables = seatings(context, np.repeat(np.arange(len(word)), np.diff(word, append=len(pair))), count, int(rows["bucket"].iloc[0]), discount, strength)
        guests = strength + np.bincount(context, count)[context]
        own = (count - discount * tables) / guests
        passed = (strength + discount * np.bincount(context, tables)[context]) / guests

        firsts = np.append(pair, len(docs))
        borders = np.searchsorted(_bucket(words, buckets), np.arange(buckets + 1))
        out = []
        for b in range(buckets):  # the root's size is the sum of what every bucket reports
            part = slice(borders[b], borders[b + 1])
            here = slice(firsts[part.start], firsts[part.stop])
            mine = _runs(words[part])
            per_word = [np.add.reduceat(x[part], mine) if len(mine) else x[:0] for x in (tables, count)]
            columns, _, _ = _pack_entries(entries[part], docs[here], times[here])
            out.append({
                "bucket": b, "tables_below": tables.sum(), "words": _packed(words[part][mine]),
                "word_pairs": _small(np.diff(mine, append=part.stop - part.start)),
                "word_tables": _small(np.round(per_word[0] * TABLE_PARTS)), "word_count": _small(per_word[1]),
                "own": _logs(own[part]), "passed": _logs(passed[part]), **columns,
            })
        return pd.DataFrame(out)

    return run


SUMS = "bucket int, known_words long, train_tokens long, docs binary, n_tokens binary, n_known binary, log_counts binary, score binary"
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


# Documents whose sums a task keeps apart before it adds them up.
SUMS_AT_ONCE = 300_000


def _added(docs: np.ndarray, figures: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    ids, of = np.unique(docs, return_inverse=True)
    return ids, [np.bincount(of, x, len(ids)) for x in figures]


def _merged(found: list[tuple[np.ndarray, list[np.ndarray]]]) -> tuple[np.ndarray, list[np.ndarray]]:
    return _added(np.concatenate([ids for ids, _ in found]), [np.concatenate(x) for x in zip(*(f for _, f in found), strict=True)])


def _score(buckets: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        parts = list(rows.itertuples(index=False))
        words, of = np.unique(np.concatenate([_unpacked(r.words) for r in parts]), return_inverse=True)
        tables = np.bincount(of, np.concatenate([_counts(r.word_tables) for r in parts]) / TABLE_PARTS, len(words))
        count = np.zeros(len(words), np.int64)
        np.add.at(count, of, np.concatenate([_counts(r.word_count) for r in parts]))
        root = np.where(count > 0, tables, ROOT_DISCOUNT) / (rows["tables_below"].sum() + ROOT_DISCOUNT)

        found, apart, start = [], 0, 0
        for r in parts:
            n = len(r.words) // HASH_BYTES
            word = np.repeat(of[start : start + n], _counts(r.word_pairs))
            start += n
            p = _shares(r.own) + _shares(r.passed) * root[word]
            entries, docs, times = _unpack_entries(r)
            known, counted, score = (np.repeat(x, entries) for x in (count[word] > 0, np.log10(count[word] + 1.0), np.log10(p)))
            found.append(_added(docs, [times, times * known, times * counted, times * score]))
            apart += len(found[-1][0])
            if apart > SUMS_AT_ONCE:
                found, apart = [_merged(found)], 0
        ids, (n_tokens, n_known, log_counts, score) = _merged(found)
        to = mixed(ids.view(np.uint64)) % np.uint64(buckets)
        out = []
        for b in range(buckets):  # the sizes of the corpus are the sums of what every bucket reports
            here = to == b
            out.append({
                "bucket": b, "known_words": (count > 0).sum(), "train_tokens": count.sum(), "docs": _differences(ids[here]),
                "n_tokens": _small(n_tokens[here]), "n_known": _small(n_known[here]),
                "log_counts": log_counts[here].astype(np.float32).tobytes(), "score": score[here].astype(np.float32).tobytes(),
            })
        return pd.DataFrame(out)

    return run


def _total(rows: pd.DataFrame) -> pd.DataFrame:
    known, tokens = rows["known_words"].sum(), rows["train_tokens"].sum()
    figures = [np.concatenate([_counts(x) for x in rows[c]]) for c in ("n_tokens", "n_known")]
    figures += [np.concatenate([np.frombuffer(x, np.float32) for x in rows[c]]) for c in ("log_counts", "score")]
    ids, (n_tokens, n_known, log_counts, score) = _added(np.concatenate([_summed(x) for x in rows["docs"]]), figures)
    return pd.DataFrame({
        "doc_id": ids, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "train_tokens": tokens,
        "base_score": log_counts - n_tokens * np.log10(tokens + known + 1.0), "score": score,
    })


def text_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", discount: float = DISCOUNT, strength: float = STRENGTH) -> DataFrame:
    """Log probabilities of all texts under a model learned from the rows where ``learn`` is true.

    A token is a run of other characters than white space, with A to Z lower-cased; each text ends
    with one more token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (add-one unigram log10 probability) and ``score`` (log10
    probability of the model). A null text counts as empty and has its end only. Rows with a null id
    are left out, rows that share an id are scored as one document; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    rows = rows.filter("doc_id IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    contexts, words, sums = (1 + size // (BUCKET_BYTES * n) for n in (1, ROOT_BUCKETS, SUM_BUCKETS))
    seated = rows.mapInPandas(_pairs_of(contexts), UP).groupBy("bucket").applyInPandas(_seat(words, discount, strength), ROOT)
    scored = seated.groupBy("bucket").applyInPandas(_score(sums), SUMS)
    return scored.groupBy("bucket").applyInPandas(_total, SCORES)
