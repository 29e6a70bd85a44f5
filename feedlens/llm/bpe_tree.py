"""Encoding of whole texts with a byte-pair tokenizer, and back.

A long text is cut in halves until the pieces are short. Pieces are encoded side by side and
joined pairwise up the tree. A cut can fall inside a word, so the tokens around it are made
anew from a window over the join; the window grows until its tokens agree with both sides,
and the result equals encoding the text in one go.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from feedlens.llm.tables import use_small_batches

LEAF_CHARS = 8192
WINDOW_CHARS = 48
# Tokens on which a window and each side must agree. A splitter looks a few characters ahead
# (for "'re" and the like), so one common token could still belong to different splits.
AGREEING_TOKENS = 8
# Words whose tokens a worker remembers; the memory starts afresh when it is full.
MEMORY_WORDS = 200_000
# The same where a task also holds its tokens.
FEW_WORDS = 50_000
# Short texts are encoded together, about this many characters at once.
CHARS_AT_ONCE = 500_000
# A control character that stands between words encoded together.
MARK = "\x01"


class TreeEncoder:
    """Encoder for a tokenizer file whose splitter always parts words at white space."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS, memory_words: int = MEMORY_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = max(2, leaf_chars)
        self.window_chars = max(1, window_chars)
        self.memory_words = memory_words
        self.known: dict[str, tuple[int, ...]] = {"": ()}
        mark = self.tokenizer.encode(f"a {MARK} a", add_special_tokens=False).ids
        self.mark_token = mark[1] if len(mark) == 3 and mark[0] == mark[2] != mark[1] else None
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.decimals = [str(i) for i in range(size)]
        self.joined_by_space = self.tokenizer.decoder is None
        self.added = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Tokens of short texts. Words repeat, so each new word is encoded once for all pieces."""
        split = [p.replace("\n", " ").split(" ") for p in pieces]
        new = list(set().union(*split).difference(self.known))
        if new:
            self.known |= zip(new, self._word_tokens(new), strict=True)
        out = [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]
        if len(self.known) > self.memory_words:
            self.known = {"": ()}
        return out

    def _word_tokens(self, words: list[str]) -> list[tuple[int, ...]]:
        """Tokens of each word. One text of all words, parted by a mark that none holds, costs half
        as much as a text for each; words that hold the mark are encoded one by one."""
        if self.mark_token is not None:
            joined = f" {MARK} ".join(words)
            if joined.count(MARK) == len(words) - 1:
                ids = self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids
                ends = [*np.flatnonzero(np.array(ids) == self.mark_token).tolist(), len(ids)]
                return [tuple(ids[a + 1 : b]) for a, b in zip([-1, *ends], ends, strict=False)]
        return [tuple(e.ids) for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[start:end]`` from those of its parts before and after ``cut``."""
        width = self.window_chars
        while True:
            a, b = max(start, cut - width), min(end, cut + width)
            both, head, tail = self.encode_pieces([text[a:b], text[a:cut], text[cut:b]])
            if a == start and b == end:
                return both
            # head ends where left ends, tail starts where right starts: count agreeing tokens.
            own_left = len(head) if a == start else _same(reversed(left), reversed(head))
            own_right = len(tail) if b == end else _same(right, tail)
            before, after = _same(both, head), _same(reversed(both), reversed(tail))
            at_left = a == start or before - (len(head) - own_left) >= AGREEING_TOKENS
            at_right = b == end or after - (len(tail) - own_right) >= AGREEING_TOKENS
            if at_left and at_right:
                first = 0 if a == start else before
                last = 0 if b == end else after
                if first + last <= len(both):
                    return left[: len(left) - len(head) + first] + both[first : len(both) - last] + right[len(tail) - last :]
            width *= 2

    def encode_each(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Tokens of one text after the other; null counts as empty.

        Only a group of short texts, or one long text, is held as words and tokens at a time.
        """
        group, chars = [], 0
        for text in texts:
            group.append(text or "")
            chars += len(group[-1])
            if chars >= CHARS_AT_ONCE:
                yield from self.encode(group)
                group, chars = [], 0
        yield from self.encode(group)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Tokens of whole texts, equal to those of the tokenizer itself without special tokens.

        Strings of added tokens inside a text are found before anything else, as the tokenizer
        does, and part it for good: no window reaches over one.
        """
        split = [self.added_pattern.split(t) if self.added and any(a in t for a in self.added) else [t] for t in texts]
        runs = iter(self._encode_runs([r for parts in split for r in parts[::2]]))
        out = []
        for parts in split:
            ids = next(runs)
            for added in parts[1::2]:
                ids = [*ids, self.added[added], *next(runs)]
            out.append(ids)
        return out

    def _encode_runs(self, texts: list[str]) -> list[list[int]]:
        levels = [self._cuts(len(t)) for t in texts]
        leaves = [t[a:b] for t, cuts in zip(texts, levels, strict=True) for a, b in zip(cuts, cuts[1:], strict=False)]
        found = iter(self.encode_pieces(leaves))
        out = []
        for text, cuts in zip(texts, levels, strict=True):
            parts = [next(found) for _ in cuts[1:]]
            while len(parts) > 1:
                parts = [
                    self.join(text, cuts[i], cuts[i + 1], cuts[i + 2], parts[i], parts[i + 1]) for i in range(0, len(parts), 2)
                ]
                cuts = cuts[::2]
            out.append(parts[0])
        return out

    def _cuts(self, length: int) -> list[int]:
        """Borders of the leaves: halves of halves until none is longer than ``leaf_chars``."""
        n = 1
        while length > n * self.leaf_chars:
            n *= 2
        return [length * i // n for i in range(n + 1)]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; special tokens are kept. Without a decoder in its file, a
        tokenizer gives its tokens with a space between them."""
        if self.joined_by_space:
            return " ".join(map(self.names.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def _same(a, b) -> int:
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _groups(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts, about ``CHARS_AT_ONCE`` characters at a time."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= CHARS_AT_ONCE:
            yield slice(first, i + 1)
            first, chars = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``into``, the token ids of each whole text (null: no tokens).

    An existing column of that name is replaced. Rows are handed on a few texts at a time, so a task
    holds the tokens of one group of texts, or of one long text.
    """
    use_small_batches(docs.sparkSession)
    rows = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = TreeEncoder(tokenizer_path, memory_words=FEW_WORDS)  # one per task, so that its memory goes with the task
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for part in _groups(texts):
                ids = [np.array(i, np.int32) for i in e.encode([t or "" for t in texts[part]])]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                piece = batch.slice(part.start, len(ids))
                yield pa.RecordBatch.from_arrays([*piece.columns, tokens], [*piece.schema.names, into])

    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField(into, ArrayType(IntegerType()))]))


def round_trip(docs: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "decoded") -> DataFrame:
    """``docs`` with the column ``into``: each text encoded and decoded again.

    A null text stays null. An existing column of that name is replaced.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        e = TreeEncoder(tokenizer_path)
        for texts in batches:
            yield pd.Series([None if t is None else e.decode(i) for t, i in zip(texts, e.encode_each(texts), strict=True)], dtype=object)

    return docs.withColumn(into, F.pandas_udf(run, "string")(F.col(text_col)))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def token_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and its decoded text.

    Digests let two corpora, or two versions of a tokenizer, be compared without moving
    texts. A null text counts as empty; repeated rows give repeated results.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        e = TreeEncoder(tokenizer_path)
        for texts in batches:
            rows = [(len(ids), _sha256(" ".join(map(e.decimals.__getitem__, ids))), _sha256(e.decode(ids))) for ids in e.encode_each(texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.pandas_udf(run, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select(F.col(id_col).alias("doc_id"), digests(F.col(text_col)).alias("d")).select("doc_id", "d.*")
