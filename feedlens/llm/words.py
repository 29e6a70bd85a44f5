"""Words and five-word shingles of a text as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
# Short texts are hashed together, about this many characters at once.
CHARS_AT_ONCE = 50_000

_BASE = 0x9E3779B97F4A7C15 | 1
_IS_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


class Powers:
    """Powers of the hash base and their inverses modulo 2**64, for texts up to the longest seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(16, n.bit_length())
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            back[0] = 1
            cls.up, cls.down = np.cumprod(steps), np.cumprod(back)
        return cls.up[:n], cls.down[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    # Hash of every word of all texts, and where each text's words start. Texts are parted by a
    # zero byte, which no text keeps.
    joined = "\0".join([(t or "").replace("\0", " ") for t in texts]).lower()
    data = np.frombuffer((joined + "\0").encode("utf-8", "replace"), np.uint8)
    inside = _IS_WORD[data]
    marks = np.flatnonzero(data == 0xC2)
    quotes = np.flatnonzero(data == 0xE2)
    quotes = quotes[data[quotes + 1] == 0x80]
    for at in (marks, marks + 1, quotes, quotes + 1, quotes + 2):
        inside[at] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    up, down = Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    borders = np.searchsorted(starts, np.flatnonzero(data == 0))
    return hashes, np.concatenate(([0], borders))


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        total = total * np.uint64(0xC2B2AE3D27D4EB4F) + words[i : i + len(total)]
    return mixed(total)


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text one hash per word, in text order.

    A word is a lower-cased run of letters and digits. Punctuation and symbols part words, also
    the typographic ones of U+0080 to U+00BF and U+2000 to U+203F. A null text has no words.
    """
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars + len(texts[last] or "") <= CHARS_AT_ONCE):
            chars += len(texts[last] or "")
            last += 1
        words, borders = _words(texts[first:last])
        for start, end in zip(borders, borders[1:], strict=False):
            yield words[start:end]
        first = last


def shingles_of(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words. Fewer words make one shingle of all, none make none."""
    return _shingles(words, min(size, len(words))) if len(words) else words


def shingle_hashes(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text one hash per run of ``size`` words, in text order.

    A word is a lower-cased run of letters and digits. Punctuation and symbols part words, also
    the typographic ones of U+0080 to U+00BF and U+2000 to U+203F. A text of fewer words has
    one shingle of all of them; a null text or one without words has none.
    """
    first = 0
    while first < len(texts):
        last, chars = first, 0
        while last < len(texts) and (last == first or chars + len(texts[last] or "") <= CHARS_AT_ONCE):
            chars += len(texts[last] or "")
            last += 1
        words, borders = _words(texts[first:last])
        every = _shingles(words, size)
        for start, end in zip(borders, borders[1:], strict=False):
            if end - start >= size:
                yield every[start : end - size + 1]
            else:
                yield _shingles(words[start:end], end - start) if end > start else words[:0]
        first = last
