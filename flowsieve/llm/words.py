"""Words of whole texts as NumPy arrays.

The operators that compare texts need every word of every document. A Python
loop over words would dominate their cost, so this module finds word borders
and 64-bit word hashes for half a megabyte of texts at a time with array
operations. It works on UTF-8 bytes: all separators are ASCII, so a byte of
0x80 or more always belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes; a longer text is a group of its own.
GROUP_BYTES = 1 << 19

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)

#: Separators of words split at ASCII white space.
WHITE_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Separators of alphanumeric words: every ASCII character but digits and letters.
NOT_ALPHANUMERIC = (_BYTES < 0x80) & ~(
    _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)))

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _letter_values(fold_case: bool) -> np.ndarray:
    source = np.where(_UPPER, _BYTES + 32, _BYTES) if fold_case else _BYTES
    return mix((source + 1).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))


_VALUES = {fold: _letter_values(fold) for fold in (True, False)}
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, kept for groups of usual size."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    made = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        made.append(np.multiply.accumulate(steps))
    if n <= 2 * GROUP_BYTES:
        _powers[:] = made
    return made[0], made[1]


@dataclass
class Words:
    """Words of some consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, where text ``i`` begins at ``origin[i]``.
    """

    data: np.ndarray
    origin: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the borders of its texts; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole, borders if len(texts) else np.zeros(1, np.int64)


def groups(borders: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about GROUP_BYTES each."""
    at, n = 0, len(borders) - 1
    while at < n:
        stop = int(np.searchsorted(borders, borders[at] + GROUP_BYTES, side="right")) - 1
        stop = min(n, max(at + 1, stop))
        yield at, stop
        at = stop


def split_words(data: np.ndarray, borders: np.ndarray, separators: np.ndarray,
                fold_case: bool = True, cuts: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Find the words of the texts between ``borders``; ``fold_case`` lets A-Z equal a-z.

    ``cuts`` are two classes of bytes: a word also ends where one of the first is followed by one of the second.
    """
    origin = borders - borders[0]
    data = data[borders[0]:borders[-1]]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, origin, np.zeros(len(borders), np.int64), none, none, np.zeros(0, np.uint64))
    inside = ~separators[data]
    fresh = np.zeros(n + 1, bool)
    fresh[origin] = True
    if cuts:
        fresh[1:-1] |= cuts[0][data[:-1]] & cuts[1][data[1:]]
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | fresh))
    end = np.flatnonzero(before & (~after | fresh))
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[fold_case][data] * power[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    return Words(data, origin, np.searchsorted(start, origin), start, end, hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and their borders per text.

    A text with fewer words, but at least one, has its whole word sequence as
    its only shingle. Shingle ``j`` of a text starts at the text's word ``j``.
    """
    counts = words.counts
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    borders = np.concatenate(([0], np.cumsum(per_text)))
    at = np.arange(borders[-1]) + np.repeat(words.first[:-1] - borders[:-1], per_text)
    last = np.repeat(words.first[1:], per_text)
    padded = np.concatenate((words.hash, np.zeros(size, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    short = bool((counts < size).any())
    for j in range(size):
        total *= _STEP
        part = padded[at + j]
        total += np.where(at + j < last, part, np.uint64(0)) if short else part
    return mix(total), borders


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in ascending order, and their borders."""
    hashes, borders = shingles(words, size)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[first], text[first]
    return hashes, np.searchsorted(text, np.arange(len(borders)))


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``width`` consecutive values, from spans of doubling width."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = choose(out[:-reach], out[reach:])
        reach *= 2
    return choose(out[:len(out) - (width - reach)], out[width - reach:]) if width > reach else out


class WordTable:
    """Numbers for the words met so far, by hash, in 12 bytes a word; it starts afresh when full."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
        """Numbers of ascending distinct hashes, which of them are new, and whether the table was emptied first.

        New words get the next numbers, in their order.
        """
        at = np.searchsorted(self.hashes, hashes)
        fresh = np.ones(len(hashes), bool)
        inner = at < len(self.hashes)
        fresh[inner] = self.hashes[at[inner]] != hashes[inner]
        if len(self.hashes) and len(self.hashes) + fresh.sum() > self.most:
            self.clear()
            return *self.number(hashes)[:2], True
        numbers = np.empty(len(hashes), np.int32)
        numbers[~fresh] = self.numbers[at[~fresh]]
        numbers[fresh] = np.arange(len(self.hashes), len(self.hashes) + fresh.sum())
        self.hashes = np.insert(self.hashes, at[fresh], hashes[fresh])
        self.numbers = np.insert(self.numbers, at[fresh], numbers[fresh])
        return numbers, fresh, False
