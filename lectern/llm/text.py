"""Vectorised words of whole texts, for use inside Spark tasks.

Texts arrive as Arrow batches.  They are taken in slices of about 256 kilobytes
(a longer text is a slice of its own), so memory in a task follows the
longest text, not the number of rows.  Words are never built as Python
strings: each becomes a 64-bit hash of its bytes after A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # arrays of words and windows take many times as much

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that belong to a word when words are parted by white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

# Bytes that belong to a word of letters and digits; every byte outside ASCII does.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_BYTE = np.random.default_rng(20240831).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` to ``last`` (exclusive), their bytes
    with A-Z lower-cased, and where each text starts (one more entry than texts)."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Words of some texts: hashes, first and last (exclusive) byte, and each text's first word."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray


def slices(column: pa.Array, lower: bool = True, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow column in slices; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        yield Texts(first, last, LOWER[part] if lower else part, offsets[first:last + 1] - offsets[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get(1, ())) < n:
        size = 1 << n.bit_length()
        for sign, base in ((1, _BASE), (-1, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[sign] = np.multiply.accumulate(steps)
    return _POWERS[1], _POWERS[-1]


def find_words(texts: Texts, inside: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words | tuple:
    """Words of lower-cased texts: longest runs of bytes that ``inside`` marks.

    With ``prefixes``, also returns for each given length the hashes of the words'
    first so many bytes (of the whole word when it is shorter).
    """
    data, n = texts.data, len(texts.data)
    member = np.zeros(n + 2, dtype=np.int8)
    member[1:-1] = inside[data]
    change = np.diff(member)
    begins, ends = change[:-1] == 1, change[1:] == -1
    edge = texts.starts[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    if len(edge):  # a word never runs on into the next text
        both = edge[(member[edge] == 1) & (member[edge + 1] == 1)]
        begins[both], ends[both - 1] = True, True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=sums[1:])
    low, shift = sums[begin], inverse[begin]
    words = Words(mix((sums[end] - low) * shift), begin, end, np.searchsorted(begin, texts.starts))
    if not prefixes:
        return words
    return words, [mix((sums[np.minimum(begin + k, end)] - low) * shift) for k in prefixes]


def hash_words(words: list[str], inside: np.ndarray = SPACED) -> np.ndarray:
    """Hashes of given single words, equal to those that ``find_words`` gives."""
    if not words:
        return np.zeros(0, np.uint64)
    return np.concatenate([find_words(part, inside).hashes for part in slices(pa.array(words))])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words in each text, and each text's first run.

    A text with fewer words, but not none, has its whole sequence as its only run.
    """
    count = np.diff(words.starts)
    h = words.hashes
    runs = np.zeros(max(0, len(h) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs = mix(runs + h[k:k + len(runs)] * np.uint64(2 * k + 3)) if len(runs) else runs
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    starts = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1] - words.starts[:-1], n)
    out = runs[np.minimum(at, max(0, len(runs) - 1))] if len(runs) else np.zeros(starts[-1], np.uint64)
    for doc in np.flatnonzero((count > 0) & (count < size)):
        own = h[words.starts[doc]:words.starts[doc + 1]]
        value = np.full(1, count[doc], dtype=np.uint64)
        for k in range(len(own)):
            value = mix(value * np.uint64(5) + own[k:k + 1])
        out[starts[doc]] = value[0]
    return out, starts


def byte_grams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte, and the end, of each text with the ``order - 1`` symbols before it.

    A symbol takes nine bits: a byte plus one, or 0 before the start and at the end.
    Returns the grams as 64-bit numbers, the latest symbol lowest, and each text's first.
    """
    count = np.diff(texts.starts)
    starts = np.concatenate([[0], np.cumsum(count + 1)])
    symbols = np.zeros(starts[-1] + len(count) * (order - 1), dtype=np.uint64)
    shift = np.repeat(np.arange(len(count)) * order + order - 1, count)
    symbols[np.arange(len(texts.data)) + shift] = texts.data.astype(np.uint64) + np.uint64(1)
    grams = np.zeros(len(symbols), dtype=np.uint64)
    for back in range(order):
        grams[back:] |= symbols[:len(symbols) - back] << np.uint64(9 * back)
    real = np.ones(len(symbols), dtype=bool)
    first = starts[:-1] + np.arange(len(count)) * (order - 1)
    for pad in range(order - 1):
        real[first + pad] = False
    return grams[real], starts
