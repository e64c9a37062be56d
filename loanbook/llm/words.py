"""Words of many texts at once, as 64-bit hashes.

A batch of texts is one byte buffer with offsets, as Arrow holds it. All words
of the batch are found and hashed with a few array operations, so the cost per
text does not depend on how many words it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; bounds the size of the working arrays.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def _byte_values(lower: bool) -> np.ndarray:
    """A fixed random number for each byte; A-Z share those of a-z if ``lower``."""
    values = np.frombuffer(b"".join(hashlib.sha256(bytes([i])).digest()[:8] for i in range(256)), "<u8").copy()
    if lower:
        values[65:91] = values[97:123]
    return values


_VALUES = {flag: _byte_values(flag) for flag in (False, True)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps)
        if n <= 4 * CHUNK_BYTES:
            _powers[kind] = have
    return have[:n]


class Words:
    """The words of a list of texts: runs of bytes other than space and 09-0D.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the hashes of the words of text i,
    in order; ``starts`` and ``ends`` are their places in ``data``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = data, offsets
        inside = ~_SPACES[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]  # a word never spans two texts
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[lower][data] * _power("up", _BASE, len(data)), out=total[1:])
        self.hashes = mix((total[self.ends] - total[self.starts]) * _power("down", _INVERSE, len(data) + 1)[self.starts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    spans = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[spans[0]:spans[-1]], spans - spans[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of about ``limit`` bytes; a longer text stands alone."""
    data, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and each text's bounds in them.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle.
    """
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * _BASE) | np.uint64(1)
    counts, h = words.counts(), words.hashes
    runs = max(0, len(h) - size + 1)
    sums = np.zeros(len(h), np.uint64)
    for j in range(size):
        sums[:runs] += h[j:j + runs] * weights[j]
    full = np.maximum(counts - size + 1, 0)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = h[words.bounds[i]:words.bounds[i + 1]]
        sums[words.bounds[i]] = (own * weights[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        full[i] = 1
    bounds = np.concatenate([[0], np.cumsum(full)])
    place = np.repeat(words.bounds[:-1] - bounds[:-1], full) + np.arange(bounds[-1])
    return mix(sums[place]), bounds
