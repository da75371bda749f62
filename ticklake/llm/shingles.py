"""Sets of five-word shingles as integers, computed for many texts at once.

Words are runs of characters other than ASCII white space, with A-Z in lower case. Texts
come as an Arrow column in which each ends with a space; all steps work on its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

LENGTH = 5
#: Bits of a shingle's hash. Above them is room for the number of its text in a slice.
BITS = 48
SLICE_BYTES = 500_000
SLICE_TEXTS = 2 ** (64 - BITS) - 1

BASE = 0x9E3779B97F4A7C15
FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * FACTORS[0]
    x = (x ^ (x >> np.uint64(27))) * FACTORS[1]
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    ups, downs = np.full(size, BASE, dtype=np.uint64), np.full(size, pow(BASE, -1, 2**64), dtype=np.uint64)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash."""
    size = len(data)
    ups, downs = _powers(1 << max(SLICE_BYTES.bit_length(), (size + 1).bit_length()))
    blank = SPACE[data]
    before = np.concatenate([[True], blank[:-1]])
    starts, ends = np.flatnonzero(before & ~blank), np.flatnonzero(~before & blank)
    sums = np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * ups[:size], dtype=np.uint64)
    below = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return starts, mix((sums[ends - 1] - below) * downs[starts])


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the column: the first row's number, the sizes of the texts' sets, and
    all their shingles, by text and then ascending. A text of fewer than five words has
    one shingle, one without words has none."""
    _, offsets, values = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(texts))
        data = np.frombuffer(values, dtype=np.uint8)[offsets[first] : offsets[last]]
        starts, words = _words(data)
        at = np.searchsorted(starts, offsets[first : last + 1] - offsets[first])
        counts = np.diff(at)
        owner = np.repeat(np.arange(last - first, dtype=np.uint64), counts)
        sums = words * FACTORS[0]
        for n in range(1, LENGTH):
            sums[: len(words) - n] += words[n:] * FACTORS[n]
        whole = np.flatnonzero(owner[: 1 - LENGTH] == owner[LENGTH - 1 :]) if len(words) >= LENGTH else np.zeros(0, np.int64)
        keys = [owner[whole] << np.uint64(BITS) | mix(sums[whole] + np.uint64(LENGTH)) >> np.uint64(64 - BITS)]
        for n in range(1, LENGTH):
            short = at[:-1][counts == n]
            total = np.full(len(short), n, dtype=np.uint64)
            for i in range(n):
                total += words[short + i] * FACTORS[i]
            keys.append(owner[short] << np.uint64(BITS) | mix(total) >> np.uint64(64 - BITS))
        keys = np.unique(np.concatenate(keys))
        sizes = np.bincount((keys >> np.uint64(BITS)).astype(np.int64), minlength=last - first)
        yield first, sizes, keys & np.uint64(2**BITS - 1)
        first = last
