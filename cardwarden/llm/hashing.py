"""Hashes of words, word shingles and byte windows, computed with numpy over a batch of texts.

All hashes are polynomials over the bytes, modulo 2**64, with a fixed odd base, followed by a
bit mixer. Because the base is odd it has an inverse, so the hash of any slice comes from
two prefix sums. Two different strings share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Multipliers that tell the places of words in a shingle apart.
PLACES = 0xD6E8FEB86659FD93
#: Texts are joined into buffers of about so many bytes, which keeps the arrays in cache.
BUFFER_BYTES = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)``, modulo 2**64."""
    return _powers(base, max(BUFFER_BYTES * 2, 1 << (n - 1).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``slice_hashes`` takes the hash of any slice of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=out[1:])
    return out


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` bytes, by its start."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[width:] - sums[:-width]) * powers(INVERSE, n))


def buffers(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``BUFFER_BYTES`` together, with the place of the first."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > BUFFER_BYTES:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(t) + 1
    if first < len(texts):
        yield first, texts[first:]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of them stays small as well."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    ``A-Z`` are lower-cased; words are runs of bytes other than space and ``\\t \\n \\v \\f
    \\r``. A text with fewer words is one shingle as a whole; one without words has none.
    """
    places = powers(PLACES, words + 1)[1:]
    for _, some in buffers(texts):
        data = np.frombuffer(b"\n".join(some) + b"\n", np.uint8).copy()
        data[(data >= 65) & (data <= 90)] += 32
        gap = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap)).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        word = slice_hashes(prefix_sums(data), starts, ends)
        n = max(0, len(word) - words + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(words):
            runs += word[i:i + n] * places[i]
        runs = mix(runs)
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in some]))
        for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
            if hi - lo >= words:
                yield np.unique(runs[lo:hi - words + 1])
            elif hi > lo:
                short = (word[lo:hi] * places[:hi - lo]).sum(dtype=np.uint64)
                yield mix(np.array([short + np.uint64(hi - lo)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
