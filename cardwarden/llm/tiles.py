"""Products of blocks of vectors in 8-bit whole numbers, with proven error bounds.

A vector ``x`` is stored as ``scale * q`` with ``q`` in -127..127. The exact length of what the
rounding leaves out is kept beside it, so by the Cauchy-Schwarz inequality the true inner product
lies within ``|ex| * |y'| + |x'| * |ey| + |ex| * |ey|`` of the product of the stored forms.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Sums of so many products of two 8-bit numbers are exact in single precision.
EXACT_DIMENSIONS = (1 << 24) // (127 * 127)
#: Room for rounding in the double-precision sums of the bounds, relative to the lengths.
ROUNDING = 1e-9


class Quantised(NamedTuple):
    codes: np.ndarray     # int8, one row for each vector
    scale: np.ndarray
    length: np.ndarray    # of the stored form
    error: np.ndarray     # length of what the rounding left out

    def rows(self, keep) -> Quantised:
        return Quantised(*(part[keep] for part in self))


def quantise(vectors: np.ndarray) -> Quantised:
    vectors = vectors.astype(np.float64)
    top = np.abs(vectors).max(axis=1, initial=0)
    scale = np.where(top > 0, top / 127, 1.0)
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    stored = codes * scale[:, None]
    return Quantised(codes, scale, np.linalg.norm(stored, axis=1),
                     np.linalg.norm(vectors - stored, axis=1))


def product_bounds(a: Quantised, b: Quantised) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of rows, the product of the stored forms and the most it can be off."""
    total = np.zeros((len(a.codes), len(b.codes)))
    for at in range(0, a.codes.shape[1], EXACT_DIMENSIONS):
        part = slice(at, at + EXACT_DIMENSIONS)
        total += a.codes[:, part].astype(np.float32) @ b.codes[:, part].astype(np.float32).T
    total *= a.scale[:, None]
    total *= b.scale
    off = np.outer(a.error, b.length + b.error) + np.outer(a.length, b.error)
    off += ROUNDING * np.outer(a.length + a.error, b.length + b.error)
    return total, off


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of matching rows, in double precision."""
    return (a.astype(np.float64) * b.astype(np.float64)).sum(axis=1)
