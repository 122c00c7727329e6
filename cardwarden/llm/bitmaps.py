"""Maps of bits that tell which hashes may occur more than once.

A map has a fixed size, so every task can have it however large the table is. A fuller map lets more
values pass that nothing else meets; it never leaves out a value that is marked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25
_LOW = (1 << 40) - 1  # enough of a hash to count by, and shorter in a shuffle


def mark(values: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """A map with the values of ``column`` (whole numbers) marked."""
    bit = F.col(column).bitwiseAND(_LOW) % bits
    words = (values.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 AS int))")).alias("bits"))
             .toArrow())  # at most bits / 64 rows
    found = np.zeros(bits // 64, np.uint64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def repeated(values: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """A map with the values marked that ``column`` has in two or more rows."""
    low = values.select(F.col(column).bitwiseAND(_LOW).alias("low"))
    return mark(low.groupBy("low").count().where("`count` > 1"), "low", bits)


def marked(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` (64-bit hashes) is marked."""
    bit = (values.astype(np.int64, copy=False) & _LOW) % (64 * len(found))
    return (found[bit >> 6] >> (bit & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
