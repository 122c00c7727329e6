"""Counts of whole-number keys in dense vectors, indexed by a minimal perfect hash.

The hash gives each of ``n`` known keys a number of its own from 0 to ``n - 1``. Tasks then count into
plain vectors of ``n`` numbers, and vectors are added up in a tree. The key is kept beside each
number, since the hash also gives numbers to keys that it does not know.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.hashing import PLACES, mix
from cardwarden.plans import storage

#: Numbers of a vector that travel in one row, and vectors that one task adds up.
CHUNK, FAN = 1 << 16, 32


class PerfectHash:
    """Levels of bits. A key belongs to the first level where no other key left falls on its bit; its
    number is that of the bits set before."""

    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct."""
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, before = keys.astype(np.int64), 0
        while len(left):
            words = len(left) // 32 + 1
            bit = self._bit(left, len(self.levels), words)
            alone = np.bincount(bit, minlength=64 * words)[bit] == 1
            bits = np.zeros(64 * words, np.uint8)
            bits[bit[alone]] = 1
            packed = np.packbits(bits, bitorder="little").view("<u8")
            held = np.cumsum(np.bitwise_count(packed), dtype=np.int64)
            self.levels.append((packed, before + held - np.bitwise_count(packed)))
            before += int(held[-1])
            left = left[~alone]
        self.keys = np.empty(before, np.int64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _bit(keys: np.ndarray, level: int, words: int) -> np.ndarray:
        salted = keys.view(np.uint64) * np.uint64(PLACES) + np.uint64(level + 1)
        return (mix(salted) % np.uint64(64 * words)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (packed, before) in enumerate(self.levels):
            bit = self._bit(keys[left], level, len(packed))
            word, place = packed[bit >> 6], (bit & 63).astype(np.uint64)
            here = (word >> place & np.uint64(1)).astype(bool)
            below = word & ((np.uint64(1) << place) - np.uint64(1))
            found[left[here]] = (before[bit >> 6] + np.bitwise_count(below))[here]
            left = left[~here]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for those that it does not know."""
        found = self._numbers(keys)
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


def chunks(counts: np.ndarray, task: int) -> pa.RecordBatch:
    """``lane, chunk, counts``: a task's vector in rows of bounded size."""
    parts = [counts[at:at + CHUNK].astype("<i8").tobytes() for at in range(0, len(counts), CHUNK)]
    return pa.RecordBatch.from_pydict({
        "lane": pa.array([task] * len(parts), pa.int32()),
        "chunk": pa.array(range(len(parts)), pa.int32()), "counts": pa.array(parts, pa.binary())})


CHUNKS = "lane int, chunk int, counts binary"


def _add(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(c.as_py(), "<i8") for c in rows["counts"]], axis=0)
    return rows.slice(0, 1).set_column(2, "counts", pa.array([total.astype("<i8").tobytes()], pa.binary()))


def tree_sum(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' vectors of ``size`` numbers, given as rows of ``chunks``.

    Each task adds up at most ``FAN`` vectors at a time, however many there are.
    """
    spark = vectors.sparkSession
    path = storage.scratch_folder(spark, "vectors")
    vectors.write.parquet(path)
    rows = spark.read.schema(CHUNKS).parquet(path)
    lanes = (rows.agg(F.max("lane")).first()[0] or 0) + 1
    while lanes > 1:
        lanes = -(-lanes // FAN)
        rows = (rows.withColumn("lane", (F.col("lane") % lanes).cast("int"))
                .groupBy("chunk", "lane").applyInArrow(_add, CHUNKS))
    total = np.zeros(size, np.int64)
    for r in rows.collect():  # size / CHUNK rows
        total[r.chunk * CHUNK:(r.chunk + 1) * CHUNK] = np.frombuffer(r.counts, "<i8")
    return total
