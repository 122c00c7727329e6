"""Pack the tokens of documents into windows of a fixed length, with little padding.

Documents longer than a window are cut into full windows and a rest. The pieces then go, longest
first, to the open window with the least room that still holds them (best-fit decreasing). Pieces
of one length are alike, so the plan needs only how many there are of each: at most one number
for each length. The plan names, for every run of equal pieces, the windows they go to, and
each task looks its own pieces up. No piece moves between executors to be placed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cardwarden.llm.columns import free_name
from cardwarden.llm.hashing import slices
from cardwarden.llm.tokens import byte_encoder
from cardwarden.plans import storage

#: Ends every document.
END = 0
PIECES = "doc_id long, start long, length int, doc_tokens long, ids binary"


class OpenWindows:
    """Windows that still have room, by how much. A segment tree over the amounts of room finds the
    least one that is enough in as many steps as it has levels."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        at = self.leaves + room
        self.filled[at] = bool(self.ranges[room])
        while at > 1:
            at //= 2
            self.filled[at] = self.filled[2 * at] or self.filled[2 * at + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` windows from number ``first`` on have ``room`` left."""
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take(self, room: int) -> tuple[int, int]:
        found = self.ranges[room].pop()
        self._mark(room)
        return found

    def tightest(self, length: int) -> int | None:
        """The least room of an open window that holds ``length``."""
        at = self.leaves + length
        while not self.filled[at]:
            while at & 1:  # a right child: what lies to its right hangs further up
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.filled[2 * at] else 2 * at + 1
        return at - self.leaves


@dataclass(frozen=True)
class Plan:
    """Runs of equal pieces: those of ``length`` from number ``piece`` on fill the windows from
    ``window`` on, ``each`` to a window, the first at ``offset``."""

    length: np.ndarray
    piece: np.ndarray
    each: np.ndarray
    window: np.ndarray
    offset: np.ndarray

    def place(self, length: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and offset of the pieces with these lengths and numbers among their equals."""
        at = np.zeros(len(length), np.int64)
        for size in np.unique(length):
            mine = length == size
            low, high = np.searchsorted(self.length, [size, size + 1])
            at[mine] = low + np.searchsorted(self.piece[low:high], piece[mine], "right") - 1
        step = piece - self.piece[at]
        return (self.window[at] + step // self.each[at],
                self.offset[at] + step % self.each[at] * length)


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> Plan:
    """Where ``counts[length]`` pieces of each length go, longest first.

    After a piece has gone to the tightest window, that window is the tightest one for the next
    equal piece too, as long as it holds it. So windows with equal room take equal pieces alike.
    """
    opened, new, runs = OpenWindows(capacity), 0, []
    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            room = opened.tightest(length)
            if room is None:
                room, wanted = capacity, -(-(count - done) // (capacity // length))
                first, windows = new, wanted
                new += wanted
            else:
                first, windows = opened.take(room)
            each = room // length
            used = min(windows, (count - done) // each)
            if not used:  # too few are left to fill one window
                each, used = count - done, 1
            runs.append((length, done, each, first, capacity - room))
            opened.add(room - each * length, first, used)
            opened.add(room, first + used, windows - used)
            done += each * used
    runs.sort()
    return Plan(*np.array(runs, np.int64).reshape(-1, 5).T)


def token_pieces(documents: DataFrame, encoder: str, capacity: int = 1024) -> DataFrame:
    """``doc_id, start, length, doc_tokens, ids``: every document's tokens in pieces of up to
    ``capacity``, the last of them an end mark. ``ids`` holds four bytes for each, lowest first.

    ``encoder`` is the path of a byte-level encoder's JSON file on every machine. Special tokens
    written in a text count as such. A null text is an empty one: one piece with the end mark.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(encoder).encode
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            ids = [np.append(encode(t or ""), np.uint32(END)) for t in texts]
            total = np.array([len(i) for i in ids], np.int64)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, total[row] - start)
            parts = [ids[r][s:s + n].astype("<u4").tobytes()
                     for r, s, n in zip(row.tolist(), start.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length, pa.int32()),
                 pa.array(total[row]), pa.array(parts, pa.binary())],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces``, whatever its columns, with the ``sequence_id`` and ``offset`` of each row.

    The column ``length`` says how long a piece is, from 1 to ``capacity``. Pieces of a sequence
    follow each other without gaps from offset 0 on. Equal rows get places of their own.
    """
    part, number = free_name(pieces, "part"), free_name(pieces, "number")

    def count_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            length = batch.column("length").to_numpy()
            if len(length) and not 1 <= length.min() <= length.max() <= capacity:
                raise ValueError(f"a piece is not 1 to {capacity} long")
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(nth + seen[length])],
                names=[*batch.schema.names, part, number])
            seen += counts

    spark, schema = pieces.sparkSession, pieces.schema
    written = storage.scratch_folder(spark, "pieces")
    numbered = StructType([*schema, StructField(part, IntegerType()), StructField(number, LongType())])
    pieces.mapInArrow(count_off, numbered).write.parquet(written)  # keeps the numbers as they are
    rows = spark.read.schema(numbered).parquet(written)
    held = rows.groupBy("length", part).agg(F.count("*").alias("held"))
    plan = best_fit_decreasing({r.length: r.held for r in held.groupBy("length").agg(
        F.sum("held").alias("held")).collect()}, capacity)  # at most one row for each length
    before = free_name(pieces, "before")
    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("length", part, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias(before))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = plan.place(batch.column("length").to_numpy().astype(np.int64),
                               batch.column(number).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in schema.names), *map(pa.array, where)],
                names=[*schema.names, "sequence_id", "offset"])

    placed = StructType([*schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (rows.join(starts, ["length", part]).withColumn(number, F.col(number) + F.col(before))
            .select(*schema.names, number).mapInArrow(place, placed))


def pack_tokens(documents: DataFrame, encoder: str, capacity: int = 1024) -> DataFrame:
    """All documents' tokens in sequences of at most ``capacity``: the pieces of ``token_pieces`` with
    the places that ``pack_pieces`` gives them."""
    return pack_pieces(token_pieces(documents, encoder, capacity), capacity)
