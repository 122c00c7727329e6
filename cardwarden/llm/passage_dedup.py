"""Remove passages that an earlier document has already: every byte of a repeated 50-byte string.

A suffix array of the whole corpus would take a tuple of 13 bytes or more for each byte of text. Here
only sampled suffixes are compared: in each run of 27 places the one whose next 24 bytes have the lowest
hash. The sample depends on the text alone, so equal 50-byte strings have the same sampled suffix at
the same place, and results for all others are induced from it.

1. Around each sampled suffix lies all text that any of its 50-byte strings can cover. Spark brings the
   samples with the same first 24 bytes together. The first document with the same surroundings owns them,
   and in all others that text is repeated.
2. Owners whose first 24 bytes also stand in another owner's surroundings, as at the ends of a passage, are
   compared once more by each of their 50-byte strings.
3. Each text meets what was found for it, and is cut.

Samples travel in packed records, many to a row, so the disk that a shuffle takes grows with the text
and no faster. One group of them holds a bounded share of the text, unless a single string is that common.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import hashing, shuffles
from cardwarden.plans import storage

#: Bytes of a string that counts as repeated, and of the beginning of a suffix that is sampled by.
LENGTH, HEAD = 50, 24
PLACES = LENGTH - HEAD + 1
SIDE = PLACES - 1
#: Beginnings are told apart by their hash modulo this. Those that share it cost time, and change no result.
BITS = 1 << 32
#: Bytes of text whose samples make one group, and the least number of groups.
GROUP_BYTES, GROUPS = 1 << 25, 64
#: Bytes of records that a task gathers before it deals them out.
GATHERED = 1 << 25
#: In place of the repeated strings of a suffix: all of them are, or it is not known yet.
WHOLE, UNKNOWN = -1, 0

_SAMPLE = np.dtype([("doc", "i8"), ("around", "u8"), ("head", "u4")])
_SURROUNDINGS = np.dtype([("doc", "i8"), ("around", "u8"), ("head", "u8"), ("n_before", "u1"), ("n_after", "u1"),
                          ("before", "u1", SIDE), ("after", "u1", SIDE)])
_FOUND = "doc_id long, around long, strings int"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each run of ``width`` values."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    return np.minimum(out[:len(values) - width + 1], out[width - span:])


class _Sampled:
    """Sampled suffixes of a buffer of texts, with a hash of the text around each."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts) + b"\0" * LENGTH, np.uint8)
        size = np.array([len(t) for t in texts])
        self.ends = ends = np.cumsum(size)
        sums = hashing.prefix_sums(self.data)
        heads = hashing.window_hashes(sums, HEAD)
        ranked = heads & np.uint64(0xFFFFFFFF00000000) | np.arange(len(heads), dtype=np.uint64)
        first = (_lowest(ranked, PLACES) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        offset = np.arange(ends[-1]) - np.repeat(ends - size, size)
        stands = first[np.flatnonzero(offset + LENGTH <= np.repeat(size, size))]
        new = np.ones(len(stands), bool)
        new[1:] = stands[1:] != stands[:-1]
        self.places = stands[new]                    # where sampled suffixes begin
        self.heads = heads[self.places]
        self.text = np.searchsorted(ends, self.places, side="right")
        self.begin = (ends - size)[self.text]        # of the text that each is in
        self.start = np.maximum(self.places - SIDE, self.begin)
        self.end = np.minimum(self.places + LENGTH, ends[self.text])
        before = (self.places - self.start + 1).astype(np.uint64) * np.uint64(hashing.PLACES)
        self.around = hashing.mix(hashing.slice_hashes(sums, self.start, self.end) + before)

    def within_text(self) -> np.ndarray:
        """Hashes of the surroundings that differ from text to text."""
        return _in_text(self.around, self.text)

    def once(self) -> np.ndarray:
        """Where each kind of surroundings stands first in its text."""
        return np.unique(self.within_text(), return_index=True)[1]


def _in_text(around: np.ndarray, text: np.ndarray) -> np.ndarray:
    return hashing.mix(around + text.astype(np.uint64) * np.uint64(hashing.PLACES))


def _samples(batch: pa.RecordBatch) -> Iterator[tuple[int, int, _Sampled]]:
    """For each buffer of texts: its first row, its number of rows, and its samples."""
    texts = [b"" if t is None else t for t in batch["text"].cast(pa.binary()).to_pylist()]
    for first, some in hashing.buffers(texts):
        if sum(map(len, some)):
            yield first, len(some), _Sampled(some)


def _dealt(found: Iterable[tuple[np.ndarray, np.ndarray]], groups: int) -> Iterator[pa.RecordBatch]:
    """Records in one row for each group, ``part, records``. ``found`` has the hash that each is dealt by."""
    def deal() -> pa.RecordBatch:
        part = np.concatenate([hashes for hashes, _ in waiting]) >> np.uint64(32)
        part = (part % np.uint64(groups)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        part, records = part[order], np.concatenate([some for _, some in waiting])[order]
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        return pa.RecordBatch.from_arrays(
            [pa.array(part[edges[:-1]]), pa.array([_packed(records[a:b]) for a, b in zip(edges[:-1], edges[1:])],
                                                  pa.binary())], ["part", "records"])

    waiting, size = [], 0
    for hashes, some in found:
        waiting.append((hashes, some))
        size += some.nbytes
        if size >= GATHERED:
            yield deal()
            waiting, size = [], 0
    if size:
        yield deal()


def _packed(records: np.ndarray) -> bytes:
    """The first bytes of all records, then the second ones and so on, which compresses better."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _unpacked(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """All records of a group, by document."""
    parts = [np.frombuffer(p.as_buffer(), np.uint8).reshape(dtype.itemsize, -1).T for p in table["records"]]
    records = np.ascontiguousarray(np.concatenate(parts)).view(dtype)[:, 0]
    return records[np.argsort(records["doc"], kind="stable")]


def _later(doc: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same key. ``doc`` is in order."""
    _, first, same = np.unique(keys, return_index=True, return_inverse=True)
    return doc > doc[first[same]]


def _found(records: np.ndarray, strings: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": records["doc"], "around": np.ascontiguousarray(records["around"]).view(np.int64),
                     "strings": strings.astype(np.int32)})


def find_owners(documents: DataFrame, groups: int) -> DataFrame:
    """``doc_id, around, strings`` for surroundings that an earlier document has (``WHOLE``), and for those
    whose strings must be compared (``UNKNOWN``)."""
    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in hashing.slices(batches):
                ids = batch["doc_id"].to_numpy()
                for first, _, found in _samples(batch):
                    once = found.once()
                    out = np.empty(len(once), _SAMPLE)
                    out["doc"], out["around"] = ids[found.text[once] + first], found.around[once]
                    out["head"] = found.heads[once] % np.uint64(BITS)
                    yield found.heads[once], out

        return _dealt(records(), groups)

    def judge(table: pa.Table) -> pa.Table:
        records = _unpacked(table, _SAMPLE)
        copied = _later(records["doc"], records["around"])
        owners = np.flatnonzero(~copied)
        _, head = np.unique(records["head"][owners], return_inverse=True)
        several = np.zeros(len(owners) + 1, bool)
        several[head[_later(records["doc"][owners], head)]] = True
        compared = owners[several[head]]
        strings = np.concatenate((np.full(copied.sum(), WHOLE), np.full(len(compared), UNKNOWN)))
        return _found(np.concatenate((records[copied], records[compared])), strings)

    return (documents.select("doc_id", "text").mapInArrow(samples, "part int, records binary")
            .groupBy("part").applyInArrow(judge, _FOUND))


def _with_found(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Each text with the lists of what was found for it. The plan is the same at every size."""
    lists = found.groupBy("doc_id").agg(F.collect_list("around").alias("around"),
                                        F.collect_list("strings").alias("strings"))
    return documents.join(lists.hint("merge"), "doc_id", how).select("doc_id", "text", "around", "strings")


def _strings_of(found: _Sampled, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The samples that the lists of ``rows`` name, and what these say about each."""
    count = rows["around"].value_lengths().fill_null(0).to_numpy()
    named = _in_text(rows["around"].flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(count)), count))
    if not len(named):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    order, own = np.argsort(named), found.within_text()
    at = order[np.minimum(np.searchsorted(named, own, sorter=order), len(named) - 1)]
    some = np.flatnonzero(named[at] == own)
    return some, rows["strings"].flatten().to_numpy()[at[some]]


def compare_strings(documents: DataFrame, unknown: DataFrame, groups: int) -> DataFrame:
    """``doc_id, around, strings`` for the ``unknown`` surroundings with a string that an earlier document
    has. Bit ``n`` of ``strings`` stands for the one that begins ``n`` bytes before the sampled suffix."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for batch in hashing.slices(batches):
                ids, side = batch["doc_id"].to_numpy(), np.arange(SIDE)
                for first, count, found in _samples(batch):
                    some = np.intersect1d(_strings_of(found, batch.slice(first, count))[0], found.once())
                    places, out = found.places[some], np.empty(len(some), _SURROUNDINGS)
                    out["doc"], out["around"] = ids[found.text[some] + first], found.around[some]
                    out["head"] = found.heads[some]
                    out["n_before"], out["n_after"] = places - found.start[some], found.end[some] - places - HEAD
                    out["before"] = found.data[places[:, None] - 1 - side]
                    out["after"] = found.data[places[:, None] + HEAD + side]
                    yield found.heads[some], out

        return _dealt(records(), groups)

    def compare(table: pa.Table) -> pa.Table:
        records = _unpacked(table, _SURROUNDINGS)
        strings, powers = np.zeros(len(records), np.int32), hashing.powers(hashing.BASE, PLACES)

        def term(side: str, n: int) -> np.ndarray:
            return (records[side][:, n].astype(np.uint64) + np.uint64(1)) * powers[n]

        before, after = np.zeros(len(records), np.uint64), sum(term("after", n) for n in range(SIDE))
        for n in range(PLACES):  # bytes before the sampled suffix; the string ends SIDE - n bytes after its beginning
            fits = np.flatnonzero((records["n_before"] >= n) & (records["n_after"] >= SIDE - n))
            keys = hashing.mix(hashing.mix(records["head"] + before) + after)[fits]
            strings[fits] |= _later(records["doc"][fits], keys).astype(np.int32) << n
            if n < SIDE:
                before, after = before + term("before", n), after - term("after", SIDE - 1 - n)
        return _found(records[strings != 0], strings[strings != 0])

    return (_with_found(documents, unknown, "inner").mapInArrow(surroundings, "part int, records binary")
            .groupBy("part").applyInArrow(compare, _FOUND))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``documents``.

    From the UTF-8 bytes of ``text``, each byte goes that lies in a 50-byte string which also begins in
    a document with a smaller ``doc_id``. ``kept`` is what is left, as bytes, since a cut may fall
    inside a character; ``n_spans`` counts the unbroken runs removed. Null texts count as empty.
    Rows without a ``doc_id`` are left whole and take nothing from others. Rows that repeat a
    ``doc_id`` take nothing from each other.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    named = rows.where("doc_id IS NOT NULL")

    def written(found: DataFrame, purpose: str) -> DataFrame:
        path = storage.scratch_folder(spark, purpose)
        found.write.parquet(path)
        return spark.read.schema(_FOUND).parquet(path)

    with shuffles.freed(spark):
        size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        groups = max(GROUPS, -(-size // GROUP_BYTES))
        owners = written(find_owners(named, groups), "owners")
        compared = written(compare_strings(named, owners.where(F.col("strings") == UNKNOWN), groups), "strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            texts = [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            gone = [np.zeros(len(t), bool) for t in texts]
            for first, count, found in _samples(batch):
                some, strings = _strings_of(found, batch.slice(first, count))
                whole = some[strings == WHOLE]
                starts, ends = [found.start[whole]], [found.end[whole]]
                for n in range(PLACES):
                    part = some[(strings != WHOLE) & (strings >> n & 1 == 1)]
                    starts.append(found.places[part] - n)
                    ends.append(found.places[part] - n + LENGTH)
                size = len(found.data)
                covered = np.cumsum(np.bincount(np.concatenate(starts), minlength=size)
                                    - np.bincount(np.concatenate(ends), minlength=size)) > 0
                gone[first:first + count] = np.split(covered[:found.ends[-1]], found.ends[:-1])
            out = []
            for text, away in zip(texts, gone, strict=True):
                kept = np.frombuffer(text, np.uint8)[~away].tobytes()
                spans = np.count_nonzero(away & ~np.concatenate(([False], away[:-1])))
                out.append((len(text), len(text) - len(kept), spans, kept))
            sizes = [pa.array([o[i] for o in out], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *sizes, pa.array([o[3] for o in out], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (_with_found(rows, owners.where(F.col("strings") != UNKNOWN).union(compared), "left")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
