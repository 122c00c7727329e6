"""Pack documents into sequences of a fixed length.

Documents are dealt at random into groups of about ``GROUP`` rows, which are packed side by side.
Within a group the longest come first, and each goes to the sequence with the least room that still
holds it, unless that one has a copy or near copy of the same text or enough of the same source. Then
the search goes on to the next one up, until one fits or a new sequence is begun.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import hashing

#: Documents packed together. The last, half-empty sequences of a group are under 1 % of them.
GROUP = 2_000
#: Sequences that a group may begin for the sake of its sources, for each that its characters fill.
SPREAD = 1.25
#: Near copies agree on the lowest shingle hashes of one of ``BANDS`` bands, which have ``ROWS`` each. At a
#: similarity of 0.8 they miss each other with a chance of under 0.001.
BANDS, ROWS = 10, 3
SHINGLE_WORDS = 5
NONE = np.uint64(2**64 - 1)


def near_copies(texts: list[bytes]) -> list[int]:
    """For each text a number that it shares with its copies and near copies; -1 if it has none.

    Texts without words have none, however many there are.
    """
    root = list(range(len(texts)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    first: dict[tuple[int, bytes], int] = {}
    for i, shingles in enumerate(hashing.shingle_sets(texts, SHINGLE_WORDS)):
        if not len(shingles):
            continue
        lowest = np.full(BANDS * ROWS, NONE, np.uint64)
        np.minimum.at(lowest, (shingles % np.uint64(BANDS * ROWS)).astype(np.int64), shingles)
        for band, values in enumerate(lowest.reshape(BANDS, ROWS)):
            if values.min() < NONE:  # short texts leave bands empty
                root[top(i)] = top(first.setdefault((band, values.tobytes()), i))
    tops = [top(i) for i in range(len(texts))]
    sizes = np.bincount(tops, minlength=len(texts))
    names = {t: n for n, t in enumerate(np.flatnonzero(sizes > 1).tolist())}
    return [names.get(t, -1) for t in tops]


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int,
             per_source: int) -> list[int]:
    """The bin of each item, longest items first, none longer than ``capacity``.

    ``sources`` and ``clusters`` are small whole numbers. A bin keeps one bitmap of the clusters in
    it (a cluster below 0 has no copies) and ``per_source`` bitmaps of sources: one of those that it
    has once, one of those that it has twice, and so on. Sources no longer count once there are
    ``SPREAD`` times as many bins as the items fill, or short items of few sources would leave most empty.
    """
    enough = math.ceil(SPREAD * sum(lengths) / capacity)
    placed, room = [], []  # room: (what is left, bin), in order
    copies: list[int] = []
    held: list[list[int]] = []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        from_source, same = 1 << source, 1 << cluster if cluster >= 0 else 0
        full = from_source if len(copies) < enough else 0
        at = bisect_left(room, (length, -1))
        while at < len(room) and (copies[room[at][1]] & same or held[room[at][1]][-1] & full):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(copies)
            copies.append(0)
            held.append([0] * per_source)
        copies[chosen] |= same
        layer = next((i for i, bits in enumerate(held[chosen]) if not bits & from_source), -1)
        held[chosen][layer] |= from_source
        if left > length:
            insort(room, (left - length, chosen))
        placed.append(chosen)
    return placed


def _pack(group: pa.Table, capacity: int, per_source: int) -> pa.Table:
    texts = [t or "" for t in group["text"].to_pylist()]
    ids, sources = group["doc_id"].to_pylist(), group["source"].to_pylist()
    clusters = near_copies([t.encode() for t in texts])
    # a long text shares no sequence with its own pieces
    clusters = [len(texts) + row if c < 0 and len(texts[row]) >= capacity else c for row, c in enumerate(clusters)]
    numbers = {c: n for n, c in enumerate(sorted(set(clusters) - {-1}))} | {-1: -1}
    kinds = {s: n for n, s in enumerate(dict.fromkeys(sources))}
    pieces = [(row, start, min(capacity - 1, len(text) - start)) for row, text in enumerate(texts)
              for start in range(0, max(len(text), 1), capacity - 1)]
    pieces.sort(key=lambda p: (-p[2], ids[p[0]] is None, ids[p[0]] or 0, p[1], texts[p[0]]))
    bins = best_fit([n + 1 for _, _, n in pieces], [kinds[sources[row]] for row, _, _ in pieces],
                    [numbers[clusters[row]] for row, _, _ in pieces], capacity, per_source)
    held, places = [0] * len(pieces), []
    for chosen in bins:
        places.append(held[chosen])
        held[chosen] += 1
    first = group["packing_group"][0].as_py() << 32
    rows = pa.array([row for row, _, _ in pieces], pa.int64())
    columns = {
        "sequence_id": pa.array([first + b for b in bins], pa.int64()), "place": pa.array(places, pa.int64()),
        "doc_id": group["doc_id"].take(rows), "source": group["source"].take(rows),
        "start": pa.array([start for _, start, _ in pieces], pa.int64()),
        "length": pa.array([n for _, _, n in pieces], pa.int64()),
        "text": pa.array([texts[row][start:start + n] for row, start, n in pieces], pa.string())}
    return pa.table(columns)


def pack_documents(documents: DataFrame, capacity: int = 8_192, per_source: int = 4) -> DataFrame:
    """``sequence_id, place, doc_id, source, start, length, text``: every piece of every text.

    A sequence holds at most ``capacity`` characters, counting one end mark after each piece. Longer
    texts are cut into full pieces and a rest, which begins at character ``start``. No sequence
    holds two pieces of one text, of equal texts or of near copies, but for texts without words. It
    holds at most ``per_source`` pieces of one source, unless a quarter more sequences would not do for
    that. Null texts are packed as empty ones; a null source is a source of its own; other columns are
    left out.
    """
    if capacity < 2 or per_source < 1:
        raise ValueError("a sequence needs room for a character and a source")
    groups = max(1, math.ceil(documents.count() / GROUP))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "text")
    dealt = rows.withColumn("packing_group", F.pmod(
        F.xxhash64("doc_id", "text", F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(
        lambda group: _pack(group, capacity, per_source),
        "sequence_id long, place long, doc_id long, source string, start long, length long, text string")
