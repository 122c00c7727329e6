"""Align two tokenizations of each text, and count which tokens meet across the corpus.

Tokens of the encoders A and B meet if their byte ranges overlap. Both encoders cut a text before
a space that follows a visible character, so each word is aligned by itself, once for each
buffer of texts, however often it occurs.

The first pass lists the distinct pairs of tokens that meet. They get numbers by a minimal perfect
hash, by which a second pass counts them in dense vectors. A last pass aligns the texts again and
looks the counts up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.hashing import prefix_sums, slice_hashes
from cardwarden.llm.pair_counts import CHUNKS, PerfectHash, chunks, tree_sum
from cardwarden.llm.tokens import byte_encoder, piece_encoder
from cardwarden.plans import storage

#: Bytes of text that are aligned at once. Longer texts are cut between words.
BUFFER = 1 << 21
#: Words remembered by a task, and words encoded together.
WORDS, TOGETHER = 1 << 19, 1 << 10
#: Pairs counted at once: 16 bytes each in every task. Pairs are at most as many as the product of the two
#: vocabularies; if there are more than this, the last two passes run again for the others.
PAIRS = 1 << 22
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups string")


def _ink(data: np.ndarray) -> np.ndarray:
    """Whether a visible character surely ends at each byte: an ASCII one or a letter of two bytes."""
    ends = (data > 0x20) & (data < 0x7F)
    ends[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    return ends


def _segments(text: bytes) -> Iterator[bytes]:
    """``text`` in parts of about ``BUFFER`` bytes at most, cut between words where it has any."""
    at = 0
    while len(text) - at > BUFFER:
        ends = _ink(np.frombuffer(text, np.uint8, BUFFER, at))
        gaps = np.flatnonzero(ends[:-1] & (np.frombuffer(text, np.uint8, BUFFER - 1, at + 1) == 0x20))
        if not len(gaps):
            break
        yield text[at:at + int(gaps[-1]) + 1]
        at += int(gaps[-1]) + 1
    yield text[at:]


@dataclass
class Words:
    """Aligned distinct words. Links are in text order, those of a word together."""

    bad: np.ndarray  # by word: an encoder does not give its bytes back
    sizes: np.ndarray  # by word: numbers of A tokens, B tokens, groups and links
    pairs: np.ndarray  # by link
    word: np.ndarray  # by link
    groups: list[bytes]  # by word

    def __len__(self) -> int:
        return len(self.bad)

    def __add__(self, more: Words) -> Words:
        return Words(np.concatenate((self.bad, more.bad)), np.concatenate((self.sizes, more.sizes)),
                     np.concatenate((self.pairs, more.pairs)),
                     np.concatenate((self.word, more.word + len(self))), self.groups + more.groups)


def _no_words() -> Words:
    return Words(np.zeros(0, bool), np.zeros((0, 4), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), [])


class Aligner:
    """Aligns words by the encoders at two paths, and remembers them until told to forget."""

    def __init__(self, a: str, b: str):
        self.a, self.b = byte_encoder(a), piece_encoder(b)
        self.lengths = [np.array([len(x) for x in e.bytes], np.int64) for e in (self.a, self.b)]
        written = [[b"%d%s" % (i, mark) for i in range(e.size)]
                   for e, last in ((self.a, b"|"), (self.b, b";")) for mark in (b",", last)]
        self.written = [w for part in written for w in part]
        self.written_lengths = np.array([len(w) for w in self.written], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known, self.hashes, self.places = _no_words(), np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _encode(self, words: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray], list[bool]]:
        """Ids by A and B of consecutive words, and which words have none as their bytes change."""
        whole = b"".join(words)
        text = whole.decode()
        ids = self.a.encode(text, special=False).astype(np.int64), self.b.encode(text)
        if all(b"".join(map(e.bytes.__getitem__, i.tolist())) == whole
               for e, i in zip((self.a, self.b), ids, strict=True)):
            return [ids[0]], [ids[1]], [False] * len(words)
        if len(words) == 1:
            return [], [], [True]
        half = len(words) // 2
        left, right = self._encode(words[:half]), self._encode(words[half:])
        return tuple(x + y for x, y in zip(left, right, strict=True))

    def align(self, words: list[bytes], open_ended: np.ndarray) -> Words:
        """Align distinct words. Those that are ``open_ended`` do not end in a visible character, so what
        follows could change their tokens; they are encoded one by one."""
        order = np.argsort(open_ended, kind="stable")
        closed = len(words) - int(open_ended.sum())
        words = [words[i] for i in order]
        parts = [self._encode(words[at:min(at + TOGETHER, closed)]) for at in range(0, closed, TOGETHER)]
        parts += [self._encode([w]) for w in words[closed:]]
        ids = [np.concatenate([np.zeros(0, np.int64), *(x for p in parts for x in p[side])]) for side in (0, 1)]
        bad = np.array([x for p in parts for x in p[2]], bool)
        word_ends = np.cumsum(np.where(bad, 0, [len(w) for w in words]))
        ends = [np.cumsum(n[i]) for n, i in zip(self.lengths, ids, strict=True)]
        marks = np.zeros(word_ends[-1] + 1, np.uint8)
        marks[ends[0]] = 1
        marks[ends[1]] += 2
        cuts = np.flatnonzero(marks)  # between two cuts lies one token of each side: a link
        kind = marks[cuts]
        at = [np.cumsum(kind & side != 0) - (kind & side != 0) for side in (1, 2)]
        word = np.searchsorted(word_ends, cuts)
        of = [word[kind & side != 0] for side in (1, 2)]
        sizes = np.stack([np.bincount(w, minlength=len(words)) for w in (*of, word[kind == 3], word)], axis=1)
        group = np.cumsum(kind == 3) - (kind == 3)
        groups = self._written_groups(ids, [group[kind & side != 0] for side in (1, 2)],
                                      [kind[kind & side != 0] == 3 for side in (1, 2)], of, len(words))
        back = np.argsort(order)
        return Words(bad[back], sizes[back], ids[0][at[0]] * self.b.size + ids[1][at[1]], order[word],
                     [groups[i] for i in back])

    def _written_groups(self, ids, group, last, of, n_words: int) -> list[bytes]:
        """Each word's groups as ``a1,a2|b1;a3|b2,b3``."""
        order = np.argsort(np.concatenate((2 * group[0], 2 * group[1] + 1)), kind="stable")
        token = np.concatenate((ids[0] + last[0] * self.a.size,
                                2 * self.a.size + ids[1] + last[1] * self.b.size))
        text = b"".join(map(self.written.__getitem__, token[order].tolist()))
        sizes = np.bincount(np.concatenate(of), self.written_lengths[token], n_words)
        stops = np.cumsum(sizes.astype(np.int64)).tolist()
        return [text[s:e - 1] if e > s else b"" for s, e in zip([0, *stops[:-1]], stops, strict=True)]

    def keeps(self, text: bytes) -> bool:
        """Whether both encoders give ``text``, which begins with a space, back."""
        return not any(self._encode([text])[2])

    def buffers(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each buffer: the texts in it by number, their words by number among the known ones, and
        where each text begins in these. Texts that an encoder changes are left out."""
        held, rows, size = [], [], 0
        for row, text in enumerate(texts):
            if not text:
                continue
            whole = b" " + text.encode()
            parts = list(_segments(whole))
            if len(parts) > 1 and not all(map(self.keeps, parts)):
                continue
            for part in parts:
                if size and size + len(part) > BUFFER:
                    yield self._buffer(held, rows)
                    held, rows, size = [], [], 0
                held.append(part)
                rows.append(row)
                size += len(part)
        if held:
            yield self._buffer(held, rows)

    def _buffer(self, texts: list[bytes], rows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = b"".join(texts)
        data = np.frombuffer(whole, np.uint8)
        ink = _ink(data)
        begins = np.cumsum([0] + [len(t) for t in texts[:-1]])
        first = np.zeros(len(data), bool)
        first[1:] = ink[:-1] & (data[1:] == 0x20)
        first[begins] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        hashes = slice_hashes(prefix_sums(data), starts, ends)
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero((at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != hashes))
        if len(new):
            fresh, where = np.unique(hashes[new], return_index=True)
            spans = new[where]
            found = [whole[s:e] for s, e in zip(starts[spans].tolist(), ends[spans].tolist(), strict=True)]
            places = np.concatenate((self.places, len(self.known) + np.arange(len(fresh))))
            self.known += self.align(found, ~ink[ends[spans] - 1])
            merged = np.concatenate((self.hashes, fresh))
            order = np.argsort(merged, kind="stable")
            self.hashes, self.places = merged[order], places[order]
            at = np.searchsorted(self.hashes, hashes)
        words = self.places[at]
        begins = np.searchsorted(starts, begins)
        good = ~np.logical_or.reduceat(self.known.bad[words], begins)
        lengths = np.diff(np.append(begins, len(words)))
        words, lengths = words[np.repeat(good, lengths)], lengths[good]
        return np.array(rows)[good], words, np.cumsum(lengths) - lengths


def _links(aligner: Aligner, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of tokens that meet, with how often they do. A pair may come several times."""
    times = np.zeros(0, np.int64)
    for batch in batches:
        for _, words, _ in aligner.buffers(batch.column("text").to_pylist()):
            more = np.bincount(words, minlength=len(aligner.known))
            more[:len(times)] += times
            times = more
            if len(times) > WORDS:
                of_link = times[aligner.known.word]
                yield aligner.known.pairs[of_link > 0], of_link[of_link > 0]
                aligner.forget()
                times = times[:0]
    of_link = times[aligner.known.word]
    yield aligner.known.pairs[of_link > 0], of_link[of_link > 0]


def _distinct_pairs(a: str, b: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, _ in _links(Aligner(a, b), batches):
            yield pa.RecordBatch.from_pydict({"pair": np.unique(pairs)})
    return run


def _count_pairs(a: str, b: str, known) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = known.value
        counts = np.zeros(len(index.keys), np.int64)
        for pairs, times in _links(Aligner(a, b), batches):
            at = index.find(pairs)
            np.add.at(counts, at[at >= 0], times[at >= 0])
        yield chunks(counts, TaskContext.get().partitionId())
    return run


def _measures(known: Words, seen: int, index: PerfectHash, counts: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Six sums for each word after the first ``seen``: its sizes, best links and counts of links."""
    mine = known.word >= seen
    at, word = index.find(known.pairs[mine]), known.word[mine] - seen
    word, at = word[at >= 0], at[at >= 0]
    sums = np.zeros((len(known) - seen, 6), np.int64)
    sums[:, :4] = known.sizes[seen:]
    np.add.at(sums[:, 4], word, best[at])
    np.add.at(sums[:, 5], word, counts[at])
    return sums


def _look_up(a: str, b: str, counted, keep_text: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a, b)
        index, counts, best = counted.value
        of_word = np.zeros((0, 6), np.int64)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sums = np.zeros((len(texts), 6), np.int64)
            groups: list[list[bytes]] = [[] for _ in texts]
            for rows, words, begins in aligner.buffers(texts):
                known, seen = aligner.known, len(of_word)
                if len(known) > seen:
                    of_word = np.concatenate((of_word, _measures(known, seen, index, counts, best)))
                if len(rows):
                    np.add.at(sums, rows, np.add.reduceat(of_word[words], begins))
                said = [known.groups[w] for w in words.tolist()]
                for row, s, e in zip(rows.tolist(), begins, [*begins[1:], len(said)], strict=True):
                    groups[row].append(b";".join(said[s:e]))
                if len(known) > WORDS:
                    aligner.forget()
                    of_word = of_word[:0]
            sums[:, 4] += batch.column("n_best").to_numpy()
            sums[:, 5] += batch.column("count_sum").to_numpy()
            columns = [batch.column("doc_id"), *map(pa.array, sums.T.copy()),
                       pa.array([b";".join(g).decode() for g in groups], pa.string())]
            names = [c.split()[0] for c in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays(columns + [batch.column("text")] * keep_text,
                                             names=names + ["text"] * keep_text)
    return run


def _small_batches(run: Callable) -> Callable:
    """``run`` over batches of few rows, so that what is made of them stays small."""
    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000))
    return over


def align_tokens(documents: DataFrame, a: str, b: str) -> DataFrame:
    """One row for each document: how its tokens by ``a`` and ``b`` meet.

    ``a`` is the path of a byte-level encoder's JSON file, ``b`` that of a sentence-piece model, on every
    machine. Both read the text with a space before it and take special tokens in it for plain
    text. ``groups`` holds the ids between the places where both sides end a token, as
    ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts the pairs of tokens that meet, ``count_sum`` adds up how often each of
    these pairs meets in all documents, and ``n_best`` counts those that no other partner of the same
    ``b`` token beats. Texts that are null, empty or changed by an encoder have zeros and no groups.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = rows.select("text")
    path = storage.scratch_folder(spark, "pairs")
    texts.mapInArrow(_small_batches(_distinct_pairs(a, b)), "pair long").distinct().write.parquet(path)
    pairs = spark.read.schema("pair long").parquet(path)
    of_b = F.col("pair") % piece_encoder(b).size
    parts = pairs.count() // PAIRS + 1
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        some = pairs.where(F.pmod(F.xxhash64(of_b), F.lit(parts)) == part)  # all partners of a token
        index = PerfectHash(some.toArrow()["pair"].to_numpy())
        vectors = texts.mapInArrow(
            _small_batches(_count_pairs(a, b, spark.sparkContext.broadcast(index))), CHUNKS)
        counts = tree_sum(vectors, len(index.keys))
        most = np.zeros(piece_encoder(b).size, np.int64)
        np.maximum.at(most, index.keys % len(most), counts)
        best = counts == most[index.keys % len(most)]
        counted = spark.sparkContext.broadcast((index, counts, best))
        more = part + 1 < parts
        rows = rows.mapInArrow(_small_batches(_look_up(a, b, counted, more)),
                               RESULT + ", text string" * more)
        if more:
            path = storage.scratch_folder(spark, "aligned")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
    return rows
