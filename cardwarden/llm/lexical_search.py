"""Ranked search by terms: the best documents of a whole corpus for each of many texts.

A term counts by how rare it is and by how often a document has it for its length. All of it is
whole-number arithmetic, so the ranking is the same on every machine.

Tasks index their documents in batches. The documents that have a term, its posting list, are
clustered by similarity into blocks, and each block keeps the highest score of every term in it.
These highest scores bound what any document of the block can reach. A block is left out only
if its bound is below the scores found so far, so nothing that belongs to a result is missed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from cardwarden.plans import storage

#: Texts looked for at once. More are taken in several passes over the documents.
ITEMS = 256
#: Documents indexed together, and documents of a posting list in a block, about.
DOCUMENTS, BLOCK = 4096, 128
#: Numbers that stand for a document when its likeness to others is judged.
SKETCH = 16
#: Bytes of text whose terms are listed at once.
STRETCH = 1 << 22
#: Turns ASCII letters to lower case and all other ASCII characters but digits to spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Stands for a null id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max
VECTORS = "doc_id long, n long, terms array<int>, times array<long>"


def _stretches(text: str) -> Iterator[list[bytes]]:
    letters, at = text.encode().translate(LETTERS), 0
    while at < len(letters):
        end = letters.find(b" ", at + STRETCH)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def term_counts(text: str | None) -> Counter[bytes]:
    """How often ``text`` has each term: runs of ASCII letters, digits and all characters beyond ASCII."""
    return reduce(lambda found, terms: found + Counter(terms), _stretches(text or ""), Counter())


def term_vectors(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, times``: each document's number of terms, and how often it has those of
    ``numbers``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ends, terms, times = [], [0], [], []
            for text in batch.column("text"):
                counts = term_counts(text.as_py())
                n.append(counts.total())
                for term in counts.keys() & numbers.keys():
                    terms.append(numbers[term])
                    times.append(counts[term])
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                names=["doc_id", "n", "terms", "times"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, VECTORS)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


class Postings:
    """The posting lists of a batch of documents, in blocks of similar ones."""

    def __init__(self, begins: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        """Document ``d`` has ``terms`` and their ``scores`` from ``begins[d]`` to ``begins[d + 1]``."""
        self.begins, self.terms, self.scores, self.n_terms = begins, terms, scores, n_terms
        self.lengths = np.diff(begins)
        document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        order = np.argsort(terms, kind="stable")
        self.documents = document[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, terms, scores)
        signs = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (n_terms, SKETCH))
        self.sketches = np.zeros((len(self.lengths), SKETCH), np.float32)
        for i in range(SKETCH):
            self.sketches[:, i] = np.bincount(document, scores * signs[terms, i], len(self.lengths))
        self.sketches /= np.linalg.norm(self.sketches, axis=1, keepdims=True) + 1e-9
        self.made: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents with ``term``, where each of their blocks begins, and each block's highest
        score by term."""
        if term not in self.made:
            documents = self.documents[self.lists[term]:self.lists[term + 1]]
            centres = documents[::BLOCK]
            nearest = np.argmax(self.sketches[documents] @ self.sketches[centres].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            documents, nearest = documents[order], nearest[order]
            place = np.arange(len(nearest)) - np.searchsorted(nearest, nearest)
            first = place % (2 * BLOCK) == 0  # large clusters are cut
            block = np.cumsum(first) - 1
            at = _runs(self.begins[documents], self.lengths[documents])
            summary = np.zeros((block[-1] + 1) * self.n_terms, np.int64)
            np.maximum.at(summary, np.repeat(block, self.lengths[documents]) * self.n_terms + self.terms[at],
                          self.scores[at])
            self.made[term] = documents, np.flatnonzero(first), summary.reshape(-1, self.n_terms)
        return self.made[term]

    def score(self, documents: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The sum of the scores of the ``wanted`` terms in each document."""
        lengths = self.lengths[documents]
        at = _runs(self.begins[documents], lengths)
        return np.add.reduceat(self.scores[at] * wanted[self.terms[at]], np.cumsum(lengths) - lengths)


class Best:
    """The best documents found so far for one text."""

    def __init__(self, terms: np.ndarray, k: int):
        self.terms, self.k = terms, k
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]

    def search(self, postings: Postings, ids: np.ndarray) -> None:
        """Take what belongs here from a batch of documents, whose ids are ``ids``."""
        terms = self.terms[np.argsort(-postings.most[self.terms], kind="stable")]
        # A document that no earlier list has reaches at most the sum of the terms that follow.
        reach = np.cumsum(postings.most[terms][::-1])[::-1]
        wanted = np.zeros(postings.n_terms, bool)
        wanted[terms] = True
        seen = np.zeros(len(ids), bool)
        for i, term in enumerate(terms):
            if reach[i] < self.least:
                break
            documents, begins, summary = postings.blocks(term)
            bounds = summary[:, terms[i:]].sum(axis=1)
            ends = np.append(begins[1:], len(documents))
            order, step = np.argsort(-bounds, kind="stable"), 1
            while len(order := order[bounds[order] >= self.least]):
                some, order, step = order[:step], order[step:], 2 * step
                found = documents[_runs(begins[some], ends[some] - begins[some])]
                found = found[~seen[found]]
                seen[found] = True
                if len(found):
                    self.add(postings.score(found, wanted), ids[found])


def _search(vectors: DataFrame, items: list[tuple[object, np.ndarray]], weights: np.ndarray, n: int,
            total: int, k: int, result: StructType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(terms, k) for _, terms in items]
        for batch in (b.slice(at, DOCUMENTS) for b in batches for at in range(0, b.num_rows, DOCUMENTS)):
            lists = batch.column("terms")
            begins = lists.offsets.to_numpy().astype(np.int64)
            begins -= begins[0]
            terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            if not len(terms):
                continue
            length = 10 + 90 * batch.column("n").to_numpy() * n // total
            scores = weights[terms] * (10**9 * times // (1000 * times + 8 * np.repeat(length, np.diff(begins))))
            postings = Postings(begins, terms, scores, len(weights))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for one in best:
                if len(one.terms):
                    one.search(postings, ids)
        rows = [len(one.ids) for one in best]
        items_found = [item for (item, _), r in zip(items, rows, strict=True) for _ in range(r)]
        ids = np.concatenate([one.ids for one in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(items_found, item_type), pa.array(ids, mask=ids == NO_ID),
             pa.array(np.concatenate([one.scores for one in best]))], names=result.names)

    item_type = to_arrow_type(result[0].dataType)
    return vectors.mapInArrow(run, result)


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that fit each text of ``items`` best.

    Only documents with a score above 0 count, and equal scores rank by ``doc_id``, a null one last.
    Rows of ``items`` with the same id are one text. Documents and items without terms, as null
    and empty texts are, have no result. Repeated documents rank one after another.
    """
    spark = documents.sparkSession
    passes = -(-items.count() // ITEMS)
    result = StructType([StructField("item_id", items.schema["item_id"].dataType),
                         StructField("doc_id", LongType()), StructField("score", LongType())])
    found = spark.createDataFrame([], result)
    for part in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).select("item_id", "text")
        wanted: dict[object, set[bytes]] = {}
        for item in some.toLocalIterator():  # about ITEMS rows
            wanted.setdefault(item.item_id, set()).update(term_counts(item.text))
        numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        path = storage.scratch_folder(spark, "terms")
        term_vectors(documents, numbers).write.parquet(path)
        vectors = spark.read.schema(VECTORS).parquet(path)
        n, total = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n or not numbers:
            continue
        weights = np.zeros(len(numbers), np.int64)
        for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[r["term"]] = math.floor(1000 * math.log((2 * n + 2) / (2 * r["count"] + 1)))
        terms = [(item, np.array(sorted(numbers[t] for t in words), np.int64)) for item, words in wanted.items()]
        found = found.union(_search(vectors, terms, weights, n, total, k, result))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
