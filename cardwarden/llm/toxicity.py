"""Score documents for toxicity by a learnt lexicon that also catches misspelled terms.

The lexicon is learnt from a bounded sample of labelled documents: words, and stems of words, that
toxic documents use far more often than others. It is held as a trie. A word is looked up by running
its Levenshtein automaton along the trie, which gives all terms within one edit at once. Each match
then counts by its surroundings: in quotation marks or after words of reporting it says little.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import hashing
from cardwarden.plans import storage

#: Labelled documents to learn from, at most; those with the lowest hashes of their ids.
TRAINING_DOCUMENTS = 12_000
#: A term must occur in this share of toxic documents; a passage that a few share does not count.
LEAST_SHARE = 0.02
STEM_LENGTHS = (4, 5, 6)
#: Shorter words must match exactly; one edit would turn too many harmless words into terms.
FUZZY_LENGTH = 5
#: How much a match counts when it is misspelled, and when it is quoted.
MISSPELLED, QUOTED = 0.6, 0.2
#: Words on each side of a match that tell a quotation from abuse.
WINDOW = 4
WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
REPORTING = frozenset(("said says called calls quoted quote wrote writes word term phrase reported "
                       "alleged slur insult").split())


class Lexicon:
    """A trie of terms with the share of toxic documents among those that use them.

    ``words`` may hold words that a stem covers, so that their misspellings are caught as well.
    """

    END, STEM = "end", "stem"

    def __init__(self, words: dict[str, float], stems: dict[str, float],
                 lookalikes: set[str] = frozenset()):
        self.lookalikes = lookalikes
        self.trie: dict = {}
        for kind, terms in ((self.END, words), (self.STEM, stems)):
            for term, weight in terms.items():
                node = self.trie
                for char in term:
                    node = node.setdefault(char, {})
                node[kind] = weight
        # one edit leaves the first or the second half of a term as it was
        halves = [(w[:len(w) // 2], w[len(w) // 2:]) for w in words if len(w) >= FUZZY_LENGTH]
        starts = {re.escape(a) for a, _ in halves} | {re.escape(w) for w in (*stems, *words)}
        ends = {re.escape(b) for _, b in halves}
        # for a stem, the second half may have moved by one place and anything may follow
        for stem in stems:
            if len(stem) >= FUZZY_LENGTH:
                half = len(stem) // 2
                starts |= {re.escape(stem[:half]), f".{{{half - 1},{half + 1}}}{re.escape(stem[half:])}"}
        self.candidate = re.compile(
            f"(?:{'|'.join(sorted(starts))})|.*(?:{'|'.join(sorted(ends)) or '(?!)'})$") if starts else None
        self.harmless: set[str] = set()

    def lookup(self, word: str) -> float:
        """The weight of the best term for ``word``: 0 if there is none."""
        if not self.candidate or not self.candidate.match(word):
            return 0.0
        best, node = 0.0, self.trie
        for char in word:
            node = node.get(char)
            if node is None:
                break
            best = max(best, node.get(self.STEM, 0.0))
        else:
            best = max(best, node.get(self.END, 0.0))
        if best or len(word) < FUZZY_LENGTH or word in self.lookalikes:
            return best
        return MISSPELLED * self._walk(self.trie, word, list(range(len(word) + 1)), 0)

    def _walk(self, node: dict, word: str, row: list[int], depth: int) -> float:
        """The best term below ``node`` within one edit; ``row`` is the automaton's state: the edits
        between the path so far and each beginning of ``word``."""
        best = 0.0
        if depth >= FUZZY_LENGTH:  # some beginning of the word is within one edit, or the walk had ended
            best = max(node.get(self.STEM, 0.0), node.get(self.END, 0.0) if row[-1] <= 1 else 0.0)
        for char, child in node.items():
            if len(char) > 1:
                continue
            state = [row[0] + 1]
            for i, own in enumerate(word):
                state.append(min(row[i] + (own != char), row[i + 1] + 1, state[i] + 1))
            if min(state) <= 1:
                best = max(best, self._walk(child, word, state, depth + 1))
        return best

    def score(self, text: str) -> float:
        """The chance that one of the matches in ``text`` is abuse, from 0 to 1."""
        lower = text.lower()
        new = set(WORD.findall(lower)) - self.harmless
        found = {w: weight for w in new if (weight := self.lookup(w))}
        if len(self.harmless) > 200_000:
            self.harmless.clear()
        self.harmless |= new - found.keys()
        if not found:
            return 0.0
        words = list(WORD.finditer(lower))
        clean = 1.0
        for i, m in enumerate(words):
            if m[0] in found:
                near = {w[0] for w in words[max(0, i - WINDOW):i + WINDOW + 1]}
                before = lower[words[max(0, i - WINDOW)].start():m.start()]
                after = lower[m.end():words[min(len(words) - 1, i + WINDOW)].end()]
                quoted = (re.search(r"[\"“„«]\s*[^\"”“»]*$", before) and re.match(r"[^\"“„«]*[\"”“»]", after)
                          or near & REPORTING)
                clean *= 1 - found[m[0]] * (QUOTED if quoted else 1)
        return 1 - clean


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Learn from labelled ``texts`` (``text``, ``toxic``), a bounded table.

    Copies and most near copies count once, or their chance words would look like terms.
    """
    def family(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # near copies mostly share the lowest hash of their shingles
            sets = hashing.shingle_sets([t.encode() for t in batch["text"]], 3)
            yield batch.assign(family=[int(s[0] >> np.uint64(1)) if len(s) else 0 for s in sets])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = set(WORD.findall(text.lower()))
                stems = {w[:n] + "*" for w in words for n in STEM_LENGTHS if len(w) > n}
                seen[toxic].update(words | stems | {""})
            yield pd.DataFrame([(t, n if toxic else 0, 0 if toxic else n)
                                for toxic, terms in seen.items() for t, n in terms.items()],
                               columns=["term", "toxic", "clean"])

    storage.work_root(texts.sparkSession)  # names the checkpoint folder
    counts = (texts.where("text IS NOT NULL AND toxic IN (0, 1)").select("text", F.col("toxic").cast("int"))
              .mapInPandas(family, "text string, toxic int, family long").dropDuplicates(["family"])
              .mapInPandas(count, "term string, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .checkpoint())
    total = counts.where("term = ''").first()
    if not total or not total.toxic:
        return Lexicon({}, {})
    share = total.toxic / (total.toxic + total.clean)
    terms = counts.count()
    # each toxic document has few terms that a fixed share of all toxic ones use, so these are few
    rows = (counts.where(F.col("toxic") > 2 * share * (F.col("toxic") + F.col("clean")))
            .where("term <> '' AND toxic >= 4 AND toxic > 4 * clean")
            .where(F.col("toxic") >= LEAST_SHARE * total.toxic).collect())
    words, stems, used = {}, {}, {}
    for r in rows:
        # how unlikely chance alone is to give this term to toxic documents; with so many terms
        # to choose from, one in as many would pass by chance
        both = r.toxic + r.clean
        surprise = r.toxic * math.log(r.toxic / both / share)
        surprise += r.clean * math.log(r.clean / both / (1 - share)) if r.clean else 0
        if surprise > math.log(terms):
            used[r.term] = r.toxic
            (stems if r.term.endswith("*") else words)[r.term.rstrip("*")] = r.toxic / (both + 1)
    # a stem is worth having if it stands for more than one word, and then stands for them all
    heaviest = Counter()
    for word in words:
        for n in STEM_LENGTHS:
            heaviest[word[:n]] = max(heaviest[word[:n]], used[word])
    stems = {t: w for t, w in stems.items() if used[t + "*"] > 1.5 * heaviest[t]}
    stems = {t: w for t, w in stems.items() if not any(t[:n] in stems for n in STEM_LENGTHS if n < len(t))}
    words = {t: w for t, w in words.items() if not any(t[:n] in stems for n in STEM_LENGTHS)}
    # the words behind each stem, rare ones too, for their misspellings; no more than the training texts have
    covered = (counts.where(F.substring("term", 1, STEM_LENGTHS[0]).isin([t[:STEM_LENGTHS[0]] for t in stems]))
               .where("toxic > 4 * clean AND term NOT LIKE '%*'").collect())
    for r in covered:
        stem = next((r.term[:n] for n in STEM_LENGTHS if r.term[:n] in stems), None)
        if stem and len(r.term) >= FUZZY_LENGTH:
            words[r.term] = stems[stem]
    lexicon = Lexicon(words, stems)

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[t not in words and lexicon.lookup(t) > 0 for t in batch["term"]]]

    # words of harmless documents that merely look like a misspelled term
    known = (counts.where("clean > 0 AND term NOT LIKE '%*'").select("term", "clean")
             .mapInPandas(alike, "term string, clean long").collect())
    return Lexicon(words, stems, {r.term for r in known})


def training_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a bounded number of labelled documents, leaving out every fourth id."""
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(~_held_out("doc_id"))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    # at most TRAINING_DOCUMENTS rows of two numbers
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")


def _held_out(doc_id: str):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_toxicity(documents: DataFrame, lexicon: Lexicon, score: str = "score") -> DataFrame:
    """``documents`` with a column ``score`` from 0 to 1; null, empty and blank texts have 0.

    Only the text decides. All rows and columns are kept, and equal texts score alike.
    """
    names = [f"c{i}" for i in range(len(documents.columns))]
    flat = documents.toDF(*names)
    text = names[documents.columns.index("text")]
    kinds = ", ".join(f"{n} {kind}" for n, (_, kind) in zip(names, documents.dtypes, strict=True))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [lexicon.score(t) if t else 0.0 for t in batch[text].to_pylist()]
            yield batch.append_column("score", pa.array(scores, pa.float64()))

    return flat.mapInArrow(add, f"{kinds}, score double").toDF(*documents.columns, score)


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``."""
    lexicon = learn_lexicon(training_texts(documents, labels))
    return (score_toxicity(documents.select("doc_id", "text"), lexicon)
            .select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
