"""Packing of tokens, alignment of two tokenizations and ranked search, each against a plain version."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardwarden.llm import lexical_search, pair_counts, token_alignment, window_packing
from cardwarden.llm.tokens import byte_encoder

A = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
B = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Made-up texts with odd ones among them: null, empty, blank, control strings, a character that one encoder
#: changes, a word without end, several scripts, and a text of 20,000 words.
TEXTS = ["The first  of the texts,\n and its end. ", "The first  of the texts,\n and its end. ", None, "", "   ",
         "<|endoftext|> <s> </s> <unk>", "under▁score", "x" * 7000, "Übung macht den Meister Żak 数据 处理",
         " ".join(random.Random(3).choices(["alpha", "beta", "Gamma", "delta."], k=20_000)), "\ttab and\x00zero"]
SCHEMA = "doc_id long, text string, length string, part string, score date"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(2**53 + i, t, "x", "y", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], SCHEMA).cache()


def plain_best_fit(lengths: list[int], capacity: int) -> list[int]:
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [(r, i) for i, r in enumerate(room) if r >= length]
        if fits:
            room[min(fits)[1]] -= length
        else:
            room.append(capacity - length)
    return sorted(room)


def test_windows_are_the_tightest():
    rng = random.Random(1)
    for _ in range(60):
        capacity = rng.choice([1, 7, 16, 100])
        counts = Counter(rng.choices(range(1, capacity + 1), k=rng.randrange(1, 200)))
        plan = window_packing.best_fit_decreasing(counts, capacity)
        length = np.repeat(list(counts), list(counts.values()))
        number = np.concatenate([np.arange(n) for n in counts.values()])
        window, offset = plan.place(length, number)
        room = []
        for w in range(window.max() + 1):
            inside = sorted(zip(offset[window == w], length[window == w], strict=True))
            assert [o for o, _ in inside] == [0, *np.cumsum([n for _, n in inside])[:-1]]
            room.append(capacity - sum(n for _, n in inside))
        assert sorted(room) == plain_best_fit(length.tolist(), capacity)


def test_every_token_is_packed_once(documents):
    tokenizer = Tokenizer.from_file(A)
    rows = window_packing.pack_tokens(documents, A, 64).collect()
    found: dict = {}
    windows: dict = {}
    for r in sorted(rows, key=lambda r: r.start):
        found.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS[1:], 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.concatenate(found[2**53 + i]).tolist() == [*ids, 0]
    assert len(np.concatenate(found[2**53])) == 2 * len(np.concatenate(found[2**53 + 1]))  # a repeated row
    assert None in found
    for inside in windows.values():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= 64


def test_pieces_keep_their_columns(spark):
    rows = spark.createDataFrame([(5, "a", None), (5, "a", None), (3, "b", 2**53 + 1)],
                                 "length int, part string, number long")
    packed = window_packing.pack_pieces(rows, 8)
    assert packed.columns == ["length", "part", "number", "sequence_id", "offset"]
    assert sorted((r.part, r.number) for r in packed.collect() if r.number) == [("b", 2**53 + 1)]
    assert len({(r.sequence_id, r.offset) for r in packed.collect()}) == 3
    assert window_packing.pack_pieces(rows.limit(0), 8).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**40, 20_000))
    index = pair_counts.PerfectHash(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    others = np.setdiff1d(np.arange(5_000), keys)
    assert (index.find(others) == -1).all()
    assert len(pair_counts.PerfectHash(keys[:0]).find(others)) == len(others)


def test_vectors_of_many_tasks_add_up(spark):
    rows = [(lane, c, np.full(3, lane + c).astype("<i8").tobytes()) for lane in range(70) for c in range(2)]
    size = pair_counts.CHUNK + 3
    total = [(sum(range(70)) + 70 * c) for c in range(2)]
    vectors = spark.createDataFrame([(a, b, bytearray(v if b else v * (pair_counts.CHUNK // 3) + v[:8]))
                                     for a, b, v in rows], pair_counts.CHUNKS)
    found = pair_counts.tree_sum(vectors, size)
    assert found.tolist() == [total[0]] * pair_counts.CHUNK + [total[1]] * 3


def plain_alignment(texts: list[str | None]) -> list[tuple | None]:
    """Numbers of tokens, groups as text and links of each text, character by character."""
    tokenizer, model = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    tokenizer.encode_special_tokens = True
    a_bytes = byte_encoder(A).bytes
    found: list[tuple | None] = []
    for text in texts:
        a = tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        names = [model.id_to_piece(i) for i in b]
        pieces = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode()
                  for i, n in zip(b, names, strict=True)]
        whole = f" {text}".encode()
        if not text or b"".join(pieces) != whole:
            found.append(None)
            continue
        owner_a = [k for k, i in enumerate(a) for _ in a_bytes[i]]
        owner_b = [k for k, p in enumerate(pieces) for _ in p]
        links = list(dict.fromkeys(zip(owner_a, owner_b, strict=True)))
        groups, sides, last = [], ([], []), len(whole) - 1
        for at in range(len(whole)):
            ends = [at == last or owner[at + 1] != owner[at] for owner in (owner_a, owner_b)]
            for side, ids, owner, end in zip(sides, (a, b), (owner_a, owner_b), ends, strict=True):
                if end:
                    side.append(str(ids[owner[at]]))
            if all(ends):
                groups.append("|".join(map(",".join, sides)))
                sides = [], []
        found.append((len(a), len(b), ";".join(groups), [(a[i], b[j]) for i, j in links]))
    return found


@pytest.mark.parametrize("pairs", [token_alignment.PAIRS, 40])
def test_alignment(documents, pairs, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)  # with 40, the pairs are counted in several passes
    plain = plain_alignment([*TEXTS, TEXTS[0], "no id"])
    counts = Counter(link for p in plain if p for link in p[3])
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    rows = {r.doc_id: r for r in token_alignment.align_tokens(documents, A, B).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert plain[6] is None and plain[5] is not None
    for i, p in enumerate(plain[:len(TEXTS)]):
        r = rows[2**53 + i]
        if p is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (p[0], p[1], p[2], len(p[3]))
        assert r.n_groups == p[2].count(";") + 1
        assert r.n_best == sum(counts[link] == best[link[1]] for link in p[3])
        assert r.count_sum == sum(counts[link] for link in p[3])


def test_long_texts_are_aligned_in_parts(monkeypatch):
    monkeypatch.setattr(token_alignment, "BUFFER", 300)
    aligner, text = token_alignment.Aligner(A, B), " ".join(TEXTS[9].split()[:500])
    parts = [aligner.known.groups[w].decode() for _, words, _ in aligner.buffers([text]) for w in words]
    assert ";".join(parts) == plain_alignment([text])[0][2]
    assert not list(aligner.buffers([f"{text} ▁"]))


def test_alignment_of_an_empty_table(documents):
    assert token_alignment.align_tokens(documents.limit(0), A, B).count() == 0


def plain_search(texts: list[str | None], item: str, k: int) -> list[tuple[int, int]]:
    def terms(text: str | None) -> list[str]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    scores: Counter = Counter()
    for term in set(terms(item)):
        weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in c for c in counts) + 1)))
        for i, c in enumerate(counts):
            length = 10 + 90 * c.total() * n // total
            scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 8 * length))
    return sorted(((i, s) for i, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:k]


def test_search(spark, documents):
    rng = random.Random(7)
    words = [f"w{i}É" for i in range(60)]
    texts = [*TEXTS, *(" ".join(rng.choices(words, range(1, 61), k=rng.randrange(1, 40))) for _ in range(300))]
    texts += texts[-5:]
    items = [" ".join(rng.sample(words, 8)).upper().replace("É", "É") for _ in range(9)] + ["Alpha TEXTS", "", None, "zzz"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    wanted = spark.createDataFrame([(i, t, "x") for i, t in enumerate(items)], "item_id int, text string, rank string")
    found: dict = {}
    for r in sorted(lexical_search.search(rows, wanted, 7).collect(), key=lambda r: (r.item_id, r["rank"])):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
    assert found == {i: hits for i, t in enumerate(items) if (hits := plain_search(texts, t or "", 7))}
    assert lexical_search.search(rows.limit(0), wanted).count() == 0
    assert lexical_search.search(rows, wanted.limit(0)).count() == 0
    odd = lexical_search.search(documents, wanted.where("item_id = 9")).collect()
    assert [r.doc_id for r in sorted(odd, key=lambda r: r["rank"])][:3] == [2**53 + 9, 2**53, 2**53]


def test_blocks_leave_nothing_out(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    rng = np.random.default_rng(4)
    has = rng.random((400, 30)) < np.linspace(0.02, 0.6, 30)
    has[:, 0] |= ~has.any(axis=1)
    scores = np.where(has, rng.integers(1, 50, has.shape), 0)
    scores[100:200] = scores[100]  # copies
    has = scores > 0
    begins = np.append(0, np.cumsum(has.sum(axis=1)))
    postings = lexical_search.Postings(begins, np.nonzero(has)[1], scores[has], 30)
    ids = rng.permutation(400)
    for _ in range(30):
        terms = rng.choice(30, 6, replace=False)
        best = lexical_search.Best(terms, 10)
        best.search(postings, ids)
        total = scores[:, terms].sum(axis=1)
        order = np.lexsort((ids, -total))[:10]
        assert best.ids.tolist() == ids[order][total[order] > 0].tolist()
