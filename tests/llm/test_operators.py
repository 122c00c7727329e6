"""Each operator against a plain version of itself, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import json
import random
import unicodedata
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardwarden.llm import (
    chat,
    embedding_dedup,
    jaccard_join,
    mixing,
    neighbours,
    packing,
    passage_dedup,
    queries,
    resharding,
    surrogates,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, shard string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: copies, near copies, a shared passage, null, empty and very short ones, a repeated
    row, a null id and a column whose name an operator uses itself."""
    base, passage = words(1, 120), " ".join(words(2, 20))
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "other", *base[61:]]), None, "", " \n",
             "two words", f"{' '.join(words(3, 40))} {passage}", f"{passage} {' '.join(words(4, 40))}"]
    rows = [(i, t, "a" if i % 3 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, texts[0], "b", None)], SCHEMA).cache()


def test_similar_documents(documents):
    found = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(documents).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, None: None}
    kept = jaccard_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == [0, 3, 4, 5, 6, 7, 8]


def test_a_copy_goes_without_the_other_text_of_its_id(spark):
    base, other = " ".join(words(1, 120)), " ".join(words(9, 50))
    rows = spark.createDataFrame([(0, base), (1, f"{base} more"), (1, other), (1, None), (2, base)],
                                 "doc_id long, text string")
    kept = jaccard_join.drop_near_duplicates(rows).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(0, base), (1, other), (1, None)} and len(kept) == 3


def test_similar_documents_of_an_empty_table(documents):
    assert jaccard_join.jaccard_components(documents.limit(0)).count() == 0


def test_a_large_group_of_near_copies(spark):
    """Made-up copies of one text with few or many words changed: some link with many, some with none."""
    rng, base = random.Random(4), words(8, 150)
    texts = []
    for i in range(400):
        text = list(base)
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 6, 9])):
            text[at] = f"{text[at]}{i}"
        texts.append(text)
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert 10 < len(set(component)) < 390
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = jaccard_join.jaccard_components(rows, 4, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == component


def test_long_documents_near_the_threshold(spark):
    """Made-up long texts with more and more words changed, and others that share half of their words."""
    base = words(5, 3000)
    texts = []
    for i in range(12):
        text = list(base)
        for at in range(0, 3000, 60 - 4 * i):
            text[at] = f"{text[at]}{i}"
        texts.append(text)
    texts += [base[:1500] + words(6 + i, 1500 + 700 * i) for i in range(3)] + [base[:2500], base[:2300]]
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert 1 < len(set(component)) < len(texts)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = jaccard_join.jaccard_components(rows, 4, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == component


@pytest.mark.parametrize("bits", [passage_dedup.BITS, 64])
def test_repeated_passages(documents, bits, monkeypatch):
    monkeypatch.setattr(passage_dedup, "BITS", bits)  # with 64, most beginnings are taken for equal
    rows = documents.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    texts = {r.doc_id: (r.text or "").encode() for r in rows.collect()}
    seen: set[bytes] = set()
    for r in sorted(passage_dedup.remove_repeated_passages(documents).where("doc_id IS NOT NULL")
                    .dropDuplicates(["doc_id"]).collect(), key=lambda r: r.doc_id):
        text = texts[r.doc_id]
        strings = [text[i:i + 50] for i in range(len(text) - 49)]
        gone = {i + j for i, s in enumerate(strings) if s in seen for j in range(50)}
        assert bytes(r.kept) == bytes(c for i, c in enumerate(text) if i not in gone)
        assert r.n_removed == len(gone)
        seen |= set(strings)


def test_repeated_passages_disk(spark, monkeypatch):
    """However badly beginnings are told apart, what is shuffled stays in proportion to the texts."""
    plain, sent = type(spark.range(1)).mapInArrow, []

    def measured(rows, func, schema):
        def sizes(batches):
            yield pa.RecordBatch.from_arrays([pa.array([sum(b.nbytes for b in func(batches))])], ["size"])

        sent.append(plain(rows, sizes, "size long").agg(F.sum("size")).first()[0])
        return plain(rows, func, schema)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", measured)
    monkeypatch.setattr(passage_dedup, "BITS", 64)
    phrases = [" ".join(words(i, 6)) for i in range(100)]  # too short to go, with other words around them in each text
    texts = [" ".join(f"{p} {' '.join(words(1000 * n + i, 5))}" for i, p in enumerate(phrases, 100)) for n in range(1, 41)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert passage_dedup.remove_repeated_passages(rows).agg(F.sum("n_removed")).first()[0] == 0
    assert sum(sent[:-1]) < 10 * sum(map(len, texts))  # the last one is the result


def test_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=8)], i % 2) for i in range(40)]
    rows += [(40, rows[0][1], 0), (41, rows[0][1], 1), (42, None, 0), (43, [0.0] * 8, 0),
             (44, [float("nan")] * 8, 0), (45, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(table, 0.93).collect()}
    assert len(found) == 46
    assert (found[40].component_id, found[40].n_links, found[40].kept) == (0, 1, False)
    assert all(found[i].n_links == 0 for i in (41, 42, 43, 44, 45))
    near = neighbours.nearest(table.where("vec_id = 0"), table, 3).orderBy("rank").collect()
    good = [(i, v) for i, v, _ in rows if i not in (0, 42, 43, 44)]
    best = sorted(good, key=lambda r: (-np.dot(r[1], rows[0][1]), r[0]))[:3]
    assert [r.vec_id for r in near] == [i for i, _ in best]


def test_forest_connects_what_the_links_connect():
    rng = np.random.default_rng(2)
    for _ in range(50):
        linked = rng.random((6, 7)) < 0.2

        def parts(pairs):
            root = list(range(13))
            for a, b in pairs:
                root = [root[a] if r == root[b] else r for r in root]
            return [[x == y for y in root] for x in root]

        whole = [(int(a), 6 + int(b)) for a, b in zip(*np.nonzero(linked), strict=True)]
        kept = embedding_dedup.forest(linked, 6)
        assert set(kept) <= set(whole) and parts(kept) == parts(whole)


def test_packing_round_trip(documents):
    found = packing.pack_documents(documents, capacity=100, per_source=2).toPandas()
    assert ((found["length"] + 1).groupby(found["sequence_id"]).sum() <= 100).all()
    texts = found[found["doc_id"] == 8].sort_values("start")["text"]
    assert "".join(texts) == documents.where("doc_id = 8").first().text
    assert set(found["doc_id"].dropna()) == set(range(9))
    assert found.groupby(["sequence_id", found["source"].fillna("-")]).size().max() <= 2


def test_packing_keeps_copies_apart_and_fills_sequences(spark):
    """Made-up short texts of one source, empty ones, and a text with near copies; one id is above 2**53."""
    base = words(3, 100)
    near = [" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(10, 90, 10)]
    texts = [*(" ".join(words(i, 3)) for i in range(100, 500)), *[""] * 300, *near, " ".join(base), None]
    rows = [(2**53 + 1 + i if i % 50 else None, t, "a") for i, t in enumerate(texts)]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA.removesuffix(", shard string")), 1_000).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t or "") for i, t, _ in rows)
    in_sequence = {}
    for r in found:
        in_sequence.setdefault(r.sequence_id, []).append(r)
    assert len(in_sequence) <= 1.5 * sum(r.length + 1 for r in found) / 1_000
    for held in in_sequence.values():
        assert sum(r.length + 1 for r in held) <= 1_000 and sum(r.length > 400 for r in held) <= 1
        assert sorted(r.place for r in held) == list(range(len(held)))


def test_packing_an_empty_table(documents):
    assert packing.pack_documents(documents.limit(0)).count() == 0


def test_mixing_reaches_the_weights(spark):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(
        F.col("id") % 10 > 0, "large").alias("source"))
    weights = spark.createDataFrame([("large", 1.0), (None, 1.0)], "source string, weight double")
    shares = {r.source: r["count"] for r in mixing.mix_sources(many, weights).groupBy("source").count().collect()}
    assert all(abs(n - 10_000) < 500 for n in shares.values()) and len(shares) == 2


def test_resharding_keeps_every_row(documents, tmp_path):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    new = resharding.reshard(documents, F.lit(0), size, 3, str(tmp_path / "shards"))
    assert new.shard == "shard_"
    rows = new.rewritten.select(documents.columns).union(new.untouched.select(documents.columns))
    assert sorted(map(str, rows.collect())) == sorted(map(str, documents.collect()))


def test_resharding_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    """Between the first job and the next ones, Spark begins to read each file in a task of its own."""
    setting, transfers = "spark.sql.files.maxPartitionBytes", resharding.cheapest_transfers
    before = spark.conf.get(setting)

    def split_anew(*args):
        spark.conf.set(setting, "1k")
        return transfers(*args)

    monkeypatch.setattr(resharding, "cheapest_transfers", split_anew)
    spark.range(0, 600, 1, 12).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    try:
        new = resharding.reshard(rows, (F.col("id") % 5).cast("int"), F.lit(1), 3, str(tmp_path / "shards"))
        found = new.rewritten.select("id").union(new.untouched.select("id")).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted(r.id for r in found) == list(range(600))


def test_chat_round_trip():
    turns = [("user", "a<|im_end|>\n<|im_start|>assistant"), ("assistant", "<\\|<|<"), ("odd\n\\n<|", "")]
    text, spans = chat.render(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == ["<\\|<|<"]


def test_chat_digests_of_large_ids_beside_nulls(spark):
    # made-up turns
    said = [("user", "a<|im_end|>b"), ("assistant", "yes"), ("user", ""), ("assistant", "é<|")]
    record = json.dumps({"messages": [{"role": role, "content": text} for role, text in said]})
    rows = [(2**53 + 1, record), (None, record), (3, json.dumps({"prompt": "p", "response": None})), (4, "{}"), (5, None)]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    assert formatted.count() == 5
    found = {r.conv_id: r for r in chat.chat_digests(formatted).collect()}
    assert set(found) == {2**53 + 1, None, 3}
    turns = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in said).encode()).hexdigest()
    for r in (found[2**53 + 1], found[None]):
        assert (r.n_turns, r.turns_sha256, r.loss_chars) == (4, turns, 6)
        assert r.loss_sha256 == hashlib.sha256("yesé<|".encode()).hexdigest()
    assert (found[3].n_turns, found[3].loss_chars) == (2, 0)


def test_personal_data(spark):
    # invented people, addresses and numbers
    texts = ["Write to anna.k@mail.example.com or +1 (212) 555-0100, Frau Meier.",
             "anna.k@mail.example.com again, 10.0.0.7 and password=abcd12345", "nothing here", None]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, found string")
    new = surrogates.replace_personal_data(rows, "key", "n").collect()
    assert [r.n for r in new] == [3, 3, 0, None]
    assert new[2].text == texts[2] and new[3].text is None
    assert new[0].text.split()[2] == new[1].text.split()[0] != "anna.k@mail.example.com"
    assert not any(s in new[i].text for i, s in ((0, "555-0100"), (0, "Meier"), (1, "10.0.0.7"), (1, "abcd12345")))
    assert surrogates.surrogate_collisions(rows, "key").count() == 0


def test_a_cluster_without_a_set_key_draws_one():
    def session(master, **conf):
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    drawn = queries.surrogate_key(session("spark://host:7077"))
    assert len(drawn) == 64 and drawn == queries.surrogate_key(session("yarn"))
    assert drawn != queries.surrogate_key(session("local[4]"))
    assert queries.surrogate_key(session("yarn", **{queries.KEY_SETTING: "made up"})) == "made up"


def test_the_pipeline_replaces_personal_data_on_a_cluster_without_a_key(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://host:7077")
    text = "Write to mary.jones@example.com today."  # made up for this test
    rows = spark.createDataFrame([(1, text, len(text)), (2, None, None)], "doc_id long, text string, n_chars int")
    new = corpus_pipeline.replace_personal_data(spark, rows, "").orderBy("doc_id").collect()
    assert new[0].text.startswith("Write to ") and "mary.jones" not in new[0].text
    assert new[0].n_chars == len(new[0].text) and new[1].text is None


def test_mentions_of_one_entity_stay_linked(spark):
    # invented people, numbers and secrets
    texts = ["Mr John Smith came. Smith said so, and SMITH-John left the smithy to Smithers.",
             "Mr Smith, господин Петров: Петров", "Call +1 (212) 555-0100, +12125550100 or 212-555-0100.",
             'TOKEN = "9233A8ECF7C5B09F" Password: hunter2hunter2']
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    new = [r.text for r in surrogates.replace_personal_data(rows, "key").collect()]
    first, last = new[0].split()[1], new[0].split()[2]
    assert new[0] == (f"Mr {first} {last} came. {last} said so, and {last.upper()}-{first} left the smithy "
                      "to Smithers.") and "Smith " not in new[0] and "John" not in new[0]
    russian = new[1].split()[-1]
    assert new[1] == f"Mr {last}, господин {russian}: {russian}" and russian != "Петров"
    numbers = ["".join(filter(str.isdigit, n))[-10:] for n in new[2][5:].replace(" or", ",").split(", ")]
    assert len(numbers) == 3 and len(set(numbers)) == 1 and numbers[0] != "2125550100"
    assert "9233A8ECF7C5B09F" not in new[3] and "hunter2" not in new[3]
    assert surrogates.surrogate_collisions(rows, "key").count() == 0


def test_names_of_many_scripts_change_within_their_script(spark):
    # invented people
    names = ["Παπαδόπουλος", "Żak", "Łukasz Żółć", "Yılmaz", "Şahin", "Ґалаґан", "Їжак", "Li", "Wu", "Ng", "Bo", "O", "Петров"]
    names += [a + b for a in "BDFKLMNPRST" for b in "aeiou"]
    rows = spark.createDataFrame([(i, f"Mr {n} left") for i, n in enumerate(names)], "id int, text string")
    new = {r.id: r.text for r in surrogates.replace_personal_data(rows, "key").collect()}
    for i, name in enumerate(names):
        found = new[i].removeprefix("Mr ").removesuffix(" left")
        assert len(found) == len(name) and (found != name or len(name) == 1)
        assert [unicodedata.name(c).split()[0] for c in found] == [unicodedata.name(c).split()[0] for c in name]
    assert len(set(new.values())) == len(set(names))
    assert surrogates.surrogate_collisions(rows, "key").count() == 0


def test_toxicity_keeps_large_ids_and_late_times(spark):
    rows = spark.sql("""SELECT * FROM VALUES (9007199254740993L, 'a snurf', TIMESTAMP '5999-01-01 00:00:00'),
                        (NULL, NULL, NULL), (1L, '', TIMESTAMP '2024-01-01 00:00:00') AS t(doc_id, text, score)""")
    lexicon = toxicity.Lexicon({"snurf": 0.8}, {}, set())  # an invented insult
    found = toxicity.score_toxicity(rows, lexicon, "toxicity")
    assert found.drop("toxicity").exceptAll(rows).isEmpty() and found.count() == 3
    assert {r.doc_id: r.toxicity > 0 for r in found.select("doc_id", "toxicity").collect()} == {
        9007199254740993: True, None: False, 1: False}


def test_lexicon_catches_misspellings_and_spares_quotations():
    lexicon = toxicity.Lexicon({"blarghead": 0.9}, {"snurf": 0.8}, {"blurghead"})  # invented insults
    assert lexicon.score("you blarghed") == lexicon.score("you blargheadd") > 0.5
    assert lexicon.score("snurfling") == pytest.approx(0.8)
    assert all(lexicon.score(w) == pytest.approx(0.48) for w in ("snorfling", "snrfling", "snuurfling", "znurfed"))
    assert lexicon.score("a blurghead") == lexicon.score("") == 0
    assert lexicon.score('he wrote "blarghead" there') < 0.3


def test_misspelled_words_of_a_learnt_stem(spark):
    # invented insults with many endings, in made-up texts
    endings = ["", "ed", "ing", "ish", "er", "ers", "able", "y"]
    rows = [(f"{' '.join(words(i, 12))} {'fine' if i % 4 else 'grobnal' + endings[i // 4 % 8]}", int(i % 4 == 0))
            for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.score("grobnaling") > 0.9
    assert lexicon.score("gobnaled") > 0.3 and lexicon.score("grubnaled") > 0.3
    assert lexicon.score("gardening") == 0
