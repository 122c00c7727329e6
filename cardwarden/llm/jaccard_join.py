"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Two unrelated documents share no shingle and lie at distance 1 from each other, so documents make
poor pivots for the whole collection. The join therefore places its pivots in two levels.

1. Every single shingle is a pivot. A document lies nearest to the shingles that it holds, and
   a fixed order (rare ones first) breaks the ties. At similarity ``s`` a document differs from a
   linked one by at most ``(1 - s) * n`` of its ``n`` shingles, so it is copied into the regions
   of its first ``(1 - s) * n + 1`` shingles, and any two linked documents meet in one.
2. Inside a region one document is the pivot, another one in each region and in each of ``ROUNDS``
   rounds. All others are compared with the nearest of their pivots, and linked ones fall into one
   component. So a large group of near copies grows together in steps that cost one row for each
   document and region. Only documents of different components then join each other, within
   windows that the triangle inequality sets on their sizes, on the places of the shared shingle and
   on the bits of a parity sketch.

Copies with equal shingle sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import bitmaps, hashing, shuffles
from cardwarden.llm.components import connected_components
from cardwarden.plans import storage

#: Documents from which frequent shingles are learnt. They only order the shingles, so the
#: result does not depend on them.
ORDER_SAMPLE = 5_000
#: Frequent shingles kept, at most.
ORDER_SHINGLES = 200_000
#: Ids or pairs up to this number are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: How often each region takes a new pivot before the documents still apart join each other.
ROUNDS = 2
#: 64-bit words of the sketches of a shingle set: a coarse one for each region, a fine one for pairs.
COARSE, FINE = 4, 16
#: Sets with more shingles than a fine sketch has bits also have a wide one, of a bit or two for each.
LONG = 64 * FINE


def _encoded(column: pa.Array) -> list[bytes]:
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _node(shingles: np.ndarray) -> int:
    """One number for a shingle set."""
    if not len(shingles):
        return 0
    places = hashing.powers(hashing.PLACES, len(shingles) + 1)[1:]
    total = (shingles * places).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(hashing.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """For ``64 * words`` groups of shingles, whether their number is odd."""
    groups = (shingles >> np.uint64(7)).astype(np.int64) % (64 * words)
    return np.packbits((np.bincount(groups, minlength=64 * words) & 1).astype(np.uint8)).view(np.uint64)


def _apart(a: np.ndarray, b: np.ndarray) -> int:
    """In how many bits two sketches differ, once the longer one is folded to the shorter."""
    width = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def frequent_shingles(documents: DataFrame, words: int) -> np.ndarray:
    """Shingles of three or more documents of a bounded sample, the most frequent last."""
    share = min(1.0, ORDER_SAMPLE / max(1, documents.count()))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            found = list(hashing.shingle_sets(_encoded(batch["text"]), words))
            yield pa.RecordBatch.from_arrays([_lists(found)], ["s"])

    counts = (documents.sample(share, seed=7).select("text").dropDuplicates()
              .mapInArrow(explode, "s array<long>").select(F.explode("s").alias("s"))
              .groupBy("s").count().where("count >= 3")
              .orderBy(F.desc("count"), "s").limit(ORDER_SHINGLES).collect())
    return np.array([r.s for r in reversed(counts)], np.int64).view(np.uint64)


def shingle_signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id, node, n_shingles, prefix, fine, wide`` for every document.

    ``node`` names the shingle set; ``prefix`` holds the shingles, rare ones first, whose regions
    the document enters; ``fine`` holds for 1,024 groups of shingles whether their number is odd.
    ``wide`` does so for as many groups as a long document has shingles, or more; others have none.
    """
    frequent = frequent_shingles(documents, words)
    order = np.argsort(frequent)
    known, rank = frequent[order], order + 1

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            nodes, sizes, prefixes, sketches, wide = [], [], [], [], []
            for s in hashing.shingle_sets(_encoded(batch["text"]), words):
                n = len(s)
                keep = n * (100 - percent) // 100 + 1
                common = np.zeros(n, np.int64)
                if len(known) and n:
                    at = np.minimum(np.searchsorted(known, s), len(known) - 1)
                    common = np.where(known[at] == s, rank[at], 0)
                rare = s[common == 0]
                if len(rare) < keep:
                    rare = s[np.lexsort((s, common))]
                nodes.append(_node(s))
                sizes.append(n)
                prefixes.append(rare[:keep])
                sketches.append(_sketch(s, FINE))
                wide.append(_sketch(s, 1 << ((n - 1) // 64).bit_length()) if n > LONG else s[:0])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sizes, pa.int64()), _lists(prefixes), _lists(sketches), _lists(wide)],
                ["doc_id", "node", "n_shingles", "prefix", "fine", "wide"])

    return documents.select("doc_id", "text").mapInArrow(
        signatures, "doc_id long, node long, n_shingles long, prefix array<long>, fine array<long>, "
                    "wide array<long>")


def _apart_bits(a: Column, b: Column, words: int) -> Column:
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(words)), F.lit(0))


def _close(percent: int, n: Column, a: Column, b: Column, words: int) -> Column:
    """Whether the sketches ``a`` and ``b`` differ in few enough bits for two sets of ``n`` shingles
    together. Linked sets differ in at most ``(1 - s) / (1 + s) * n``, and sketches in no more."""
    return _apart_bits(a, b, words) * (100 + percent) <= (100 - percent) * n


def _may_link(percent: int, a: str, b: str, sketch: str, words: int) -> Column:
    """Whether two documents that share a shingle can be similar enough: by their sizes, by the
    shingles before the first shared one, which all differ, and by their sketches."""
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    return ((100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))
            & ((F.col(f"{a}.place") + F.col(f"{b}.place")) * (100 + percent) <= (100 - percent) * both)
            & _close(percent, both, F.col(f"{a}.{sketch}"), F.col(f"{b}.{sketch}"), words))


def regions(sets: DataFrame) -> DataFrame:
    """``node, n, place, shingle, coarse``: each set in the region of each shingle of its prefix,
    but for shingles that surely no other set has there."""
    shared = bitmaps.repeated(sets.select(F.explode("prefix").alias("s")), "s")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            prefix = batch["prefix"]
            s = prefix.flatten().to_numpy()
            length = prefix.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(length)), length)
            place = np.arange(len(s)) - np.repeat(np.cumsum(length) - length, length)
            some = bitmaps.marked(shared, s)
            fine = batch["fine"].flatten().to_numpy().reshape(-1, FINE // COARSE, COARSE)
            coarse = np.bitwise_xor.reduce(fine, axis=1)[row[some]]
            at = pa.array(row[some])
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(at), batch["n"].take(at), pa.array(place[some].astype(np.int32)),
                 pa.array(s[some]), _lists(list(coarse))],
                ["node", "n", "place", "shingle", "coarse"])

    return sets.select("node", "n", "fine", "prefix").mapInArrow(
        enter, "node long, n long, place int, shingle long, coarse array<long>")


def _verified(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, documents: DataFrame, words: int,
              percent: int) -> DataFrame:
    """The pairs (``u``, ``v``) whose whole shingle sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(end),
                        *(F.col(c).alias(f"{c}_{end}") for c in ("n", "fine", "wide")))
            for end in "uv")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            good = []
            for n, x, y in zip(batch["n"].to_pylist(), batch["wide_u"], batch["wide_v"], strict=True):
                both = len(x) and len(y)
                good.append(not both or (100 + percent) * _apart(x.values.to_numpy(), y.values.to_numpy())
                            <= (100 - percent) * n)
            yield batch.select(["u", "v"]).filter(pa.array(good, pa.bool_()))

    pairs = (pairs.join(a, "u").join(b, "v")
             .where(_close(percent, F.col("n_u") + F.col("n_v"), F.col("fine_u"), F.col("fine_v"), FINE))
             .select("u", "v", (F.col("n_u") + F.col("n_v")).alias("n"), "wide_u", "wide_v")
             .mapInArrow(near, "u long, v long").checkpoint())
    few = pairs.count() <= BROADCAST_IDS

    def sent(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if few else rows

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            found = list(hashing.shingle_sets(_encoded(batch["text"]), words))
            same = [i for i, (s, n) in enumerate(zip(found, batch["node"].to_pylist(), strict=True))
                    if _node(s) == n]  # another text may carry the same doc_id
            yield pa.RecordBatch.from_arrays(
                [batch["node"].take(pa.array(same, pa.int64())), _lists([found[i] for i in same])], ["node", "s"])

    def shingles(end: str) -> DataFrame:
        wanted = pairs.select(F.col(end).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")
        return (documents.select("doc_id", "text").join(sent(wanted.checkpoint()), "doc_id")
                .select("node", "text").mapInArrow(whole, "node long, s array<long>"))

    # whole sets meet inside the JVM, which holds one pair at a time
    first = shingles("u").select(F.col("node").alias("u"), F.col("s").alias("a"))
    second = shingles("v").select(F.col("node").alias("v"), F.col("s").alias("b")).join(sent(pairs), "v")
    shared = F.size(F.array_intersect("a", "b"))
    return (second.join(first, "u")
            .where((100 + percent) * shared >= percent * (F.size("a") + F.size("b"))).select("u", "v"))


def _pivot_pairs(region: DataFrame, roots: DataFrame | None, turn: int, percent: int) -> DataFrame:
    """``u, v``: each document ``v`` with the nearest pivot ``u`` among those of its regions that may
    link with it and belong to another component. ``turn`` decides which documents are pivots."""
    placed = (region.withColumn("root", F.col("node")) if roots is None else
              region.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    placed = placed.withColumn("lot", F.xxhash64("node", "shingle", F.lit(turn)))
    drawn = (placed.groupBy("shingle").agg(F.min("lot").alias("lot"), F.min("root").alias("lo"),
                                           F.max("root").alias("hi"))
             .where("lo <> hi").select("shingle", "lot"))
    centre = placed.join(drawn, ["shingle", "lot"]).alias("a")
    return (placed.alias("b").join(centre, F.col("a.shingle") == F.col("b.shingle"))
            .where((F.col("a.root") != F.col("b.root")) & _may_link(percent, "a", "b", "coarse", COARSE))
            .select(F.col("a.node").alias("u"), F.col("b.node").alias("v"),
                    _apart_bits(F.col("a.coarse"), F.col("b.coarse"), COARSE).alias("apart"))
            .groupBy("v").agg(F.min_by("u", F.col("apart")).alias("u")).select("u", "v").checkpoint())


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id``, ``text``).

    Documents link when their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; ``component_id`` is the smallest ``doc_id`` that links reach. No link
    is lost. Null, empty and blank texts have no shingles and link with nothing. A null
    ``doc_id`` keeps its row, links with nothing and has a null component. Rows that repeat a
    ``doc_id`` are documents of their own, and the id stands for the component of each row. Other
    columns are ignored.
    """
    return _components(documents, words, percent).drop("node")


def _linked_nodes(documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signatures of ``documents``, the smallest ``doc_id`` of each node, and the root of each linked node."""
    spark = documents.sparkSession
    path = storage.scratch_folder(spark, "signatures")
    shingle_signatures(documents, words, percent).write.parquet(path)
    signed = spark.read.parquet(path)
    linkable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")

    nodes = linkable.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    path = storage.scratch_folder(spark, "shingle-prefixes")
    (linkable.join(nodes, ["node", "doc_id"], "left_semi").dropDuplicates(["node", "doc_id"])
     .select("node", F.col("n_shingles").alias("n"), "fine", "wide", "prefix").write.parquet(path))
    sets = spark.read.parquet(path)
    path = storage.scratch_folder(spark, "regions")
    regions(sets).write.parquet(path)
    region = spark.read.parquet(path)

    links, roots = None, None
    for turn in range(ROUNDS):
        found = _verified(_pivot_pairs(region, roots, turn, percent), nodes, sets, documents, words, percent)
        links = (found if links is None else links.union(found)).checkpoint()
        roots = connected_components(links).checkpoint()

    known = (sets.select("node", "fine").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    placed = region.drop("coarse").join(known, "node")
    mixed = (region.select("node", "shingle").join(known.select("node", "root"), "node")
             .groupBy("shingle").agg(F.min("root").alias("lo"), F.max("root").alias("hi"))
             .where("lo <> hi").select("shingle"))
    placed = placed.join(mixed, "shingle", "left_semi")
    rest = (placed.alias("a").join(placed.alias("b"), "shingle")
            .where((F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
                   & _may_link(percent, "a", "b", "fine", FINE))
            .select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct().checkpoint())
    links = links.union(_verified(rest, nodes, sets, documents, words, percent)).checkpoint()
    roots = connected_components(links).checkpoint()
    return signed, nodes, roots


def _components(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``jaccard_components`` with the ``node`` of each row that can link."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                 F.col("text").cast("string").alias("text"))
    with shuffles.freed(documents.sparkSession):
        signed, nodes, roots = _linked_nodes(documents, words, percent)

    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_node = named.join(smallest, "root").select("node", "component_id")
    joined = (signed.select("doc_id", "n_shingles", F.when(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("node")).alias("node"))
        .join(by_node, "node", "left"))
    return joined.select("doc_id", "node", "n_shingles",
                         F.coalesce("component_id", "doc_id").alias("component_id"))


def _texts_of(documents: DataFrame, copies: DataFrame, words: int) -> DataFrame:
    """``doc_id, text`` of those ``documents`` whose id and node are in ``copies``."""
    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            nodes = [_node(s) for s in hashing.shingle_sets(_encoded(batch["text"]), words)]
            yield batch.append_column("node", pa.array(nodes, pa.int64()))

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .distinct().mapInArrow(named, "doc_id long, text string, node long")
            .join(copies, ["doc_id", "node"], "left_semi").select("doc_id", "text"))


def drop_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those whose component (see ``jaccard_components``) has a smaller
    ``doc_id``. All columns stay. Rows without a ``doc_id`` stay; of rows that repeat a ``doc_id``
    and its text, one stays. Rows that share a ``doc_id`` but not the text are judged one by one.
    """
    found = _components(documents, words, percent).checkpoint()
    copies = found.where("doc_id <> component_id").select("doc_id", "node").distinct().checkpoint()
    repeated = found.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1") \
        .select("doc_id").checkpoint()

    def sent(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def without(rows: DataFrame) -> DataFrame:
        return rows.join(sent(copies.select("doc_id")), "doc_id", "left_anti").select(documents.columns)

    if repeated.isEmpty():
        return without(documents)
    several = documents.join(sent(repeated), "doc_id", "left_semi").select(documents.columns)
    kept = several.join(_texts_of(several, copies, words), ["doc_id", "text"], "left_anti")
    return (without(documents.join(sent(repeated), "doc_id", "left_anti"))
            .unionByName(kept.select(documents.columns).dropDuplicates(["doc_id", "text"])))
