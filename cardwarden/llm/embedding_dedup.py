"""Near-duplicate vectors: links between vectors of one label whose cosine is high enough.

The vectors of a label are dealt into tiles, and each pair of tiles is one 8-bit product. Its
error bounds settle nearly all pairs; only those that may lie on either side of the threshold
are computed anew in double precision. A pair of tiles returns the number of links of each vector
and a spanning forest of them, not the links themselves, so a large group of near copies does
not make a row for each of its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm import tiles
from cardwarden.llm.components import connected_components
from cardwarden.llm.neighbours import usable

TILE = 2_048


def forest(linked: np.ndarray, shift: int) -> list[tuple[int, int]]:
    """Links that connect whatever the matrix ``linked`` connects; its columns are nodes from
    ``shift`` on."""
    width = linked.shape[1]
    waiting = np.ones(width, bool)
    kept, reached = [], np.full(width, -1)
    root = list(range(len(linked)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for row in np.flatnonzero(linked.any(axis=1)):
        hit = np.flatnonzero(linked[row])
        new = hit[waiting[hit]]
        kept += [(int(row), shift + int(c)) for c in new]
        reached[new] = row
        waiting[new] = False
        for other in np.unique(reached[hit]):  # columns that earlier rows have reached
            a, b = find(int(row)), find(int(other))
            if a != b:
                root[max(a, b)] = min(a, b)
                column = hit[reached[hit] == other][0]
                kept.append((int(row), shift + int(column)))
    return kept


def _links(a: pd.DataFrame, b: pd.DataFrame, threshold: float, same: bool) -> pd.DataFrame:
    x, y = np.stack(a["unit"]), np.stack(b["unit"])
    right = tiles.quantise(y)
    linked = np.zeros((len(x), len(y)), bool)
    for at in range(0, len(x), 256):
        near, off = tiles.product_bounds(tiles.quantise(x[at:at + 256]), right)
        linked[at:at + 256] = near - off >= threshold
        i, j = np.nonzero((near + off >= threshold) & (near - off < threshold))
        for part in range(0, len(i), 65_536):
            p, q = i[part:part + 65_536] + at, j[part:part + 65_536]
            linked[p, q] = tiles.exact_products(x[p], y[q]) >= threshold
    if same:
        np.fill_diagonal(linked, False)
    ids = np.concatenate([a["row"], b["row"]])
    pairs = np.array(forest(linked, len(x)), np.int64).reshape(-1, 2)
    counts = linked.sum(axis=1) if same else np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
    some = np.flatnonzero(counts)
    return pd.concat([pd.DataFrame({"u": ids[some], "v": ids[some], "n": counts[some]}),
                      pd.DataFrame({"u": ids[pairs[:, 0]], "v": ids[pairs[:, 1]], "n": 0})])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors (``vec_id``, ``embedding``, ``label``) link when their labels are equal and their
    cosine is at least ``threshold``, which is above 0. ``n_links`` counts the vectors linked
    directly, ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` says
    whether the vector is that one. A vector links with nothing if its id or label is null, or if it
    is null, all zero or holds null or non-finite components. Rows that repeat a ``vec_id`` are
    compared each on its own and return one row together. No pair is left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    sizes = (good.groupBy("label", F.size("embedding").alias("dims"))
             .agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    top = F.array_max(F.transform("embedding", F.abs))
    scaled = F.transform("embedding", lambda x: x / top)  # neither overflows nor vanishes
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    dealt = (good.withColumn("dims", F.size("embedding")).join(sizes, ["label", "dims"])
             .withColumn("tile", F.pmod(F.xxhash64("vec_id", "embedding"), "tiles").cast("int"))
             .withColumn("scaled", scaled).withColumn("length", length)
             .select("label", "dims", "tile", "tiles", F.col("vec_id").alias("row"),
                     F.transform("scaled", lambda x: x / F.col("length")).alias("unit")))
    # tile t meets every tile: as the first of a pair with later ones, as the second with earlier
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .select("label", "dims", F.least("tile", "other").alias("a"),
                F.greatest("tile", "other").alias("b"), "tile", "row", "unit")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first, second = group["a"].iloc[0], group["b"].iloc[0]
        left = group[group["tile"] == first].sort_values("row")
        right = left if first == second else group[group["tile"] == second].sort_values("row")
        if not len(left) or not len(right):
            return pd.DataFrame({"u": [], "v": [], "n": []})
        return _links(left, right, threshold, first == second)

    found = (paired.groupBy("label", "dims", "a", "b")
             .applyInPandas(compare, "u long, v long, n long").checkpoint())
    counts = found.where("n > 0").groupBy(F.col("u").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    roots = connected_components(found.where("n = 0").select("u", "v"))
    return (rows.select("vec_id").distinct().join(counts, "vec_id", "left")
            .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").alias("component_id"),
                    (F.col("vec_id") == F.coalesce("root", "vec_id")).alias("kept")))
