"""Nearest neighbours by inner product, as a join of blocks of queries with blocks of rows.

Each pair of blocks is one product of 8-bit tiles. Its error bounds rule out most pairs; the rest
are computed anew in double precision, and each block keeps a query's best. The blocks' lists are
merged by a ranking that Spark cuts short before it shuffles.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm import tiles

QUERY_BLOCK = 2_048
ROW_BLOCK = 8_192


def usable(vector: str) -> Column:
    """Whether a vector has a component other than zero and none that is null or not finite."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
          query_keys: np.ndarray, keys: np.ndarray, count: int) -> pd.DataFrame:
    """The ``count`` best rows of one block for each query of another."""
    found = []
    right = tiles.quantise(rows)
    for at in range(0, len(queries), 256):
        own = slice(at, at + 256)
        near, off = tiles.product_bounds(tiles.quantise(queries[own]), right)
        self_pair = query_keys[own][:, None] == keys
        low = np.where(self_pair, -np.inf, near - off)
        if len(rows) > count:
            least = np.partition(low, len(rows) - count, axis=1)[:, len(rows) - count]
        else:
            least = np.full(len(low), -np.inf)
        q, r = np.nonzero((near + off >= least[:, None]) & ~self_pair)
        score = tiles.exact_products(queries[own][q], rows[r])
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        top = place < count
        found.append(pd.DataFrame({"query_id": query_ids[own][q[top]], "vec_id": ids[r[top]],
                                   "score": score[top]}))
    return pd.concat(found)


def nearest(queries: DataFrame, rows: DataFrame, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` rows of the largest inner product.

    Both tables have ``vec_id`` and ``embedding``. A row is no neighbour of a query with the same
    ``vec_id``. Equal scores rank by ``vec_id``. Rows with a null id, and vectors that are null, all
    zero or hold null or non-finite components, take no part. Vectors are compared with those of
    their own number of dimensions. Rows that repeat a ``vec_id`` are rows of their own; a
    query id that is repeated counts once, with the first of its vectors. The search is exact.
    """
    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & usable("embedding"))
                .withColumn("dims", F.size("embedding")))

    asked = clean(queries).groupBy("vec_id").agg(F.min(F.struct("dims", "embedding")).alias("v")) \
        .select("vec_id", "v.*")
    rows = clean(rows)
    query_blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    row_blocks = max(1, math.ceil(rows.count() / ROW_BLOCK))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    spread = F.pmod(F.xxhash64("vec_id", "embedding", F.monotonically_increasing_id()),
                    F.lit(row_blocks)).cast("int")
    left = asked.select("*", own.alias("a"), F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))
                        .alias("b"))
    right = rows.select("*", spread.alias("b"),
                        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("a"))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, r = asked["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        return _best(q, np.stack(asked["embedding"]), r, np.stack(rows["embedding"]), q, r, count)

    found = (left.groupBy("a", "b", "dims").cogroup(right.groupBy("a", "b", "dims"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
