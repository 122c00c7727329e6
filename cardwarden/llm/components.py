"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.plans import storage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root``: for every node of ``links`` (columns ``u``, ``v``, whole numbers), the
    smallest node that links reach from it.

    Alternates two steps until nothing changes: hang every larger neighbour of a node on the
    node's smallest neighbour, then every smaller one. Each step is a pre-aggregated minimum
    and a join, so a node with very many links is never gathered into one task. Lineage is cut by
    ``checkpoint()`` after each pair of steps. Links to oneself and repeated links are allowed.
    """
    storage.work_root(links.sparkSession)  # names the checkpoint folder
    edges = (links.where("u <> v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    nodes = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        hung = (both.where("v > u").join(lowest, "u")
                .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        lowest = hung.groupBy("u").agg(F.min("v").alias("low"))
        edges = (hung.join(lowest, "u")
                 .select(F.explode(F.array(
                     F.struct("u", F.col("low").alias("v")),
                     F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
                 .select("e.u", "e.v").where("u <> v").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return (nodes.join(edges.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("root")))
