"""Mix sources to target weights by repeating each document a random number of times.

The number follows a Poisson distribution whose mean is the repetition rate of the document's
source: the rows that the source should have, divided by those that it has. A hash of the document
picks the point at which the distribution is inverted, so a second run gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.columns import uniform
from cardwarden.plans import storage

#: A higher rate is the sum of several Poisson numbers of at most this mean.
LARGEST_MEAN = 16
#: A number of that mean is larger with a chance under 1e-28.
LARGEST_COUNT = 80
#: Rates of up to this number of sources are sent to every executor (7 MB); more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def smoothed_weights(documents: DataFrame, power: float, source: str = "source") -> DataFrame:
    """``source, weight``: the rows of each source to the given power, from 0 (all sources
    alike) to 1 (as they are)."""
    return (documents.groupBy(F.col(source).alias("source"))
            .agg(F.pow(F.count("*"), F.lit(power)).alias("weight")))


def _cumulative(mean: Column) -> Column:
    """The chances of at most 0, 1, ... ``LARGEST_COUNT`` events."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"),
                        F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p))
                        .alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, add)["sums"]


def repetition_rates(documents: DataFrame, weights: DataFrame, rows: int | None,
                     source: str = "source") -> DataFrame:
    """``source, rate, parts, sums``: how often to repeat a document of each source on average,
    and the distribution to invert, so many times."""
    held = documents.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("held"))
    wanted = held.join(weights, held["source"].eqNullSafe(weights["source"])).select(
        held["source"], "held", F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
    total = wanted.agg(F.sum("weight").alias("all_weight"))
    size = F.lit(rows) if rows is not None else F.lit(documents.count())
    rate = size * F.col("weight") / F.col("all_weight") / F.col("held")
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    return (wanted.join(F.broadcast(total)).where("all_weight > 0")
            .select("source", rate.alias("rate")).withColumn("parts", parts)
            .withColumn("sums", _cumulative(F.col("rate") / F.col("parts"))))


def mix_sources(documents: DataFrame, weights: DataFrame, rows: int | None = None, seed: int = 0,
                copy: str | None = None) -> DataFrame:
    """``documents``, each repeated so that sources have shares in proportion to ``weights``
    (``source``, ``weight``), in random order; about ``rows`` rows, or as many as now.

    The columns stay as they are; ``copy`` names one to add with the number of the copy, from 1.
    A null source is a source of its own. A source without a weight, or with none above 0, is left
    out. Documents with the same ``doc_id`` and source are repeated alike, whatever their texts;
    those without a ``doc_id`` go by their text. The order is random over the whole table: each
    partition holds a random part, in random order.
    """
    storage.work_root(documents.sparkSession)  # names the checkpoint folder
    rates = repetition_rates(documents, weights, rows).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    nested = documents.select(F.struct("*").alias("doc"))
    key = F.coalesce(F.col("doc.doc_id").cast("string"), F.col("doc.text"), F.lit(""))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter(
            "sums", lambda s: s <= uniform(F.lit(seed), key, part))))
    mixed = (nested.join(rates, F.col("doc.source").eqNullSafe(F.col("source")))
             .withColumn("count", count).where("`count` > 0")
             .select("doc", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
             .withColumn("place", F.xxhash64(F.lit(seed + 1), key, "copy",
                                             F.monotonically_increasing_id()))
             .repartition("place").sortWithinPartitions("place"))
    return mixed.select("doc.*", *([F.col("copy").alias(copy)] if copy else []))
