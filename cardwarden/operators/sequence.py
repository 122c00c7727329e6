"""Neighbours in a card's transaction sequence: the next and previous rows' values.

The report compares each transaction with its neighbours on the same card. ``neighbors``
adds ``lead``/``lag`` columns over one window; defaults are applied with ``coalesce``
so they replace both a missing neighbour and a NULL value in it.

A plain window puts all rows of one key into one task, and card activity is heavy-tailed
(the legacy report even puts every unknown card into one NULL group). So keys with
more than ``rows_per_chunk`` rows are cut into consecutive chunks of about equal size. Each chunk is its
own window partition, so a hot key spreads over many tasks. Only the first and last
rows of each chunk, whose neighbours may sit in the next chunk, are recomputed, over a
window of those edge rows alone (a few rows per chunk). The result equals the plain
window's row for row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.expressions import ts_literal
from cardwarden.schemas import MONEY, NEXT_DATE_DEFAULT, NO_DATA, PREV_DATE_DEFAULT

# Order of a card's rows: time, id, then the matched versions' starts (NULLs first).
SEQUENCE_ORDER = ["trans_date", "trans_id", "card_from", "account_from", "client_from",
                  "entry_dt", "terminal_from"]
# Rows equal in the order above are interchangeable; these columns only make the
# choice among them repeatable from run to run.
TIEBREAK = ["amt", "oper_result", "card_num", "card_num_dim", "account_num", "valid_to",
            "client_id", "last_name", "first_name", "patronymic", "passport_num",
            "passport_valid_to", "phone", "blacklisted", "terminal_city"]


@dataclass(frozen=True)
class Neighbor:
    """An output column taking ``source`` from the row ``offset`` away (+1 next, -1 previous)."""

    name: str
    source: str
    offset: int
    default: Column | None


# Rows of one key above which its sequence is cut into chunks.
ROWS_PER_CHUNK = 2_000_000
# Every sequence is ordered by these columns first, and cut between two of their values.
CUT_BY = ("trans_date", "trans_id")
# Sampled rows from which the place of each cut is taken.
SAMPLES = 32


def _raw(outputs: list[Neighbor], w: Window) -> dict[str, Column]:
    cols = {}
    for n in outputs:
        fn = F.lead if n.offset > 0 else F.lag
        cols[n.name] = fn(n.source, abs(n.offset)).over(w)
    return cols


def _with_defaults(df: DataFrame, outputs: list[Neighbor]) -> DataFrame:
    return df.withColumns({n.name: F.coalesce(F.col(n.name), n.default)
                           for n in outputs if n.default is not None})


def _sampled(facts: DataFrame, rows_per_chunk: int) -> tuple[DataFrame, int]:
    """About ``SAMPLES`` rows for each chunk, and how many of them make one chunk. The rows' own values choose
    them, so the sample is the same each time."""
    every = max(1, rows_per_chunk // SAMPLES)
    return facts.where(F.pmod(F.xxhash64(*CUT_BY), F.lit(every)) == 0), -(-rows_per_chunk // every)


def _cuts(counts: DataFrame, sampled: DataFrame, each: int, rows_per_chunk: int) -> DataFrame:
    """``_hot_key, _cuts``: the keys with more than ``rows_per_chunk`` rows, and the places in their sequences
    where chunks of about that many begin. ``counts`` has ``_hot_key`` and ``_n``.

    There is one cut for each ``rows_per_chunk`` rows of the facts, so all of them fit on the driver. They
    return as literal rows, and every later step sees the same ones.
    """
    hot = counts.groupBy("_hot_key").agg(F.sum("_n").alias("_n")).where(F.col("_n") > rows_per_chunk).drop("_n")
    rows = sampled.join(hot.withColumnRenamed("_hot_key", "_h"), F.col("_hot_key").eqNullSafe(F.col("_h")), "left_semi")
    place = F.row_number().over(Window.partitionBy("_hot_key").orderBy(*[F.col(c).asc_nulls_first() for c in CUT_BY]))
    cuts = (rows.withColumn("_place", place).where(F.col("_place") % each == 0)
            .groupBy("_hot_key").agg(F.array_sort(F.collect_set(F.struct(*CUT_BY))).alias("_cuts")))
    return sampled.sparkSession.createDataFrame(cuts.collect(), cuts.schema)


def hot_key_cuts(df: DataFrame, key: str, rows_per_chunk: int) -> DataFrame:
    """Where to cut the sequences of keys with more than ``rows_per_chunk`` rows, from quantiles of a sample. A
    few rows far away in time do not move the cuts."""
    rows = df.select(F.col(key).alias("_hot_key"), *CUT_BY)
    sampled, each = _sampled(rows, rows_per_chunk)
    return _cuts(rows.groupBy("_hot_key").agg(F.count("*").alias("_n")), sampled, each, rows_per_chunk)


def hot_dimension_cuts(facts: DataFrame, cards: DataFrame, rows_per_chunk: int) -> DataFrame:
    """``hot_key_cuts`` for the report's dimension-card sequences, from the facts alone: a transaction's
    card mapped to its padded history keys, or to the NULL group of all unknown cards."""
    dims = cards.select(F.col("card_num").alias("_hot_key")).distinct().withColumn("_card", F.rtrim("_hot_key"))

    def by_dimension(rows: DataFrame) -> DataFrame:
        return rows.join(dims, F.col("card_num") == F.col("_card"), "left")

    sampled, each = _sampled(facts.select("card_num", *CUT_BY), rows_per_chunk)
    counts = facts.groupBy("card_num").agg(F.count("*").alias("_n"))
    return _cuts(by_dimension(counts), by_dimension(sampled), each, rows_per_chunk)


def neighbors(df: DataFrame, partition_by: list[str], order_by: list[Column],
              outputs: list[Neighbor], rows_per_chunk: int | None = ROWS_PER_CHUNK,
              hot: DataFrame | None = None) -> DataFrame:
    """Add each ``outputs`` column: the value ``offset`` rows away within the partition,
    in ``order_by`` order, or its default. ``order_by`` must start with ``CUT_BY``
    ascending, NULLs first, so that chunks follow the sequence; pass ``rows_per_chunk=None`` for a
    plain window.

    ``hot`` (``_hot_key``, ``_cuts``) gives the keys to chunk and where. It only steers the
    balance, never the result, so callers may estimate it from a cheaper table (the facts)
    instead of paying a pass over ``df``."""
    key = partition_by[0]
    reach = max(abs(n.offset) for n in outputs)
    if hot is None and rows_per_chunk is not None and len(partition_by) == 1:
        hot = hot_key_cuts(df, key, rows_per_chunk)
    if hot is None or hot.isEmpty():
        # no key outgrows a chunk: one plain window, nothing to stitch
        w = Window.partitionBy(*partition_by).orderBy(*order_by)
        return _with_defaults(df.withColumns(_raw(outputs, w)), outputs)
    at = F.struct(*CUT_BY)
    chunk = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= at)), F.lit(0))
    rows = (df.join(F.broadcast(hot), F.col(key).eqNullSafe(F.col("_hot_key")), "left")
            .withColumn("_chunk", F.when(F.col("_cuts").isNotNull(), chunk).otherwise(0)))
    # One combined expression, not (key, chunk): rows already hash-partitioned by the key
    # alone (after a join on it) would otherwise count as clustered and keep a hot key in
    # one task, and AQE could not split the skewed join partition either.
    # It is a column of its own so that every window expression shares one spec.
    rows = rows.withColumn("_part", F.struct(F.col(key).alias("k"), F.col("_chunk").alias("c")))
    w = Window.partitionBy("_part").orderBy(*order_by)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = _raw(outputs, w)
    cols["_pos"] = F.row_number().over(w)
    cols["_len"] = F.count(F.lit(1)).over(whole)
    windowed = rows.withColumns(cols)
    edge = F.col("_cuts").isNotNull() & (
        (F.col("_pos") <= reach) | (F.col("_pos") > F.col("_len") - reach))
    helper = ["_hot_key", "_cuts", "_chunk", "_part", "_pos", "_len"]
    inner = windowed.where(~edge)
    # Over the edge rows alone, a row's k-th neighbour across a chunk boundary is its k-th
    # edge neighbour; values that stay inside the chunk keep their in-chunk result.
    across = {f"_x_{name}": c for name, c in
              _raw(outputs, Window.partitionBy(key).orderBy(*order_by)).items()}
    edges = windowed.where(edge).withColumns(across)
    pick = {}
    for n in outputs:
        k = abs(n.offset)
        crosses = F.col("_pos") <= k if n.offset < 0 else F.col("_pos") > F.col("_len") - k
        pick[n.name] = F.when(crosses, F.col(f"_x_{n.name}")).otherwise(F.col(n.name))
    edges = edges.withColumns(pick).drop(*across)
    return _with_defaults(inner.unionByName(edges).drop(*helper), outputs)


def sequence_order(extra: list[str] = ()) -> list[Column]:
    present = SEQUENCE_ORDER + TIEBREAK + list(extra)
    return [F.col(c).asc_nulls_first() for c in present]


def next_in_sequence(enriched: DataFrame, partition: str = "card_num_dim",
                     rows_per_chunk: int | None = ROWS_PER_CHUNK) -> DataFrame:
    """Next row's city ('no data' text when missing) and time (5999-12-31 when none)."""
    return neighbors(enriched, [partition], sequence_order(), [
        Neighbor("next_terminal_city", "terminal_city", 1, F.lit(NO_DATA)),
        Neighbor("next_trans_date", "trans_date", 1, ts_literal(NEXT_DATE_DEFAULT)),
    ], rows_per_chunk=rows_per_chunk)


def previous_in_sequence(enriched: DataFrame, partition: str = "card_num",
                         rows_per_chunk: int | None = ROWS_PER_CHUNK,
                         hot: DataFrame | None = None) -> DataFrame:
    """Previous row's time (1900-01-01), amount (0) and result ('no data' text)."""
    return neighbors(enriched, [partition], sequence_order(), [
        Neighbor("prev_trans_date", "trans_date", -1, ts_literal(PREV_DATE_DEFAULT)),
        Neighbor("prev_amt", "amt", -1, F.lit(0).cast(MONEY)),
        Neighbor("prev_oper_result", "oper_result", -1, F.lit(NO_DATA)),
    ], rows_per_chunk=rows_per_chunk, hot=hot)


def second_previous_in_sequence(with_previous: DataFrame, partition: str = "card_num_dim",
                                rows_per_chunk: int | None = ROWS_PER_CHUNK) -> DataFrame:
    """The previous row's own previous-row values, with the same defaults."""
    extra = ["prev_trans_date", "prev_amt", "prev_oper_result"]
    return neighbors(with_previous, [partition], sequence_order(extra), [
        Neighbor("pre_existing_trans_date", "prev_trans_date", -1, ts_literal(PREV_DATE_DEFAULT)),
        Neighbor("pre_existing_amt", "prev_amt", -1, F.lit(0).cast(MONEY)),
        Neighbor("pre_existing_result", "prev_oper_result", -1, F.lit(NO_DATA)),
    ], rows_per_chunk=rows_per_chunk)


def report_sequences(enriched: DataFrame, rows_per_chunk: int | None = ROWS_PER_CHUNK,
                     facts: DataFrame | None = None, cards: DataFrame | None = None
                     ) -> DataFrame:
    """All sequence columns the report uses, computed before any row is dropped.

    The previous-row values follow the transaction's card number; the next-row and
    second-previous values follow the dimension's card number, so every unknown card
    falls into one NULL group. That grouping is part of the report's definition.

    Given the ``facts`` and the ``cards`` history the enrichment came from, hot keys are
    found from them rather than from the enriched rows.
    """
    hot_tx = hot_dim = None
    if rows_per_chunk is not None and facts is not None and cards is not None:
        hot_tx = hot_key_cuts(facts, "card_num", rows_per_chunk)
        hot_dim = hot_dimension_cuts(facts, cards, rows_per_chunk)
    with_prev = previous_in_sequence(enriched, "card_num", rows_per_chunk, hot_tx)
    # Next and second-previous share one window spec, hence one shuffle and one sort.
    extra = ["prev_trans_date", "prev_amt", "prev_oper_result"]
    return neighbors(with_prev, ["card_num_dim"], sequence_order(extra), [
        Neighbor("next_terminal_city", "terminal_city", 1, F.lit(NO_DATA)),
        Neighbor("next_trans_date", "trans_date", 1, ts_literal(NEXT_DATE_DEFAULT)),
        Neighbor("pre_existing_trans_date", "prev_trans_date", -1, ts_literal(PREV_DATE_DEFAULT)),
        Neighbor("pre_existing_amt", "prev_amt", -1, F.lit(0).cast(MONEY)),
        Neighbor("pre_existing_result", "prev_oper_result", -1, F.lit(NO_DATA)),
    ], rows_per_chunk=rows_per_chunk, hot=hot_dim)


AS_OF_ORDER = ["trans_date", "trans_id", "amt", "oper_result", "terminal_city", "account_num",
               "client_id", "passport_num", "first_listed"]


def card_sequences(as_of_rows: DataFrame, rows_per_chunk: int | None = ROWS_PER_CHUNK,
                   facts: DataFrame | None = None) -> DataFrame:
    """Neighbour columns over the transaction's own card number, one window: the next
    row's city and time, and the two previous rows' time, amount and result. Missing
    neighbours stay NULL so the rules can tell them apart. Given the ``facts``, hot cards
    are found from them (one row per fact, as in the as-of rows)."""
    hot = None
    if rows_per_chunk is not None and facts is not None:
        hot = hot_key_cuts(facts, "card_num", rows_per_chunk)
    order = [F.col(c).asc_nulls_first() for c in AS_OF_ORDER]
    out = neighbors(as_of_rows.withColumn("_one", F.lit(1)), ["card_num"], order, [
        Neighbor("next_terminal_city", "terminal_city", 1, None),
        Neighbor("next_trans_date", "trans_date", 1, None),
        Neighbor("prev_oper_result", "oper_result", -1, None),
        Neighbor("prev_amt", "amt", -1, None),
        Neighbor("prev_trans_date", "trans_date", -1, None),
        Neighbor("prev2_oper_result", "oper_result", -2, None),
        Neighbor("prev2_amt", "amt", -2, None),
        Neighbor("prev2_trans_date", "trans_date", -2, None),
        Neighbor("_next_one", "_one", 1, None),
        Neighbor("_prev2_one", "_one", -2, None),
    ], rows_per_chunk=rows_per_chunk, hot=hot)
    return (out.withColumns({"_has_next": F.col("_next_one").isNotNull(),
                             "_has_prev2": F.col("_prev2_one").isNotNull()})
            .drop("_one", "_next_one", "_prev2_one"))
