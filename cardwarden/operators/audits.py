"""Data-quality audits over the inputs and the warehouse.

All are aggregations or key joins over whole tables, with no per-day driver loop:
run days come from ``snap_dt`` or from the date stamped in ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.expressions import change_time, file_day, ts_literal
from cardwarden.operators.incremental import tag_transaction_rows, valid_transactions
from cardwarden.schemas import ALL_DIMENSIONS, OPEN_END, SOURCE_DIMENSIONS, DimensionSpec


def repeated_keys(source_tables: dict[str, DataFrame], terminal_drops: DataFrame) -> DataFrame:
    """(run_day, source, key_value, n) for keys occurring in two or more rows of one day's
    snapshot or terminal file. A NULL key is one key value."""
    parts = []
    for spec in SOURCE_DIMENSIONS:
        df = source_tables[spec.source_table]
        parts.append(df.select(F.col("snap_dt").alias("run_day"), F.lit(spec.name).alias("source"),
                               F.col(spec.source_key).alias("key_value")))
    parts.append(terminal_drops.select(file_day("file_name").alias("run_day"),
                                       F.lit("terminals").alias("source"),
                                       F.col("terminal_id").alias("key_value")))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return (keys.groupBy("run_day", "source", "key_value").agg(F.count("*").alias("n"))
            .where(F.col("n") >= 2))


def duplicate_transactions(drops: DataFrame) -> DataFrame:
    """Transaction ids carried by two or more dropped rows: how many rows, how many files,
    and whether all copies agree outside ``file_name`` (NULL equal to NULL).

    Agreement is tested as min(row) = max(row), so a very frequent id is still reduced by
    partial aggregation instead of being collected into one list.
    """
    others = [c for c in drops.columns if c not in ("trans_id", "file_name")]
    row = F.struct(*others)
    return (drops.groupBy("trans_id")
            .agg(F.count("*").alias("n_rows"), F.countDistinct("file_name").alias("n_files"),
                 F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("n_rows") >= 2)
            .select("trans_id", "n_rows", "n_files",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def late_transactions(drops: DataFrame) -> DataFrame:
    """Valid rows whose transaction day is before the day stamped on their file."""
    valid = valid_transactions(tag_transaction_rows(drops), keep=("file_name",))
    days_late = F.datediff(F.col("file_day"), F.to_date("trans_date"))
    return (valid.withColumn("file_day", file_day("file_name"))
            .where(F.col("file_day") > F.to_date("trans_date"))
            .select("trans_id", "trans_date", "file_day", days_late.cast("int").alias("days_late")))


def orphan_transactions(facts: DataFrame, cards: DataFrame, terminals: DataFrame) -> DataFrame:
    """Stored transactions whose card (trimmed card history key) or terminal has no row
    in the history, any version counting. Key sets are made distinct first, so the joins
    never multiply fact rows."""
    card_keys = cards.select(F.rtrim("card_num").alias("_card")).distinct() \
        .withColumn("_card_seen", F.lit(True))
    term_keys = terminals.select(F.col("terminal_id").alias("_term")).distinct() \
        .withColumn("_term_seen", F.lit(True))
    x = (facts.select("trans_id", "card_num", "terminal")
         .join(card_keys, F.col("card_num") == F.col("_card"), "left")
         .join(term_keys, F.col("terminal") == F.col("_term"), "left"))
    missing_card = F.col("_card_seen").isNull()
    missing_terminal = F.col("_term_seen").isNull()
    return (x.where(missing_card | missing_terminal)
            .select("trans_id", "card_num", "terminal",
                    missing_card.alias("missing_card"), missing_terminal.alias("missing_terminal")))


def history_breaks(dims: dict[str, DataFrame]) -> DataFrame:
    """(dimension, key_value, rule, n): rows ending before they start ('inverted'), and
    keys with two or more open undeleted rows ('open_twice')."""
    parts = []
    for spec in ALL_DIMENSIONS:
        h = dims[spec.name]
        inverted = (h.where(F.col("effective_to") < F.col("effective_from"))
                    .groupBy(F.col(spec.key).alias("key_value")).agg(F.count("*").alias("n"))
                    .select(F.lit(spec.name).alias("dimension"), "key_value",
                            F.lit("inverted").alias("rule"), "n"))
        open_twice = (h.where((F.col("effective_to") == ts_literal(OPEN_END))
                              & (F.col("deleted_flg") == 0))
                      .groupBy(F.col(spec.key).alias("key_value")).agg(F.count("*").alias("n"))
                      .where(F.col("n") >= 2)
                      .select(F.lit(spec.name).alias("dimension"), "key_value",
                              F.lit("open_twice").alias("rule"), "n"))
        parts += [inverted, open_twice]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def skipped_changes(source_tables: dict[str, DataFrame], watermarks_by_day: DataFrame
                    ) -> DataFrame:
    """(run_day, source, key_value, change_time) for rows that differ from the previous
    day's snapshot but whose change time is not after the watermark left by the last run before
    the day, so the incremental load never picks them up.

    ``watermarks_by_day`` has (run_day, source, last_update_dttm): the watermark after
    each run day. Each snapshot is joined to the previous day's on (key, day + 1).
    """
    parts = []
    for spec in SOURCE_DIMENSIONS:
        parts.append(_skipped_for(source_tables[spec.source_table], spec))
    changed = parts[0]
    for p in parts[1:]:
        changed = changed.unionByName(p)
    following = F.lead("run_day").over(Window.partitionBy("source").orderBy("run_day"))
    wm = watermarks_by_day.select("source", F.col("run_day").alias("_after"), following.alias("_through"),
                                  F.col("last_update_dttm").alias("_wm"))
    in_force = (F.col("run_day") > F.col("_after")) & (
        F.col("_through").isNull() | (F.col("run_day") <= F.col("_through")))
    return (changed.join(wm, "source").where(in_force & (F.col("change_time") <= F.col("_wm")))
            .select("run_day", "source", "key_value", "change_time"))


def _skipped_for(src: DataFrame, spec: DimensionSpec) -> DataFrame:
    cols = [c for c in src.columns if c != "snap_dt"]
    cur = src.select(*[F.col(c).alias(f"c_{c}") for c in cols], F.col("snap_dt").alias("run_day"))
    prev = src.select(*[F.col(c).alias(f"p_{c}") for c in cols],
                      F.date_add("snap_dt", 1).alias("_next_day"))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"c_{c}").eqNullSafe(F.col(f"p_{c}"))
    k = spec.source_key
    joined = cur.join(prev, (F.col(f"c_{k}") == F.col(f"p_{k}"))
                      & (F.col("run_day") == F.col("_next_day")), "inner")
    return joined.where(~same).select(
        "run_day", F.lit(spec.name).alias("source"), F.col(f"c_{k}").alias("key_value"),
        F.coalesce(F.col("c_update_dt"), F.col("c_create_dt")).alias("change_time"))


__all__ = [
    "change_time",
    "duplicate_transactions",
    "history_breaks",
    "late_transactions",
    "orphan_transactions",
    "repeated_keys",
    "skipped_changes",
]
