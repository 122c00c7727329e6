"""Incremental extraction: change detection by watermark, parsing of dropped rows,
batch timestamps and the per-source high-water marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.expressions import (
    amount_is_wellformed,
    change_time,
    changed_after,
    date_literal,
    file_day,
    parse_amount,
    parse_trans_date,
    shift_days,
)
from cardwarden.schemas import (
    FACT_BLACKLIST_COLUMNS,
    FACT_TRANSACTION_COLUMNS,
    INITIAL_WATERMARK,
    QUARANTINE_SCHEMA,
    WATERMARK_SCHEMA,
    WATERMARK_SOURCES,
)


def extract_incremental(snapshot: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Rows whose change time ``coalesce(update_dt, create_dt)`` is strictly after the
    watermark. A row stamped exactly at the watermark is not new; no watermark loads all."""
    return snapshot.where(changed_after(watermark))


def filter_new_blacklist(rows: DataFrame, watermark: dt.date | dt.datetime | None) -> DataFrame:
    """Blacklist file rows dated strictly after the watermark; undated rows never qualify."""
    if watermark is None:
        return rows.where(F.col("entry_date").isNotNull())
    w = watermark.date() if isinstance(watermark, dt.datetime) else watermark
    return rows.where(F.col("entry_date") > date_literal(w))


def blacklist_facts(new_rows: DataFrame) -> DataFrame:
    """Dropped blacklist rows in the stored fact layout."""
    return new_rows.select(F.col("passport").alias("passport_num"),
                           F.col("entry_date").alias("entry_dt"))


def _invalid_reason() -> Column:
    """Why a row is invalid, judged by what ``trans_date`` and ``amt`` were parsed to."""
    amount = F.col("amount")
    return (F.when(F.col("transaction_date").isNull(), F.lit("transaction_date is missing"))
            .when(F.col("trans_date").isNull(), F.lit("transaction_date does not parse"))
            .when(amount.isNotNull() & F.col("amt").isNull(),
                  F.when(amount_is_wellformed(amount), F.lit("amount is out of range"))
                  .otherwise(F.lit("amount is malformed"))))


def tag_transaction_rows(raw: DataFrame) -> DataFrame:
    """Parse dropped transaction rows once, keeping both the typed values and a reason
    (NULL for a valid row)."""
    parsed = raw.select("*", parse_trans_date("transaction_date").alias("trans_date"),
                        parse_amount("amount").alias("amt"))
    return parsed.select("*", _invalid_reason().alias("reason"))


def valid_transactions(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid rows in the stored fact layout; ``keep`` adds columns such as ``file_name``."""
    return tagged.where(F.col("reason").isNull()).select(*FACT_TRANSACTION_COLUMNS, *keep)


def quarantined_transactions(tagged: DataFrame) -> DataFrame:
    """Invalid rows, unchanged, with the reason they were rejected."""
    return tagged.where(F.col("reason").isNotNull()).select(
        [f.name for f in QUARANTINE_SCHEMA.fields])


def batch_run_ts(valid_with_file: DataFrame) -> DataFrame:
    """Per run day: the earliest transaction time of its file (late rows included) and the
    same time one day earlier. Partial aggregation keeps the shuffle to one row per day
    per task."""
    return (valid_with_file
            .groupBy(file_day("file_name").alias("run_day"))
            .agg(F.min("trans_date").alias("run_ts"))
            .where(F.col("run_day").isNotNull() & F.col("run_ts").isNotNull())
            .select("run_day", "run_ts", shift_days("run_ts", -1).alias("prev_ts")))


def initial_watermarks(spark) -> DataFrame:
    rows = [(s, INITIAL_WATERMARK) for s in WATERMARK_SOURCES]
    return spark.createDataFrame(rows, WATERMARK_SCHEMA)


def watermark_read(watermarks: DataFrame, source: str) -> DataFrame:
    """One row: the source's stored watermark (largest value), NULL when none is stored."""
    picked = watermarks.where(F.col("source") == source).agg(
        F.max("last_update_dttm").alias("last_update_dttm"))
    return picked.select(F.lit(source).alias("source"), "last_update_dttm")


def staged_maximum(source: str, df: DataFrame, value: Column) -> DataFrame:
    """The largest staged value of one source, as a one-row (source, value) frame."""
    return df.agg(F.max(value).alias("staged")).select(
        F.lit(source).alias("source"), "staged")


def watermark_advance(old: DataFrame, staged: DataFrame) -> DataFrame:
    """New watermarks: each source's staged maximum, or its old value when it staged
    nothing. ``staged`` has one (source, staged) row per source."""
    return (old.alias("o")
            .join(staged.alias("s"), "source", "left")
            .select("source",
                    F.coalesce(F.col("s.staged"), F.col("o.last_update_dttm"))
                    .alias("last_update_dttm")))


def source_watermark_values(delta_by_source: dict[str, DataFrame], blacklist_new: DataFrame,
                            valid_tx: DataFrame) -> DataFrame:
    """Staged maxima of the five sources for one run."""
    parts = [staged_maximum(name, df, change_time()) for name, df in delta_by_source.items()]
    parts.append(staged_maximum("blacklist", blacklist_new,
                                F.col("entry_date").cast("timestamp_ntz")))
    parts.append(staged_maximum("transactions", valid_tx, F.col("trans_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "FACT_BLACKLIST_COLUMNS",
    "batch_run_ts",
    "blacklist_facts",
    "extract_incremental",
    "filter_new_blacklist",
    "initial_watermarks",
    "quarantined_transactions",
    "source_watermark_values",
    "tag_transaction_rows",
    "valid_transactions",
    "watermark_advance",
    "watermark_read",
]
