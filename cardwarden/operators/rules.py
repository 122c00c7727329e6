"""The four fraud rules, first-match labelling and the report projection.

Rules are tried in priority order and the first that holds labels the row:
bad passport, invalid contract, city hop, amount guessing. ``legacy`` rules read the
report's sequence columns and judge document expiry against the run's timestamp;
``corrected`` rules read as-of enrichment and judge each transaction on its own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.expressions import (
    date_as_timestamp,
    full_name,
    less_apart_than,
    ts_literal,
)
from cardwarden.schemas import (
    LABEL_AMOUNT_GUESSING,
    LABEL_BAD_PASSPORT,
    LABEL_CITY_HOP,
    LABEL_INVALID_CONTRACT,
    REPORT_COLUMNS,
)

CITY_HOP_GAP = "1 hour"
GUESSING_SPAN = "20 minutes"


def bad_passport(run_ts: dt.datetime) -> Column:
    """Blacklisted passport, or one that expired before the run time (a NULL expiry
    never expires)."""
    return F.col("blacklisted").isNotNull() | (
        date_as_timestamp("passport_valid_to") < ts_literal(run_ts))


def invalid_contract(run_ts: dt.datetime) -> Column:
    """The account contract ended before the run time."""
    return date_as_timestamp("valid_to") < ts_literal(run_ts)


def city_hop(gap: str = CITY_HOP_GAP) -> Column:
    """The card's next row is in another city strictly less than ``gap`` later. The
    placeholder for an unknown next city differs from every city, so it can match."""
    return (F.col("terminal_city").isNotNull()
            & (F.col("terminal_city") != F.col("next_terminal_city"))
            & less_apart_than("trans_date", "next_trans_date", gap))


def amount_guessing(span: str = GUESSING_SPAN) -> Column:
    """A success after two rejects with strictly falling amounts, all within ``span``."""
    return ((F.col("oper_result") == "SUCCESS")
            & (F.col("prev_oper_result") == "REJECT")
            & (F.col("pre_existing_result") == "REJECT")
            & (F.col("amt") < F.col("prev_amt"))
            & (F.col("prev_amt") < F.col("pre_existing_amt"))
            & less_apart_than("pre_existing_trans_date", "trans_date", span))


def bad_passport_as_of() -> Column:
    """Listed on or before the transaction's date, or expired before that date."""
    return F.col("first_listed").isNotNull() | (
        F.col("passport_valid_to") < F.to_date("trans_date"))


def invalid_contract_as_of() -> Column:
    return F.col("valid_to") < F.to_date("trans_date")


def city_hop_as_of(gap: str = CITY_HOP_GAP) -> Column:
    """A following row exists, both cities are known and differ, less than ``gap`` apart."""
    return (F.col("_has_next")
            & F.col("terminal_city").isNotNull() & F.col("next_terminal_city").isNotNull()
            & (F.col("terminal_city") != F.col("next_terminal_city"))
            & less_apart_than("trans_date", "next_trans_date", gap))


def amount_guessing_as_of(span: str = GUESSING_SPAN) -> Column:
    return ((F.col("oper_result") == "SUCCESS") & F.col("_has_prev2")
            & (F.col("prev_oper_result") == "REJECT") & (F.col("prev2_oper_result") == "REJECT")
            & (F.col("amt") < F.col("prev_amt")) & (F.col("prev_amt") < F.col("prev2_amt"))
            & less_apart_than("prev2_trans_date", "trans_date", span))


def legacy_rules(run_ts: dt.datetime) -> list[tuple[str, Column]]:
    return [
        (LABEL_BAD_PASSPORT, bad_passport(run_ts)),
        (LABEL_INVALID_CONTRACT, invalid_contract(run_ts)),
        (LABEL_CITY_HOP, city_hop()),
        (LABEL_AMOUNT_GUESSING, amount_guessing()),
    ]


def corrected_rules() -> list[tuple[str, Column]]:
    return [
        (LABEL_BAD_PASSPORT, bad_passport_as_of()),
        (LABEL_INVALID_CONTRACT, invalid_contract_as_of()),
        (LABEL_CITY_HOP, city_hop_as_of()),
        (LABEL_AMOUNT_GUESSING, amount_guessing_as_of()),
    ]


def first_match(rules: list[tuple[str, Column]]) -> Column:
    """The label of the first rule that holds, else NULL (a NULL test counts as false)."""
    out = None
    for label, cond in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def label_events(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    return df.withColumn("event_type", first_match(rules))


def rule_hits(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where one rule holds, whatever the other rules say."""
    return df.where(rule).select("trans_id", "trans_date", "card_num", "passport_num")


def report_rows(labelled: DataFrame, report_ts: dt.datetime) -> DataFrame:
    """Labelled rows as report lines; unlabelled rows are left out, repeats kept."""
    return labelled.where(F.col("event_type").isNotNull()).select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
        "event_type",
        ts_literal(report_ts).alias("report_dt"),
    ).select(REPORT_COLUMNS)
