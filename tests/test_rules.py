"""Hand-written cases for the four fraud rules under both presets.

Every case is one small world built in the test: one card, one version of each
dimension, valid documents, terminals in city A and city B, and a run time of
2024-01-30 00:00:00 unless the case says otherwise. All names and numbers are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest

from cardwarden.operators.enrich import enrich_as_of, enrich_transactions
from cardwarden.operators.rules import corrected_rules, label_events, legacy_rules
from cardwarden.operators.sequence import card_sequences, report_sequences
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FACT_BLACKLIST_SCHEMA,
    FACT_TRANSACTION_SCHEMA,
    LABEL_AMOUNT_GUESSING,
    LABEL_BAD_PASSPORT,
    LABEL_CITY_HOP,
    LABEL_INVALID_CONTRACT,
    OPEN_END,
    TERMINALS,
)

RUN_TS = dt.datetime(2024, 1, 30)
START = dt.datetime(2023, 12, 1)
D = dt.date


def at(hms: str, day: int = 30) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime(2024, 1, day, h, m, s)


def tx(trans_id, when, terminal="TA", result="SUCCESS", amount="100.00", card="C1"):
    from decimal import Decimal
    return (str(trans_id), when, card, "PAYMENT", Decimal(amount), result, terminal)


def world(spark, rows, passport_valid_to=D(2030, 1, 1), contract_valid_to=D(2030, 1, 1),
          blacklist=(), client_versions=1):
    facts = spark.createDataFrame(rows, FACT_TRANSACTION_SCHEMA)
    cards = spark.createDataFrame(
        [("C1".ljust(20), "A1", START, OPEN_END, 0)], CARDS.history_schema)
    accounts = spark.createDataFrame(
        [("A1", contract_valid_to, "K1", START, OPEN_END, 0)], ACCOUNTS.history_schema)
    client_rows = [("K1", "Ivanov", "Ivan", None, D(1980, 1, 1), "1234 567890", passport_valid_to,
                    f"+7000000000{i}", START + dt.timedelta(days=i), OPEN_END, 0)
                   for i in range(client_versions)]
    clients = spark.createDataFrame(client_rows, CLIENTS.history_schema)
    listed = spark.createDataFrame([("1234 567890", d) for d in blacklist], FACT_BLACKLIST_SCHEMA)
    terminals = spark.createDataFrame(
        [("TA", "POS", "A", "addr a", START, OPEN_END, 0),
         ("TB", "POS", "B", "addr b", START, OPEN_END, 0)], TERMINALS.history_schema)
    return facts, cards, accounts, clients, listed, terminals


def legacy_labels(spark, *tables, run_ts=RUN_TS):
    enriched = enrich_transactions(*tables)
    out = label_events(report_sequences(enriched), legacy_rules(run_ts))
    return sorted((r["trans_id"], r["event_type"], r["passport_num"])
                  for r in out.where("event_type IS NOT NULL").collect())


def corrected_labels(spark, *tables):
    rows = enrich_as_of(*tables)
    out = label_events(card_sequences(rows), corrected_rules())
    return sorted((r["trans_id"], r["event_type"], r["passport_num"])
                  for r in out.where("event_type IS NOT NULL").collect())


P = "1234 567890"
GUESSING = [tx(1, at("10:00:00"), result="REJECT", amount="300"),
      tx(2, at("10:05:00"), result="REJECT", amount="200"),
      tx(3, at("10:19:59"), amount="100")]

CASES = {
    "earlier row flagged": (
        dict(rows=[tx(1, at("10:00:00")), tx(2, at("10:59:59"), terminal="TB")]),
        [("1", LABEL_CITY_HOP, P)], [("1", LABEL_CITY_HOP, P)]),
    "one hour is not under one hour": (
        dict(rows=[tx(1, at("10:00:00")), tx(2, at("11:00:00"), terminal="TB")]), [], []),
    "unknown next city": (
        dict(rows=[tx(1, at("10:00:00")), tx(2, at("10:10:00"), terminal="TX")]),
        [("1", LABEL_CITY_HOP, P)], []),
    "amount guessing": (dict(rows=GUESSING), [("3", LABEL_AMOUNT_GUESSING, P)],
                           [("3", LABEL_AMOUNT_GUESSING, P)]),
    "twenty minutes is not under twenty": (
        dict(rows=GUESSING[:2] + [tx(3, at("10:20:00"), amount="100")]), [], []),
    "amounts must fall strictly": (
        dict(rows=GUESSING[:2] + [tx(3, at("10:19:59"), amount="200")]), [], []),
    "two rejects needed": (
        dict(rows=[tx(2, at("10:05:00"), result="REJECT", amount="200"),
                   tx(3, at("10:10:00"), amount="100")]), [], []),
    "passport rule wins": (
        dict(rows=GUESSING, blacklist=[D(2024, 1, 1)]),
        [("1", LABEL_BAD_PASSPORT, P), ("2", LABEL_BAD_PASSPORT, P), ("3", LABEL_BAD_PASSPORT, P)],
        [("1", LABEL_BAD_PASSPORT, P), ("2", LABEL_BAD_PASSPORT, P), ("3", LABEL_BAD_PASSPORT, P)]),
    "two client versions": (dict(rows=GUESSING, client_versions=2), [],
                               [("3", LABEL_AMOUNT_GUESSING, P)]),
    "NULL expiry never expires": (
        dict(rows=[tx(1, at("10:00:00"))], passport_valid_to=None,
             contract_valid_to=D(2024, 1, 29)),
        [("1", LABEL_INVALID_CONTRACT, P)], [("1", LABEL_INVALID_CONTRACT, P)]),
    "unknown cards share one sequence": (
        dict(rows=[tx(1, at("10:00:00"), card="X1"), tx(2, at("10:10:00"), terminal="TB",
                                                        card="X2")]),
        [("1", LABEL_CITY_HOP, None)], []),
    "expiry judged at run time": (
        dict(rows=[tx(1, at("10:00:00", day=10))], passport_valid_to=D(2024, 1, 15)),
        [("1", LABEL_BAD_PASSPORT, P)], []),
    "blacklist date ignored": (
        dict(rows=[tx(1, at("10:00:00", day=10))], blacklist=[D(2024, 1, 15)]),
        [("1", LABEL_BAD_PASSPORT, P)], []),
}


@pytest.mark.parametrize("case", list(CASES))
def test_rule_case(spark, case):
    kwargs, expect_legacy, expect_corrected = CASES[case]
    tables = world(spark, **kwargs)
    assert legacy_labels(spark, *tables) == sorted(expect_legacy)
    assert corrected_labels(spark, *tables) == sorted(expect_corrected)


def test_enrich_as_of_keeps_one_row_per_transaction(spark):
    rows = GUESSING + [tx(4, at("12:00:00"), card="X9"), tx(4, at("12:00:00"), card="X9")]
    tables = world(spark, rows, client_versions=3, blacklist=[D(2024, 1, 1), D(2024, 1, 2)])
    assert enrich_as_of(*tables).count() == len(rows)
    # the legacy joins repeat a transaction once per matching version and entry
    assert enrich_transactions(*tables).count() == 3 * 3 * 2 + 2
