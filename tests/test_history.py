"""Dimension history, change detection, watermarks and scalar parsing on small inputs
built in the test (names, numbers and dates are made up)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from cardwarden.functions.expressions import full_name, parse_amount, parse_trans_date
from cardwarden.operators import history as H
from cardwarden.operators.incremental import (
    extract_incremental,
    initial_watermarks,
    staged_maximum,
    watermark_advance,
)
from cardwarden.schemas import CLIENT_SRC_SCHEMA, CLIENTS, OPEN_END, TERMINALS

T = dt.datetime
D = dt.date


def snapshot(spark, rows):
    """Client snapshot rows: (client_id, phone, create_dt, update_dt)."""
    full = [(k, "Petrov", "Petr", None, D(1970, 1, 1), "1111 222222", None, phone, c, u,
             D(2024, 1, 1)) for k, phone, c, u in rows]
    return spark.createDataFrame(full, CLIENT_SRC_SCHEMA).drop("snap_dt")


def step(spark, hist, snap, watermark, run_ts, preset):
    delta = extract_incremental(snap, watermark)
    return H.apply_source_day(hist, snap, delta, CLIENTS, run_ts, preset)


def versions(hist, key="K1"):
    return sorted((r["effective_from"], r["effective_to"], r["deleted_flg"])
                  for r in hist.where(F.col("client_id") == key).collect())


def run_three_days(spark, preset):
    hist = H.empty_history(spark, CLIENTS)
    day1 = snapshot(spark, [("K1", "+7 1", T(2023, 12, 1), None), ("K2", "+7 2", T(2023, 12, 1), None)])
    hist = step(spark, hist, day1, T(1900, 1, 1), T(2024, 1, 2), preset)
    hist = spark.createDataFrame(hist.collect(), CLIENTS.history_schema)
    day2 = snapshot(spark, [("K1", "+7 9", T(2023, 12, 1), T(2024, 1, 15)),
                            ("K2", "+7 2", T(2023, 12, 1), None)])
    hist = step(spark, hist, day2, T(2023, 12, 1), T(2024, 1, 16), preset)
    hist = spark.createDataFrame(hist.collect(), CLIENTS.history_schema)
    day3 = snapshot(spark, [("K2", "+7 2", T(2023, 12, 1), None)])
    hist = step(spark, hist, day3, T(2024, 1, 15), T(2024, 1, 21), preset)
    return spark.createDataFrame(hist.collect(), CLIENTS.history_schema), day3


def test_deletion_closes_every_row_under_legacy(spark):
    hist, _ = run_three_days(spark, H.LEGACY)
    end = T(2024, 1, 20)
    assert versions(hist) == [(T(2023, 12, 1), end, 0), (T(2024, 1, 15), end, 0),
                              (T(2024, 1, 21), end, 1)]


def test_deletion_closes_only_the_current_version_when_corrected(spark):
    hist, _ = run_three_days(spark, H.CORRECTED)
    assert versions(hist) == [(T(2023, 12, 1), T(2024, 1, 14), 0),
                              (T(2024, 1, 15), T(2024, 1, 20), 0),
                              (T(2024, 1, 21), OPEN_END, 1)]


def test_deleted_key_gets_no_second_tombstone(spark):
    for preset in H.PRESETS:
        hist, day3 = run_three_days(spark, preset)
        again = step(spark, hist, day3, T(2024, 1, 15), T(2024, 1, 22), preset)
        assert versions(again) == versions(hist)


def test_change_at_the_watermark_is_skipped(spark):
    snap = snapshot(spark, [("K1", "a", T(2023, 12, 1), T(2024, 1, 15, 23, 59, 59)),
                            ("K2", "b", T(2024, 1, 15, 23, 59, 59), None),
                            ("K3", "c", T(2023, 12, 1), T(2024, 1, 16))])
    keys = sorted(r["client_id"] for r in
                  extract_incremental(snap, T(2024, 1, 15, 23, 59, 59)).collect())
    assert keys == ["K3"]
    assert extract_incremental(snap, None).count() == 3


def test_empty_delta_keeps_the_watermark(spark):
    old = initial_watermarks(spark)
    empty = snapshot(spark, []).where(F.lit(False))
    staged = staged_maximum("clients", empty, F.coalesce("update_dt", "create_dt"))
    new = {r["source"]: r["last_update_dttm"] for r in watermark_advance(old, staged).collect()}
    assert new["clients"] == T(1900, 1, 1)
    assert len(new) == 5


def terminal_rows(spark, rows):
    return spark.createDataFrame(rows, "terminal_id string, terminal_type string, "
                                       "terminal_city string, terminal_address string")


def test_terminal_changes_under_both_presets(spark):
    start = H.empty_history(spark, TERMINALS)
    day1 = terminal_rows(spark, [("P1", "POS", "A", "x"), ("P2", "POS", "A", "y")])
    day2 = terminal_rows(spark, [("P1", "POS", "B", "x"), ("P2", "POS", "A", "y")])
    run1, run2 = T(2024, 3, 1, 0, 5), T(2024, 3, 2, 0, 7)

    ref = H.apply_terminal_snapshot(start, day1, TERMINALS, run1, H.LEGACY)
    ref = H.apply_terminal_snapshot(ref, day2, TERMINALS, run2, H.LEGACY)
    rows = sorted((r["terminal_id"], r["terminal_city"], r["effective_from"]) for r in ref.collect())
    # new keys start a day late; a changed terminal adds nothing
    assert rows == [("P1", "A", T(2024, 3, 2, 0, 5)), ("P2", "A", T(2024, 3, 2, 0, 5))]

    cor = H.apply_terminal_snapshot(start, day1, TERMINALS, run1, H.CORRECTED)
    cor = H.apply_terminal_snapshot(cor, day2, TERMINALS, run2, H.CORRECTED)
    rows = sorted((r["terminal_id"], r["terminal_city"], r["effective_from"], r["effective_to"])
                  for r in cor.collect())
    assert rows == [("P1", "A", run1, run2 - dt.timedelta(days=1)),
                    ("P1", "B", run2, OPEN_END),
                    ("P2", "A", run1, OPEN_END)]


def test_greatest_of_conflicting_terminal_rows_is_kept(spark):
    rows = terminal_rows(spark, [("P1", "POS", None, "z"), ("P1", "POS", "A", "x"), ("P1", "ATM", "B", "y"),
                                 ("P2", "POS", "A", "y"), ("P2", "POS", "A", "y")])
    run = T(2024, 3, 1, 0, 5)
    hist = H.apply_terminal_snapshot(H.empty_history(spark, TERMINALS), rows, TERMINALS, run, H.CORRECTED)
    assert sorted((r["terminal_id"], r["terminal_type"], r["terminal_city"]) for r in hist.collect()) == [
        ("P1", "POS", "A"), ("P2", "POS", "A")]
    assert [r["terminal_id"] for r in H.snapshot_conflicts(rows, TERMINALS).collect()] == ["P1"] * 3


def test_full_name_keeps_both_spaces(spark):
    df = spark.createDataFrame([("Ivanov", "Ivan", None), (None, None, None), ("A", "B", "C")],
                               "last_name string, first_name string, patronymic string")
    assert [r[0] for r in df.select(full_name()).collect()] == ["Ivanov Ivan ", "  ", "A B C"]


def test_parsing_amounts_and_times(spark):
    df = spark.createDataFrame(
        [("1046,40", "2024-03-01 10:00:00"), ("500", "2024-02-30 10:00:00"),
         ("1046.40", "2024-03-01T10:00:00"), (None, "2024-03-01 23:59:59")],
        "amount string, transaction_date string")
    out = df.select(parse_amount("amount").alias("a"),
                    parse_trans_date("transaction_date").alias("t")).collect()
    assert [r["a"] for r in out] == [Decimal("1046.40"), Decimal("500.00"), None, None]
    assert [r["t"] for r in out] == [T(2024, 3, 1, 10), None, None, T(2024, 3, 1, 23, 59, 59)]


def test_a_day_reads_the_history_once_and_equals_its_single_steps(spark, tmp_path):
    end, old = OPEN_END, T(2023, 12, 1)
    rows = [("K1", old, end, 0), ("K2", old, end, 0), ("K2", T(2023, 12, 5), end, 0), ("K2", T(2023, 11, 1), old, 0),
            ("K3", old, end, 1), ("K4", old, T(2023, 12, 9), 0), ("K5", old, end, 0), (None, old, end, 0)]
    spark.createDataFrame([(k, "Petrov", "Petr", None, D(1970, 1, 1), "1111 222222", None, "+7 1", *rest)
                           for k, *rest in rows], CLIENTS.history_schema).write.parquet(f"{tmp_path}/history")
    hist = spark.read.schema(CLIENTS.history_schema).parquet(f"{tmp_path}/history")
    snap = snapshot(spark, [("K1", "+7 9", old, T(2024, 1, 15)), ("K5", "+7 1", old, None), ("K6", "+7 6", T(2024, 1, 15), None)])
    delta, run_ts = extract_incremental(snap, T(2024, 1, 1)), T(2024, 1, 16)
    closed, new = H.close_superseded(hist, delta, CLIENTS), H.version_rows(delta, CLIENTS)
    gone = H.vanished_current_rows(closed, H.snapshot_keys(snap, CLIENTS), CLIENTS)
    keys, stones = gone.select("client_id").distinct(), H.tombstones(gone, run_ts)
    expected = {
        H.LEGACY: H.close_deleted(closed.union(new).union(stones), keys, CLIENTS, run_ts),
        H.CORRECTED: H.close_deleted(closed, keys, CLIENTS, run_ts, current_only=True).union(new).union(stones)}
    for preset, steps in expected.items():
        day = H.apply_source_day(hist, snap, delta, CLIENTS, run_ts, preset)
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            day.explain()
        assert plan.getvalue().count("FileScan parquet") == 1, preset
        assert sorted(map(repr, day.collect())) == sorted(map(repr, steps.collect())), preset
