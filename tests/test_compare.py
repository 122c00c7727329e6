"""Comparisons, cases and histories from snapshots, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from cardwarden.operators import cases
from cardwarden.schemas import CARDS, OPEN_END

T = dt.datetime(2024, 3, 1, 12)
HOUR = dt.timedelta(hours=1)


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def history(spark, rows):
    """Made-up card versions: (card, account, is open, is deleted)."""
    return spark.createDataFrame([(c, a, T, OPEN_END if is_open else T, gone) for c, a, is_open, gone in rows],
                                 CARDS.history_schema)


def test_cases_open_after_a_gap(spark):
    rows = [("c", "1", T, 5, "SUCCESS", "b"), ("c", "1", T, 5, "SUCCESS", "b"), ("c", "2", T + 24 * HOUR, 7, "REJECT", "a"),
            ("c", "3", T + 49 * HOUR, None, "SUCCESS", "a"), ("c", "4", T + 49 * HOUR, 2, "SUCCESS", "a"),
            ("c", "5", T + 30 * HOUR, 9, "SUCCESS", None), (None, "6", T, 1, "SUCCESS", "a")]
    labelled = spark.createDataFrame(rows, "client_id string, trans_id string, trans_date timestamp_ntz, "
                                     "amt int, oper_result string, event_type string")
    assert found(cases.fraud_cases(labelled, 24 * HOUR)) == [
        ("c", T, T + 24 * HOUR, ["a", "b"], 2, 5), ("c", T + 49 * HOUR, T + 49 * HOUR, ["a"], 2, 2)]


def test_history_of_snapshots(spark):
    def day(n: int) -> dt.date:
        return dt.date(2024, 3, n)

    # No snapshot was taken on the 3rd, so the 2nd and the 4th follow each other.
    rows = [("a", "1", 1), ("a", "1", 2), ("a", "2", 4), ("b", None, 1), ("b", None, 4), ("b", None, 4), ("c", "1", 2)]
    snapshots = spark.createDataFrame([(c, a, T, T, day(n)) for c, a, n in rows],
                                      "card_num string, account string, create_dt timestamp_ntz, "
                                      "update_dt timestamp_ntz, snap_dt date")
    days = spark.createDataFrame([(day(n),) for n in (1, 2, 4)], "snap_dt date")
    built = cases.history_of_snapshots(snapshots, days, CARDS)

    def at(n: int) -> dt.datetime:
        return dt.datetime(2024, 3, 1) + dt.timedelta(days=n - 1)

    assert built.schema.names == CARDS.history_schema.names
    assert found(built) == sorted([
        ("a", "1", at(1), at(3), 0), ("a", "2", at(4), OPEN_END, 0), ("b", None, at(1), at(1), 0),
        ("b", None, at(2), at(3), 1), ("b", None, at(4), OPEN_END, 0), ("c", "1", at(2), at(3), 0),
        ("c", "1", at(4), OPEN_END, 1)], key=repr)
