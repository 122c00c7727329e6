"""A warehouse that grows: new and changed days, commits that stop half-way, and removed states. The bank is
made up for the tests and has one card."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from cardwarden.plans import jobs, storage
from cardwarden.plans.daily import DailyLoad, EmptyBatchError
from cardwarden.plans.warehouse import Run, Warehouse
from cardwarden.schemas import SOURCE_SCHEMAS
from cardwarden.sources.tables import BankSources


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def write_bank(spark, folder: Path, days: int, amounts: dict[int, str], clients: list[tuple] | None = None) -> str:
    """``days`` days of one card, with one transaction a day, of the amount given for it or else 1."""
    born = dt.datetime(2024, 2, 1)
    span = [day(n) for n in range(1, days + 1)]
    rows = {
        "card_src": [("9 ", "a", born, None, d) for d in span],
        "account_src": [("a", dt.date(2030, 1, 1), "c", born, None, d) for d in span],
        "client_src": clients or [("c", "L", "F", None, None, "p", None, None, born, None, d) for d in span],
        "transaction_drops": [(str(d.day), f"{d} 08:00:00", amounts.get(d.day, "1"), "9", "PAYMENT", "SUCCESS", "t",
                               f"transactions_{d:%Y%m%d}.csv") for d in span],
        "terminal_drops": [("t", "POS", "X", "Y", f"terminals_{d:%Y%m%d}.xlsx") for d in span],
        "blacklist_drops": [(day(1), "p", f"passport_blacklist_{d:%Y%m%d}.xlsx") for d in span],
    }
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_a_new_day_is_one_load_and_a_changed_one_reloads(spark, tmp_path):
    bank = write_bank(spark, tmp_path, 2, {})
    first = jobs.Context.of(spark, bank).loaded(day(9)).committed()
    assert list(first) == [day(1), day(2)]
    write_bank(spark, tmp_path, 3, {})
    grown = jobs.Context.of(spark, bank).loaded(day(9)).committed()
    assert list(grown) == [day(1), day(2), day(3)]
    assert [grown[d] for d in first] == list(first.values())

    write_bank(spark, tmp_path, 3, {2: "5,50"})
    changed = jobs.Context.of(spark, bank).loaded(day(9))
    assert changed.committed()[day(1)] == first[day(1)]
    assert [str(r.amt) for r in changed.state_after(day(9)).facts().orderBy("trans_id").collect()] == [
        "1.00", "5.50", "1.00"]
    # The changed amount leaves the histories as they were, and the next day's facts.
    assert changed.committed()[day(3)].tables["dims/cards"] == grown[day(3)].tables["dims/cards"]
    assert changed.committed()[day(3)].tables["facts/transactions"] == grown[day(3)].tables["facts/transactions"]

    write_bank(spark, tmp_path, 3, {2: "none"})
    before = changed.committed()
    with pytest.raises(EmptyBatchError):
        jobs.Context.of(spark, bank).loaded(day(9))
    assert changed.committed() == before


def test_the_last_loaded_day_has_the_report(spark, tmp_path):
    bank = write_bank(spark, tmp_path / "bank", 3, {3: "none"})
    load = DailyLoad(spark, BankSources(spark, bank), Warehouse(spark, str(tmp_path / "warehouse")))
    state = load.run_through(day(3)).state_after(day(3))
    assert list(load.failed_days) == [day(3)] and state.day == day(2)
    assert state.report().count() == 2  # the passport is listed
    refreshed = load.refresh_report(day(2), dt.datetime(2024, 4, 1))
    assert {r.report_dt for r in refreshed.collect()} == {dt.datetime(2024, 4, 1)} and refreshed.count() == 2


def test_a_commit_that_stops_half_way_is_not_seen(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.commit([Run(day(1), "one")])
    storage.write_text(spark, f"{tmp_path}/commits/0000000002.json", '{"2024-03-02": {"att')
    assert list(warehouse.committed()) == [day(1)]
    warehouse.commit([Run(day(3), "three")])
    assert list(warehouse.committed()) == [day(1), day(3)]
