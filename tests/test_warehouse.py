"""Jobs over the input tables: each closed-form job against its SQL, and the
properties of the daily load (retries, interrupted runs, the corrected preset)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwarden.plans import jobs
from cardwarden.plans.daily import StopRequested
from cardwarden.plans.warehouse import Warehouse
from tests.compare import diff

JOB_OF = {
    "card_delta_extract": jobs.card_delta_extract,
    "account_delta_extract": jobs.account_delta_extract,
    "client_delta_extract": jobs.client_delta_extract,
    "new_blacklist_entries": jobs.new_blacklist_entries,
    "blacklist_fact_load": jobs.blacklist_fact_load,
    "transaction_fact_load": jobs.transaction_fact_load,
    "fact_append_batch": jobs.fact_append_batch,
    "watermark_update": jobs.watermark_update,
    "watermark_read": jobs.watermark_read_job,
    "batch_run_ts": jobs.batch_run_ts_job,
    "source_key_snapshot": jobs.source_key_snapshot,
    "delta_key_validation": jobs.delta_key_validation,
    "duplicate_transaction_audit": jobs.duplicate_transaction_audit,
    "late_transaction_audit": jobs.late_transaction_audit,
    "city_hop_minimum": jobs.city_hop_minimum,
}


def _report_rows(df):
    return sorted(tuple(r) for r in df.select([F.col(c).cast("string") for c in df.columns]).collect())


def test_restarted_day_equals_clean_day(spark, tables_dir):
    clean = jobs.daily_load(spark, tables_dir)
    restarted = jobs.daily_load_restart(spark, tables_dir, stop_after=3)
    assert _report_rows(restarted) == _report_rows(clean)


def test_committed_days_are_not_loaded_again(spark, tables_dir):
    ctx = jobs.Context.of(spark, tables_dir)
    last = ctx.days[-2]
    before = ctx.loaded(last).committed()
    assert [d for d in before if d <= last] == ctx.days[:-1]
    assert ctx.loaded(last).committed() == before


def test_stopped_run_leaves_as_many_tables_as_asked(spark, tables_dir, tmp_path):
    ctx = jobs.Context.of(spark, tables_dir)
    loader = ctx.loader(Warehouse(spark, str(tmp_path)))
    for finished in (1, 4):
        before = len(list(tmp_path.rglob("_SUCCESS")))
        with pytest.raises(StopRequested):
            loader.run(ctx.days[0], stop_after=finished)
        assert len(list(tmp_path.rglob("_SUCCESS"))) == before + finished
    assert not loader.warehouse.committed()


def test_report_keeps_only_labelled_rows(spark, tables_dir):
    labels = jobs.transaction_event_labels(spark, tables_dir)
    report = jobs.fraud_report(spark, tables_dir)
    assert report.count() == labels.where(F.col("event_type").isNotNull()).count()
    assert report.count() > 0


def test_corrected_history_has_one_open_row_per_key(spark, tables_dir):
    for spec_job in (jobs.client_history_load_corrected, jobs.terminal_history_load_corrected):
        hist = spec_job(spark, tables_dir)
        key = hist.columns[0]
        open_rows = hist.where(F.col("effective_to") == F.lit("5999-12-01 00:00:00").cast("timestamp_ntz"))
        assert open_rows.groupBy(key).count().where("count > 1").count() == 0


def test_as_of_enrichment_keeps_the_transaction_count(spark, tables_dir):
    rows = jobs.enrich_transactions_as_of(spark, tables_dir)
    ctx = jobs.Context.of(spark, tables_dir, "corrected")
    facts = ctx.state_after(ctx.days[-1]).facts()
    assert rows.count() == facts.count()


def test_fact_retry_replaces_its_own_batch(spark, tables_dir):
    stored = jobs.fact_append_batch(spark, tables_dir)
    per_day = {r["batch"]: r["count"] for r in stored.groupBy("batch").count().collect()}
    for day, n in per_day.items():
        assert n == jobs.transaction_fact_load(spark, tables_dir, day).count()
