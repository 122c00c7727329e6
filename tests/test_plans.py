"""Physical plans: filters reach the Parquet scans, columns are pruned, no product of
two inputs is formed, and no Python runs outside the workbook decoder."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from cardwarden.operators.enrich import enrich_as_of
from cardwarden.operators.history import LEGACY, PRESETS
from cardwarden.plans import jobs
from cardwarden.plans.daily import build_report
from cardwarden.schemas import ACCOUNTS, CARDS, CLIENTS, SOURCE_DIMENSIONS, SOURCE_SCHEMAS, TERMINALS
from cardwarden.sources.tables import BankSources


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def report_plan(spark, tables_dir, preset) -> str:
    ctx = jobs.Context.of(spark, tables_dir, preset)
    day = ctx.days[-1]
    return plan_of(build_report(ctx.state_after(day), ctx.run_ts(day), jobs.default_report_ts(day), preset))


def test_report_plan_has_no_product_and_no_python(spark, tables_dir):
    for preset in PRESETS:
        plan = report_plan(spark, tables_dir, preset)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert bad not in plan, (preset, bad)


def test_report_reads_only_the_fact_columns_it_needs(spark, tables_dir):
    plan = report_plan(spark, tables_dir, LEGACY)
    fact_schemas = [line for line in plan.splitlines()
                    if line.startswith("ReadSchema:") and "trans_id" in line]
    assert fact_schemas
    assert all("oper_type" not in line for line in fact_schemas)


def test_snapshot_and_file_filters_reach_the_scan(spark, tables_dir):
    sources = BankSources(spark, tables_dir)
    day = jobs.Context.of(spark, tables_dir).days[0]
    plan = plan_of(sources.snapshot(CARDS, day))
    assert "PushedFilters: [IsNotNull(snap_dt), EqualTo(snap_dt," in plan
    plan = plan_of(sources.transactions(day))
    assert "StringContains(file_name," in plan


def test_as_of_join_shuffles_the_facts_twice_at_most(spark, tables_dir):
    ctx = jobs.Context.of(spark, tables_dir, "corrected")
    state = ctx.state_after(ctx.days[-1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = enrich_as_of(state.facts(), *map(state.dim, (CARDS, ACCOUNTS, CLIENTS)), state.blacklist(),
                            state.dim(TERMINALS))
        plan = plan_of(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = [step for step in plan.split("\n\n") if re.match(r"\s*\(\d+\) Exchange\n", step)]
    assert 1 <= sum("oper_result" in step for step in exchanges) <= 2


def test_a_load_of_many_days_reads_each_day_apart(spark, tmp_path):
    """Days set apart have the rows that they had, and a day's scan leaves the others out. The rows are made up."""
    days = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    names = [f"{d:transactions_%Y%m%d.csv}" for d in days] + ["notes.txt"]
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [tuple({"file_name": names[i % 4], "snap_dt": days[i % 3]}.get(f.name) for f in schema) for i in range(24)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    sources = BankSources(spark, str(tmp_path))

    def parts(day):
        return [sources.transactions(day), sources.terminals(day), sources.blacklist(day),
                *(sources.snapshot(s, day) for s in SOURCE_DIMENSIONS)]

    before = [[(df.columns, sorted(df.collect(), key=str)) for df in parts(d)] for d in days]
    sources.set_apart(days[:2])
    assert [[(df.columns, sorted(df.collect(), key=str)) for df in parts(d)] for d in days] == before
    assert all("PartitionFilters: [isnotnull(" in plan_of(df) for df in parts(days[0]))
    assert all("PartitionFilters: [isnotnull(" not in plan_of(df) for df in parts(days[2]))


def test_days_set_apart_are_parsed_once(spark, tables_dir):
    """The run time, the facts and the quarantine of a day all read what was parsed for many days together."""
    sources = BankSources(spark, tables_dir)
    days = sources.run_days()[:2]
    before = [sorted(map(repr, sources.tagged_transactions(day).collect())) for day in days]
    assert "RLIKE" in plan_of(sources.tagged_transactions(days[0])).upper()
    sources.set_apart(days)
    assert "RLIKE" not in plan_of(sources.tagged_transactions(days[0])).upper()
    assert [sorted(map(repr, sources.tagged_transactions(day).collect())) for day in days] == before
    assert sources.transactions(days[0]).columns == sources.table("transaction_drops").columns
