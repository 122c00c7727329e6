"""The daily warehouse load: dimension histories, fact appends, the fraud report and
the watermarks, as one all-or-nothing run.

A run for day D reads the state the committed runs before D left, builds every new
table from it and writes them into D's attempt folders (see ``warehouse``). Independent
writes are submitted from a small thread pool so Spark can schedule them side by side.
The watermark table is written last. Then one commit switches readers to the new state, and
the dropped files that the run has consumed move to the archive.
"""

from __future__ import annotations

import copy
import datetime as dt
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators import history as H
from cardwarden.operators.enrich import enrich_as_of, enrich_transactions
from cardwarden.operators.incremental import (
    blacklist_facts,
    extract_incremental,
    filter_new_blacklist,
    quarantined_transactions,
    source_watermark_values,
    valid_transactions,
    watermark_advance,
)
from cardwarden.operators.rules import (
    corrected_rules,
    label_events,
    legacy_rules,
    report_rows,
)
from cardwarden.operators.sequence import card_sequences, report_sequences
from cardwarden.plans import storage
from cardwarden.plans.warehouse import Draft, Run, State, Warehouse
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    WATERMARK_SCHEMA,
)
from cardwarden.sources.tables import BankSources


class EmptyBatchError(RuntimeError):
    """The day's transaction file has no valid row, so the run has no business time."""


class InvalidBatchError(RuntimeError):
    """The day's inputs would corrupt the history (repeated keys, empty snapshot...)."""


class StopRequested(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate a run that dies part-way."""


def batch_run_ts(valid: DataFrame) -> dt.datetime | None:
    """The run's business timestamp: the earliest valid transaction time of its file."""
    return valid.agg(F.min("trans_date")).first()[0]


def labelled_legacy(state: State, run_ts: dt.datetime) -> DataFrame:
    facts, cards = state.facts(), state.dim(CARDS)
    enriched = enrich_transactions(facts, cards, state.dim(ACCOUNTS), state.dim(CLIENTS),
                                   state.blacklist(), state.dim(TERMINALS))
    sequenced = report_sequences(enriched, facts=facts, cards=cards)
    return label_events(sequenced, legacy_rules(run_ts))


def labelled_corrected(state: State) -> DataFrame:
    facts = state.facts()
    rows = enrich_as_of(facts, state.dim(CARDS), state.dim(ACCOUNTS),
                        state.dim(CLIENTS), state.blacklist(), state.dim(TERMINALS))
    return label_events(card_sequences(rows, facts=facts), corrected_rules())


def build_report(state: State, run_ts: dt.datetime, report_ts: dt.datetime,
                 preset: str = H.LEGACY) -> DataFrame:
    """The fraud report over every stored transaction of ``state``."""
    labelled = labelled_legacy(state, run_ts) if preset == H.LEGACY \
        else labelled_corrected(state)
    return report_rows(labelled, report_ts)


class DailyLoad:
    """Runs the daily load of ``sources`` into ``warehouse``.

    ``validate`` checks, before anything is written, that no source snapshot repeats a
    key and that no snapshot is empty while its history is not (an empty snapshot would
    delete the whole dimension); ``allow_empty_snapshot`` lifts the second check.
    """

    def __init__(self, spark: SparkSession, sources: BankSources, warehouse: Warehouse,
                 preset: str = H.LEGACY, validate: bool = True,
                 allow_empty_snapshot: bool = False, parallel_writes: int = 8):
        if preset not in H.PRESETS:
            raise ValueError(f"unknown preset {preset!r}")
        self.spark = spark
        self.sources = sources
        self.warehouse = warehouse
        self.preset = preset
        self.validate = validate
        self.allow_empty_snapshot = allow_empty_snapshot
        self.parallel_writes = parallel_writes
        self.failed_days: dict[dt.date, str] = {}

    def _check_inputs(self, day: dt.date, prev: State) -> None:
        """One small aggregation over the three snapshots: key counts and repeats."""
        parts = [self.sources.snapshot(s, day).select(
            F.lit(s.name).alias("source"), F.col(s.source_key).alias("k")) for s in SOURCE_DIMENSIONS]
        keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
        stats = (keys.groupBy("source", "k").count()
                 .groupBy("source").agg(F.count("*").alias("keys"), F.max("count").alias("most"))
                 .collect())
        seen = {r["source"]: r for r in stats}
        for spec in SOURCE_DIMENSIONS:
            r = seen.get(spec.name)
            if r is not None and r["most"] > 1:
                raise InvalidBatchError(f"{spec.source_table} repeats a key on {day}")
            if r is None and not prev.empty and not self.allow_empty_snapshot:
                raise InvalidBatchError(f"{spec.source_table} has no rows on {day}")

    def run(self, day: dt.date, report_ts: dt.datetime | None = None,
            stop_after: int | None = None, on_write: Callable[[str], None] | None = None,
            with_report: bool = True) -> Run:
        """Load day ``day`` and commit it. Returns the committed run.

        If the day was loaded before, tables whose input is still the same are taken over. ``stop_after``
        makes the writes follow one another and stops the run after that many, leaving an unfinished
        attempt behind, as a crash would. The commit and each archived file count as writes too.
        ``with_report=False`` leaves out the fraud report, which no later day needs.
        """
        report_ts = report_ts or dt.datetime.now().replace(microsecond=0)
        prev, old = self.warehouse.state_before(day), self.warehouse.committed().get(day)
        inputs, attempt = self.sources.fingerprint(day), storage.new_attempt_id()
        files = self.sources.consumed(day, attempt)
        tables: dict[str, str] = {}
        same_file = old is not None and not old.removed and _equal(old.inputs, inputs, "transaction_drops")
        if same_file:
            tables |= {t: old.tables[t] for t in ("facts/transactions", "quarantine/transactions")}
            tagged, valid = None, State(self.spark, [old]).facts()
        else:
            tagged = self.sources.tagged_transactions(day)
            valid = valid_transactions(tagged)
        term_rows = self.sources.terminals(day)
        # The run time and the input checks are independent small jobs: run them side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            pending_ts = pool.submit(batch_run_ts, valid)
            checked = pool.submit(self._check_inputs, day, prev) if self.validate else None
            wm = prev.watermark_values()
            run_ts = pending_ts.result()
            if run_ts is None:
                raise EmptyBatchError(f"no valid transaction in the file of {day}")
            if checked is not None:
                checked.result()

        basis = _digest(self.preset, run_ts, sorted((s, v) for s, v in wm.items() if s != "transactions"),
                        sorted((t, v) for t, v in inputs.items() if t != "transaction_drops"),
                        sorted((t, p) for t, p in prev.latest.tables.items() if t.startswith("dims/"))
                        if prev.latest else [])
        kept = ("dims/", "facts/blacklist", "quarantine/terminals")
        same_histories = old is not None and not old.removed and old.basis == basis
        if same_histories:
            tables |= {t: p for t, p in old.tables.items() if t.startswith(kept)}
        writes: list[tuple[str, DataFrame]] = []
        deltas = {}
        for spec in SOURCE_DIMENSIONS:
            snap = self.sources.snapshot(spec, day)
            delta = extract_incremental(snap, wm.get(spec.name))
            deltas[spec.name] = delta
            hist = prev.dim(spec) if not prev.empty else H.empty_history(self.spark, spec)
            new = H.apply_source_day(hist, snap, delta, spec, run_ts, self.preset)
            writes.append((f"dims/{spec.name}", new))
        term_hist = prev.dim(TERMINALS) if not prev.empty else H.empty_history(self.spark, TERMINALS)
        new_blacklist = filter_new_blacklist(self.sources.blacklist(day), wm.get("blacklist"))
        writes += [
            ("dims/terminals",
             H.apply_terminal_snapshot(term_hist, term_rows, TERMINALS, run_ts, self.preset)),
            ("facts/transactions", valid),
            ("quarantine/transactions", tagged and quarantined_transactions(tagged)),
            ("quarantine/terminals", H.snapshot_conflicts(term_rows, TERMINALS)),
            ("facts/blacklist", blacklist_facts(new_blacklist)),
        ]

        done = 0

        def record(name: str) -> None:
            nonlocal done
            done += 1
            if on_write:
                on_write(name)
            if stop_after is not None and done >= stop_after:
                raise StopRequested(f"stopped after writing {name}")

        def place(table: str) -> str:
            tables[table] = self.warehouse.new_folder(table, day, attempt)
            return tables[table]

        self._write_all([(t, df, place(t)) for t, df in writes if t not in tables], record,
                        1 if stop_after is not None else self.parallel_writes)

        run = Run(day, attempt, run_ts, tables, inputs, basis, files)
        staged = source_watermark_values(deltas, new_blacklist, State(self.spark, [run]).facts())
        # The five new watermark values are computed while the report is written; the
        # watermark table itself is written last, from those values.
        with ThreadPoolExecutor(max_workers=1) as pool:
            marks = pool.submit(lambda: watermark_advance(prev.watermarks(), staged).collect())
            if with_report:
                self._write_report(State(self.spark, prev.runs, pending=run), run, report_ts)
                record("report")
            rows = marks.result()
        self.spark.createDataFrame(rows, WATERMARK_SCHEMA).coalesce(1).write.parquet(place("watermarks"))
        record("watermarks")
        self.warehouse.commit([run])
        record("commit")
        if not isinstance(self.warehouse, Draft):
            self.sources.settle([run], record)
        return run

    def _write_report(self, state: State, run: Run, report_ts: dt.datetime) -> None:
        path = self.warehouse.new_folder("report", run.day, storage.new_attempt_id())
        build_report(state, run.run_ts, report_ts, self.preset).write.parquet(path)
        run.tables["report"] = path

    def refresh_report(self, day: dt.date, report_ts: dt.datetime) -> DataFrame:
        """Build the report of the last run up to ``day`` anew and switch readers to it. Returns the stored
        report. Until then they see the one before in full."""
        state = self.warehouse.state_after(day)
        if state.empty:
            raise EmptyBatchError(f"nothing was loaded up to {day}")
        run = replace(state.latest, tables=dict(state.latest.tables))
        self._write_report(state, run, report_ts)
        self.warehouse.commit([run])
        return self.warehouse.state_after(day).report()

    def _write_all(self, writes: list[tuple[str, DataFrame, str]],
                   record: Callable[[str], None], at_once: int) -> None:
        if at_once <= 1:
            for name, df, path in writes:
                df.write.parquet(path)
                record(name)
            return
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            futures = [(name, pool.submit(df.write.parquet, path)) for name, df, path in writes]
            for name, fut in futures:
                fut.result()
                record(name)

    def run_through(self, last_day: dt.date, report_ts: dt.datetime | None = None,
                    with_report: bool = True) -> Warehouse:
        """Bring the warehouse up to ``last_day``: load every day that is new or whose input has changed, in
        order, and all days after a changed one, which build on it.

        New days commit one by one. If a loaded day changes, it and all later ones switch together,
        so readers see either the old state or the new one in full. Only the last day gets a fraud
        report, and none if ``with_report`` is False. A new day without any valid transaction commits nothing
        and is reported in ``self.failed_days``. A day whose input would corrupt a history, or a loaded day
        that loses its last valid transaction, ends the replay with an error that names it.
        """
        committed = self.warehouse.committed()
        self.sources.settle(list(committed.values()))  # of a load that stopped after its commit
        outdated = set(self.sources.outdated_days(committed, last_day))
        if not outdated:
            return self.warehouse
        first, behind = min(outdated), False
        loader = self
        if any(d >= first for d in committed):
            loader = replace_warehouse(self, Draft(self.warehouse))
        self.sources.set_apart(sorted(outdated | {d for d in committed if d > first}))
        for d in sorted(outdated | {d for d in committed if d > first}):
            if d not in outdated and not behind:
                continue
            try:
                loader.run(d, report_ts, with_report=False)
                behind = True
            except EmptyBatchError as err:
                if d in committed:
                    raise
                self.failed_days[d] = str(err)
            except InvalidBatchError as err:
                raise InvalidBatchError(f"the load of {d} was refused: {err}") from err
        if behind and with_report:
            last = max(loader.warehouse.committed())
            loader.refresh_report(last, report_ts or dt.datetime.now().replace(microsecond=0))
        if isinstance(loader.warehouse, Draft):
            loader.warehouse.publish()
            self.sources.settle(list(self.warehouse.committed().values()))
        return self.warehouse


def replace_warehouse(loader: DailyLoad, warehouse: Warehouse) -> DailyLoad:
    """The same load into another warehouse."""
    other = copy.copy(loader)
    other.warehouse = warehouse
    return other


def _equal(old: dict[str, str], new: dict[str, str], table: str) -> bool:
    return table in old and old[table] == new.get(table)


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()
