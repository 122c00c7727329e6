"""Warehouse layout and its all-or-nothing commits.

Parquet has no multi-table transactions, so every run of the daily load writes into
folders of its own attempt and never overwrites anything:

    <root>/dims/<cards|accounts|clients|terminals>/run=<day>/attempt=<id>/
    <root>/facts/<transactions|blacklist>/batch=<day>/attempt=<id>/
    <root>/quarantine/<transactions|terminals>/batch=<day>/attempt=<id>/
    <root>/report/run=<day>/attempt=<id>/
    <root>/watermarks/run=<day>/attempt=<id>/
    <root>/commits/<number>.json                   <- written last: the commit

A commit is one small file that names, for every run day, the folders of its tables, what it
was loaded from and which dropped files it consumed. Readers take the newest complete commit. So
one commit can switch several days at once, an unfinished run stays invisible, and a table that
a later load leaves as it was is named again instead of being written again.

Dimensions and the report are whole tables for each run. Facts are the union of the batches up to
the day asked for.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.incremental import initial_watermarks
from cardwarden.plans import storage
from cardwarden.schemas import (
    FACT_BLACKLIST_SCHEMA,
    FACT_TRANSACTION_SCHEMA,
    QUARANTINE_SCHEMA,
    REPORT_SCHEMA,
    TERMINAL_CONFLICT_SCHEMA,
    WATERMARK_SCHEMA,
    DimensionSpec,
)

#: Tables of a batch, which later states still read. The others belong to one state only.
BATCH_TABLES = ("facts/transactions", "facts/blacklist", "quarantine/transactions", "quarantine/terminals")


class StateRemovedError(LookupError):
    """The state asked for was removed to free its storage."""


@dataclass(frozen=True)
class ConsumedFile:
    """A dropped file that a run has loaded, and where it is kept afterwards."""

    name: str
    length: int
    modified: int
    archived: str

    def same_as(self, other: storage.StoredFile) -> bool:
        return (self.name, self.length, self.modified) == (other.name, other.length, other.modified)


@dataclass(frozen=True)
class Run:
    """One run day: the folders of its tables, and what they were made from."""

    day: dt.date
    attempt: str
    run_ts: dt.datetime | None = None
    tables: dict[str, str] = field(default_factory=dict)
    inputs: dict[str, str] = field(default_factory=dict)  # a fingerprint for each source
    basis: str = ""  # what the histories were made from
    files: tuple[ConsumedFile, ...] = ()
    removed: bool = False  # only the tables of its batch are left

    def to_json(self) -> dict:
        return {"attempt": self.attempt, "run_ts": self.run_ts and self.run_ts.isoformat(),
                "tables": self.tables, "inputs": self.inputs, "basis": self.basis,
                "files": [vars(f) for f in self.files], "removed": self.removed}

    @classmethod
    def from_json(cls, day: str, stored: dict) -> Run:
        run_ts = stored["run_ts"] and dt.datetime.fromisoformat(stored["run_ts"])
        return cls(**stored | {"day": dt.date.fromisoformat(day), "run_ts": run_ts,
                               "files": tuple(ConsumedFile(**f) for f in stored["files"])})


class Warehouse:
    """A warehouse rooted at ``root``. A warehouse may start from another one's committed
    state up to ``parent_through`` (used to replay one day without copying the past)."""

    def __init__(self, spark: SparkSession, root: str, parent: Warehouse | None = None,
                 parent_through: dt.date | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parent = parent
        self.parent_through = parent_through
        self.made: set[str] = set()  # folders written through this object

    def _own(self) -> tuple[int, dict[dt.date, Run]]:
        """The number of the last commit file, and the runs of the newest complete one."""
        paths = storage.glob(self.spark, f"{self.root}/commits/*.json")
        last = int(paths[-1].rsplit("/", 1)[1].removesuffix(".json")) if paths else 0
        for path in reversed(paths):
            try:
                stored = json.loads(storage.read_text(self.spark, path))
            except json.JSONDecodeError:  # its writer stopped half-way
                continue
            return last, {(run := Run.from_json(day, r)).day: run for day, r in stored.items()}
        return last, {}

    def committed(self) -> dict[dt.date, Run]:
        """What readers see: the run of each day, in order."""
        runs: dict[dt.date, Run] = {}
        if self.parent is not None:
            runs = {day: run for day, run in self.parent.committed().items()
                    if self.parent_through is None or day <= self.parent_through}
        return dict(sorted((runs | self._own()[1]).items()))

    def commit(self, runs: Iterable[Run]) -> None:
        """Switch readers to these runs, all at once. Of two writers at the same time one fails."""
        last, own = self._own()
        own |= {run.day: run for run in runs}
        text = json.dumps({day.isoformat(): run.to_json() for day, run in sorted(own.items())})
        storage.write_once(self.spark, f"{self.root}/commits/{last + 1:010d}.json", text)

    def state_after(self, day: dt.date) -> State:
        """What a reader sees after the runs up to ``day``: empty before the first."""
        runs = [r for d, r in self.committed().items() if d <= day]
        if runs and runs[-1].removed:
            raise StateRemovedError(f"the state after {runs[-1].day} was removed")
        return State(self.spark, runs)

    def state_before(self, day: dt.date) -> State:
        return self.state_after(day - dt.timedelta(days=1))

    def new_folder(self, table: str, day: dt.date, attempt: str) -> str:
        part = "batch" if table in BATCH_TABLES else "run"
        path = f"{self.root}/{table}/{part}={day.isoformat()}/attempt={attempt}"
        self.made.add(path)
        return path

    def keep_last(self, keep: int) -> list[str]:
        """Remove every state older than those of the last ``keep`` run days, and free its storage.

        Facts stay, as later states read them. Readers lose the old states first, by a commit. Then
        the folders that no state names any more are deleted, if this object has written them.
        The others are returned: whoever owns the storage decides about folders of earlier
        processes. Doing it again changes nothing.
        """
        if keep < 1:
            raise ValueError("at least one state is kept")
        runs = self.committed()
        old = [run for run in list(runs.values())[:-keep] if not run.removed]
        if old:
            self.commit(replace(run, removed=True, tables={
                t: path for t, path in run.tables.items() if t in BATCH_TABLES}) for run in old)
        named = {path for run in self.committed().values() for path in run.tables.values()}
        unused = sorted(({path for run in old for path in run.tables.values()} | self.made) - named)
        for path in unused:
            if path in self.made:
                storage.delete_folder(self.spark, path)
                self.made.discard(path)
                unused = [p for p in unused if p != path]
        return unused


class Draft(Warehouse):
    """Runs that build on each other while readers still see the state before. ``publish`` commits
    them together."""

    def __init__(self, target: Warehouse):
        super().__init__(target.spark, target.root)
        self.target = target
        self.made = target.made
        self.runs: dict[dt.date, Run] = {}

    def committed(self) -> dict[dt.date, Run]:
        return dict(sorted((self.target.committed() | self.runs).items()))

    def commit(self, runs: Iterable[Run]) -> None:
        self.runs |= {run.day: run for run in runs}

    def publish(self) -> None:
        if self.runs:
            self.target.commit(self.runs.values())


@dataclass
class State:
    """The committed runs a reader sees; ``pending`` adds one uncommitted run whose tables
    are being built (the daily load reads its own fresh dimensions for the report)."""

    spark: SparkSession
    runs: list[Run]
    pending: Run | None = None

    @property
    def empty(self) -> bool:
        return not self.runs and self.pending is None

    @property
    def latest(self) -> Run | None:
        return self.pending or (self.runs[-1] if self.runs else None)

    @property
    def day(self) -> dt.date | None:
        return self.latest.day if self.latest else None

    def _all_runs(self) -> list[Run]:
        return self.runs + ([self.pending] if self.pending else [])

    def _read(self, runs: list[Run], table: str, schema, with_batch: bool = False) -> DataFrame:
        paths = [r.tables[table] for r in runs if table in r.tables]
        if not paths:
            df = self.spark.createDataFrame([], schema)
            return df.withColumn("batch", F.lit(None).cast("date")) if with_batch else df
        df = self.spark.read.schema(schema).parquet(*paths)
        return _with_day(df, "batch", "batch") if with_batch else df

    def dim(self, spec: DimensionSpec) -> DataFrame:
        return self._read([self.latest] if self.latest else [], f"dims/{spec.name}", spec.history_schema)

    def facts(self, with_batch: bool = False) -> DataFrame:
        return self._read(self._all_runs(), "facts/transactions", FACT_TRANSACTION_SCHEMA, with_batch)

    def facts_of(self, day: dt.date) -> DataFrame:
        return self._read([r for r in self._all_runs() if r.day == day], "facts/transactions",
                          FACT_TRANSACTION_SCHEMA)

    def blacklist(self, with_batch: bool = False) -> DataFrame:
        return self._read(self._all_runs(), "facts/blacklist", FACT_BLACKLIST_SCHEMA, with_batch)

    def blacklist_of(self, day: dt.date) -> DataFrame:
        return self._read([r for r in self._all_runs() if r.day == day], "facts/blacklist",
                          FACT_BLACKLIST_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._read(self._all_runs(), "quarantine/transactions", QUARANTINE_SCHEMA)

    def terminal_conflicts(self) -> DataFrame:
        """Rows of terminal files that disagreed about a terminal, with their ``batch``."""
        return self._read(self._all_runs(), "quarantine/terminals", TERMINAL_CONFLICT_SCHEMA, with_batch=True)

    def report(self) -> DataFrame:
        """The stored report; empty if the last run has built none."""
        return self._read([self.latest] if self.latest else [], "report", REPORT_SCHEMA)

    def watermarks(self) -> DataFrame:
        if not self.runs:
            return initial_watermarks(self.spark)
        return self._read([self.runs[-1]], "watermarks", WATERMARK_SCHEMA)

    def watermark_history(self) -> DataFrame:
        """Every committed run's watermark table, with its ``run_day``."""
        return self._per_run("watermarks", WATERMARK_SCHEMA)

    def report_history(self) -> DataFrame:
        """Every committed run's report, with its ``run_day``."""
        return self._per_run("report", REPORT_SCHEMA)

    def _per_run(self, table: str, schema) -> DataFrame:
        df = self._read(self.runs, table, schema)
        if not any(table in r.tables for r in self.runs):
            return df.withColumn("run_day", F.lit(None).cast("date"))
        return _with_day(df, "run", "run_day")

    def watermark_values(self) -> dict[str, dt.datetime | None]:
        """The five watermarks as driver-side values (five rows), for literal filters."""
        return {r["source"]: r["last_update_dttm"] for r in self.watermarks().collect()}


def _with_day(df: DataFrame, part: str, name: str) -> DataFrame:
    """Add the day in the name of the folder that holds the row's file."""
    day = F.regexp_extract(F.col("_metadata.file_path"), part + r"=(\d{4}-\d{2}-\d{2})", 1)
    return df.withColumn(name, F.to_date(day))
