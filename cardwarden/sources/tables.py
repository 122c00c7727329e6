"""The bank's inputs as Parquet tables: daily source snapshots and the rows of dropped files.

``card_src``, ``account_src`` and ``client_src`` hold one snapshot per run day
(``snap_dt``). ``transaction_drops``, ``terminal_drops`` and ``blacklist_drops`` hold the
rows of the daily dropped files, each tagged with the ``file_name`` that carried it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.expressions import date_literal, file_day, file_of_day
from cardwarden.operators.incremental import tag_transaction_rows
from cardwarden.plans import storage
from cardwarden.plans.warehouse import ConsumedFile, Run
from cardwarden.schemas import SOURCE_DIMENSIONS, SOURCE_SCHEMAS, DimensionSpec

SNAPSHOTS = tuple(s.source_table for s in SOURCE_DIMENSIONS)


class BankSources:
    """Reads the six input tables stored as ``<root>/<name>.parquet``."""

    #: The tables that hold the rows of many days.
    TABLES = tuple(SOURCE_SCHEMAS)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._signature = ""
        self._tables: dict[str, DataFrame] = {}
        self._files: dict[str, dict[str, dt.date | None]] = {}
        self._apart: dict[dt.date, dict[str, DataFrame]] = {}
        self._seen = ""
        self._prints: dict[dt.date, dict[str, str]] = {}

    def table(self, name: str) -> DataFrame:
        """One input table. Its files are listed and their schema read once, until ``signature`` changes."""
        if name not in self._tables:
            df = self.spark.read.parquet(f"{self.root}/{name}.parquet")
            self._tables[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name)
                                            for f in SOURCE_SCHEMAS[name].fields])
        return self._tables[name]

    def file_days(self, name: str) -> dict[str, dt.date | None]:
        """The dropped files whose rows a table holds, each with the day in its name. Days are taken from the
        distinct names: a condition on the day would be tested on every row."""
        if name not in self._files:
            names = self.table(name).select("file_name").distinct()
            self._files[name] = dict(map(tuple, names.select("file_name", file_day()).collect()))
        return self._files[name]

    def set_apart(self, days: Iterable[dt.date]) -> None:
        """Copy the rows of ``days``, apart by day, into the working folder, transactions as parsed. Loading many
        days then takes one pass over the tables, not several for each day."""
        self.signature()
        new = [d for d in days if d not in self._apart]
        if len(new) < 2:
            return
        folder = storage.scratch_folder(self.spark, "days")

        def copy(name: str) -> DataFrame:
            df, part = self.table(name), "snap_dt" if name in SNAPSHOTS else "file_name"
            wanted = new if part == "snap_dt" else [f for f, day in self.file_days(name).items() if day in new]
            if name == "transaction_drops":
                df = tag_transaction_rows(df)
            df.where(F.col(part).isin(wanted)).write.partitionBy(part).parquet(f"{folder}/{name}")
            return self.spark.read.schema(df.schema).parquet(f"{folder}/{name}").select(df.columns)

        with ThreadPoolExecutor(max_workers=len(self.TABLES)) as pool:
            found = dict(zip(self.TABLES, pool.map(copy, self.TABLES)))
        self._apart |= dict.fromkeys(new, found)

    def _table_with(self, name: str, day: dt.date) -> DataFrame:
        """A table with all rows of ``day``: those set apart, or else the whole."""
        return self._apart.get(day, {}).get(name, self.table(name))

    def snapshot(self, spec: DimensionSpec, day: dt.date) -> DataFrame:
        """One run day's snapshot of a source table, without ``snap_dt``."""
        df = self._table_with(spec.source_table, day)
        return df.where(F.col("snap_dt") == date_literal(day)).drop("snap_dt")

    def drop_rows(self, table: str, day: dt.date) -> DataFrame:
        """The rows of the file of ``table`` stamped with ``day``, in their stored form."""
        return self._table_with(table, day).where(file_of_day(day)).select(self.table(table).columns)

    def transactions(self, day: dt.date) -> DataFrame:
        return self.drop_rows("transaction_drops", day)

    def tagged_transactions(self, day: dt.date) -> DataFrame:
        """The day's transaction rows, parsed, each with the reason why it is invalid or NULL."""
        if day in self._apart and "transaction_drops" in self._apart[day]:
            return self._apart[day]["transaction_drops"].where(file_of_day(day))
        return tag_transaction_rows(self.transactions(day))

    def terminals(self, day: dt.date) -> DataFrame:
        return self.drop_rows("terminal_drops", day)

    def blacklist(self, day: dt.date) -> DataFrame:
        return self.drop_rows("blacklist_drops", day)

    def run_days(self) -> list[dt.date]:
        """Run days in order: the days stamped on the dropped transaction files."""
        self.signature()
        return sorted({day for day in self.file_days("transaction_drops").values() if day is not None})

    def signature(self) -> str:
        """Changes when a file of the tables does."""
        now = storage.signature(self.spark, [f"{self.root}/{name}.parquet" for name in SOURCE_SCHEMAS])
        if now != self._signature:
            self._tables, self._files, self._apart, self._signature = {}, {}, {}, now
        return now

    def _fingerprints(self, tables: tuple[str, ...], day: dt.date | None = None) -> dict[dt.date, dict[str, str]]:
        """For each day and table, a number that changes when a row of that day does, whatever the order
        of the rows: their count and the sum of their hashes."""
        parts = []
        for name in tables:
            df = self.table(name)
            key, of = ("snap_dt", F.col("snap_dt")) if name in SNAPSHOTS else ("file_name", file_day())
            if day is not None:
                df = df.where(of == date_literal(day))
            sums = df.groupBy(key).agg(F.count("*").alias("n"),
                                       F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("hashes"))
            parts.append(sums.select(F.lit(name).alias("name"), of.alias("day"), "n", "hashes"))
        totals: dict[tuple[dt.date, str], tuple[int, int]] = {}
        # One row for each table and file or snapshot day. A condition on the day would be tested on every row.
        for name, of_day, n, hashes in reduce(DataFrame.union, parts).collect():
            if of_day is not None:
                before = totals.get((of_day, name), (0, 0))
                totals[of_day, name] = before[0] + n, before[1] + int(hashes)
        found: dict[dt.date, dict[str, str]] = {}
        for (of_day, name), (n, hashes) in totals.items():
            found.setdefault(of_day, {})[name] = f"{n}:{hashes}"
        return found

    def fingerprint(self, day: dt.date) -> dict[str, str]:
        """What ``day``'s load depends on, as one text for each source. All days are read together, and only
        if a file has changed since the last time."""
        seen = self.signature()
        if seen != self._seen:
            self._prints, self._seen = self._fingerprints(tuple(SOURCE_SCHEMAS)), seen
        return self._prints.get(day, {})

    def outdated_days(self, committed: dict[dt.date, Run], last_day: dt.date) -> list[dt.date]:
        """Days up to ``last_day`` that were not loaded yet, or from other rows than they have now."""
        return [d for d in self.run_days() if d <= last_day
                and (d not in committed or committed[d].inputs != self.fingerprint(d))]

    def consumed(self, day: dt.date, attempt: str) -> tuple[ConsumedFile, ...]:
        """The dropped files that a load of ``day`` consumes; tables have none."""
        return ()

    def settle(self, runs: list[Run], done: Callable[[str], None] = lambda name: None) -> None:
        """Put away what committed runs have consumed."""
