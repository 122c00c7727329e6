"""The daily load's input as the bank delivers it: files dropped into a folder.

Each run day brings ``transactions_YYYYMMDD.csv``, ``terminals_YYYYMMDD.xlsx`` and
``passport_blacklist_YYYYMMDD.xlsx``. The snapshots of the bank's tables stay in Parquet.

Every commit of the warehouse lists the files its runs have consumed. They move to the archive only
after the commit. If a load stops in between, the next one finds them listed, so it moves them
without loading them again. A file of the same name with another size or time is a
replacement: its day and all later ones are loaded anew, the later ones from the archive.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.plans import storage
from cardwarden.plans.warehouse import ConsumedFile, Run, Warehouse
from cardwarden.sources import files as csv_files
from cardwarden.sources import workbook
from cardwarden.sources.tables import SNAPSHOTS, BankSources

#: The files of a run day, by the table that holds their rows.
NAMES = {"transaction_drops": "transactions_{:%Y%m%d}.csv", "terminal_drops": "terminals_{:%Y%m%d}.xlsx",
         "blacklist_drops": "passport_blacklist_{:%Y%m%d}.xlsx"}
_DAY = re.compile(r"^(?:transactions|terminals|passport_blacklist)_(\d{8})\.(?:csv|xlsx)$")


class DroppedFiles(BankSources):
    """Reads the files in ``landing`` and, for days that ``warehouse`` has loaded, those in ``archive``."""

    TABLES = SNAPSHOTS

    def __init__(self, spark: SparkSession, root: str, landing: str, archive: str, warehouse: Warehouse):
        super().__init__(spark, root)
        self.landing, self.archive = landing.rstrip("/"), archive.rstrip("/")
        self.warehouse = warehouse
        self._decoded: dict[tuple[str, int, int], str] = {}

    def _waiting(self) -> dict[dt.date, list[storage.StoredFile]]:
        found: dict[dt.date, list[storage.StoredFile]] = {}
        for f in storage.files(self.spark, f"{self.landing}/*"):
            if m := _DAY.match(f.name):
                found.setdefault(dt.datetime.strptime(m[1], "%Y%m%d").date(), []).append(f)
        return found

    def _file(self, table: str, day: dt.date) -> storage.StoredFile | None:
        """The file that counts for ``day``: one that waits, or else the one that was loaded last."""
        name = NAMES[table].format(day)
        for f in self._waiting().get(day, []):
            if f.name == name:
                return f
        run = self.warehouse.committed().get(day)
        for f in run.files if run else ():
            if f.name == name:
                return storage.StoredFile(f.archived, name, f.length, f.modified)
        return None

    def tagged_transactions(self, day: dt.date) -> DataFrame:
        found = self._file("transaction_drops", day)
        if found is None:
            return super().tagged_transactions(day).limit(0)
        lines = csv_files.raw_transaction_lines(self.spark, found.path)
        return csv_files.tag_lines(lines.withColumn("file_name", F.lit(found.name)))

    def _workbook(self, table: str, day: dt.date, schema) -> DataFrame:
        """The rows of a day's workbook. It is decoded once, by one task, and every step of a load reads the result."""
        found = self._file(table, day)
        if found is None:
            return self.table(table).limit(0)
        key = found.name, found.length, found.modified
        if key not in self._decoded:
            folder = storage.scratch_folder(self.spark, "workbook")
            content = self.spark.read.format("binaryFile").load(found.path)
            workbook.decode_workbooks(content, schema).drop("file_name").write.parquet(folder)
            self._decoded[key] = folder
        return self.spark.read.schema(schema).parquet(self._decoded[key]).withColumn("file_name", F.lit(found.name))

    def terminals(self, day: dt.date) -> DataFrame:
        return self._workbook("terminal_drops", day, workbook.TERMINAL_WORKBOOK_SCHEMA)

    def blacklist(self, day: dt.date) -> DataFrame:
        return self._workbook("blacklist_drops", day, workbook.BLACKLIST_WORKBOOK_SCHEMA)

    def run_days(self) -> list[dt.date]:
        return sorted(self._waiting().keys() | self.warehouse.committed().keys())

    def fingerprint(self, day: dt.date) -> dict[str, str]:
        self.signature()
        stamps = {table: f"{f.name}:{f.length}:{f.modified}" for table in NAMES if (f := self._file(table, day))}
        return self._fingerprints(SNAPSHOTS, day).get(day, {}) | stamps

    def outdated_days(self, committed: dict[dt.date, Run], last_day: dt.date) -> list[dt.date]:
        """Days with a file that was not loaded yet. Nothing that was loaded before is read for this."""
        def known(day: dt.date, f: storage.StoredFile) -> bool:
            return day in committed and any(c.same_as(f) for c in committed[day].files)
        return sorted(d for d, found in self._waiting().items()
                      if d <= last_day and not all(known(d, f) for f in found))

    def consumed(self, day: dt.date, attempt: str) -> tuple[ConsumedFile, ...]:
        found = [f for table in NAMES if (f := self._file(table, day))]
        waiting = {f.path for f in self._waiting().get(day, [])}
        return tuple(ConsumedFile(f.name, f.length, f.modified, f"{self.archive}/{attempt}/{f.name}.backup"
                                  if f.path in waiting else f.path) for f in found)

    def settle(self, runs: list[Run], done: Callable[[str], None] = lambda name: None) -> None:
        """Move the files that these runs have consumed to the archive, if they still wait."""
        waiting = self._waiting()
        for run in runs:
            for f in waiting.get(run.day, []):
                for c in run.files:
                    if c.same_as(f):
                        storage.move(self.spark, f.path, c.archived)
                        done(f"archive/{f.name}")
