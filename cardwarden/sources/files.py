"""Dropped transaction files: ``;``-separated CSV with a header line and decimal commas.

Columns are bound by position (the header line is skipped, whatever it says) to an
all-text schema, so nothing is guessed while reading; typing happens afterwards in
``operators.incremental.tag_transaction_rows``, the same parser the daily load uses for
stored drop rows. A line with the wrong number of fields cannot be bound and is sent to
the quarantine with its file name.

Spark splits large CSV files across tasks and reads many files at once; the file name
comes from the scan's ``_metadata`` column, so no per-file loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardwarden.operators.incremental import (
    quarantined_transactions,
    tag_transaction_rows,
    valid_transactions,
)

# Fields of a transaction line, in file order.
TRANSACTION_FILE_FIELDS = ["trans_id", "transaction_date", "amount", "card_num", "oper_type",
                           "oper_result", "terminal"]
_CORRUPT = "_line"

TRANSACTION_FILE_SCHEMA = StructType(
    [StructField(n, StringType()) for n in TRANSACTION_FILE_FIELDS]
    + [StructField(_CORRUPT, StringType())])

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "encoding": "UTF-8",
    # Fields are written raw: no quoting, no escaping.
    "quote": "\u0000",
    "escape": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", F.col("_metadata.file_name"))


def raw_transaction_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every data line of the files at ``paths`` (files, folders or globs) as text fields,
    plus ``file_name`` and ``_line``, which holds the line when it could not be bound."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.options(**CSV_OPTIONS).schema(TRANSACTION_FILE_SCHEMA).csv(paths)
    return _with_file_name(df)


def tag_lines(lines: DataFrame) -> DataFrame:
    """Parse bound lines; a line that could not be bound gets the reason ``malformed line``."""
    tagged = tag_transaction_rows(lines)
    bad = F.col(_CORRUPT).isNotNull()
    return tagged.withColumn("reason", F.when(bad, F.lit("malformed line"))
                             .otherwise(F.col("reason")))


def parse_transaction_files(spark: SparkSession, paths: str | list[str]
                            ) -> tuple[DataFrame, DataFrame]:
    """(valid fact rows with ``file_name``, quarantined lines with a reason)."""
    tagged = tag_lines(raw_transaction_lines(spark, paths))
    return valid_transactions(tagged, keep=("file_name",)), quarantined_transactions(tagged)


def load_transaction_files(spark: SparkSession, paths: str | list[str],
                           quarantine_path: str) -> DataFrame:
    """Write the files' invalid lines to ``quarantine_path`` and return the valid rows."""
    valid, bad = parse_transaction_files(spark, paths)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return valid
