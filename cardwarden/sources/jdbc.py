"""The bank's source tables read straight from their database over JDBC.

Each table is read in parallel: either split on a numeric or date column between two
bounds (``partition_column``), or by a list of ``predicates``, one read task each. The
change filter is sent to the database as SQL text with a literal watermark, in the form
``update_dt > w OR (update_dt IS NULL AND create_dt > w)``, which Spark's JDBC reader can
push down (``coalesce(update_dt, create_dt) > w`` would be evaluated after the transfer).

The delta and the key snapshot of a run must come from the same state of the source, so
callers materialise what they read once (for example by writing it into the run's
folder) instead of letting later stages read the live table again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.schemas import DimensionSpec


def _timestamp_sql(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def change_predicate(watermark: dt.datetime | None) -> str | None:
    """SQL text selecting rows changed strictly after ``watermark``; None loads all."""
    if watermark is None:
        return None
    w = _timestamp_sql(watermark)
    return f"(update_dt > {w} OR (update_dt IS NULL AND create_dt > {w}))"


def read_table(spark: SparkSession, url: str, table: str, columns: list[str],
               properties: dict[str, str] | None = None, where: str | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, predicates: list[str] | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read ``columns`` of ``table``, filtered by the SQL condition ``where``, in parallel."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    select = ", ".join(columns)
    source = f"(SELECT {select} FROM {table}" + (f" WHERE {where}" if where else "") + ") src"
    reader = spark.read
    if predicates:
        return reader.jdbc(url, source, predicates=predicates, properties=props)
    if partition_column is not None:
        return reader.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)
    return reader.jdbc(url, source, properties=props)


def source_columns(spec: DimensionSpec) -> list[str]:
    return [spec.source_key] + [src for src, _, _ in spec.attributes] + ["create_dt", "update_dt"]


def read_delta(spark: SparkSession, url: str, spec: DimensionSpec, table: str,
               watermark: dt.datetime | None, **read_options) -> DataFrame:
    """The rows of a bank table changed since ``watermark``, with the columns the history
    of ``spec`` needs, typed as the Parquet snapshots are."""
    df = read_table(spark, url, table, source_columns(spec), where=change_predicate(watermark),
                    **read_options)
    return df.select(F.col(spec.source_key).cast("string"),
                     *[F.col(src).cast(typ) for src, _, typ in spec.attributes],
                     F.col("create_dt").cast("timestamp_ntz"),
                     F.col("update_dt").cast("timestamp_ntz"))


def read_keys(spark: SparkSession, url: str, spec: DimensionSpec, table: str,
              **read_options) -> DataFrame:
    """Every key now present in a bank table, for deletion detection."""
    return read_table(spark, url, table, [spec.source_key], **read_options).select(
        F.col(spec.source_key).cast("string").alias(spec.key))
