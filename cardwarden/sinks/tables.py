"""An append-only fact table partitioned by batch, where writing a batch again replaces only that batch
(dynamic partition overwrite), so a retried day is never stored twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from cardwarden.functions.expressions import date_literal


def append_batch(df: DataFrame, path: str, batch: dt.date, column: str = "batch") -> None:
    """Write ``df`` as batch ``batch`` of the table at ``path``, replacing that batch only."""
    (df.withColumn(column, date_literal(batch))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column)
     .parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 column: str = "batch") -> DataFrame:
    """Read a batch-partitioned table; filters on the batch column prune folders."""
    full = StructType(schema.fields + [StructField(column, DateType())])
    return spark.read.schema(full).parquet(path)
