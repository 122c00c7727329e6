"""Bulk appends of DataFrame rows into a database table over JDBC.

Each partition opens its own connection and sends its rows in batches of ``batch_size``
statements; ``num_partitions`` caps the number of concurrent connections the database
sees. A retried task may send its rows again, so for an exactly-once load write a batch
into a staging table and swap or merge it on the database side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    out = df.coalesce(num_partitions) if num_partitions else df
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.mode("append").jdbc(url, table, properties=props)
