"""Compare a Spark DataFrame with a DuckDB statement as multisets of rows.

Both sides cast every value to text inside their own engine (timestamps as
``yyyy-MM-dd HH:mm:ss``, decimals with their scale, booleans as ``true``/``false``), so
the comparison is exact and needs no Python conversion of years such as 5999.
"""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ("card_src", "account_src", "client_src", "transaction_drops", "terminal_drops",
          "blacklist_drops")


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    text = df.select([F.col(c).cast("string").alias(c) for c in df.columns])
    return df.columns, Counter(tuple(r) for r in text.collect())


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    cast = ", ".join(f'CAST("{c}" AS VARCHAR)' for c in cols)
    rows = con.execute(f"SELECT {cast} FROM ({sql})").fetchall()
    con.close()
    return cols, Counter(tuple(r) for r in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return f"only in Spark: {only_l}\nonly in SQL: {only_r}"
