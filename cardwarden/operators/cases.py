"""Runs of rows in time: a client's alerts grouped into cases, and histories read off snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.expressions import ts_literal
from cardwarden.schemas import OPEN_END, DimensionSpec


def fraud_cases(labelled: DataFrame, gap: dt.timedelta) -> DataFrame:
    """``client_id, case_start, case_end, event_types, transactions, amount`` of labelled transactions.

    In order of time, an alert belongs to the case of the client's alert before it if it follows by at
    most ``gap``. ``amount`` adds up what went through; alerts equal in id, time, amount and result
    count once. Rows without a label or client are left out.
    """
    alerts = labelled.where("event_type IS NOT NULL AND client_id IS NOT NULL")
    # Alerts that are alike shrink to one row first, however often a transaction was stored.
    alike = alerts.groupBy("client_id", "trans_id", "trans_date", "amt", "oper_result").agg(
        F.collect_set("event_type").alias("types"))
    in_time = Window.partitionBy("client_id").orderBy("trans_date")
    late = F.col("trans_date") - F.lag("trans_date").over(in_time) > F.lit(gap)
    opens = F.when(F.coalesce(late, F.lit(True)), 1).otherwise(0)
    numbered = alike.withColumn("opens", opens).withColumn("case_number", F.sum("opens").over(
        in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    passed = F.when(F.col("oper_result") == "SUCCESS", F.col("amt"))
    return numbered.groupBy("client_id", "case_number").agg(
        F.min("trans_date").alias("case_start"), F.max("trans_date").alias("case_end"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("event_types"),
        F.count_distinct("trans_id").alias("transactions"),
        F.coalesce(F.sum(passed), F.lit(0)).cast("decimal(28,2)").alias("amount")).drop("case_number")


def history_of_snapshots(snapshots: DataFrame, days: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The type-2 history that a source's daily snapshots show, whatever its change times say.

    ``days`` lists the days (``snap_dt``) that have a snapshot. Each longest run of days with the same
    attributes is a version; each run of days on which a known key is absent is a deleted one with
    the attributes it had last. A version ends one day before the next one starts.
    """
    names = spec.attribute_names
    order = Window.orderBy("snap_dt")  # one row for each day
    numbered = days.select("snap_dt", F.row_number().over(order).alias("nth"),
                           F.lead("snap_dt").over(order).alias("next_day"))
    rows = snapshots.select(F.col(spec.source_key).alias(spec.key), "snap_dt",
                            *[F.col(src).alias(name) for src, name, _ in spec.attributes]).distinct()
    of_key = Window.partitionBy(spec.key).orderBy("snap_dt")
    row = F.struct(*names)
    seen = rows.join(F.broadcast(numbered), "snap_dt").select(
        "*", F.lag("nth").over(of_key).alias("nth_before"), F.lag(row).over(of_key).alias("row_before"),
        F.lead("nth").over(of_key).alias("nth_after"))
    starts = seen.where(F.col("nth_before").isNull() | (F.col("nth") > F.col("nth_before") + 1)
                        | ~row.eqNullSafe(F.col("row_before")))
    gone = seen.where(F.col("next_day").isNotNull()
                      & (F.col("nth_after").isNull() | (F.col("nth_after") > F.col("nth") + 1)))
    versions = starts.select(spec.key, *names, F.col("snap_dt").alias("day"), F.lit(0).alias("deleted_flg")).union(
        gone.select(spec.key, *names, F.col("next_day"), F.lit(1)))
    following = F.lead("day").over(Window.partitionBy(spec.key).orderBy("day"))
    return versions.select(
        spec.key, *names, F.col("day").cast("timestamp_ntz").alias("effective_from"),
        F.coalesce(F.date_sub(following, 1).cast("timestamp_ntz"), ts_literal(OPEN_END)).alias("effective_to"),
        "deleted_flg")
