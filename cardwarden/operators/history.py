"""Type-2 dimension history: one row per version of a key, with deletions as tombstones.

Every function is a pure DataFrame transformation over a history with the columns of
``DimensionSpec.history_schema``. A day's load for cards, accounts and clients does the work of
``close_superseded``, ``version_rows``, ``tombstones`` and ``close_deleted`` in one pass over the history
(``apply_source_day``). Terminals arrive as full snapshots and use
``apply_terminal_snapshot``.

Two presets exist. ``legacy`` reproduces the established behaviour of the warehouse,
including its quirks: a deletion closes *every* row of the key (the new tombstone too),
and a changed or returning terminal is never recorded. ``corrected`` closes only the
current version, keeps tombstones open and versions terminal changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.functions.expressions import change_time, shift_days, ts_literal
from cardwarden.schemas import OPEN_END, DimensionSpec

LEGACY = "legacy"
CORRECTED = "corrected"
PRESETS = (LEGACY, CORRECTED)


def _open() -> Column:
    return ts_literal(OPEN_END)


def is_open() -> Column:
    return F.col("effective_to") == _open()


def empty_history(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.history_schema)


def current_versions(hist: DataFrame) -> DataFrame:
    """Versions that are open and not deleted. A key may have several, or none."""
    return hist.where(is_open() & (F.col("deleted_flg") == 0))


def version_rows(delta: DataFrame, spec: DimensionSpec) -> DataFrame:
    """An open version for every changed source row, starting at its change time.
    Attributes are not compared: a row that only had ``update_dt`` touched is a version."""
    return delta.select(
        F.col(spec.source_key).alias(spec.key),
        *[F.col(src).cast(typ).alias(stored) for src, stored, typ in spec.attributes],
        change_time().alias("effective_from"),
        _open().alias("effective_to"),
        F.lit(0).alias("deleted_flg"),
    )


def insert_versions(hist: DataFrame, delta: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The history plus one open version per delta row."""
    return hist.unionByName(version_rows(delta, spec))


def snapshot_keys(snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    return snapshot.select(F.col(spec.source_key).alias(spec.key))


def superseded_pairs(hist: DataFrame, delta: DataFrame, spec: DimensionSpec) -> DataFrame:
    """History rows paired with the changes of their key that start after them."""
    changes = delta.select(F.col(spec.source_key).alias("_k"), change_time().alias("change_time"))
    return (hist.join(changes, (hist[spec.key] == changes["_k"])
                      & (hist["effective_from"] < changes["change_time"]), "inner")
            .select(spec.key, "effective_from", "effective_to", "deleted_flg", "change_time"))


def close_superseded(hist: DataFrame, delta: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Close each open row (tombstones included) that a later change of its key
    supersedes: it now ends one day before that change, time of day kept.

    Changes are first collapsed to one array per key, so the join never multiplies
    history rows; the array is tiny (one change per key and day as sources promise),
    and when that side is small AQE turns the join into a broadcast.
    """
    changes = (delta.groupBy(F.col(spec.source_key).alias(spec.key))
               .agg(F.array_sort(F.collect_set(change_time())).alias("_changes")))
    joined = hist.join(changes, spec.key, "left")
    first_after = F.array_min(F.filter("_changes", lambda c: c > F.col("effective_from")))
    new_to = F.when(is_open() & first_after.isNotNull(), shift_days(first_after, -1)) \
        .otherwise(F.col("effective_to"))
    return joined.withColumn("effective_to", new_to).select(spec.history_columns)


def vanished_current_rows(hist: DataFrame, keys: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current rows whose key is missing from the day's key snapshot."""
    return current_versions(hist).join(keys, spec.key, "left_anti")


def vanished_keys(hist: DataFrame, keys: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys with a current version that are missing from the day's key snapshot. Keys
    deleted on an earlier day have no current version and are not returned again."""
    return vanished_current_rows(hist, keys, spec).select(spec.key).distinct()


def history_of_keys(hist: DataFrame, keys: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every history row, of any version or flag, whose key is in ``keys``."""
    return hist.join(keys, spec.key, "left_semi")


def tombstones(gone_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Copies of vanished current rows marking the deletion: open, deleted, from run_ts."""
    return gone_rows.withColumns({
        "effective_from": ts_literal(run_ts),
        "effective_to": _open(),
        "deleted_flg": F.lit(1),
    })


def close_deleted(hist: DataFrame, keys: DataFrame, spec: DimensionSpec, run_ts: dt.datetime,
                  current_only: bool = False) -> DataFrame:
    """End rows of vanished keys at run_ts minus one day.

    With ``current_only`` False every row of the key is closed, older closed versions and
    the new tombstone included. With True only the current (open, undeleted) rows are.
    """
    marked = keys.select(spec.key, F.lit(True).alias("_gone"))
    joined = hist.join(marked, spec.key, "left")
    hit = F.col("_gone").isNotNull()
    if current_only:
        hit = hit & is_open() & (F.col("deleted_flg") == 0)
    end = shift_days(ts_literal(run_ts), -1)
    return (joined.withColumn("effective_to", F.when(hit, end).otherwise(F.col("effective_to")))
            .select(spec.history_columns))


def apply_source_day(hist: DataFrame, snapshot: DataFrame, delta: DataFrame,
                     spec: DimensionSpec, run_ts: dt.datetime,
                     preset: str = LEGACY) -> DataFrame:
    """One day's history update for a watermark-tracked source (cards, accounts, clients).

    ``snapshot`` is the day's full source snapshot (for deletion detection) and ``delta``
    its rows changed since the watermark. The history is read and shuffled once.
    """
    closed = close_superseded(hist, delta, spec)
    seen = snapshot_keys(snapshot, spec).distinct().withColumn("_seen", F.lit(True))
    current = is_open() & (F.col("deleted_flg") == 0)
    marked = closed.join(seen, spec.key, "left").withColumn("_gone", current & F.col("_seen").isNull())
    ended = F.col("_gone")
    if preset == LEGACY:
        ended = F.max("_gone").over(Window.partitionBy(spec.key))
    ended = ended & F.col(spec.key).isNotNull()
    end = shift_days(ts_literal(run_ts), -1)
    kept = [c for c in spec.history_columns if c not in ("effective_from", "effective_to", "deleted_flg")]

    def row(start: Column, stop: Column, flag: Column) -> Column:
        return F.struct(*kept, start.alias("effective_from"), stop.alias("effective_to"),
                        flag.cast("int").alias("deleted_flg"))

    stored = row(F.col("effective_from"), F.when(F.col("_ended"), end).otherwise(F.col("effective_to")),
                 F.col("deleted_flg"))
    stone_end = F.when(F.col("_ended"), end).otherwise(_open()) if preset == LEGACY else _open()
    stone = row(ts_literal(run_ts), stone_end, F.lit(1))
    rows = F.when(F.col("_gone"), F.array(stored, stone)).otherwise(F.array(stored))
    return (marked.withColumn("_ended", ended).select(F.explode(rows).alias("_row")).select("_row.*")
            .select(spec.history_columns).unionByName(version_rows(delta, spec)))


def new_key_rows(rows: DataFrame, hist: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Snapshot rows whose key was never seen in the history, whatever its dates or flag.
    Repeated rows are kept."""
    return rows.join(hist.select(spec.key), spec.key, "left_anti")


def snapshot_versions(rows: DataFrame, spec: DimensionSpec, start: dt.datetime) -> DataFrame:
    return rows.select(
        spec.key, *spec.attribute_names,
        ts_literal(start).alias("effective_from"),
        _open().alias("effective_to"),
        F.lit(0).alias("deleted_flg"),
    )


def add_snapshot_new_keys(hist: DataFrame, rows: DataFrame, spec: DimensionSpec,
                          run_ts: dt.datetime) -> DataFrame:
    """Add never-seen keys of a full snapshot, starting one day after run_ts."""
    start = run_ts + dt.timedelta(days=1)
    return hist.unionByName(snapshot_versions(new_key_rows(rows, hist, spec), spec, start))


def apply_terminal_snapshot(hist: DataFrame, rows: DataFrame, spec: DimensionSpec,
                            run_ts: dt.datetime, preset: str = LEGACY) -> DataFrame:
    """One day's history update from a full snapshot file (terminals)."""
    if preset == CORRECTED:
        return _apply_snapshot_corrected(hist, rows, spec, run_ts)
    added = add_snapshot_new_keys(hist, rows, spec, run_ts)
    gone = vanished_current_rows(hist, rows.select(spec.key), spec)
    keys = gone.select(spec.key).distinct()
    return close_deleted(added.unionByName(tombstones(gone, run_ts)), keys, spec, run_ts)


def _apply_snapshot_corrected(hist: DataFrame, rows: DataFrame, spec: DimensionSpec,
                              run_ts: dt.datetime) -> DataFrame:
    """Version a snapshot against the open rows: a new, changed or returning key gets a
    version from run_ts and its open row is closed; a vanished key is closed and gets an
    open tombstone. One full outer join, then each joined row emits up to three rows."""
    attrs = spec.attribute_names
    incoming = one_row_per_key(rows, spec).withColumn("_in", F.lit(True))
    current = hist.where(is_open())
    settled = hist.where(~is_open())
    h = current.select(spec.key, *[F.col(a).alias(f"h_{a}") for a in attrs],
                       "effective_from", "effective_to", "deleted_flg",
                       F.lit(True).alias("_h"))
    j = h.join(incoming, spec.key, "full")
    has_h, has_f = F.col("_h").isNotNull(), F.col("_in").isNotNull()
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(f"h_{a}").eqNullSafe(F.col(a))
    unchanged = has_h & has_f & (F.col("deleted_flg") == 0) & same
    end = shift_days(ts_literal(run_ts), -1)

    def out(cond: Column, attr_prefix: str, start: Column, stop: Column, flag: Column) -> Column:
        return F.when(cond, F.struct(
            F.col(spec.key).alias(spec.key),
            *[F.col(f"{attr_prefix}{a}").alias(a) for a in attrs],
            start.alias("effective_from"), stop.alias("effective_to"),
            flag.alias("deleted_flg")))

    close_h = has_h & ((has_f & ~unchanged) | (~has_f & (F.col("deleted_flg") == 0)))
    emitted = F.array(
        out(has_h, "h_", F.col("effective_from"),
            F.when(close_h, end).otherwise(F.col("effective_to")), F.col("deleted_flg")),
        out(has_f & ~unchanged, "", ts_literal(run_ts), _open(), F.lit(0)),
        out(has_h & ~has_f & (F.col("deleted_flg") == 0), "h_", ts_literal(run_ts), _open(),
            F.lit(1)),
    )
    changed = (j.select(F.explode(F.filter(emitted, lambda x: x.isNotNull())).alias("r"))
               .select("r.*"))
    return settled.unionByName(changed)


def one_row_per_key(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row for each key of a snapshot file. Where its rows conflict, the one with the greatest
    attributes stays; they are compared in order, and NULL is lowest."""
    return (rows.groupBy(spec.key).agg(F.max(F.struct(*spec.attribute_names)).alias("_row"))
            .select(spec.key, "_row.*"))


def snapshot_conflicts(rows: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The different rows that one snapshot file has for the same key (exact repeats are fine)."""
    different = rows.select(spec.key, *spec.attribute_names).distinct()
    keys = different.groupBy(spec.key).count().where(F.col("count") > 1).select(spec.key)
    return different.join(keys, spec.key, "left_semi")


def version_intervals(hist: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each version with the time it stays in force: until the next ``effective_from`` of
    its key, whatever its stored ``effective_to`` says. When versions share a start, the
    deleted one wins; the others never are in force. One window over the key."""
    order = [F.col("effective_from"), F.col("deleted_flg"), F.col("effective_to")] + \
        [F.col(a).asc_nulls_first() for a in spec.attribute_names]
    w = Window.partitionBy(spec.key).orderBy(*order)
    nxt = F.lead("effective_from").over(w)
    return (hist.withColumn("valid_until", nxt)
            .where(F.col("valid_until").isNull() | (F.col("valid_until") != F.col("effective_from"))))


def as_of(hist: DataFrame, spec: DimensionSpec, at: dt.datetime) -> DataFrame:
    """Each key's version in force at ``at``: the row with the largest start at or before it,
    ties going to the deleted row. Keys deleted or not yet created at ``at`` are absent.

    An aggregation (``max_by``) rather than a window, so partial aggregation splits hot keys.
    """
    order = F.struct("effective_from", "deleted_flg", "effective_to", *spec.attribute_names)
    row = F.struct(*spec.history_columns)
    return (hist.where(F.col("effective_from") <= ts_literal(at))
            .groupBy(spec.key).agg(F.max_by(row, order).alias("v"))
            .select("v.*").where(F.col("deleted_flg") == 0))
