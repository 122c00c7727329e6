"""The four dimension histories against a plain-Python replay of the daily rules.

The replay reads the input tables with pyarrow and applies each day's steps row by row,
with no Spark involved: watermark delta, closing superseded versions, new versions,
tombstones and closing deleted keys, under both presets. Days whose inputs fail
validation, or whose transaction file has no valid row, commit nothing.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardwarden.plans import jobs
from cardwarden.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS

OPEN = dt.datetime(5999, 12, 1)
DAY = dt.timedelta(days=1)
TIME_SHAPE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
AMOUNT_SHAPE = re.compile(r"^([0-9]+)(,[0-9]{1,2})?$")
FILE_DAY = re.compile(r"_(\d{8})\.[^.]+$")


def load(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def file_day(name):
    m = FILE_DAY.search(name or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def trans_time(text):
    if text is None or not TIME_SHAPE.match(text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def is_valid(row):
    if trans_time(row["transaction_date"]) is None:
        return False
    amount = row["amount"]
    if amount is None:
        return True
    m = AMOUNT_SHAPE.match(amount)
    return bool(m) and len(m.group(1)) <= 16


def change(row):
    return row["update_dt"] if row["update_dt"] is not None else row["create_dt"]


def replay(tables, preset):
    specs = {s.name: s for s in (CARDS, ACCOUNTS, CLIENTS)}
    snapshots = {s.name: {} for s in specs.values()}
    for s in specs.values():
        for r in load(tables, s.source_table):
            snapshots[s.name].setdefault(r["snap_dt"], []).append(r)
    terminals = {}
    for r in load(tables, "terminal_drops"):
        terminals.setdefault(file_day(r["file_name"]), []).append(r)
    run_ts, days, valid_by_day = {}, set(), {}
    for r in load(tables, "transaction_drops"):
        d = file_day(r["file_name"])
        if d is None:
            continue
        days.add(d)
        if is_valid(r):
            t = trans_time(r["transaction_date"])
            run_ts[d] = min(run_ts.get(d, t), t)
            valid_by_day.setdefault(d, []).append(r)
    listed_by_day = {}
    for r in load(tables, "blacklist_drops"):
        listed_by_day.setdefault(file_day(r["file_name"]), []).append(r)
    facts, blacklist = [], []
    listed_mark = dt.date(1900, 1, 1)

    hist = {name: [] for name in ("cards", "accounts", "clients", "terminals")}
    marks = {name: dt.datetime(1900, 1, 1) for name in specs}
    committed = False
    for d in sorted(days):
        if d not in run_ts:
            continue
        ts = run_ts[d]
        snaps = {name: snapshots[name].get(d, []) for name in specs}
        bad = False
        for name, s in specs.items():
            keys = Counter(r[s.source_key] for r in snaps[name])
            if keys and max(keys.values()) > 1:
                bad = True
            if not keys and committed:
                bad = True
        term_rows = terminals.get(d, [])
        if bad:
            continue
        committed = True
        for name, s in specs.items():
            hist[name] = source_day(hist[name], snaps[name], s, marks[name], ts, preset)
            delta = [r for r in snaps[name] if change(r) > marks[name]]
            if delta:
                marks[name] = max(change(r) for r in delta)
        if preset == "legacy":
            hist["terminals"] = terminal_day_legacy(hist["terminals"], term_rows, ts)
        else:
            hist["terminals"] = terminal_day_corrected(hist["terminals"], term_rows, ts)
        facts += [fact_row(r) for r in valid_by_day[d]]
        new = [r for r in listed_by_day.get(d, [])
               if r["entry_date"] is not None and r["entry_date"] > listed_mark]
        blacklist += [{"passport_num": r["passport"], "entry_dt": r["entry_date"]} for r in new]
        if new:
            listed_mark = max(r["entry_date"] for r in new)
    return hist, facts, blacklist


def fact_row(r):
    amount = r["amount"]
    amt = None if amount is None else Decimal(amount.replace(",", ".")).quantize(Decimal("0.01"))
    return {"trans_id": r["trans_id"], "trans_date": trans_time(r["transaction_date"]),
            "card_num": r["card_num"], "oper_type": r["oper_type"], "amt": amt,
            "oper_result": r["oper_result"], "terminal": r["terminal"]}


def source_day(hist, snap, spec, mark, ts, preset):
    key = spec.key
    delta = [r for r in snap if change(r) > mark]
    changes = {}
    for r in delta:
        changes.setdefault(r[spec.source_key], []).append(change(r))
    for h in hist:
        later = [c for c in changes.get(h[key], []) if h["effective_from"] < c]
        if h["effective_to"] == OPEN and later:
            h["effective_to"] = min(later) - DAY
    for r in delta:
        row = {key: r[spec.source_key]}
        row.update({stored: r[src] for src, stored, _ in spec.attributes})
        row.update(effective_from=change(r), effective_to=OPEN, deleted_flg=0)
        hist.append(row)
    present = {r[spec.source_key] for r in snap}
    gone = [h for h in hist if h["effective_to"] == OPEN and h["deleted_flg"] == 0
            and h[key] not in present]
    stones = [dict(h, effective_from=ts, effective_to=OPEN, deleted_flg=1) for h in gone]
    if preset == "legacy":
        hist = hist + stones
        gone_keys = {h[key] for h in gone}
        for h in hist:
            if h[key] in gone_keys:
                h["effective_to"] = ts - DAY
        return hist
    for h in gone:
        h["effective_to"] = ts - DAY
    return hist + stones


def _terminal(r, start, flag=0):
    row = {a: r[a] for a in ("terminal_id", *TERMINALS.attribute_names)}
    row.update(effective_from=start, effective_to=OPEN, deleted_flg=flag)
    return row


def terminal_day_legacy(hist, rows, ts):
    seen = {h["terminal_id"] for h in hist}
    present = {r["terminal_id"] for r in rows}
    gone = [h for h in hist if h["effective_to"] == OPEN and h["deleted_flg"] == 0
            and h["terminal_id"] not in present]
    hist = hist + [_terminal(r, ts + DAY) for r in rows if r["terminal_id"] not in seen]
    hist += [dict(h, effective_from=ts, effective_to=OPEN, deleted_flg=1) for h in gone]
    gone_keys = {h["terminal_id"] for h in gone}
    for h in hist:
        if h["terminal_id"] in gone_keys:
            h["effective_to"] = ts - DAY
    return hist


def terminal_day_corrected(hist, rows, ts):
    attrs = TERMINALS.attribute_names
    distinct = {}
    for r in sorted(rows, key=lambda r: [(r[a] is not None, r[a] or "") for a in attrs]):
        distinct[r["terminal_id"]] = r  # of conflicting rows, the greatest
    open_rows = {h["terminal_id"]: h for h in hist if h["effective_to"] == OPEN}
    added = []
    for r in distinct.values():
        h = open_rows.get(r["terminal_id"])
        if h is None or h["deleted_flg"] == 1 or any(h[a] != r[a] for a in attrs):
            if h is not None:
                h["effective_to"] = ts - DAY
            added.append(_terminal(r, ts))
    present = {r["terminal_id"] for r in rows}
    for tid, h in open_rows.items():
        if h["deleted_flg"] == 0 and tid not in present:
            h["effective_to"] = ts - DAY
            added.append(dict(h, effective_from=ts, effective_to=OPEN, deleted_flg=1))
    return hist + added


def text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


SPECS = {"cards": CARDS, "accounts": ACCOUNTS, "clients": CLIENTS, "terminals": TERMINALS}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("preset", ["legacy", "corrected"])
def test_histories_match_the_replay(spark, data_root, folder, preset):
    tables = data_root / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    expected, _, _ = replay(str(tables), preset)
    ctx = jobs.Context.of(spark, str(tables), preset)
    state = ctx.state_after(ctx.days[-1]) if ctx.loaded(ctx.days[-1]) else None
    for name, spec in SPECS.items():
        cols = spec.history_columns
        got = state.dim(spec).select([F.col(c).cast("string") for c in cols]).collect()
        want = Counter(tuple(text(h[c]) for c in cols) for h in expected[name])
        assert Counter(tuple(r) for r in got) == want, (preset, name)
