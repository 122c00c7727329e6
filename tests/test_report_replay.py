"""The corrected fraud report against a plain-Python version built from the replayed
warehouse: as-of lookups, per-card sequences and the four rules, row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwarden.plans import jobs
from cardwarden.schemas import (
    LABEL_AMOUNT_GUESSING,
    LABEL_BAD_PASSPORT,
    LABEL_CITY_HOP,
    LABEL_INVALID_CONTRACT,
    REPORT_COLUMNS,
)
from tests.test_history_replay import replay, text

REPORT_TS = dt.datetime(2024, 3, 11)


def _nulls_first(values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def in_force(versions, key, at, attrs):
    """The version of ``key`` with the largest start at or before ``at``; a deleted row
    there, or none, means no match. Ties on the start go to the deleted row."""
    best = None
    for h in versions.get(key, []):
        if h["effective_from"] <= at:
            rank = (h["effective_from"], h["deleted_flg"], h["effective_to"],
                    _nulls_first([h[a] for a in attrs]))
            if best is None or rank > best[0]:
                best = (rank, h)
    if best is None or best[1]["deleted_flg"] == 1:
        return None
    return best[1]


def by_key(rows, key, trim=False):
    out = {}
    for h in rows:
        k = h[key].rstrip(" ") if trim and h[key] is not None else h[key]
        out.setdefault(k, []).append(h)
    return out


def corrected_report(hist, facts, blacklist):
    cards = by_key(hist["cards"], "card_num", trim=True)
    accounts = by_key(hist["accounts"], "account_num")
    clients = by_key(hist["clients"], "client_id")
    terminals = by_key(hist["terminals"], "terminal_id")
    first_entry = {}
    for b in blacklist:
        p = b["passport_num"]
        first_entry[p] = min(first_entry.get(p, b["entry_dt"]), b["entry_dt"])
    rows = []
    for f in facts:
        t = f["trans_date"]
        card = in_force(cards, f["card_num"], t, ["account_num"])
        acc = in_force(accounts, card["account_num"], t, ["valid_to", "client"]) if card else None
        cl = in_force(clients, acc["client"], t, ["last_name", "first_name", "patronymic",
                                                  "date_of_birth", "passport_num",
                                                  "passport_valid_to", "phone"]) if acc else None
        term = in_force(terminals, f["terminal"], t,
                        ["terminal_type", "terminal_city", "terminal_address"])
        passport = cl["passport_num"] if cl else None
        listed = first_entry.get(passport)
        rows.append(dict(f, account_num=card["account_num"] if card else None,
                         valid_to=acc["valid_to"] if acc else None,
                         client_id=cl["client_id"] if cl else None,
                         last_name=cl["last_name"] if cl else None,
                         first_name=cl["first_name"] if cl else None,
                         patronymic=cl["patronymic"] if cl else None,
                         passport_num=passport,
                         passport_valid_to=cl["passport_valid_to"] if cl else None,
                         phone=cl["phone"] if cl else None,
                         first_listed=listed if listed is not None and listed <= t.date() else None,
                         terminal_city=term["terminal_city"] if term else None))
    seqs = {}
    for r in rows:
        seqs.setdefault(r["card_num"], []).append(r)
    order = ["trans_date", "trans_id", "amt", "oper_result", "terminal_city", "account_num",
             "client_id", "passport_num", "first_listed"]
    report = []
    for seq in seqs.values():
        seq.sort(key=lambda r: _nulls_first([r[c] for c in order]))
        for i, r in enumerate(seq):
            d = r["trans_date"].date()
            nxt = seq[i + 1] if i + 1 < len(seq) else None
            p1 = seq[i - 1] if i >= 1 else None
            p2 = seq[i - 2] if i >= 2 else None
            label = None
            if r["first_listed"] is not None or (r["passport_valid_to"] is not None
                                                 and r["passport_valid_to"] < d):
                label = LABEL_BAD_PASSPORT
            elif r["valid_to"] is not None and r["valid_to"] < d:
                label = LABEL_INVALID_CONTRACT
            elif (nxt is not None and r["terminal_city"] is not None
                  and nxt["terminal_city"] is not None
                  and r["terminal_city"] != nxt["terminal_city"]
                  and nxt["trans_date"] - r["trans_date"] < dt.timedelta(hours=1)):
                label = LABEL_CITY_HOP
            elif (p2 is not None and r["oper_result"] == "SUCCESS"
                  and p1["oper_result"] == "REJECT" and p2["oper_result"] == "REJECT"
                  and None not in (r["amt"], p1["amt"], p2["amt"])
                  and r["amt"] < p1["amt"] < p2["amt"]
                  and r["trans_date"] - p2["trans_date"] < dt.timedelta(minutes=20)):
                label = LABEL_AMOUNT_GUESSING
            if label is None:
                continue
            fio = " ".join(x or "" for x in (r["last_name"], r["first_name"], r["patronymic"]))
            report.append((r["trans_date"], r["passport_num"], fio, r["phone"], label, REPORT_TS))
    return report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrected_report_matches_the_replay(spark, data_root, folder):
    tables = data_root / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    hist, facts, blacklist = replay(str(tables), "corrected")
    want = Counter(tuple(text(v) for v in row) for row in corrected_report(hist, facts, blacklist))
    got_df = jobs.fraud_report_corrected(spark, str(tables), report_ts=REPORT_TS)
    got = Counter(tuple(r) for r in
                  got_df.select([F.col(c).cast("string") for c in REPORT_COLUMNS]).collect())
    if folder == "sf0.001":
        assert sum(want.values()) > 0
    assert got == want


NO_DATA_TEXT = "нет данных"  # the report's placeholder for a missing neighbour value
ORDER = ["trans_date", "trans_id", "card_from", "account_from", "client_from", "entry_dt",
         "terminal_from", "amt", "oper_result", "card_num", "card_num_dim", "account_num",
         "valid_to", "client_id", "last_name", "first_name", "patronymic", "passport_num",
         "passport_valid_to", "phone", "blacklisted", "terminal_city"]


def legacy_enriched(hist, facts, blacklist):
    """Every transaction joined to every matching version and entry, NULLs where none."""
    cards = by_key(hist["cards"], "card_num", trim=True)
    accounts = by_key(hist["accounts"], "account_num")
    clients = by_key(hist["clients"], "client_id")
    terminals = by_key(hist["terminals"], "terminal_id")
    listed = by_key(blacklist, "passport_num")
    rows = []
    for f in facts:
        for c in cards.get(f["card_num"], [None]):
            acc_key = c["account_num"] if c else None
            for a in accounts.get(acc_key, [None]) if acc_key is not None else [None]:
                cl_key = a["client"] if a else None
                for cl in clients.get(cl_key, [None]) if cl_key is not None else [None]:
                    p = cl["passport_num"] if cl else None
                    for b in listed.get(p, [None]) if p is not None else [None]:
                        t_key = f["terminal"]
                        for t in terminals.get(t_key, [None]) if t_key is not None else [None]:
                            rows.append({
                                "trans_id": f["trans_id"], "trans_date": f["trans_date"],
                                "card_num": f["card_num"], "amt": f["amt"],
                                "oper_result": f["oper_result"],
                                "card_num_dim": c["card_num"] if c else None,
                                "card_from": c["effective_from"] if c else None,
                                "account_num": a["account_num"] if a else None,
                                "valid_to": a["valid_to"] if a else None,
                                "account_from": a["effective_from"] if a else None,
                                **{k: (cl[k] if cl else None) for k in
                                   ("client_id", "last_name", "first_name", "patronymic",
                                    "passport_num", "passport_valid_to", "phone")},
                                "client_from": cl["effective_from"] if cl else None,
                                "blacklisted": b["passport_num"] if b else None,
                                "entry_dt": b["entry_dt"] if b else None,
                                "terminal_city": t["terminal_city"] if t else None,
                                "terminal_from": t["effective_from"] if t else None,
                            })
    return rows


def legacy_report(hist, facts, blacklist, run_ts):
    rows = legacy_enriched(hist, facts, blacklist)
    by_card = {}
    for r in rows:
        by_card.setdefault(r["card_num"], []).append(r)
    for seq in by_card.values():
        seq.sort(key=lambda r: _nulls_first([r[c] for c in ORDER]))
        for i, r in enumerate(seq):
            p = seq[i - 1] if i else None
            r["prev_trans_date"] = p["trans_date"] if p else dt.datetime(1900, 1, 1)
            r["prev_amt"] = p["amt"] if p and p["amt"] is not None else 0
            r["prev_oper_result"] = p["oper_result"] if p and p["oper_result"] is not None \
                else NO_DATA_TEXT
    by_dim = {}
    for r in rows:
        by_dim.setdefault(r["card_num_dim"], []).append(r)
    extra = ["prev_trans_date", "prev_amt", "prev_oper_result"]
    report = []
    for seq in by_dim.values():
        seq.sort(key=lambda r: _nulls_first([r[c] for c in ORDER + extra]))
        for i, r in enumerate(seq):
            n = seq[i + 1] if i + 1 < len(seq) else None
            p = seq[i - 1] if i else None
            next_city = n["terminal_city"] if n and n["terminal_city"] is not None else NO_DATA_TEXT
            next_date = n["trans_date"] if n else dt.datetime(5999, 12, 31)
            pre_date = p["prev_trans_date"] if p else dt.datetime(1900, 1, 1)
            pre_amt = p["prev_amt"] if p else 0
            pre_result = p["prev_oper_result"] if p else NO_DATA_TEXT
            label = None
            expiry = r["passport_valid_to"]
            if r["blacklisted"] is not None or (
                    expiry is not None and dt.datetime.combine(expiry, dt.time()) < run_ts):
                label = LABEL_BAD_PASSPORT
            elif r["valid_to"] is not None and dt.datetime.combine(r["valid_to"], dt.time()) < run_ts:
                label = LABEL_INVALID_CONTRACT
            elif (r["terminal_city"] is not None and r["terminal_city"] != next_city
                  and next_date - r["trans_date"] < dt.timedelta(hours=1)):
                label = LABEL_CITY_HOP
            elif (r["oper_result"] == "SUCCESS" and r["prev_oper_result"] == "REJECT"
                  and pre_result == "REJECT" and r["amt"] is not None
                  and r["amt"] < r["prev_amt"] < pre_amt
                  and r["trans_date"] - pre_date < dt.timedelta(minutes=20)):
                label = LABEL_AMOUNT_GUESSING
            if label is None:
                continue
            fio = " ".join(x or "" for x in (r["last_name"], r["first_name"], r["patronymic"]))
            report.append((r["trans_date"], r["passport_num"], fio, r["phone"], label, REPORT_TS))
    return report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_legacy_report_matches_the_replay(spark, data_root, folder):
    tables = data_root / folder
    if not tables.exists():
        pytest.skip(f"no {folder} tables")
    hist, facts, blacklist = replay(str(tables), "legacy")
    ctx = jobs.Context.of(spark, str(tables))
    run_ts = ctx.run_ts(ctx.days[-1])
    want = Counter(tuple(text(v) for v in row)
                   for row in legacy_report(hist, facts, blacklist, run_ts))
    got_df = jobs.fraud_report(spark, str(tables), report_ts=REPORT_TS)
    got = Counter(tuple(r) for r in
                  got_df.select([F.col(c).cast("string") for c in REPORT_COLUMNS]).collect())
    assert sum(want.values()) > 0
    assert got == want
