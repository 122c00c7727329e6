"""The single steps of a day's load and the report, each against plain Python over the same stored rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from cardwarden.operators.sequence import SEQUENCE_ORDER, TIEBREAK
from cardwarden.plans import jobs
from cardwarden.schemas import (
    ALL_DIMENSIONS,
    CARDS,
    CLIENTS,
    NEXT_DATE_DEFAULT,
    NO_DATA,
    OPEN_END,
    PREV_DATE_DEFAULT,
    TERMINALS,
)
from tests.test_commits import write_bank

DAY = dt.timedelta(days=1)


def rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def bag(found, *columns) -> Counter:
    found = rows(found) if hasattr(found, "collect") else found
    return Counter(tuple(r[c] for c in columns or sorted(r)) for r in found)


@pytest.fixture(scope="module")
def ctx(spark, tables_dir):
    return jobs.Context.of(spark, tables_dir)


def client(name: str, day: int, phone: str | None = None, changed: int | None = None) -> tuple:
    """A made-up client in the snapshot of a day of March; it changed on the day given."""
    born = dt.datetime(2024, 2, 1)
    return (name, "L ", None, "P", None, f"p{name}", None, phone, born,
            changed and dt.datetime(2024, 3, changed, 5), dt.date(2024, 3, day))


@pytest.fixture(scope="module")
def client_day(spark, tmp_path_factory):
    """The second day of a bank where one client has changed, one was touched, one is new, one is late and one
    has gone: the folder, the day, the history before it, its changes, the vanished keys and the run time."""
    clients = [client(n, 1) for n in ("same", "changes", "touched", "late")] + [client("gone", 1, changed=1)]
    clients += [client("same", 2), client("changes", 2, "1", 2), client("touched", 2, None, 2), client("new", 2, None, 2),
                client("late", 2, "2", 1)]
    bank = write_bank(spark, tmp_path_factory.mktemp("bank"), 2, {}, clients)
    ctx, day = jobs.Context.of(spark, bank), dt.date(2024, 3, 2)
    before = ctx.state_before(day)
    delta = [r for r in rows(ctx.sources.snapshot(CLIENTS, day)) if r["client_id"] in ("changes", "touched", "new")]
    return bank, day, rows(before.dim(CLIENTS)), delta, {"gone"}, ctx.run_ts(day)


def version(row, start, deleted=0):
    return {c: row[c] for c in ("client_id", *CLIENTS.attribute_names)} | {
        "effective_from": start, "effective_to": OPEN_END, "deleted_flg": deleted}


def test_steps_of_a_client_day(spark, client_day):
    tables_dir, day, hist, delta, gone, run_ts = client_day
    change = {r["client_id"]: r["update_dt"] or r["create_dt"] for r in delta}
    new = [version(r, change[r["client_id"]]) for r in delta]
    assert bag(jobs.scd2_insert_versions(spark, tables_dir, day)) == bag(hist + new)

    earlier = [h for h in hist if h["client_id"] in change and h["effective_from"] < change[h["client_id"]]]
    assert bag(jobs.superseded_versions(spark, tables_dir, day), "client_id", "effective_from") == bag(
        earlier, "client_id", "effective_from")
    closed = [h | {"effective_to": change[h["client_id"]] - DAY} if h in earlier and h["effective_to"] == OPEN_END
              else h for h in hist]
    assert bag(jobs.scd2_close_superseded(spark, tables_dir, day)) == bag(closed + new)

    assert set(bag(jobs.vanished_keys(spark, tables_dir, day), "client_id")) == {(k,) for k in gone}
    assert bag(jobs.vanished_key_history(spark, tables_dir, day)) == bag([h for h in hist if h["client_id"] in gone])
    stones = [version(h, run_ts, 1) for h in closed if h["client_id"] in gone
              and h["effective_to"] == OPEN_END and not h["deleted_flg"]]
    assert stones and bag(jobs.scd2_tombstones(spark, tables_dir, day)) == bag(closed + new + stones)

    done = [h | {"effective_to": run_ts - DAY} if h["client_id"] in gone else h for h in closed + new + stones]
    assert bag(jobs.scd2_close_deleted(spark, tables_dir, day)) == bag(done)
    assert bag(jobs.client_history_load(spark, tables_dir, day)) == bag(done)
    assert bag(jobs.current_versions(spark, tables_dir, day)) == bag(
        [h for h in done if h["effective_to"] == OPEN_END and not h["deleted_flg"]])
    assert bag(jobs.client_full_name(spark, tables_dir, day), "client_id", "fio") == Counter(
        (h["client_id"], " ".join(h[c] or "" for c in ("last_name", "first_name", "patronymic"))) for h in done)


def test_clients_as_of_a_time(spark, client_day):
    tables_dir, day, *_, run_ts = client_day
    latest: dict = {}
    for h in rows(jobs.client_history_load(spark, tables_dir, day)):
        order = h["effective_from"], h["deleted_flg"]
        if h["effective_from"] <= run_ts and order >= latest.get(h["client_id"], (order, None))[0]:
            latest[h["client_id"]] = order, h
    assert bag(jobs.dimension_as_of(spark, tables_dir, day), "client_id", "effective_from") == Counter(
        (k, h["effective_from"]) for k, (_, h) in latest.items() if not h["deleted_flg"])


def test_new_terminals(spark, tables_dir, ctx):
    for day in ctx.days:
        before = ctx.state_before(day)
        hist = [] if before.empty else rows(before.dim(TERMINALS))
        known = {h["terminal_id"] for h in hist}
        new = [r for r in rows(ctx.sources.terminals(day)) if r["terminal_id"] not in known]
        if hist and new:
            break
    assert bag(jobs.new_terminal_keys(spark, tables_dir, day)) == bag(new)
    start = {"effective_from": ctx.run_ts(day) + DAY, "effective_to": OPEN_END, "deleted_flg": 0}
    added = [{k: v for k, v in r.items() if k != "file_name"} | start for r in new]
    assert bag(jobs.scd2_snapshot_new_keys(spark, tables_dir, day)) == bag(hist + added)


def test_joins_of_stored_transactions(spark, tables_dir, ctx):
    state = ctx.state_after(ctx.days[-1])
    facts, cards, clients = rows(state.facts()), rows(state.dim(CARDS)), rows(state.dim(CLIENTS))
    by_card = defaultdict(list)
    for c in cards:
        by_card[c["card_num"].rstrip(" ")].append(c)
    pairs = Counter((f["trans_id"], c and c["card_num"], c and c["effective_from"])
                    for f in facts for c in by_card.get(f["card_num"]) or [None])
    assert bag(jobs.card_trimmed_join_job(spark, tables_dir), "trans_id", "card_num_dim", "effective_from") == pairs
    listed = defaultdict(list)
    for b in rows(state.blacklist()):
        listed[b["passport_num"]].append(b["entry_dt"])
    marks = Counter((c["client_id"], c["effective_from"], e) for c in clients
                    for e in listed.get(c["passport_num"]) or [None])
    assert bag(jobs.passport_blacklist_marks(spark, tables_dir), "client_id", "effective_from", "entry_dt") == marks
    terminals = {t["terminal_id"] for t in rows(state.dim(TERMINALS))}
    orphans = {f["trans_id"] for f in facts if f["card_num"] not in by_card or f["terminal"] not in terminals}
    found = {r["trans_id"] for r in rows(jobs.orphan_transaction_audit(spark, tables_dir))}
    assert found <= orphans and {f["trans_id"] for f in facts if f["card_num"] not in by_card} <= found


def test_neighbours_and_rules(spark, tables_dir, ctx):
    """The report's rules over all enriched rows, whose sequences are walked one by one."""
    enriched = rows(jobs.enrich_transactions_job(spark, tables_dir))

    def walk(key: str, extra: tuple[str, ...] = ()) -> list[list[dict]]:
        groups = defaultdict(list)
        for r in enriched:
            groups[r[key]].append(r)
        order = [*SEQUENCE_ORDER, *TIEBREAK, *extra]
        return [sorted(g, key=lambda r: [(r[c] is not None, r[c]) if r[c] is not None else (False,) for c in order])
                for g in groups.values()]

    previous = ("prev_trans_date", "prev_amt", "prev_oper_result")
    for group in walk("card_num"):
        for before, r in zip([None, *group], group):
            values = [before and before[c] for c in ("trans_date", "amt", "oper_result")]
            r |= {n: d if v is None else v for n, v, d in zip(previous, values, (PREV_DATE_DEFAULT, 0, NO_DATA))}
    assert bag(jobs.previous_in_card_sequence(spark, tables_dir), "trans_id", *previous) == bag(
        enriched, "trans_id", *previous)
    second = ("pre_existing_trans_date", "pre_existing_amt", "pre_existing_result")
    for group in walk("card_num_dim", previous):
        for before, r, after in zip([None, *group], group, [*group[1:], None]):
            r |= {n: before[p] if before else d
                  for n, p, d in zip(second, previous, (PREV_DATE_DEFAULT, 0, NO_DATA))}
            r["next_terminal_city"] = (after and after["terminal_city"]) or NO_DATA
            r["next_trans_date"] = after["trans_date"] if after else NEXT_DATE_DEFAULT
    assert bag(jobs.second_previous_in_card_sequence(spark, tables_dir), "trans_id", *second) == bag(
        enriched, "trans_id", *second)
    following = "trans_id", "next_terminal_city", "next_trans_date"
    assert bag(jobs.next_in_card_sequence(spark, tables_dir), *following) == bag(enriched, *following)

    now, hour = ctx.run_ts(ctx.days[-1]), dt.timedelta(hours=1)

    def ended(date: dt.date | None) -> bool:
        return date is not None and dt.datetime.combine(date, dt.time()) < now

    rules = {
        jobs.fraud_bad_passport: lambda r: r["blacklisted"] is not None or ended(r["passport_valid_to"]),
        jobs.fraud_invalid_contract: lambda r: ended(r["valid_to"]),
        jobs.fraud_city_hop: lambda r: r["terminal_city"] not in (None, r["next_terminal_city"])
        and r["next_trans_date"] - r["trans_date"] < hour,
        jobs.fraud_amount_guessing: lambda r: (r["oper_result"], r["prev_oper_result"], r["pre_existing_result"]) == (
            "SUCCESS", "REJECT", "REJECT") and r["amt"] is not None
        and r["amt"] < r["prev_amt"] < r["pre_existing_amt"]
        and r["trans_date"] - r["pre_existing_trans_date"] < hour / 3,
    }
    for job, holds in rules.items():
        assert bag(job(spark, tables_dir), "trans_id") == bag([r for r in enriched if holds(r)], "trans_id")


def test_audits_of_histories_and_snapshots(spark, tables_dir, ctx):
    state = ctx.state_after(ctx.days[-1])
    expected = Counter()
    for spec in ALL_DIMENSIONS:
        for h in rows(state.dim(spec)):
            expected[spec.name, h[spec.key], "inverted"] += h["effective_to"] < h["effective_from"]
            expected[spec.name, h[spec.key], "open_twice"] += h["effective_to"] == OPEN_END and not h["deleted_flg"]
    found = {(r["dimension"], r["key_value"], r["rule"]): r["n"]
             for r in rows(jobs.history_integrity_check(spark, tables_dir))}
    assert found == {k: n for k, n in expected.items() if n > (k[2] == "open_twice")}

    marks = {(r["run_day"], r["source"]): r["last_update_dttm"] for r in rows(state.watermark_history())}
    skipped = set()
    for before, day in zip(ctx.days, ctx.days[1:]):
        old = {r["client_id"]: r for r in rows(ctx.sources.snapshot(CLIENTS, before))}
        for r in rows(ctx.sources.snapshot(CLIENTS, day)):
            change = r["update_dt"] or r["create_dt"]
            if r["client_id"] in old and old[r["client_id"]] != r and change <= marks[before, "clients"]:
                skipped.add((day, r["client_id"], change))
    assert {(r["run_day"], r["key_value"], r["change_time"])
            for r in rows(jobs.skipped_change_audit(spark, tables_dir)) if r["source"] == "clients"} == skipped
