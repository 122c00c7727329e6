"""Named jobs over a folder of input tables: each takes ``(spark, tables_dir)`` plus
optional parameters and returns a DataFrame.

Jobs that read the warehouse share one warehouse per input folder, preset and library
version, kept under the session's ``spark.checkpoint.dir``. It is loaded day by day the
first time a job needs it (``Context.loaded``) and reused afterwards, exactly as a data
team's warehouse persists between the daily runs and the reports built on it.

Unless given, the run day ``day`` is the last day stamped on a transaction file and the
report time is midnight after it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.functions.expressions import full_name
from cardwarden.operators import audits
from cardwarden.operators import history as H
from cardwarden.operators.enrich import (
    blacklist_marks,
    card_trimmed_join,
    enrich_as_of,
    enrich_transactions,
)
from cardwarden.operators.incremental import (
    batch_run_ts,
    extract_incremental,
    filter_new_blacklist,
    tag_transaction_rows,
    valid_transactions,
    watermark_read,
)
from cardwarden.operators.rules import (
    amount_guessing,
    amount_guessing_as_of,
    bad_passport,
    bad_passport_as_of,
    city_hop,
    city_hop_as_of,
    invalid_contract,
    invalid_contract_as_of,
    rule_hits,
)
from cardwarden.operators.sequence import (
    Neighbor,
    card_sequences,
    neighbors,
    next_in_sequence,
    previous_in_sequence,
    report_sequences,
    second_previous_in_sequence,
)
from cardwarden.plans import storage
from cardwarden.plans.daily import (
    DailyLoad,
    EmptyBatchError,
    InvalidBatchError,
    StopRequested,
    labelled_legacy,
)
from cardwarden.plans.warehouse import State, Warehouse
from cardwarden.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FACT_TRANSACTION_SCHEMA,
    NO_DATA,
    SOURCE_SCHEMAS,
    TERMINALS,
    DimensionSpec,
)
from cardwarden.session import configure
from cardwarden.sinks.tables import append_batch, read_batches
from cardwarden.sources.tables import BankSources


def _code_digest() -> str:
    """Changes when code that a warehouse depends on does."""
    h = hashlib.sha1()
    package = Path(__file__).resolve().parents[1]
    for part in ("functions", "operators", "plans", "sources", "schemas.py"):
        for p in sorted((package / part).rglob("*.py")) if (package / part).is_dir() else [package / part]:
            h.update(p.read_bytes())
    return h.hexdigest()[:12]


_CODE = _code_digest()
# Folder under the working folder that holds the shared warehouses.
WAREHOUSE_FOLDER = "cardwarden-warehouse"
_CONTEXTS: dict[tuple, Context] = {}


class Context:
    """Sources, run days and the shared warehouse of one input folder and preset."""

    def __init__(self, spark: SparkSession, tables_dir: str, preset: str):
        configure(spark)
        self.spark = spark
        self.sources = BankSources(spark, tables_dir)
        self.preset = preset
        name = hashlib.sha1((self.sources.root + _CODE).encode()).hexdigest()[:16]
        self.root = f"{storage.work_root(spark)}/{WAREHOUSE_FOLDER}/{preset}-{name}"
        self.warehouse = Warehouse(spark, self.root)
        self._seen = ""
        self._days: list[dt.date] = []
        self._loaded: dt.date | None = None

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str, preset: str = H.LEGACY) -> Context:
        key = (id(spark), tables_dir, preset)
        if key not in _CONTEXTS:
            _CONTEXTS[key] = cls(spark, tables_dir, preset)
        _CONTEXTS[key].notice_changes()
        return _CONTEXTS[key]

    def notice_changes(self) -> None:
        """Look for new and changed days if a file of the tables has changed."""
        seen = self.sources.signature()
        if seen != self._seen:
            self._days, self._loaded, self._seen = self.sources.run_days(), None, seen

    @property
    def days(self) -> list[dt.date]:
        return self._days

    def day(self, day: dt.date | None) -> dt.date:
        return day or self.days[-1]

    def loader(self, warehouse: Warehouse | None = None, sources: BankSources | None = None) -> DailyLoad:
        return DailyLoad(self.spark, sources or self.sources, warehouse or self.warehouse, self.preset)

    def loaded(self, through: dt.date) -> Warehouse:
        """The shared warehouse with every run day up to ``through`` committed."""
        if any(d <= through for d in self.days) and (self._loaded is None or self._loaded < through):
            self.loader().run_through(through, with_report=False)
            self._loaded = through
        return self.warehouse

    def fork(self, before: dt.date, purpose: str) -> Warehouse:
        """A warehouse of its own that starts from the shared one's state before a day."""
        prev = before - dt.timedelta(days=1)
        return Warehouse(self.spark, storage.scratch_folder(self.spark, purpose), parent=self.loaded(prev),
                         parent_through=prev)

    def state_after(self, day: dt.date) -> State:
        return self.loaded(day).state_after(day)

    def state_before(self, day: dt.date) -> State:
        return self.state_after(day - dt.timedelta(days=1))

    def run_ts(self, day: dt.date) -> dt.datetime:
        """The day's business timestamp: its earliest valid transaction time."""
        run = self.loaded(day).committed().get(day)
        if run is None:
            raise EmptyBatchError(f"no valid transaction in the file of {day}")
        return run.run_ts


def default_report_ts(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time())


def _ctx(spark, tables_dir, corrected: bool = False) -> Context:
    return Context.of(spark, tables_dir, H.CORRECTED if corrected else H.LEGACY)


# ---------------------------------------------------------------- extraction and facts


#: As a watermark: the one that the warehouse stores. None means no watermark, which loads everything.
STORED = object()


def _delta_extract(spark, tables_dir, spec: DimensionSpec, day, watermark) -> DataFrame:
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    if watermark is STORED:
        watermark = ctx.state_before(d).watermark_values().get(spec.name)
    return extract_incremental(ctx.sources.snapshot(spec, d), watermark)


def card_delta_extract(spark, tables_dir, day=None, watermark=STORED) -> DataFrame:
    """Card rows of day ``day``'s snapshot changed since the cards watermark."""
    return _delta_extract(spark, tables_dir, CARDS, day, watermark)


def account_delta_extract(spark, tables_dir, day=None, watermark=STORED) -> DataFrame:
    """Account rows of day ``day``'s snapshot changed since the accounts watermark."""
    return _delta_extract(spark, tables_dir, ACCOUNTS, day, watermark)


def client_delta_extract(spark, tables_dir, day=None, watermark=STORED) -> DataFrame:
    """Client rows of day ``day``'s snapshot changed since the clients watermark."""
    return _delta_extract(spark, tables_dir, CLIENTS, day, watermark)


def new_blacklist_entries(spark, tables_dir, day=None, watermark=STORED) -> DataFrame:
    """Rows of the day's cumulative blacklist file dated after the blacklist watermark."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    if watermark is STORED:
        watermark = ctx.state_before(d).watermark_values().get("blacklist")
    return filter_new_blacklist(ctx.sources.blacklist(d), watermark).select("passport", "entry_date")


def source_key_snapshot(spark, tables_dir, day=None) -> DataFrame:
    """Every distinct key of each source table's snapshot of ``day``."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    parts = [ctx.sources.snapshot(s, d).select(F.lit(s.name).alias("source"),
                                               F.col(s.source_key).alias("key_value"))
             for s in (CARDS, ACCOUNTS, CLIENTS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def batch_run_ts_job(spark, tables_dir) -> DataFrame:
    """Each run day's business timestamp and the time one day earlier."""
    ctx = _ctx(spark, tables_dir)
    tagged = tag_transaction_rows(ctx.sources.table("transaction_drops"))
    return batch_run_ts(valid_transactions(tagged, keep=("file_name",)))


def transaction_fact_load(spark, tables_dir, day=None) -> DataFrame:
    """Transaction rows the daily load appended for ``day``."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    return ctx.state_after(d).facts_of(d)


def blacklist_fact_load(spark, tables_dir, day=None) -> DataFrame:
    """Blacklist rows the daily load appended for ``day``."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    return ctx.state_after(d).blacklist_of(d)


def watermark_update(spark, tables_dir, day=None) -> DataFrame:
    """The five watermarks after the runs up to ``day``."""
    ctx = _ctx(spark, tables_dir)
    return ctx.state_after(ctx.day(day)).watermarks()


def watermark_read_job(spark, tables_dir, day=None, source: str = "cards") -> DataFrame:
    """One source's watermark after the runs up to ``day``."""
    ctx = _ctx(spark, tables_dir)
    return watermark_read(ctx.state_after(ctx.day(day)).watermarks(), source)


def fact_append_batch(spark, tables_dir, day=None) -> DataFrame:
    """Append each day's valid transactions under its batch, then write ``day`` again as
    a retry; the retry replaces that batch instead of doubling it."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    path = storage.scratch_folder(spark, "fact-append")
    days = [x for x in ctx.days if x <= d]
    for x in days + [d]:
        valid = valid_transactions(tag_transaction_rows(ctx.sources.transactions(x)))
        append_batch(valid, path, x)
    return read_batches(spark, path, FACT_TRANSACTION_SCHEMA)


# ---------------------------------------------------------------- dimension history


def _history(spark, tables_dir, spec, day=None, corrected=False) -> DataFrame:
    ctx = _ctx(spark, tables_dir, corrected)
    return ctx.state_after(ctx.day(day)).dim(spec)


def card_history_load(spark, tables_dir, day=None) -> DataFrame:
    """The card history after the runs up to ``day``."""
    return _history(spark, tables_dir, CARDS, day)


def account_history_load(spark, tables_dir, day=None) -> DataFrame:
    """The account history after the runs up to ``day``."""
    return _history(spark, tables_dir, ACCOUNTS, day)


def client_history_load(spark, tables_dir, day=None) -> DataFrame:
    """The client history after the runs up to ``day``."""
    return _history(spark, tables_dir, CLIENTS, day)


def terminal_history_load(spark, tables_dir, day=None) -> DataFrame:
    """The terminal history after the runs up to ``day``."""
    return _history(spark, tables_dir, TERMINALS, day)


def client_history_load_corrected(spark, tables_dir, day=None) -> DataFrame:
    """The client history kept with the corrected preset."""
    return _history(spark, tables_dir, CLIENTS, day, corrected=True)


def terminal_history_load_corrected(spark, tables_dir, day=None) -> DataFrame:
    """The terminal history kept with the corrected preset."""
    return _history(spark, tables_dir, TERMINALS, day, corrected=True)


def current_versions(spark, tables_dir, day=None) -> DataFrame:
    """Open, undeleted client versions after ``day``."""
    return H.current_versions(client_history_load(spark, tables_dir, day))


def client_full_name(spark, tables_dir, day=None) -> DataFrame:
    """Each client version's full name as the report writes it."""
    hist = client_history_load(spark, tables_dir, day)
    return hist.select("client_id", "effective_from", full_name().alias("fio"))


def dimension_as_of(spark, tables_dir, day=None, at: dt.datetime | None = None) -> DataFrame:
    """Each client's version in force at ``at`` (default: the day's run time)."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    at = at or ctx.run_ts(d)
    out = H.as_of(ctx.state_after(d).dim(CLIENTS), CLIENTS, at)
    return out.select("client_id", *CLIENTS.attribute_names, "effective_from")


class _ClientDay:
    """The inputs of one day's client history step: the history before it, the day's
    snapshot, its delta and run time."""

    def __init__(self, spark, tables_dir, day):
        ctx = _ctx(spark, tables_dir)
        self.day = ctx.day(day)
        before = ctx.state_before(self.day)
        self.hist = before.dim(CLIENTS) if not before.empty else H.empty_history(spark, CLIENTS)
        self.snapshot = ctx.sources.snapshot(CLIENTS, self.day)
        self.delta = extract_incremental(self.snapshot, before.watermark_values().get("clients"))
        self.keys = H.snapshot_keys(self.snapshot, CLIENTS)
        self.run_ts = ctx.run_ts(self.day)


def vanished_keys(spark, tables_dir, day=None) -> DataFrame:
    """Clients with a current version that are missing from the day's snapshot."""
    c = _ClientDay(spark, tables_dir, day)
    return H.vanished_keys(c.hist, c.keys, CLIENTS)


def vanished_key_history(spark, tables_dir, day=None) -> DataFrame:
    """Every history row of the clients that vanished on ``day``."""
    c = _ClientDay(spark, tables_dir, day)
    return H.history_of_keys(c.hist, H.vanished_keys(c.hist, c.keys, CLIENTS), CLIENTS)


def superseded_versions(spark, tables_dir, day=None) -> DataFrame:
    """Client history rows paired with the day's later changes of their key."""
    c = _ClientDay(spark, tables_dir, day)
    return H.superseded_pairs(c.hist, c.delta, CLIENTS)


def scd2_insert_versions(spark, tables_dir, day=None) -> DataFrame:
    """The client history before ``day`` plus the day's new versions."""
    c = _ClientDay(spark, tables_dir, day)
    return H.insert_versions(c.hist, c.delta, CLIENTS)


def scd2_close_superseded(spark, tables_dir, day=None) -> DataFrame:
    """As ``scd2_insert_versions``, with superseded open rows closed."""
    c = _ClientDay(spark, tables_dir, day)
    return H.close_superseded(c.hist, c.delta, CLIENTS).unionByName(H.version_rows(c.delta, CLIENTS))


def scd2_tombstones(spark, tables_dir, day=None) -> DataFrame:
    """As ``scd2_close_superseded``, plus tombstones for vanished clients."""
    c = _ClientDay(spark, tables_dir, day)
    closed = H.close_superseded(c.hist, c.delta, CLIENTS)
    gone = H.vanished_current_rows(closed, c.keys, CLIENTS)
    return (closed.unionByName(H.version_rows(c.delta, CLIENTS))
            .unionByName(H.tombstones(gone, c.run_ts)))


def scd2_close_deleted(spark, tables_dir, day=None) -> DataFrame:
    """The full day step: every row of a vanished client closed at run time minus a day."""
    c = _ClientDay(spark, tables_dir, day)
    return H.apply_source_day(c.hist, c.snapshot, c.delta, CLIENTS, c.run_ts, H.LEGACY)


def _terminal_day(spark, tables_dir, day):
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    before = ctx.state_before(d)
    hist = before.dim(TERMINALS) if not before.empty else H.empty_history(spark, TERMINALS)
    return ctx, d, hist, ctx.sources.terminals(d)


def new_terminal_keys(spark, tables_dir, day=None) -> DataFrame:
    """Rows of the day's terminal file whose terminal was never seen before."""
    _, _, hist, rows = _terminal_day(spark, tables_dir, day)
    return H.new_key_rows(rows, hist, TERMINALS).select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address", "file_name")


def scd2_snapshot_new_keys(spark, tables_dir, day=None) -> DataFrame:
    """The terminal history before ``day`` plus never-seen terminals of the day's file."""
    ctx, d, hist, rows = _terminal_day(spark, tables_dir, day)
    return H.add_snapshot_new_keys(hist, rows, TERMINALS, ctx.run_ts(d))


# ---------------------------------------------------------------- enrichment and sequences


def _enriched(spark, tables_dir, day=None) -> tuple[DataFrame, Context, dt.date]:
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    s = ctx.state_after(d)
    df = enrich_transactions(s.facts(), s.dim(CARDS), s.dim(ACCOUNTS), s.dim(CLIENTS),
                             s.blacklist(), s.dim(TERMINALS))
    return df, ctx, d


def enrich_transactions_job(spark, tables_dir, day=None) -> DataFrame:
    """Every stored transaction joined to all matching versions, as the report does."""
    return _enriched(spark, tables_dir, day)[0]


def card_trimmed_join_job(spark, tables_dir, day=None) -> DataFrame:
    """Stored transactions matched to card history rows by trimmed card number."""
    ctx = _ctx(spark, tables_dir)
    s = ctx.state_after(ctx.day(day))
    return card_trimmed_join(s.facts(), s.dim(CARDS)).select(
        "trans_id", "card_num", "card_num_dim", "account_num", "effective_from")


def passport_blacklist_marks(spark, tables_dir, day=None) -> DataFrame:
    """Client versions with every stored blacklist entry of their passport."""
    ctx = _ctx(spark, tables_dir)
    s = ctx.state_after(ctx.day(day))
    return blacklist_marks(s.dim(CLIENTS), s.blacklist()).select(
        "client_id", "effective_from", "passport_num", "blacklisted", "entry_dt")


def next_in_card_sequence(spark, tables_dir, day=None) -> DataFrame:
    """The next row's city and time per dimension card number."""
    df = next_in_sequence(_enriched(spark, tables_dir, day)[0], "card_num_dim")
    return df.select("trans_id", "trans_date", "card_num_dim", "terminal_city",
                     "next_terminal_city", "next_trans_date")


def previous_in_card_sequence(spark, tables_dir, day=None) -> DataFrame:
    """The previous row's time, amount and result per transaction card number."""
    df = previous_in_sequence(_enriched(spark, tables_dir, day)[0], "card_num")
    return df.select("trans_id", "trans_date", "card_num", "prev_trans_date", "prev_amt",
                     "prev_oper_result")


def second_previous_in_card_sequence(spark, tables_dir, day=None) -> DataFrame:
    """The previous row's previous-row values, per dimension card number."""
    df = previous_in_sequence(_enriched(spark, tables_dir, day)[0], "card_num")
    df = second_previous_in_sequence(df, "card_num_dim")
    return df.select("trans_id", "trans_date", "card_num_dim", "pre_existing_trans_date",
                     "pre_existing_amt", "pre_existing_result")


# ---------------------------------------------------------------- rules and report


def _sequenced(spark, tables_dir, day=None):
    df, ctx, d = _enriched(spark, tables_dir, day)
    s = ctx.state_after(d)
    return report_sequences(df, facts=s.facts(), cards=s.dim(CARDS)), ctx, d


def fraud_bad_passport(spark, tables_dir, day=None) -> DataFrame:
    """Enriched rows with a blacklisted passport or one expired before the run time."""
    df, ctx, d = _enriched(spark, tables_dir, day)
    return rule_hits(df, bad_passport(ctx.run_ts(d)))


def fraud_invalid_contract(spark, tables_dir, day=None) -> DataFrame:
    """Enriched rows whose account contract ended before the run time."""
    df, ctx, d = _enriched(spark, tables_dir, day)
    return rule_hits(df, invalid_contract(ctx.run_ts(d)))


def fraud_city_hop(spark, tables_dir, day=None) -> DataFrame:
    """Rows followed on the card within an hour by a row in another city."""
    df, _, _ = _sequenced(spark, tables_dir, day)
    return rule_hits(df, city_hop())


def fraud_amount_guessing(spark, tables_dir, day=None) -> DataFrame:
    """Successes after two rejects with falling amounts within twenty minutes."""
    df, _, _ = _sequenced(spark, tables_dir, day)
    return rule_hits(df, amount_guessing())


def transaction_event_labels(spark, tables_dir, day=None) -> DataFrame:
    """Every enriched row with the label of its first matching rule, or NULL."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    labelled = labelled_legacy(ctx.state_after(d), ctx.run_ts(d))
    return labelled.select("trans_id", "trans_date", "card_num", "event_type")


def _refreshed_report(ctx: Context, day, report_ts) -> DataFrame:
    d = ctx.day(day)
    ctx.run_ts(d)  # fails if the day was not loaded
    return ctx.loader().refresh_report(d, report_ts or default_report_ts(d))


def fraud_report(spark, tables_dir, day=None, report_ts=None) -> DataFrame:
    """The fraud report rebuilt over all stored transactions after ``day``, in place of the stored one."""
    return _refreshed_report(_ctx(spark, tables_dir), day, report_ts)


def report_refresh(spark, tables_dir, day=None, report_ts=None) -> DataFrame:
    """Replace the warehouse's stored report and read it back as a reader does."""
    return fraud_report(spark, tables_dir, day, report_ts)


def city_hop_minimum(spark, tables_dir, day=None) -> DataFrame:
    """First day only: transactions followed within an hour on the same card by one in
    another city, from the day's transaction and terminal files alone."""
    ctx = _ctx(spark, tables_dir)
    d = day or ctx.days[0]
    tx = valid_transactions(tag_transaction_rows(ctx.sources.transactions(d)))
    term = ctx.sources.terminals(d).select(
        F.col("terminal_id").alias("_tid"), "terminal_city", "terminal_type", "terminal_address")
    j = tx.join(term, tx["terminal"] == term["_tid"], "left")
    order = [F.col(c).asc_nulls_first() for c in
             ("trans_date", "trans_id", "amt", "oper_result", "oper_type", "terminal",
              "terminal_city", "terminal_type", "terminal_address")]
    j = neighbors(j, ["card_num"], order, [
        Neighbor("next_city", "terminal_city", 1, F.lit(NO_DATA)),
        Neighbor("next_date", "trans_date", 1, None),
    ])
    hit = (F.col("terminal_city").isNotNull() & (F.col("terminal_city") != F.col("next_city"))
           & ((F.col("next_date") - F.col("trans_date")) < F.expr("INTERVAL '1' HOUR")))
    return j.where(hit).select("trans_id", "trans_date", "card_num", "terminal_city",
                               F.col("next_city"))


# ---------------------------------------------------------------- corrected preset


def _as_of_rows(spark, tables_dir, day=None) -> DataFrame:
    ctx = _ctx(spark, tables_dir, corrected=True)
    s = ctx.state_after(ctx.day(day))
    return enrich_as_of(s.facts(), s.dim(CARDS), s.dim(ACCOUNTS), s.dim(CLIENTS),
                        s.blacklist(), s.dim(TERMINALS))


def enrich_transactions_as_of(spark, tables_dir, day=None) -> DataFrame:
    """One row per stored transaction with the versions in force at its time."""
    return _as_of_rows(spark, tables_dir, day)


def fraud_bad_passport_corrected(spark, tables_dir, day=None) -> DataFrame:
    return rule_hits(_as_of_rows(spark, tables_dir, day), bad_passport_as_of())


def fraud_invalid_contract_corrected(spark, tables_dir, day=None) -> DataFrame:
    return rule_hits(_as_of_rows(spark, tables_dir, day), invalid_contract_as_of())


def as_of_sequences(spark, tables_dir, day=None) -> DataFrame:
    """As-of rows with the columns of their neighbours on the same card."""
    ctx = _ctx(spark, tables_dir, corrected=True)
    facts = ctx.state_after(ctx.day(day)).facts()
    return card_sequences(_as_of_rows(spark, tables_dir, day), facts=facts)


def fraud_city_hop_corrected(spark, tables_dir, day=None) -> DataFrame:
    return rule_hits(as_of_sequences(spark, tables_dir, day), city_hop_as_of())


def fraud_amount_guessing_corrected(spark, tables_dir, day=None) -> DataFrame:
    return rule_hits(as_of_sequences(spark, tables_dir, day), amount_guessing_as_of())


def fraud_report_corrected(spark, tables_dir, day=None, report_ts=None) -> DataFrame:
    """The fraud report over as-of enrichment with per-transaction dates."""
    return _refreshed_report(_ctx(spark, tables_dir, corrected=True), day, report_ts)


# ---------------------------------------------------------------- daily runs


def _daily(spark, tables_dir, day, report_ts, corrected) -> DataFrame:
    ctx = _ctx(spark, tables_dir, corrected)
    d = ctx.day(day)
    fork = ctx.fork(d, "daily")
    ctx.loader(fork).run(d, report_ts or default_report_ts(d))
    return fork.state_after(d).report()


def daily_load(spark, tables_dir, day=None, report_ts=None) -> DataFrame:
    """Run day ``day`` on the warehouse left by the days before it; return its report."""
    return _daily(spark, tables_dir, day, report_ts, corrected=False)


def daily_load_corrected(spark, tables_dir, day=None, report_ts=None) -> DataFrame:
    """``daily_load`` with the corrected history and report preset."""
    return _daily(spark, tables_dir, day, report_ts, corrected=True)


def daily_load_restart(spark, tables_dir, day=None, report_ts=None, stop_after: int = 3
                       ) -> DataFrame:
    """Stop a run of ``day`` after ``stop_after`` writes, run it again, and return the
    report the second run committed. Runs on a warehouse that starts from the shared
    one's state before ``day``, so the shared warehouse is left untouched."""
    ctx = _ctx(spark, tables_dir)
    d = ctx.day(day)
    fork = ctx.fork(d, "restart")
    loader = ctx.loader(fork)
    ts = report_ts or default_report_ts(d)
    try:
        loader.run(d, ts, stop_after=stop_after)
    except StopRequested:
        pass
    loader.run(d, ts)
    return fork.state_after(d).report()


def daily_load_backfill(spark, tables_dir, report_ts=None) -> DataFrame:
    """Replay every run day in order from an empty warehouse; per day, the rows it
    appended and the rows of the report it wrote."""
    ctx = _ctx(spark, tables_dir)
    wh = Warehouse(spark, storage.scratch_folder(spark, "backfill"))
    loader = ctx.loader(wh)
    ts = report_ts or default_report_ts(ctx.days[-1])
    ctx.sources.set_apart(ctx.days)
    for d in ctx.days:
        try:
            loader.run(d, ts)
        except EmptyBatchError:
            continue
        except InvalidBatchError as err:
            raise InvalidBatchError(f"the load of {d} was refused: {err}") from err
    state = wh.state_after(ctx.days[-1])
    facts = (state.facts(with_batch=True).groupBy(F.col("batch").alias("run_day"))
             .agg(F.count("*").alias("fact_rows"), F.min("trans_date").alias("run_ts")))
    listed = (state.blacklist(with_batch=True).groupBy(F.col("batch").alias("run_day"))
              .agg(F.count("*").alias("blacklist_rows")))
    reports = state.report_history().groupBy("run_day").agg(F.count("*").alias("report_rows"))
    days = state.watermark_history().select("run_day").distinct()
    return (days.join(facts, "run_day", "left").join(listed, "run_day", "left")
            .join(reports, "run_day", "left")
            .select("run_day", "run_ts",
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                    F.coalesce("blacklist_rows", F.lit(0)).alias("blacklist_rows"),
                    F.coalesce("report_rows", F.lit(0)).alias("report_rows")))


# ---------------------------------------------------------------- audits


def delta_key_validation(spark, tables_dir) -> DataFrame:
    """Keys repeated within one day's snapshot or terminal file."""
    ctx = _ctx(spark, tables_dir)
    tables = {s.source_table: ctx.sources.table(s.source_table) for s in (CARDS, ACCOUNTS, CLIENTS)}
    return audits.repeated_keys(tables, ctx.sources.table("terminal_drops"))


def duplicate_transaction_audit(spark, tables_dir) -> DataFrame:
    """Transaction ids carried by several dropped rows, and whether the copies agree."""
    return audits.duplicate_transactions(_ctx(spark, tables_dir).sources.table("transaction_drops"))


def late_transaction_audit(spark, tables_dir) -> DataFrame:
    """Valid transactions that arrived in a file dated after their own day."""
    return audits.late_transactions(_ctx(spark, tables_dir).sources.table("transaction_drops"))


def orphan_transaction_audit(spark, tables_dir, day=None) -> DataFrame:
    """Stored transactions whose card or terminal is unknown to the histories."""
    ctx = _ctx(spark, tables_dir)
    s = ctx.state_after(ctx.day(day))
    return audits.orphan_transactions(s.facts(), s.dim(CARDS), s.dim(TERMINALS))


def history_integrity_check(spark, tables_dir, day=None) -> DataFrame:
    """Inverted intervals and keys with several current versions, in all four histories."""
    ctx = _ctx(spark, tables_dir)
    s = ctx.state_after(ctx.day(day))
    return audits.history_breaks({spec.name: s.dim(spec)
                                  for spec in (CARDS, ACCOUNTS, CLIENTS, TERMINALS)})


def skipped_change_audit(spark, tables_dir) -> DataFrame:
    """Source rows that changed between consecutive snapshots but that the watermark
    filter never loads."""
    ctx = _ctx(spark, tables_dir)
    state = ctx.state_after(ctx.days[-1])
    tables = {s.source_table: ctx.sources.table(s.source_table) for s in (CARDS, ACCOUNTS, CLIENTS)}
    return audits.skipped_changes(tables, state.watermark_history())


