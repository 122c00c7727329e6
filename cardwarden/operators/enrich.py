"""Joining stored transactions to the dimensions.

``enrich_transactions`` reproduces the report's joins: every version of every dimension
matches, validity dates ignored, so a transaction repeats once per combination of
matching versions. ``enrich_as_of`` picks the versions in force at each transaction's time
and yields exactly one row per transaction.

Both join the small dimension chain (card → account → client → blacklist) first and the
large transaction side once, on the card key. Left outer joins are associative here
(every later join condition rejects NULLs of the card side), so the result is the same
as joining the transactions step by step, but the fact side is shuffled once instead of
four times. The terminal lookup is a second join; AQE broadcasts it when the terminal
history is small and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.expressions import ts_literal
from cardwarden.operators.history import version_intervals
from cardwarden.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, DimensionSpec

ENRICHED_COLUMNS = [
    "trans_id", "trans_date", "card_num", "amt", "oper_result",
    "card_num_dim", "card_from", "account_num", "valid_to", "account_from",
    "client_id", "last_name", "first_name", "patronymic", "passport_num",
    "passport_valid_to", "phone", "client_from", "blacklisted", "entry_dt",
    "terminal_city", "terminal_from",
]

AS_OF_COLUMNS = [
    "trans_id", "trans_date", "card_num", "amt", "oper_result", "account_num", "valid_to",
    "client_id", "last_name", "first_name", "patronymic", "passport_num",
    "passport_valid_to", "phone", "first_listed", "terminal_city",
]


def card_trimmed_join(facts: DataFrame, cards: DataFrame) -> DataFrame:
    """Transactions left-joined to card history rows whose card number, with trailing
    spaces removed, equals the transaction's. Only the card side is trimmed."""
    c = cards.select(F.col("card_num").alias("card_num_dim"), "account_num", "effective_from")
    return facts.join(c, facts["card_num"] == F.rtrim(c["card_num_dim"]), "left")


def blacklist_marks(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Client history rows left-joined to every blacklist entry of their passport."""
    b = blacklist.select(F.col("passport_num").alias("blacklisted"), "entry_dt")
    return clients.join(b, clients["passport_num"] == b["blacklisted"], "left")


def dimension_chain(cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                    blacklist: DataFrame) -> DataFrame:
    """Every card version with every matching account, client and blacklist row."""
    c = cards.select(F.col("card_num").alias("card_num_dim"),
                     F.col("effective_from").alias("card_from"),
                     F.col("account_num").alias("_card_account"))
    a = accounts.select("account_num", "valid_to", "client",
                        F.col("effective_from").alias("account_from"))
    cl = clients.select("client_id", "last_name", "first_name", "patronymic", "passport_num",
                        "passport_valid_to", "phone", F.col("effective_from").alias("client_from"))
    b = blacklist.select(F.col("passport_num").alias("blacklisted"), "entry_dt")
    return (c.join(a, c["_card_account"] == a["account_num"], "left")
            .join(cl, a["client"] == cl["client_id"], "left")
            .join(b, cl["passport_num"] == b["blacklisted"], "left")
            .drop("_card_account", "client"))


def enrich_transactions(facts: DataFrame, cards: DataFrame, accounts: DataFrame,
                        clients: DataFrame, blacklist: DataFrame,
                        terminals: DataFrame) -> DataFrame:
    """Every stored transaction joined to all matching dimension versions and blacklist
    entries, as the report does: one row per combination of matches, NULLs where none."""
    chain = dimension_chain(cards, accounts, clients, blacklist)
    t = facts.select("trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal")
    term = terminals.select(F.col("terminal_id").alias("_terminal_id"), "terminal_city",
                            F.col("effective_from").alias("terminal_from"))
    joined = (t.join(chain, t["card_num"] == F.rtrim(chain["card_num_dim"]), "left")
              .join(term, t["terminal"] == term["_terminal_id"], "left"))
    return joined.select(ENRICHED_COLUMNS)


#: Starts before every transaction.
_EVER = dt.datetime(1, 1, 1)


def _timeline(hist: DataFrame, spec: DimensionSpec, keep: list[str]) -> DataFrame:
    """``_key, keep..., _from, _until`` for all of time: each version in force from ``_from`` to before
    ``_until`` (NULL: for good). While a key is deleted or not yet created, ``keep`` is NULL."""
    spans = version_intervals(hist, spec)
    live = F.col("deleted_flg") == 0
    versions = spans.select(F.col(spec.key).alias("_key"), *[F.when(live, F.col(c)).alias(c) for c in keep],
                            F.col("effective_from").alias("_from"), F.col("valid_until").alias("_until"))
    before = hist.groupBy(F.col(spec.key).alias("_key")).agg(F.min("effective_from").alias("_until")).select(
        "_key", *[F.lit(None).cast(hist.schema[c].dataType).alias(c) for c in keep],
        ts_literal(_EVER).alias("_from"), "_until")
    return versions.unionByName(before)


def _while(left: DataFrame, on: str, right: DataFrame) -> DataFrame:
    """Both timelines together: each span of ``left`` divided where the ``right`` key named by its column
    ``on`` changes."""
    r = right.withColumnsRenamed({"_key": "_r_key", "_from": "_r_from", "_until": "_r_until"})
    meet = ((F.col(on) == F.col("_r_key"))
            & (F.col("_r_until").isNull() | (F.col("_from") < F.col("_r_until")))
            & (F.col("_until").isNull() | (F.col("_r_from") < F.col("_until"))))
    both = left.join(r, meet, "left")
    return (both.withColumns({"_from": F.greatest("_from", "_r_from"), "_until": F.least("_until", "_r_until")})
            .drop("_r_key", "_r_from", "_r_until"))


def card_timeline(cards: DataFrame, accounts: DataFrame, clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Each card's account, client and passport through time, with the passport's earliest blacklist
    date. The spans of a card (``_key``, trimmed) do not overlap."""
    # one card may be stored with different paddings, so its spans are built on the trimmed number
    cards = cards.withColumn(CARDS.key, F.rtrim(CARDS.key))
    accounts = accounts.withColumn("_account", F.col("account_num"))
    clients = clients.withColumn("_client", F.col("client_id"))
    chain = _while(_timeline(cards, CARDS, ["account_num"]).withColumnRenamed("account_num", "_card_account"),
                   "_card_account", _timeline(accounts, ACCOUNTS, ["_account", "valid_to", "client"]))
    chain = _while(chain, "client", _timeline(clients, CLIENTS, [
        "_client", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]))
    listed = blacklist.groupBy(F.col("passport_num").alias("_listed_passport")).agg(
        F.min("entry_dt").alias("_first_entry"))
    return (chain.join(listed, F.col("passport_num") == F.col("_listed_passport"), "left")
            .withColumnsRenamed({"_account": "account_num", "_client": "client_id"})
            .drop("_card_account", "client", "_listed_passport"))


def enrich_as_of(facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame,
                 blacklist: DataFrame, terminals: DataFrame) -> DataFrame:
    """One row per stored transaction, joined to the card, account, client and terminal
    versions in force at its time. ``first_listed`` is the passport's earliest blacklist
    date if that is on or before the transaction's date.

    The histories are merged into one timeline for each card first. So the transactions are
    joined only twice, by card and by terminal, each time on the key with a range condition on the
    span, which never multiplies rows.
    """
    t = facts.select("trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal")
    within = (F.col("_from") <= F.col("trans_date")) & (
        F.col("_until").isNull() | (F.col("trans_date") < F.col("_until")))
    x = t.join(card_timeline(cards, accounts, clients, blacklist),
               (F.col("card_num") == F.col("_key")) & within, "left").drop("_key", "_from", "_until")
    x = x.join(_timeline(terminals, TERMINALS, ["terminal_city"]), (F.col("terminal") == F.col("_key")) & within, "left")
    first_listed = F.when(F.col("_first_entry") <= F.to_date("trans_date"), F.col("_first_entry"))
    return x.withColumn("first_listed", first_listed).select(AS_OF_COLUMNS)
