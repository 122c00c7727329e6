"""The chunked neighbour computation equals a plain window, row for row.

Random sequences (made up for the test) with a few very hot keys, a NULL key, tied
times and exact repeats; a tiny chunk size forces hot keys into many chunks.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardwarden.operators.sequence import (
    Neighbor,
    card_sequences,
    hot_key_cuts,
    neighbors,
    report_sequences,
)
from cardwarden.schemas import NO_DATA

SCHEMA = "k string, trans_date timestamp_ntz, trans_id string, v int, city string"


def random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    keys = ["hot1"] * 8 + ["hot2"] * 4 + [None] * 3 + [f"c{i}" for i in range(20)]
    rows = []
    for i in range(n):
        when = base + dt.timedelta(seconds=rnd.choice([0, 30, 60]) + 60 * rnd.randrange(300))
        row = (rnd.choice(keys), when, str(rnd.randrange(n)), rnd.choice([None, 1, 2, 3]),
               rnd.choice([None, "A", "B"]))
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return rows


def outputs():
    return [
        Neighbor("next_city", "city", 1, F.lit(NO_DATA)),
        Neighbor("next_v", "v", 1, None),
        Neighbor("prev_v", "v", -1, F.lit(0)),
        Neighbor("prev2_v", "v", -2, None),
        Neighbor("prev2_date", "trans_date", -2, None),
    ]


def order():
    return [F.col(c).asc_nulls_first() for c in ("trans_date", "trans_id", "v", "city")]


def as_counter(df):
    return Counter(tuple(r) for r in df.select(sorted(df.columns)).collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk", [1, 3, 17])
def test_chunked_equals_plain(spark, seed, chunk):
    df = spark.createDataFrame(random_rows(seed), SCHEMA)
    plain = neighbors(df, ["k"], order(), outputs(), rows_per_chunk=None)
    chunked = neighbors(df, ["k"], order(), outputs(), rows_per_chunk=chunk)
    assert chunked.columns == plain.columns
    assert as_counter(chunked) == as_counter(plain)


def _enriched(spark, seed):
    rows = []
    for k, when, tid, v, city in random_rows(seed, 300):
        card = None if k is None else k
        rows.append((tid, when, card or "unknown", v, "REJECT" if (v or 0) % 2 else "SUCCESS",
                     card, city))
    df = spark.createDataFrame(rows, "trans_id string, trans_date timestamp_ntz, card_num string, "
                                     "amt int, oper_result string, card_num_dim string, "
                                     "terminal_city string")
    df = df.withColumn("amt", F.col("amt").cast("decimal(18,2)"))
    for c in ("card_from", "account_from", "client_from", "terminal_from"):
        df = df.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    for c in ("account_num", "client_id", "last_name", "first_name", "patronymic",
              "passport_num", "phone", "blacklisted"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    for c in ("valid_to", "passport_valid_to", "entry_dt", "first_listed"):
        df = df.withColumn(c, F.lit(None).cast("date"))
    return df


@pytest.mark.parametrize("seed", [4, 5])
def test_report_and_card_sequences_do_not_depend_on_chunking(spark, seed):
    df = _enriched(spark, seed)
    assert as_counter(report_sequences(df, rows_per_chunk=2)) == \
        as_counter(report_sequences(df, rows_per_chunk=None))
    assert as_counter(card_sequences(df, rows_per_chunk=2)) == \
        as_counter(card_sequences(df, rows_per_chunk=None))


def test_hot_keys_estimated_from_facts_give_the_same_sequences(spark):
    df = _enriched(spark, 6)
    facts = df.select("card_num", "trans_date", "trans_id")
    cards = df.where("card_num_dim IS NOT NULL").select(F.col("card_num_dim").alias("card_num"))
    assert as_counter(report_sequences(df, rows_per_chunk=2, facts=facts, cards=cards)) == \
        as_counter(report_sequences(df, rows_per_chunk=None))
    assert as_counter(card_sequences(df, rows_per_chunk=2, facts=facts)) == \
        as_counter(card_sequences(df, rows_per_chunk=None))


def test_a_row_far_away_in_time_does_not_move_the_cuts(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [("hot", start + dt.timedelta(seconds=i // 50), str(i)) for i in range(2000)] + [("cold", start, "1")]
    df = spark.createDataFrame([("hot", dt.datetime(1970, 1, 1), "old"), *rows],
                               "card_num string, trans_date timestamp_ntz, trans_id string")
    [hot] = hot_key_cuts(df, "card_num", 100).collect()
    assert hot._hot_key == "hot" and 15 <= len(hot._cuts) <= 25
    of_chunk = Counter(sum(tuple(cut) <= (when, i) for cut in hot._cuts) for k, when, i in rows if k == "hot")
    assert max(of_chunk.values()) <= 200
