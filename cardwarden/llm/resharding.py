"""Move documents between shards so that sizes fit new capacities and few bytes move.

The rows of each shard are dealt by a hash into a fixed number of blocks. Block sizes are all that
reaches the driver, where a minimum-cost flow from old shard sizes to new capacities says how many
bytes go where. Whole blocks then fill these amounts. Every task writes its rows straight into the
folders of their new shards, so no text is shuffled, and shards that gain and lose nothing keep
their files.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.columns import free_name

#: Blocks of one shard. Sizes come out equal to within about a block.
BLOCKS = 4_096


def cheapest_transfers(sizes: np.ndarray, capacities: np.ndarray,
                       costs: np.ndarray) -> np.ndarray:
    """Bytes to send from each old shard (row) to each new one (column) at the least cost.

    Sends along the cheapest path that is left until all bytes have a place; a path may take back
    part of an earlier transfer. ``capacities`` must hold all of ``sizes``.
    """
    if sizes.sum() > capacities.sum():
        raise ValueError("the new shards are too small")
    sent = np.zeros(costs.shape, np.int64)
    left, room = sizes.astype(np.int64), capacities.astype(np.int64)
    while left.any():
        reach_old, reach_new = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        via_new, via_old = np.full(len(sizes), -1), np.full(len(room), -1)
        while True:
            paths = reach_old[:, None] + costs
            nearer = paths.min(axis=0) < reach_new - 1e-9
            via_old[nearer] = paths.argmin(axis=0)[nearer]
            reach_new[nearer] = paths.min(axis=0)[nearer]
            back = np.where(sent > 0, reach_new - costs, np.inf)
            better = back.min(axis=1) < reach_old - 1e-9
            if not better.any():
                break
            via_new[better] = back.argmin(axis=1)[better]
            reach_old[better] = back.min(axis=1)[better]
        new = int(np.where(room > 0, reach_new, np.inf).argmin())
        steps, at, old = [], new, int(via_old[new])
        while True:
            steps.append((old, at, 1))
            if via_new[old] < 0:
                break
            at = int(via_new[old])
            steps.append((old, at, -1))
            old = int(via_old[at])
        amount = min([left[old], room[new], *(sent[i, j] for i, j, way in steps if way < 0)])
        for i, j, way in steps:
            sent[i, j] += way * amount
        left[old] -= amount
        room[new] -= amount
    return sent


def deal_blocks(blocks: dict[int, list[tuple[int, int]]],
                sent: np.ndarray) -> list[tuple[int, int, int]]:
    """``(old shard, block, new shard)`` for whole blocks that make up the amounts in ``sent``.

    ``blocks`` has ``(bytes, block)`` for each old shard. The largest block goes where most is
    still due; what one shard sends too much or too little, the next ones make up for.
    """
    dealt, due = [], np.zeros(sent.shape[1], np.int64)
    for old, own in blocks.items():
        open_to = np.flatnonzero(sent[old] > 0)
        if not len(open_to):
            open_to = np.array([min(old, sent.shape[1] - 1)])
        due[open_to] += sent[old, open_to]
        for size, block in sorted(own, reverse=True):
            new = open_to[due[open_to].argmax()]
            due[new] -= size
            dealt.append((old, block, int(new)))
    return dealt


class Resharded(NamedTuple):
    written: list[int]      # new shards whose files were written anew
    rewritten: DataFrame    # their rows: the documents' columns and the shard
    untouched: DataFrame    # rows of the shards whose old files still hold
    shard: str              # name of the column with the shard


def reshard(documents: DataFrame, current: Column, size: Column, shards: int, folder: str,
            capacities: list[int] | None = None, costs: np.ndarray | None = None) -> Resharded:
    """Deal ``documents`` into ``shards`` new shards and write those that change to ``folder``.

    ``current`` is the number of the shard that holds a row now, from 0; ``size`` is what a row
    counts, at least 1. ``capacities`` are equal unless given, and ``costs`` of a byte are 1
    between different shards and 0 within one. ``folder`` must not exist. Rows are kept as they
    are: with null or empty texts, repeated, and with any columns. An empty table writes nothing.

    A row's values alone decide its block, since Spark may split the files anew for each job. Rows
    that are equal in all columns move together; columns with a row's file and place keep them apart.
    """
    spark = documents.sparkSession
    old, block, shard = (free_name(documents, n) for n in ("old_shard", "block", "shard"))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c, kind in documents.dtypes if "map<" not in kind]),
                    F.lit(BLOCKS)).cast("int")
    placed = documents.withColumns({old: current.cast("int"), block: spread})
    sums = placed.groupBy(old, block).agg(F.sum(size).cast("long")).collect()
    blocks: dict[int, list[tuple[int, int]]] = {}
    for o, b, n in sorted(tuple(r) for r in sums):
        blocks.setdefault(o, []).append((n, b))
    count = max([shards, *(o + 1 for o in blocks)])
    sizes = np.array([sum(n for n, _ in blocks.get(o, [])) for o in range(count)], np.int64)
    if capacities is None:
        capacities = [int(sizes.sum()) // shards + (i < sizes.sum() % shards) for i in range(shards)]
    if costs is None:
        costs = 1.0 - np.eye(count, shards)
    dealt = deal_blocks(blocks, cheapest_transfers(sizes, np.array(capacities), costs))
    changed = {s for o, _, n in dealt if o != n for s in (o, n)}
    # empty blocks stay, or go where another block of a shard that ends goes
    home = {o: o if o < shards else n for o, _, n in dealt}
    dealt += [(o, b, home[o]) for o, own in blocks.items() for b in set(range(BLOCKS)) - {b for _, b in own}]

    # at most BLOCKS rows for each old shard
    moves = F.broadcast(spark.createDataFrame(dealt, f"`{old}` int, `{block}` int, `{shard}` int"))
    moved = placed.join(moves, [old, block]).drop(old, block)
    written = sorted(changed & set(range(shards)))
    moved.where(F.col(shard).isin(written)).write.partitionBy(shard).parquet(folder)
    rewritten = spark.read.schema(moved.schema).parquet(folder)
    return Resharded(written, rewritten, moved.where(~F.col(shard).isin(written)), shard)


def with_slots(rows: DataFrame, shard: str, file: str, row: str, slot: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the order of their files.

    ``file`` and ``row`` say where a row lies; the rows of a file are numbered from 0 and belong to
    one shard. Only the number of rows of each file is ranked, never the rows themselves.
    """
    before = Window.partitionBy(shard).orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy(shard, file).agg(F.count("*").alias("rows_of_file"))
             .select(shard, file, F.coalesce(F.sum("rows_of_file").over(before), F.lit(0))
                     .alias("rows_before")))
    return (rows.join(files, [shard, file])
            .withColumn(slot, F.col("rows_before") + F.col(row)).drop("rows_before"))
