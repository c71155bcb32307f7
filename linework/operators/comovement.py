"""Pairs of items whose counts rise and fall on the same days."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators import aggregates as A
from linework.session import saved, sized_broadcast

MIN_SCORE = 3.0
# Items per block. A task compares two blocks at a time and counts one item's shared moves with a whole block.
BLOCK_ITEMS = 10_000
# Blocks that even few items are dealt into, so that their pairs keep several tasks busy.
LEAST_BLOCKS = 6
FOUND = "item_a string, item_b string, n long, same long"


def daily_moves(sited: DataFrame) -> DataFrame:
    """The days on which an item's count moved at a site, with ``way`` 1 for up and -1 for down.

    A day's level is its last count. It moved if it differs from that of the last earlier day with a count.
    """
    day = F.floor(F.unix_seconds("event_time") / 86_400).cast("int")
    levels = A.latest_by_time(sited.withColumn("day", day), ["site", "item_id", "day"])
    before = F.lag("qty").over(Window.partitionBy("site", "item_id").orderBy("day"))
    moves = levels.select("site", "item_id", "day", F.when(F.col("qty") > before, 1).when(F.col("qty") < before, -1).alias("way"))
    return moves.where("way is not null")


def _high_scores(min_score: float) -> Callable[[tuple[pa.Scalar, ...], Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that finds the pairs of items with ``min_score`` between two blocks, or within one.

    Rows hold ``block``, ``item_id`` and ``moves``: the numbers of the site-days on which the item moved,
    negative where it moved down.
    """

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (k.as_py() for k in key)
        rows = pa.Table.from_batches(batches)
        block = rows["block"].to_numpy()
        first, second = (rows.filter(pa.array(block == k)).combine_chunks() for k in (a, b))
        if not len(first) or not len(second):
            return
        # Who of the second block moved on each site-day: twice the item's place, plus 1 if it moved the other way.
        lists = second["moves"].chunk(0)
        moves = lists.flatten().to_numpy()
        places = np.repeat(np.arange(len(second)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(np.abs(moves), kind="stable")
        days, starts = np.unique(np.abs(moves)[order], return_index=True)
        if_up = (2 * places + (moves < 0))[order]
        movers = np.split(if_up, starts[1:]) + np.split(if_up ^ 1, starts[1:])

        for i, own in enumerate(first["moves"].chunk(0)):
            own = own.values.to_numpy()
            at = np.minimum(np.searchsorted(days, np.abs(own)), len(days) - 1)
            shared = days[at] == np.abs(own)
            met = [movers[k] for k in (at + len(days) * (own < 0))[shared].tolist()]
            if not met:
                continue
            counts = np.bincount(np.concatenate(met), minlength=2 * len(second))
            same, other = counts[::2], counts[1::2]
            lead = same - other
            j = np.flatnonzero(lead >= min_score * min_score)  # n is at least the lead, so a lower one can't do
            j = j[lead[j] * lead[j] >= min_score * min_score * (same[j] + other[j])]
            if a == b:
                j = j[j > i]
            if len(j):
                item = pa.array([first["item_id"][i].as_py()] * len(j), pa.string())
                found = item, second["item_id"].chunk(0).take(pa.array(j)), pa.array(same[j] + other[j]), pa.array(same[j])
                yield pa.RecordBatch.from_arrays(list(found), ["item_a", "item_b", "n", "same"])

    return run


def items_moving_together(sited: DataFrame, min_score: float = MIN_SCORE, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of items whose counts move in the same direction more often than chance explains.

    ``n`` counts the site-days on which both items moved and ``same`` those on which they moved the same
    way. Were directions random, ``score = (2 * same - n) / sqrt(n)`` would have a spread of one. Rows
    without a site count as one site.

    Items are dealt into blocks, and every two blocks meet in one task. It looks up who else moved on the
    site-days of each item, so its work follows the shared moves, not the number of pairs. Only pairs that
    reach ``min_score`` leave a task. An item that moved less than ``min_score**2`` times can't reach it with
    any other and isn't compared.
    """
    if min_score <= 0:
        raise ValueError("min_score must be above 0")
    moves = saved(daily_moves(sited), "item-moves")
    # All site-days are numbered in one task: one short row stands for all items that moved there.
    days = moves.select(F.col("site").alias("at"), F.col("day").alias("on")).distinct()
    days = sized_broadcast(saved(days.withColumn("number", F.row_number().over(Window.orderBy("at", "on"))), "site-days"))
    numbered = moves.join(days, F.col("site").eqNullSafe(F.col("at")) & (F.col("day") == F.col("on")))
    items = numbered.groupBy("item_id").agg(F.collect_list(F.col("way") * F.col("number")).alias("moves"))
    items = saved(items.where(F.size("moves") >= min_score * min_score), "moving-items")

    blocks = max(LEAST_BLOCKS, -(-items.count() // block_items))
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    met = items.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    met = met.select(F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "item_id", "moves")
    found = met.repartition(blocks * (blocks + 1) // 2, "a", "b").groupBy("a", "b").applyInArrow(_high_scores(min_score), FOUND)
    score = (2 * F.col("same") - F.col("n")) / F.sqrt("n")
    return found.select(F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b"), "n", "same", score.alias("score"))
