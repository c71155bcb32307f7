"""Days on which a series of counts moves to a new level and stays there."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators import aggregates as A

MIN_STRETCH = 5
PENALTY = 5
SHIFTS = "array<struct<shift_day: date, old_level: bigint, new_level: bigint>>"


def _medians(values: list[int]) -> Iterator[tuple[int, int]]:
    """For each start of ``values``, 1, 2, 3... of them: their median and their summed distance from it.

    Of an even number of values the lower middle one is the median.
    """
    low: list[int] = []  # the lower half, negated, its greatest value first
    high: list[int] = []
    below = above = 0
    for value in values:
        if len(low) == len(high):
            least = heappushpop(high, value)
            above += value - least
            heappush(low, -least)
            below += least
        else:
            most = -heappushpop(low, -value)
            below += value - most
            heappush(high, most)
            above += most
        median = -low[0]
        yield median, above - below + median * (len(low) - len(high))


def find_shifts(values: list[int], least: int = MIN_STRETCH, penalty: int = PENALTY) -> list[tuple[int, int, int]]:
    """Place, old and new level of each shift in ``values``.

    The values are cut into stretches of at least ``least`` so that all distances from the stretches'
    medians and the price of the cuts add up to as little as possible. A cut costs ``penalty`` times the
    median step between successive values, at least ``penalty``. Of equal sums the one with fewest cuts
    counts, then the one whose first cut is earliest, then the second, and so on.
    """
    size = len(values)
    if size < 2 * least:
        return []
    steps = sorted(abs(b - a) for a, b in zip(values, values[1:]))
    price = penalty * max(1, steps[(len(steps) - 1) // 2])
    # The best way to cut what follows each place: its cost, cuts, next cut and the level before that.
    best: dict[int, tuple[int, int, int, int]] = {}
    for start in [*range(size - least, least - 1, -1), 0]:
        chosen = None
        for end, (median, distance) in enumerate(_medians(values[start:]), start + 1):
            if end - start < least or end < size and end not in best:
                continue
            rest = best[end][:2] if end < size else (-price, -1)
            found = distance + price + rest[0], 1 + rest[1], end, median
            if chosen is None or found < chosen:
                chosen = found
        best[start] = chosen
    shifts, start = [], 0
    while best[start][2] < size:
        *_, end, level = best[start]
        shifts.append((end, level, best[end][3]))
        start = end
    return shifts


def level_shifts(sited: DataFrame) -> DataFrame:
    """Shifts in the last count of each day, per site and item.

    Each day is reduced to one count before a series comes together, so a series holds a row per day at
    most, however often an item is counted. Rows without a site count as one site.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    days = A.latest_by_time(sited.withColumn("day", day), ["site", "item_id", "day"])
    series = days.groupBy("site", "item_id").agg(F.sort_array(F.collect_list(F.struct("day", "qty"))).alias("series"))
    series = series.where(F.size("series") >= 2 * MIN_STRETCH).select("site", "item_id", F.col("series.day").alias("days"), F.col("series.qty").alias("values"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("shift_day", pa.date32()), ("old_level", pa.int64()), ("new_level", pa.int64())]))
        for batch in batches:
            found = [
                [{"shift_day": days[at], "old_level": old, "new_level": new} for at, old, new in find_shifts(values)]
                for days, values in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["site", "item_id", "shifts"])

    found = series.mapInArrow(run, f"site string, item_id string, shifts {SHIFTS}")
    return found.select("site", "item_id", F.explode("shifts").alias("shift")).select("site", "item_id", "shift.*")
