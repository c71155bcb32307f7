"""Per-item aggregates over parsed stock records.

All aggregates here are order-independent built-ins (``avg``, ``sum``, ``count``, ``min``,
``max_by``), so Spark combines partial results map-side before the shuffle. A hot item
that holds a large share of all lines therefore sends one partial row per input partition
through the exchange, not its raw rows. "Latest" is always chosen by an explicit ordering
column (``line_seq`` for arrival, ``event_time`` then ``line_seq`` for event time), never by
the order rows happen to reach a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_KEYS = ["item_id", "window_start", "window_end"]

_MS_OFFSET = 1 << 49  # Spark timestamps (years 1-9999) lie within +-2**48 ms of the epoch.
_SEQ_OFFSET = 1 << 63


def time_then_seq(ts: str = "event_time", seq: str = "line_seq") -> Column:
    """One DECIMAL(38,0) that orders rows by ``ts`` (milliseconds), then by ``seq``.

    ``(ms + 2**49) * 2**64 + (seq + 2**63)`` stays below 2**114, so it is exact. A single
    fixed-width ordering value keeps ``max_by`` in hash aggregation; ordering by a struct
    would force a sort-based aggregate.
    """
    d = "decimal(38,0)"

    def const(v: int) -> Column:
        return F.lit(str(v)).cast(d)

    ms = F.unix_millis(F.col(ts)).cast(d) + const(_MS_OFFSET)
    return ms * const(1 << 64) + (F.col(seq).cast(d) + const(_SEQ_OFFSET))


def latest_by_time(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the count with the greatest ``(event_time, line_seq)``."""
    key = time_then_seq()
    return df.groupBy(*keys).agg(
        F.max_by("qty", key).alias("qty"),
        F.max_by("event_time", key).alias("event_time"),
        F.max_by("line_seq", key).alias("last_seq"),
    )


def exact_total(column: str) -> Column:
    """Sum of 64-bit integers as a decimal, which their number can't make overflow."""
    return F.sum(F.col(column).cast("decimal(20,0)"))


def in_64_bits(total: Column) -> Column:
    """A decimal total as a 64-bit integer; raises when it leaves that range."""
    low, high = (F.lit(str(v)).cast("decimal(20,0)") for v in (-(1 << 63), (1 << 63) - 1))
    return F.when(total.between(low, high) | total.isNull(), total.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("sum outside the 64-bit range: "), total.cast("string"))).cast("bigint")
    )


def exact_sum(column: str) -> Column:
    """Sum of 64-bit integers; raises only when the total itself leaves the 64-bit range."""
    return in_64_bits(exact_total(column))


def exact_mean(column: str) -> Column:
    """Mean of 64-bit integers from their exact sum, so it does not depend on the rows' order."""
    return exact_total(column).cast("double") / F.count(column)


def windowed_mean(df: DataFrame) -> DataFrame:
    """Arithmetic mean (double) and row count per item and window."""
    return df.groupBy(*WINDOW_KEYS).agg(
        exact_mean("qty").alias("mean_qty"), F.count(F.lit(1)).alias("n")
    )


def windowed_sum(df: DataFrame) -> DataFrame:
    """Sum of counts and row count per item and window. A total beyond 64 bits raises."""
    return df.groupBy(*WINDOW_KEYS).agg(
        exact_sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("n")
    )


def windowed_latest(df: DataFrame) -> DataFrame:
    """Per item and window, the row with the greatest ``(event_time, line_seq)``."""
    return latest_by_time(df, WINDOW_KEYS)


def window_metadata(df: DataFrame) -> DataFrame:
    """Per item and window: earliest event time, window bounds, last instant, row count.

    The last instant is the window end minus one millisecond (event times carry
    milliseconds).
    """
    return df.groupBy(*WINDOW_KEYS).agg(
        F.min("event_time").alias("first_event_time"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        "item_id",
        "window_start",
        "window_end",
        "first_event_time",
        (F.col("window_end") - F.expr("INTERVAL 1 MILLISECOND")).alias("last_instant"),
        "n",
    )


def sum_per_item(df: DataFrame) -> DataFrame:
    """Total count and row count per item. A total beyond 64 bits raises."""
    return df.groupBy("item_id").agg(
        exact_sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("n")
    )


def latest_by_arrival(df: DataFrame, seq: str = "line_seq") -> DataFrame:
    """Per item, the count on the row with the greatest arrival sequence number."""
    return df.groupBy("item_id").agg(
        F.max_by("qty", seq).alias("qty"), F.max(seq).alias("last_seq")
    )


def latest_by_event_time(df: DataFrame) -> DataFrame:
    """Per item, the count with the greatest ``(event_time, line_seq)``."""
    return latest_by_time(df, ["item_id"])
