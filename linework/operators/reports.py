"""Report lines: each turns a result row into one text ``line``/``report`` column.

They are kept apart from the aggregates so that callers can keep typed columns and add
the text only where it is written. Times are rendered in UTC whatever the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linework.functions import columns as C


def record_text(item_id: str = "item_id", fields: str = "fields") -> Column:
    """``ID: field|field|...`` with the fields as parsed (unquoted, nothing escaped)."""
    return F.concat(F.col(item_id), F.lit(": "), F.array_join(F.col(fields), "|"))


def count_text(item_id: str = "item_id", qty: str = "qty") -> Column:
    """``ID,count`` with the count in decimal."""
    return F.concat(F.col(item_id), F.lit(","), F.col(qty).cast("string"))


def timed_record_text(
    item_id: str = "item_id", fields: str = "fields", ts: str = "event_time"
) -> Column:
    """``ID: field|...|field (yyyy-MM-dd HH:mm:ss +0000 UTC)``."""
    return F.concat(record_text(item_id, fields), F.lit(" ("), C.report_time_text(ts), F.lit(")"))


def mean_text(item_id: str = "item_id", value: str = "mean_qty", ts: str = "first_event_time") -> Column:
    """``ID: mean (yyyy-MM-dd HH:mm:ss +0000 UTC)``; the mean printed as a 32-bit float."""
    return F.concat(
        F.col(item_id), F.lit(": "), C.float32_text(value), F.lit(" ("), C.report_time_text(ts), F.lit(")")
    )


def word_count_text(word: str = "word", n: str = "n") -> Column:
    """``word: count``."""
    return F.concat(F.col(word), F.lit(": "), F.col(n).cast("string"))


def windowed_word_count_text(
    word: str = "word",
    n: str = "n",
    ts: str = "first_event_time",
    start: str = "window_start",
    end: str = "window_end",
) -> Column:
    """``HH:mm:ss.SSS@[start_ms:end_ms) HH:mm:ss.SSS word: count``.

    The first time is the result's time, the bracket holds the window bounds in epoch
    milliseconds, the second time is the window's last instant (end minus 1 ms).
    """
    last_instant = F.col(end) - F.expr("INTERVAL 1 MILLISECOND")
    return F.concat(
        C.utc_clock_millis_text(ts),
        F.lit("@["),
        F.unix_millis(F.col(start)).cast("string"),
        F.lit(":"),
        F.unix_millis(F.col(end)).cast("string"),
        F.lit(") "),
        C.utc_clock_millis_text(last_instant),
        F.lit(" "),
        F.col(word),
        F.lit(": "),
        F.col(n).cast("string"),
    )
