"""From raw report lines to keyed, typed, timed records.

Each step is a ``DataFrame -> DataFrame`` function that adds columns and drops the rows
it cannot handle, keeping every other column, so steps chain with ``df.transform``:

    lines.transform(filter_id_lines).transform(csv_records).transform(key_by_field)

A pipeline drops rows only in the steps it contains: counting by arrival keeps rows with a
bad timestamp, and time-stamping keeps rows with a bad count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework import patterns
from linework.functions import columns as C

DEFAULT_WINDOW = "30 days"


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    A plain ``withColumn`` followed by a filter on that column lets predicate pushdown copy
    the column's expression into the filter, so a costly parse (CSV split, timestamp) would
    run once in the filter and again in the projection, and once more per later filter.
    Producing the columns through ``inline(array(struct(...)))`` makes them outputs of a
    generator, which filters above it can only read.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def filter_id_lines(
    df: DataFrame, line: str = "line", pattern: str = patterns.ID_TOKEN
) -> DataFrame:
    """Keep the lines holding an item-ID-like token; drops titles, dates, headers, blanks.

    ``line`` is replaced by the line without one trailing carriage return. Nothing is
    trimmed or deduplicated.
    """
    return df.withColumn(line, C.strip_cr(line)).filter(C.has_id_token(line, pattern))


def csv_records(df: DataFrame, line: str = "line", fields: str = "fields") -> DataFrame:
    """Split each well-formed CSV line into ``fields`` (array<string>); drop malformed lines.

    Quoted fields lose their outer quotes and doubled quotes become one; fields are not
    trimmed. A line without a comma is one field. Records never span lines.
    """
    return with_computed(df.filter(C.is_csv_line(line)), **{fields: C.csv_fields(line)})


def key_by_field(
    df: DataFrame, fields: str = "fields", key: str = "item_id", position: int = 1
) -> DataFrame:
    """Key each record by one of its fields (default the second), exactly as written.

    Records too short to hold the field are dropped.
    """
    return df.filter(F.size(fields) > position).withColumn(key, F.get(F.col(fields), position))


def parse_quantity(
    df: DataFrame, fields: str = "fields", out: str = "qty", position: int = 3
) -> DataFrame:
    """Read the count field (default the fourth) as BIGINT; drop records where it fails."""
    parsed = with_computed(df, **{out: C.parse_int64(F.get(F.col(fields), position))})
    return parsed.filter(F.col(out).isNotNull())


def parse_quantity_float(
    df: DataFrame, fields: str = "fields", out: str = "qty", position: int = 3
) -> DataFrame:
    """As :func:`parse_quantity`, then the count rounded to the nearest 32-bit float."""
    return parse_quantity(df, fields, out, position).withColumn(out, F.col(out).cast("float"))


def assign_event_time(
    df: DataFrame, fields: str = "fields", out: str = "event_time", position: int = 0
) -> DataFrame:
    """Attach the event time parsed from a field (default the first); drop failures."""
    parsed = with_computed(df, **{out: C.parse_event_time(F.get(F.col(fields), position))})
    return parsed.filter(F.col(out).isNotNull())


def tumbling_windows(
    df: DataFrame, ts: str = "event_time", size: str = DEFAULT_WINDOW
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned window holding ``ts``.

    Windows are half-open ``[start, start + size)``. ``F.window`` keeps the event-time
    watermark attached, so the same step serves streaming aggregations.
    """
    w = F.window(ts, size)
    return df.withColumn("window_start", w.start).withColumn("window_end", w.end)


def keyed_records(lines: DataFrame) -> DataFrame:
    """Data lines split as CSV and keyed by item ID (adds ``fields`` and ``item_id``)."""
    return lines.transform(filter_id_lines).transform(csv_records).transform(key_by_field)


def counted_records(lines: DataFrame) -> DataFrame:
    """Keyed records with a valid ``qty``; timestamps are not read."""
    return keyed_records(lines).transform(parse_quantity)


def timed_records(lines: DataFrame) -> DataFrame:
    """Keyed records with a valid ``event_time``; counts are not read."""
    return keyed_records(lines).transform(assign_event_time)


def timed_counts(
    lines: DataFrame, size: str | None = DEFAULT_WINDOW, as_float: bool = False
) -> DataFrame:
    """Keyed records with both a valid event time and count, placed in windows of ``size``.

    Returns ``line_seq, item_id, event_time, qty`` plus ``window_start, window_end`` when a
    size is given. ``as_float`` gives 32-bit float counts.
    """
    fields = F.col("fields")
    qty = C.parse_int64(F.get(fields, 3))
    parsed = with_computed(
        keyed_records(lines),
        event_time=C.parse_event_time(F.get(fields, 0)),
        qty=qty.cast("float") if as_float else qty,
    )
    df = parsed.filter(F.col("event_time").isNotNull() & F.col("qty").isNotNull())
    df = df.select("line_seq", "item_id", "event_time", "qty")
    return tumbling_windows(df, "event_time", size) if size else df
