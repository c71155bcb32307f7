"""Inventory jobs over report lines: parsing steps, aggregates and written reports.

Every public function taking ``(spark, folder)`` reads the input tables from ``folder``
(``stock_lines.parquet``, ``report_files.parquet``) and returns a DataFrame with the
columns its docstring names. Functions ending in ``_job`` write their output below a
given folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.columns import strip_cr
from linework.operators import aggregates as A
from linework.operators import ordered, records, reports
from linework.operators.user_functions import flat_map, map_rows
from linework.session import new_work_dir
from linework.sources import tables
from linework.sources.text import read_written_lines, write_text_lines

MONTH = "30 days"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.stock_lines(spark, folder)


# ---------------------------------------------------------------- parsing steps


def filter_id_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines only: ``line_seq, file_id, line_no, line`` (trailing CR removed)."""
    return records.filter_id_lines(_lines(spark, folder)).select(
        "line_seq", "file_id", "line_no", "line"
    )


def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed CSV data lines split into fields: ``line_seq, fields``."""
    df = _lines(spark, folder).transform(records.filter_id_lines).transform(records.csv_records)
    return df.select("line_seq", "fields")


def key_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Records keyed by their second field: ``line_seq, item_id, fields``."""
    return records.keyed_records(_lines(spark, folder)).select("line_seq", "item_id", "fields")


def parse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a valid 64-bit count: ``line_seq, item_id, qty``."""
    return records.counted_records(_lines(spark, folder)).select("line_seq", "item_id", "qty")


def parse_quantity_float(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`parse_quantity` with the count as a 32-bit float."""
    df = records.keyed_records(_lines(spark, folder)).transform(records.parse_quantity_float)
    return df.select("line_seq", "item_id", "qty")


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a valid event time: ``line_seq, item_id, event_time``."""
    return records.timed_records(_lines(spark, folder)).select("line_seq", "item_id", "event_time")


def tumbling_windows(spark: SparkSession, folder: str, size: str = MONTH) -> DataFrame:
    """Timed records in epoch-aligned windows of ``size``."""
    df = records.timed_records(_lines(spark, folder)).select("line_seq", "item_id", "event_time")
    return records.tumbling_windows(df, "event_time", size)


# ---------------------------------------------------------------- aggregates


def _timed_counts(spark: SparkSession, folder: str, size: str = MONTH, as_float: bool = False) -> DataFrame:
    return records.timed_counts(_lines(spark, folder), size, as_float)


def windowed_mean(spark: SparkSession, folder: str, size: str = MONTH) -> DataFrame:
    """Mean count per item and window: ``item_id, window_start, window_end, mean_qty, n``."""
    return A.windowed_mean(_timed_counts(spark, folder, size))


def monthly_sum_per_item(spark: SparkSession, folder: str, size: str = MONTH) -> DataFrame:
    """Total count per item and window: ``item_id, window_start, window_end, total_qty, n``."""
    return A.windowed_sum(_timed_counts(spark, folder, size))


def monthly_latest_per_item(spark: SparkSession, folder: str, size: str = MONTH) -> DataFrame:
    """Month-end stock per item: latest count by event time in each window."""
    return A.windowed_latest(_timed_counts(spark, folder, size))


def window_metadata(spark: SparkSession, folder: str, size: str = MONTH) -> DataFrame:
    """Result time, bounds and last instant per item and window."""
    return A.window_metadata(_timed_counts(spark, folder, size))


def pairwise_mean(spark: SparkSession, folder: str, size: str = MONTH) -> DataFrame:
    """Running pairwise mean in arrival order per item and window, in 32-bit floats."""
    lines = _lines(spark, folder)
    span, levels = ordered.chunking(lines.select("line_seq"))
    df = records.timed_counts(lines, size, as_float=True)
    keys = ["item_id", "window_start", "window_end"]
    folded = ordered.pairwise_mean(df, keys, chunk_span=span, levels=levels)
    return folded.select(*keys, "pairwise_mean", "n")


def sum_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Total of all valid counts per item: ``item_id, total_qty, n``."""
    return A.sum_per_item(records.counted_records(_lines(spark, folder)))


def latest_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Count on the last-arriving valid row per item: ``item_id, qty, last_seq``."""
    return A.latest_by_arrival(records.counted_records(_lines(spark, folder)))


def latest_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Count with the latest event time per item: ``item_id, qty, event_time, last_seq``."""
    return A.latest_by_event_time(_timed_counts(spark, folder, None))


def combine_per_key(spark: SparkSession, folder: str, f=None, associative: bool = False) -> DataFrame:
    """Each item's counts reduced with ``f`` in arrival order: ``item_id, value, n``.

    Without ``f`` the later value replaces the earlier one. An associative ``f`` takes columns,
    any other takes plain integers.
    """
    if f is None:
        f, associative = ordered.keep_second, True
    lines = _lines(spark, folder)
    span, levels = ordered.chunking(lines.select("line_seq"))
    df = records.counted_records(lines).select("item_id", "line_seq", "qty")
    return ordered.combine_per_key(df, f, associative=associative, chunk_span=span, levels=levels)


def flat_map_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per CSV field: ``line_seq, pos, field``."""
    df = _lines(spark, folder).transform(records.filter_id_lines).transform(records.csv_records)
    return flat_map(df).select("line_seq", F.col("pos").cast("int").alias("pos"), "field")


def map_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """One rendered record per keyed row: ``line_seq, value``."""
    return map_rows(records.keyed_records(_lines(spark, folder)))


# ---------------------------------------------------------------- written reports


def _persist(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    """Write the typed result once and read it back, so later writes reuse it."""
    df.write.mode("overwrite").parquet(f"{out}/rows")
    return spark.read.parquet(f"{out}/rows")


def _report_job(
    spark: SparkSession, df: DataFrame, out: str, column: str = "report", single_file: bool = False
) -> DataFrame:
    result = _persist(spark, df, out)
    write_text_lines(result, f"{out}/report", column, single_file)
    return result


def copy_lines_job(spark: SparkSession, lines: DataFrame, out: str, single_file: bool = False) -> DataFrame:
    """Write every line unchanged (trailing CR removed) as text; return the lines read back."""
    write_text_lines(lines.select(strip_cr("line").alias("line")), out, single_file=single_file)
    return read_written_lines(spark, out)


def copy_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """All report lines copied to a fresh text folder and read back: ``line``."""
    return copy_lines_job(spark, _lines(spark, folder), new_work_dir(spark, "copy_report_files"))


def strip_report_headers_job(spark: SparkSession, lines: DataFrame, out: str, single_file: bool = False) -> DataFrame:
    """Write only the data lines as text; return them read back."""
    write_text_lines(records.filter_id_lines(lines), out, single_file=single_file)
    return read_written_lines(spark, out)


def strip_report_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines written to a fresh text folder and read back: ``line``."""
    return strip_report_headers_job(spark, _lines(spark, folder), new_work_dir(spark, "strip_report_headers"))


def text_sink(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """Data lines written as text (optionally one file) and read back: ``line``."""
    out = new_work_dir(spark, "text_sink")
    write_text_lines(records.filter_id_lines(_lines(spark, folder)), out, "line", single_file)
    return read_written_lines(spark, out)


def keyed_record_report_job(spark: SparkSession, lines: DataFrame, out: str, single_file: bool = False) -> DataFrame:
    """``ID: field|...`` per keyed record: ``line_seq, item_id, report``."""
    df = records.keyed_records(lines).select(
        "line_seq", "item_id", reports.record_text().alias("report")
    )
    return _report_job(spark, df, out, single_file=single_file)


def keyed_record_report(spark: SparkSession, folder: str) -> DataFrame:
    return keyed_record_report_job(spark, _lines(spark, folder), new_work_dir(spark, "keyed_record_report"))


def latest_inventory_report_job(spark: SparkSession, lines: DataFrame, out: str, single_file: bool = False) -> DataFrame:
    """Latest count by arrival per item as ``ID,count``: ``item_id, qty, report``."""
    df = A.latest_by_arrival(records.counted_records(lines)).select(
        "item_id", "qty", reports.count_text().alias("report")
    )
    return _report_job(spark, df, out, single_file=single_file)


def latest_inventory_report(spark: SparkSession, folder: str) -> DataFrame:
    return latest_inventory_report_job(spark, _lines(spark, folder), new_work_dir(spark, "latest_inventory_report"))


def latest_inventory_report_by_event_time_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Latest count by event time per item as ``ID,count``."""
    df = A.latest_by_event_time(records.timed_counts(lines, None)).select(
        "item_id", "qty", "event_time", reports.count_text().alias("report")
    )
    return _report_job(spark, df, out)


def latest_inventory_report_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return latest_inventory_report_by_event_time_job(
        spark, _lines(spark, folder), new_work_dir(spark, "latest_inventory_report_by_event_time")
    )


def event_time_report_job(spark: SparkSession, lines: DataFrame, out: str, single_file: bool = False) -> DataFrame:
    """Keyed record followed by its UTC event time: ``line_seq, item_id, event_time, report``."""
    df = records.timed_records(lines).select(
        "line_seq", "item_id", "event_time", reports.timed_record_text().alias("report")
    )
    return _report_job(spark, df, out, single_file=single_file)


def event_time_report(spark: SparkSession, folder: str) -> DataFrame:
    return event_time_report_job(spark, _lines(spark, folder), new_work_dir(spark, "event_time_report"))


def monthly_mean_report_job(
    spark: SparkSession, lines: DataFrame, out: str, size: str = MONTH, single_file: bool = False
) -> DataFrame:
    """Mean per item and window as ``ID: mean (time)`` lines, all windows in one folder.

    Returns ``item_id, window_start, window_end, mean_qty, first_event_time, report``.
    """
    df = records.timed_counts(lines, size)
    agg = df.groupBy(*A.WINDOW_KEYS).agg(
        A.exact_mean("qty").alias("mean_qty"),
        F.min("event_time").alias("first_event_time"),
    )
    result = agg.withColumn("report", reports.mean_text("item_id", "mean_qty", "first_event_time"))
    return _report_job(spark, result, out, single_file=single_file)


def monthly_mean_report(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_mean_report_job(spark, _lines(spark, folder), new_work_dir(spark, "monthly_mean_report"))


def pairwise_mean_report_job(
    spark: SparkSession, lines: DataFrame, out: str, size: str = MONTH, single_file: bool = False
) -> DataFrame:
    """Pairwise running mean per item and window as ``ID: mean (time)`` lines."""
    span, levels = ordered.chunking(lines.select("line_seq"))
    df = records.timed_counts(lines, size, as_float=True)
    keys = A.WINDOW_KEYS
    folded = ordered.pairwise_mean(df, keys, chunk_span=span, levels=levels, min_of="event_time").select(
        *keys, "pairwise_mean", F.col("min_event_time").alias("first_event_time")
    )
    result = folded.withColumn("report", reports.mean_text("item_id", "pairwise_mean", "first_event_time"))
    return _report_job(spark, result, out, single_file=single_file)


def pairwise_mean_report(spark: SparkSession, folder: str) -> DataFrame:
    return pairwise_mean_report_job(spark, _lines(spark, folder), new_work_dir(spark, "pairwise_mean_report"))
