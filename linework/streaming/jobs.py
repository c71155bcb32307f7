"""Streaming versions of the inventory, corpus and message jobs.

Each job reads its table as a Parquet file stream (new files are new data), applies the
same operators as the batch job, and writes through an exactly-once ``foreachBatch`` sink.
State and progress live in a checkpoint folder; stopping and restarting with the same
checkpoint resumes where the last committed micro-batch ended, so each input file counts
once. Arrival order comes from the data (``line_seq``), never from batch order.

* Without a watermark (``stream_monthly_mean``, ``stream_latest_*``, ``stream_sum_per_item``,
  ``stream_word_count``, ``stream_hourly_word_count``) no row is ever late; state holds one
  row per key, and the final table equals the batch result.
* With a watermark (``stream_monthly_mean_watermark``, ``stream_message_dedup_watermark``)
  state is bounded: windows are emitted once closed and rows older than the watermark are
  dropped.

The ``(spark, folder)`` functions stream a table of ``folder`` to completion
(``availableNow``) into a fresh folder under ``spark.checkpoint.dir`` and return the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linework.functions import columns as C
from linework.operators import aggregates as A
from linework.operators import deliveries as D
from linework.operators import ingest as V
from linework.operators import records
from linework.operators import words as W
from linework.plans.ingest import INGESTED, ingest_dataset, write_by_kind
from linework.session import new_work_dir, read_committed, sized_broadcast
from linework.sources import tables
from linework.streaming import sinks

MONTH = "30 days"
# What a stream stores of each announced or received file.
NOTICES = StructType().add("file_id", "long").add("announced_at", "timestamp").add("last_sent_at", "timestamp").add("received_at", "timestamp").add("site", "string")


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name``: ``<folder>/<name>.parquet``, a file or a folder that receives part files.

    A table may also arrive as numbered files or folders, ``<name>-<number>.parquet``. Tables whose names
    merely start alike are not read.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-[0-9]*}}.parquet")


# How streams are triggered: None processes what is available and stops; an interval such
# as "1 minute" keeps the query running with one micro-batch per interval.
TRIGGER_INTERVAL: str | None = None


def run_stream(
    df: DataFrame, writer, checkpoint: str, mode: str = "update", name: str | None = None,
    interval: str | None = None,
) -> None:
    """Run ``df`` through ``writer``: until the available input is consumed, or, with an
    ``interval`` (default :data:`TRIGGER_INTERVAL`), continuously until stopped."""
    interval = interval or TRIGGER_INTERVAL
    query = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    query = query.trigger(processingTime=interval) if interval else query.trigger(availableNow=True)
    if name:
        query = query.queryName(name)
    query.start().awaitTermination()


# ---------------------------------------------------------------- stream definitions


def monthly_mean(lines: DataFrame, size: str = MONTH, watermark: str | None = None) -> DataFrame:
    """Mean count per item and window over a stream of report lines."""
    df = records.timed_counts(lines, None)
    if watermark:
        df = df.withWatermark("event_time", watermark)
    # Group by the window struct itself: it carries the watermark, so closed windows can
    # be emitted and their state dropped.
    agg = df.groupBy("item_id", F.window("event_time", size).alias("w")).agg(
        A.exact_mean("qty").alias("mean_qty"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "item_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "mean_qty", "n"
    )


def latest_stock(lines: DataFrame) -> DataFrame:
    """Latest count per item by ``(event_time, line_seq)``."""
    return A.latest_by_event_time(records.timed_counts(lines, None))


def latest_by_arrival(lines: DataFrame) -> DataFrame:
    """Count on the greatest ``line_seq`` per item."""
    return A.latest_by_arrival(records.counted_records(lines))


def total_per_item(lines: DataFrame) -> DataFrame:
    """Exact totals, which may leave 64 bits for a while and come back as more lines arrive."""
    counts = records.counted_records(lines)
    return counts.groupBy("item_id").agg(A.exact_total("qty").alias("total_qty"), F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame) -> DataFrame:
    return W.word_counts(lines)


def line_metrics(lines: DataFrame, small: int = W.SMALL_WORD_LENGTH) -> DataFrame:
    return W.line_metrics(lines, small=small)


def hourly_message_words(messages: DataFrame, watermark: str) -> DataFrame:
    """Words per hour of event time, each ``msg_id`` counted once.

    Ids are forgotten after the watermark's delay, and hourly windows are emitted once closed. The copy
    kept is the first one the stream processes; copies of a message are expected to agree
    (streams cannot be ordered within a micro-batch, so when two copies in one batch differ,
    which of them counts is not defined).
    """
    msgs = messages.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["msg_id"])
    words = msgs.select("event_time", F.explode(C.words("body")).alias("word"))
    counts = words.groupBy(F.window("event_time", W.HOUR).alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


# ---------------------------------------------------------------- runnable jobs


def _paths(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    if out is None or checkpoint is None:
        work = new_work_dir(spark, name)
        out = out or f"{work}/out"
        checkpoint = checkpoint or f"{work}/checkpoint"
    return out, checkpoint


def _keyed_job(spark, stream: DataFrame, keys: Sequence[str], name: str, out, checkpoint) -> DataFrame:
    """Run a keyed aggregation in update mode into a change log; return current values.

    Each micro-batch writes only the keys it changed, so its cost follows the batch, not
    the size of the result; reading merges the log per key.
    """
    out, checkpoint = _paths(spark, name, out, checkpoint)
    run_stream(stream, sinks.changelog_sink(out), checkpoint, "update")
    return sinks.read_changelog(spark, out, keys, stream.schema)


def stream_monthly_mean(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming mean per item and 30-day window, no watermark; equals the batch result."""
    lines = read_stream(spark, folder, "stock_lines", max_files_per_trigger)
    df = _keyed_job(spark, monthly_mean(lines), ["item_id", "window_start"], "stream_monthly_mean", out, checkpoint)
    return df.select("item_id", "window_start", "window_end", "mean_qty", "n")


def stream_monthly_mean_watermark(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    watermark: str = "7 days", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming 30-day mean with an event-time watermark, appended as windows close.

    Rows older than the watermark when they arrive are dropped; windows still open when
    the input ends are not emitted.
    """
    out, checkpoint = _paths(spark, "stream_monthly_mean_watermark", out, checkpoint)
    lines = read_stream(spark, folder, "stock_lines", max_files_per_trigger)
    means = monthly_mean(lines, watermark=watermark)
    run_stream(means, sinks.append_sink(out), checkpoint, "append")
    return sinks.read_appended(spark, out, means.schema).select("item_id", "window_start", "window_end", "mean_qty", "n")


def stream_latest_stock(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming latest count per item by event time; changed items merged per batch."""
    lines = read_stream(spark, folder, "stock_lines", max_files_per_trigger)
    df = _keyed_job(spark, latest_stock(lines), ["item_id"], "stream_latest_stock", out, checkpoint)
    return df.select("item_id", "qty", "event_time", "last_seq")


def stream_latest_by_arrival(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming latest count per item by ``line_seq``."""
    lines = read_stream(spark, folder, "stock_lines", max_files_per_trigger)
    df = _keyed_job(spark, latest_by_arrival(lines), ["item_id"], "stream_latest_by_arrival", out, checkpoint)
    return df.select("item_id", "qty", "last_seq")


def stream_sum_per_item(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running total of valid counts per item. Reading a total beyond 64 bits raises; the stream goes on."""
    lines = read_stream(spark, folder, "stock_lines", max_files_per_trigger)
    df = _keyed_job(spark, total_per_item(lines), ["item_id"], "stream_sum_per_item", out, checkpoint)
    return df.select("item_id", A.in_64_bits(F.col("total_qty")).alias("total_qty"), "n")


def stream_word_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word count over streamed text lines."""
    lines = read_stream(spark, folder, "text_lines", max_files_per_trigger)
    df = _keyed_job(spark, word_count(lines), ["word"], "stream_word_count", out, checkpoint)
    return df.select("word", "n")


def stream_line_metrics(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    small: int = W.SMALL_WORD_LENGTH, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running line statistics (one row) over streamed text lines."""
    out, checkpoint = _paths(spark, "stream_line_metrics", out, checkpoint)
    lines = read_stream(spark, folder, "text_lines", max_files_per_trigger)
    run_stream(line_metrics(lines, small), sinks.snapshot_sink(out), checkpoint, "complete")
    return sinks.read_snapshot(spark, out)


def stream_hourly_word_count(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming hourly word count of messages, each msg_id once, no watermark.

    The stream keeps the earliest delivery of each message, whatever order copies arrive in, and
    words are counted from these, so the result equals the batch job's.
    """
    messages = read_stream(spark, folder, "message_feed", max_files_per_trigger)
    first = _keyed_job(spark, W.distinct_messages(messages), ["msg_id"], "stream_hourly_word_count", out, checkpoint)
    return W.hourly_words(first)


def stream_message_dedup_watermark(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    watermark: str = "6 hours", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly message word count that forgets msg_ids after ``watermark``; closed windows."""
    out, checkpoint = _paths(spark, "stream_message_dedup_watermark", out, checkpoint)
    messages = read_stream(spark, folder, "message_feed", max_files_per_trigger)
    counts = hourly_message_words(messages, watermark)
    run_stream(counts, sinks.append_sink(out), checkpoint, "append")
    return sinks.read_appended(spark, out, counts.schema).select("window_start", "window_end", "word", "n")


def stream_silent_sites(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    limit: str = "48 hours", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Times in which a site sent no report file for more than ``limit``, the present ones included.

    The state holds the first and last file of each spell without such a silence, so it grows with the
    silences, not the files, and files may be read in any order. After each micro-batch the alerts that
    are open at that time are written to ``<out>_alerts``.
    """
    out, checkpoint = _paths(spark, "stream_silent_sites", out, checkpoint)
    keep, alert = sinks.snapshot_sink(out), sinks.append_sink(f"{out}_alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        alert(D.silences(sinks.read_snapshot(spark, out), limit).where("resumed_at is null"), batch_id)

    files = read_stream(spark, folder, "report_files", max_files_per_trigger)
    run_stream(D.busy_spells(files, limit), write, checkpoint, "complete")
    return D.silences(sinks.read_snapshot(spark, out), limit)


def stream_expected_files(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    wait: str = "1 hour", max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Report files matched with their announcements as both arrive, in any order.

    The state holds one row per file. :func:`read_expected_files` gives the same table at any time while
    the stream runs, overdue files included.
    """
    out, checkpoint = _paths(spark, "stream_expected_files", out, checkpoint)
    sent = read_stream(spark, folder, "file_manifests", max_files_per_trigger).select("file_id", "sent_at")
    files = read_stream(spark, folder, "report_files", max_files_per_trigger).select("file_id", "received_at", "site")
    run_stream(file_notices(sent, files), sinks.changelog_sink(out), checkpoint, "update")
    return read_expected_files(spark, out, wait)


def file_notices(sent: DataFrame, files: DataFrame) -> DataFrame:
    """What is known of each file from its manifests and its arrival."""
    return sent.unionByName(files, allowMissingColumns=True).groupBy("file_id").agg(
        F.min("sent_at").alias("announced_at"), F.max("sent_at").alias("last_sent_at"),
        F.min("received_at").alias("received_at"), F.min_by("site", "received_at").alias("site"),
    )


def read_expected_files(spark: SparkSession, out: str, wait: str = "1 hour") -> DataFrame:
    """The present state of all files, from what :func:`stream_expected_files` wrote to ``out``."""
    known = sinks.read_changelog(spark, out, ["file_id"], NOTICES)
    return D.expected_files(known, wait)


def stream_stock_ingest(
    spark: SparkSession, folder: str, out: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, files_folder: str | None = None,
) -> DataFrame:
    """Validate streamed report lines into typed rows and a quarantine, per micro-batch.

    Each batch reads ``report_files`` anew from ``files_folder`` (default ``folder``), so that it
    knows the files that arrived since the stream began.
    Each batch writes both outputs as ``<out>/batch_id=<id>/kind=typed|quarantine``.
    """
    out, checkpoint = _paths(spark, "stream_stock_ingest", out, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        files = sized_broadcast(tables.report_files(spark, files_folder or folder).select("file_id", "received_at"))
        write_by_kind(ingest_dataset(batch, files), f"{out}/batch_id={batch_id}")

    lines = read_stream(spark, folder, "stock_lines", max_files_per_trigger)
    run_stream(lines, write, checkpoint, "append")
    return read_stream_ingest(spark, out)


def read_stream_ingest(spark: SparkSession, out: str, kind: str = "typed") -> DataFrame:
    """Typed rows (or quarantine rows with ``kind='quarantine'``) of a stream ingest."""
    cols = V.TYPED_COLUMNS if kind == "typed" else V.REJECT_COLUMNS
    return read_committed(spark, out, "batch_id", INGESTED).filter(F.col("kind") == kind).select(*cols)
