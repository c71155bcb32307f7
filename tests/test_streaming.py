"""Streaming jobs equal their batch counterparts across micro-batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from linework.plans import corpus, ingest, inventory, messages
from linework.sources import tables
from linework.streaming import jobs as S
from tests.conftest import data_dir


def _stage(folder: str, name: str, target: str, parts: int, first: int = 0, count: int | None = None) -> None:
    """Split a table into ``parts`` files named ``<name>-<i>.parquet``, rows shuffled."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    size = -(-n // parts)
    os.makedirs(target, exist_ok=True)
    for i in range(first, parts if count is None else first + count):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"{name}-{i:04d}.parquet"))


def _same(a, b) -> None:
    cols = b.columns
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


KEYED = [
    ("stream_monthly_mean", S.stream_monthly_mean, inventory.windowed_mean, "stock_lines"),
    ("stream_latest_stock", S.stream_latest_stock, inventory.latest_by_event_time, "stock_lines"),
    ("stream_latest_by_arrival", S.stream_latest_by_arrival, inventory.latest_by_arrival, "stock_lines"),
    ("stream_sum_per_item", S.stream_sum_per_item, inventory.sum_per_item, "stock_lines"),
    ("stream_word_count", S.stream_word_count, corpus.word_counts, "text_lines"),
    ("stream_line_metrics", S.stream_line_metrics, corpus.line_metrics, "text_lines"),
    ("stream_hourly_word_count", S.stream_hourly_word_count, messages.message_hourly_word_counts, "message_feed"),
]


@pytest.mark.parametrize("name,stream_job,batch_job,table", KEYED, ids=[k[0] for k in KEYED])
def test_stream_equals_batch_after_restart(spark, tmp_path, name, stream_job, batch_job, table):
    source = data_dir("sf0.001")
    staged = str(tmp_path / "in")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _stage(source, table, staged, parts=4, count=2)
    stream_job(spark, staged, out=out, checkpoint=checkpoint, max_files_per_trigger=1)
    _stage(source, table, staged, parts=4, first=2, count=2)
    result = stream_job(spark, staged, out=out, checkpoint=checkpoint, max_files_per_trigger=1)
    _same(result, batch_job(spark, source))


def test_stream_stock_ingest_equals_batch(spark, tmp_path):
    source = data_dir("sf0.001")
    staged = str(tmp_path / "in")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _stage(source, "stock_lines", staged, parts=3, count=1)
    S.stream_stock_ingest(spark, staged, out=out, checkpoint=checkpoint, max_files_per_trigger=1, files_folder=source)
    _stage(source, "stock_lines", staged, parts=3, first=1, count=2)
    typed = S.stream_stock_ingest(spark, staged, out=out, checkpoint=checkpoint, max_files_per_trigger=1,
                                  files_folder=source)
    _same(typed, ingest.stock_ingest(spark, source))
    _same(S.read_stream_ingest(spark, out, "quarantine"), ingest.reject_lines(spark, source))


def test_watermark_mean_emits_only_closed_windows(spark, tmp_path):
    source = data_dir("sf0.001")
    staged = str(tmp_path / "in")
    _stage(source, "stock_lines", staged, parts=2)
    result = S.stream_monthly_mean_watermark(spark, staged, out=str(tmp_path / "out"),
                                             checkpoint=str(tmp_path / "cp"), watermark="3650 days")
    assert result.count() == 0  # nothing closes under a ten-year delay
    result = S.stream_monthly_mean_watermark(spark, staged, out=str(tmp_path / "out2"),
                                             checkpoint=str(tmp_path / "cp2"), watermark="1 second")
    batch = inventory.windowed_mean(spark, source)
    latest_end = batch.agg(F.max("window_end")).first()[0]
    emitted = result.collect()
    assert emitted and all(r.window_end < latest_end for r in emitted)
    # With one batch holding all rows nothing is late, so emitted windows match the batch.
    _same(result, batch.filter(F.col("window_end") < F.lit(latest_end)))


def test_message_dedup_with_watermark_counts_each_message_once(spark, tmp_path):
    source = data_dir("sf0.001")
    staged = str(tmp_path / "in")
    _stage(source, "message_feed", staged, parts=1)
    result = S.stream_message_dedup_watermark(spark, staged, out=str(tmp_path / "out"),
                                              checkpoint=str(tmp_path / "cp"), watermark="1 second")
    batch = messages.message_hourly_word_counts(spark, source)
    last = batch.agg(F.max("window_start")).first()[0]
    _same(result, batch.filter(F.col("window_start") < F.lit(last)))


def test_stream_cli_runs_a_job_to_completion(spark, tmp_path):
    from linework.streaming import cli

    source = data_dir("sf0.001")
    staged = str(tmp_path / "in")
    _stage(source, "text_lines", staged, parts=2)
    out = str(tmp_path / "out")
    cli.main(["word-count", "--input", staged, "--output", out, "--checkpoint", str(tmp_path / "cp")])
    from linework.streaming import sinks

    _same(sinks.read_changelog(spark, out, ["word"], corpus.word_counts(spark, source).schema), corpus.word_counts(spark, source))


def test_compacted_change_log_reads_the_same(spark, tmp_path):
    from linework.streaming import sinks

    source = data_dir("sf0.001")
    staged = str(tmp_path / "in")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    _stage(source, "stock_lines", staged, parts=4, count=2)
    schema = S.total_per_item(spark.read.parquet(f"{source}/stock_lines.parquet")).schema
    S.stream_sum_per_item(spark, staged, out=out, checkpoint=checkpoint, max_files_per_trigger=1)
    assert sinks.compact_changelog(spark, out, ["item_id"], schema) is not None
    _stage(source, "stock_lines", staged, parts=4, first=2, count=2)
    result = S.stream_sum_per_item(spark, staged, out=out, checkpoint=checkpoint, max_files_per_trigger=1)
    _same(result, inventory.sum_per_item(spark, source))
    sinks.compact_changelog(spark, out, ["item_id"], schema)
    compacted = sinks.read_changelog(spark, out, ["item_id"], schema)
    _same(compacted.withColumn("total_qty", F.col("total_qty").cast("long")), inventory.sum_per_item(spark, source))


def test_batches_still_being_written_are_left_out(spark, tmp_path):
    from linework.streaming import sinks

    out, schema = str(tmp_path / "log"), spark.createDataFrame([], "k string, v long").schema
    write = sinks.changelog_sink(out)
    write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    write(spark.createDataFrame([("a", 2), ("c", 2)], schema), 1)
    os.rename(f"{out}/batch_id=1/_SUCCESS", f"{out}/batch_id=1/_HELD")
    current = lambda: sorted(map(tuple, sinks.read_changelog(spark, out, ["k"], schema).collect()))
    assert current() == [("a", 1), ("b", 1)]
    assert sinks.compact_changelog(spark, out, ["k"], schema) == 0
    os.rename(f"{out}/batch_id=1/_HELD", f"{out}/batch_id=1/_SUCCESS")
    assert current() == [("a", 2), ("b", 1), ("c", 2)]


def test_tables_stored_as_folders_stream_like_files(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    spark.read.parquet(f"{source}/text_lines.parquet").repartition(3).write.parquet(f"{folder}/text_lines.parquet")
    _same(S.stream_word_count(spark, folder), corpus.word_counts(spark, source))


def test_streamed_messages_count_as_their_first_delivery(spark, tmp_path):
    source, staged = data_dir("odd"), str(tmp_path / "in")
    feed = spark.read.parquet(f"{source}/message_feed.parquet")
    later = F.crc32(F.col("ingest_time").cast("string").cast("binary")) % 2
    for i in (1, 0):
        feed.where(later == i).coalesce(1).write.parquet(f"{staged}/message_feed-{1 - i}.parquet")
    _same(S.stream_hourly_word_count(spark, staged, max_files_per_trigger=1), messages.message_hourly_word_counts(spark, source))


def _write_lines(spark, path: str, first_seq: int, counts: list[int]) -> None:
    rows = [(first_seq + i, 1, i, f"2024-01-01T00:00:00,ABC123456,bolt,{n}") for i, n in enumerate(counts)]
    spark.createDataFrame(rows, tables.STOCK_LINES).coalesce(1).write.parquet(path)


def test_tables_with_longer_names_are_not_streamed(spark, tmp_path):
    _write_lines(spark, f"{tmp_path}/stock_lines.parquet", 0, [5])
    for other in ("stock_lines_old", "stock_lines2", "my_stock_lines"):
        _write_lines(spark, f"{tmp_path}/{other}.parquet", 10, [7])
    assert [tuple(r) for r in S.stream_sum_per_item(spark, str(tmp_path)).collect()] == [("ABC123456", 5, 1)]


def test_streamed_total_may_leave_64_bits_for_a_while(spark, tmp_path):
    large = 9 * 10**18
    for i, count in enumerate((large, large, -large)):
        _write_lines(spark, f"{tmp_path}/stock_lines-{i}.parquet", i, [count])
    streamed = S.stream_sum_per_item(spark, str(tmp_path), max_files_per_trigger=1)
    assert [tuple(r) for r in streamed.collect()] == [("ABC123456", large, 3)]
