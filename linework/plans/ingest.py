"""Ingest jobs: validate report lines into a typed stock table and a quarantine.

* :func:`stock_ingest_job` validates lines in one pass and writes both outputs with one
  write, as two partitions ``kind=typed`` and ``kind=quarantine`` of one Parquet dataset.
* :func:`incremental_ingest_run` ingests the files received up to a cutoff that no earlier
  run ingested. Each run writes its rows below ``run=<n>`` and then commits by writing its
  file list to the run log; readers see committed runs only, so a run stopped part way is
  invisible and simply redone.
* :func:`upsert_current_stock` merges newly received files into a current-stock table keyed
  by item, newer ``(event_time, line_seq)`` winning; applying a file twice changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from linework.operators import aggregates as A
from linework.operators import ingest as V
from linework.operators import records
from linework.session import committed_folders, new_work_dir, open_writers, read_committed, sized_broadcast
from linework.sources import tables

logger = logging.getLogger(__name__)

TYPED = "typed"
QUARANTINE = "quarantine"
# What is written: typed columns, and line and reason of what was rejected.
INGESTED = StructType(
    [
        StructField("line_seq", LongType()),
        StructField("file_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("item_id", StringType()),
        StructField("description", StringType()),
        StructField("event_time", TimestampType()),
        StructField("qty", LongType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
        StructField("kind", StringType()),
    ]
)


def _file_times(spark: SparkSession, folder: str) -> DataFrame:
    return sized_broadcast(tables.report_files(spark, folder).select("file_id", "received_at"))


def ingest_dataset(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows and rejects of ``lines`` as one dataset with a ``kind`` column."""
    validated = V.validate_lines(lines).join(files.select("file_id", "received_at"), "file_id", "left")
    return validated.select(
        *V.TYPED_COLUMNS,
        "line",
        "reason",
        F.when(F.col("reason").isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias("kind"),
    )


def write_by_kind(data: DataFrame, out: str) -> None:
    """Write typed rows and rejects to a folder each. Rows go out as they come, without a sort."""
    with open_writers(data.sparkSession, 2):
        data.write.mode("overwrite").partitionBy("kind").parquet(out)


def stock_ingest_job(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str) -> dict:
    """Validate ``lines`` and write typed rows and rejects below ``out`` in one pass.

    Returns ``{"typed": rows kept, "quarantine": rows rejected}``, counted while writing.
    """
    counts = Observation("stock_ingest")
    data = ingest_dataset(lines, files).observe(
        counts,
        F.count_if(F.col("kind") == TYPED).alias(TYPED),
        F.count_if(F.col("kind") == QUARANTINE).alias(QUARANTINE),
    )
    write_by_kind(data, out)
    return dict(counts.get)


def read_typed(spark: SparkSession, out: str) -> DataFrame:
    """The typed stock table written by :func:`stock_ingest_job`."""
    return spark.read.schema(INGESTED).parquet(out).filter(F.col("kind") == TYPED).select(*V.TYPED_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine written by :func:`stock_ingest_job`."""
    return spark.read.schema(INGESTED).parquet(out).filter(F.col("kind") == QUARANTINE).select(*V.REJECT_COLUMNS)


def stock_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed stock rows of all report lines, written to a fresh folder and read back."""
    out = new_work_dir(spark, "stock_ingest")
    kept = stock_ingest_job(spark, tables.stock_lines(spark, folder), _file_times(spark, folder), out)
    logger.info("%d rows kept, %d rejected", kept[TYPED], kept[QUARANTINE])
    return read_typed(spark, out)


def reject_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected data lines with their first failing reason."""
    return V.rejected_rows(V.validate_lines(tables.stock_lines(spark, folder)))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per (file, reason), with the file's path and site."""
    rejects = V.rejected_rows(V.validate_lines(tables.stock_lines(spark, folder)))
    return V.reject_reason_counts(rejects, tables.report_files(spark, folder))


def resent_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent report files paired with the earlier file whose lines they repeat."""
    return V.resent_files(tables.stock_lines(spark, folder), tables.report_files(spark, folder))


def late_lines_per_file(spark: SparkSession, folder: str, threshold_days: int = 7) -> DataFrame:
    """Per report file, how many valid lines are older than the file by over ``threshold_days``."""
    files = tables.report_files(spark, folder)
    typed = V.typed_rows(V.validate_lines(tables.stock_lines(spark, folder)), sized_broadcast(files.select("file_id", "received_at")))
    return V.late_lines_per_file(typed, files, threshold_days)


def item_key_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw item keys with their canonical form and line counts."""
    return V.item_key_spellings(records.keyed_records(tables.stock_lines(spark, folder)))


# ---------------------------------------------------------------- incremental ingest


RUN_LOG = StructType([StructField("file_id", LongType()), StructField("committed_at", TimestampType())])


def _commit(files: DataFrame, state: str, run: int) -> None:
    """Log the files of a run in a folder of its own, which counts once its write has ended."""
    files.select("file_id", F.current_timestamp().alias("committed_at")).write.mode("overwrite").parquet(f"{state}/log/run={run}")


def incremental_ingest_run(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    state: str,
    cutoff: datetime,
    stop_before_commit: bool = False,
) -> int:
    """Ingest files with ``received_at <= cutoff`` that no committed run ingested.

    Rows go to ``state/data/run=<n>/kind=...``; the run commits by writing its file ids to
    ``state/log/run=<n>`` afterwards. Returns the run number. ``stop_before_commit`` leaves the run
    uncommitted, as a crash between the two writes would.
    """
    run = max(committed_folders(spark, f"{state}/log", "run"), default=-1) + 1
    due = files.filter(F.col("received_at") <= F.lit(cutoff)).select("file_id", "received_at")
    due = due.join(read_committed(spark, f"{state}/log", "run", RUN_LOG).select("file_id"), "file_id", "left_anti")
    batch_files = sized_broadcast(due)
    first, last = due.agg(F.min("file_id"), F.max("file_id")).first()
    lines = lines.where(F.col("file_id").between(first, last))  # a range that the scan can skip row groups by
    batch_lines = lines.join(batch_files.select("file_id"), "file_id", "left_semi")
    write_by_kind(ingest_dataset(batch_lines, batch_files), f"{state}/data/run={run}")
    if stop_before_commit:
        return run
    _commit(due, state, run)
    return run


def read_incremental(spark: SparkSession, state: str, kind: str = TYPED) -> DataFrame:
    """Rows of committed runs only (typed table by default, or the quarantine)."""
    cols = V.TYPED_COLUMNS if kind == TYPED else V.REJECT_COLUMNS
    runs = committed_folders(spark, f"{state}/log", "run")
    return read_committed(spark, f"{state}/data", "run", INGESTED).where(F.col("run").isin(runs) & (F.col("kind") == kind)).select(*cols)


def run_cutoffs(files: DataFrame, runs: int) -> list[datetime]:
    """``runs`` evenly spaced received_at cutoffs, the last covering every file."""
    lo, hi = files.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


def incremental_file_ingest(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Report files ingested over several runs, one of them stopped and repeated.

    Returns the typed table of committed runs, which equals a one-shot ingest.
    """
    state = new_work_dir(spark, "incremental_file_ingest")
    lines = tables.stock_lines(spark, folder)
    files = tables.report_files(spark, folder)
    cutoffs = run_cutoffs(files, runs)
    for i, cutoff in enumerate(cutoffs):
        if i == 1:
            incremental_ingest_run(spark, lines, files, state, cutoff, stop_before_commit=True)
        incremental_ingest_run(spark, lines, files, state, cutoff)
    if cutoffs:
        incremental_ingest_run(spark, lines, files, state, cutoffs[-1])
    return read_incremental(spark, state)


# ---------------------------------------------------------------- current stock upsert

CURRENT = "item_id string, qty bigint, event_time timestamp, last_seq bigint, file_id bigint"
CURRENT_COLUMNS = ["item_id", "qty", "event_time", "last_seq", "file_id"]


def _latest(df: DataFrame) -> DataFrame:
    key = A.time_then_seq("event_time", "last_seq")
    return df.groupBy("item_id").agg(*[F.max_by(c, key).alias(c) for c in CURRENT_COLUMNS[1:]])


def current_stock_version(spark: SparkSession, state: str) -> int | None:
    """Newest committed version of the current-stock table, if any."""
    return max(committed_folders(spark, f"{state}/log", "run"), default=None)


def upsert_current_stock(
    spark: SparkSession, typed: DataFrame, files: DataFrame, state: str, file_ids: Sequence[int] | DataFrame
) -> int:
    """Merge the typed rows of the given files into the current-stock table.

    A row replaces the stored one for its item when its ``(event_time, line_seq)`` is
    greater; new items are inserted. Files already applied are skipped. Each merge writes
    a new version ``state/table/v=<n>`` and then commits it in ``state/log`` with the files
    it applied, so re-running a batch leaves the table unchanged.
    """
    version = current_stock_version(spark, state)
    batch = file_ids if isinstance(file_ids, DataFrame) else spark.createDataFrame([(int(i),) for i in file_ids], "file_id bigint")
    batch = batch.join(read_committed(spark, f"{state}/log", "run", RUN_LOG).select("file_id"), "file_id", "left_anti")
    batch = sized_broadcast(batch.distinct())
    first, last = batch.agg(F.min("file_id"), F.max("file_id")).first()
    typed = typed.where(F.col("file_id").between(first, last))  # a range that the scan can skip row groups by
    incoming = typed.join(batch, "file_id", "left_semi").select(
        "item_id", "qty", "event_time", F.col("line_seq").alias("last_seq"), "file_id"
    )
    merged = incoming
    if version is not None:
        merged = spark.read.parquet(f"{state}/table/v={version}").select(*CURRENT_COLUMNS).unionByName(incoming)
    new_version = 0 if version is None else version + 1
    _latest(merged).write.mode("overwrite").parquet(f"{state}/table/v={new_version}")
    _commit(batch, state, new_version)
    return new_version


def read_current_stock(spark: SparkSession, state: str) -> DataFrame:
    version = current_stock_version(spark, state)
    if version is None:
        return spark.createDataFrame([], CURRENT)
    return spark.read.parquet(f"{state}/table/v={version}").select(*CURRENT_COLUMNS)


def current_stock_upsert(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Current stock per item after merging all files in received order, batch by batch.

    Files are applied in ``received_at`` order in ``batches`` groups; the last batch is
    applied twice to show that a repeat changes nothing.
    """
    work = new_work_dir(spark, "current_stock_upsert")
    files = tables.report_files(spark, folder)
    typed_out = f"{work}/ingest"
    stock_ingest_job(spark, tables.stock_lines(spark, folder), sized_broadcast(files.select("file_id", "received_at")), typed_out)
    typed = read_typed(spark, typed_out)
    state = f"{work}/current"
    cutoffs = run_cutoffs(files, batches)
    previous = None
    for cutoff in cutoffs:
        window = files.filter(F.col("received_at") <= F.lit(cutoff))
        if previous is not None:
            window = window.filter(F.col("received_at") > F.lit(previous))
        upsert_current_stock(spark, typed, files, state, window.select("file_id"))
        previous = cutoff
    if cutoffs:
        last = files.filter(F.col("received_at") > F.lit(cutoffs[-2])) if len(cutoffs) > 1 else files
        upsert_current_stock(spark, typed, files, state, last.select("file_id"))
    return read_current_stock(spark, state)


def current_stock_matches_latest(spark: SparkSession, current: DataFrame, typed: DataFrame) -> bool:
    """True when the upserted table equals the latest-by-event-time of all typed rows."""
    expected = A.latest_by_event_time(typed).select("item_id", "qty", "event_time", "last_seq")
    got = current.select("item_id", "qty", "event_time", "last_seq")
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
