"""Checks on the delivery of report files: what each site sent, and whether it arrived whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators import ingest as V
from linework.session import saved, sized_broadcast

FIGURES = ["files", "empty_files", "no_data_files", "resent_files"]


def site_daily_completeness(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files received per site and UTC day, with empty, data-less and re-sent ones.

    Days run from a site's first file to the last day on which any site sent one; days without
    files have zeros. Files without a site count as one site of their own.
    """
    per_file = lines.groupBy("file_id").agg(F.max(C.has_id_token("line")).alias("has_data"))
    resent = V.resent_files(lines, files).select("file_id", F.lit(1).alias("resent"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    files = files.select("file_id", "site", day.alias("arrival_day"))
    found = files.join(per_file, "file_id", "left").join(resent, "file_id", "left").select(
        "site",
        "arrival_day",
        F.lit(1).alias("files"),
        F.col("has_data").isNull().cast("int").alias("empty_files"),
        (~F.coalesce("has_data", F.lit(False))).cast("int").alias("no_data_files"),
        F.coalesce("resent", F.lit(0)).alias("resent_files"),
    )
    last = files.agg(F.max("arrival_day")).first()[0]
    calendar = files.groupBy("site").agg(F.min("arrival_day").alias("first")).select(
        "site", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("arrival_day"), *[F.lit(0).alias(c) for c in FIGURES]
    )
    return found.unionByName(calendar).groupBy("site", "arrival_day").agg(*[F.sum(c).alias(c) for c in FIGURES])


def file_checksums(lines: DataFrame) -> DataFrame:
    """``file_id, received_md5`` of files whose lines each end in a line feed.

    A checksum needs a file's bytes in order, so lines are sorted by file and position and
    hashed as they stream past; no file is held in memory.
    """
    ordered = lines.select("file_id", "line_no", "line").repartition("file_id").sortWithinPartitions("file_id", "line_no")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for file_id, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if file_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = file_id, hashlib.md5()
                digest.update(line.encode() + b"\n")
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], names)

    names = ["file_id", "received_md5"]
    return ordered.mapInArrow(run, "file_id long, received_md5 string")


def transfer_reconciliation(lines: DataFrame, files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Each file received or announced, compared with the latest manifest of its sender.

    Lines are counted first. Only files with as many lines as announced, and a checksum to compare
    with, have their lines sorted and hashed.
    """
    newest = F.max_by(F.struct("line_count", "md5"), F.struct("sent_at", "manifest_id"))
    declared = manifests.groupBy("file_id").agg(newest.alias("manifest"))
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("received_lines"))
    received = files.select("file_id", "path", "site", F.lit(True).alias("arrived")).join(counts, "file_id", "left")
    both = saved(received.join(declared, "file_id", "full").select(
        "file_id",
        "path",
        "site",
        F.when(F.col("arrived"), F.coalesce("received_lines", F.lit(0))).alias("received_lines"),
        F.col("manifest.line_count").alias("declared_lines"),
        F.lower("manifest.md5").alias("declared_md5"),
    ), "deliveries")
    whole = both.where("received_lines = declared_lines and declared_md5 is not null").select("file_id")
    found = both.join(file_checksums(lines.join(sized_broadcast(whole), "file_id", "left_semi")), "file_id", "left")
    status = (
        F.when(F.col("received_lines").isNull(), "missing")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("received_lines") < F.col("declared_lines"), "truncated")
        .when(F.col("received_lines") > F.col("declared_lines"), "surplus")
        .when(F.coalesce("received_md5", F.lit(hashlib.md5().hexdigest())) != F.col("declared_md5"), "altered")
        .otherwise("complete")
    )
    return found.select("file_id", "path", "site", "received_lines", "declared_lines", status.alias("status"))


def delivery_bursts(files: DataFrame, lines: DataFrame, gap: str = "6 hours") -> DataFrame:
    """Runs of a site's files that follow each other in less than ``gap``, with their lines.

    Lines are counted per file first, so only files are sorted by time. Files without a site count as
    one site of their own.
    """
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    joined = files.select("file_id", "site", "received_at").join(counts, "file_id", "left")
    session = F.session_window("received_at", f"{gap} -1 microsecond")  # sessions join at exactly their gap
    bursts = joined.groupBy("site", session.alias("burst")).agg(
        F.min("received_at").alias("burst_start"), F.max("received_at").alias("burst_end"),
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
    )
    return bursts.drop("burst")


def busy_spells(files: DataFrame, limit: str) -> DataFrame:
    """Per site, the first and last file of each spell in which no more than ``limit`` passes between files."""
    found = files.groupBy("site", F.session_window("received_at", limit).alias("spell")).agg(F.min("received_at").alias("first_file_at"), F.max("received_at").alias("last_file_at"))
    return found.select("site", "first_file_at", "last_file_at")


def silences(spells: DataFrame, limit: str) -> DataFrame:
    """Times between a site's spells, and those since its last one that outlast ``limit`` already.

    Now is the time of the latest file of any site. ``resumed_at`` is null while a site is silent.
    """
    now = spells.agg(F.max("last_file_at")).first()[0]
    resumed = F.lead("first_file_at").over(Window.partitionBy("site").orderBy("first_file_at"))
    found = spells.select("site", "last_file_at", (F.col("last_file_at") + F.expr(f"INTERVAL {limit}")).alias("alert_at"), resumed.alias("resumed_at"))
    return found.where(F.col("resumed_at").isNotNull() | (F.col("alert_at") < F.lit(now).cast("timestamp")))


def expected_files(notices: DataFrame, wait: str) -> DataFrame:
    """Whether each announced file came in time, and which files nobody announced.

    ``notices`` has a row per file_id: announced_at, last_sent_at, received_at and site. Now is the latest
    time in any of them.
    """
    now = notices.agg(F.max(F.greatest("last_sent_at", "received_at"))).first()[0]
    due = F.col("announced_at") + F.expr(f"INTERVAL {wait}")
    status = (
        F.when(F.col("announced_at").isNull(), "unannounced")
        .when(F.col("received_at") <= due, "on_time")
        .when(F.col("received_at") > due, "late")
        .when(due < F.lit(now).cast("timestamp"), "overdue")
        .otherwise("awaited")
    )
    return notices.select("file_id", "site", "announced_at", "received_at", status.alias("status"))
