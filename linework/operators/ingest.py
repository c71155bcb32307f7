"""Validation of raw report lines into a typed stock table and a quarantine.

Every data line (one holding an item-ID-like token) ends in exactly one of two outputs:

* the typed table ``line_seq, file_id, line_no, item_id, description, event_time, qty,
  received_at`` when it is well-formed CSV with at least four fields, a valid event time in
  the first field and a valid count in the fourth;
* the quarantine ``line_seq, file_id, line_no, line, reason`` otherwise, with the first
  failing check as the reason, in this order: ``malformed_csv``, ``short_record``,
  ``bad_time``, ``bad_qty``.

Titles, report-date lines, headers and blank lines are skipped silently. Nothing is
deduplicated: repeated lines and re-sent files keep their own ``line_seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators.records import filter_id_lines, with_computed
from linework.session import checkpoint_root, sized_broadcast

REASONS = ("malformed_csv", "short_record", "bad_time", "bad_qty")

TYPED_COLUMNS = [
    "line_seq",
    "file_id",
    "line_no",
    "item_id",
    "description",
    "event_time",
    "qty",
    "received_at",
]
REJECT_COLUMNS = ["line_seq", "file_id", "line_no", "line", "reason"]


def reject_reason() -> Column:
    """The first failing check of a validated row, NULL when the row is valid."""
    fields = F.col("fields")
    return (
        F.when(fields.isNull(), F.lit(REASONS[0]))
        .when(F.size(fields) < 4, F.lit(REASONS[1]))
        .when(F.col("event_time").isNull(), F.lit(REASONS[2]))
        .when(F.col("qty").isNull(), F.lit(REASONS[3]))
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their parsed values and ``reason`` (NULL for rows that pass).

    Input needs ``line_seq, file_id, line_no, line``; ``line`` loses one trailing CR. The
    CSV split runs once per line; the later checks read its result.
    """
    return _checked(filter_id_lines(lines))


def validate_lines_without_id(lines: DataFrame) -> DataFrame:
    """As :func:`validate_lines`, for the lines that hold no item-ID-like token."""
    return _checked(lines.withColumn("line", C.strip_cr("line")).where(~C.has_id_token("line")))


def _checked(data: DataFrame) -> DataFrame:
    data = data.select("line_seq", "file_id", "line_no", "line")
    split = with_computed(data, fields=F.when(C.is_csv_line("line"), C.csv_fields("line")))
    fields = F.col("fields")
    parsed = with_computed(
        split,
        item_id=F.get(fields, 1),
        description=F.get(fields, 2),
        event_time=C.parse_event_time(F.get(fields, 0)),
        qty=C.parse_int64(F.get(fields, 3)),
    )
    return parsed.withColumn("reason", reject_reason()).drop("fields")


def typed_rows(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Rows that pass, with ``received_at`` of their file (``files``: file_id, received_at)."""
    ok = validated.filter(F.col("reason").isNull())
    return ok.join(files.select("file_id", "received_at"), "file_id", "left").select(*TYPED_COLUMNS)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Rows that fail, each with its first failing reason."""
    return validated.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def reject_reason_counts(rejects: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per (file, reason) with the file's path and site.

    Rejects are counted per key before the join, so only one row per (file, reason) meets
    the file table.
    """
    counts = rejects.groupBy("file_id", "reason").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(files.select("file_id", "path", "site"), "file_id", "left").select(
        "file_id", "reason", "path", "site", "n"
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count, data-line count and an exact-sum content fingerprint.

    Two independent 64-bit hashes of ``(line_no, line)`` are summed as DECIMAL(38,0), so
    the sums never overflow and the fingerprint does not depend on row order.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), "line", "line_no").cast("decimal(38,0)")
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(C.has_id_token("line")).alias("data_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )


def resent_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each re-sent report file with the earliest file whose lines it repeats exactly.

    Files with the same fingerprint (and at least one data line) are candidates; each is
    paired only with its group's earliest file by ``(received_at, file_id)``, never with
    every other member, and the pair is kept only when every line matches at its
    position. Returns ``file_id, original_file_id, path, original_path, received_at,
    original_received_at, lines``.
    """
    meta = files.select("file_id", "path", "received_at")
    lines = lines.select("file_id", "line_no", C.strip_cr("line").alias("line"))
    prints = file_fingerprints(lines)
    prints = prints.filter(F.col("data_lines") > 0).join(meta, "file_id")
    key = ["lines", "h1", "h2"]
    originals = prints.groupBy(*key).agg(
        F.min_by("file_id", F.struct("received_at", "file_id")).alias("original_file_id"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") > 1)
    candidates = prints.join(originals, key).filter(F.col("file_id") != F.col("original_file_id"))
    # Candidate pairs are few (one per re-sent file): materialize them once and broadcast
    # them when a count proves them small, so only the lines of files involved move.
    checkpoint_root(lines.sparkSession)
    candidates = candidates.checkpoint(eager=True)
    pairs = sized_broadcast(candidates.select("file_id", "original_file_id"))
    involved = sized_broadcast(candidates.select(F.col("original_file_id").alias("file_id")).distinct())
    copy_lines = lines.join(pairs, "file_id").select("file_id", "original_file_id", "line_no", "line")
    original_lines = lines.join(involved, "file_id", "left_semi").select(
        F.col("file_id").alias("original_file_id"), "line_no", "line"
    )
    mismatched = copy_lines.join(original_lines, ["original_file_id", "line_no", "line"], "left_anti").select(
        "file_id"
    ).distinct()
    confirmed = candidates.join(mismatched, "file_id", "left_anti")
    originals_meta = meta.select(
        F.col("file_id").alias("original_file_id"),
        F.col("path").alias("original_path"),
        F.col("received_at").alias("original_received_at"),
    )
    return confirmed.join(originals_meta, "original_file_id").select(
        "file_id", "original_file_id", "path", "original_path", "received_at", "original_received_at", "lines"
    )


def late_lines_per_file(typed: DataFrame, files: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per report file: valid lines, lines whose event time is more than ``threshold_days``
    before the file arrived, and the largest lag in microseconds.

    These are the rows an event-time watermark of that size would drop when files are
    streamed in arrival order. Counted per file before the join with the file table.
    """
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    per_file = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count_if(lag > threshold_days * 86_400_000_000).alias("late_lines"),
        F.max(lag).alias("max_lag_us"),
    )
    return per_file.join(files.select("file_id", "path", "site"), "file_id", "left").select(
        "file_id", "path", "site", "valid_lines", "late_lines", "max_lag_us"
    )


def item_key_spellings(keyed: DataFrame) -> DataFrame:
    """Per raw item key: its canonical form, whether the raw key is canonical, and lines.

    The canonical form is the key trimmed and upper-cased; a canonical key is three ASCII
    capital letters and six digits exactly. Keys that differ only in case or padding share
    a canonical form, which shows how many lines each spelling would move.
    """
    canonical = F.upper(F.trim(F.col("item_id")))
    return keyed.groupBy("item_id").agg(F.count(F.lit(1)).alias("lines")).select(
        "item_id",
        canonical.alias("canonical_id"),
        F.col("item_id").rlike(r"\A[A-Z]{3}[0-9]{6}\z").alias("is_canonical"),
        "lines",
    )
