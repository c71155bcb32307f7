"""Text-corpus jobs: tokens, word counts and line statistics over ``text_lines``.

A line is ``text_lines.line`` without one trailing carriage return. Word counts read the
line as stored (a trailing CR is not a letter, so it never changes the words).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators import reports, vocabulary
from linework.operators import words as W
from linework.operators.phrases import build_phrase_index, find_phrases
from linework.operators.user_functions import WordFlagger, map_batches
from linework.session import new_work_dir
from linework.sources import tables
from linework.sources.text import write_text_lines

SMALL = W.SMALL_WORD_LENGTH


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.text_lines(spark, folder)


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence: ``text_id, line_no, pos, word``."""
    df = W.tokenize_words(_lines(spark, folder), keep=("text_id", "line_no"))
    return df.select("text_id", "line_no", F.col("pos").cast("int").alias("pos"), "word")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word over the corpus: ``word, n``."""
    return W.word_counts(_lines(spark, folder))


def word_counts_per_text(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word per text: ``text_id, word, n``."""
    return W.word_counts(_lines(spark, folder), by=("text_id",)).select("text_id", "word", "n")


def distinctive_words(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` words that set each text apart from the rest of the corpus."""
    return W.distinctive_words(_lines(spark, folder), k)


def jitter_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable stand-in event time per line: ``text_id, line_no, event_time``."""
    return W.jitter_event_time(_lines(spark, folder)).select("text_id", "line_no", "event_time")


def hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per hourly window of stand-in time and word."""
    df = W.hourly_word_counts(W.jitter_event_time(_lines(spark, folder)))
    return df.select("window_start", "window_end", "word", "n")


def line_metrics(spark: SparkSession, folder: str, small: int = SMALL) -> DataFrame:
    """One row of line statistics over the corpus."""
    return W.line_metrics(_lines(spark, folder), small=small)


def line_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """``lines, bytes_sum, bytes_min, bytes_max`` of UTF-8 line lengths."""
    return line_metrics(spark, folder).select("lines", "bytes_sum", "bytes_min", "bytes_max")


def blank_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of empty or whitespace-only lines: ``blank_lines``."""
    df = _lines(spark, folder).select(C.strip_cr("line").alias("line"))
    return df.agg(F.count_if(C.is_blank("line")).alias("blank_lines"))


def small_word_count(spark: SparkSession, folder: str, small: int = SMALL) -> DataFrame:
    """Occurrences shorter than ``small`` characters: ``n`` (the threshold), ``small_words``."""
    words = C.words("line")
    df = _lines(spark, folder).agg(
        F.coalesce(F.sum(C.count_shorter(words, small)), F.lit(0)).cast("bigint").alias("small_words")
    )
    return df.select(F.lit(small).cast("int").alias("n"), "small_words")


def line_metrics_per_text(spark: SparkSession, folder: str, small: int = SMALL) -> DataFrame:
    """Line statistics per text: ``text_id`` and the columns of :func:`line_metrics`."""
    return W.line_metrics(_lines(spark, folder), small=small, by=("text_id",))


def map_partitions_configured(spark: SparkSession, folder: str, small: int = SMALL) -> DataFrame:
    """Words and small-word counts per line by a configured batch function."""
    return map_batches(_lines(spark, folder), WordFlagger(small), WordFlagger.schema)


METRIC_COLUMNS = ["lines", "bytes_sum", "bytes_min", "bytes_max", "blank_lines", "words", "small_words"]


def _split_counts_and_metrics(spark: SparkSession, combined: DataFrame, out: str, count_cols: list[str]):
    combined.write.mode("overwrite").parquet(f"{out}/combined")
    stored = spark.read.schema(combined.schema).parquet(f"{out}/combined")
    counts = stored.filter(F.col("word").isNotNull()).select(*count_cols)
    # At most one stored row has no word; the aggregate gives a row for empty input as well.
    metrics = stored.filter(F.col("word").isNull()).agg(
        *[F.max(c).alias(c) if c in ("bytes_min", "bytes_max") else F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in METRIC_COLUMNS]
    )
    return counts, metrics


def word_count_report_job(
    spark: SparkSession, lines: DataFrame, out: str, small: int = SMALL, single_file: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Word counts written as ``word: count`` text, with one row of line statistics.

    Counts and statistics come from one scan and one shuffle of the input
    (:func:`linework.operators.words.word_counts_with_metrics`). Returns ``(counts,
    metrics)``; the report text is in ``out/report`` and the statistics in ``out/metrics``.
    """
    combined = W.word_counts_with_metrics(lines, small=small)
    counts, metrics = _split_counts_and_metrics(spark, combined, out, ["word", "n"])
    counts = counts.withColumn("report", reports.word_count_text())
    write_text_lines(counts, f"{out}/report", "report", single_file)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return counts, spark.read.parquet(f"{out}/metrics")


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n, report`` written to a fresh folder, with line statistics beside it."""
    counts, _ = word_count_report_job(spark, _lines(spark, folder), new_work_dir(spark, "word_count_report"))
    return counts.select("word", "n", "report")


def hourly_word_count_report_job(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    base_ms: int = W.JITTER_BASE_MS,
    span_ms: int = W.JITTER_SPAN_MS,
    size: str = W.HOUR,
    small: int = 6,
    single_file: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Hourly word counts of stand-in time as report lines, plus line statistics (N = 6)."""
    timed = W.jitter_event_time(lines, base_ms=base_ms, span_ms=span_ms)
    combined = W.word_counts_with_metrics(timed, small=small, ts="event_time", size=size)
    cols = ["window_start", "window_end", "word", "n", "first_event_time"]
    counts, metrics = _split_counts_and_metrics(spark, combined, out, cols)
    counts = counts.withColumn("report", reports.windowed_word_count_text())
    write_text_lines(counts, f"{out}/report", "report", single_file)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return counts, spark.read.parquet(f"{out}/metrics")


def hourly_word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, window_end, word, n, first_event_time, report``."""
    counts, _ = hourly_word_count_report_job(spark, _lines(spark, folder), new_work_dir(spark, "hourly_word_count_report"))
    return counts.select("window_start", "window_end", "word", "n", "first_event_time", "report")


PHRASES = ("hey nonny no", "enter maren", "the lantern's low", "of the")


def phrase_search(spark: SparkSession, folder: str, phrases: Sequence[str] = PHRASES) -> DataFrame:
    """Index the corpus and list every place where one of the phrases occurs."""
    return find_phrases(build_phrase_index(_lines(spark, folder)), phrases)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word pairs that stand side by side more often than chance explains."""
    return vocabulary.collocations(_lines(spark, folder))
