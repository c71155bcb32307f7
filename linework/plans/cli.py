"""Command-line entry points for the report jobs.

    python -m linework.plans.cli monthly-mean-report --input 'inbound/*/*/*/*/*.csv' --output out/ --window '30 days'
    python -m linework.plans.cli latest-report --input stock_lines.parquet --output out/
    python -m linework.plans.cli word-count-report --input 'texts/*.txt' --output out/ --small 9

``--input`` is a Parquet table of report or text lines (a path ending in ``.parquet``) or
a glob of text files. Text files are read line by line; files arrive in order of their
modification time, then path. Outputs replace the output folder's contents; with
``--single-file`` a report is one file. Each job takes only the options that it uses.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import words
from linework.plans import corpus, ingest, inventory
from linework.sources import tables
from linework.sources.text import read_text_lines


def load_report_lines(spark: SparkSession, source: str) -> DataFrame:
    """``line_seq, file_id, line_no, line`` from a Parquet table or a glob of report files."""
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(tables.STOCK_LINES).parquet(source)
    lines = read_text_lines(spark, source, arrival=True)
    return lines.select("line_seq", F.xxhash64("path").alias("file_id"), "line_no", "line")


def load_text_lines(spark: SparkSession, source: str) -> DataFrame:
    """``text_id, line_no, line`` from a Parquet table or a glob of text files."""
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.schema(tables.TEXT_LINES).parquet(source)
    lines = read_text_lines(spark, source)
    return lines.select(F.xxhash64("path").alias("text_id"), "line_no", "line")


LINE_REPORTS = {
    "latest-report": inventory.latest_inventory_report_job,
    "keyed-report": inventory.keyed_record_report_job,
    "event-time-report": inventory.event_time_report_job,
    "strip-headers": inventory.strip_report_headers_job,
    "copy-lines": inventory.copy_lines_job,
}
MEAN_REPORTS = {
    "monthly-mean-report": inventory.monthly_mean_report_job,
    "pairwise-mean-report": inventory.pairwise_mean_report_job,
}


def _utc_millis(text: str) -> int:
    return round(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1000)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linework")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        return p

    job("stock-ingest").add_argument("--files", required=True, help="report_files table")
    plain, means = [job(name) for name in LINE_REPORTS], [job(name) for name in MEAN_REPORTS]
    counts, hourly = job("word-count-report"), job("hourly-word-count-report")
    for p in (*plain, *means, counts, hourly):
        p.add_argument("--single-file", action="store_true")
    for p in means:
        p.add_argument("--window", default=inventory.MONTH)
    counts.add_argument("--small", type=int, default=corpus.SMALL)
    hourly.add_argument("--small", type=int, default=6)
    hourly.add_argument("--window", default=words.HOUR)
    hourly.add_argument("--base-time", type=_utc_millis, default=words.JITTER_BASE_MS, help="earliest stand-in time, such as 2024-01-01T00:30:00 (UTC)")
    hourly.add_argument("--span-minutes", type=int, default=words.JITTER_SPAN_MS // 60_000, help="stand-in times spread over so many minutes")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linework-{args.job}").getOrCreate()
    if args.job in LINE_REPORTS:
        LINE_REPORTS[args.job](spark, load_report_lines(spark, args.input), args.output, single_file=args.single_file)
    elif args.job in MEAN_REPORTS:
        MEAN_REPORTS[args.job](spark, load_report_lines(spark, args.input), args.output, args.window, args.single_file)
    elif args.job == "word-count-report":
        corpus.word_count_report_job(spark, load_text_lines(spark, args.input), args.output, args.small, args.single_file)
    elif args.job == "hourly-word-count-report":
        corpus.hourly_word_count_report_job(
            spark, load_text_lines(spark, args.input), args.output, args.base_time, args.span_minutes * 60_000, args.window, args.small, args.single_file
        )
    else:
        files = spark.read.schema(tables.REPORT_FILES).parquet(args.files)
        print(json.dumps(ingest.stock_ingest_job(spark, load_report_lines(spark, args.input), files, args.output)))


if __name__ == "__main__":
    main()
