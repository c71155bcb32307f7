"""Run a streaming job from the command line.

    python -m linework.streaming.cli monthly-mean --input in/ --output out/ --checkpoint cp/
    python -m linework.streaming.cli stock-ingest --input in/ --files tables/ --output out/ \\
        --checkpoint cp/ --interval '1 minute'

``--input`` is a folder with the job's table: a file or folder ``<table>.parquet``, or numbered ones
(``<table>-<number>.parquet``) as they arrive. Without ``--interval`` the job processes what is there and stops;
with it the job keeps running. Restarting with the same ``--checkpoint`` and ``--output``
resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linework.streaming import jobs

JOBS = {
    "monthly-mean": jobs.stream_monthly_mean,
    "monthly-mean-watermark": jobs.stream_monthly_mean_watermark,
    "latest-stock": jobs.stream_latest_stock,
    "latest-by-arrival": jobs.stream_latest_by_arrival,
    "sum-per-item": jobs.stream_sum_per_item,
    "word-count": jobs.stream_word_count,
    "line-metrics": jobs.stream_line_metrics,
    "hourly-message-words": jobs.stream_hourly_word_count,
    "message-dedup-watermark": jobs.stream_message_dedup_watermark,
    "stock-ingest": jobs.stream_stock_ingest,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linework-stream")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--interval", default=None)
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--files", default=None, help="folder with report_files.parquet, for stock-ingest")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"linework-stream-{args.job}").getOrCreate()
    jobs.TRIGGER_INTERVAL = args.interval
    kwargs = {"out": args.output, "checkpoint": args.checkpoint, "max_files_per_trigger": args.max_files_per_trigger}
    if args.job == "stock-ingest" and args.files:
        kwargs["files_folder"] = args.files
    JOBS[args.job](spark, args.input, **kwargs)


if __name__ == "__main__":
    main()
