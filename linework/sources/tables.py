"""Readers for the input tables, always with an explicit schema.

The tables hold raw input as the jobs receive it: report files as text lines, text files
as lines, and a message feed. Each reader takes the folder that holds ``<name>.parquet`` and
selects only the columns its schema names, so Parquet scans read no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("report_date", T.DateType()),
    ]
)

STOCK_LINES = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

FILE_MANIFESTS = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("line_count", T.LongType()),
        T.StructField("md5", T.StringType()),
    ]
)

TEXT_FILES = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("uri", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

TEXT_LINES = T.StructType(
    [
        T.StructField("text_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MESSAGE_FEED = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "report_files": REPORT_FILES,
    "stock_lines": STOCK_LINES,
    "file_manifests": FILE_MANIFESTS,
    "text_files": TEXT_FILES,
    "text_lines": TEXT_LINES,
    "message_feed": MESSAGE_FEED,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Columns that identify a row, by which a table can be dealt to tasks.
ROW_KEYS = {
    "report_files": ["file_id"],
    "stock_lines": ["line_seq"],
    "file_manifests": ["manifest_id"],
    "text_files": ["text_id"],
    "text_lines": ["text_id", "line_no"],
    "message_feed": ["msg_id", "ingest_time"],
}


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of part files, with its schema.

    ``partitions`` deals the rows by a hash of their key to so many tasks. It costs a shuffle of
    the table, and pays only for costly work on a table stored in fewer splits than there are cores.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return df.repartition(partitions, *ROW_KEYS[name]) if partitions else df


def stock_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_lines")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def file_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_manifests")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def text_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files")


def message_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_feed")
