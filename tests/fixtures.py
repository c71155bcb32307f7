"""Small inputs the tests build themselves: inventory report files and a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HEADER = [
    "Counts of the harbour depot,,,",
    "report date,2019-12-25,,",
    "TimeStamp,ID,Description,Qty",
]

# Data rows by letter.
ROWS = {
    "a": "2019-03-15T12:34:56,ABC123456,Brown Foxes,23",
    "b": "2019-03-15T12:34:57,DEF654321,Lazy Dogs,45",
    "c": "2019-03-15T12:34:58,KLM908070,Müller’s Twine,12",
    "d": '2019-03-15T12:34:59,XYZ789456,"Wag, O’noggin",34',
    "e": "2019-03-16T12:34:56,ABC123456,Brown Foxes,22",
    "f": "2019-05-01T12:34:56,ABC123456,Brown Foxes,50",
    "g": "2019-05-02T12:34:56,ABC123456,Brown Foxes,60",
}

INVENTORY = HEADER + [ROWS[k] for k in "abcde"]
ORDERED = HEADER + [ROWS[k] for k in "abefg"]
SHUFFLED = HEADER + [ROWS[k] for k in "fbage"]

TEXT = ["We'll see, we'll see", "", "Don't don't O'Neil", " \t", "Newt’s café extraordinary x2y"]


def stock_lines(spark: SparkSession, lines: list[str], file_id: int = 1, first_seq: int = 0) -> DataFrame:
    """``line_seq, file_id, line_no, line`` for one file's lines in arrival order."""
    rows = [(first_seq + i, file_id, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_seq bigint, file_id bigint, line_no int, line string")


def text_lines(spark: SparkSession, lines: list[str], text_id: int = 1) -> DataFrame:
    rows = [(text_id, i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "text_id bigint, line_no int, line string")
