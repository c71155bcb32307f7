"""Message-feed jobs: hourly word counts and body statistics, each message counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linework.operators import vocabulary
from linework.operators import words as W
from linework.session import saved
from linework.sources import tables


def message_hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, window_end, word, n`` per hour of message event time."""
    return W.message_hourly_word_counts(tables.message_feed(spark, folder))


def message_hourly_line_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: messages, deleted, blank, body byte statistics, words, small words (< 6)."""
    return W.message_hourly_line_metrics(tables.message_feed(spark, folder))


def trending_words(spark: SparkSession, folder: str, k: int = 10, history: int = 24) -> DataFrame:
    """Per hour of the feed, the words whose share rose most against the ``history`` hours before."""
    return W.trending_words(message_hourly_word_counts(spark, folder), k, history)


def distinct_words_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct words of the 1, 7 and 30 days that end with each day, from stored hourly summaries."""
    summaries = saved(vocabulary.hourly_vocabulary(tables.message_feed(spark, folder)), "hourly-vocabulary")
    return vocabulary.distinct_words_by_period(summaries)
