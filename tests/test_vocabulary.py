"""Phrase search, word pairs and vocabulary summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.operators import phrases, vocabulary
from linework.plans import messages
from linework.session import saved
from linework.sources import tables
from tests.conftest import data_dir


def test_phrases_cross_lines_and_overlap(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SPAN_LINES", 2)
    lines = [(1, 0, "Ho, ho -- HO"), (1, 1, ""), (1, 2, "the O'Bell ho"), (1, 3, "..."), (1, 4, "ho"), (2, 0, "ho"), (3, 0, "ho")]
    index = phrases.build_phrase_index(spark.createDataFrame(lines, tables.TEXT_LINES))
    got = sorted(map(tuple, phrases.find_phrases(index, ["Ho ho!", "ho the o bell", "Ho ho!", "unheard"]).collect()))
    assert got == [("Ho ho!", 1, 0, 0, 0), ("Ho ho!", 1, 0, 1, 0), ("Ho ho!", 1, 2, 3, 4), ("ho the o bell", 1, 0, 2, 2)]
    with pytest.raises(ValueError):
        phrases.find_phrases(index, ["..."])


def test_pairs_need_white_space_alone_between_them(spark):
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(["One two, three  Four", "", "single", " a'bC d "])], tables.TEXT_LINES)
    assert sorted(map(tuple, vocabulary.neighbours(lines).collect())) == [("c", "d"), ("one", "two"), ("three", "four")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vocabulary_estimates_are_within_five_percent(spark, scale):
    folder = data_dir(scale)
    words = messages.message_hourly_word_counts(spark, folder).select(F.to_date("window_start").alias("on"), "word").distinct().toPandas()
    found = messages.distinct_words_by_period(spark, folder).toPandas()
    assert sorted(found["day"]) == sorted(words["on"].unique())
    for row in found.itertuples():
        for days, estimate in ((1, row.day_words), (7, row.week_words), (30, row.month_words)):
            age = words["on"].map(lambda d: (row.day - d).days)
            exact = words["word"][(age >= 0) & (age < days)].nunique()
            assert abs(estimate - exact) <= 0.05 * exact


def test_a_range_of_hours_is_answered_from_summaries(spark):
    folder = data_dir("sf0.01")
    summaries = saved(vocabulary.hourly_vocabulary(tables.message_feed(spark, folder)), "summaries")
    words = messages.message_hourly_word_counts(spark, folder).where("window_start >= '2024-02-01 05:00' and window_start < '2024-02-10 07:00'")
    exact = words.select("word").distinct().count()
    estimate = vocabulary.distinct_words_between(summaries, "2024-02-01 05:00", "2024-02-10 07:00").first()[0]
    assert exact > 0 and abs(estimate - exact) <= 0.05 * exact
    assert vocabulary.distinct_words_between(summaries, "1999-01-01", "1999-01-02").first()[0] == 0
