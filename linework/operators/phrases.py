"""Phrase search over texts: a stored index of every word's place, and answers from it alone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework import patterns
from linework.functions import columns as C
from linework.session import saved

# Lines of a text that are numbered together, so that a long text spreads over tasks.
SPAN_LINES = 1000


def word_places(lines: DataFrame) -> DataFrame:
    """Every word of every text, A-Z in lower case, with its ``place`` among the text's words.

    ``line_no`` and ``pos`` tell where it stands. Places are counted within spans of lines first, then
    moved by the words of the spans before.
    """
    rows = lines.select(
        "text_id", "line_no", F.floor(F.col("line_no") / SPAN_LINES).alias("span"),
        C.folded_words("line").alias("words"),
    )
    earlier = Window.partitionBy("text_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = lines.select("text_id", F.floor(F.col("line_no") / SPAN_LINES).alias("span"), F.size(C.words("line")).alias("n"))
    spans = spans.groupBy("text_id", "span").agg(F.sum("n").alias("n"))
    spans = spans.select("text_id", "span", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_span = Window.partitionBy("text_id", "span").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum(F.size("words")).over(in_span), F.lit(0))).join(spans, ["text_id", "span"])
    words = placed.select("text_id", "line_no", (F.col("before") + F.col("inside")).alias("first"), F.posexplode("words").alias("pos", "word"))
    return words.select("word", "text_id", (F.col("first") + F.col("pos")).alias("place"), "line_no", "pos")


def build_phrase_index(lines: DataFrame) -> DataFrame:
    """Store the places of all words, sorted by word, so that a search reads only its own words' rows."""
    order = ["word", "text_id", "place"]
    return saved(word_places(lines).repartitionByRange(*order).sortWithinPartitions(*order), "phrase-index")


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Every place where a phrase's words follow each other, also across line ends.

    One row per occurrence: the phrase as given, ``text_id``, ``line_no`` and ``pos`` of its first word
    and ``end_line_no`` of its last. Case, punctuation and spacing don't matter. A phrase given twice
    is answered once; one without words raises.
    """
    parts = []
    for phrase in dict.fromkeys(phrases):
        words = [m[0].lower() for m in re.finditer(patterns.WORD, phrase)]  # ASCII letters only
        if not words:
            raise ValueError(f"no words in phrase {phrase!r}")
        parts += [(phrase, len(words), i, word) for i, word in enumerate(words)]
    asked = index.sparkSession.createDataFrame(parts, "phrase string, size int, step int, word string")
    hits = index.where(F.col("word").isin(sorted({p[3] for p in parts}))).join(F.broadcast(asked), "word")
    # A word found at a step points to where its phrase would begin; there, all steps have to meet.
    found = hits.groupBy("phrase", "size", "text_id", (F.col("place") - F.col("step")).alias("start")).agg(
        F.count(F.lit(1)).alias("steps"),
        F.max(F.when(F.col("step") == 0, F.struct("line_no", "pos"))).alias("first"),
        F.max("line_no").alias("end_line_no"),
    )
    return found.where("steps = size").select("phrase", "text_id", "first.line_no", "first.pos", "end_line_no")
