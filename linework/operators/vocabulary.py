"""What stands out in a vocabulary: word pairs that belong together, and distinct words per period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework import patterns
from linework.functions import columns as C
from linework.operators.words import distinct_messages
from linework.session import saved

# Accuracy of a summary: 2^14 registers, about 0.8 % standard error in up to 16 KB.
SKETCH_BITS = 14
PERIOD_DAYS = {"day_words": 1, "week_words": 7, "month_words": 30}


def neighbours(lines: DataFrame) -> DataFrame:
    """Pairs ``first, second`` of words with only white space between them, A-Z in lower case."""
    rows = lines.select(C.folded_words("line").alias("words"), F.split("line", patterns.WORD, -1).alias("gaps"))
    beside = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.struct(
        F.get("words", i - 1).alias("first"), F.get("words", i).alias("second"), F.get("gaps", i).alias("gap")))
    pairs = rows.where(F.size("words") > 1).select(F.explode(beside).alias("pair")).select("pair.*")
    return pairs.where((F.length("gap") > 0) & C.is_blank("gap")).select("first", "second")


def collocations(lines: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Word pairs that stand side by side more often than chance explains, with Dunning's score.

    The score is the log-likelihood ratio of the pair's two-by-two table. Pairs are counted once; the
    totals of first and second words are added up from those counts, never from the texts again.
    """
    pairs = saved(neighbours(lines).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    rows = pairs.groupBy("first").agg(F.sum("n").alias("row_total"))
    columns = pairs.groupBy("second").agg(F.sum("n").alias("column_total"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    found = pairs.where(F.col("n") >= min_count).join(rows, "first").join(columns, "second")
    r, c, n = (F.col(x).cast("double") for x in ("row_total", "column_total", "n"))
    whole = F.lit(float(total))

    def part(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / (row * column / whole))).otherwise(0.0)

    score = 2 * (part(n, r, c) + part(r - n, r, whole - c) + part(c - n, whole - r, c) + part(whole - r - c + n, whole - r, whole - c))
    found = found.select("first", "second", "n", (r * c / whole).alias("expected"), F.round(score, 6).alias("score"))
    return found.where((F.col("n") > F.col("expected")) & (F.col("score") >= min_score))


def hourly_vocabulary(messages: DataFrame) -> DataFrame:
    """A small summary of each hour's words: ``hour`` and ``sketch``. Each message counts once."""
    words = distinct_messages(messages).select(F.window("event_time", "1 hour").start.alias("hour"), F.explode(C.words("body")).alias("word"))
    return words.groupBy("hour").agg(F.hll_sketch_agg("word", F.lit(SKETCH_BITS)).alias("sketch"))


def distinct_words_between(summaries: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    """One row, ``words``: the estimated number of distinct words from hour ``start`` to before ``end``."""
    start, end = (F.lit(t).cast("timestamp") if isinstance(t, str) else t for t in (start, end))
    union = F.hll_union_agg("sketch")
    return summaries.where((F.col("hour") >= start) & (F.col("hour") < end)).agg(F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double").alias("words"))


def distinct_words_by_period(summaries: DataFrame) -> DataFrame:
    """Per UTC day with words, the distinct words of the 1, 7 and 30 days that end with it."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour") / 86_400).cast("int"))
    days = summaries.groupBy(day.alias("day")).agg(F.hll_union_agg("sketch").alias("sketch"))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(PERIOD_DAYS.values()) - 1))).alias("later")
    reached = days.select("day", "sketch", later).select(F.date_add("day", F.col("later")).alias("day"), "later", "sketch")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < n, F.col("sketch")))).cast("double").alias(name) for name, n in PERIOD_DAYS.items()
    ]
    return reached.groupBy("day").agg(F.min("later").alias("own"), *estimates).where("own = 0").drop("own")
