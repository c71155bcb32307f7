"""Word counts and line statistics over text lines and messages.

Words are the matches of ``patterns.WORD`` (ASCII letters with an optional apostrophe and
lower-case letter). Tokenizing is one JVM ``regexp_extract_all`` per line; counting is a
``groupBy().count()``, which Spark pre-aggregates map-side, so frequent words do not skew
the shuffle. The side statistics (line lengths in bytes, blank lines, word and small-word
counts) are one set of aggregate expressions, usable as a one-row DataFrame, per key, or
through ``DataFrame.observe`` alongside another job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators.records import with_computed
from linework.session import checkpoint_root

SMALL_WORD_LENGTH = 9
HOUR = "1 hour"

# Stand-in event time for text lines: base 2024-01-01T00:30:00Z in epoch ms, span two hours.
JITTER_BASE_MS = 1704069000000
JITTER_SPAN_MS = 7_200_000


def tokenize_words(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(C.words(line)).alias("pos", "word"))


def word_counts(df: DataFrame, line: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences ``n`` of each word, optionally per ``by`` columns. Case matters."""
    words = df.select(*by, F.explode(C.words(line)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def jitter_event_time(
    df: DataFrame,
    key: Sequence[str] = ("text_id", "line_no"),
    base_ms: int = JITTER_BASE_MS,
    span_ms: int = JITTER_SPAN_MS,
    out: str = "event_time",
) -> DataFrame:
    """A repeatable pseudo-random time in ``[base, base + span)`` per row.

    The offset is the first 8 hex digits of MD5 of the row key (``key`` columns joined by
    ':'), read as an unsigned 32-bit number, modulo ``span_ms``. The same row gets the same
    time in every run and task retry.
    """
    row_key = F.concat_ws(":", *[F.col(k).cast("string") for k in key])
    offset = F.conv(F.substring(F.md5(row_key), 1, 8), 16, 10).cast("bigint") % F.lit(span_ms)
    return df.withColumn(out, F.timestamp_millis(F.lit(base_ms) + offset))


def hourly_word_counts(
    df: DataFrame, ts: str = "event_time", line: str = "line", size: str = HOUR
) -> DataFrame:
    """Occurrences ``n`` per (window, word) and the earliest time of a line holding it."""
    words = df.select(F.window(ts, size).alias("w"), F.col(ts).alias("t"), F.explode(C.words(line)).alias("word"))
    return words.groupBy("w", "word").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_event_time")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "word",
        "n",
        "first_event_time",
    )


def line_metric_columns(
    line: str | Column = "line", small: int = SMALL_WORD_LENGTH, words: str | None = None
) -> list[Column]:
    """Aggregate expressions: lines, byte lengths, blank lines, words and small words.

    ``line`` should already be stripped of a trailing carriage return. Byte lengths are of
    the UTF-8 encoding. A word is small when it has fewer than ``small`` characters.
    ``words`` names a column that holds the line's words already.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    words = F.col(words) if words else C.words(line_col)
    size = C.byte_length(line_col)
    return [
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes_sum"),
        F.min(size).cast("bigint").alias("bytes_min"),
        F.max(size).cast("bigint").alias("bytes_max"),
        F.count_if(C.is_blank(line_col)).alias("blank_lines"),
        F.coalesce(F.sum(F.size(words)), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum(C.count_shorter(words, small)), F.lit(0)).cast("bigint").alias("small_words"),
    ]


def line_metrics(
    df: DataFrame, line: str = "line", small: int = SMALL_WORD_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Line statistics over all rows (one row), or per ``by`` columns."""
    prepared = with_computed(df.select(*by, C.strip_cr(line).alias("line")), found_words=C.words("line"))
    return prepared.groupBy(*by).agg(*line_metric_columns("line", small, "found_words"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """Each ``msg_id`` once, as its first delivery (earliest ``ingest_time``).

    Redelivered copies normally repeat the message; when a later copy differs (say, its
    body is gone) the first delivery still decides, so a message is never counted twice.
    The pick is partially aggregated before the shuffle, so repeats collapse map-side.
    """
    first = F.min_by(F.struct("event_time", "body"), "ingest_time")
    return df.groupBy("msg_id").agg(first.alias("m")).select("msg_id", "m.event_time", "m.body")


def message_hourly_word_counts(df: DataFrame, size: str = HOUR) -> DataFrame:
    """Occurrences per (hour of event time, word), each message counted once."""
    return hourly_words(distinct_messages(df), size)


def hourly_words(msgs: DataFrame, size: str = HOUR) -> DataFrame:
    """Occurrences per (hour of event time, word) over messages that are distinct already."""
    words = msgs.select(F.window("event_time", size).alias("w"), F.explode(C.words("body")).alias("word"))
    return words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )


def message_hourly_line_metrics(df: DataFrame, size: str = HOUR, small: int = 6) -> DataFrame:
    """Per hour of event time: messages, deleted, blank, body bytes, words, small words."""
    body, words = F.col("body"), F.col("found_words")
    msgs = with_computed(distinct_messages(df), found_words=F.coalesce(C.words(body), F.array().cast("array<string>")))
    size_b = C.byte_length(body)
    return (
        msgs.groupBy(F.window("event_time", size).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(body.isNull()).alias("deleted"),
            F.count_if(F.coalesce(C.is_blank(body), F.lit(False))).alias("blank"),
            F.coalesce(F.sum(size_b), F.lit(0)).cast("bigint").alias("bytes_sum"),
            F.min(size_b).cast("bigint").alias("bytes_min"),
            F.max(size_b).cast("bigint").alias("bytes_max"),
            F.coalesce(F.sum(F.size(words)), F.lit(0)).cast("bigint").alias("words"),
            F.coalesce(F.sum(C.count_shorter(words, small)), F.lit(0)).cast("bigint").alias("small_words"),
        )
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "messages",
            "deleted",
            "blank",
            "bytes_sum",
            "bytes_min",
            "bytes_max",
            "words",
            "small_words",
        )
    )


def word_counts_with_metrics(
    df: DataFrame,
    line: str = "line",
    small: int = SMALL_WORD_LENGTH,
    ts: str | None = None,
    size: str = HOUR,
) -> DataFrame:
    """Word counts and the line statistics in one scan and one shuffle.

    Each line contributes its words plus one carrier row with ``word`` NULL (a real word is
    never NULL) holding that line's own figures, computed before the explode so that word
    rows carry only the word. Grouping by ``word`` (and the window of ``ts`` when given)
    yields one row per word with ``n`` (and ``first_event_time``), and one row with NULL
    ``word`` holding the statistics of all lines: ``lines, bytes_sum, bytes_min,
    bytes_max, blank_lines, words, small_words``. Carrier rows are pre-aggregated map-side
    like the words.
    """
    text = C.strip_cr(line)
    keep = [F.col(ts).alias("t")] if ts else []
    ws = C.words(text)
    per_line = df.select(
        *keep,
        ws.alias("ws"),
        C.byte_length(text).cast("bigint").alias("bytes"),
        C.is_blank(text).cast("bigint").alias("blank"),
    )
    no_long = F.lit(None).cast("bigint")

    def item(word, lines, bytes_, blank, words, small_words):
        return F.struct(
            word.alias("word"), lines.alias("lines"), bytes_.alias("bytes"), blank.alias("blank"),
            words.alias("words"), small_words.alias("small_words"),
        )

    word_items = F.transform("ws", lambda w: item(w, no_long, no_long, no_long, no_long, no_long))
    carrier = item(
        F.lit(None).cast("string"), F.lit(1).cast("bigint"), F.col("bytes"), F.col("blank"),
        F.size("ws").cast("bigint"), C.count_shorter("ws", small).cast("bigint"),
    )
    rows = per_line.select(*(["t"] if ts else []), F.explode(F.concat(word_items, F.array(carrier))).alias("i"))
    rows = rows.select(*(["t"] if ts else []), "i.*")
    is_word = F.col("word").isNotNull()
    keys = [F.when(is_word, F.window("t", size)).alias("w"), "word"] if ts else ["word"]
    aggs = [F.count_if(is_word).alias("n")]
    if ts:
        aggs.append(F.min(F.when(is_word, F.col("t"))).alias("first_event_time"))
    aggs += [
        F.sum("lines").alias("lines"),
        F.sum("bytes").alias("bytes_sum"),
        F.min("bytes").alias("bytes_min"),
        F.max("bytes").alias("bytes_max"),
        F.sum("blank").alias("blank_lines"),
        F.sum("words").alias("words"),
        F.sum("small_words").alias("small_words"),
    ]
    out = rows.groupBy(*keys).agg(*aggs)
    if ts:
        out = out.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "*"
        ).drop("w")
    return out


def observe_line_metrics(df: DataFrame, line: str = "line", small: int = SMALL_WORD_LENGTH):
    """Attach the line statistics to ``df`` as observed metrics: ``(df, observation)``.

    Any action on the returned DataFrame (for example writing word counts derived from it)
    fills ``observation.get`` with ``lines, bytes_sum, bytes_min, bytes_max, blank_lines,
    words, small_words`` in the same pass. Observed metrics are accumulated from task
    results, so a stage that is recomputed after a lost executor may count twice; jobs that
    must be exact under failures use :func:`word_counts_with_metrics` instead.
    """
    from pyspark.sql import Observation

    observation = Observation("line_metrics")
    stripped = df.withColumn(line, C.strip_cr(line))
    return stripped.observe(observation, *line_metric_columns(line, small)), observation


def distinctive_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """Per text, the ``k`` words of greatest weight: frequent in it, rare in other texts.

    A word's weight is its occurrences in the text times the logarithm of how many times more
    texts have words than have this one. Words of all texts are left out.
    """
    checkpoint_root(lines.sparkSession)
    counts = word_counts(lines, by=["text_id"]).checkpoint()
    total = counts.select("text_id").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") < total)
    weighed = counts.join(spread, "word").withColumn("weight", F.col("n") * F.log(F.lit(float(total)) / F.col("texts")))
    order = Window.partitionBy("text_id").orderBy(F.round("weight", 6).desc(), "word")
    ranked = weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("text_id", "rank", "word", "n", "texts", "weight")


def trending_words(hourly: DataFrame, k: int = 10, history: int = 24) -> DataFrame:
    """Per hour, the ``k`` words whose share of all words rose most against the hours before.

    ``hourly`` has ``window_start, word, n``; ``history`` is the number of hours to compare with.
    Within an hour both totals are fixed, so rises are ordered by their exact numerators.
    """
    checkpoint_root(hourly.sparkSession)
    hourly = hourly.select("window_start", "word", "n").checkpoint()
    start = F.unix_seconds("window_start")
    before = Window.partitionBy("word").orderBy(start).rangeBetween(-3600 * history, -3600)
    counts = hourly.withColumn("prior_n", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = hourly.groupBy("window_start").agg(F.sum("n").alias("total"))
    later = F.explode(F.sequence(F.lit(1), F.lit(history))).alias("hours")
    prior = totals.select("window_start", "total", later).groupBy(
        F.timestamp_seconds(start + 3600 * F.col("hours")).alias("window_start")
    ).agg(F.sum("total").alias("prior_total"))
    counts = counts.join(totals, "window_start").join(prior, "window_start", "left")
    n, prior_n, total, prior_total = (F.coalesce(c, F.lit(0)).cast("decimal(18,0)") for c in ("n", "prior_n", "total", "prior_total"))
    prior_total = F.greatest(prior_total, F.lit(1).cast("decimal(18,0)"))
    counts = counts.withColumn("gain", n * prior_total - prior_n * total).where("gain > 0")
    order = Window.partitionBy("window_start").orderBy(F.desc("gain"), "word")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    rise = F.col("gain").cast("double") / (total * prior_total).cast("double")
    return ranked.select("window_start", "rank", "word", "n", "prior_n", rise.alias("rise"))
