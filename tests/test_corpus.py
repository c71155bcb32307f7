"""Word counts, line statistics and user-function hooks on a small text built here."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators import user_functions as U
from linework.operators import words as W
from linework.plans import corpus
from tests import fixtures as X

EXPECTED_COUNTS = Counter({"l": 2, "see": 2, "We'l": 1, "we'l": 1, "Don't": 1, "don't": 1, "O": 1, "Neil": 1,
                           "Newt": 1, "s": 1, "caf": 1, "extraordinary": 1, "x": 1, "y": 1})


def test_word_counts(spark):
    got = {r.word: r.n for r in W.word_counts(X.text_lines(spark, X.TEXT)).collect()}
    assert got == dict(EXPECTED_COUNTS)
    assert sum(got.values()) == 16


def test_tokenize_positions(spark):
    rows = W.tokenize_words(X.text_lines(spark, X.TEXT), keep=("line_no",)).collect()
    first = [r.word for r in sorted(rows, key=lambda r: (r.line_no, r.pos)) if r.line_no == 0]
    assert first == ["We'l", "l", "see", "we'l", "l", "see"]


def test_line_metrics(spark):
    for small in (6, 9):
        row = W.line_metrics(X.text_lines(spark, X.TEXT), small=small).first()
        assert (row.lines, row.bytes_sum, row.bytes_min, row.bytes_max) == (5, 72, 0, 32)
        assert (row.blank_lines, row.words, row.small_words) == (2, 16, 15)


def test_blank_lines_follow_unicode_white_space(spark):
    lines = ["", " ", "\t\u000b\u000c", "  　", "\u0085", "​", "\u0001", "x"]
    df = X.text_lines(spark, lines).select(F.count_if(C.is_blank("line")).alias("n"))
    assert df.first().n == 5


def test_one_scan_counts_with_metrics_match_separate_jobs(spark):
    lines = X.text_lines(spark, X.TEXT * 3)
    combined = W.word_counts_with_metrics(lines, small=9)
    counts = {r.word: r.n for r in combined.filter(F.col("word").isNotNull()).collect()}
    metrics = combined.filter(F.col("word").isNull()).first()
    assert counts == {w: 3 * n for w, n in EXPECTED_COUNTS.items()}
    assert (metrics.lines, metrics.bytes_sum, metrics.blank_lines, metrics.words, metrics.small_words) == (15, 216, 6, 48, 45)


def test_word_count_report_job(spark, tmp_path):
    counts, metrics = corpus.word_count_report_job(spark, X.text_lines(spark, X.TEXT), str(tmp_path))
    assert sorted(r.report for r in counts.collect())[:3] == ["Don't: 1", "Neil: 1", "Newt: 1"]
    assert metrics.first().small_words == 15
    written = spark.read.text(f"{tmp_path}/report").count()
    assert written == len(EXPECTED_COUNTS)


def test_jitter_is_keyed_and_in_range(spark):
    df = W.jitter_event_time(X.text_lines(spark, X.TEXT * 2))
    ms = [r[0] for r in df.select(F.unix_millis("event_time")).collect()]
    assert all(W.JITTER_BASE_MS <= m < W.JITTER_BASE_MS + W.JITTER_SPAN_MS for m in ms)
    again = [r[0] for r in W.jitter_event_time(X.text_lines(spark, X.TEXT * 2)).select(F.unix_millis("event_time")).collect()]
    assert ms == again


def test_hourly_report_line_format(spark, tmp_path):
    counts, metrics = corpus.hourly_word_count_report_job(spark, X.text_lines(spark, X.TEXT), str(tmp_path))
    row = counts.orderBy("window_start", "word").first()
    start = int(row.window_start.timestamp() * 1000)
    assert f"@[{start}:{start + 3_600_000}) " in row.report
    assert row.report.endswith(f" {row.word}: {row.n}")
    assert metrics.first().small_words == 15


def test_configured_batch_function_matches_jvm_words(spark):
    lines = X.text_lines(spark, X.TEXT + ["trailing\r", "o’er 'tis O'Dell"])
    out = U.map_batches(lines.repartition(3), U.WordFlagger(9), U.WordFlagger.schema)
    jvm = lines.select("line_no", W.C.words(W.C.strip_cr("line")).alias("w"))
    expected = {r.line_no: r.w for r in jvm.collect()}
    got = {r.line_no: (r.words, r.small_words) for r in out.collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert got[0][1] == 6 and got[6][0] == ["o", "er", "tis", "O", "Dell"]


def test_flat_map_and_map_rows(spark):
    from linework.operators import records

    recs = records.keyed_records(X.stock_lines(spark, X.INVENTORY))
    fields = U.flat_map(recs).collect()
    assert len(fields) == 20 and {r.pos for r in fields} == {0, 1, 2, 3}
    rendered = {r.value for r in U.map_rows(recs).collect()}
    assert "XYZ789456: 2019-03-15T12:34:59|XYZ789456|Wag, O’noggin|34" in rendered
    upper = U.map_rows(recs, lambda: F.upper("item_id")).collect()
    assert len(upper) == 5


def test_hourly_report_counts_match_hourly_word_counts(spark, tmp_path):
    lines = spark.createDataFrame(
        [(t, i, X.TEXT[(t + i) % len(X.TEXT)]) for t in range(3) for i in range(40)],
        "text_id bigint, line_no int, line string",
    )
    counts, metrics = corpus.hourly_word_count_report_job(spark, lines, str(tmp_path))
    direct = W.hourly_word_counts(W.jitter_event_time(lines))
    cols = ["window_start", "window_end", "word", "n", "first_event_time"]
    assert sorted(map(tuple, counts.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))
    expected = W.line_metrics(lines, small=6).first()
    assert metrics.first().asDict() == expected.asDict()


def test_observed_metrics_ride_along_with_word_count(spark):
    observed, metrics = W.observe_line_metrics(X.text_lines(spark, X.TEXT), small=6)
    counts = {r.word: r.n for r in W.word_counts(observed).collect()}
    assert counts == dict(EXPECTED_COUNTS)
    got = metrics.get
    assert (got["lines"], got["bytes_sum"], got["blank_lines"], got["words"], got["small_words"]) == (5, 72, 2, 16, 15)


def test_messages_count_once_as_first_delivery(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1, 10, 15, tzinfo=dt.timezone.utc)
    later = t + dt.timedelta(hours=2)
    # Made-up feed: a repeat, a late redelivery with its body gone, a deleted message.
    rows = [
        (1, t, t, "ch-a", "u1", "hello hello world"),
        (1, t, t, "ch-a", "u1", "hello hello world"),
        (1, t, later, "ch-a", "u1", None),
        (2, t, t, None, "u2", None),
        (3, t + dt.timedelta(hours=1), later, "ch-b", "u3", " 　"),
    ]
    feed = spark.createDataFrame(rows, "msg_id bigint, event_time timestamp, ingest_time timestamp, "
                                       "channel string, sender string, body string")
    words = {r.word: r.n for r in W.message_hourly_word_counts(feed).collect()}
    assert words == {"hello": 2, "world": 1}
    metrics = {r.window_start.hour: r for r in W.message_hourly_line_metrics(feed).collect()}
    assert (metrics[10].messages, metrics[10].deleted, metrics[10].words, metrics[10].small_words) == (2, 1, 3, 3)
    assert (metrics[11].messages, metrics[11].blank, metrics[11].bytes_sum) == (1, 1, 4)
