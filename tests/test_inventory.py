"""Inventory operators and report jobs on the small report files of ``tests.fixtures``."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators import aggregates as A
from linework.operators import ordered, records
from linework.plans import inventory
from linework.sources.text import read_written_lines
from tests import fixtures as X


def lines_of(df, col="report"):
    return sorted(r[0] for r in df.select(col).collect())


def test_filter_keeps_data_lines_only(spark):
    out = records.filter_id_lines(X.stock_lines(spark, X.INVENTORY))
    assert lines_of(out, "line") == sorted(X.ROWS[k] for k in "abcde")


def test_filter_edge_cases(spark):
    kept = ["123456789", "xxABC1234567", "a_b123456", "row ZQX204518\r"]
    dropped = ["AB123456", "ÄÖÜ123456", "", "TimeStamp,ID,Description,Qty"]
    out = records.filter_id_lines(X.stock_lines(spark, kept + dropped))
    assert lines_of(out, "line") == sorted(["123456789", "xxABC1234567", "a_b123456", "row ZQX204518"])


def test_keyed_record_report_golden(spark, tmp_path):
    out = inventory.keyed_record_report_job(spark, X.stock_lines(spark, X.INVENTORY), str(tmp_path))
    reports = lines_of(out)
    assert "XYZ789456: 2019-03-15T12:34:59|XYZ789456|Wag, O’noggin|34" in reports
    assert len(reports) == 5
    assert sorted(r.line for r in read_written_lines(spark, f"{tmp_path}/report").collect()) == reports


def test_latest_inventory_report_golden(spark, tmp_path):
    out = inventory.latest_inventory_report_job(spark, X.stock_lines(spark, X.INVENTORY), str(tmp_path))
    assert lines_of(out) == ["ABC123456,22", "DEF654321,45", "KLM908070,12", "XYZ789456,34"]


def test_sum_per_item_golden(spark):
    out = A.sum_per_item(records.counted_records(X.stock_lines(spark, X.INVENTORY)))
    got = {r.item_id: (r.total_qty, r.n) for r in out.collect()}
    assert got == {"ABC123456": (45, 2), "DEF654321": (45, 1), "KLM908070": (12, 1), "XYZ789456": (34, 1)}


def test_event_time_report_golden(spark, tmp_path):
    out = inventory.event_time_report_job(spark, X.stock_lines(spark, X.INVENTORY), str(tmp_path))
    assert "DEF654321: 2019-03-15T12:34:57|DEF654321|Lazy Dogs|45 (2019-03-15 12:34:57 +0000 UTC)" in lines_of(out)


MEAN_GOLDEN = [
    "ABC123456: 22.5 (2019-03-15 12:34:56 +0000 UTC)",
    "ABC123456: 55 (2019-05-01 12:34:56 +0000 UTC)",
    "DEF654321: 45 (2019-03-15 12:34:57 +0000 UTC)",
]


@pytest.mark.parametrize("lines", [X.ORDERED, X.SHUFFLED], ids=["ordered", "shuffled"])
def test_monthly_mean_report_golden(spark, tmp_path, lines):
    out = inventory.monthly_mean_report_job(spark, X.stock_lines(spark, lines), str(tmp_path))
    assert lines_of(out) == MEAN_GOLDEN


@pytest.mark.parametrize("lines", [X.ORDERED, X.SHUFFLED], ids=["ordered", "shuffled"])
def test_pairwise_mean_report_golden(spark, tmp_path, lines):
    out = inventory.pairwise_mean_report_job(spark, X.stock_lines(spark, lines), str(tmp_path))
    assert lines_of(out) == MEAN_GOLDEN


def test_csv_edge_cases(spark):
    lines = ['t,A,"a ""q"" b",1', "t,A,,1", 't,A,"",1', "t,A,d,1,extra", 't,A,a"b,1', 't,A,"ab,1', 't,A,"a"b,1', "one"]
    df = X.stock_lines(spark, lines).transform(records.csv_records)
    got = {r.line_seq: r.fields for r in df.collect()}
    assert got == {0: ["t", "A", 'a "q" b', "1"], 1: ["t", "A", "", "1"], 2: ["t", "A", "", "1"],
                   3: ["t", "A", "d", "1", "extra"], 7: ["one"]}


def test_quantity_edge_cases(spark):
    good = {"+5": 5, "-7": -7, "007": 7, "3000000000": 3000000000, "-9223372036854775808": -(2**63)}
    bad = ["", " 5", "5 ", "1.5", "1e3", "N/A", "9223372036854775808"]
    df = spark.createDataFrame([(q,) for q in [*good, *bad]], "q string")
    got = {r.q: r.v for r in df.select("q", C.parse_int64("q").alias("v")).collect()}
    assert {k: got[k] for k in good} == good
    assert all(got[k] is None for k in bad)


def test_event_time_edge_cases(spark):
    utc = dt.timezone.utc
    good = {
        "2019-03-15T12:34:56.789999": dt.datetime(2019, 3, 15, 12, 34, 56, 789000, utc),
        "2019-03-15T2:34:56": dt.datetime(2019, 3, 15, 2, 34, 56, 0, utc),
        "2019-03-15T12:34:56,5": dt.datetime(2019, 3, 15, 12, 34, 56, 500000, utc),
        "1969-12-31T23:59:59": dt.datetime(1969, 12, 31, 23, 59, 59, 0, utc),
    }
    bad = ["2019-03-15T12:34:56Z", "2019-03-15 12:34:56", "2019-03-15", "2019-02-30T01:00:00",
           "2019-03-15T24:00:00", "2019-03-15T12:34:60", "n/a", "", " 2019-03-15T12:34:56"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string")
    got = {r.t: r.ms for r in df.select("t", F.unix_millis(C.parse_event_time("t")).alias("ms")).collect()}
    assert {k: got[k] for k in good} == {k: int(v.timestamp() * 1000) for k, v in good.items()}
    assert all(got[k] is None for k in bad)


def test_thirty_day_windows(spark):
    rows = ["2019-04-13T23:59:59.999,AAA000001,x,1", "2019-04-14T00:00:00,AAA000001,x,1",
            "1969-12-31T23:59:59,AAA000001,x,1"]
    df = records.timed_counts(X.stock_lines(spark, rows))
    starts = sorted(r.window_start.astimezone(dt.timezone.utc).date().isoformat() for r in df.collect())
    assert starts == ["1969-12-02", "2019-03-15", "2019-04-14"]


def test_latest_by_arrival_and_event_time_differ_on_shuffled(spark):
    lines = X.stock_lines(spark, X.SHUFFLED)
    arrival = {r.item_id: r.qty for r in A.latest_by_arrival(records.counted_records(lines)).collect()}
    event = {r.item_id: r.qty for r in A.latest_by_event_time(records.timed_counts(lines, None)).collect()}
    assert arrival["ABC123456"] == 22 and event["ABC123456"] == 60


@pytest.mark.parametrize("lines,expected", [(X.ORDERED, 48.125), (X.SHUFFLED, 35.125)], ids=["ordered", "shuffled"])
def test_pairwise_versus_true_mean_without_windows(spark, lines, expected):
    df = records.timed_counts(X.stock_lines(spark, lines), None, as_float=True).filter(F.col("item_id") == "ABC123456")
    pairwise = ordered.pairwise_mean(df, ["item_id"]).first().pairwise_mean
    mean = df.agg(F.avg("qty")).first()[0]
    assert pairwise == expected and mean == 38.75


def _sequential_pairwise(rows):
    out = {}
    for key, _, v in sorted(rows, key=lambda r: r[1]):
        v = np.float32(v)
        out[key] = v if key not in out else np.float32(np.float32(out[key] + v) / np.float32(2))
    return out


@pytest.mark.parametrize("span,fan_in,levels", [(7, 3, 2), (64, 4, 1), (4096, 1024, 0)])
def test_pairwise_mean_equals_sequential_fold(spark, span, fan_in, levels):
    rng = np.random.default_rng(7)
    seqs = rng.choice(200_000, size=4000, replace=False)
    keys = rng.choice(["HOT", "HOT", "HOT", "A", "B", "C"], size=4000)
    vals = [int(x) for x in rng.choice([-3, 0, 1, 17, 250, 10**9, 2**53], size=4000)]
    rows = [(str(k), int(s), v) for k, s, v in zip(keys, seqs, vals)]
    df = spark.createDataFrame(rows, "item_id string, line_seq long, qty long")
    got = {r.item_id: np.float32(r.pairwise_mean) for r in
           ordered.pairwise_mean(df, ["item_id"], chunk_span=span, fan_in=fan_in, levels=levels).collect()}
    assert got == _sequential_pairwise(rows)


def test_combine_per_key_equals_sequential_fold(spark):
    rng = np.random.default_rng(3)
    rows = [(str(k), int(s), int(v)) for k, s, v in zip(
        rng.choice(["HOT", "HOT", "A", "B"], 3000), rng.choice(100_000, 3000, replace=False), rng.integers(-50, 50, 3000))]
    df = spark.createDataFrame(rows, "item_id string, line_seq long, qty long")
    last, total, diff = {}, {}, {}
    for k, _, v in sorted(rows, key=lambda r: r[1]):
        last[k] = v
        total[k] = total.get(k, 0) + v
        diff[k] = v if k not in diff else diff[k] - v
    run = lambda f, **how: {r.item_id: r.value for r in ordered.combine_per_key(
        df, f, chunk_span=50, fan_in=4, levels=2, **how).collect()}
    assert run(ordered.keep_second, associative=True) == last
    assert run(lambda a, b: a + b, associative=True) == total
    assert run(lambda a, b: a - b) == diff


@pytest.mark.parametrize("order", [1, -1])
def test_sums_and_means_are_exact(spark, order):
    big = 9 * 10**18
    rows = [("a", v) for v in [big, big, -big, 5][::order]] + [("b", v) for v in [big, 1, -big][::order]]
    df = spark.createDataFrame(rows, "item_id string, qty long").coalesce(1)
    df = df.withColumns({c: F.lit(None).cast("timestamp") for c in ("window_start", "window_end")})
    assert {r.item_id: r.total_qty for r in A.sum_per_item(df).collect()} == {"a": big + 5, "b": 1}
    assert {r.item_id: r.mean_qty for r in A.windowed_mean(df).collect()}["b"] == 1 / 3
    with pytest.raises(Exception, match="outside the 64-bit range"):
        A.sum_per_item(df.where("qty > 1").unionByName(df)).collect()


def test_results_do_not_depend_on_partitioning(spark):
    lines = X.stock_lines(spark, X.SHUFFLED * 3)
    base = sorted(map(tuple, A.windowed_mean(records.timed_counts(lines)).collect()))
    again = sorted(map(tuple, A.windowed_mean(records.timed_counts(lines.repartition(5).orderBy(F.rand(1)))).collect()))
    assert base == again


def test_float32_text(spark):
    values = [22.5, 45.0, 38.75, 48.125, 1e-4, 9.99e-5, 1234567.0, 999999.0, 0.1, 16777217.0, 1e6, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(C.float32_text("v").alias("t")).collect()]
    assert got == ["22.5", "45", "38.75", "48.125", "0.0001", "9.99e-05", "1.234567e+06", "999999", "0.1",
                   "1.6777216e+07", "1e+06", "-2.5"]


@pytest.mark.parametrize("name", ["pairwise", "latest_by_arrival", "latest_by_event_time", "combine"])
def test_order_dependent_results_ignore_storage_order(spark, name):
    rng = np.random.default_rng(21)
    rows = [(f"2024-01-{1 + int(d):02d}T10:00:00,{k},x,{int(q)}", int(s)) for d, k, q, s in zip(
        rng.integers(0, 28, 3000), rng.choice(["HOT000001", "HOT000001", "ABC000002", "DEF000003"], 3000),
        rng.integers(-5, 500, 3000), rng.choice(10**6, 3000, replace=False))]
    lines = spark.createDataFrame([(s, 1, i, line) for i, (line, s) in enumerate(rows)],
                                  "line_seq bigint, file_id bigint, line_no int, line string")
    shuffled = lines.repartition(7).orderBy(F.rand(3)).repartition(5)

    def run(df):
        if name == "pairwise":
            out = ordered.pairwise_mean(records.timed_counts(df, as_float=True), ["item_id", "window_start"],
                                        chunk_span=5000, fan_in=8, levels=2)
        elif name == "latest_by_arrival":
            out = A.latest_by_arrival(records.counted_records(df))
        elif name == "latest_by_event_time":
            out = A.latest_by_event_time(records.timed_counts(df, None))
        else:
            out = ordered.combine_per_key(records.counted_records(df).select("item_id", "line_seq", "qty"),
                                          chunk_span=5000, fan_in=8, levels=2)
        return sorted(map(tuple, out.collect()))

    assert run(lines) == run(shuffled)


def test_pairwise_mean_is_exact_and_bounded_where_runs_never_meet(spark):
    random = np.random.default_rng(3)
    series = {
        "alternating": [100, 101] * 900,
        "zeros": [0] * 700 + [5, 0, 0] * 300,
        "cancelling": [2**62, -(2**61), 3, -(2**62), 2**61, 1] * 250,
        "random": random.integers(-(2**63), 2**63 - 1, 1500).tolist(),
        "small": random.integers(-3, 4, 1500).tolist(),
        "short": [7, -7, 7],
    }
    rows = [(name, i, v) for name, values in series.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "item_id string, line_seq long, qty long")
    for span in (5, 64, 500):
        got = {r.item_id: r for r in ordered.pairwise_mean(df, ["item_id"], chunk_span=span, fan_in=8, levels=2).collect()}
        for name, values in series.items():
            state = np.float32(values[0])
            for v in values[1:]:
                state = np.float32(state + np.float32(v)) / np.float32(2)
            assert (got[name].pairwise_mean, got[name].n) == (float(state), len(values)), (name, span)
    chunks = ordered._leaf_chunks(df, ["item_id"], "line_seq", "qty", 2000, None)
    assert chunks.agg(F.max(F.size("e.vals"))).first()[0] < 400
