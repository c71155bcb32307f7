"""Silent sites, expected files, bursts and level shifts, on small made-up inputs and in parts."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linework.operators import deliveries, levels, stock
from linework.plans import duckdb_sql as SQL
from linework.sources import tables
from linework.streaming import jobs, sinks
from tests.conftest import assert_same_rows, data_dir, duck

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def files_at(spark, hours: dict[str | None, list[float]]):
    rows = [(10 * k + i, "p", site, START + timedelta(hours=h), None) for k, (site, at) in enumerate(hours.items()) for i, h in enumerate(at)]
    return spark.createDataFrame(rows, tables.REPORT_FILES)


def hour(t: datetime | None) -> float | None:
    return None if t is None else (t.astimezone(timezone.utc) - START).total_seconds() / 3600


def test_a_silence_is_reported_before_it_ends_and_whatever_the_order(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    run = lambda: sorted((r.site or "", hour(r.last_file_at), hour(r.resumed_at)) for r in jobs.stream_silent_sites(spark, folder, out, checkpoint).collect())
    add = lambda n, hours: files_at(spark, hours).write.parquet(f"{folder}/report_files-{n}.parquet")
    add(1, {"a": [0, 48, 100], "b": [0], None: [90]})
    assert run() == [("a", 48, 100), ("b", 0, None)]  # exactly 48 hours are no silence
    alerts = sinks.read_appended(spark, f"{out}_alerts", deliveries.silences(files_at(spark, {}).selectExpr("site", "received_at first_file_at", "received_at last_file_at"), "1 hour").schema)
    assert [(r.site, hour(r.alert_at)) for r in alerts.collect()] == [("b", 48)]
    add(2, {"b": [40, 130], "a": [90]})  # late files fill one gap and shorten another
    assert run() == [("b", 40, 130)]


def test_a_silence_begins_a_moment_after_the_limit(spark):
    moment = 1 / 3_600_000_000
    spells = deliveries.busy_spells(files_at(spark, {"a": [0, 48], "b": [0, 48 + moment]}), "48 hours")
    assert [(r.site, r.resumed_at is None) for r in deliveries.silences(spells, "48 hours").collect()] == [("b", False)]


def test_streams_of_deliveries_in_parts_equal_one_pass(spark, tmp_path):
    source, folder = data_dir("sf0.01"), str(tmp_path / "in")
    for part in (2, 0, 1):
        for name, key in (("report_files", "file_id"), ("file_manifests", "manifest_id")):
            rows = spark.read.parquet(f"{source}/{name}.parquet").where(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == part)
            rows.coalesce(1).write.parquet(f"{folder}/{name}-{part}.parquet")
        for job, name in ((jobs.stream_silent_sites, "silent"), (jobs.stream_expected_files, "expected")):
            found = job(spark, folder, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"), max_files_per_trigger=1)
            if part == 1:
                assert_same_rows(found, duck(source, SQL.SILENT_SITES if name == "silent" else SQL.EXPECTED_FILES))


def test_an_overdue_file_is_reported_before_it_arrives(spark, tmp_path):
    folder, out, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    sent = [(1, 0, START, 5, None), (2, 7, START + timedelta(hours=2), 5, None), (3, 8, START, 5, None)]
    spark.createDataFrame(sent, tables.FILE_MANIFESTS).write.parquet(f"{folder}/file_manifests-1.parquet")
    files_at(spark, {}).write.parquet(f"{folder}/report_files-0.parquet")
    run = lambda: {r.file_id: r.status for r in jobs.stream_expected_files(spark, folder, out, checkpoint).collect()}
    assert run() == {0: "overdue", 7: "awaited", 8: "overdue"}
    files_at(spark, {"a": [1.5, 1]}).write.parquet(f"{folder}/report_files-1.parquet")
    assert run() == {0: "late", 1: "unannounced", 7: "awaited", 8: "overdue"}


def test_a_burst_ends_at_exactly_the_gap(spark):
    lines = spark.createDataFrame([(1, 0, 0, "x"), (2, 0, 1, ""), (3, 2, 0, "y")], tables.STOCK_LINES)
    found = deliveries.delivery_bursts(files_at(spark, {"a": [0, 5.99, 11.99], None: [3]}), lines)
    rows = sorted((r.site or "", hour(r.burst_start), hour(r.burst_end), r.files, r.lines) for r in found.collect())
    assert rows == [("", 3, 3, 1, 0), ("a", 0, 5.99, 2, 2), ("a", 11.99, 11.99, 1, 1)]


def cheapest_cuts(values: list[int]) -> list[tuple[int, int, int]]:
    steps = sorted(abs(b - a) for a, b in zip(values, values[1:]))
    price, options = 5 * max(1, steps[(len(steps) - 1) // 2]), []
    for n in range(len(values) // 5):
        for cuts in combinations(range(5, len(values) - 4), n):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
            if min(map(len, parts)) >= 5:
                medians = [sorted(p)[(len(p) - 1) // 2] for p in parts]
                options.append((sum(abs(v - m) for p, m in zip(parts, medians) for v in p) + n * price, n, cuts, medians))
    _, _, cuts, medians = min(options)
    return list(zip(cuts, medians, medians[1:]))


def test_shifts_are_the_cheapest_cuts():
    r = random.Random(3)
    for _ in range(300):
        values = [r.choice([0, 10, 40]) + r.randint(0, 6) for _ in range(r.randint(1, 4)) for _ in range(1)]
        values = [v + r.choice([0, 0, 1, -3]) for v in values for _ in range(r.randint(3, 8))][:24]
        assert levels.find_shifts(values) == (cheapest_cuts(values) if len(values) >= 10 else [])


def test_level_shift_of_a_site_and_item(spark):
    rows = [(site, "ABC123456", START + timedelta(days=d, hours=h), 10 * d + h, 500 if h == 1 else 20 if d < 8 else 90) for site in ("a", None) for d in range(16) for h in (1, 5)]
    counts = spark.createDataFrame(rows, "site string, item_id string, event_time timestamp, line_seq long, qty long")
    found = {tuple(r) for r in levels.level_shifts(counts).collect()}
    assert found == {(site, "ABC123456", date(2024, 1, 9), 20, 90) for site in ("a", None)}
    assert levels.level_shifts(counts.limit(0)).count() == 0


@pytest.mark.parametrize("report", [stock.stock_movements, lambda sited, **tasks: stock.reorder_list(sited, "2024-02-20", **tasks), stock.stockout_periods])
def test_counts_can_be_dealt_to_any_number_of_tasks(spark, report):
    rows = [(k, "ab"[k % 2], f"item {k % 3}", datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=7 * k), k * k % 5) for k in range(200)]
    sited = spark.createDataFrame(rows, "line_seq long, site string, item_id string, event_time timestamp, qty long")
    dealt = report(sited, tasks=5)
    assert sorted(dealt.collect(), key=str) == sorted(report(sited).collect(), key=str) != []
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().toString()
