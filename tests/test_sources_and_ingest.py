"""Text scan and sink round trips, validation with quarantine, incremental ingest, upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from linework.operators import ingest as V
from linework.plans import corpus, ingest
from linework.session import open_writers
from linework.sources import tables, text
from linework.sources.text import read_text_lines, read_written_lines, write_text_lines
from tests import fixtures as X
from tests.conftest import data_dir


def _write(path, lines, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for line in lines:
            fh.write(line + newline)


def test_text_scan_numbers_lines_per_file(spark, tmp_path):
    root = str(tmp_path)
    _write(f"{root}/in/a/one.csv", X.INVENTORY)
    _write(f"{root}/in/b/two.csv", X.SHUFFLED, newline="\r\n")
    _write(f"{root}/in/b/empty.csv", [])
    _write(f"{root}/in/b/mid.csv", ["x\ry", "", "z"])
    got = read_text_lines(spark, f"{root}/in/*/*.csv", root=root).collect()
    by_file = {}
    for r in got:
        by_file.setdefault(r.path, {})[r.line_no] = r.line
    assert by_file["in/a/one.csv"] == dict(enumerate(X.INVENTORY))
    assert by_file["in/b/two.csv"] == dict(enumerate(X.SHUFFLED))
    assert by_file["in/b/mid.csv"] == {0: "x\ry", 1: "", 2: "z"}
    assert "in/b/empty.csv" not in by_file


def test_text_scan_many_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    _write(f"{tmp_path}/big.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, f"{tmp_path}/big.txt").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == list(enumerate(lines))


def test_text_scan_glob_without_match_raises(spark, tmp_path):
    with pytest.raises(Exception):
        read_text_lines(spark, f"{tmp_path}/nothing/*.csv").collect()


@pytest.mark.parametrize("single", [False, True])
def test_text_sink_round_trip(spark, tmp_path, single):
    values = X.INVENTORY + ['quote "x", comma', "ünïcödé ’", ""] * 3
    df = spark.createDataFrame([(v,) for v in values], "line string").repartition(4)
    out = f"{tmp_path}/sink"
    write_text_lines(df, out, single_file=single)
    write_text_lines(df, out, single_file=single)  # replaces, does not add
    assert sorted(r.line for r in read_written_lines(spark, out).collect()) == sorted(values)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert (len(parts) == 1) if single else (len(parts) >= 1)


def _odd_lines(spark):
    # Made-up malformed report lines, one per rejection reason.
    bad = ["2019-03-15T12:34:56,AAA000001,\"open,1", "2019-03-15T12:34:56,AAA000001,x",
           "n/a,AAA000001,x,5", "2019-03-15T12:34:56,AAA000001,x,1.5"]
    return X.stock_lines(spark, X.INVENTORY + bad)


def test_every_data_line_is_typed_or_rejected_once(spark):
    files = spark.createDataFrame([(1, None)], "file_id bigint, received_at timestamp")
    validated = V.validate_lines(_odd_lines(spark))
    typed = V.typed_rows(validated, files)
    rejects = V.rejected_rows(validated)
    assert typed.count() == 5
    assert sorted(r.reason for r in rejects.collect()) == ["bad_qty", "bad_time", "malformed_csv", "short_record"]
    assert typed.select("line_seq").intersect(rejects.select("line_seq")).count() == 0


def test_stock_ingest_job_counts_and_tables(spark, tmp_path):
    files = spark.createDataFrame([(1, None)], "file_id bigint, received_at timestamp")
    counts = ingest.stock_ingest_job(spark, _odd_lines(spark), files, str(tmp_path))
    assert counts == {"typed": 5, "quarantine": 4}
    assert ingest.read_typed(spark, str(tmp_path)).count() == 5
    assert ingest.read_quarantine(spark, str(tmp_path)).count() == 4


def test_incremental_ingest_survives_stop_and_repeat(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines, files = tables.stock_lines(spark, folder), tables.report_files(spark, folder)
    state = str(tmp_path / "state")
    cutoffs = ingest.run_cutoffs(files, 3)
    ingest.incremental_ingest_run(spark, lines, files, state, cutoffs[0])
    ingest.incremental_ingest_run(spark, lines, files, state, cutoffs[1], stop_before_commit=True)
    ingest.incremental_ingest_run(spark, lines, files, state, cutoffs[1])
    ingest.incremental_ingest_run(spark, lines, files, state, cutoffs[2])
    ingest.incremental_ingest_run(spark, lines, files, state, cutoffs[2])
    typed = ingest.read_incremental(spark, state)
    oneshot = V.typed_rows(V.validate_lines(lines), files)
    assert typed.count() == oneshot.count()
    assert typed.exceptAll(oneshot).count() == 0
    quarantine = ingest.read_incremental(spark, state, "quarantine")
    rejected = V.rejected_rows(V.validate_lines(lines))
    assert quarantine.exceptAll(rejected).count() == 0 and rejected.exceptAll(quarantine).count() == 0


def test_a_half_written_run_log_does_not_count(spark, tmp_path):
    folder, state = data_dir("sf0.001"), str(tmp_path)
    lines, files = tables.stock_lines(spark, folder), tables.report_files(spark, folder)
    cutoff = ingest.run_cutoffs(files, 1)[0]
    ingest.incremental_ingest_run(spark, lines, files, state, cutoff)
    (tmp_path / "log/run=0/_SUCCESS").rename(tmp_path / "log/run=0/_HELD")
    assert ingest.read_incremental(spark, state).count() == 0
    ingest.incremental_ingest_run(spark, lines, files, state, cutoff)
    assert ingest.read_incremental(spark, state).count() == V.typed_rows(V.validate_lines(lines), files).count()


def test_a_scan_that_matches_nothing_raises(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\n")
    with pytest.raises(FileNotFoundError):
        read_text_lines(spark, str(tmp_path), name_pattern="*.csv")


def test_jobs_accept_empty_tables(spark, tmp_path):
    for name, schema in tables.SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (ingest.stock_ingest, ingest.incremental_file_ingest, ingest.current_stock_upsert, corpus.word_count_report):
        assert job(spark, str(tmp_path)).count() == 0
    _, metrics = corpus.word_count_report_job(spark, tables.text_lines(spark, str(tmp_path)), f"{tmp_path}/out")
    assert [(r.lines, r.words, r.bytes_min) for r in metrics.collect()] == [(0, 0, None)]


def test_current_stock_upsert_equals_latest_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.001")
    lines, files = tables.stock_lines(spark, folder), tables.report_files(spark, folder)
    typed = V.typed_rows(V.validate_lines(lines), files).cache()
    state = str(tmp_path / "current")
    ids = [r.file_id for r in files.orderBy("received_at", "file_id").collect()]
    for batch in (ids[: len(ids) // 2], ids[len(ids) // 2 :], ids[len(ids) // 2 :]):
        ingest.upsert_current_stock(spark, typed, files, state, batch)
    current = ingest.read_current_stock(spark, state)
    assert ingest.current_stock_matches_latest(spark, current, typed)
    before = sorted(map(tuple, current.collect()))
    ingest.upsert_current_stock(spark, typed, files, state, ids)
    assert sorted(map(tuple, ingest.read_current_stock(spark, state).collect())) == before


def test_reject_reason_counts_sum_to_rejects(spark):
    folder = data_dir("sf0.001")
    counts = ingest.reject_reason_counts(spark, folder)
    assert counts.agg(F.sum("n")).first()[0] == ingest.reject_lines(spark, folder).count()


def test_cli_mean_report_from_report_files(spark, tmp_path):
    from linework.plans import cli

    _write(f"{tmp_path}/in/a.csv", X.HEADER + [X.ROWS[k] for k in "fb"])
    _write(f"{tmp_path}/in/b.csv", X.HEADER + [X.ROWS[k] for k in "age"])
    cli.main(["monthly-mean-report", "--input", f"{tmp_path}/in/*.csv", "--output", f"{tmp_path}/out",
              "--window", "30 days", "--single-file"])
    lines = sorted(r.line for r in read_written_lines(spark, f"{tmp_path}/out/report").collect())
    assert lines == [
        "ABC123456: 22.5 (2019-03-15 12:34:56 +0000 UTC)",
        "ABC123456: 55 (2019-05-01 12:34:56 +0000 UTC)",
        "DEF654321: 45 (2019-03-15 12:34:57 +0000 UTC)",
    ]
    cli.main(["latest-report", "--input", f"{tmp_path}/in/*.csv", "--output", f"{tmp_path}/latest"])
    latest = {r.line for r in read_written_lines(spark, f"{tmp_path}/latest/report").collect()}
    assert latest == {"ABC123456,22", "DEF654321,45"}  # b.csv follows a.csv; e arrives last


def test_cli_hourly_words_honour_window_base_time_and_single_file(spark, tmp_path):
    from linework.plans import cli

    _write(f"{tmp_path}/in/a.txt", [f"line {word}" for word in ("one", "two", "three") for _ in range(20)])
    cli.main(["hourly-word-count-report", "--input", f"{tmp_path}/in/*.txt", "--output", f"{tmp_path}/out", "--single-file",
              "--window", "15 minutes", "--base-time", "2021-05-06T10:30:00", "--span-minutes", "30"])
    lines = [r.line for r in read_written_lines(spark, f"{tmp_path}/out/report").collect()]
    half_past = 1_620_297_000_000
    assert {int(line[line.index("[") + 1 : line.index("[") + 14]) for line in lines} == {half_past, half_past + 900_000}
    assert sum(int(line.rsplit(": ", 1)[1]) for line in lines) == 120
    assert len(list((tmp_path / "out/report").glob("part-*"))) == 1


def test_upsert_reads_only_the_range_of_its_files(spark, tmp_path):
    typed = spark.range(100).selectExpr("concat('I', id % 7) item_id", "id qty", "timestamp_millis(id) event_time", "id line_seq", "id file_id")
    for batch in ([3, 5], [], [99]):
        ingest.upsert_current_stock(spark, typed, None, str(tmp_path), batch)
    assert {(r.item_id, r.qty) for r in ingest.read_current_stock(spark, str(tmp_path)).collect()} == {("I3", 3), ("I5", 5), ("I1", 99)}


def test_text_scan_any_depth_by_name_pattern(spark, tmp_path):
    _write(f"{tmp_path}/a/b/c/deep.csv", ["1", "2"])
    _write(f"{tmp_path}/top.csv", ["3"])
    _write(f"{tmp_path}/skip.txt", ["4"])
    got = read_text_lines(spark, str(tmp_path), root=str(tmp_path), name_pattern="*.csv").collect()
    assert sorted((r.path, r.line_no, r.line) for r in got) == [("a/b/c/deep.csv", 0, "1"), ("a/b/c/deep.csv", 1, "2"), ("top.csv", 0, "3")]


def test_text_scan_does_not_depend_on_how_splits_are_planned(spark, tmp_path):
    want = []
    for name, n in (("a.csv", 20_000), ("b.csv", 3)):
        _write(f"{tmp_path}/{name}", [f"line {i}" for i in range(n)])
        want += [(name, i, f"line {i}") for i in range(n)]
    setting = "spark.sql.files.minPartitionNum"
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set(setting, "4")
    try:
        lines = read_text_lines(spark, str(tmp_path), root=str(tmp_path), name_pattern="*.csv")
        spark.conf.set(setting, "7")  # as when more cores join
        assert sorted((r.path, r.line_no, r.line) for r in lines.collect()) == sorted(want)
    finally:
        spark.conf.unset(setting)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_writers_stay_open_for_one_write_only(spark):
    option = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(option)
    with pytest.raises(KeyError), open_writers(spark, 2):
        assert spark.conf.get(option) == "2"
        raise KeyError
    assert spark.conf.get(option) == before


def test_scanned_file_names_are_not_collected(spark, tmp_path, monkeypatch):
    _write(f"{tmp_path}/a/empty.csv", [])
    monkeypatch.delattr(type(spark.range(1)), "inputFiles")
    assert read_text_lines(spark, str(tmp_path), name_pattern="*.csv").count() == 0
    with pytest.raises(FileNotFoundError):
        read_text_lines(spark, str(tmp_path), name_pattern="*.txt")


@pytest.mark.parametrize("pattern", ["*.csv", None])
def test_many_files_are_scanned_in_groups(spark, tmp_path, monkeypatch, pattern):
    monkeypatch.setattr(text, "FILES_PER_SCAN", 3, raising=False)
    names = [f"in/{site}/{day}/{n}.csv" for site in ("a", "b[1] {x}*") for day in ("1", "2") for n in range(2)] + ["in/top.csv"]
    for name in [*names, "in/_hidden/1/no.csv", "in/.b/1/no.csv"]:
        _write(f"{tmp_path}/{name}", [name, "end"])
    scans, scan = [], DataFrameReader.text

    def counted(reader, *args, **options):
        found = scan(reader, *args, **options)
        scans.append(len(found.inputFiles()))
        return found

    monkeypatch.setattr(DataFrameReader, "text", counted)
    glob = f"{tmp_path}/in" if pattern else f"{tmp_path}/in/[ab]*/*/*.csv"
    got = read_text_lines(spark, glob, name_pattern=pattern, arrival=True).collect()
    want = names if pattern else names[:-1]
    assert sorted((r.line_no, r.line) for r in got) == sorted([(0, n) for n in want] + [(1, "end")] * len(want))
    assert sorted(r.line_seq for r in got) == list(range(2 * len(want)))
    assert sum(scans) == len(want) and max(scans) <= 3
