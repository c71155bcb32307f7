"""Property checks of the parsing expressions against plain Python, many cases per job."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from linework.functions import columns as C

ALPHABET = ['a', 'Z', '7', ' ', ',', '"', "'", 'é', '’', '\t', '-', '.']


def _encode(field: str) -> str:
    if any(ch in field for ch in ',"') or (field and random.random() < 0.2):
        return '"' + field.replace('"', '""') + '"'
    return field


def test_csv_split_round_trips_encoded_fields(spark):
    random.seed(11)
    cases = []
    for _ in range(3000):
        fields = ["".join(random.choices(ALPHABET, k=random.randint(0, 8))) for _ in range(random.randint(1, 6))]
        cases.append((",".join(_encode(f) for f in fields), fields))
    df = spark.createDataFrame([(line,) for line, _ in cases], "line string")
    got = df.select("line", C.is_csv_line("line").alias("ok"), C.csv_fields("line").alias("fields")).collect()
    by_line = {r.line: (r.ok, r.fields) for r in got}
    for line, fields in cases:
        assert by_line[line] == (True, fields), line


def test_malformed_quotes_are_rejected(spark):
    bad = ['a"b', '"ab', '"a"b', 'x,"y', 'x,y"', '"""', 'a,"b""', '"a" ,b']
    df = spark.createDataFrame([(b,) for b in bad], "line string")
    assert all(not r.ok for r in df.select(C.is_csv_line("line").alias("ok")).collect())


def _python_int64(text: str):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def test_integer_parse_matches_python(spark):
    random.seed(5)
    pieces = ["+", "-", "0", "7", "9", " ", ".", "e", "x"]
    texts = ["".join(random.choices(pieces, k=random.randint(0, 6))) for _ in range(2000)]
    texts += ["9223372036854775807", "9223372036854775808", "-9223372036854775808", "-9223372036854775809"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", C.parse_int64("t").alias("v")).collect()}
    assert got == {t: _python_int64(t) for t in texts}


def _python_time(text: str):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{1,2}):(\d{2}):(\d{2})(?:[.,](\d+))?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    ms = int((frac or "")[:3].ljust(3, "0"))
    return int(base.timestamp() * 1000) + ms


def test_event_time_parse_matches_python(spark):
    random.seed(9)
    texts = []
    for _ in range(2000):
        y = random.choice(["2024", "1969", "2000", "0999", "999"])
        mo = random.choice(["01", "02", "12", "13", "00", "1"])
        d = random.choice(["01", "28", "29", "30", "31", "32"])
        h = random.choice(["0", "9", "09", "23", "24"])
        mi = random.choice(["00", "59", "60"])
        s = random.choice(["00", "59", "60"])
        frac = random.choice(["", ".5", ",123", ".123456", ".", "Z"])
        sep = random.choice(["T", "T", "T", " "])
        texts.append(f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}")
    df = spark.createDataFrame([(t,) for t in set(texts)], "t string")
    got = {r.t: r.ms for r in df.select("t", F.unix_millis(C.parse_event_time("t")).alias("ms")).collect()}
    assert got == {t: _python_time(t) for t in set(texts)}
