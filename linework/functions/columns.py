"""Column expressions used by the operators.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
``pyspark.sql.functions``, so they run inside whole-stage code generation on the JVM.
Only :func:`float32_text` goes through Python (an Arrow-batched pandas UDF), because no
built-in renders the shortest round-trip text of a 32-bit float on every JVM.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linework import patterns


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """The line without one trailing carriage return (files written with CRLF endings)."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.substr(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def has_id_token(line: str | Column, pattern: str = patterns.ID_TOKEN) -> Column:
    """True when the line contains an item-ID-like token anywhere."""
    return _col(line).rlike(pattern)


def is_csv_line(line: str | Column) -> Column:
    """True when the line is well-formed CSV (see ``patterns.CSV_LINE``).

    A line without double quotes is always well-formed, so the pattern runs only on lines
    that hold a quote.
    """
    c = _col(line)
    return ~c.contains('"') | c.rlike(patterns.CSV_LINE)


def csv_fields(line: str | Column) -> Column:
    """The fields of a well-formed CSV line, outer quotes removed and doubled quotes undone.

    Fields are not trimmed and an empty field is the empty string. The result is only
    meaningful when :func:`is_csv_line` holds; guard with it. Lines without quotes, the
    common case, are split on commas directly; only quoted lines take the pattern path.
    """
    c = _col(line)
    raw = F.regexp_extract_all(F.concat(c, F.lit(",")), F.lit("(" + patterns.CSV_FIELD + "),"), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(c.contains('"'), unquoted).otherwise(F.split(c, ",", -1))


def parse_int64(text: str | Column) -> Column:
    """A strictly written signed 64-bit integer, else NULL.

    Accepts an optional sign and ASCII digits with nothing around them; rejects padding,
    fractions, exponents and values outside the signed 64-bit range.
    """
    t = _col(text)
    return F.when(t.rlike(patterns.INTEGER), t.try_cast("bigint"))


def parse_event_time(text: str | Column) -> Column:
    """A zoneless ISO timestamp read as UTC and cut to milliseconds, else NULL.

    The text must match ``patterns.TIMESTAMP`` and name a real calendar time (hour 0-23,
    second 0-59, valid day of month). Independent of the session time zone.
    """
    t = _col(text)
    utc = F.concat(F.translate(t, ",", "."), F.lit("Z")).try_cast("timestamp")
    return F.when(t.rlike(patterns.TIMESTAMP), F.timestamp_millis(F.unix_millis(utc)))


def words(line: str | Column, pattern: str = patterns.WORD) -> Column:
    """All word matches of the line, left to right, as ``array<string>``."""
    return F.regexp_extract_all(_col(line), F.lit(pattern), 0)


def folded_words(line: str | Column) -> Column:
    """The words of the line with A-Z in lower case; case still decides where a word ends."""
    return F.transform(words(line), lambda w: F.translate(w, ascii_uppercase, ascii_lowercase))


def count_shorter(words_array: str | Column, n: int | Column) -> Column:
    """How many elements of a word array have fewer than ``n`` characters."""
    limit = n if isinstance(n, Column) else F.lit(n)
    return F.size(F.filter(_col(words_array), lambda w: F.length(w) < limit))


def is_blank(line: str | Column) -> Column:
    """True for an empty line or one of Unicode White_Space characters only."""
    return _col(line).rlike(patterns.BLANK)


def byte_length(line: str | Column) -> Column:
    """Length of the UTF-8 encoding in bytes."""
    return F.octet_length(_col(line))


def _utc_parts(ts: Column):
    ms = F.unix_millis(ts)
    day = F.floor(ms / F.lit(86_400_000)).cast("int")
    ms_of_day = F.pmod(ms, F.lit(86_400_000))
    return day, ms_of_day


def utc_seconds_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, seconds truncated; independent of the session zone."""
    day, ms_of_day = _utc_parts(_col(ts))
    return F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit(" "),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(ms_of_day / 3_600_000).cast("int"),
            F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000).cast("int"),
            F.floor(F.pmod(ms_of_day, F.lit(60_000)) / 1000).cast("int"),
        ),
    )


def utc_clock_millis_text(ts: str | Column) -> Column:
    """``HH:mm:ss.SSS`` in UTC; independent of the session zone."""
    _, ms_of_day = _utc_parts(_col(ts))
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(ms_of_day / 3_600_000).cast("int"),
        F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000).cast("int"),
        F.floor(F.pmod(ms_of_day, F.lit(60_000)) / 1000).cast("int"),
        F.pmod(ms_of_day, F.lit(1000)).cast("int"),
    )


def report_time_text(ts: str | Column) -> Column:
    """Event time as printed in report lines: ``yyyy-MM-dd HH:mm:ss +0000 UTC``."""
    return F.concat(utc_seconds_text(ts), F.lit(" +0000 UTC"))


def _float32_text_one(x: float) -> str | None:
    if x is None or (isinstance(x, float) and np.isnan(x)):
        return None if x is None else "NaN"
    f = np.float32(x)
    if np.isinf(f):
        return "+Inf" if f > 0 else "-Inf"
    if f == 0:
        return "-0" if np.signbit(f) else "0"
    scientific = np.format_float_scientific(f, unique=True, trim="-", exp_digits=2)
    exponent = int(scientific.rsplit("e", 1)[1])
    if -4 <= exponent < 6:
        return np.format_float_positional(f, unique=True, trim="-")
    return scientific


@F.pandas_udf(T.StringType())
def _float32_text_udf(values: pd.Series) -> pd.Series:
    return values.map(_float32_text_one)


def float32_text(value: str | Column) -> Column:
    """Shortest text that reads back as the same 32-bit float, without a trailing ``.0``.

    Plain notation for magnitudes in [1e-4, 1e6), otherwise mantissa, ``e``, sign and at
    least two exponent digits (``1.234567e+06``). Meant for report rendering, which sees one
    row per result group, not for per-input-row work.
    """
    return _float32_text_udf(_col(value).cast("float"))
