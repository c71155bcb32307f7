"""Column expressions: parsing, word extraction and text rendering."""

from linework.functions.columns import (
    byte_length,
    count_shorter,
    csv_fields,
    float32_text,
    has_id_token,
    is_blank,
    is_csv_line,
    parse_event_time,
    parse_int64,
    report_time_text,
    strip_cr,
    utc_clock_millis_text,
    utc_seconds_text,
    words,
)

__all__ = [
    "byte_length",
    "count_shorter",
    "csv_fields",
    "float32_text",
    "has_id_token",
    "is_blank",
    "is_csv_line",
    "parse_event_time",
    "parse_int64",
    "report_time_text",
    "strip_cr",
    "utc_clock_millis_text",
    "utc_seconds_text",
    "words",
]
