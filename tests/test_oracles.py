"""Each job against an independent DuckDB statement of its result, on two table sets.

``sf0.01`` holds the regular tables; ``odd`` holds copies with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from linework.plans import corpus, ingest, inventory, messages, stock
from linework.plans import duckdb_sql as SQL
from linework.streaming import jobs as streams
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("filter_id_lines", inventory.filter_id_lines, SQL.FILTER_ID_LINES),
    ("key_by_field", inventory.key_by_field, SQL.KEYED_RECORDS),
    ("parse_quantity", inventory.parse_quantity, SQL.VALID_QUANTITIES),
    ("assign_event_time", inventory.assign_event_time, SQL.VALID_EVENT_TIMES),
    ("windowed_mean", inventory.windowed_mean, SQL.MEAN_PER_ITEM_AND_WINDOW),
    ("pairwise_mean", inventory.pairwise_mean, SQL.PAIRWISE_MEAN_PER_ITEM_AND_WINDOW),
    ("monthly_sum_per_item", inventory.monthly_sum_per_item, SQL.SUM_PER_ITEM_AND_WINDOW),
    ("monthly_latest_per_item", inventory.monthly_latest_per_item, SQL.LATEST_PER_ITEM_AND_WINDOW),
    ("window_metadata", inventory.window_metadata, SQL.WINDOW_BOUNDS_PER_ITEM),
    ("sum_per_item", inventory.sum_per_item, SQL.SUM_PER_ITEM),
    ("latest_by_arrival", inventory.latest_by_arrival, SQL.LATEST_PER_ITEM_BY_ARRIVAL),
    ("latest_by_event_time", inventory.latest_by_event_time, SQL.LATEST_PER_ITEM_BY_EVENT_TIME),
    ("latest_inventory_report", inventory.latest_inventory_report, SQL.LATEST_INVENTORY_LINES),
    ("keyed_record_report", inventory.keyed_record_report, SQL.KEYED_RECORD_LINES),
    ("event_time_report", inventory.event_time_report, SQL.TIMED_RECORD_LINES),
    ("stock_ingest", ingest.stock_ingest, SQL.TYPED_STOCK_ROWS),
    ("reject_lines", ingest.reject_lines, SQL.REJECTED_LINES),
    ("reject_reason_counts", ingest.reject_reason_counts, SQL.REJECTS_PER_FILE_AND_REASON),
    ("resent_report_files", ingest.resent_report_files, SQL.RESENT_REPORT_FILES),
    ("late_lines_per_file", ingest.late_lines_per_file, SQL.LATE_LINES_PER_FILE),
    ("item_key_spellings", ingest.item_key_spellings, SQL.ITEM_KEY_SPELLINGS),
    ("csv_records", inventory.csv_records, SQL.CSV_RECORDS),
    ("parse_quantity_float", inventory.parse_quantity_float, SQL.VALID_FLOAT_QUANTITIES),
    ("tumbling_windows", inventory.tumbling_windows, SQL.TIMED_RECORDS_IN_WINDOWS),
    ("flat_map_lines", inventory.flat_map_lines, SQL.FIELDS_OF_RECORDS),
    ("map_rows", inventory.map_rows_report, SQL.RENDERED_RECORDS),
    ("combine_per_key", inventory.combine_per_key, SQL.LAST_ARRIVED_VALUES),
    ("latest_inventory_report_by_event_time", inventory.latest_inventory_report_by_event_time,
     SQL.LATEST_INVENTORY_LINES_BY_EVENT_TIME),
    ("copy_report_files", inventory.copy_report_files, SQL.ALL_REPORT_LINES),
    ("strip_report_headers", inventory.strip_report_headers, SQL.DATA_LINES),
    ("text_sink", inventory.text_sink, SQL.DATA_LINES),
    ("current_stock_upsert", ingest.current_stock_upsert, SQL.CURRENT_STOCK),
    ("incremental_file_ingest", ingest.incremental_file_ingest, SQL.TYPED_STOCK_ROWS),
    ("word_count_report", corpus.word_count_report, SQL.WORD_COUNT_LINES),
    ("hourly_word_count_report", corpus.hourly_word_count_report, SQL.HOURLY_WORD_COUNT_LINES),
    ("map_partitions_configured", corpus.map_partitions_configured, SQL.WORDS_PER_LINE),
    ("tokenize_words", corpus.tokenize_words, SQL.WORD_OCCURRENCES),
    ("word_counts", corpus.word_counts, SQL.WORD_COUNTS),
    ("word_counts_per_text", corpus.word_counts_per_text, SQL.WORD_COUNTS_PER_TEXT),
    ("line_metrics", corpus.line_metrics, SQL.LINE_METRICS),
    ("line_metrics_per_text", corpus.line_metrics_per_text, SQL.LINE_METRICS_PER_TEXT),
    ("line_length_stats", corpus.line_length_stats, SQL.LINE_LENGTH_STATS),
    ("blank_line_count", corpus.blank_line_count, SQL.BLANK_LINE_COUNT),
    ("small_word_count", corpus.small_word_count, SQL.SMALL_WORD_COUNT),
    ("jitter_event_time", corpus.jitter_event_time, SQL.JITTERED_LINE_TIMES),
    ("hourly_word_counts", corpus.hourly_word_counts, SQL.HOURLY_WORD_COUNTS),
    ("message_hourly_word_counts", messages.message_hourly_word_counts, SQL.MESSAGE_HOURLY_WORD_COUNTS),
    ("message_hourly_line_metrics", messages.message_hourly_line_metrics, SQL.MESSAGE_HOURLY_LINE_METRICS),
    ("stock_history", stock.stock_history, SQL.STOCK_HISTORY),
    ("stock_on_hand", stock.stock_on_hand, SQL.STOCK_ON_HAND),
    ("monthly_stock_movements", stock.monthly_stock_movements, SQL.MONTHLY_STOCK_MOVEMENTS),
    ("restated_monthly_means", stock.restated_monthly_means, SQL.RESTATED_MONTHLY_MEANS),
    ("item_catalog", stock.item_catalog, SQL.ITEM_CATALOG),
    ("site_daily_completeness", stock.site_daily_completeness, SQL.SITE_DAILY_COMPLETENESS),
    ("transfer_reconciliation", stock.transfer_reconciliation, SQL.TRANSFER_RECONCILIATION),
    ("distinctive_words", corpus.distinctive_words, SQL.DISTINCTIVE_WORDS),
    ("trending_words", messages.trending_words, SQL.TRENDING_WORDS),
    ("delivery_bursts", stock.delivery_bursts, SQL.DELIVERY_BURSTS),
    ("stockout_periods", stock.stockout_periods, SQL.STOCKOUT_PERIODS),
    ("reorder_list", stock.reorder_list, SQL.REORDER_LIST),
    ("items_moving_together", stock.items_moving_together, SQL.ITEMS_MOVING_TOGETHER),
    ("recovered_counts", stock.recovered_counts, SQL.RECOVERED_COUNTS),
    ("phrase_search", corpus.phrase_search, SQL.PHRASE_PLACES),
    ("collocations", corpus.collocations, SQL.COLLOCATIONS),
    ("stream_silent_sites", streams.stream_silent_sites, SQL.SILENT_SITES),
    ("stream_expected_files", streams.stream_expected_files, SQL.EXPECTED_FILES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_duckdb(spark, scale, name, job, sql):
    folder = data_dir(scale)
    expected = duck(folder, sql)
    result = job(spark, folder)
    assert list(result.columns) == list(expected.columns)
    assert_same_rows(result, expected)
