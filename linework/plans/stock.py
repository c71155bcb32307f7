"""Stock and delivery reports over the report files of all sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import comovement, recovery
from linework.operators import deliveries as D
from linework.operators import ingest as V
from linework.operators import levels as L
from linework.operators import records, reports
from linework.operators import stock as S
from linework.session import sized_broadcast, tasks_for
from linework.sources import tables
from linework.sources.text import read_text_lines, write_text_lines


def _typed(spark: SparkSession, folder: str) -> DataFrame:
    files = sized_broadcast(tables.report_files(spark, folder).select("file_id", "received_at"))
    return V.typed_rows(V.validate_lines(tables.stock_lines(spark, folder)), files)


def _sited(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows with the site of their file."""
    rows = V.validate_lines(tables.stock_lines(spark, folder)).where("reason is null")
    return rows.join(sized_broadcast(tables.report_files(spark, folder).select("file_id", "site")), "file_id", "left")


def _tasks(spark: SparkSession, folder: str) -> int:
    """Tasks to sort the counts in. Counting the lines reads no lines, only the table's statistics."""
    return tasks_for(spark, tables.stock_lines(spark, folder).count())


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each item's stored count was after every report file that counted it."""
    return S.stock_history(_typed(spark, folder))


def stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per item over all sites, from each site's latest count."""
    return S.stock_on_hand(_sited(spark, folder))


def monthly_stock_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Stock in and out per site, item and 30-day window."""
    return S.stock_movements(_sited(spark, folder), tasks=_tasks(spark, folder))


def restated_monthly_means(spark: SparkSession, folder: str, delay: str = "7 days") -> DataFrame:
    """Monthly means that late files changed, as published and as they are now."""
    return S.restated_means(_typed(spark, folder), delay)


def item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per item, whatever the spelling of its ID."""
    return S.item_catalog(V.validate_lines(tables.stock_lines(spark, folder)).where("reason is null"))


def site_daily_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Files per site and day, to spot senders that stopped or repeat themselves."""
    return D.site_daily_completeness(tables.stock_lines(spark, folder), tables.report_files(spark, folder))


def transfer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report files that are truncated, altered, undeclared or never arrived."""
    return D.transfer_reconciliation(
        tables.stock_lines(spark, folder), tables.report_files(spark, folder), tables.file_manifests(spark, folder)
    )


def delivery_bursts(spark: SparkSession, folder: str, gap: str = "6 hours") -> DataFrame:
    """Bursts of report files per site with the lines they bring."""
    return D.delivery_bursts(tables.report_files(spark, folder), tables.stock_lines(spark, folder), gap)


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Times when a site had none of an item left."""
    return S.stockout_periods(_sited(spark, folder), _tasks(spark, folder))


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an item's usual count at a site moved to a new level and stayed there."""
    return L.level_shifts(_sited(spark, folder))


def items_moving_together(spark: SparkSession, folder: str, min_score: float = comovement.MIN_SCORE) -> DataFrame:
    """Pairs of items whose counts rise and fall together more than chance explains."""
    return comovement.items_moving_together(_sited(spark, folder), min_score)


def recovered_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts skipped for a damaged item ID, with the item they must mean."""
    lines = tables.stock_lines(spark, folder)
    damaged = V.validate_lines_without_id(lines).where("reason is null")
    return recovery.recovered_counts(damaged, V.validate_lines(lines).where("reason is null"))


def reorder_list(spark: SparkSession, folder: str, as_of: str | None = None, period_days: int = 90, horizon_days: int = 30) -> DataFrame:
    """Items that run out soon, as of a time; by default that of the latest report file."""
    if as_of is None:
        as_of = tables.report_files(spark, folder).agg(F.max("received_at").cast("string")).first()[0]
    return S.reorder_list(_sited(spark, folder), as_of, period_days, horizon_days, _tasks(spark, folder))


def latest_inventory_from_files(spark: SparkSession, root: str, out: str, name_pattern: str = "*.csv") -> DataFrame:
    """The count that arrived last per item, from the files below ``root``, and its report line.

    Files arrive in order of modification time, then path. The report lines go to ``out`` as one
    text file, replacing what was there.
    """
    lines = read_text_lines(spark, root, root=root, name_pattern=name_pattern, arrival=True)
    newest = F.max_by(F.struct("qty", "path"), "line_seq")
    latest = records.counted_records(lines).groupBy("item_id").agg(newest.alias("newest")).select("item_id", "newest.*")
    latest = latest.withColumn("report", reports.count_text()).checkpoint()
    write_text_lines(latest, out, "report", single_file=True)
    return latest
