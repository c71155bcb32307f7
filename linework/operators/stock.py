"""Stock levels over time: history, totals over sites, movements, restatements and items.

Input is the typed stock table (see ``operators.ingest``), where needed with the ``site`` of
each row's file. An item may hold a large share of all rows, so whatever follows the order of
an item's counts is first worked out within short spans of time, which spread over tasks, and
then joined up over one summary row per span. Where a function takes ``tasks``, it deals its rows
to so many; a number that grows with the table keeps the memory of each task the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.operators import aggregates as A
from linework.operators.records import DEFAULT_WINDOW, tumbling_windows
from linework.session import checkpoint_root, dealt

HOUR_S, DAY_S = 3_600, 86_400
SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyz"
CAPITALS = SMALL_LETTERS.upper()


def _span(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds)


def stock_history(typed: DataFrame) -> DataFrame:
    """Per item and file that counts it: the stored count before and after the file is applied.

    Files apply in order of ``received_at``, then ``file_id``. A file's newest row of an item,
    by ``(event_time, line_seq)``, replaces the stored one if that is older.
    """
    newest = A.latest_by_time(typed, ["item_id", "file_id", "received_at"])
    row = F.struct("event_time", "last_seq", "qty", F.col("file_id").alias("source_file_id"))
    applied = newest.select("item_id", "file_id", "received_at", _span("received_at", HOUR_S).alias("hour"), row.alias("row"))
    checkpoint_root(typed.sparkSession)
    applied = applied.checkpoint()
    hours = applied.groupBy("item_id", "hour").agg(F.max("row").alias("top"))
    earlier_hours = Window.partitionBy("item_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("item_id", "hour", F.max("top").over(earlier_hours).alias("carried"))
    in_hour = Window.partitionBy("item_id", "hour").orderBy("received_at", "file_id")
    before = F.greatest("carried", F.max("row").over(in_hour.rowsBetween(Window.unboundedPreceding, -1)))
    states = applied.join(hours, ["item_id", "hour"]).withColumn("before", before).withColumn("after", F.greatest("before", "row"))
    return states.select(
        "item_id", "file_id", "received_at", F.col("before.qty").alias("prev_qty"),
        "after.qty", "after.event_time", "after.last_seq", "after.source_file_id",
    )


def stock_on_hand(sited: DataFrame) -> DataFrame:
    """Per item, the latest count of each site added up. Rows without a site count as one site."""
    levels = A.latest_by_time(sited, ["item_id", "site"])
    return levels.groupBy("item_id").agg(
        A.exact_sum("qty").alias("total_qty"), F.count(F.lit(1)).alias("sites"), F.min("event_time").alias("oldest_count")
    )


def stock_movements(sited: DataFrame, size: str = DEFAULT_WINDOW, tasks: int | None = None) -> DataFrame:
    """Rises and falls between successive counts, per site, item and window of whole days.

    A count's change against the one before it, from whatever window, belongs to its own window.
    """
    keys, wide = ["site", "item_id"], "decimal(20,0)"
    counts = tumbling_windows(sited, "event_time", size).select(
        *keys, "window_start", "window_end", _span("event_time", DAY_S).alias("day"), "event_time", "line_seq", F.col("qty").cast(wide).alias("qty")
    )
    counts = dealt(counts, tasks, *keys, "day")
    in_day = Window.partitionBy(*keys, "day").orderBy("event_time", "line_seq")
    change = F.coalesce(F.col("qty") - F.lag("qty").over(in_day), F.lit(0))
    order = A.time_then_seq()
    days = (
        counts.withColumn("change", change)
        .groupBy(*keys, "window_start", "window_end", "day")
        .agg(
            F.min_by("qty", order).alias("first"),
            F.max_by("qty", order).alias("last"),
            F.sum(F.greatest("change", F.lit(0))).alias("rises"),
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("falls"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    days = dealt(days, tasks, *keys).withColumn("before", F.lag("last").over(Window.partitionBy(*keys).orderBy("day")))
    step = F.coalesce(F.col("first") - F.col("before"), F.lit(0))
    return days.groupBy(*keys, "window_start", "window_end").agg(
        F.min_by("before", "day").cast("bigint").alias("opening_qty"),
        F.max_by("last", "day").cast("bigint").alias("closing_qty"),
        A.in_64_bits(F.sum(F.col("rises") + F.greatest(step, F.lit(0)))).alias("stock_in"),
        A.in_64_bits(F.sum(F.col("falls") + F.greatest(-step, F.lit(0)))).alias("stock_out"),
        F.sum("n").alias("n"),
    )


def restated_means(typed: DataFrame, delay: str = "7 days", size: str = DEFAULT_WINDOW) -> DataFrame:
    """Means per item and window that files changed after publication, old and new.

    A window is published ``delay`` after its end; files received from then on are late for it.
    """
    late = F.col("received_at") >= F.col("window_end") + F.expr(f"INTERVAL {delay}")
    rows = tumbling_windows(typed, "event_time", size).select(
        *A.WINDOW_KEYS, "qty", F.when(~late, F.col("qty")).alias("published_qty"), F.when(late, F.col("file_id")).alias("late_file")
    )
    means = rows.groupBy(*A.WINDOW_KEYS).agg(
        A.exact_mean("published_qty").alias("published_mean"),
        F.count("published_qty").alias("published_n"),
        A.exact_mean("qty").alias("final_mean"),
        F.count("qty").alias("final_n"),
        F.count_distinct("late_file").alias("late_files"),
    )
    return means.where("late_files > 0")


def item_code(item_id: str) -> Column:
    """An item ID without outer spaces and with a-z in capitals."""
    return F.translate(F.trim(item_id), SMALL_LETTERS, CAPITALS)


def item_catalog(typed: DataFrame) -> DataFrame:
    """One row per item code with its newest description that isn't blank.

    The code is the item ID without outer spaces and with a-z in capitals.
    """
    text = F.when(~C.is_blank("description"), F.col("description"))
    variants = typed.groupBy(item_code("item_id").alias("code"), "item_id", text.alias("text")).agg(
        F.max(A.time_then_seq()).alias("newest"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    return variants.groupBy("code").agg(
        F.max_by("text", F.when(F.col("text").isNotNull(), F.col("newest"))).alias("description"),
        F.count_distinct("text").alias("descriptions"),
        F.count_distinct("item_id").alias("spellings"),
        F.min("first").alias("first_counted"),
        F.max("last").alias("last_counted"),
    )


def stockout_periods(sited: DataFrame, tasks: int | None = None) -> DataFrame:
    """Longest runs of counts of zero or less, per site and item, with the counts around them.

    Of counts at one time the one that arrived last is used. Counts are joined into runs within each day
    first; an item's whole history then holds a few rows per day.
    """
    keys = ["site", "item_id"]
    timed = sited.select(*keys, _span("event_time", DAY_S).alias("day"), "event_time", "line_seq", "qty")
    counts = dealt(timed, tasks, *keys, "day").groupBy(*keys, "day", "event_time").agg(F.max_by("qty", "line_seq").alias("qty"))
    counts = counts.withColumn("out", F.col("qty") <= 0)

    def runs(rows: DataFrame, inside: list[str], order: str, aggregates: list[Column]) -> DataFrame:
        ordered = Window.partitionBy(*inside).orderBy(order)
        begins = ~F.col("out").eqNullSafe(F.lag("out").over(ordered))
        rows = rows.withColumn("begins", begins.cast("int"))
        return rows.withColumn("run", F.sum("begins").over(ordered)).groupBy(*inside, "run", "out").agg(*aggregates).drop("run")

    in_days = runs(counts, [*keys, "day"], "event_time", [
        F.min("event_time").alias("start"), F.min_by("qty", "event_time").alias("first"),
        F.max_by("qty", "event_time").alias("last"), F.count(F.lit(1)).alias("counts"),
    ])
    whole = runs(dealt(in_days.drop("day"), tasks, *keys), keys, "start", [
        F.min("start").alias("since"), F.min_by("first", "start").alias("first"), F.max_by("last", "start").alias("last"), F.sum("counts").alias("counts"),
    ])
    ordered = Window.partitionBy(*keys).orderBy("since")
    found = whole.select(
        *keys, "out", F.col("since").alias("out_from"), F.lead("since").over(ordered).alias("back_at"),
        F.lag("last").over(ordered).alias("qty_before"), F.lead("first").over(ordered).alias("qty_after"), "counts",
    )
    return found.where("out").drop("out")


def reorder_list(sited: DataFrame, as_of: str, period_days: int = 90, horizon_days: int = 30, tasks: int | None = None) -> DataFrame:
    """Items whose stock lasts for ``horizon_days`` at most, at the use of the last ``period_days``.

    Use is the sum of falls between successive counts at a site; a fall belongs to the time of its
    second count. Falls are added up within each day first, then from day to day.
    """
    keys, wide, as_of = ["site", "item_id"], "decimal(20,0)", F.lit(as_of).cast("timestamp")
    recent = F.col("event_time") > as_of - F.expr(f"INTERVAL {period_days} DAYS")
    counts = sited.where(F.col("event_time") <= as_of).select(
        *keys, _span("event_time", DAY_S).alias("day"), "event_time", "line_seq", F.col("qty").cast(wide).alias("qty"), recent.alias("recent")
    )
    counts = dealt(counts, tasks, *keys, "day")
    fall = F.lag("qty").over(Window.partitionBy(*keys, "day").orderBy("event_time", "line_seq")) - F.col("qty")
    order = A.time_then_seq()
    days = counts.withColumn("fall", F.when(F.col("recent") & (fall > 0), fall)).groupBy(*keys, "day").agg(
        F.min_by("qty", order).alias("first"), F.min_by("recent", order).alias("recent"), F.max_by("qty", order).alias("last"), F.sum("fall").alias("falls")
    )
    days = dealt(days, tasks, *keys)
    step = F.lag("last").over(Window.partitionBy(*keys).orderBy("day")) - F.col("first")
    sites = days.withColumn("step", F.when(F.col("recent") & (step > 0), step)).groupBy(*keys).agg(
        F.max_by("last", "day").alias("level"), (F.coalesce(F.sum("falls"), F.lit(0)) + F.coalesce(F.sum("step"), F.lit(0))).alias("used")
    )
    items = sites.groupBy("item_id").agg(A.in_64_bits(F.sum("level")).alias("on_hand"), A.in_64_bits(F.sum("used")).alias("used"))
    stock = F.greatest("on_hand", F.lit(0)).cast(wide)
    lasts_longer = stock * period_days > F.col("used").cast(wide) * horizon_days
    days_left = (stock * period_days).cast("double") / F.col("used")
    return items.where((F.col("used") > 0) & ~lasts_longer).select("item_id", "on_hand", "used", days_left.alias("days_left"))
