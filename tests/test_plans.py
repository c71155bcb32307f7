"""Physical-plan properties: one shuffle per aggregate, no Python, parsing done once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linework.operators import aggregates as A
from linework.operators import records
from linework.operators import words as W
from tests import fixtures as X


def _plan(df) -> str:
    """The final physical plan after execution (adaptive plans also print the initial one)."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


AGGREGATES = {
    "windowed_mean": lambda lines: A.windowed_mean(records.timed_counts(lines)),
    "latest_by_arrival": lambda lines: A.latest_by_arrival(records.counted_records(lines)),
    "latest_by_event_time": lambda lines: A.latest_by_event_time(records.timed_counts(lines, None)),
    "sum_per_item": lambda lines: A.sum_per_item(records.counted_records(lines)),
    "monthly_latest": lambda lines: A.windowed_latest(records.timed_counts(lines)),
}


@pytest.mark.parametrize("name", sorted(AGGREGATES))
def test_one_shuffle_no_python_single_parse(spark, name):
    df = AGGREGATES[name](X.stock_lines(spark, X.INVENTORY))
    df.collect()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("regexp_extract_all") == 1, plan


def test_word_counts_pre_aggregate(spark):
    df = W.word_counts(X.text_lines(spark, X.TEXT * 50))
    df.collect()
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("HashAggregate") == 2  # partial before the shuffle, final after


def test_broadcast_only_below_the_proven_bound(spark):
    from linework.session import sized_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(5000).withColumnRenamed("id", "k")
        small = spark.range(50).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 1000).alias("text"))
        joined_small = big.join(sized_broadcast(small, max_bytes=60_000), "k")
        joined_large = big.join(sized_broadcast(small, max_bytes=50_000), "k")
        assert joined_small.count() == joined_large.count() == 50
        assert "BroadcastHashJoin" in _plan(joined_small)
        assert "BroadcastHashJoin" not in _plan(joined_large)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
