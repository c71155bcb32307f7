"""Folds per group in a fixed order (``line_seq``), exact and spread over many tasks.

A left fold ``f(...f(f(v1, v2), v3)..., vn)`` in arrival order cannot use Spark's map-side
partial aggregation as-is, and gathering a whole group into one ``collect_list`` would put
a hot item (which may hold a third of all lines) into one task. Both folds here instead cut
each group into chunks of consecutive ``line_seq`` values and merge chunk results upward
through a few levels of ``groupBy``:

* level 0 groups rows by ``floor(line_seq / chunk_span)``; since ``line_seq`` is unique, a
  chunk holds at most ``chunk_span`` rows;
* each higher level groups ``fan_in`` neighbouring chunks, then a last level merges the
  remaining chunks of each group.

Every level sees a bounded list per group, and each level's input is far smaller than the
one before.

**Associative functions** (:func:`combine_per_key`) merge chunk results directly, which is
exact for any associative ``f`` even when it is not commutative, because chunks are merged
in ``line_seq`` order. Any other function needs every earlier value first: each group's rows
then pass in order through one task, which holds one value at a time.

**The pairwise mean** (:func:`pairwise_mean`), ``r <- fl32(r + v) / 2``, is not associative,
but each step is monotone non-decreasing in ``r`` and halves any gap between two states. A
chunk is therefore folded twice, from the lowest and the highest state a 64-bit count can
produce (``-2**63`` and ``2**63``). When both runs end on the same float, every possible
incoming state would too (states stay ordered between them), so the chunk's result is
known without its predecessors. Some sequences, such as two alternating counts, never bring the
runs together, but a few hundred values always bring them within a few floats. Such a chunk
keeps its values up to there and, for each state still possible, the state it ends in; so what
is carried upward is bounded. The result equals the sequential 32-bit fold bit for bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linework.operators.records import with_computed

CHUNK_SPAN = 1 << 12
FAN_IN = 1 << 10
LEVELS = 2
ROWS_PER_CHUNK = 1 << 16
MAX_CHUNK_SPAN = 1 << 20  # with unique line_seq, no chunk can hold more rows than this


def chunking(
    df: DataFrame, seq: str = "line_seq", rows_per_chunk: int = ROWS_PER_CHUNK, fan_in: int = FAN_IN
) -> tuple[int, int]:
    """``(chunk_span, levels)`` for the folds below, sized from the data.

    The span (in ``seq`` units) holds about ``rows_per_chunk`` rows on average and never
    exceeds ``MAX_CHUNK_SPAN``; since ``seq`` is unique, a chunk never holds more rows than
    its width, however unevenly the sequence numbers are spread. ``levels`` is the
    number of intermediate merges needed so that no group gathers more than ``fan_in``
    chunk results at the last level. Reads only the ``seq`` column of ``df`` (pass the raw
    table, not a parsed view).
    """
    lo, hi, n = df.agg(F.min(seq), F.max(seq), F.count(seq)).first()
    if not n:
        return CHUNK_SPAN, 0
    span = min(MAX_CHUNK_SPAN, max(1, int((hi - lo + 1) * rows_per_chunk // n)))
    chunks, levels = (hi - lo) // span + 2, 0
    while chunks > fan_in:
        chunks, levels = chunks // fan_in + 1, levels + 1
    return span, levels

# Bounds of every reachable pairwise-mean state: 64-bit counts lie in [-2**63, 2**63).
_LOWEST = -float(2**63)
_HIGHEST = float(2**63)
# Floats above the lowest possible state that a chunk keeps an end state for.
STATES = 8
_STATES_TYPE = "array<struct<at:float,end:float>>"


def _half_sum(acc: Column, x: Column) -> Column:
    """One pairwise-mean step in 32-bit floats: the float sum, halved (halving is exact)."""
    return ((acc + x) / F.lit(2.0)).cast("float")


def _fold(values: Column, start: Column) -> Column:
    return F.aggregate(values, start, _half_sum)


def _f32(x: float) -> Column:
    return F.lit(x).cast("float")


def _empty_f32() -> Column:
    return F.array().cast("array<float>")


def _next_float(x: Column) -> Column:
    """The next larger 32-bit float: 0.6 to 1.2 float steps above ``x``, rounded."""
    step = F.greatest(F.abs(x.cast("double")) * F.lit(1.2 * 2.0**-24), F.lit(0.6 * 2.0**-149))
    return (x.cast("double") + step).cast("float")


def _close(low: Column, high: Column) -> Column:
    """True when at most ``STATES`` floats follow ``low`` up to ``high``."""
    smaller = F.least(F.abs(low), F.abs(high)).cast("double")
    near = high.cast("double") - low.cast("double") <= smaller * F.lit(STATES * 2.0**-24)
    return (low == high) | ((F.signum(low) == F.signum(high)) & near)


def _narrowed(df: DataFrame) -> DataFrame:
    """Cut the ``vals`` of chunks that are not ``resolved`` to a bounded length.

    Values count one by one only until the runs from the lowest and the highest state are a few
    floats apart. From there, ``states`` tells for each state still possible where it ends.
    """

    def step(acc: Column, x: Column) -> Column:
        moved = F.struct(_half_sum(acc["low"], x).alias("low"), _half_sum(acc["high"], x).alias("high"), (acc["used"] + 1).alias("used"))
        return F.when(_close(acc["low"], acc["high"]), acc).otherwise(moved)

    start = F.struct(_f32(_LOWEST).alias("low"), _f32(_HIGHEST).alias("high"), F.lit(0).alias("used"))
    todo = ~F.col("resolved") & F.col("states").isNull()
    df = with_computed(df, run=F.when(todo, F.aggregate("vals", start, step)))
    df = with_computed(df, cut=F.coalesce(_close(F.col("run.low"), F.col("run.high")), F.lit(False)))
    used = F.col("run.used")
    possible = F.aggregate(
        F.sequence(F.lit(1), F.lit(STATES)), F.array(F.col("run.low")), lambda found, _: F.concat(found, F.array(_next_float(F.element_at(found, -1))))
    )
    rest = F.slice("vals", used + 1, F.size("vals"))
    ends = F.transform(possible, lambda at: F.struct(at.alias("at"), _fold(rest, at).alias("end")))
    return df.withColumn("states", F.when(F.col("cut"), ends).otherwise(F.col("states"))).withColumn(
        "vals", F.when(F.col("cut"), F.slice("vals", 1, used)).otherwise(F.col("vals"))
    )


_ELEMENT = ["first_seq", "n", "resolved", "end", "seeded", "vals", "states", "low_of"]


def _leaf_chunks(
    df: DataFrame, keys: Sequence[str], seq: str, value: str, chunk_span: int, min_of: str | None
) -> DataFrame:
    rows = F.array_sort(
        F.collect_list(F.struct(F.col(seq).alias("s"), F.col(value).cast("float").alias("v")))
    )
    low_of = F.min(min_of) if min_of else F.lit(None)
    chunked = df.groupBy(*keys, F.floor(F.col(seq) / chunk_span).alias("chunk")).agg(
        rows.alias("rows"), low_of.alias("low_of")
    )
    chunked = with_computed(chunked, all=F.transform("rows", lambda r: r["v"]))
    vals = F.col("all")
    chunked = with_computed(chunked, low=_fold(vals, _f32(_LOWEST)), high=_fold(vals, _f32(_HIGHEST)))
    resolved = F.col("low") == F.col("high")
    elements = chunked.select(
        *keys,
        "chunk",
        F.get(F.col("rows"), 0)["s"].alias("first_seq"),
        F.size("rows").cast("long").alias("n"),
        resolved.alias("resolved"),
        F.when(resolved, F.col("low")).alias("end"),
        F.aggregate(F.slice(vals, 2, F.size(vals)), F.get(vals, 0), _half_sum).alias("seeded"),
        F.when(resolved, _empty_f32()).otherwise(vals).alias("vals"),
        F.lit(None).cast(_STATES_TYPE).alias("states"),
        "low_of",
    )
    return _narrowed(elements).select(*keys, "chunk", F.struct(*_ELEMENT).alias("e"))


def _after(e: Column, state: Column) -> Column:
    """The state that chunk ``e`` ends in when it starts from ``state``."""

    def end_of(reached: Column) -> Column:
        # A one-element transform names the reached state, so that it is folded once.
        ends = F.transform(F.array(reached), lambda y: F.get(F.filter(e["states"], lambda s: s["at"] == y), 0)["end"])
        return F.get(ends, 0)

    reached = _fold(e["vals"], state)
    return F.when(e["resolved"], e["end"]).when(e["states"].isNull(), reached).otherwise(end_of(reached))


def _merged(gathered: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compose each row's chunk results ``items`` (sorted by first_seq) into one."""
    elements = F.transform("items", lambda i: i["e"])
    first = F.get(elements, 0)
    start = F.struct(
        first["seeded"].alias("seeded"),
        first["resolved"].alias("known"),
        first["end"].alias("const"),
        first["vals"].alias("vals"),
        first["states"].alias("states"),
        first["n"].alias("n"),
    )

    def merge(acc: Column, e: Column) -> Column:
        known, tabled = acc["known"] | e["resolved"], acc["states"].isNotNull()
        onward = F.transform(acc["states"], lambda s: F.struct(s["at"].alias("at"), _after(e, s["end"]).alias("end")))
        return F.struct(
            _after(e, acc["seeded"]).alias("seeded"),
            known.alias("known"),
            F.when(e["resolved"], e["end"]).when(acc["known"], _after(e, acc["const"])).alias("const"),
            F.when(known, _empty_f32()).when(tabled, acc["vals"]).otherwise(F.concat(acc["vals"], e["vals"])).alias("vals"),
            F.when(known, F.lit(None)).when(tabled, onward).otherwise(e["states"]).alias("states"),
            (acc["n"] + e["n"]).alias("n"),
        )

    df = with_computed(gathered, acc=F.aggregate(F.slice(elements, 2, F.size(elements)), start, merge))
    ends = F.transform("acc.states", lambda s: s["end"])
    vals = F.col("acc.vals")
    df = with_computed(
        df,
        low=F.when(F.col("acc.states").isNull(), _fold(vals, _f32(_LOWEST))).otherwise(F.array_min(ends)),
        high=F.when(F.col("acc.states").isNull(), _fold(vals, _f32(_HIGHEST))).otherwise(F.array_max(ends)),
    )
    resolved = F.col("acc.known") | (F.col("low") == F.col("high"))
    merged = df.select(
        *keep,
        F.get(F.col("items"), 0)["k"].alias("first_seq"),
        F.col("acc.n").alias("n"),
        resolved.alias("resolved"),
        F.when(F.col("acc.known"), F.col("acc.const")).when(resolved, F.col("low")).alias("end"),
        F.col("acc.seeded").alias("seeded"),
        F.when(resolved, _empty_f32()).otherwise(vals).alias("vals"),
        F.when(~resolved, F.col("acc.states")).alias("states"),
        F.array_min(F.transform(elements, lambda e: e["low_of"])).alias("low_of"),
    )
    return _narrowed(merged).select(*keep, F.struct(*_ELEMENT).alias("e"))


def _merge_level(df: DataFrame, keys: Sequence[str], chunk: Column | None) -> DataFrame:
    group = [*keys, chunk.alias("chunk")] if chunk is not None else list(keys)
    gathered = df.groupBy(*group).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("e.first_seq").alias("k"), F.col("e").alias("e"))),
        ).alias("items")
    )
    return _merged(gathered, [*keys, "chunk"] if chunk is not None else list(keys))


def pairwise_mean(
    df: DataFrame,
    keys: Sequence[str],
    seq: str = "line_seq",
    value: str = "qty",
    chunk_span: int = CHUNK_SPAN,
    fan_in: int = FAN_IN,
    levels: int = LEVELS,
    min_of: str | None = None,
) -> DataFrame:
    """Per group, the left fold ``r <- fl32(r + v) / 2`` of 32-bit counts in ``seq`` order.

    The first value seeds the fold, so a lone 45 stays 45 and 23, 22, 50, 60 give 48.125.
    Returns ``keys``, ``pairwise_mean`` (float) and ``n``, plus ``min_<min_of>`` (the
    group's minimum of that column, e.g. its first event time) when ``min_of`` is given.
    ``seq`` must be unique within a group. Size ``chunk_span`` and ``levels`` with :func:`chunking`.
    """
    level = _leaf_chunks(df, keys, seq, value, chunk_span, min_of)
    for _ in range(levels):
        level = _merge_level(level, keys, F.floor(F.col("chunk") / fan_in))
    top = _merge_level(level, keys, None)
    out = [*keys, F.col("e.seeded").alias("pairwise_mean"), F.col("e.n").alias("n")]
    if min_of:
        out.append(F.col("e.low_of").alias(f"min_{min_of}"))
    return top.select(*out)


def keep_second(acc: Column, x: Column) -> Column:
    """The default combiner: the later value replaces the earlier one."""
    return x


def _folded_in_turn(df: DataFrame, f: Callable[[Any, Any], Any], keys: Sequence[str], seq: str, value: str) -> DataFrame:
    """Fold each group's values in ``seq`` order, holding one value, whatever the group's size."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = group = None
        state, n = None, 0
        for batch in batches:
            *key_fields, value_field = batch.schema
            schema = pa.schema([*key_fields, pa.field("value", value_field.type), pa.field("n", pa.int64())])
            done = []
            *key_columns, values = (column.to_pylist() for column in batch.columns)
            for key, v in zip(zip(*key_columns), values):
                if key == group:
                    state, n = f(state, v), n + 1
                    continue
                if n:
                    done.append((*group, state, n))
                group, state, n = key, v, 1
            if done:
                yield _record_batch(done, schema)
        if n:
            yield _record_batch([(*group, state, n)], schema)

    types = [df.select(*keys).schema[k] for k in keys]
    out = StructType([*types, StructField("value", df.schema[value].dataType), StructField("n", LongType())])
    in_order = df.repartition(*keys).sortWithinPartitions(*keys, seq)
    return in_order.select(*keys, value).mapInArrow(fold, out)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def combine_per_key(
    df: DataFrame,
    f: Callable[[Any, Any], Any] = keep_second,
    keys: Sequence[str] = ("item_id",),
    seq: str = "line_seq",
    value: str = "qty",
    associative: bool = False,
    chunk_span: int = CHUNK_SPAN,
    fan_in: int = FAN_IN,
    levels: int = LEVELS,
) -> DataFrame:
    """Reduce each group's values with a binary function ``f`` in ``seq`` order.

    Returns ``keys``, ``value`` (the fold, same type as the input value) and ``n``. With the
    default ``f`` the result is the last value to arrive; with ``+`` it is the sum.

    With ``associative=True`` (right for ``keep_second``, ``+``, ``least``, ``greatest``) ``f``
    takes and returns columns, and ordered chunk results are merged level by level. By default
    nothing is assumed of ``f``: it takes and returns plain Python values, and each group's
    values are folded one after another.
    """
    if not associative:
        return _folded_in_turn(df, f, keys, seq, value)
    vtype = df.schema[value].dataType

    def step(acc: Column, x: Column) -> Column:
        return f(acc, x).cast(vtype)

    def fold_elements(items: Column) -> Column:
        first = F.get(items, 0)
        rest = F.slice(items, 2, F.size(items))
        return F.struct(
            first["k"].alias("first_seq"),
            F.aggregate(F.transform(rest, lambda i: i["v"]), first["v"], step).alias("v"),
            F.aggregate(
                F.transform(rest, lambda i: i["n"]), first["n"], lambda a, b: a + b
            ).alias("n"),
        )

    leaf = df.groupBy(*keys, F.floor(F.col(seq) / chunk_span).alias("chunk")).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col(seq).alias("k"), F.col(value).alias("v"), F.lit(1).cast("long").alias("n")))
        ).alias("items")
    )
    level = leaf.select(*keys, "chunk", fold_elements(F.col("items")).alias("e"))
    groupings: list[Column | None] = [F.floor(F.col("chunk") / fan_in)] * levels + [None]
    for chunk in groupings:
        group = [*keys, chunk.alias("chunk")] if chunk is not None else list(keys)
        gathered = level.groupBy(*group).agg(
            F.array_sort(
                F.collect_list(
                    F.struct(F.col("e.first_seq").alias("k"), F.col("e.v").alias("v"), F.col("e.n").alias("n"))
                )
            ).alias("items")
        )
        out = [*keys, "chunk"] if chunk is not None else list(keys)
        level = gathered.select(*out, fold_elements(F.col("items")).alias("e"))
    return level.select(*keys, F.col("e.v").alias("value"), F.col("e.n").alias("n"))
