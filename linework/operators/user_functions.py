"""Hooks for user logic: flat map, map, configured batch functions, keyed reduce.

Column-returning functions stay on the JVM (``explode``/``select``). Python logic goes
through Arrow batches with ``mapInPandas``; a configured function is set up once per
batch and torn down after it, never once per row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework import patterns
from linework.operators.ordered import combine_per_key, keep_second
from linework.operators.reports import record_text

__all__ = [
    "BatchFunction",
    "WordFlagger",
    "combine_per_key",
    "flat_map",
    "keep_second",
    "map_batches",
    "map_rows",
]


def flat_map(
    df: DataFrame,
    fn: Callable[[], Column] = lambda: F.col("fields"),
    keep: Sequence[str] = ("line_seq",),
    pos: str = "pos",
    out: str = "field",
) -> DataFrame:
    """Zero or more rows per input row: ``fn()`` yields an array column, one row per element.

    The output has ``keep``, ``pos`` (0-based element index) and ``out``. The default turns
    each CSV record into one row per field. An empty array gives no rows.
    """
    return df.select(*keep, F.posexplode(fn()).alias(pos, out))


def map_rows(
    df: DataFrame,
    fn: Callable[[], Column] = record_text,
    keep: Sequence[str] = ("line_seq",),
    out: str = "value",
) -> DataFrame:
    """Exactly one value per row: ``keep`` columns and ``out = fn()``.

    The default renders a keyed record as ``ID: field|field|...``.
    """
    return df.select(*keep, fn().alias(out))


class BatchFunction:
    """A user function with configuration, set up before and torn down after each batch."""

    def setup(self) -> None:
        """Prepare per-batch resources (compiled patterns, models, connections)."""

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def teardown(self) -> None:
        """Release what :meth:`setup` acquired."""


class WordFlagger(BatchFunction):
    """Extract words per line and count those shorter than ``small`` characters.

    Input columns ``text_id, line_no, line``; output ``text_id, line_no, words,
    small_words``. One trailing carriage return is removed from each line first.
    """

    schema = "text_id bigint, line_no int, words array<string>, small_words int"

    def __init__(self, small: int = 9, pattern: str = patterns.WORD):
        self.small = small
        self.pattern = pattern
        self._regex = None

    def setup(self) -> None:
        # Same language as the JVM pattern: ASCII classes, leftmost-first alternation.
        self._regex = re.compile(self.pattern)

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        find = self._regex.finditer
        lines = batch["line"].str.removesuffix("\r")
        words = [[m[0] for m in find(line)] for line in lines]
        small = [sum(1 for w in ws if len(w) < self.small) for ws in words]
        return pd.DataFrame(
            {
                "text_id": batch["text_id"].astype("int64"),
                "line_no": batch["line_no"].astype("int32"),
                "words": words,
                "small_words": pd.Series(small, dtype="int32"),
            }
        )

    def teardown(self) -> None:
        self._regex = None


def map_batches(df: DataFrame, fn: BatchFunction, schema: str) -> DataFrame:
    """Run ``fn`` over Arrow batches of ``df`` with ``mapInPandas``; output ``schema``.

    The output does not depend on how rows are batched as long as ``fn.process`` maps rows
    independently.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fn.setup()
            try:
                yield fn.process(batch)
            finally:
                fn.teardown()

    return df.mapInPandas(run, schema)
