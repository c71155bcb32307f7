"""Periodic runs: stretches of words that repeat the same few words over and over.

Short periods are found by comparing each word with the one so many places on. For longer ones,
strings of words are hashed at several lengths, and each window's smallest hash is marked. Inside a
run the marks repeat at the distance of the period, so two neighbouring equal marks give a place and a
period, from which the run is followed word by word in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import table

MIN_WORDS, MIN_REPEATS = 6, 4
# Longest period that is found by direct comparison; a power of two.
DIRECT = 8
# Words that are searched at a time; more only where one text has more.
SLICE_WORDS = 500_000
CACHE_WORDS = 1_000_000

RUNS = "array<struct<start: long, length: long, period: long>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edge[::2], edge[1::2]


def _matches(a: np.ndarray, b: np.ndarray, backwards: bool) -> int:
    """How many values agree from the start of both arrays on, or from their ends backwards."""
    size, done, most = 64, 0, min(len(a), len(b))
    while done < most:
        if backwards:
            x, y = (v[max(0, len(v) - done - size) : len(v) - done][::-1] for v in (a, b))
            x, y = x[: most - done], y[: most - done]
        else:
            x, y = a[done : min(done + size, most)], b[done : min(done + size, most)]
        differ = x != y
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + len(x), 4 * size
    return most


def _marks(words: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places and distances of neighbouring equal marks, for periods above ``DIRECT``.

    Strings of ``size`` words serve the periods from half of it up to it: no two strings inside one
    period are equal then, and half of it as a window keeps at least two marks in every run. ``room``
    has the length of each word's text; texts too short for a size are left out from there on.
    """
    size, hashes, place = 1, _mixed(words.astype(np.uint64) + np.uint64(1)), np.arange(len(words))
    while True:
        held = room[: len(hashes)] > MIN_REPEATS * max(size, DIRECT)
        if not held.any():
            return
        if 4 * held.sum() < 3 * len(held):
            hashes, place, room = hashes[held], place[: len(held)][held], room[: len(held)][held]
        if 2 * size > len(hashes):
            return
        hashes = _mixed(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:])
        size *= 2
        if size <= DIRECT:
            continue
        bits = np.uint64(len(hashes).bit_length())
        least, span = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * span <= size // 2 and span < len(least):
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        marks = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        marks = marks[np.concatenate([[True], marks[1:] != marks[:-1]])]
        value = hashes[marks]
        order = np.lexsort((marks, value))
        value, marks = value[order], place[marks[order]]
        apart = np.diff(marks)
        pairs = np.flatnonzero((value[1:] == value[:-1]) & (2 * apart > size) & (apart <= size))
        at, period = marks[pairs], apart[pairs]
        order = np.lexsort((at, period))
        yield from zip(at[order].tolist(), period[order].tolist())


def find_runs(texts: list[np.ndarray]) -> np.ndarray:
    """Number of the text, start, length and smallest period of each run, a row each, in this order.

    A run is as long as its period allows, has at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods.
    Words are whole numbers from 0 to 2^62.
    """
    count = np.array([len(t) for t in texts])
    offset = np.cumsum(count + 1) - count - 1
    words = np.concatenate([x for k, t in enumerate(texts) for x in (t, [(1 << 62) + k])]).astype(np.int64)  # nothing runs over a text's end
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(DIRECT, int(count.max()) // MIN_REPEATS) + 1):
        first, end = _stretches(words[period:] == words[:-period])
        long_ = end - first + period >= max(MIN_WORDS, MIN_REPEATS * period)
        for a, b in zip(first[long_].tolist(), (end[long_] + period).tolist()):
            found.setdefault((a, b), period)  # a multiple of a shorter period gives the same stretch
    last, reached = 0, 0  # period and end of the run followed last
    for at, period in _marks(words, np.repeat(count, count + 1)):
        if period == last and at < reached:
            continue
        first = at - _matches(words[:at], words[: at + period], True)
        end = at + period + _matches(words[at:], words[at + period :], False)
        last, reached = period, end - period
        if end - first >= MIN_REPEATS * period:
            found[first, end] = min(period, found.get((first, end), period))
    runs = np.array([(a, b - a, p) for (a, b), p in found.items()], np.int64).reshape(-1, 3)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(offset, runs[:, 0], side="right") - 1
    return np.column_stack([owner, runs[:, 0] - offset[owner], runs[:, 1:]])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_words``, its ``runs`` and the ``collapsed`` text.

    Words end at ASCII white space; null texts have none. Each run gives its start, counted in words
    from 0, its length and its period. ``collapsed`` holds the words, joined by single spaces, that no
    run repeats: of each run the first period stays, unless another run repeats it.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))

    def collapse(ids: pa.Array, texts: list[list[bytes]], numbers: list[np.ndarray]) -> pa.RecordBatch:
        runs = find_runs(numbers)
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        kept = list(texts)
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            _, start, length, period = runs[bounds[k] : bounds[k + 1]].T
            change = np.zeros(len(texts[k]) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept[k] = [texts[k][i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        fields = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields)
        columns = [ids, pa.array(map(len, texts), pa.int64()), lists, pa.array((b" ".join(t).decode() for t in kept), pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        for batch in batches:
            ids, begin, texts, numbers, size = batch.column(0), 0, [], [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py().split())
                numbers.append(np.fromiter(map(known.__getitem__, texts[-1]), np.int64, len(texts[-1])))
                size += len(texts[-1])
                if size >= SLICE_WORDS or row == batch.num_rows:
                    yield collapse(ids.slice(begin, row - begin), texts, numbers)
                    begin, texts, numbers, size = row, [], [], 0
                    if len(known) > CACHE_WORDS:
                        known.clear()

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each text's number of runs, its most repeated one, and digests of all runs and of what stays.

    The most repeated run has the greatest ratio of length to period, compared exactly; then the
    smallest start and period count.
    """
    better = "l.length * r.period > r.length * l.period"
    equal = "l.length * r.period = r.length * l.period"
    best = F.expr(f"aggregate(runs, runs[0], (r, l) -> if({better} or {equal} and (l.start, l.period) < (r.start, r.period), l, r))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')")
    exponent = F.expr("1000 * best.length div best.period")
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", exponent.alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
