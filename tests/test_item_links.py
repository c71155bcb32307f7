"""Items that move together and counts with damaged IDs, on small made-up inputs."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linework.operators import comovement, recovery

SITED = "line_seq long, site string, item_id string, event_time timestamp, qty long"
PARSED = "line_seq long, file_id long, item_id string, description string, event_time timestamp, qty long"
START = datetime(1969, 10, 1, tzinfo=timezone.utc)  # the days cross the epoch


def shared_moves(rows: list[tuple]) -> dict[tuple[str, str], tuple[int, int]]:
    """Brute force over all pairs of items: site-days on which both moved, and moved the same way."""
    last = {}
    for seq, site, item, at, qty in rows:
        key = site, item, (at - START).days
        last[key] = max(last.get(key, (at, seq, qty)), (at, seq, qty))
    moves, before = {}, {}
    for site, item, day in sorted(last, key=lambda k: k[2]):
        qty = last[site, item, day][2]
        if before.get((site, item), qty) != qty:
            moves.setdefault(item, {})[site, day] = qty > before[site, item]
        before[site, item] = qty
    found = {}
    for a, b in combinations(sorted(moves), 2):
        both = moves[a].keys() & moves[b].keys()
        found[a, b] = len(both), sum(moves[a][k] == moves[b][k] for k in both)
    return found


@pytest.mark.parametrize("block_items", [500, 4])
def test_pairs_equal_brute_force_however_items_are_dealt(spark, block_items):
    made = random.Random(5)
    rows = []
    for day in range(200):
        trend = made.choice([0, 5, 9])
        for k in range(14):
            for site in ("a", None):
                if made.random() < 0.8:
                    qty = trend if k < 6 and made.random() < 0.7 else made.choice([0, 5, 9, -(1 << 63), (1 << 63) - 1])
                    rows += [(len(rows) + i, site, f"item {k}", START + timedelta(days=day, hours=made.choice([1, 2])), qty + i * (qty == 5)) for i in range(made.choice([1, 1, 2]))]
    want = {pair: (n, same) for pair, (n, same) in shared_moves(rows).items() if 2 * same > n and (2 * same - n) ** 2 >= 9 * n}
    found = comovement.items_moving_together(spark.createDataFrame(rows, SITED), block_items=block_items).collect()
    assert want and {(r.item_a, r.item_b): (r.n, r.same) for r in found} == want and len(found) == len(want)


def test_two_blocks_meet_once_with_all_their_moves():
    days = list(range(1, 13))
    moves = {"a": days, "b": days, "c": [-d for d in days], "d": days[:8]}
    rows = pa.table({"block": [0, 1, 1, 1], "item_id": list(moves), "moves": pa.array(moves.values(), pa.list_(pa.int32()))})
    found = comovement._high_scores(3.0)((pa.scalar(0), pa.scalar(1)), iter(rows.to_batches()))
    assert [r for batch in found for r in batch.to_pylist()] == [{"item_a": "a", "item_b": "b", "n": 12, "same": 12}]


def test_nothing_moves_in_an_empty_table(spark):
    assert comovement.items_moving_together(spark.createDataFrame([], SITED)).count() == 0
    with pytest.raises(ValueError):
        comovement.items_moving_together(spark.createDataFrame([], SITED), min_score=0)


def test_texts_left_after_deletions(spark):
    left = spark.range(1).select(recovery.shortened(F.lit("abé"), 2).alias("left")).first()[0]
    assert sorted(left) == sorted(["abé", "ab", "aé", "bé", "a", "b", "é"])


def test_damaged_ids_get_the_one_code_that_fits(spark):
    known = [("QRS100001", "Tin Mugs"), (" qrs100001 ", "tin mugs"), ("QRS100021", "TIN MUGS"), ("LMN555555", "Rope"), ("LMN5555555", "Rope"), ("QRS100001", " ")]
    written = {
        "QS100001": ("Tin Mugs", "QRS100001", 1), " qs100001 ": ("TIN mugs", "QRS100001", 1), "QRS1000X1": ("Tin Mugs", None, None),  # two codes are as near
        "ÄÖN555555": ("rope", "LMN555555", 2), "LMN-55-55-55": ("Rope", "LMN555555", 3), "L-M-N-55-5555": ("Rope", None, None),
        "QRS10000": ("Rope", None, None), "": ("Rope", None, None), "QS10000": (" ", None, None), "LM55555": ("Rope", "LMN555555", 2),
    }
    at = START
    typed = spark.createDataFrame([(k, 1, item, text, at, 1) for k, (item, text) in enumerate(known)], PARSED)
    rows = [(k, 2, item, text, at, k) for k, (item, (text, _, _)) in enumerate([*written.items()] * 2)]
    found = recovery.recovered_counts(spark.createDataFrame(rows, PARSED), typed).collect()
    assert len(found) == len(rows) and {r.line_seq for r in found} == set(range(len(rows)))
    assert {r.written_id: (r.code, r.edits) for r in found} == {item: want[1:] for item, want in written.items()}
    assert recovery.recovered_counts(typed.limit(0), typed).count() == 0


def test_codes_are_compared_in_any_number_of_tasks(spark):
    written = spark.createDataFrame([("rope", "LMN55555")], "text string, written string")
    codes = spark.createDataFrame([("rope", "LMN555555"), ("rope", "QRS100001")], "text string, code string")
    for tasks in (None, 3):
        assert [tuple(r) for r in recovery.nearest_codes(written, codes, tasks=tasks).collect()] == [("rope", "LMN55555", "LMN555555", 1)]
