"""Periodic runs against comparing all words at all distances."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linework.llm import runs


def every_run(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(6, 4 * period):
                found.setdefault((i, end - i + period), period)
            i = max(end, i + 1)
    return sorted((a, n, p) for (a, n), p in found.items())


stretch = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 9), st.integers(0, 39))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(stretch, max_size=4), min_size=1, max_size=4))
def test_runs_equal_brute_force(parts):
    texts = [[w for base, times, cut in text for w in (base * times)[: len(base) * times - cut]] for text in parts]
    got = runs.find_runs([np.array(t, np.int64) for t in texts])
    assert [tuple(r) for r in got.tolist()] == [(k, *r) for k, t in enumerate(texts) for r in every_run(t)]


def test_long_period_is_found():
    base = np.random.default_rng(1).permutation(5000)
    text = np.concatenate([[9999] * 3, np.tile(base, 5)[:21_000], [8888]])
    assert runs.find_runs([text, np.arange(10)]).tolist() == [[0, 3, 21_000, 5000]]


def test_documents_keep_one_period_of_each_run(spark):
    r = random.Random(2)
    base = [f"word{r.randint(0, 9)}" for _ in range(30)]
    texts = [None, "", " \n", "one", "go " * 7 + "stop", "a b\tc\n" * 4 + "d", " ".join(base * 5), "\xa0x " * 6, "go " * 7 + "stop"]
    rows = [(i if i != 3 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string")
    got = {row["doc_id"]: row for row in runs.periodic_runs(docs).collect()}
    assert got.keys() == {0, 1, 2, None, 4, 5, 6, 7, 8}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        want = every_run(words)
        again = {w for a, n, p in want for w in range(a + p, a + n)}
        assert [tuple(x) for x in got[i]["runs"]] == want
        assert got[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in again)
    digests = {row["doc_id"]: row for row in runs.run_digests(runs.periodic_runs(docs)).collect()}
    assert tuple(digests[4])[1:6] == (1, 0, 7, 1, 7000)
    assert tuple(digests[0])[1:6] == (0, None, None, None, None)
    assert runs.run_digests(runs.periodic_runs(docs.limit(0))).count() == 0
