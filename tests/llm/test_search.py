"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from linework.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, term string, score long, docs int"


def ranking(rows, queries, size):
    texts = [(-math.inf if i is None else i, i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in rows]
    n, words = sum(1 for *_, c in texts if c), sum(sum(c.values()) for *_, c in texts)
    df = Counter(t for *_, c in texts for t in c)
    out = []
    for item, query in queries.items():
        found = []
        for order, i, held in texts:
            m, score = 75 + 25 * sum(held.values()) * n // max(words, 1), 0
            for t in TERM.findall(query.translate(LOWER)):
                if t in held:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m))
            if score > 0:
                found.append((-score, order, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(found, key=lambda x: x[:2])[:size], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of common and rare words, with ties, repeated rows, nulls and a long text."""
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.6)) % 400}" for _ in range(60_000)]
    texts = [" ".join(r.choices(words, k=r.randint(1, 60))) for _ in range(1500)]
    texts += [None, "", " .,! ", "É é ÉCOLE école_W1-w1", "rare", "rare", "RARE!", " ".join(words)]
    return [*enumerate(texts), (7, texts[7]), (None, "rare rare"), ((1 << 60) + 3, "rare w9")]


@pytest.mark.parametrize("postings,stretch", [(search.BLOCK_POSTINGS, search.STRETCH), (3000, 64)])
def test_ranking_equals_scoring_everything(spark, rows, monkeypatch, postings, stretch):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "STRETCH", stretch)
    r = random.Random(6)
    queries = {k: " ".join(f"w{int(r.paretovariate(0.5)) % 400}" for _ in range(r.randint(1, 30))) for k in range(40)}
    queries |= {100: "Rare école w1 w1 unheard", 101: "unheard", 102: ""}
    index = search.build_index(spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(3))
    items = spark.createDataFrame([*queries.items(), (100, queries[100]), (103, None)], "item_id long, text string")
    got = search.search(index, items)
    assert sorted(map(tuple, got.collect())) == sorted(ranking(rows, queries, 20))


def test_queries_beyond_one_pass(spark, rows, monkeypatch):
    monkeypatch.setattr(search, "QUERY_BYTES", 200)
    queries = {k: f"w{k} w{k + 1} rare" for k in range(12)}
    index = search.build_index(spark.createDataFrame(rows, "doc_id long, text string"))
    got = search.search(index, spark.createDataFrame(list(queries.items()), "item_id long, text string"), size=3)
    assert sorted(map(tuple, got.collect())) == sorted(ranking(rows, queries, 3))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search.search(search.build_index(none), items).count() == 0
    assert search.search(search.build_index(items.toDF("doc_id", "text")), items.limit(0)).count() == 0
