"""Exact duplicates, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import random
import re
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from linework.llm import exact_dedup, repeats, simhash
from linework.llm.components import connected_components
from linework.session import saved

SCHEMA = "doc_id long, text string, key string, digest int, row string, bucket int"
WORDS = ["tide", "harbour", "lantern", "copper", "meadow", "signal", "orchard", "velvet", "granite", "compass", "ember", "quartz"]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with nulls, empty and long texts, case variants, copies and a repeated row."""
    long = prose(1, 4000)
    texts = [None, "", " \n ", "Ä b C", "ä b c", "Ä B c", long, long.upper(), long + " end", prose(2, 80), prose(2, 80) + " x", prose(3, 2), "one"]
    texts += [prose(s, 60) + " " + prose(9, 40) for s in range(20, 26)]
    return [*((i, t) for i, t in enumerate(texts)), (9, texts[9]), (None, "one"), (None, "alone")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "k", 1, "r", 2) for i, t in rows], SCHEMA)


def test_exact_duplicates(spark, rows):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(lower), []).append(i)
    want = []
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep) for i in ids]
    got = [tuple(r) for r in exact_dedup.exact_duplicates(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_dropping_exact_duplicates_keeps_columns_and_one_row_each(spark, rows):
    docs = frame(spark, rows)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    verdicts = exact_dedup.exact_duplicates(docs).where("kept").collect()
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted({r["doc_id"] for r in verdicts} - {None})
    assert ids.count(None) == 2


def test_near_duplicates(spark, rows):
    def bits(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [bits(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            group = [group[a] if g == group[b] else g for g in group]
    first = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{p:016x}", first[g]) for (i, _), p, g in zip(rows, prints, group)]
    got = [tuple(r) for r in simhash.near_duplicates(frame(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("bucket_rows", [20_000, 5])
def test_links_join_all_fingerprints_within_the_radius(spark, bucket_rows):
    chance = random.Random(5)
    points = {0, -1}
    for _ in range(40):
        point = chance.getrandbits(64)
        for _ in range(6):
            points.add(point - (1 << 64) if point >> 63 else point)
            for _ in range(chance.choice([1, 2, 3])):
                point ^= 1 << chance.randrange(64)
    points = sorted(points)
    root = {p: p for p in points}
    for a, b in combinations(points, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2 and root[a] != root[b]:
            root = {k: root[a] if v == root[b] else v for k, v in root.items()}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in points], "point long"), bucket_rows=bucket_rows)
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    pairs = lambda of: {(a, b) for a, b in combinations(points, 2) if of(a) == of(b)}
    assert pairs(lambda p: got.get(p, p)) == pairs(root.get)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("hot_documents", [repeats.HOT_DOCUMENTS, 2])
def test_repeated_strings_are_removed(spark, rows, monkeypatch, hot_documents):
    monkeypatch.setattr(repeats, "HOT_DOCUMENTS", hot_documents)
    rows = [r for r in rows if r[0] is not None and r != rows[9]] + [(90, "ab" * 70), (91, "x" + "ab" * 40), (92, prose(2, 80)[30:79]), (93, prose(2, 80)[30:80])]
    seen: dict[bytes, int] = {}
    for i, t in rows:
        data = (t or "").encode()
        for p in range(len(data) - 49):
            seen[data[p : p + 50]] = min(i, seen.get(data[p : p + 50], i))
    want = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - 49):
            if seen[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        want[i] = (len(data), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), bytes(b for b, g in zip(data, gone) if not g))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(frame(spark, rows)).collect()}
    assert got == want


def test_groups_of_equal_strings():
    text = np.array([*(ord(c) for c in "banana bandana ban"), 0])
    groups = repeats.shared_prefix_groups(text, 3)
    whole = "banana bandana ban"
    for a, b in combinations(range(len(whole) - 2), 2):
        assert (groups[a] == groups[b]) == (whole[a : a + 3] == whole[b : b + 3])


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0


def test_other_texts_of_a_dropped_id_stay(spark):
    first, second = prose(1, 90), prose(2, 90)
    docs = spark.createDataFrame([(1, first), (1, second), (2, first)], "doc_id long, text string")
    assert {tuple(r) for r in exact_dedup.drop_exact_duplicates(docs).collect()} == {(1, second), (2, first)}
    docs = spark.createDataFrame([(1, first), (2, second), (2, first)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.drop_near_duplicates(docs).collect()} == {(1, first), (2, second)}


def test_only_possible_copies_are_shuffled_to_find_anchors(spark, rows, monkeypatch, capsys):
    monkeypatch.setattr(repeats, "HOT_DOCUMENTS", 2)
    plans = {}

    def explained(df, name):
        df.explain("formatted")
        plans[name] = capsys.readouterr().out.split("\n\n")
        return saved(df, name)

    monkeypatch.setattr(repeats, "saved", explained)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        repeats.remove_repeats(frame(spark, rows))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for name in ("shared-anchors", "hot-contexts"):
        steps = plans[name]
        shuffled = [before for before, step in zip(steps, steps[1:]) if re.search(r"Exchange\s*\nInput .*\btext#", step)]
        assert shuffled and all("_filter_bits#" in before for before in shuffled)
