"""Toxicity, quality rules and the secret scan on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from linework.llm import quality, secrets, toxicity
from linework.llm.tables import table
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, score int, length int"


def test_gradients_match_differences():
    random_ = np.random.default_rng(1)
    network = toxicity.Network(3)
    x, there = random_.standard_normal((4, 6, 3)).astype(np.float32), np.arange(6) < np.array([[6], [3], [1], [5]])
    target = np.array([1, 0, 1, 0])
    loss = lambda: float(np.mean(np.logaddexp(0, network.score(x, there)) - target * network.score(x, there)))
    for name, gradient in network.gradients(x, there, target).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before = network.p[name][at]
        network.p[name][at] = before + 1e-2
        up = loss()
        network.p[name][at] = before - 1e-2
        slope = (up - loss()) / 2e-2
        network.p[name][at] = before
        assert slope == pytest.approx(gradient[at], rel=0.05, abs=1e-3), name


def test_toxicity_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    docs, labels = (table(spark, folder, name) for name in ("documents", "labels"))
    scored = toxicity.toxicity_of_documents(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic = scored.toxic == 1
    assert (scored.predicted[toxic] == 1).mean() > 0.85
    assert (scored.predicted[~toxic] == 1).mean() < 0.01


def test_toxicity_of_odd_rows(spark):
    classifier = toxicity.Classifier.fit(["a fine day", "you utter scoundrel", ""] * 8, [0, 1, 0] * 8)
    rows = [(1, None, None, None, 1, 2), (1, None, None, None, 1, 2), (None, "scoundrel " * 5000, "en", "s", 1, 2), (3, "!!! 12", "en", "s", 1, 2)]
    scored = toxicity.with_toxicity(spark.createDataFrame(rows, DOCS), classifier, score_col="toxicity").collect()
    assert len(scored) == 4 and all(0 <= r["toxicity"] <= 1 for r in scored)
    assert toxicity.Classifier.fit([], []).score(["x", ""]).max() < 0.5


def test_long_texts_score_alike_in_stretches(monkeypatch):
    chance = random.Random(3)
    words = ["fine", "Σας", "day", "scoundrel", "rest", "x1y", "-", "\n"]
    texts = [" ".join(chance.choices(words, k=n)) for n in (0, 3, 900, 4000, 50)] + ["a" * 3000]
    classifier = toxicity.Classifier.fit(["a fine day", "you utter scoundrel", ""] * 8, [0, 1, 0] * 8)
    whole = classifier.score(texts)
    monkeypatch.setattr(toxicity, "SLICE_CHARS", 500)
    assert np.allclose(classifier.score(texts), whole, atol=1e-6)


def test_quality_counts_and_verdicts(spark):
    chance = random.Random(4)
    words = ["".join(chance.choices("abdeilnorst", k=chance.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    rows = [(i, text(200), "en", "s", 1, 2) for i in range(60)]
    odd = "one two three\none two three\n \none\u00a0two #|"
    rows += [(100, odd, None, None, 1, 2), (101, None, "en", "s", 1, 2), (102, "ab cd " * 100, "en", "s", 1, 2), (103, "\u4e00\u4e8c\u4e09 \u0e01\u0e02 " * 1 + " ".join(chr(0x4E00 + 37 * i) * 2 for i in range(200)), "en", "s", 1, 2)]
    got = {r["doc_id"]: r for r in quality.quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i]["kept"] for i in range(60))
    assert [got[100][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [8, 31, 2, 1, 6]
    assert [got[101][c] for c in ("n_words", "word_chars", "base_failed", "kept")] == [0, 0, True, False]
    assert got[102]["base_failed"] and not got[103]["base_failed"] and not got[103]["kept"]
    assert quality.quality_rules(spark.createDataFrame([], DOCS)).count() == 0


def test_secret_scan_learns_from_neighbours(spark):
    # Keys and texts are made up for this test.
    chance = random.Random(6)
    key = lambda: "".join(chance.choices("0123456789abcdef", k=40))
    rows = [(i, f'set token = "{key()}" now' if i % 2 else f"at commit {key()} now", "en", "src/app.py", 1, 2) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    found = secrets.candidates(docs)
    model = secrets.train(found.where("id < 300").withColumn("label", F.col("id") % 2), [])
    scored = secrets.secret_findings(docs.where("doc_id >= 300"), model, []).collect()
    assert len(scored) == 100 and all(r["is_secret"] == bool(r["doc_id"] % 2) for r in scored)
    empty = spark.createDataFrame([(1, None, None, None, 1, 2), (2, "", None, None, 1, 2)], DOCS)
    assert secrets.secret_findings(empty, model, []).count() == 0


def test_secret_scan_after_observed_rows_and_with_one_label(spark):
    watched = Observation("rows")
    spark.range(5).observe(watched, F.count("*").alias("n")).collect()
    assert watched.get["n"] == 5
    docs = spark.createDataFrame([(i, f"key = {'abcdefghijklmnopqrst'[i:]}ABCDEFGHIJKLMNOP", "en", "s", 1, 2) for i in range(4)], DOCS)  # made up for this test
    model = secrets.train(secrets.candidates(docs).withColumn("label", F.lit(0)), [])
    assert [(r["score"], r["is_secret"]) for r in secrets.secret_findings(docs, model, []).collect()] == [(0, False)] * 4


def found_in(spark, text: str) -> list[tuple[str, str]]:
    found = secrets.candidates(spark.createDataFrame([(1, text, "en", "s", 1, 2)], DOCS))
    return [(r["value"], r["before"]) for r in found.collect()]


def test_every_key_of_a_word_is_a_candidate(spark):
    first, second = "9f8e7d6c5b4a39281706", "0a1b2c3d4e5f60718293"  # made up for this test
    text = f'see {{"aws_secret_access_key":"{first}","again":"{first}","x":["{second}"]}} end'
    assert found_in(spark, text) == [
        ("aws_secret_access_key", 'see {"'), (first, 'see aws_secret_access_key":"'), (first, f'see {first}","again":"'), (second, f'see {first}","x":["'),
    ]


def test_names_of_unquoted_assignments_are_neighbours(spark):
    key = "9f8e7d6c5b4a3928170655"  # made up for this test, as are the names
    assert found_in(spark, f"API_KEY={key}") == [(key, "API_KEY=")]
    assert found_in(spark, f"a LONG_SERVICE_API_KEY={key}== b") == [("LONG_SERVICE_API_KEY", "a "), (f"{key}==", "a LONG_SERVICE_API_KEY=")]
    assert found_in(spark, "MTIzNDU2Nzg5MA==") == [("MTIzNDU2Nzg5MA==", "")]


def test_words_in_joined_names_are_known(spark):
    found = spark.createDataFrame([("getUserNameFromDatabase1", "", "", ""), ("HTTPServer_name00000", "", "", "")], "value string, before string, after string, path string")
    rows = secrets.with_features(found, ["user", "name", "from", "database", "server", "http"]).select("features_of.dictionary").collect()
    assert [r[0] for r in rows] == [20 / 24, 14 / 20]
