"""Every stage of the corpus pipeline on odd rows, extra columns and empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

KIND = (
    "doc_id long, text string, lang string, source string, toxicity string, mix_slot string, mix_offset string, "
    "id string, size string, length string, row struct<id: int>, kept boolean"
)
EXTRA = ("mine", "first", "second", "x", "y", "z", (1,), False)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


@pytest.fixture
def tables(spark, tmp_path):
    def write(docs: list, labels: list) -> str:
        spark.createDataFrame([(*d, *EXTRA) for d in docs], KIND).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_stages_keep_columns_and_one_row_of_each_text(spark, tables):
    long, near = prose(1, 30_000), prose(2, 3000)
    docs = [
        (1, prose(3, 60), "en", "web"), (2, prose(3, 60).upper(), "en", "web"), (3, None, None, None), (4, "", "en", "books"),
        (5, long, "en", "web"), (6, near, "en", "books"), (7, near + " end", "en", None), (8, prose(4, 60), None, "web"),
        (8, prose(4, 60), None, "web"), (None, prose(5, 60), "en", "web"),
    ]
    folder = tables(docs, [(1, 0), (8, 0), (3, None)])
    rows = corpus_pipeline.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, rows, folder), "stage")
        assert after.schema.simpleString() == rows.schema.simpleString(), name
        rows = after
    left = rows.collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 2, 4, 5, 6, 8]
    assert {tuple(r)[4:] for r in left} == {(*EXTRA[:6], (1,), False)}
    packed = corpus_pipeline.pack(spark, rows, folder).collect()
    assert {r.doc_id for r in packed} == {None, 2, 4, 5, 6, 8}


def test_sequences_follow_the_mix(spark, tables):
    docs = [(i, prose(i, 300 + 7 * i), "en", "web" if i % 3 else "books") for i in range(60)]
    rows = corpus_pipeline.table(spark, tables(docs, []), "documents")
    places = {r.doc_id: (r.mix_slot, r.mix_offset) for r in corpus_pipeline.mixing.mix_sources(rows).collect()}
    packed = corpus_pipeline.pack(spark, rows, "").toPandas()
    assert sorted(packed.doc_id) == list(range(60))
    longest = packed.sort_values(["sequence_id", "length"], ascending=[True, False]).drop_duplicates("sequence_id")
    followed = [places[i] for i in longest.doc_id]
    assert len(followed) > 5 and followed == sorted(followed)


def test_empty_tables_give_no_sequences(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).count() == 0
