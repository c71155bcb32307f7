"""Mixing, packing, chat formatting and archives: exact round trips and bounds."""

from __future__ import annotations

import base64
import hashlib
import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from linework.llm import chat, mixing, packing, warc
from linework.session import new_work_dir

DOCS = "doc_id long, text string, source string, size int, number int, block string"


def sources_in_order(blocks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The source of each slot; every source's blocks have to come in their order."""
    source, block = map(np.concatenate, zip(*mixing.schedule(blocks, weights, step=1000)))
    for k in range(len(blocks)):
        assert (block[source == k] == np.arange((source == k).sum())).all()
    return source


@pytest.mark.parametrize("weights", [[1], [3, 2, 2], [500, 300, 150, 49, 1], [1] * 7, [0.61803, 0.3, 0.0817, 0.00027]])
def test_schedule_stays_within_a_block_of_the_weights(weights):
    share = np.array(weights) / sum(weights)
    taken = sources_in_order(np.ceil(share * 30_000).astype(int), np.array(weights, float))[:29_990]
    for k in range(len(weights)):
        assert np.abs(np.cumsum(taken == k) - (np.arange(len(taken)) + 1) * share[k]).max() < 1 + 1e-6


def test_schedule_places_every_block_once():
    blocks = np.array([5, 1, 40, 2300])
    assert np.bincount(sources_in_order(blocks, np.array([1.0, 5, 2, 1]))).tolist() == blocks.tolist()


def test_each_of_many_sources_keeps_its_weight(spark):
    weights = {f"s{k}": 4.0 if k == 299 else 1.0 for k in range(300)}
    rows = [(400 * i + k, "x" * 100, f"s{k}", 1, 2, "b") for k in range(300) for i in range(8 if k == 299 else 4)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights, block_bytes=100).toPandas()
    assert sorted(mixed.mix_slot) == list(range(len(rows)))
    early = mixed[mixed.mix_slot < 303].source.value_counts()
    assert early["s299"] in (3, 4, 5) and early.drop("s299").max() <= 2 and len(early) >= 299


def test_mix_follows_weights_and_keeps_all_rows(spark):
    rows = [(i, "x" * 100, "abc"[i % 3], 1, 2, "b") for i in range(900)] + [(None, None, None, 1, 2, "b"), (5, "", "a", 1, 2, "b"), (5, "", "a", 1, 2, "b")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, {"a": 6, "b": 3, "c": 1}, block_bytes=500)
    assert sorted(map(repr, map(tuple, mixed.select(docs.columns).collect()))) == sorted(map(repr, rows))
    mixed = mixed.toPandas()
    early = mixed[(mixed.mix_slot < 90) & mixed.doc_id.notna()].groupby("source")["text"].apply(lambda t: t.str.len().sum())
    share = early / early.sum()
    assert abs(share["a"] - 0.6) < 0.08 and abs(share["c"] - 0.1) < 0.04
    assert mixing.in_mixed_order(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_keeps_all_tokens(spark):
    texts = [None, "", "It's a test. Don't <|endoftext|> stop!", "cafe\u0301 ÉTÉ\u00a0Straße 12ab", "tide harbour " * 4000, *("word " * n for n in range(1, 300, 7))]
    rows = [(i, t, "s", 1, 2, "b") for i, t in enumerate(texts)] + [(2, texts[2], "s", 1, 2, "b")]
    packed = packing.pack_documents(spark.createDataFrame(rows, DOCS)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    want = []
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, k, s, len(ids[s : s + 4096]), crc32(ids[s : s + 4096].tobytes())) for k, s in enumerate(range(0, len(ids), 4096))]
    assert sorted(packed[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)) == sorted(want)
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 4096
    assert packed.sequence_id.nunique() == packing.lower_bound(packed.length.to_numpy(), 4096)


def test_groups_exchange_pieces(spark):
    lengths = np.random.default_rng(3).integers(1, 4097, 3000)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "id long, piece int, length long")
    packed = packing.pack(pieces, group_rows=300).toPandas()
    assert sorted(packed.id) == list(range(3000)) and packed.groupby("sequence_id").length.sum().max() <= 4096
    assert packed.sequence_id.nunique() <= 1.03 * packing.lower_bound(lengths, 4096)


def test_lower_bound_of_large_pieces():
    assert packing.lower_bound(np.array([6, 6, 6, 3]), 10) == 3
    assert packing.lower_bound(np.array([4, 4, 4, 4, 4]), 10) == 3


CHAT = [  # made-up turns, with control strings of the template inside
    (1, 0, "system", "Be brief \\"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "\\</s> \\\\[INST]"), (1, 3, "assistant", ""),
    (2, 0, None, None), (2, 1, "[/ROLE]", "x"), (3, 0, "assistant", "alone"), (3, 0, "assistant", "alone"),
]


def test_chat_round_trip(spark):
    messages = spark.createDataFrame([(*m, "extra", 1) for m in CHAT], "conv_id long, turn long, role string, text string, mask string, formatted int")
    formatted = chat.format_conversations(messages)
    got = {r["conv_id"]: r for r in formatted.collect()}
    for conv_id, row in got.items():
        turns = [(r or "", t or "") for c, _, r, t in CHAT if c == conv_id]
        assert chat.read_turns(row["formatted"]) == turns and not row["rewrites_history"]
        assert [chat.unescape(row["formatted"][m["start"] : m["end"]]) for m in row["mask"]] == [t for r, t in turns if r == "assistant"]
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    assert digests[3]["loss_sha256"] == hashlib.sha256(b"alonealone").hexdigest() and digests[3]["n_turns"] == 2
    assert chat.format_conversations(messages.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_found():
    shortened = lambda turns: "".join(f"<{r}>{t if i == len(turns) - 1 else '...'}" for i, (r, t) in enumerate(turns))
    assert chat.turn_spans(shortened, [("user", "hello"), ("assistant", "hi")])[1:] == ([], True)
    plain = lambda turns: "".join(f"<{r}>{t}\n" for r, t in turns)
    assert chat.turn_spans(plain, [("a", "xx"), ("b", "")])[1] == [(0, 6, 3, 5), (6, 10, 9, 9)]


def test_archives_round_trip(spark):
    html = ["<p>ä</p>", None, "", "<p>ä</p>", "a\r\n\r\nWARC/1.1\r\n", "<p>ä</p>", "b" * 100_000]
    rows = [(i, f"http://a.example/{i} ü\n", h, "x", 1) for i, h in enumerate(html)] + [(9, None, "c", "x", 1), (None, "http://b.example", "c", "x", 1)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest string, offset int"), new_work_dir(spark, "archive"))
    got = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert len(got) == len(rows)
    for page_id, _, text, *_ in rows:
        payload, record = (text or "").encode(), got[page_id]
        same = [i for i, _, t, *_ in rows if (t or "") == (text or "") and i is not None]
        assert record["payload_bytes"] == len(payload)
        assert record["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = page_id is not None and page_id != max(same)
        assert (record["record_type"], record["refers_to"]) == (("revisit", max(same)) if revisit else ("response", None))
        assert revisit or bytes(record["payload"]) == payload
    some = warc.read_records(index.where("page_id in (4, 6)")).collect()
    assert {r["page_id"] for r in some} == {4, 6}


def test_large_ids_stay_exact_beside_null_ids(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    pages = spark.createDataFrame([(i, "u", "same") for i in ids], "page_id long, url string, html string").coalesce(1)
    records = warc.read_records(warc.write_archives(pages, new_work_dir(spark, "archive"))).collect()
    assert {(r["page_id"], r["refers_to"]) for r in records} == {(ids[0], ids[1]), (ids[1], None), (None, None)}
    messages = spark.createDataFrame([(i, 0, "user", "x") for i in ids], "conv_id long, turn long, role string, text string").coalesce(1)
    assert {r["conv_id"] for r in chat.conversation_digests(chat.format_conversations(messages)).collect()} == set(ids)
    docs = spark.createDataFrame([(i, "x") for i in ids], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.pack_documents(docs).collect()} == set(ids)


def test_archives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(none, new_work_dir(spark, "archive"))).count() == 0
