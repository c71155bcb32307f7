"""Removal of long byte strings that an earlier document holds already.

A string of ``MIN_BYTES`` bytes is found by its anchor, the run of ``ANCHOR_BYTES`` bytes in it with the
smallest hash: equal strings have equal anchors at equal places. Only strings whose anchor occurs in
several documents are compared, and only with those that share the anchor. They are compared exactly,
through a Burrows-Wheeler transform of their surroundings. Passages that a large part of all documents
share would gather in one task there, so their strings are grouped by Spark instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tables import key_filter, mark_matches, table
from linework.session import saved

MIN_BYTES = 50
ANCHOR_BYTES = 24
# Bytes of surroundings that are compared at a time; more only where one anchor has more.
BLOCK_BYTES = 500_000
# Anchors that more documents share are compared string by string, spread over tasks.
HOT_DOCUMENTS = 20_000

_MIX = 0x9E3779B97F4A7C15
_NO_ID = -(1 << 63)


def anchors(text: bytes, size: int = MIN_BYTES, width: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """The anchors' hashes of all strings of ``size`` bytes in ``text``, as runs of equal ones.

    Returns where each run starts, with the number of strings at the end, and its hash.
    """
    count = len(text) - size + 1
    if count < 1:
        return np.zeros(1, np.int64), np.empty(0, np.int64)
    part, length, total, done = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, None, 0
    factor = _MIX
    while True:  # hashes of 1, 2, 4... bytes, of which those that make up the width are joined
        if width & length:
            piece = part[done:]
            total = piece if total is None else total[: len(piece)] * np.uint64(factor) + piece[: len(total)]
            done += length
        if done == width:
            break
        part = part[:-length] * np.uint64(factor) + part[length:]
        factor, length = factor * factor % (1 << 64), 2 * length
    total = (total ^ (total >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    least, span, places = total ^ (total >> np.uint64(29)), 1, size - width + 1
    while 2 * span <= places:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if span < places:
        least = np.minimum(least[: span - places], least[places - span :])
    least = least.view(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return np.append(starts, count), least[starts]


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` and the rank of each; equal ones share a rank."""
    order = np.argsort(keys)
    inside, rank = keys[order], np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.concatenate([[False], inside[1:] != inside[:-1]]))
    return order, rank


def shared_prefix_groups(text: np.ndarray, size: int) -> np.ndarray:
    """For each place of ``text`` the number of its group: places with equal next ``size`` symbols.

    Strings that hold a 0, the symbol that ends the text and may part it, have no defined group.

    Suffixes are put in order, and their Burrows-Wheeler transform tells for each suffix the place in
    that order of the suffix one symbol shorter. Starting with the longest prefixes below ``size`` that
    ordering has compared, all intervals of suffixes with a common prefix are extended backwards by one
    symbol at a time, breadth first. Each pass parts the neighbours that differ in the last symbol of its
    length; the last pass is ``size``.
    """
    n = len(text)
    padded = np.concatenate([text.astype(np.int64), np.zeros(8, np.int64)])
    rank = np.zeros(n, np.int64)
    for i in range(7):  # seven symbols of nine bits
        rank = rank << 9 | padded[i : n + i]
    (order, rank), known = _ranked(rank), 7
    prefix, shared = text, 1
    while known < size:
        prefix, shared = rank, known
        after = np.concatenate([rank[known:] + 1, np.zeros(min(known, n), np.int64)])
        (order, rank), known = _ranked(rank * (n + 1) + after), 2 * known
    transform = text[order - 1].astype(np.uint16)
    shorter = np.argsort(transform, kind="stable")
    prefix = prefix[order]
    border = np.concatenate([[1], prefix[1:] != prefix[:-1]]).astype(np.int32)
    open_ = np.flatnonzero(border == 0)
    here, before = shorter[open_], shorter[open_ - 1]
    for length in range(shared + 1, size + 1):
        interval = np.cumsum(border, dtype=np.int32)
        apart = interval.take(here) != interval.take(before)
        border[open_] = apart
        if length % 8 == 0:  # neighbours once apart stay so; dropping them each time would cost more than it spares
            open_, here, before = open_[~apart], here[~apart], before[~apart]
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(border)
    return group


def _earliest(contexts: list[bytes], first: np.ndarray, size: int) -> np.ndarray:
    """For each string of ``size`` bytes in each context, the smallest document that holds it."""
    text = np.frombuffer(b"\0".join(contexts) + b"\0", np.uint8).astype(np.int64) + 1
    length = np.array([len(c) for c in contexts])
    starts = np.cumsum(length + 1) - length - 1
    text[starts + length] = 0
    group = shared_prefix_groups(text, size)
    strings = length - size + 1
    group = group[_ranges(starts, strings)]
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, np.repeat(first, strings))
    return least[group]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``lengths[i]`` numbers from ``starts[i]`` on, for all i in turn."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is in ascending order."""
    return np.searchsorted(known, values, "right") > np.searchsorted(known, values)


def _removed(frame: pd.DataFrame, size: int) -> pd.DataFrame:
    """Stretches to remove in rows of anchor, doc, text_key, start and context, whole anchors each."""
    context, texts = pd.factorize(frame["context"])
    strings = np.array([len(t) for t in texts]) - size + 1
    doc, start = frame["doc"].to_numpy(), frame["start"].to_numpy()
    first = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(first, context, doc)
    anchor = np.empty(len(texts), np.int64)
    anchor[context] = frame["anchor"].to_numpy()
    _, which, number = np.unique(anchor, return_inverse=True, return_counts=True)
    alone = number[which] == 1  # the only context of its anchor equals no other
    whole = np.flatnonzero(alone[context] & (first[context] < doc))
    rows, begin, end = [whole], [start[whole]], [start[whole] + strings[context[whole]] + size - 1]
    if not alone.all():
        several = np.flatnonzero(~alone)
        earliest = _earliest([texts[i] for i in several], first[several], size)
        offset = np.zeros(len(texts), np.int64)
        offset[several] = np.cumsum(strings[several]) - strings[several]
        row = np.flatnonzero(~alone[context])
        count = strings[context[row]]
        owner, place = np.repeat(row, count), _ranges(np.zeros(len(row), np.int64), count)
        gone = np.concatenate([[False], earliest[_ranges(offset[context[row]], count)] < doc[owner], [False]])
        edge = np.concatenate([[True], owner[1:] != owner[:-1], [True]])
        opens = np.flatnonzero(gone[1:-1] & (edge[:-1] | ~gone[:-2]))
        closes = np.flatnonzero(gone[1:-1] & (edge[1:] | ~gone[2:]))
        rows.append(owner[opens])
        begin.append(start[owner[opens]] + place[opens])
        end.append(start[owner[closes]] + place[closes] + size)
    rows = np.concatenate(rows)
    return pd.DataFrame({"doc": doc[rows], "text_key": frame["text_key"].to_numpy()[rows], "start": np.concatenate(begin), "end": np.concatenate(end)})


def spans_of_hot_anchors(contexts: DataFrame, size: int) -> DataFrame:
    """Stretches to remove in rows of anchor, doc, text_key, start and context, without gathering an anchor.

    Equal contexts are reduced to one before their strings are compared, so a passage costs little
    however many documents hold it.
    """
    kinds = contexts.groupBy("context").agg(F.min("doc").alias("first"))
    parts = F.expr(f"transform(sequence(1, octet_length(context) - {size - 1}), i -> substring(context, i, {size}))")
    strings = kinds.select("context", "first", F.posexplode(parts).alias("at", "string"))
    earliest = strings.groupBy("string").agg(F.min("first").alias("earliest"))
    held = strings.join(earliest, "string").groupBy("context").agg(F.collect_list(F.struct("at", "earliest")).alias("strings"))
    gone = F.filter("strings", lambda s: s["earliest"] < F.col("doc"))
    span = lambda at, count: F.struct((F.col("start") + at).alias("start"), (F.col("start") + at + count + size - 1).alias("end"))
    whole = F.array(span(F.lit(0), F.size("strings")))
    spans = F.when(F.size(gone) == F.size("strings"), whole).otherwise(F.transform(gone, lambda s: span(s["at"], F.lit(1))))
    return contexts.join(held, "context").select("doc", "text_key", F.explode(spans).alias("span")).select("doc", "text_key", "span.*")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = MIN_BYTES) -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Texts count as UTF-8 bytes, null as empty. Each byte goes that lies in a string of ``size`` bytes
    which also starts in a document with a smaller id, judged on the texts as they come. Rows that share
    an id are one document here and remove nothing from each other; a null id is smaller than any other.
    Ids are whole numbers.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(_NO_ID)).alias("doc"), text.cast("binary").alias("text"))
    width = min(ANCHOR_BYTES, size)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = [np.unique(anchors(t.as_py(), size, width)[1]) for t in part.column(1)]
                doc = np.repeat(part.column(0).to_numpy(), [len(x) for x in found])
                anchor = np.concatenate(found)
                order = np.lexsort((doc, anchor))
                anchor, doc = anchor[order], doc[order]
                same = np.concatenate([[False], anchor[1:] == anchor[:-1]])  # as the row before
                group = np.cumsum(~same) - 1
                ends = np.append(np.flatnonzero(~same), len(anchor))
                shared = doc[ends[1:] - 1] != doc[ends[:-1]] if len(anchor) else np.empty(0, bool)
                sure = shared[group] if len(anchor) else shared
                holders = np.diff(ends).astype(np.int32)[group] if len(anchor) else np.empty(0, np.int32)
                values = anchor, doc, sure, same & sure, holders
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], ["anchor", "doc", "sure", "more", "holders"])

    # A copy of a whole text goes as a whole, so only the first text of each kind is compared.
    digests = rows.select("doc", F.sha2("text", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("doc").alias("original"), F.max("doc").alias("last")).where("original < last")
    copies = digests.join(originals, "digest").where("doc > original").select("doc", "digest")
    keyed = rows.select("doc", "text", F.xxhash64("text").alias("text_key"))
    copies = saved(copies.groupBy("doc").agg(F.collect_set("digest").alias("copied")), "text-copies")
    texts = keyed.join(copies, "doc", "left")
    texts = texts.withColumn("is_copy", F.coalesce(F.array_contains("copied", F.sha2("text", 256)), F.lit(False))).drop("copied")
    compared = texts.where("not is_copy").select("doc", "text", "text_key")
    # The same rows where they are read: only documents that may hold copies are shuffled.
    marked = mark_matches(keyed, [keyed["doc"]], key_filter(copies.select("doc")), "suspect")
    suspects = marked.where("suspect").join(copies, "doc", "left").where(~F.coalesce(F.array_contains("copied", F.sha2("text", 256)), F.lit(False)))
    in_place = marked.where("not suspect").select(*keyed.columns).unionByName(suspects.select(*keyed.columns))

    # Of documents that share an anchor within a batch, one stands for all when batches are compared.
    met = in_place.select("doc", "text").mapInArrow(find_anchors, "anchor long, doc long, sure boolean, more boolean, holders int")
    met = met.withColumn("apart", F.when(F.col("more"), F.col("doc")))
    all_met = Window.partitionBy("anchor", "apart")
    other = F.min("doc").over(all_met) < F.max("doc").over(all_met)
    shared = met.select("anchor", "doc", "sure", "more", other.alias("other"), F.sum("holders").over(all_met).alias("holders")).where("sure or other")
    hot = F.when(~F.col("more") & (F.col("holders") > HOT_DOCUMENTS), F.col("anchor"))
    shared = saved(shared.groupBy("doc").agg(F.collect_set("anchor").alias("anchors"), F.collect_set(hot).alias("hot")), "shared-anchors")
    # At most one number for each HOT_DOCUMENTS pairs of document and anchor.
    hot = np.sort(shared.select(F.explode("hot").alias("anchor")).distinct().toPandas()["anchor"].to_numpy(np.int64))

    def find_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Surroundings of the anchors in the fourth column that aren't hot; without that column, of the hot ones."""
        names = ["anchor", "doc", "text_key", "start", "context"]
        for batch in batches:
            found, places, counts, contexts = [], [], [], []
            for row, data in enumerate(batch.column(1)):
                data = data.as_py()
                starts, hashes = anchors(data, size, width)
                hit = _among(hashes, hot)
                if batch.num_columns > 3:
                    hit = ~hit & np.isin(hashes, batch.column(3)[row].values.to_numpy())
                hit = np.flatnonzero(hit)
                found.append(hashes[hit])
                places.append(starts[hit])
                counts.append(len(hit))
                contexts += [data[i:j] for i, j in zip(starts[hit].tolist(), (starts[hit + 1] + size - 1).tolist())]
            if contexts:
                doc, key = (np.repeat(batch.column(k).to_numpy(), counts) for k in (0, 2))
                values = np.concatenate(found), doc, key, np.concatenate(places), pa.array(contexts, pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], names)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, weight = [], 0
        for frame in frames:
            if not len(frame):
                continue
            last = int(np.searchsorted(frame["anchor"].to_numpy(), frame["anchor"].iloc[-1]))
            if weight > BLOCK_BYTES and (last or held[-1]["anchor"].iloc[-1] != frame["anchor"].iloc[0]):
                yield _removed(pd.concat([*held, frame.iloc[:last]]), size)
                held, weight, frame = [], 0, frame.iloc[last:]
            held.append(frame)
            weight += len(frame) * (size + 14)
        if held:
            yield _removed(pd.concat(held), size)

    found = "anchor long, doc long, text_key long, start long, context binary"
    contexts = compared.join(shared.select("doc", "anchors"), "doc").mapInArrow(find_contexts, found)
    spans = contexts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(compare, "doc long, text_key long, start long, end long")
    if len(hot):
        spans = spans.unionByName(spans_of_hot_anchors(saved(in_place.mapInArrow(find_contexts, found), "hot-contexts"), size))
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("text_key", "start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                out = []
                for doc, data, key, is_copy, found in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    kept, end, runs = [], 0, 0
                    spans = [(s["start"], s["end"]) for s in found or () if s["text_key"] == key]
                    if is_copy:
                        spans = [(0, len(data))] if len(data) >= size else []
                    for span in sorted(spans):
                        if span[0] > end or not runs:
                            kept.append(data[end : span[0]])
                            runs += 1
                        end = max(end, span[1])
                    kept = b"".join([*kept, data[end:]])
                    out.append((None if doc == _NO_ID else doc, len(data), len(data) - len(kept), runs, kept))
                kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "doc", "left").mapInArrow(cut, f"{id_col} long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed of each document as repeated, and the SHA-256 of the rest."""
    found = remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
