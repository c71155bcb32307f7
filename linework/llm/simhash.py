"""Near duplicates by SimHash: fingerprints of word shingles, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.components import connected_components
from linework.llm.tables import table, without_rows
from linework.session import saved

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints that share a bucket beyond this number are split by further bits.
BUCKET_ROWS = 20_000

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set when more than half of the shingles' hashes have it set.

    A-Z count as lower case, words end at ASCII white space. A text with fewer words than a
    shingle has one shingle of all its words; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < width else map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(_hash, shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint, text_key)``, all but the id signed longs; null text counts as empty."""
    text = docs[text_col]
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"), _text_key(text).alias("text_key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(x.as_py(), width) for x in batch.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints, batch.column(2)], ["id", "fingerprint", "text_key"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long, text_key long")


def tree_components(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct unsigned ``points``, the position of its group's root.

    The points form a BK-tree: the children of a node are keyed by their Hamming distance to
    it. All points search the tree at once; at each node only those go on along an edge whose
    distance to the node is within ``radius`` of the edge's. Links are merged as they are found.
    """
    parent = np.arange(len(points))
    stack = [(parent.copy(), parent.copy())]
    while stack:
        members, queries = stack.pop()
        node = members[0]
        away = np.bitwise_count(points[queries] ^ points[node]).astype(np.int64)
        near = np.append(queries[away <= radius], node)
        while not np.array_equal(roots := parent[near], near):
            near = roots
        parent[near] = near.min()
        members = members[1:]
        edges = np.bitwise_count(points[members] ^ points[node]).astype(np.int64)
        for edge in np.unique(edges):
            follow = queries[np.abs(away - edge) <= radius]
            if len(follow):
                stack.append((members[edges == edge], follow))
    while not np.array_equal(roots := parent[parent], parent):
        parent = roots
    return parent


def _masks(bits: list[int], parts: int) -> list[int]:
    """``bits`` dealt into runs, each as a signed 64-bit mask."""
    masks = [sum(1 << int(b) for b in run) for run in np.array_split(bits, parts)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _keys(point: Column, masks: list[int]) -> Column:
    return F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), point.bitwiseAND(F.lit(m).cast("long")).alias("value")) for m in masks])


def near_links(points: DataFrame, radius: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    Of ``radius + 1`` runs of bits at least one agrees between two such fingerprints, so each
    fingerprint goes to the bucket of each of its runs, and a tree per bucket finds every link.
    Crowded buckets are split in the same way by the bits that their key does not cover. A tree
    gives one link per fingerprint to the root of its group, never all pairs.
    """
    column = points.columns[0]
    runs = _masks(list(range(64)), radius + 1)
    keyed = points.select(F.col(column).alias("point"), F.explode(_keys(F.col(column), runs)).alias("key")).select("point", "key.*")
    crowded = keyed.groupBy("mask", "value").count().where(F.col("count") > bucket_rows).select("mask", "value", F.lit(True).alias("crowded"))
    finer = F.lit(None)
    for mask in runs:
        rest = [b for b in range(64) if not mask >> b & 1]
        finer = F.when(F.col("mask") == mask, _keys(F.col("point"), _masks(rest, radius + 1))).otherwise(finer)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("value")))
    dealt = keyed.join(crowded, ["mask", "value"], "left").select(
        "mask", "value", "point", F.explode(F.when(F.col("crowded"), finer).otherwise(whole)).alias("more")
    )
    bucket = F.xxhash64("mask", "value", "more.mask", "more.value")
    buckets = dealt.select(bucket.alias("bucket"), "point").repartition("bucket").sortWithinPartitions("bucket")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            bounds = np.concatenate([[0], cuts, [len(keys)]])
            out = []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                group = np.unique(values[bounds[i] : bounds[i + 1]])
                roots = tree_components(group.view(np.uint64), radius)
                apart = roots != np.arange(len(group))
                out.append(np.stack([group[apart], group[roots[apart]]]))
            return pd.DataFrame(np.concatenate(out, axis=1).T if out else np.empty((0, 2), np.int64), columns=["a", "b"])

        held: list[tuple[np.ndarray, np.ndarray]] = []  # the last bucket may go on in the next frame
        for frame in frames:
            keys, values = frame["bucket"].to_numpy(), frame["point"].to_numpy()
            if not len(keys):
                continue
            start = int(np.searchsorted(keys, keys[-1]))
            if start or held and held[-1][0][-1] != keys[0]:
                done = [*held, (keys[:start], values[:start])]
                yield links(*(np.concatenate(x) for x in zip(*done)))
                held = []
            held.append((keys[start:], values[start:]))
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return buckets.mapInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` in hex, and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; the
    component is named by the smallest id that can be reached, itself included. Null text
    counts as empty, and all texts without words share fingerprint zero. Null ids never name a
    component unless it has no other. Only distinct fingerprints are compared.
    """
    found = _grouped(docs, id_col, text_col, width, radius)
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, radius: int) -> DataFrame:
    """Each row's id, text_key and fingerprint with its component: id and text_key of one row in it."""
    prints = saved(fingerprints(docs, id_col, text_col, width), "fingerprints")
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "text_key")))
    points = prints.groupBy("fingerprint").agg(first.alias("first"))
    roots = connected_components(near_links(points.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    tagged = points.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = tagged.groupBy("root").agg(F.min("first").alias("named"))
    named = tagged.join(names, "root").select("fingerprint", F.col("named.id").alias("component_id"), F.col("named.text_key").alias("component_text"))
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id.

    Rows without an id stay, and so do rows that repeat both the id and the text of the one that stays.
    """
    found = _grouped(docs, id_col, text_col, width, radius)
    gone = found.where("id != component_id or text_key != component_text").select("id", "text_key")
    return without_rows(docs, [docs[id_col], _text_key(docs[text_col])], saved(gone, "near-verdicts"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))
