"""Mixing sources to target weights by fair scheduling of blocks."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tables import free_name, table
from linework.session import saved

BLOCK_BYTES = 1 << 20
# Without given weights, a source's weight is its size to this power.
TEMPER = 0.7
# Rows of a source that one task orders.
SHARD_ROWS = 10_000


def schedule(blocks: np.ndarray, weights: np.ndarray, step: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slot the source and the number of its block; source k has ``blocks[k]`` blocks.

    In an ideal mix all sources advance at once, each as fast as its weight, until it runs out and
    the others take its share. A block is released in the slot in which the ideal mix begins it, and
    of the released blocks that goes first which the ideal mix ends first. This keeps every source
    within one block of the ideal mix at every slot. Slots come ``step`` at a time, so memory grows
    with the number of sources only.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    speed = np.cumsum(weights[order][::-1])[::-1]  # summed over the sources that have not run out
    ends = np.concatenate([[0.0], ends[order]])
    slots = np.concatenate([[0.0], np.cumsum(np.diff(ends) * speed)])
    weight, done, left, total = weights.tolist(), [0] * len(blocks), blocks.tolist(), int(blocks.sum())
    later, ready = [(0.0, k) for k in range(len(blocks))], []
    for first in range(0, total, step):
        taken = []
        for now in np.interp(np.arange(first, min(first + step, total)) + 1, slots, ends).tolist():
            while later and (later[0][0] < now or not ready):
                _, k = heappop(later)
                heappush(ready, ((done[k] + 1) / weight[k], k))
            _, k = heappop(ready)
            taken.append((k, done[k]))
            done[k] += 1
            if done[k] < left[k]:
                heappush(later, (done[k] / weight[k], k))
        source, block = np.array(taken, np.int64).T
        yield source, block


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_bytes: int = BLOCK_BYTES, slot_col: str = "mix_slot", offset_col: str = "mix_offset") -> DataFrame:
    """``docs`` with ``slot_col`` and ``offset_col``, whose order mixes the sources.

    Each source is shuffled by a hash of the id and cut into blocks of ``block_bytes``; a block
    gets one slot, and up to any slot a source is less than one block from its weight's share.
    When a source runs out, the others go on by their weights, so every row is placed. A document
    belongs to the block in which it starts. Sources without a given positive weight get the
    smallest given one each; without any, weights follow from the sources' sizes. Null is a source
    of its own; null text has no size. Columns of ``docs`` named like the two new ones are replaced.

    One task makes the schedule and hands it on as it goes. It holds a few numbers for each source, no blocks or texts.
    """
    size = F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long")
    source = F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit(""))  # null is the empty string
    shard_of = lambda shards: F.least(F.floor((F.col("order") / 2.0**64 + 0.5) * shards), F.lit(shards - 1))
    sizes = saved(docs.select(source.alias("source"), F.xxhash64(docs[id_col]).alias("order"), size.alias("size")), "sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    shards = max(1, -(-(per_source.agg(F.max("rows")).first()[0] or 0) // SHARD_ROWS))
    least = min([w for w in (weights or {}).values() if w > 0], default=1.0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("source", pa.string()), ("size", pa.int64())])).sort_by("source")
        names, amounts = rows["source"].combine_chunks(), rows["size"].to_numpy()
        if weights is None:
            given = np.maximum(amounts, 1) ** TEMPER
        else:
            given = [weights.get(s[1:] if s else None, 0) for s in names.to_pylist()]
            given = np.array([w if w > 0 else least for w in given], float)
        blocks = np.maximum(-(-amounts // block_bytes), 1)
        slot = 0
        for owner, block in schedule(blocks, given):
            yield pa.RecordBatch.from_arrays([names.take(pa.array(owner)), pa.array(block), pa.array(np.arange(slot, slot + len(block)))], ["source", "block", "slot"])
            slot += len(block)

    placed_blocks = per_source.select("source", "size").repartition(1).mapInArrow(place, "source string, block long, slot long")

    whole = Window.partitionBy("source")
    before = whole.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("source", shard_of(shards).alias("shard")).agg(F.sum("size").alias("held"))
    past = F.greatest(F.ceil(F.sum("held").over(whole) / block_bytes), F.lit(1)) - 1
    starts = starts.select("source", "shard", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"), past.alias("past"))
    block_at = lambda at: F.least(F.floor(at / block_bytes), F.col("past"))  # empty texts at the very end join the last block
    touched = F.sequence(block_at(F.col("before")), block_at(F.col("before") + F.col("held")))
    starts = starts.withColumn("block", F.explode(touched)).join(placed_blocks, ["source", "block"])
    starts = starts.groupBy("source", "shard", "before", "past").agg(F.min("block").alias("first"), F.sort_array(F.collect_list("slot")).alias("slots"))

    rows = docs.select(
        F.struct(*[docs[c] for c in docs.drop(slot_col, offset_col).columns]).alias("row"), source.alias("source"), docs[id_col].alias("id"),
        F.xxhash64(docs[id_col]).alias("order"), size.alias("size"),
    )
    inside = Window.partitionBy("source", "shard").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("shard", shard_of(shards)).withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["source", "shard"])
    at = F.col("before") + F.col("inside")
    slot = F.get("slots", (block_at(at) - F.col("first")).cast("int"))
    # One selection right on the join, so that columns nobody reads, such as texts, are not shuffled.
    return placed.select("row.*", slot.alias(slot_col), (at - block_at(at) * block_bytes).alias(offset_col))


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """All rows of ``docs``, with its columns, sorted so that reading them in order mixes the sources."""
    slot, offset = free_name(docs, "mix_slot"), free_name(docs, "mix_offset")
    mixed = mix_sources(docs, weights, slot_col=slot, offset_col=offset)
    order = [slot, offset, "doc_id"]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix of all sources, weighted by their tempered sizes."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "mix_slot", "mix_offset")
