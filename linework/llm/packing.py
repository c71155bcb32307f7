"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tables import table
from linework.session import saved
from linework.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Pieces that one task packs at a time.
GROUP_ROWS = 200_000
# Sequences that a group gives up for each one above its lower bound, the emptiest first.
EXCHANGED = 16


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS, folder: str | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per piece: id, ``piece`` from 0, ``start`` in its document, ``length``, ``ids_crc32``, ``carry``.

    A document is its token ids and an end id. Only documents longer than ``size`` are cut.
    Null text counts as empty and gives a piece with the end id alone. ``carry`` names columns of
    ``docs`` that each piece takes along.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"), *[docs[c] for c in carry])
    names, end = ["id", "piece", "start", "length", "ids_crc32", *carry], np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(folder, VOCABULARY)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found = batch.slice(at, 500), []
                for row, text in enumerate(part.column(1).to_pylist()):
                    data = tokenizer.encode(text) + end
                    for k, start in enumerate(range(0, len(data), 4 * size)):
                        piece = data[start : start + 4 * size]
                        found.append((row, k, start // 4, len(piece) // 4, crc32(piece)))
                row, *rest = zip(*found)
                kinds = pa.int32(), pa.int64(), pa.int64(), pa.int64()
                own, *carried = (part.column(k).take(pa.array(row)) for k in (0, *range(2, part.num_columns)))
                yield pa.RecordBatch.from_arrays([own, *map(pa.array, rest, kinds), *carried], names)

    kind = {c: rows.schema[c].dataType.simpleString() for c in ("id", *carry)}
    return rows.mapInArrow(run, ", ".join([f"id {kind['id']}, piece int, start long, length long, ids_crc32 long", *(f"{c} {kind[c]}" for c in carry)]))


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Sequences that any packing needs, by two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=size + 1)
    total, number = np.cumsum(count * np.arange(size + 1)), np.cumsum(count)
    small = np.arange(size // 2 + 1)  # leave out pieces below this, count those above the rest as full
    large = size - small
    needed = (number[-1] - number[large]) * size + total[large] - np.where(small > 0, total[small - 1], 0)
    best = -(-int(needed.max()) // size)
    length = np.arange(size + 1)
    for k in range(1, 32):  # round each piece down to a share of 1/k, unless it is one of 1/(k + 1)
        parts = (k + 1) * length
        share = np.where(parts % size == 0, length * k, parts // size * size)
        best = max(best, -(-int((count * share).sum()) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and offset; for each sequence the tokens left free."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set while a sequence has r tokens free
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = size, len(free)
            free.append(size)
        sequence[i], offset[i] = chosen, size - room
        room -= length
        free[chosen] = room
        if room:
            if not by_room[room]:
                rooms |= 1 << room
            by_room[room].append(chosen)
    return sequence, offset, np.array(free, np.int64)


def _packer(size: int, step: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Packs one group of pieces and marks those that it gives up, none in the ``last`` step."""

    def run(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, free = best_fit_decreasing(lengths, size)
        above = len(free) - lower_bound(lengths, size)
        given = np.zeros(len(free), bool)
        if not last:
            given[np.argsort(-free, kind="stable")[: EXCHANGED * (above + 1)]] = True
        first = (step << 58) + (group["_group"][0].as_py() << 28)
        out = group.drop_columns("_group")
        added = {"sequence_id": first + sequence, "offset": offset, "certified": np.full(len(lengths), above == 0), "_again": given[sequence]}
        for name, values in added.items():
            out = out.append_column(name, pa.array(values))
        return out

    return run


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of at most ``size``.

    Groups of bounded size are packed best-fit decreasing, and a lower bound certifies each
    group's number of sequences. Groups above their bound, and those whose last sequence has
    room, give up their emptiest sequences; the pieces of these are dealt to new, fewer groups
    and packed again, until one group holds all that is left. ``certified`` tells whether the
    group in which a piece stayed met its bound.
    """
    kind = pieces.schema.simpleString()[7:-1]
    done, rest, number = [], pieces, pieces.count()
    step = 0
    while True:
        groups = max(1, -(-number // group_rows))
        dealt = rest.withColumn("_group", F.pmod(F.xxhash64("id", "piece", F.lit(step)), F.lit(groups)))
        packed = dealt.groupBy("_group").applyInArrow(_packer(size, step, groups == 1), f"{kind}, sequence_id long, offset long, certified boolean, _again boolean")
        if groups == 1:
            done.append(packed.drop("_again"))
            break
        packed = saved(packed, "packed")
        done.append(packed.where("not _again").drop("_again"))
        rest = packed.where("_again").select(*pieces.columns)
        left, step = rest.count(), step + 1
        if not left:
            break
        number = min(left, number // 2)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def in_order(packed: DataFrame, slot_col: str, offset_col: str) -> DataFrame:
    """``packed`` with sequences numbered in the order of their longest pieces' documents.

    That order is given by two whole numbers; of equally long pieces the first one counts. Sequences
    are ranked within a slot only, so the numbers rise but have gaps between slots.
    """
    place = F.min(F.struct((-F.col("length")).alias("longest"), F.col(slot_col).alias("slot"), F.col(offset_col).alias("at")))
    first = packed.groupBy("sequence_id").agg(place.alias("place")).select("sequence_id", "place.slot", "place.at")
    rank = F.row_number().over(Window.partitionBy("slot").orderBy("at", "sequence_id"))
    numbers = first.select("sequence_id", (F.shiftleft("slot", 32) + rank).alias("_number"))
    columns = [F.col("_number").alias(c) if c == "sequence_id" else F.col(c) for c in packed.columns if c not in (slot_col, offset_col)]
    return packed.join(numbers, "sequence_id").select(*columns)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """Tokenize ``docs`` and pack all their pieces; one row per piece, rows of one id included.

    ``order`` may name the slot and offset columns of a mix, which the sequences then follow.
    """
    packed = pack(saved(token_pieces(docs, id_col, text_col, folder=folder, carry=order), "pieces"))
    if order:
        packed = in_order(saved(packed, "sequences"), *order)
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(table(spark, folder, "documents"))
