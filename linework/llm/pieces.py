"""SentencePiece byte-pair encoding and decoding of whole texts, with numpy arrays.

All new words of many texts lie in one flat array of symbols. Each round finds the best pair of
every word and merges all of its occurrences at once; words without a pair that the vocabulary knows
leave the array. The ids are those of the reference implementation of SentencePiece.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import table

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
# Characters of words that a process remembers before it starts anew, and of texts encoded at a time.
CACHE_CHARS = 3_000_000
SLICE_CHARS = 500_000

_NONE = np.int32(1 << 30)  # rank of pairs that the vocabulary doesn't know


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("replace_each_byte", _each_byte)


class PieceModel:
    """A byte-pair vocabulary with byte fallback that leaves texts as they are but for spaces."""

    _width = 1 << 22  # above all symbols, so that a pair of them is one number

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        if model.normalize(" ﬁ  A ") != f"{SPACE * 2}ﬁ{SPACE * 2}A{SPACE}":
            raise ValueError(f"{path} changes texts before it encodes them")
        size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        known = {name: i for i, name in enumerate(names) if not special[i]}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.spelled = [b"" if model.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.spelled[model.unk_id()] = " ⁇ ".encode()
        for b, i in enumerate(self.byte_ids.tolist()):
            self.spelled[i] = bytes([b])
        self.opens_word = {i for name, i in known.items() if name.startswith(SPACE)}

        # Every character is a symbol of its own at first; those without an id have a number above all ids.
        self.unknown = size
        score = np.unique([-model.get_score(i) for i in known.values()], return_inverse=True)[1]
        rank = dict(zip(known.values(), score.tolist()))
        symbol = lambda text: known.get(text, size + ord(text) if len(text) == 1 else None)
        splits = [(symbol(n[:k]), symbol(n[k:]), i) for n, i in known.items() for k in range(1, len(n))]
        splits = sorted((a * self._width + b, i) for a, b, i in splits if a is not None and b is not None)
        self.pairs, self.merged = np.array([p for p, _ in splits]), np.array([i for _, i in splits], np.int32)
        self.rank = np.full(size, _NONE, np.int32)
        self.rank[list(rank)] = list(rank.values())
        # After some merges a better pair, or one as good, can follow at once. These go one at a time.
        self.single = np.zeros(size, bool)
        for part in (self.pairs // self._width, self.pairs % self._width):
            inner = part < size
            part, whole = part[inner], self.merged[inner]
            self.single[part[self.rank[whole] <= self.rank[part]]] = True

        self.symbols = np.arange(size, size + 0x110000, dtype=np.int32)
        for name, i in known.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        beside = {(n[k], n[k + 1]) for n in known for k in range(len(n) - 1)}
        self.beside = np.sort([ord(a) << 21 | ord(b) for a, b in beside])
        if any(b == SPACE != a for a, b in beside):
            raise ValueError(f"{path} has pieces that run over the start of a word")
        joined = re.escape("".join(sorted({c for pair in beside for c in pair} - {SPACE})))
        self.words = re.compile(rf"{SPACE}*[{joined}]+|{SPACE}+|[^{SPACE}{joined}]")
        self.cache: dict[str, bytes] = {}
        self.cached = 0

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece that each pair merges into, and its rank."""
        pair = left.astype(np.int64) * self._width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        merged = self.merged[at]
        return merged, np.where(self.pairs[at] == pair, self.rank[merged], _NONE)

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words in which no piece runs over from one to the next."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        ends = np.cumsum([len(w) for w in words])
        result, place = self.symbols[text], np.arange(len(text))
        # Where no piece holds two neighbours, a word falls into parts that don't touch each other.
        beside = text[:-1] << 21 | text[1:]
        apart = self.beside[np.minimum(np.searchsorted(self.beside, beside), len(self.beside) - 1)] != beside
        apart[ends[:-1] - 1] = True
        part, symbol = np.concatenate([[0], np.cumsum(apart)]), result.copy()
        merged, rank = self._look_up(symbol, np.append(symbol[1:], 0))
        rank[np.append(apart, True)] = _NONE
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            least = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(part))))
            live = least < _NONE
            if not live.all():  # compaction: finished parts leave
                result[place[~live]] = symbol[~live]
                symbol, place, part, merged, rank, least = (x[live] for x in (symbol, place, part, merged, rank, least))
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == least)
            new_run = np.concatenate([[True], np.diff(hit) > 1])
            number = np.arange(len(hit))
            odd = (number - np.maximum.accumulate(np.where(new_run, number, 0))) % 2 == 1  # overlaps the pair before
            first = np.concatenate([[True], part[hit[1:]] != part[hit[:-1]]])
            hit = hit[np.where(self.single[merged[hit]], first, ~odd)]
            symbol[hit] = merged[hit]
            stays = np.ones(len(symbol), bool)
            stays[hit + 1] = False
            result[place[hit + 1]] = -1
            symbol, place, part, merged, rank = (x[stays] for x in (symbol, place, part, merged, rank))
            at = hit - np.arange(len(hit))
            at = np.concatenate([at, at[at > 0] - 1])
            right = np.minimum(at + 1, len(symbol) - 1)
            merged[at], rank[at] = self._look_up(symbol[at], symbol[right])
            rank[at[(part[right] != part[at]) | (right == at)]] = _NONE
        return self._with_bytes(result, ends)

    def _with_bytes(self, symbols: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Ids of each word, characters without an id as the ids of their UTF-8 bytes."""
        kept = symbols >= 0
        bounds = np.concatenate([[0], np.cumsum(kept)[ends - 1]])
        symbols = symbols[kept]
        unknown = symbols >= self.unknown
        if unknown.any():
            spelled = [chr(c - self.unknown).encode() for c in symbols[unknown].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(s) for s in spelled]
            symbols = np.repeat(symbols, sizes)
            symbols[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
            bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        return [symbols[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text; every distinct word is worked out once."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.cached > CACHE_CHARS:
            self.cache, self.cached = {}, 0
        new = list(set().union(*split).difference(self.cache))
        if new:
            self.cache.update(zip(new, (ids.tobytes() for ids in self.merge(new))))
            self.cached += sum(map(len, new))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. Bytes that are not UTF-8 become replacement characters, one each."""
        pieces = list(map(self.spelled.__getitem__, ids.tolist()))
        first = next((k for k, p in enumerate(pieces) if p), None)
        if first is not None and int(ids[first]) in self.opens_word:
            pieces[first] = pieces[first][1:]
        return b"".join(pieces).decode("utf-8", "replace_each_byte")


@lru_cache(maxsize=2)
def piece_model(folder: str | None) -> PieceModel:
    """One per Python process; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return PieceModel(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None, decode: bool = False) -> DataFrame:
    """One row per row of ``docs``: id and ``ids``, the token ids of its whole text; null counts as empty.

    ``decode`` adds ``decoded``, the text that the ids stand for, in the same pass.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(folder)
        for batch in batches:
            first, texts, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SLICE_CHARS or row == batch.num_rows:
                    ids = model.encode(texts)
                    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
                    columns = {"id": batch.column(0).slice(first, row - first), "ids": lists}
                    if decode:
                        columns["decoded"] = pa.array(map(model.decode, ids), pa.string())
                    yield pa.RecordBatch.from_pydict(columns)
                    first, texts, size = row, [], 0

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>{', decoded string' * decode}").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ids_col: str = "ids", text_col: str = "decoded", folder: str | None = None) -> DataFrame:
    """``encoded`` with the text of its token ids; null ids give an empty text."""
    kind = encoded.withColumn(text_col, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(folder)
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index(ids_col))
            texts = pa.array((model.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids), pa.string())
            columns = {f.name: batch.column(k) for k, f in enumerate(batch.schema)} | {text_col: texts}
            yield pa.RecordBatch.from_arrays([columns[f.name] for f in kind], [f.name for f in kind])

    return encoded.mapInArrow(run, kind)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text that they decode to."""
    found = encode_texts(table(spark, folder, "documents"), decode=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
