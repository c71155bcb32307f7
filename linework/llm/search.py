"""Ranked lexical search: an inverted index over blocks of documents, and the best matches of queries.

The index is built once and answers any queries. Texts are never shuffled: each task turns the
documents that it reads into blocks of postings, and each task of a search reads whole blocks.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.tables import table
from linework.session import saved

# A block is closed once it has this many postings, so its size does not grow with the corpus.
BLOCK_POSTINGS = 1_000_000
# Lists that hold at most this share of a block's documents are short and summed up front.
SHORT = 1 / 32
# Documents that are scored at a time, between two looks at the score still needed.
STRETCH = 4096
# Bytes of queries that are searched for at a time; more queries take further passes over the index.
QUERY_BYTES = 4 << 20

_NO_ID = -(1 << 63)
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_BLOCK = "docs array<long>, lengths array<int>, terms array<string>, held array<int>, places array<int>, times array<int>"


def terms_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and all characters beyond ASCII; A-Z in lower case."""
    return text.encode().translate(_FOLD).split()


def _block(ids: list[int], lengths: list[int], vocabulary: dict[bytes, int], terms: list[int], times: list[int], held: list[int]) -> pa.RecordBatch:
    """One row: postings in the order of their terms, and within a term in that of the documents."""
    by_id = np.argsort(np.array(ids, np.int64), kind="stable")
    place = np.empty(len(ids), np.int32)
    place[by_id] = np.arange(len(ids))
    term, owner = np.array(terms, np.int64), np.repeat(place, held)
    order = np.lexsort((owner, term))
    columns = [
        (np.array(ids, np.int64)[by_id], pa.int64()), (np.array(lengths, np.int32)[by_id], pa.int32()), ([t.decode() for t in vocabulary], pa.string()),
        (np.bincount(term, minlength=len(vocabulary)), pa.int32()), (owner[order], pa.int32()), (np.array(times, np.int32)[order], pa.int32()),
    ]
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], pa.array(x, kind)) for x, kind in columns], names)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index whole texts; each row of the stored result is a block of documents.

    Ids are whole numbers, and a null id is smaller than any other. Null texts have no terms. Rows
    that share an id are documents of their own.
    """
    rows = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(_NO_ID)).alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def empty() -> tuple:
            vocabulary: dict[bytes, int] = defaultdict()
            vocabulary.default_factory = vocabulary.__len__
            return [], [], vocabulary, [], [], []

        block = empty()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, lengths, vocabulary, terms, times, held = block
                words = terms_of(text.as_py())
                found = Counter(words)
                ids.append(doc)
                lengths.append(len(words))
                terms.extend(map(vocabulary.__getitem__, found))
                times.extend(found.values())
                held.append(len(found))
                if len(terms) >= BLOCK_POSTINGS:
                    yield _block(*block)
                    block = empty()
        if block[0]:
            yield _block(*block)

    return saved(rows.mapInArrow(run, _BLOCK), "search-index", rows_per_file=4)


def _scored_parts(times: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 12 * spread)


class TopDocuments:
    """The best documents of one query so far: highest scores first, ties by rising id."""

    def __init__(self, size: int):
        self.size, self.scores, self.docs = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """The lowest score with which a document may still get in."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        if len(scores) > self.size:
            good = scores >= np.partition(scores, -self.size)[-self.size]
            scores, docs = scores[good], docs[good]
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        best = np.lexsort((docs, -scores))[: self.size]
        self.scores, self.docs = scores[best], docs[best]


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], docs: np.ndarray, top: TopDocuments) -> None:
    """Score a block's documents for one query whose terms have these lists of places and scores.

    Short lists are summed term at a time; the sums then act as one more list. All lists are read
    together, a stretch of documents at a time. Those with the lowest bounds, which even together
    miss the score needed, name no candidates: they are only looked up for the candidates of the
    others, and these drop out as soon as the bounds of the lists left are too low for them.
    """
    short = [x for x in lists if len(x[0]) <= SHORT * len(docs)]
    lists = [x for x in lists if len(x[0]) > SHORT * len(docs)]
    if short:
        sums = np.zeros(len(docs), np.int64)
        for places, scores in short:
            sums[places] += scores
        places = np.flatnonzero(sums)
        lists.append((places, sums[places]))
    lists = sorted(((int(s.max(initial=0)), p, s) for p, s in lists), key=lambda x: x[0])
    bounds = np.cumsum([b for b, _, _ in lists])
    for first in range(0, len(docs), STRETCH):
        needed = top.needed
        least = int(np.searchsorted(bounds, needed))  # lists before this one can't reach the score needed
        if least == len(lists):
            return
        sums = np.zeros(min(STRETCH, len(docs) - first), np.int64)
        for _, places, scores in lists[least:]:
            a, b = np.searchsorted(places, (first, first + STRETCH))
            sums[places[a:b] - first] += scores[a:b]
        found = np.flatnonzero(sums)
        total = sums[found]
        for k in range(least - 1, -1, -1):
            open_ = total + bounds[k] >= needed
            found, total = found[open_], total[open_]
            if not len(found):
                break
            _, places, scores = lists[k]
            at = np.minimum(np.searchsorted(places, found + first), len(places) - 1)
            total = total + np.where(places[at] == found + first, scores[at], 0)
        good = total >= needed
        if good.any():
            top.add(total[good], docs[first + found[good]])


def _search(index: DataFrame, queries: list[tuple[str, dict[str, int]]], kind: str, size: int) -> DataFrame:
    """The best documents of bounded queries, as rows of query number, ``doc_id`` and ``score``."""
    spark = index.sparkSession
    names = sorted({t for _, terms in queries for t in terms})
    wanted = F.broadcast(spark.createDataFrame([(t,) for t in names], "term string"))
    total = index.select(
        F.expr("size(filter(lengths, n -> n > 0))").cast("long").alias("n"), F.expr("aggregate(lengths, 0L, (s, n) -> s + n)").alias("words")
    ).agg(F.sum("n"), F.sum("words")).first()
    in_blocks = index.select(F.explode(F.arrays_zip("terms", "held")).alias("x")).select(F.col("x.terms").alias("term"), "x.held")
    frequency = {r[0]: r[1] for r in in_blocks.join(wanted, "term").groupBy("term").agg(F.sum("held")).collect()}
    n, words = int(total[0] or 0), int(total[1] or 0)
    weight = {t: floor(1000 * log((2 * n + 2) / (2 * df + 1))) for t, df in frequency.items()}
    known = list(weight)
    number = {t: k for k, t in enumerate(known)}
    asked = [(item, [(number[t], weight[t] * times) for t, times in terms.items() if weight.get(t)]) for item, terms in queries]
    plan = spark.sparkContext.broadcast((known, [terms for _, terms in asked]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, asked = plan.value
        tops = [TopDocuments(size) for _ in asked]
        for batch in batches:
            for row in range(batch.num_rows):
                docs, lengths, terms, held, places, times = (c[row].values for c in batch.columns)
                docs, lengths, places, times = (x.to_numpy().astype(np.int64) for x in (docs, lengths, places, times))
                # The product leaves 64 bits only for extreme texts, which are then worked out in whole numbers.
                scaled = lengths * (25 * n) if int(lengths.max(initial=0)) * 25 * n < 1 << 63 else lengths.astype(object) * (25 * n)
                spread = 75 + (scaled // max(words, 1)).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(held.to_numpy())])
                at = pc.index_in(pa.array(known, pa.string()), value_set=terms).to_pylist()
                own = {k: slice(ends[i], ends[i + 1]) for k, i in enumerate(at) if i is not None}
                own = {k: (places[s], _scored_parts(times[s], spread[places[s]])) for k, s in own.items()}
                for terms, top in zip(asked, tops):
                    lists = [(own[k][0], own[k][1] * factor) for k, factor in terms if k in own]
                    if lists:
                        search_block(lists, docs, top)
        query = np.repeat(np.arange(len(tops), dtype=np.int64), [len(t.docs) for t in tops])
        found = [np.concatenate([np.empty(0, np.int64), *(getattr(t, c) for t in tops)]) for c in ("docs", "scores")]
        yield pa.RecordBatch.from_arrays([pa.array(query), *map(pa.array, found)], ["query", "doc_id", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")  # each task sends its best few only
    ranked = index.mapInArrow(run, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
    items = spark.createDataFrame([(k, item) for k, (item, _) in enumerate(asked)], f"query long, item {kind}")
    doc = F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))
    return ranked.join(F.broadcast(items), "query").select("item", "rank", doc.alias("doc_id"), "score")


def search(index: DataFrame, items: DataFrame, size: int = 20, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``size`` best documents of each item: id, ``rank`` from 1, ``doc_id`` and ``score``.

    Documents without a score above 0 are left out; equal scores rank by rising ``doc_id``. Texts of
    rows that share an id, null included, make up one query; repeated rows count once. Null texts have
    no terms. Scores are whole numbers: rare terms, and terms frequent in a short document, count most.
    """
    texts = items.select(items[id_col].alias("item"), items[text_col].alias("text")).distinct()
    texts = texts.groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    held = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    passes, kind = -(-held // QUERY_BYTES), texts.schema["item"].dataType.simpleString()
    found = [index.sparkSession.createDataFrame([], f"item {kind}, rank int, doc_id long, score long")]
    for k in range(passes):
        part = texts.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect()
        queries = [(r["item"], {t.decode(): n for t, n in Counter(terms_of(r["text"])).items()}) for r in part]
        if any(terms for _, terms in queries):
            found.append(_search(index, queries, kind, size))
    return reduce(DataFrame.unionByName, found[1:] or found).withColumnRenamed("item", id_col)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(build_index(table(spark, folder, "documents")), table(spark, folder, "benchmark"))
