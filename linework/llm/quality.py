"""Quality rules for texts: repetition, length, and how well public vocabularies fit them."""

from __future__ import annotations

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
from linework.session import saved
from linework.llm.tokens import CACHE_WORDS, word_tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "piece_bpe_32k.model"
MIN_WORDS = 50
MAX_REPEATED = 0.5
# Width of a language's band on either side of its median, in distances from there to the quartile.
BAND = 5.0
MEASURES = ("chars_per_token", "piece_chars_per_token", "byte_share", "token_entropy")

_SPACE = " \t\n\v\f\r"
_SYMBOL = re.compile(r"[#*$%&|<>]")


class PieceCounts:
    """Tokens, and tokens that stand for single bytes, of words in a vocabulary with byte fallback."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known: dict[bytes, int] = {}  # both counts in one number

    def count(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > CACHE_WORDS:
            self.known = {}
        new = list(set().union(*texts).difference(self.known))
        if new:
            ids = self.model.encode([w.decode() for w in new], num_threads=1)
            is_byte = self.is_byte
            self.known.update((w, len(x) + (int(is_byte[x].sum()) << 32 if min(x, default=999) < 300 else 0)) for w, x in zip(new, ids))
        both = np.array([sum(map(self.known.__getitem__, words)) for words in texts], np.int64)
        return both & 0xFFFFFFFF, both >> 32


@lru_cache(maxsize=1)
def piece_counts(folder: str | None) -> PieceCounts:
    return PieceCounts(os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three that occur twice or more in the text, the first time included."""
    runs = list(zip(words, words[1:], words[2:]))
    if len(set(runs)) == len(runs):
        return 0
    number: dict[tuple, int] = {}
    which = np.fromiter((number.setdefault(r, len(number)) for r in runs), np.int64, len(runs))
    twice = np.bincount(which)[which] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : len(runs) + shift] |= twice
    return int(inside.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def entropy(ids: np.ndarray) -> float:
    """Bits per token, as a share of the most that this number of tokens can have."""
    if len(ids) < 2:
        return 0.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(share * np.log2(share)).sum() / np.log2(len(ids)))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", folder: str | None = None) -> DataFrame:
    """Counts and vocabulary measures of each whole text; null text counts as empty."""
    rows = docs.select(docs[id_col].alias("id"), docs[lang_col].cast("string").alias("lang"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces = word_tokenizer(folder, WORD_VOCABULARY), piece_counts(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(2).to_pylist()
                words = [t.encode().split() for t in texts]  # of bytes: at ASCII white space only
                chars = np.array([len(t) - sum(map(t.count, _SPACE)) for t in texts])
                ids = [np.frombuffer(tokenizer.encode(t), "<u4") for t in texts]
                n_pieces, n_bytes = pieces.count(words)
                found = [
                    [len(w) for w in words], chars, [len(_SYMBOL.findall(t)) for t in texts],
                    [repeated_lines(t) for t in texts], [repeated_words(w) for w in words],
                ]
                measured = [
                    chars / np.maximum(1, [len(i) for i in ids]), chars / np.maximum(1, n_pieces),
                    n_bytes / np.maximum(1, n_pieces), [entropy(i) for i in ids],
                ]
                columns = [pa.array(x, pa.int64()) for x in found] + [pa.array(x, pa.float64()) for x in measured]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["id", "lang", *counts, *MEASURES])

    kind = rows.schema["id"].dataType.simpleString()
    fields = [f"{c} long" for c in counts] + [f"{c} double" for c in MEASURES]
    return rows.mapInArrow(run, f"id {kind}, lang string, {', '.join(fields)}")


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", band: float = BAND, folder: str | None = None) -> DataFrame:
    """One row per row of ``docs``: its counts, its measures, ``base_failed`` and ``kept``.

    Texts fail the base rules with fewer than 50 words, or with over half of their words in repeated
    runs. The others are judged by tokenizer fertility: characters per token in two vocabularies, the
    share of tokens that fall back to bytes, and token entropy must lie in the band of the text's
    language, which reaches from the median of all its documents that pass the base rules to ``band``
    times the distance of each quartile. Measures of short texts vary more, so the band widens with the
    root of how much fewer words a text has than the language's median. Null is a language of its own.
    """
    measured = saved(text_measures(docs, id_col, text_col, lang_col, folder), "text-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    at = F.array(*map(F.lit, (0.25, 0.5, 0.75)))
    bands = measured.where("not base_failed").groupBy(F.col("lang").alias("of")).agg(F.percentile_approx("n_words", 0.5).alias("usual_words"), *[F.percentile_approx(m, at, 10_000).alias(f"{m}_band") for m in MEASURES])
    fits, width = F.lit(True), band * F.greatest(F.lit(1.0), F.sqrt(F.col("usual_words") / F.greatest("n_words", F.lit(1))))
    for m in MEASURES:
        low, middle, high = (F.col(f"{m}_band")[i] for i in range(3))
        least = 0.02 * middle + 0.002  # languages with near-equal texts still get a band
        fits &= F.col(m).between(middle - width * F.greatest(middle - low, least), middle + width * F.greatest(high - middle, least))
    judged = measured.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    kept = ~F.col("base_failed") & F.coalesce(fits, F.lit(True))
    names = [c for c in measured.columns if c not in ("id", "lang", "base_failed")]
    return judged.select(F.col("id").alias(id_col), *names, "base_failed", kept.alias("kept"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, its fit to public vocabularies and the verdict."""
    return quality_rules(table(spark, folder, "documents"))
