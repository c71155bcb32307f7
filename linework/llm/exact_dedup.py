"""Exact duplicates by progressive refinement: length, then a hash of the first characters,
then a hash of the whole text, which is read only for rows that the earlier steps could not
tell apart."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import key_filter, mark_matches, table, without_rows
from linework.session import saved

HEAD_CHARS = 256


def normalised(text: Column) -> Column:
    """Lower-case A-Z only; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept`` and ``carry``.

    Texts are equal when they agree after lower-casing A-Z; null counts as empty. Of equal
    texts the row with the largest id stays. Rows repeated under one id share its verdict.
    A null id is smaller than any other; where all ids of a group are null, all its rows stay.
    ``carry`` adds columns computed from ``docs``.

    Lengths and head hashes are compared as narrow rows, and what they leave is passed on as a
    filter of bounded size. Texts are never shuffled, only ids and digests.
    """
    text = docs[text_col]
    length = F.coalesce(F.octet_length(text), F.lit(0))
    head = F.xxhash64(normalised(F.substring(text, 1, HEAD_CHARS)))
    marks = saved(docs.select(length.alias("length"), head.alias("head")), "text-marks")
    same_length = key_filter(marks.groupBy("length").count().where("count > 1").select("length"))
    left = mark_matches(marks, [F.col("length")], same_length, "open").where("open")
    same_head = key_filter(left.groupBy("length", "head").count().where("count > 1").select("length", "head"))

    rows = docs.select(
        docs[id_col].alias("id"), text.alias("text"), length.alias("length"), head.alias("head"),
        F.struct(F.lit(0), *[c.alias(k) for k, c in (carry or {}).items()]).alias("carried"),
    )
    digest = F.when(F.col("open"), F.sha2(normalised(F.col("text")), 256))
    digests = saved(
        mark_matches(rows, [F.col("length"), F.col("head")], same_head, "open").select("id", digest.alias("digest"), "carried"),
        "text-digests",
    )
    groups = (
        digests.where("digest is not null").groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    # Rows without a digest match nothing; a key of their own spreads them over the tasks.
    key = F.coalesce("digest", F.concat(F.lit("alone "), F.xxhash64("id").cast("string")))
    joined = digests.withColumn("key", key).join(groups.withColumnRenamed("digest", "key"), "key", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return joined.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"), *[F.col(f"carried.{k}").alias(k) for k in carry or {}],
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id.

    Rows that repeat an id together with its text are reduced to one as well. Rows without an
    id stay, and so do rows that share an id with a copy but have another text.
    """
    key = F.xxhash64(normalised(docs[text_col]))
    found = exact_duplicates(docs, id_col, text_col, carry={"text_key": key}).where("group_size > 1")
    found = saved(found.select(F.col(id_col).alias("id"), "text_key", "kept"), "exact-verdicts")
    rest = without_rows(docs, [docs[id_col], key], found.where("not kept").select("id", "text_key"))
    repeated = found.where("kept and id is not null").groupBy("id", "text_key").count().where("count > 1").select("id", "text_key")
    if repeated.isEmpty():
        return rest
    keys = [rest[id_col], F.xxhash64(normalised(rest[text_col]))]
    rows = rest.select(F.struct(*[rest[c] for c in rest.columns]).alias("row"), keys[0].alias("id"), keys[1].alias("text_key"))
    once = rows.join(repeated, ["id", "text_key"], "left_semi").dropDuplicates(["id", "text_key"]).select("row.*")
    return without_rows(rest, keys, repeated).unionByName(once)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text, and the SHA-256 of that text."""
    docs = table(spark, folder, "documents")
    return exact_duplicates(docs, carry={"text_sha256": F.sha2(normalised(docs["text"]), 256)})
