"""Reading input tables, free column names, and key filters of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A key filter has this many one-bit slots: 4 MB at most, whatever the number of keys.
FILTER_SLOTS = 1 << 25


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _slot(keys: list[Column]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FILTER_SLOTS))


def key_filter(keys: DataFrame) -> DataFrame:
    """Bitmaps that hold every row of ``keys``: at most 4 MB, so they can always be broadcast.

    The filter may also match other keys, the more the fuller it is; an exact test has to
    follow for the rows that match.
    """
    slot = _slot([keys[c] for c in keys.columns])
    return (
        keys.select(F.bitmap_bucket_number(slot).alias("bucket"), F.bitmap_bit_position(slot).alias("at"))
        .groupBy("bucket")
        .agg(F.bitmap_construct_agg("at").alias("bits"))
    )


def mark_matches(df: DataFrame, keys: list[Column], filters: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: false where the row's keys are surely not in the filter."""
    slot = _slot(keys)
    bits = filters.select(F.col("bucket").alias("_filter_bucket"), F.col("bits").alias("_filter_bits"))
    marked = df.withColumn("_filter_at", F.bitmap_bit_position(slot)).join(
        F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("_filter_bucket"), "left"
    )
    byte = F.expr("cast(conv(hex(substring(_filter_bits, cast(_filter_at div 8 as int) + 1, 1)), 16, 10) as int)")
    hit = F.expr("shiftright(_filter_byte, cast(_filter_at % 8 as int)) & 1") == 1
    return (
        marked.withColumn("_filter_byte", byte)
        .withColumn(flag, F.coalesce(hit, F.lit(False)))
        .drop("_filter_bucket", "_filter_bits", "_filter_at", "_filter_byte")
    )


def without_rows(docs: DataFrame, keys: list[Column], dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``keys`` are a row of ``dropped``.

    Rows that a broadcast key filter clears pass straight through; only the others, the
    dropped rows and a few chance matches, are shuffled for the exact test. Rows with a null
    key stay. Columns and repeated rows are kept as they are.
    """
    names = [f"key_{i}" for i in range(len(keys))]
    gone = dropped.toDF(*names).dropna().distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *[k.alias(n) for k, n in zip(keys, names)])
    marked = mark_matches(rows, [F.col(n) for n in names], key_filter(gone), "_suspect")
    clean = marked.where(~F.col("_suspect")).select("row.*")
    return clean.unionByName(marked.where("_suspect").join(gone, names, "left_anti").select("row.*"))
