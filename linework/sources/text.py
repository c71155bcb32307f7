"""Text files in and out: one row per line, with file path and position.

``read_text_lines`` splits on line feed only (a carriage return inside a line stays part
of it; one trailing carriage return is removed), and numbers lines within each file
without gathering a file into one task: each input split is counted, the counts are
summed per file in split order, and a line's number is its split's offset plus its
position inside the split. Spark may cut the same files into other splits when executors
join or leave, so the text is read once only: its lines are stored with their splits and
positions, and both the counts and the result come from there. Spark's driver holds an entry
for each file of a scan, so large folder trees are scanned in groups of folders.

``write_text_lines`` writes one UTF-8 line per row into a folder, replacing its contents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import columns as C
from linework.session import new_work_dir, saved, sized_broadcast

# Files listed and read at a time; more only where a single folder holds more.
FILES_PER_SCAN = 100_000


def read_text_lines(
    spark: SparkSession, glob: str, root: str | None = None, name_pattern: str | None = None, arrival: bool = False
) -> DataFrame:
    """Every line of every file matching ``glob``: ``path``, ``line_no`` (from 0), ``line``.

    With ``name_pattern`` (such as ``"*.csv"``), ``glob`` is a folder searched at any depth
    for file names matching the pattern. ``path`` is relative to ``root`` when given (a
    folder prefix of the matched files), otherwise the full file path. A glob that matches
    nothing raises. Files without lines give no rows.

    ``arrival`` adds ``line_seq``, which numbers the lines of all files in the order in which the
    files arrived: by modification time, then path.
    """
    reader = spark.read.option("lineSep", "\n")
    if name_pattern:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern)
    store, schema = new_work_dir(spark, "text-lines"), None
    for paths in _path_groups(spark, glob, nested=bool(name_pattern)):
        raw = reader.text(paths)
        if name_pattern and not len(raw._jdf.inputFiles()):  # the names stay in the JVM: there may be millions
            continue
        lines = raw.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("_metadata.file_modification_time").alias("modified"),
            F.monotonically_increasing_id().alias("row_id"),
            C.strip_cr("value").alias("line"),
        )
        lines.write.mode("append").parquet(store)
        schema = lines.schema
    if schema is None:
        raise FileNotFoundError(f"no file named {name_pattern} below {glob}")
    scanned = spark.read.schema(schema).parquet(store)
    # Rows of one split are contiguous in one task, so row ids are consecutive there.
    splits = scanned.groupBy("file", "block").agg(
        F.count(F.lit(1)).alias("rows"), F.min("row_id").alias("first_row"), F.min("modified").alias("modified")
    )
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # All splits are numbered in one task: one short row stands for up to 128 MB of text.
    all_files = Window.orderBy("modified", "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file",
        "block",
        "first_row",
        F.coalesce(F.sum("rows").over(in_file), F.lit(0)).alias("offset"),
        *([F.coalesce(F.sum("rows").over(all_files), F.lit(0)).alias("earlier")] if arrival else []),
    )
    # One row per input split, joined as a broadcast when small, so the lines themselves never shuffle.
    offsets = sized_broadcast(saved(offsets, "text-splits"))
    in_split = F.col("row_id") - F.col("first_row")
    sequence = [(F.col("earlier") + in_split).alias("line_seq")] if arrival else []
    numbered = scanned.join(offsets, ["file", "block"]).select(
        "file", (F.col("offset") + in_split).cast("int").alias("line_no"), "line", *sequence
    )
    if root is None:
        return numbered.withColumnRenamed("file", "path")
    prefix = _uri_prefix(spark, root)
    rel = F.when(
        F.col("file").startswith(prefix), F.substr("file", F.lit(len(prefix) + 1))
    ).otherwise(F.col("file"))
    return numbered.withColumn("file", rel).withColumnRenamed("file", "path")


def _path_groups(spark: SparkSession, glob: str, nested: bool) -> Iterator[list[str]]:
    """What ``glob`` matches, in groups of paths with at most ``FILES_PER_SCAN`` files where folders allow it.

    ``nested`` counts and parts the files of all folders below, else each match counts as one file.
    """
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    matches = fs.globStatus(pattern) or []

    def parts(path) -> Iterator[tuple[str, int]]:
        held = fs.getContentSummary(path) if nested else None
        if held and held.getFileCount() > FILES_PER_SCAN and held.getDirectoryCount() > 1:
            for child in fs.listStatus(path):
                if not _is_hidden(child.getPath().getName()):
                    yield from parts(child.getPath())
        else:
            yield re.sub(r"([\\{}\[\]*?])", r"\\\1", path.toString()), held.getFileCount() if held else 1

    if len(matches) <= FILES_PER_SCAN and (not nested or sum(fs.getContentSummary(m.getPath()).getFileCount() for m in matches) <= FILES_PER_SCAN):
        yield [glob]
        return
    group, files = [], 0
    for match in matches:
        for path, count in parts(match.getPath()):
            if group and files + count > FILES_PER_SCAN:
                yield group
                group, files = [], 0
            group.append(path)
            files += count
    if group:
        yield group


def _is_hidden(name: str) -> bool:
    """Whether Spark passes over a file or folder of this name when it lists a folder."""
    hidden = name.startswith(".") or name.endswith("._COPYING_") or name.startswith("_") and "=" not in name
    return hidden and not name.startswith(("_metadata", "_common_metadata"))


def _uri_prefix(spark: SparkSession, root: str) -> str:
    """The qualified path of ``root`` with a trailing slash, in the form file metadata uses."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"


def write_text_lines(df: DataFrame, path: str, column: str = "line", single_file: bool = False) -> None:
    """Write ``column`` as UTF-8 text, one value per line, replacing the folder's contents.

    ``single_file`` shuffles the rows into one part file; the work before stays parallel.
    """
    out = df.select(F.col(column).cast("string").alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder written by :func:`write_text_lines` as ``line``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
