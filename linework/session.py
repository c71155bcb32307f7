"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, LongType, StringType, StructField, StructType

# Default size of its values up to which a lookup side is broadcast instead of shuffled.
BROADCAST_MAX_BYTES = 64 << 20
# Rows that one task sorts.
ROWS_PER_TASK = 250_000
# Counted for each number or time, and for the header of each text.
_FIXED_BYTES = 16


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, job outputs and lineage cuts go below it, so that every executor
    and a restarted driver see them. When the setting is missing and Spark runs in local
    mode, a fresh temporary folder is set instead; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="linework-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/linework/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint storage and read back.

    Work done so far then survives lost executors and is not repeated by later reads. Readers hold
    thousands of rows at a time, so large rows need few of them per file; 0 sets no limit.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """The number of tasks that ``rows`` need so that each sorts a bounded number of them."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def dealt(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt to ``tasks`` by ``keys``; without a number, Spark deals it where a later step needs it."""
    return df.repartition(tasks, *keys) if tasks else df


@contextmanager
def open_writers(spark: SparkSession, folders: int) -> Iterator[None]:
    """Lets each task write to so many folders of a partitioned table at once, instead of sorting its rows by folder."""
    option = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(option)
    spark.conf.set(option, str(folders))
    try:
        yield
    finally:
        spark.conf.set(option, before)


def committed_folders(spark: SparkSession, root: str, key: str) -> list[int]:
    """The numbers n, ascending, of folders ``<root>/<key>=<n>`` whose write ended."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [status.getPath() for status in fs.listStatus(path)]
    return sorted(int(p.getName()[len(key) + 1 :]) for p in found if p.getName().startswith(f"{key}=") and fs.exists(p.suffix("/_SUCCESS")))


def read_committed(spark: SparkSession, root: str, key: str, schema: StructType) -> DataFrame:
    """Rows of all folders ``<root>/<key>=<n>`` whose write ended, with n as column ``key``."""
    numbers = committed_folders(spark, root, key)
    schema = StructType([*schema.fields, StructField(key, LongType())])
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/{key}={n}" for n in numbers])


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured values take at most ``max_bytes``, else ``df``.

    Measuring runs one cheap job over the lookup side only. Above the limit the caller's
    join stays a shuffle join, which adaptive execution may still turn into a broadcast.
    """
    row = F.lit(_FIXED_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(field.dataType, AtomicType):
            row = row + F.coalesce(F.octet_length(df[field.name].cast("string")), F.lit(0))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
