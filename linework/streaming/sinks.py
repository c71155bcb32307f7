"""Exactly-once ``foreachBatch`` sinks keyed by micro-batch id.

Structured Streaming re-runs a micro-batch after a failure with the same batch id and the
same data, so each sink writes to a location named by the batch id and overwrites it: a
replay replaces the partial output of the failed attempt instead of adding to it.

* :func:`append_sink`   each batch's rows go to ``<out>/batch_id=<id>``.
* :func:`snapshot_sink` each batch's full result (complete mode) goes to ``<out>/v=<id>``.
* :func:`changelog_sink` each batch's changed keys (update mode) are appended as
  ``<out>/batch_id=<id>``; a batch costs only its changes.

Snapshot readers take the newest snapshot whose write committed (``_SUCCESS`` present);
:func:`read_changelog` takes, per key, the row of the latest batch that changed it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linework.session import committed_folders, read_committed

BatchWriter = Callable[[DataFrame, int], None]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _drop_own_versions(spark: SparkSession, out: str, written: list[int], current: int) -> None:
    """Delete versions this sink wrote in this run, except ``current`` and the one before.

    The one before stays because a replay of batch ``current`` (after a crash before the
    checkpoint recorded it) merges into it again.
    """
    older = sorted(w for w in written if w < current)
    for v in older[:-1]:
        path, fs = _fs(spark, f"{out}/v={v}")
        fs.delete(path, True)
        written.remove(v)


def append_sink(out: str, partition_by: Sequence[str] = ()) -> BatchWriter:
    def write(df: DataFrame, batch_id: int) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{out}/batch_id={batch_id}")

    return write


def snapshot_sink(out: str) -> BatchWriter:
    written: list[int] = []

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/v={batch_id}")
        written.append(batch_id)
        _drop_own_versions(df.sparkSession, out, written, batch_id)

    return write


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest committed snapshot written by :func:`snapshot_sink`."""
    versions = committed_folders(spark, out, "v")
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {out}")
    return spark.read.parquet(f"{out}/v={versions[-1]}")


def read_appended(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """All rows of committed batches written by :func:`append_sink`, without the batch id."""
    return read_committed(spark, out, "batch_id", schema).drop("batch_id")


def changelog_sink(out: str) -> BatchWriter:
    """Append each update-mode batch (new values of the keys it changed) as its own folder."""
    return append_sink(out)


def _log_and_base(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The newest compacted base and the committed batches after it, each row with its batch id."""
    log = read_committed(spark, out, "batch_id", schema)
    done = committed_folders(spark, f"{out}_compacted", "through")
    if not done:
        return log
    base = spark.read.schema(schema).parquet(f"{out}_compacted/through={done[-1]}")
    return base.withColumn("batch_id", F.lit(done[-1]).cast("bigint")).unionByName(log.where(F.col("batch_id") > done[-1]))


def read_changelog(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current value per key of a change log: the row of the latest batch holding the key.

    Within one update-mode batch a key appears once, so the latest batch identifies one
    row. Each column is picked with ``max_by(column, batch_id)``, which Spark aggregates
    partially before the shuffle. Batches whose write has not ended are left out. When the log was
    compacted, only the newest compacted base and the batches after it are read.
    """
    log = _log_and_base(spark, out, schema)
    values = [c for c in schema.names if c not in keys]
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values]).select(*schema.names)


def compact_changelog(spark: SparkSession, out: str, keys: Sequence[str], schema: StructType) -> int | None:
    """Write the current values as a base covering every committed batch; returns its batch id.

    Nothing is deleted: later reads start from the newest base and skip the batches it
    covers, so their cost follows the result size plus the batches since. Safe to run while
    the stream appends: a batch that is still being written stays in the log.
    """
    batches = committed_folders(spark, out, "batch_id")
    if not batches:
        return None
    log = _log_and_base(spark, out, schema).where(F.col("batch_id") <= batches[-1])
    values = [c for c in schema.names if c not in keys]
    current = log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values]).select(*schema.names)
    current.write.mode("overwrite").parquet(f"{out}_compacted/through={batches[-1]}")
    return batches[-1]
