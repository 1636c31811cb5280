"""Change logs in key-hash buckets, of which a batch reads only those it touches.

A change log is partitioned by ``(bucket, flow, batch)`` with ``bucket =
pmod(xxhash64(key), n)``: a micro-batch overwrites exactly its own partitions,
so a retried batch replaces itself.  The number of buckets is stored with the
log when it is begun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming import fs

BUCKET = "bucket"


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_log(df: DataFrame, path: str, keys: Sequence[str], buckets: int, flow: str, batch_id: int) -> None:
    """Write one micro-batch of a change log; a retry of the batch overwrites it."""
    out = df.withColumn(BUCKET, bucket_of(keys, buckets)).withColumn("flow", F.lit(flow)).withColumn(
        "batch", F.lit(int(batch_id)).cast("long")
    )
    _dynamic_overwrite(out, path, [BUCKET, "flow", "batch"])


def touched_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> list[int]:
    """Buckets a batch touched: at most ``buckets`` small integers reach the driver."""
    return sorted(r[0] for r in df.select(bucket_of(keys, buckets).alias("b")).distinct().collect())


def read_buckets(spark: SparkSession, path: str, selected: Sequence[int] | None) -> DataFrame | None:
    """The rows of the selected buckets (all when None); None if nothing was written yet."""
    if not fs.has_files(spark, path):
        return None
    df = spark.read.option("basePath", path).parquet(path)
    if selected is not None:
        df = df.where(F.col(BUCKET).isin(list(selected)))
    return df


def log_buckets(spark: SparkSession, path: str, wanted: int) -> int:
    """The number of buckets of the log at ``path``: as stored, or ``wanted`` for a new one."""
    stored = fs.read_text(spark, f"{path}/_buckets")
    if stored is None:
        fs.publish_text(spark, f"{path}/_buckets", str(wanted))
        return wanted
    return int(stored)


def write_notice(spark: SparkSession, path: str, flow: str, batch_id: int, selected: Sequence[int]) -> None:
    """Record which buckets a batch touched, for a downstream flow to pick up."""
    df = spark.createDataFrame([(int(b),) for b in selected], "bucket INT")
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}/flow={flow}/batch={int(batch_id)}")
