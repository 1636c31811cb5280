"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    This is ``spark.checkpoint.dir``; where that is unset, as on one machine,
    a folder beside the tables of the warehouse.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def small_enough(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; beyond that Spark shuffles for the join.

    Meant for tables of short columns that are already computed, since it counts them.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def hashed_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer: those for which a hash of ``key`` is small."""
    share = rows / max(df.count(), 1)
    return df if share >= 1 else df.where(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 1) < int(share * 2**63))
