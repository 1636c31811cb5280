"""Reproducible shuffle into shards by a Feistel permutation of global row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
#: Parts in which rows are numbered; their row counts, one number each, pass through the driver.
NUMBERING_BITS = 12


def permute(numbers: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """A keyed permutation of 0 .. size-1, applied to each of ``numbers``.

    A Feistel network permutes the smallest range of an even number of bits
    that holds ``size`` values; a result outside 0 .. size-1 is permuted again
    until it falls inside, which keeps the mapping one-to-one.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for i in range(ROUNDS):
            mixed = (right + np.uint64((seed * ROUNDS + i + 1) % (1 << 32))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= np.uint64(size)]
    return out.astype(np.int64)


def permuted(number: Column, size: int, seed: int = 0) -> Column:
    """``permute`` of a column of row numbers."""

    @F.pandas_udf("long")
    def apply(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    return apply(number)


def shard_rows(docs: DataFrame, shards: int, key: list[Column], seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard).

    Rows are numbered in the order of a hash of ``key``, so the result depends
    neither on the files nor on the partitions that hold them; rows with equal
    keys are interchangeable.  Row ``n`` goes to place ``p`` of the permuted
    order, which is slot ``p // shards`` of shard ``p % shards``: shards differ by
    one row at most.  Columns of ``docs`` named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result; nulls in any column are allowed.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    hashed = docs.select(F.struct(*names).alias("row"), F.xxhash64(*key).alias("order"))
    hashed = hashed.withColumn("part", F.shiftrightunsigned("order", 64 - NUMBERING_BITS))
    counts = docs.select(F.shiftrightunsigned(F.xxhash64(*key), 64 - NUMBERING_BITS).alias("part")).groupBy("part").count()
    before, starts = 0, []
    for part, count in sorted(counts.collect()):
        starts.append((part, before))
        before += count
    offsets = docs.sparkSession.createDataFrame(starts, "part long, start long")

    within = F.row_number().over(Window.partitionBy("part").orderBy("order")) - 1
    placed = (
        hashed.withColumn("within", within)
        .join(F.broadcast(offsets), "part")
        .withColumn("place", permuted(F.col("start") + F.col("within"), before, seed))
    )
    return placed.select(
        *(F.col("row").getField(c).alias(c) for c in names),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`shard_rows` as one folder per shard, rows in the order of their slots."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
