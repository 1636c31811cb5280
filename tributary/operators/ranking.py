"""Top-1-per-key operators.

``latest_by`` is ``row_number() == 1`` over a window on the key.  Spark plans
it with a ``WindowGroupLimit`` on both sides of the shuffle, so each map task
forwards at most one row per key.  Orderings are lists of sort expressions;
helpers in ``tributary.functions.ordering`` build the usual ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.streaming.buckets import BUCKET

_RANK = "__rank"


def _cols(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def grouping(df: DataFrame, keys: Sequence[str] | str) -> list[str]:
    """``keys``, after the bucket of rows that are divided by it; a key has one bucket, so the groups are the same.

    Spark then sees that every group is in one place already and shuffles nothing.
    """
    return [c for c in df.columns if c == BUCKET] + _cols(keys)


def latest_by(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` and leave no helper column."""
    w = Window.partitionBy(*grouping(df, keys)).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def dedupe_events(
    df: DataFrame, keys: Sequence[str] | str, sequence: str, order: Sequence[Column]
) -> DataFrame:
    """One row per (key, sequence); the first under ``order`` wins."""
    return latest_by(df, _cols(keys) + [sequence], order)


def seed_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """One seed row per key: the first under ``order`` (typically the earliest event)."""
    return latest_by(df, keys, order)
