"""Point-in-time joins and tagged unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.history import END, START


def union_tagged(parts: Sequence[tuple[str, DataFrame]], tag: str) -> DataFrame:
    """Union frames by column name, labelling each row with its part's name."""
    out = None
    for name, df in parts:
        tagged = df.select(F.lit(name).alias(tag), *df.columns)
        out = tagged if out is None else out.unionByName(tagged)
    return out


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    fact_key: str,
    version_key: str,
    at: Column,
    take: Sequence[tuple[str, str]],
) -> DataFrame:
    """Left-join each fact to the version valid at ``at``.

    A version matches when the keys are equal, ``__START_AT <= at`` and
    ``at < __END_AT`` (or the version is open).  The key equality lets Spark
    plan a hash or sort-merge join with the range as a residual filter, so
    no fact meets more than its own key's versions, and the left join keeps
    every fact.  ``take`` lists (version column, output name) pairs.
    """
    v = versions.select(
        F.col(version_key).alias("__vk"),
        F.col(START).alias("__vs"),
        F.col(END).alias("__ve"),
        *[F.col(src).alias(dst) for src, dst in take],
    )
    cols = facts.columns
    f = facts.select("*", at.alias("__at"))
    cond = (
        (f[fact_key] == v["__vk"])
        & (v["__vs"] <= f["__at"])
        & (v["__ve"].isNull() | (f["__at"] < v["__ve"]))
    )
    return f.join(v, cond, "left").select(*[f[c] for c in cols], *[v[dst] for _, dst in take])


def resolve_dimension_keys(
    facts: DataFrame,
    at: Column,
    dimensions: Sequence[tuple[DataFrame, str, str, Sequence[tuple[str, str]]]],
) -> DataFrame:
    """Apply ``as_of_join`` once per dimension, keeping every fact and its natural keys.

    Each dimension is (versions, fact key column, version key column,
    [(version column, output name)]), typically taking just the surrogate key.
    """
    out = facts
    for versions, fact_key, version_key, take in dimensions:
        out = as_of_join(out, versions, fact_key, version_key, at, take)
    return out
