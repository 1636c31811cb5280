"""Exact duplicates by sorting whole texts, so that equal ones lie side by side."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed

#: A text is hot when it makes up more than one in so many rows; so there are at most as many hot texts.
HOT_SHARE = 1000


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: which rows have the same text, and which of them stays.

    Rows are range-partitioned by content and sorted; runs of fully equal
    neighbours are the groups.  Copies of a hot text are first dealt into
    pieces by their identifier, and the pieces' results are merged, so no
    task holds such a group.

    Returns ``doc_id``, ``keep_id`` (the smallest or largest identifier of the
    group), ``group_size``, ``kept`` (true for exactly one row of a group, even
    if rows repeat an identifier) and ``text_sha256``.  A null text counts as
    empty.  A null identifier stays only in a group that has no other.
    An empty table gives an empty result; further columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), (normalise(text) if normalise else text).alias("text")
    ).withColumn("text_hash", F.xxhash64("text"))

    total = docs.count()
    hot = (
        rows.groupBy("text_hash").count()
        .where(F.col("count") * HOT_SHARE > total)
        .select("text_hash", F.ceil(F.col("count") * HOT_SHARE / F.lit(max(total, 1))).alias("pieces"))
    )
    dealt = (
        rows.join(F.broadcast(hot), "text_hash", "left")
        .withColumn("piece", F.coalesce(F.expr("pmod(xxhash64(doc_id), pieces)"), F.lit(0)))
        .withColumn("head", F.substring("text", 1, 32))
        .repartitionByRange("head", "text_hash", "piece")
    )

    order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    run = Window.partitionBy("head", "text_hash", "piece", "text").orderBy(order("doc_id"))
    whole = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = checkpointed(dealt.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.first("doc_id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
        (F.row_number().over(run) == 1).alias("first"),
        F.col("pieces").isNotNull().alias("hot"),
    ))

    best = F.min if keep == "smallest" else F.max
    merged = (
        runs.where("hot and first").groupBy("text_sha256")
        .agg(best("keep_id").alias("all_keep_id"), F.sum("group_size").alias("all_size"))
    )
    joined = runs.join(F.broadcast(merged), "text_sha256", "left")
    keep_id = F.when(F.col("hot"), F.col("all_keep_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("first") & F.col("keep_id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
