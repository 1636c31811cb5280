"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed, small_enough


def poisson_cdf(rate: Column) -> Column:
    """P(X <= k) of a Poisson distribution for k = 0, 1, ... until the rest is below double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log_p"), F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("cdf"))

    def step(done: Column, k: Column) -> Column:
        log_p = F.when(k == 0, -rate).otherwise(done["log_p"] + F.log(rate / k))
        total = done["sum"] + F.coalesce(F.exp(log_p), F.lit(0.0))  # the logarithm of a zero rate is null
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.array_append(done["cdf"], total).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(0), last), start, step, lambda done: done["cdf"])


def repetition_rates(
    docs: DataFrame, source_col: str, text_col: str, weights: dict[str, float] | None, smoothing: float, epochs: float
) -> DataFrame:
    """Per source, how often each of its documents is to appear on average (``rate``)."""
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(smoothing)))
    else:
        wanted = docs.sparkSession.createDataFrame(list(weights.items()), "wanted string, weight double")
        named = F.col("source").cast("string").eqNullSafe(F.col("wanted"))
        weighted = sizes.join(F.broadcast(wanted), named, "left").fillna(0.0, ["weight"]).drop("wanted")
    weighted = checkpointed(weighted)
    total = weighted.agg(F.sum("bytes"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(float(total[1] or 1))
    return weighted.select("source", (share * F.lit(float(total[0] or 0) * epochs) / F.col("bytes")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    into: str = "copy_number",
) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares of the bytes, in shuffled order.

    Targets are ``weights`` (a source that is not listed gets none) or, without
    them, the sources' sizes to the power ``smoothing``, which lifts small
    sources.  The result has about ``epochs`` times the bytes of ``docs``.  A
    document appears as often as its hash, read as a uniform number, says under
    a Poisson distribution with its source's rate; so the choice is
    reproducible and needs no state.

    Returns the columns of ``docs`` and the number of the copy (from 1) as ``into``.  A null source
    is a source of its own; a null text has no bytes but can appear.  Equal rows
    are repeated equally often.  An empty table gives an empty result.
    """
    names = [c for c in docs.columns if c != into]
    rates = checkpointed(repetition_rates(docs, source_col, text_col, weights, smoothing, epochs))
    rates = small_enough(rates.select(F.col("source").alias("_source"), poisson_cdf(F.col("rate")).alias("_cdf")))

    identity = (F.col(id_col), F.col(text_col))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*names).alias("row"), F.col(source_col).alias("_source"), uniform.alias("uniform"))
    rows = rows.join(rates, rows["_source"].eqNullSafe(rates["_source"])).select(
        "row", F.size(F.filter("_cdf", lambda p: p <= F.col("uniform"))).alias("copies")
    )
    copies = rows.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_number"))
    order = F.xxhash64(F.lit(seed + 1), F.col("row").getField(id_col), F.col("row").getField(text_col), "copy_number")
    shuffled = copies.withColumn("order", order).repartition("order").sortWithinPartitions("order")
    return shuffled.select(*(F.col("row").getField(c).alias(c) for c in names), F.col("copy_number").alias(into))
