"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours (only the larger or only the smaller ones) on its smallest neighbour."""
    both = links.union(links.select("b", "a")) if larger_only else links
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = both.join(smallest, "a")
    if larger_only:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))
    return hung.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) of every linked node that is not its own root.

    ``links`` has two columns of one orderable type, in any order and with
    repeats.  Alternates two steps that shorten all paths at once, so a chain
    takes a number of rounds that grows with the logarithm of its length.
    """
    first, second = links.columns
    links = checkpointed(
        links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    )
    state = None
    while True:
        links = checkpointed(_towards_smallest(_towards_smallest(links, True), False))
        now = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
