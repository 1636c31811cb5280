import math
from collections import Counter

from pyspark.sql import functions as F

from tributary.llm.mixture import mix_sources, poisson_cdf


def test_cdf_is_that_of_poisson(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        cdf = spark.range(1).select(poisson_cdf(F.lit(rate))).first()[0]
        pmf = [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0) for k in range(len(cdf))]
        assert max(abs(c - sum(pmf[: k + 1])) for k, c in enumerate(cdf)) < 1e-9
        assert abs(cdf[-1] - 1) < 1e-9


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 99).alias("text"),
        F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 == 1, "none").otherwise("large").alias("source"),
    )
    mixed = mix_sources(docs, weights={"small": 3.0, "large": 1.0})
    rows = Counter(r.source for r in mixed.select("source").collect())
    assert set(rows) == {"small", "large"}
    assert abs(rows["small"] / 15_000 - 1) < 0.03 and abs(rows["large"] / 5_000 - 1) < 0.05
    repeats = Counter(r.doc_id for r in mixed.where("source = 'small'").select("doc_id").collect())
    counts = Counter(repeats.values())
    assert abs(counts[7] / 2000 - math.exp(-7.5) * 7.5**7 / math.factorial(7)) < 0.03


def test_copies_are_numbered_and_reproducible(documents):
    def rows(docs):
        return sorted((r.doc_id, r.copy_number) for r in mix_sources(docs, epochs=2.5).select("doc_id", "copy_number").collect())

    first = rows(documents)
    assert first == rows(documents.repartition(3))
    for doc_id, n in Counter(d for d, _ in first).items():
        assert {(doc_id, i + 1) for i in range(n)} <= set(first)


def test_odd_rows(odd_docs):
    mixed = mix_sources(odd_docs, epochs=50.0, smoothing=0.0)
    assert mixed.columns == [*odd_docs.columns, "copy_number"]
    assert {r.source for r in mixed.collect()} == {"a", "b", "c", None}
    assert mix_sources(odd_docs.limit(0)).count() == 0
