import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_gives_every_document_a_place(spark, sf001, documents):
    done = corpus_pipeline.run(spark, sf001)
    assert done.columns == [*documents.columns, "shard", "slot"]
    shards = done.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect()
    assert all(r.n == r.slots == r.last + 1 for r in shards)
    assert max(r.n for r in shards) - min(r.n for r in shards) <= 1
    assert done.join(documents, documents.columns, "left_anti").count() == done.where("source is null or text is null or lang is null").count()


def test_each_stage_takes_odd_rows(spark, sf001, documents, odd_docs):
    docs = odd_docs.select(*(F.col(c).cast(documents.schema[c].dataType) if c in odd_docs.columns else F.lit(None).cast(documents.schema[c].dataType).alias(c) for c in documents.columns))
    for name, stage in corpus_pipeline.STAGES:
        for rows in (docs, docs.limit(0)):
            kept = stage(spark, rows, sf001)
            assert kept.columns[: len(docs.columns)] == docs.columns, name
            assert bool(kept.count()) == bool(rows.count()), name


def test_columns_named_like_an_operators_own_keep_their_values(spark, sf001, documents):
    docs = documents.limit(50).withColumns({"Quality": F.lit("mine"), "copy_number": F.lit(-1)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.select("Quality", "copy_number").distinct().collect()} == {("mine", -1)}, name
