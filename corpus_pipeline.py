"""From raw documents to a training set: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the documents that the stage before it kept, and
the folder with the other tables.  All but the last return the columns of
``documents``; the last adds ``shard`` and ``slot``.

Columns that an operator would name alike keep their values.  A null text
counts as an empty one, which is good text; all empty texts are near-duplicates
of each other.  Repeated rows are near-duplicates too.  Of different texts with
one identifier each is judged on its own.  An empty table gives an empty result.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import shared_folder, table, unused_name
from tributary.llm.decontaminate import benchmark_overlap
from tributary.llm.jobs import BENCHMARK_WINDOW, MAX_BITS, SHARDS, SHINGLE_WORDS, quality_classifier
from tributary.llm.mixture import mix_sources
from tributary.llm.sharding import shard_rows
from tributary.llm.simhash import one_of_each_group


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose perplexity is beyond what trusted documents of their language have."""
    verdict = unused_name(docs, "quality")
    judged = quality_classifier(docs, table(spark, data_dir, "labels")).judge(docs, into=verdict)
    return judged.where(F.col(verdict)["kept"]).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest identifier of each group of near-duplicates."""
    return one_of_each_group(docs, shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = benchmark_overlap(F.col("text"), table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW)
    return docs.where(found["n_hit"] == 0)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more than their size."""
    return mix_sources(docs, into=unused_name(docs, "copy_number")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and slot in a reproducible shuffle."""
    return shard_rows(docs, SHARDS, [F.col("doc_id"), F.col("text")])


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_passages),
    ("mixture", mix),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what a stage returns is written to the shared folder and read back."""
    docs, folder = table(spark, data_dir, "documents"), f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
