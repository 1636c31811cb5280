"""Corpus jobs: each applies one operator to a whole table with production settings.

Every function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import language_model
from tributary.llm.collocations import collocations
from tributary.llm.common import shared_folder, small_enough, table
from tributary.llm.decontaminate import benchmark_overlap
from tributary.llm.exact_dedup import exact_duplicates
from tributary.llm.mixture import mix_sources
from tributary.llm.pseudonyms import pseudonymised
from tributary.llm.quality import QualityClassifier, fit_quality_classifier
from tributary.llm.sharding import shard_rows
from tributary.llm.simhash import near_duplicates
from tributary.llm.token_counts import count_tokens
from tributary.llm.toxicity import fit_lexicon, toxicity
from tributary.llm.warc import read_archives, write_archives

SHARDS = 16
BENCHMARK_WINDOW = 10
SHINGLE_WORDS = 3
MAX_BITS = 3
TOXIC_FROM = 0.7
#: Tokens that one training example can hold.
TOKEN_LIMIT = 4096
#: Session setting with the secret that pseudonyms depend on; without it they are only safe for trying things out.
PSEUDONYM_KEY = "spark.tributary.pseudonymKey"


def _fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is in one of ``folds`` parts that its identifier decides."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have identical texts; the newest (largest id) of each group stays."""
    return exact_duplicates(table(spark, data_dir, "documents"), keep="largest")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle; shards differ by one row at most."""
    docs = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    described = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = shard_rows(described, SHARDS, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie inside passages of benchmark items, and of which items."""
    found = benchmark_overlap(F.col("text"), table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW)
    docs = table(spark, data_dir, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture: documents repeated or left out so that small sources weigh more than their size."""
    return mix_sources(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", _fold(F.col("doc_id"), 3, 1).alias("held_out"))
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic is not null")
    lexicon = fit_lexicon(docs.where("not held_out").join(small_enough(labels, 1_000_000), "doc_id"))
    scored = docs.select("doc_id", "held_out", toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records that the archives hold."""
    pages = table(spark, data_dir, "pages")
    found = read_archives(write_archives(pages, f"{shared_folder(spark)}/archives-{uuid4().hex}"))
    kind = pages.schema["page_id"].dataType
    return found.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with valid personal numbers, dates and addresses replaced by linked pseudonyms."""
    changed = pseudonymised(F.col("text"), spark.conf.get(PSEUDONYM_KEY, "not a secret"))
    docs = table(spark, data_dir, "documents").select("doc_id", changed.alias("changed"))
    return docs.select("doc_id", "changed.text", F.size("changed.found").alias("n_replaced"), "changed.found")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned from six sevenths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", _fold(F.col("doc_id"), 7, 2).alias("held_out"))
    return language_model.score(docs, language_model.fit(docs))


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """A classifier that trusts the documents labelled as good."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    return fit_quality_classifier(docs.join(small_enough(good, 1_000_000), "doc_id").select("doc_id", "text", "lang"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether its language's limit accepts it."""
    docs = table(spark, data_dir, "documents")
    judged = quality_classifier(docs, table(spark, data_dir, "labels")).judge(docs)
    return judged.select("doc_id", "lang", "quality.perplexity", "quality.limit", "quality.kept")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two and three words in each language."""
    return collocations(table(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is too long for one example.

    ``model`` is the path of a SentencePiece model, by default the 32k one in the folder ``TOKENIZER_DIR``.
    """
    path = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, data_dir, "documents")
    described = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(described, path.read_bytes())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
