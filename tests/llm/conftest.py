"""Spark's Python workers import the library too, so it must be on their path before the session starts."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

#: Made-up rows: nulls, an empty text, repeated rows and identifiers, accents, one word, and a long text.
ODD_TEXTS = [
    (1, "the quick brown fox jumps over the lazy dog", "a"),
    (2, "the quick brown fox jumps over the lazy dog", "b"),
    (2, "the quick brown fox jumps over the lazy dog", "b"),
    (3, "", "a"),
    (4, None, None),
    (None, "no name", "a"),
    (None, None, None),
    (5, "Été à la plage\n\tÉté", "c"),
    (6, "one", "a"),
    (7, "word " * 30_000, "a"),
    (8, "the quick brown fox jumps over the lazy cat", None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """``documents`` rows with further columns whose names operators use themselves."""
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string, source string")
    clashing = ("lang", "fp", "order", "row", "part", "count", "piece", "keep_id", "shard", "rate", "copies", "score")
    return docs.withColumns({c: F.lit("x") for c in clashing})


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")
