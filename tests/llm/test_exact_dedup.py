import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm.exact_dedup import exact_duplicates


def expected(rows, keep):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        best = keep(named) if named else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(i, best, len(ids), digest) for i in ids]
    return sorted(out, key=str), len(groups)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_odd_rows(odd_docs, keep, best):
    got = exact_duplicates(odd_docs, keep=keep).collect()
    want, groups = expected([(r.doc_id, r.text) for r in odd_docs.collect()], best)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == groups == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_every_document_of_a_table(documents):
    got = exact_duplicates(documents, keep="largest").collect()
    want, groups = expected([(r.doc_id, r.text) for r in documents.collect()], max)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert sum(r.kept for r in got) == groups


def test_hot_text_is_split_and_merged(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.col("id").cast("string")).alias("text")
    )
    got = exact_duplicates(docs)
    hot = got.where("doc_id % 3 = 0").groupBy("keep_id", "group_size").agg(F.sum(F.col("kept").cast("int"))).collect()
    assert [tuple(r) for r in hot] == [(0, 2000, 1)]
    assert got.where("kept").count() == 4001


def test_normalised_and_empty(spark, odd_docs):
    upper = spark.createDataFrame([(1, "A b"), (2, "a B")], "doc_id long, text string")
    assert exact_duplicates(upper, normalise=F.lower).where("kept").count() == 1
    assert exact_duplicates(odd_docs.limit(0)).count() == 0
