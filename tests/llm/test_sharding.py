from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm.sharding import permute, shard_rows, write_shards


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1000, 4097])
def test_permutation_is_one_to_one(size):
    assert sorted(permute(np.arange(size), size, seed=3)) == list(range(size))


def test_permutation_depends_on_the_seed_and_shuffles():
    a, b = permute(np.arange(1000), 1000, 1), permute(np.arange(1000), 1000, 2)
    assert (a != b).mean() > 0.9 and abs(np.corrcoef(np.arange(1000), a)[0, 1]) < 0.1


def test_shards_are_even_gapless_and_reproducible(documents):
    key = [F.col("doc_id")]
    rows = shard_rows(documents, 7, key).select("doc_id", "shard", "slot").collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == documents.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = shard_rows(documents.repartition(5), 7, key).select("doc_id", "shard", "slot").collect()
    assert sorted(rows) == sorted(again)


def test_odd_rows(odd_docs, scratch):
    sharded = shard_rows(odd_docs, 3, [F.col("doc_id"), F.col("text")])
    assert sorted(Counter(r.shard for r in sharded.collect()).values()) == [3, 4, 4]
    assert sorted(sharded.columns) == sorted({*odd_docs.columns, "shard", "slot"})
    write_shards(sharded, str(scratch / "shards"))
    assert odd_docs.sparkSession.read.parquet(str(scratch / "shards")).count() == odd_docs.count()
    assert shard_rows(odd_docs.limit(0), 3, [F.col("doc_id")]).count() == 0
