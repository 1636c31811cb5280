"""Near-duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed
from tributary.llm.components import components

SEED = 42
#: Shingles whose bits are counted at a time, to bound memory on very long texts.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is set if it is set in more than half of the shingles' hashes.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle, one without words gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, CHUNK):
        part = words[at : min(at + CHUNK, n) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(part) >= shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``fp`` that differ in at most ``max_bits`` bits.

    Of two such fingerprints, one of the 32-bit halves differs in at most half
    of the bits.  So each half is a key of a table, every fingerprint looks up
    all keys in a small Hamming ball around its own halves, and the whole
    distance of what it finds is checked.  Of two keys only the larger looks up
    the smaller.  Since equal fingerprints are one row, no row has more partners
    than there are values within ``max_bits`` bits.
    """
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    halves = prints.select("fp", F.posexplode(F.array(low, high)).alias("half", "own"))
    ball = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(32), r)]
    keys = F.filter(
        F.transform(F.array(*(F.lit(m).cast("long") for m in ball)), lambda m: F.col("own").bitwiseXOR(m)),
        lambda key: key <= F.col("own"),
    )
    lookups = halves.select(F.col("fp").alias("a"), "half", "own", F.explode(keys).alias("key"))
    stored = halves.select(F.col("fp").alias("b"), "half", F.col("own").alias("key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("key") < F.col("own")) | (F.col("b") < F.col("a"))
    return lookups.join(stored, ["half", "key"]).where(near & once).select("a", "b")


def first_of_groups(hashed: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """For each fingerprint ``fp`` of ``hashed`` the smallest ``order`` among the rows of its group, as ``first``."""
    prints = checkpointed(hashed.groupBy("fp").agg(F.min(order).alias("first")))
    roots = components(close_pairs(prints, max_bits)).withColumnRenamed("node", "fp")
    rooted = prints.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    return rooted.drop("first").join(rooted.groupBy("root").agg(F.min("first").alias("first")), "root").select("fp", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest identifier that is reachable over
    fingerprints at most ``max_bits`` bits apart.  A null or empty text has
    fingerprint zero and is linked like any other.  A row without an identifier
    links others but names no component unless all of its group lack one (then
    null).  Repeated rows and identifiers are kept; further columns are ignored.
    """
    hashed = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fp")
    ))
    named = first_of_groups(hashed, F.col("doc_id"), max_bits).withColumnRenamed("first", "component_id")
    return hashed.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one row of each group stays.

    That is the row with the smallest identifier; between texts that share it, a
    hash of the text decides.  A row without an identifier stays only if its
    whole group has none.  Of rows with equal identifier and text, one stays.
    """
    key = {"doc_id": F.col(id_col), "text_hash": F.xxhash64(text_col)}
    hashed = checkpointed(docs.select(
        *(c.alias(name) for name, c in key.items()), fingerprint(F.col(text_col), shingle_words).alias("fp")
    ))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    others = hashed.join(first_of_groups(hashed, order, max_bits), "fp").where(order != F.col("first"))
    dropped = others.select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), *(c.alias(name) for name, c in key.items()))
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash"))
    kept = rows.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text_hash"])
    return kept.select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
