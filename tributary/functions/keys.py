"""Surrogate keys for versioned dimensions.

A key is derived from the natural key and the version start, so the same
version always gets the same key on every rebuild, on any cluster, with no
central counter.  It is the first 15 hex digits (60 bits) of the SHA-256 of
``<natural key>:<start in epoch microseconds>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(natural_key: Column | str, start: Column | str) -> Column:
    nk = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    st = F.col(start) if isinstance(start, str) else start
    digest = F.sha2(F.concat_ws(":", nk, F.unix_micros(st).cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
