"""Stored tables with one place for each key, changed in a single step.

A keyed table is divided into buckets by a hash of its key.  Changing it
writes the touched buckets to a folder of their own and then a manifest, a
small file that says which folder holds each bucket.  Readers follow the
newest manifest, so they see a change wholly or not at all.  Whatever a
stopped run had written before its manifest is never read.

The manifest also keeps the number of buckets, which therefore cannot change
between two runs unnoticed, the rows in each, and the last batch of each flow.
A batch that is tried again after its manifest was written changes nothing.
Folders that no manifest names any more are left for an operator to remove.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming import fs
from tributary.streaming.buckets import BUCKET, bucket_of, touched_buckets

#: Rows of a bucket that one task sorts and rewrites comfortably; a table with more per bucket gets more buckets.
BUCKET_ROWS = 500_000


@dataclass
class Manifest:
    version: int
    buckets: int
    folders: dict[str, str] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedTable:
    """The table under ``path`` with the key columns ``keys``; it has one writer at a time."""

    spark: SparkSession
    path: str
    keys: tuple[str, ...]

    def manifest(self) -> Manifest | None:
        names = [n for n in fs.list_names(self.spark, f"{self.path}/_manifests") if n.endswith(".json")]
        if not names:
            return None
        return Manifest(**json.loads(fs.read_text(self.spark, f"{self.path}/_manifests/{max(names)}")))

    def read(self, selected: Sequence[int] | None = None) -> DataFrame | None:
        """The rows of the selected buckets (all if None), or None if there are none."""
        now = self.manifest()
        chosen = [] if now is None else [f for b, f in now.folders.items() if selected is None or int(b) in selected]
        return self.spark.read.parquet(*chosen) if chosen else None

    def placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        """``rows`` with their bucket, those of one bucket together; grouping them by key needs no further shuffle."""
        return rows.withColumn(BUCKET, bucket_of(self.keys, buckets)).repartition(BUCKET)

    def is_applied(self, flow: str, batch_id: int) -> bool:
        now = self.manifest()
        return now is not None and now.applied.get(flow, -1) >= batch_id

    def replace(
        self, rows: DataFrame, buckets: int, selected: Sequence[int], flow: str, batch_id: int, placed: bool = False
    ) -> None:
        """Make ``rows`` the whole content of the selected buckets; other buckets stay.

        ``placed`` rows come from ``placed`` and are written from where they are.
        """
        now = self.manifest() or Manifest(0, buckets)
        if now.buckets != buckets:
            now = Manifest(now.version, buckets, applied=now.applied)  # all are written anew
        folder = f"{self.path}/data/{uuid4().hex}"
        rows = rows.withColumn(BUCKET, bucket_of(self.keys, buckets)) if placed else self.placed(rows, buckets)
        rows.write.option("compression", "zstd").partitionBy(BUCKET).parquet(folder)
        written = {}
        if fs.has_files(self.spark, folder):
            written = {str(r[0]): r[1] for r in self.spark.read.parquet(folder).groupBy(BUCKET).count().collect() if r[1]}
        for b in map(str, selected):
            now.folders.pop(b, None)
            now.rows.pop(b, None)
        now.folders |= {b: f"{folder}/{BUCKET}={b}" for b in written}
        now.rows |= written
        now.applied[flow] = batch_id
        now.version += 1
        fs.publish_text(self.spark, f"{self.path}/_manifests/{now.version:09d}.json", json.dumps(asdict(now)))

    def upsert(self, events: DataFrame, current: Callable[[DataFrame], DataFrame], flow: str, batch_id: int) -> None:
        """Merge a batch of events: ``current`` picks each key's row among the stored one and its events.

        Reads and writes the touched buckets only.  The first batch decides
        the number of buckets; when they outgrow ``BUCKET_ROWS`` their number
        is doubled until they fit, and the whole table is written once.
        """
        if self.is_applied(flow, batch_id):
            return
        now = self.manifest()
        rows = events.count() if now is None else sum(now.rows.values())
        buckets = now.buckets if now else 1
        while rows > buckets * BUCKET_ROWS:
            buckets *= 2
        grown = now is not None and buckets != now.buckets
        touched = list(range(buckets)) if grown else touched_buckets(events, self.keys, buckets)
        if not touched:
            return
        stored = self.read(None if grown else touched)
        merged = events if stored is None else stored.drop("_updated_at").unionByName(events, allowMissingColumns=True)
        self.replace(current(self.placed(merged, buckets)), buckets, touched, flow, batch_id, placed=True)
