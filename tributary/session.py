"""Recommended session settings for warehouse loads.

Adaptive execution re-plans joins and shuffles at run time: it coalesces
small shuffle partitions, splits skewed join partitions (one distributor
account holds a large share of all orders, so joins and aggregates on
``customer_id`` meet a hot key) and turns joins against small dimensions
into broadcast joins only after measuring their actual size.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app: str = "tributary", master: str | None = None, **overrides: str) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**SETTINGS, **overrides}.items():
        b = b.config(k, v)
    return b


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one load, where all machines can reach it: in ``spark.checkpoint.dir`` or by the warehouse."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/{name}-{uuid4().hex}"
