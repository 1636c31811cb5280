"""Data-quality and delivery audits over the raw feeds and the warehouse.

These reports count; none of them keeps a group in one task or on the
driver.  Per-key reports use windows on the feed key, so the work is one
shuffle of the accepted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import parse_time_text, utc_date
from tributary.operators.history import END
from tributary.operators.quality import REJECTION, WARNING, accepted_rows
from tributary.sources.feeds import CUSTOMER_FEEDS, FEEDS, ORDER_FEEDS, PRODUCT_FEEDS


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def data_quality_summary(wh) -> DataFrame:
    """Per feed: raw rows split into accepted, rejected and warned-only."""
    parts = []
    for name in FEEDS:
        ev = wh.evaluated(name)
        parts.append(
            ev.agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count(REJECTION).alias("rejected"),
                F.count(F.when(F.col(REJECTION).isNull() & F.col(WARNING).isNotNull(), 1)).alias("warned_only"),
            ).select(
                F.lit(name).alias("feed"), "raw_rows",
                (F.col("raw_rows") - F.col("rejected")).alias("accepted"), "rejected", "warned_only",
            )
        )
    return _union(parts)


def findings_by_reason_and_day(wh) -> DataFrame:
    """Findings per feed, delivery day, severity and reason, counted without packing the raw rows."""
    rejected, reason = F.col(REJECTION).isNotNull(), F.coalesce(REJECTION, WARNING)
    found = [
        wh.evaluated(name).where(reason.isNotNull()).select(
            F.lit(name).alias("feed"), utc_date("_source_file_modified_at").alias("delivery_day"),
            F.when(rejected, "rejected").otherwise("warning").alias("_severity"), reason.alias("_finding_reason"),
        )
        for name in FEEDS
    ]
    return _union(found).groupBy("feed", "delivery_day", "_severity", "_finding_reason").agg(F.count(F.lit(1)).alias("findings"))


def duplicate_delivery_report(wh) -> DataFrame:
    """Exact repeats per feed: within one file, and the same record in another file.

    Two stacked aggregates count distinct full rows and distinct business
    records in one pass; NULL equals NULL and NaN equals NaN when grouping.
    """
    parts = []
    for name, f in FEEDS.items():
        raw = wh.raw(name)
        per_row = raw.groupBy(*f.raw_columns).agg(F.count(F.lit(1)).alias("__n"))
        per_record = per_row.groupBy(*f.columns).agg(
            F.count(F.lit(1)).alias("__rows"), F.sum("__n").alias("__n")
        )
        totals = per_record.agg(
            F.sum("__n").alias("raw_rows"), F.sum("__rows").alias("distinct_rows"),
            F.count(F.lit(1)).alias("__records"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("feed"),
                F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
                F.coalesce("distinct_rows", F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.coalesce(F.col("raw_rows") - F.col("distinct_rows"), F.lit(0)).cast("bigint").alias("same_file_repeats"),
                F.coalesce(F.col("distinct_rows") - F.col("__records"), F.lit(0)).cast("bigint").alias("cross_file_repeats"),
            )
        )
    return _union(parts)


def _keyed_accepted(wh, name: str) -> tuple[DataFrame, Column, Column]:
    """Accepted rows of a feed with its key text and sequence, as the loaders use them."""
    acc = accepted_rows(wh.evaluated(name))
    if name in ORDER_FEEDS:
        return acc, F.col("order_id"), F.col("_source_file_modified_at")
    if name in CUSTOMER_FEEDS:
        return acc, F.col("customer_id"), parse_time_text("updated_at")
    if name in PRODUCT_FEEDS:
        return acc, F.col("product_id"), F.col("_source_file_modified_at")
    return acc, F.concat_ws("|", "sku", "warehouse_id"), parse_time_text("updated_at")


def sequence_tie_report(wh) -> DataFrame:
    """Keys whose accepted records share a sequence value but differ in business columns."""
    parts = []
    for name, f in FEEDS.items():
        acc, key, seq = _keyed_accepted(wh, name)
        rows = acc.select(key.alias("key"), seq.alias("sequence"), F.struct(*f.columns).alias("__biz"))
        rows = rows.where(F.col("sequence").isNotNull())
        variants = rows.distinct().groupBy("key", "sequence").agg(
            F.count(F.lit(1)).alias("variants")
        )
        parts.append(variants.where(F.col("variants") >= 2).select(F.lit(name).alias("feed"), "key", "sequence", "variants"))
    return _union(parts)


def late_arrival_report(wh) -> DataFrame:
    """Accepted records delivered after a newer record of the same key.

    A row is late when some row of its key has a greater business time but
    an earlier file.  For each row, the earliest file among rows with a
    strictly greater business time is a running minimum in descending time
    order, so no pairs are formed.
    """
    parts = []
    for name in ("crm_customers", "finance_credit_scores", "finance_abc_classes", "wms_inventory"):
        acc, key, seq = _keyed_accepted(wh, name)
        rows = acc.select(key.alias("key"), seq.alias("t"), F.col("_source_file_modified_at").alias("ft"))
        newer = (
            Window.partitionBy("key").orderBy(F.unix_micros("t").desc())
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        rows = rows.withColumn("__earliest_newer", F.when(F.col("t").isNotNull(), F.min("ft").over(newer)))
        late = F.col("__earliest_newer").isNotNull() & (F.col("__earliest_newer") < F.col("ft"))
        lag_days = F.floor((F.unix_micros("ft") - F.unix_micros("__earliest_newer")) / F.lit(86_400_000_000))
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("accepted_rows"),
                F.count(F.when(late, 1)).alias("late_rows"),
                F.count_distinct(F.when(late, F.col("key"))).alias("late_keys"),
                F.max(F.when(late, lag_days)).cast("int").alias("max_lag_days"),
            ).select(F.lit(name).alias("feed"), "accepted_rows", "late_rows", "late_keys", "max_lag_days")
        )
    return _union(parts)


def dedupe_customer_events(wh) -> DataFrame:
    """How many accepted raw rows collapse into each customer event."""
    parts = []
    for name in CUSTOMER_FEEDS:
        acc = accepted_rows(wh.evaluated(name))
        parts.append(
            acc.groupBy(
                F.lit(name).alias("_driving_table"), "customer_id", parse_time_text("updated_at").alias("updated_at")
            ).agg(F.count(F.lit(1)).alias("copies"))
        )
    return _union(parts)


def layer_row_reconciliation(wh) -> DataFrame:
    """Row counts per table and layer after one full load."""

    def count(layer: str, table: str, df: DataFrame, dim: bool = False) -> DataFrame:
        open_v = F.count(F.when(F.col(END).isNull(), 1)) if dim else F.lit(None).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("rows"), open_v.alias("open_versions")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows", "open_versions"
        )

    parts = [count("raw", n, wh.raw(n)) for n in FEEDS]
    parts += [count("findings", n, wh.findings(n)) for n in FEEDS]
    parts += [
        count("silver", "current_sap_orders", wh.current_orders("sap_orders")),
        count("silver", "current_webshop_orders", wh.current_orders("webshop_orders")),
        count("silver", "customer_changes", wh.customer_changes),
        count("silver", "product_changes", wh.product_changes),
        count("silver", "inventory_current", wh.inventory_current),
        count("gold", "dim_customer", wh.dim_customer, dim=True),
        count("gold", "dim_product", wh.dim_product, dim=True),
        count("gold", "fact_orders", wh.fact_orders),
        count("gold", "inventory_snapshot", wh.inventory_snapshot),
    ]
    return _union(parts)


__all__ = [
    "all_findings", "data_quality_summary", "dedupe_customer_events", "duplicate_delivery_report",
    "findings_by_reason_and_day", "late_arrival_report", "layer_row_reconciliation", "sequence_tie_report",
]
