"""Warehouse stock: validated counts, current level per (sku, warehouse) and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.clock import Clock, load_clock
from tributary.functions.ordering import greatest_first
from tributary.functions.parsing import parse_int_text, parse_time_text, utc_date, utc_midnight
from tributary.operators.history import scd1_upsert
from tributary.operators.joins import resolve_dimension_keys
from tributary.operators.quality import accepted_rows, evaluate_rules, findings
from tributary.operators.ranking import latest_by
from tributary.plans.rules import INVENTORY_CHECKS

KEYS = ("sku", "warehouse_id")
#: What decides between counts of one sku and warehouse.
TIE_BREAK = ("updated_at", "quantity_on_hand", "_source_file")
CURRENT_COLUMNS = ("sku", "warehouse_id", "quantity_on_hand", "updated_at", "_ingested_at", "_updated_at")


def evaluate(raw: DataFrame) -> DataFrame:
    return evaluate_rules(raw, INVENTORY_CHECKS)


def inventory_findings(raw: DataFrame, clock: Clock = load_clock) -> DataFrame:
    return findings(evaluate(raw), "wms_inventory", INVENTORY_CHECKS, clock, raw_columns=raw.columns)


def typed_counts(raw: DataFrame) -> DataFrame:
    return accepted_rows(evaluate(raw)).select(
        "sku", "warehouse_id",
        parse_int_text("quantity_on_hand").alias("quantity_on_hand"),
        parse_time_text("updated_at").alias("updated_at"),
        "_source_file", "_source_file_modified_at", "_ingested_at",
    )


def current_inventory(counts: DataFrame, clock: Clock = load_clock, keep_ties: bool = False) -> DataFrame:
    """SCD Type 1 on (sku, warehouse_id) by business time; ties to more stock, then later file name.

    ``keep_ties`` keeps ``_source_file`` so a stored table can be upserted again.
    """
    latest = scd1_upsert(counts, KEYS, greatest_first(TIE_BREAK))
    extra = ["_source_file"] if keep_ties else []
    return latest.withColumn("_updated_at", clock()).select(*CURRENT_COLUMNS, *extra)


def snapshot(current: DataFrame) -> DataFrame:
    """Per warehouse: stocked skus and total quantity on hand."""
    return current.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("distinct_skus"),
        F.sum(F.col("quantity_on_hand").cast("bigint")).alias("total_quantity_on_hand"),
    )


def by_sku(current: DataFrame) -> DataFrame:
    return current.groupBy("sku").agg(
        F.count(F.lit(1)).alias("warehouses"),
        F.sum(F.col("quantity_on_hand").cast("bigint")).alias("total_quantity_on_hand"),
        F.min("quantity_on_hand").alias("min_quantity_on_hand"),
    )


def month_end_stock(counts: DataFrame, dim_product: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Stock and its value per warehouse and sku at the end of every month from ``first`` to ``last`` (first days).

    Each count holds until the month of the next one, so the last count of a
    month is repeated for the months that it covers; nothing is joined with a
    calendar.  Prices are those of the product version valid on the month's
    last day.  Counts without a time take no part.
    """
    month = F.greatest(F.trunc(utc_date("updated_at"), "month"), F.lit(first))
    timed = counts.where("updated_at is not null").withColumn("month", month).where(F.col("month") <= F.lit(last))
    held = latest_by(timed, [*KEYS, "month"], greatest_first(TIE_BREAK))
    following = F.lead("month").over(Window.partitionBy(*KEYS).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last))
    covered = held.withColumn("until", until).select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
        "warehouse_id", "sku", "quantity_on_hand", F.col("updated_at").alias("counted_at"),
    )
    priced = resolve_dimension_keys(covered, utc_midnight(F.last_day("month")), [
        (dim_product, "sku", "product_id", [("product_key", "product_key"), ("reference_price", "reference_price")]),
    ])
    return priced.withColumn("stock_value", F.col("quantity_on_hand") * F.col("reference_price"))
