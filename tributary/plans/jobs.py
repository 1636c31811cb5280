"""Batch jobs: each takes a session and a directory of raw tables, writes the
warehouse tables that it needs, and returns the resulting DataFrame.

The directory holds one ``<feed>.parquet`` per raw feed, as written by the
ingestion layer or exported from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.history import with_unknown_member
from tributary.operators.joins import union_tagged
from tributary.operators.quality import REJECTION, WARNING
from tributary.plans import audits, customers, facts, inventory, lifecycle, orders, products, reports
from tributary.plans.rules import ORDER_CHECKS_WITH_RETURNS
from tributary.plans.warehouse import CHANNELS, Warehouse
from tributary.sources.feeds import CUSTOMER_FEEDS, FEEDS, ORDER_FEEDS, PRODUCT_FEEDS
from tributary.streaming.keyed import KeyedTable

FACT_CUTOFF = "2026-01-01T00:00:00Z"
#: First days of the months that the stock fact covers.
STOCK_MONTHS = (dt.date(2024, 1, 1), dt.date(2026, 6, 1))


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- sales ------------------------------------------------------------------
def order_rule_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row of both channels with its reject and warning reason."""
    wh = _wh(spark, source_dir)
    cols = list(FEEDS["sap_orders"].raw_columns) + [REJECTION, WARNING]
    return union_tagged([(ch, wh.evaluated(feed).select(*cols)) for ch, feed in CHANNELS.items()], "order_source")


def current_sap_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).current_orders("sap_orders")


def current_webshop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).current_orders("webshop_orders")


def all_current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).all_current_orders


def order_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return _union([wh.findings(f) for f in ORDER_FEEDS])


def order_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return union_tagged([(ch, orders.public_log(wh.order_log(feed))) for ch, feed in CHANNELS.items()], "order_source")


# -- customers --------------------------------------------------------------
def customer_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return _union([wh.findings(f) for f in CUSTOMER_FEEDS])


def customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).customer_changes


def customer_changes_event_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change log whose other-feed attributes are those valid at each event's time."""
    wh = _wh(spark, source_dir)
    changes = customers.customer_changes(wh.customer_raws(), wh.clock, visibility="event_time")
    return changes.select(*customers.CHANGE_COLUMNS[:14], "_driving_table")


def latest_crm_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _wh(spark, source_dir).raw("crm_customers")
    return customers.latest_raw(raw, "crm_customers").select(*FEEDS["crm_customers"].raw_columns)


def current_customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.current_profile(_wh(spark, source_dir).customer_changes)


def customer_backfill_seeds(spark: SparkSession, source_dir: str) -> DataFrame:
    seeds = customers.seeds(_wh(spark, source_dir).customer_changes)
    return seeds.select(customers.KEY, *customers.BUSINESS, customers.SEQUENCE)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_customer


def dim_customer_accepted_lookups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension without any value of a quarantined record."""
    wh = _wh(spark, source_dir)
    changes = wh.stored(
        "silver_customers/customers_accepted",
        lambda: customers.customer_changes(wh.customer_raws(), wh.clock, accepted_lookups=True),
    )
    return customers.dim_customer(changes, None, wh.clock).drop("_ingested_at", "_updated_at")


def dedupe_customer_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dedupe_customer_events(_wh(spark, source_dir))


def customer_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_first_seen(_wh(spark, source_dir).customer_changes)


def customer_region_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_region_moves(_wh(spark, source_dir).dim_customer)


# -- products ---------------------------------------------------------------
def product_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return _union([wh.findings(f) for f in PRODUCT_FEEDS])


def product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).product_changes


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_product


def latest_price_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.latest_price(_wh(spark, source_dir).raw("prodman_prices"))


# -- inventory --------------------------------------------------------------
def inventory_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).findings("wms_inventory")


def inventory_current(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).inventory_current


def inventory_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).inventory_snapshot


def inventory_by_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.by_sku(_wh(spark, source_dir).inventory_current)


def fact_stock_month_end(
    spark: SparkSession, source_dir: str, first: dt.date = STOCK_MONTHS[0], last: dt.date = STOCK_MONTHS[1]
) -> DataFrame:
    """Stock and its value per warehouse and sku at every month end, from the last count before it."""
    wh = _wh(spark, source_dir)
    counts = inventory.typed_counts(wh.raw("wms_inventory"))
    return wh.stored("gold_operations/stock_month_end", lambda: inventory.month_end_stock(counts, wh.dim_product, first, last))


# -- facts and sales analytics ----------------------------------------------
def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).fact_orders


def as_of_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.as_of_versions(_wh(spark, source_dir).orders_with_versions)


def revenue_by_channel_and_region_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_channel_and_region(_wh(spark, source_dir).orders_with_versions)


def monthly_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_by_category(_wh(spark, source_dir).orders_with_versions)


def revenue_by_abc_class_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_abc_class(_wh(spark, source_dir).orders_with_versions)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_order_summary(_wh(spark, source_dir).fact_orders)


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_revenue(_wh(spark, source_dir).fact_orders)


def rolling_7day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rolling_7day_revenue(_wh(spark, source_dir).fact_orders)


def order_price_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_price_deviation(_wh(spark, source_dir).orders_with_versions)


def current_orders_by_status_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_status_month(_wh(spark, source_dir).all_current_orders)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(_wh(spark, source_dir).all_current_orders)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(_wh(spark, source_dir).all_current_orders)


def approx_top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_top_products_by_units(_wh(spark, source_dir).all_current_orders)


def facts_missing_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return facts.missing_key_reasons(wh.orders_with_versions, wh.dim_customer, wh.dim_product)


def fact_orders_unknown_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact against dimensions that carry an unknown member (key -1)."""
    wh = _wh(spark, source_dir)
    dim_c = with_unknown_member(wh.dim_customer, "customer_key", "customer_id")
    dim_p = with_unknown_member(wh.dim_product, "product_key", "product_id")
    matched = facts.orders_with_versions(wh.all_current_orders, dim_c, dim_p)
    return facts.unknown_member_keys(matched)


def fact_key_audit(spark: SparkSession, source_dir: str, cutoff: str = FACT_CUTOFF) -> DataFrame:
    """Facts whose dimension versions changed between a past load (files before
    ``cutoff``) and the current one."""
    stored = Warehouse(spark, source_dir, before=cutoff).orders_with_versions
    current = _wh(spark, source_dir).orders_with_versions
    return facts.stale_keys(stored, current)


def _keyed(
    wh: Warehouse, name: str, keys: tuple[str, ...], rows: DataFrame, current: Callable[[DataFrame], DataFrame] = lambda found: found
) -> KeyedTable:
    """What ``current`` keeps of ``rows``, stored as a table that later steps change in place."""
    table = KeyedTable(wh.spark, f"{wh.root}/{name}", keys)
    table.upsert(rows, current, "load", 0)
    return table


def fact_repair(spark: SparkSession, source_dir: str, cutoff: str = FACT_CUTOFF) -> DataFrame:
    """Build the order fact from files before ``cutoff``, then repair its keys after all later dimension changes."""
    past, now = Warehouse(spark, source_dir, before=cutoff), _wh(spark, source_dir)
    fact = _keyed(past, "gold_sales/fact", ("order_source", "order_id"), past.fact_orders)
    return facts.repair_fact(fact, now.dim_customer, now.dim_product).drop("_ingested_at", "_updated_at")


def fact_order_lifecycle(spark: SparkSession, source_dir: str, cutoff: str = FACT_CUTOFF) -> DataFrame:
    """When each order reached each status: a fact loaded from files before ``cutoff``, then updated with the later ones."""
    wh = _wh(spark, source_dir)
    events = union_tagged([(ch, orders.typed_events(wh.raw(feed))) for ch, feed in CHANNELS.items()], "order_source")
    log, fact = (KeyedTable(spark, f"{wh.root}/{name}", lifecycle.KEYS) for name in ("logs/orders", "gold_sales/order_lifecycle"))
    late = F.col(orders.SEQUENCE) >= F.lit(cutoff).cast("timestamp")
    for batch, delivered in enumerate((~late, late)):
        lifecycle.update_lifecycle(log, fact, events.where(delivered), batch)
    return fact.read()


def replay_order_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders after returns, negative orders in quarantine until now, are accepted."""
    wh, parts = _wh(spark, source_dir), []
    for channel, feed in CHANNELS.items():
        events = orders.typed_events(wh.raw(feed)).withColumn("released", F.lit(False))
        table = _keyed(wh, f"silver_sales/{feed}_replayed", ("order_id",), events, orders.latest_released)
        orders.replay_findings(table, wh.findings(feed), feed, ORDER_CHECKS_WITH_RETURNS, 1)
        parts.append((channel, table.read().select(*orders.CURRENT_COLUMNS[:10], "released")))
    return union_tagged(parts, "order_source")


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late files and corrections changed each month's orders and revenue since its first report."""
    return orders.monthly_restatement(order_change_log(spark, source_dir))


def dim_customer_with_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension with histories that end while a customer is removed at the CRM."""
    notices = spark.read.parquet(f"{source_dir.rstrip('/')}/source_deletes.parquet")
    dim = customers.dim_customer_with_deletes(_wh(spark, source_dir).customer_changes, notices)
    return dim.drop("_ingested_at", "_updated_at")


def fact_orders_with_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact without orders that their source removed, and with no customer while one is removed."""
    wh = _wh(spark, source_dir)
    notices = spark.read.parquet(f"{source_dir.rstrip('/')}/source_deletes.parquet")
    dim = wh.stored("gold_shared/dim_customer_with_deletes", lambda: customers.dim_customer_with_deletes(wh.customer_changes, notices))
    left = wh.stored("silver_sales/orders_with_deletes", lambda: orders.without_removed(wh.all_current_orders, notices, CHANNELS))
    matched = facts.orders_with_versions(left, dim, wh.dim_product)
    return matched.select(
        "order_source", "order_id", "customer_key", "product_key", "customer_id", "product_id", "order_date", "quantity", "amount",
        "status", "shipping_region", F.col("customer_version_start").alias("customer_start"),
        F.col("product_version_start").alias("product_start"),
    )


# -- data quality and delivery audits ----------------------------------------
def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.data_quality_summary(_wh(spark, source_dir))


def findings_by_reason_and_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.findings_by_reason_and_day(_wh(spark, source_dir))


def layer_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.layer_row_reconciliation(_wh(spark, source_dir))


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_delivery_report(_wh(spark, source_dir))


def sequence_tie_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.sequence_tie_report(_wh(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_arrival_report(_wh(spark, source_dir))




def enforce_target_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows of both dimensions checked against their declared schemas.

    A column that the dimension does not declare is an error before any row is
    written; the result reports per target the declared columns
    and the rows that conform.
    """
    wh = _wh(spark, source_dir)
    checked = [
        ("dim_customer", customers.checked_changes(wh.customer_changes), customers.DIM_DDL),
        ("dim_product", products.checked_changes(wh.product_changes), products.DIM_DDL),
    ]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("target"), F.lit(len(df.columns)).alias("columns"), "rows",
            F.lit(ddl).alias("declared_schema"),
        )
        for name, df, ddl in checked
    ]
    return _union(parts)
