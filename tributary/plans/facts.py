"""The order fact: both channels' current orders with point-in-time keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.clock import Clock, load_clock
from tributary.functions.parsing import utc_midnight
from tributary.operators.history import START
from tributary.operators.joins import resolve_dimension_keys
from tributary.streaming.buckets import touched_buckets
from tributary.streaming.keyed import KeyedTable

FACT_COLUMNS = (
    "order_id", "order_source", "customer_key", "customer_id", "product_key", "product_id", "order_date",
    "quantity", "amount", "status", "shipping_region", "_ingested_at", "_updated_at",
)


def orders_with_versions(orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every current order with the customer and product version valid at 00:00 UTC of its order date.

    Adds ``customer_key``, ``customer_version_start``, ``customer_region``,
    ``customer_abc_class``, ``product_key``, ``product_version_start``,
    ``product_category`` and ``product_reference_price`` (NULL when nothing
    matches: NULL id, NULL date, unknown id or no version at that date).
    """
    return resolve_dimension_keys(
        orders,
        utc_midnight("order_date"),
        [
            (dim_customer, "customer_id", "customer_id",
             [("customer_key", "customer_key"), ("__START_AT", "customer_version_start"),
              ("region", "customer_region"), ("abc_class", "customer_abc_class")]),
            (dim_product, "product_id", "product_id",
             [("product_key", "product_key"), ("__START_AT", "product_version_start"),
              ("category", "product_category"), ("reference_price", "product_reference_price")]),
        ],
    )


def fact_orders(matched: DataFrame, clock: Clock = load_clock) -> DataFrame:
    return matched.withColumn("_updated_at", clock()).select(*FACT_COLUMNS)


def unknown_member_keys(fact: DataFrame) -> DataFrame:
    """Point missing keys at the unknown member (-1) instead of NULL."""
    return fact.select(
        "order_source", "order_id",
        F.coalesce("customer_key", F.lit(-1).cast("bigint")).alias("customer_key"),
        F.coalesce("product_key", F.lit(-1).cast("bigint")).alias("product_key"),
    )


def missing_key_reasons(matched: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Facts lacking a key, with why: no id, no date, unknown id, or no version at that date."""
    missing = matched.where(F.col("customer_key").isNull() | F.col("product_key").isNull())
    cust_ids = dim_customer.select(F.col("customer_id").alias("__cid")).distinct().withColumn("__ck", F.lit(True))
    prod_ids = dim_product.select(F.col("product_id").alias("__pid")).distinct().withColumn("__pk", F.lit(True))
    m = missing.join(cust_ids, missing["customer_id"] == cust_ids["__cid"], "left")
    m = m.join(prod_ids, m["product_id"] == prod_ids["__pid"], "left")

    def issue(key: str, ident: str, known: str, none_id: str, unknown: str) -> F.Column:
        return (
            F.when(F.col(key).isNotNull(), F.lit(None).cast("string"))
            .when(F.col(ident).isNull(), F.lit(none_id))
            .when(F.col("order_date").isNull(), F.lit("no_order_date"))
            .when(F.col(known).isNull(), F.lit(unknown))
            .otherwise(F.lit("no_version_at_date"))
        )

    return m.select(
        "order_source", "order_id", "customer_id", "product_id", "order_date",
        issue("customer_key", "customer_id", "__ck", "no_customer_id", "unknown_customer").alias("customer_issue"),
        issue("product_key", "product_id", "__pk", "no_product_id", "unknown_product").alias("product_issue"),
    )


def stale_keys(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Facts present in both loads whose matched customer or product version differs.

    A version is identified by its own id and start; two facts without a
    version are equal, whatever ids their orders have.
    """
    keys, sides = ["order_source", "order_id"], ("customer", "product")

    def versions(facts: DataFrame, load: str) -> DataFrame:
        found = [
            F.when(F.col(f"{side}_version_start").isNotNull(), F.struct(f"{side}_id", F.col(f"{side}_version_start").alias("start")))
            .alias(f"{load}_{side}") for side in sides
        ]
        return facts.select(*keys, *found)

    both = versions(stored, "stored").join(versions(current, "current"), keys)
    same = [F.col(f"stored_{side}").eqNullSafe(F.col(f"current_{side}")) for side in sides]
    starts = [F.col(f"{load}_{side}.start").alias(f"{load}_{side}_start") for side in sides for load in ("stored", "current")]
    return both.where(~(same[0] & same[1])).select(*keys, *starts)


def repaired_keys(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every stored fact with the keys that its own ids and date have in the current dimensions.

    ``customer_start`` and ``product_start`` are the starts of the matched
    versions; ``customer_repaired`` and ``product_repaired`` tell whether the
    key differs from the stored one.  A key stands for one id and start, so
    equal keys mean the same version.
    """
    old = fact.withColumnsRenamed({"customer_key": "__customer", "product_key": "__product"})
    matched = resolve_dimension_keys(old, utc_midnight("order_date"), [
        (dim_customer, "customer_id", "customer_id", [("customer_key", "customer_key"), (START, "customer_start")]),
        (dim_product, "product_id", "product_id", [("product_key", "product_key"), (START, "product_start")]),
    ])
    return matched.select(
        *fact.columns, "customer_start", "product_start",
        (~F.col("customer_key").eqNullSafe(F.col("__customer"))).alias("customer_repaired"),
        (~F.col("product_key").eqNullSafe(F.col("__product"))).alias("product_repaired"),
    )


def repair_fact(table: KeyedTable, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rewrite the stale keys of a stored fact table; returns ``repaired_keys`` of the table as it was.

    Only buckets with a stale key are written, in one step; all other values stay.
    """
    now, stored = table.manifest(), table.read()
    repaired = repaired_keys(stored, dim_customer, dim_product)
    stale = touched_buckets(repaired.where("customer_repaired or product_repaired"), table.keys, now.buckets)
    if stale:
        rows = repaired_keys(table.read(stale), dim_customer, dim_product).select(*stored.columns)
        table.replace(rows, now.buckets, stale, "repair", now.version)
    return repaired
