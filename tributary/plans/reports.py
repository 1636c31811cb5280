"""Sales and customer analytics over the warehouse tables.

Every report aggregates before it sorts or windows, so the expensive part is
a partial (map-side) aggregate followed by one shuffle of group rows.
NaN amounts are counted as orders but left out of sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.parsing import utc_date
from tributary.operators.history import START


def money(column: str = "amount") -> Column:
    """An amount for summing: NaN becomes NULL so it adds nothing."""
    return F.when(F.isnan(F.col(column)), F.lit(None).cast("double")).otherwise(F.col(column))


def month_of(column: str) -> Column:
    return F.trunc(F.col(column), "month")


def revenue_by_channel_and_region(matched: DataFrame) -> DataFrame:
    return matched.groupBy("order_source", F.col("customer_region").alias("region")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(money()).alias("revenue")
    )


def orders_by_status_month(current: DataFrame) -> DataFrame:
    return current.groupBy("order_source", month_of("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(money()).alias("amount")
    )


def monthly_revenue_by_category(matched: DataFrame) -> DataFrame:
    return matched.groupBy(month_of("order_date").alias("month"), F.col("product_category").alias("category")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(money()).alias("revenue"),
    )


def revenue_by_abc_class(matched: DataFrame) -> DataFrame:
    return matched.groupBy(
        F.year("order_date").alias("order_year"), F.col("customer_abc_class").alias("abc_class")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(money()).alias("revenue"),
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(money()).alias("revenue"),
    )


def top_customers_by_revenue(fact: DataFrame, top: int = 100) -> DataFrame:
    """Customers ranked by revenue, ties at the boundary kept.

    Spark limits each partition to its own first ranks before it ranks all together.
    """
    per_customer = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum(money()).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    ranked = per_customer.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())))
    return ranked.where(F.col("rank") <= top).select("customer_id", "revenue", "orders", "rank")


def rolling_7day_revenue(fact: DataFrame) -> DataFrame:
    """Daily revenue and the trailing seven-calendar-day total per channel.

    Days are aggregated first, so the window runs over one row per channel
    and day, however large the fact is.
    """
    daily = fact.where(F.col("order_date").isNotNull()).groupBy("order_source", "order_date").agg(
        F.sum(money()).alias("revenue_day")
    )
    w = Window.partitionBy("order_source").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return daily.select("order_source", "order_date", "revenue_day", F.sum("revenue_day").over(w).alias("revenue_7d"))


def order_price_deviation(matched: DataFrame) -> DataFrame:
    ok = matched.where((F.col("product_reference_price") > 0) & (F.col("quantity") > 0))
    unit = F.col("amount") / F.col("quantity")
    return ok.select(
        "order_source", "order_id", "product_id", "order_date",
        unit.alias("unit_price"),
        F.col("product_reference_price").alias("reference_price"),
        (unit / F.col("product_reference_price") - 1).alias("deviation"),
    )


def as_of_versions(matched: DataFrame) -> DataFrame:
    return matched.select(
        "order_source", "order_id", "customer_id", "product_id", "order_date",
        "customer_version_start", "product_version_start",
    )


def customer_region_moves(dim: DataFrame) -> DataFrame:
    """Versions whose region differs null-safely from the previous version's, per month."""
    w = Window.partitionBy("customer_id").orderBy(START)
    v = dim.select(
        "customer_id", START, "region",
        F.lag("region").over(w).alias("from_region"),
        F.row_number().over(w).alias("__n"),
    )
    moves = v.where((F.col("__n") > 1) & ~F.col("region").eqNullSafe(F.col("from_region")))
    return moves.groupBy(
        F.trunc(utc_date(START), "month").alias("month"), "from_region", F.col("region").alias("to_region")
    ).agg(F.count(F.lit(1)).alias("moves"))


def customer_first_seen(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer_id").agg(
        F.min("updated_at").alias("first_seen_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("_driving_table").cast("int").alias("feeds"),
    )


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, p90 and p99 of amount per channel; rank error at most n / accuracy."""
    valid = current.where(F.col("amount").isNotNull() & ~F.isnan("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("order_source").agg(F.count(F.lit(1)).alias("rows"), q.alias("__q")).select(
        "order_source", "rows",
        F.col("__q")[0].alias("q50"), F.col("__q")[1].alias("q90"), F.col("__q")[2].alias("q99"),
    )


def approx_distinct_customers_by_month(current: DataFrame, log_size: int = 14) -> DataFrame:
    """Distinct ordering customers per channel and month, from one sketch per group.

    A theta sketch keeps up to 2 ** ``log_size`` hashes: groups with fewer
    customers are exact, larger ones are off by a fraction of a percent.
    Sketches are merged map-side, so a large month is no large shuffle.
    """
    keyed = current.select("order_source", month_of("order_date").alias("month"), "customer_id")
    estimate = F.expr(f"theta_sketch_estimate(theta_sketch_agg(customer_id, {log_size}))")
    return keyed.groupBy("order_source", "month").agg(estimate.cast("bigint").alias("customers_estimate"))


def approx_top_products_by_units(current: DataFrame, top: int = 20) -> DataFrame:
    """The best-selling products by units.

    Units per product are summed exactly with a partial aggregate (one row per
    product leaves each map task), and the top ``top`` are taken with a
    bounded top-k; ties are broken by product id.
    """
    units = current.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_estimate")
    )
    return units.orderBy(F.col("units_estimate").desc_nulls_last(), F.col("product_id")).limit(top)
