"""One warehouse load, wired end to end over a directory of raw tables.

``Warehouse`` writes each table that is asked for once and reads it back, so
tables that depend on each other share stored results.  Joins with a stored
dimension also shuffle both sides afresh, which lets Spark split the orders of
one very large customer among several tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tributary.functions.clock import Clock, load_clock
from tributary.operators.joins import union_tagged
from tributary.plans import customers, facts, inventory, orders, products
from tributary.session import new_folder
from tributary.sources.feeds import CUSTOMER_FEEDS, FEEDS, ORDER_FEEDS, PRODUCT_FEEDS, read_raw

CHANNELS = {"sap": "sap_orders", "webshop": "webshop_orders"}


class Warehouse:
    """Every table of the warehouse over the raw tables in ``source_dir``.

    ``before`` restricts the raw tables to files modified before that UTC
    instant, giving the warehouse as it stood then.  Tables are written below
    ``root``, by default a new folder for each load.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        clock: Clock = load_clock,
        before: str | None = None,
        root: str | None = None,
    ) -> None:
        self.spark = spark
        self.source_dir = source_dir
        self.clock = clock
        self.before = before
        self.root = root or new_folder(spark, "warehouse")
        self._raw: dict[str, DataFrame] = {}
        self._stored: dict[str, DataFrame] = {}

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` (``schema/table``), written on first use."""
        if name not in self._stored:
            path, rows = f"{self.root}/{name}", build()
            rows.write.mode("overwrite").option("compression", "zstd").parquet(path)
            self._stored[name] = self.spark.read.schema(rows.schema).parquet(path)
        return self._stored[name]

    def raw(self, feed: str) -> DataFrame:
        if feed not in self._raw:
            self._raw[feed] = read_raw(self.spark, self.source_dir, feed, self.clock, self.before)
        return self._raw[feed]

    # -- findings ---------------------------------------------------------
    def findings(self, feed: str) -> DataFrame:
        return self.stored(f"silver_data_quality/{feed}_findings", lambda: self._findings(feed))

    def _findings(self, feed: str) -> DataFrame:
        if feed in ORDER_FEEDS:
            return orders.order_findings(self.raw(feed), feed, self.clock)
        if feed in CUSTOMER_FEEDS:
            return customers.customer_findings(self.raw(feed), feed, self.clock)
        if feed in PRODUCT_FEEDS:
            return products.product_findings(self.raw(feed), feed, self.clock)
        return inventory.inventory_findings(self.raw(feed), self.clock)

    def evaluated(self, feed: str) -> DataFrame:
        if feed in ORDER_FEEDS:
            return orders.evaluate(self.raw(feed))
        if feed in CUSTOMER_FEEDS:
            return customers.evaluate(self.raw(feed), feed)
        if feed in PRODUCT_FEEDS:
            return products.evaluate(self.raw(feed), feed)
        return inventory.evaluate(self.raw(feed))

    # -- sales ------------------------------------------------------------
    def order_log(self, feed: str) -> DataFrame:
        return self.stored(f"logs/{feed}", lambda: orders.change_log(orders.typed_events(self.raw(feed))))

    def current_orders(self, feed: str) -> DataFrame:
        events = orders.typed_events(self.raw(feed))
        return self.stored(f"silver_sales/{feed}", lambda: orders.current_orders(events, self.clock))

    @cached_property
    def all_current_orders(self) -> DataFrame:
        return union_tagged([(ch, self.current_orders(feed)) for ch, feed in CHANNELS.items()], "order_source")

    # -- customers --------------------------------------------------------
    def customer_raws(self) -> dict[str, DataFrame]:
        return {f: self.raw(f) for f in CUSTOMER_FEEDS}

    @cached_property
    def customer_changes(self) -> DataFrame:
        return self.stored("silver_customers/customers", lambda: customers.customer_changes(self.customer_raws(), self.clock))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.stored("gold_shared/dim_customer", lambda: customers.dim_customer(self.customer_changes, None, self.clock))

    # -- products ---------------------------------------------------------
    def product_raws(self) -> dict[str, DataFrame]:
        return {f: self.raw(f) for f in PRODUCT_FEEDS}

    @cached_property
    def product_changes(self) -> DataFrame:
        return self.stored("silver_products/products", lambda: products.product_changes(self.product_raws(), self.clock))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.stored("gold_shared/dim_product", lambda: products.dim_product(self.product_changes, None, self.clock))

    # -- facts ------------------------------------------------------------
    @cached_property
    def orders_with_versions(self) -> DataFrame:
        return facts.orders_with_versions(self.all_current_orders, self.dim_customer, self.dim_product)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.stored("gold_sales/fact_orders", lambda: facts.fact_orders(self.orders_with_versions, self.clock))

    # -- inventory --------------------------------------------------------
    @cached_property
    def inventory_current(self) -> DataFrame:
        counts = inventory.typed_counts(self.raw("wms_inventory"))
        return self.stored("silver_operations/inventory", lambda: inventory.current_inventory(counts, self.clock))

    @cached_property
    def inventory_snapshot(self) -> DataFrame:
        return self.stored("gold_operations/inventory_snapshot", lambda: inventory.snapshot(self.inventory_current))


ALL_FEEDS = tuple(FEEDS)
