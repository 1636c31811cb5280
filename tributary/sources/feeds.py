"""The eight raw feeds of the retail warehouse.

A feed is a directory of NDJSON files dropped by one source system under
``landing/<source>/<entity>/YYYY/MM/DD/``.  Its raw table keeps every record
verbatim plus lineage: ``_source_file``, ``_source_file_modified_at`` and
``_ingested_at``.  Batch jobs read raw tables from a directory holding one
``<feed>.parquet`` per feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.clock import Clock, load_clock

LINEAGE = ("_source_file", "_source_file_modified_at")


@dataclass(frozen=True)
class Feed:
    name: str
    source: str
    entity: str
    columns: tuple[str, ...]
    ddl: str

    @classmethod
    def of(cls, name: str, source: str, entity: str, fields: dict[str, str]) -> Feed:
        """A feed from its fields and their SQL types."""
        return cls(name, source, entity, tuple(fields), ", ".join(f"{c} {kind}" for c, kind in fields.items()))

    @property
    def landing_prefix(self) -> str:
        return f"landing/{self.source}/{self.entity}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return self.columns + LINEAGE


_ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "amount", "status", "shipping_region",
)
_ORDER_DDL = (
    "order_id STRING, customer_id STRING, product_id STRING, order_date STRING, quantity STRING, "
    "amount DOUBLE, status STRING, shipping_region STRING"
)
_CRM_COLUMNS = (
    "customer_id", "first_name", "last_name", "email", "phone", "address_line1", "city",
    "state_province", "postal_code", "country", "region", "updated_at",
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed("sap_orders", "sap", "orders", _ORDER_COLUMNS, _ORDER_DDL),
        Feed("webshop_orders", "webshop", "orders", _ORDER_COLUMNS, _ORDER_DDL),
        Feed("crm_customers", "crm", "customers", _CRM_COLUMNS, ", ".join(f"{c} STRING" for c in _CRM_COLUMNS)),
        Feed(
            "finance_credit_scores", "finance", "credit_scores",
            ("customer_id", "credit_score", "updated_at"),
            "customer_id STRING, credit_score STRING, updated_at STRING",
        ),
        Feed(
            "finance_abc_classes", "finance", "abc_classes",
            ("customer_id", "abc_class", "updated_at"),
            "customer_id STRING, abc_class STRING, updated_at STRING",
        ),
        Feed(
            "mdm_products", "mdm", "products",
            ("product_id", "product_name", "category", "subcategory", "updated_at"),
            "product_id STRING, product_name STRING, category STRING, subcategory STRING, updated_at STRING",
        ),
        Feed(
            "prodman_prices", "prodman", "product_pricing",
            ("product_id", "reference_price"),
            "product_id STRING, reference_price DOUBLE",
        ),
        Feed(
            "wms_inventory", "wms", "inventory",
            ("sku", "warehouse_id", "quantity_on_hand", "updated_at"),
            "sku STRING, warehouse_id STRING, quantity_on_hand STRING, updated_at STRING",
        ),
    )
}

ORDER_FEEDS = ("sap_orders", "webshop_orders")
CUSTOMER_FEEDS = ("crm_customers", "finance_credit_scores", "finance_abc_classes")
PRODUCT_FEEDS = ("mdm_products", "prodman_prices")


def feed(described: str | Feed) -> Feed:
    """A feed by its name, or as the caller describes it."""
    return described if isinstance(described, Feed) else FEEDS[described]


def read_raw(
    spark: SparkSession,
    source_dir: str,
    name: str,
    clock: Clock = load_clock,
    before: str | None = None,
) -> DataFrame:
    """Read the raw table of feed ``name`` from ``source_dir/<name>.parquet``.

    ``_ingested_at`` is stamped with ``clock``.  ``before`` keeps only rows of
    files modified strictly before that UTC instant (a past state of the
    warehouse); the filter reaches the Parquet scan.
    """
    f = FEEDS[name]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet").select(*f.raw_columns)
    if before is not None:
        df = df.where(F.col("_source_file_modified_at") < F.lit(_utc(before)).cast("timestamp"))
    return df.withColumn("_ingested_at", clock())


def _utc(text: str) -> str:
    return text if text.endswith("Z") or "+" in text[10:] else text + "Z"
