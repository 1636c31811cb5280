"""Current-state tables: one row per key of a feed, its latest accepted record.

``CurrentTable`` says how a feed becomes such a table.  Orders and stock have
their own rules for values; ``described`` makes the same from nothing but a
description, so a new source needs no code of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.clock import load_clock
from tributary.functions.ordering import greatest_first
from tributary.functions.parsing import parse_time_text
from tributary.operators.history import scd1_upsert
from tributary.operators.quality import REJECTION, WARNING, Checks, accepted_rows, evaluate_rules, findings
from tributary.plans import inventory, orders
from tributary.sources.feeds import FEEDS, LINEAGE, Feed


@dataclass(frozen=True)
class CurrentTable:
    """A feed's current-state table ``schema.table``: its findings, its events and how the latest is picked.

    ``current`` must give the same from stored rows and new events as from all events at once.
    """

    feed: Feed
    schema: str
    table: str
    keys: tuple[str, ...]
    findings: Callable[[DataFrame], DataFrame]
    events: Callable[[DataFrame], DataFrame]
    current: Callable[[DataFrame], DataFrame]


def _order_table(name: str) -> CurrentTable:
    return CurrentTable(
        FEEDS[name], "silver_sales", name, ("order_id",),
        findings=lambda raw: orders.order_findings(raw, name),
        events=orders.typed_events,
        current=lambda rows: orders.current_orders(rows, keep_ties=True),
    )


ORDERS = {name: _order_table(name) for name in ("sap_orders", "webshop_orders")}
INVENTORY = CurrentTable(
    FEEDS["wms_inventory"], "silver_operations", "inventory", inventory.KEYS,
    findings=inventory.inventory_findings,
    events=lambda raw: inventory.typed_counts(raw).drop("_source_file_modified_at"),
    current=lambda rows: inventory.current_inventory(rows, keep_ties=True),
)


def _value(raw: DataFrame, field: T.StructField) -> Column:
    """A raw field in its declared type; NULL if it is missing or cannot be read as such."""
    if field.name not in raw.columns:
        return F.lit(None).cast(field.dataType).alias(field.name)
    if field.dataType == T.TimestampType() and raw.schema[field.name].dataType == T.StringType():
        return parse_time_text(field.name).alias(field.name)
    return F.col(field.name).try_cast(field.dataType).alias(field.name)


def described(feed: Feed, keys: tuple[str, ...], sequence: str, checks: Checks, schema: str = "silver_sources") -> CurrentTable:
    """The current-state table of any feed, from its keys, the column that orders a key's records, and its rules.

    Rules see the fields in their declared types, where what cannot be read is
    NULL; findings hold the record as it was sent.  Records of one key with
    equal ``sequence`` are ordered by their other fields, as declared.
    """
    others = [c for c in feed.columns if c not in (*keys, sequence)]

    def evaluated(raw: DataFrame) -> DataFrame:
        values = [_value(raw, f) for f in T.StructType.fromDDL(feed.ddl)]
        typed = raw.select(*values, *LINEAGE, "_ingested_at", F.struct(*raw.columns).alias("__raw"))
        return evaluate_rules(typed, checks)

    def found(raw: DataFrame) -> DataFrame:
        return findings(evaluated(raw).select("__raw.*", REJECTION, WARNING), feed.name, checks, raw_columns=raw.columns)

    def events(raw: DataFrame) -> DataFrame:
        return accepted_rows(evaluated(raw)).drop("__raw", REJECTION, WARNING)

    def current(rows: DataFrame) -> DataFrame:
        latest = scd1_upsert(rows, keys, greatest_first([sequence, *others, *reversed(LINEAGE)]))
        columns = [*keys, sequence, *others, *LINEAGE, "_ingested_at"]
        return latest.select(*columns, load_clock().alias("_updated_at"))

    return CurrentTable(feed, schema, feed.name, keys, found, events, current)
