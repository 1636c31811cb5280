"""Sales orders: validation, change log and current state per channel.

Order feeds are sequenced by file modification time.  Accepted rows become
typed events; one event per (order, file time) is logged, and the current
order is the latest logged event.  Ties inside one file are broken by the
raw business values, so the result never depends on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.clock import Clock, load_clock
from tributary.functions.ordering import greatest_first
from tributary.functions.parsing import parse_date_text, parse_int_text, utc_midnight
from tributary.operators.history import scd1_upsert
from tributary.operators.quality import Checks, accepted_rows, evaluate_rules, findings, quarantined_rows
from tributary.operators.ranking import dedupe_events
from tributary.plans.rules import ORDER_CHECKS
from tributary.sources.feeds import FEEDS, LINEAGE
from tributary.streaming.keyed import KeyedTable

SEQUENCE = "_source_file_modified_at"

CURRENT_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "amount", "status",
    "shipping_region", "_source_file", "_source_file_modified_at", "_ingested_at", "_updated_at",
)

# Raw values kept beside the typed ones so ties are broken on what was sent.
_RAW_DATE = "_raw_order_date"
_RAW_QUANTITY = "_raw_quantity"
TIE_BREAK = (
    "customer_id", "product_id", _RAW_DATE, _RAW_QUANTITY, "amount", "status", "shipping_region", "_source_file",
)


def evaluate(raw: DataFrame, checks: Checks = ORDER_CHECKS) -> DataFrame:
    return evaluate_rules(raw, checks)


def order_findings(raw: DataFrame, table: str, clock: Clock = load_clock) -> DataFrame:
    return findings(evaluate(raw), table, ORDER_CHECKS, clock, raw_columns=raw.columns)


def typed_events(raw: DataFrame, checks: Checks = ORDER_CHECKS) -> DataFrame:
    """Accepted rows, typed, with the raw tie-break values alongside."""
    return accepted_rows(evaluate(raw, checks)).select(
        "order_id",
        "customer_id",
        "product_id",
        parse_date_text("order_date").alias("order_date"),
        parse_int_text("quantity").alias("quantity"),
        "amount",
        "status",
        "shipping_region",
        "_source_file",
        "_source_file_modified_at",
        "_ingested_at",
        F.col("order_date").alias(_RAW_DATE),
        F.col("quantity").alias(_RAW_QUANTITY),
    )


def change_log(events: DataFrame) -> DataFrame:
    """One event per (order_id, file time)."""
    return dedupe_events(events, "order_id", SEQUENCE, greatest_first(TIE_BREAK))


def current_orders(log: DataFrame, clock: Clock = load_clock, keep_ties: bool = False) -> DataFrame:
    """SCD Type 1: the latest event of every order.

    ``log`` may hold several rows per (order, file time) - typed events, a
    change log appended over many batches, or a stored current table plus
    new events (the upsert is associative); the same order picks the
    winner.  ``keep_ties`` keeps the raw tie-break values, so a stored
    current table can take part in the next upsert.
    """
    latest = scd1_upsert(log, "order_id", greatest_first((SEQUENCE,) + TIE_BREAK))
    extra = [_RAW_DATE, _RAW_QUANTITY] if keep_ties else []
    return latest.withColumn("_updated_at", clock()).select(*CURRENT_COLUMNS, *extra)


def public_log(log: DataFrame) -> DataFrame:
    return log.drop(_RAW_DATE, _RAW_QUANTITY)


def replay_findings(table: KeyedTable, found: DataFrame, feed: str, checks: Checks, replay: int) -> None:
    """Judge a channel's rejected orders again by ``checks`` and release those that pass into its current orders.

    Rows come from the findings, not from the raw feed, and take part in the
    upsert with their own file time, so an old one replaces nothing newer.
    ``table`` has a column ``released``, which is true for rows from here.
    """
    raw = quarantined_rows(found, f"{FEEDS[feed].ddl}, {LINEAGE[0]} STRING, {LINEAGE[1]} TIMESTAMP, _ingested_at TIMESTAMP")
    released = typed_events(raw, checks).withColumn("released", F.lit(True))
    table.upsert(released, latest_released, "replay", replay)


def latest_released(rows: DataFrame) -> DataFrame:
    """The latest event of every order, with where it came from; on equal events the one not released stays."""
    return scd1_upsert(rows, "order_id", [*greatest_first((SEQUENCE,) + TIE_BREAK), F.col("released").asc()])


def monthly_restatement(log: DataFrame) -> DataFrame:
    """Each month's orders as known at its end against those known today, from a log of order versions.

    ``log`` has ``order_source`` and the typed events of all channels.  A
    version is current from its file time until that of the order's next one.
    It was in its month's first report if the month ended in that time, so one
    pass over the versions gives the reports of all months.
    """
    next_time = F.lead(SEQUENCE).over(Window.partitionBy("order_source", "order_id").orderBy(SEQUENCE))
    month = F.trunc("order_date", "month").cast("date")
    versions = log.select("order_source", "order_id", month.alias("month"), "amount", SEQUENCE, next_time.alias("next"))
    report = utc_midnight(F.add_months("month", 1))
    first = (F.col(SEQUENCE) < report) & (F.col("next").isNull() | (F.col("next") >= report))
    known = versions.where("month is not null").withColumns({"first": first, "today": F.col("next").isNull()}).where("first or today")
    orders = known.groupBy("order_source", "order_id", "month").agg(
        F.max(F.when(F.col("first"), F.struct("amount"))).alias("first"), F.max(F.when(F.col("today"), F.struct("amount"))).alias("today")
    )
    was, is_now = F.col("first").isNotNull(), F.col("today").isNotNull()

    def revenue(side: str) -> F.Column:
        amount = F.col(f"{side}.amount")
        return F.coalesce(F.sum(F.when(~F.isnan(amount), amount)), F.lit(0.0))

    return orders.groupBy("order_source", "month").agg(
        F.count_if(was).alias("first_orders"), revenue("first").alias("first_revenue"),
        F.count_if(is_now).alias("current_orders"), revenue("today").alias("current_revenue"),
        F.count_if(is_now & ~was).alias("added_orders"), F.count_if(was & ~is_now).alias("removed_orders"),
        F.count_if(F.coalesce(F.col("first.amount") != F.col("today.amount"), F.lit(False))).alias("changed_orders"),
    )


def without_removed(current: DataFrame, notices: DataFrame, feeds: dict[str, str]) -> DataFrame:
    """Current orders of all channels but those removed at their source by a later file.

    ``feeds`` gives each channel's feed, which ``notices`` name.
    """
    channel = F.coalesce(*(F.when(F.col("feed") == feed, F.lit(name)) for name, feed in feeds.items()))
    removed = notices.select(channel.alias("order_source"), F.col("record_id").alias("order_id"), F.col(SEQUENCE).alias("__removed"))
    last = removed.where("order_source is not null and order_id is not null").groupBy("order_source", "order_id").agg(
        F.max("__removed").alias("__removed")
    )
    joined = current.join(last, ["order_source", "order_id"], "left")
    return joined.where(F.col("__removed").isNull() | (F.col("__removed") <= F.col(SEQUENCE))).select(*current.columns)
