"""The life of every order: when it reached each status, and how it changed.

Two keyed tables share their buckets: the events of all channels and the fact
made from them.  A delivery reads and writes only the buckets of its own
orders, and since an order is judged by all its events, the order in which
files arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.ordering import greatest_first
from tributary.operators.ranking import dedupe_events, grouping
from tributary.plans.orders import SEQUENCE, TIE_BREAK
from tributary.streaming.buckets import touched_buckets
from tributary.streaming.keyed import KeyedTable

KEYS = ("order_source", "order_id")
REACHED = ("pending", "completed", "cancelled", "refunded")


def channel_log(events: DataFrame) -> DataFrame:
    """One event per channel, order and file time."""
    return dedupe_events(events, KEYS, SEQUENCE, greatest_first(TIE_BREAK))


def order_lifecycle(log: DataFrame) -> DataFrame:
    """One row per order from all its events (``channel_log``).

    Times are those of the first event with exactly that status.  A missing
    status equals a missing one, so only real changes count.
    """
    keys = grouping(log, KEYS)
    in_time = Window.partitionBy(*keys).orderBy(SEQUENCE)
    before, first = F.lag("status").over(in_time), F.row_number().over(in_time) == 1
    events = log.withColumn("__changed", ~first & ~F.col("status").eqNullSafe(before))
    reached = [F.min(F.when(F.col("status") == s, F.col(SEQUENCE))).alias(f"{s}_at") for s in REACHED]
    found = events.groupBy(*keys).agg(
        F.min(SEQUENCE).alias("first_seen_at"), *reached,
        F.max_by("status", SEQUENCE).alias("status"),
        F.min_by("amount", SEQUENCE).alias("first_amount"),
        F.max_by("amount", SEQUENCE).alias("amount"),
        F.count_if("__changed").alias("status_changes"),
    )
    days = F.expr("cast((unix_micros(completed_at) - unix_micros(first_seen_at)) div 86400000000 as int)")
    return found.withColumn("days_to_complete", days)


def update_lifecycle(log: KeyedTable, fact: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Add a delivery of typed events (with ``order_source``) and renew the fact of the orders in its buckets.

    A delivery that is tried again, even after a stop between the two tables,
    ends in the same fact.
    """
    old = fact.manifest()
    log.upsert(events, channel_log, "orders", batch_id)
    now = log.manifest()
    if now is None or fact.is_applied("orders", batch_id):
        return
    kept = old is not None and old.buckets == now.buckets
    touched = touched_buckets(events, KEYS, now.buckets) if kept else list(range(now.buckets))
    if touched:
        rows = order_lifecycle(log.placed(log.read(touched), now.buckets))
        fact.replace(rows, now.buckets, touched, "orders", batch_id, placed=True)
