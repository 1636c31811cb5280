"""Order lifecycles over deliveries in any order, and month-end stock, on small tables made up here."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.plans import inventory
from tributary.plans.lifecycle import KEYS, channel_log, order_lifecycle, update_lifecycle
from tributary.streaming.keyed import KeyedTable

EVENT = (
    "order_source string, order_id string, status string, amount double, _source_file_modified_at timestamp, customer_id string, "
    "product_id string, _raw_order_date string, _raw_quantity string, shipping_region string, _source_file string"
)


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def events(spark, rows):
    return spark.createDataFrame([(*r, *[None] * 6) for r in rows], EVENT)


def test_late_events_move_first_times_but_not_the_status(spark, scratch):
    deliveries = [
        [("sap", "1", "completed", 5.0, at(4)), ("web", "1", None, 1.0, at(2)), ("sap", "2", "Pending", 2.0, at(1))],
        [("sap", "1", "pending", 3.0, at(2, 1)), ("web", "1", None, 2.0, at(3)), ("web", "1", "refunded", 2.0, at(5))],
    ]
    log, fact = (KeyedTable(spark, f"{scratch}/{name}", KEYS) for name in ("log", "fact"))
    update_lifecycle(log, fact, events(spark, deliveries[0]), 0)
    log.upsert(events(spark, deliveries[1]), channel_log, "orders", 1)  # a run that stopped before the fact
    for _ in range(2):
        update_lifecycle(log, fact, events(spark, deliveries[1]), 1)
    found = {(r.order_source, r.order_id): r for r in fact.read().collect()}
    assert len(found) == 3
    first = found["sap", "1"]
    assert (first.status, first.first_amount, first.amount, first.status_changes, first.days_to_complete) == ("completed", 3.0, 5.0, 1, 1)
    web = found["web", "1"]
    assert (web.status, web.status_changes, web.completed_at, web.days_to_complete) == ("refunded", 1, None, None)
    assert found["sap", "2"].pending_at is None
    whole = order_lifecycle(channel_log(events(spark, sum(deliveries, []))))
    assert fact.read().exceptAll(whole).count() == 0 == whole.exceptAll(fact.read()).count()


def test_stock_is_carried_to_later_months(spark):
    def utc(*day):
        return dt.datetime(*day, tzinfo=dt.timezone.utc)

    counts = spark.createDataFrame(
        [("a", "w", 5, utc(2023, 6, 1), "f"), ("a", "w", 7, utc(2024, 2, 29, 23), "f"), ("a", "w", 6, utc(2024, 2, 29, 23), "g"),
         ("a", "w", 9, utc(2024, 5, 1), "f"), ("b", "w", 1, utc(2024, 3, 31), "f"), ("c", "w", 1, None, "f")],
        "sku string, warehouse_id string, quantity_on_hand int, updated_at timestamp, _source_file string",
    )
    versions = spark.createDataFrame(
        [(1, "a", 2.0, utc(1900, 1, 1), utc(2024, 3, 31)), (2, "a", 3.0, utc(2024, 3, 31), None)],
        "product_key long, product_id string, reference_price double, __START_AT timestamp, __END_AT timestamp",
    )
    stock = inventory.month_end_stock(counts, versions, dt.date(2024, 1, 1), dt.date(2024, 4, 1))
    rows = stock.select("sku", F.month("month"), "quantity_on_hand", "product_key", "stock_value").collect()
    assert sorted(map(tuple, rows)) == [
        ("a", 1, 5, 1, 10.0), ("a", 2, 7, 1, 14.0), ("a", 3, 7, 2, 21.0), ("a", 4, 7, 2, 21.0), ("b", 3, 1, None, None), ("b", 4, 1, None, None),
    ]
