"""Removed customers and orders, released orders, repaired keys and restated months, against plain Python or their laws."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tributary.operators.history import END, START
from tributary.operators.joins import union_tagged
from tributary.plans import customers, facts, jobs, orders
from tributary.plans.rules import ORDER_CHECKS_WITH_RETURNS
from tributary.plans.warehouse import CHANNELS, Warehouse
from tributary.streaming.keyed import KeyedTable


def day(n):
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def expected_versions(events, removals):
    """Versions of one customer from (day, feed, city) and days of removal, event by event."""
    kept = []
    for at, feed, city in sorted(events):
        before = [r for r in removals if r <= at]
        back = [e for e in events if e[1] == "crm_customers" and before and max(before) <= e[0] <= at]
        if not before or back:
            kept.append((at, city))
    versions = []
    for i, (at, city) in enumerate(kept):
        parted = i and any(kept[i - 1][0] < r <= at for r in removals)
        if not i or parted or city != versions[-1][2]:
            versions.append([at if i else None, at, city])
        versions[-1][1] = at
    found = []
    for i, (start, last, city) in enumerate(versions):
        ends = [r for r in removals if r > last] + [v[0] for v in versions[i + 1 : i + 2]]
        found.append((start, min(ends, default=None), city))
    return found


def test_histories_end_with_removals(spark):
    chance = random.Random(4)
    made, events, notices = {}, [], [("crm_customers", None, "2024-01-05"), ("sap_orders", "C1", "2024-01-05"), ("crm_customers", "nobody", "2024-01-02")]
    for n in range(60):
        days = chance.sample(range(20), chance.randint(1, 6))
        own = [(d, chance.choice(["crm_customers", "finance_abc_classes"]), chance.choice("AB")) for d in days]
        gone = chance.choices(range(20), k=chance.randint(0, 3))
        made[f"C{n}"] = own, gone
        events += [(f"C{n}", city, day(d), feed) for d, feed, city in own]
        notices += [("crm_customers", f"C{n}", day(d).strftime("%Y-%m-%d")) for d in gone]
    missing = [F.lit(None).cast("string").alias(c) for c in customers.BUSINESS if c not in ("city", "credit_score")]
    changes = spark.createDataFrame(events, "customer_id string, city string, updated_at timestamp, _driving_table string").select(
        "*", *missing, F.lit(None).cast("int").alias("credit_score"), F.current_timestamp().alias("_ingested_at")
    )
    dim = customers.dim_customer_with_deletes(changes, spark.createDataFrame(notices, "feed string, record_id string, deleted_at string"))
    found = {}
    rows = dim.select("customer_id", F.datediff(START, F.lit("2024-01-01")), F.datediff(END, F.lit("2024-01-01")), "city").orderBy(START)
    for name, start, end, city in rows.collect():
        found.setdefault(name, []).append((None if start < 0 else start, end, city))
    wanted = {name: expected_versions(*history) for name, history in made.items()}
    assert found == {name: versions for name, versions in wanted.items() if versions}


def test_months_as_first_reported_and_today(spark):
    chance, log = random.Random(6), []
    for n in range(200):
        for at in chance.sample(range(120), chance.randint(1, 4)):
            date = None if chance.random() < 0.1 else day(chance.randint(0, 90)).date()
            log.append((chance.choice(["x", "y"]) if n % 9 == 0 else "x", f"O{n}", date, chance.choice([1.0, 2.0, math.nan]), day(at)))
    log = list({(source, name, at): (source, name, date, amount, at) for source, name, date, amount, at in log}.values())
    schema = "order_source string, order_id string, order_date date, amount double, _source_file_modified_at timestamp"
    found = {(r[0], r[1]): tuple(r)[2:] for r in orders.monthly_restatement(spark.createDataFrame(log, schema)).collect()}

    def known(month, until):
        latest = {}
        for source, name, date, amount, at in sorted(log, key=lambda r: r[4]):
            if until is None or at < until:
                latest[source, name] = date, str(amount)
        return {k: amount for k, (date, amount) in latest.items() if date and (date.year, date.month) == month}

    wanted = {}
    for month in [(2024, m) for m in range(1, 5)]:
        first, today = known(month, dt.datetime(2024, month[1] + 1, 1, tzinfo=dt.timezone.utc)), known(month, None)
        for source in "xy":
            a, b = ({k: v for k, v in side.items() if k[0] == source} for side in (first, today))
            if a or b:
                sums = [float(sum(float(v) for v in side.values() if v != "nan")) for side in (a, b)]
                changed = sum(a[k] != b[k] for k in a.keys() & b.keys())
                wanted[source, dt.date(*month, 1)] = len(a), sums[0], len(b), sums[1], len(b.keys() - a.keys()), len(a.keys() - b.keys()), changed
    assert found == wanted


def test_released_orders_equal_a_load_under_the_new_rules(spark, sf001):
    found = jobs.replay_order_findings(spark, sf001)
    wh = Warehouse(spark, sf001)
    loads = [(ch, orders.current_orders(orders.typed_events(wh.raw(f), ORDER_CHECKS_WITH_RETURNS))) for ch, f in CHANNELS.items()]
    columns = [c for c in found.columns if c != "released"]
    wanted = union_tagged(loads, "order_source").select(*columns)
    assert found.select(*columns).exceptAll(wanted).count() == 0 == wanted.exceptAll(found.select(*columns)).count()
    assert found.where("released").count() > 0 == found.where("not released and (quantity < 0 or amount < 0)").count()


def test_repaired_keys_exist_and_stay(spark, sf001):
    past, now = Warehouse(spark, sf001, before="2025-06-01T00:00:00Z"), Warehouse(spark, sf001)
    table = KeyedTable(spark, f"{past.root}/repaired", ("order_source", "order_id"))
    table.upsert(past.fact_orders, lambda rows: rows, "load", 0)
    before = table.read()
    first = facts.repair_fact(table, now.dim_customer, now.dim_product)
    assert first.count() == past.fact_orders.count() and first.where("customer_repaired or product_repaired").count() > 0
    assert table.read().exceptAll(first.select(*before.columns)).count() == 0
    again = facts.repair_fact(table, now.dim_customer, now.dim_product)
    assert again.where("customer_repaired or product_repaired").count() == 0
    for dim, key in ((now.dim_customer, "customer_key"), (now.dim_product, "product_key")):
        assert table.read().where(F.col(key).isNotNull()).join(dim, key, "left_anti").count() == 0
    assert table.read().drop("customer_key", "product_key").exceptAll(before.drop("customer_key", "product_key")).count() == 0


def test_orders_removed_later_are_left_out(spark):
    current = spark.createDataFrame([("sap", "1", day(3)), ("webshop", "1", day(3)), ("sap", "2", day(3)), ("sap", None, day(3))],
                                    "order_source string, order_id string, _source_file_modified_at timestamp")
    notices = spark.createDataFrame([("sap_orders", "1", day(4)), ("sap_orders", "1", day(1)), ("sap_orders", "2", day(3)), ("crm_customers", "2", day(9)),
                                     ("sap_orders", None, day(9))], "feed string, record_id string, _source_file_modified_at timestamp")
    left = orders.without_removed(current, notices, CHANNELS).select("order_source", "order_id").collect()
    assert sorted(map(tuple, left), key=str) == [("sap", "2"), ("sap", None), ("webshop", "1")]


def test_orders_of_one_large_customer_are_split(spark):
    """With both sides shuffled, Spark divides the partition that holds a third of all orders."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        many = spark.range(60_000, numPartitions=8).select(
            F.when(F.col("id") % 3 == 0, "C0").otherwise(F.concat(F.lit("C"), F.col("id") % 997)).alias("customer_id"),
            F.sha2(F.col("id").cast("string"), 256).alias("order_id"), F.lit("2024-02-01").cast("date").alias("order_date"),
        )
        wh = Warehouse(spark, "unused")
        dim = wh.stored("gold_shared/dim", lambda: spark.range(997).select(
            F.concat(F.lit("C"), F.col("id")).alias("customer_id"), F.col("id").alias("customer_key"),
            F.lit("1900-01-01").cast("timestamp").alias(START), F.lit(None).cast("timestamp").alias(END),
        ))
        joined = facts.resolve_dimension_keys(many, F.col("order_date").cast("timestamp"), [
            (dim, "customer_id", "customer_id", [("customer_key", "customer_key")]),
        ])
        assert joined.where("customer_key is null").count() == 0
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
