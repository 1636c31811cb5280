"""Stored keyed tables: stopped and repeated batches, growing tables, and deliveries out of order."""

import json

import pytest
from pyspark.sql import functions as F

from tributary.operators.quality import Checks, RuleSet
from tributary.operators.ranking import latest_by
from tributary.plans.current import described
from tributary.sources.feeds import Feed
from tributary.streaming import fs, keyed
from tributary.streaming.keyed import KeyedTable
from tributary.streaming.layout import Layout


def latest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def events(spark, *rows):
    return spark.createDataFrame(rows, "k long, v long")


def contents(table):
    return sorted((r.k, r.v) for r in table.read().collect())


def test_a_stopped_batch_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), ("k",))
    table.upsert(events(spark, (1, 1), (2, 1)), latest, "flow", 0)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(fs, "publish_text", stop)  # after the new files, before they count
        with pytest.raises(RuntimeError):
            table.upsert(events(spark, (1, 5), (3, 5)), latest, "flow", 1)
    assert contents(table) == [(1, 1), (2, 1)]
    table.upsert(events(spark, (1, 5), (3, 5)), latest, "flow", 1)
    assert contents(table) == [(1, 5), (2, 1), (3, 5)]
    version = table.manifest().version
    table.upsert(events(spark, (1, 9)), latest, "flow", 1)  # a batch that was applied before is not applied again
    assert (contents(table), table.manifest().version) == ([(1, 5), (2, 1), (3, 5)], version)


def test_a_growing_table_gets_more_buckets_and_keeps_one_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BUCKET_ROWS", 20)
    table = KeyedTable(spark, str(tmp_path / "t"), ("k",))
    buckets = []
    for batch in range(4):
        table.upsert(events(spark, *((k, batch) for k in range(30 * batch, 30 * batch + 50))), latest, "flow", batch)
        buckets.append(table.manifest().buckets)
    assert contents(table) == [(k, min(k // 30, 3)) for k in range(140)]
    assert buckets == [4, 4, 4, 8]
    assert sum(table.manifest().rows.values()) == 140


def deliver(landing, name, rows):
    """Write one file of made-up records."""
    path = landing / "landing" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in rows), encoding="utf-8")


METERS = described(
    Feed.of("meter_readings", "meters", "readings", {"meter": "STRING", "read_at": "TIMESTAMP", "kwh": "DOUBLE", "note": "STRING"}),
    keys=("meter",),
    sequence="read_at",
    checks=Checks(RuleSet.of(("missing_meter", "meter IS NULL"), ("missing_or_invalid_time", "read_at IS NULL"), ("negative", "kwh < 0"))),
)


def customer(at, city, customer_id="C1", **more):
    return {"customer_id": customer_id, "updated_at": at, "region": "EMEA", "city": city, **more}


def test_only_customers_present_at_the_seed_start_at_1900(spark, tmp_path):
    from tributary.sources.ingest import ingest_feed
    from tributary.streaming.flows import CUSTOMER, Flows

    landing, flows = tmp_path / "in", Flows(spark, Layout(str(tmp_path / "warehouse")), buckets=2)
    for day, rows in enumerate([[customer("2024-02-01", "B")], [customer("2024-01-01", "A"), customer("2024-05-01", "N", "C2")]]):
        deliver(landing, f"crm/customers/{day}.json", rows)
        ingest_feed(spark, str(landing), flows.layout, "crm_customers")
        flows.buckets = 2 + day  # the log keeps the number that it began with
        flows.run_domain(CUSTOMER)
    dim = flows.table("gold_shared", "dim_customer").select("customer_id", "city", F.year("__START_AT"))
    assert sorted(map(tuple, dim.collect())) == [("C1", "A", 1900), ("C1", "B", 2024), ("C2", "N", 2024)]


def test_rows_are_shuffled_once_for_both_grouping_and_buckets(spark, tmp_path, monkeypatch):
    plans, current = [], lambda rows: latest_by(rows, "k", [F.desc("v")])
    table = KeyedTable(spark, str(tmp_path / "t"), ("k",))
    replace = KeyedTable.replace

    def noted(self, rows, *args, placed=False):
        rows = rows if placed else self.placed(rows, args[0])
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        replace(self, rows, *args, placed=True)

    monkeypatch.setattr(KeyedTable, "replace", noted)
    table.upsert(events(spark, (1, 1), (1, 2), (2, 1)), current, "flow", 0)
    table.upsert(events(spark, (2, 3), (3, 1)), current, "flow", 1)
    assert contents(table) == [(1, 2), (2, 3), (3, 1)]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 1]
