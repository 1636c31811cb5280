"""A batch of a change flow: its events are worked out once, its size does not change the log, and its files are small.

The records are made up for the test.
"""

import json
from dataclasses import replace
from pathlib import Path

from tributary.sources.ingest import ingest_feeds, landing_dir
from tributary.streaming import flows as module
from tributary.streaming.flows import CUSTOMER, Flows
from tributary.streaming.layout import Layout


def deliver(root, feed, name, rows):
    folder = root / landing_dir("", feed).lstrip("/")
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(json.dumps(row) + "\n" for row in rows))


def customer(number, day, **values):
    return {"customer_id": f"CUST-{number}", "updated_at": f"2025-01-{day:02}T00:00:00", **values}


def logged(flows):
    rows = flows.table("logs", "customer_changes").select("customer_id", "updated_at", "region", "credit_score", "_driving_table")
    return sorted(map(tuple, rows.collect()), key=str)


def test_events_are_found_once_and_large_batches_give_the_same_log(spark, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def feed_events(raw, feed, first_delivered=False):
        found = CUSTOMER.feed_events(raw, feed, first_delivered)
        return found.mapInArrow(counted, found.schema)

    day = [customer(n, 1, first_name="Ann", last_name="Lee", email=f"c{n}@example.com", region="EU") for n in range(6)]
    deliver(tmp_path, "crm_customers", "1.json", day)
    deliver(tmp_path, "finance_credit_scores", "1.json", [customer(n, 1, credit_score=600 + n) for n in range(3, 9)])
    small, large = (Flows(spark, Layout(str(tmp_path / name)), buckets=2, enrichment="delivery_day") for name in ("small", "large"))
    for flows, few in ((small, 1000), (large, 0)):
        monkeypatch.setattr(module, "FEW_EVENTS", few)
        ingest_feeds(spark, str(tmp_path), flows.layout, CUSTOMER.feeds)
        for feed in CUSTOMER.feeds:
            flows.change_flow(replace(CUSTOMER, feed_events=feed_events), feed)
    assert logged(small) == logged(large) and seen.value == 2 * len(logged(small)) > 0


def test_raw_rows_findings_and_logs_are_stored_with_zstd(spark, tmp_path):
    scores = [customer(n, 1, credit_score=600 + n) for n in range(3)]
    deliver(tmp_path, "finance_credit_scores", "1.json", [*scores, {"customer_id": None}])
    flows = Flows(spark, Layout(str(tmp_path / "warehouse")), buckets=2)
    ingest_feeds(spark, str(tmp_path), flows.layout, ("finance_credit_scores",))
    flows.change_flow(CUSTOMER, "finance_credit_scores")
    gen = flows.gen
    for folder in (flows.layout.bronze("finance_credit_scores"), gen.findings("finance_credit_scores"), gen.log("customer_changes")):
        names = [file.name for file in Path(folder).rglob("*.parquet") if file.is_file()]
        assert names and all(name.endswith(".zstd.parquet") for name in names)
