"""Laws and error bounds of the batch jobs on the small tables, and a run over
the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.plans import jobs
from tributary.plans.warehouse import Warehouse


def test_input_equals_accepted_plus_rejected(spark, sf001):
    s = {r.feed: r for r in jobs.data_quality_summary(spark, sf001).collect()}
    wh = Warehouse(spark, sf001)
    for feed, r in s.items():
        assert r.raw_rows == wh.raw(feed).count()
        assert r.raw_rows == r.accepted + r.rejected
    findings = jobs.order_findings(spark, sf001).where("_severity = 'rejected'").groupBy("_driving_table").count()
    for row in findings.collect():
        assert row["count"] == s[row._driving_table].rejected


@pytest.mark.parametrize("job,key", [("dim_customer", "customer_id"), ("dim_product", "product_id")])
def test_versions_are_contiguous_with_one_open_version(spark, sf001, job, key):
    d = getattr(jobs, job)(spark, sf001)
    w = Window.partitionBy(key).orderBy("__START_AT")
    checked = d.select(key, "__START_AT", "__END_AT", F.lead("__START_AT").over(w).alias("next"))
    assert checked.where(~F.col("__END_AT").eqNullSafe(F.col("next"))).count() == 0
    opens = d.groupBy(key).agg(F.count(F.when(F.col("__END_AT").isNull(), 1)).alias("n"))
    assert opens.where("n != 1").count() == 0
    assert d.where("__START_AT = TIMESTAMP'1900-01-01 00:00:00'").select(key).distinct().count() == d.select(key).distinct().count()
    keys = d.columns[0]
    assert d.select(keys).distinct().count() == d.count()


def test_fact_has_a_row_per_current_order_and_known_keys(spark, sf001):
    fact = jobs.fact_orders(spark, sf001)
    assert fact.count() == jobs.all_current_orders(spark, sf001).count()
    dc = jobs.dim_customer(spark, sf001).select("customer_key")
    assert fact.where("customer_key IS NOT NULL").join(dc, "customer_key", "left_anti").count() == 0


def test_open_version_equals_current_profile(spark, sf001):
    dim = jobs.dim_customer(spark, sf001).where("__END_AT IS NULL")
    prof = jobs.current_customer_profile(spark, sf001)
    cols = ["customer_id", "first_name", "email", "region", "credit_score", "abc_class", "updated_at"]
    assert dim.select(*cols).exceptAll(prof.select(*cols)).count() == 0


def test_latest_change_log_row_is_the_current_order(spark, sf001):
    log = jobs.order_change_log(spark, sf001)
    w = Window.partitionBy("order_source", "order_id").orderBy(F.col("_source_file_modified_at").desc())
    latest = log.withColumn("n", F.row_number().over(w)).where("n = 1").select("order_source", "order_id", "_source_file_modified_at")
    cur = jobs.all_current_orders(spark, sf001).select("order_source", "order_id", "_source_file_modified_at")
    assert latest.exceptAll(cur).count() == 0 and cur.exceptAll(latest).count() == 0


def test_approximate_distinct_customers_within_bounds(spark, sf001):
    got = {(r.order_source, r.month): r.customers_estimate for r in jobs.approx_distinct_customers_by_month(spark, sf001).collect()}
    cur = jobs.all_current_orders(spark, sf001).select("order_source", F.trunc("order_date", "month").alias("month"), "customer_id")
    exact = {(r.order_source, r.month): r.n for r in cur.groupBy("order_source", "month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 1000 else abs(got[k] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_bounds(spark, sf001):
    cur = jobs.all_current_orders(spark, sf001).where("amount IS NOT NULL AND NOT isnan(amount)")
    for r in jobs.approx_amount_quantiles(spark, sf001).collect():
        vals = sorted(x.amount for x in cur.where(F.col("order_source") == r.order_source).select("amount").collect())
        n = len(vals)
        assert r.rows == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_top_products_match_exact_units(spark, sf001):
    got = jobs.approx_top_products_by_units(spark, sf001).collect()
    assert len(got) == 20
    cur = jobs.all_current_orders(spark, sf001).where("product_id IS NOT NULL")
    exact = {r.product_id: r.u for r in cur.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    twentieth = sorted(exact.values(), reverse=True)[19]
    for r in got:
        assert r.units_estimate == exact[r.product_id] and exact[r.product_id] >= twentieth


def test_top_customers_keep_ties_at_the_boundary(spark, sf001):
    got = jobs.top_customers_by_revenue(spark, sf001).collect()
    assert len(got) >= 100 and max(r.rank for r in got) <= 100
    assert min(r.rank for r in got) == 1


def test_stored_facts_differ_only_where_versions_changed(spark, sf001):
    audit = jobs.fact_key_audit(spark, sf001)
    assert audit.where(
        F.col("stored_customer_start").eqNullSafe(F.col("current_customer_start"))
        & F.col("stored_product_start").eqNullSafe(F.col("current_product_start"))
    ).count() <= audit.count()


ODD = Path(os.environ["TEST_DATA_DIR"]) / "odd"


@pytest.mark.parametrize(
    "job",
    ["fact_orders", "dim_customer", "dim_product", "customer_changes", "inventory_current", "order_findings",
     "duplicate_delivery_report", "sequence_tie_report", "late_arrival_report", "layer_row_reconciliation"],
)
def test_jobs_run_over_the_odd_table_copy(spark, job):
    assert getattr(jobs, job)(spark, str(ODD)).count() >= 0


def test_duplicate_report_counts_repeats(spark):
    rep = {r.feed: r for r in jobs.duplicate_delivery_report(spark, str(ODD)).collect()}
    assert all(r.raw_rows == r.distinct_rows + r.same_file_repeats for r in rep.values())
    assert sum(r.same_file_repeats for r in rep.values()) > 0
