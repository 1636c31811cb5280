"""Operators on small hand-built rows: rules, parsing, ranking, history and joins.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tributary.functions.ordering import greatest_first
from tributary.functions.parsing import parse_date_text, parse_int_text, parse_time_text
from tributary.operators.enrich import ChangeSource, multi_source_changes
from tributary.operators.history import END, START, scd1_upsert, scd2_history, sentinel, with_version_key
from tributary.operators.joins import as_of_join, union_tagged
from tributary.operators.quality import evaluate_rules, findings
from tributary.operators.ranking import latest_by
from tributary.operators.schema import SchemaMismatch, enforce_schema
from tributary.plans import orders
from tributary.plans.rules import CRM_CHECKS, ORDER_CHECKS

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0) -> dt.datetime:
    """A naive UTC instant (the test process runs in UTC)."""
    return dt.datetime(2024, 1, day, hour)


ORDER_DDL = (
    "order_id STRING, customer_id STRING, product_id STRING, order_date STRING, quantity STRING, amount DOUBLE, "
    "status STRING, shipping_region STRING, _source_file STRING, _source_file_modified_at TIMESTAMP, "
    "_ingested_at TIMESTAMP"
)


def order_rows(spark, rows):
    full = [r + (None,) * (11 - len(r)) for r in rows]
    return spark.createDataFrame(full, ORDER_DDL)


def test_first_failing_rule_wins_and_hides_the_warning(spark):
    raw = order_rows(spark, [("o1", "c", "p", "2024-01-01", "five", -1.0, "returned", "R", "f1", ts(1))])
    out = findings(evaluate_rules(raw, ORDER_CHECKS), "sap_orders", ORDER_CHECKS).collect()
    assert len(out) == 1
    f = out[0]
    assert (f._severity, f._finding_reason) == ("rejected", "missing_or_invalid_quantity")
    assert f._finding_reason_expr == ORDER_CHECKS.reject.sql()
    assert f._finding_reason_expr.startswith("CASE WHEN order_id IS NULL THEN 'missing_order_id'")
    payload = raw.sparkSession.createDataFrame([f], None).select(F.to_json("_row_data").alias("j")).first().j
    assert '"quantity":"five"' in payload and '"_source_file":"f1"' in payload


def test_null_status_is_no_warning_and_null_region_is_rejected(spark):
    raw = order_rows(spark, [("o1", "c", "p", "2024-01-01", "1", 5.0, None, "R", "f", ts(1))])
    ev = evaluate_rules(raw, ORDER_CHECKS).first()
    assert ev._rejection_reason is None and ev._warning_reason is None
    crm = spark.createDataFrame([("c1", None, "2024-01-01")], "customer_id STRING, region STRING, updated_at STRING")
    assert evaluate_rules(crm, CRM_CHECKS).first()._rejection_reason == "invalid_region"


def test_nan_amount_passes_and_empty_order_id_is_not_null(spark):
    raw = order_rows(spark, [("", "c", "p", "2024-01-01", "2", float("nan"), "pending", "R", "f", ts(1))])
    assert evaluate_rules(raw, ORDER_CHECKS).first()._rejection_reason is None


@pytest.mark.parametrize(
    "text,value",
    [(" 705", 705), ("+4", 4), ("-3", -3), ("12.0", None), ("1.5", None), ("five", None), ("2x", None),
     ("", None), (None, None), ("2147483648", None), ("0", 0)],
)
def test_integer_text(spark, text, value):
    df = spark.createDataFrame([(text,)], "q STRING")
    assert df.select(parse_int_text("q").alias("v")).first().v == value


def test_time_text_is_utc_whatever_the_session_zone(spark):
    rows = [("2024-01-02T10:00:00",), ("2024-01-02 10:00:00.5",), ("2024-01-02",), ("2025-02-30",),
            ("31/12/2025 10:00",), ("n/a",), ("",), ("0000-00-00 00:00:00",)]
    df = spark.createDataFrame(rows, "t STRING")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.u for r in df.select(F.unix_micros(parse_time_text("t")).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    base = int(dt.datetime(2024, 1, 2, tzinfo=UTC).timestamp()) * 1_000_000
    assert got[:3] == [base + 36_000_000_000, base + 36_000_500_000, base]
    assert got[3:] == [None] * 5


def test_order_date_needs_a_real_day(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2025-02-29",), ("2025/07/01",), ("14.03.2025",)], "d STRING")
    got = [r.v for r in df.select(parse_date_text("d").alias("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None]


def test_latest_by_keeps_newest_and_only_row_without_helper(spark):
    df = spark.createDataFrame(
        [("k1", "old", ts(1)), ("k1", "new", ts(2)), ("k2", "only", ts(1))], "k STRING, v STRING, t TIMESTAMP"
    )
    out = latest_by(df, "k", greatest_first(["t"]))
    assert out.columns == ["k", "v", "t"]
    assert sorted((r.k, r.v) for r in out.collect()) == [("k1", "new"), ("k2", "only")]


def test_latest_by_ranks_null_order_values_last(spark):
    df = spark.createDataFrame([("k", "a", None), ("k", "b", ts(1))], "k STRING, v STRING, t TIMESTAMP")
    assert latest_by(df, "k", greatest_first(["t"])).first().v == "b"


def test_upsert_keeps_the_higher_sequence_whatever_the_arrival(spark):
    later_run = order_rows(spark, [("o1", "c", "p", "2024-01-01", "1", 1.0, "completed", "R", "f2", ts(2))])
    earlier_run = order_rows(spark, [("o1", "c", "p", "2024-01-01", "1", 9.0, "pending", "R", "f1", ts(1))])
    log = orders.typed_events(later_run).unionByName(orders.typed_events(earlier_run))
    assert orders.current_orders(log).first().status == "completed"


def test_rejected_correction_leaves_the_earlier_version(spark):
    raw = order_rows(spark, [
        ("o1", "c", "p", "2024-01-01", "1", 5.0, "pending", "R", "f1", ts(1)),
        ("o1", "c", "p", "2024-01-01", "0", 5.0, "completed", "R", "f2", ts(2)),
    ])
    assert orders.current_orders(orders.typed_events(raw)).first().status == "pending"
    assert findings(evaluate_rules(raw, ORDER_CHECKS), "sap_orders", ORDER_CHECKS).count() == 1


def test_ties_within_one_file_go_to_the_greatest_raw_values(spark):
    raw = order_rows(spark, [
        ("o1", "c", "p", "2024-01-01", "1", 5.0, "pending", "R", "f1", ts(1)),
        ("o1", "c", "p", "2024-01-01", "1", 5.0, "refunded", "R", "f1", ts(1)),
    ])
    assert orders.current_orders(orders.typed_events(raw)).first().status == "refunded"


def history(spark, rows, first_start=None):
    df = spark.createDataFrame(rows, "k STRING, t TIMESTAMP, v STRING, u STRING")
    out = scd2_history(df, "k", "t", ["v"], greatest_first(["v", "u"]), first_start=first_start)
    return [(r.v, r.u, r[START], r[END]) for r in out.orderBy(START).collect()]


def test_scd2_consecutive_equal_values_form_one_version(spark):
    got = history(spark, [("k", ts(1), "A", None), ("k", ts(2), "A", None), ("k", ts(3), "B", None),
                          ("k", ts(4), "A", None)])
    assert [(v, s, e) for v, _, s, e in got] == [("A", ts(1), ts(3)), ("B", ts(3), ts(4)), ("A", ts(4), None)]


def test_scd2_null_equals_null(spark):
    got = history(spark, [("k", ts(1), None, None), ("k", ts(2), None, None), ("k", ts(3), "A", None)])
    assert [(v, s, e) for v, _, s, e in got] == [(None, ts(1), ts(3)), ("A", ts(3), None)]


def test_scd2_untracked_change_updates_in_place(spark):
    got = history(spark, [("k", ts(1), "A", "x"), ("k", ts(2), "A", "y"), ("k", ts(3), "B", "z")])
    assert got == [("A", "y", ts(1), ts(3)), ("B", "z", ts(3), None)]


def test_scd2_late_event_splits_a_version(spark):
    first_run = [("k", ts(1), "A", None), ("k", ts(3), "A", None)]
    assert len(history(spark, first_run)) == 1
    got = history(spark, first_run + [("k", ts(2), "B", None)])
    assert [(v, s, e) for v, _, s, e in got] == [("A", ts(1), ts(2)), ("B", ts(2), ts(3)), ("A", ts(3), None)]


def test_scd2_backfill_starts_history_at_1900(spark):
    got = history(spark, [("k", ts(1), "A", None), ("k", ts(2), "B", None)], first_start=sentinel())
    s1900 = dt.datetime(1900, 1, 1)
    assert [(v, s, e) for v, _, s, e in got] == [("A", s1900, ts(2)), ("B", ts(2), None)]


def test_scd2_repeated_event_is_one_event(spark):
    got = history(spark, [("k", ts(1), "A", "x"), ("k", ts(1), "A", "x"), ("k", ts(2), "B", None)])
    assert len(got) == 2


def test_surrogate_keys_differ_per_version_and_repeat_on_rebuild(spark):
    df = spark.createDataFrame([("k", ts(1)), ("k", ts(2)), ("j", ts(1))], "k STRING, __START_AT TIMESTAMP")
    keys = [r.key for r in with_version_key(df, "key", "k").collect()]
    again = [r.key for r in with_version_key(df, "key", "k").collect()]
    assert len(set(keys)) == 3 and keys == again


def dim(spark):
    return spark.createDataFrame(
        [("c1", ts(1, 10), ts(5), "old"), ("c1", ts(5), None, "new")],
        "id STRING, __START_AT TIMESTAMP, __END_AT TIMESTAMP, region STRING",
    )


def facts(spark):
    return spark.createDataFrame(
        [("f1", "c1", ts(5)), ("f2", "c1", dt.datetime(2023, 12, 1)), ("f3", "zz", ts(6)),
         ("f4", "c1", ts(1)), ("f5", None, ts(6))],
        "fid STRING, cid STRING, at TIMESTAMP",
    )


def test_as_of_join_boundaries(spark):
    out = as_of_join(facts(spark), dim(spark), "cid", "id", F.col("at"), [("region", "region")])
    got = {r.fid: r.region for r in out.collect()}
    # On a boundary the newer version wins; before all versions, unknown or NULL keys match nothing;
    # a change at 10:00 is not yet valid at midnight of that day.
    assert got == {"f1": "new", "f2": None, "f3": None, "f4": None, "f5": None}


def test_union_keeps_ids_present_in_both_channels(spark):
    a = spark.createDataFrame([("o1",)], "order_id STRING")
    out = union_tagged([("sap", a), ("webshop", a)], "order_source")
    assert sorted(tuple(r) for r in out.collect()) == [("sap", "o1"), ("webshop", "o1")]


def _sources(spark, visibility=None):
    scores = spark.createDataFrame(
        [("c1", ts(1), 600, True, True), ("c1", ts(3), 700, True, True)],
        "k STRING, t TIMESTAMP, score INT, __event BOOLEAN, __lookup BOOLEAN",
    )
    crm = spark.createDataFrame([("c1", ts(2), "EMEA", True, True)],
                                "k STRING, t TIMESTAMP, region STRING, __event BOOLEAN, __lookup BOOLEAN")
    out = []
    for name, rows, cols in (("crm", crm, ("region",)), ("scores", scores, ("score",))):
        if visibility:
            rows = rows.withColumn("__vis", F.col("t"))
        out.append(ChangeSource(name, rows, cols, ("t",), "t", F.struct(F.col("t")), ("t",)))
    return out


def test_change_log_fills_other_feeds_from_their_newest_rows(spark):
    out = multi_source_changes(_sources(spark), "k")
    crm_event = out.where(F.col("_driving_table") == "crm").first()
    assert crm_event.score == 700 and crm_event.region == "EMEA"
    assert out.count() == 3


def test_change_log_at_event_time_uses_rows_valid_then(spark):
    out = multi_source_changes(_sources(spark, "event_time"), "k", visibility="__vis")
    got = {(r._driving_table, r.t): (r.region, r.score) for r in out.collect()}
    assert got[("crm", ts(2))] == ("EMEA", 600)
    assert got[("scores", ts(1))] == (None, 600)
    assert got[("scores", ts(3))] == ("EMEA", 700)


def test_schema_enforcement_rejects_extra_columns(spark):
    df = spark.createDataFrame([Row(a=1, b="x")])
    assert enforce_schema(df, "b STRING, a BIGINT").columns == ["b", "a"]
    with pytest.raises(SchemaMismatch):
        enforce_schema(df, "a BIGINT")


def test_scd1_on_composite_key(spark):
    df = spark.createDataFrame(
        [("s", "w1", 1, ts(1)), ("s", "w1", 2, ts(2)), ("s", "w2", 3, ts(1))], "sku STRING, wh STRING, q INT, t TIMESTAMP"
    )
    out = scd1_upsert(df, ["sku", "wh"], greatest_first(["t"]))
    assert sorted((r.wh, r.q) for r in out.collect()) == [("w1", 2), ("w2", 3)]


def test_enrich_latest_takes_the_newest_lookup_row(spark):
    from tributary.operators.enrich import enrich_latest

    events = spark.createDataFrame([("c1", 1), ("c2", 2)], "k STRING, e INT")
    lookup = spark.createDataFrame([("c1", "old", ts(1)), ("c1", "new", ts(2)), (None, "x", ts(3))],
                                   "k STRING, v STRING, t TIMESTAMP")
    out = {r.k: r.v for r in enrich_latest(events, lookup, "k", greatest_first(["t"]), ["v"]).collect()}
    assert out == {"c1": "new", "c2": None}
