"""Customers: three feeds (CRM, credit score, ABC class) into one change log
and a versioned dimension.

Customer feeds are sequenced by their own ``updated_at`` text, parsed as UTC.
Each accepted event becomes a full-width row whose other attributes come
from the other feeds' best raw rows (rejected rows included, as the lookups
read the raw tables).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.clock import Clock, load_clock
from tributary.functions.ordering import greatest_first
from tributary.functions.parsing import utc_date
from tributary.functions.parsing import parse_int_text, parse_time_text
from tributary.operators.enrich import ChangeSource, multi_source_changes
from tributary.functions.keys import surrogate_key
from tributary.operators.history import END, START, backfill_seeds, scd2_history, seeded_start, sentinel
from tributary.operators.schema import enforce_schema
from tributary.operators.quality import accepted_rows, evaluate_rules, findings
from tributary.operators.ranking import dedupe_events, latest_by
from tributary.plans.rules import CHECKS
from tributary.sources.feeds import FEEDS

KEY = "customer_id"
SEQUENCE = "updated_at"

CRM_ATTRIBUTES = (
    "first_name", "last_name", "email", "phone", "address_line1", "city", "state_province",
    "postal_code", "country", "region",
)
BUSINESS = CRM_ATTRIBUTES + ("credit_score", "abc_class")
TRACKED = ("address_line1", "city", "state_province", "postal_code", "country", "region", "credit_score", "abc_class")

CHANGE_COLUMNS = (KEY,) + BUSINESS + ("updated_at", "_ingested_at", "_driving_table", "_updated_at")

DIM_DDL = (
    "customer_key BIGINT, customer_id STRING, first_name STRING, last_name STRING, email STRING, "
    "phone STRING, address_line1 STRING, city STRING, state_province STRING, postal_code STRING, "
    "country STRING, region STRING, credit_score INT, abc_class STRING, __START_AT TIMESTAMP, "
    "__END_AT TIMESTAMP, updated_at TIMESTAMP, _ingested_at TIMESTAMP, _updated_at TIMESTAMP"
)

# What each feed supplies: (attributes as typed, raw columns that break ties).
_SUPPLIES = {
    "crm_customers": (CRM_ATTRIBUTES, CRM_ATTRIBUTES),
    "finance_credit_scores": (("credit_score",), ("credit_score",)),
    "finance_abc_classes": (("abc_class",), ("abc_class",)),
}
_RAW_TIE = "__tie"


def _typed(raw: DataFrame, feed: str, accepted: Column | None = None) -> DataFrame:
    """Parse the sequence and typed attributes; keep raw tie-break values in a struct.

    ``accepted``, when given, becomes the ``__event`` flag.
    """
    attrs, ties = _SUPPLIES[feed]
    typed = [parse_int_text(c).alias(c) if c == "credit_score" else F.col(c) for c in attrs]
    flag = [accepted.alias("__event")] if accepted is not None else []
    return raw.select(
        F.col(KEY),
        *flag,
        parse_time_text(SEQUENCE).alias(SEQUENCE),
        *typed,
        F.struct(*[F.col(c) for c in ties]).alias(_RAW_TIE),
        F.col("_ingested_at"),
        *[F.col(c) for c in ("_source_file_modified_at",) if c in raw.columns],
    )


def evaluate(raw: DataFrame, feed: str) -> DataFrame:
    return evaluate_rules(raw, CHECKS[feed])


def customer_findings(raw: DataFrame, feed: str, clock: Clock = load_clock) -> DataFrame:
    return findings(evaluate(raw, feed), feed, CHECKS[feed], clock, raw_columns=raw.columns)


def feed_events(raw: DataFrame, feed: str, first_delivered: bool = False) -> DataFrame:
    """Accepted rows, one per (customer_id, parsed updated_at).

    Ties go to the greatest raw values; with ``first_delivered`` the row of
    the earliest delivery day wins first, as if each day were its own run.
    """
    typed = _typed(accepted_rows(evaluate(raw, feed)), feed)
    first = [utc_date("_source_file_modified_at").asc()] if first_delivered else []
    return dedupe_events(typed, KEY, SEQUENCE, first + greatest_first([_RAW_TIE]))


def feed_lookup(raw: DataFrame, feed: str) -> DataFrame:
    """Every raw row of a feed, typed, ranked by (parsed updated_at, raw ties)."""
    return _typed(raw, feed)


def latest_raw(raw: DataFrame, feed: str) -> DataFrame:
    """The newest raw row per customer: parsed updated_at first (missing last), then raw ties."""
    attrs, ties = _SUPPLIES[feed]
    rest = [c for c in raw.columns if c not in (KEY, "_ingested_at")]
    ordered = raw.withColumn("__seq", parse_time_text(SEQUENCE)).where(F.col(KEY).isNotNull())
    return latest_by(ordered, KEY, greatest_first(["__seq", *rest])).drop("__seq")


def newest_raw(raw: DataFrame, feed: str) -> DataFrame:
    """The row of each customer that lookups take from a feed: by parsed time, then by the raw attributes."""
    ranked = raw.where(F.col(KEY).isNotNull()).withColumn("__seq", parse_time_text(SEQUENCE))
    return latest_by(ranked, KEY, greatest_first(["__seq", *_SUPPLIES[feed][1]])).drop("__seq")


def _event_key(first_delivered: bool) -> Column:
    """Greatest wins among events sharing (customer, time): raw ties, or earliest day first."""
    if first_delivered:
        return F.struct((-F.unix_date(utc_date("_source_file_modified_at"))).alias("d"), F.col(_RAW_TIE).alias("t"))
    return F.struct(F.col(_RAW_TIE).alias("t"))


def change_sources(
    raws: dict[str, DataFrame],
    visibility: str | None = None,
    event_filter: dict[str, DataFrame] | None = None,
    lookup_keys: DataFrame | None = None,
    first_delivered: bool = False,
    accepted_lookups: bool = False,
) -> list[ChangeSource]:
    """The three feeds as change sources.

    Without ``event_filter`` every accepted raw row is an event candidate
    and every raw row a lookup row, read once.  With it, the given frames
    are a feed's only events and the raw tables serve as lookups only
    (restricted to ``lookup_keys`` when given).  With ``accepted_lookups`` a
    rejected row supplies nothing to other feeds' events.
    """
    out = []
    for feed, raw in raws.items():
        attrs, _ = _SUPPLIES[feed]
        if event_filter is None:
            rows = _typed(raw, feed, accepted=CHECKS[feed].reject.column().isNull())
            rows = rows.withColumn("__lookup", F.col("__event") if accepted_lookups else F.lit(True))
        else:
            lookups = _typed(accepted_rows(evaluate(raw, feed)) if accepted_lookups else raw, feed)
            if lookup_keys is not None:
                lookups = lookups.join(lookup_keys, KEY, "left_semi")
            lookups = lookups.withColumns({"__event": F.lit(False), "__lookup": F.lit(True)})
            events = event_filter.get(feed)
            rows = lookups
            if events is not None:
                ev = events.withColumns({"__event": F.lit(True), "__lookup": F.lit(False)})
                rows = ev.unionByName(lookups)
        if visibility == "event_time":
            rows = rows.withColumns({"__lookup": F.col("__lookup") & F.col(SEQUENCE).isNotNull(),
                                     "__vis": F.col(SEQUENCE)})
        elif visibility == "delivery_day":
            rows = rows.withColumn("__vis", utc_date("_source_file_modified_at"))
        out.append(
            ChangeSource(
                name=feed,
                rows=rows,
                columns=attrs,
                rank=(SEQUENCE, _RAW_TIE),
                sequence=SEQUENCE,
                event_key=_event_key(first_delivered),
                extras=(SEQUENCE, "_ingested_at"),
            )
        )
    return out


def customer_changes(
    raws: dict[str, DataFrame],
    clock: Clock = load_clock,
    visibility: str | None = None,
    event_filter: dict[str, DataFrame] | None = None,
    lookup_keys: DataFrame | None = None,
    first_delivered: bool = False,
    accepted_lookups: bool = False,
) -> DataFrame:
    """Full-width change log, one row per accepted event of any customer feed.

    ``visibility`` None: other feeds' newest raw rows (as loaded).
    ``"event_time"``: their rows valid at the event's own updated_at.
    ``"delivery_day"``: their newest rows among files delivered up to the
    event's delivery day, as daily incremental runs would see them.
    ``accepted_lookups`` keeps values of rejected rows out of the log.
    """
    vis = "__vis" if visibility else None
    sources = change_sources(raws, visibility, event_filter, lookup_keys, first_delivered, accepted_lookups)
    changes = multi_source_changes(sources, KEY, visibility=vis)
    return changes.withColumn("_updated_at", clock()).select(*CHANGE_COLUMNS)


def _dim_tie() -> list:
    return greatest_first(list(BUSINESS) + ["_driving_table"])


def current_profile(changes: DataFrame) -> DataFrame:
    """Latest full-width row per customer."""
    latest = latest_by(changes, KEY, [F.col(SEQUENCE).desc_nulls_last(), *_dim_tie()])
    return latest.select(KEY, *BUSINESS, SEQUENCE, "_driving_table")


def seeds(changes: DataFrame) -> DataFrame:
    """Seed per customer at 1900-01-01, copied from its earliest event."""
    return backfill_seeds(changes, KEY, SEQUENCE, [F.col(SEQUENCE).asc_nulls_last(), *_dim_tie()])


def checked_changes(changes: DataFrame) -> DataFrame:
    """Change rows as the dimension declares them; a column that it does not declare is an error before anything is written."""
    return enforce_schema(changes.drop("_driving_table"), DIM_DDL, generated=("customer_key", START, END))


def dim_customer(changes: DataFrame, seeded: DataFrame | None = None, clock: Clock = load_clock) -> DataFrame:
    """Versioned customer dimension (SCD Type 2) with surrogate keys.

    The history of the customers in ``seeded`` (``customer_id``), or of every
    customer if that is None, starts at 1900-01-01; others start at their first event.
    """
    checked_changes(changes)
    events, first_start = seeded_start(changes.select(*CHANGE_COLUMNS), seeded, KEY)
    versions = scd2_history(events, KEY, SEQUENCE, TRACKED, _dim_tie(), first_start=first_start)
    versions = versions.withColumns({"customer_key": surrogate_key(KEY, START), "_updated_at": clock()})
    return enforce_schema(versions.drop("_driving_table", "__seeded"), DIM_DDL)


def with_removals(changes: DataFrame, notices: DataFrame) -> DataFrame:
    """Events that count although their customer was removed, with the removals around each.

    ``notices`` are removal notices of all feeds.  Only a CRM event brings a
    removed customer back; events of other feeds after a removal are left out
    until then.  Adds ``__removed`` (last removal up to the event) and
    ``__removed_after`` (first removal after it).
    """
    removed = notices.where("feed = 'crm_customers' and record_id is not null").select(
        F.col("record_id").alias(KEY), parse_time_text("deleted_at").alias("__deleted")
    ).where("__deleted is not null").distinct()
    both = changes.unionByName(removed, allowMissingColumns=True)
    both = both.withColumn("__at", F.unix_micros(F.coalesce("__deleted", SEQUENCE)))
    in_time = Window.partitionBy(KEY).orderBy("__at")
    until_now, after = in_time.rangeBetween(Window.unboundedPreceding, 0), in_time.rangeBetween(1, Window.unboundedFollowing)
    both = both.withColumns({
        "__removed": F.max("__deleted").over(until_now),
        "__removed_after": F.min("__deleted").over(after),
        "__crm": F.max(F.when(F.col("_driving_table") == "crm_customers", F.col(SEQUENCE))).over(until_now),
    })
    counts = F.col("__removed").isNull() | F.coalesce(F.col("__crm") >= F.col("__removed"), F.lit(False))
    return both.where(F.col("__deleted").isNull() & counts).drop("__deleted", "__at", "__crm")


def dim_customer_with_deletes(changes: DataFrame, notices: DataFrame, clock: Clock = load_clock) -> DataFrame:
    """``dim_customer`` whose histories end when the CRM removes the customer and go on when it returns."""
    events = with_removals(changes, notices)
    removals = ("__removed", "__removed_after")
    versions = scd2_history(events, KEY, SEQUENCE, TRACKED, _dim_tie(), first_start=sentinel(), removals=removals)
    versions = versions.withColumns({"customer_key": surrogate_key(KEY, START), "_updated_at": clock()})
    return enforce_schema(versions.drop("_driving_table", *removals), DIM_DDL)


def raw_columns(feed: str) -> tuple[str, ...]:
    return FEEDS[feed].raw_columns
