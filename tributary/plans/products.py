"""Products: master data and reference prices into one change log and a
versioned dimension that tracks the reference price only.

Both product feeds are sequenced by file modification time; the master's
own ``updated_at`` text is not used as a sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.clock import Clock, load_clock
from tributary.functions.ordering import greatest_first
from tributary.functions.parsing import utc_date
from tributary.operators.enrich import ChangeSource, multi_source_changes
from tributary.functions.keys import surrogate_key
from tributary.operators.history import END, START, backfill_seeds, scd2_history, seeded_start
from tributary.operators.schema import enforce_schema
from tributary.operators.quality import accepted_rows, evaluate_rules, findings
from tributary.operators.ranking import dedupe_events, latest_by
from tributary.plans.rules import CHECKS

KEY = "product_id"
SEQUENCE = "_source_file_modified_at"
BUSINESS = ("product_name", "category", "subcategory", "reference_price")
TRACKED = ("reference_price",)
CHANGE_COLUMNS = (KEY,) + BUSINESS + (SEQUENCE, "_ingested_at", "_driving_table", "_updated_at")

DIM_DDL = (
    "product_key BIGINT, product_id STRING, product_name STRING, category STRING, subcategory STRING, "
    "reference_price DOUBLE, __START_AT TIMESTAMP, __END_AT TIMESTAMP, _source_file_modified_at TIMESTAMP, "
    "_ingested_at TIMESTAMP, _updated_at TIMESTAMP"
)

# What each feed supplies, and its remaining raw business columns (tie-break).
_SUPPLIES = {
    "mdm_products": (("product_name", "category", "subcategory"), ("product_name", "category", "subcategory", "updated_at")),
    "prodman_prices": (("reference_price",), ("reference_price",)),
}
_RAW_TIE = "__tie"


def evaluate(raw: DataFrame, feed: str) -> DataFrame:
    return evaluate_rules(raw, CHECKS[feed])


def product_findings(raw: DataFrame, feed: str, clock: Clock = load_clock) -> DataFrame:
    return findings(evaluate(raw, feed), feed, CHECKS[feed], clock, raw_columns=raw.columns)


def _typed(raw: DataFrame, feed: str, accepted: Column | None = None) -> DataFrame:
    attrs, ties = _SUPPLIES[feed]
    flag = [accepted.alias("__event")] if accepted is not None else []
    return raw.select(
        F.col(KEY), *flag, F.col(SEQUENCE), *[F.col(c) for c in attrs],
        F.struct(*[F.col(c) for c in ties]).alias(_RAW_TIE), F.col("_ingested_at"),
    )


def feed_events(raw: DataFrame, feed: str, first_delivered: bool = False) -> DataFrame:
    """Accepted rows, one per (product_id, file time); see the customer feeds for ``first_delivered``."""
    typed = _typed(accepted_rows(evaluate(raw, feed)), feed)
    first = [utc_date(SEQUENCE).asc()] if first_delivered else []
    return dedupe_events(typed, KEY, SEQUENCE, first + greatest_first([_RAW_TIE]))


def newest_raw(raw: DataFrame, feed: str) -> DataFrame:
    """The row of each product that lookups take from a feed: by file time, then by the raw attributes."""
    return latest_by(raw.where(F.col(KEY).isNotNull()), KEY, greatest_first([SEQUENCE, *_SUPPLIES[feed][1]]))


def _event_key(first_delivered: bool) -> Column:
    if first_delivered:
        return F.struct((-F.unix_date(utc_date(SEQUENCE))).alias("d"), F.col(_RAW_TIE).alias("t"))
    return F.struct(F.col(_RAW_TIE).alias("t"))


def change_sources(
    raws: dict[str, DataFrame],
    visibility: str | None = None,
    event_filter: dict[str, DataFrame] | None = None,
    lookup_keys: DataFrame | None = None,
    first_delivered: bool = False,
) -> list[ChangeSource]:
    """Both product feeds as change sources (see the customer feeds for the options)."""
    out = []
    for feed, raw in raws.items():
        attrs, _ = _SUPPLIES[feed]
        if event_filter is None:
            rows = _typed(raw, feed, accepted=CHECKS[feed].reject.column().isNull()).withColumn(
                "__lookup", F.lit(True)
            )
        else:
            lookups = _typed(raw, feed)
            if lookup_keys is not None:
                lookups = lookups.join(lookup_keys, KEY, "left_semi")
            lookups = lookups.withColumns({"__event": F.lit(False), "__lookup": F.lit(True)})
            events = event_filter.get(feed)
            rows = lookups
            if events is not None:
                rows = events.withColumns({"__event": F.lit(True), "__lookup": F.lit(False)}).unionByName(lookups)
        if visibility == "delivery_day":
            rows = rows.withColumn("__vis", utc_date(SEQUENCE))
        out.append(
            ChangeSource(feed, rows, attrs, (SEQUENCE, _RAW_TIE), SEQUENCE, _event_key(first_delivered),
                         (SEQUENCE, "_ingested_at"))
        )
    return out


def product_changes(
    raws: dict[str, DataFrame],
    clock: Clock = load_clock,
    visibility: str | None = None,
    event_filter: dict[str, DataFrame] | None = None,
    lookup_keys: DataFrame | None = None,
    first_delivered: bool = False,
) -> DataFrame:
    """Full-width product change log, one row per accepted event of either feed."""
    vis = "__vis" if visibility else None
    sources = change_sources(raws, visibility, event_filter, lookup_keys, first_delivered)
    changes = multi_source_changes(sources, KEY, visibility=vis)
    return changes.withColumn("_updated_at", clock()).select(*CHANGE_COLUMNS)


def _dim_tie() -> list:
    return greatest_first(list(BUSINESS) + ["_driving_table"])


def seeds(changes: DataFrame) -> DataFrame:
    return backfill_seeds(changes, KEY, SEQUENCE, [F.col(SEQUENCE).asc_nulls_last(), *_dim_tie()])


def checked_changes(changes: DataFrame) -> DataFrame:
    """Change rows as the dimension declares them; a column that it does not declare is an error before anything is written."""
    return enforce_schema(changes.drop("_driving_table"), DIM_DDL, generated=("product_key", START, END))


def dim_product(changes: DataFrame, seeded: DataFrame | None = None, clock: Clock = load_clock) -> DataFrame:
    """Versioned product dimension; only a price change opens a version (see ``dim_customer`` for ``seeded``)."""
    checked_changes(changes)
    events, first_start = seeded_start(changes.select(*CHANGE_COLUMNS), seeded, KEY)
    versions = scd2_history(events, KEY, SEQUENCE, TRACKED, _dim_tie(), first_start=first_start)
    versions = versions.withColumns({"product_key": surrogate_key(KEY, START), "_updated_at": clock()})
    return enforce_schema(versions.drop("_driving_table", "__seeded"), DIM_DDL)


def latest_price(raw: DataFrame) -> DataFrame:
    """Newest raw price row per product (file time, then price, then file name)."""
    ranked = latest_by(
        raw.where(F.col(KEY).isNotNull()), KEY, greatest_first([SEQUENCE, "reference_price", "_source_file"])
    )
    return ranked.select(KEY, "reference_price", "_source_file", SEQUENCE)
