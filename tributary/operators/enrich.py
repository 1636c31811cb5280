"""Combining several feeds about one entity into a full-width change log.

Each feed carries some attributes of the entity.  An event of any feed
becomes one full-width row: its own attributes from the event, the others
from the best row of each other feed.  "Best" is the greatest value of a
ranking struct (sequence first, then tie-break columns, NULLs lowest).

All feeds are handled in one pass: events and lookup rows of every feed are
unioned and a single window per entity key computes, for each lookup feed,
the maximum ranking struct visible to each event.  There is no pairwise
join, so a key with many rows costs a sort, not a product, and one shuffle
serves all feeds.

Visibility decides which lookup rows an event may see:

* ``None`` – every lookup row (newest as of the load).
* a column name – lookup rows whose value of that column is not after the
  event's (for example the event time, or the delivery day).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KIND = "__kind"
_VIS = "__visible_at"


@dataclass(frozen=True)
class ChangeSource:
    """One feed's contribution to a change log.

    ``rows`` holds the feed's typed rows with two flags: ``__event`` (the row
    is a candidate event of this feed) and ``__lookup`` (the row may fill
    this feed's attributes into other feeds' events).  Besides the key they
    carry ``sequence``, ``columns``, ``rank`` (lookup ranking columns,
    compared left to right), ``extras`` (kept on the feed's own events) and,
    with a visibility column, that column.  ``event_key`` orders events that
    share (key, sequence): the greatest wins.
    """

    name: str
    rows: DataFrame
    columns: tuple[str, ...]
    rank: tuple[str, ...]
    sequence: str
    event_key: Column
    extras: tuple[str, ...] = field(default=())


def _lookup_struct(src: ChangeSource) -> Column:
    return F.struct(
        F.struct(*[F.col(c) for c in src.rank]).alias("rank"),
        F.struct(*[F.col(c) for c in src.columns]).alias("value"),
    )


def multi_source_changes(
    sources: Sequence[ChangeSource],
    key: str,
    visibility: str | None = None,
    table_column: str = "_driving_table",
) -> DataFrame:
    """Full-width change rows: one per (source, key, sequence) among event rows.

    All sources are unioned and repartitioned once by ``key``; event
    deduplication and every lookup run as windows within that partitioning,
    so the whole log costs one shuffle, and the result stays partitioned by
    ``key`` for the versioning that usually follows.

    Output columns: ``key``, every source's ``columns`` in source order, the
    union of ``extras`` and ``table_column`` (the event's source name).
    """
    all_extras: list[str] = []
    for s in sources:
        all_extras += [e for e in s.extras if e not in all_extras]
    slot = {s.name: f"__lk_{i}" for i, s in enumerate(sources)}
    order = {s.name: f"__eo_{i}" for i, s in enumerate(sources)}
    vis = [F.col(visibility).alias(_VIS)] if visibility else []

    unioned = None
    for s in sources:
        is_event = F.col("__event")
        part = s.rows.select(
            F.col(key), *vis, is_event.alias("__is_event"),
            F.lit(s.name).alias(table_column),
            F.when(is_event, F.col(s.sequence)).alias("__seq"),
            *[F.col(c) for c in s.columns], *[F.col(e) for e in s.extras],
            F.when(is_event, s.event_key).alias(order[s.name]),
            F.when(F.col("__lookup") & F.col(key).isNotNull(), _lookup_struct(s)).alias(slot[s.name]),
        )
        unioned = part if unioned is None else unioned.unionByName(part, allowMissingColumns=True)
    unioned = unioned.where(F.col(key).isNotNull()).repartition(F.col(key))

    same_event = Window.partitionBy(key, table_column, "__seq").orderBy(
        *[F.col(c).desc_nulls_last() for c in order.values()]
    )
    if visibility:
        w = Window.partitionBy(key).orderBy(F.col(_VIS)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = Window.partitionBy(key)
    best = [F.max(F.col(col)).over(w).alias(f"{col}_best") for col in slot.values()]
    out = unioned.select("*", F.row_number().over(same_event).alias("__n"), *best)
    out = out.where(F.col("__is_event") & (F.col("__n") == 1))

    cols: list[Column] = [F.col(key)]
    for s in sources:
        seen = F.col(f"{slot[s.name]}_best.value")
        for c in s.columns:
            cols.append(F.when(F.col(table_column) == s.name, F.col(c)).otherwise(seen[c]).alias(c))
    cols += [F.col(e) for e in all_extras] + [F.col(table_column)]
    return out.select(*cols)


def enrich_latest(
    events: DataFrame, lookup: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Left-join events to the newest lookup row per key (first under ``order``).

    An event without a lookup row gets NULL attributes.  The lookup is
    reduced to one row per key before the join, so the join never fans out.
    """
    from tributary.operators.ranking import latest_by

    newest = latest_by(lookup.where(F.col(key).isNotNull()), key, order).select(key, *columns)
    return events.join(newest, key, "left")
