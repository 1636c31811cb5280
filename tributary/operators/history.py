"""Change capture: current-state (SCD Type 1) and versioned (SCD Type 2) tables.

Both are recomputed from a change log rather than merged into a target, so
late and repeated events are handled by the sequence column alone and a
rebuild of any subset of keys is exact.  All windows partition on the entity
key, so one shuffle serves every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.keys import surrogate_key
from tributary.operators.ranking import latest_by, seed_per_key

SENTINEL = "1900-01-01T00:00:00Z"
START = "__START_AT"
END = "__END_AT"


def sentinel() -> Column:
    return F.lit(SENTINEL).cast("timestamp")


def _keys(keys: Sequence[str] | str) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def scd1_upsert(log: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """Current state: the first row per key under ``order`` (highest sequence first)."""
    return latest_by(log, keys, order)


def backfill_seeds(
    changes: DataFrame, keys: Sequence[str] | str, sequence: str, earliest_first: Sequence[Column]
) -> DataFrame:
    """One seed per key at the 1900 sentinel, copied from the key's earliest event."""
    return seed_per_key(changes, keys, earliest_first).withColumn(sequence, sentinel())


def scd2_history(
    events: DataFrame,
    keys: Sequence[str] | str,
    sequence: str,
    tracked: Sequence[str],
    tie_break: Sequence[Column],
    first_start: Column | None = None,
    removals: tuple[str, str] | None = None,
) -> DataFrame:
    """Versions over ``[__START_AT, __END_AT)`` from a stream of events.

    1. Keep one event per (key, sequence); ``tie_break`` picks the winner.
    2. In sequence order, an event opens a version if it is the key's first
       or any tracked column differs null-safely from the previous event.
    3. A version starts at its first event (the key's first version at
       ``first_start`` where that is given and not NULL) and takes every other column from its
       last event, so untracked changes update it in place.
    4. It ends where the next version starts; the last one is open (NULL).

    ``removals`` names two columns with the time of the key's last removal up
    to the event and of the first one after it.  A removal between two events
    parts their versions and ends the earlier one, so gaps can occur.

    Every window is partitioned by the key alone, so the whole computation
    needs at most one shuffle, and none when the input is already
    partitioned by the key.
    """
    k = _keys(keys)
    in_order = Window.partitionBy(*k).orderBy(F.col(sequence).asc(), *tie_break)
    by_seq = Window.partitionBy(*k).orderBy(F.col(sequence))
    ev = events.where(F.col(sequence).isNotNull()).withColumn("__prev_seq", F.lag(sequence).over(in_order))
    ev = ev.where(F.col("__prev_seq").isNull() | (F.col("__prev_seq") != F.col(sequence)))

    same_as_prev = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(F.col(c)).over(by_seq))
        same_as_prev = eq if same_as_prev is None else (same_as_prev & eq)
    opens = (F.row_number().over(by_seq) == 1) | ~same_as_prev
    if removals:
        opens |= F.coalesce(F.col(removals[0]) > F.lag(sequence).over(by_seq), F.lit(False))
    opens = opens.cast("int")
    ev = ev.withColumn("__opens", opens)
    running = by_seq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("__version", F.sum("__opens").over(running))
    ev = ev.withColumn("__next_version", F.lead("__version").over(by_seq))

    start = F.min(sequence).over(Window.partitionBy(*k, "__version"))
    if first_start is not None:
        start = F.when(F.col("__version") == 1, F.coalesce(first_start, start)).otherwise(start)
    last = ev.withColumn(START, start).where(
        F.col("__next_version").isNull() | (F.col("__next_version") != F.col("__version"))
    )
    end = F.lead(START).over(Window.partitionBy(*k).orderBy(F.col(START)))
    if removals:
        end = F.least(end, F.col(removals[1]))  # NULLs do not count
    keep = [c for c in last.columns if c not in ("__prev_seq", "__opens", "__version", "__next_version")]
    return last.select(*keep, end.alias(END))


def with_version_key(versions: DataFrame, key_name: str, natural_key: str) -> DataFrame:
    """Add a BIGINT surrogate key per version (natural key + start)."""
    return versions.withColumn(key_name, surrogate_key(natural_key, START))


def with_unknown_member(
    dim: DataFrame, key_name: str, natural_key: str, text_value: str = "UNKNOWN", key_value: int = -1
) -> DataFrame:
    """Add one member with key -1 standing for "no matching version"."""
    spark = dim.sparkSession
    fields = dim.schema.fields
    row = []
    for f in fields:
        if f.name == key_name:
            row.append(F.lit(key_value).cast(f.dataType).alias(f.name))
        elif f.name == natural_key or (f.dataType.simpleString() == "string" and not f.name.startswith("_")):
            row.append(F.lit(text_value).cast(f.dataType).alias(f.name))
        elif f.name == START:
            row.append(sentinel().alias(f.name))
        else:
            row.append(F.lit(None).cast(f.dataType).alias(f.name))
    member = spark.range(1).select(*row)
    return dim.unionByName(member)


def seeded_start(events: DataFrame, seeded: DataFrame | None, key: str) -> tuple[DataFrame, Column]:
    """``events``, marked where needed, and their ``first_start``: the sentinel for keys in ``seeded``.

    Without ``seeded`` every key starts at the sentinel.  A seed is the start
    of a key's history, not an event, so an event that arrives later but is
    older than all others opens the first version with its own values.
    """
    if seeded is None:
        return events, sentinel()
    marked = events.join(seeded.select(key).distinct().withColumn("__seeded", F.lit(True)), key, "left")
    return marked, F.when(F.col("__seeded"), sentinel())


def compared_versions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Each version of ``after`` with its ``change`` since ``before``.

    ``same`` if the key had a version with this start and end, ``cut`` if one
    with this start ended elsewhere, else ``new``.
    """
    old = before.select(key, START, F.col(END).alias("__end"), F.lit(True).alias("__old"))
    change = F.when(F.col("__old").isNull(), "new").when(F.col(END).eqNullSafe(F.col("__end")), "same").otherwise("cut")
    return after.join(old, [key, START], "left").select(*(after[c] for c in after.columns), change.alias("change"))
