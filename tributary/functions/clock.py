"""Injectable load clocks.

Audit columns (``_ingested_at``, ``_updated_at``, ``_checked_at``) record
when a layer processed a row.  Operators take a ``Clock`` so tests can pin
the time; by default it is Spark's ``current_timestamp()``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Clock = Callable[[], Column]


def load_clock() -> Column:
    return F.current_timestamp()


def fixed_clock(when: _dt.datetime | str) -> Clock:
    """A clock that always returns ``when`` (interpreted as UTC)."""
    text = when.isoformat() if isinstance(when, _dt.datetime) else str(when)
    if not text.endswith("Z") and "+" not in text[10:]:
        text = text + "Z"

    def clock() -> Column:
        return F.lit(text).cast("timestamp")

    return clock
