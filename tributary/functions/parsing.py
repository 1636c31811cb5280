"""Safe parsing of the text values that source systems send.

Each parser exists twice: as SQL text (so rule sets can quote the exact
expression they evaluate) and as a ``Column`` built from that text.  All
parsers return NULL instead of failing, and none depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional surrounding white space, an optional sign, digits.
# Out-of-range values fall out through try_cast.
_INT_PATTERN = r"^\\s*([+-]?[0-9]+)\\s*$"

# Calendar date only: YYYY-MM-DD.
_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Date, optionally followed by 'T' or one space and HH:MM:SS[.fraction].
_TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$"


def int_text_sql(column: str) -> str:
    """SQL for the 32-bit integer in ``column``, or NULL."""
    return f"try_cast(regexp_extract({column}, '{_INT_PATTERN}', 1) AS INT)"


def date_text_sql(column: str) -> str:
    """SQL for the date in ``column`` if it is YYYY-MM-DD naming a real day."""
    return f"CASE WHEN {column} RLIKE '{_DATE_PATTERN}' THEN try_cast({column} AS DATE) END"


def time_text_sql(column: str) -> str:
    """SQL for the UTC instant in ``column``, or NULL.

    A bare date means midnight.  The value is suffixed with ``Z`` before the
    cast so the result is the same whatever the session time zone is.
    """
    return (
        f"CASE WHEN {column} RLIKE '{_TIME_PATTERN}' THEN try_cast(concat("
        f"CASE WHEN length({column}) = 10 THEN concat({column}, 'T00:00:00') ELSE {column} END, 'Z')"
        " AS TIMESTAMP) END"
    )


def parse_int_text(column: str) -> Column:
    return F.expr(int_text_sql(column))


def parse_date_text(column: str) -> Column:
    return F.expr(date_text_sql(column))


def parse_time_text(column: str) -> Column:
    return F.expr(time_text_sql(column))


def utc_midnight(date_col: Column | str) -> Column:
    """The instant 00:00 UTC of a DATE, independent of the session zone."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def utc_date(ts_col: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
