"""Scalar helpers: text parsing, ordering, surrogate keys and clocks."""

from tributary.functions.clock import Clock, fixed_clock, load_clock
from tributary.functions.keys import surrogate_key
from tributary.functions.ordering import greatest_first, ordering_struct
from tributary.functions.parsing import (
    date_text_sql,
    int_text_sql,
    parse_date_text,
    parse_int_text,
    parse_time_text,
    time_text_sql,
    utc_date,
    utc_midnight,
)

__all__ = [
    "Clock",
    "date_text_sql",
    "fixed_clock",
    "greatest_first",
    "int_text_sql",
    "load_clock",
    "ordering_struct",
    "parse_date_text",
    "parse_int_text",
    "parse_time_text",
    "surrogate_key",
    "time_text_sql",
    "utc_date",
    "utc_midnight",
]
