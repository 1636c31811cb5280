"""Deterministic orderings for picking one row out of several.

"Greatest wins, NULLs lowest" is the tie-break rule used throughout: it is
a descending sort with NULLs last, and it is also the order Spark uses when
comparing structs, so the same column list serves windows and ``max``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def greatest_first(columns: Sequence[Column | str]) -> list[Column]:
    """Sort expressions placing the greatest value first and NULLs last."""
    return [_as_col(c).desc_nulls_last() for c in columns]


def least_first(columns: Sequence[Column | str]) -> list[Column]:
    """Sort expressions placing the smallest value first and NULLs last."""
    return [_as_col(c).asc_nulls_last() for c in columns]


def ordering_struct(columns: Sequence[Column | str]) -> Column:
    """A struct whose natural order is the lexicographic order of ``columns``."""
    return F.struct(*[_as_col(c) for c in columns])
