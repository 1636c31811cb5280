"""Declared target schemas, enforced by column name before a write."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    pass


def enforce_schema(df: DataFrame, ddl: str, generated: Iterable[str] = ()) -> DataFrame:
    """Rows of ``df`` in the declared column order and types, or an error.

    An undeclared column is an error (``DataFrame.to`` alone would drop it
    silently); a declared column that is missing is an error unless it is
    listed in ``generated``.
    """
    declared = T.StructType.fromDDL(ddl)
    names = {f.name for f in declared.fields}
    have = set(df.columns)
    extra = sorted(have - names)
    if extra:
        raise SchemaMismatch(f"columns not in the target schema: {', '.join(extra)}")
    missing = sorted(names - have - set(generated))
    if missing:
        raise SchemaMismatch(f"columns missing for the target schema: {', '.join(missing)}")
    return df.to(T.StructType([f for f in declared.fields if f.name in have]))
