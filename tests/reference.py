"""Compare a Spark job with its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

CLOCKS = {"_ingested_at", "_updated_at", "_checked_at"}
TABLES = (
    "sap_orders", "webshop_orders", "crm_customers", "finance_credit_scores", "finance_abc_classes",
    "mdm_products", "prodman_prices", "wms_inventory",
)


def run_reference(sql: str, data_dir: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(data_dir) / (t + '.parquet')}')")
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(data, columns) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in data]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_matches(spark_df, sql: str, data_dir: str, ignore: set[str] = frozenset(), rel: float = 1e-9) -> None:
    columns = [c for c in spark_df.columns if c not in CLOCKS and c not in ignore]
    got = rows(spark_df.select(*columns).collect(), columns)
    want = rows(run_reference(sql, data_dir, columns), columns)
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    for a, b in zip(got, want):
        for col, x, y in zip(columns, a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), f"{col}: {x} != {y} in {a} vs {b}"
            else:
                assert x == y, f"{col}: {x!r} != {y!r}\n spark: {a}\n ref:   {b}"
