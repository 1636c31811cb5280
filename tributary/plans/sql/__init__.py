"""Reference SQL for jobs whose result SQL can state exactly.

Each ``<job>.sql`` file computes the job's result over the raw tables,
registered as views under their feed names.  The SQL is written for DuckDB
and is used to test the Spark jobs against an independent engine.  Load
clocks are not reproducible and are returned as the current time.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
