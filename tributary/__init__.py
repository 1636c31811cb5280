"""Incremental warehouse loading on Apache Spark.

Raw NDJSON feeds are ingested with file lineage, checked against ordered
rules (failures kept as findings), combined into change logs, and maintained
as current-state (SCD Type 1) and versioned (SCD Type 2) tables from which
point-in-time facts are built.  Every operator is a DataFrame -> DataFrame
function; streaming wrappers reuse them inside ``foreachBatch``.
"""

__version__ = "0.1.0"
