"""Rule-based validation and quarantine.

A rule set is an ordered list of (reason, SQL condition).  It compiles to a
single ``CASE WHEN`` expression, so the first matching rule wins and the
whole check stays inside one projection (no shuffle, codegen friendly).
Rows get one reject reason and one warning reason; rejected rows are
dropped from the business path and, together with warned rows, written to
a findings table in a fixed six-column envelope with the raw row packed as
a VARIANT.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.clock import Clock, load_clock

REJECTION = "_rejection_reason"
WARNING = "_warning_reason"

FINDINGS_COLUMNS = (
    "_driving_table", "_severity", "_finding_reason", "_finding_reason_expr", "_row_data", "_checked_at",
)


@dataclass(frozen=True)
class Rule:
    reason: str
    condition: str


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...] = ()

    @staticmethod
    def of(*pairs: tuple[str, str]) -> "RuleSet":
        return RuleSet(tuple(Rule(reason, cond) for reason, cond in pairs))

    def sql(self) -> str:
        """The full rule text: one CASE over every rule, in order."""
        if not self.rules:
            return "CAST(NULL AS STRING)"
        whens = " ".join(f"WHEN {r.condition} THEN '{r.reason}'" for r in self.rules)
        return f"CASE {whens} END"

    def column(self) -> Column:
        return F.expr(self.sql())

    @property
    def reasons(self) -> tuple[str, ...]:
        return tuple(r.reason for r in self.rules)


@dataclass(frozen=True)
class Checks:
    """The reject and warning rule sets of one feed."""

    reject: RuleSet
    warn: RuleSet = RuleSet()


def evaluate_rules(df: DataFrame, checks: Checks) -> DataFrame:
    """Add ``_rejection_reason`` and ``_warning_reason`` to every row."""
    return df.withColumn(REJECTION, checks.reject.column()).withColumn(WARNING, checks.warn.column())


def accepted_rows(evaluated: DataFrame) -> DataFrame:
    """Rows without a reject reason; warned rows stay."""
    return evaluated.where(F.col(REJECTION).isNull())


def findings(
    evaluated: DataFrame,
    driving_table: str,
    checks: Checks,
    clock: Clock = load_clock,
    raw_columns: Sequence[str] | None = None,
) -> DataFrame:
    """One finding per rejected or warned row; a reject hides a warning.

    ``_finding_reason_expr`` is the whole rule text of the severity that
    fired, and ``_row_data`` holds every raw column as a VARIANT object.
    """
    cols = list(raw_columns) if raw_columns is not None else [
        c for c in evaluated.columns if c not in (REJECTION, WARNING)
    ]
    rejected = F.col(REJECTION).isNotNull()
    return evaluated.where(rejected | F.col(WARNING).isNotNull()).select(
        F.lit(driving_table).alias("_driving_table"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("warning")).alias("_severity"),
        F.coalesce(F.col(REJECTION), F.col(WARNING)).alias("_finding_reason"),
        F.when(rejected, F.lit(checks.reject.sql())).otherwise(F.lit(checks.warn.sql())).alias("_finding_reason_expr"),
        F.to_variant_object(F.struct(*[F.col(c) for c in cols])).alias("_row_data"),
        clock().alias("_checked_at"),
    )


def quarantined_rows(found: DataFrame, ddl: str) -> DataFrame:
    """The raw rows of rejected findings, with the fields that ``ddl`` declares, as they were before."""
    fields = T.StructType.fromDDL(ddl).fields
    values = [F.try_variant_get("_row_data", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in fields]
    return found.where("_severity = 'rejected'").select(*values)
