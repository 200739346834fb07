"""Data quality gates: every star table must be non-empty and contain no nulls.

Deduplication affects neither check, so the gates for all tables are evaluated on the source records in
one pass without a shuffle, before any table is built.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from dosemart.functions.rows import any_null
from dosemart.model import DEFAULTS, Field, StarTable

PUBLISHED = "published"
FAILED_NULL = "failed_null"
FAILED_EMPTY = "failed_empty"
SKIPPED = "skipped"


@dataclass(frozen=True)
class QualityGateResult:
    """The result of the quality checks for one table."""

    table: StarTable
    has_content: bool
    null_columns: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return self.has_content and not self.null_columns

    @property
    def status(self) -> str:
        """The status assigned to the table when a load processes it."""
        if self.null_columns:
            return FAILED_NULL
        return PUBLISHED if self.has_content else FAILED_EMPTY

    def __str__(self) -> str:
        if self.passed:
            return f"table {self.table.name} passed its gate"
        reason = (
            f"nulls in {', '.join(self.null_columns)}"
            if self.null_columns
            else "no rows"
        )
        return f"table {self.table.name} failed its gate: {reason}"


class GateError(RuntimeError):
    """Raised when a table fails its quality gate and is not published."""

    def __init__(self, gate: QualityGateResult):
        super().__init__(str(gate))
        self.gate = gate


def has_content(df: DataFrame) -> bool:
    return not df.isEmpty()


def has_expected_nulls(
    df: DataFrame, columns: Iterable[str], expected: int = 0
) -> bool:
    """Return whether exactly `expected` rows have a null in any of the columns."""
    return df.filter(any_null(columns)).count() == expected


def _fields_without_default(table: StarTable) -> list[Field]:
    return [field for field in table.fields if field.source not in DEFAULTS]


def gate_counters(tables: Iterable[StarTable]) -> list[Column]:
    """Build one aggregate struct per table: its source record count, then null counts for fields with no default."""
    counters = []
    for table in tables:
        row_filter = "paciente_id IS NOT NULL" if table.needs_patient else "true"
        null_conditions = [
            f"{row_filter} AND {field.source} IS NULL"
            for field in _fields_without_default(table)
        ]
        count_exprs = ", ".join(
            f"count_if({condition})" for condition in [row_filter, *null_conditions]
        )
        counters.append(expr(f"struct({count_exprs}) AS {table.name}"))
    return counters


def evaluate_gates(
    counts_by_table: Mapping[str, Sequence[int]], tables: Iterable[StarTable]
) -> list[QualityGateResult]:
    """Convert the values of `gate_counters` into quality gate results."""
    results = []
    for table in tables:
        record_count, *null_counts = counts_by_table[table.name]
        field_counts = zip(_fields_without_default(table), null_counts, strict=True)
        results.append(
            QualityGateResult(
                table,
                record_count > 0,
                tuple(field.name for field, count in field_counts if count),
            )
        )
    return results


def check_gates(
    records: DataFrame, tables: Sequence[StarTable]
) -> list[QualityGateResult]:
    return evaluate_gates(records.agg(*gate_counters(tables)).first().asDict(), tables)
