"""Transform wide records into staging rows and star schema tables.

Filling defaults is idempotent, so every function accepts either raw or staged records.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from dosemart.functions.parsing import parse_month
from dosemart.functions.rows import quoted
from dosemart.model import CONTRACT_COLUMNS, DEFAULTS, IMMUNIZATION, MONTH, StarTable
from dosemart.operators.versions import latest_per_key
from dosemart.storage.partitioned import PartitionedTable
from dosemart.storage.warehouse import Warehouse


class MissingColumnsError(ValueError):
    """Raised when a delivery is missing columns required by the data contract."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(
            f"the delivery lacks these contract columns: {', '.join(missing)}"
        )
        self.missing = tuple(missing)


def require_columns(
    records: DataFrame, contract: Iterable[str] = CONTRACT_COLUMNS
) -> DataFrame:
    """Return the records if all contract columns are present (case-sensitive); otherwise raise, listing the missing ones."""
    present = set(records.columns)
    missing = [column for column in contract if column not in present]
    if missing:
        raise MissingColumnsError(missing)
    return records


def _with_default(column: str) -> str:
    return (
        f"coalesce({column}, '{DEFAULTS[column]}')"
        if column in DEFAULTS
        else quoted(column)
    )


def stage(
    records: DataFrame,
    keep: Sequence[str] = (),
    contract: Sequence[str] = CONTRACT_COLUMNS,
) -> DataFrame:
    """Select the `keep` and contract columns, filling nulls with their defaults."""
    select_exprs = (
        f"{_with_default(column)} AS {quoted(column)}" for column in contract
    )
    return require_columns(records, contract).selectExpr(*keep, *select_exprs)


def project_to_table(
    records: DataFrame, table: StarTable, keep: Sequence[str] = ()
) -> DataFrame:
    """Project records onto the table's columns followed by the `keep` expressions, without deduplicating."""
    if table.needs_patient:
        records = records.filter("paciente_id IS NOT NULL")
    select_exprs = (
        f"{_with_default(field.source)} AS {field.name}" for field in table.fields
    )
    return records.selectExpr(*select_exprs, *keep)


def derive_table(records: DataFrame, table: StarTable) -> DataFrame:
    """Return the distinct rows of a star schema table. An ID has one row per distinct set of attributes."""
    return project_to_table(records, table).distinct()


def derive_facts(records: DataFrame) -> DataFrame:
    return derive_table(records, IMMUNIZATION)


def facts_by_month(
    warehouse: Warehouse, table_name: str = IMMUNIZATION.name
) -> PartitionedTable:
    """Return a fact table partitioned by dose month."""
    schema = ", ".join(f"{column} string" for column in IMMUNIZATION.columns)
    return PartitionedTable(
        warehouse,
        table_name,
        schema,
        MONTH,
        parse_month("jab_date"),
        _sort_columns(IMMUNIZATION)[:2],
    )


def _sort_columns(table: StarTable) -> list[str]:
    """Return the sort key followed by the remaining columns, which let a hot key span multiple files."""
    return [
        table.sort_key,
        *(column for column in table.columns if column != table.sort_key),
    ]


def sort_table(df: DataFrame, table: StarTable) -> DataFrame:
    return df.orderBy(*_sort_columns(table))


def derive_sorted_table(records: DataFrame, table: StarTable) -> DataFrame:
    """Return the distinct rows of a star schema table, globally sorted.

    Patients and facts have few duplicates, so one range shuffle serves for both sorting and deduplication.
    The other tables are deduplicated first, as map-side aggregation reduces them to a few rows per task.
    """
    if not table.needs_patient:
        return sort_table(derive_table(records, table), table)
    sort_columns = _sort_columns(table)
    return (
        project_to_table(records, table)
        .repartitionByRange(*sort_columns)
        .distinct()
        .sortWithinPartitions(*sort_columns)
    )


def recency_order(
    dimension: StarTable, required_columns: Iterable[str] | None = None
) -> tuple[str, ...]:
    """Return the columns that determine an ID's current version: import time, then attributes as tiebreakers.

    Attributes after the last required column cannot affect earlier ones, so they are neither read nor shuffled.
    """
    last_index = max(
        map(dimension.columns.index, required_columns or dimension.columns)
    )
    return ("data_importacao", *dimension.columns[1 : last_index + 1])


def get_current_labels(
    records: DataFrame, dimension: StarTable, **labels: str
) -> DataFrame:
    """Return each non-null ID as the foreign key, with its latest imported attributes, selected as `label=column`."""
    versions = project_to_table(records, dimension, keep=["data_importacao"]).filter(
        "id IS NOT NULL"
    )
    return latest_per_key(
        versions, ["id"], recency_order(dimension, labels.values())
    ).selectExpr(
        f"id AS {dimension.foreign_key}",
        *(f"{column} AS {label}" for label, column in labels.items()),
    )
