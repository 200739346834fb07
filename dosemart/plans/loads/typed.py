"""Star schema tables cast to their declared integer and date types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from dosemart.catalog import job
from dosemart.functions.parsing import cast_to_declared_type
from dosemart.functions.rows import any_null, matching_condition_names, pack_struct
from dosemart.model import IMMUNIZATION, STAR_TABLES, StarTable
from dosemart.operators.frames import map_concurrently, union_all
from dosemart.operators.star import project_to_table
from dosemart.sources.tables import read_validated_extract
from dosemart.storage.warehouse import Warehouse

TYPED_QUARANTINE = "typed/quarantine"


def get_typed_table_name(table: StarTable) -> str:
    return f"typed/{table.name}"


def _cast_columns(table: StarTable) -> list[Column]:
    """Cast a table's columns to their declared types. Values that fail the cast become null."""
    return [
        cast_to_declared_type(field.name, field.declared_type).alias(field.name)
        for field in table.fields
    ]


def get_typed_rows(records: DataFrame, table: StarTable) -> DataFrame:
    """Return a table's valid typed rows, deduplicated after casting so that '007' and '7' count as equal."""
    return (
        project_to_table(records, table)
        .select(*_cast_columns(table))
        .filter(~any_null(table.columns))
        .distinct()
    )


def get_invalid_rows(records: DataFrame, table: StarTable) -> DataFrame:
    """Return rows with a null or a failed cast as `table_name`, `original_text` (JSON) and `offending_columns`."""
    typed_df = project_to_table(records, table).select(
        *_cast_columns(table), pack_struct(table.columns).alias("original")
    )
    return typed_df.filter(any_null(table.columns)).select(
        lit(table.name).alias("table_name"),
        to_json("original", {"ignoreNullFields": "false"}).alias("original_text"),
        matching_condition_names(
            {column: f"{column} IS NULL" for column in table.columns}
        ).alias("offending_columns"),
    )


def publish_typed_tables(warehouse: Warehouse, records: DataFrame) -> None:
    """Write the six typed tables and a shared quarantine table for rows with a null or a failed cast."""
    outputs = {
        TYPED_QUARANTINE: union_all(
            get_invalid_rows(records, table) for table in STAR_TABLES
        ).distinct()
    }
    outputs |= {
        get_typed_table_name(table): get_typed_rows(records, table)
        for table in STAR_TABLES
    }
    for draft in map_concurrently(
        warehouse.spark, lambda name: warehouse.draft(name, outputs[name]), outputs
    ):
        warehouse.publish(draft)


@job
def typed_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all star tables with integer ids and date-typed columns, and return the typed fact table."""
    warehouse = Warehouse(spark, output_dir)
    publish_typed_tables(warehouse, read_validated_extract(spark, data_dir))
    return warehouse.read(get_typed_table_name(IMMUNIZATION))
