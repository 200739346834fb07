"""Integrity checks on the published star tables, regardless of which full or delta loads wrote them.

A delta load validates each table independently, so it can publish a fact while quarantining the only dimension
row for its patient or site. Inner joins drop these orphan facts, and only this audit reports them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dosemart.catalog import job
from dosemart.functions.rows import any_null
from dosemart.model import DIMENSIONS, IMMUNIZATION, STAR_NAMES, STAR_TABLES, StarTable
from dosemart.operators.frames import union_all
from dosemart.plans.loads.delta import load_pages, publish_complete_rows
from dosemart.sources.tables import read_validated_extract, read_table
from dosemart.storage.warehouse import Warehouse


def _check_row_quality(df: DataFrame, table: StarTable) -> DataFrame:
    row_counts = (
        df.groupBy(*table.columns)
        .count()
        .withColumn("has_null", any_null(table.columns))
    )
    return row_counts.selectExpr(
        f"'{table.name}' AS table_name",
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(count) FILTER (WHERE has_null), 0) AS null_rows",
        "coalesce(sum(count - 1), 0) AS repeated_rows",
    )


def _check_key_integrity(warehouse: Warehouse) -> DataFrame:
    """Check key uniqueness and referential integrity for all dimensions in one aggregation, without a join."""
    dimension_keys = (
        warehouse.read(dimension.name).selectExpr(
            f"'{dimension.name}' AS table_name", "id", "false AS is_fact"
        )
        for dimension in DIMENSIONS
    )
    foreign_keys = (
        warehouse.read(IMMUNIZATION.name)
        .selectExpr(
            *(
                f"{dimension.foreign_key} AS {dimension.name}"
                for dimension in DIMENSIONS
            ),
            "true AS is_fact",
        )
        .unpivot("is_fact", None, "table_name", "id")
    )
    return (
        union_all([*dimension_keys, foreign_keys])
        .filter("id IS NOT NULL")
        .groupBy("table_name", "id")
        .agg(
            expr("count_if(is_fact) AS facts"),
            expr("count_if(NOT is_fact) AS descriptions"),
        )
        .groupBy("table_name")
        .agg(
            expr("count_if(descriptions > 1) AS ambiguous_ids"),
            expr("count_if(facts = 0) AS unused_ids"),
            expr("sum(if(descriptions = 0, facts, 0)) AS orphan_facts"),
        )
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return one row per star table with counts of total rows, rows containing nulls and duplicate rows.

    For dimensions, also count duplicate ids, unreferenced ids and orphan facts.
    """
    row_checks = union_all(
        _check_row_quality(warehouse.read(table.name), table) for table in STAR_TABLES
    )
    return row_checks.join(
        _check_key_integrity(warehouse), "table_name", "left"
    ).fillna(0)


@job
def warehouse_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the published star tables for nulls, duplicate rows, duplicate ids and orphan facts.

    If no star table exists yet, first load the warehouse from the extract and the search service.
    """
    warehouse = Warehouse(spark, output_dir)
    if not any(map(warehouse.exists, STAR_NAMES)):
        publish_complete_rows(warehouse, read_validated_extract(spark, data_dir))
        load_pages(warehouse, read_table(spark, data_dir, "vaccination_pages"))
    return audit_warehouse(warehouse)
