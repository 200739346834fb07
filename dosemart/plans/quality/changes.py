"""Reports on how corrections affect documents and the tables that a reload would publish."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from dosemart.catalog import job
from dosemart.functions.rows import matching_condition_names, pack_struct
from dosemart.model import CONTRACT_COLUMNS, STAR_TABLES, StarTable
from dosemart.operators.frames import union_all
from dosemart.operators.increments import compare_rows
from dosemart.operators.joins import key_hash, bloom_semi_join
from dosemart.operators.star import project_to_table
from dosemart.plans.loads.corrections import current_records
from dosemart.sources.tables import read_records, read_table
from dosemart.storage.scratch import store
from dosemart.storage.warehouse import Warehouse


def count_corrections_by_column(records: DataFrame) -> DataFrame:
    """Count `documents` whose first and last versions differ, per original source system and contract column.

    `filled` counts changes from null to a value, and `cleared` counts changes from a value to null.
    Few documents have multiple versions, so records are prefiltered by key hash to avoid shuffling every full row.
    """
    duplicate_hashes = (
        records.groupBy(key_hash(["document_id"])).count().filter("count > 1")
    )
    version = pack_struct(["data_importacao", *CONTRACT_COLUMNS, "sistema_origem"])
    templates = {
        "differing": "first.{0} IS DISTINCT FROM last.{0}",
        "null_at_first": "first.{0} IS NULL",
        "null_at_last": "last.{0} IS NULL",
    }
    diff_exprs = {
        name: matching_condition_names(
            {column: sql.format(column) for column in CONTRACT_COLUMNS}
        )
        for name, sql in templates.items()
    }
    return (
        bloom_semi_join(records, ["document_id"], duplicate_hashes)
        .groupBy("document_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .withColumns(diff_exprs)
        .withColumn("column_name", explode("differing"))
        .groupBy(expr("first.sistema_origem AS source_system"), "column_name")
        .agg(
            expr("count(*) AS documents"),
            expr("count_if(array_contains(null_at_first, column_name)) AS filled"),
            expr("count_if(array_contains(null_at_last, column_name)) AS cleared"),
        )
    )


def count_differences(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Count the distinct rows kept, added and removed between the old and new version of each table."""
    return union_all(
        compare_rows(old_df, new_df).selectExpr(
            f"'{name}' AS table_name",
            "count_if(in_old AND in_new) AS rows_kept",
            "count_if(NOT in_old) AS rows_added",
            "count_if(NOT in_new) AS rows_removed",
        )
        for name, (old_df, new_df) in tables.items()
    )


def diff_last_reload(warehouse: Warehouse) -> DataFrame:
    """Compare each published star table with its previous version."""

    def read_versions(table: StarTable) -> tuple[DataFrame, ...]:
        names = (warehouse.previous_version(table.name), table.name)
        return tuple(warehouse.read(name).select(*table.columns) for name in names)

    return count_differences(
        {table.name: read_versions(table) for table in STAR_TABLES}
    )


@job
def corrected_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns are corrected most often for each source system."""
    return count_corrections_by_column(read_records(spark, data_dir))


@job
def corrected_reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each star table would gain and lose if reloaded from current document versions only."""
    records = read_records(spark, data_dir)
    current_df = store(
        current_records(
            records, read_table(spark, data_dir, "vaccination_pages"), CONTRACT_COLUMNS
        )
    )
    return count_differences(
        {
            table.name: (
                project_to_table(records, table),
                project_to_table(current_df, table),
            )
            for table in STAR_TABLES
        }
    )
