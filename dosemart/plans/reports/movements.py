"""Attribute changes in the two published reports to an incremental load.

A total grows when new doses arrive, but also when an existing id gains another dimension row:
the join fans out, so its earlier doses are counted again.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from dosemart.catalog import job
from dosemart.model import HEALTH_INSTITUTION, IMMUNIZATION, VACCINES, StarTable
from dosemart.operators.frames import union_all
from dosemart.operators.subtotals import with_subtotals
from dosemart.plans.loads.delta import load_pages, start_tables
from dosemart.plans.reports.cubes import INSTITUTION_AXIS, SUPPLIER_AXIS, VACCINE_AXIS
from dosemart.sources.tables import read_table
from dosemart.storage.scratch import store
from dosemart.storage.warehouse import Warehouse


def snapshot_report_tables(warehouse: Warehouse) -> dict[StarTable, DataFrame]:
    """Snapshot the reports' source tables. A DataFrame pins its file listing, and incremental loads only append."""
    return {
        table: warehouse.read(table.name)
        for table in (IMMUNIZATION, HEALTH_INSTITUTION, VACCINES)
    }


def compute_report_changes(
    before: Mapping[StarTable, DataFrame], after: Mapping[StarTable, DataFrame]
) -> DataFrame:
    """Return each report group's totals before and after a load, and its growth from new facts and dimension rows."""

    def count_before_and_after(
        table: StarTable, prefix: str, *columns: str
    ) -> DataFrame:
        before_df = before[table].selectExpr(*columns, "false AS is_after")
        combined_df = before_df.union(after[table].selectExpr(*columns, "true"))
        count_exprs = (
            f"count_if(NOT is_after) AS {prefix}_before",
            f"count_if(is_after) AS {prefix}_after",
        )
        return combined_df.groupBy(*combined_df.columns[:-1]).agg(
            *map(expr, count_exprs)
        )

    dose_counts = store(
        count_before_and_after(
            IMMUNIZATION, "facts", "health_institution_id", "vaccines_id"
        )
    )
    vaccine_counts = count_before_and_after(
        VACCINES, "rows", "id AS vaccines_id", "name AS vaccine", "supplier"
    )
    site_counts = count_before_and_after(
        HEALTH_INSTITUTION,
        "sites",
        "id AS health_institution_id",
        "name AS institution",
    )
    by_supplier = dose_counts.join(vaccine_counts, "vaccines_id")
    by_institution = by_supplier.join(site_counts, "health_institution_id").withColumns(
        {
            f"rows_{snapshot}": expr(f"rows_{snapshot} * sites_{snapshot}")
            for snapshot in ("before", "after")
        }
    )
    measures = [
        expr("sum(facts_before * rows_before) AS total_before"),
        expr("sum(facts_after * rows_after) AS total_after"),
        expr("sum((facts_after - facts_before) * rows_after) AS from_new_facts"),
        expr("sum(facts_before * (rows_after - rows_before)) AS from_new_descriptions"),
    ]
    return union_all(
        with_subtotals(joined_df, axis, VACCINE_AXIS, *measures)
        .withColumnRenamed(axis.column, "name")
        .select(lit(axis.column).alias("report"), "*")
        .replace(axis.level, "name", "level")
        for axis, joined_df in {
            INSTITUTION_AXIS: by_institution,
            SUPPLIER_AXIS: by_supplier,
        }.items()
    )


@job
def published_report_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the search service's pages into the star schema and break down the resulting changes in both reports."""
    warehouse = Warehouse(spark, output_dir)
    start_tables(warehouse, data_dir)
    before = snapshot_report_tables(warehouse)
    load_pages(warehouse, read_table(spark, data_dir, "vaccination_pages"))
    return compute_report_changes(before, snapshot_report_tables(warehouse))
