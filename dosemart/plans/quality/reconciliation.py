"""Row count reconciliation for a load and its reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dosemart.catalog import job
from dosemart.model import HEALTH_INSTITUTION, STAGING, STAR_TABLES, VACCINES, StarTable
from dosemart.operators.frames import union_all
from dosemart.operators.star import derive_table, derive_facts, stage
from dosemart.sources.tables import read_records


def _reconcile_table(staged: DataFrame, table: StarTable) -> DataFrame:
    drop_condition = "paciente_id IS NULL" if table.needs_patient else "false"
    return (
        staged.groupBy(*table.sources)
        .count()
        .selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(count), 0) AS source_rows",
            f"coalesce(sum(count) FILTER (WHERE {drop_condition}), 0) AS dropped_rows",
            f"coalesce(sum(count - 1) FILTER (WHERE NOT {drop_condition}), 0) AS merged_rows",
            f"count_if(NOT {drop_condition}) AS table_rows",
        )
    )


def reconcile(records: DataFrame) -> DataFrame:
    """Count the source rows that are dropped, removed as duplicates and retained for each table."""
    staged = stage(records)
    staging_counts = staged.selectExpr(
        f"'{STAGING}' AS table_name",
        "count(*) AS source_rows",
        "0L AS dropped_rows",
        "0L AS merged_rows",
        "count(*) AS table_rows",
    )
    return union_all(
        [staging_counts, *(_reconcile_table(staged, table) for table in STAR_TABLES)]
    )


def measure_join_fan_out(
    facts: DataFrame, institutions: DataFrame, vaccines: DataFrame
) -> DataFrame:
    """Compare each vaccine id's fact count with its counts in the institution and supplier reports.

    Fan-out is computed by multiplying row counts, so the inflated join is never materialized.
    """
    rows_per_institution = institutions.groupBy(
        expr("id AS health_institution_id")
    ).agg(expr("count(*) AS institution_rows"))
    rows_per_vaccine = vaccines.groupBy(expr("id AS vaccines_id")).agg(
        expr("count(*) AS vaccine_rows")
    )
    return (
        facts.groupBy("vaccines_id", "health_institution_id")
        .count()
        .join(rows_per_institution, "health_institution_id", "left")
        .groupBy("vaccines_id")
        .agg(
            expr("sum(count) AS fact_count"),
            expr("sum(count * institution_rows) AS institution_pairs"),
        )
        .join(rows_per_vaccine, "vaccines_id", "left")
        .fillna(0, ["vaccine_rows", "institution_pairs"])
        .selectExpr(
            "vaccines_id",
            "fact_count",
            "vaccine_rows",
            "fact_count * vaccine_rows AS supplier_report_count",
            "institution_pairs * vaccine_rows AS institution_report_count",
            "institution_pairs * vaccine_rows / fact_count AS inflation",
        )
    )


@job
def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's row count with the source to verify that the load loses no rows."""
    return reconcile(read_records(spark, data_dir))


@job
def report_fan_out_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate dimension ids inflate the institution and supplier reports."""
    records = read_records(spark, data_dir)
    return measure_join_fan_out(
        derive_facts(records),
        derive_table(records, HEALTH_INSTITUTION),
        derive_table(records, VACCINES),
    )
