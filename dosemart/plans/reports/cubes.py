"""Two-dimensional cubes of dose counts, with all subtotals.

Facts are always pre-aggregated by key, so joins and subtotals operate on counts rather than individual doses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.parsing import age_band, age_of, dose_number
from dosemart.model import (
    CATEGORY,
    HEALTH_INSTITUTION,
    IMMUNIZATION,
    PATIENT,
    POPULATION_GROUP,
    VACCINES,
    StarTable,
)
from dosemart.operators.courses import IS_FIRST, IS_SECOND
from dosemart.operators.frames import map_concurrently
from dosemart.operators.star import get_current_labels, derive_table, derive_facts
from dosemart.operators.subtotals import Axis, with_subtotals
from dosemart.sources.tables import read_records
from dosemart.storage.warehouse import Warehouse

# Report axes and their subtotal labels. The '#' prefix sorts subtotals before regular names.
INSTITUTION_AXIS = Axis("institution", "institution", "# Total Institution")
VACCINE_AXIS = Axis("vaccine", "vaccine", "# Total Vaccines")
SUPPLIER_AXIS = Axis("supplier", "supplier", "# Total Supplier")
CATEGORY_AXIS = Axis("category", "category", "# Total Category")
GROUP_AXIS = Axis("population_group", "group", "# Total Group")


def compute_institution_totals(
    facts: DataFrame, institutions: DataFrame, vaccines: DataFrame
) -> DataFrame:
    """Count facts by institution and vaccine name. Each fact counts once per matching pair of dimension rows."""
    institution_counts = institutions.groupBy(
        expr("id AS health_institution_id"), expr("name AS institution")
    ).agg(expr("count(*) AS institution_rows"))
    vaccine_counts = vaccines.groupBy(
        expr("id AS vaccines_id"), expr("name AS vaccine")
    ).agg(expr("count(*) AS vaccine_rows"))
    dose_counts = facts.groupBy("health_institution_id", "vaccines_id").count()
    joined = dose_counts.join(vaccine_counts, "vaccines_id").join(
        institution_counts, "health_institution_id"
    )
    total = expr("sum(count * institution_rows * vaccine_rows) AS total")
    report = with_subtotals(joined, INSTITUTION_AXIS, VACCINE_AXIS, total).drop("level")
    return report.orderBy("institution", desc("total"), "vaccine")


def compute_supplier_totals(dose_counts: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Join the fact `count` per vaccines_id to every matching vaccine row and sum it by supplier and name."""
    joined = dose_counts.join(
        vaccines.selectExpr("id AS vaccines_id", "supplier", "name AS vaccine"),
        "vaccines_id",
    )
    report = with_subtotals(
        joined, SUPPLIER_AXIS, VACCINE_AXIS, expr("sum(count) AS total")
    ).drop("level")
    return report.orderBy("supplier", desc("total"))


def published_institution_report(warehouse: Warehouse) -> DataFrame:
    tables = (
        warehouse.read(table.name)
        for table in (IMMUNIZATION, HEALTH_INSTITUTION, VACCINES)
    )
    return compute_institution_totals(*tables)


def published_supplier_report(warehouse: Warehouse) -> DataFrame:
    dose_counts = warehouse.read(IMMUNIZATION.name).groupBy("vaccines_id").count()
    return compute_supplier_totals(dose_counts, warehouse.read(VACCINES.name))


# Reports published by every full refresh, keyed by output table name.
PUBLISHED_REPORTS = {
    "institution_vaccine_report": published_institution_report,
    "supplier_vaccine_report": published_supplier_report,
}


def _get_or_build_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    tables: Sequence[StarTable],
) -> Warehouse:
    """Return the warehouse at `location`. If unset, build a temporary one from the extract, skipping quality checks."""
    warehouse = Warehouse(spark, location)
    if not location:
        records = read_records(spark, data_dir)
        map_concurrently(
            spark,
            lambda table: warehouse.replace(table.name, derive_table(records, table)),
            tables,
        )
    return warehouse


def count_facts_by_current_name(
    records: DataFrame, axes: dict[StarTable, Axis]
) -> DataFrame:
    """Count facts by the current names of two dimensions. Each fact counts once; facts with a null key are excluded."""
    dose_counts = (
        derive_facts(records)
        .groupBy(*(dimension.foreign_key for dimension in axes))
        .count()
    )
    for dimension, axis in axes.items():
        dose_counts = dose_counts.join(
            get_current_labels(records, dimension, **{axis.column: "name"}),
            dimension.foreign_key,
        )
    return with_subtotals(dose_counts, *axes.values(), expr("sum(count) AS total"))


def count_doses_by_sex_and_age(records: DataFrame) -> DataFrame:
    """Count patients and their first, second and other doses by current sex and age band.

    Each patient has a single sex and age here, so pre-aggregating by patient avoids a distinct count.
    """
    valid_records = records.filter(is_valid_id())
    dose_counts = (
        derive_facts(valid_records)
        .withColumn("number", dose_number("vaccines_dose"))
        .groupBy("patient_id")
        .agg(
            expr(f"count_if({IS_FIRST}) AS firsts"),
            expr(f"count_if({IS_SECOND}) AS seconds"),
            expr("count(*) AS doses"),
        )
    )
    patients = get_current_labels(valid_records, PATIENT, gender="gender", age="age")
    return with_subtotals(
        dose_counts.join(patients, "patient_id").withColumn(
            "age_band", age_band(age_of("age"))
        ),
        Axis("gender", "gender"),
        Axis("age_band", "age"),
        expr("sum(firsts) AS first_doses"),
        expr("sum(seconds) AS second_doses"),
        expr("sum(doses - firsts - seconds) AS other_doses"),
        expr("count(*) AS patients"),
    )


@job
def institution_vaccine_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report doses by institution and vaccine name from the stored star tables; duplicate ids inflate the counts.

    If `output_dir` is set, read the tables from that warehouse without modifying it.
    """
    tables = (IMMUNIZATION, HEALTH_INSTITUTION, VACCINES)
    return published_institution_report(
        _get_or_build_warehouse(spark, data_dir, output_dir, tables)
    )


@job
def supplier_vaccine_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report doses by supplier and vaccine name from the stored star tables; duplicate ids inflate the counts.

    If `output_dir` is set, read the tables from that warehouse without modifying it.
    """
    return published_supplier_report(
        _get_or_build_warehouse(spark, data_dir, output_dir, (IMMUNIZATION, VACCINES))
    )


@job
def institution_report_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report doses by current institution and vaccine name, without double counting from duplicate ids."""
    axes = {HEALTH_INSTITUTION: INSTITUTION_AXIS, VACCINES: VACCINE_AXIS}
    return count_facts_by_current_name(read_records(spark, data_dir), axes)


@job
def category_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report doses by priority category and population group, counting each dose once."""
    axes = {CATEGORY: CATEGORY_AXIS, POPULATION_GROUP: GROUP_AXIS}
    return count_facts_by_current_name(read_records(spark, data_dir), axes)


@job
def demographic_dose_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first, second and other doses and distinct patients by sex and age band."""
    return count_doses_by_sex_and_age(read_records(spark, data_dir))
