"""Jobs that build, validate and publish a single star schema table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from dosemart.catalog import job
from dosemart.model import (
    CATEGORY,
    HEALTH_INSTITUTION,
    IMMUNIZATION,
    PATIENT,
    POPULATION_GROUP,
    VACCINES,
    StarTable,
)
from dosemart.operators.gates import GateError, check_gates
from dosemart.operators.star import derive_table, derive_sorted_table
from dosemart.sources.tables import read_validated_extract
from dosemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_table(
    warehouse: Warehouse, records: DataFrame, table: StarTable
) -> DataFrame:
    """Overwrite a table with its sorted rows and read it back. Raise before writing if the quality gate fails."""
    (gate_result,) = check_gates(records, [table])
    if not gate_result.passed:
        raise GateError(gate_result)
    return warehouse.replace(table.name, derive_sorted_table(records, table))


def _refresh_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: StarTable
) -> DataFrame:
    """Publish a table if it passes its quality gate. Return its rows either way so that failures can be debugged."""
    records = read_validated_extract(spark, data_dir)
    try:
        return publish_table(Warehouse(spark, output_dir), records, table)
    except GateError as error:
        log.error("%s; the published table stays as it was", error)
        return derive_table(records, table)


@job
def vaccines_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the vaccine dimension, with one row per spelling of name and supplier."""
    return _refresh_table(spark, data_dir, output_dir, VACCINES)


@job
def health_institution_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the institution dimension, with one row per combination of code and attributes."""
    return _refresh_table(spark, data_dir, output_dir, HEALTH_INSTITUTION)


@job
def category_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the priority category dimension."""
    return _refresh_table(spark, data_dir, output_dir, CATEGORY)


@job
def population_group_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the population group dimension."""
    return _refresh_table(spark, data_dir, output_dir, POPULATION_GROUP)


@job
def patient_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the patient dimension. Patients whose age or address changed have multiple rows."""
    return _refresh_table(spark, data_dir, output_dir, PATIENT)


@job
def immunization_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, validate and publish the immunization fact table, deduplicated to one row per administered dose."""
    return _refresh_table(spark, data_dir, output_dir, IMMUNIZATION)
