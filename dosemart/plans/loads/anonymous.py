"""Assign fallback IDs so that doses without a patient ID are retained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id, random_id, surrogate_id
from dosemart.model import IMMUNIZATION
from dosemart.operators.star import project_to_table
from dosemart.sources.tables import read_validated_extract, read_records
from dosemart.storage.warehouse import Warehouse

REPAIRED_IDS = "repaired_patient_ids"


def fill_missing_patient_ids(records: DataFrame) -> DataFrame:
    """Return each record's document and patient IDs, filling missing patient IDs with random ones."""
    is_missing = ~is_valid_id()
    return records.select(
        "document_id",
        col("paciente_id").alias("original_id"),
        when(is_missing, random_id()).otherwise(col("paciente_id")).alias("patient_id"),
        is_missing.alias("repaired"),
    )


def build_facts_with_fallback_ids(records: DataFrame) -> DataFrame:
    """Build facts from all records, filling missing patient IDs with a surrogate derived from the document ID."""
    is_missing = ~is_valid_id()
    patient_id = when(is_missing, surrogate_id("document_id")).otherwise(
        col("paciente_id")
    )
    records_with_ids = records.withColumns(
        {"anonymous": is_missing, "paciente_id": patient_id}
    )
    return project_to_table(
        records_with_ids, IMMUNIZATION, keep=["anonymous"]
    ).distinct()


@job
def patient_id_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill missing patient IDs with random ones and persist them so that all readers see the same IDs."""
    return Warehouse(spark, output_dir).replace(
        REPAIRED_IDS, fill_missing_patient_ids(read_validated_extract(spark, data_dir))
    )


@job
def fact_with_anonymous_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table that includes anonymous doses, using surrogate IDs that are stable across loads."""
    return build_facts_with_fallback_ids(read_records(spark, data_dir))
