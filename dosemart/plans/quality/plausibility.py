"""Plausibility checks for records that are well-formed but logically inconsistent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from dosemart.catalog import job
from dosemart.functions.parsing import age_of, day_of, years_between
from dosemart.functions.rows import matching_condition_names
from dosemart.operators.courses import IS_FIRST, IS_SECOND, select_dated_doses
from dosemart.sources.tables import read_records

_ANOMALY_RULES = {
    "second_without_first": "second_days > 0 AND first_days = 0",
    "second_not_after_first": "earliest_second <= earliest_first",
    "first_repeated": "first_days > 1",
    "second_repeated": "second_days > 1",
    "two_sites_one_day": "two_sites",
}


def find_course_anomalies(records: DataFrame) -> DataFrame:
    """Return one row per patient and anomaly, with the patient's number of distinct dose dates."""
    patient_days = (
        select_dated_doses(records, expr("estabelecimento_valor AS site"))
        .groupBy("patient_id", "day")
        .agg(
            expr(f"any({IS_FIRST}) AS has_first"),
            expr(f"any({IS_SECOND}) AS has_second"),
            expr("min(site) <> max(site) AS two_sites"),
        )
    )
    patients = patient_days.groupBy("patient_id").agg(
        expr("count(*) AS dose_days"),
        expr("count_if(has_first) AS first_days"),
        expr("count_if(has_second) AS second_days"),
        expr("min(day) FILTER (WHERE has_first) AS earliest_first"),
        expr("min(day) FILTER (WHERE has_second) AS earliest_second"),
        expr("any(two_sites) AS two_sites"),
    )
    return patients.select(
        "patient_id",
        explode(matching_condition_names(_ANOMALY_RULES)).alias("anomaly"),
        "dose_days",
    )


def check_age_consistency(records: DataFrame) -> DataFrame:
    """Count records per source system by the gap between the stated age and the age derived from the dates."""
    return (
        records.select(
            expr("sistema_origem AS source_system"),
            age_of("paciente_idade").alias("stated"),
            day_of("paciente_datanascimento").alias("born"),
            day_of("vacina_dataaplicacao").alias("dosed"),
        )
        .withColumn("gap", F.abs(years_between("born", "dosed") - col("stated")))
        .groupBy("source_system")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(gap IS NULL) AS unreadable"),
            expr("count_if(gap = 0) AS matching"),
            expr("count_if(gap = 1) AS off_by_one"),
            expr("count_if(gap > 1) AS off_by_more"),
        )
    )


@job
def dose_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with missing, repeated or out-of-order doses, or doses at multiple sites on the same day."""
    return find_course_anomalies(read_records(spark, data_dir))


@job
def age_birthdate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each source system reports an age that is inconsistent with the birth date."""
    return check_age_consistency(read_records(spark, data_dir))
