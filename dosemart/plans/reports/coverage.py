"""Immunization coverage: vaccinated patients as a share of the census population."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, trunc

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.parsing import (
    SECOND_DOSE,
    age_band,
    age_of,
    dose_kind,
    dose_number,
)
from dosemart.functions.rows import pack_struct
from dosemart.functions.text import plain_form
from dosemart.model import PATIENT
from dosemart.operators.courses import select_dated_doses
from dosemart.operators.disclosure import pool_small_cells
from dosemart.operators.star import project_to_table, recency_order, stage
from dosemart.operators.versions import earliest_per_key
from dosemart.sources.tables import read_records, read_table

_DOSE_LABEL_COLUMN = "vacina_descricao_dose"


def _rate(numerator: str, denominator: str) -> Column:
    return expr(f"if({denominator} > 0, {numerator} / {denominator}, NULL)")


def _normalize_location(state: str, city: str) -> dict[str, Column]:
    return {
        "state": plain_form(state, spacing=" "),
        "city": plain_form(city, spacing=" "),
    }


def _get_current_patients(
    records: DataFrame, *columns: str, **dose_conditions: Column
) -> DataFrame:
    """Return each patient's latest `columns` values, plus a flag per dose condition that is true if any record matches."""
    return (
        project_to_table(
            records.filter(is_valid_id()),
            PATIENT,
            keep=["data_importacao", _DOSE_LABEL_COLUMN],
        )
        .groupBy("id")
        .agg(
            F.max(pack_struct(recency_order(PATIENT, columns))).alias("newest"),
            *(
                bool_or(condition).alias(name)
                for name, condition in dose_conditions.items()
            ),
        )
        .select("newest.*", *dose_conditions)
    )


def _select_age_band_populations(age_bands: DataFrame) -> DataFrame:
    return age_bands.selectExpr(
        "uf AS state", "idade_inicial AS age_band", "populacao AS population"
    )


def compute_coverage_by_city(records: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute counts and rates of current residents with any dose and with a second dose per census city.

    Name matching ignores case, accents and whitespace. Names are normalized after aggregation, so
    normalization runs once per spelling rather than once per patient.
    """
    resident_counts = (
        _get_current_patients(
            records,
            "state",
            "city",
            has_second=dose_number(_DOSE_LABEL_COLUMN) == SECOND_DOSE,
        )
        .groupBy("state", "city")
        .agg(
            expr("count(*) AS vaccinated"), expr("count_if(has_second) AS with_second")
        )
        .withColumns(_normalize_location("state", "city"))
        .groupBy("state", "city")
        .agg(
            expr("sum(vaccinated) AS vaccinated"),
            expr("sum(with_second) AS with_second"),
        )
    )
    return (
        cities.withColumns(_normalize_location("uf", "municipio"))
        .join(resident_counts, ["state", "city"], "left")
        .fillna(0, ["vaccinated", "with_second"])
        .select(
            *cities.columns,
            "vaccinated",
            "with_second",
            _rate("vaccinated", "populacao").alias("vaccinated_rate"),
            _rate("with_second", "populacao").alias("second_rate"),
        )
    )


def compute_coverage_by_age(records: DataFrame, age_bands: DataFrame) -> DataFrame:
    """Compute new patients, cumulative patients and coverage per state of residence, age band and month."""
    doses = select_dated_doses(
        stage(records),
        age_of("paciente_idade").alias("age"),
        expr("paciente_endereco_uf AS state"),
    )
    cumulative_window = Window.partitionBy("state", "age_band").orderBy("month_start")
    return (
        earliest_per_key(
            doses.filter("age IS NOT NULL"), ["patient_id"], ["day", "age", "state"]
        )
        .groupBy(
            "state",
            age_band(col("age")).alias("age_band"),
            trunc("day", "month").alias("month_start"),
        )
        .agg(expr("count(*) AS new_patients"))
        .withColumn("patients_to_date", F.sum("new_patients").over(cumulative_window))
        .join(_select_age_band_populations(age_bands), ["state", "age_band"], "left")
        .withColumn("coverage", _rate("patients_to_date", "population"))
    )


def compute_protection_by_age(records: DataFrame, age_bands: DataFrame) -> DataFrame:
    """Count patients with any dose, a completed course and a booster by current state of residence and age band."""
    kind = dose_kind(_DOSE_LABEL_COLUMN)
    return (
        _get_current_patients(
            records,
            "state",
            "age",
            completed=kind.isin("second", "single"),
            boosted=kind == "booster",
        )
        .groupBy("state", age_band(age_of("age")).alias("age_band"))
        .agg(
            expr("count(*) AS vaccinated"),
            expr("count_if(completed) AS completed"),
            expr("count_if(boosted) AS boosted"),
        )
        .join(_select_age_band_populations(age_bands), ["state", "age_band"], "left")
        .withColumns(
            {
                f"{metric}_rate": _rate(metric, "population")
                for metric in ("completed", "boosted")
            }
        )
    )


def compute_k_anonymous_counts(records: DataFrame, smallest_cell: int) -> DataFrame:
    """Count patients by current residence, age band and sex, with a minimum cell size of `smallest_cell`."""
    cell_counts = (
        _get_current_patients(records, "state", "city", "age", "gender")
        .groupBy("state", "city", age_band(age_of("age")).alias("age_band"), "gender")
        .agg(expr("count(*) AS patients"))
    )
    return pool_small_cells(
        cell_counts, ["state", "city", "age_band", "gender"], "patients", smallest_cell
    )


@job
def city_coverage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each city's residents with any dose and with a second dose."""
    return compute_coverage_by_city(
        read_records(spark, data_dir), read_table(spark, data_dir, "city_population")
    )


@job
def age_coverage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative immunization coverage by state, age band and month."""
    return compute_coverage_by_age(
        read_records(spark, data_dir), read_table(spark, data_dir, "age_population")
    )


@job
def full_immunization_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report course completion rates (including single doses) and booster rates by state and age band."""
    return compute_protection_by_age(
        read_records(spark, data_dir), read_table(spark, data_dir, "age_population")
    )


@job
def public_patient_counts(
    spark: SparkSession, data_dir: str, *, smallest_cell: int = 5
) -> DataFrame:
    """Report vaccinated patient counts for public release, at the finest granularity that preserves k-anonymity."""
    return compute_k_anonymous_counts(read_records(spark, data_dir), smallest_cell)
