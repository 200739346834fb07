"""Vaccination courses: each patient's earliest first dose, and the earliest second dose on a later day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from dosemart.functions.ids import is_valid_id
from dosemart.functions.parsing import FIRST_DOSE, SECOND_DOSE, day_of, dose_number

IS_FIRST = f"number = '{FIRST_DOSE}'"
IS_SECOND = f"number = '{SECOND_DOSE}'"


def select_dated_doses(records: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select patient_id, day, number, vaccines_id and `extra_columns` where the patient id and date are valid."""
    return (
        records.filter(is_valid_id())
        .select(
            expr("paciente_id AS patient_id"),
            day_of("vacina_dataaplicacao").alias("day"),
            dose_number("vacina_descricao_dose").alias("number"),
            expr("vacina_codigo AS vaccines_id"),
            *extra_columns,
        )
        .filter("day IS NOT NULL")
    )


def build_courses(
    doses: DataFrame, first_dose_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per patient with first_day, second_day, last_day and the given columns of the first dose.

    Ties between first doses on the same day go to the smallest values, nulls last. This is a single
    aggregation, so it also runs on a stream. It collects only each patient's distinct second-dose dates,
    so its state is bounded by the date range regardless of how many records an id has.
    """
    agg_exprs = [
        f"min(day) FILTER (WHERE {IS_FIRST}) AS first_day",
        f"collect_set(day) FILTER (WHERE {IS_SECOND}) AS second_days",
        "max(day) AS last_day",
    ]
    if first_dose_columns:
        tiebreakers = ", ".join(
            f"{column} IS NULL, {column}" for column in first_dose_columns
        )
        agg_exprs.append(
            f"min(struct(day, {tiebreakers})) FILTER (WHERE {IS_FIRST}) AS first_dose"
        )
    return (
        doses.groupBy("patient_id")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            "patient_id",
            "first_day",
            "array_min(filter(second_days, candidate -> candidate > first_day)) AS second_day",
            "last_day",
            *(f"first_dose.{column} AS {column}" for column in first_dose_columns),
        )
    )


def build_started_courses(
    doses: DataFrame, first_dose_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the courses that have a first dose, with `wait_days` until the second dose, if any."""
    return (
        build_courses(doses.filter(f"{IS_FIRST} OR {IS_SECOND}"), first_dose_columns)
        .filter("first_day IS NOT NULL")
        .selectExpr(
            "* EXCEPT (last_day)", "datediff(second_day, first_day) AS wait_days"
        )
    )
