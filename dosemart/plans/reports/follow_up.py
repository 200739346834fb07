"""Follow-up dose reports: course completion, dose intervals and vaccine switches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    datediff,
    expr,
    lit,
    sort_array,
    struct,
    trunc,
    when,
)

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.parsing import day_of, dose_kind
from dosemart.model import IMMUNIZATION
from dosemart.operators.courses import (
    IS_FIRST,
    IS_SECOND,
    select_dated_doses,
    build_started_courses,
)
from dosemart.operators.joins import LookupTable
from dosemart.operators.quantiles import describe_integers
from dosemart.operators.star import project_to_table
from dosemart.sources.tables import read_records, read_table

RECALL_DAY = date(2021, 12, 1)
RECALL_WAIT_DAYS = 90
BOOSTER_WAIT_DAYS = 150
COMPLETION_DEADLINES = (30, 60, 120)


def compute_dose_intervals_by_vaccine(records: DataFrame) -> DataFrame:
    """Compute the distribution of days between the first and second dose, grouped by first-dose vaccine."""
    completed_courses = build_started_courses(
        select_dated_doses(records), ["vaccines_id"]
    ).filter("wait_days IS NOT NULL")
    return describe_integers(
        completed_courses,
        ["vaccines_id"],
        "wait_days",
        {"median_days": 50, "p90_days": 90},
        expr("min(wait_days) AS min_days"),
        expr("max(wait_days) AS max_days"),
    ).selectExpr(
        "vaccines_id",
        "size AS patients",
        "min_days",
        "median_days",
        "p90_days",
        "max_days",
        "mean AS mean_days",
    )


def find_overdue_patients(
    records: DataFrame, as_of: date, wait_days: int, schedule: DataFrame | None = None
) -> DataFrame:
    """Return patients whose second dose was due before `as_of` and had not been given by that date.

    `schedule` overrides `wait_days` for the vaccines it lists. A null interval means no second dose is due.
    """
    as_of_date = lit(as_of)
    doses = select_dated_doses(records).filter(col("day") <= as_of_date)
    incomplete_courses = build_started_courses(doses, ["vaccines_id"]).filter(
        "second_day IS NULL"
    )
    interval_days = lit(wait_days)
    if schedule is not None:
        interval_lookup = LookupTable(
            schedule.selectExpr(
                "vacina_codigo AS vaccines_id", "intervalo_dias", "true AS is_listed"
            )
        )
        incomplete_courses = interval_lookup.join_to(
            incomplete_courses, ["vaccines_id"], "left", sample_from=doses
        )
        interval_days = when(col("is_listed"), col("intervalo_dias")).otherwise(
            interval_days
        )
    return (
        incomplete_courses.select(
            "patient_id",
            "vaccines_id",
            "first_day",
            date_add("first_day", interval_days).alias("due_day"),
        )
        .withColumn("days_overdue", datediff(as_of_date, "due_day"))
        .filter("days_overdue > 0")
    )


def find_patients_due_for_booster(
    records: DataFrame, as_of: date, wait_days: int
) -> DataFrame:
    """Return patients with a second or single dose at least `wait_days` before `as_of` and no booster since."""
    doses = select_dated_doses(
        records, dose_kind("vacina_descricao_dose").alias("kind")
    )
    return (
        doses.filter(col("day") <= lit(as_of))
        .groupBy("patient_id")
        .agg(
            expr(
                "min(day) FILTER (WHERE kind IN ('second', 'single')) AS completed_day"
            ),
            expr("max(day) FILTER (WHERE kind = 'booster') AS last_booster"),
        )
        .filter("(last_booster > completed_day) IS NOT TRUE")
        .select(
            "patient_id",
            "completed_day",
            date_add("completed_day", wait_days).alias("due_day"),
        )
        .filter(col("due_day") <= lit(as_of))
    )


def compute_completion_by_cohort(records: DataFrame) -> DataFrame:
    """Count the patients in each weekly first-dose cohort and those with a second dose within each deadline."""
    return (
        build_started_courses(select_dated_doses(records))
        .groupBy(trunc("first_day", "week").alias("cohort_week"))
        .agg(
            expr("count(*) AS patients"),
            *(
                expr(f"count_if(wait_days <= {days}) AS within_{days}")
                for days in COMPLETION_DEADLINES
            ),
            expr("count(second_day) AS completed"),
        )
        .selectExpr("*", "completed / patients AS completion_rate")
    )


def count_vaccine_switches(records: DataFrame) -> DataFrame:
    """Count patients by first- and second-dose vaccine, with each pair's share of the first vaccine's total.

    A patient's set of second doses is bounded at one entry per day and vaccine, regardless of record count.
    """
    dose_struct = (
        "struct(day, vaccines_id IS NULL AS is_unknown, vaccines_id AS vaccine)"
    )
    return (
        select_dated_doses(records)
        .filter(f"{IS_FIRST} OR {IS_SECOND}")
        .groupBy("patient_id")
        .agg(
            expr(f"min({dose_struct}) FILTER (WHERE {IS_FIRST}) AS first"),
            expr(f"collect_set({dose_struct}) FILTER (WHERE {IS_SECOND}) AS seconds"),
        )
        .selectExpr(
            "first",
            "array_min(filter(seconds, dose -> dose.day > first.day)) AS second",
        )
        .filter("second IS NOT NULL")
        .groupBy(
            expr("first.vaccine AS first_vaccine"),
            expr("second.vaccine AS second_vaccine"),
        )
        .agg(expr("count(*) AS patients"))
        .withColumn(
            "share",
            col("patients")
            / F.sum("patients").over(Window.partitionBy("first_vaccine")),
        )
    )


def build_vaccination_cards(records: DataFrame) -> DataFrame:
    """Return one row per patient with a sorted array of distinct doses, deduplicating map-side before the shuffle."""
    dose_struct = struct(
        day_of("jab_date").alias("dose_day"),
        "vaccines_id",
        "vaccines_dose",
        "health_institution_id",
    )
    return (
        project_to_table(records.filter(is_valid_id()), IMMUNIZATION)
        .groupBy("patient_id")
        .agg(sort_array(collect_set(dose_struct)).alias("doses"))
        .selectExpr(
            "patient_id",
            "size(doses) AS dose_count",
            "array_max(doses.dose_day) AS last_day",
            "doses",
        )
    )


@job
def dose_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics on the interval between the first and second dose for each vaccine."""
    return compute_dose_intervals_by_vaccine(read_records(spark, data_dir))


@job
def second_dose_overdue(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RECALL_DAY,
    wait_days: int = RECALL_WAIT_DAYS,
) -> DataFrame:
    """Build the recall list of patients who started a course and are overdue for the second dose."""
    return find_overdue_patients(read_records(spark, data_dir), as_of, wait_days)


@job
def second_dose_overdue_by_schedule(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RECALL_DAY,
    wait_days: int = RECALL_WAIT_DAYS,
) -> DataFrame:
    """Build the recall list using each vaccine's recommended interval, excluding single-dose vaccines."""
    schedule = read_table(spark, data_dir, "vaccine_schedule")
    return find_overdue_patients(
        read_records(spark, data_dir), as_of, wait_days, schedule
    )


@job
def booster_due_list(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = RECALL_DAY,
    wait_days: int = BOOSTER_WAIT_DAYS,
) -> DataFrame:
    """List patients who completed their course, are due for a booster and have not yet received one."""
    return find_patients_due_for_booster(
        read_records(spark, data_dir), as_of, wait_days
    )


@job
def cohort_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report second-dose completion rates and timing for each weekly first-dose cohort."""
    return compute_completion_by_cohort(read_records(spark, data_dir))


@job
def vaccine_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transition matrix from first-dose vaccine to second-dose vaccine."""
    return count_vaccine_switches(read_records(spark, data_dir))


@job
def patient_vaccination_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested vaccination card per patient."""
    return build_vaccination_cards(read_records(spark, data_dir))
