"""Dose reports by location. Each institution's location comes from its current dimension record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    desc,
    expr,
    get,
    grouping_id,
    lag,
    lit,
    rank,
    struct,
    unix_date,
    when,
)

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.model import HEALTH_INSTITUTION, IMMUNIZATION, PLACEHOLDER_ID
from dosemart.operators.joins import LookupTable, null_safe_join
from dosemart.operators.star import get_current_labels, derive_facts, project_to_table
from dosemart.sources.tables import read_records

_INSTITUTION_KEY = HEALTH_INSTITUTION.foreign_key

# Rollup levels, finest first, mapped to the condition that marks a patient's first row in a group at that level.
_FIRST_OCCURRENCE_CONDITIONS = {
    "institution": "true",
    "city": "previous IS DISTINCT FROM struct(state, city)",
    "state": "previous IS NULL OR previous.state IS DISTINCT FROM state",
    "country": "previous IS NULL",
}


def _compute_site_totals(records: DataFrame) -> DataFrame:
    """Return each institution's location, `doses` and the patient count attributed to it at each rollup level.

    Within a city, a state or the country, a patient is attributed only to their first institution.
    This makes distinct patient counts additive and avoids one shuffle per level. The window input has one
    row per patient and institution, so no partition is larger than the report. The placeholder id is never
    counted as a patient, so its rows are also partitioned by institution to avoid skew.
    """
    location_lookup = LookupTable(
        get_current_labels(records, HEALTH_INSTITUTION, state="state", city="city")
    )
    dose_counts = derive_facts(records).groupBy("patient_id", _INSTITUTION_KEY).count()
    is_valid_patient = f"patient_id <> '{PLACEHOLDER_ID}'"
    patient_window = Window.partitionBy(
        "patient_id", expr(f"if({is_valid_patient}, NULL, {_INSTITUTION_KEY})")
    )
    previous_location = lag(struct("state", "city")).over(
        patient_window.orderBy("state", "city")
    )
    return (
        location_lookup.join_to(
            dose_counts,
            [_INSTITUTION_KEY],
            sample_from=project_to_table(records, IMMUNIZATION),
        )
        .withColumn("previous", previous_location)
        .groupBy("state", "city", col(_INSTITUTION_KEY).alias("institution_id"))
        .agg(
            expr("sum(count) AS doses"),
            *(
                expr(f"count_if({is_valid_patient} AND ({condition})) AS for_{level}")
                for level, condition in _FIRST_OCCURRENCE_CONDITIONS.items()
            ),
        )
    )


def count_doses_by_location(records: DataFrame) -> DataFrame:
    """Count doses and distinct patients per institution, city, state and country, with shares of the parent's doses."""
    level_index = bit_count(grouping_id())
    totals = (
        _compute_site_totals(records)
        .rollup("state", "city", "institution_id")
        .agg(
            get(lit(list(_FIRST_OCCURRENCE_CONDITIONS)), level_index).alias("level"),
            F.sum("doses").alias("doses"),
            get(
                array(
                    *(F.sum(f"for_{level}") for level in _FIRST_OCCURRENCE_CONDITIONS)
                ),
                level_index,
            ).alias("patients"),
        )
    )
    parent_window = Window.partitionBy(
        "level",
        expr("if(level = 'state', NULL, state)"),
        expr("if(level = 'city', NULL, city)"),
    )
    share = when(
        col("level") != "country", col("doses") / F.sum("doses").over(parent_window)
    )
    return totals.select(
        "level",
        "state",
        "city",
        "institution_id",
        "doses",
        "patients",
        share.alias("share_of_parent"),
    )


def get_top_institutions(records: DataFrame, places: int) -> DataFrame:
    """Return the institutions ranked in each state's top `places` by dose count; ties share a rank."""
    institution_totals = (
        derive_facts(records)
        .groupBy(_INSTITUTION_KEY)
        .agg(expr("count(*) AS doses"))
        .join(
            get_current_labels(records, HEALTH_INSTITUTION, state="state", name="name"),
            _INSTITUTION_KEY,
        )
    )
    rank_window = Window.partitionBy("state").orderBy(desc("doses"))
    top_institutions = institution_totals.withColumn(
        "place", rank().over(rank_window)
    ).filter(col("place") <= places)
    state_totals = institution_totals.groupBy("state").agg(
        expr("sum(doses) AS state_doses")
    )
    return null_safe_join(top_institutions, state_totals, ["state"]).selectExpr(
        "state",
        "place",
        f"{_INSTITUTION_KEY} AS institution_id",
        "name",
        "doses",
        "doses / state_doses AS state_share",
    )


def compute_daily_dose_trends(records: DataFrame) -> DataFrame:
    """Count doses per state and day, with a moving average over seven calendar days and a running total."""
    daily_window = Window.partitionBy("state").orderBy(unix_date("dose_day"))
    return (
        derive_facts(records)
        .groupBy(_INSTITUTION_KEY, "jab_date")
        .count()
        .join(
            get_current_labels(records, HEALTH_INSTITUTION, state="state"),
            _INSTITUTION_KEY,
        )
        .groupBy("state", day_of("jab_date").alias("dose_day"))
        .agg(expr("sum(count) AS doses"))
        .filter("dose_day IS NOT NULL")
        .withColumns(
            {
                "average_7d": F.sum("doses").over(daily_window.rangeBetween(-6, 0)) / 7,
                "doses_to_date": F.sum("doses").over(daily_window),
            }
        )
    )


@job
def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report doses and distinct patients at the country, state, city and institution levels."""
    return count_doses_by_location(read_records(spark, data_dir))


@job
def top_institutions_per_state(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Report each state's top institutions by dose count, with their shares of the state total."""
    return get_top_institutions(read_records(spark, data_dir), places)


@job
def daily_doses_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily dose counts and trends by state."""
    return compute_daily_dose_trends(read_records(spark, data_dir))
