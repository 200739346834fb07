"""Reports built from mergeable sketches and histograms, for when shuffling every patient is too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.parsing import age_of, day_of
from dosemart.operators.quantiles import describe_integers
from dosemart.operators.star import stage
from dosemart.operators.subtotals import Axis, with_subtotals
from dosemart.sources.tables import read_records
from dosemart.storage.warehouse import Warehouse

WEEKLY_SKETCHES = "weekly_patient_sketches"

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def _patient_sketch() -> Column:
    return hll_sketch_agg(xxhash64("paciente_id"), _SKETCH_BITS).alias("sketch")


def estimate_distinct_patients(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct patients by state and vaccine. Subtotals merge the per-group sketches."""
    sketches = (
        records.filter(is_valid_id())
        .groupBy(
            expr("estabelecimento_uf AS state"), expr("vacina_codigo AS vaccines_id")
        )
        .agg(expr("count(*) AS records"), _patient_sketch())
    )
    return with_subtotals(
        sketches,
        Axis("state", "state"),
        Axis("vaccines_id", "vaccine"),
        expr("sum(records) AS record_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS patients_estimate"),
    )


def merge_weekly_sketches(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge patient ids into the stored sketch for each state and week, and return all sketches.

    Adding a patient to a sketch is idempotent, so loads can safely overlap or be rerun.
    """
    sketches = (
        records.filter(is_valid_id())
        .groupBy(
            expr("estabelecimento_uf AS state"),
            trunc(day_of("vacina_dataaplicacao"), "week").alias("week_start"),
        )
        .agg(_patient_sketch())
        .filter("week_start IS NOT NULL")
    )
    if warehouse.exists(WEEKLY_SKETCHES):
        combined = warehouse.read(WEEKLY_SKETCHES).unionByName(sketches)
        sketches = combined.groupBy("state", "week_start").agg(
            hll_union_agg("sketch").alias("sketch")
        )
    return warehouse.replace(WEEKLY_SKETCHES, sketches)


def estimate_cumulative_patients(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct patients per state using only the weekly sketches."""
    cumulative_window = Window.partitionBy("state").orderBy("week_start")
    return sketches.select(
        "state",
        "week_start",
        hll_sketch_estimate("sketch").alias("week_estimate"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "to_date_estimate"
        ),
    )


def compute_age_quantiles(records: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th age percentiles per month and category.

    Ages have at most three digits, so a histogram is as compact as a quantile sketch and gives exact results.
    """
    ages = (
        stage(records)
        .select(
            trunc(day_of("vacina_dataaplicacao"), "month").alias("month_start"),
            expr("vacina_categoria_codigo AS category_id"),
            age_of("paciente_idade").alias("age"),
        )
        .filter("month_start IS NOT NULL AND age IS NOT NULL")
    )
    group_columns = ["month_start", "category_id"]
    percentiles = {"age_p10": 10, "age_p50": 50, "age_p90": 90}
    return describe_integers(ages, group_columns, "age", percentiles).selectExpr(
        *group_columns, "size AS record_count", *percentiles
    )


@job
def approx_patients_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients by state and vaccine, with all subtotals."""
    return estimate_distinct_patients(read_records(spark, data_dir))


@job
def approx_running_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct patients from stored sketches, without rescanning historical data."""
    return estimate_cumulative_patients(
        merge_weekly_sketches(
            Warehouse(spark, output_dir), read_records(spark, data_dir)
        )
    )


@job
def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age quantiles by month and priority category to track the rollout from older to younger patients."""
    return compute_age_quantiles(read_records(spark, data_dir))
