"""Nowcast of final dose counts for recent days whose reports are still arriving.

Uses the Cape Cod method from claims reserving. Each state's reporting delay distribution and weekday
seasonality are estimated from fully reported days. Recent reports then give the state's current level,
and each day's estimate is its reported count plus the unreported share of its expected count.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, expr, lit

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.sources.tables import read_records

NOWCAST_DAY = date(2021, 9, 1)

# A dose date is considered fully reported once it is at least this many days old.
_SETTLED_AFTER_DAYS = 35


def _build_reporting_triangle(records: DataFrame, today: date, days: int) -> DataFrame:
    """Count documents by state, dose date `age` and `lag` to first import, flagging those known before `today`.

    Fully reported dates are pooled by weekday and lags are capped at the horizon, which limits each state
    to a few hundred rows.
    """
    cutoff = max(_SETTLED_AFTER_DAYS, days + 1)
    documents = records.groupBy(
        expr("estabelecimento_uf AS state"),
        datediff(lit(today), day_of("vacina_dataaplicacao")).alias("age"),
        "document_id",
    ).agg(F.max(datediff(lit(today), day_of("data_importacao"))).alias("known_for"))
    return (
        documents.filter("state IS NOT NULL")
        .selectExpr(
            "state",
            "(known_for > 0) IS TRUE AS is_known",
            f"(known_for > 0 AND age >= {cutoff}) IS TRUE AS is_settled",
            f"CASE WHEN age >= {cutoff} THEN {cutoff} + pmod(age - {cutoff}, 7) WHEN age > 0 THEN age END AS age",
            f"least(greatest(age - known_for, 0), {days}) AS lag",
        )
        .groupBy("state", "is_known", "is_settled", "age", "lag")
        .count()
    )


def nowcast(records: DataFrame, today: date, days: int) -> DataFrame:
    """Return `reported`, `estimate` and `final_count` per state for each of the `days` days before `today`.

    The estimate uses only records imported before `today`.
    """
    sum_conditions = {
        "reported": "is_known AND age = days_ago",
        "final_count": "age = days_ago",
        "settled": "is_settled",
        "settled_as_fast": "is_settled AND lag < days_ago",
        "settled_on_weekday": "is_settled AND pmod(age - days_ago, 7) = 0",
    }
    recent_days = (
        _build_reporting_triangle(records, today, days)
        .selectExpr("*", f"explode(sequence(1, {days})) AS days_ago")
        .groupBy("state", "days_ago")
        .agg(
            expr("any(is_known) AS state_is_known"),
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in sum_conditions.items()
            ),
        )
        .filter("state_is_known")
        .selectExpr(
            "*",
            "(settled_as_fast + 1) / (settled + 1) AS arrived_share",
            "settled_on_weekday + 1 AS busyness",
        )
    )
    # Sum in a fixed order so that floating-point results are identical across runs.
    state_window = (
        Window.partitionBy("state").orderBy("days_ago").rowsBetween(-days, days)
    )
    level = F.sum("reported").over(state_window) / F.sum(
        expr("busyness * arrived_share")
    ).over(state_window)
    return recent_days.select(
        "state",
        date_sub(lit(today), col("days_ago")).alias("dose_day"),
        "reported",
        "final_count",
        (col("reported") + level * expr("busyness * (1 - arrived_share)")).alias(
            "estimate"
        ),
    )


@job
def late_report_nowcast(
    spark: SparkSession, data_dir: str, *, today: date = NOWCAST_DAY, days: int = 14
) -> DataFrame:
    """Estimate final dose counts for the last two weeks, so that reporting lag is not mistaken for a decline."""
    return nowcast(read_records(spark, data_dir), today, days)
