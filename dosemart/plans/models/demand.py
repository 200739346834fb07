"""Daily dose demand forecast using exponential smoothing with weekly seasonality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    lit,
    try_divide,
)

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.sources.tables import read_records
from dosemart.storage.scratch import store

FORECAST_START = date(2021, 9, 1)

# Weight of the latest week in a state's smoothed level. The weight halves with each earlier week.
_SMOOTHING = 0.5
# Weekly dose count at which state and national seasonality are weighted equally.
_SEASONALITY_PRIOR = 1000


def count_daily_documents(records: DataFrame) -> DataFrame:
    """Count distinct documents per state and dose date."""
    return (
        records.groupBy(
            expr("estabelecimento_uf AS state"),
            day_of("vacina_dataaplicacao").alias("day"),
        )
        .agg(expr("count(DISTINCT document_id) AS documents"))
        .filter("state IS NOT NULL AND day IS NOT NULL")
    )


def _forecast_by_weekday(history: DataFrame) -> DataFrame:
    """Forecast demand per state and `weekday` from document counts by state and negative day `offset`.

    The smoothed weekly level is distributed across the weekdays. Weekday shares are noisy for small states,
    so they are shrunk towards the national shares. Decimals keep the sums independent of row order.
    """
    weight = f"CAST({_SMOOTHING} * pow({1 - _SMOOTHING}, (-1 - offset) DIV 7) AS decimal(13, 12))"
    smoothed = (
        history.selectExpr("*", "explode(sequence(0, 6)) AS weekday")
        .groupBy("state", "weekday")
        .agg(
            expr(f"sum(if(pmod(offset, 7) = weekday, documents, 0) * {weight}) AS own")
        )
        .withColumn("national", F.sum("own").over(Window.partitionBy("weekday")))
    )
    state_window = Window.partitionBy("state")
    level = F.sum("own").over(state_window).cast("double")
    national_share = try_divide(
        col("national").cast("double"), F.sum("national").over(state_window)
    )
    share = (col("own") + _SEASONALITY_PRIOR * coalesce(national_share, lit(0.0))) / (
        level + _SEASONALITY_PRIOR
    )
    return smoothed.select("state", "weekday", (level * share).alias("forecast"))


def forecast_demand(records: DataFrame, start: date, days: int) -> DataFrame:
    """Return `forecast` and `actual` counts per state and day from `start`, forecasting from earlier days only."""
    offset = datediff("day", lit(start)).alias("offset")
    daily_counts = store(count_daily_documents(records)).select(
        "state", offset, "documents"
    )
    return (
        _forecast_by_weekday(daily_counts.filter("offset < 0"))
        .filter(col("weekday") < days)
        .selectExpr(
            "state", "forecast", f"explode(sequence(weekday, {days - 1}, 7)) AS offset"
        )
        .join(daily_counts.filter("offset >= 0"), ["state", "offset"], "left")
        .select(
            "state",
            date_add(lit(start), col("offset")).alias("forecast_day"),
            expr("coalesce(documents, 0) AS actual"),
            "forecast",
        )
    )


@job
def dose_demand_forecast(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START, days: int = 14
) -> DataFrame:
    """Forecast each state's daily vaccinations over a two-week horizon for supply planning."""
    return forecast_demand(read_records(spark, data_dir), start, days)
