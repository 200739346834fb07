"""Operational reports on institution activity gaps, reporting lag and vaccine lot usage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, lead

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.operators.quantiles import describe_integers
from dosemart.operators.versions import latest_per_key
from dosemart.sources.tables import read_records


def compute_lag_by_source_system(records: DataFrame) -> DataFrame:
    """Summarize the days between a dose and its document's first import, by state and source system."""
    group_keys = ["state", "source_system"]
    document_lags = (
        records.groupBy(
            expr("estabelecimento_uf AS state"),
            expr("sistema_origem AS source_system"),
            "document_id",
        )
        .agg(
            F.min(
                datediff(day_of("data_importacao"), day_of("vacina_dataaplicacao"))
            ).alias("lag")
        )
        .filter("lag IS NOT NULL")
    )
    return describe_integers(
        document_lags,
        group_keys,
        "lag",
        {"median_days": 50, "p95_days": 95},
        expr("sum(if(lag > 30, frequency, 0)) AS over_30_days"),
    ).selectExpr(
        *group_keys,
        "size AS documents",
        "over_30_days",
        "median_days",
        "p95_days",
        "mean AS mean_days"
    )


def find_activity_gaps(records: DataFrame, min_idle_days: int) -> DataFrame:
    """Find the gaps between each institution's active days, with the length of the preceding streak.

    Records are deduplicated to one row per institution and day before the window functions run.
    """
    institution_window = Window.partitionBy("institution_id").orderBy("day")
    continues_streak = datediff("day", lag("day").over(institution_window)).eqNullSafe(
        1
    )
    return (
        records.select(
            expr("estabelecimento_valor AS institution_id"),
            day_of("vacina_dataaplicacao").alias("day"),
        )
        .filter("institution_id IS NOT NULL AND day IS NOT NULL")
        .distinct()
        .withColumns(
            {
                "continues_streak": continues_streak,
                "next_day": lead("day").over(institution_window),
            }
        )
        .withColumn(
            "streak_start",
            F.max(expr("if(continues_streak, NULL, day)")).over(institution_window),
        )
        .selectExpr(
            "institution_id",
            "date_add(day, 1) AS pause_start",
            "date_sub(next_day, 1) AS pause_end",
            "datediff(next_day, day) - 1 AS idle_days",
            "datediff(day, streak_start) + 1 AS streak_before",
        )
        .filter(col("idle_days") >= min_idle_days)
    )


def summarize_lot_usage(records: DataFrame) -> DataFrame:
    """Return document, institution and state counts and the usage date range for each vaccine and lot.

    Only the latest import of each document is used, so lot numbers that were later corrected are excluded.
    Lot numbers are trimmed and uppercased, and blank ones become null.
    """
    versions = records.select(
        "document_id",
        "data_importacao",
        expr("vacina_codigo AS vaccines_id"),
        expr("nullif(upper(trim(vacina_lote)), '') AS lot"),
        expr("estabelecimento_valor AS site"),
        expr("estabelecimento_uf AS state"),
        day_of("vacina_dataaplicacao").alias("day"),
    )
    return (
        latest_per_key(versions, ["document_id"], versions.columns[1:])
        .groupBy("vaccines_id", "lot", "site", "state")
        .agg(
            expr("count(*) AS documents"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
        )
        .groupBy("vaccines_id", "lot")
        .agg(
            expr("sum(documents) AS documents"),
            expr("count(DISTINCT site) AS institutions"),
            expr("count(DISTINCT state) AS states"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
        )
    )


@job
def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long doses take to reach the registry, by state and source system."""
    return compute_lag_by_source_system(read_records(spark, data_dir))


@job
def institution_pauses(
    spark: SparkSession, data_dir: str, *, min_idle_days: int = 7
) -> DataFrame:
    """Report periods in which an active institution administered no doses, by default a week or longer."""
    return find_activity_gaps(read_records(spark, data_dir), min_idle_days)


@job
def vaccine_lot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how widely and for how long each lot was used, to help scope a recall."""
    return summarize_lot_usage(read_records(spark, data_dir))
