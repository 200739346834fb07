"""ICU occupancy reports, standalone and joined with vaccination data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    expr,
    lead,
    least,
    trunc,
)

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.model import HEALTH_INSTITUTION, IMMUNIZATION
from dosemart.operators.as_of import join_as_of
from dosemart.operators.star import project_to_table
from dosemart.sources.beds import parse_icu_reports, get_latest_reports
from dosemart.sources.tables import read_records, read_table


def _get_latest_daily_reports(reports: DataFrame) -> DataFrame:
    return get_latest_reports(
        reports.selectExpr("*", "date(notified_at) AS day"), per=["day"]
    )


def compute_daily_occupancy(reports: DataFrame, carry_days: int) -> DataFrame:
    """Compute occupancy per state and day, forward-filling each hospital's latest report for up to `carry_days`."""
    next_report_day = lead("day").over(Window.partitionBy("cnes").orderBy("day"))
    return (
        _get_latest_daily_reports(reports)
        .withColumn(
            "last_day", least(date_add("day", carry_days), date_sub(next_report_day, 1))
        )
        .selectExpr(
            "state",
            "beds",
            "occupied",
            "explode(sequence(unix_date(day), unix_date(last_day))) AS day_no",
        )
        .groupBy("state", date_from_unix_date("day_no").alias("report_day"))
        .agg(
            expr("count(*) AS hospitals"),
            expr("sum(beds) AS beds"),
            expr("sum(occupied) AS occupied"),
        )
        .selectExpr("*", "try_divide(occupied, beds) AS occupancy")
    )


def compute_weekly_doses_and_occupancy(
    records: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute distinct dose documents and occupancy per state and week, using each hospital's last report that week."""
    weekly_doses = (
        records.select(
            expr("estabelecimento_uf AS state"),
            trunc(day_of("vacina_dataaplicacao"), "week").alias("week_start"),
            "document_id",
        )
        .groupBy("state", "week_start")
        .agg(expr("count(DISTINCT document_id) AS documents"))
    )
    weekly_occupancy = (
        get_latest_reports(
            reports.selectExpr("*", "trunc(date(notified_at), 'week') AS week_start"),
            per=["week_start"],
        )
        .groupBy("state", "week_start")
        .agg(
            expr("count(*) AS hospitals"),
            expr("try_divide(sum(occupied), sum(beds)) AS occupancy"),
        )
    )
    return (
        weekly_doses.join(weekly_occupancy, ["state", "week_start"], "full")
        .filter("state IS NOT NULL AND week_start IS NOT NULL")
        .fillna(0, ["documents", "hospitals"])
    )


def join_facts_with_occupancy(records: DataFrame, reports: DataFrame) -> DataFrame:
    """As-of join the facts of reporting hospitals to the latest report before the dose date."""
    join_key = HEALTH_INSTITUTION.foreign_key
    doses = project_to_table(records, IMMUNIZATION).withColumn(
        "day", day_of("jab_date")
    )
    effective_reports = _get_latest_daily_reports(reports).selectExpr(
        f"cnes AS {join_key}",
        "date_add(day, 1) AS day",
        "notified_at",
        "beds",
        "occupied",
    )
    return join_as_of(doses, effective_reports, join_key).drop("day").distinct()


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_icu_reports(read_table(spark, data_dir, "bed_pages"))


@job
def bed_daily_occupancy(
    spark: SparkSession, data_dir: str, *, carry_days: int = 6
) -> DataFrame:
    """Report daily ICU occupancy by state, forward-filling short gaps in each hospital's reports."""
    return compute_daily_occupancy(_read_reports(spark, data_dir), carry_days)


@job
def beds_and_doses_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly vaccinations and ICU occupancy by state."""
    return compute_weekly_doses_and_occupancy(
        read_records(spark, data_dir), _read_reports(spark, data_dir)
    )


@job
def doses_with_bed_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each dose given at a reporting hospital with the last known ICU occupancy before the dose date."""
    return join_facts_with_occupancy(
        read_records(spark, data_dir), _read_reports(spark, data_dir)
    )
