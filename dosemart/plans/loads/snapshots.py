"""Weekly point-in-time snapshots of the registry, stored as one SCD Type 2 history instead of weekly copies.

A run takes place on the Monday after any data arrives, and includes everything that arrived before that day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lead,
    next_day,
    row_number,
)

from dosemart.catalog import job
from dosemart.functions.parsing import day_of, parse_month
from dosemart.functions.rows import pack_struct
from dosemart.plans.loads.corrections import (
    DOCUMENT_ORDER,
    records_to_document_versions,
    pages_to_document_versions,
    standing,
)
from dosemart.sources.tables import read_records, read_table
from dosemart.storage.warehouse import Warehouse

DOCUMENT_HISTORY = "document_history"
WEEKLY_RUNS = "weekly_runs"


def _next_run_date(arrival_date: Column) -> Column:
    return next_day(arrival_date, "Monday").alias("run_day")


def publish_history(warehouse: Warehouse, records: DataFrame, pages: DataFrame) -> None:
    """Publish the numbered weekly runs and the document history, with a validity interval for each version.

    A version is current from `valid_from` (inclusive) to `valid_to` (exclusive, null for the latest version).
    Records without an import date are assigned to the first run. Both windows hold at most one row per week
    in each partition, so they stay small.
    """
    record_run = _next_run_date(day_of("data_importacao"))
    page_run = _next_run_date(col("fetched_at").cast("date"))
    run_dates = (
        records.select(record_run).union(pages.select(page_run)).dropna().distinct()
    )
    runs = warehouse.replace(
        WEEKLY_RUNS,
        run_dates.withColumn("run_no", row_number().over(Window.orderBy("run_day"))),
    )

    extract_versions = records_to_document_versions(records).select("*", record_run)
    feed_versions = (
        pages_to_document_versions(pages, keep=["fetched_at"])
        .select("*", page_run)
        .drop("fetched_at")
    )
    first_run = runs.select(F.min("run_day")).scalar()
    document_window = Window.partitionBy("document_id").orderBy("valid_from")
    history = (
        extract_versions.unionByName(feed_versions)
        .withColumn("valid_from", coalesce("run_day", first_run))
        .groupBy("document_id", "valid_from")
        .agg(F.max(pack_struct(DOCUMENT_ORDER)).alias("version"))
        .withColumn(
            "earlier",
            F.max("version").over(
                document_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("valid_from IS NOT NULL AND (earlier IS NULL OR version > earlier)")
        .select(
            "document_id",
            "valid_from",
            lead("valid_from").over(document_window).alias("valid_to"),
            "version.*",
        )
    )
    warehouse.replace(DOCUMENT_HISTORY, history.sortWithinPartitions("valid_from"))


def snapshot(warehouse: Warehouse, as_of_date: date) -> DataFrame:
    """Return the current records as of the last run on or before the date, using a filtered scan of the history."""
    is_valid = (col("valid_from") <= as_of_date) & (
        col("valid_to").isNull() | (col("valid_to") > as_of_date)
    )
    return standing(warehouse.read(DOCUMENT_HISTORY).filter(is_valid))


def count_monthly_revisions(warehouse: Warehouse) -> DataFrame:
    """Count total `documents`, additions (`entered`) and removals (`departed`) per run, vaccine and dose month."""
    group_keys = ["vaccines_id", "dose_month"]
    runs = broadcast(warehouse.read(WEEKLY_RUNS))
    changes = (
        warehouse.read(DOCUMENT_HISTORY)
        .filter("NOT withdrawn")
        .withColumns(
            {
                "vaccines_id": col("vacina_codigo"),
                "dose_month": parse_month("vacina_dataaplicacao"),
            }
        )
        .selectExpr(
            "document_id",
            *group_keys,
            "stack(2, valid_from, 1, valid_to, -1) AS (run_day, change)",
        )
        .filter("run_day IS NOT NULL")
        .groupBy("document_id", *group_keys, "run_day")
        .agg(expr("sum(change) AS change"))
        .groupBy(*group_keys, "run_day")
        .agg(
            expr("count_if(change > 0) AS entered"),
            expr("count_if(change < 0) AS departed"),
        )
    )
    group_window = Window.partitionBy(*group_keys).orderBy("run_no")
    return (
        changes.join(runs, "run_day")
        .withColumn(
            "documents", F.sum(col("entered") - col("departed")).over(group_window)
        )
        .withColumn(
            "next_move", lead("run_no", default=runs.count() + 1).over(group_window)
        )
        .selectExpr(
            "* EXCEPT (run_day, run_no)",
            "posexplode(sequence(run_no, next_move - 1)) AS (since, run_no)",
        )
        .join(runs, "run_no")
        .withColumns(
            {
                column: expr(f"if(since = 0, {column}, 0)")
                for column in ("entered", "departed")
            }
        )
        .filter("documents > 0 OR departed > 0")
        .select("run_day", *group_keys, "documents", "entered", "departed")
    )


@job
def weekly_snapshot_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the registry's weekly snapshots and report how the monthly counts were revised."""
    warehouse = Warehouse(spark, output_dir)
    publish_history(
        warehouse,
        read_records(spark, data_dir),
        read_table(spark, data_dir, "vaccination_pages"),
    )
    return count_monthly_revisions(warehouse)
