"""Fact table partitioned by month, so that readers scan only the months they need."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    lit,
    pmod,
    regexp_extract,
)

from dosemart.catalog import job
from dosemart.model import IMMUNIZATION, MONTH
from dosemart.operators.frames import cached
from dosemart.operators.increments import stage_new_rows
from dosemart.operators.star import facts_by_month, derive_facts, project_to_table
from dosemart.sources.registry import parse_feed_records
from dosemart.sources.tables import read_validated_extract, read_table
from dosemart.storage.warehouse import Warehouse

MONTHLY_FACTS = "immunization_by_month"
SMALL_FILE_BYTES = 64 * 1024 * 1024

# Target file size as a multiple of the small-file threshold. Leaves headroom for files to shrink when rewritten.
_REWRITTEN_FILE_FACTOR = 2


def publish_by_month(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the month-partitioned table with the facts derived from `records`."""
    facts_by_month(warehouse, MONTHLY_FACTS).replace(derive_facts(records))


def append_monthly_facts(warehouse: Warehouse, records: DataFrame) -> int:
    """Append facts that are not yet published, reading only the affected month partitions."""
    with cached(project_to_table(records, IMMUNIZATION)) as delta:
        return stage_new_rows(facts_by_month(warehouse, MONTHLY_FACTS), delta).commit()


def get_monthly_file_stats(
    warehouse: Warehouse,
    table_name: str = MONTHLY_FACTS,
    small_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Return `files`, `small_files` and `bytes` per month from the file listing, without reading file contents."""
    listing = warehouse.spark.read.load(
        warehouse.path(table_name), "binaryFile", recursiveFileLookup=True
    )
    return listing.groupBy(
        regexp_extract("path", f".*/{MONTH}=([^/]+)/", 1).alias(MONTH)
    ).agg(
        expr("count(*) AS files"),
        count_if(col("length") < small_bytes).alias("small_files"),
        expr("sum(length) AS bytes"),
    )


def compact_monthly_partitions(
    warehouse: Warehouse,
    table_name: str = MONTHLY_FACTS,
    small_bytes: int = SMALL_FILE_BYTES,
) -> list[str]:
    """Compact month partitions until each has at most one small file, and return the compacted months.

    Target file counts are estimated from the existing file sizes. Overhead in tiny files can inflate the
    estimate, in which case another pass runs. Each pass writes fewer files per month than the previous one.
    """
    table, compacted_months, max_files = (
        facts_by_month(warehouse, table_name),
        set(),
        {},
    )
    warehouse.settle(table_name)
    while (
        fragmented := get_monthly_file_stats(warehouse, table_name, small_bytes)
        .filter("small_files > 1")
        .collect()
    ):
        estimated_files = {
            row[MONTH]: row.bytes // (_REWRITTEN_FILE_FACTOR * small_bytes)
            for row in fragmented
        }
        target_files = {
            month: max(min(count, max_files.get(month, count)), 1)
            for month, count in estimated_files.items()
        }
        max_files = {month: count - 1 for month, count in target_files.items()}
        months = list(target_files)
        file_counts = list(target_files.values())
        month_index = array_position(lit(months), col(MONTH)).cast("int") - 1
        partition_offset = lit(list(accumulate(file_counts, initial=0)))[month_index]
        num_files = lit(file_counts)[month_index]
        facts = warehouse.read(table_name).filter(col(MONTH).isin(months))
        repartitioned = facts.repartitionById(
            sum(file_counts), partition_offset + pmod(F.hash(*table.columns), num_files)
        )
        warehouse.publish_partitions(table.draft_as_dealt(repartitioned), MONTH, months)
        compacted_months.update(months)
    return sorted(compacted_months)


@job
def lake_publish_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the facts by month, append new facts from the search feed, and report which partitions grew.

    The extract is read only if the monthly table does not exist yet.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(MONTHLY_FACTS):
        publish_by_month(warehouse, read_validated_extract(spark, data_dir))
    warehouse.settle(MONTHLY_FACTS)
    # This acts as a snapshot: a DataFrame's file listing is fixed at creation, and the append only adds files.
    before = warehouse.read(MONTHLY_FACTS)
    append_monthly_facts(
        warehouse,
        parse_feed_records(
            read_table(spark, data_dir, "vaccination_pages"), IMMUNIZATION.sources
        ),
    )
    after = warehouse.read(MONTHLY_FACTS)
    return (
        before.selectExpr(MONTH, "false AS is_after")
        .unionByName(after.selectExpr(MONTH, "true AS is_after"))
        .groupBy(MONTH)
        .agg(
            expr("count_if(NOT is_after) AS rows_before"),
            expr("count_if(is_after) AS rows_after"),
        )
        .selectExpr("*", "rows_after > rows_before AS refreshed")
    )
