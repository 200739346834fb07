"""Staging table loads: all delivered records, projected to the contract columns with defaults applied."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosemart.catalog import job
from dosemart.model import STAGING, extended_contract
from dosemart.operators.star import stage
from dosemart.sources.delimited import parse_data_lines, resolve_file_layouts
from dosemart.sources.tables import read_validated_extract, read_table
from dosemart.storage.warehouse import Warehouse

REJECTED_FILES = "rejected_files"

log = logging.getLogger(__name__)


def validate_files(
    warehouse: Warehouse, lines: DataFrame, contract: Sequence[str] = ()
) -> DataFrame:
    """Return the records, including `file_name`, from files that have every contract column.

    All other files are logged and listed in the `rejected_files` table with their missing columns.
    """
    columns = extended_contract(contract)
    layouts = resolve_file_layouts(lines, columns)
    rejected = warehouse.replace(
        REJECTED_FILES,
        layouts.rows.filter("size(missing_columns) > 0").drop("positions"),
    )
    for file_name, missing_columns in rejected.toLocalIterator():
        log.warning(
            "rejected %s, which lacks %s (see %s)",
            file_name,
            ", ".join(missing_columns),
            REJECTED_FILES,
        )
    return parse_data_lines(lines, layouts, columns)


@job
def staging_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the full extract and return its rows."""
    return Warehouse(spark, output_dir).replace(
        STAGING, stage(read_validated_extract(spark, data_dir))
    )


@job
def state_files_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the per-state files, matching columns by name, and return its rows."""
    warehouse = Warehouse(spark, output_dir)
    records = validate_files(warehouse, read_table(spark, data_dir, "extract_lines"))
    return warehouse.replace(STAGING, stage(records, keep=["file_name"]))
