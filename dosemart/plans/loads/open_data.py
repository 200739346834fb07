"""Export the analysis table as CSV downloads for the public and the press.

    open_data/downloads/download=<state>/   ';'-separated UTF-8 files, each with a header
    open_data/manifest/                     one row per download, computed from the exported files
    open_data/dictionary.json               column descriptions

Unlike the source extract, the export doubles quotes and allows multiline values, as spreadsheets expect.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, length, lit, nullif

from dosemart.catalog import job
from dosemart.plans.loads.analysis import get_column_descriptions, denormalize_facts
from dosemart.sources.tables import read_validated_extract, build_string_schema
from dosemart.storage.warehouse import Warehouse

OPEN_DATA = "open_data"

_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MANIFEST_SCHEMA = "download string, state string, row_count bigint, institutions bigint, characters bigint"

# The state is free text. Only two-letter uppercase codes are used as is, so directory names are safe on any file system.
_DOWNLOAD_NAME_SQL = r"""
    CASE WHEN coalesce(institution_state, '') = '' THEN 'unknown'
         WHEN institution_state RLIKE '^[A-Z]{2}\\z' THEN institution_state
         ELSE 'other-' || md5(institution_state)
    END"""


def read_downloads(spark: SparkSession, release_dir: str) -> DataFrame:
    """Read the exported rows with their `download` partition column. Empty strings are read as null."""
    schema = build_string_schema([*get_column_descriptions(), "download"])
    return spark.read.csv(
        f"{release_dir}/downloads", schema, multiLine=True, **_CSV_OPTIONS
    )


def _build_manifest(exported_rows: DataFrame) -> DataFrame:
    char_count = length(concat_ws("", *get_column_descriptions()))
    return exported_rows.groupBy("download", expr("institution_state AS state")).agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT health_institution_id) AS institutions"),
        F.sum(char_count).alias("characters"),
    )


def release(warehouse: Warehouse, denormalized_facts: DataFrame) -> DataFrame:
    """Replace the entire `open_data` directory with an export of the analysis table and return its manifest."""
    spark = warehouse.spark

    def write_release(release_dir: str) -> None:
        df = denormalized_facts.select(
            *(
                nullif(column, lit("")).alias(column)
                for column in get_column_descriptions()
            )
        )
        by_state = df.withColumn("download", expr(_DOWNLOAD_NAME_SQL)).hint(
            "rebalance", "download"
        )
        by_state.write.partitionBy("download").csv(
            f"{release_dir}/downloads", quoteAll=True, **_CSV_OPTIONS
        )
        _build_manifest(read_downloads(spark, release_dir)).write.csv(
            f"{release_dir}/manifest", quoteAll=True, **_CSV_OPTIONS
        )
        warehouse.files.write_text(
            f"{release_dir}/dictionary.json",
            json.dumps(get_column_descriptions(), indent=2),
        )

    warehouse.replace_files(OPEN_DATA, write_release)
    return spark.read.csv(
        warehouse.path(f"{OPEN_DATA}/manifest"),
        _MANIFEST_SCHEMA,
        multiLine=True,
        **_CSV_OPTIONS,
    )


@job
def open_data_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the analysis table as one CSV download per state and return the manifest."""
    return release(
        Warehouse(spark, output_dir),
        denormalize_facts(read_validated_extract(spark, data_dir)),
    ).drop("download")
