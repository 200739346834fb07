"""Data quality checks for the per-state extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, when

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.model import CONTRACT_COLUMNS
from dosemart.operators.joins import (
    find_hot_keys,
    null_safe_join,
    bloom_semi_join,
    salted_join,
)
from dosemart.operators.star import stage
from dosemart.sources.delimited import (
    parse_data_lines,
    field_count,
    resolve_file_layouts,
    parse_headers,
    is_blank,
)
from dosemart.sources.tables import read_records, read_table
from dosemart.storage.scratch import store


def audit_files(lines: DataFrame, contract: DataFrame) -> DataFrame:
    """Compare each file's header with the contract's `field_name` values and count its lines by type.

    Lines are aggregated by field count before the join to the headers, to avoid shuffling individual lines.
    """
    line = col("line_text")
    line_type = (
        when(col("line_no") == 1, "header")
        .when(is_blank(line), "blank")
        .otherwise("data")
    )
    width_counts = lines.groupBy(
        "file_name", line_type.alias("kind"), field_count(line).alias("width")
    ).count()
    count_conditions = {
        "data_lines": "kind = 'data'",
        "blank_lines": "kind = 'blank'",
        "short_lines": "kind = 'data' AND width < size(names)",
        "long_lines": "kind = 'data' AND width > size(names)",
    }
    return (
        width_counts.join(parse_headers(lines), "file_name", "left")
        .withColumn("names", coalesce("names", array()))
        .groupBy("file_name", "names")
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("required", contract.agg(collect_set("field_name")).scalar())
        .selectExpr(
            "file_name",
            "size(array_except(required, names)) = 0 AS accepted",
            "sort_array(array_except(required, names)) AS missing_columns",
            "sort_array(array_except(names, required)) AS extra_columns",
            *count_conditions,
        )
    )


def compare_with_extract(file_records: DataFrame, records: DataFrame) -> DataFrame:
    """Count the rows per file that match the extract exactly, match on patient id only, or have no match.

    The extract is Bloom-filtered and deduplicated, so only distinct candidate matches are shuffled.
    """
    file_rows = store(stage(file_records, keep=["file_name"]))
    extract_rows = bloom_semi_join(
        stage(records), CONTRACT_COLUMNS, file_rows
    ).distinct()
    hot_keys = find_hot_keys(file_rows, CONTRACT_COLUMNS)
    match_counts = store(
        salted_join(
            file_rows,
            extract_rows.selectExpr("*", "true AS found"),
            CONTRACT_COLUMNS,
            hot_keys,
            "left",
        )
        .groupBy(
            "file_name", "found", expr("if(found, NULL, paciente_id) AS paciente_id")
        )
        .count()
    )
    patients = bloom_semi_join(
        records.filter(is_valid_id()).select("paciente_id"),
        ["paciente_id"],
        match_counts,
    )
    return (
        null_safe_join(
            match_counts,
            patients.distinct().selectExpr("*", "true AS known"),
            ["paciente_id"],
            "left",
        )
        .groupBy("file_name")
        .agg(
            expr("sum(count) AS staged_rows"),
            expr("sum(if(found, count, 0)) AS found_rows"),
            expr("sum(if(known, count, 0)) AS known_patient_rows"),
        )
        .selectExpr(
            "*", "staged_rows - found_rows - known_patient_rows AS unknown_rows"
        )
    )


@job
def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against the column contract, and count its blank, short and long lines."""
    return audit_files(
        read_table(spark, data_dir, "extract_lines"),
        read_table(spark, data_dir, "column_contract"),
    )


@job
def state_files_against_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the full extract contains every record from the accepted per-state files."""
    lines = read_table(spark, data_dir, "extract_lines")
    file_records = parse_data_lines(
        lines, resolve_file_layouts(lines, CONTRACT_COLUMNS), CONTRACT_COLUMNS
    )
    return compare_with_extract(file_records, read_records(spark, data_dir))
