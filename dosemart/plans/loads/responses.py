"""Incrementally load a backlog of saved search responses, reporting daily statistics and malformed responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from dosemart.functions.rows import any_null
from dosemart.model import CONTRACT_COLUMNS, IMMUNIZATION
from dosemart.operators.increments import (
    find_missing_rows,
    read_affected_partitions,
    prefilter_by_delta_keys,
)
from dosemart.operators.star import facts_by_month, project_to_table
from dosemart.plans.loads.delta import load_delta
from dosemart.sources.delimited import read_numbered_lines
from dosemart.sources.search import parse_pages, build_source_schema
from dosemart.sources.tables import PAGE_SCHEMA
from dosemart.storage.scratch import store
from dosemart.storage.warehouse import Warehouse

BROKEN_RESPONSES = "broken_responses"

_FETCH_DAY_SQL = "try_cast(regexp_extract(file_name, '.*([0-9]{4}-[0-9]{2}-[0-9]{2})') AS date) AS fetch_day"


@dataclass(frozen=True)
class LoadResult:
    """Load summary: rows inserted per table (`added`), daily statistics (`days`) and malformed responses (`broken`)."""

    added: dict[str, int]
    days: DataFrame
    broken: DataFrame


def read_jsonl_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per line, numbered from 1. The fetch date is the last yyyy-MM-dd in the file path."""
    lines = read_numbered_lines(spark, path)
    return lines.selectExpr(
        "file_name",
        "line_no AS response_no",
        _FETCH_DAY_SQL,
        "line_text AS response_body",
    )


def read_whole_file_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file, with the same output schema as `read_jsonl_responses`."""
    files = spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS file_name", "value"
    )
    return files.selectExpr(
        "file_name", "1L AS response_no", _FETCH_DAY_SQL, "value AS response_body"
    )


def read_parquet_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages from Parquet, numbered by page ID, with the same output schema as `read_jsonl_responses`."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    return pages.selectExpr(
        "_metadata.file_path AS file_name",
        "page_id AS response_no",
        "date(fetched_at) AS fetch_day",
        "response_body",
    )


def _get_new_facts_by_day(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Count facts not yet in the warehouse by their earliest fetch date, excluding facts with null columns."""
    incoming = project_to_table(
        records, IMMUNIZATION, keep=["struct(fetch_day) AS arrival"]
    )
    incoming = incoming.filter(~any_null(IMMUNIZATION.columns))
    published = read_affected_partitions(facts_by_month(warehouse), incoming)
    return (
        prefilter_by_delta_keys(
            warehouse, IMMUNIZATION.name, published, IMMUNIZATION.columns, incoming
        )
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy(*IMMUNIZATION.columns)
        .agg(
            expr("min(arrival).fetch_day AS fetch_day"),
            expr("every(arrival IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
        .groupBy("fetch_day")
        .agg(expr("count(*) AS facts_added"))
    )


def load_responses(warehouse: Warehouse, responses: DataFrame) -> LoadResult:
    """Append new rows from the responses to the star tables, parsing each response once.

    Responses that are not valid JSON with a hits array are skipped and recorded in `broken_responses`.
    Loading all days in one batch or one at a time, oldest first, produces the same tables and statistics.
    """
    response_keys = ["file_name", "response_no"]
    parsed = store(
        parse_pages(
            responses,
            build_source_schema(CONTRACT_COLUMNS),
            keep=[*response_keys, "fetch_day"],
        )
    )
    records = parsed.selectExpr("fetch_day", "inline(array_compact(hits._source))")
    initial_fact_count = facts_by_month(warehouse).read().count()
    new_fact_counts = store(_get_new_facts_by_day(warehouse, records))

    reason_expr = "CASE WHEN well_formed THEN 'no_hits' WHEN has_body THEN 'not_json' ELSE 'no_body' END AS reason"
    malformed = parsed.filter("hits IS NULL").selectExpr(*response_keys, reason_expr)
    warehouse.append(
        BROKEN_RESPONSES, find_missing_rows(warehouse, BROKEN_RESPONSES, malformed)
    )
    inserted_counts = load_delta(warehouse, records)

    counts = parsed.selectExpr(
        "fetch_day",
        "1 AS responses",
        "int(hits IS NULL) AS broken",
        "array_size(array_compact(hits._source)) AS record_count",
    ).unionByName(new_fact_counts, allowMissingColumns=True)
    daily_stats = counts.groupBy("fetch_day").agg(
        *(zeroifnull(F.sum(column)).alias(column) for column in counts.columns[1:])
    )
    running_total = F.sum("facts_added").over(Window.orderBy("fetch_day"))
    return LoadResult(
        inserted_counts,
        daily_stats.withColumn("facts_to_date", initial_fact_count + running_total),
        malformed,
    )
