"""Audit landed search responses for malformed or incomplete pages and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dosemart.catalog import job
from dosemart.sources.search import (
    parse_pages,
    build_source_schema,
    explode_source_fields,
)
from dosemart.sources.tables import read_both_feeds

_OUTCOME = """
    CASE WHEN NOT has_body THEN 'no_body'
         WHEN NOT well_formed THEN 'not_json'
         WHEN hits IS NULL THEN 'no_hits'
         WHEN timed_out OR total_hits > size(hits) THEN 'partial'
         WHEN size(hits) = 0 THEN 'empty'
         ELSE 'complete'
    END"""

_JSON_TYPE = """
    CASE WHEN json = 'null' THEN 'null'
         WHEN json IN ('true', 'false') THEN 'boolean'
         WHEN startswith(json, '"') THEN 'string'
         WHEN startswith(json, '{') THEN 'object'
         WHEN startswith(json, '[') THEN 'array'
         WHEN json RLIKE '^-?[0-9]+$' THEN 'integer'
         ELSE 'float'
    END"""


def audit_pages(pages: DataFrame) -> DataFrame:
    """Classify each page's `outcome` from its body alone, and count its total hits and hits without `_source`."""
    page_columns = ["feed", "page_id", "http_status"]
    return parse_pages(pages, build_source_schema([]), page_columns).selectExpr(
        *page_columns,
        f"{_OUTCOME} AS outcome",
        "coalesce(array_size(hits), 0L) AS hit_count",
        "coalesce(array_size(filter(hits, hit -> hit._source IS NULL)), 0L) AS hits_without_source",
    )


def field_inventory(pages: DataFrame) -> DataFrame:
    """Return the hit count and the first and last fetch times per feed, source field and JSON type."""
    return (
        explode_source_fields(pages, keep=["feed", "fetched_at"])
        .groupBy("feed", "field_name", expr(_JSON_TYPE).alias("json_type"))
        .agg(
            expr("count(*) AS hit_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


@job
def response_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed response to identify those that need refetching."""
    return audit_pages(read_both_feeds(spark, data_dir))


@job
def response_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types found in the responses to detect upstream schema drift."""
    return field_inventory(read_both_feeds(spark, data_dir))
