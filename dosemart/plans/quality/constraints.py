"""Database-style constraint checks for the star tables: not null, data types, unique keys and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, inline_outer, lit, when

from dosemart.catalog import job
from dosemart.functions.parsing import cast_to_declared_type
from dosemart.functions.rows import any_null, matching_condition_names
from dosemart.model import DEFAULTS, DIMENSIONS, IMMUNIZATION, STAR_TABLES, StarTable
from dosemart.operators.frames import literal_frame, union_all
from dosemart.operators.frequent import value_counts
from dosemart.operators.joins import bloom_semi_join
from dosemart.operators.star import derive_table, derive_facts, project_to_table, stage
from dosemart.sources.registry import parse_feed_records
from dosemart.sources.tables import read_records, read_table
from dosemart.storage.scratch import store

_STAGES = ("raw", "staged")


def _count_rows_by_null_pattern(records: DataFrame, table: StarTable) -> DataFrame:
    """Count a table's distinct rows by stage and set of `null_columns`.

    Most records need no defaults and are identical in both stages, so they are shuffled only once.
    """
    raw_sql = ", ".join(f"{field.source} AS {field.name}" for field in table.fields)
    staged_sql = ", ".join(table.columns)
    shared_row = f"array(struct({raw_sql}, true AS raw, true AS staged))"
    per_stage_rows = f"array(struct({raw_sql}, true AS raw, false AS staged), struct({staged_sql}, false AS raw, true AS staged))"
    needs_default = any_null(source for source in table.sources if source in DEFAULTS)
    return (
        project_to_table(records, table, keep=table.sources)
        .select(
            inline_outer(
                when(needs_default, expr(per_stage_rows)).otherwise(expr(shared_row))
            )
        )
        .groupBy(*table.columns)
        .agg(expr("any(raw) AS raw"), expr("any(staged) AS staged"))
        .selectExpr(
            *_STAGES, *(f"{column} IS NULL AS {column}" for column in table.columns)
        )
        .groupBy(*_STAGES, *table.columns)
        .count()
        .select(
            explode(matching_condition_names({name: name for name in _STAGES})).alias(
                "stage"
            ),
            lit(table.name).alias("table_name"),
            matching_condition_names(
                {column: column for column in table.columns}
            ).alias("null_columns"),
            "count",
        )
    )


def check_nulls_by_stage(records: DataFrame) -> DataFrame:
    """Check that each star table is non-empty and has no nulls, before ('raw') and after ('staged') defaults."""
    all_checks = literal_frame(
        records.sparkSession,
        [
            (stage_name, table.name, [], 0)
            for stage_name in _STAGES
            for table in STAR_TABLES
        ],
        "stage string, table_name string, null_columns array<string>, count bigint",
    )
    return (
        union_all(
            [
                *(_count_rows_by_null_pattern(records, table) for table in STAR_TABLES),
                all_checks,
            ]
        )
        .groupBy("stage", "table_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(size(null_columns) > 0, count, 0)) AS null_rows"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(null_columns)))) AS null_columns"
            ),
        )
        .selectExpr(
            "*",
            "row_count > 0 AS has_content",
            "row_count > 0 AND null_rows = 0 AS passed",
        )
    )


def count_type_violations(records: DataFrame) -> DataFrame:
    """Count the rows that cannot be cast to the declared type, for each integer or date column.

    Values are aggregated first, so that each distinct value is cast only once.
    """
    typed_columns = {
        table: [field.name for field in table.typed_fields]
        for table in STAR_TABLES
        if table.typed_fields
    }
    counts = union_all(
        value_counts(derive_table(records, table), columns).withColumn(
            "table_name", lit(table.name)
        )
        for table, columns in typed_columns.items()
    )
    all_checks = literal_frame(
        records.sparkSession,
        [
            (table.name, field.name, field.declared_type)
            for table in typed_columns
            for field in table.typed_fields
        ],
        "table_name string, column_name string, declared_type string",
    )
    is_castable = when(
        col("declared_type") == "int", cast_to_declared_type("value", "int").isNotNull()
    ).otherwise(cast_to_declared_type("value", "date").isNotNull())
    return (
        counts.join(broadcast(all_checks), ["table_name", "column_name"])
        .unionByName(all_checks, allowMissingColumns=True)
        .withColumn("bad_value", when(~is_castable, col("value")))
        .groupBy(*all_checks.columns)
        .agg(
            expr("sum(if(value IS NULL, 0, count)) AS checked_rows"),
            expr("sum(if(bad_value IS NULL, 0, count)) AS bad_rows"),
            expr("count(bad_value) AS bad_values"),
            expr("min(bad_value) AS smallest_bad"),
        )
    )


def find_key_conflicts(df: DataFrame, key: str = "id") -> DataFrame:
    """Return duplicate keys with their `row_count` and `differing_columns`, treating null as a distinct value."""
    conflict_conditions = {
        column: f"min({column}) <> max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1"
        for column in df.columns
        if column != key
    }
    return (
        df.groupBy(key)
        .agg(
            expr("count(*) AS row_count"),
            matching_condition_names(conflict_conditions).alias("differing_columns"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(facts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the foreign key values missing from the dimensions derived from `records`, with their fact counts.

    All five foreign keys are checked in a single anti join, with one row per id on each side.
    """
    join_keys = ["foreign_key", "missing_id"]
    referenced_ids = store(
        facts.unpivot(
            [], [dimension.foreign_key for dimension in DIMENSIONS], *join_keys
        )
        .filter("missing_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(expr("count(*) AS fact_count"))
    )
    ids = stage(records).selectExpr(
        *(
            f"{dimension.sources[0]} AS {dimension.foreign_key}"
            for dimension in DIMENSIONS
        )
    )
    dimension_ids = bloom_semi_join(
        ids.unpivot([], ids.columns, *join_keys), join_keys, referenced_ids
    ).distinct()
    return referenced_ids.join(dimension_ids, join_keys, "left_anti")


@job
def null_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table would pass its quality gate, before and after defaults are applied."""
    return check_nulls_by_stage(read_records(spark, data_dir))


@job
def type_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in the star tables that cannot be cast to their declared type."""
    return count_type_violations(read_records(spark, data_dir))


@job
def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension ids, which cause joins to fan out and double-count facts."""
    records = read_records(spark, data_dir)
    return union_all(
        find_key_conflicts(derive_table(records, dimension)).selectExpr(
            f"'{dimension.name}' AS table_name", "*"
        )
        for dimension in DIMENSIONS
    )


@job
def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys in the search service's facts that have no match in the extract's dimensions."""
    feed_facts = derive_facts(
        parse_feed_records(
            read_table(spark, data_dir, "vaccination_pages"), IMMUNIZATION.sources
        )
    )
    return find_orphan_keys(feed_facts, read_records(spark, data_dir))
