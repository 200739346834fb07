"""Flatten nested search responses into tables."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    from_json,
    lit,
    parse_json,
    schema_of_variant_agg,
    try_parse_json,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from dosemart.catalog import job
from dosemart.model import CONTRACT_COLUMNS
from dosemart.sources.beds import parse_bed_reports
from dosemart.sources.search import (
    read_hits,
    build_source_schema,
    explode_source_fields,
    quote_decimals,
)
from dosemart.sources.tables import read_both_feeds, read_table

# Matches numbers that may lose precision as a double: more than 15 digits, or a very large exponent.
_HIGH_PRECISION_NUMBER = r"[0-9](?:\.?[0-9]){15}|[0-9][eE][-+]?[0-9]{3}"

# In an inferred type string, matches field names (left unchanged) and types that must be mapped to column types.
_INFERRED_TYPE = re.compile(r"`(?:[^`]|``)*`|\w+:|(OBJECT|VARIANT|VOID)")
_COLUMN_TYPES = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}


def _map_leaf_types(
    data_type: DataType, map_leaf: Callable[[DataType], DataType]
) -> DataType:
    """Recursively apply `map_leaf` to every scalar type.

    Structs that Parquet cannot store (empty, or with case-insensitive duplicate field names) become strings.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(_map_leaf_types(data_type.elementType, map_leaf))
    if not isinstance(data_type, StructType):
        return map_leaf(data_type)
    if len({name.lower() for name in data_type.names}) < max(len(data_type), 1):
        return StringType()
    return StructType(
        [
            StructField(field.name, _map_leaf_types(field.dataType, map_leaf))
            for field in data_type
        ]
    )


def _resolve_column_type(inferred_type: str, has_high_precision: bool) -> DataType:
    parsed = DataType.fromDDL(
        _INFERRED_TYPE.sub(
            lambda match: _COLUMN_TYPES.get(match[1], match[0]), inferred_type
        )
    )
    fractional_type = StringType() if has_high_precision else DoubleType()
    return _map_leaf_types(
        parsed,
        lambda leaf: fractional_type if isinstance(leaf, FractionalType) else leaf,
    )


def infer_field_types(pages: DataFrame) -> dict[str, DataType]:
    """Infer a lossless type for each top-level source field across all hits.

    Falls back to string for mixed types, objects with duplicate keys, and numbers that fit neither
    a bigint nor a double. Only one row per field is collected.
    """
    variant = coalesce(try_parse_json("json"), parse_json(lit('""')))
    aggregates = (
        schema_of_variant_agg(variant),
        bool_or(col("json").rlike(_HIGH_PRECISION_NUMBER)),
    )
    field_stats = (
        explode_source_fields(pages).groupBy("field_name").agg(*aggregates).collect()
    )
    return {
        field: _resolve_column_type(inferred_type, has_high_precision)
        for field, inferred_type, has_high_precision in sorted(field_stats)
    }


def _unique_column_names(
    fields: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map fields to sanitized lowercase column names, adding a numeric suffix on collision."""
    name_counts = Counter(reserved_names)
    column_names = {}
    for field in fields:
        name = base = re.sub(r"\W", "_", field.lower()) or "_"
        while name_counts[name]:
            name_counts[base] += 1
            name = f"{base}_{name_counts[base]}"
        name_counts[name] += 1
        column_names[field] = name
    return column_names


def _cast_column(column: str, column_type: DataType) -> Column:
    value = col(column)
    if isinstance(column_type, ArrayType | StructType):
        value = from_json(
            value, _map_leaf_types(column_type, lambda leaf: StringType())
        )
    return value.try_cast(column_type).alias(column)


def flatten_hits(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten any search service's pages to one row per hit: `keep`, hit_no, hit_id and a column per source field."""
    field_types = infer_field_types(pages)
    metadata_columns = [*keep, "hit_no", "hit_id"]
    column_names = _unique_column_names(field_types, metadata_columns)
    # A struct cast renames by position, so it also handles fields whose names differ only in case.
    renamed_source = col("source").cast(build_source_schema(column_names.values()))
    hits = read_hits(quote_decimals(pages), build_source_schema(field_types), keep)
    hits = hits.withColumn("source", renamed_source).select(
        *metadata_columns, "source.*"
    )
    return hits.select(
        *metadata_columns,
        *(
            _cast_column(name, field_types[field])
            for field, name in column_names.items()
        ),
    )


@job
def bed_occupancy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed responses to one row per hospital bed report."""
    return parse_bed_reports(read_table(spark, data_dir, "bed_pages"))


@job
def vaccination_hits_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vaccination registry hit, with its position in the page and the extract's columns."""
    source_schema = build_source_schema(
        ["status", "data_importacao", *CONTRACT_COLUMNS]
    )
    hits = read_hits(
        read_table(spark, data_dir, "vaccination_pages"),
        source_schema,
        keep=["page_id"],
    )
    return hits.select("page_id", "hit_no", "hit_id", "source.*")


@job
def search_response_auto_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the hits from both search services into one table with an inferred schema."""
    return flatten_hits(read_both_feeds(spark, data_dir), keep=["feed", "page_id"])
