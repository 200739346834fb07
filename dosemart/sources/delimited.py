"""Read and write semicolon-delimited extracts with a header. All values are strings, and empty fields are null.

Files that share a header use Spark's CSV reader. That reader maps columns by position, so files with
differing headers are loaded as a DataFrame of lines and their columns are resolved by name per file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    trim,
    when,
)

from dosemart.functions.rows import quoted
from dosemart.operators.joins import LookupTable
from dosemart.storage.scratch import store

_CSV_OPTIONS = {"sep": ";", "header": True}
_BYTE_ORDER_MARK = r"^\x{FEFF}"

# Matches a delimiter and the following field, either fully quoted (with \" escaping a quote) or unquoted.
_FIELD_PATTERN = r';("(?:[^"\\]++|\\"?+)*+"(?=;|\z)|[^;]*+)'


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read files that share a header. A mismatched header fails the job instead of misaligning columns."""
    return spark.read.csv(path, enforceSchema=False, **_CSV_OPTIONS)


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame of strings to a new directory in the extract format.

    The format has one record per line to keep files splittable, so line breaks in values are replaced with spaces.
    """
    quoted_names = map(quoted, df.columns)
    single_line_df = df.selectExpr(
        *(
            rf"replace(replace({name}, '\r', ' '), '\n', ' ') AS {name}"
            for name in quoted_names
        )
    )
    single_line_df.write.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a DataFrame of file_name, line_no (1-based) and line_text.

    Large files stay split: lines are numbered within each block, then offset by the line count of preceding blocks.
    """
    lines = store(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    block_offsets = (
        lines.groupBy("file_name", "block")
        .agg(expr("count(*) AS size"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "block",
            (cumulative_lines - col("last_position")).alias("shift"),
        )
    )
    return lines.join(store(block_offsets), ["file_name", "block"]).selectExpr(
        "file_name", "position + shift AS line_no", "line_text"
    )


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('\\"'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields."""
    return transform(_split_raw_fields(line), _unquote)


def field_count(line: Column) -> Column:
    return size(_split_raw_fields(line))


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into column `names`, stripping any byte-order mark and skipping empty headers."""
    return (
        lines.filter("line_no = 1")
        .select(
            "file_name",
            regexp_replace("line_text", _BYTE_ORDER_MARK, "").alias("header"),
        )
        .filter("header <> ''")
        .select("file_name", split_fields(col("header")).alias("names"))
    )


def resolve_file_layouts(lines: DataFrame, columns: Sequence[str]) -> LookupTable:
    """Build a per-file lookup of the required columns' header `positions` and any `missing_columns`."""
    required_columns = lit(list(columns))
    header_names = coalesce("names", array())
    return LookupTable(
        lines.select("file_name")
        .distinct()
        .join(parse_headers(lines), "file_name", "left")
        .select(
            "file_name",
            transform(
                required_columns,
                lambda column: array_position(header_names, column).cast("int"),
            ).alias("positions"),
            array_except(required_columns, header_names).alias("missing_columns"),
        )
    )


def parse_data_lines(
    lines: DataFrame, layouts: LookupTable, columns: Sequence[str]
) -> DataFrame:
    """Parse data lines into file_name and the required columns, skipping files that lack any of those columns.

    Lines are split as in `split_fields`, but only the required fields are unquoted.
    """
    data_lines = lines.filter((col("line_no") > 1) & ~is_blank(col("line_text")))
    field_exprs = (
        f"try_element_at(fields, positions[{index}]) AS {quoted(name)}"
        for index, name in enumerate(columns)
    )
    unquoted_values = (
        nullif(_unquote(col(quoted(name))), lit("")).alias(name) for name in columns
    )
    return (
        layouts.join_to(data_lines, ["file_name"])
        .filter("size(missing_columns) = 0")
        .withColumn("fields", _split_raw_fields(col("line_text")))
        .selectExpr("file_name", *field_exprs)
        .select("file_name", *unquoted_values)
    )
