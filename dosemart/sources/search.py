"""Parse landed search responses: pages whose JSON body lists documents under `hits.hits`.

A malformed body never fails the job. It yields no hits, not even those that precede
the syntax error.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    transform,
    when,
)

from dosemart.functions.rows import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Randomly generated so that it cannot collide with the contents of a response body.
_SENTINEL = f"seal{uuid.uuid4().hex}"

# JSON tokens: a string after its opening quote; an integer that round-trips through the parser; any number.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_PLAIN_INTEGER_PATTERN = r"(?!-0)-?[0-9]++(?![.eE])"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"

# Captures the text before the next numeric value that is not a plain integer, then that value. Skips string contents.
_NEXT_DECIMAL_PATTERN = rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"0-9-]++|{_PLAIN_INTEGER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'

# Captures a string and, if it is a key with a string value, that value too, split after its opening quote.
_STRING_AND_VALUE_PATTERN = (
    rf'("{_STRING_TAIL_PATTERN})(?:(\s*+:\s*+")({_STRING_TAIL_PATTERN}))?'
)


def read_response_files(
    spark: SparkSession, path: str, one_per_line: bool = False
) -> DataFrame:
    """Read saved response bodies as pages: one body per file, or one per line.

    page_id is a hash of the file path and body, and fetched_at is the file's modification time.
    """
    return spark.read.text(path, wholetext=not one_per_line).selectExpr(
        "xxhash64(_metadata.file_path, value) AS page_id",
        "convert_timezone('UTC', _metadata.file_modification_time) AS fetched_at",
        "CAST(NULL AS int) AS http_status",
        "value AS response_body",
    )


def build_source_schema(text_fields: Iterable[str], **typed_fields: str) -> str:
    """Build the DDL schema for `_source`, with `text_fields` as strings and `typed_fields` as the given types."""
    fields = {**dict.fromkeys(text_fields, "string"), **typed_fields}
    return f"struct<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in fields.items())}>"


def quote_decimals(pages: DataFrame, prefix: str = "") -> DataFrame:
    """Quote numbers the parser would normalize, so that 1.50 is not read as 1.5, and prepend `prefix` to each."""
    return pages.withColumn(
        "response_body",
        regexp_replace("response_body", _NEXT_DECIMAL_PATTERN, f'$1"{prefix}$2"'),
    )


def _build_envelope_schema(hit_schema: str) -> str:
    hits_schema = f"struct<total: struct<value: double>, hits: array<{hit_schema}>>"
    return f"struct<timed_out: boolean, hits: {hits_schema}, {_SENTINEL}: boolean>"


def _parse_json_strict(body_schema: str) -> Column:
    """Parse the body inside a wrapper, because `from_json` ignores trailing content after the first value.

    The body is a single complete JSON value if and only if the sentinel is parsed as the next array element.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), "response_body", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return from_json(
        wrapped,
        f"{_SENTINEL} array<{body_schema}>, damage string",
        _STRICT_JSON_OPTIONS,
    )


def _is_well_formed(parsed_col: str, sentinel_check: str) -> str:
    sentinel_expr = f"get({parsed_col}.{_SENTINEL}, 1)"
    return f"({parsed_col}.damage IS NULL AND size({parsed_col}.{_SENTINEL}) = 2 AND {sentinel_check.format(sentinel_expr)}) IS TRUE"


def parse_pages(
    pages: DataFrame, source_schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per page: the `keep` columns, has_body, well_formed, timed_out, total_hits and hits.

    `hits` is an array of (_id, _source), or null if the body has no such array. Pages that match the
    schema are parsed once. The rest fall back to parsing each hit separately, so a hit with a schema
    mismatch keeps its position and does not affect the other hits.
    """
    hit_schema = f"struct<_id: string, _source: {source_schema}>"
    matches_schema = _is_well_formed("typed", f"{{}}.{_SENTINEL}")
    needs_fallback = _is_well_formed("untyped", f"contains({{}}, '{_SENTINEL}')")
    fallback_hits = transform(
        "loose.hits.hits", lambda hit: from_json(hit, hit_schema, _STRICT_JSON_OPTIONS)
    )
    return (
        pages.withColumn(
            "typed", _parse_json_strict(_build_envelope_schema(hit_schema))
        )
        .withColumn(
            "untyped", when(~expr(matches_schema), _parse_json_strict("string"))
        )
        .withColumn(
            "loose",
            when(
                expr(needs_fallback),
                from_json(
                    "response_body",
                    _build_envelope_schema("string"),
                    _STRICT_JSON_OPTIONS,
                ),
            ),
        )
        .withColumn("loose_hits", fallback_hits)
        .selectExpr(
            *keep,
            "response_body IS NOT NULL AS has_body",
            f"{matches_schema} OR {needs_fallback} AS well_formed",
            f"if({matches_schema}, typed.{_SENTINEL}[0].timed_out, loose.timed_out) AS timed_out",
            f"if({matches_schema}, typed.{_SENTINEL}[0].hits.total.value, loose.hits.total.value) AS total_hits",
            f"if({matches_schema}, typed.{_SENTINEL}[0].hits.hits, loose_hits) AS hits",
        )
    )


def read_hits(
    pages: DataFrame, source_schema: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per hit: the `keep` columns, hit_no (1-based), hit_id and source (null unless a JSON object)."""
    # With a non-outer explode, Spark would infer a filter on the array's size and parse every body twice.
    return (
        parse_pages(pages, source_schema, keep)
        .selectExpr(*keep, "posexplode_outer(hits) AS (position, hit)")
        .filter("position IS NOT NULL")
        .selectExpr(
            *keep,
            "position + 1 AS hit_no",
            "hit._id AS hit_id",
            "hit._source AS source",
        )
    )


def explode_source_fields(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each hit's source into one row per field: the `keep` columns, field_name and the value as `json`.

    Numbers keep their original formatting. String fields are returned as an empty JSON string.
    """
    # "12" and 12 are indistinguishable once read as strings, so first prefix each string value with a space.
    marked_pages = pages.withColumn(
        "response_body",
        regexp_replace("response_body", _STRING_AND_VALUE_PATTERN, "$1$2 $3"),
    )
    hits = read_hits(
        quote_decimals(marked_pages, _SENTINEL), "map<string, string>", keep
    )
    raw_value = regexp_replace("value", f'"?{_SENTINEL}([^"]*)"?', "$1")
    json_value = when(col("value").startswith(" "), '""').otherwise(
        coalesce(raw_value, lit("null"))
    )
    fields = hits.selectExpr(*keep, "explode(source) AS (field_name, value)")
    return fields.select(*keep, "field_name", json_value.alias("json"))


def search(
    pages: DataFrame, terms: Mapping[str, str], fields: Sequence[str] = ()
) -> DataFrame:
    """Return hit_id and `fields` as strings for hits whose source exactly matches all `terms`."""
    hits = read_hits(quote_decimals(pages), build_source_schema([*terms, *fields]))
    for field, value in terms.items():
        hits = hits.filter(col("source")[field] == value)
    return hits.selectExpr(
        "hit_id", *(f"source.{quoted(field)} AS {quoted(field)}" for field in fields)
    )
