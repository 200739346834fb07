"""Schemas and readers for the input tables, each stored as `<data_dir>/<name>.parquet`."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dosemart.model import CONTRACT_COLUMNS
from dosemart.operators.star import require_columns
from dosemart.storage.files import FileSystem

RECORD_COLUMNS = (
    "document_id",
    *CONTRACT_COLUMNS,
    "paciente_endereco_cep",
    "vacina_lote",
    "sistema_origem",
    "data_importacao",
)


def build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


RECORD_SCHEMA = build_string_schema(RECORD_COLUMNS)
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
PAGE_SCHEMA = (
    "page_id bigint, fetched_at timestamp_ntz, http_status int, response_body string"
)

SCHEMAS = {
    "vaccination_records": RECORD_SCHEMA,
    "extract_lines": LINE_SCHEMA,
    "vaccination_pages": PAGE_SCHEMA,
    "bed_pages": PAGE_SCHEMA,
    "column_contract": "field_name string, meaning string",
    "city_population": "municipio_codigo bigint, uf string, municipio string, populacao bigint",
    "age_population": "uf string, idade_inicial int, populacao bigint",
    "walk_in_records": RECORD_SCHEMA,
    "vaccine_schedule": "vacina_codigo string, intervalo_dias int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry's full extract, with one row per delivered document version."""
    return read_table(spark, data_dir, "vaccination_records")


def read_validated_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full extract with its inferred schema and validate it against the column contract.

    Load jobs use this because an explicit schema would silently turn a missing column into nulls or defaults.
    """
    return require_columns(
        spark.read.parquet(table_path(data_dir, "vaccination_records"))
    )


def read_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pages of both search services, with a `feed` column identifying the source."""
    vaccination_pages, bed_pages = (
        read_table(spark, data_dir, f"{feed}_pages").withColumn("feed", lit(feed))
        for feed in ("vaccination", "bed")
    )
    return vaccination_pages.unionByName(bed_pages)


def read_contract_file(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read the column names from a contract file, a JSON object mapping names to descriptions."""
    return tuple(json.loads(FileSystem(spark, path).read_text(path)))
