"""Column profiling and duplicate detection for a raw extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, xxhash64

from dosemart.catalog import job
from dosemart.model import DEFAULTS, IMMUNIZATION
from dosemart.operators.frames import literal_frame
from dosemart.operators.frequent import find_frequent_values, value_counts
from dosemart.operators.joins import key_hash, bloom_semi_join
from dosemart.operators.star import project_to_table
from dosemart.sources.tables import read_records, read_table

MONITORED_COLUMNS = (
    "paciente_id",
    "estabelecimento_valor",
    "paciente_endereco_nmmunicipio",
    "vacina_lote",
)
FREQUENCY_THRESHOLD_DENOMINATOR = 1000


def profile_columns(df: DataFrame, contract: DataFrame) -> DataFrame:
    """Return missing-value counts, distinct count, maximum length and most frequent value per string column.

    A single scan computes the value counts of all columns; every metric is derived from those counts.
    """
    placeholder_counts = literal_frame(
        df.sparkSession,
        [(column, None, 0) for column in df.columns],
        "column_name string, value string, count bigint",
    )
    return (
        value_counts(df, df.columns)
        .unionByName(placeholder_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("sum(if(trim(value) = '', count, 0)) AS blank_count"),
            expr("sum(if(value = 'null', count, 0)) AS null_text_count"),
            expr("count(value) AS distinct_count"),
            expr("max(length(value)) AS max_length"),
            expr(
                "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .join(contract, expr("column_name = field_name"), "left")
        .selectExpr(
            "column_name",
            "field_name IS NOT NULL AS in_contract",
            "null_count",
            "blank_count",
            "null_text_count",
            "distinct_count",
            "max_length",
            "top.value AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )


def find_duplicate_facts(records: DataFrame) -> DataFrame:
    """Return facts derived from multiple records, with counts of their records, distinct rows and documents.

    Duplicates are rare, so a Bloom filter of their hashes prunes the other facts unless it saturates. At any
    scale, the columns that only distinguish rows within a document are shuffled as a single hash.
    """
    covered_columns = {"document_id", *IMMUNIZATION.sources} - set(DEFAULTS)
    other_columns = [
        column for column in records.columns if column not in covered_columns
    ]
    doses = project_to_table(
        records, IMMUNIZATION, keep=["document_id", *other_columns]
    )
    duplicate_hashes = (
        doses.groupBy(key_hash(IMMUNIZATION.columns)).count().filter("count > 1")
    )
    # xxhash64 skips nulls, so include a null flag for each column.
    version_hash = xxhash64(
        *(isnull(column) for column in other_columns), *other_columns
    ).alias("version")
    candidates = bloom_semi_join(doses, IMMUNIZATION.columns, duplicate_hashes).select(
        *IMMUNIZATION.columns, "document_id", version_hash
    )
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .groupBy(*IMMUNIZATION.columns)
        .agg(
            expr("sum(count) AS record_count"),
            expr("count(*) AS distinct_rows"),
            expr("count(DISTINCT document_id) AS documents"),
        )
        .filter("record_count > 1")
    )


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw extract to identify what needs cleaning."""
    return profile_columns(
        read_records(spark, data_dir), read_table(spark, data_dir, "column_contract")
    )


@job
def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate doses, distinguishing exact duplicates from new versions and separate documents."""
    return find_duplicate_facts(read_records(spark, data_dir))


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder ids and high-frequency sites, cities and lots without counting every rare value."""
    frequent_values = find_frequent_values(
        read_records(spark, data_dir),
        MONITORED_COLUMNS,
        FREQUENCY_THRESHOLD_DENOMINATOR,
    )
    return frequent_values.withColumnRenamed("value_count", "count_estimate")
