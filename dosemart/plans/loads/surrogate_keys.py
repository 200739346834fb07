"""A star schema whose facts reference dimension rows by surrogate key, which prevents join fan-out."""

from pyspark.sql import DataFrame, SparkSession

from dosemart.catalog import job
from dosemart.model import DIMENSIONS, IMMUNIZATION, StarTable
from dosemart.operators.frames import map_concurrently
from dosemart.operators.joins import LookupTable
from dosemart.operators.numbering import number_rows
from dosemart.operators.star import derive_table, stage
from dosemart.sources.tables import read_validated_extract
from dosemart.storage.warehouse import Warehouse

_FACT_COLUMNS = (
    "patient_key",
    "health_institution_key",
    "category_key",
    "population_group_key",
    "vaccines_key",
    "vacina_descricao_dose AS vaccines_dose",
    "vacina_dataaplicacao AS jab_date",
)


def get_surrogate_table_name(table: StarTable) -> str:
    return f"numbered/{table.name}"


def publish_surrogate_key_star(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Write the five dimensions and the fact table with surrogate keys, and return the fact table."""

    def publish_dimension(dimension: StarTable) -> LookupTable:
        key = f"{dimension.name}_key"
        return LookupTable(
            number_rows(derive_table(records, dimension), key),
            write=lambda df: warehouse.replace(
                get_surrogate_table_name(dimension), df
            ).toDF(key, *dimension.sources),
        )

    lookups = map_concurrently(warehouse.spark, publish_dimension, DIMENSIONS)
    # Join patients last, so the only join that needs a shuffle moves surrogate keys instead of strings.
    facts = staged = stage(records).filter("paciente_id IS NOT NULL")
    for dimension, lookup in zip(DIMENSIONS, lookups, strict=True):
        facts = lookup.join_to(facts, dimension.sources, sample_from=staged)
    return warehouse.replace(
        get_surrogate_table_name(IMMUNIZATION),
        facts.selectExpr(*_FACT_COLUMNS).distinct(),
    )


@job
def surrogate_key_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each dimension row a surrogate key, starting at 1, and publish the facts with those keys."""
    return publish_surrogate_key_star(
        Warehouse(spark, output_dir), read_validated_extract(spark, data_dir)
    )
