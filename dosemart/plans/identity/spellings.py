"""Map spelling variants of names to a canonical spelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dosemart.catalog import job
from dosemart.functions.text import plain_form
from dosemart.operators.frequent import value_counts
from dosemart.operators.joins import null_safe_join
from dosemart.operators.versions import most_frequent_per_key
from dosemart.sources.tables import read_records

NAME_COLUMNS = (
    "vacina_fabricante_nome",
    "estalecimento_nofantasia",
    "estabelecimento_municipio_nome",
    "paciente_endereco_nmmunicipio",
)


def build_canonical_spelling_map(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each spelling in a column to its most frequent variant, ignoring case, accents and whitespace."""
    spellings = (
        value_counts(df, columns)
        .toDF("column_name", "spelling", "record_count")
        .filter("spelling IS NOT NULL")
        .withColumn("plain_form", plain_form("spelling"))
    )
    keys = ["column_name", "plain_form"]
    canonical = most_frequent_per_key(
        spellings, keys, ["spelling"], "record_count"
    ).withColumnRenamed("spelling", "preferred")
    return null_safe_join(spellings, canonical, keys)


@job
def name_spelling_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map supplier, institution and city names to their canonical spellings."""
    return build_canonical_spelling_map(read_records(spark, data_dir), NAME_COLUMNS)
