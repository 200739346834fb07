"""A small sample of the extract for development."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, when, xxhash64

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.model import CONTRACT_COLUMNS
from dosemart.sources.delimited import write_extract
from dosemart.sources.tables import read_validated_extract
from dosemart.storage.scratch import store
from dosemart.storage.warehouse import Warehouse

SUBSET_FOLDER = "development_subset"

_HASH_BUCKETS = 1_000_000


def sample_patients(records: DataFrame, fraction: float) -> DataFrame:
    """Return all records for roughly `fraction` of the patients. Anonymous records are sampled by document.

    Sampling depends only on a hash of the id, so it is deterministic and stays stable as the extract grows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must lie between 0 and 1, not {fraction}")
    sample_hash = when(
        is_valid_id(), xxhash64(lit("patient"), "paciente_id")
    ).otherwise(xxhash64(lit("document"), "document_id"))
    return records.filter(
        pmod(sample_hash, lit(_HASH_BUCKETS)) < fraction * _HASH_BUCKETS
    )


@job
def development_subset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fraction: float = 0.01,
) -> DataFrame:
    """Publish the records of a small patient sample as a delimited extract compatible with the full load."""
    records = read_validated_extract(spark, data_dir).selectExpr(
        "document_id", *CONTRACT_COLUMNS
    )
    subset = store(sample_patients(records, fraction))
    Warehouse(spark, output_dir).replace_files(
        SUBSET_FOLDER, lambda path: write_extract(subset, path)
    )
    return subset
