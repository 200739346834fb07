"""Cluster IDs that are linked in the records, either directly or transitively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.rows import any_null
from dosemart.model import HEALTH_INSTITUTION
from dosemart.operators.graph import connected_components, edges_by_shared_key
from dosemart.sources.tables import read_records
from dosemart.storage.scratch import store


def institution_clusters(records: DataFrame) -> DataFrame:
    """Return every institution code with its cluster ID (the smallest code for the same site) and cluster size.

    Codes are linked if they differ only in leading zeros, or if all their attributes are non-null and equal.
    """
    code_column, *attribute_columns = HEALTH_INSTITUTION.sources
    sites = store(
        records.filter(f"{code_column} IS NOT NULL")
        .selectExpr(f"{code_column} AS node", *attribute_columns)
        .distinct()
    )
    code_links = sites.selectExpr("node", "array(trim(LEADING '0' FROM node)) AS link")
    attribute_links = sites.filter(~any_null(attribute_columns)).select(
        "node", array(*attribute_columns).alias("link")
    )
    components = connected_components(
        edges_by_shared_key(code_links.unionByName(attribute_links))
    )
    return (
        sites.select("node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr(
            "node AS institution_id",
            "coalesce(root, node) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def patient_clusters(records: DataFrame) -> DataFrame:
    """Map each patient ID that shares a document with another ID to the smallest ID in its cluster."""
    document_links = records.filter(is_valid_id()).selectExpr(
        "paciente_id AS node", "document_id AS link"
    )
    return connected_components(edges_by_shared_key(document_links)).toDF(
        "patient_id", "person_id", "id_count"
    )


@job
def institution_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institution codes that belong to the same site across name changes and re-registrations."""
    return institution_clusters(read_records(spark, data_dir))


@job
def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that record corrections link to the same person, to avoid double counting in rates."""
    return patient_clusters(read_records(spark, data_dir))
