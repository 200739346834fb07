"""Star schema after entity resolution, with one canonical ID and one row per patient and institution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from dosemart.catalog import job
from dosemart.model import (
    HEALTH_INSTITUTION,
    IMMUNIZATION,
    PATIENT,
    PLACEHOLDER_ID,
    STAR_TABLES,
    StarTable,
)
from dosemart.operators.frames import map_concurrently
from dosemart.operators.joins import LookupTable, find_hot_keys, salted_join
from dosemart.operators.star import (
    derive_table,
    derive_facts,
    project_to_table,
    recency_order,
)
from dosemart.operators.versions import latest_per_key
from dosemart.plans.identity.clusters import institution_clusters, patient_clusters
from dosemart.sources.tables import read_records
from dosemart.storage.warehouse import StagedWrite, Warehouse

_CLUSTER_BUILDERS = {
    PATIENT: patient_clusters,
    HEALTH_INSTITUTION: institution_clusters,
}


def get_merged_table_name(table: StarTable) -> str:
    return f"merged/{table.name}"


def publish_merged_star(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the six tables under `merged/` and the two `source_id` to `merged_id` mapping tables.

    Quality gates are not run, and unmapped IDs are left unchanged. `source_facts` counts the original
    facts that were deduplicated into each merged fact.
    """

    def publish_id_mapping(dimension: StarTable) -> LookupTable:
        id_mapping = (
            _CLUSTER_BUILDERS[dimension](records)
            .toDF("source_id", "merged_id", "size")
            .drop("size")
        )
        return LookupTable(
            id_mapping,
            lambda df: warehouse.replace(f"{get_merged_table_name(dimension)}_ids", df),
        )

    id_mappings = dict(
        zip(
            _CLUSTER_BUILDERS,
            map_concurrently(warehouse.spark, publish_id_mapping, _CLUSTER_BUILDERS),
            strict=True,
        )
    )

    def with_merged_id(df: DataFrame, column: str, dimension: StarTable) -> DataFrame:
        source_ids = records.selectExpr(f"{dimension.sources[0]} AS source_id")
        joined = id_mappings[dimension].join_to(
            df.withColumn("source_id", col(column)), ["source_id"], "left", source_ids
        )
        return joined.withColumn(column, coalesce("merged_id", column)).select(
            *df.columns
        )

    def build_merged_table(table: StarTable) -> DataFrame:
        if table in id_mappings:
            versions = project_to_table(
                records, table, keep=["data_importacao"]
            ).filter("id IS NOT NULL")
            return latest_per_key(
                with_merged_id(versions, "id", table), ["id"], recency_order(table)
            ).select(*table.columns)
        if table != IMMUNIZATION:
            return derive_table(records, table)
        facts = derive_facts(records)
        for dimension in id_mappings:
            facts = with_merged_id(facts, dimension.foreign_key, dimension)
        return facts.groupBy(*table.columns).agg(expr("count(*) AS source_facts"))

    def stage_table(table: StarTable) -> StagedWrite:
        return warehouse.draft(get_merged_table_name(table), build_merged_table(table))

    for staged_write in map_concurrently(warehouse.spark, stage_table, STAR_TABLES):
        warehouse.publish(staged_write)


@job
def merged_identity_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the entity-resolved star schema and return its facts with birth date and institution name."""
    warehouse = Warehouse(spark, output_dir)
    publish_merged_star(warehouse, read_records(spark, data_dir))
    facts, patients, institutions = (
        warehouse.read(get_merged_table_name(table))
        for table in (IMMUNIZATION, *_CLUSTER_BUILDERS)
    )
    birthdates = patients.filter(col("id") != PLACEHOLDER_ID).selectExpr(
        "id AS patient_id", "birthdate"
    )
    institution_names = LookupTable(
        institutions.selectExpr(
            "id AS health_institution_id", "name AS institution_name"
        )
    )
    with_birthdates = salted_join(
        facts, birthdates, ["patient_id"], find_hot_keys(facts, ["patient_id"]), "left"
    )
    enriched = institution_names.join_to(
        with_birthdates, ["health_institution_id"], "left", sample_from=facts
    )
    return enriched.select(
        *IMMUNIZATION.columns, "birthdate", "institution_name", "source_facts"
    )
