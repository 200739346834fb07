"""Denormalized analysis table that can be queried without joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.functions.parsing import instant_of, format_timestamp
from dosemart.model import (
    CATEGORY,
    CONTRACT,
    HEALTH_INSTITUTION,
    IMMUNIZATION,
    PATIENT,
    POPULATION_GROUP,
    VACCINES,
)
from dosemart.operators.frames import map_concurrently
from dosemart.operators.joins import LookupTable, find_hot_keys, salted_join
from dosemart.operators.star import (
    get_current_labels,
    derive_facts,
    project_to_table,
    stage,
)
from dosemart.operators.versions import latest_per_key
from dosemart.sources.tables import read_validated_extract
from dosemart.storage.warehouse import Warehouse

ANALYSIS_TABLE = "analysis_table"

# Attributes taken from each dimension, as {output column: dimension column}.
_PATIENT_ATTRIBUTES = {
    "age": "age",
    "gender": "gender",
    "patient_state": "state",
    "patient_city": "city",
}
_DIMENSION_ATTRIBUTES = {
    HEALTH_INSTITUTION: {
        "institution_name": "name",
        "organization": "organization",
        "institution_state": "state",
        "institution_city": "city",
    },
    CATEGORY: {"category_name": "name"},
    POPULATION_GROUP: {"group_name": "name"},
    VACCINES: {"vaccine_name": "name", "supplier": "supplier"},
}


def _get_current_dimension_rows(records: DataFrame) -> DataFrame:
    """Return the latest (dimension, id, value_1, ...) row per ID for the four small dimensions in one scan.

    Spark uses hash aggregation for max() on timestamps, but sort aggregation on strings. Import times in
    the standard format are therefore pre-aggregated as timestamps, leaving only a few rows to sort.
    """
    max_fields = max(len(dimension.fields) for dimension in _DIMENSION_ATTRIBUTES)
    row_exprs = (
        ", ".join(
            [f"'{dim.name}'", *dim.sources, *["NULL"] * max_fields][: max_fields + 1]
        )
        for dim in _DIMENSION_ATTRIBUTES
    )
    value_columns = [f"value_{i}" for i in range(1, max_fields)]
    stack_expr = f"stack({len(_DIMENSION_ATTRIBUTES)}, {', '.join(row_exprs)}) AS (dimension, id, {', '.join(value_columns)})"
    versions = (
        stage(records, keep=["data_importacao"])
        .withColumn("instant", instant_of("data_importacao"))
        .selectExpr(
            stack_expr,
            "instant",
            "if(instant IS NULL, data_importacao, NULL) AS unusual",
        )
        .filter("id IS NOT NULL")
        .groupBy("dimension", "id", *value_columns, "unusual")
        .agg(F.max("instant").alias("instant"))
        .withColumn("imported", coalesce("unusual", format_timestamp("instant")))
    )
    return latest_per_key(
        versions, ["dimension", "id"], ["imported", *value_columns]
    ).drop("imported")


def denormalize_facts(records: DataFrame) -> DataFrame:
    """Join deduplicated facts to their current dimension attributes, which are null for the placeholder ID.

    The patient dimension grows with the fact table, so it uses a salted join. That join runs first, while rows are narrow.
    """
    doses = project_to_table(records, IMMUNIZATION)
    patient_keys = [PATIENT.foreign_key]
    tasks = [
        lambda: find_hot_keys(doses, patient_keys),
        lambda: LookupTable(_get_current_dimension_rows(records)),
    ]
    hot_keys, dimension_lookup = map_concurrently(
        records.sparkSession, lambda task: task(), tasks
    )
    patients = get_current_labels(
        records.filter(is_valid_id()), PATIENT, **_PATIENT_ATTRIBUTES
    )
    facts = salted_join(derive_facts(records), patients, patient_keys, hot_keys, "left")
    for dimension, attributes in _DIMENSION_ATTRIBUTES.items():
        key_exprs = (
            f"'{dimension.name}' AS dimension",
            f"{dimension.foreign_key} AS id",
        )
        attribute_exprs = (
            f"value_{dimension.columns.index(column)} AS {alias}"
            for alias, column in attributes.items()
        )
        joined = dimension_lookup.join_to(
            facts.selectExpr("*", *key_exprs),
            ["dimension", "id"],
            "left",
            doses.selectExpr(*key_exprs),
        )
        facts = joined.selectExpr(*facts.columns, *attribute_exprs)
    return facts


def get_column_descriptions() -> dict[str, str]:
    """Return a description of each `denormalize_facts` output column, in column order."""
    descriptions = {field.name: CONTRACT[field.source] for field in IMMUNIZATION.fields}
    for dimension, attributes in {
        PATIENT: _PATIENT_ATTRIBUTES,
        **_DIMENSION_ATTRIBUTES,
    }.items():
        source_columns = dict(zip(dimension.columns, dimension.sources, strict=True))
        descriptions |= {
            alias: CONTRACT[source_columns[column]]
            for alias, column in attributes.items()
        }
    return descriptions | {"age": "Age in years at the patient's last recorded dose"}


@job
def analysis_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the public analysis table: doses with patient, institution, category, group and vaccine attributes."""
    return Warehouse(spark, output_dir).replace(
        ANALYSIS_TABLE, denormalize_facts(read_validated_extract(spark, data_dir))
    )
