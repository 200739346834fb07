"""Institutions as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, lead, row_number

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.functions.rows import pack_struct
from dosemart.model import HEALTH_INSTITUTION, IMMUNIZATION, StarTable
from dosemart.operators.as_of import join_as_of
from dosemart.operators.joins import LookupTable
from dosemart.operators.star import project_to_table
from dosemart.operators.versions import most_frequent_per_key
from dosemart.sources.tables import read_records


def build_scd2_dimension(records: DataFrame, dimension: StarTable) -> DataFrame:
    """Build each ID's attribute history, with a version number, `valid_from` and `valid_to`.

    Each day uses its most frequent attribute combination, so an isolated typo does not create a
    version. The window functions process one row per ID and day, regardless of dose count.
    """
    attribute_columns = dimension.columns[1:]
    daily_counts = (
        project_to_table(records, dimension, keep=["vacina_dataaplicacao"])
        .withColumn("valid_from", day_of("vacina_dataaplicacao"))
        .filter("id IS NOT NULL AND valid_from IS NOT NULL")
        .groupBy("id", "valid_from", *attribute_columns)
        .agg(expr("count(*) AS records"))
    )
    history_window = Window.partitionBy("id").orderBy("valid_from")
    attributes = pack_struct(attribute_columns)
    return (
        most_frequent_per_key(
            daily_counts, ["id", "valid_from"], attribute_columns, "records"
        )
        .withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(history_window))
        )
        .filter("changed")
        .select(
            "id",
            row_number().over(history_window).alias("version"),
            *attribute_columns,
            "valid_from",
            lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def join_facts_point_in_time(records: DataFrame) -> DataFrame:
    """Join each distinct fact to the institution version valid on its dose date (null if it has no date).

    Only the version number is carried through the shuffle; the string attributes are joined afterwards.
    """
    institution_key = HEALTH_INSTITUTION.foreign_key
    version_column = "institution_version"
    attribute_columns = [
        "institution_name",
        "organization",
        "institution_state",
        "institution_city",
    ]
    history = build_scd2_dimension(records, HEALTH_INSTITUTION).drop("valid_to")
    versions = LookupTable(
        history.toDF(institution_key, version_column, *attribute_columns, "day")
    )
    doses = project_to_table(records, IMMUNIZATION).withColumn(
        "day", day_of("jab_date")
    )
    facts = (
        join_as_of(
            doses, versions.rows.drop(*attribute_columns), institution_key, "left"
        )
        .drop("day")
        .distinct()
    )
    return versions.join_to(facts, [institution_key, version_column], "left").select(
        *IMMUNIZATION.columns, version_column, *attribute_columns
    )


@job
def institution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 history of each institution's name, owner and location, with contiguous validity ranges."""
    return build_scd2_dimension(read_records(spark, data_dir), HEALTH_INSTITUTION)


@job
def facts_by_institution_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dose with its institution's name, owner and location as of the dose date."""
    return join_facts_point_in_time(read_records(spark, data_dir))
