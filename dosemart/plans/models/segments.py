"""Institution segmentation using k-means clustering on patient mix and vaccination timing."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, lit, weekday

from dosemart.catalog import job
from dosemart.functions.parsing import FIRST_DOSE, age_of, day_of, dose_number
from dosemart.sources.tables import read_records
from dosemart.storage.scratch import store

MIN_RECORDS = 20
ELDERLY_AGE = 60

_FEATURE_COLUMNS = (
    "elderly_share",
    "weekend_share",
    "first_dose_share",
    "visitor_share",
)
_SATURDAY = 5
_SEED = 2021
_ROWS_PER_PARTITION = 100_000


def build_institution_profiles(
    records: DataFrame, min_records: int = MIN_RECORDS
) -> DataFrame:
    """Compute the elderly, weekend, first-dose and visitor shares for institutions with enough dated records."""
    conditions = (
        age_of("paciente_idade") >= ELDERLY_AGE,
        weekday("day") >= _SATURDAY,
        dose_number("vacina_descricao_dose") == FIRST_DOSE,
        expr("paciente_endereco_nmmunicipio <> estabelecimento_municipio_nome"),
    )
    return (
        records.withColumn("day", day_of("vacina_dataaplicacao"))
        .filter("estabelecimento_valor IS NOT NULL AND day IS NOT NULL")
        .groupBy(expr("estabelecimento_valor AS institution_id"))
        .agg(
            expr("count(*) AS records"),
            *(
                count_if(condition).alias(name)
                for name, condition in zip(_FEATURE_COLUMNS, conditions, strict=True)
            ),
        )
        .filter(col("records") >= min_records)
        .selectExpr(
            "institution_id",
            *(f"{name} / records AS {name}" for name in _FEATURE_COLUMNS),
        )
    )


def assign_segments(profiles: DataFrame, segments: int) -> DataFrame:
    """Cluster the institutions and add a zero-based `segment` column.

    K-means samples its initial centroids per partition. Partitioning and sort order therefore depend only
    on the institution ids and row count, so that results are reproducible across runs and Spark clusters.
    """
    profiles = store(profiles)
    row_count = profiles.count()
    if row_count < 2:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*_FEATURE_COLUMNS))
    )
    num_partitions = 2 + row_count // _ROWS_PER_PARTITION
    training_df = features_df.repartition(
        num_partitions, "institution_id"
    ).sortWithinPartitions("institution_id")
    model = KMeans(
        k=segments, seed=_SEED, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(training_df)
    return model.transform(features_df).drop("features")


@job
def institution_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Segment institutions by patient mix and vaccination timing for peer comparison."""
    return assign_segments(
        build_institution_profiles(read_records(spark, data_dir)), segments
    )
