"""Second-dose dropout prediction using logistic regression on first-dose features."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    lit,
    map_from_arrays,
    zeroifnull,
)

from dosemart.catalog import job
from dosemart.functions.parsing import age_band, age_of
from dosemart.operators.courses import select_dated_doses, build_started_courses
from dosemart.operators.frames import cached
from dosemart.sources.tables import read_records
from dosemart.storage.scratch import store

SCORING_START = date(2021, 7, 1)
DROPOUT_DAYS = 120

_FEATURES = ("vaccines_id", "age_band", "gender", "state", "category_id", "is_visitor")

# Safety limit only. Training stops on convergence, usually within 20 iterations.
_MAX_ITERATIONS = 10_000

# Round the weights for reproducibility: floating-point sums across partitions vary slightly between runs.
_WEIGHT_DIGITS = 4


def _encode_features() -> list[Column]:
    """Encode a patient's features as string tokens such as 'gender=F'."""
    return [expr(f"concat_ws('=', '{feature}', {feature})") for feature in _FEATURES]


@dataclass(frozen=True)
class DropoutModel:
    """Linear model of the dropout log-odds: an intercept plus a weight per feature token seen in training."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        vocabulary = lit(list(self.weights)).cast("array<string>")
        weights = map_from_arrays(vocabulary, lit(list(self.weights.values())))
        log_odds = sum(
            (zeroifnull(weights[token]) for token in _encode_features()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def label_patients(records: DataFrame, dropout_days: int = DROPOUT_DAYS) -> DataFrame:
    """Return the first-dose features and the `dropped` label for each patient who started a course."""
    doses = select_dated_doses(
        records,
        age_band(age_of("paciente_idade")).alias("age_band"),
        expr("paciente_enumsexobiologico AS gender"),
        expr("estabelecimento_uf AS state"),
        expr("vacina_categoria_codigo AS category_id"),
        expr(
            "paciente_endereco_nmmunicipio <> estabelecimento_municipio_nome AS is_visitor"
        ),
    )
    return build_started_courses(doses, _FEATURES).selectExpr(
        "patient_id",
        "first_day",
        f"(wait_days <= {dropout_days}) IS NOT TRUE AS dropped",
        *_FEATURES,
    )


def fit_model(training_df: DataFrame) -> DropoutModel:
    """Fit a weight per feature token, or only the smoothed base rate if the training data lacks either class.

    All features are categorical, so the regression is fitted on their distinct combinations, weighted by
    count. The cost per iteration therefore does not depend on the number of patients.
    """
    counts = training_df.groupBy(
        array(*_encode_features()).alias("traits"), expr("double(dropped) AS label")
    ).count()
    with cached(counts) as cached_df:
        total, dropouts = cached_df.selectExpr(
            "zeroifnull(sum(count))", "zeroifnull(sum(count * label))"
        ).first()
        if dropouts in (0, total):
            return DropoutModel(math.log((dropouts + 1) / (total - dropouts + 1)), {})
        vocabulary = sorted(
            token
            for (token,) in cached_df.selectExpr("explode(traits)").distinct().collect()
        )
        encoder = CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="traits", outputCol="features"
        )
        regression = LogisticRegression(
            weightCol="count", family="binomial", regParam=0.01, maxIter=_MAX_ITERATIONS
        )
        model = regression.fit(encoder.transform(cached_df))
    weights = model.coefficients.toArray().round(_WEIGHT_DIGITS).tolist()
    return DropoutModel(
        round(model.intercept, _WEIGHT_DIGITS),
        dict(zip(vocabulary, weights, strict=True)),
    )


def dropout_risks(records: DataFrame, scoring_start: date) -> DataFrame:
    """Train on patients who started a course before `scoring_start` and score those who started on or after it."""
    patients = store(label_patients(records))
    in_scoring_period = col("first_day") >= lit(scoring_start)
    model = fit_model(patients.filter(~in_scoring_period))
    return patients.filter(in_scoring_period).select(
        "patient_id", "first_day", "dropped", model.risk().alias("risk")
    )


@job
def second_dose_dropout_model(
    spark: SparkSession, data_dir: str, *, scoring_start: date = SCORING_START
) -> DataFrame:
    """Score recent patients by their risk of missing the second dose, to prioritize follow-up calls."""
    return dropout_risks(read_records(spark, data_dir), scoring_start)
