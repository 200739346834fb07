"""Probabilistic record linkage to find duplicate patient IDs, even when they share no document.

Two IDs form a candidate pair if they match on birth date, sex and home city, and their doses are
compatible: either both record the same dose, or one has only a first dose and the other only a later second.

A default birth date in a large city would produce billions of pairs. To avoid this, candidates are first
counted per attribute agreement pattern and time period. More competing candidates mean a lower score,
so blocks that cannot reach the minimum score are pruned before any pairs are generated.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    unix_date,
    upper,
    when,
    xxhash64,
)

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.functions.text import plain_form
from dosemart.operators.courses import IS_FIRST, IS_SECOND, select_dated_doses
from dosemart.operators.joins import (
    LookupTable,
    find_hot_keys,
    key_hash,
    bloom_semi_join,
    salted_join,
)
from dosemart.operators.versions import latest_per_key
from dosemart.sources.tables import read_records, read_table
from dosemart.storage.scratch import store

MIN_SCORE = 0.1

# Base log-odds of a match for each type of dose evidence, and the weight added by each matching attribute.
_SAME_DOSE_LOG_ODDS = -0.5
_COMPLETED_COURSE_LOG_ODDS = -2.0
_DETAIL_LOG_ODDS = {"postal_area": 3.0, "vaccine": 1.0}

# Partial birth dates that tolerate a wrong day, month or year, or a swapped day and month,
# and the log-odds penalty for a pair that matches only on a partial date.
_BIRTHDATE_PARTS = (
    "year(birthdate), month(birthdate)",
    "year(birthdate), day(birthdate)",
    "month(birthdate), day(birthdate)",
    "year(birthdate), array_sort(array(month(birthdate), day(birthdate)))",
)
_BIRTHDATE_MISMATCH_PENALTY = 1.5

# Typical range of days between first and second doses, and the log-odds penalty per day outside it.
_TYPICAL_DOSE_INTERVAL_DAYS = (21, 90)
_PENALTY_PER_EARLY_DAY = 0.15
_PENALTY_PER_LATE_DAY = 0.02

# First doses in the same period are competing candidates. Doses beyond the maximum interval never form a course.
_PERIOD_DAYS = 91
_MAX_DOSE_INTERVAL_DAYS = 4 * _PERIOD_DAYS

_AGREEMENT_COLUMNS = tuple(f"same_{attribute}" for attribute in _DETAIL_LOG_ODDS)
_MATCH_RESULT_COLUMNS = (
    "score",
    "evidence",
    *_AGREEMENT_COLUMNS,
    "wait_days",
    "rivals",
    "birthdate",
)

# All other exact-match fields are hashed into `block`, which only has to distinguish people with the same birth date.
_BLOCKING_KEYS = ("birthdate", "block")


def _get_doses_with_demographics(records: DataFrame) -> DataFrame:
    """Return doses of patients with a known birth date, sex and residence. `person` is a hash of sex and residence."""
    sex_column = "paciente_enumsexobiologico"
    state_column = "paciente_endereco_uf"
    city_column = "paciente_endereco_nmmunicipio"
    normalized_cities = LookupTable(
        records.select(city_column)
        .distinct()
        .withColumn("plain_city", plain_form(city_column))
    )
    doses = select_dated_doses(
        normalized_cities.join_to(
            records.dropna(subset=[sex_column, state_column, city_column]),
            [city_column],
        ),
        day_of("paciente_datanascimento").alias("birthdate"),
        xxhash64(sex_column, upper(state_column), "plain_city").alias("person"),
        expr(
            "nvl2(paciente_endereco_cep, xxhash64(paciente_endereco_cep), NULL) AS postal_area"
        ),
        expr("nvl2(vacina_codigo, xxhash64(vacina_codigo), NULL) AS vaccine"),
    )
    return store(doses.drop("vaccines_id")).filter("birthdate IS NOT NULL")


def _build_candidates(doses: DataFrame) -> DataFrame:
    """Build candidate rows, flagged as probes (`seeks`), targets (`offers`) or both.

    A probe can only match targets in the same block with a lower `turn`.
    """
    same_dose_candidates = doses.selectExpr(
        "patient_id",
        "birthdate",
        "xxhash64(person, day, number) AS block",
        "xxhash64(patient_id) AS turn",
        "true AS seeks",
        "true AS offers",
        *_DETAIL_LOG_ODDS,
    )
    incomplete_courses = (
        doses.filter(f"{IS_FIRST} OR {IS_SECOND}")
        .groupBy("patient_id")
        .agg(
            expr(f"every({IS_SECOND}) AS seeks"),
            expr(f"every({IS_FIRST}) AS offers"),
            F.min(
                struct(
                    unix_date("day").alias("turn"),
                    "birthdate",
                    "person",
                    *_DETAIL_LOG_ODDS,
                )
            ).alias("dose"),
        )
        .filter("seeks OR offers")
        .select("patient_id", "seeks", "offers", "dose.*")
        .withColumnRenamed("person", "block")
    )
    return same_dose_candidates.unionByName(store(incomplete_courses))


def _block_by_partial_birthdate(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into one block per partial birth date, and set `birthdate` to null."""
    blocks = (
        expr(f"xxhash64(block, {index}, {parts})")
        for index, parts in enumerate(_BIRTHDATE_PARTS)
    )
    return candidates.withColumn("block", explode(array(*blocks))).withColumn(
        "birthdate", lit(None).cast("date")
    )


def _prune_blocks(candidates: DataFrame) -> DataFrame:
    """Prune blocks where no target precedes a probe (the vast majority), and deduplicate by ID and block."""
    viable_blocks = (
        candidates.groupBy(key_hash(_BLOCKING_KEYS))
        .agg(
            expr(
                "min(turn) FILTER (WHERE offers) < max(turn) FILTER (WHERE seeks) AS promising"
            )
        )
        .filter("promising")
    )
    return (
        bloom_semi_join(candidates, _BLOCKING_KEYS, viable_blocks)
        .groupBy("patient_id", *_BLOCKING_KEYS, "turn", "seeks", "offers")
        .agg(*(F.max(attribute).alias(attribute) for attribute in _DETAIL_LOG_ODDS))
    )


def _block_by_agreement_pattern(candidates: DataFrame) -> DataFrame:
    """Explode each candidate into one block per subset of its non-null attributes, keyed by their values."""

    def build_sub_block(pattern: tuple[bool, ...]) -> Column:
        shared_attributes = (
            attribute
            for attribute, agrees in zip(_DETAIL_LOG_ODDS, pattern, strict=True)
            if agrees
        )
        flags = (
            lit(agrees).alias(name)
            for name, agrees in zip(_AGREEMENT_COLUMNS, pattern, strict=True)
        )
        return struct(
            xxhash64("block", *map(lit, pattern), *shared_attributes).alias("block"),
            *flags,
        )

    sub_blocks = array(
        *map(build_sub_block, product((True, False), repeat=len(_DETAIL_LOG_ODDS)))
    )
    return (
        candidates.select(*candidates.drop("block").columns, inline(sub_blocks))
        .filter(
            " AND ".join(
                f"({attribute} IS NOT NULL OR NOT same_{attribute})"
                for attribute in _DETAIL_LOG_ODDS
            )
        )
        .drop(*_DETAIL_LOG_ODDS)
    )


def _bucket_by_period(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the targets with their `period`, and the probes exploded over every period that may contain a match."""

    def build_period_sql(lookback_days: int) -> str:
        return (
            f"if(seeks AND offers, 0, floor((turn - {lookback_days}) / {_PERIOD_DAYS}))"
        )

    probe_periods = f"explode(sequence({build_period_sql(_MAX_DOSE_INTERVAL_DAYS)}, {build_period_sql(1)})) AS period"
    targets = candidates.filter("offers").selectExpr(
        "*", f"{build_period_sql(0)} AS period"
    )
    return targets, candidates.filter("seeks").selectExpr("*", probe_periods)


def _match_probability(penalty: Column | float = 0.0) -> Column:
    """Compute the match probability from evidence type, matching attributes, competing candidates and a log-odds penalty."""
    log_odds = when(expr("seeks AND offers"), _SAME_DOSE_LOG_ODDS).otherwise(
        _COMPLETED_COURSE_LOG_ODDS
    )
    for attribute, weight in _DETAIL_LOG_ODDS.items():
        log_odds += when(col(f"same_{attribute}"), weight).otherwise(0.0)
    log_odds -= when(col("birthdate").isNull(), _BIRTHDATE_MISMATCH_PENALTY).otherwise(
        0.0
    )
    return 1 / (1 + (1 + col("rivals")) * exp(penalty - log_odds))


def _dose_interval_penalty() -> Column:
    interval, (min_days, max_days) = col("wait_days"), _TYPICAL_DOSE_INTERVAL_DAYS
    return greatest(
        (min_days - interval) * _PENALTY_PER_EARLY_DAY,
        (interval - max_days) * _PENALTY_PER_LATE_DAY,
        lit(0.0),
    )


def score_duplicates(records: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return one row per (`patient_id`, `other_patient_id`) pair scoring at least `min_score`, with its evidence.

    For a completed course, `patient_id` has the second dose, `other_patient_id` has the first, and `wait_days`
    is the interval between them. `rivals` counts the other IDs in the same period that match equally well.
    The number of matches per ID is bounded in inverse proportion to `min_score`.
    """
    return _score_candidates(
        _build_candidates(_get_doses_with_demographics(records)), min_score
    )


def _score_candidates(candidates: DataFrame, min_score: float) -> DataFrame:
    if not 0 < min_score < 1:
        raise ValueError("min_score must lie between 0 and 1")
    targets, probes = _bucket_by_period(
        _block_by_agreement_pattern(store(_prune_blocks(candidates)))
    )
    join_keys = [*_BLOCKING_KEYS, "period"]
    eligible_blocks = (
        targets.groupBy(*join_keys, "seeks", "offers", *_AGREEMENT_COLUMNS)
        .agg(expr("count(*) - 1 - int(seeks) AS rivals"))
        .filter((col("rivals") >= 0) & (_match_probability() >= min_score))
        .select(*join_keys, "rivals")
    )
    eligible_targets = salted_join(
        targets, eligible_blocks, join_keys, find_hot_keys(targets, join_keys)
    ).selectExpr(
        *join_keys, "patient_id AS other_patient_id", "turn AS other_turn", "rivals"
    )
    pairs = (
        salted_join(
            probes, eligible_targets, join_keys, find_hot_keys(probes, join_keys)
        )
        .withColumn("wait_days", expr("if(offers, NULL, int(turn - other_turn))"))
        .filter(
            f"other_turn < turn AND (offers OR wait_days <= {_MAX_DOSE_INTERVAL_DAYS})"
        )
        .withColumn("score", _match_probability(_dose_interval_penalty()))
        .filter(col("score") >= min_score)
        .withColumn("evidence", expr("if(offers, 'same_dose', 'completes_course')"))
    )
    return latest_per_key(
        pairs, ["patient_id", "other_patient_id"], _MATCH_RESULT_COLUMNS
    )


def match_walk_ins(
    records: DataFrame, walk_ins: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Find probable patient matches for the `provisional_id` of each walk-in dose not yet in `records`.

    The matched `patient_id` may also be provisional if the person came twice without identification. Birth dates
    are reported verbally, so a single error only lowers the score; such matches have a null `birthdate`.
    """
    unregistered = store(
        walk_ins.join(
            records.select("document_id").distinct(), "document_id", "left_anti"
        )
    )
    symmetric_pairs_sql = "stack(2, patient_id, other_patient_id, other_patient_id, patient_id) AS (provisional_id, partner_id)"
    candidates = _build_candidates(
        _get_doses_with_demographics(records.unionByName(unregistered))
    )
    walk_in_candidates = bloom_semi_join(
        candidates, ["patient_id"], unregistered.selectExpr("paciente_id AS patient_id")
    )
    fuzzy_candidates = bloom_semi_join(
        _block_by_partial_birthdate(candidates),
        ["block"],
        _block_by_partial_birthdate(walk_in_candidates),
    )
    return (
        _score_candidates(candidates.unionByName(fuzzy_candidates), min_score)
        .selectExpr(symmetric_pairs_sql, "* EXCEPT (patient_id, other_patient_id)")
        .join(
            unregistered.selectExpr("paciente_id AS provisional_id").distinct(),
            "provisional_id",
            "left_semi",
        )
        .withColumnRenamed("partner_id", "patient_id")
    )


@job
def probable_duplicate_patients(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score pairs of probable duplicate patient IDs for manual review by registry staff."""
    return score_duplicates(read_records(spark, data_dir), min_score)


@job
def walk_in_patient_matches(
    spark: SparkSession, data_dir: str, *, min_score: float = MIN_SCORE
) -> DataFrame:
    """Suggest patient matches for doses that were given without identification and are not yet registered."""
    return match_walk_ins(
        read_records(spark, data_dir),
        read_table(spark, data_dir, "walk_in_records"),
        min_score,
    )
