"""Test the ML jobs: exact columns against brute-force results, and predictions against held-out data."""

import math
import re
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg

from dosemart.plans.models.demand import (
    FORECAST_START,
    dose_demand_forecast,
    forecast_demand,
)
from dosemart.plans.models.dropout import (
    SCORING_START,
    dropout_risks,
    fit_model,
    label_patients,
    second_dose_dropout_model,
)
from dosemart.plans.models.nowcast import NOWCAST_DAY, late_report_nowcast, nowcast
from dosemart.plans.models.segments import institution_segments
from tests.brute_force import day_in, parse_dose_number, has_patient, records_in
from tests.comparison import collect_sorted_rows
from tests.inputs import record, make_records_df


def dose_day(row: dict) -> date | None:
    return day_in(row["vacina_dataaplicacao"])


def group_documents_by_state_and_day(records) -> dict[tuple[str, date], set]:
    documents = defaultdict(set)
    for row in records:
        if row["estabelecimento_uf"] is not None:
            documents[row["estabelecimento_uf"], dose_day(row) or date.max].add(
                row["document_id"]
            )
    return documents


def test_demand_forecast_covers_all_known_states_without_data_leakage(spark, odd_rows):
    documents = group_documents_by_state_and_day(records_in(odd_rows))
    states = sorted({state for state, day in documents if day < FORECAST_START})
    days = [FORECAST_START + timedelta(offset) for offset in range(14)]
    actual = collect_sorted_rows(dose_demand_forecast(spark, odd_rows))
    assert [row[:3] for row in actual] == [
        (state, day, len(documents[state, day])) for state in states for day in days
    ]
    assert all(0 <= row[3] < math.inf for row in actual)

    history_df = make_records_df(
        spark,
        *(
            row
            for row in records_in(odd_rows)
            if (dose_day(row) or date.max) < FORECAST_START
        ),
    )
    assert [
        row[3]
        for row in collect_sorted_rows(forecast_demand(history_df, FORECAST_START, 14))
    ] == [row[3] for row in actual]


@pytest.mark.parametrize("tables", ["medium_sample", "large_sample"])
def test_forecast_beats_four_week_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    documents = group_documents_by_state_and_day(records_in(data_dir))

    def compute_baseline(state):
        return (
            sum(
                len(documents[state, FORECAST_START - timedelta(lag)])
                for lag in range(1, 29)
            )
            / 28
        )

    rows = dose_demand_forecast(spark, data_dir).collect()
    assert sum(abs(row.forecast - row.actual) for row in rows) < sum(
        abs(compute_baseline(row.state) - row.actual) for row in rows
    )


def test_nowcast_has_exact_counts_and_no_data_leakage(spark, odd_rows):
    known_records = [
        row
        for row in records_in(odd_rows)
        if (day_in(row["data_importacao"]) or date.max) < NOWCAST_DAY
    ]
    reported = group_documents_by_state_and_day(known_records)
    final = group_documents_by_state_and_day(records_in(odd_rows))
    states = sorted({state for state, _ in reported})
    keys = [
        (state, NOWCAST_DAY - timedelta(lag))
        for state in states
        for lag in range(14, 0, -1)
    ]
    actual = collect_sorted_rows(late_report_nowcast(spark, odd_rows))
    assert [row[:4] for row in actual] == [
        (*key, len(reported[key]), len(final[key])) for key in keys
    ]
    assert all(row[2] <= row[4] < math.inf for row in actual)

    point_in_time_rows = collect_sorted_rows(
        nowcast(make_records_df(spark, *known_records), NOWCAST_DAY, 14)
    )
    assert [row[4] for row in point_in_time_rows] == [row[4] for row in actual]


def test_nowcast_reduces_error_relative_to_reported_counts(spark, large_sample):
    error_exprs = (
        "sum(abs(estimate - final_count))",
        "sum(abs(reported - final_count))",
    )
    nowcast_error, reported_error = (
        late_report_nowcast(spark, large_sample).selectExpr(*error_exprs).first()
    )
    assert nowcast_error <= 0.6 * reported_error


def test_dropout_labels_are_exact_and_scores_use_only_first_dose(spark, odd_rows):
    records = [
        row for row in records_in(odd_rows) if has_patient(row) and dose_day(row)
    ]
    dose_days = defaultdict(list)
    for row in records:
        dose_days[row["paciente_id"], parse_dose_number(row)].append(dose_day(row))
    first_dose_days = {
        patient: min(days)
        for (patient, dose_number), days in dose_days.items()
        if dose_number == "1"
    }
    scored = {
        patient: day for patient, day in first_dose_days.items() if day >= SCORING_START
    }
    actual = collect_sorted_rows(second_dose_dropout_model(spark, odd_rows))
    assert [row[:3] for row in actual] == [
        (
            patient,
            day,
            not any(
                0 < (second_day - day).days <= 120
                for second_day in dose_days[patient, "2"]
            ),
        )
        for patient, day in sorted(scored.items())
    ]
    assert all(0 <= row[3] <= 1 for row in actual)

    censored_records = [
        row
        for row in reversed(records)
        if row["paciente_id"] not in scored or parse_dose_number(row) == "1"
    ]
    risks_df = dropout_risks(make_records_df(spark, *censored_records), SCORING_START)
    assert collect_sorted_rows(risks_df, "patient_id", "risk") == [
        (row[0], row[3]) for row in actual
    ]


def test_fit_assigns_weights_to_rare_features_and_converges(spark):
    first_doses = [record(patient=f"p{i}", state=f"S{i % 300}") for i in range(599)]
    second_doses = [
        {
            **row,
            "vacina_descricao_dose": "2ª Dose",
            "vacina_dataaplicacao": "2021-06-01",
        }
        for row in first_doses[::3]
    ]
    training_df = label_patients(make_records_df(spark, *first_doses, *second_doses))
    model = fit_model(training_df)
    assert model.weights["state=S299"] > 0 > model.weights["state=S0"]
    # The intercept is not regularized, so at the optimum the mean predicted risk equals the dropout rate.
    assert training_df.select(avg(model.risk())).first()[0] == pytest.approx(
        399 / 599, abs=1e-4
    )


def test_single_class_training_data_produces_risk_scores(spark):
    records_df = make_records_df(
        spark, record(), record(patient="p2", day="2021-07-01")
    )
    assert collect_sorted_rows(
        dropout_risks(records_df, SCORING_START), "patient_id", "risk"
    ) == [("p2", pytest.approx(2 / 3))]


def test_dropout_model_meets_auc_threshold_on_holdout_month(spark, large_sample):
    july_pdf = (
        second_dose_dropout_model(spark, large_sample)
        .where("first_day < '2021-08-01'")
        .toArrow()
        .to_pandas()
    )
    num_positives = july_pdf.dropped.sum()
    num_negatives = (~july_pdf.dropped).sum()
    auc = (
        july_pdf.risk.rank()[july_pdf.dropped].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.6


def test_institution_features_match_brute_force_shares(spark, odd_rows):
    features = defaultdict(list)
    for row in filter(dose_day, records_in(odd_rows)):
        age_match = re.fullmatch("[0-9]{1,3}", row["paciente_idade"] or "")
        cities = {
            row["paciente_endereco_nmmunicipio"],
            row["estabelecimento_municipio_nome"],
        } - {None}
        is_elderly = bool(age_match) and int(age_match[0]) >= 60
        is_weekend = dose_day(row).weekday() >= 5
        features[row["estabelecimento_valor"]].append(
            (is_elderly, is_weekend, parse_dose_number(row) == "1", len(cities) == 2)
        )
    features.pop(None)
    expected = {
        site: tuple(np.mean(rows, axis=0))
        for site, rows in features.items()
        if len(rows) >= 20
    }
    assert {
        row[0]: row[1:5] for row in institution_segments(spark, odd_rows).collect()
    } == expected


def test_segments_are_compact_and_independent_of_partition_count(
    spark, large_sample, configure
):
    rows = collect_sorted_rows(institution_segments(spark, large_sample))
    points = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = pd.DataFrame(points).groupby(segments).mean().to_numpy()
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(segments) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.7 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_rows(institution_segments(spark, large_sample)) == rows
