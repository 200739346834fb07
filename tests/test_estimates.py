"""Test approximate and randomized jobs against exact counts of the same records."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from dosemart.model import CONTRACT_COLUMNS
from dosemart.operators.star import derive_facts
from dosemart.plans.loads.anonymous import (
    fact_with_anonymous_doses,
    build_facts_with_fallback_ids,
    patient_id_repair,
)
from dosemart.plans.loads.subset import (
    SUBSET_FOLDER,
    development_subset,
    sample_patients,
)
from dosemart.plans.reports import estimates
from dosemart.sources.delimited import read_extract
from dosemart.sources.tables import read_records
from tests.brute_force import day_in, has_patient, records_in
from tests.comparison import collect_sorted_rows
from tests.inputs import record, make_records_df

GENERATED_ID_PATTERN = re.compile("[0-9a-f]{32}")


@pytest.fixture(params=["odd_rows", "large_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(patients: set):
    return pytest.approx(len(patients), rel=0.05, abs=2)


def test_estimates_distinct_patients_at_every_grouping_level(spark, data_dir):
    patients_by_group = defaultdict(list)
    for row in filter(has_patient, records_in(data_dir)):
        state = row["estabelecimento_uf"]
        vaccine = row["vacina_codigo"]
        subtotals = [
            ("state", state, None),
            ("vaccine", None, vaccine),
            ("all", None, None),
        ]
        for group in [("detail", state, vaccine), *subtotals]:
            patients_by_group[group].append(row["paciente_id"])
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_patients_report(spark, data_dir).collect()
    }
    assert actual == {
        group: (len(patients), about(set(patients)))
        for group, patients in patients_by_group.items()
    }


def test_cumulative_estimate_counts_returning_patients_once(spark, data_dir):
    weekly_patients = defaultdict(set)
    for row in filter(has_patient, records_in(data_dir)):
        if day := day_in(row["vacina_dataaplicacao"]):
            weekly_patients[
                row["estabelecimento_uf"], day - timedelta(day.weekday())
            ].add(row["paciente_id"])
    expected = {}
    cumulative_patients = defaultdict(set)
    for state, week in sorted(weekly_patients, key=lambda key: key[1]):
        cumulative_patients[state] |= weekly_patients[state, week]
        expected[state, week] = (
            about(weekly_patients[state, week]),
            about(cumulative_patients[state]),
        )
    assert {
        row[:2]: row[2:]
        for row in estimates.approx_running_patients(spark, data_dir).collect()
    } == expected


def test_sketches_merged_from_overlapping_loads_match_single_load(
    spark, warehouse, odd_rows
):
    records = read_records(spark, odd_rows)
    estimates.merge_weekly_sketches(warehouse, records.filter("document_id < 'd5'"))
    sketches = estimates.merge_weekly_sketches(
        warehouse, records.filter("document_id > 'd3'")
    )
    assert collect_sorted_rows(
        estimates.estimate_cumulative_patients(sketches)
    ) == collect_sorted_rows(estimates.approx_running_patients(spark, odd_rows))


def unit_of(row) -> tuple[str, str]:
    return (
        ("patient", row["paciente_id"])
        if has_patient(row)
        else ("document", row["document_id"])
    )


@pytest.mark.parametrize("fraction", [0.01, 0.3])
def test_subset_contains_expected_fraction_of_complete_sampling_units(
    spark, data_dir, fraction
):
    all_units = Counter(map(unit_of, records_in(data_dir)))
    sampled_units = Counter(
        map(
            unit_of,
            development_subset(spark, data_dir, fraction=fraction)
            .toArrow()
            .to_pylist(),
        )
    )
    assert sampled_units.items() <= all_units.items()
    assert abs(len(sampled_units) - fraction * len(all_units)) <= 3 + 4 * math.sqrt(
        fraction * len(all_units)
    )


def test_subset_is_published_as_extract_and_sampled_independently_of_other_records(
    spark, warehouse, medium_sample
):
    subset = development_subset(spark, medium_sample, warehouse.root)
    assert collect_sorted_rows(
        read_extract(spark, warehouse.path(SUBSET_FOLDER))
    ) == collect_sorted_rows(subset)
    filtered_input_sample = sample_patients(
        read_records(spark, medium_sample).filter("document_id < '8'").repartition(3),
        0.01,
    )
    assert collect_sorted_rows(
        filtered_input_sample, "document_id", *CONTRACT_COLUMNS
    ) == collect_sorted_rows(subset.filter("document_id < '8'"))


def test_missing_patient_ids_are_replaced_with_unique_stable_ids(spark, odd_rows):
    repaired = patient_id_repair(spark, odd_rows)
    rows = repaired.collect()
    expected = Counter(
        (row["document_id"], row["paciente_id"], not has_patient(row))
        for row in records_in(odd_rows)
    )
    assert (
        Counter((row.document_id, row.original_id, row.repaired) for row in rows)
        == expected
    )
    assert all(row.patient_id == row.original_id for row in rows if not row.repaired)
    generated_ids = [row.patient_id for row in rows if row.repaired]
    assert len(set(generated_ids)) == len(generated_ids) and all(
        map(GENERATED_ID_PATTERN.fullmatch, generated_ids)
    )
    assert set(repaired.repartition(3).collect()) == set(rows)


def test_fallback_id_depends_only_on_document_id(spark):
    records = [
        record(patient=None),
        record(patient="null"),
        record(patient=None, dose="2ª Dose"),
    ]
    facts = build_facts_with_fallback_ids(
        make_records_df(spark, *records, record(patient=None, document="d2"))
    ).collect()
    assert sorted(Counter(fact.patient_id for fact in facts).values()) == [1, 2]
    assert all(
        fact.anonymous and GENERATED_ID_PATTERN.fullmatch(fact.patient_id)
        for fact in facts
    )
    assert set(
        build_facts_with_fallback_ids(make_records_df(spark, *records)).collect()
    ) < set(facts)


def test_fallback_ids_leave_identified_facts_unchanged(spark, odd_rows):
    identified_facts = (
        fact_with_anonymous_doses(spark, odd_rows)
        .filter("NOT anonymous")
        .drop("anonymous")
    )
    assert collect_sorted_rows(identified_facts) == collect_sorted_rows(
        derive_facts(read_records(spark, odd_rows)).filter("patient_id <> 'null'")
    )
