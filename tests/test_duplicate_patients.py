"""Test record linkage of patient IDs that likely belong to the same person."""

import random
from itertools import combinations, permutations

from dosemart.plans.identity.clusters import patient_identity_clusters
from dosemart.plans.identity.duplicates import (
    match_walk_ins,
    probable_duplicate_patients,
    score_duplicates,
)
from dosemart.sources.tables import read_records, read_table
from tests.comparison import collect_sorted_rows
from tests.inputs import record, make_records_df

SECOND_DOSE = {"dose": "2ª Dose", "day": "2021-07-30"}


def test_links_ids_with_matching_demographics_and_compatible_doses(spark):
    records = make_records_df(
        spark,
        record(patient="first"),
        record(patient="second", home_city="Pinheiro ", **SECOND_DOSE),
        record(patient="too early", dose="2ª Dose", day="2021-05-03"),
        record(patient="other sex", gender="M", **SECOND_DOSE),
        record(patient="null", **SECOND_DOSE),
        record(patient="complete", day="2021-04-01"),
        record(patient="complete", dose="2ª Dose", day="2021-06-01"),
        *(
            record(patient=patient, born="1950-01-01")
            for patient in ("entered", "again", "again")
        ),
        *(
            record(patient=patient, born="null")
            for patient in ("no birth date", "nor this one")
        ),
    )
    pairs = {
        frozenset(row[:2]): row.evidence for row in score_duplicates(records).collect()
    }
    assert pairs == {
        frozenset(["first", "second"]): "completes_course",
        frozenset(["entered", "again"]): "same_dose",
    }


def test_typical_dose_interval_scores_higher_than_long_interval(spark):
    dose_dates = {"A1": "01-20", "A2": "02-17", "B1": "09-01", "B2": "09-29"}
    records = (
        record(patient=name, dose=f"{name[1]}ª Dose", day=f"2021-{day}")
        for name, day in dose_dates.items()
    )
    pairs = sorted(
        score_duplicates(make_records_df(spark, *records)).collect(),
        key=lambda pair: (-pair.score, pair),
    )
    assert [(*pair[:2], pair.wait_days) for pair in pairs] == [
        ("A2", "A1", 28),
        ("B2", "B1", 28),
        ("B2", "A1", 252),
    ]
    assert pairs[1].score > 0.8 and pairs[2].score < 0.3


def test_returns_exactly_the_pairs_meeting_score_threshold(spark):
    rng = random.Random(7)
    patients = [
        {
            "patient": f"p{i}",
            "day": f"2021-{1 + i // 28:02}-{1 + i % 28:02}",
            "dose": rng.choice(["1ª Dose", "2ª Dose"]),
            "born": f"19{rng.randint(50, 65)}-01-01",
            "postal_area": rng.choice(["1", "2", "3", None]),
            "vaccine": rng.choice(["85", "86", None]),
        }
        for i in range(200)
    ]
    expected_agreements = {
        (second["patient"], first["patient"]): tuple(
            first[field] is not None and first[field] == second[field]
            for field in ("postal_area", "vaccine")
        )
        for first, second in permutations(patients, 2)
        if first["born"] == second["born"]
        and first["dose"] < second["dose"]
        and first["day"] < second["day"]
    }
    records = make_records_df(spark, *(record(**patient) for patient in patients))
    all_pairs = score_duplicates(records, min_score=1e-6).collect()
    assert {
        row[:2]: (row.same_postal_area, row.same_vaccine) for row in all_pairs
    } == expected_agreements
    assert sorted(score_duplicates(records, 0.2).collect()) == sorted(
        row for row in all_pairs if row.score >= 0.2
    )


def test_small_block_yields_all_pairs_and_large_block_yields_none(spark):
    small_block = [record(patient=f"g{i}", postal_area="small") for i in range(4)]
    pairs = score_duplicates(
        make_records_df(
            spark, *small_block, *(record(patient=f"p{i}") for i in range(3000))
        )
    )
    assert sorted(sorted(pair[:2]) for pair in pairs.collect()) == [
        [f"g{i}", f"g{j}"] for i, j in combinations(range(4), 2)
    ]


def test_probabilistic_matches_agree_with_document_based_clusters(spark, large_sample):
    person_by_patient = dict(
        collect_sorted_rows(
            patient_identity_clusters(spark, large_sample), "patient_id", "person_id"
        )
    )
    pairs = probable_duplicate_patients(spark, large_sample).collect()
    confirmed_pairs = {
        pair
        for pair in pairs
        if person_by_patient.get(pair.patient_id, "")
        == person_by_patient.get(pair.other_patient_id)
    }
    likely_pairs = {pair for pair in pairs if pair.score > 0.5}
    assert len(confirmed_pairs) >= 0.95 * (
        len(person_by_patient) - len(set(person_by_patient.values()))
    )
    assert len(likely_pairs & confirmed_pairs) >= 0.95 * len(likely_pairs)


def test_walk_in_matching_meets_precision_and_recall_targets(spark, large_sample):
    records = read_records(spark, large_sample)
    walk_ins = read_table(spark, large_sample, "walk_in_records")
    known_records = records.join(walk_ins, "document_id", "left_anti")
    document_patients = records.join(
        known_records, "paciente_id", "left_semi"
    ).selectExpr("document_id", "paciente_id AS person")
    ground_truth = dict(
        collect_sorted_rows(
            walk_ins.join(document_patients, "document_id"), "paciente_id", "person"
        )
    )
    matches = match_walk_ins(known_records, walk_ins, min_score=0.5).collect()
    is_correct = [
        ground_truth[match.provisional_id] == match.patient_id
        for match in matches
        if match.provisional_id in ground_truth
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) and sum(is_correct) >= 0.5 * len(
        ground_truth
    )


def test_walk_in_with_single_birthdate_typo_matches_with_lower_score(spark):
    birthdates = {
        "right": "1950-03-07",
        "day": "1950-03-17",
        "month": "1950-04-07",
        "year": "1960-03-07",
    }
    birthdates |= {"swapped": "1950-07-03", "two slips": "1960-04-07"}
    known_records = (
        record(
            document=name,
            patient=f"known {name}",
            home_city=name,
            born=birthdates["right"],
        )
        for name in birthdates
    )
    walk_ins = (
        record(patient=name, home_city=name, born=birthdate, **SECOND_DOSE)
        for name, birthdate in birthdates.items()
    )
    matches = match_walk_ins(
        make_records_df(spark, *known_records), make_records_df(spark, *walk_ins)
    ).collect()
    exact_match, *fuzzy_matches = sorted(matches, key=lambda match: -match.score)
    assert (exact_match.provisional_id, str(exact_match.birthdate)) == (
        "right",
        birthdates["right"],
    )
    assert sorted(match.provisional_id for match in fuzzy_matches) == [
        "day",
        "month",
        "swapped",
        "year",
    ]
    assert all(
        match.birthdate is None and match.score < exact_match.score
        for match in fuzzy_matches
    )
    assert all(match.patient_id == f"known {match.provisional_id}" for match in matches)


def test_scores_are_valid_and_deterministic_on_edge_case_records(spark, odd_rows):
    rows = collect_sorted_rows(probable_duplicate_patients(spark, odd_rows))
    assert all(
        patient_id != other_patient_id and 0 < score < 1
        for patient_id, other_patient_id, score, *_ in rows
    )
    assert collect_sorted_rows(probable_duplicate_patients(spark, odd_rows)) == rows
