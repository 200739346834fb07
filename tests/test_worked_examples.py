"""Tests of job output against hand-computed results, covering ties, nulls and boundary dates."""

from datetime import date, datetime

import pytest

from dosemart.catalog import get_all_jobs
from tests.comparison import collect_sorted_rows
from tests.inputs import (
    make_bed_hit,
    body,
    pages,
    record,
    make_registry_hit,
    write_tables,
)

EARLY = "2021-05-04T00:00:00.000Z"
LATE = "2021-06-04T00:00:00.000Z"
SECOND_DOSE = "2ª Dose"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given records, with each feed's hits written as a single page."""

    def run_job(job_name, *records, beds=(), hits=()):
        hits_by_table = {"bed_pages": beds, "vaccination_pages": hits}
        pages_by_table = {
            table: pages(body(*feed_hits))
            for table, feed_hits in hits_by_table.items()
            if feed_hits
        }
        return get_all_jobs()[job_name](
            spark,
            write_tables(
                tmp_path / "data", vaccination_records=records, **pages_by_table
            ),
        )

    return run_job


def may_date(day: int) -> date:
    return date(2021, 5, day)


def make_travel_records(*trips: str) -> list[dict]:
    """Build records from strings of the form "<patient> <home city> <site city>"."""
    return [
        record(patient=patient, home_city=home_city, city=site_city)
        for patient, home_city, site_city in map(str.split, trips)
    ]


def test_geography_rollup(run):
    result_df = run(
        "geography_rollup",
        record(site="1", city="OLD", imported=EARLY),
        record(site="1", city="A", patient="null", imported=LATE),
        record(site="2", city="A"),
        record(site="2", city="A", patient="p2"),
        record(site="2", city="A", patient="p2"),
        record(site="3", city=None),
        record(site=None, patient="p3"),
    )
    assert collect_sorted_rows(result_df) == [
        ("city", "MA", None, None, 1, 1, 0.2),
        ("city", "MA", "A", None, 4, 2, 0.8),
        ("country", None, None, None, 5, 2, None),
        ("institution", "MA", None, "3", 1, 1, 1.0),
        ("institution", "MA", "A", "1", 2, 1, 0.5),
        ("institution", "MA", "A", "2", 2, 2, 0.5),
        ("state", "MA", None, None, 5, 2, 1.0),
    ]


def test_analysis_table(run):
    result_df = run(
        "analysis_table",
        record(
            age="50", site_name="Z", supplier="Z", category_name="Z", imported=EARLY
        ),
        record(
            age="10", site_name="B", supplier=None, category_name="A", imported=LATE
        ),
        record(age="9", site_name="A", supplier=None, category_name="A", imported=LATE),
        record(age="99", site_name="ZZ", imported=None),
        record(
            patient="null",
            site=None,
            vaccine=None,
            category_name="just later",
            imported=LATE[:-2] + "1Z",
        ),
        record(
            patient="p2",
            category=None,
            category_name=None,
            site="2",
            vaccine="2",
            group_name="odd",
            imported="x",
        ),
    )
    assert collect_sorted_rows(
        result_df,
        "patient_id",
        "age",
        "institution_name",
        "category_name",
        "group_name",
        "supplier",
    ) == [
        ("null", None, None, "just later", "odd", None),
        ("p1", "9", "B", "just later", "odd", None),
        ("p2", "41", "POSTO CENTRAL", "N/A", "odd", "LAB NORTE"),
    ]


def test_institution_history(run):
    names_by_day = {1: "ZZA", 2: "Z", 5: "ZA", 9: "Z"}
    result_df = run(
        "institution_history",
        *(
            record(day=f"2021-05-0{day}", site_name=name)
            for day, names in names_by_day.items()
            for name in names
        ),
        record(day="2021-05-10", site_name="Z"),
        record(day="2021-05-10", site_name="Z", city=None),
        record(day="2021-05-11T00:00:00.000Z", site_name="Z", city=None),
        record(day="2021-02-30", site_name="never"),
        record(site=None),
    )
    assert collect_sorted_rows(
        result_df, "version", "name", "city", "valid_from", "valid_to"
    ) == [
        (1, "Z", "PINHEIRO", may_date(1), may_date(5)),
        (2, "A", "PINHEIRO", may_date(5), may_date(9)),
        (3, "Z", "PINHEIRO", may_date(9), may_date(10)),
        (4, "Z", None, may_date(10), None),
    ]


def test_bed_daily_occupancy(run):
    bed_hits = [
        make_bed_hit("1", "2021-05-01T23:59:59.999Z", beds=10, occupied=5),
        make_bed_hit("1", "2021-05-01T23:59:59.999Z", beds=4, occupied=6),
        make_bed_hit("2", "2021-05-02T00:00:00.000Z", beds=6, occupied=0),
        make_bed_hit("2", "2021-05-04T12:00:00.000Z", beds=0, occupied=1, state=None),
        make_bed_hit("2", "2021-05-05T12:00:00.000Z", beds=-1),
        make_bed_hit("3", "2021-05-05"),
        make_bed_hit(None),
    ]
    assert collect_sorted_rows(run("bed_daily_occupancy", beds=bed_hits)) == [
        *((None, may_date(day), 1, 0, 1, None) for day in range(4, 11)),
        ("MA", may_date(1), 1, 4, 6, 1.5),
        *(("MA", may_date(day), 2, 10, 6, 0.6) for day in (2, 3)),
        *(("MA", may_date(day), 1, 4, 6, 1.5) for day in range(4, 8)),
    ]


def test_doses_with_bed_pressure(run):
    bed_hits = [
        make_bed_hit(time="2021-05-01T23:59:59.000Z", beds=9, occupied=1),
        make_bed_hit(time="2021-05-01T23:59:59.000Z", beds=8, occupied=2),
        make_bed_hit(time="2021-05-02T00:00:00.000Z", beds=7, occupied=3),
    ]
    days = ["2021-05-01", "2021-05-02", "2021-05-02", "2022-01-01", "soon"]
    result_df = run(
        "doses_with_bed_pressure",
        *(record(day=day) for day in days),
        record(site="1"),
        beds=bed_hits,
    )
    assert collect_sorted_rows(
        result_df, "jab_date", "notified_at", "beds", "occupied"
    ) == [
        ("2021-05-01", None, None, None),
        ("2021-05-02", datetime(2021, 5, 1, 23, 59, 59), 8, 2),
        ("2022-01-01", datetime(2021, 5, 2), 7, 3),
        ("soon", None, None, None),
    ]


def test_city_catchment_hubs(run):
    # City sizes: A 0, B 2, C 2, D 3. The flows from A tie; B's largest flow goes to C, which is no larger than B.
    travel_records = make_travel_records(
        "1 A B",
        "1 A B",
        "2 A C",
        "2 B C",
        "3 B C",
        "4 B D",
        "5 D D",
        "6 D D",
        "7 D B",
        "null A D",
    )
    assert collect_sorted_rows(
        run("city_catchment_hubs", *travel_records),
        "city",
        "next_city",
        "hub_city",
        "hops",
    ) == [
        ("A", "B", "D", 2),
        ("B", "D", "D", 1),
        ("C", None, "C", 0),
        ("D", None, "D", 0),
    ]


def test_cross_city_flows(run):
    travel_records = make_travel_records(
        "1 A B", "1 A B", "1 A a", "2 A B", "3 A A", "4 A A", "5 B A", "null B A"
    )
    result_df = run(
        "cross_city_flows",
        *travel_records,
        record(patient="6", home_city="B", city=None),
    )
    assert collect_sorted_rows(
        result_df,
        "home_city",
        "site_city",
        "patients",
        "reverse_patients",
        "home_share",
    ) == [
        ("A", "B", 2, 1, 0.5),
        ("A", "a", 1, 0, 0.25),
        ("B", "A", 1, 2, 1.0),
    ]


def test_institution_pauses(run):
    active_day_records = (
        record(day=f"2021-05-{day:02}", patient=None)
        for day in (1, 8, 9, 9, 10, 18, 31)
    )
    result_df = run(
        "institution_pauses",
        *active_day_records,
        record(day="2021-05-32"),
        record(site=None, day="2021-05-14"),
    )
    assert collect_sorted_rows(result_df) == [
        ("0000001", may_date(11), may_date(17), 7, 3),
        ("0000001", may_date(19), may_date(30), 12, 1),
    ]


def test_dose_sequence_anomalies(run):
    result_df = run(
        "dose_sequence_anomalies",
        *(record(patient="proper", site=site) for site in ("1", "1", None)),
        record(patient="proper", dose=SECOND_DOSE, day="2021-05-04"),
        *(
            record(patient="same day", dose=dose, site=dose)
            for dose in ("1ª Dose", SECOND_DOSE)
        ),
        *(
            record(patient="seconds", dose=SECOND_DOSE, day=day)
            for day in ("2021-05-03", "2021-05-04")
        ),
        record(patient="seconds", day="no day"),
        *(
            record(patient="firsts", day=day)
            for day in ("2021-05-03", "2021-05-03T00:00:00.000Z", "2021-06-03")
        ),
        record(patient="null", dose=SECOND_DOSE),
    )
    assert collect_sorted_rows(result_df) == [
        ("firsts", "first_repeated", 2),
        ("same day", "second_not_after_first", 1),
        ("same day", "two_sites_one_day", 1),
        ("seconds", "second_repeated", 2),
        ("seconds", "second_without_first", 2),
    ]


def test_null_gate_report(run):
    categories = [(None, None), (None, None), ("0", "N/A"), ("", "null")]
    result_df = run(
        "null_gate_report",
        *(
            record(patient=None, supplier=None, category=code, category_name=name)
            for code, name in categories
        ),
    )
    assert result_df.count() == 12
    assert collect_sorted_rows(
        result_df.filter("table_name IN ('category', 'patient', 'vaccines')")
    ) == [
        ("raw", "category", 3, 1, ["id", "name"], True, False),
        ("raw", "patient", 0, 0, [], False, False),
        ("raw", "vaccines", 1, 1, ["supplier"], True, False),
        ("staged", "category", 2, 0, [], True, True),
        ("staged", "patient", 0, 0, [], False, False),
        ("staged", "vaccines", 1, 1, ["supplier"], True, False),
    ]


def test_booster_due_list(run):
    # 4 July is exactly 150 days before the recall date, 1 December.
    doses = [
        ("on the day", SECOND_DOSE, "07-04"),
        ("a day short", SECOND_DOSE, "07-05"),
        ("single", "Única", "07-01"),
        ("single", "Reforço", "07-01"),
        ("single", "Reforço", "12-02"),
        ("boosted", SECOND_DOSE, "03-01"),
        ("boosted", "3ª Dose", "12-01"),
        ("started", "1ª Dose", "01-20"),
        ("null", SECOND_DOSE, "03-01"),
    ]
    result_df = run(
        "booster_due_list",
        *(
            record(patient=patient, dose=dose, day=f"2021-{day}")
            for patient, dose, day in doses
        ),
    )
    assert collect_sorted_rows(result_df) == [
        ("on the day", date(2021, 7, 4), date(2021, 12, 1)),
        ("single", date(2021, 7, 1), date(2021, 11, 28)),
    ]


def test_vaccine_lot_usage(run):
    result_df = run(
        "vaccine_lot_usage",
        record(document="1", lot="WRONG", imported=EARLY),
        record(document="1", lot=" l1", imported=LATE),
        record(document="2", site="2", state="PI", day="2021-05-09"),
        record(document="3", site=None, state=None, day="soon"),
        record(document="4", lot=" "),
    )
    assert collect_sorted_rows(result_df) == [
        ("85", None, 1, 1, 1, may_date(3), may_date(3)),
        ("85", "L1", 3, 2, 2, may_date(3), may_date(9)),
    ]


def test_weekly_snapshot_backfill(run):
    # 9 May and 10 May 2021 are a Sunday and a Monday. The page is fetched on 1 December.
    result_df = run(
        "weekly_snapshot_backfill",
        record(document="moved", imported="2021-05-09T23:59:59.000Z"),
        record(document="moved", imported="2021-05-10T00:00:00.000Z", day="soon"),
        record(document="undated", imported=None, day="2021-04-01"),
        record(
            document="undated", imported="2021-05-10T00:00:00.000Z", day="2021-04-02"
        ),
        hits=[
            make_registry_hit("cancelado", document="moved", imported=LATE),
            make_registry_hit(document="undated"),
        ],
    )
    assert collect_sorted_rows(
        result_df, "dose_month", "run_day", "documents", "entered", "departed"
    ) == [
        ("2021-04", may_date(10), 1, 1, 0),
        ("2021-04", may_date(17), 1, 0, 0),
        ("2021-04", date(2021, 12, 6), 1, 0, 0),
        ("2021-05", may_date(10), 1, 1, 0),
        ("2021-05", may_date(17), 0, 0, 1),
        ("unknown", may_date(17), 1, 1, 0),
        ("unknown", date(2021, 12, 6), 0, 0, 1),
    ]


def test_published_report_changes(run):
    registry_hits = [
        make_registry_hit(patient="p3", supplier="Lab Norte"),
        make_registry_hit(patient="p4", day=None),
    ]
    result_df = run(
        "published_report_changes", record(), record(patient="p2"), hits=registry_hits
    )
    assert collect_sorted_rows(
        result_df.filter("level IN ('name', 'all')").drop("level", "vaccine")
    ) == [
        ("institution", "# Total Institution", 2, 6, 2, 2),
        ("institution", "POSTO CENTRAL", 2, 6, 2, 2),
        ("supplier", "# Total Supplier", 2, 6, 2, 2),
        ("supplier", "LAB NORTE", 2, 3, 1, 0),
        ("supplier", "Lab Norte", 0, 3, 1, 2),
    ]


def test_merged_identity_star(run):
    result_df = run(
        "merged_identity_star",
        record(patient="a", site="07", site_name="OLD", imported=EARLY),
        record(
            patient="b", site="7", site_name="NEW", born="1981-01-01", imported=LATE
        ),
        record(patient="null", site=None),
    )
    assert collect_sorted_rows(
        result_df,
        "patient_id",
        "health_institution_id",
        "birthdate",
        "institution_name",
        "source_facts",
    ) == [
        ("a", "07", "1981-01-01", "NEW", 2),
        ("null", None, None, None, 1),
    ]


def test_duplicate_report_distinguishes_exact_duplicates_versions_and_reentered_doses(
    run,
):
    # The two versions differ only in which column is null.
    first_version = record(document="d1") | {"vacina_lote": "x", "sistema_origem": None}
    second_version = record(document="d1") | {
        "vacina_lote": None,
        "sistema_origem": "x",
    }
    report_df = run(
        "duplicate_record_report",
        first_version,
        first_version,
        second_version,
        record(document="d2"),
        record(patient="alone"),
    )
    assert collect_sorted_rows(
        report_df, "record_count", "distinct_rows", "documents"
    ) == [(4, 3, 2)]
