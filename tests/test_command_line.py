"""End-to-end CLI tests, from input files to query results."""

import json
from pathlib import Path

import pytest

from dosemart.catalog import get_all_jobs, get_job_summary
from dosemart.cli import main
from dosemart.model import CONTRACT_COLUMNS, STAR_NAMES
from dosemart.sources.tables import PAGE_SCHEMA
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.inputs import (
    make_bed_hit,
    body,
    make_csv_lines,
    write_inbox_file,
    pages,
    record,
    make_registry_hit,
    write_tables,
)


@pytest.fixture
def run(warehouse):
    """Provide a function that runs a CLI command against the test warehouse and returns its exit code."""
    return lambda *args: main([*map(str, args), "--warehouse", warehouse.root])


def write_file(path, *records, **csv_options):
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(make_csv_lines(records, **csv_options)), encoding="utf-8")
    return path


def test_tables_are_queryable_by_name_after_full_and_delta_loads(spark, run, tmp_path):
    assert run("load", "--extract", write_file(tmp_path / "extract.csv", record())) == 0
    (tmp_path / "page.json").write_text(
        body(make_registry_hit(patient="p2"), make_registry_hit(patient="p3", day=None))
    )
    assert run("delta", "--responses", tmp_path / "page.json") == 0
    query = "SELECT max(total), (SELECT max(patient_id) FROM quarantine_immunization) AS p FROM supplier_vaccine_report"
    assert run("sql", query, "--save", tmp_path / "answer") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (2, "p3")
    ]


def test_jsonl_delta_load_is_idempotent_and_reports_malformed_lines(
    run, warehouse, tmp_path, capsys
):
    assert (
        run(
            "load",
            "--by-month",
            "--extract",
            write_file(tmp_path / "extract.csv", record()),
        )
        == 0
    )
    # The second line is deliberately truncated.
    lines = [
        body(make_registry_hit(patient="p2")),
        body(make_registry_hit(patient="p3"))[:-1],
        body(make_registry_hit(patient="p4")),
    ]
    (tmp_path / "2021-12-01.jsonl").write_text("\n".join(lines))
    for rows_added in (2, 0):
        assert run("delta", "--response-lines", tmp_path / "2021-12-01.jsonl") == 0
        captured = capsys.readouterr()
        assert f"immunization: {rows_added} rows added" in captured.out
        assert (
            "broken response 2 in" in captured.err
            and "2021-12-01.jsonl: not_json" in captured.err
        )
    assert collect_sorted_rows(warehouse.read("broken_responses"), "response_no") == [
        (2,)
    ]
    assert (
        collect_sorted_rows(warehouse.read("immunization"), "jab_month")
        == [("2021-05",)] * 3
    )
    assert run("delta", "--responses", tmp_path / "2021-12-01.jsonl") == 1
    assert "every response is broken" in capsys.readouterr().err


def test_reports_and_null_checks_do_not_modify_warehouse(
    spark, run, warehouse, tmp_path, caplog
):
    assert (
        run(
            "load",
            "--extract",
            write_file(tmp_path / "extract.csv", record(), record(patient=None)),
        )
        == 0
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert run("report", "supplier_vaccine_report", "--save", tmp_path / "one") == 0
    assert (
        run(
            "run",
            "institution_vaccine_report",
            "--data",
            tmp_path / "none",
            "--save",
            tmp_path / "two",
        )
        == 0
    )
    assert [
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), "total")
        for name in ("one", "two")
    ] == [[(1,)] * 4] * 2
    check_args = ["check-nulls", "staging_immunization", "paciente_id", "vacina_nome"]
    assert (
        run(*check_args, "--expected", 1),
        run(*check_args),
        run(*check_args, "Vacina_Nome", "--expected", 1),
    ) == (0, 1, 1)
    assert "staging_immunization: failed; 1 rows hold a null, not 0" in caplog.text
    assert "invalid; it lacks Vacina_Nome" in caplog.text
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_snapshot_and_release_read_from_stored_tables(spark, run, tmp_path):
    records = [record(), record(vaccine="86", imported="2021-05-10T00:00:00.000Z")]
    data_dir = write_tables(tmp_path / "data", vaccination_records=records)
    assert (
        run("run", "weekly_snapshot_backfill", "--data", data_dir)
        == run("run", "analysis_table", "--data", data_dir)
        == 0
    )
    for day, vaccines in {
        "2021-05-03": [],
        "2021-05-10": [("85",)],
        "2021-05-17": [("86",)],
    }.items():
        assert run("snapshot", day, "--save", tmp_path / day) == 0
        assert (
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path / day)), "vacina_codigo"
            )
            == vaccines
        )
    assert run("release", "--to", tmp_path / "site") == 0
    assert list((tmp_path / "site").glob("open_data/downloads/download=MA/*.csv"))


def test_reload_supports_diff_and_rollback(spark, run, warehouse, tmp_path):
    (tmp_path / "weekly.args").write_text(
        f"load\n--extract\n{tmp_path / 'extract.csv'}\n"
    )
    for patients in (["p1", "p2"], ["p2", "p3", "p4"]):
        write_file(
            tmp_path / "extract.csv", *(record(patient=patient) for patient in patients)
        )
        assert run(f"@{tmp_path / 'weekly.args'}") == 0
    assert run("diff", "--save", tmp_path / "diff") == 0
    assert {("patient", 1, 2, 1), ("vaccines", 1, 0, 0)} < set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "diff")))
    )
    assert run("rollback", "patient") == 0
    assert collect_sorted_rows(warehouse.read("patient"), "id") == [("p1",), ("p2",)]


def test_failed_quality_gate_is_reported_with_exit_code_1(
    run, warehouse, tmp_path, capsys
):
    write_file(tmp_path / "states" / "MA.csv", record())
    write_file(
        tmp_path / "states" / "PI.csv",
        record(vaccine="86", city=None),
        columns=CONTRACT_COLUMNS[::-1],
    )
    assert run("load", "--state-files", tmp_path / "states") == 1
    assert (
        "table health_institution failed its gate: nulls in city"
        in capsys.readouterr().err
    )
    assert collect_sorted_rows(warehouse.read("vaccines"), "id") == [("85",), ("86",)]


def test_missing_table_is_reported(run, capsys):
    assert run("audit") == 1
    assert "table vaccines has not been published" in capsys.readouterr().err


def test_contract_file_can_require_additional_columns(run, tmp_path, capsys):
    (tmp_path / "contract.json").write_text(json.dumps({"vacina_lote": "The lot"}))
    extract_path = write_file(
        tmp_path / "extract.csv", record(), columns=CONTRACT_COLUMNS
    )
    assert (
        run("load", "--extract", extract_path, "--contract", tmp_path / "contract.json")
        == 1
    )
    assert "lacks these contract columns: vacina_lote" in capsys.readouterr().err


def test_stream_ingests_available_files(run, warehouse, tmp_path):
    inbox = write_inbox_file(
        tmp_path / "inbox", pages(body(make_bed_hit(occupied=10))), PAGE_SCHEMA
    )
    assert run("stream", "live_bed_board", "--inbox", inbox) == 0
    assert collect_sorted_rows(warehouse.read("live_bed_board"), "is_full") == [(True,)]


def test_job_accepts_only_valid_settings(spark, tmp_path):
    job_args = [
        "run",
        "second_dose_overdue",
        "--data",
        write_tables(tmp_path / "data", vaccination_records=[record()]),
    ]
    assert (
        main(
            [
                *job_args,
                "--set",
                "as_of=2021-06-03",
                "--set",
                "wait_days=28",
                "--save",
                str(tmp_path / "list"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "list")), "days_overdue"
    ) == [(3,)]
    assert (
        main([*job_args, "--set", "as_of=soon"])
        == main([*job_args, "--set", "colour=red"])
        == 1
    )


def test_prints_job_list_and_data_dictionary(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    main(["dictionary"])
    data_dictionary = json.loads(capsys.readouterr().out)
    assert tuple(data_dictionary) == STAR_NAMES
    assert (
        data_dictionary["immunization"]["columns"]["vaccines_id"]["points_at"]
        == "vaccines.id"
    )


def test_documentation_lists_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, job in get_all_jobs().items()
        if f"`{name}`" not in jobs_doc or get_job_summary(job) not in jobs_doc
    ] == []
