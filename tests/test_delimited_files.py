"""Test reading and writing delimited extracts. The malformed lines are deliberate, synthetic test data."""

import random

import pytest
from py4j.protocol import Py4JJavaError

from dosemart.model import CONTRACT_COLUMNS
from dosemart.plans.loads.staging import REJECTED_FILES, validate_files
from dosemart.sources.delimited import (
    parse_data_lines,
    resolve_file_layouts,
    read_numbered_lines,
    read_extract,
    write_extract,
)
from tests.comparison import collect_sorted_rows
from tests.inputs import make_csv_lines, make_lines_df, record, make_records_df


def bound(lines, columns):
    return parse_data_lines(lines, resolve_file_layouts(lines, columns), columns)


def test_extract_write_read_round_trip(spark, tmp_path):
    names = [
        'CASA "A"; B',
        "  padded ",
        "null",
        "back\\slash",
        "# note",
        "São Luís",
        "x" * 5000,
        None,
    ]
    records = make_records_df(spark, *(record(site_name=name) for name in names))
    write_extract(records, str(tmp_path / "extract"))
    assert collect_sorted_rows(
        read_extract(spark, str(tmp_path / "extract"))
    ) == collect_sorted_rows(records)


def test_embedded_newline_does_not_split_record(spark, tmp_path):
    write_extract(
        make_records_df(spark, record(site_name="A\r\nB")), str(tmp_path / "extract")
    )
    (row,) = read_extract(spark, str(tmp_path / "extract")).collect()
    assert row.asDict() == record(site_name="A  B")


def test_header_mismatch_raises_instead_of_shifting_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a;b\n1;2\n")
    (tmp_path / "two.csv").write_text("b;a\n2;1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_extract(spark, str(tmp_path)).collect()


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, num_lines in {"long.csv": 900, "short.csv": 3}.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no}\r\n" for line_no in range(1, num_lines + 1))
        )
    lines = read_numbered_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 903
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_columns_resolve_to_first_exact_header_match(spark):
    lines = make_lines_df(
        spark,
        plain=["a;b", "1;2", "", "   ", "3", '"";4;surplus'],
        reordered=['\ufeff"b";x;a;b', "6;x;5;x"],
        other_case=["A;b", "7;8"],
        wide=["a" + ";x" * 500 + ";b", "9" + ";x" * 500 + ";0"],
    )
    assert collect_sorted_rows(bound(lines, ["a", "b"]), "a", "b") == [
        (None, "4"),
        ("1", "2"),
        ("3", None),
        ("5", "6"),
        ("9", "0"),
    ]


def test_random_text_round_trips_through_quoted_and_unquoted_fields(spark):
    rng = random.Random(3)

    def random_text():
        return "".join(
            rng.choices(
                "aa  ;\"\\#'\t\r\n\0\uffff\ufeffã\U0001f3e5", k=rng.randint(0, 3)
            )
        ).rstrip("\\")

    def encode_field(value):
        is_unquoted = (
            ";" not in value and not value.startswith('"') and rng.random() < 0.5
        )
        return value if is_unquoted else '"' + value.replace('"', '\\"') + '"'

    rows = [(random_text(), str(i), random_text()) for i in range(3000)]
    lines = make_lines_df(
        spark, file=["a;b;c", *(";".join(map(encode_field, row)) for row in rows)]
    )
    assert set(collect_sorted_rows(bound(lines, ["a", "b", "c"]), "a", "b", "c")) == {
        (a or None, b, c or None) for a, b, c in rows
    }


def test_parses_very_long_lines(spark):
    lines = make_lines_df(
        spark,
        file=[
            "a;b",
            "1;2" + ";" * 50_000,
            "1;2" + ";" * 20_476,
            f'3;"{"x;" * 100_000}"',
        ],
    )
    assert collect_sorted_rows(bound(lines, ["a", "b"]), "a", "b") == [
        ("1", "2"),
        ("1", "2"),
        ("3", "x;" * 100_000),
    ]


def test_rejected_file_is_reported_with_all_missing_columns(spark, warehouse, caplog):
    lines = make_lines_df(
        spark,
        whole=make_csv_lines([record()]),
        narrow=make_csv_lines([record()], CONTRACT_COLUMNS[2:]),
    )
    assert collect_sorted_rows(validate_files(warehouse, lines), "file_name") == [
        ("whole",)
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_FILES)) == [
        ("narrow", ["paciente_id", "paciente_idade"])
    ]
    assert "narrow, which lacks paciente_id, paciente_idade" in caplog.text


@pytest.mark.parametrize(
    "field, value",
    [('"UBS "X" SUL"', 'UBS "X" SUL'), ('"open', '"open'), ('a"b', 'a"b')],
)
def test_malformed_quotes_parse_consistently_regardless_of_other_fields(
    spark, field, value
):
    lines = make_lines_df(
        spark,
        file=[
            "a;b;c",
            *(
                f"{field};next;{last_field}"
                for last_field in ("short", "x" * 21_000, "\\")
            ),
        ],
    )
    assert (
        collect_sorted_rows(bound(lines, ["a", "b"]), "a", "b") == [(value, "next")] * 3
    )


def test_every_rejected_file_is_logged(spark, warehouse, caplog):
    validate_files(
        warehouse, make_lines_df(spark, **{f"file{i}": ["a;b"] for i in range(51)})
    )
    assert all(f"rejected file{i}," in caplog.text for i in range(51))
