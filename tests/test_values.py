"""Tests for parsing and repairing individual values. The malformed strings are deliberately synthetic."""

import re
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from dosemart.functions.parsing import (
    age_band,
    age_of,
    day_of,
    dose_kind,
    dose_number,
    instant_of,
    integer_of,
)
from dosemart.functions.text import plain_form
from dosemart.operators.frames import literal_frame
from dosemart.plans.loads.repairs import repair_values
from dosemart.plans.quality.plausibility import check_age_consistency
from dosemart.sources.tables import RECORD_COLUMNS, read_records
from tests.comparison import collect_sorted_rows
from tests.inputs import record, make_records_df

# For each parser: valid inputs with their expected values, and invalid inputs that parse to null.
PARSER_CASES = {
    day_of: (
        {
            "2021-05-03": date(2021, 5, 3),
            "2020-02-29T23:59Z": date(2020, 2, 29),
            "1582-10-10": date(1582, 10, 10),
        },
        [
            "2021-02-29",
            "2021-6-3",
            "03/05/2021",
            " 2021-05-03",
            "0000-00-00",
            "2021-05",
            "+021-05-03",
        ],
    ),
    instant_of: (
        {"2021-05-04T13:07:55.250Z": datetime(2021, 5, 4, 13, 7, 55, 250_000)},
        [
            "2021-05-04",
            "2021-05-04T24:00:00.000Z",
            "2021-05-04T13:07:55Z",
            "2021-05-04T13:07:55.000Z\n",
        ],
    ),
    integer_of: (
        {"0012345": 12345, "-7": -7, "999999999": 999_999_999},
        ["+7", " 47", "34.0", "1234567890", "47\n"],
    ),
    age_of: ({"0": 0, "007": 7, "999": 999}, ["-1", "1000", "\u0664\u0667"]),
    dose_kind: (
        {
            "1ª Dose": "first",
            " 2a dose": "second",
            "3ª Dose": "booster",
            "1º REFORÇO": "booster",
            "Única": "single",
        },
        ["Dose", "Dose 0"],
    ),
}


def apply_parser(spark, parser, inputs):
    df = literal_frame(spark, [(text,) for text in inputs], "text string")
    return dict(map(tuple, df.select("text", parser("text")).collect()))


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parser_accepts_only_expected_format(spark, reader):
    valid_cases, invalid_inputs = PARSER_CASES[reader]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, "", "null", None])}
    assert apply_parser(spark, reader, expected) == expected


def test_dose_number_extracts_first_ascii_digit(spark):
    expected = {"Dose 21": "2", "\u0662 1ª": "1", "Reforço": "", None: None}
    assert apply_parser(spark, dose_number, expected) == expected


def test_oldest_age_band_has_no_upper_bound(spark):
    expected = {"9": 0, "10": 10, "79": 70, "80": 80, "120": 80, "x": None}
    assert (
        apply_parser(spark, lambda column: age_band(age_of(column)), expected)
        == expected
    )


def test_text_normalization_matches_unicodedata(spark):
    names = [
        "São Luís",
        "Sa\u0303o\u00a0 Lui\u0301s ",
        "\tAçaí\u2003",
        "Straße",
        "Øst",
        "한글",
        "1ª",
        "\U0001f3e5",
        "",
    ]

    def normalize_name(name):
        chars = (
            char
            for char in unicodedata.normalize("NFD", name)
            if unicodedata.category(char)[0] != "M"
        )
        return re.sub(r"\s+", " ", "".join(chars).upper()).strip()

    assert apply_parser(spark, plain_form, [*names, None]) == {
        **{name: normalize_name(name) for name in names},
        None: None,
    }


def test_leap_day_birthday_increments_age_on_march_first(spark):
    records_df = make_records_df(
        spark,
        record(born="1980-02-29", day="2021-02-28", age="40"),
        record(born="1980-02-29", day="2021-03-01", age="41"),
    )
    assert collect_sorted_rows(
        check_age_consistency(records_df), "record_count", "matching"
    ) == [(2, 2)]


def test_repair_values_normalizes_to_registry_format_and_lists_repaired_columns(spark):
    clean_record = record(day="2021-05-03T00:00:00.000Z")
    malformed_record = record(
        day="3/5/2021",
        born="1980-2-3",
        age="null",
        site="1",
        group="20-1",
        state=" ma",
        dose="1a DOSE",
    )
    repaired_df = repair_values(make_records_df(spark, clean_record, malformed_record))
    assert [row.asDict() for row in repaired_df.select(*RECORD_COLUMNS).collect()] == [
        clean_record,
        clean_record,
    ]
    assert collect_sorted_rows(repaired_df.select(size("repaired_columns"))) == [
        (0,),
        (7,),
    ]


def test_repair_values_is_idempotent(spark, odd_rows):
    repaired_df = repair_values(read_records(spark, odd_rows)).drop("repaired_columns")
    assert (
        repair_values(repaired_df).select(F.max(size("repaired_columns"))).first()[0]
        == 0
    )
