"""Open data exports round-trip every value, and each release fully replaces the previous one."""

import csv
import json
from itertools import product
from pathlib import Path

from dosemart.operators.frames import literal_frame
from dosemart.plans.loads.analysis import get_column_descriptions
from dosemart.plans.loads.open_data import OPEN_DATA, read_downloads, release
from dosemart.sources.tables import build_string_schema
from tests.comparison import collect_sorted_rows

COLUMNS = list(get_column_descriptions())


def make_denormalized_df(spark, *states_and_values):
    rows = [
        [state if name == "institution_state" else value for name in COLUMNS]
        for state, value in states_and_values
    ]
    return literal_frame(spark, rows, build_string_schema(COLUMNS))


def test_arbitrary_text_round_trips_through_spark_and_python_csv_readers(
    spark, warehouse
):
    tokens = [";", '"', "\\", "\n", "\r", " ", "#", "e\u0301", "null"]
    values = [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(tokens, repeat=length)
    ] + ["x" * 50_000]
    df = make_denormalized_df(spark, *(("MA", value) for value in values))
    release(warehouse, df)
    assert collect_sorted_rows(
        read_downloads(spark, warehouse.path(OPEN_DATA)), *COLUMNS
    ) == collect_sorted_rows(df)
    (path,) = Path(warehouse.path(OPEN_DATA)).glob("downloads/download=MA/*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        header, *csv_rows = csv.reader(file, delimiter=";")
    assert (header, sorted(map(tuple, csv_rows))) == (COLUMNS, collect_sorted_rows(df))


def test_release_groups_by_exact_state_and_overwrites_previous_release(
    spark, warehouse
):
    malformed_state = "../" * 200
    manifest_df = release(
        warehouse,
        make_denormalized_df(
            spark,
            ("MA", "a"),
            ("ma", "a"),
            (malformed_state, ""),
            ("", "ab"),
            (None, None),
        ),
    )
    assert collect_sorted_rows(manifest_df.drop("download")) == [
        (None, 2, 1, 36),
        (malformed_state, 1, 0, 600),
        ("MA", 1, 1, 20),
        ("ma", 1, 1, 20),
    ]
    release(warehouse, make_denormalized_df(spark, ("PI", "a")))
    release_dir = Path(warehouse.path(OPEN_DATA))
    assert [path.name for path in release_dir.glob("downloads/download=*")] == [
        "download=PI"
    ]
    assert list(json.loads((release_dir / "dictionary.json").read_text())) == COLUMNS
