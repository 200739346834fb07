"""Tests that streams converge to their SQL results regardless of batching, ordering, duplicates or interruptions."""

import random
from itertools import count

import pytest
from dosemart.sources.tables import PAGE_SCHEMA, RECORD_SCHEMA
from dosemart.storage.files import FileSystem
from dosemart.storage.retention import RETAINED_VERSIONS_SETTING
from dosemart.streaming import boards, counts
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.inputs import (
    make_bed_hit,
    body,
    write_inbox_file,
    pages,
    record,
    make_registry_hit,
    write_tables,
)


def test_late_arriving_first_dose_recomputes_second_dose(warehouse, tmp_path):
    stream = boards.PatientStatusStream(warehouse)

    def ingest_and_get_status(*doses):
        stream.catch_up(
            write_inbox_file(
                tmp_path / "inbox",
                [record(dose=dose, day=day) for dose, day in doses],
                RECORD_SCHEMA,
            )
        )
        return collect_sorted_rows(
            stream.result().selectExpr("status", "string(second_day)")
        )

    assert ingest_and_get_status(
        ("2ª Dose", "2021-04-01"), ("2ª Dose", "2021-08-01")
    ) == [("other", None)]
    assert ingest_and_get_status(("1ª Dose", "2021-06-01")) == [
        ("complete", "2021-08-01")
    ]
    assert ingest_and_get_status(("1ª Dose", "2021-03-01")) == [
        ("complete", "2021-04-01")
    ]


def test_running_stream_regroups_corrected_document_and_deletes_empty_group(
    warehouse, tmp_path
):
    stream = counts.NetDocumentsStream(warehouse)
    inbox = tmp_path / "inbox"
    query = stream.follow(
        write_inbox_file(inbox, pages(body(make_registry_hit())), PAGE_SCHEMA),
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(stream.result(), "state", "active", "withdrawn") == [
            ("MA", 1, 0)
        ]
        write_inbox_file(
            inbox,
            pages(body(make_registry_hit("cancelado", state="PI")), first_id=2),
            PAGE_SCHEMA,
        )
        query.processAllAvailable()
        assert collect_sorted_rows(stream.result(), "state", "active", "withdrawn") == [
            ("PI", 0, 1)
        ]
    finally:
        query.stop()


def test_bed_board_caps_state_partitions_without_changing_session_conf(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "5000"})
    conf_before = spark.conf.getAll
    stream = boards.BedBoardStream(warehouse)
    stream.catch_up(
        write_inbox_file(tmp_path / "inbox", pages(body(make_bed_hit())), PAGE_SCHEMA)
    )
    state_path = warehouse.path(f"_progress/{stream.name}/state/0")
    assert len(warehouse.files.folders_in(state_path)) == stream.max_state_partitions
    assert spark.conf.getAll == conf_before


def test_backfill_streams_multi_file_table_in_place_exactly_once(warehouse, tmp_path):
    stream = counts.DailyDosesStream(warehouse)
    for i in range(3):
        table_path = write_inbox_file(
            tmp_path / "table", [record(document=f"d{i}")], RECORD_SCHEMA
        )
    for _ in range(2):
        assert collect_sorted_rows(stream.backfill(table_path), "documents") == [(3,)]
        assert warehouse.note(stream.name)["batch_id"] == "2"


def test_feed_monitor_keeps_only_window_state_and_bounded_history(
    spark, warehouse, tmp_path, configure
):
    configure({RETAINED_VERSIONS_SETTING: "1", "spark.sql.shuffle.partitions": "1"})
    stream = boards.FeedMonitorStream(warehouse)
    for page_id in range(4):
        inbox = write_inbox_file(
            tmp_path / "inbox", [pages(body())[0] | {"page_id": page_id}], PAGE_SCHEMA
        )
    stream.catch_up(inbox, files_per_batch=1)
    checkpoint_path = warehouse.path(f"_progress/{stream.name}")
    assert warehouse.files.folders_in(f"{checkpoint_path}/state") == ["0"]
    assert collect_sorted_rows(stream.result(), "pages") == [(4,)] * 4
    assert len(get_parquet_mtimes(warehouse.path("_history"))) == 1


def test_backfill_counts_each_page_once_after_source_table_grows(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    for page_count in (1, 1, 2):
        data_dir = write_tables(
            tmp_path / "data", vaccination_pages=pages(*[body()] * page_count)
        )
        windows = boards.stream_quality_monitor(
            spark, data_dir, warehouse.root
        ).collect()
        assert sum(window.pages for window in windows) == 4 * page_count
