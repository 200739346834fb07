"""Tests that readers always see a consistent table and that published data is never lost."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from dosemart.operators.frames import literal_frame, map_concurrently
from dosemart.operators.upserts import KeyedTable
from dosemart.storage.files import FileSystem
from dosemart.storage.retention import RETAINED_VERSIONS_SETTING, RetentionPolicy
from dosemart.storage.scratch import (
    SHARED_FOLDER_SETTING,
    ScratchFolder,
    get_shared_folder,
    store,
    temporary_scratch,
)
from dosemart.storage.warehouse import NoSuchTableError
from tests.comparison import get_parquet_mtimes, collect_sorted_rows

KEYED_SCHEMA = "id string, value int"


def test_draft_is_not_visible_until_published(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    draft = warehouse.draft("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 1
    warehouse.publish(draft, {"load_id": "second"})
    assert (warehouse.read("numbers").count(), warehouse.note("numbers")) == (
        2,
        {"load_id": "second"},
    )


def test_table_supports_self_overwrite_and_rollback(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(NoSuchTableError, match="no earlier version"):
        warehouse.roll_back("numbers")
    assert collect_sorted_rows(
        warehouse.replace("numbers", warehouse.read("numbers").filter("id = 2"))
    ) == [(2,)]
    warehouse.roll_back("numbers")
    assert warehouse.read("numbers").count() == 3
    assert [
        warehouse.read(version).count() for version in warehouse.history("numbers")
    ] == [1]


def test_interrupted_swap_leaves_previous_version_readable(spark, warehouse, stop_at):
    warehouse.replace("numbers", spark.range(1))
    stop_at(
        FileSystem,
        "move",
        lambda fs, source, target: target == warehouse.path("numbers"),
    )
    with pytest.raises(InterruptedError):
        warehouse.replace("numbers", spark.range(2))
    assert warehouse.read("numbers").count() == 1
    assert warehouse.append("numbers", spark.range(4)) == 4
    assert spark.read.parquet(warehouse.path("numbers")).count() == 5


def test_empty_append_adds_no_files(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert warehouse.append("numbers", spark.range(3).filter("id > 5")) == 0
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


@pytest.mark.parametrize("buckets", [1, 5])
def test_upserts_are_visible_to_direct_parquet_reads(spark, warehouse, buckets):
    table = KeyedTable(warehouse, "keyed", KEYED_SCHEMA, ["id"], buckets)
    expected = {}
    for changes in [
        {str(i): i for i in range(3000)},
        {"1": 9, None: 1},
        {},
        {"1": None},
        {None: 0},
    ]:
        table.merge(literal_frame(spark, changes.items(), KEYED_SCHEMA))
        expected |= changes
        assert (
            dict(
                collect_sorted_rows(
                    spark.read.parquet(warehouse.path("keyed")), "id", "value"
                )
            )
            == expected
        )
    assert table.read().count() == len(expected)


def test_merge_rewrites_only_affected_buckets_and_is_visible_in_sql(spark, warehouse):
    rows = [(key, 1) for key in "abcdefgh"]
    KeyedTable(warehouse, "live/keyed", KEYED_SCHEMA, ["id"], 64).replace(
        literal_frame(spark, rows, KEYED_SCHEMA)
    )
    mtimes_before = get_parquet_mtimes(warehouse.path("live/keyed"))
    changes_df = literal_frame(spark, [("a", 2), ("b", None)], KEYED_SCHEMA)
    KeyedTable(warehouse, "live/keyed", KEYED_SCHEMA, ["id"]).merge(
        changes_df, deletes=isnull("value")
    )
    assert (
        len(
            mtimes_before.items()
            - get_parquet_mtimes(warehouse.path("live/keyed")).items()
        )
        == 2
    )
    warehouse.replace_files("text", spark.range(1).write.csv)
    assert list(warehouse.table_names()) == ["live/keyed"]
    warehouse.register_views(warehouse.table_names())
    assert collect_sorted_rows(spark.table("live_keyed"), "id", "value") == [
        ("a", 2),
        *rows[2:],
    ]


def test_merge_interrupted_between_partitions_is_fully_visible_and_completed_by_next_write(
    spark, warehouse, stop_at
):
    table = KeyedTable(warehouse, "keyed", KEYED_SCHEMA, ["id"], 3)
    old_df, new_df = (
        literal_frame(spark, [(str(key), value) for key in range(30)], KEYED_SCHEMA)
        for value in (1, 2)
    )
    table.replace(old_df)
    stop_at(
        FileSystem,
        "move",
        lambda fs, source, target: target == warehouse.path("keyed/key_bucket=1"),
    )
    with pytest.raises(InterruptedError):
        table.merge(new_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(new_df)
    table.merge(new_df)
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("keyed")), "id", "value"
    ) == collect_sorted_rows(new_df)


def test_retention_expires_only_old_versions_published_by_current_run(
    spark, warehouse, configure
):
    warehouse.replace("numbers", spark.range(1))
    configure({RETAINED_VERSIONS_SETTING: "1"})
    warehouse.retention = RetentionPolicy(spark, warehouse.files)
    for row_count in range(2, 6):
        warehouse.replace("numbers", spark.range(row_count))
    assert [
        warehouse.read(version).count() for version in warehouse.history("numbers")
    ] == [1, 4]


def test_scratch_data_is_written_to_configured_folder(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            SHARED_FOLDER_SETTING: str(tmp_path),
        }
    )
    existing_scratch = ScratchFolder(spark, "earlier")
    existing_scratch.store(spark.range(1))
    with temporary_scratch(spark):
        ScratchFolder(spark, "later").store(spark.range(1))
        assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [Path(existing_scratch.path)]


def test_temporary_scratch_cleans_up_after_own_worker_threads_only(spark, warehouse):
    with temporary_scratch(spark), ThreadPoolExecutor(1) as unrelated_pool:
        scoped_dfs = map_concurrently(spark, store, [spark.range(1), spark.range(2)])
        unrelated_df = unrelated_pool.submit(store, spark.range(3)).result()
    assert [
        warehouse.files.exists(df.inputFiles()[0]) for df in (*scoped_dfs, unrelated_df)
    ] == [False, False, True]


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)
