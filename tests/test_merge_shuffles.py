"""An initial load shuffles its rows once, and a merge shuffles only potentially affected rows."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import expr, isnull

from dosemart.operators.frames import literal_frame
from dosemart.operators.joins import BROADCAST_LIMIT_SETTING
from dosemart.operators.star import facts_by_month, derive_facts
from dosemart.operators.upserts import KeyedTable
from dosemart.plans.loads import corrections
from dosemart.storage.partitioned import PartitionedTable
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.inputs import record, make_records_df

SCHEMA = "id string, value bigint"


@pytest.fixture
def rebalanced(monkeypatch):
    """Capture one Observation per write, whose `rows` metric counts the rows shuffled into partitions."""
    observations = []
    original_balanced = PartitionedTable._balanced

    def observe_and_rebalance(table, df):
        observations.append(Observation())
        return original_balanced(
            table, df.observe(observations[-1], expr("count(*) AS rows"))
        )

    monkeypatch.setattr(PartitionedTable, "_balanced", observe_and_rebalance)
    return observations


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to partitioned tables."""
    dfs = []
    original_draft = PartitionedTable.draft_as_dealt
    monkeypatch.setattr(
        PartitionedTable,
        "draft_as_dealt",
        lambda *args: dfs.append(args[-1]) or original_draft(*args),
    )
    return dfs


def test_merge_copies_unchanged_rows_of_large_files_and_compacts_small_files(
    spark, warehouse, configure, rebalanced
):
    table = KeyedTable(warehouse, "keyed", SCHEMA, ["id"], 2)
    expected = {None: 0} | {str(i): i for i in range(4000)}
    table.replace(literal_frame(spark, expected.items(), SCHEMA))
    configure({BROADCAST_LIMIT_SETTING: "10000"})
    changes = {"1": 9, "2": None, "new": 3, None: 4}
    table.merge(literal_frame(spark, changes.items(), SCHEMA), deletes=isnull("value"))
    expected = [
        (key, value) for key, value in (expected | changes).items() if value is not None
    ]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        literal_frame(spark, expected, SCHEMA)
    )
    assert rebalanced[-1].get["rows"] < 10

    configure({BROADCAST_LIMIT_SETTING: "10000000"})
    table.merge(literal_frame(spark, expected[:20], SCHEMA))
    assert (len(get_parquet_mtimes(warehouse.path("keyed"))), table.read().count()) == (
        2,
        len(expected),
    )


def test_correction_does_not_reshuffle_unchanged_rows_in_partition(
    spark, warehouse, configure, rebalanced
):
    records = [record(document=f"d{i}", patient=f"p{i}") for i in range(3000)]
    facts_by_month(warehouse).replace(
        derive_facts(make_records_df(spark, *records, record(day="soon")))
    )
    configure({BROADCAST_LIMIT_SETTING: "50000"})
    documents_df = make_records_df(
        spark, *records[1:], record(site=None), record(day="2021-06-01")
    )
    assert corrections.correct_facts(warehouse, documents_df).count() == 4
    assert collect_sorted_rows(facts_by_month(warehouse).read()) == collect_sorted_rows(
        derive_facts(documents_df)
    )
    assert rebalanced[-1].get["rows"] < 10


@pytest.mark.parametrize(
    "publish",
    [corrections.publish_current_records, corrections.publish_current_patients],
)
def test_initial_load_of_current_table_shuffles_once(
    spark, warehouse, written, capsys, publish
):
    publish(warehouse, make_records_df(spark, record(), record(document="d2")))
    written[-1].explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_key_versions_are_partially_aggregated_before_shuffle(
    spark, warehouse, written, capsys
):
    table = KeyedTable(warehouse, "keyed", SCHEMA, ["id"], 2)
    versions_df = spark.range(100_000).selectExpr(
        "if(id < 2, string(id), NULL) AS id", "id AS value"
    )
    table.replace_with_latest(versions_df, ["value"])
    assert collect_sorted_rows(table.read()) == [(None, 99_999), ("0", 0), ("1", 1)]
    written[-1].explain()
    assert "partial_max" in capsys.readouterr().out.rpartition("Exchange")[2]
