"""Incremental loads and corrections match a full reload, and are idempotent and order-independent."""

import pyarrow.parquet as pq
import pytest

from dosemart.model import IMMUNIZATION
from dosemart.operators.star import facts_by_month, derive_facts
from dosemart.plans.loads import corrections
from dosemart.plans.loads.lake import (
    MONTHLY_FACTS,
    append_monthly_facts,
    compact_monthly_partitions,
    get_monthly_file_stats,
    lake_publish_by_month,
    publish_by_month,
)
from dosemart.sources.tables import read_table
from dosemart.storage.files import FileSystem
from dosemart.storage.warehouse import Warehouse
from tests.comparison import damage, get_parquet_mtimes, collect_sorted_rows
from tests.inputs import (
    body,
    pages,
    make_pages_df,
    record,
    make_records_df,
    make_registry_hit,
    write_tables,
)

JUNE, JULY, AUGUST = (f"2021-{month:02}-01T00:00:00.000Z" for month in (6, 7, 8))


def make_page_df(spark, *hits):
    return make_pages_df(spark, body(*hits))


def test_late_arriving_dose_reads_and_writes_only_its_partition(spark, warehouse):
    publish_by_month(
        warehouse,
        make_records_df(spark, record(day="2021-03-01"), record(day="2021-05-03")),
    )
    damage(warehouse.path(f"{MONTHLY_FACTS}/jab_month=2021-03"))
    mtimes_before = get_parquet_mtimes(warehouse.root)

    delta_df = make_records_df(
        spark, record(day="2021-05-03"), record(day="2021-05-04"), record(day="soon")
    )
    assert (
        append_monthly_facts(warehouse, delta_df),
        append_monthly_facts(warehouse, delta_df),
    ) == (2, 0)
    assert mtimes_before.items() < get_parquet_mtimes(warehouse.root).items()
    other_months_df = warehouse.read(MONTHLY_FACTS).filter("jab_month <> '2021-03'")
    assert collect_sorted_rows(other_months_df, "jab_month") == [
        ("2021-05",),
        ("2021-05",),
        ("unknown",),
    ]


def test_lake_publish_preserves_earlier_deltas_and_is_idempotent(
    spark, warehouse, tmp_path
):
    def run_publish(day):
        page_rows = pages(body(make_registry_hit(day=day)))
        data_dir = write_tables(
            tmp_path / day, vaccination_records=[record()], vaccination_pages=page_rows
        )
        return collect_sorted_rows(
            lake_publish_by_month(spark, data_dir, warehouse.root)
        )

    assert run_publish(JUNE[:10]) == [("2021-05", 1, 1, False), ("2021-06", 0, 1, True)]
    assert run_publish(JULY[:10]) == [
        ("2021-05", 1, 1, False),
        ("2021-06", 1, 1, False),
        ("2021-07", 0, 1, True),
    ]
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert run_publish(JULY[:10]) == [
        (f"2021-0{month}", 1, 1, False) for month in (5, 6, 7)
    ]
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_interruption(
    spark, warehouse, stop_at
):
    for days in (["2021-03-01", "2021-05-09", "soon"], ["2021-05-02", "later"]):
        append_monthly_facts(
            warehouse, make_records_df(spark, *(record(day=day) for day in days))
        )
    march, may = (
        warehouse.path(f"{MONTHLY_FACTS}/jab_month=2021-0{month}") for month in (3, 5)
    )
    rows = collect_sorted_rows(warehouse.read(MONTHLY_FACTS))
    march_mtimes = get_parquet_mtimes(march)
    stop_at(FileSystem, "move", lambda fs, source, target: target == may)
    with pytest.raises(InterruptedError):
        compact_monthly_partitions(warehouse)
    assert collect_sorted_rows(warehouse.read(MONTHLY_FACTS)) == rows
    assert compact_monthly_partitions(warehouse) == []
    assert (
        collect_sorted_rows(warehouse.read(MONTHLY_FACTS)),
        get_parquet_mtimes(march),
    ) == (rows, march_mtimes)
    assert [
        pq.ParquetFile(file).read()["jab_date"].to_pylist()
        for file in get_parquet_mtimes(may)
    ] == [["2021-05-02", "2021-05-09"]]


def test_large_partition_compacts_into_multiple_files_above_size_threshold(
    spark, warehouse, configure
):
    literals = (f"'x' AS {column}" for column in IMMUNIZATION.columns[1:-1])
    facts_df = spark.range(8000).selectExpr(
        "md5(string(id)) AS patient_id", *literals, "'2021-05-1' || id % 10 AS jab_date"
    )
    configure({"spark.sql.files.maxRecordsPerFile": "200"})
    facts_by_month(warehouse, MONTHLY_FACTS).replace(facts_df)
    configure({"spark.sql.files.maxRecordsPerFile": "0"})
    assert compact_monthly_partitions(warehouse, small_bytes=40_000) == ["2021-05"]
    (stats,) = get_monthly_file_stats(warehouse, small_bytes=40_000).collect()
    assert (
        stats.files > 1
        and stats.small_files == 0
        and warehouse.read(MONTHLY_FACTS).count() == 8000
    )
    for file in get_parquet_mtimes(warehouse.path(MONTHLY_FACTS)):
        days = pq.ParquetFile(file).read()["jab_date"].to_pylist()
        assert days == sorted(days)


def test_only_newer_version_restores_deleted_document(spark, warehouse):
    def merge_and_get_vaccine_codes(hit):
        corrections.merge_documents(warehouse, make_page_df(spark, hit))
        raw_parquet_df = spark.read.parquet(warehouse.path(corrections.CURRENT_RECORDS))
        return [
            row.vacina_codigo
            for row in raw_parquet_df.filter("document_id = 'd1'").collect()
        ]

    corrections.publish_current_records(
        warehouse, make_records_df(spark, record(), record(document="d2"))
    )
    assert (
        merge_and_get_vaccine_codes(make_registry_hit("cancelado", imported=JULY)) == []
    )
    assert (
        merge_and_get_vaccine_codes(make_registry_hit(imported=JUNE, vaccine="86"))
        == []
    )
    assert (
        merge_and_get_vaccine_codes(make_registry_hit(imported=JULY, vaccine="87"))
        == []
    )
    assert merge_and_get_vaccine_codes(
        make_registry_hit(imported=AUGUST, vaccine="88")
    ) == ["88"]
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert merge_and_get_vaccine_codes(
        make_registry_hit(imported=AUGUST, vaccine="88")
    ) == ["88"]
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_interrupted_merge_preserves_existing_records(spark, warehouse, stop_at):
    corrections.publish_current_records(warehouse, make_records_df(spark, record()))
    stop_at(Warehouse, "publish_partitions")
    with pytest.raises(InterruptedError):
        corrections.merge_documents(
            warehouse,
            make_page_df(spark, make_registry_hit("cancelado", imported=JULY)),
        )
    assert collect_sorted_rows(
        corrections.read_current_records(warehouse), "document_id", "origin"
    ) == [("d1", "extract")]


def test_fact_is_retained_while_any_source_document_remains(spark, warehouse):
    records_df = make_records_df(
        spark, record(), record(document="d2"), record(document="d3", patient="p2")
    )
    pages_df = make_page_df(
        spark,
        make_registry_hit("cancelado"),
        make_registry_hit(document="d3", patient="p3", imported=JULY),
    )
    warehouse.replace(IMMUNIZATION.name, derive_facts(records_df))
    documents_df = corrections.current_records(records_df, pages_df)
    changes_df = corrections.correct_facts(warehouse, documents_df)
    assert collect_sorted_rows(changes_df, "patient_id", "action") == [
        ("p2", "delete"),
        ("p3", "insert"),
    ]
    assert collect_sorted_rows(warehouse.read(IMMUNIZATION.name), "patient_id") == [
        ("p1",),
        ("p3",),
    ]
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert corrections.correct_facts(warehouse, documents_df).isEmpty()
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_incremental_corrections_match_single_batch_and_skip_unaffected_partitions(
    spark, warehouse, tmp_path
):
    records = [
        record(),
        record(document="twin"),
        record(document="d3", patient="p3", day="2021-03-01"),
    ]
    first = body(
        make_registry_hit(document="new", patient="p4", day=JUNE),
        make_registry_hit("cancelado"),
    )
    second = body(
        make_registry_hit(document="twin", patient="p2", imported=JULY),
        make_registry_hit(document="d5", patient="p2"),
    )

    def run_merge(root, *bodies):
        data_dir = write_tables(
            tmp_path / "data",
            vaccination_records=records,
            vaccination_pages=pages(*bodies),
        )
        return collect_sorted_rows(
            corrections.fact_corrections_merge(spark, data_dir, root),
            "patient_id",
            "action",
        )

    assert run_merge(str(tmp_path / "at once"), first, second) == [
        ("p1", "delete"),
        ("p2", "insert"),
        ("p4", "insert"),
    ]
    assert run_merge(warehouse.root, first) == [("p4", "insert")]
    damage(warehouse.path("immunization/jab_month=2021-03"))
    june_mtimes = get_parquet_mtimes(warehouse.path("immunization/jab_month=2021-06"))
    assert run_merge(warehouse.root, second) == [("p1", "delete"), ("p2", "insert")]
    assert run_merge(warehouse.root) == []
    assert collect_sorted_rows(
        facts_by_month(warehouse).read(["2021-05", "2021-06"]), "patient_id"
    ) == [("p2",), ("p4",)]
    assert (
        get_parquet_mtimes(warehouse.path("immunization/jab_month=2021-06"))
        == june_mtimes
    )


def test_corrections_sync_facts_with_previously_merged_documents(spark, warehouse):
    corrections.apply_corrections(warehouse, make_page_df(spark, make_registry_hit()))
    corrections.merge_documents(
        warehouse, make_page_df(spark, make_registry_hit(patient="p2", imported=JULY))
    )
    changes_df = corrections.apply_corrections(warehouse, make_page_df(spark))
    assert collect_sorted_rows(changes_df, "patient_id", "action") == [
        ("p1", "delete"),
        ("p2", "insert"),
    ]


def test_patient_merge_ignores_stale_update_after_newer_unchanged_version(
    spark, warehouse
):
    corrections.publish_current_patients(warehouse, make_records_df(spark, record()))
    pages_df = make_page_df(
        spark, make_registry_hit(imported=AUGUST), make_registry_hit(patient="p2")
    )
    assert collect_sorted_rows(corrections.merge_patients(warehouse, pages_df)) == [
        ("p1", "unchanged"),
        ("p2", "inserted"),
    ]
    mtimes_before = get_parquet_mtimes(warehouse.root)
    stale_df = pages_df.union(
        make_page_df(spark, make_registry_hit(imported=JULY, home_city="CAXIAS"))
    )
    assert corrections.merge_patients(warehouse, stale_df).isEmpty()
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
