"""Test the full load: staging, quality gates, load order, reports and restarts."""

import pyarrow.parquet as pq
import pytest

from dosemart.model import (
    CONTRACT_COLUMNS,
    PATIENT,
    STAR_TABLES,
    VACCINES,
    create_table_statement,
)
from dosemart.operators.gates import (
    GateError,
    check_gates,
    has_content,
    has_expected_nulls,
)
from dosemart.operators.star import MissingColumnsError, stage
from dosemart.plans.loads.single_tables import publish_table, vaccines_dimension
from dosemart.plans.loads.staging import staging_load
from dosemart.plans.loads.surrogate_keys import (
    get_surrogate_table_name,
    publish_surrogate_key_star,
)
from dosemart.plans.loads.typed import (
    TYPED_QUARANTINE,
    publish_typed_tables,
    get_typed_table_name,
)
from dosemart.sources.tables import table_path
from tests.comparison import get_parquet_mtimes, collect_sorted_rows
from tests.inputs import record, make_records_df, write_tables


def test_staging_fills_only_nulls_in_columns_with_defaults(spark):
    staged = stage(
        make_records_df(
            spark,
            record(category=None, gender=None, country="", home_city="null", age=None),
        )
    )
    expected = record(
        category="0", gender="N/A", country="", home_city="null", age=None
    )
    assert staged.first().asDict() == {
        column: expected[column] for column in CONTRACT_COLUMNS
    }


def test_error_lists_all_missing_columns(spark, tmp_path):
    records = make_records_df(spark, record()).withColumnRenamed(
        "paciente_id", "Paciente_ID"
    )
    records.drop("vacina_categoria_nome").write.parquet(
        table_path(str(tmp_path), "vaccination_records")
    )
    with pytest.raises(MissingColumnsError, match="paciente_id, vacina_categoria_nome"):
        staging_load(spark, str(tmp_path))


def test_null_and_non_empty_checks_work_on_any_dataframe(spark):
    df = make_records_df(spark, record(), record(age=None, born=None))
    assert has_expected_nulls(
        df, ["paciente_idade", "paciente_datanascimento"], expected=1
    )
    assert has_expected_nulls(df, [])
    assert not has_expected_nulls(df, ["paciente_idade"])
    assert has_content(df) and not has_content(make_records_df(spark))


def test_record_with_null_patient_id_is_excluded_from_patient_and_fact_tables(spark):
    gates = check_gates(
        make_records_df(spark, record(patient=None, age=None, group=None)), STAR_TABLES
    )
    assert [gate.status for gate in gates] == [
        *["published"] * 3,
        "failed_null",
        "failed_empty",
        "failed_empty",
    ]


def test_failed_quality_gate_reports_reason_and_preserves_existing_table(
    spark, warehouse, tmp_path, caplog
):
    publish_table(warehouse, make_records_df(spark, record()), VACCINES)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    with pytest.raises(GateError, match="table vaccines failed its gate: no rows"):
        publish_table(warehouse, make_records_df(spark), VACCINES)
    invalid_data_dir = write_tables(
        tmp_path / "dirty", vaccination_records=[record(supplier=None)]
    )
    assert collect_sorted_rows(
        vaccines_dimension(spark, invalid_data_dir, warehouse.root)
    ) == [("85", "Alfa", None)]
    assert "table vaccines failed its gate: nulls in supplier" in caplog.text
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_typed_load_quarantines_invalid_rows_with_raw_values(spark, warehouse):
    records = make_records_df(
        spark, record(), record(vaccine="085"), record(vaccine="8x", day=None)
    )
    publish_typed_tables(warehouse, records)
    assert collect_sorted_rows(warehouse.read(get_typed_table_name(VACCINES))) == [
        (85, "Alfa", "LAB NORTE")
    ]
    assert warehouse.read(get_typed_table_name(PATIENT)).dtypes[:3] == [
        ("id", "string"),
        ("age", "int"),
        ("birthdate", "date"),
    ]
    quarantined_fact, quarantined_vaccine = collect_sorted_rows(
        warehouse.read(TYPED_QUARANTINE)
    )
    assert (quarantined_fact[0], quarantined_fact[2]) == (
        "immunization",
        ["jab_date", "vaccines_id"],
    )
    assert quarantined_vaccine == (
        "vaccines",
        '{"id":"8x","name":"Alfa","supplier":"LAB NORTE"}',
        ["id"],
    )


def test_ddl_matches_typed_table_schemas(spark, warehouse):
    publish_typed_tables(warehouse, make_records_df(spark, record()))
    for table in STAR_TABLES:
        spark.catalog.dropTempView(table.name)
        spark.sql(
            f"{create_table_statement(table)} LOCATION '{warehouse.path(get_typed_table_name(table))}'"
        )
        catalog_rows = collect_sorted_rows(spark.table(table.name))
        spark.sql(f"DROP TABLE {table.name}")
        assert catalog_rows == collect_sorted_rows(
            warehouse.read(get_typed_table_name(table))
        )


def test_surrogate_key_joins_each_fact_to_its_own_dimension_row(spark, warehouse):
    facts = publish_surrogate_key_star(
        warehouse, make_records_df(spark, record(), record(age=None, dose="2ª Dose"))
    )
    joined = facts.join(
        warehouse.read(get_surrogate_table_name(PATIENT)), "patient_key"
    )
    assert collect_sorted_rows(joined, "patient_key", "age", "vaccines_dose") == [
        (1, None, "2ª Dose"),
        (2, "41", "1ª Dose"),
    ]
