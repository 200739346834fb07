"""Configurable null checks that compare the number of rows with nulls in given columns to an expected count."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from dosemart.catalog import job
from dosemart.functions.rows import any_null
from dosemart.model import DEFAULTS, IMMUNIZATION, STAGING
from dosemart.operators.frames import literal_frame, map_concurrently
from dosemart.operators.star import derive_facts, stage
from dosemart.sources.tables import read_records, read_table, table_path

PASSED = "passed"
KNOWN_ANONYMOUS_RECORDS = 100

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NullCheck:
    """A check that exactly `expected` rows of `table` have a null in at least one of `columns`."""

    name: str
    table: str
    columns: tuple[str, ...]
    expected: int = 0


def run_null_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Sequence[NullCheck]
) -> DataFrame:
    """Run the checks in a single pass per table and return one result row per check.

    Checks that do not pass are logged and do not stop the others. A check that references a missing column
    (matched case-sensitively) is marked 'invalid' and is not evaluated.
    """

    def count_nulls(table: str) -> dict[NullCheck, int]:
        df = tables[table]
        valid_checks = [
            check
            for check in checks
            if check.table == table and set(check.columns) <= set(df.columns)
        ]
        counts = (
            df.agg(
                *(count_if(any_null(check.columns)) for check in valid_checks)
            ).first()
            if valid_checks
            else ()
        )
        return dict(zip(valid_checks, counts, strict=True))

    counts_by_table = dict(
        zip(tables, map_concurrently(spark, count_nulls, tables), strict=True)
    )
    results = []
    for check in checks:
        null_rows = counts_by_table[check.table].get(check)
        outcome = (
            "invalid"
            if null_rows is None
            else PASSED if null_rows == check.expected else "failed"
        )
        if outcome != PASSED:
            missing = ", ".join(
                name
                for name in check.columns
                if name not in tables[check.table].columns
            )
            reason = (
                f"it lacks {missing}"
                if missing
                else f"{null_rows} rows hold a null, not {check.expected}"
            )
            log.warning(
                "check %s on table %s: %s; %s", check.name, check.table, outcome, reason
            )
        results.append((check.name, check.expected, null_rows, outcome))
    return literal_frame(
        spark,
        results,
        "check_name string, expected bigint, null_rows bigint, outcome string",
    )


@job
def expected_nulls_check(
    spark: SparkSession,
    data_dir: str,
    *,
    known_anonymous: int = KNOWN_ANONYMOUS_RECORDS,
) -> DataFrame:
    """Run a predefined set of null checks on the extract, its staged rows and its facts."""
    extract_table = "vaccination_records"
    records = read_records(spark, data_dir)
    contract_columns = tuple(
        row.field_name
        for row in read_table(spark, data_dir, "column_contract").collect()
    )
    tables = {
        extract_table: spark.read.parquet(table_path(data_dir, extract_table)),
        STAGING: stage(records),
        IMMUNIZATION.name: derive_facts(records),
    }
    checks = [
        NullCheck("contract_complete", extract_table, contract_columns),
        NullCheck("known_anonymous", extract_table, ("paciente_id",), known_anonymous),
        NullCheck("defaults_filled", STAGING, tuple(DEFAULTS)),
        NullCheck("dose_described", IMMUNIZATION.name, ("vaccines_dose", "jab_date")),
        NullCheck("lot_present", IMMUNIZATION.name, ("vacina_lote",)),
        NullCheck("no_columns", IMMUNIZATION.name, ()),
    ]
    return run_null_checks(spark, tables, checks)
