"""Incrementally apply corrections to the current document, fact and current patient tables.

Each job bootstraps its table from the extract if the table does not exist. Later runs only merge changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dosemart.catalog import job
from dosemart.functions.ids import is_valid_id
from dosemart.model import IMMUNIZATION, PATIENT
from dosemart.operators.frames import cached
from dosemart.operators.increments import (
    compare_rows,
    find_newer_versions,
    replace_rows,
    prefilter_by_delta_keys,
)
from dosemart.operators.joins import LookupTable
from dosemart.operators.star import (
    facts_by_month,
    derive_facts,
    project_to_table,
    recency_order,
)
from dosemart.operators.upserts import KeyedTable
from dosemart.operators.versions import latest_per_key
from dosemart.sources.registry import parse_feed_versions
from dosemart.sources.tables import (
    read_validated_extract,
    read_table,
    build_string_schema,
)
from dosemart.storage.scratch import store
from dosemart.storage.warehouse import Warehouse

CURRENT_RECORDS = "current_records"
WITHDRAWN_RECORDS = "withdrawn_records"
CURRENT_PATIENTS = "current_patient"

# This directory's metadata records the fact and document table versions that were last known to be in sync.
_CORRECTION_CHECKPOINT = "_progress/fact_corrections"

# The latest import takes precedence. Ties go to withdrawals, then to the feed ('feed' sorts after 'extract').
_PRECEDENCE_COLUMNS = ("data_importacao", "withdrawn", "origin")
DOCUMENT_ORDER = (*_PRECEDENCE_COLUMNS, *IMMUNIZATION.sources)
_PATIENT_ORDER = recency_order(PATIENT)


def get_document_table(
    warehouse: Warehouse, table_name: str = CURRENT_RECORDS
) -> KeyedTable:
    """Return the table holding each document's current version, or its latest tombstone for `WITHDRAWN_RECORDS`."""
    columns = ["document_id", *IMMUNIZATION.sources, "data_importacao", "origin"]
    return KeyedTable(
        warehouse, table_name, build_string_schema(columns), ["document_id"]
    )


def get_patient_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding each patient's latest attributes and their import timestamp."""
    return KeyedTable(
        warehouse,
        CURRENT_PATIENTS,
        build_string_schema([*PATIENT.columns, "data_importacao"]),
        ["id"],
    )


def records_to_document_versions(
    records: DataFrame, value_columns: Sequence[str] = IMMUNIZATION.sources
) -> DataFrame:
    """Convert extract records to document versions."""
    return records.selectExpr(
        "document_id",
        "data_importacao",
        "false AS withdrawn",
        "'extract' AS origin",
        *value_columns,
    )


def pages_to_document_versions(
    pages: DataFrame,
    value_columns: Sequence[str] = IMMUNIZATION.sources,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert search hits to document versions, passing through the page columns listed in `keep`."""
    return (
        parse_feed_versions(pages, value_columns, keep)
        .filter("document_id IS NOT NULL")
        .selectExpr("*", "'feed' AS origin")
    )


def standing(
    documents: DataFrame, value_columns: Sequence[str] = IMMUNIZATION.sources
) -> DataFrame:
    """Filter withdrawals out of the latest document versions and project to the current records schema."""
    return documents.filter("NOT withdrawn").selectExpr(
        "document_id", *value_columns, "data_importacao", "origin"
    )


def _read_candidate_rows(table: KeyedTable, delta: DataFrame) -> DataFrame:
    """Read the stored rows that may match a key in the delta."""
    return prefilter_by_delta_keys(
        table.stored.warehouse,
        table.stored.name,
        table.read(near=delta),
        table.keys,
        delta,
    )


def publish_current_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Initialize the current records table with the latest version of each document in the extract."""
    get_document_table(warehouse).replace_with_latest(
        records_to_document_versions(records), DOCUMENT_ORDER
    )


def merge_documents(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to the current records. Return their `old` and `new` versions.

    Withdrawals go to a separate tombstone table so that a stale hit in a later merge cannot restore a
    deleted document. Tombstones are written last, so retrying an interrupted merge detects them again.
    """
    current_table = get_document_table(warehouse)
    tombstone_table = get_document_table(warehouse, WITHDRAWN_RECORDS)
    with cached(pages_to_document_versions(pages)) as delta:
        stored_versions = _read_candidate_rows(current_table, delta).withColumn(
            "withdrawn", lit(False)
        )
        stored_versions = stored_versions.union(
            _read_candidate_rows(tombstone_table, delta).withColumn(
                "withdrawn", lit(True)
            )
        )
        changes = store(
            find_newer_versions(
                stored_versions, delta, current_table.keys, DOCUMENT_ORDER
            )
        )
    latest_versions = changes.select("document_id", "new.*")
    current_table.merge(latest_versions, deletes=col("withdrawn"))
    tombstone_table.merge(latest_versions.filter("withdrawn"))
    return changes


def read_current_records(warehouse: Warehouse) -> DataFrame:
    return get_document_table(warehouse).read()


def current_records(
    records: DataFrame, pages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the active documents after all corrections and withdrawals, without using a stored table."""
    value_columns = list(dict.fromkeys([*IMMUNIZATION.sources, *extra_columns]))
    versions = records_to_document_versions(records, value_columns).unionByName(
        pages_to_document_versions(pages, value_columns)
    )
    return standing(
        latest_per_key(
            versions, ["document_id"], [*_PRECEDENCE_COLUMNS, *value_columns]
        ),
        value_columns,
    )


def correct_facts(
    warehouse: Warehouse, documents: DataFrame, candidate_facts: DataFrame | None = None
) -> DataFrame:
    """Reconcile the published facts with the current documents and return the 'insert' and 'delete' changes.

    Only changed month partitions are rewritten. Pass `candidate_facts` when no other facts can be out of
    sync: only those facts are compared, and only their partitions are read.
    """
    table = facts_by_month(warehouse)
    expected = project_to_table(documents, IMMUNIZATION)
    if candidate_facts is None:
        published = table.read()
    else:
        candidates = LookupTable(candidate_facts.distinct())
        published = candidates.join_to(
            table.read(table.partitions_of(candidates.rows)),
            IMMUNIZATION.columns,
            "left_semi",
        )
        expected = candidates.join_to(expected, IMMUNIZATION.columns, "left_semi")
    diff = compare_rows(published, expected).filter("in_old <> in_new")
    changes = LookupTable(
        diff.selectExpr(
            *IMMUNIZATION.columns, "if(in_new, 'insert', 'delete') AS action"
        )
    )
    replace_rows(
        table, changes, IMMUNIZATION.columns, changes.rows.filter("action = 'insert'")
    )
    return changes.rows


def apply_corrections(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Merge feed pages into the current records, propagate the changes to the facts, and return the fact changes.

    Normally only the facts of changed documents are checked. A full reconciliation runs if another job or
    an interrupted run has written to either table since the last checkpoint.
    """

    def get_table_versions() -> dict[str, str]:
        return {
            "facts": facts_by_month(warehouse).version(),
            "documents": get_document_table(warehouse).stored.version(),
        }

    for table_name in (IMMUNIZATION.name, CURRENT_RECORDS):
        warehouse.settle(table_name)
    was_in_sync = warehouse.note(_CORRECTION_CHECKPOINT) == get_table_versions()
    changed_versions = merge_documents(warehouse, pages).selectExpr(
        "inline(array(old, new))"
    )
    candidate_facts = (
        project_to_table(changed_versions, IMMUNIZATION) if was_in_sync else None
    )
    changes = correct_facts(warehouse, read_current_records(warehouse), candidate_facts)
    if warehouse.note(_CORRECTION_CHECKPOINT) != get_table_versions():
        warehouse.replace_files(
            _CORRECTION_CHECKPOINT, warehouse.files.make_folder, get_table_versions()
        )
    return changes


def _get_patient_versions(records: DataFrame) -> DataFrame:
    return project_to_table(
        records.filter(is_valid_id()), PATIENT, keep=["data_importacao"]
    )


def publish_current_patients(warehouse: Warehouse, records: DataFrame) -> None:
    """Initialize the current patients table with the latest version of each patient in the extract."""
    get_patient_table(warehouse).replace_with_latest(
        _get_patient_versions(records), _PATIENT_ORDER
    )


def merge_patients(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Upsert newer patient versions from the feed. Return the `id` and `outcome` of each affected patient.

    A patient reimported with identical attributes is 'unchanged'. The import timestamp is still updated,
    so that a late-arriving intermediate version cannot overwrite the row in a later merge.
    """
    table = get_patient_table(warehouse)
    is_unchanged = " AND ".join(
        f"old.{column} <=> new.{column}" for column in PATIENT.columns[1:]
    )
    outcome_expr = f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS outcome"
    with cached(
        _get_patient_versions(
            parse_feed_versions(pages, PATIENT.sources).filter("NOT withdrawn")
        )
    ) as delta:
        newer_versions = find_newer_versions(
            _read_candidate_rows(table, delta), delta, table.keys, _PATIENT_ORDER
        )
        changes = store(newer_versions.selectExpr("id", "new.*", outcome_expr))
    table.merge(changes)
    return changes.select("id", "outcome")


@job
def record_corrections_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current version per document by merging the feed's inserts, corrections and withdrawals."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(CURRENT_RECORDS):
        publish_current_records(warehouse, read_validated_extract(spark, data_dir))
    merge_documents(warehouse, read_table(spark, data_dir, "vaccination_pages"))
    return read_current_records(warehouse)


@job
def fact_corrections_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all corrections and withdrawals to the published facts and return the changes."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(IMMUNIZATION.name):
        facts_by_month(warehouse).replace(
            derive_facts(read_validated_extract(spark, data_dir))
        )
    if not warehouse.exists(CURRENT_RECORDS):
        publish_current_records(warehouse, read_validated_extract(spark, data_dir))
    return apply_corrections(
        warehouse, read_table(spark, data_dir, "vaccination_pages")
    )


@job
def patient_current_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current patients table and return each patient with their merge outcome."""
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists(CURRENT_PATIENTS):
        publish_current_patients(warehouse, read_validated_extract(spark, data_dir))
    outcomes = merge_patients(
        warehouse, read_table(spark, data_dir, "vaccination_pages")
    )
    patients = get_patient_table(warehouse).read().join(outcomes, "id", "left")
    return patients.selectExpr(
        *PATIENT.columns, "coalesce(outcome, 'unchanged') AS outcome"
    )
