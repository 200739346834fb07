"""Streaming jobs that maintain counts while handling duplicates, late data and corrections.

Duplicates can arrive at any time, so no watermark could safely evict state. State is therefore kept in
Parquet tables rather than the state store. Each micro-batch computes its deltas against the month
partitions or key buckets that it touches, applies them to the totals, and then persists the new state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr

from dosemart.catalog import job
from dosemart.functions.parsing import day_of
from dosemart.model import IMMUNIZATION, VACCINES
from dosemart.operators.frames import cached
from dosemart.operators.increments import (
    stage_new_rows,
    find_newer_versions,
    prefilter_by_delta_keys,
)
from dosemart.operators.star import facts_by_month, project_to_table
from dosemart.plans.reports.cubes import compute_supplier_totals
from dosemart.sources.registry import parse_feed_versions
from dosemart.sources.tables import PAGE_SCHEMA, table_path, build_string_schema
from dosemart.storage.partitioned import PartitionedTable
from dosemart.storage.scratch import stored
from dosemart.storage.warehouse import Warehouse
from dosemart.streaming.runner import StreamJob
from dosemart.streaming.totals import RunningTotals

MAX_IMPORT_LAG_DAYS = 7


class SupplierReportStream(StreamJob):
    """Rebuilds the supplier report from a small aggregate table after each micro-batch.

    The table counts distinct facts per vaccine ID and records per spelling variant of that vaccine. A
    late-arriving variant therefore picks up the earlier facts without reprocessing them.
    """

    name = "live_supplier_report"
    input_schema = build_string_schema(
        dict.fromkeys(IMMUNIZATION.sources + VACCINES.sources)
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        vaccine_schema = build_string_schema(VACCINES.columns)
        self._counted = facts_by_month(warehouse, "live_supplier_facts")
        self._tallies = RunningTotals(
            warehouse, "live_supplier_tallies", vaccine_schema, "facts", "records"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_facts = stage_new_rows(
                self._counted, project_to_table(batch_df, IMMUNIZATION)
            )
            vaccine_variants = project_to_table(
                batch_df, VACCINES, keep=["0 AS facts", "1 AS records"]
            )
            doses = new_facts.read().selectExpr(
                "vaccines_id AS id", "1 AS facts", "0 AS records"
            )
            self._tallies.add(
                vaccine_variants.unionByName(doses, allowMissingColumns=True), batch_id
            )
        new_facts.commit()
        self._publish_report()

    def _publish_report(self) -> None:
        totals = self._tallies.read()
        doses = totals.filter("facts > 0").selectExpr(
            "id AS vaccines_id", "facts AS count"
        )
        self.warehouse.replace(
            self.name, compute_supplier_totals(doses, totals.filter("records > 0"))
        )

    def result(self) -> DataFrame:
        return self.warehouse.read_or_empty(
            self.name, "supplier string, vaccine string, total bigint"
        )


class DailyDosesStream(StreamJob):
    """Counts documents per state and dose date, including how many were never imported on time.

    A document gets one marker when it is first seen and another when it is first seen as on time. The late
    count is the difference between the two, so an on-time record decrements it even if it arrives last.
    """

    name = "live_daily_doses"
    input_schema = build_string_schema(
        ["document_id", "estabelecimento_uf", "vacina_dataaplicacao", "data_importacao"]
    )

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = "state string, dose_day date, document_id string, mark string"
        month = expr("left(dose_day, 7)")
        self._counted = PartitionedTable(
            warehouse, "live_daily_documents", schema, "dose_month", month, ["dose_day"]
        )
        self._totals = RunningTotals(
            warehouse,
            self.name,
            "state string, dose_day date",
            "documents",
            "late_documents",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_timely = (
            datediff(day_of("data_importacao"), "dose_day") <= MAX_IMPORT_LAG_DAYS
        )
        return (
            stream_df.withColumn("dose_day", day_of("vacina_dataaplicacao"))
            .withColumn("is_timely", is_timely)
            .filter("dose_day IS NOT NULL")
            .selectExpr(
                "estabelecimento_uf AS state",
                "dose_day",
                "document_id",
                "explode(if(is_timely, array('seen', 'timely'), array('seen'))) AS mark",
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_markers = stage_new_rows(self._counted, batch_df)
        deltas = new_markers.read().selectExpr(
            "state",
            "dose_day",
            "int(mark = 'seen') AS documents",
            "if(mark = 'seen', 1, -1) AS late_documents",
        )
        self._totals.add(deltas, batch_id)
        new_markers.commit()

    def result(self) -> DataFrame:
        return self._totals.read()


class NetDocumentsStream(StreamJob):
    """Counts documents by state, vaccine and dose label, net of corrections and withdrawals.

    A history table, bucketed by document ID, holds every version that was ever current. Each micro-batch looks
    up its documents there, retracts superseded versions from the counts, then counts and appends the new ones.
    """

    name = "live_document_counts"
    input_schema = PAGE_SCHEMA

    _SOURCES = ("estabelecimento_uf", "vacina_codigo", "vacina_descricao_dose")
    _GROUP = ("state", "vaccines_id", "vaccines_dose")
    _VERSION_ORDER = ("data_importacao", "withdrawn", *_GROUP)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        group_schema = build_string_schema(self._GROUP)
        version_schema = f"document_id string, data_importacao string, withdrawn boolean, {group_schema}"
        self._versions = PartitionedTable.by_key(
            warehouse, "live_document_versions", version_schema, ["document_id"]
        )
        self._totals = RunningTotals(
            warehouse, self.name, group_schema, "active", "withdrawn"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions = parse_feed_versions(stream_df, self._SOURCES).filter(
            "document_id IS NOT NULL"
        )
        return versions.withColumnsRenamed(
            dict(zip(self._SOURCES, self._GROUP, strict=True))
        )

    def _replaced_by(self, batch_df: DataFrame) -> DataFrame:
        table, keys = self._versions, ["document_id"]
        existing = prefilter_by_delta_keys(
            self.warehouse,
            table.name,
            table.read(table.partitions_of(batch_df)),
            keys,
            batch_df,
        )
        return find_newer_versions(existing, batch_df, keys, self._VERSION_ORDER)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), stored(self._replaced_by(batch_df)) as version_changes:
            deltas = (
                version_changes.selectExpr(
                    "stack(2, old, -1, new, 1) AS (version, change)"
                )
                .filter("version IS NOT NULL")
                .selectExpr(
                    *(f"version.{column}" for column in self._GROUP),
                    "if(version.withdrawn, 0, change) AS active",
                    "if(version.withdrawn, change, 0) AS withdrawn",
                )
            )
            self._totals.add(deltas, batch_id)
            self._versions.addition(
                version_changes.select("document_id", "new.*")
            ).commit()

    def result(self) -> DataFrame:
        return self._totals.read()


@job
def stream_supplier_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the supplier and vaccine report incrementally as records arrive."""
    return SupplierReportStream(Warehouse(spark, output_dir)).backfill(
        table_path(data_dir, "vaccination_records")
    )


@job
def stream_daily_doses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain document counts per state and dose date, handling late and duplicate records."""
    return DailyDosesStream(Warehouse(spark, output_dir)).backfill(
        table_path(data_dir, "vaccination_records")
    )


@job
def stream_net_document_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain document counts net of corrections and withdrawals."""
    return NetDocumentsStream(Warehouse(spark, output_dir)).backfill(
        table_path(data_dir, "vaccination_pages")
    )
