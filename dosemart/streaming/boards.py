"""Streaming jobs that maintain one up-to-date row per patient, hospital or time window.

Each is a streaming aggregation in update mode, so a micro-batch emits only the rows that it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, when, window

from dosemart.catalog import job
from dosemart.model import CONTRACT_COLUMNS, DEFAULTS
from dosemart.operators.courses import build_courses, select_dated_doses
from dosemart.operators.upserts import KeyedTable
from dosemart.sources.beds import parse_icu_reports, get_latest_reports
from dosemart.sources.search import parse_pages, build_source_schema
from dosemart.sources.tables import PAGE_SCHEMA, table_path, build_string_schema
from dosemart.storage.warehouse import Warehouse
from dosemart.streaming.runner import StreamJob

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# These jobs never drop late data, so aggregations keep one state row per key indefinitely. RocksDB keeps it off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertStream(StreamJob):
    """A streaming aggregation that upserts changed rows into a table named after the job.

    By default the table is assumed to be small and uses a single bucket. Dashboards can read it as plain Parquet.
    """

    table_schema: str
    keys: tuple[str, ...]
    buckets: int | None = 1
    max_state_partitions: int | None = 32
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._table = KeyedTable(
            warehouse, self.name, self.table_schema, self.keys, self.buckets
        )

    def settings(self) -> dict[str, str]:
        """Return the state store config. Defaults to one partition per core, as each costs a commit per batch."""
        spark = self.warehouse.spark
        partitions = int(
            spark.conf.get(
                _PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)
            )
        )
        state_conf = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_DEFAULTS.items()
        }
        return {
            **state_conf,
            _PARTITIONS_SETTING: str(
                min(partitions, self.max_state_partitions or partitions)
            ),
        }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class PatientStatusStream(UpsertStream):
    """Tracks each patient's vaccination course status, even when doses arrive out of order."""

    name = "live_patient_status"
    input_schema = build_string_schema(
        [
            "paciente_id",
            "vacina_codigo",
            "vacina_dataaplicacao",
            "vacina_descricao_dose",
        ]
    )
    table_schema = "patient_id string, first_day date, second_day date, last_day date, status string"
    keys = ("patient_id",)
    buckets = None
    max_state_partitions = None

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = (
            when(isnotnull("second_day"), "complete")
            .when(isnotnull("first_day"), "started")
            .otherwise("other")
        )
        return build_courses(select_dated_doses(stream_df)).withColumn("status", status)


class BedBoardStream(UpsertStream):
    """Tracks each hospital's latest ICU report by event time rather than arrival order."""

    name = "live_bed_board"
    input_schema = PAGE_SCHEMA
    table_schema = "cnes string, state string, notified_at timestamp_ntz, beds int, occupied int, is_full boolean"
    keys = ("cnes",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_reports = get_latest_reports(parse_icu_reports(stream_df))
        return latest_reports.selectExpr(
            "*", "beds > 0 AND occupied >= beds AS is_full"
        )


class FeedMonitorStream(UpsertStream):
    """Runs the quality gates' null and non-empty checks on the feed, in 24-hour windows sliding every six hours.

    State is one row per window. Pages are not deduplicated, so each must land only once.
    """

    name = "live_feed_quality"
    input_schema = PAGE_SCHEMA
    table_schema = (
        "window_start timestamp_ntz, pages bigint, failed_pages bigint, "
        "record_count bigint, null_records bigint, alert boolean"
    )
    keys = ("window_start",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        required_columns = [
            column for column in CONTRACT_COLUMNS if column not in DEFAULTS
        ]
        has_nulls = " OR ".join(
            f"record.{column} IS NULL" for column in required_columns
        )
        pages = parse_pages(
            stream_df, build_source_schema(required_columns), keep=["fetched_at"]
        ).selectExpr(
            "fetched_at",
            "hits IS NULL AS failed",
            "array_size(array_compact(hits._source)) AS records",
            f"array_size(filter(hits._source, record -> record.paciente_id IS NOT NULL AND ({has_nulls}))) AS nulls",
        )
        return (
            pages.groupBy(window("fetched_at", "24 hours", "6 hours"))
            .agg(
                expr("count(*) AS pages"),
                expr("count_if(failed) AS failed_pages"),
                expr("coalesce(sum(records), 0) AS record_count"),
                expr("coalesce(sum(nulls), 0) AS null_records"),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
            .withColumn("alert", expr("record_count = 0 OR null_records > 0"))
        )


@job
def stream_patient_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track whether each patient has started or completed the vaccination course as doses arrive."""
    return PatientStatusStream(Warehouse(spark, output_dir)).backfill(
        table_path(data_dir, "vaccination_records")
    )


@job
def stream_bed_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest ICU report for each hospital and flag those at full capacity."""
    return BedBoardStream(Warehouse(spark, output_dir)).backfill(
        table_path(data_dir, "bed_pages")
    )


@job
def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the delta feed in sliding windows and flag those that are empty or contain incomplete records."""
    return FeedMonitorStream(Warehouse(spark, output_dir)).backfill(
        table_path(data_dir, "vaccination_pages")
    )
