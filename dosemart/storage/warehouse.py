"""A directory of plain Parquet tables that are staged and then moved into place.

    <root>/<table>/                         the published table
    <root>/_drafts/<table>-<unique>/        a staged write, in progress or left by an interrupted run
    <root>/_outgoing/<table>/               the previous version, while it is being replaced
    <root>/_incoming/<table>/<unique>/      committed partitions that have not been moved into place yet
    <root>/_history/<table>/<time>/         archived versions, kept for comparison and rollback
    <root>/_history/_partitions/<table>/    archived partitions

Published data is deleted only under a `RetentionPolicy`. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from dosemart.storage.files import FileSystem
from dosemart.storage.retention import RetentionPolicy
from dosemart.storage.scratch import ScratchFolder

# Partition column used only to separate individual writes to the same partition.
DELIVERY = "delivery"

_METADATA_FILE = "_NOTE.json"


def generate_delivery_id() -> str:
    return f"d{uuid.uuid4().hex[:16]}"


class NoSuchTableError(LookupError):
    """The requested table, or a previous version of it, does not exist."""


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers, and the layout metadata to publish with it."""

    name: str
    path: str
    schema: StructType | None = None
    layout: dict = field(default_factory=dict)


class StagedAppend:
    """Staged rows that are appended to a table as new files on `commit`.

    Spark's append mode would also commit any task output that a killed run left in the table directory,
    duplicating those rows. Staging the files outside the table directory prevents this.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        rows: DataFrame,
        write: Callable[[DataFrame], StagedWrite],
    ):
        observation = Observation()
        self._warehouse = warehouse
        self._draft = write(rows.observe(observation, expr("count(*) AS rows")))
        self.row_count: int = observation.get["rows"]

    def read(self) -> DataFrame:
        """Read the staged rows. Only valid until they are committed or discarded."""
        return self._warehouse.spark.read.schema(self._draft.schema).parquet(
            self._draft.path
        )

    def commit(self) -> int:
        """Append the staged files, creating the table if needed, and return their row count."""
        warehouse, staged = self._warehouse, self._draft
        warehouse.settle(staged.name)
        if not warehouse.exists(staged.name):
            warehouse.publish(staged)
            return self.row_count
        if self.row_count:
            warehouse.files.merge(staged.path, warehouse.path(staged.name))
        self.discard()
        return self.row_count

    def discard(self) -> None:
        """Delete the staging directory of this append."""
        self._warehouse.files.remove(self._draft.path)


class Warehouse:
    """Manages the tables under a root path, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else ScratchFolder(spark, "warehouse").path
        self.files = FileSystem(spark, self.root)
        self.retention: RetentionPolicy | None = None
        self._schemas: dict[str, StructType | None] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._readable_path(name) is not None

    def table_names(self, prefix: str = "") -> Iterator[str]:
        """Yield the names of all published Parquet tables, including those in subdirectories like `quarantine/`."""
        for entry in self.files.folders_in(self.path(prefix)):
            name = prefix + entry
            children = self.files.names_in(self.path(name))
            if any(
                child.endswith(".parquet") or child == _METADATA_FILE
                for child in children
            ):
                yield name
            else:
                yield from self.table_names(f"{name}/")

    def size(self, name: str) -> int:
        """Return the table size in bytes, or 0 if the table does not exist."""
        table_dir = self._readable_path(name)
        return self.files.size(table_dir) if table_dir else 0

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a published table, inferring the schema unless it is provided or already known."""
        table_dir = self._readable_path(name)
        if table_dir is None:
            raise NoSuchTableError(
                f"table {name} has not been published in {self.root}"
            )
        schema = schema or self._schemas.get(name) or self.note(name).get("schema")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reader.parquet(table_dir)
        for incoming_dir, partitions in self._incoming(name):
            columns, values = zip(
                *(partition.split("=") for partition in partitions), strict=True
            )
            df = df.filter(~col(columns[0]).isin(*values))
            df = df.unionByName(reader.parquet(incoming_dir), allowMissingColumns=True)
        return df.drop(DELIVERY)

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a published table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.exists(name)
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def note(self, name: str) -> dict:
        """Return the metadata published with a table, or an empty dict if there is none."""
        table_dir = self._readable_path(name)
        if table_dir is None or not self.files.exists(f"{table_dir}/{_METADATA_FILE}"):
            return {}
        return json.loads(self.files.read_text(f"{table_dir}/{_METADATA_FILE}"))

    def register_views(self, names: Iterable[str]) -> None:
        """Register a temp view for each named table that exists; `typed/patient` becomes `typed_patient`."""
        for name in filter(self.exists, names):
            self.read(name).createOrReplaceTempView(name.replace("/", "_"))

    def draft(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        **writer_options: int,
    ) -> StagedWrite:
        """Stage the next version of a table without publishing it."""
        path = self._new_draft_path(name)
        rows.write.options(**writer_options).parquet(
            path, partitionBy=list(partition_by) or None
        )
        return StagedWrite(name, path, rows.schema)

    def draft_delivery(self, name: str, rows: DataFrame) -> StagedWrite:
        """Like `draft`, but into a delivery partition. Each later append gets its own, so it commits in one move."""
        path = self._new_draft_path(name)
        rows.write.parquet(f"{path}/{DELIVERY}={generate_delivery_id()}")
        return StagedWrite(
            name,
            path,
            rows.schema,
            {"schema": rows.schema.toDDL(), "in_deliveries": True},
        )

    def draft_as_stored(self, name: str, rows: DataFrame) -> StagedWrite:
        """Stage rows for a table with no data partitions, using a delivery partition if the table has that layout."""
        return (
            self.draft_delivery(name, rows)
            if self.note(name).get("in_deliveries")
            else self.draft(name, rows)
        )

    def publish(self, staged: StagedWrite, metadata: dict | None = None) -> None:
        """Publish a staged write and its metadata as the current version of the table."""
        if metadata := staged.layout | (metadata or {}):
            self.files.write_text(
                f"{staged.path}/{_METADATA_FILE}", json.dumps(metadata)
            )
        self.settle(staged.name)
        table_dir = self.path(staged.name)
        if self.files.exists(table_dir):
            self.files.move(table_dir, self._outgoing_path(staged.name))
        self.files.move(staged.path, table_dir)
        self._schemas[staged.name] = staged.schema
        self._published(
            staged.name, self._file_away(self._outgoing_path(staged.name), staged.name)
        )

    def publish_partitions(
        self, staged: StagedWrite, column: str, values: Iterable[str]
    ) -> None:
        """Overwrite partitions with the staged ones, truncating any in `values` that have no staged rows.

        A single move commits all partitions. After that, `read` returns the new rows, and if the run is interrupted,
        the next write to the table completes the swap. External readers see the partitions change one at a time.
        """
        for value in values:
            self.files.make_folder(f"{staged.path}/{column}={value}")
        self.settle(staged.name)
        incoming_dir = self.path(f"_incoming/{staged.name}/{uuid.uuid4().hex}")
        self.files.move(staged.path, incoming_dir)
        for partition in self.files.folders_in(incoming_dir):
            self._published(
                f"{staged.name}/{partition}",
                self._swap_partition(staged.name, incoming_dir, partition),
            )
        self.files.remove(incoming_dir)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. `rows` may be derived from the table itself."""
        self.publish(self.draft(name, rows))
        return self.read(name)

    def replace_files(
        self, name: str, write: Callable[[str], None], metadata: dict | None = None
    ) -> None:
        """Publish non-Parquet files, which `write` creates in the staging directory passed to it."""
        path = self._new_draft_path(name)
        write(path)
        self.publish(StagedWrite(name, path), metadata)

    def addition(
        self, name: str, rows: DataFrame, in_deliveries: bool = False
    ) -> StagedAppend:
        """Stage an append to a table with no data partitions. `in_deliveries` sets the layout of a new table."""
        write = (
            self.draft_delivery
            if in_deliveries and not self.exists(name)
            else self.draft_as_stored
        )
        return StagedAppend(self, rows, lambda observed_df: write(name, observed_df))

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows as new files, creating the table if needed, and return the number of rows appended."""
        return self.addition(name, rows).commit()

    def history(self, name: str) -> list[str]:
        """List the archived versions of a table, oldest first, as names that `read` accepts."""
        return [
            f"_history/{name}/{timestamp}"
            for timestamp in self.files.names_in(self.path(f"_history/{name}"))
        ]

    def previous_version(self, name: str) -> str:
        """Return the latest entry in a table's `history`."""
        versions = self.history(name)
        if not versions:
            raise NoSuchTableError(f"table {name} has no earlier version")
        return versions[-1]

    def roll_back(self, *names: str) -> None:
        """Roll back all the tables, or none if any lacks a previous version. A second rollback undoes the first."""
        for name in names:
            self.settle(name)
        previous_versions = [
            StagedWrite(name, self.path(self.previous_version(name))) for name in names
        ]
        for staged in previous_versions:
            self.publish(staged)

    def settle(self, name: str) -> None:
        """Recover from an interrupted swap: archive or restore the outgoing version and apply pending partitions."""
        outgoing_dir = self._outgoing_path(name)
        if self.files.exists(self.path(name)):
            self._file_away(outgoing_dir, name)
        elif self.files.exists(outgoing_dir):
            self.files.move(outgoing_dir, self.path(name))
        for incoming_dir, partitions in self._incoming(name):
            for partition in partitions:
                self._swap_partition(name, incoming_dir, partition)

    def _incoming(self, name: str) -> Iterator[tuple[str, list[str]]]:
        """Yield the directory and pending partitions of an unfinished partition swap, if any."""
        for swap_id in self.files.names_in(self.path(f"_incoming/{name}")):
            incoming_dir = self.path(f"_incoming/{name}/{swap_id}")
            if partitions := self.files.folders_in(incoming_dir):
                yield incoming_dir, partitions

    def _swap_partition(
        self, name: str, incoming_dir: str, partition: str
    ) -> str | None:
        partition_dir = self.path(f"{name}/{partition}")
        archive_dir = self._file_away(partition_dir, f"_partitions/{name}/{partition}")
        self.files.move(f"{incoming_dir}/{partition}", partition_dir)
        return archive_dir

    def _file_away(self, source_dir: str, name: str) -> str | None:
        """Archive a directory under `_history/<name>` and return its new path, or None if it does not exist."""
        if not self.files.exists(source_dir):
            return None
        archive_dir = self.path(f"_history/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}")
        self.files.move(source_dir, archive_dir)
        return archive_dir

    def _published(self, name: str, archive_dir: str | None) -> None:
        if self.retention:
            self.retention.published(name, archive_dir)

    def _new_draft_path(self, name: str) -> str:
        return self.path(f"_drafts/{name.replace('/', '-')}-{uuid.uuid4().hex}")

    def _outgoing_path(self, name: str) -> str:
        return self.path(f"_outgoing/{name}")

    def _readable_path(self, name: str) -> str | None:
        return next(
            filter(self.files.exists, (self.path(name), self._outgoing_path(name))),
            None,
        )
