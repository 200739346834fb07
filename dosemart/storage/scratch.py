"""Materialize intermediate data in the cluster's shared directory, where it survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dosemart.storage.files import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Directory of the active `temporary_scratch` block. As a Spark local property, it is inherited only by child threads.
_BLOCK_PROPERTY = "dosemart.scratch.block"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp directory, deleted at exit."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="dosemart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchFolder:
    """A new, uniquely named directory under the shared directory, which its creator can safely delete."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        parent_dir = spark.sparkContext.getLocalProperty(
            _BLOCK_PROPERTY
        ) or get_shared_folder(spark)
        self._path = f"{parent_dir.rstrip('/')}/dosemart-{purpose}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def store(self, rows: DataFrame, **writer_options: int | str) -> DataFrame:
        """Write a DataFrame to this directory and read it back, truncating its lineage."""
        rows.write.options(**writer_options).parquet(self._path)
        return self._spark.read.schema(rows.schema).parquet(self._path)

    def remove(self) -> None:
        FileSystem(self._spark, self._path).remove(self._path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created inside the `with` block on exit. Results must be saved before it ends.

    On failure they are kept for debugging. Directories created by unrelated threads are not affected.
    """
    sc = spark.sparkContext
    scratch_dir = ScratchFolder(spark, "block")
    previous_path = sc.getLocalProperty(_BLOCK_PROPERTY)
    sc.setLocalProperty(_BLOCK_PROPERTY, scratch_dir.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_BLOCK_PROPERTY, previous_path)
    scratch_dir.remove()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation."""
    return ScratchFolder(rows.sparkSession, "table").store(rows)


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, then delete its files."""
    scratch_dir = ScratchFolder(rows.sparkSession, "table")
    try:
        yield scratch_dir.store(rows)
    finally:
        scratch_dir.remove()
