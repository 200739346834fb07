"""Version retention that limits history growth for long-running jobs such as streaming queries."""

from collections import deque

from pyspark.sql import SparkSession

from dosemart.storage.files import FileSystem

RETAINED_VERSIONS_SETTING = "spark.dosemart.keptVersions"
DEFAULT_RETAINED_VERSIONS = 2


class RetentionPolicy:
    """Retains only the most recent of the versions that the current run both published and superseded.

    Versions published by earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, fs: FileSystem):
        self._files = fs
        self._kept = int(
            spark.conf.get(RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS))
        )
        self._own_versions: dict[str, deque[str]] = {}

    def published(self, name: str, archived_path: str | None) -> None:
        """Record a newly published table or `table/partition` and its archived predecessor, then prune old versions."""
        published_by_this_run = (
            name in self._own_versions or name.rpartition("/")[0] in self._own_versions
        )
        versions = self._own_versions.setdefault(name, deque())
        if published_by_this_run and archived_path:
            versions.append(archived_path)
        while len(versions) > self._kept:
            self._files.remove(versions.popleft())
