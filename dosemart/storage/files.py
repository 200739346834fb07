"""File and directory operations that DataFrame writers lack, for any file system Spark supports."""

import posixpath

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class FileSystem:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that every process resolves it the same way."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def folders_in(self, directory: str) -> list[str]:
        """Return the sorted names of immediate subdirectories, excluding hidden ones that Spark ignores."""
        visible_names = (
            name
            for name in self.names_in(directory)
            if not name.startswith(_HIDDEN_PREFIXES)
        )
        return [
            name
            for name in visible_names
            if self._fs.getFileStatus(self._path(f"{directory}/{name}")).isDirectory()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def mean_file_size(self, directory: str) -> float:
        """Return the mean size in bytes of the files under a directory, or 0 if it does not exist."""
        if not self.exists(directory):
            return 0
        summary = self._fs.getContentSummary(self._path(directory))
        return summary.getLength() / max(1, summary.getFileCount())

    def merge(self, source: str, target: str) -> None:
        """Move non-hidden entries into `target`, recursing into existing partitions and moving new ones whole."""
        for name in self.names_in(source):
            if not name.startswith(_HIDDEN_PREFIXES):
                merge_or_move = (
                    self.merge
                    if "=" in name and self.exists(f"{target}/{name}")
                    else self.move
                )
                merge_or_move(f"{source}/{name}", f"{target}/{name}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. The path must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
