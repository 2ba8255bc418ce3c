"""File operations missing from the DataFrame API, for any file system Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme and authority."""
        return self._files.makeQualified(self._path(path)).toString()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, if any."""
        statuses = self._files.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return all paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_tree(self, path: str) -> None:
        """Recursively delete a directory. Only use on uniquely named ones created by this run."""
        self._files.delete(self._path(path), True)

    def create_session_folder(self, path: str) -> None:
        """Create a directory at a new, unique path and delete it when the application exits."""
        if self.exists(path):
            raise FileExistsError(path)
        self._files.mkdirs(self._path(path))
        self._files.deleteOnExit(self._path(path))
