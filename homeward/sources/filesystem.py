"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

from homeward.errors import HomewardError, NotFoundError


class FileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, so that every process resolves it the same way."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def require(self, pattern: str, description: str) -> None:
        """Raise ``NotFoundError`` if the path or glob pattern has no matches."""
        if not self._files.globStatus(self._path(pattern)):
            raise NotFoundError(f"{description} not found: {pattern}")

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> int:
        """Return the modification time of a file or directory, in epoch milliseconds."""
        return self._files.getFileStatus(self._path(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a new small file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move_into_place(temp_path, path)

    def create_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move_into_place(self, temp_path: str, path: str) -> None:
        """Rename a fully written file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._files.rename(
            self._path(temp_path), self._path(path)
        ):
            raise HomewardError(f"another writer created {path} first")
