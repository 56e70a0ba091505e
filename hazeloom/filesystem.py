"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

import functools
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


@functools.lru_cache(maxsize=16)
def arrow_files(qualified_folder: str) -> tuple[FileSystem, str]:
    """Resolve a directory URI to a PyArrow file system and path for Python workers, which have no Hadoop client."""
    if qualified_folder.startswith("file:"):
        return LocalFileSystem(), "/" + qualified_folder.removeprefix("file:").strip(
            "/"
        )
    return FileSystem.from_uri(
        quote(qualified_folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


class Location:
    """A path on HDFS, an object store or a mounted disk, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def names(self) -> list[str]:
        """List entry names in code-point order, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        tmp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(tmp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(self._child(name)) or not self._files.rename(
            self._child(tmp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class TemporaryFolder(Location):
    """A uniquely named directory under ``parent`` that is deleted on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/hazeloom-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
