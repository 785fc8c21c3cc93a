"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage Spark can read, including HDFS,
object stores and local disks.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Reader and writer options that disable checksum files on local or mounted disks. By default Hadoop
# writes one per data file, which doubles the file count and fails on names containing a colon.
RAW_LOCAL_FS_CONF = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_created_paths: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified ``path``."""
        return self._files.makeQualified(self._path(path)).depth()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def folders_with(self, directory: str, file_name: str) -> set[str]:
        """Return the names of the subdirectories of ``directory`` that contain ``file_name``."""
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
        matches = self._files.globStatus(self._path(f"{escaped_dir}/*/{file_name}"))
        return {status.getPath().getParent().getName() for status in matches or ()}

    def signature(self, path: str) -> tuple[int, int, int] | None:
        """Return (bytes, file count, mtime) for change detection, or None if ``path`` is absent."""
        if not self.exists(path):
            return None
        summary = self._files.getContentSummary(self._path(path))
        mtime = self._files.getFileStatus(self._path(path)).getModificationTime()
        return summary.getLength(), summary.getFileCount(), mtime

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def make_empty_folder(self, directory: str) -> None:
        """Create ``directory``, raising ``FileExistsError`` if it exists and is not empty."""
        if self.names(directory):
            raise FileExistsError(f"{directory} is not empty")
        self._files.mkdirs(self._path(directory))

    def make_scratch_folder(self, parent_dir: str) -> str:
        """Create a unique directory under ``parent_dir`` that is deleted when Spark exits."""
        scratch_dir = f"{parent_dir}/regweave-scratch-{uuid.uuid4().hex}"
        self.make_empty_folder(scratch_dir)
        self._files.deleteOnExit(self._path(scratch_dir))
        _created_paths.add(scratch_dir)
        return scratch_dir

    def remove_scratch_table(self, path: str) -> None:
        """Delete a scratch table early. Reject paths outside this process's scratch directories."""
        if path.rpartition("/")[0] not in _created_paths:
            raise ValueError(f"{path} is not in a scratch folder of this run")
        self._files.delete(self._path(path), True)
