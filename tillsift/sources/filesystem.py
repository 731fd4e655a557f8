"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import os
import re
from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper for the Hadoop file system of `root`. For metadata and small files, not datasets."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under a path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the lexicographically last name in a folder that matches a glob, if any."""
        matches = self._fs.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def walk(
        self, pattern: str, skip: Callable[[str], object]
    ) -> Iterator[tuple[str, int, int]]:
        """Yield (path, modification time in ms, size) for each file at or under a path or glob.

        Files and folders whose names match the `skip` predicate are excluded.
        """
        pending = list(self._fs.globStatus(self._path(pattern)) or [])
        if not pending:
            raise FileNotFoundError(f"nothing is at {pattern}")
        while pending:
            entry = pending.pop()
            path = entry.getPath().toString()
            if skip(path.rpartition("/")[2]):
                continue
            if entry.isDirectory():
                pending += self._fs.listStatus(entry.getPath())
            else:
                yield path, entry.getModificationTime(), entry.getLen()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically, failing if it exists, so only one concurrent writer succeeds.

        An HDFS rename fails if the target exists. A local rename overwrites it, so a hard link is
        used on local file systems instead.
        """
        temp_path = f"{path}.{uuid4().hex}.pending"
        self.write_text(temp_path, text)
        source = self._path(temp_path)
        target = self._path(path)
        try:
            if self._fs.getUri().getScheme() == "file":
                os.link(source.toUri().getPath(), target.toUri().getPath())
            elif self.exists(path) or not self._fs.rename(source, target):
                is_conflict = self.exists(temp_path) and self.exists(path)
                raise (
                    FileExistsError(path)
                    if is_conflict
                    else OSError(f"cannot create {path}")
                )
        finally:
            self.remove(temp_path)

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._fs.deleteOnExit(self._path(path))
