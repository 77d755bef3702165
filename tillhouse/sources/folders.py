"""Folder operations on any file system Spark can read: HDFS, an object store or local disk."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file, or a folder if ``size`` is None. ``modified`` is in epoch milliseconds."""

    name: str
    size: int | None
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip entries with this name."""
        return self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")


class Folder:
    """A folder that may not exist yet. Used for listings and small metadata files, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    @property
    def path_on_host(self) -> str:
        """The path without its scheme and host."""
        return self._new_path(self.path).toUri().getPath()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether this path exists and is a folder."""
        return self._fs.isDirectory(self._new_path(self.path))

    def create(self) -> None:
        self._fs.mkdirs(self._new_path(self.path))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self.child(name)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        matches = self._fs.globStatus(self._new_path(self.child(pattern))) or []
        return sorted(match.getPath().getName() for match in matches)

    def entries(self) -> list[FileEntry]:
        """List this folder's direct children, or the file itself if the path is a file."""
        entries = []
        for status in self._fs.listStatus(self._new_path(self.path)):
            size = status.getLen() if status.isFile() else None
            entries.append(
                FileEntry(
                    status.getPath().getName(), size, status.getModificationTime()
                )
            )
        return sorted(entries)

    def data_file_sizes(self) -> list[int]:
        """Return the size of each file Spark would read in this folder and its subfolders."""
        sizes = []
        for entry in self.entries():
            if entry.size is None and not entry.is_hidden:
                sizes += Folder(self._spark, self.child(entry.name)).data_file_sizes()
            elif not entry.is_hidden:
                sizes.append(entry.size)
        return sizes

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` from the start of the file at this path."""
        stream = self._fs.open(self._new_path(self.path))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_note(self, name: str, text: str) -> None:
        """Atomically create a small metadata file. Never overwrites an existing file."""
        temp_path = self._new_path(self.child(f"_draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._new_path(self.child(name))
        ):
            raise FileExistsError(self.child(name))


class UniqueFolder(Folder):
    """A uniquely named folder under ``parent``. Only folders of this type support deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._new_path(self.path), True)

    def remove_child(self, name: str) -> None:
        self._fs.delete(self._new_path(self.child(name)), True)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent, label)
        self.create()
        self._fs.deleteOnExit(self._new_path(self.path))

    def remove(self) -> None:
        super().remove()
        self._fs.cancelDeleteOnExit(self._new_path(self.path))
