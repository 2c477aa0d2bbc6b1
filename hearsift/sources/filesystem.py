"""File listing and small text file I/O on any file system that Spark is configured for."""

import copy
import math
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import SparkSession


@dataclass(frozen=True, order=True)
class FileInfo:
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def folder(self) -> str:
        return self.path.rpartition("/")[0]

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_hidden(self) -> bool:
        """Whether Spark treats the file as metadata and skips it when listing files."""
        return self.name.startswith((".", "_"))

    @property
    def has_plain_name(self) -> bool:
        """Whether the file name is safe for Spark to read as plain text.

        Spark skips hidden files, infers compression from the extension, and fails on local file
        names that contain a colon.
        """
        return (
            not self.is_hidden and self.name.endswith(".csv") and ":" not in self.name
        )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def build_viewfs_aliases(
    files: Sequence[FileInfo],
) -> tuple[dict[str, str], dict[str, str]]:
    """Return an alias-to-path mapping and the reader options needed to resolve the aliases.

    The aliases are Hadoop ViewFs links, so no files are copied or renamed.
    """
    mount_table = f"files-{uuid.uuid4().hex}"
    # Bypass the local file system's checksum layer, which fails on colons in file names.
    options = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem"}
    for index, file in enumerate(files):
        options[f"fs.viewfs.mounttable.{mount_table}.link./{index}"] = quote(
            file.path, safe="/:@"
        )
    return {
        f"viewfs://{mount_table}/{index}": file.path for index, file in enumerate(files)
    }, options


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self.to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self.hadoop = self.to_path(location).getFileSystem(self._settings)

    def beside(self, location: str) -> "FileSystem":
        """Return the file system for another location, reusing this Hadoop configuration."""
        other = copy.copy(self)
        other.hadoop = self.to_path(location).getFileSystem(self._settings)
        return other

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.hadoop.makeQualified(self.to_path(path)).toString()

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.to_path(path))

    def is_folder(self, path: str) -> bool:
        return self.hadoop.isDirectory(self.to_path(path))

    def make_folder(self, path: str) -> None:
        self.hadoop.mkdirs(self.to_path(path))

    def files(self, path: str, recursive: bool = False) -> list[FileInfo]:
        """List the files in a directory, sorted by path. A file path lists only that file."""
        file_infos = []
        for status in self.hadoop.listStatus(self.to_path(path)):
            child = status.getPath().toString()
            if status.isFile():
                file_infos.append(
                    FileInfo(child, status.getLen(), status.getModificationTime())
                )
            elif recursive:
                file_infos.extend(self.files(child, recursive))
        return sorted(file_infos)

    def subfolders(
        self, path: str, modified_before: datetime | None = None
    ) -> list[str]:
        statuses = (
            self.hadoop.listStatus(self.to_path(path)) if self.exists(path) else []
        )
        cutoff_ms = modified_before.timestamp() * 1000 if modified_before else math.inf
        return sorted(
            status.getPath().toString()
            for status in statuses
            if status.isDirectory() and status.getModificationTime() < cutoff_ms
        )

    def last_match(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last glob match in `directory`, or None."""
        matches = self.hadoop.globStatus(
            self.to_path(f"{literal_path(directory)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self.hadoop.open(self.to_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if the path already exists."""
        temp_path = self.to_path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self.hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self.hadoop.rename(temp_path, self.to_path(path)):
            raise FileExistsError(path)
