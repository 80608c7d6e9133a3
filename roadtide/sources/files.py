"""File system utilities that work on any storage backend Spark is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Directories that Spark's readers ignore, used for staged output and the data it replaces.
STAGED, REPLACED = "_staged", "_replaced"

# By default, a file stream skips files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers match the path literally."""
    return re.sub(r"[*?{}\[\]]", r"\\\g<0>", str(path))


class Files:
    """Wrapper for the Hadoop file system (local, HDFS or an object store) that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def entries(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def names(self, directory: str) -> list[str]:
        """List a directory's entries, excluding the hidden ones that Spark ignores."""
        return [
            name for name in self.entries(directory) if not name.startswith(("_", "."))
        ]

    def nested_names(self, directory: str, depth: int) -> list[str]:
        """List the relative paths of the non-hidden entries ``depth`` levels below ``directory``."""
        paths = self.names(directory)
        for _ in range(depth - 1):
            paths = [
                f"{parent}/{name}"
                for parent in paths
                for name in self.names(f"{directory}/{parent}")
            ]
        return paths

    def touch(self, path: str) -> None:
        """Create an empty file and any missing parent directories."""
        self._system.create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file via a temporary path, so that readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Return the first non-empty line of a possibly compressed text file, without reading the rest."""
        hadoop_path = self._path(path)
        java_io = self._jvm.java.io
        stream = self._system.open(hadoop_path)
        try:
            if codec := self._codecs.getCodec(hadoop_path):
                stream = codec.createInputStream(stream)
            reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
            return next(filter(None, iter(reader.readLine, None)), "")
        finally:
            stream.close()

    @cached_property
    def _codecs(self) -> Any:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        )

    def parent(self, path: str) -> str:
        """Return the fully qualified parent directory of ``path``."""
        return self._system.makeQualified(self._path(path)).getParent().toString()

    def swap_in(self, source: str, target: str) -> None:
        """Move a fully written directory to ``target``, backing up any existing one under a sibling ``_replaced``."""
        backup_path = f"{self.parent(target)}/{REPLACED}/{self._path(target).getName()}-{uuid.uuid4().hex}"
        if self.exists(target):
            self.move(target, backup_path)
        try:
            self.move(source, target)
        finally:
            if not self.exists(target) and self.exists(backup_path):
                self.move(backup_path, target)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Yield a randomly named temporary directory, deleting it only if the block succeeds."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        yield temp_dir
        self._system.delete(self._path(temp_dir), True)
