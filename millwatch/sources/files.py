"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._hadoop_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = hadoop_path.toString()

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every node."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(f"{self.path}/{name}") if name else self

    def sibling(self, name: str) -> StoragePath:
        """Return the path to ``name`` in the same parent directory."""
        return self._at(self.path.removesuffix(self.name) + name)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._hadoop_path(self.path))

    def children(self) -> list[StoragePath]:
        """List the directory's entries, skipping hidden ones as Spark's readers do."""
        if not self.exists():
            return []
        entries = self._fs.listStatus(self._hadoop_path(self.path))
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if not name.startswith(("_", "."))]

    def make_empty_folder(self) -> None:
        """Create this directory, raising FileExistsError if it already has non-hidden entries."""
        if self.children():
            raise FileExistsError(
                f"Will not write into {self.path}, as it is not empty"
            )
        self._fs.mkdirs(self._hadoop_path(self.path))

    def require_only(self, pattern: str) -> None:
        """Require non-hidden entries to match ``pattern`` to avoid overwriting a mistyped path."""
        for child in self.children():
            if not fnmatchcase(child.name, pattern):
                raise FileExistsError(
                    f"Will not overwrite {self.path}, as it holds {child.name}"
                )

    def read_json(self) -> dict | None:
        """Read a small JSON file. Return None if it is missing or invalid (e.g. a partial write)."""
        if not self.exists():
            return None
        with closing(self._fs.open(self._hadoop_path(self.path))) as stream:
            content = stream.readAllBytes()
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return None

    def write_json(self, content: dict) -> None:
        """Write a small JSON file."""
        with closing(self._fs.create(self._hadoop_path(self.path))) as stream:
            stream.write(bytearray(json.dumps(content).encode()))

    def move_content_to(
        self, target_dir: StoragePath, skip: Collection[str] = ()
    ) -> None:
        """Move this directory's uniquely named files to ``target_dir``, merging subdirectories.

        ``skip`` lists the paths of existing target subdirectories to leave untouched.
        """
        for child in self.children():
            target = target_dir / child.name
            if target.path in skip:
                continue
            if target.exists():
                child.move_content_to(target, skip)
            elif not self._fs.rename(
                self._hadoop_path(child.path), self._hadoop_path(target.path)
            ):
                raise OSError(f"Could not move {child.path} to {target.path}")

    @contextmanager
    def work_folder(self) -> Iterator[StoragePath]:
        """Create a uniquely named temporary subdirectory and delete it if the block succeeds."""
        work_dir = self / uuid.uuid4().hex
        hadoop_path = self._hadoop_path(work_dir.path)
        self._fs.mkdirs(hadoop_path)
        yield work_dir
        self._fs.delete(hadoop_path, True)

    def _at(self, path: str) -> StoragePath:
        clone = copy.copy(self)
        clone.path = path
        return clone
