"""File access through the Hadoop FileSystem API, supporting any URI the cluster can reach."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrameWriter, SparkSession

# By default, Spark's file stream source ignores files over a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"

# Folders created by this application, which are the only ones it may delete.
_own_folders: set[str] = set()


class FileSystem:
    """Wraps the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified, percent-encoded URI, matching ``_metadata.file_path``."""
        return (
            self._path(self._fs.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def children(self, folder: str) -> list[str]:
        """Return the sorted names in a folder, excluding those that Spark treats as hidden."""
        return [name for name, _ in self._visible(folder)]

    def walk(self, folder: str) -> Iterator[str]:
        """Recursively yield non-hidden file paths, or nothing if the folder does not exist."""
        for name, status in self._visible(folder):
            if status.isDirectory():
                yield from self.walk(f"{folder}/{name}")
            else:
                yield f"{folder}/{name}"

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder and mark it for deletion on application exit."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        _own_folders.add(path)

    def write_folder(self, writer: DataFrameWriter, path: str) -> None:
        """Save to ``path``, refusing to overwrite anything other than previous Spark output."""
        if not self.exists(f"{path}/_SUCCESS"):
            for name in self.children(path):
                if not name.startswith("part-") and "=" not in name:
                    raise FileExistsError(
                        f"refusing to overwrite {path}, which holds {name}"
                    )
        writer.option("partitionOverwriteMode", "static").save(path, mode="overwrite")
        _own_folders.add(path)

    def remove_own(self, path: str) -> bool:
        """Delete a folder created by this application. Return False for any other path."""
        if path not in _own_folders:
            return False
        self._fs.delete(self._path(path), True)
        self._fs.cancelDeleteOnExit(self._path(path))
        _own_folders.discard(path)
        return True

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(content)

    def write_note(self, path: str, payload: dict[str, Any]) -> None:
        """Write a small JSON object to ``path``."""
        self.write_bytes(path, json.dumps(payload).encode())

    def read_note(self, path: str) -> dict[str, Any] | None:
        """Read a JSON object, returning None if the file is missing or only partially written."""
        hadoop_path = self._path(path)
        if not self._fs.exists(hadoop_path):
            return None
        with closing(self._fs.open(hadoop_path)) as stream:
            content = stream.readAllBytes()
        try:
            return json.loads(content)
        except json.JSONDecodeError:
            return None

    def _visible(self, folder: str) -> list[tuple[str, Any]]:
        if not self.exists(folder):
            return []
        statuses = {
            status.getPath().getName(): status
            for status in self._fs.listStatus(self._path(folder))
        }
        return [
            (name, statuses[name])
            for name in sorted(statuses)
            if not name.startswith(("_", "."))
        ]
