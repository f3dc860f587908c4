"""Directory listing and small JSON file I/O through the Spark session's Hadoop FileSystem API."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def changed_at(self) -> datetime:
        fs, path = self._resolve()
        mtimes = (
            status.getModificationTime()
            for status in (fs.getFileStatus(path), *fs.listStatus(path))
        )
        return datetime.fromtimestamp(max(mtimes) / 1000, UTC)

    def largest_file_bytes(self) -> int:
        fs, path = self._resolve()
        return max(
            (status.getLen() for status in fs.listStatus(path) if status.isFile()),
            default=0,
        )

    def signature(self) -> str:
        """Return a fingerprint of the folder's contents.

        It changes when a file at any depth is added, removed or resized, or when all files are rewritten.
        """
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        files = fs.listFiles(path, True)
        # Object stores have no directory modification time, so use that of the first file.
        mtime = files.next().getModificationTime() if files.hasNext() else 0
        return f"{summary.getFileCount()}:{summary.getLength()}:{mtime}"

    def find(self, pattern: str) -> list[list[str]]:
        """Return the sorted relative paths that match a glob pattern, each as a list of path segments."""
        fs, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        matches = fs.globStatus(path) or []
        return sorted(
            status.getPath().toString().split("/")[-depth:] for status in matches
        )

    def read_json(self, name: str) -> dict:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, record: dict) -> None:
        """Atomically create the JSON file ``name`` by writing a temporary file and renaming it."""
        fs, path = (self / name)._resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {self.path}/{name}")

    @contextmanager
    def appearing_whole(self) -> Iterator[str]:
        """Yield a hidden staging path to write to, then rename it to this folder, which must not exist yet."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise ValueError(f"{self.path} exists already")
        parent, _, name = self.uri.rpartition("/")
        staging_folder = Folder(self.spark, f"{parent}/.{name}.{uuid4().hex}.draft")
        yield staging_folder.path
        if fs.exists(path) or not fs.rename(staging_folder._resolve()[1], path):
            raise OSError(f"could not create {self.path}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
