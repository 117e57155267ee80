"""File system utilities for operations other than reading and writing DataFrames.

These use the Hadoop FileSystem API, so they work on any file system Spark can access. Like
Structured Streaming checkpoints, they rely on atomic renames.
"""

import hashlib
import json
import uuid
from typing import Any, ClassVar

from pyspark.sql import SparkSession


class Location:
    """A file or folder path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports it."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the folder's entry names, or an empty list if it does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return [status.getPath().getName() for status in filesystem.listStatus(path)]

    def stamps(self) -> dict[str, str]:
        """Return a ``size@mtime`` signature for each folder entry, or for the file itself."""
        filesystem, path = self._resolve()
        return {
            status.getPath().getName(): f"{status.getLen()}@{status.getModificationTime()}"
            for status in filesystem.listStatus(path)
        }

    def is_file(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).isFile()

    def fingerprint(self) -> str:
        """Return a digest that changes when a folder entry is added, removed or rewritten."""
        entries = self.qualified(), sorted(self.stamps().items())
        return hashlib.sha256(repr(entries).encode()).hexdigest()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, or None if none match."""
        filesystem, path = (self / pattern)._resolve()
        matches = filesystem.globStatus(path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Commit this file or folder by renaming it to ``target``, which must not exist."""
        filesystem, path = self._resolve()
        _, target_path = target._resolve()
        if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
            raise FileExistsError(
                f"cannot publish {target}: is another job writing there?"
            )


class TemporaryFolder(Location):
    """A temporary folder created with a unique random name, so it is safe to delete."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent}/chargeyard-{uuid.uuid4().hex}")
        self._system, self._made = self._resolve()
        self._system.mkdirs(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._made)


class OwnedFiles:
    """Tracks paths written by this process and restricts deletion to those paths."""

    _paths: ClassVar[set[str]] = set()

    @classmethod
    def add(cls, location: Location) -> None:
        cls._paths.add(location.path)

    @classmethod
    def remove(cls, location: Location) -> None:
        if location.path in cls._paths:
            cls._paths.remove(location.path)
            filesystem, path = location._resolve()
            filesystem.delete(path, True)


class Journal:
    """A log stored as a folder of sequentially numbered JSON entries, each committed atomically.

    A long-running job deletes its own entries once ``KEPT_ENTRIES`` newer ones exist.
    """

    KEPT_ENTRIES = 32

    def __init__(self, folder: Location):
        self._folder = folder
        name = folder.last_match("[0-9]*.json")
        self._length = int(name.removesuffix(".json")) if name else 0
        self.latest: dict[str, Any] = (
            json.loads((folder / name).read_text()) if name else {}
        )

    def _entry(self, sequence_number: int) -> Location:
        return self._folder / f"{sequence_number:010d}.json"

    def add(self, entry: dict[str, Any]) -> dict[str, Any]:
        """Append an entry and return the one that leaves the retention window, or ``{}`` if none.

        Fails if a concurrent writer has appended an entry since the journal was opened.
        """
        temp_file = self._folder / f"_{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(entry, indent=1))
        temp_file.publish_as(self._entry(self._length + 1))
        self._length += 1
        self.latest = entry
        OwnedFiles.add(self._entry(self._length))
        expired_file = self._entry(self._length - self.KEPT_ENTRIES)
        if self._length <= self.KEPT_ENTRIES or not expired_file.exists():
            return {}
        expired_entry = json.loads(expired_file.read_text())
        OwnedFiles.remove(expired_file)
        return expired_entry

    def superseded(self) -> list[str]:
        """Return the paths of all entries except the latest."""
        entries = sorted(
            name for name in self._folder.names() if name.endswith(".json")
        )
        return [(self._folder / name).path for name in entries[:-1]]
