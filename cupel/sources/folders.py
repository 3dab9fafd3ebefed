"""File utilities for any Hadoop file system that Spark is configured for (local, HDFS or an object store)."""

import json
import uuid
from collections.abc import Iterator
from typing import Any, ClassVar

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _iter_visible_names(spark: SparkSession, folder: str) -> Iterator[str]:
    file_system, path = _get_filesystem_and_path(spark, folder)
    if file_system.isDirectory(path):
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        yield from (name for name in names if not name.startswith(("_", ".")))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the path is missing or a file."""
    return sorted(_iter_visible_names(spark, folder))


def has_content(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has any non-hidden entries, without fetching every name."""
    return any(_iter_visible_names(spark, folder))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, so that it resolves to the same location in every process."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def write_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Write a small file. Fails if the file already exists."""
    file_system, path = _get_filesystem_and_path(spark, file_path)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. Raises `FileExistsError` if `target` already exists."""
    file_system, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class OwnFolder:
    """A folder owned by the current run. Its unique random name ensures it holds only data this run writes.

    All deletes in the library go through this class, so a caller-supplied path can never be removed.
    """

    _made: ClassVar[dict[str, "OwnFolder"]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        # Subfolders that were written along with this folder and can therefore be deleted individually.
        self.parts: list[str] = []
        self._made[self.name] = self

    @classmethod
    def release(cls, name: str) -> bool:
        """Delete the folder `<name>` or `<name>/<part>` if this run created it, and return whether it was deleted."""
        folder_name, _, part = name.partition("/")
        folder = cls._made.get(folder_name)
        if folder and not part:
            folder.remove()
        elif folder and part in folder.parts:
            folder._delete(
                f"{folder.path}/{folder.parts.pop(folder.parts.index(part))}"
            )
        else:
            return False
        return True

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._delete(self.path)
        self._made.pop(self.name, None)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        file_system, path = _get_filesystem_and_path(self._spark, self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def _delete(self, folder: str) -> None:
        file_system, path = _get_filesystem_and_path(self._spark, folder)
        file_system.delete(path, True)


class CommitLog:
    """An append-only log of small JSON commit files, versioned from 1. The latest commit is the current state.

    Each commit is written to a hidden temporary file and then renamed, so it becomes visible atomically.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._last_seen: int | None = None

    def latest(self) -> dict[str, Any]:
        """Return the latest commit, or an empty dict if the log is empty."""
        version = self._newest_number()
        if version == 0:
            return {}
        file_system, path = _get_filesystem_and_path(self._spark, self._path(version))
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def record(self, commit: dict[str, Any]) -> None:
        """Append `commit` to the log as the next version."""
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        write_file(self._spark, temp_path, json.dumps(commit).encode())
        move(self._spark, temp_path, self._path(self._newest_number() + 1))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _newest_number(self) -> int:
        """Return the latest version. Only the first call lists the folder; later calls probe for newer versions."""
        if self._last_seen is None:
            names = list_names(self._spark, self._folder)
            self._last_seen = int(names[-1].removesuffix(".json")) if names else 0
        version = self._last_seen
        while self._exists(version + 1):
            version += 1
        self._last_seen = version
        return version

    def _exists(self, version: int) -> bool:
        file_system, path = _get_filesystem_and_path(self._spark, self._path(version))
        return file_system.exists(path)
