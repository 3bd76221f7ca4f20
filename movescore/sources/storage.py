"""Manage directories and small JSON records on any Hadoop-compatible file system.

Existing data is never deleted. New content is written to a staging directory and renamed into
place. The previous version moves to a sibling `_replaced` directory, where a retention policy can expire it.
Each directory supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from datetime import UTC, datetime
from functools import cached_property
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_BACKUP_NAME = "_replaced"
_UNSAFE_NAME_PATTERN = re.compile(r"\A_|[^A-Za-z0-9_-]")
_EMPTY_NAME = "%"


def encode_folder_name(text: str) -> str:
    """Percent-encode text as a single non-hidden directory name. Safe names such as `frozen` are unchanged."""
    escaped = _UNSAFE_NAME_PATTERN.sub(
        lambda match: "%" + match[0].encode().hex("%").upper(), text
    )
    return escaped or _EMPTY_NAME


def decode_folder_name(name: str) -> str:
    """Decode a directory name produced by `encode_folder_name`."""
    return "" if name == _EMPTY_NAME else unquote(name)


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self._uri = str(uri)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._uri.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def holds(self, other: Location) -> bool:
        """Return whether `other` is this location or one of its descendants."""
        self_uri, other_uri = (
            f"{location._files.makeQualified(location._path).toString()}/"
            for location in (self, other)
        )
        return other_uri.startswith(self_uri)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this directory does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def next_in_sequence(self) -> Location:
        """Return the location of the next sequentially numbered entry in this directory."""
        return self / f"{max(map(int, self.names()), default=0) + 1:08d}"

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target.parent.make_folder()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_record(self) -> dict:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_record(self, record: dict) -> None:
        """Create a small JSON file atomically, so readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._path, True)

    def swap_in(self, staged_dirs: Mapping[str, Location]) -> None:
        """Move staged directories into this one under the given names, backing up the entries they replace.

        If any move fails, all moves are rolled back.
        """
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        with ExitStack() as rollback:
            for name, staged_dir in staged_dirs.items():
                target, backup = self / name, self / _BACKUP_NAME / name / version
                if target.exists():
                    target.move_to(backup)
                    rollback.callback(backup.move_to, target)
                staged_dir.move_to(target)
                rollback.callback(target.move_to, staged_dir)
            rollback.pop_all()
        self.spark.catalog.refreshByPath(str(target if len(staged_dirs) == 1 else self))

    def claim(self, name: str) -> None:
        """Mark an entry as managed by this library, to distinguish it from other content in the directory."""
        (self / _BACKUP_NAME / name).make_folder()

    def claimed(self) -> list[str]:
        """List the entries that are marked as managed or have been replaced at least once."""
        return (self / _BACKUP_NAME).names()

    def entries(self) -> dict[str, Location]:
        """Map entry names to locations, falling back to the latest backup if a writer crashed during a swap."""
        locations = {name: self / name for name in self.names()}
        for name in set(self.claimed()).difference(locations):
            backup_dir = self / _BACKUP_NAME / name
            if versions := backup_dir.names():
                locations[name] = backup_dir / versions[-1]
        return locations
