"""Versioned storage for multi-table outputs.

Each version is written to its own directory and committed by publishing its manifest. A job that
fails midway leaves an uncommitted directory that readers ignore, and earlier versions stay intact.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from cohortlab.sources import files


@dataclass(frozen=True)
class Version:
    """A version's number, directory and manifest metadata (``facts``)."""

    number: int
    folder: str
    facts: dict[str, Any] = field(default_factory=dict)

    def path(self, table: str) -> str:
        return posixpath.join(self.folder, table)


@dataclass(frozen=True)
class VersionedFolder:
    """A versioned directory that supports one writer at a time."""

    spark: SparkSession
    root: str

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_names(self.spark, posixpath.join(self.root, "manifests"))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def get(self, number: int) -> Version:
        manifest = json.loads(files.read_text(self.spark, self._manifest(number)))
        return Version(
            number, posixpath.join(self.root, manifest["folder"]), manifest["facts"]
        )

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.get(numbers[-1]) if numbers else None

    def all(self) -> list[Version]:
        return [self.get(number) for number in self.numbers()]

    @contextmanager
    def writing(self, number: int | None = None) -> Iterator[Version]:
        """Yield a version to write (the next by default) and commit it if the block succeeds."""
        if number is None:
            number = max(self.numbers(), default=0) + 1
        folder_name = f"{number:010d}-{uuid.uuid4().hex[:12]}"
        version = Version(number, posixpath.join(self.root, folder_name))
        yield version
        manifest = json.dumps({"folder": folder_name, "facts": version.facts})
        files.publish_text(self.spark, self._manifest(number), manifest)

    def _manifest(self, number: int) -> str:
        return posixpath.join(self.root, "manifests", f"{number:010d}.json")
