"""A folder whose contents are published atomically as numbered versions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablelearn.storage.files import list_names, write_text


class VersionedFolder:
    """Stores each version in a subfolder, committed by a marker of the same name in ``_published``.

    An interrupted write has no commit marker, so readers never see it. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> dict[int, str]:
        """Map each published version number to its path, oldest first."""
        names = list_names(self.spark, f"{self.root}/_published")
        return dict(
            sorted(
                (int(name.partition("-")[0]), f"{self.root}/{name}") for name in names
            )
        )

    def next_number(self) -> int:
        """Return the next version number."""
        return max(self.versions(), default=-1) + 1

    def latest(self) -> str:
        """Return the path of the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.root}")
        return versions[max(versions)]

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[str]:
        """Yield the path for a new version, and publish it if the block exits without an error."""
        name = f"{self.next_number() if number is None else number:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.root}/{name}"
        write_text(self.spark, f"{self.root}/_published/{name}", "")
