"""Publish several outputs as one version that readers see at once.

Every version is written to a folder of its own under ``versions``. Only when all of
it is there does an empty file with the same name appear under ``published``; creating
it is a single step on any file system. Readers follow the last such name, so a run
that stops anywhere before leaves them the whole earlier version.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from stagewise.sources.sinks import remove_own_output


class Versions:
    """Versions of what belongs together under one folder; earlier ones stay until their owner removes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _published(self) -> list[str]:
        folder, files = self._path("published")
        return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []

    def current(self) -> str | None:
        """The folder of the version that readers see, or None before the first."""
        names = self._published()
        return f"{self.root}/versions/{names[-1]}" if names else None

    def publish(self, write: Callable[[str], None]) -> str:
        """Let ``write`` fill a new folder, then switch readers to it. If it fails, its folder goes and nothing changes."""
        names = self._published()
        name = f"{int(names[-1].split('-')[0]) + 1 if names else 1:012d}-{uuid4().hex}"
        folder = f"{self.root}/versions/{name}"
        try:
            write(folder)
        except BaseException:
            remove_own_output(self.spark, folder)
            raise
        marker, files = self._path(f"published/{name}")
        files.create(marker, False).close()
        return folder
