"""Replacing a stored table safely: write a new version, then publish it.

A table is a folder with ``data/version=<v>/`` sub-folders and a
``published/<v>`` marker file per completed version.  Writers add a new version
and publish it only after the write succeeded; readers read the last
published version.  A failed or interrupted write therefore leaves the
previous contents in place, and a rerun replaces rather than appends.
Old versions stay until ``expire`` removes them, which touches only versions that
the same run of the program published.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class WrongSchema(ValueError):
    """A result's columns or types differ from those declared for its table."""


def check_schema(df: DataFrame, declared: StructType) -> None:
    """Raise ``WrongSchema`` unless ``df`` has the declared columns, in order and with their types."""
    found, wanted = ([(f.name, f.dataType.simpleString()) for f in s.fields] for s in (df.schema, declared))
    if found != wanted:
        raise WrongSchema(f"declared {wanted}, found {found}")


_published_here: set[str] = set()  # data folders that this run of the program wrote and published


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        fs, hpath = self._fs(f"{self.path}/published")
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath))

    def data_path(self, version: str) -> str:
        return f"{self.path}/data/version={version}"

    def publish(self, df: DataFrame, partition_by: list[str] = (), schema: StructType | None = None,
                compression: str | None = None) -> int:
        """Write ``df`` as a new version and publish it; returns the rows written.

        With ``schema``, a result of other columns or types raises ``WrongSchema`` and nothing is written.
        ``compression`` is the Parquet codec, by default the session's.
        """
        if schema is not None:
            check_schema(df, schema)
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"rows-{version}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.data_path(version), compression=compression)
        rows = int(observation.get["rows"])
        fs, marker = self._fs(f"{self.path}/published/{version}")
        stream = fs.create(marker, False)
        stream.write(json.dumps({"version": version, "rows": rows}).encode())
        stream.close()
        _published_here.add(self.data_path(version))
        return rows

    def rows(self, version: str) -> int:
        """Number of rows of a published version, as noted when it was written."""
        fs, marker = self._fs(f"{self.path}/published/{version}")
        stream = fs.open(marker)
        try:
            return json.loads(bytes(stream.readAllBytes()))["rows"]
        finally:
            stream.close()

    def expire(self, keep: int = 2) -> list[str]:
        """Remove all but the newest ``keep`` versions (at least one), and return the removed ones.

        Versions that another run of the program published stay, as does everything else in the table's folder.
        A version is first withdrawn and then deleted, so no reader finds a half-deleted one.
        """
        outdated = [v for v in self.versions()[:-max(keep, 1)] if self.data_path(v) in _published_here]
        for version in outdated:
            for place in (f"{self.path}/published/{version}", self.data_path(version)):
                fs, path = self._fs(place)
                fs.delete(path, True)
            _published_here.remove(self.data_path(version))
        return outdated

    def replace(self, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Publish ``df`` as the table's contents and read them back."""
        self.publish(df, schema=schema)
        return self.read()

    def current(self) -> str | None:
        versions = self.versions()
        return versions[-1] if versions else None

    def read(self) -> DataFrame | None:
        """The last published version, or None before the first publish."""
        version = self.current()
        if version is None:
            return None
        return self.spark.read.parquet(self.data_path(version))
