"""Crash-safe, versioned Parquet tables.

Each version has its own directory and is committed only once Spark writes its `_SUCCESS` marker.
Rewriting a version overwrites its directory, so replays after a restart have exactly-once
semantics. Cleanup of superseded directories is left to the storage retention policy.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabreg.operators.revisions import latest_per_key
from tabreg.runtime import local_frame
from tabreg.sources import files

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as one `path/<step>=<number>` directory per version.

    Use `latest` if versions are full snapshots and `read` if they are incremental appends.
    """

    spark: SparkSession
    path: str
    schema: str
    step: str = "version"

    def _folder(self, version: int) -> str:
        return f"{self.path}/{self.step}={version}"

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as the given version, keeping only the columns in the table's schema."""
        writer = df.select(*StructType.fromDDL(self.schema).names).write.option(
            _MARK_SUCCESS, True
        )
        writer.mode("overwrite").parquet(self._folder(version))

    def versions(self, before: float = math.inf) -> list[int]:
        """List the committed versions below `before` in ascending order."""
        markers = files.glob(self.spark, self.path, f"{self.step}=*/_SUCCESS")
        committed = (int(marker.split("/")[-2].partition("=")[2]) for marker in markers)
        return sorted(version for version in committed if version < before)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all committed versions by default."""
        paths = list(
            map(self._folder, self.versions() if versions is None else versions)
        )
        if not paths:
            return local_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed version below `before`; empty if there is none."""
        # Streams call this on every batch, so try the previous version before listing them all.
        if before < math.inf and files.glob(
            self.spark, self._folder(before - 1), "_SUCCESS"
        ):
            return self.read([before - 1])
        return self.read(self.versions(before)[-1:])


class KeyedTable:
    """A merge-on-read table that holds the latest row per key, according to the `order` columns.

    Rewriting a large table for every small batch is too expensive, so most upserts only append
    their rows and readers deduplicate by key. Every `compact_every`-th upsert compacts the table
    into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", schema)
        self._changes = VersionedTable(spark, f"{path}/changes", schema)
        self._key = key
        self._order = order
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert one batch. An older row never overwrites a newer one."""
        if version % self._compact_every:
            self._changes.write(df, version)
            return
        snapshot, changes = self._stored(before=version)
        self._snapshots.write(self._settle(snapshot, *changes, df), version)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot, changes = self._stored()
        return self._settle(snapshot, *changes) if changes else snapshot

    def _stored(self, before: float = math.inf) -> tuple[DataFrame, list[DataFrame]]:
        """Return the latest snapshot and the change batches written after it."""
        latest = self._snapshots.versions(before)[-1:]
        newer = [
            v for v in self._changes.versions(before) if v > max(latest, default=-1)
        ]
        return self._snapshots.read(latest), [
            self._changes.read([version]) for version in newer
        ]

    def _settle(self, snapshot: DataFrame, *changes: DataFrame) -> DataFrame:
        dfs = (df.select(*snapshot.columns) for df in (snapshot, *changes))
        return latest_per_key(reduce(DataFrame.union, dfs), self._key, self._order)
