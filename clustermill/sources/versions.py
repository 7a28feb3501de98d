"""Versioned tables stored as numbered Parquet directories.

A version is committed only once Spark has written its ``_SUCCESS`` marker, so a job that fails mid-write leaves
the previous version readable. Cleanup of superseded versions is left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clustermill.execution import create_small_frame
from clustermill.operators.ranking import top_row_per_key
from clustermill.sources import files


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions under ``folder``."""

    spark: SparkSession
    folder: str
    schema: str

    def _path(self, version: int) -> str:
        return f"{self.folder}/v{version:010d}"

    def _started(self) -> list[int]:
        names = files.list_child_names(self.spark, self.folder)
        return [
            int(name[1:])
            for name in names
            if name.startswith("v") and name[1:].isdigit()
        ]

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return files.exists(self.spark, f"{self._path(version)}/_SUCCESS")

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            (version for version in reversed(self._started()) if self.has(version)),
            None,
        )

    def after(self, version: int | None) -> list[int]:
        """Return the committed versions newer than ``version``, or all of them if it is None."""
        return [
            v
            for v in self._started()
            if (version is None or v > version) and self.has(v)
        ]

    def read(self, *versions: int | None) -> DataFrame:
        """Read the union of the given versions, treating None as an empty version."""
        paths = [self._path(version) for version in versions if version is not None]
        if not paths:
            return create_small_frame(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def write(self, version: int, df: DataFrame) -> None:
        """Write a version, overwriting any incomplete earlier attempt."""
        df.selectExpr(*StructType.fromDDL(self.schema).names).write.parquet(
            self._path(version), mode="overwrite"
        )


class UpsertTable:
    """A merge-on-read table that keeps the highest row by ``order`` per key, breaking ties by latest merge.

    A merge writes only the incoming rows, so its cost is independent of table size. Reads resolve the current
    rows from the latest compacted version and all later changes. Merges are idempotent, and with a strict
    ``order`` they are also commutative. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        compact_every: int = 32,
    ):
        self._changes = VersionedTable(
            spark, f"{folder}/changes", f"{schema}, _version bigint"
        )
        self._compacted = VersionedTable(spark, f"{folder}/compacted", schema)
        self._keys = keys
        self._order = (*order, "_version")
        self._compact_every = compact_every

    def merge(self, df: DataFrame, *, one_per_key: bool = False) -> None:
        """Upsert ``df``. If its keys are already unique, set ``one_per_key`` to skip the deduplication shuffle."""
        base_version = self._compacted.latest() or 0
        version = max(self._changes.latest() or 0, base_version) + 1
        df = df.selectExpr("*", f"{version}L AS _version")
        self._changes.write(
            version, df if one_per_key else top_row_per_key(df, self._keys, self._order)
        )
        if version - base_version >= self._compact_every:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a plain Parquet snapshot that later reads start from."""
        if change_versions := self._changes.after(self._compacted.latest()):
            self._compacted.write(change_versions[-1], self.read())

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        base_version = self._compacted.latest()
        df = self._compacted.read(base_version)
        change_versions = self._changes.after(base_version)
        if not change_versions:
            return df
        df = self._changes.read(*change_versions).union(df.selectExpr("*", "0L"))
        return top_row_per_key(df, self._keys, self._order).drop("_version")
