"""Versioned Parquet tables for incremental and streaming jobs.

Each write goes to a new version folder and becomes visible only once its commit marker exists.
Writes are therefore atomic, and repeating a committed version is a no-op. Superseded folders are
left to the storage retention policy, since a reader may still be using them.

A table with a ``lookup`` column is sorted by that column's hash bucket and written in small row
groups. A batch then reads only the row groups that contain its buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.operators.joins import latest_per_key
from dealcast.session import create_local_dataframe
from dealcast.sources import files

# A write compacts the most recent folders when a read would otherwise need more than this many.
COMPACTION_THRESHOLD = 32

N_BUCKETS = 65_536
ROW_GROUP_ROWS = 32_768

_COMMIT_MARKER = "_COMMITTED"
_VERSION = "_version"
_BUCKET = "_bucket"


class _Commit(NamedTuple):
    """A folder containing the data for versions ``first`` through ``version``."""

    version: int
    first: int

    @property
    def folder(self) -> str:
        suffix = {self.version: "part", 0: "whole"}.get(self.first, self.first)
        return f"{self.version:010d}-{suffix}"

    @classmethod
    def of_folder(cls, name: str) -> _Commit:
        version, suffix = name.split("-")
        return cls(int(version), int({"whole": 0, "part": version}.get(suffix, suffix)))


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``. If ``keys`` are set, rows are upserted on those columns.

    Keys must not be null. ``lookup`` is the column used for bucket pruning, and its value must not
    change for a given key.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...] = ()
    lookup: str | None = None

    def versions(self) -> list[int]:
        return [commit.version for commit in self._commits()]

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the latest snapshot, or the one preceding version ``before``; None if there is none.

        If ``near`` is given, read only the buckets that its ``lookup`` values hash to.
        """
        commits = _active_commits(self._commits(), before)
        if not commits:
            return None
        return self._combine(
            commits, F.lit(True) if near is None else self._in_buckets_of(near)
        )

    def read_or_empty(
        self, schema: StructType | str, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` instead of None."""
        df = self.read(before)
        return create_local_dataframe(self.spark, [], schema) if df is None else df

    def replace(self, rows: DataFrame, version: int) -> None:
        """Overwrite the table with ``rows``."""
        if version not in self.versions():
            self._write(rows, _Commit(version, first=0))

    def add(self, rows: DataFrame, version: int) -> None:
        """Append ``rows``, or upsert them if the table has keys. Keys must be unique in ``rows``.

        Compaction is size-tiered: a folder is merged only into a write that spans at least as many
        versions, so write amplification grows logarithmically with the number of versions.
        """
        commits = self._commits()
        if any(commit.version == version for commit in commits):
            return
        active = _active_commits(commits, version)
        to_compact = []
        first = version
        if len(active) >= COMPACTION_THRESHOLD:
            while active and (
                not to_compact
                or active[-1].version - active[-1].first <= version - first
            ):
                to_compact.insert(0, active.pop())
                first = to_compact[0].first
            rows = self._overlay(
                self._combine(to_compact, F.lit(True)), rows, changed_keys=rows
            )
        self._write(rows, _Commit(version, first if active else 0))

    def _combine(self, commits: list[_Commit], predicate: Column) -> DataFrame:
        """Merge the commits, keeping the latest row per key if the table has keys.

        The oldest commit is usually most of the table, so only the later ones are deduplicated.
        """
        if not self.keys or len(commits) == 1:
            return self._load(commits, predicate).drop(_VERSION)
        changes_df = self._load(commits[1:], predicate)
        columns = changes_df.drop(_VERSION).columns
        latest_df = latest_per_key(changes_df, self.keys, [_VERSION]).select(*columns)
        return self._overlay(
            self._load(commits[:1], predicate), latest_df, changed_keys=changes_df
        )

    def _overlay(
        self, base_df: DataFrame, rows: DataFrame, changed_keys: DataFrame
    ) -> DataFrame:
        if self.keys:
            base_df = base_df.join(
                changed_keys.select(*self.keys), list(self.keys), "left_anti"
            )
        return base_df.select(*rows.columns).union(rows)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.lookup), F.lit(N_BUCKETS))

    def _in_buckets_of(self, rows: DataFrame) -> Column:
        buckets = rows.agg(F.collect_set(self._bucket())).first()[0]
        return F.expr(f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")

    def _write(self, rows: DataFrame, commit: _Commit) -> None:
        folder = f"{self.path}/{commit.folder}"
        output_df = rows.withColumn(_VERSION, F.lit(commit.version).cast("bigint"))
        options = {}
        if self.lookup:
            # Rebalance to get evenly sized files and to split buckets skewed by a hot key.
            bucketed_df = output_df.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            output_df = bucketed_df.sortWithinPartitions(_BUCKET, self.lookup)
            options = {"parquet.block.row.count.limit": ROW_GROUP_ROWS}
        output_df.write.mode("overwrite").options(**options).parquet(folder)
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")

    def _commits(self) -> list[_Commit]:
        return sorted(
            map(
                _Commit.of_folder,
                files.list_folders_containing(self.spark, self.path, _COMMIT_MARKER),
            )
        )

    def _load(self, commits: list[_Commit], predicate: Column) -> DataFrame:
        folders = (f"{self.path}/{commit.folder}" for commit in commits)
        return self.spark.read.parquet(*folders).filter(predicate).drop(_BUCKET)


def _active_commits(commits: list[_Commit], before: int | None) -> list[_Commit]:
    """Return the commits preceding ``before`` that were not compacted or overwritten by then."""
    active = []
    for commit in reversed(commits):
        if before is None or commit.version < before:
            active.append(commit)
            before = commit.first
    return active[::-1]
