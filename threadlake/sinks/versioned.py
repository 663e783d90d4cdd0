"""A merge-on-read Parquet table that commits upserts and deletes as atomic, numbered versions.

Plain Parquet cannot be updated in place, and rewriting a large table for a few changed rows is
wasteful. Each version is therefore a delta directory holding only the changes, and becomes visible
once its commit marker exists. A job that fails mid-write leaves the table unchanged, and a retried
micro-batch skips its already committed version. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from threadlake.functions.times import SECONDS_PER_DAY
from threadlake.operators.joins import lookup
from threadlake.runtime import filesystem
from threadlake.runtime.session import create_empty_df
from threadlake.schemas import BOOLEAN, LONG, build_schema
from threadlake.sinks.datasets import conform_to_schema, many_partitions_conf

TOMBSTONE_COLUMN = "_removed"

_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "bucket"
_NULL_BUCKET = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_MARKER = "_COMMITTED"


class _DeltaDir(NamedTuple):
    """A directory holding the changes for versions `first` through `last`."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table whose primary key is the non-null `key` columns; without a key, it is append-only.

    `bucket_by` is a SQL expression that maps each row to an integer, such as its day, which must
    be the same for all rows with the same key. Each bucket has its own files, so reads can prune
    buckets. Every `fold_every` deltas are compacted into one, so the number of active deltas grows
    logarithmically with the number of versions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    fold_every: int = 16

    def next_version(self) -> int:
        """Return the next version number, starting at 0."""
        return max((delta.last + 1 for delta in self._committed()), default=0)

    def read(
        self, before: int | None = None, buckets: Container[int] | None = None
    ) -> DataFrame:
        """Read the latest snapshot or the one `before` a version, optionally pruned to `buckets`."""
        deltas = self._live(before)
        if not (self.key and self.bucket_by) or len(deltas) < 2:
            return self._visible(self._changes(deltas, buckets))
        # Rows in a bucket that appears in only one delta cannot be superseded, so skip the join.
        delta_counts = Counter(
            bucket for delta in deltas for bucket in self._buckets(delta.path)
        )
        selected_buckets = {
            bucket for bucket in delta_counts if buckets is None or bucket in buckets
        }
        changed_buckets = {
            bucket for bucket in selected_buckets if delta_counts[bucket] > 1
        }
        unchanged_df = self._visible(
            [self._scan(deltas, selected_buckets - changed_buckets)]
        )
        return unchanged_df.unionByName(
            self._visible(self._changes(deltas, changed_buckets))
        )

    def may_hold(self) -> Column:
        """Return a predicate that is true for every existing key and false for all new buckets."""
        if not self.bucket_by:
            return lit(True)
        existing_buckets = {
            bucket for delta in self._live() for bucket in self._buckets(delta.path)
        }
        return coalesce(expr(self.bucket_by).isin(existing_buckets), lit(True))

    def matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match a row of `keys_df`, scanning only the relevant buckets.

        The columns of `keys_df` must be part of the key, if there is one, and determine the bucket.
        """
        deltas, buckets = self._live(before), None
        if self.bucket_by and deltas:
            buckets = {
                bucket
                for (bucket,) in keys_df.selectExpr(self.bucket_by).distinct().collect()
            }
        change_dfs = self._changes(deltas, buckets)
        # A partial key can be skewed, whereas only a few rows can share a full key.
        join_fn = DataFrame.join if set(keys_df.columns) == set(self.key) else lookup
        distinct_keys_df = keys_df.distinct()
        return self._visible(
            [
                join_fn(df, distinct_keys_df, distinct_keys_df.columns, "left_semi")
                for df in change_dfs
            ]
        )

    def commit(self, version: int, df: DataFrame, skip_empty: bool = False) -> None:
        """Commit `df`, with at most one row per key, as `version`, unless that version exists.

        Rows with `TOMBSTONE_COLUMN` set delete their key. With `skip_empty`, an empty `df` creates
        no version.
        """
        if version < self.next_version():
            return
        is_tombstone = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
        )
        changes_df = df.withColumns(
            {_VERSION_COLUMN: lit(version), TOMBSTONE_COLUMN: is_tombstone}
        )
        delta = self._write(version, version, changes_df)
        if skip_empty and self._is_empty(delta):
            filesystem.remove_scratch_dir(self.spark, delta.path)
            return
        self._mark(delta)
        compaction_span = 1
        while (version + 1) % (compaction_span * self.fold_every) == 0:
            compaction_span *= self.fold_every
        if compaction_span > 1:
            self.compact(since=version + 1 - compaction_span)

    def compact(self, since: int = 0) -> None:
        """Compact the versions from `since` onward into one delta that is read without a join."""
        deltas = [delta for delta in self._live() if delta.first >= since]
        if len(deltas) > 1:
            latest_df = self._newest(self._scan(deltas))
            compacted_df = (
                latest_df if since else latest_df.filter(~col(TOMBSTONE_COLUMN))
            )
            self._mark(self._write(deltas[0].first, deltas[-1].last, compacted_df))

    def superseded_folders(self) -> list[str]:
        """List the directories superseded by compaction, which only time-travel reads still use.

        The table never deletes them itself; a retention policy may remove them.
        """
        required_deltas = {*self._live(), *self._live(before=self.next_version() - 1)}
        return [
            delta.path for delta in self._committed() if delta not in required_deltas
        ]

    def _committed(self) -> list[_DeltaDir]:
        deltas = []
        for marker in filesystem.glob(self.spark, f"{self.path}/*/{_COMMIT_MARKER}"):
            path = marker.rpartition("/")[0]
            first_version, last_version, _ = path.rpartition("/")[2].split("-")
            deltas.append(_DeltaDir(int(first_version), int(last_version), path))
        return deltas

    def _live(self, before: int | None = None) -> list[_DeltaDir]:
        """Return the minimal set of deltas that covers all versions, oldest first."""
        active_deltas: list[_DeltaDir] = []
        for delta in sorted(
            self._committed(), key=lambda delta: (delta.first, -delta.last)
        ):
            in_snapshot = before is None or delta.last < before
            if in_snapshot and (
                not active_deltas or delta.first > active_deltas[-1].last
            ):
                active_deltas.append(delta)
        return active_deltas

    def _buckets(self, path: str) -> dict[int | None, str]:
        """Map each non-empty bucket of the delta at `path` to its directory."""
        name_parts = (
            name.partition("=") for name in filesystem.names(self.spark, path)
        )
        return {
            None if value == _NULL_BUCKET else int(value): f"{path}/{column}={value}"
            for column, _, value in name_parts
            if column == _BUCKET_COLUMN
        }

    def _is_empty(self, delta: _DeltaDir) -> bool:
        return (
            not self._buckets(delta.path)
            if self.bucket_by
            else self._scan([delta]).isEmpty()
        )

    def _changes(
        self, deltas: list[_DeltaDir], buckets: Container[int] | None
    ) -> list[DataFrame]:
        """Scan the deltas. With a key, the oldest (usually the largest) is returned separately."""
        delta_groups = (deltas[:1], deltas[1:]) if self.key else (deltas,)
        return [self._scan(group, buckets) for group in delta_groups if group]

    def _visible(self, change_dfs: list[DataFrame]) -> DataFrame:
        if not change_dfs:
            return create_empty_df(self.spark, self.schema)
        merged_df = change_dfs[0]
        for updates_df in change_dfs[1:]:
            merged_df = merged_df.join(updates_df, list(self.key), "anti").unionByName(
                self._newest(updates_df)
            )
        return merged_df.filter(~col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        if not self.key:
            return changes_df
        values = struct(*(name for name in changes_df.columns if name not in self.key))
        latest_df = changes_df.groupBy(*self.key).agg(
            max_by(values, _VERSION_COLUMN).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")

    def _file_schema(self) -> StructType:
        return build_schema(
            self.schema, **{_VERSION_COLUMN: LONG, TOMBSTONE_COLUMN: BOOLEAN}
        )

    def _scan(
        self, deltas: list[_DeltaDir], buckets: Container[int] | None = None
    ) -> DataFrame:
        paths = [delta.path for delta in deltas]
        if buckets is not None:
            bucket_paths = (
                entry for path in paths for entry in self._buckets(path).items()
            )
            paths = [path for bucket, path in bucket_paths if bucket in buckets]
        if not paths:
            return create_empty_df(self.spark, self._file_schema())
        with many_partitions_conf(self.spark):
            reader = self.spark.read.schema(self._file_schema())
            return reader.parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, first_version: int, last_version: int, changes_df: DataFrame
    ) -> _DeltaDir:
        delta_path = (
            f"{self.path}/{first_version:010d}-{last_version:010d}-{uuid.uuid4().hex}"
        )
        conformed_df = conform_to_schema(changes_df, self._file_schema())
        if self.bucket_by:
            bucketed_df = conformed_df.withColumn(
                _BUCKET_COLUMN, expr(self.bucket_by)
            ).hint("rebalance", _BUCKET_COLUMN)
            with many_partitions_conf(bucketed_df.sparkSession):
                filesystem.create_parquet_writer(bucketed_df).partitionBy(
                    _BUCKET_COLUMN
                ).parquet(delta_path)
        else:
            filesystem.create_parquet_writer(conformed_df).parquet(delta_path)
        return _DeltaDir(first_version, last_version, delta_path)

    def _mark(self, delta: _DeltaDir) -> None:
        filesystem.touch(self.spark, f"{delta.path}/{_COMMIT_MARKER}")


def day_bucket_expr(epoch_column: str) -> str:
    """Build a `bucket_by` for the UTC day of an epoch string column. Stored values must be valid."""
    return f"try_cast(substring_index({epoch_column}, '.', 1) AS BIGINT) div {SECONDS_PER_DAY}"
