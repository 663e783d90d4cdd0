"""Overwrite whole slices across several datasets in one commit.

New files for all datasets are first written to a staging directory, so a failed write leaves every
dataset unchanged. A marker file then flags them as complete, and their directories are renamed into
place. If the commit is interrupted, the next writer completes it. Replaced directories are kept
under `retired/` for a retention policy to remove.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlake.runtime import filesystem
from threadlake.runtime.session import run_concurrently
from threadlake.sinks.datasets import Dataset

_READY = "_READY"
_FINISHED = "_FINISHED"
_CLEARED = "cleared"


class IncompleteCommitError(RuntimeError):
    """Raised when a commit may have been applied to only some of the datasets."""


@dataclass(frozen=True)
class PartitionedDatasets:
    """A group of datasets with the same partition columns. Supports one writer at a time."""

    spark: SparkSession
    root: str
    datasets: Mapping[str, Dataset]

    def replace(
        self, dfs: Mapping[str, DataFrame], cleared_df: DataFrame | None = None
    ) -> None:
        """Overwrite, in all datasets, every slice that appears in any of `dfs` or in `cleared_df`.

        A dataset with no new rows for such a slice ends up with no files for it. The input is not
        shuffled, so the rows of each slice should already be co-located.
        """
        self.finish()
        staging_dir = f"{self.root}/staging/{uuid.uuid4().hex}"

        def stage_dataset(name: str) -> None:
            staged_dataset = replace(self.datasets[name], path=f"{staging_dir}/{name}")
            staged_dataset.replace(dfs[name], arranged=True)

        try:
            run_concurrently(self.spark, [partial(stage_dataset, name) for name in dfs])
            if cleared_df is not None:
                markers_df = cleared_df.select(*self._layout, lit(True).alias(_CLEARED))
                filesystem.create_parquet_writer(markers_df).partitionBy(
                    *self._layout
                ).parquet(f"{staging_dir}/{_CLEARED}")
            self._stage_empty_slices(staging_dir)
            filesystem.touch(self.spark, f"{staging_dir}/{_READY}")
        except BaseException:
            filesystem.remove_scratch_dir(self.spark, staging_dir)
            raise
        self.finish()
        filesystem.remove_scratch_dir(self.spark, staging_dir)

    def finish(self) -> None:
        """Apply all fully staged commits. Idempotent, so safe to retry after an interruption."""
        qualify = partial(filesystem.qualified, self.spark)
        for staging_dir in map(qualify, self._ready()):
            retired_dir = qualify(
                f"{self.root}/retired/{staging_dir.rpartition('/')[2]}"
            )
            moves = [
                partial(
                    self._move_in,
                    f"{staging_dir}/{name}",
                    qualify(dataset.path),
                    f"{retired_dir}/{name}",
                )
                for name, dataset in self.datasets.items()
                if filesystem.exists(self.spark, f"{staging_dir}/{name}")
            ]
            run_concurrently(self.spark, moves)
            filesystem.move(
                self.spark, f"{staging_dir}/{_READY}", f"{staging_dir}/{_FINISHED}"
            )

    def require_settled(self) -> None:
        """Raise `IncompleteCommitError` if a pending commit may make the datasets inconsistent."""
        if self._ready():
            raise IncompleteCommitError(
                f"a load of {self.root} is unfinished; run it again or wait"
            )

    @property
    def _layout(self) -> tuple[str, ...]:
        return next(iter(self.datasets.values())).partition_by

    def _ready(self) -> list[str]:
        staging_root = f"{self.root}/staging"
        staging_dirs = (
            f"{staging_root}/{name}"
            for name in filesystem.names(self.spark, staging_root)
        )
        return [
            path
            for path in staging_dirs
            if filesystem.exists(self.spark, f"{path}/{_READY}")
        ]

    def _partitions(self, directory: str) -> set[str]:
        return {name for name in filesystem.names(self.spark, directory) if "=" in name}

    def _stage_empty_slices(self, staging_dir: str, subpath: str = "") -> None:
        """Stage an empty directory for each existing slice that is overwritten with no rows."""
        existing = {
            name: self._partitions(dataset.path + subpath)
            for name, dataset in self.datasets.items()
        }
        if not any(existing.values()):
            return
        staged = {
            name: self._partitions(f"{staging_dir}/{name}{subpath}")
            for name in (*existing, _CLEARED)
        }
        replaced = set().union(*staged.values()) & set().union(*existing.values())
        if subpath.count("/") + 1 < len(self._layout):
            for partition in replaced:
                self._stage_empty_slices(staging_dir, f"{subpath}/{partition}")
            return
        for name in existing:
            for partition in (existing[name] & replaced) - staged[name]:
                filesystem.make_dirs(
                    self.spark, f"{staging_dir}/{name}{subpath}/{partition}"
                )

    def _move_in(
        self, staged_dir: str, target_dir: str, retired_dir: str, depth: int = 0
    ) -> None:
        """Move staged partitions into place, moving the ones they replace to `retired_dir`.

        A dataset or month that does not exist yet needs only one rename for all its slices.
        """
        if filesystem.exists(self.spark, target_dir):
            if depth < len(self._layout):
                for name in self._partitions(staged_dir):
                    self._move_in(
                        *(
                            f"{parent}/{name}"
                            for parent in (staged_dir, target_dir, retired_dir)
                        ),
                        depth + 1,
                    )
                return
            filesystem.move(self.spark, target_dir, retired_dir)
        filesystem.move(self.spark, staged_dir, target_dir)
