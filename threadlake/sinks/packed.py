"""Overwrite whole slices in datasets where all slices of a partition share the same files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from threadlake.runtime import filesystem
from threadlake.runtime.scratch import stage
from threadlake.sinks.datasets import Dataset, conform_to_schema
from threadlake.sinks.slices import PartitionedDatasets


class ClusteredDatasets(PartitionedDatasets):
    """Datasets with one partition column, where `cluster_by` identifies slices within a partition.

    The file count scales with data volume rather than with the number of small slices.
    """

    def replace(
        self, dfs: Mapping[str, DataFrame], cleared_df: DataFrame | None = None
    ) -> None:
        """Overwrite slices by rewriting their partitions, retaining the rows of other slices."""
        self.finish()
        existing_datasets = {
            name: dataset
            for name, dataset in self.datasets.items()
            if filesystem.exists(self.spark, dataset.path)
        }
        merged_dfs = dict(dfs)
        if existing_datasets:
            slice_key = (
                *self._layout,
                *next(iter(existing_datasets.values())).cluster_by,
            )
            key_dfs = [
                df.select(*slice_key)
                for df in (*dfs.values(), cleared_df)
                if df is not None
            ]
            replaced_keys_df = stage(reduce(DataFrame.union, key_dfs).distinct())
            cleared_df = replaced_keys_df.select(*self._layout).distinct()
            partitions = [value or "" for (value,) in cleared_df.collect()]
            for name, dataset in existing_datasets.items():
                merged_dfs[name] = _get_retained_rows(
                    dataset, partitions, replaced_keys_df
                )
                if name in dfs:
                    merged_dfs[name] = merged_dfs[name].union(
                        conform_to_schema(dfs[name], dataset.schema)
                    )
        super().replace(merged_dfs, cleared_df)


def _get_retained_rows(
    dataset: Dataset, partitions: list[str], replaced_keys_df: DataFrame
) -> DataFrame:
    existing_df = dataset.read().filter(
        coalesce(*dataset.partition_by, lit("")).isin(partitions)
    )
    join_conditions = [
        existing_df[name].eqNullSafe(replaced_keys_df[name])
        for name in replaced_keys_df.columns
    ]
    return existing_df.join(replaced_keys_df, join_conditions, "anti")
