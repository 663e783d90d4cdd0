"""Row-level reconciliation of a lake's message datasets against the output of a fresh load."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lit,
    sort_array,
    transform,
)

from threadlake.functions.columns import row_hash
from threadlake.operators.joins import lookup
from threadlake.operators.messages import DATASET_BUILDERS
from threadlake.plans.lake import Lake
from threadlake.runtime import filesystem
from threadlake.runtime.footers import read_file_metadata
from threadlake.runtime.scratch import stage
from threadlake.runtime.session import run_concurrently, settings
from threadlake.schemas import SLICE_KEY
from threadlake.sinks.datasets import conform_to_schema, many_partitions_conf, save
from threadlake.sources.day_files import read_records

log = logging.getLogger(__name__)

_METRIC_COLUMNS = ("stored_rows", "expected_rows", "missing", "surplus")

# Extra column in the messages dataset when the lake has `with_file_dates` enabled.
_OPTIONAL_COLUMN = "file_date date"


def reconcile(
    deliveries: DataFrame,
    lake: Lake,
    report_path: str,
    channels: Collection[str] | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Return `stored_rows`, `expected_rows`, `missing` and `surplus` counts per dataset and slice.

    Duplicates are counted, and a modified row is both missing and surplus. Only the selected
    `channels` and `months` are listed and read, and the lake is not modified. Under `report_path`,
    `differences/` holds each mismatched row with its missing or surplus count, and `odd_files`
    lists files with a schema mismatch. Rows in unreadable files are reported as missing.
    """
    lake.message_datasets.require_settled()
    lake = replace(lake, with_file_dates=False)
    records = stage(read_records(deliveries, channels, months))
    stored_dfs = {
        name: lake.clean(name).read_partitions(months, channels)
        for name in DATASET_BUILDERS
    }

    def reconcile_dataset(name: str) -> DataFrame:
        expected_df = conform_to_schema(
            DATASET_BUILDERS[name](records, "month"), stored_dfs[name].schema
        )
        # Stage the stored rows: they are read twice, and opening many small files dominates scans.
        counts_df = _compare_row_counts(
            stage(stored_dfs[name]), expected_df, f"{report_path}/differences/{name}"
        )
        metric_sums = (F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS)
        return counts_df.groupBy(lit(name).alias("dataset"), *SLICE_KEY).agg(
            *metric_sums
        )

    schema_mismatches = save(
        _union_all(_find_schema_mismatches(*entry) for entry in stored_dfs.items()),
        f"{report_path}/odd_files",
    )
    if mismatch_count := schema_mismatches.count():
        log.warning(
            "%d files do not have their dataset's columns, see %s/odd_files",
            mismatch_count,
            report_path,
        )
    ignore_corrupt_conf = {"spark.sql.files.ignoreCorruptFiles": "true"}
    with many_partitions_conf(lake.spark), settings(lake.spark, ignore_corrupt_conf):
        return _union_all(
            run_concurrently(
                lake.spark, [partial(reconcile_dataset, name) for name in stored_dfs]
            )
        )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _compare_row_counts(
    stored_df: DataFrame, expected_df: DataFrame, differences_path: str
) -> DataFrame:
    """Return `_METRIC_COLUMNS` per distinct row and write mismatched rows to `differences_path`.

    Only row hashes are shuffled for the comparison.
    """
    combined_df = _union_all(
        df.withColumns({"digest": row_hash(), "is_stored": lit(df is stored_df)})
        for df in (stored_df, expected_df)
    )
    num_stored = count_if("is_stored")
    num_expected = count_if(~col("is_stored"))
    metrics = (
        num_stored,
        num_expected,
        greatest(num_expected - num_stored, lit(0)),
        greatest(num_stored - num_expected, lit(0)),
    )
    aliased_metrics = (
        metric.alias(name)
        for metric, name in zip(metrics, _METRIC_COLUMNS, strict=True)
    )
    counts_df = stage(
        combined_df.groupBy(*SLICE_KEY, "digest").agg(
            *aliased_metrics, count("*").alias("copies")
        )
    )

    mismatched_hashes = stage(
        counts_df.filter("missing + surplus > 0").select("digest", "missing", "surplus")
    )
    mismatched_rows = lookup(
        combined_df,
        mismatched_hashes,
        "digest",
        "inner",
        keys_from=counts_df,
        weight="copies",
    )
    save(
        mismatched_rows.select(*stored_df.columns, "missing", "surplus").distinct(),
        differences_path,
    )
    return counts_df


def _find_schema_mismatches(name: str, stored_df: DataFrame) -> DataFrame:
    expected_columns = sorted(
        f"{column} {dtype}" for column, dtype in stored_df.drop(*SLICE_KEY).dtypes
    )
    actual_columns = transform(
        "columns", lambda column: concat_ws(" ", column["name"], column["type"])
    )
    file_metadata = read_file_metadata(filesystem.list_input_files(stored_df))
    file_schemas = file_metadata.select(
        lit(name).alias("dataset"), "file", actual_columns.alias("columns")
    )
    normalized_columns = sort_array(array_remove("columns", _OPTIONAL_COLUMN))
    return file_schemas.filter(~normalized_columns.eqNullSafe(lit(expected_columns)))
