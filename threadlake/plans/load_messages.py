"""Load delivered day files into the four message datasets.

The number of Spark jobs does not depend on the number of slices. File contents are shuffled once,
into the raw zone partitions. Each task then parses whole slices once and writes its part of all
four datasets without another shuffle. The four datasets are committed together.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    flatten,
    max_by,
    sort_array,
)

from threadlake.functions.columns import array_size_or_zero, zero_if_null
from threadlake.functions.records import is_message, is_root, reaction_count
from threadlake.operators import coverage
from threadlake.operators.joins import lookup
from threadlake.operators.messages import DATASET_BUILDERS
from threadlake.operators.quality import parse_files
from threadlake.operators.ranking import max_per_key
from threadlake.plans import raw_zone
from threadlake.plans.lake import Lake
from threadlake.plans.validation import quarantine
from threadlake.runtime import filesystem
from threadlake.runtime.scratch import checkpoint, stage
from threadlake.runtime.session import cached, run_concurrently
from threadlake.schemas import SLICE_KEY
from threadlake.sinks.datasets import many_partitions_conf, save
from threadlake.sources.day_files import (
    day_files,
    file_date,
    is_valid_record,
    explode_records,
)

log = logging.getLogger(__name__)


def load_months(
    deliveries: DataFrame,
    lake: Lake,
    channels: Collection[str] | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Load the selected `channels` and `months` (None for all) and return the load log rows.

    Slices without files are skipped. A rerun overwrites only the slices it loads.
    """
    return load_files(day_files(deliveries, channels, months), lake)


def load_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Land the given `day_files` in the raw zone and load every slice they belong to."""
    raw_zone.land_files(files, lake)
    return load_landed(files.select(*SLICE_KEY), lake)


def load_requests(requests: DataFrame, deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Load each requested slice once and return the decision for every request."""
    decisions = save(
        coverage.evaluate_load_requests(requests, deliveries),
        f"{lake.root}/logs/requests",
    )
    if invalid_count := decisions.filter(col("decision") == coverage.INVALID).count():
        log.warning(
            "%d invalid load requests, see %s/logs/requests", invalid_count, lake.root
        )
    slices_to_load = (
        decisions.filter(col("decision") == coverage.LOAD).select(*SLICE_KEY).distinct()
    )
    load_files(
        lookup(day_files(deliveries), stage(slices_to_load), SLICE_KEY, "left_semi"),
        lake,
    )
    return decisions


def load_changes(deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Land new deliveries and incrementally load slices whose files changed since their last load.

    Returns the load log rows, or an empty DataFrame if nothing changed.
    """
    raw_zone.land_files(day_files(deliveries), lake)
    latest_deliveries = max_per_key(
        lake.delivery_log.read(), [*SLICE_KEY, "path"], ["delivered_at", "file_id"]
    )
    landed_slices = latest_deliveries.groupBy(*SLICE_KEY).agg(_file_ids())
    loads_by_slice = lake.load_log.read().groupBy(*SLICE_KEY)
    loaded_slices = loads_by_slice.agg(
        max_by("file_ids", "loaded_at").alias("file_ids")
    )
    return load_landed(
        landed_slices.join(loaded_slices, [*SLICE_KEY, "file_ids"], "anti"), lake
    )


def load_landed(
    slices: DataFrame, lake: Lake, clear_emptied: bool = False
) -> DataFrame:
    """Rebuild `slices` in the message datasets from the raw zone and return the load log rows.

    A slice whose files yield no messages keeps its existing rows unless `clear_emptied` is set.
    """
    parsed_df = parse_files(raw_zone.read_raw_files(lake, slices))
    if not filesystem.count_input_files(parsed_df):
        log.info("no files to load")
        return _compute_load_stats(parsed_df)
    dated_df = parsed_df.withColumn("file_date", file_date())
    records = explode_records(dated_df, col("objects"), *SLICE_KEY, "file_date")
    passthrough_columns = ("month", "file_date")
    datasets = {
        name: build(records, *passthrough_columns)
        for name, build in DATASET_BUILDERS.items()
    }
    with many_partitions_conf(lake.spark), cached(parsed_df):
        # Compute the stats first to populate the cache; otherwise each write would parse the files.
        stats_df = checkpoint(_compute_load_stats(parsed_df))
        empty_slices = stats_df.filter(col("messages") == 0) if clear_emptied else None
        commit = partial(lake.message_datasets.replace, datasets, empty_slices)
        run_concurrently(lake.spark, [commit, partial(quarantine, parsed_df, lake)])
    lake.load_log.append(stats_df)
    if log.isEnabledFor(logging.INFO):
        metric_sums = map(
            F.sum, ("messages", "notices", "rejected_records", "damaged_files")
        )
        totals = stats_df.agg(count("*"), *metric_sums).first()
        log.info(
            "%s slices: %s messages; left out %s notices, %s records, %s files", *totals
        )
    return stats_df


def _file_ids() -> Column:
    """Collect a slice's file IDs into a sorted array. There is at most one per day."""
    return sort_array(collect_list("file_id")).alias("file_ids")


def _compute_load_stats(parsed_df: DataFrame) -> DataFrame:
    """Count the input files, dropped files and records, and rows of each dataset per slice."""
    valid_messages = F.filter(
        "objects",
        lambda record: is_valid_record(record) & is_message(record["subtype"]),
    )
    num_messages = array_size_or_zero("kept")
    num_rejected = zero_if_null("rejected")
    num_roots = array_size_or_zero(
        F.filter("kept", lambda record: is_root(record["parent_user_id"]))
    )
    num_reactions = reaction_count(flatten(array_compact("kept.reactions")))
    return (
        parsed_df.withColumn("kept", valid_messages)
        .groupBy(*SLICE_KEY)
        .agg(
            count("*").alias("files"),
            count_if(col("objects").isNull()).alias("damaged_files"),
            F.sum(num_rejected).alias("rejected_records"),
            F.sum(array_size_or_zero("objects") - num_rejected - num_messages).alias(
                "notices"
            ),
            F.sum(num_messages).alias("messages"),
            F.sum(num_roots).alias("root_messages"),
            F.sum(num_messages - num_roots).alias("thread_replies"),
            F.sum(num_reactions).alias("reactions"),
            _file_ids(),
        )
        .withColumn("loaded_at", current_timestamp())
    )
