"""Read day files: one JSON array of messages per channel and day, `<channel>/<yyyy-MM-dd>.json`."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    regexp_extract,
    struct,
    substring_index,
)
from pyspark.sql.types import StructType

from threadlake.functions.json_arrays import parse_objects
from threadlake.functions.times import format_month, parse_date
from threadlake.runtime.scratch import stage
from threadlake.runtime.sizing import fits_broadcast, repartition_small_scan
from threadlake.schemas import MESSAGE_SCHEMA

DELIVERY_KEY = ("path", "file_id")

_DAY_FILE_PATTERN = r"\A([^/]+)/([^/]{10})\.json\z"

# Beyond this many OR predicates, the planning overhead outweighs the scan savings.
_MAX_PATH_PREDICATES = 64


def file_date() -> Column:
    """Parse the date from a delivery's `path`, or return null if it is not a day file path."""
    return parse_date(regexp_extract("path", _DAY_FILE_PATTERN, 2))


def day_files(
    deliveries_df: DataFrame,
    channels: Collection[str] | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Filter deliveries to day files and derive `channel_name`, `file_date` and `month` from `path`.

    `channels` and `months` (`yyyy-MM`) are optional filters; None selects all.
    """
    candidates_df = deliveries_df.filter(_build_path_filter(channels, months))
    dated_df = candidates_df.withColumn("file_date", file_date()).filter(
        "file_date IS NOT NULL"
    )
    files_df = dated_df.withColumns(
        {
            "channel_name": substring_index("path", "/", 1),
            "month": format_month("file_date"),
        }
    )
    if channels is not None:
        files_df = files_df.filter(col("channel_name").isin(list(channels)))
    if months is not None:
        files_df = files_df.filter(col("month").isin(list(months)))
    return files_df


def _build_path_filter(
    channels: Collection[str] | None, months: Collection[str] | None
) -> Column:
    """Build a pushdown predicate on `path` that lets a Parquet scan skip other slices' content."""
    path = col("path")
    month_patterns = [f"/{month}-" for month in months or ()] or ["/"]
    if channels and len(channels) * len(month_patterns) <= _MAX_PATH_PREDICATES:
        return reduce(
            or_,
            (
                path.startswith(channel + pattern)
                for channel in channels
                for pattern in month_patterns
            ),
        )
    if months and len(months) <= _MAX_PATH_PREDICATES:
        return reduce(or_, map(path.contains, month_patterns))
    return lit(True)


def get_latest_delivery_keys(files_df: DataFrame) -> DataFrame:
    """Return the (path, file_id) of each path's latest delivery, without reading `content`."""
    latest_file_id = F.max(struct("delivered_at", "file_id"))["file_id"]
    return files_df.groupBy("path").agg(latest_file_id.alias("file_id"))


def get_latest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each path, repartitioned for parallel parsing.

    The latest keys are selected without `content` and joined back on a unique key, so a path with
    many deliveries does not cause skew.
    """
    return filter_deliveries_by_key(
        repartition_small_scan(files_df), get_latest_delivery_keys(files_df)
    )


def filter_deliveries_by_key(deliveries_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the deliveries whose (path, file_id) is in `keys_df`.

    Avoids shuffling `content` as long as either the included or the excluded keys are small enough
    to broadcast, which covers both nightly and initial loads.
    """
    if fits_broadcast(keys_df):
        return deliveries_df.join(keys_df, list(DELIVERY_KEY), "semi")
    return deliveries_df.join(
        get_excluded_delivery_keys(deliveries_df, keys_df), list(DELIVERY_KEY), "anti"
    )


def get_excluded_delivery_keys(
    deliveries_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the (path, file_id) keys not in `keys_df`, materialized so their size is known."""
    return stage(
        deliveries_df.select(*DELIVERY_KEY).join(keys_df, list(DELIVERY_KEY), "anti")
    )


def is_valid_record(record: Column) -> Column:
    """Check that a parsed object has a timestamp or a user; otherwise it is not a message record."""
    return record["ts"].isNotNull() | record["user"].isNotNull()


def explode_records(
    files_df: DataFrame, objects: Column, *passthrough_cols: str
) -> DataFrame:
    """Explode each file's `objects` into one row per valid record, with `passthrough_cols` first."""
    records_df = files_df.select(*passthrough_cols, explode(objects).alias("record"))
    return records_df.filter(is_valid_record(col("record"))).select(
        *passthrough_cols, "record.*"
    )


def read_records(
    deliveries_df: DataFrame,
    channels: Collection[str] | None = None,
    months: Collection[str] | None = None,
    schema: StructType = MESSAGE_SCHEMA,
) -> DataFrame:
    """Read the message records from the latest delivery of each selected day file.

    A corrupt file yields no records, even if an earlier delivery of it was valid. If no files
    match, the result is an empty DataFrame with the same schema.
    """
    return parse_records(
        get_latest_deliveries(day_files(deliveries_df, channels, months)), schema
    )


def parse_records(
    files_df: DataFrame, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Parse the message records from every file in `files_df`, as returned by `day_files`."""
    objects = parse_objects("content", schema)
    return explode_records(files_df, objects, "channel_name", "file_date", "month")
