"""Resumable backfill of the monthly message load over a date range."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from threadlake.operators.joins import lookup
from threadlake.plans import raw_zone
from threadlake.plans.lake import Lake
from threadlake.plans.load_messages import load_landed
from threadlake.runtime.scratch import stage
from threadlake.schemas import SLICE_KEY
from threadlake.sources.day_files import day_files

log = logging.getLogger(__name__)

RETRIES = 3


def months_in_range(start: date, end: date) -> list[str]:
    """Return every month from `start` to `end`, inclusive, formatted as `yyyy-MM`."""
    if end < start:
        raise ValueError(f"the range ends ({end}) before it starts ({start})")
    first, last = (day.year * 12 + day.month - 1 for day in (start, end))
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(first, last + 1)
    ]


def backfill(
    deliveries: DataFrame,
    lake: Lake,
    start: date,
    end: date,
    channels: Collection[str] | None = None,
    retry_wait_seconds: float = 5.0,
) -> DataFrame:
    """Load the full months from `start` to `end` and return the outcome of each slice.

    Files are landed in a single pass over the source, then loaded one month at a time across all
    channels. A month's outcomes are logged once its datasets are complete, and logged slices are
    not reloaded, so an interrupted backfill resumes at the first incomplete month. A failed step
    is retried up to `RETRIES` times.
    """
    months = months_in_range(start, end)
    known_channels = day_files(deliveries, channels).select("channel_name").distinct()
    slices = known_channels.withColumn("month", explode(lit(months)))
    pending_slices = stage(
        slices.join(lake.backfill_log.read(), list(SLICE_KEY), "anti")
    )

    def land_pending_files() -> None:
        files = day_files(deliveries, channels, months)
        raw_zone.land_files(lookup(files, pending_slices, SLICE_KEY, "left_semi"), lake)

    def load_month(month: str) -> None:
        month_slices = pending_slices.filter(col("month") == month)
        outcomes = month_slices.join(
            load_landed(month_slices, lake), list(SLICE_KEY), "left"
        ).fillna(0)
        status = when(col("files") > 0, "loaded").otherwise("skipped")
        lake.backfill_log.append(outcomes.withColumn("status", status))

    _retry(land_pending_files, retry_wait_seconds)
    for (month,) in sorted(pending_slices.select("month").distinct().collect()):
        _retry(partial(load_month, month), retry_wait_seconds)

    outcomes = lake.backfill_log.read().filter(
        col("month").between(months[0], months[-1])
    )
    return (
        outcomes
        if channels is None
        else outcomes.filter(col("channel_name").isin(*channels))
    )


def _retry(step: Callable[[], None], wait_seconds: float) -> None:
    for attempt in range(RETRIES):
        try:
            return step()
        except (PySparkException, Py4JJavaError, OSError) as error:
            log.warning(
                "backfill step failed, retry %d of %d: %s", attempt + 1, RETRIES, error
            )
            time.sleep(wait_seconds * 2**attempt)
    return step()
