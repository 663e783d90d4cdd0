"""Load the pages of a users export into the users dataset and its three column subsets."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from threadlake.plans.lake import Lake
from threadlake.runtime.session import cached, run_concurrently
from threadlake.schemas import USER_DATASET_SCHEMAS
from threadlake.sinks.datasets import save
from threadlake.sources.user_files import get_corrupt_pages, parse_pages, explode_users

log = logging.getLogger(__name__)


def load_users(pages: DataFrame, lake: Lake) -> None:
    """Land the pages, quarantine corrupt ones and overwrite all four user datasets."""
    lake.raw_users.replace(pages)
    with cached(parse_pages(lake.raw_users.read())) as parsed:
        write_task = partial(write_users, explode_users(parsed), lake)
        run_concurrently(lake.spark, [write_task, partial(report_damage, parsed, lake)])


def report_damage(parsed: DataFrame, lake: Lake) -> None:
    """Quarantine corrupt pages (or lines, if the pages were split) and log their count per file."""
    lake.damaged_user_pages.replace(get_corrupt_pages(parsed))
    counts_per_file = lake.damaged_user_pages.read().groupBy("file_id", "path").count()
    if corrupt_file_count := save(
        counts_per_file, f"{lake.root}/logs/damaged_user_files"
    ).count():
        log.warning(
            "%d user files are damaged, see %s/logs/damaged_user_files",
            corrupt_file_count,
            lake.root,
        )


def write_users(users: DataFrame, lake: Lake) -> None:
    """Overwrite the users dataset, then rebuild its identity, location and status subsets."""
    lake.clean("users").replace(users)
    subsets = [lake.clean(name) for name in USER_DATASET_SCHEMAS if name != "users"]
    stored_users = lake.read("users")
    run_concurrently(
        lake.spark, [partial(subset.replace, stored_users) for subset in subsets]
    )
