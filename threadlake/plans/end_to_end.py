"""End-to-end pipeline from export files through the lake and warehouse to the chart tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from threadlake.operators.lexicon import Lexicon
from threadlake.plans import dashboard, warehouse
from threadlake.plans.lake import Lake
from threadlake.plans.load_messages import load_months
from threadlake.plans.load_users import load_users
from threadlake.runtime import filesystem
from threadlake.runtime.session import run_concurrently

log = logging.getLogger(__name__)


def run_pipeline(
    message_deliveries: DataFrame,
    user_pages: DataFrame,
    lexicon: Lexicon,
    lake: Lake,
    database: str,
    run_id: str,
) -> DataFrame:
    """Load an export, publish its tables, refresh the charts and return them as one DataFrame.

    Each completed stage writes a marker file under its `run_id`. Rerunning with the same ID resumes
    from the first incomplete stage, so use a new ID for each new export.
    """
    spark = lake.spark
    charts_path = f"{lake.root}/charts"

    def run_stage_once(stage: str, task: Callable[[], object]) -> None:
        marker_path = f"{lake.root}/logs/runs/{run_id}/{stage}.done"
        if filesystem.exists(spark, marker_path):
            log.info("run %s: %s already finished", run_id, stage)
        else:
            task()
            filesystem.touch(spark, marker_path)

    run_concurrently(
        spark,
        [
            lambda: run_stage_once("users", lambda: load_users(user_pages, lake)),
            lambda: run_stage_once(
                "messages", lambda: load_months(message_deliveries, lake)
            ),
        ],
    )
    # The catalog may not persist across sessions, so register the tables on every run.
    warehouse.publish(lake, database)
    tables = dashboard.DashboardTables.in_database(database)
    run_stage_once(
        "charts", lambda: dashboard.refresh_charts(spark, tables, lexicon, charts_path)
    )
    return dashboard.stack_charts(dashboard.read_charts(spark, charts_path))
