"""Compute the datasets for the eight dashboard charts from named tables in a single run."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from threadlake.functions.records import is_root
from threadlake.operators import activity, emojis, messages, terms, timezones
from threadlake.operators.interactions import (
    REACTION_NETWORK,
    REPLY_NETWORK,
    extract_reaction_interactions,
    extract_reply_interactions,
    strong_links,
)
from threadlake.operators.joins import stage_for_lookup
from threadlake.operators.lexicon import Lexicon, count_words
from threadlake.operators.named_graphs import NamedGraphs
from threadlake.operators.users import drop_null_ids, count_recorded_names
from threadlake.runtime import filesystem
from threadlake.runtime.scratch import checkpoint, stage
from threadlake.runtime.session import run_concurrently
from threadlake.runtime.sizing import repartition_small_scan
from threadlake.schemas import MESSAGE_RECORD_SCHEMA, USER_COLUMN_GROUPS
from threadlake.sinks.catalog import table_name
from threadlake.sinks.datasets import many_partitions_conf, save_all

# Maps each chart name to the (item, detail, value) columns of its table.
CHARTS = {
    "message_counts": ("series", "period", "events"),
    "time_zones": ("tz", "tz_label", "users"),
    "popular_reactions": ("name", None, "uses"),
    "word_cloud": ("term", None, "occurrences"),
    "reply_weights": ("weight", None, "distribution"),
    "reaction_weights": ("weight", None, "distribution"),
    "reply_graph": ("from_label", "to_label", "value"),
    "reaction_graph": ("from_label", "to_label", "value"),
}


class InputChangedError(RuntimeError):
    """Raised when an input table changes while the charts are being computed."""


@dataclass(frozen=True)
class DashboardTables:
    """Names of the dashboard's input tables or views."""

    root_messages: str = "root_messages"
    thread_replies: str = "thread_replies"
    reactions: str = "reactions"
    users: str = "users"
    users_identity: str = "users_identity"

    @classmethod
    def in_database(cls, database: str) -> DashboardTables:
        """Return the names of the warehouse tables published in `database`."""
        return cls(*(table_name(database, field.name) for field in fields(cls)))

    @classmethod
    def with_prefix(cls, prefix: str) -> DashboardTables:
        """Return the default names with a prefix, so that views do not shadow existing tables."""
        return cls(*(f"{prefix}_{field.name}" for field in fields(cls)))


@contextmanager
def temporary_tables(
    records: DataFrame, users: DataFrame, names: DashboardTables
) -> Iterator[None]:
    """Register raw records and users as temporary dashboard views within the context.

    The records are scanned once and staged with only the columns the charts need. Nothing is
    written to the warehouse.
    """
    required_columns = ("channel_name", "user", "parent_user_id", "ts", "reactions")
    projected_df = messages.drop_notices(records).select(
        *required_columns, when(is_root(), col("text")).alias("text")
    )
    staged_df = stage(repartition_small_scan(projected_df)).to(MESSAGE_RECORD_SCHEMA)
    users = drop_null_ids(users)
    views = {
        names.root_messages: messages.root_messages(staged_df),
        names.thread_replies: messages.thread_replies(staged_df),
        names.reactions: messages.reactions(staged_df),
        names.users: users,
        names.users_identity: users.select(*USER_COLUMN_GROUPS["identity"]),
    }
    with ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(name)
            cleanup.callback(df.sparkSession.catalog.dropTempView, name)
        yield


def table_queries(
    spark: SparkSession, names: DashboardTables, channels: Collection[str] | None = None
) -> dict[str, DataFrame]:
    """Build the queries that a refresh runs on the input tables, without triggering a Spark job."""
    channel_filter = (
        lit(True) if channels is None else col("channel_name").isin(list(channels))
    )
    roots, replies, reactions = (
        spark.table(name).filter(channel_filter)
        for name in (names.root_messages, names.thread_replies, names.reactions)
    )
    return {
        "message_counts": activity.count_messages_over_time(roots, replies),
        "time_zones": timezones.most_common(spark.table(names.users)),
        "popular_reactions": emojis.get_top_emojis(reactions),
        "word_counts": count_words(roots),
        "strong_links": strong_links(
            extract_reply_interactions(replies).union(
                extract_reaction_interactions(reactions)
            )
        ),
        "user_names": count_recorded_names(spark.table(names.users_identity)),
    }


def refresh_charts(
    spark: SparkSession,
    names: DashboardTables,
    lexicon: Lexicon,
    target: str,
    channels: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite and return the `CHARTS` tables under `target`, optionally filtered to `channels`.

    All charts are computed before any is written. If an input table's files change in the meantime,
    the charts could be inconsistent, so `InputChangedError` is raised and the old output is kept.
    """
    initial_fingerprints = _fingerprint_input_files(spark, names)
    with many_partitions_conf(spark):
        charts = _compute_charts(spark, names, lexicon, channels)
    if _fingerprint_input_files(spark, names) != initial_fingerprints:
        raise InputChangedError("a table changed during the refresh; run it again")
    return save_all({chart: charts[chart] for chart in CHARTS}, target)


def read_charts(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the chart tables that `refresh_charts` wrote under `target`."""
    read_tasks = [partial(spark.read.parquet, f"{target}/{chart}") for chart in CHARTS]
    return dict(zip(CHARTS, run_concurrently(spark, read_tasks), strict=True))


def stack_charts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the chart tables into one DataFrame of (artifact, item, detail, value)."""

    def normalize_chart(chart: str) -> DataFrame:
        item_col, detail_col, value_col = CHARTS[chart]
        return charts[chart].select(
            lit(chart).alias("artifact"),
            col(item_col).cast("string").alias("item"),
            (col(detail_col) if detail_col else lit(None))
            .cast("string")
            .alias("detail"),
            col(value_col).cast("double").alias("value"),
        )

    return reduce(DataFrame.union, map(normalize_chart, charts))


def write_graph(graphs: NamedGraphs, target: str, mode: str = "first") -> DataFrame:
    """Write the `nodes`, `edges` and `weights` tables of one network, and return its edges."""
    tables = {name: df.drop("network") for name, df in graphs.tables(mode).items()}
    return save_all(tables, target)["edges"]


def _fingerprint_input_files(spark: SparkSession, names: DashboardTables) -> list[int]:
    """Refresh each table's file listing and return one fingerprint per table."""

    def fingerprint_table(name: str) -> int:
        spark.catalog.refreshTable(name)
        return filesystem.fingerprint_input_files(spark.table(name))

    with many_partitions_conf(spark):
        return run_concurrently(
            spark, [partial(fingerprint_table, name) for name in astuple(names)]
        )


def _compute_charts(
    spark: SparkSession,
    names: DashboardTables,
    lexicon: Lexicon,
    channels: Collection[str] | None,
) -> Mapping[str, DataFrame]:
    """Compute all charts, running each query from `table_queries` once."""
    queries = table_queries(spark, names, channels)

    def checkpoint_chart(chart: str) -> dict[str, DataFrame]:
        return {chart: checkpoint(queries[chart])}

    def compute_word_cloud() -> dict[str, DataFrame]:
        return {
            "word_cloud": checkpoint(
                terms.build_cloud_from_counts(
                    lexicon.merge_words(queries["word_counts"])
                )
            )
        }

    def compute_network_charts() -> dict[str, DataFrame]:
        user_names_df = stage_for_lookup(queries["user_names"], queries["user_names"])
        graphs = NamedGraphs(
            stage_for_lookup(queries["strong_links"], user_names_df), user_names_df
        )
        tables = {
            "graph": checkpoint(graphs.edges()),
            "weights": graphs.weight_distribution(),
        }
        return {
            f"{prefix}_{kind}": df.filter(col("network") == network).drop("network")
            for prefix, network in (
                ("reply", REPLY_NETWORK),
                ("reaction", REACTION_NETWORK),
            )
            for kind, df in tables.items()
        }

    checkpoint_tasks = [
        partial(checkpoint_chart, chart) for chart in CHARTS if chart in queries
    ]
    return dict(
        ChainMap(
            *run_concurrently(
                spark, [compute_network_charts, compute_word_cloud, *checkpoint_tasks]
            )
        )
    )
