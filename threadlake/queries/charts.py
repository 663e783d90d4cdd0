"""Dashboard queries: individual charts, a full refresh and an end-to-end run from export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlake.operators import activity, emojis, messages, terms, timezones
from threadlake.operators.interactions import (
    extract_interactions,
    extract_reaction_interactions,
    extract_reply_interactions,
)
from threadlake.operators.named_graphs import NamedGraphs, channel_graphs
from threadlake.operators.users import drop_null_ids
from threadlake.plans import dashboard, query_cost, warehouse
from threadlake.plans.end_to_end import run_pipeline
from threadlake.plans.load_users import write_users
from threadlake.queries.workspace import (
    load_lexicon,
    create_scratch_lake,
    generate_unique_name,
    read_root_messages,
)
from threadlake.runtime.scratch import new_scratch_path
from threadlake.sinks.datasets import save, save_all
from threadlake.sources.export import Export


def message_counts_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build the activity chart: daily root and reply counts, and mean daily roots per month."""
    chart_df = activity.count_records_over_time(Export(spark, folder).records)
    return save(chart_df, new_scratch_path(spark, "message_counts"))


def user_timezones_top30(spark: SparkSession, folder: str) -> DataFrame:
    """Build the time zone chart from the 30 most common (time zone, label) pairs."""
    return save(
        timezones.most_common(Export(spark, folder).users),
        new_scratch_path(spark, "time_zones"),
    )


def reactions_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reaction chart from the 10 most used emojis."""
    chart_df = emojis.get_top_emojis(messages.reactions(Export(spark, folder).records))
    return save(chart_df, new_scratch_path(spark, "popular_reactions"))


def word_cloud_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Build the word cloud from the 200 most frequent terms in root messages."""
    export = Export(spark, folder)
    chart_df = terms.word_cloud(read_root_messages(export), load_lexicon(export))
    return save(chart_df, new_scratch_path(spark, "word_cloud"))


def word_cloud_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Build the word cloud with bigram collocations replacing their component terms."""
    export = Export(spark, folder)
    chart_df = terms.phrase_cloud(read_root_messages(export), load_lexicon(export))
    return save(chart_df, new_scratch_path(spark, "phrase_cloud"))


def reply_network_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user-to-user reply graph and return its edges."""
    export = Export(spark, folder)
    graphs = NamedGraphs.of(
        extract_reply_interactions(messages.thread_replies(export.records)),
        export.users,
    )
    return dashboard.write_graph(graphs, new_scratch_path(spark, "reply_graph"))


def reaction_network_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Write the user-to-user reaction graph and return its edges."""
    export = Export(spark, folder)
    graphs = NamedGraphs.of(
        extract_reaction_interactions(messages.reactions(export.records)), export.users
    )
    return dashboard.write_graph(graphs, new_scratch_path(spark, "reaction_graph"))


def channel_reactions_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Build a reaction chart for every channel in a single run."""
    return emojis.get_top_emojis_by_channel(
        messages.reactions(Export(spark, folder).records)
    )


def channel_word_clouds(spark: SparkSession, folder: str) -> DataFrame:
    """Build a word cloud for every channel in a single run."""
    export = Export(spark, folder)
    return terms.build_channel_word_clouds(
        read_root_messages(export), load_lexicon(export)
    )


def channel_network_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """Write reply and reaction graphs for every channel in a single run and return the edges."""
    export = Export(spark, folder)
    graph_tables = channel_graphs(extract_interactions(export.records), export.users)
    return save_all(graph_tables, new_scratch_path(spark, "channel_graphs"))["edges"]


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all eight chart tables from temporary source tables and return their union."""
    export = Export(spark, folder)
    output_path = new_scratch_path(spark, "charts")
    table_names = dashboard.DashboardTables.with_prefix(generate_unique_name())
    with dashboard.temporary_tables(export.records, export.users, table_names):
        return dashboard.stack_charts(
            dashboard.refresh_charts(
                spark, table_names, load_lexicon(export), output_path
            )
        )


def export_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw files into the lake and warehouse and return the union of the eight chart tables."""
    export = Export(spark, folder)
    return run_pipeline(
        export.message_files,
        export.user_files,
        load_lexicon(export),
        create_scratch_lake(spark),
        database=generate_unique_name(),
        run_id="first",
    )


def query_bytes_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables and report estimated and actual bytes read by each dashboard query."""
    export = Export(spark, folder)
    lake = create_scratch_lake(spark).packed()
    database = generate_unique_name()
    write_users(drop_null_ids(export.users), lake)
    warehouse.write_message_datasets(export.records, lake)
    warehouse.publish(lake, database)
    return query_cost.measure_dashboard_costs(
        spark, dashboard.DashboardTables.in_database(database)
    )
