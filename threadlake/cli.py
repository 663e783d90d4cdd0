"""Command-line interface with one subcommand per job.

Invalid arguments print a usage message and exit with status 2 before Spark starts. A job that
fails, for example because its source is missing, logs the reason and exits with status 1.
"""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threadlake.operators.lexicon import Lexicon, load_english_stop_words
from threadlake.plans import dashboard, load_messages, upserts, validation, warehouse
from threadlake.plans.backfill import backfill
from threadlake.plans.end_to_end import run_pipeline
from threadlake.plans.erasure import Archive
from threadlake.plans.lake import Lake
from threadlake.plans.load_users import load_users
from threadlake.plans.query_cost import measure_dashboard_costs
from threadlake.plans.reconciliation import reconcile
from threadlake.queries.index import discover_queries
from threadlake.runtime import filesystem
from threadlake.runtime.session import create_empty_df, start_session
from threadlake.sinks.datasets import save
from threadlake.sinks.slices import IncompleteCommitError
from threadlake.sources.deliveries import (
    read_deliveries,
    read_with_inferred_schema,
    read_lines,
)
from threadlake.sources.export import TABLE_SCHEMAS
from threadlake.streaming.counts import (
    DailyActivityJob,
    EmojiWindowsJob,
    StrongLinksJob,
)
from threadlake.streaming.dedup import MessageDedupJob
from threadlake.streaming.ingest import FileIngestJob
from threadlake.streaming.sessions import UserSessionsJob
from threadlake.streaming.threads import ReplyRootMatchJob, UnansweredRootsJob

log = logging.getLogger("threadlake")

Command = Callable[[SparkSession, argparse.Namespace], None]

DEFAULT_DATABASE = "chat"

STREAMS = {
    "files": FileIngestJob,
    "daily-activity": DailyActivityJob,
    "emoji-windows": EmojiWindowsJob,
    "strong-links": StrongLinksJob,
    "first-appearances": MessageDedupJob,
    "reply-matches": ReplyRootMatchJob,
    "unanswered-roots": UnansweredRootsJob,
    "sessions": UserSessionsJob,
}

_DELIVERIES_HELP = "a folder of exported files, or a *.parquet table of deliveries"

_USER_FACING_ERRORS = (
    FileNotFoundError,
    ValueError,
    AnalysisException,
    IncompleteCommitError,
    dashboard.InputChangedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(start_session(args.command), args)
    except _USER_FACING_ERRORS as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its `Command` handler in `args.run`."""
    parser = argparse.ArgumentParser(
        "threadlake",
        description="Turn a chat export into clean tables, charts and networks.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_load_command(
        name: str, handler: Command, source_help: str = _DELIVERIES_HELP
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("source", help=source_help)
        subparser.add_argument("target", help="the root folder of the lake")
        return subparser

    def add_message_load_command(
        name: str, handler: Command
    ) -> argparse.ArgumentParser:
        subparser = add_load_command(name, handler)
        subparser.add_argument(
            "--database", help="make what is loaded visible in these tables"
        )
        return subparser

    add_command("schema", _print_schema).add_argument(
        "source", help="a JSON file or a folder of them"
    )

    users_parser = add_load_command("load-users", _load_users)
    _add_by_line_arg(users_parser)
    _add_database_arg(users_parser)

    _add_partition_filter_args(
        add_message_load_command("load-messages", _load_messages)
    )

    reconcile_parser = add_load_command("reconcile", _reconcile)
    reconcile_parser.add_argument("report", help="the folder for the findings")
    _add_partition_filter_args(reconcile_parser)

    requests_parser = add_message_load_command("load-requests", _load_requests)
    requests_parser.add_argument(
        "--requests", required=True, help="a Parquet table of load requests"
    )

    backfill_parser = add_message_load_command("backfill", _backfill)
    _add_channels_arg(backfill_parser)
    for option in ("--start", "--end"):
        backfill_parser.add_argument(
            option, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )

    add_message_load_command("load-changes", _load_changes)
    add_load_command("validate", _validate)
    _add_by_line_arg(add_load_command("merge-users", _merge_users))
    add_load_command(
        "merge-messages", _merge_messages, "a Parquet table of message records"
    )

    archive_parser = add_command("archive", _build_archive)
    archive_parser.add_argument("messages", help="a Parquet table of message records")
    archive_parser.add_argument("users", help="a Parquet table of user records")
    for subparser in (
        archive_parser,
        add_command("erase-closed", _erase_closed_accounts),
    ):
        subparser.add_argument("archive", help="the folder of the two stored tables")

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("lake", help="the root folder of the lake")
    _add_database_arg(publish_parser)

    dashboard_parser = add_command("dashboard", _refresh_dashboard)
    dashboard_parser.add_argument("target", help="the folder for the chart tables")
    _add_warehouse_args(dashboard_parser)
    _add_channels_arg(dashboard_parser)
    _add_lexicon_args(dashboard_parser)
    for field in fields(dashboard.DashboardTables):
        option = f"--{field.name.replace('_', '-')}"
        dashboard_parser.add_argument(
            option, metavar="TABLE", help=f"default: DATABASE.{field.name}"
        )

    costs_parser = add_command("costs", _report_query_costs)
    _add_warehouse_args(costs_parser)
    _add_channels_arg(costs_parser)
    _add_output_arg(costs_parser)

    pipeline_parser = add_load_command("run", _run_pipeline)
    pipeline_parser.add_argument(
        "--users", required=True, help=f"the users export: {_DELIVERIES_HELP}"
    )
    pipeline_parser.add_argument(
        "--run-id", required=True, help="give the same id again to resume"
    )
    _add_by_line_arg(pipeline_parser)
    _add_database_arg(pipeline_parser)
    _add_lexicon_args(pipeline_parser)

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "source", help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument("target", help="the folder for the job's tables")
    stream_parser.add_argument("checkpoint", help="the folder for the job's progress")
    stream_parser.add_argument(
        "--users", help="for strong-links, a Parquet table of users to name them"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument(
        "export", help="a folder with the Parquet tables of an export"
    )
    _add_output_arg(report_parser)

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement")
    _add_warehouse_args(sql_parser)
    _add_output_arg(sql_parser)
    return parser


def _add_database_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="default: %(default)s"
    )


def _add_warehouse_args(parser: argparse.ArgumentParser) -> None:
    _add_database_arg(parser)
    parser.add_argument(
        "--lake", help="publish this lake first; needed without a metastore"
    )


def _add_channels_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--channels", nargs="+", metavar="CHANNEL", help="default: all")


def _add_partition_filter_args(parser: argparse.ArgumentParser) -> None:
    _add_channels_arg(parser)
    parser.add_argument(
        "--months",
        nargs="+",
        type=_validate_month,
        metavar="YYYY-MM",
        help="default: all",
    )


def _add_by_line_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--by-line",
        action="store_const",
        dest="read_users",
        const=read_lines,
        default=read_deliveries,
        help="read users line by line, which splits a file of any size among tasks",
    )


def _add_lexicon_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--stop-words", help="a Parquet table with a column term")
    parser.add_argument(
        "--lemmas", help="a Parquet table with the columns form and lemma"
    )


def _add_output_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder to write to instead of showing some rows"
    )


def _validate_month(text: str) -> str:
    if not re.fullmatch("[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"{text!r} is no month written YYYY-MM")
    return text


def _print_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the inferred schema of exported JSON files, including nested and undeclared fields."""
    read_with_inferred_schema(spark, args.source).printSchema()


def _load_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a users export and register the users table and its three subsets."""
    lake = Lake(spark, args.target)
    load_users(args.read_users(spark, args.source), lake)
    warehouse.publish_user_tables(lake, args.database)


def _load_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the daily files of the selected channels and months into the four message datasets."""
    deliveries_df = read_deliveries(spark, args.source, args.channels, args.months)
    load_messages.load_months(
        deliveries_df, Lake(spark, args.target), args.channels, args.months
    )
    _publish_if_requested(spark, args)


def _load_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every channel-month listed in a table of load requests."""
    requests_df = _read_table(spark, "load_requests", args.requests)
    deliveries_df = read_deliveries(spark, args.source)
    load_messages.load_requests(requests_df, deliveries_df, Lake(spark, args.target))
    _publish_if_requested(spark, args)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the monthly load over a date range, resuming where an earlier run stopped."""
    deliveries_df = read_deliveries(spark, args.source, args.channels)
    lake = Lake(spark, args.target)
    backfill(deliveries_df, lake, args.start, args.end, args.channels).groupBy(
        "status"
    ).count().show()
    _publish_if_requested(spark, args)


def _load_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload only the channel-months that have new or re-delivered files."""
    load_messages.load_changes(
        read_deliveries(spark, args.source), Lake(spark, args.target)
    )
    _publish_if_requested(spark, args)


def _publish_if_requested(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.database:
        warehouse.publish_message_tables(Lake(spark, args.target), args.database)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate delivered files and quarantine invalid data, without loading anything."""
    deliveries_df = read_deliveries(spark, args.source)
    validation.validate_files(deliveries_df, Lake(spark, args.target)).groupBy(
        "status"
    ).count().show()


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the message datasets with the export, row by row, without modifying the lake."""
    deliveries_df = read_deliveries(spark, args.source, args.channels, args.months)
    lake = Lake(spark, filesystem.require_exists(spark, args.target))
    summary_df = reconcile(deliveries_df, lake, args.report, args.channels, args.months)
    save(summary_df, f"{args.report}/slices").filter("missing + surplus > 0").show()


def _build_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive complete raw message and user records in tables that support account erasure."""
    records_df = _read_table(spark, "chat_messages", args.messages)
    Archive(spark, args.archive).store(
        records_df, _read_table(spark, "chat_users", args.users)
    )


def _erase_closed_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase closed accounts from an archive: their records, messages, reactions and mentions."""
    Archive(
        spark, filesystem.require_exists(spark, args.archive)
    ).erase_closed_accounts()


def _merge_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a newer users export into the users table, keeping the latest record per user."""
    user_pages_df = args.read_users(spark, args.source)
    lake = Lake(spark, args.target)
    upserts.seed_users_table(lake.read("users"), lake)
    upserts.merge_users(user_pages_df, lake)


def _merge_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert an export into the table that holds the latest version of every message."""
    records_df = _read_table(spark, "chat_messages", args.source)
    upserts.merge_messages(records_df, Lake(spark, args.target))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or update the external tables over the clean datasets of a lake."""
    warehouse.publish(
        Lake(spark, filesystem.require_exists(spark, args.lake)), args.database
    )


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the eight chart tables from the warehouse tables."""
    if args.lake:
        _publish(spark, args)
    tables = dashboard.DashboardTables.in_database(args.database)
    overrides = {
        field.name: table_name
        for field in fields(tables)
        if (table_name := getattr(args, field.name))
    }
    lexicon = _load_lexicon(spark, args)
    dashboard.refresh_charts(
        spark, replace(tables, **overrides), lexicon, args.target, args.channels
    )


def _report_query_costs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the estimated and actual bytes read by each dashboard query."""
    if args.lake:
        _publish(spark, args)
    tables = dashboard.DashboardTables.in_database(args.database)
    _write_or_show(measure_dashboard_costs(spark, tables, args.channels), args.output)


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the end-to-end pipeline: load an export, publish the warehouse and build chart tables."""
    message_files_df = read_deliveries(spark, args.source)
    user_pages_df = args.read_users(spark, args.users)
    lake = Lake(spark, args.target)
    run_pipeline(
        message_files_df,
        user_pages_df,
        _load_lexicon(spark, args),
        lake,
        args.database,
        args.run_id,
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive, resuming from its checkpoint."""
    if STREAMS[args.job] is StrongLinksJob:
        job = StrongLinksJob(
            spark, args.target, _read_table(spark, "chat_users", args.users)
        )
    else:
        job = STREAMS[args.job](spark, args.target)
    job.start(args.source, args.checkpoint, interval=args.every).awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the predefined queries over an export."""
    query = discover_queries()[args.name]
    _write_or_show(
        query(spark, filesystem.require_exists(spark, args.export)), args.output
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse tables."""
    if args.lake:
        _publish(spark, args)
    _write_or_show(spark.sql(args.statement), args.output)


def _load_lexicon(spark: SparkSession, args: argparse.Namespace) -> Lexicon:
    stop_words_path = args.stop_words
    stop_words_df = (
        _read_table(spark, "stop_words", stop_words_path)
        if stop_words_path
        else load_english_stop_words(spark)
    )
    return Lexicon(stop_words_df, _read_table(spark, "word_lemmas", args.lemmas))


def _read_table(spark: SparkSession, table_name: str, path: str | None) -> DataFrame:
    """Read a table with its schema from `TABLE_SCHEMAS`. The result is empty if `path` is None."""
    if path is None:
        return create_empty_df(spark, TABLE_SCHEMAS[table_name])
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        filesystem.require_exists(spark, path)
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        filesystem.create_parquet_writer(df).mode("errorifexists").parquet(output_path)
    else:
        df.show(truncate=60)
