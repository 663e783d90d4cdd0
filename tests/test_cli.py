"""Tests for the CLI, run against a small synthetic export."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_delivery,
    message,
    reaction,
    record,
    table,
    write_export,
    write_files,
)
from tests.compare import assert_rows_equal
from threadlake import cli
from threadlake.plans.dashboard import read_charts, stack_charts
from threadlake.plans.upserts import latest_messages_table
from threadlake.schemas import DELIVERY_SCHEMA

FILES = {
    "general/2021-01-01.json": [
        message(text="spark spark", reactions=[reaction("up", "U2")])
    ],
    "general/2021-02-01.json": [message(text="the february")],
    "random/2021-01-01.json": [message(text="lunch")],
    "users.json": [{"id": "U1", "name": "ana", "updated": 1}],
}


def _run_cli(command_line: str) -> int:
    return cli.main(command_line.split())


@pytest.fixture
def export(tmp_path: Path) -> str:
    return write_files(tmp_path / "export", FILES)


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "dashboard",
        "dashboard charts --colour red",
        "load-messages from to --months 2021-13",
        "backfill from to --start yesterday --end 2021-01-01",
        "stream unknown from to checkpoint",
        "report unknown export",
    ],
)
def test_invalid_arguments_print_usage_and_exit_with_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        _run_cli(arguments)
    assert exc_info.value.code == 2 and "usage: threadlake" in capsys.readouterr().err


def test_missing_source_logs_error_and_writes_nothing(spark, lake, tmp_path, caplog):
    assert cli.main(["load-users", f"{tmp_path}/absent.json", lake.root]) == 1
    assert "source not found" in caplog.text and not Path(lake.root).exists()


def test_individual_commands_build_charts_from_export_files(
    spark, export, lake, database, tmp_path
):
    for command in (
        f"load-users {export}/users.json {lake.root} --database {database}",
        f"load-messages {export} {lake.root} --channels general --months 2021-01",
        f"publish {lake.root} --database {database}",
        f"dashboard {tmp_path}/charts --database {database} --users-identity {database}.users",
        f"load-changes {export} {lake.root} --database {database}",
        f"dashboard {tmp_path}/charts --database {database} --channels general",
    ):
        assert _run_cli(command) == 0
    charts_df = stack_charts(read_charts(spark, f"{tmp_path}/charts"))
    chart_values_df = charts_df.filter("artifact != 'message_counts'").select(
        "item", "value"
    )
    assert_rows_equal(chart_values_df, [("spark", 2.0), ("february", 1.0), ("up", 1.0)])

    statement = f"SELECT name FROM {database}.users_identity"
    assert cli.main(["sql", statement, "--output", f"{tmp_path}/names"]) == 0
    assert cli.main(["sql", "SELECT 'other'", "--output", f"{tmp_path}/names"]) == 1
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/names"), [("ana",)])


def test_run_command_executes_full_pipeline(spark, export, lake, database):
    user_options = f"--users {export}/users.json --by-line"
    assert (
        _run_cli(
            f"run {export} {lake.root} {user_options} --run-id 1 --database {database}"
        )
        == 0
    )
    terms_df = spark.read.parquet(f"{lake.root}/charts/word_cloud").select("term")
    assert_rows_equal(terms_df, zip(["spark", "february", "lunch"]))

    assert _run_cli(f"costs --database {database} --output {lake.root}/costs") == 0
    costs_df = spark.read.parquet(f"{lake.root}/costs").filter("query = 'word_counts'")
    assert_rows_equal(
        costs_df.select("scans", "columns_read"), [(1, "root_messages.text")]
    )
    assert costs_df.filter("estimated_bytes > 0 AND processed_bytes > 0").count() == 1

    assert (
        _run_cli(f"reconcile {export} {lake.root} {lake.root}-report --months 2021-02")
        == 0
    )
    slices_df = spark.read.parquet(f"{lake.root}-report/slices").drop("dataset")
    assert_rows_equal(slices_df, [("general", "2021-02", 1, 1, 0, 0)] * 2)


def test_erase_closed_removes_closed_accounts_from_archive(spark, tmp_path):
    rows_by_table = {
        "chat_messages": [record(), record(user="U2")],
        "chat_users": [("U1", True)],
    }
    tables_dir = write_export(tmp_path / "tables", rows_by_table)
    sources = f"{tables_dir}/chat_messages.parquet {tables_dir}/chat_users.parquet"
    assert _run_cli(f"archive {sources} {tmp_path}/archive") == 0
    assert _run_cli(f"erase-closed {tmp_path}/archive") == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/archive/messages").select("user"), [("U2",)]
    )


def test_schema_and_validate_inspect_export_without_loading(
    spark, export, lake, capsys
):
    assert _run_cli(f"schema {export}/general") == 0
    assert _run_cli(f"validate {export} {lake.root}") == 0
    stdout = capsys.readouterr().out
    assert "reactions: array" in stdout and "ignored" in stdout
    assert not Path(f"{lake.root}/clean").exists()


def test_load_requests_and_merge_messages_read_parquet_tables(
    spark, export, lake, tmp_path
):
    load_request = {
        "request_id": 1,
        "channel_name": "random",
        "logical_date": "2021-01-31",
    }
    rows_by_table = {
        "load_requests": [load_request],
        "chat_messages": [record(), record()],
    }
    tables_dir = write_export(tmp_path / "tables", rows_by_table)
    requests_option = f"--requests {tables_dir}/load_requests.parquet"
    assert _run_cli(f"load-requests {export} {lake.root} {requests_option}") == 0
    assert (
        _run_cli(f"merge-messages {tables_dir}/chat_messages.parquet {lake.root}") == 0
    )
    assert_rows_equal(lake.read("messages").select("text"), [("lunch",)])
    assert_rows_equal(latest_messages_table(lake).read().select("text"), [("hello",)])


def test_backfill_accepts_date_range_and_channels(spark, export, lake):
    date_options = "--start 2021-01-15 --end 2021-02-01"
    assert (
        _run_cli(f"backfill {export} {lake.root} {date_options} --channels random") == 0
    )
    log_df = lake.backfill_log.read().select("channel_name", "month", "status")
    assert_rows_equal(
        log_df, [("random", "2021-01", "loaded"), ("random", "2021-02", "skipped")]
    )


def test_merge_users_adds_new_users_to_existing_table(
    spark, export, lake, database, tmp_path
):
    updates_dir = write_files(
        tmp_path / "later", {"users.json": [{"id": "U2", "name": "bo"}]}
    )
    options = f"--database {database} --by-line"
    assert _run_cli(f"load-users {export}/users.json {lake.root} {options}") == 0
    assert cli.main(["merge-users", updates_dir, lake.root, "--by-line"]) == 0
    assert_rows_equal(lake.read("users_identity").select("name"), [("ana",), ("bo",)])


def test_stream_accepts_source_target_and_checkpoint(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    deliveries = [
        make_delivery(file_id, *file) for file_id, file in enumerate(FILES.items())
    ]
    pq.write_table(
        table(DELIVERY_SCHEMA, deliveries), tmp_path / "inbox" / "first.parquet"
    )
    paths = [f"{tmp_path}/{name}" for name in ("inbox", "target", "checkpoint")]
    assert cli.main(["stream", "files", *paths]) == 0
    assert cli.STREAMS["files"](spark, paths[1]).result().count() == 3


def test_report_prints_to_stdout(spark, sample_export, capsys):
    assert cli.main(["report", "message_split_counts", sample_export]) == 0
    assert "raw_rows" in capsys.readouterr().out
