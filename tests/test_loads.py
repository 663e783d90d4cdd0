"""Test what loads write, preserve and overwrite. All files are synthetic, some deliberately corrupt."""

from __future__ import annotations

import hashlib
from datetime import date
from pathlib import Path

import pytest

from tests.builders import (
    epoch_ts,
    get_parquet_mtimes,
    make_delivery,
    make_df,
    message,
    reaction,
    write_files,
    is_written_by_arrow,
)
from tests.compare import assert_rows_equal
from threadlake.plans import backfill, load_messages, raw_zone, validation
from threadlake.plans.load_users import load_users
from threadlake.runtime import filesystem
from threadlake.schemas import (
    DELIVERY_SCHEMA,
    MESSAGE_DATASET_SCHEMAS,
    SLICE_SCHEMA,
    USER_COLUMN_GROUPS,
)
from threadlake.sinks.datasets import Dataset
from threadlake.sinks.slices import IncompleteCommitError
from threadlake.sources.day_files import day_files
from threadlake.sources.deliveries import read_deliveries
from threadlake.sources.export import TABLE_SCHEMAS

ROOT_MESSAGE = message(
    text="root <@U2>", ts=epoch_ts(-1, 999_900), reactions=[reaction("up", "U2", "U3")]
)
REPLY_MESSAGE = message(
    text="reply",
    user="U2",
    parent_user_id="U1",
    ts=epoch_ts(60),
    thread_ts=ROOT_MESSAGE["ts"],
)
JOIN_MESSAGE = message(subtype="channel_join")

INITIAL_DELIVERIES = [
    make_delivery(
        1,
        "a/2021-01-01.json",
        [ROOT_MESSAGE, REPLY_MESSAGE, JOIN_MESSAGE, {"text": "unusable"}],
    ),
    make_delivery(2, "a/2021-01-02.json", "[{"),
    make_delivery(3, "a/2021-02-01.json", [message(text="february")]),
    make_delivery(4, "7/2021-01-01.json", [message(text="digits")]),
    make_delivery(5, "a/pinned.json", [message()]),
]


def _slices(lake, dataset_name: str) -> set[str]:
    return {
        str(Path(file).parent)
        for file in get_parquet_mtimes(lake.clean(dataset_name).path)
    }


def _read_message_texts(lake):
    return lake.read("messages").select("channel_name", "month", "text")


def test_load_writes_selected_slices_and_reports_dropped_records(spark, lake):
    deliveries_df = make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES)
    report_df = load_messages.load_months(
        deliveries_df, lake, ["a", "7", "none"], ["2021-01", "2021-03"]
    )

    report_columns = "channel_name files damaged_files rejected_records notices".split()
    assert_rows_equal(
        report_df.select(*report_columns, *MESSAGE_DATASET_SCHEMAS),
        [("a", 2, 1, 1, 1, 2, 1, 1, 2), ("7", 1, 0, 0, 0, 1, 1, 0, 0)],
    )
    assert_rows_equal(
        lake.read("root_messages").select("channel_name", "month", "text", "ts"),
        [
            ("a", "2021-01", "root", "2020-12-31 23:59:59"),
            ("7", "2021-01", "digits", "2021-01-01 00:00:00"),
        ],
    )
    assert_rows_equal(
        lake.read("thread_replies").select("thread_ts"), [("2020-12-31 23:59:59",)]
    )
    assert_rows_equal(lake.read("reactions").select("msg_reactor"), [("U2",), ("U3",)])
    assert _slices(lake, "reactions") == {"month=2021-01/channel_name=a"}
    assert_rows_equal(lake.damaged_files.read(), [("a/2021-01-02.json", 2, "[{")])
    assert_rows_equal(
        lake.rejected_records.read(),
        [("a/2021-01-01.json", 1, 3, '{"text":"unusable"}')],
    )


def test_rerun_overwrites_only_selected_slices(spark, lake):
    load_messages.load_months(make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES), lake)
    mtimes_before = get_parquet_mtimes(f"{lake.root}/clean")
    edited_delivery = make_delivery(
        6, "a/2021-01-01.json", [message(text="edited")], on_day=9
    )
    load_messages.load_months(
        make_df(spark, DELIVERY_SCHEMA, [*INITIAL_DELIVERIES, edited_delivery]),
        lake,
        ["a"],
        ["2021-01"],
    )

    assert_rows_equal(
        _read_message_texts(lake),
        [
            ("a", "2021-01", "edited"),
            ("a", "2021-02", "february"),
            ("7", "2021-01", "digits"),
        ],
    )
    assert lake.read("thread_replies").isEmpty() and lake.read("reactions").isEmpty()
    assert not _slices(lake, "thread_replies") and not _slices(lake, "reactions")
    unselected_mtimes = {
        file: mtime
        for file, mtime in mtimes_before.items()
        if "01/channel_name=a" not in file
    }
    assert unselected_mtimes.items() <= get_parquet_mtimes(f"{lake.root}/clean").items()
    assert lake.damaged_files.read().count() == 1


def _get_row_counts(lake) -> list[int]:
    return [lake.read(name).count() for name in MESSAGE_DATASET_SCHEMAS]


def test_failed_write_leaves_all_message_datasets_unchanged(spark, lake, monkeypatch):
    load_messages.load_months(
        make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES[2:]), lake
    )
    mtimes_before = get_parquet_mtimes(f"{lake.root}/clean")
    original_replace = Dataset.replace

    def fail_on_replies(dataset, *args, **kwargs):
        if dataset.path.endswith("thread_replies"):
            raise OSError("made-up outage")
        original_replace(dataset, *args, **kwargs)

    monkeypatch.setattr(Dataset, "replace", fail_on_replies)
    with pytest.raises(OSError, match="outage"):
        load_messages.load_months(
            make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES), lake
        )
    assert get_parquet_mtimes(
        f"{lake.root}/clean"
    ) == mtimes_before and _get_row_counts(lake) == [2, 2, 0, 0]
    assert not list(Path(lake.root, "staging").iterdir())


def test_interrupted_commit_blocks_reads_and_can_be_completed(spark, lake, monkeypatch):
    load_messages.load_months(
        make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES[:1]), lake
    )
    edited_delivery = make_delivery(6, "a/2021-01-01.json", [message()] * 3, on_day=9)
    original_move = filesystem.move

    def fail_on_root_messages(session, source, target):
        if "/clean/root_messages" in target:
            raise OSError("made-up outage")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(filesystem, "move", fail_on_root_messages)
        load_messages.load_months(
            make_df(spark, DELIVERY_SCHEMA, [edited_delivery]), lake
        )
    with pytest.raises(IncompleteCommitError):
        lake.read("messages")
    lake.message_datasets.finish()
    assert _get_row_counts(lake) == [3, 3, 0, 0]


def test_directory_load_includes_special_character_channels_and_empty_files(
    spark, lake, tmp_path
):
    contents = {
        f"{channel}/2021-01-01.json": [message()] for channel in ("_announce", ".dot")
    }
    export_dir = write_files(
        tmp_path / "ex[p]ort", contents | {"c+ 1%/2021-01-02.json": ""}
    )
    load_messages.load_months(read_deliveries(spark, export_dir), lake)
    assert_rows_equal(
        lake.read("messages").select("channel_name"), [("_announce",), (".dot",)]
    )
    assert_rows_equal(
        lake.damaged_files.read().drop("file_id"), [("c+ 1%/2021-01-02.json", "")]
    )
    assert raw_zone.build_manifest(lake).filter("size_bytes = 0").count() == 1


def test_incremental_load_reloads_only_changed_slices_and_is_idempotent(spark, lake):
    load_messages.load_changes(
        make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES), lake
    )
    new_deliveries = [
        make_delivery(6, "a/2021-02-02.json", [message(text="late")], on_day=90),
        make_delivery(7, "7/2021-01-01.json", "damaged now", on_day=90),
        make_delivery(
            8, "a/2021-01-01.json", [message(text="older than the loaded")], on_day=0
        ),
    ]
    report_df = load_messages.load_changes(
        make_df(spark, DELIVERY_SCHEMA, new_deliveries), lake
    )

    assert_rows_equal(
        report_df.select("channel_name", "month"), [("a", "2021-02"), ("7", "2021-01")]
    )
    assert_rows_equal(
        _read_message_texts(lake).select("text"),
        zip(["root", "reply", "february", "late", "digits"]),
    )
    mtimes_before = get_parquet_mtimes(lake.root)
    assert load_messages.load_changes(
        make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES + new_deliveries), lake
    ).isEmpty()
    assert get_parquet_mtimes(lake.root) == mtimes_before


def test_load_requests_loads_each_requested_slice_once(spark, lake):
    request_rows = [
        (1, "a", "2021-02-28"),
        (2, "a", "2021-02-01"),
        (3, "A", "2021-01-01"),
        (4, "7", "x"),
    ]
    requests_df = make_df(spark, TABLE_SCHEMAS["load_requests"], request_rows)
    decisions_df = load_messages.load_requests(
        requests_df, make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES), lake
    )
    assert_rows_equal(
        decisions_df.select("request_id", "decision"),
        [(1, "load"), (2, "load"), (3, "skip"), (4, "invalid")],
    )
    assert_rows_equal(_read_message_texts(lake), [("a", "2021-02", "february")])


def test_raw_zone_stores_latest_delivery_verbatim(spark, lake):
    def land_deliveries(*deliveries: dict) -> None:
        raw_zone.land_files(
            day_files(make_df(spark, DELIVERY_SCHEMA, deliveries)), lake
        )

    land_deliveries(
        make_delivery(1, "a/2021-01-01.json", "[]"),
        make_delivery(2, "a/2021-01-02.json", ""),
    )
    latest_delivery = make_delivery(3, "a/2021-01-01.json", " é{\n", on_day=2)
    land_deliveries(latest_delivery)
    mtimes_before = get_parquet_mtimes(lake.root)
    land_deliveries(latest_delivery)

    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert_rows_equal(
        raw_zone.build_manifest(lake).select(
            "file_id", "deliveries", "size_bytes", "sha256"
        ),
        [
            (3, 2, 5, hashlib.sha256(" é{\n".encode()).hexdigest()),
            (2, 1, 0, hashlib.sha256(b"").hexdigest()),
        ],
    )


def test_raw_zone_read_prunes_unselected_partitions(spark, lake):
    raw_zone.land_files(
        day_files(make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES)), lake
    )
    for file in Path(lake.raw_messages.path).glob("*/channel_name=a/*.parquet"):
        file.write_text("garbled on purpose")
    raw_df = raw_zone.read_raw_files(
        lake, make_df(spark, SLICE_SCHEMA, [("7", "2021-01")])
    )
    assert_rows_equal(raw_df.select("content"), [(INITIAL_DELIVERIES[3]["content"],)])


def test_validation_assigns_delivery_statuses_and_quarantines_invalid_data(spark, lake):
    deliveries = [
        *INITIAL_DELIVERIES,
        make_delivery(6, "a/2021-02-01.json", [], on_day=40),
    ]
    report_df = validation.validate_files(
        make_df(spark, DELIVERY_SCHEMA, deliveries), lake
    )
    assert_rows_equal(
        report_df.drop("path"),
        [
            (1, "ok", 4, 3, 1),
            (2, "damaged", None, None, None),
            (3, "superseded", None, None, None),
            (4, "ok", 1, 1, 0),
            (5, "ignored", None, None, None),
            (6, "empty", 0, 0, 0),
        ],
    )
    assert_rows_equal(lake.damaged_files.read().select("content"), [("[{",)])
    assert_rows_equal(
        lake.rejected_records.read().select("path"), [("a/2021-01-01.json",)]
    )


def test_failed_backfill_resumes_from_incomplete_months(spark, lake, monkeypatch):
    deliveries_df = make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES)
    original_load = backfill.load_landed
    attempts = []

    def flaky_load(pending_df, target_lake):
        attempts.append({row.month for row in pending_df.collect()})
        if 2 <= len(attempts) <= backfill.RETRIES + 3:
            raise OSError("made-up outage")
        return original_load(pending_df, target_lake)

    def run_backfill():
        date_range = date(2021, 1, 22), date(2021, 2, 1)
        return backfill.backfill(deliveries_df, lake, *date_range, retry_wait_seconds=0)

    monkeypatch.setattr(backfill, "load_landed", flaky_load)
    with pytest.raises(OSError, match="outage"):
        run_backfill()
    assert len(attempts) == 2 + backfill.RETRIES
    january_mtimes = get_parquet_mtimes(f"{lake.root}/clean")

    assert_rows_equal(
        run_backfill().select("channel_name", "month", "status", "files", "messages"),
        [
            ("a", "2021-01", "loaded", 2, 2),
            ("a", "2021-02", "loaded", 1, 1),
            ("7", "2021-01", "loaded", 1, 1),
            ("7", "2021-02", "skipped", 0, 0),
        ],
    )
    assert attempts.count({"2021-01"}) == 1
    assert january_mtimes.items() <= get_parquet_mtimes(f"{lake.root}/clean").items()
    assert not [
        *Path(lake.root).rglob("_temporary"),
        *Path(lake.root).rglob(".spark-staging*"),
    ]


def test_date_range_expands_to_whole_months():
    months = backfill.months_in_range(date(2020, 11, 30), date(2021, 1, 1))
    assert months == ["2020-11", "2020-12", "2021-01"]
    with pytest.raises(ValueError, match="before it starts"):
        backfill.months_in_range(date(2021, 1, 2), date(2021, 1, 1))


def test_load_users_overwrites_all_user_datasets(spark, lake):
    load_users(
        make_df(
            spark, DELIVERY_SCHEMA, [make_delivery(1, "old.json", [{"id": "OLD"}])]
        ),
        lake,
    )
    users = [{"id": "U1", "name": ""}, {"id": "U1", "name": ""}, {"name": "no id"}]
    pages = [make_delivery(1, "1.json", users), make_delivery(2, "2.json", "<html>")]
    load_users(make_df(spark, DELIVERY_SCHEMA, pages), lake)

    assert_rows_equal(lake.read("users").select("id", "name"), [("U1", "")] * 2)
    for group, columns in USER_COLUMN_GROUPS.items():
        assert_rows_equal(
            lake.read(f"users_{group}"), lake.read("users").select(*columns)
        )
    assert_rows_equal(
        lake.raw_users.read().select("content"), [(page["content"],) for page in pages]
    )
    assert_rows_equal(lake.damaged_user_pages.read().select("path"), [("2.json",)])


def test_load_requests_writes_with_arrow_to_avoid_per_file_subprocesses(spark, lake):
    requests_df = make_df(
        spark, TABLE_SCHEMAS["load_requests"], [(1, "a", "2021-01-15")]
    )
    load_messages.load_requests(
        requests_df, make_df(spark, DELIVERY_SCHEMA, INITIAL_DELIVERIES), lake
    )
    assert is_written_by_arrow(f"{lake.root}/raw") and is_written_by_arrow(
        f"{lake.root}/clean"
    )
