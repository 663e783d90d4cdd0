"""Reconciling a lake and erasing accounts. All rows are made up, one file garbled on purpose."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, sha2, xxhash64

from tests.builders import (
    get_parquet_mtimes,
    make_delivery,
    make_df,
    message,
    reaction,
    record,
    write_files,
)
from tests.compare import assert_rows_equal
from tests.metrics import measure_usage
from threadlake.operators.erasure import erase_messages
from threadlake.plans.erasure import Archive
from threadlake.plans.load_messages import load_months
from threadlake.plans.reconciliation import reconcile
from threadlake.runtime import filesystem
from threadlake.runtime.metering import collect_task_metrics
from threadlake.runtime.scratch import stage
from threadlake.runtime.session import settings
from threadlake.schemas import DELIVERY_SCHEMA, MESSAGE_RECORD_SCHEMA, USER_SCHEMA
from threadlake.sinks.datasets import Dataset
from threadlake.sources.deliveries import read_deliveries


def test_reconcile_reports_missing_and_surplus_rows_without_modifying_lake(
    spark, lake, tmp_path
):
    channel = "a=b*"
    loaded_files = {f"{channel}/2021-01-01.json": [message(), message(text="old")]}
    loaded_files["other/2021-01-01.json"] = [message()]
    load_months(
        make_df(
            spark,
            DELIVERY_SCHEMA,
            [make_delivery(n, *f) for n, f in enumerate(loaded_files.items())],
        ),
        lake,
    )
    january_dir = Path(lake.clean("messages").path, "month=2021-01")
    pq.write_table(
        pa.table({"text": [7]}), january_dir / "channel_name=a%3Db%2A" / "odd.parquet"
    )
    (january_dir / "channel_name=other" / "garbled.parquet").write_text("not selected")
    mtimes_before = get_parquet_mtimes(lake.root)

    updated_files = {
        f"{channel}/2021-01-01.json": [message()] * 3 + [message(text=None)]
    }
    deliveries_df = read_deliveries(
        spark, write_files(tmp_path / "export", loaded_files | updated_files)
    )
    summary_df = reconcile(
        deliveries_df, lake, f"{tmp_path}/report", [channel], ["2021-01"]
    )

    assert_rows_equal(
        summary_df,
        [
            (table, channel, "2021-01", 2, 4, 3, 1)
            for table in ("messages", "root_messages")
        ],
    )
    diff_df = spark.read.parquet(f"{tmp_path}/report/differences/messages")
    expected_diffs = [("hello", 2, 0), (None, 1, 0), ("old", 0, 1)]
    assert_rows_equal(diff_df.select("text", "missing", "surplus"), expected_diffs)
    schema_mismatch_df = spark.read.parquet(f"{tmp_path}/report/odd_files")
    assert_rows_equal(schema_mismatch_df.drop("file"), [("messages", ["text bigint"])])
    assert get_parquet_mtimes(lake.root) == mtimes_before


@pytest.mark.parametrize("failing", [None, "pending/users", "archive/messages"])
def test_erasure_removes_all_account_data_even_after_failed_write(
    spark, tmp_path, monkeypatch, failing
):
    users = [
        ("GONE", False, 1),
        ("GONE", True, 1),
        ("BACK", True, None),
        ("BACK", False, 2),
    ]
    users = [
        dict(zip(("id", "deleted", "updated"), user))
        for user in [*users, (None, True, 1)]
    ]
    text = "<@GONE|x> <@BACK> <@<@GONE>"
    reactions = [reaction("up", "GONE", None, "BACK"), None]
    records = [
        record(user="GONE"),
        record(user="BACK", parent_user_id="GONE", text=text, reactions=reactions),
        *[record(user=None, text=None)] * 2,
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.store(
        make_df(spark, MESSAGE_RECORD_SCHEMA, records),
        make_df(spark, USER_SCHEMA, users),
    )
    original_replace = Dataset.replace

    def truncate_and_fail(dataset, df):
        original_replace(dataset, df.limit(0) if dataset.path.endswith(failing) else df)
        if dataset.path.endswith(failing):
            raise OSError("made-up outage")

    if failing:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
            patch.setattr(Dataset, "replace", truncate_and_fail)
            archive.erase_closed_accounts()
    archive.erase_closed_accounts()

    masked_fields = "<@erased> <@BACK> <@<@erased>", [
        (3, "up", ["erased", None, "BACK"]),
        None,
    ]
    assert_rows_equal(
        archive.read("messages").select("user", "parent_user_id", "text", "reactions"),
        [("BACK", "erased", *masked_fields), *[(None,) * 4] * 2],
    )
    assert_rows_equal(archive.read("users").select("id"), zip(["BACK", "BACK", None]))
    stored_tables = (
        pq.read_table(f"{archive.root}/{file}")
        for file in get_parquet_mtimes(archive.root)
    )
    assert not any("GONE" in str(table.to_pylist()) for table in stored_tables)


def test_erasure_does_not_shuffle_unaffected_messages(spark, without_broadcasts):
    rows = [record(user=f"U{n}", parent_user_id=f"U{n + 1}") for n in range(1000)]
    # Use long, high-entropy text so that compression cannot hide a shuffle.
    payload = concat(*(sha2(concat_ws(":", "user", lit(i)), 512) for i in range(40)))
    records_df = stage(
        make_df(spark, MESSAGE_RECORD_SCHEMA, rows).withColumn("text", payload)
    )
    result_df = erase_messages(records_df, make_df(spark, "id string", [("U7",)]))
    assert measure_usage(spark, lambda: result_df).shuffled_bytes < 100_000
    expected = [
        (f"U{n}", "erased" if n == 6 else f"U{n + 1}") for n in range(1000) if n != 7
    ]
    assert_rows_equal(result_df.select("user", "parent_user_id"), expected)


def _make_archive(spark, base_dir: Path, records: list[dict]) -> Archive:
    """Create a multi-file archive of the given records with the account GONE marked as deleted."""
    archive = Archive(spark, str(base_dir / "archive"))
    users_df = make_df(
        spark,
        USER_SCHEMA,
        [{"id": "GONE", "deleted": True}, {"id": "U1", "deleted": False}],
    )
    archive.store(
        make_df(spark, MESSAGE_RECORD_SCHEMA, records).repartition(3), users_df
    )
    return archive


def test_erasure_scans_messages_only_to_search_and_rewrite(spark, tmp_path):
    records = [record(user=f"U{n}") for n in range(1000)] + [record(user="GONE")]
    archive = _make_archive(spark, tmp_path, records)
    assert collect_task_metrics(
        spark, archive.erase_closed_accounts
    ).input_rows < 2.1 * len(records)
    assert archive.read("messages").count() == 1000


@pytest.mark.parametrize("moves", range(7))
def test_erasure_interrupted_between_moves_loses_no_data(
    spark, tmp_path, monkeypatch, moves
):
    archive = _make_archive(
        spark, tmp_path, [record(text=f"{n} <@GONE>") for n in range(30)]
    )
    original_move = filesystem.move
    remaining_moves = iter(range(moves))

    def failing_move(*args):
        if next(remaining_moves, None) is None:
            raise OSError("made-up outage")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(filesystem, "move", failing_move)
        archive.erase_closed_accounts()
    archive.erase_closed_accounts()

    assert_rows_equal(
        archive.read("messages").select("text"),
        [(f"{n} <@erased>",) for n in range(30)],
    )
    assert_rows_equal(archive.read("users").select("id"), [("U1",)])
    stored_tables = (
        pq.read_table(f"{archive.root}/{file}")
        for file in get_parquet_mtimes(archive.root)
    )
    assert not any("GONE" in str(table.to_pylist()) for table in stored_tables)


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_erasure_preserves_nulls_and_duplicates(
    spark, monkeypatch, broadcast_limit, colliding
):
    if colliding:
        original_xxhash64 = xxhash64
        monkeypatch.setattr(
            F, "xxhash64", lambda *columns: original_xxhash64(*columns) % 1
        )

    def make_retained_records(user_id: str) -> list[dict]:
        reactions = [
            None,
            {"name": "up"},
            reaction("up"),
            reaction(None, user_id, None, user_id, "U2"),
        ]
        return 2 * [
            record(user=None, text=None),
            record(user=None, parent_user_id=user_id, text="", reactions=[]),
            record(parent_user_id="U2", text="<@gone> <@> <@GONE", reactions=reactions),
            record(user="", text=f"<@{user_id}><@U2|GONE><@{user_id}>"),
        ]

    records_df = stage(
        make_df(
            spark,
            MESSAGE_RECORD_SCHEMA,
            [*make_retained_records("GONE"), record(user="LEFT")],
        )
    )
    closed_accounts_df = stage(
        make_df(spark, "id string", zip(["GONE", "GONE", "LEFT", None]))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        expected_df = make_df(
            spark, MESSAGE_RECORD_SCHEMA, make_retained_records("erased")
        )
        assert_rows_equal(erase_messages(records_df, closed_accounts_df), expected_df)
        assert_rows_equal(
            erase_messages(records_df, closed_accounts_df.limit(0)), records_df
        )
        assert erase_messages(records_df.limit(0), closed_accounts_df).isEmpty()
