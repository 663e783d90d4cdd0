"""Tests for upserting exports and for the underlying versioned tables. All rows are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import concat, concat_ws, lit, sha2, spark_partition_id

from tests.builders import (
    epoch_ts,
    get_parquet_mtimes,
    day,
    make_delivery,
    make_df,
    reaction,
    record,
)
from tests.compare import assert_rows_equal
from tests.metrics import measure_usage
from threadlake.plans import upserts
from threadlake.runtime import filesystem
from threadlake.runtime.metering import collect_task_metrics
from threadlake.runtime.scratch import stage
from threadlake.runtime.session import settings
from threadlake.schemas import (
    DELIVERY_SCHEMA,
    INT,
    MESSAGE_RECORD_SCHEMA,
    USER_SCHEMA,
    build_schema,
)
from threadlake.sinks.versioned import TOMBSTONE_COLUMN, VersionedTable

INITIAL_RECORDS = [
    record(text="first"),
    record(ts=epoch_ts(1), text="alone"),
    record(ts="soon"),
]
UPDATE_RECORDS = [
    record(text="edited", exported_at=day(5)),
    record(text="also edited", exported_at=day(5), reactions=[reaction("up", "U2")]),
    record(ts=epoch_ts(2), text="new"),
    record(ts="soon"),
]


@pytest.mark.parametrize(
    "exports", [(INITIAL_RECORDS, UPDATE_RECORDS), (UPDATE_RECORDS, INITIAL_RECORDS)]
)
def test_merge_keeps_latest_message_version_and_is_idempotent(spark, lake, exports):
    for rows in exports:
        upserts.merge_messages(make_df(spark, MESSAGE_RECORD_SCHEMA, rows), lake)
    mtimes_before = get_parquet_mtimes(lake.root)
    upserts.merge_messages(
        make_df(spark, MESSAGE_RECORD_SCHEMA, INITIAL_RECORDS + UPDATE_RECORDS), lake
    )

    assert get_parquet_mtimes(lake.root) == mtimes_before
    assert_rows_equal(
        upserts.latest_messages_table(lake).read().select("ts", "text"),
        [(epoch_ts(0), "also edited"), (epoch_ts(1), "alone"), (epoch_ts(2), "new")],
    )
    assert_rows_equal(upserts.untimed_messages(lake).read().select("ts"), [("soon",)])


def test_failed_merge_preserves_previous_table_version(spark, lake, monkeypatch):
    def failing_touch(*_):
        raise OSError("made-up outage")

    upserts.merge_messages(make_df(spark, MESSAGE_RECORD_SCHEMA, INITIAL_RECORDS), lake)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "touch", failing_touch)
        upserts.merge_messages(
            make_df(spark, MESSAGE_RECORD_SCHEMA, UPDATE_RECORDS), lake
        )
    assert_rows_equal(
        upserts.latest_messages_table(lake).read().select("text"),
        [("first",), ("alone",)],
    )

    upserts.merge_messages(make_df(spark, MESSAGE_RECORD_SCHEMA, UPDATE_RECORDS), lake)
    assert upserts.latest_messages_table(lake).read().count() == 3


def test_merge_scans_input_once(spark, lake):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for rows in (INITIAL_RECORDS, UPDATE_RECORDS):
        records_df = make_df(spark, MESSAGE_RECORD_SCHEMA, rows)
        upserts.merge_messages(
            records_df.mapInArrow(count_rows, MESSAGE_RECORD_SCHEMA), lake
        )
    assert rows_read.value == len(INITIAL_RECORDS + UPDATE_RECORDS)


def test_initial_load_is_balanced_across_tasks(spark, lake, tmp_path):
    rng = random.Random(0)
    path = str(tmp_path / "export.parquet")
    rows = [
        record(ts=epoch_ts(second), text=rng.randbytes(500).hex())
        for second in range(1600)
    ]
    pq.write_table(
        make_df(spark, MESSAGE_RECORD_SCHEMA, rows).toArrow(), path, row_group_size=100
    )
    # Tag each message with the partition ID of the task that read it.
    records_df = spark.read.parquet(path).withColumn(
        "reply_count", spark_partition_id()
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        upserts.merge_messages(records_df, lake)
    partition_counts_df = (
        upserts.latest_messages_table(lake).read().groupBy("reply_count").count()
    )
    # Row groups are never split, so each count can be off by one row group.
    assert [row["count"] for row in partition_counts_df.collect()] == pytest.approx(
        [400] * 4, abs=100
    )


def test_new_month_is_merged_and_read_without_join(spark, lake, without_broadcasts):
    # Use long, high-entropy text so that compression cannot hide a shuffle.
    payload = concat(*(sha2(concat_ws(":", "ts", lit(i)), 512) for i in range(20)))

    def measure_merge_shuffle(start_day: int) -> int:
        rows = [
            record(ts=epoch_ts(start_day * 86_400 + second)) for second in range(200)
        ]
        records_df = stage(
            make_df(spark, MESSAGE_RECORD_SCHEMA, rows).withColumn("text", payload)
        )
        return collect_task_metrics(
            spark, lambda: upserts.merge_messages(records_df, lake)
        ).shuffled_bytes

    first_shuffle_bytes = measure_merge_shuffle(0)
    second_shuffle_bytes = measure_merge_shuffle(60)
    assert second_shuffle_bytes < 1.1 * first_shuffle_bytes
    table = upserts.latest_messages_table(lake)
    assert measure_usage(spark, table.read).shuffled_bytes == 0
    assert table.read().count() == 400


def test_merge_preserves_nulls_deduplicates_and_skips_empty_exports(spark, lake):
    sparse_record = record(text=None, user=None, exported_at=None)
    invalid_ts_records = [
        record(ts=None, text=None),
        record(ts=None, text=None, reactions=[]),
        record(ts="", reactions=[None, reaction("up", None)]),
        record(ts="", type=None),
    ]
    null_channel_record = record(channel_name=None)
    later_record = record(ts=epoch_ts(100 * 86_400), text=None)
    first_export = [sparse_record, null_channel_record, *invalid_ts_records[:3]] * 2
    second_export = [
        sparse_record | {"text": ""},
        null_channel_record,
        later_record,
        *invalid_ts_records[1:],
    ] * 2
    for rows in (
        first_export,
        [],
        second_export,
        [record(ts=None, subtype="channel_join"), later_record],
    ):
        upserts.merge_messages(make_df(spark, MESSAGE_RECORD_SCHEMA, rows), lake)

    table = upserts.latest_messages_table(lake)
    # A null channel never matches an existing row, so every merge containing it inserts it again.
    expected = [("general", epoch_ts(0), ""), ("general", later_record["ts"], None)]
    expected += [(None, epoch_ts(0), "hello")] * 2
    assert_rows_equal(table.read().select("channel_name", "ts", "text"), expected)
    assert len(filesystem.names(spark, table.path)) == table.next_version() == 2
    quarantined_df = upserts.untimed_messages(lake).read().drop("digest")
    assert_rows_equal(
        quarantined_df, make_df(spark, MESSAGE_RECORD_SCHEMA, invalid_ts_records)
    )


def test_merge_users_upserts_unless_incoming_record_is_older(spark, lake):
    def make_users(name: str, **updated_by_id: int | None) -> list[dict]:
        return [
            {"id": user_id, "name": name, "updated": updated}
            for user_id, updated in updated_by_id.items()
        ]

    stored_users = make_users(
        "stored", stale=5, equal=5, newer=5, undated=None, absent=5
    )
    incoming_users = make_users(
        "incoming", stale=None, equal=5, newer=6, undated=None, new=1, id=9
    )
    pages_df = make_df(
        spark, DELIVERY_SCHEMA, [make_delivery(1, "users.json", incoming_users)]
    )
    upserts.seed_users_table(make_df(spark, USER_SCHEMA, stored_users), lake)
    upserts.merge_users(pages_df, lake)
    table = upserts.latest_users_table(lake)
    mtimes_before = get_parquet_mtimes(table.path)
    upserts.merge_users(pages_df, lake)

    expected = [(user_id, "stored") for user_id in ("stale", "absent")]
    expected += [
        (user_id, "incoming") for user_id in ("equal", "newer", "undated", "new")
    ]
    assert_rows_equal(table.read().select("id", "origin"), expected)
    assert_rows_equal(lake.read("users_identity").select("id", "name"), expected)
    assert get_parquet_mtimes(table.path) == mtimes_before


def test_versioned_table_matches_dict_model_across_commits_and_compactions(
    spark, tmp_path
):
    schema = build_schema(key=INT, value=INT)
    table = VersionedTable(
        spark, str(tmp_path), schema, ("key",), "key div 4", fold_every=2
    )
    rng, snapshots = random.Random(3), [{}]
    for version in range(7):
        changes = [
            (key, version, rng.random() < 0.3) for key in rng.sample(range(12), 6)
        ]
        changes_df = make_df(
            spark, f"key int, value int, {TOMBSTONE_COLUMN} boolean", changes
        )
        table.commit(version, changes_df)
        table.commit(version, changes_df.withColumn("value", lit(-1)))
        state = snapshots[-1] | {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        snapshots.append(
            {key: value for key, value in state.items() if value is not None}
        )
        assert_rows_equal(table.read(), snapshots[-1].items())

    assert_rows_equal(table.read(before=3), snapshots[3].items())
    keys_df = make_df(spark, "key int", zip([2, 2, 3, 5, 7, 99]))
    assert_rows_equal(
        table.matching(keys_df),
        [row for row in snapshots[-1].items() if row[0] in (2, 3, 5, 7)],
    )
    active_dirs = {
        file.rpartition("/")[0].rpartition("/")[2] for file in table.read().inputFiles()
    }
    superseded_dirs = {path.rpartition("/")[2] for path in table.superseded_folders()}
    assert (
        len(active_dirs) == 3 and superseded_dirs and not active_dirs & superseded_dirs
    )


def test_single_version_bucket_filters_tombstones_and_keeps_null_keys(spark, tmp_path):
    schema = build_schema(key=INT, value=INT)
    table = VersionedTable(spark, str(tmp_path), schema, ("key",), "key div 4")
    versions = [
        [(-4, 0, False), (0, 0, False), (1, 0, False), (None, 0, False)],
        [(1, 1, False), (4, 1, False), (5, 1, True)],
        [],
    ]
    for version, changes in enumerate(versions):
        table.commit(
            version,
            make_df(spark, f"key int, value int, {TOMBSTONE_COLUMN} boolean", changes),
        )

    assert_rows_equal(table.read(), [(-4, 0), (0, 0), (1, 1), (4, 1), (None, 0)])
    keys_df = make_df(spark, "key int", zip([-4, 1, 4, None]))
    assert_rows_equal(keys_df.filter(table.may_hold()), keys_df)
    assert_rows_equal(table.read(buckets=range(2)), [(0, 0), (1, 1), (4, 1)])
