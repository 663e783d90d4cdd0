"""Tests for landing and loading day files in micro-batches.

All files are synthetic, and one is deliberately malformed.
"""

from __future__ import annotations

import pytest

from tests.builders import (
    get_parquet_mtimes,
    make_delivery,
    make_df,
    message,
    write_export,
    is_written_by_arrow,
)
from tests.compare import assert_rows_equal
from threadlake.plans import raw_zone
from threadlake.queries.streams import stream_file_ingest
from threadlake.runtime import filesystem
from threadlake.runtime.sizing import get_shuffle_partitions
from threadlake.schemas import DELIVERY_SCHEMA
from threadlake.sinks.slices import IncompleteCommitError
from threadlake.sources.day_files import day_files
from threadlake.streaming.ingest import FileIngestJob

PATHS = [
    "a/2021-01-01.json",
    "a/2021-01-02.json",
    "007/2021-01-01.json",
    "b/2021-02-01.json",
]
INITIAL_DELIVERIES = [
    make_delivery(file_id, path, [message(text=path)])
    for file_id, path in enumerate(PATHS)
]
EDITED_DELIVERY = make_delivery(7, PATHS[0], [message(text="edited")], on_day=2)


def _make_day_files_df(spark, *deliveries: dict):
    return day_files(make_df(spark, DELIVERY_SCHEMA, deliveries))


def test_replay_avoids_per_channel_files_and_preserves_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    original_store = FileIngestJob.store
    store_calls = []

    def store_spy(job, batch, version):
        store_calls.append((job.target, get_shuffle_partitions(batch.sparkSession)))
        original_store(job, batch, version)

    monkeypatch.setattr(FileIngestJob, "store", store_spy)
    channels = [f"{index:03d}" for index in range(90)]
    deliveries = [
        make_delivery(int(channel), f"{channel}/2021-01-01.json", [message()])
        for channel in channels
    ]
    messages_df = stream_file_ingest(
        spark, write_export(tmp_path, {"message_files": deliveries})
    )

    assert_rows_equal(messages_df.select("channel_name"), zip(channels))
    assert (
        0
        < len(get_parquet_mtimes(filesystem.to_local_path(store_calls[0][0])))
        < len(channels)
    )
    assert [num_partitions for _, num_partitions in store_calls] == [
        get_shuffle_partitions(spark)
    ] * 3


def test_batch_idempotently_replaces_only_its_paths_in_packed_lake(spark, lake):
    job = FileIngestJob(spark, lake.packed().root)
    job.store(_make_day_files_df(spark, *INITIAL_DELIVERIES), 0)
    stale_delivery = make_delivery(8, PATHS[1], [], on_day=0)
    malformed_delivery = make_delivery(9, PATHS[3], "[{", on_day=2)
    for _ in range(2):
        job.store(
            _make_day_files_df(
                spark, EDITED_DELIVERY, stale_delivery, malformed_delivery
            ),
            1,
        )

    assert_rows_equal(job.result().select("text"), zip(["edited", *PATHS[1:3]]))
    assert_rows_equal(
        raw_zone.build_manifest(lake).select("file_id"), zip([7, 1, 2, 9])
    )
    assert_rows_equal(lake.damaged_files.read().select("file_id"), [(9,)])
    assert not [
        file for file in get_parquet_mtimes(lake.root) if "channel_name=" in file
    ]


def test_incremental_landing_uses_arrow_writer_and_leaves_other_slices_untouched(
    spark, lake
):
    raw_zone.land_files(_make_day_files_df(spark, *INITIAL_DELIVERIES), lake)
    mtimes_before = get_parquet_mtimes(lake.packed().raw_messages.path)
    raw_zone.land_files(_make_day_files_df(spark, EDITED_DELIVERY), lake)

    # Writing with Arrow avoids spawning a process for each file.
    assert is_written_by_arrow(lake.raw_messages.path)
    assert (
        len(mtimes_before.items() & get_parquet_mtimes(lake.raw_messages.path).items())
        == 2
    )
    assert_rows_equal(
        raw_zone.build_manifest(lake).select("file_id"), zip([7, 1, 2, 3])
    )


def test_interrupted_landing_recovers_without_data_loss(spark, lake, monkeypatch):
    raw_zone.land_files(_make_day_files_df(spark, *INITIAL_DELIVERIES), lake)
    original_move = filesystem.move

    def fail_move_into_raw_zone(session, source, target):
        if lake.raw_messages.path in target:
            raise OSError("made-up outage")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(filesystem, "move", fail_move_into_raw_zone)
        raw_zone.land_files(_make_day_files_df(spark, EDITED_DELIVERY), lake)
    with pytest.raises(IncompleteCommitError):
        raw_zone.build_manifest(lake)
    raw_zone.land_files(_make_day_files_df(spark, EDITED_DELIVERY), lake)
    assert_rows_equal(
        raw_zone.build_manifest(lake).select("file_id"), zip([7, 1, 2, 3])
    )
