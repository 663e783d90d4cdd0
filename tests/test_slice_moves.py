"""Tests for the overhead of moving reloaded partitions into place. All files are synthetic."""

from __future__ import annotations

from tests.builders import (
    make_delivery,
    make_df,
    message,
    write_export,
    is_written_by_arrow,
)
from tests.compare import assert_rows_equal
from threadlake.plans.load_messages import load_changes
from threadlake.runtime import filesystem
from threadlake.schemas import DELIVERY_SCHEMA
from threadlake.streaming.ingest import FileIngestJob
from threadlake.streaming.replay import replay


def test_reload_avoids_per_partition_jvm_calls(spark, lake, monkeypatch):
    def make_deliveries(day: int, text: str):
        indexed_paths = enumerate((f"c{n}/2021-01-01.json" for n in range(5)), 10 * day)
        return make_df(
            spark,
            DELIVERY_SCHEMA,
            [
                make_delivery(*id_and_path, [message(text=text)], day)
                for id_and_path in indexed_paths
            ],
        )

    load_changes(make_deliveries(1, "old"), lake)
    original_resolve = filesystem.resolve
    resolved_paths = []

    def spy_resolve(session, path):
        resolved_paths.append(path)
        return original_resolve(session, path)

    monkeypatch.setattr(filesystem, "resolve", spy_resolve)
    load_changes(make_deliveries(2, "new"), lake)
    assert not [path for path in resolved_paths if "channel_name=" in path]
    assert_rows_equal(lake.read("messages").select("text"), [("new",)] * 5)


def test_stream_rebuilds_partitions_without_per_file_subprocesses(
    spark, lake, tmp_path
):
    deliveries = [
        make_delivery(day, f"a/2021-01-0{day}.json", [message()]) for day in (1, 2)
    ]
    export_dir = write_export(tmp_path / "export", {"message_files": deliveries})
    messages_df = replay(
        FileIngestJob(spark, lake.root),
        f"{export_dir}/message_files.parquet",
        batches=2,
    )
    assert messages_df.count() == 2 and is_written_by_arrow(f"{lake.root}/clean")
