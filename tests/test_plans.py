"""Test the scans and shuffles in query plans, which determine whether the queries scale."""

from __future__ import annotations

import re
from contextlib import ExitStack, redirect_stdout
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, length, lit, sha2

from tests.metrics import measure_usage
from threadlake.operators import emojis, messages, profiling, quality, timezones
from threadlake.operators.lexicon import Lexicon
from threadlake.queries import activity, audits
from threadlake.queries.index import discover_queries
from threadlake.runtime import scratch
from threadlake.runtime.session import run_concurrently, settings
from threadlake.runtime.sizing import fits_broadcast
from threadlake.sources.day_files import (
    day_files,
    get_latest_delivery_keys,
    filter_deliveries_by_key,
    read_records,
)
from threadlake.sources.export import Export


@pytest.fixture
def export(spark, sample_export) -> Export:
    return Export(spark, sample_export)


def _get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _get_scanned_columns(df: DataFrame) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", _get_query_plan(df)))
        )
    )


@pytest.mark.parametrize("name", messages.DATASET_BUILDERS)
def test_dataset_builders_use_no_shuffle_or_python_udf(export, name):
    plan = _get_query_plan(messages.DATASET_BUILDERS[name](export.records))
    assert "Exchange" not in plan and "Python" not in plan
    assert re.search(r"PushedFilters: .*subtype", plan)


def test_term_extraction_does_not_shuffle(export):
    lexicon = Lexicon(export.table("stop_words"), export.table("word_lemmas"))
    assert "Exchange" not in _get_query_plan(
        lexicon.with_terms(messages.root_messages(export.records))
    )


def test_reports_prune_unused_columns(spark, export):
    top_emojis_df = emojis.get_top_emojis(messages.reactions(export.records))
    assert _get_scanned_columns(top_emojis_df) <= {
        "subtype",
        "reactions",
        "name",
        "users",
        "count",
    }
    assert _get_scanned_columns(timezones.most_common(export.users)) == {
        "id",
        "tz",
        "tz_label",
    }
    assert _get_scanned_columns(audits.channel_file_span(spark, export.folder)) == {
        "path"
    }
    assert "text" not in _get_scanned_columns(
        profiling.count_records_by_destination(export.records)
    )


def test_each_file_is_validated_once_and_parsed_once(export):
    plan = _get_query_plan(read_records(export.message_files))
    assert plan.count("from_json(ArrayType(ArrayType(") == 1
    assert plan.count("from_json(ArrayType(StructType(") == 1


def test_file_contents_are_not_shuffled_when_few_deliveries_are_superseded(
    spark, export
):
    files_df = day_files(export.message_files)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert not fits_broadcast(get_latest_delivery_keys(files_df))
        assert "hashpartitioning" not in _get_query_plan(
            filter_deliveries_by_key(files_df, get_latest_delivery_keys(files_df))
        )


def test_top_n_limit_is_applied_before_shuffle(spark, export):
    assert "TakeOrderedAndProject" in _get_query_plan(
        timezones.most_common(export.users)
    )
    assert "10, Partial" in _get_query_plan(
        activity.top_emojis_by_month(spark, export.folder)
    )


def test_users_are_broadcast_only_below_threshold(export, request):
    assert "BroadcastHashJoin" in _get_query_plan(
        timezones.count_by_local_hour(export.records, export.users)
    )
    request.getfixturevalue("without_broadcasts")
    assert "Broadcast" not in _get_query_plan(
        timezones.count_by_local_hour(export.records, export.users)
    )


@pytest.mark.parametrize(
    "name",
    [
        "reaction_edges_named",
        "reply_network_graph",
        "timezone_reaction_affinity",
        "timezone_reaction_correlation",
        "local_hour_activity",
        "dashboard_refresh",
    ],
)
def test_messages_are_scanned_once_with_broadcast_disabled(
    spark, export, without_broadcasts, monkeypatch, name
):
    records_df = export.records
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        Export, "records", records_df.mapInArrow(count_rows, records_df.schema)
    )
    discover_queries()[name](spark, export.folder).collect()
    assert rows_read.value == records_df.count()


def test_quality_audit_does_not_shuffle_text_of_valid_messages(
    spark, export, without_broadcasts
):
    # Use long, high-entropy text so that compression cannot mask the shuffle size.
    random_text = concat(
        *(sha2(concat_ws(":", "ts", lit(salt)), 512) for salt in range(20))
    )
    records_df = scratch.stage(export.records.withColumn("text", random_text))
    usage = measure_usage(
        spark, lambda: quality.offending_messages(records_df, export.users)
    )
    assert usage.shuffled_bytes < 0.3 * records_df.agg(F.sum(length("text"))).first()[0]


def test_slice_filter_is_pushed_down_as_path_prefix(export):
    plan = _get_query_plan(day_files(export.message_files, ["general"], ["2021-01"]))
    assert re.search(
        r"PushedFilters: .*StringStartsWith\(path,general/2021-01-\)", plan
    )


def test_overlapping_settings_are_restored_after_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first, second = (settings(spark, {key: "7"}) for _ in range(2))
    with ExitStack() as stack:
        stack.enter_context(first)
        with second:
            stack.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == "0"


def test_scratch_scope_deletes_only_files_staged_within_it(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: scratch.stage(outer_df).inputFiles()]
        )
    assert scoped_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )
    assert outer_df.count() == 3


def test_intermediate_results_are_staged_under_scratch_root(spark):
    staged_files = scratch.stage(spark.range(3)).inputFiles()
    scratch_root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert staged_files and all(scratch_root in file for file in staged_files)
    assert (spark.conf.get(scratch.CHECKPOINT_DIR, None) or "").removeprefix(
        "file:"
    ) in scratch_root


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=fake_context, conf={}))
