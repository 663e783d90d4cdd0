"""Tests for the chart tables and the pipeline that builds them. All data is synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    get_parquet_mtimes,
    make_delivery,
    make_df,
    make_lexicon,
    message,
    record,
    write_export,
)
from tests.compare import assert_rows_equal
from threadlake.operators.named_graphs import NamedGraphs, channel_graphs
from threadlake.plans import dashboard, end_to_end
from threadlake.plans.query_cost import query_cost
from threadlake.queries import charts
from threadlake.schemas import DELIVERY_SCHEMA
from threadlake.sinks import catalog
from threadlake.sinks.datasets import Dataset


@pytest.fixture(scope="module")
def graphs(spark) -> NamedGraphs:
    edge_weights = {
        ("A", "B"): 10,
        ("B", "A"): 12,
        ("A", "C"): 9,
        ("X", "A"): 11,
        ("B", "X"): 13,
    }
    interactions = [
        ("replies", *pair)
        for pair, weight in edge_weights.items()
        for _ in range(weight)
    ]
    users = [("A", "ana"), ("B", "bo"), ("B", "bo"), ("C", "cy")]
    return NamedGraphs.of(
        make_df(spark, "network string, source string, target string", interactions),
        make_df(spark, "id string, name string", users),
    )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("first", [("ana", "bo", 10), ("bo", None, 13)]),
        ("sum", [("ana", "bo", 22), ("bo", None, 13)]),
        ("directed", [("ana", "bo", 10), ("bo", "ana", 12), ("bo", None, 13)]),
    ],
)
def test_edge_mode_controls_how_reciprocal_edges_are_merged(graphs, mode, expected):
    assert_rows_equal(
        graphs.edges(mode).select("from_label", "to_label", "value"), expected
    )


def test_write_graph_writes_nodes_edges_and_weights(spark, graphs, tmp_path):
    edges_df = dashboard.write_graph(graphs, str(tmp_path))
    assert_rows_equal(
        edges_df, [(1, 2, "ana", "bo", 10, "10"), (2, 0, "bo", None, 13, "13")]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/nodes"), [(0, None), (1, "ana"), (2, "bo")]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/weights"), [(10, 2), (11, 1), (12, 2), (13, 2)]
    )


def test_builds_nodes_edges_and_weights_per_channel(spark):
    interactions = [("a", "replies", "A", "B")] * 10 + [("b", "replies", "C", "B")] * 11
    tables = channel_graphs(
        make_df(
            spark,
            "channel_name string, network string, source string, target string",
            interactions,
        ),
        make_df(
            spark, "id string, name string", [("A", "ana"), ("B", "bo"), ("C", "cy")]
        ),
    )
    expected_nodes = [("a", 0, "ana"), ("a", 1, "bo"), ("b", 0, "bo"), ("b", 1, "cy")]
    assert_rows_equal(tables["nodes"].drop("network"), expected_nodes)
    assert_rows_equal(
        tables["edges"].select("channel_name", "from_id", "value"),
        [("a", 0, 10), ("b", 1, 11)],
    )
    assert_rows_equal(tables["weights"].drop("network"), [("a", 10, 1), ("b", 11, 1)])


def test_pipeline_writes_no_charts_on_concurrent_input_change_and_resumes_on_rerun(
    spark, lake, database, monkeypatch
):
    message_files_df = make_df(
        spark,
        DELIVERY_SCHEMA,
        [make_delivery(1, "a/2021-01-01.json", [message(text="spark")])],
    )
    users = [{"id": "U1", "tz": "Z", "tz_label": "z"}]
    user_files_df = make_df(
        spark, DELIVERY_SCHEMA, [make_delivery(1, "users.json", users)]
    )

    def run():
        return end_to_end.run_pipeline(
            message_files_df,
            user_files_df,
            make_lexicon(spark),
            lake,
            database,
            "first",
        )

    original_most_common = dashboard.timezones.most_common

    def most_common_with_concurrent_write(users):
        lake.clean("users_identity").append(lake.read("users"))
        return original_most_common(users)

    with monkeypatch.context() as patch, pytest.raises(dashboard.InputChangedError):
        patch.setattr(
            dashboard.timezones, "most_common", most_common_with_concurrent_write
        )
        run()
    assert not Path(f"{lake.root}/charts").exists()

    mtimes_before = get_parquet_mtimes(lake.root)
    assert_rows_equal(
        run(),
        [
            ("message_counts", "messages_daily", "2021-01-01", 1.0),
            ("message_counts", "messages_monthly_mean", "2021-01", 1.0),
            ("time_zones", "Z", "z", 1.0),
            ("word_cloud", "spark", None, 1.0),
        ],
    )
    assert mtimes_before.items() <= get_parquet_mtimes(lake.root).items()
    assert {path.name for path in Path(f"{lake.root}/charts").iterdir()} == set(
        dashboard.CHARTS
    )


def test_estimated_bytes_approximate_processed_bytes(spark, sample_export):
    costs = charts.query_bytes_estimate(spark, sample_export).collect()
    assert costs
    for cost in costs:
        assert cost.estimated_bytes == pytest.approx(cost.processed_bytes, rel=0.25)


def test_query_cost_reflects_file_skew_extra_columns_repeated_scans_and_partition_pruning(
    spark, tmp_path, database
):
    digests_expr = "concat_ws('', transform(sequence(0, 9 * (id % 2)), n -> md5(concat(id, '-', n))))"
    source_df = spark.range(64_000).selectExpr(
        "string(id % 16) AS part", f"{digests_expr} AS text", "md5(string(id)) AS other"
    )
    dataset = Dataset(spark, str(tmp_path / "rows"), source_df.schema, ("part",))
    dataset.replace(source_df)
    catalog.create_database(spark, database, str(tmp_path / "warehouse"))
    catalog.create_or_update_table(f"{database}.rows", dataset)
    table_df = spark.table(f"{database}.rows")

    def measure_processed_bytes(query_df) -> int:
        cost = query_cost("trial", query_df)
        assert cost["estimated_bytes"] == pytest.approx(
            cost["processed_bytes"], rel=0.1
        )
        return cost["processed_bytes"]

    texts_df = table_df.select("text")
    single_scan_bytes = measure_processed_bytes(texts_df)
    assert measure_processed_bytes(table_df) > 1.1 * single_scan_bytes
    assert measure_processed_bytes(texts_df.union(texts_df)) == pytest.approx(
        2 * single_scan_bytes, rel=0.01
    )
    assert (
        measure_processed_bytes(texts_df.filter("part = '0'")) < single_scan_bytes / 50
    )


def test_dashboard_avoids_scanning_one_file_per_small_channel(spark, tmp_path):
    rows = [record(channel_name=f"c{index}") for index in range(200)]
    costs_df = charts.query_bytes_estimate(
        spark, write_export(tmp_path, {"chat_messages": rows})
    )
    cost = costs_df.filter("query = 'word_counts'").first()
    assert 0 < cost.estimated_bytes < 20_000 and 0 < cost.processed_bytes < 20_000
