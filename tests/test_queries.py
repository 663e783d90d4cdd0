"""Test every built-in query against hand-computed results and its reference SQL."""

from __future__ import annotations

import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.tiny_export import EXPECTED_RESULTS
from threadlake.queries import datasets
from threadlake.queries.index import discover_queries

QUERIES = discover_queries()

# Queries that switch join strategy when their lookup table is too large to broadcast.
LOOKUP_QUERIES = (
    "channel_distinctive_terms",
    "closed_accounts_erasure",
    "dashboard_refresh",
    "local_hour_activity",
    "message_file_validation",
    "message_quality_audit",
    "read_message_files",
    "reply_edges_named",
    "reply_network_graph",
    "requested_slices_load",
    "stream_file_ingest",
    "stream_message_dedup",
    "stream_reply_root_match",
    "timezone_reaction_correlation",
    "user_triangles",
    "word_cloud_phrases",
    "word_collocations",
)


class QueryCase(NamedTuple):
    query: str
    export: str
    may_broadcast: bool = True


def _get_reference_sql(query_name: str) -> str | None:
    sql_module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), query_name.upper(), None)


def _parametrize_cases(query_names, export_fixture: str, **kwargs):
    cases = [
        pytest.param(QueryCase(name, export_fixture, **kwargs), id=name)
        for name in query_names
    ]
    return pytest.mark.parametrize("case", cases)


REFERENCE_SQL = {
    name: statement for name in QUERIES if (statement := _get_reference_sql(name))
}


@pytest.fixture(scope="module")
def runs(spark, request) -> Iterator[dict[QueryCase, Future]]:
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_case(case: QueryCase, export_dir: str) -> pa.Table:
        session = spark.newSession()
        if not case.may_broadcast:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return QUERIES[case.query](session, export_dir).toArrow()

    tests = [test for test in request.session.items if "runs" in test.fixturenames]
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_case, case, request.getfixturevalue(case.export))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def _assert_matches_reference_sql(
    query_name: str, result: pa.Table, export_dir: str
) -> None:
    expected = run_sql(REFERENCE_SQL[query_name], export_dir)
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)


@_parametrize_cases(REFERENCE_SQL, "odd_export")
def test_matches_reference_sql_on_edge_cases(runs, odd_export, case):
    _assert_matches_reference_sql(case.query, runs[case].result(), odd_export)


@_parametrize_cases(LOOKUP_QUERIES, "odd_export", may_broadcast=False)
def test_matches_reference_sql_with_broadcast_disabled(runs, odd_export, case):
    _assert_matches_reference_sql(case.query, runs[case].result(), odd_export)


@_parametrize_cases(QUERIES, "tiny_export")
def test_matches_hand_computed_results(runs, case):
    expected = EXPECTED_RESULTS[case.query]
    with duckdb.connect() as connection:
        connection.register("result", runs[case].result())
        actual = connection.sql(
            f"SELECT {expected.columns} FROM result {expected.clauses}"
        )
        expected_rows = [
            row if isinstance(row, tuple) else (row,) for row in expected.rows
        ]
        assert_rows_equal(actual.to_arrow_table(), expected_rows)


@_parametrize_cases(QUERIES, "empty_export")
def test_handles_empty_export(runs, empty_export, case):
    result = runs[case].result()
    if case.query in REFERENCE_SQL:
        _assert_matches_reference_sql(case.query, result, empty_export)
    elif case.query == "query_bytes_estimate":
        # Only the footer of the empty users file is read.
        assert set(result["estimated_bytes"].to_pylist()) == {0}
        assert max(result["processed_bytes"].to_pylist()) < 2_000
    else:
        assert result.num_rows == 0


def test_preview_returns_fixed_size_subset_of_root_messages(spark, sample_export):
    preview_df = datasets.root_messages_preview(spark, sample_export)
    assert len(to_sorted_rows(preview_df)) == datasets.PREVIEW_ROWS
    assert preview_df.exceptAll(datasets.root_messages(spark, sample_export)).isEmpty()
