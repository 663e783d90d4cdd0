"""Tests that approximate queries stay within their error bounds, including on edge-case rows."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from re import fullmatch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.builders import make_lexicon
from tests.compare import to_sorted_rows
from threadlake.operators.sketches import find_frequent_terms
from threadlake.queries import activity, topics


@pytest.fixture(scope="module")
def messages(odd_export) -> list[dict]:
    records = pq.read_table(f"{odd_export}/chat_messages.parquet").to_pylist()
    return [
        row
        for row in records
        if row["subtype"] not in ("thread_broadcast", "channel_join")
    ]


def test_approx_active_users_within_tolerance_at_every_grouping_level(
    spark, odd_export, messages
):
    exact_users = defaultdict(set)
    for row in messages:
        reaction_users = [
            entry["users"] or [] for entry in row["reactions"] or [] if entry
        ]
        channel = row["channel_name"]
        month = f"{row['file_date']:%Y-%m}"
        for user in {row["user"]}.union(*reaction_users) - {None}:
            exact_users["channel_month", channel, month].add(user)
            exact_users["channel", channel, None].add(user)
            exact_users["month", None, month].add(user)
            exact_users["all", None, None].add(user)
    result_df = activity.approx_active_users(spark, odd_export)
    estimates = {row[:3]: row[3] for row in to_sorted_rows(result_df)}
    assert estimates == pytest.approx(
        {key: len(users) for key, users in exact_users.items()}, 0.05, 2
    )


def test_reply_delay_quantiles_are_observed_values_within_rank_error(
    spark, odd_export, messages
):
    delays = defaultdict(list)
    for row in messages:
        timestamps = [row["ts"] or "", row["thread_ts"] or ""]
        is_valid = all(
            fullmatch(r"[0-9]{1,10}(\.[0-9]{1,6})?", ts) for ts in timestamps
        )
        if (
            is_valid
            and row["parent_user_id"] is not None
            and Decimal(timestamps[0]) >= Decimal(timestamps[1])
        ):
            delays[row["channel_name"]].append(
                int((Decimal(timestamps[0]) - Decimal(timestamps[1])) * 10**6)
            )

    quantiles = to_sorted_rows(activity.approx_reply_delay_quantiles(spark, odd_export))
    assert len(quantiles) == 3 * len(delays)
    for channel, percentile, reply_count, delay in quantiles:
        sorted_delays = sorted(delays[channel])
        tolerance = 0.01 * reply_count + 1
        min_rank = bisect_left(sorted_delays, delay) + 1
        max_rank = bisect_right(sorted_delays, delay)
        assert reply_count == len(sorted_delays) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= reply_count * percentile / 100
            <= max_rank + tolerance
        )


def _assert_heavy_hitters(
    reported, exact_counts: Counter, min_share: float, max_error: float
) -> None:
    total = exact_counts.total()
    assert {term for term, n in exact_counts.items() if n >= min_share * total} <= {
        r[0] for r in reported
    }
    for term, occurrences, reported_total in reported:
        assert (
            reported_total == total
            and exact_counts[term] >= (min_share - max_error) * total
        )
        assert abs(occurrences - exact_counts[term]) <= max_error * total


def test_approx_frequent_terms_within_error_bounds(spark, odd_export):
    root_messages = to_sorted_rows(topics.message_terms(spark, odd_export))
    exact_counts = Counter(term for *_, terms in root_messages for term in terms)
    _assert_heavy_hitters(
        to_sorted_rows(topics.approx_frequent_terms(spark, odd_export)),
        exact_counts,
        0.001,
        0.0002,
    )


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    text_col = expr("concat('rare', id, ' term', floor(100 / (id % 100 + 1)))").alias(
        "text"
    )
    texts_df = spark.range(30_000, numPartitions=4).select(text_col)
    exact_counts = Counter(
        word for (line,) in to_sorted_rows(texts_df) for word in line.split()
    )
    _assert_heavy_hitters(
        to_sorted_rows(find_frequent_terms(texts_df, make_lexicon(spark), 0.04, 0.02)),
        exact_counts,
        0.04,
        0.02,
    )
