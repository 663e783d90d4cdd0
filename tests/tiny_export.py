"""A synthetic export with four users, and the hand-computed expected result of each query.

C replies to A ten times and reacts to A and to B. B reacts to A ten times, and D reacts to B.
"""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

from tests.builders import epoch_ts, day, make_delivery, message, reaction, record

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
NEXT_MONTH_OFFSET_SECONDS = 31 * 86_400
LUNCH_TEXT = "the lunch lunch lunch lunch lunch spark"


def tables() -> dict[str, list]:
    """Return the input rows of each export table, keyed by table name."""
    root_message = record(
        client_msg_id="m1",
        user="A",
        text="Sparks fly <@B> <http://x.test?a&amp;b|x>",
        thread_ts=epoch_ts(0),
        reply_count=2,
        reactions=[reaction("up", *"B" * 10, count=12), reaction("eyes", "C")],
    )
    reply_fields = {"parent_user_id": "A", "thread_ts": epoch_ts(0), "ts": epoch_ts(60)}
    reply = record(client_msg_id="m2", user="C", text="thanks", **reply_fields)
    random_channel_fields = {
        "channel_name": "random",
        "file_date": FEBRUARY,
        "exported_at": day(70),
    }
    lunch_message = record(
        user="B",
        ts=epoch_ts(NEXT_MONTH_OFFSET_SECONDS),
        text=LUNCH_TEXT,
        reactions=[reaction("up", *"CD")],
        **random_channel_fields,
    )
    join_event = record(
        user="D",
        ts=epoch_ts(NEXT_MONTH_OFFSET_SECONDS + 5),
        text="joined",
        subtype="channel_join",
        **random_channel_fields,
    )
    user_rows = [("A", "ana", "Z0", 0), ("B", "bo", "Z0", 0), ("C", "cy", "Z2", 7200)]
    users = [
        dict(zip(("id", "name", "tz", "tz_offset"), row), tz_label="z")
        for row in user_rows
    ]
    file_message = message(user="A", text="spark", reactions=[reaction("up", "B")])
    return {
        "chat_messages": [root_message, *[reply] * 10, lunch_message, join_event],
        "chat_users": [*users, {"id": "D", "name": "", "deleted": True}],
        "message_files": [
            make_delivery(
                1,
                "general/2021-01-01.json",
                [file_message, message(text="ok", **reply_fields)],
            ),
            make_delivery(
                2, "general/2021-01-04.json", [message(text="late")], on_day=300
            ),
            make_delivery(3, "random/2021-02-01.json", "[{"),
        ],
        "user_files": [
            (1, "users.json", '[{"id": "A", "name": "anna", "updated": 2}]')
        ],
        "load_requests": [
            (1, "general", "2021-01-15"),
            (2, "general", "2021-03-01"),
            (3, None),
        ],
        "stop_words": [("the", "language")],
        "word_lemmas": [("sparks", "spark")],
    }


class ExpectedResult(NamedTuple):
    """The `rows` expected when selecting `columns` from a result, with optional SQL `clauses`."""

    columns: str
    rows: list
    clauses: str = ""


def _compute_expected_pagerank() -> list[tuple[str, float]]:
    """Compute the normalized PageRank scores in closed form.

    C and D have no incoming edges and A has no outgoing edges, so no iteration is needed.
    """
    scores = {"C": 1.0, "D": 1.0, "B": 1 + 0.85 * (1 + 1 / 12)}
    scores["A"] = 1 + 0.85 * (scores["B"] + 11 / 12)
    return [(user, score / sum(scores.values())) for user, score in scores.items()]


_EXPECTED_FILE_MESSAGES = ExpectedResult("text", ["spark", "ok", "late"])
_CLEANED_TEXTS = ["Sparks fly", *["thanks"] * 10, LUNCH_TEXT, "joined"]
_TERMS = [(["spark", "fly"],), (["lunch"] * 5 + ["spark"],)]
_MONTH_LEVEL_FILTER = "WHERE level IN ('month', 'all')"

EXPECTED_RESULTS = {
    "read_message_files": _EXPECTED_FILE_MESSAGES,
    "messages_month_load": _EXPECTED_FILE_MESSAGES,
    "stream_file_ingest": _EXPECTED_FILE_MESSAGES,
    "raw_zone_landing": ExpectedResult(
        "object_name, size_bytes",
        [("raw/message-data/random/2021-02-01.json", 2)],
        "WHERE file_id = 3",
    ),
    "users_load": ExpectedResult("id, name, updated", [("A", "anna", 2)]),
    "read_user_lines": ExpectedResult("id, name, updated", [("A", "anna", 2)]),
    "requested_slices_load": ExpectedResult("text", ["spark", "late"]),
    "messages_backfill": ExpectedResult(
        "channel_name, month, files, messages, root_messages, thread_replies, reactions",
        [("general", "2021-01", 2, 3, 2, 1, 1), ("random", "2021-02", 1, 0, 0, 0, 0)],
        "WHERE status = 'loaded'",
    ),
    "redelivered_slices_reload": ExpectedResult(
        "*",
        [("general", "2021-01", "reloaded", 2, 3), ("random", "2021-02", "kept", 0, 0)],
    ),
    "messages_upsert": ExpectedResult(
        "user, listed_reactions", [("A", 11), ("B", 2), ("C", 0)]
    ),
    "users_upsert": ExpectedResult("name", ["anna", "bo", "cy", ""]),
    "closed_accounts_erasure": ExpectedResult(
        "user, reactions[1].users",
        [("B", ["C", "erased"])],
        "WHERE channel_name = 'random'",
    ),
    "schema_evolution_load": ExpectedResult(
        "ts", [epoch_ts(0), epoch_ts(60), epoch_ts(0)], "WHERE is_locked IS NULL"
    ),
    "warehouse_tables_publish": ExpectedResult(
        "table_name, row_count, stated_replies",
        [
            ("root_messages", 1, 2.0),
            ("thread_replies", 10, None),
            ("reactions", 11, None),
        ],
        "WHERE channel_name = 'general'",
    ),
    "messages_partition_and_cluster": ExpectedResult(
        "month, messages, authors, first_at",
        [("2021-01", 11, 2, day(0)), ("2021-02", 1, 1, day(31))],
    ),
    "root_messages": ExpectedResult(
        "text, ts",
        [("Sparks fly", "2021-01-01 00:00:00"), (LUNCH_TEXT, "2021-02-01 00:00:00")],
    ),
    "root_messages_preview": ExpectedResult("text", ["Sparks fly", LUNCH_TEXT]),
    "thread_replies": ExpectedResult(
        "ts, thread_ts", [("2021-01-01 00:01:00", "2021-01-01 00:00:00")] * 10
    ),
    "message_reactions": ExpectedResult(
        "msg_reactor || name || msg_owner", [*["BupA"] * 10, "CeyesA", "CupB", "DupB"]
    ),
    "clean_message_text": ExpectedResult("clean_text", _CLEANED_TEXTS),
    "clean_text_strict_links": ExpectedResult(
        "strict_text", _CLEANED_TEXTS, "WHERE NOT differs"
    ),
    "message_timestamps": ExpectedResult(
        "sent_at, day, other_month",
        [(day(31), "2021-02-01", False)],
        f"WHERE ts = '{epoch_ts(NEXT_MONTH_OFFSET_SECONDS)}'",
    ),
    "users_nested_groups": ExpectedResult(
        "location.tz_offset || status.deleted",
        ["0None", "0None", "7200None", "Nonetrue"],
    ),
    "users_without_blanks": ExpectedResult("id", [*"ABC"]),
    "message_file_validation": ExpectedResult(
        "status, records", [("ok", 2), ("ok", 1), ("damaged", None)]
    ),
    "slice_availability": ExpectedResult(
        "files, decision", [(2, "load"), (0, "skip"), (0, "invalid")]
    ),
    "channel_file_span": ExpectedResult(
        "last_date, days_with_file, longest_gap",
        [(date(2021, 1, 4), 2, 2), (FEBRUARY, 1, 0)],
    ),
    "export_field_inventory": ExpectedResult(
        "field, json_type, records, files",
        [
            ("text", "string", 3, 2),
            ("reactions", "array", 1, 1),
            ("updated", "number", 1, 1),
        ],
        "WHERE field IN ('text', 'reactions', 'updated')",
    ),
    "distinct_message_values": ExpectedResult(
        "value, occurrences", [("message", 3), (None, 3), (None, 3), ("up", 1)]
    ),
    "message_split_counts": ExpectedResult(
        "*", [("general", 11, 0, 0, 11, 1, 10), ("random", 2, 0, 1, 1, 1, 0)]
    ),
    "unused_columns": ExpectedResult(
        "column_name, row_count",
        [("parent_user_id", 2), ("reactions", 10), ("reply_count", 10)],
        "WHERE unused AND column_name <> 'subtype'",
    ),
    "message_quality_audit": ExpectedResult(
        "*",
        [
            ("general", "repeated_key", 11, 10),
            ("random", "missing_client_msg_id", 1, 1),
        ],
        "WHERE violations > 0",
    ),
    "reaction_count_gaps": ExpectedResult(
        "*", [("up", 2, 14, 12, 2, 0), ("eyes", 1, 1, 1, 0, 0)]
    ),
    "late_arrival_report": ExpectedResult(
        "row_count, late_rows, max_delay_days", [(11, 0, 1), (2, 2, 39)]
    ),
    "lake_reconciliation": ExpectedResult(
        "dataset, stored_rows, expected_rows, missing, surplus",
        [("messages", 2, 3, 1, 0), ("root_messages", 1, 2, 1, 0)],
        "WHERE missing + surplus > 0",
    ),
    "message_counts_over_time": ExpectedResult(
        "series, events",
        [
            ("messages_daily", 1.0),
            ("messages_monthly_mean", 1.0),
            ("thread_replies_daily", 10.0),
        ],
        "WHERE period LIKE '2021-01%'",
    ),
    "user_timezones_top30": ExpectedResult("*", [("Z0", "z", 2, 1), ("Z2", "z", 1, 2)]),
    "reactions_top10": ExpectedResult("*", [("up", 12, 1), ("eyes", 1, 2)]),
    "word_cloud_terms": ExpectedResult(
        "*", [("lunch", 5, 1.0, 1), ("spark", 2, 0.4, 2), ("fly", 1, 0.2, 3)]
    ),
    "word_cloud_phrases": ExpectedResult(
        "term, occurrences", [("lunch", 5), ("spark", 2), ("fly", 1)]
    ),
    "reply_network_graph": ExpectedResult("*", [(1, 0, "cy", "ana", 10, "10")]),
    "reaction_network_graph": ExpectedResult("*", [(1, 0, "bo", "ana", 10, "10")]),
    "channel_reactions_top10": ExpectedResult(
        "*",
        [("general", "up", 10, 1), ("general", "eyes", 1, 2), ("random", "up", 2, 1)],
    ),
    "channel_word_clouds": ExpectedResult(
        "channel_name, relative, rank",
        [("general", 1.0, 2), ("random", 0.2, 2)],
        "WHERE term = 'spark'",
    ),
    "channel_network_graphs": ExpectedResult(
        "channel_name, network, from_label, value",
        [("general", "reactions", "bo", 10), ("general", "thread_replies", "cy", 10)],
    ),
    "dashboard_refresh": ExpectedResult(
        "sum(value)", [14.0, 3.0, 13.0, 8.0, 1.0, 1.0, 10.0, 10.0], "GROUP BY artifact"
    ),
    "export_to_dashboard": ExpectedResult(
        "item, value",
        [("up", 1.0), ("spark", 1.0), ("late", 1.0)],
        "WHERE detail IS NULL",
    ),
    "query_bytes_estimate": ExpectedResult(
        "query",
        ["message_counts", "strong_links"],
        "WHERE scans = 2 AND processed_bytes > 0",
    ),
    "message_terms": ExpectedResult("terms", _TERMS),
    "word_pair_counts": ExpectedResult(
        "*", [("lunch lunch", 4, 1), ("lunch spark", 1, 2), ("spark fly", 1, 3)]
    ),
    "word_collocations": ExpectedResult("*", []),
    "channel_distinctive_terms": ExpectedResult(
        "term, score", [("fly", math.log(2)), ("lunch", 5 * math.log(2))]
    ),
    "trending_terms": ExpectedResult("*", [("2021-02", "lunch", 5, 0, 6.0, 1)]),
    "approx_frequent_terms": ExpectedResult(
        "*", [("lunch", 5, 8), ("spark", 2, 8), ("fly", 1, 8)]
    ),
    "channel_activity_rollup": ExpectedResult(
        "month, root_messages, thread_replies, reactions, authors",
        [("2021-01", 1, 10, 11, 2), ("2021-02", 1, 0, 2, 1), (None, 2, 10, 13, 3)],
        _MONTH_LEVEL_FILTER,
    ),
    "channel_daily_trend": ExpectedResult(
        "*", [("general", JANUARY, 11, 11.0, 11), ("random", FEBRUARY, 1, 1.0, 1)]
    ),
    "top_emojis_by_month": ExpectedResult(
        "name, share", [("up", 10 / 11), ("eyes", 1 / 11), ("up", 1.0)]
    ),
    "local_hour_activity": ExpectedResult(
        "*", [(5, 0, 1, 1), (5, 2, 10, 1), (1, 0, 1, 1)]
    ),
    "timezone_reaction_affinity": ExpectedResult(
        "*", [(0, 10, 10.0, 1.0), (2, 2, 2.0, 1.0)]
    ),
    "timezone_reaction_correlation": ExpectedResult(
        "*", [("general", 11, 10 / 11, None), ("random", 1, 0.0, None)]
    ),
    "thread_summary": ExpectedResult(
        "thread_ts, replies, repliers, root_found, stated_replies",
        [(epoch_ts(0), 1, 1, True, 2)],
    ),
    "first_reply_delay": ExpectedResult("*", [("general", 1, 60.0, 60.0, 60.0)]),
    "user_engagement": ExpectedResult(
        "name, root_messages, thread_replies, reactions_given, reactions_received",
        [
            ("ana", 1, 0, 0, 11),
            ("bo", 1, 0, 10, 2),
            ("cy", 0, 10, 2, 0),
            ("", 0, 0, 1, 0),
        ],
    ),
    "user_retention_cohorts": ExpectedResult(
        "*", [("2021-01", 0, 2, 2, 1.0), ("2021-02", 0, 1, 1, 1.0)]
    ),
    "shared_links": ExpectedResult(
        "*", [("http://x.test?a&b", 1, 1, 1, JANUARY, JANUARY)]
    ),
    "approx_active_users": ExpectedResult(
        "active_users", [3, 3, 4], _MONTH_LEVEL_FILTER
    ),
    "approx_reply_delay_quantiles": ExpectedResult(
        "DISTINCT delay_micros", [60_000_000]
    ),
    "reply_edges_named": ExpectedResult("*", [("C", "A", 10, "cy", "ana")]),
    "reaction_edges_named": ExpectedResult("*", [("B", "A", 10, "bo", "ana")]),
    "edge_weight_distribution": ExpectedResult(
        "*", [("reactions", 10, 1), ("thread_replies", 10, 1)]
    ),
    "network_nodes": ExpectedResult(
        "id, label", [(0, "ana"), (1, "bo"), (0, "ana"), (1, "cy")]
    ),
    "network_layout": ExpectedResult(
        "network, list(label ORDER BY id), count(DISTINCT (x, y)), bool_and(isfinite(x + y))",
        [
            ("reactions", ["ana", "bo"], 2, True),
            ("thread_replies", ["ana", "cy"], 2, True),
        ],
        "GROUP BY network",
    ),
    "workspace_network": ExpectedResult(
        "user_a || user_b, replies, reactions",
        [("AB", 0, 10), ("AC", 10, 1), ("BC", 0, 1), ("BD", 0, 1)],
    ),
    "directed_user_degrees": ExpectedResult(
        "*",
        [
            ("A", 0, 2, 0, 21, 0),
            ("B", 1, 2, 10, 2, 0),
            ("C", 2, 0, 12, 0, 0),
            ("D", 1, 0, 1, 0, 0),
        ],
    ),
    "channel_network_summary": ExpectedResult(
        "*", [("general", 21, 3, 2, 2, 1 / 3, 0.0), ("random", 2, 3, 2, 0, 1 / 3, 0.0)]
    ),
    "mention_edges": ExpectedResult("*", [("A", "B", 1, 1)]),
    "user_triangles": ExpectedResult(
        "*", [("A", 2, 1, 1.0), ("B", 3, 1, 1 / 3), ("C", 2, 1, 1.0), ("D", 1, 0, 0.0)]
    ),
    "network_components": ExpectedResult("*", [(user, "A", 3) for user in "ABC"]),
    "user_pagerank": ExpectedResult("*", _compute_expected_pagerank()),
    "hub_distances": ExpectedResult(
        "*", [("A", "A", 0, None), ("B", "A", 1, "A"), ("C", "A", 1, "A")]
    ),
    "network_core_numbers": ExpectedResult(
        "*", [("A", 2, 2), ("B", 3, 2), ("C", 2, 2), ("D", 1, 1)]
    ),
    "network_communities": ExpectedResult(
        "user_id", [*"ABCD"], "WHERE modularity >= 0"
    ),
    "approx_network_reach": ExpectedResult(
        "user_id, list(reach ORDER BY hops)",
        [("A", [3, 4, 4]), ("B", [4, 4, 4]), ("C", [3, 4, 4]), ("D", [2, 4, 4])],
        "GROUP BY user_id",
    ),
    "stream_daily_activity": ExpectedResult(
        "*", [("general", JANUARY, 1, 10, 11), ("random", FEBRUARY, 1, 0, 2)]
    ),
    "stream_emoji_windows": ExpectedResult(
        "window_start, uses",
        [(day(-days_before), 1) for days_before in range(7)],
        "WHERE name = 'eyes'",
    ),
    "stream_network_edges": ExpectedResult(
        "source_name, weight", [("bo", 10), ("cy", 10)]
    ),
    "stream_message_dedup": ExpectedResult(
        "user, ts",
        [
            ("A", epoch_ts(0)),
            ("C", epoch_ts(60)),
            ("B", epoch_ts(NEXT_MONTH_OFFSET_SECONDS)),
        ],
    ),
    "stream_reply_root_match": ExpectedResult(
        "*", [("general", epoch_ts(0), epoch_ts(60), "A", "C", 60_000_000)]
    ),
    "stream_unanswered_roots": ExpectedResult("*", []),
    "stream_user_sessions": ExpectedResult(
        "user, messages", [("A", 1), ("B", 1), ("C", 10)]
    ),
    "message_topics": ExpectedResult(
        "term, count(*)", [("fly", 10), ("lunch", 10), ("spark", 10)], "GROUP BY 1"
    ),
    "topic_share_by_month": ExpectedResult(
        "month, count(*), sum(messages)::INT, sum(share)",
        [("2021-01", 10, 1, 1.0), ("2021-02", 10, 1, 1.0)],
        "GROUP BY month",
    ),
    "contextual_lemmas": ExpectedResult("lemmas", _TERMS),
    "user_segments": ExpectedResult(
        "count(DISTINCT segment), max(distance)", [(4, 0.0)]
    ),
    "reply_likelihood": ExpectedResult("*", []),
    "emoji_recommendations": ExpectedResult("*", []),
    "channel_activity_forecast": ExpectedResult("*", []),
}
