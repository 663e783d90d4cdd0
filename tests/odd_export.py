"""Synthetic edge-case export rows that commonly break jobs, many of them malformed."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

from tests.builders import epoch_ts, day, make_delivery, message, reaction, record

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "-5.000001",
    "+1609459200",
    " 1609459200",
    "1609459200\n",
    "1609459200,5",
    "1609459200.",
    "1609459200.1234567",
    "1609459200000000",
    "1.6e9",
    "١٦٠٩٤٥٩٢٠٠",
    "0",
    "1609459200",
    "1609459200.5",
    "1609459199.999900",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t \x1c",
    "hi <@U1> see <http://a.example|label> ok",
    "<http://a> foo <http://b|label> bar",
    "a\n\n\nb • it's `x`\xa0",
    "<@U2><@U2|bo> <@u3> <@U1> <@U\r9> <@> x> <@U4",
    "<#C1|general> <!here> <mailto:a@b.example|a> <http> <http://open",
    "Straße ÉCOLE 東京タワー 𝒜𝒜𝒜 𝒜𝒜 123 ４５６ x_1 ___ use using",
    "alpha beta " * 3_000,
]

EDGE_CASE_REACTIONS = [
    [],
    [None],
    [reaction("up"), {"count": None, "name": "up", "users": None}],
    [reaction(None, "U2"), reaction("", "U2")],
    [
        reaction("up", "U2", "U2", None, "U1", "", count=40),
        reaction("Up", "U3", count=1),
    ],
]

EDGE_CASE_CHANNELS = ["2021", "007", "desk", "Desk", "a b=c%20d", "東京"]

MALFORMED_CONTENTS = [
    "",
    "null",
    "<html>not found</html>",
    '[{"ts": "1"}',
    '{"ts": "1"}',
    '[{"ts": "1"}] and more',
    '[{"ts": "1"}],[{"ts": "2"}]',
    '[{"ts": "1"}, 7]',
    '[{"ts": "1"}, null]',
    '[[{"ts": "1"}]]',
    "[{'ts': '1'}]",
]


def tables() -> dict[str, list[dict]]:
    """Return the edge-case rows, keyed by table name."""
    return {
        "chat_messages": _make_edge_case_records()
        + _make_strong_link_records()
        + _make_skewed_thread_records(),
        "chat_users": _make_users(),
        "message_files": _make_message_files(),
        "user_files": _make_user_files(),
        "load_requests": _make_load_requests(),
    }


def _make_edge_case_records() -> list[dict]:
    reply_fields = {"parent_user_id": "U1", "user": "U2"}
    return [
        *(record(ts=timestamp) for timestamp in EDGE_CASE_TIMESTAMPS),
        *(
            record(ts=epoch_ts(9), thread_ts=timestamp, **reply_fields)
            for timestamp in EDGE_CASE_TIMESTAMPS
        ),
        *(
            record(ts=epoch_ts(100 + index), text=text)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            record(ts=epoch_ts(200), reactions=reactions)
            for reactions in EDGE_CASE_REACTIONS
        ),
        *(
            record(channel_name=name, reactions=[reaction("up", "U2")])
            for name in EDGE_CASE_CHANNELS
        ),
        record(channel_name=""),
        record(user=None, type=None, reactions=[reaction("up", "U2")]),
        record(user="", parent_user_id="", ts=epoch_ts(5), thread_ts=epoch_ts(0)),
        record(user="id", subtype="Channel_Join"),
        record(ts=epoch_ts(-1), thread_ts=epoch_ts(0), **reply_fields),
        record(ts=epoch_ts(604_800), thread_ts=epoch_ts(0), **reply_fields),
        record(ts=epoch_ts(604_800, 1), thread_ts=epoch_ts(0), **reply_fields),
        record(exported_at=datetime(2021, 2, 1, 23, 59, 59, tzinfo=UTC)),
        record(exported_at=datetime(2021, 2, 2, tzinfo=UTC), reply_count=3),
        record(file_date=date(2021, 3, 9), exported_at=day(-20)),
    ]


def _make_strong_link_records() -> list[dict]:
    """Build records for graph edges with weights near the threshold.

    Covers bidirectional edges, unknown users and users who share a name.
    """
    edge_weights = {
        ("U1", "U2"): 12,
        ("U2", "U1"): 10,
        ("U3", "U1"): 9,
        ("U3", "U4"): 11,
        ("U1", "GONE"): 10,
        ("GONE", "U2"): 13,
        ("id", "U5"): 10,
    }
    rows = []
    for (source, target), weight in edge_weights.items():
        rows += [
            record(
                user=source,
                parent_user_id=target,
                ts=epoch_ts(7),
                thread_ts=epoch_ts(0),
            )
        ] * weight
        rows.append(
            record(user=target, reactions=[reaction("tada", *[source] * weight)])
        )
    return rows


def _make_skewed_thread_records() -> list[dict]:
    """Build a hot key: one user's replies to a single root message.

    Half of the replies are duplicates. Together they make up a third of all rows.
    """
    reply_fields = {
        "user": "HOT",
        "parent_user_id": "U1",
        "thread_ts": epoch_ts(0),
        "text": "same again",
    }
    return [
        record(ts=epoch_ts(index * 60 * (index % 2)), **reply_fields)
        for index in range(5_000)
    ]


def _make_users() -> list[dict]:
    tz_fields = {"tz": "Asia/Kathmandu", "tz_label": "Nepal Time", "tz_offset": 20_700}
    return [
        {},
        {"id": "id", "name": "name", **tz_fields},
        {"id": "", "name": " ", "tz": "", "tz_label": ""},
        {"id": "U1", "name": "ana", "updated": 5, **tz_fields},
        {"id": "U1", "name": "ana", "updated": 5, **tz_fields},
        {"id": "U2", "name": "bo", "updated": 1, "tz_offset": 0},
        {"id": "U2", "name": "Bo", "updated": 9, "tz_offset": -12_600},
        {"id": "U2", "name": None, "updated": 9, "deleted": True},
        {"id": "U3", "name": "twin", "real_name": "\t", "tz_offset": -3_599},
        {"id": "U4", "name": "twin", "real_name": "  "},
        {"id": "U5", "name": "𝒜", "updated": 2**40},
        {"id": "HOT", "name": "￮", "tz_offset": 50_400},
    ]


def _make_message_files() -> list[dict]:
    messages = [
        {},
        {"text": "neither time nor author"},
        {"user": "U1"},
        message(reply_count="many", reactions="none", blocks=[{"deep": [1]}]),
        message(reply_count=2.5, reactions={"name": "up"}),
        message(reply_count=2**31, topic="news", subtype="channel_topic"),
        message(reply_count=2, reply_users_count=2, is_locked=True),
        message(reply_users_count="2", is_locked="yes", text=None),
        message(
            parent_user_id="U2",
            thread_ts=epoch_ts(-5),
            reactions=EDGE_CASE_REACTIONS[-1],
        ),
        message(subtype="channel_join"),
    ]
    files = [
        *((f"{name}/2021-01-01.json", messages, 1) for name in EDGE_CASE_CHANNELS),
        ("desk/2021-04-30.json", json.dumps(messages, indent=4), 120),
        ("desk/2021-08-01.json", json.dumps(messages, ensure_ascii=False), 213),
        ("desk/2021-08-02.json", [], 214),
        *(
            (f"broken/2021-01-{10 + index}.json", content, 30)
            for index, content in enumerate(MALFORMED_CONTENTS)
        ),
        ("again/2021-02-01.json", messages, 32),
        ("again/2021-02-01.json", "[", 300),
        ("again/2021-03-01.json", messages, 60),
        ("again/2021-03-01.json", [message(text="tie, lower id")], 301),
        ("again/2021-03-01.json", [message(text="tie, higher id")], 301),
        ("desk/2021-02-30.json", messages, 60),
        ("desk/2021-1-01.json", messages, 60),
        ("desk/2021-01-01.json.tmp", messages, 60),
        ("nested/desk/2021-01-01.json", messages, 60),
        ("2021-01-01.json", messages, 60),
    ]
    return [make_delivery(10**9 + index, *file) for index, file in enumerate(files)]


def _make_user_files() -> list[dict]:
    users = [
        {"name": "no id"},
        {"id": "id"},
        {"id": "U1", "name": "stale", "updated": 4},
        {"id": "U2", "name": "as new", "updated": 9, "profile": {"title": "x"}},
        {
            "id": "U3",
            "deleted": "true",
            "is_bot": 1,
            "tz_offset": "3600",
            "updated": 1.5,
        },
        {"id": "NEW", "name": "a", "is_admin": False},
        {"id": "NEW", "name": "a", "is_admin": True},
    ]
    pages = [users, [], *MALFORMED_CONTENTS]
    return [
        make_delivery(10**9 + index, f"users/odd-{index}.json", page)
        for index, page in enumerate(pages)
    ]


def _make_load_requests() -> list[dict]:
    channel_dates = [
        ("2021", "2021-01-31"),
        ("2021", "2021-01-01"),
        ("desk", "2021-08-15"),
        ("desk ", "2021-01-01"),
        ("DESK", "2021-01-01"),
        ("broken", "2021-01-01"),
        ("desk", "2021-04-31"),
        ("desk", "2021-4-3"),
        ("desk", "2021-04-03 "),
        ("desk", None),
        (None, "2021-01-01"),
    ]
    return [
        {
            "request_id": 10**9 + index,
            "channel_name": channel,
            "logical_date": logical_date,
        }
        for index, (channel, logical_date) in enumerate(channel_dates)
    ]
