"""DuckDB reference SQL for each streaming job's output after replaying a full table."""

from threadlake.queries.shared_sql import (
    INTERACTIONS_CTE,
    CURRENT_NAMES_CTE,
    FILE_RECORDS,
    MESSAGES_CTE,
    REACTION_USES_CTE,
    clean,
)

STREAM_FILE_INGEST = f"""
WITH {FILE_RECORDS}
SELECT channel_name, file_date, client_msg_id, parent_user_id, {clean("text")} AS text, "user", ts,
       thread_ts, reply_count
FROM file_messages
"""

STREAM_DAILY_ACTIVITY = f"""
WITH {MESSAGES_CTE}
SELECT channel_name, make_timestamp(sent)::DATE AS day,
       count(*) - count(parent_user_id) AS root_messages, count(parent_user_id) AS thread_replies,
       sum(len(reactors))::BIGINT AS reactions
FROM messages WHERE sent IS NOT NULL GROUP BY ALL
"""

STREAM_EMOJI_WINDOWS = f"""
WITH {REACTION_USES_CTE}
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, name, count(*) AS uses
FROM (SELECT make_timestamp(sent)::DATE - to_days(unnest(range(7))::INTEGER) AS window_start, name
      FROM uses WHERE sent IS NOT NULL AND name IS NOT NULL)
GROUP BY ALL
"""

STREAM_NETWORK_EDGES = f"""
WITH {INTERACTIONS_CTE}, {CURRENT_NAMES_CTE}
SELECT strong_links.*, s.name AS source_name, t.name AS target_name
FROM strong_links
LEFT JOIN current_names s ON s.id = source LEFT JOIN current_names t ON t.id = target
"""

STREAM_MESSAGE_DEDUP = f"""
WITH {MESSAGES_CTE}
SELECT DISTINCT channel_name, ts, "user", parent_user_id, text FROM messages WHERE sent IS NOT NULL
"""

STREAM_REPLY_ROOT_MATCH = f"""
WITH {MESSAGES_CTE}
SELECT DISTINCT reply.channel_name, reply.thread_ts, reply.ts AS reply_ts, root."user" AS root_user,
       reply."user" AS reply_user, reply.sent - root.sent AS delay_micros
FROM messages reply
JOIN messages root ON root.channel_name = reply.channel_name AND root.ts = reply.thread_ts
WHERE root.parent_user_id IS NULL AND reply.parent_user_id IS NOT NULL
  AND reply.sent - root.sent BETWEEN 0 AND 604800000000
"""

STREAM_UNANSWERED_ROOTS = f"""
WITH {MESSAGES_CTE},
used AS (
    SELECT *, sent + 86400000000 AS due FROM messages
    WHERE sent IS NOT NULL AND "user" IS NOT NULL)
SELECT DISTINCT channel_name, ts, "user", make_timestamp(due) AS due_at
FROM used root
WHERE parent_user_id IS NULL AND due < (SELECT max(sent) FROM used)
  AND NOT EXISTS (
      FROM used reply
      WHERE reply.parent_user_id IS NOT NULL AND reply.channel_name = root.channel_name
        AND reply.thread_ts = root.ts AND reply."user" <> root."user"
        AND reply.sent BETWEEN root.sent AND root.due)
"""

STREAM_USER_SESSIONS = f"""
WITH {MESSAGES_CTE},
gaps AS (
    SELECT "user", sent, parent_user_id,
           sent - lag(sent) OVER (PARTITION BY "user" ORDER BY sent) > 1800000000 AS after_gap
    FROM messages WHERE sent IS NOT NULL AND "user" IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY "user" ORDER BY sent) AS number
    FROM gaps)
SELECT "user", make_timestamp(min(sent)) AS first_at, make_timestamp(max(sent)) AS last_at,
       count(*) AS messages, count(parent_user_id) AS thread_replies
FROM numbered GROUP BY "user", number
"""
