"""DuckDB reference SQL for the activity queries."""

from threadlake.queries.shared_sql import (
    CURRENT_NAMES_CTE,
    MESSAGES_CTE,
    REACTION_USES_CTE,
)

_OFFSETS_CTE = """offsets AS (
    SELECT id, tz_offset::BIGINT AS seconds FROM chat_users
    QUALIFY tz_offset IS NOT NULL AND row_number() OVER (
        PARTITION BY id ORDER BY updated DESC NULLS LAST, tz_offset DESC NULLS LAST) = 1)"""

_REACTION_OFFSETS_CTE = f"""{REACTION_USES_CTE}, {_OFFSETS_CTE},
located AS (
    SELECT channel_name, giver.seconds AS a, author.seconds AS b
    FROM uses JOIN offsets giver ON giver.id = reactor JOIN offsets author ON author.id = "user"
    WHERE reactor <> "user")"""

CHANNEL_ACTIVITY_ROLLUP = f"""
WITH {MESSAGES_CTE}
SELECT ['channel_month', 'channel', 'month', 'all'][grouping(channel_name, month) + 1] AS level,
       channel_name, month, count(*) - count(parent_user_id) AS root_messages,
       count(parent_user_id) AS thread_replies, sum(len(reactors))::BIGINT AS reactions,
       count(DISTINCT "user") AS authors
FROM messages GROUP BY CUBE (channel_name, month) HAVING count(*) > 0
"""

CHANNEL_DAILY_TREND = f"""
WITH {MESSAGES_CTE},
calendar AS (
    SELECT channel_name,
           unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS day
    FROM messages GROUP BY channel_name),
series AS (
    SELECT c.channel_name, day, count(file_date) AS n
    FROM calendar c LEFT JOIN messages m ON m.channel_name = c.channel_name AND file_date = day
    GROUP BY ALL)
SELECT channel_name, day, n AS messages,
       avg(n) OVER (PARTITION BY channel_name ORDER BY day ROWS 6 PRECEDING) AS mean_7d,
       sum(n) OVER (PARTITION BY channel_name ORDER BY day)::BIGINT AS running_total
FROM series
"""

TOP_EMOJIS_BY_MONTH = f"""
WITH {REACTION_USES_CTE}
SELECT month, name, count(*) AS uses, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share,
       row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, name)::INTEGER AS rank
FROM uses WHERE name IS NOT NULL GROUP BY month, name QUALIFY rank <= 10
"""

LOCAL_HOUR_ACTIVITY = f"""
WITH {MESSAGES_CTE}, {_OFFSETS_CTE}
SELECT isodow(clock)::INTEGER AS weekday, hour(clock)::INTEGER AS hour, count(*) AS messages,
       count(DISTINCT id) AS authors
FROM (SELECT id, make_timestamp(sent + seconds * 1000000) AS clock
      FROM messages JOIN offsets ON id = "user" WHERE sent IS NOT NULL)
GROUP BY ALL
"""

TIMEZONE_REACTION_AFFINITY = f"""
WITH {_REACTION_OFFSETS_CTE},
by_chance AS (
    SELECT abs(a - b) // 3600 AS gap,
           sum(given * received) / (SELECT count(*) FROM located) AS expected
    FROM (SELECT a, count(*) AS given FROM located GROUP BY a),
         (SELECT b, count(*) AS received FROM located GROUP BY b)
    GROUP BY gap),
seen AS (SELECT abs(a - b) // 3600 AS gap, count(*) AS n FROM located GROUP BY gap)
SELECT gap::INTEGER AS gap_hours, coalesce(n, 0) AS observed, expected, observed / expected AS lift
FROM by_chance LEFT JOIN seen USING (gap)
"""

TIMEZONE_REACTION_CORRELATION = f"""
WITH {_REACTION_OFFSETS_CTE}
SELECT channel_name, count(*) AS reactions, avg((a = b)::INTEGER) AS same_offset_share,
       CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation
FROM located GROUP BY channel_name
"""

THREAD_SUMMARY = f"""
WITH {MESSAGES_CTE},
threads AS (
    SELECT channel_name, thread_ts, count(DISTINCT ts) AS replies,
           count(DISTINCT "user") AS repliers, make_timestamp(min(sent)) AS first_reply_at,
           make_timestamp(max(sent)) AS last_reply_at
    FROM messages WHERE parent_user_id IS NOT NULL AND sent IS NOT NULL AND thread_sent IS NOT NULL
    GROUP BY ALL)
SELECT t.*, count(r.ts) > 0 AS root_found, max(r.reply_count) AS stated_replies
FROM threads t LEFT JOIN messages r
     ON r.channel_name = t.channel_name AND r.ts = t.thread_ts AND r.parent_user_id IS NULL
GROUP BY ALL
"""

FIRST_REPLY_DELAY = f"""
WITH {MESSAGES_CTE},
waits AS (
    SELECT channel_name, thread_ts, min(sent - thread_sent) / 1e6 AS seconds FROM messages
    WHERE "user" <> parent_user_id AND sent >= thread_sent GROUP BY ALL)
SELECT channel_name, count(*) AS threads, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM waits GROUP BY channel_name
"""

USER_ENGAGEMENT = f"""
WITH {REACTION_USES_CTE}, {CURRENT_NAMES_CTE},
written AS (
    SELECT "user" AS id, count(*) - count(parent_user_id) AS roots,
           count(parent_user_id) AS replies,
           sum(list_count(reactors))::BIGINT AS received,
           count(DISTINCT channel_name) AS places, count(DISTINCT file_date) AS dates
    FROM messages GROUP BY "user"),
reacted AS (SELECT reactor AS id, count(*) AS given FROM uses GROUP BY reactor)
SELECT id AS user_id, current_names.id IS NOT NULL AS known, name,
       coalesce(roots, 0) AS root_messages, coalesce(replies, 0) AS thread_replies,
       coalesce(given, 0) AS reactions_given, coalesce(received, 0) AS reactions_received,
       coalesce(places, 0) AS channels, coalesce(dates, 0) AS active_days
FROM (SELECT id FROM current_names UNION SELECT id FROM written UNION SELECT id FROM reacted)
LEFT JOIN current_names USING (id) LEFT JOIN written USING (id) LEFT JOIN reacted USING (id)
WHERE id IS NOT NULL
"""

USER_RETENTION_COHORTS = f"""
WITH {MESSAGES_CTE},
cohorts AS (
    SELECT "user", min(file_date) AS first_day, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM messages WHERE "user" IS NOT NULL GROUP BY "user")
SELECT cohort_month, date_diff('month', first_day, file_date)::INTEGER AS months_since,
       count(DISTINCT "user") AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM messages JOIN cohorts USING ("user") GROUP BY cohort_month, months_since, cohort_users
"""

SHARED_LINKS = rf"""
WITH {MESSAGES_CTE},
shares AS (
    SELECT *,
           unnest(regexp_extract_all(text, '<(https?://[^<>|\x00-\x20]+)(\|[^<>]*)?>', 1))
               AS link
    FROM messages)
SELECT replace(link, '&amp;', '&') AS url, count(*) AS shares, count(DISTINCT "user") AS users,
       count(DISTINCT channel_name) AS channels, min(file_date) AS first_day,
       max(file_date) AS last_day
FROM shares GROUP BY url
"""
