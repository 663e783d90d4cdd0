"""DuckDB reference SQL for the cleaned message and user datasets."""

from threadlake.queries.shared_sql import (
    MESSAGES_CTE,
    STRICT_TAG_PATTERNS,
    REACTION_USES_CTE,
    clean,
    datetime_text,
    micros,
)

ROOT_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT client_msg_id, {clean("text")} AS text, "user", {datetime_text("sent")} AS ts,
       reply_count, channel_name
FROM messages WHERE parent_user_id IS NULL
"""

THREAD_REPLIES = f"""
WITH {MESSAGES_CTE}
SELECT client_msg_id, parent_user_id, {clean("text")} AS text, "user",
       {datetime_text("sent")} AS ts, {datetime_text("thread_sent")} AS thread_ts,
       reply_count, channel_name
FROM messages WHERE parent_user_id IS NOT NULL
"""

MESSAGE_REACTIONS = f"""
WITH {REACTION_USES_CTE}
SELECT client_msg_id, "user" AS msg_owner, name, channel_name, reactor AS msg_reactor FROM uses
"""

CLEAN_MESSAGE_TEXT = f"""
SELECT channel_name, ts, {clean("text")} AS clean_text FROM chat_messages
"""

CLEAN_TEXT_STRICT_LINKS = f"""
SELECT channel_name, ts, {clean("text", STRICT_TAG_PATTERNS)} AS strict_text,
       strict_text IS DISTINCT FROM {clean("text")} AS differs
FROM chat_messages
"""

MESSAGE_TIMESTAMPS = f"""
SELECT channel_name, ts, make_timestamp({micros("ts")}) AS sent_at,
       date_trunc('second', sent_at) AS sent_second, strftime(sent_at, '%Y-%m-%d') AS day,
       strftime(sent_at, '%Y-%m') <> strftime(file_date, '%Y-%m') AS other_month
FROM chat_messages
"""

USERS_NESTED_GROUPS = """
SELECT id, struct_pack(id, name, real_name) AS identifiers,
       struct_pack(id, tz, tz_label, tz_offset) AS location,
       struct_pack(id, deleted, is_admin, is_owner, is_primary_owner, is_restricted,
                   is_ultra_restricted, is_bot, is_email_confirmed) AS status
FROM (SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), 'None') FROM chat_users WHERE id IS NOT NULL)
"""

USERS_WITHOUT_BLANKS = """
SELECT * FROM chat_users
WHERE id IS NOT NULL
  AND len([t FOR t IN [id, name, real_name, tz, tz_label] IF regexp_full_match(t, ' *')]) = 0
"""
