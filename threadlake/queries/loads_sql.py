"""DuckDB reference SQL for the output of the lake and warehouse loads."""

from threadlake.queries.shared_sql import (
    DAY_FILES_CTE,
    FILE_RECORDS,
    FILE_USERS,
    MESSAGES_CTE,
    USER_FLAGS,
    REACTION_USES_CTE,
    clean,
    datetime_text,
    json_field,
    micros,
)

_IS_EARLY = "delivered_at < TIMESTAMPTZ '2021-10-01 00:00:00+00'"

READ_MESSAGE_FILES = f"WITH {FILE_RECORDS} SELECT * EXCLUDE (item) FROM file_records"

RAW_ZONE_LANDING = f"""
WITH {FILE_RECORDS}
SELECT 'raw/message-data/' || path AS object_name, channel_name, month, file_id, deliveries,
       strlen(content) AS size_bytes, sha256(content) AS sha256
FROM latest
"""

USERS_LOAD = f"WITH {FILE_USERS} SELECT * FROM file_users"

MESSAGES_MONTH_LOAD = f"""
WITH {FILE_RECORDS}
SELECT channel_name, month, client_msg_id, parent_user_id, {clean("text")} AS text, "user", ts,
       thread_ts, reply_count
FROM file_messages
"""

REQUESTED_SLICES_LOAD = f"""
WITH {FILE_RECORDS},
requested AS (
    SELECT channel_name, left(logical_date, 7) AS month FROM load_requests
    WHERE strftime(TRY_CAST(logical_date AS DATE), '%Y-%m-%d') = logical_date)
SELECT channel_name, month, client_msg_id, {clean("text")} AS text, "user",
       {datetime_text(micros("ts"))} AS ts, reply_count
FROM file_messages SEMI JOIN requested USING (channel_name, month)
WHERE parent_user_id IS NULL
"""

MESSAGES_BACKFILL = f"""
WITH {FILE_RECORDS},
slices AS (
    SELECT channel_name,
           strftime(unnest(generate_series(DATE '2020-10-01', DATE '2022-04-01', INTERVAL 1 MONTH)),
                    '%Y-%m') AS month
    FROM (SELECT DISTINCT channel_name FROM day_files)),
present AS (SELECT channel_name, month, count(*) AS n FROM latest GROUP BY ALL),
written AS (
    SELECT channel_name, month, count(*) AS total, count(parent_user_id) AS replies,
           sum(len(flatten([r.users FOR r IN reactions])))::BIGINT AS reactors
    FROM file_messages GROUP BY ALL)
SELECT channel_name, month, if(n IS NULL, 'skipped', 'loaded') AS status, coalesce(n, 0) AS files,
       coalesce(total, 0) AS messages, coalesce(total - replies, 0) AS root_messages,
       coalesce(replies, 0) AS thread_replies, coalesce(reactors, 0) AS reactions
FROM slices
LEFT JOIN present USING (channel_name, month) LEFT JOIN written USING (channel_name, month)
"""

_MESSAGES_PER_SLICE_SQL = f"""
WITH {FILE_RECORDS} SELECT channel_name, month, count(*) AS n FROM file_messages GROUP BY ALL
"""

REDELIVERED_SLICES_RELOAD = f"""
WITH {DAY_FILES_CTE},
early_files AS (SELECT * FROM message_files WHERE {_IS_EARLY}),
first_run AS (WITH message_files AS (FROM early_files) SELECT * FROM ({_MESSAGES_PER_SLICE_SQL})),
second_run AS ({_MESSAGES_PER_SLICE_SQL}),
slices AS (
    SELECT channel_name, month,
           CASE WHEN bool_and({_IS_EARLY}) THEN 'kept'
                WHEN bool_or({_IS_EARLY}) THEN 'reloaded' ELSE 'added' END AS action
    FROM day_files GROUP BY ALL)
SELECT channel_name, month, action, coalesce(first_run.n, 0) AS messages_before,
       coalesce(second_run.n, first_run.n, 0) AS messages_after
FROM slices
LEFT JOIN first_run USING (channel_name, month) LEFT JOIN second_run USING (channel_name, month)
"""

MESSAGES_UPSERT = f"""
WITH {MESSAGES_CTE}
SELECT channel_name, ts, make_timestamp(epoch_us(exported_at)) AS exported_at, reply_count,
       len(reactors) AS listed_reactions, text, "user", parent_user_id, thread_ts, client_msg_id
FROM messages WHERE sent IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_name, ts
    ORDER BY exported_at DESC, reply_count DESC, len(reactors) DESC, text DESC, "user" DESC,
             parent_user_id DESC, thread_ts DESC, client_msg_id DESC) = 1
"""

USERS_UPSERT = f"""
WITH {FILE_USERS}
SELECT * FROM (SELECT *, 'incoming' AS origin FROM file_users
               UNION ALL BY NAME SELECT *, 'stored' AS origin FROM chat_users)
WHERE id <> 'id'
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updated DESC, origin = 'incoming' DESC, {" DESC, ".join(USER_FLAGS)} DESC,
             name DESC, real_name DESC, tz DESC, tz_label DESC, tz_offset DESC) = 1
"""

SCHEMA_EVOLUTION_LOAD = f"""
WITH {FILE_RECORDS}
SELECT channel_name, month, ts, "user", reply_count,
       CASE WHEN month >= '2021-03' THEN reply_users_count END AS reply_users_count,
       CASE WHEN month >= '2021-07' THEN is_locked END AS is_locked
FROM (SELECT *, {json_field("reply_users_count", "INTEGER")}, {json_field("is_locked", "BOOLEAN")}
      FROM file_messages)
"""

WAREHOUSE_TABLES_PUBLISH = f"""
WITH {REACTION_USES_CTE}
SELECT if(parent_user_id IS NULL, 'root_messages', 'thread_replies') AS table_name, channel_name,
       count(*) AS row_count, {datetime_text("min(sent)")} AS first_ts,
       {datetime_text("max(sent)")} AS last_ts, sum(reply_count)::DOUBLE AS stated_replies
FROM messages GROUP BY ALL
UNION ALL
SELECT 'reactions', channel_name, count(*), NULL, NULL, NULL FROM uses GROUP BY channel_name
"""

MESSAGES_PARTITION_AND_CLUSTER = f"""
WITH {MESSAGES_CTE}
SELECT channel_name, month, count(*) AS messages, count(DISTINCT "user") AS authors,
       make_timestamp(min(sent)) AS first_at, make_timestamp(max(sent)) AS last_at
FROM messages GROUP BY ALL
"""

READ_USER_LINES = rf"""
WITH lines AS (
    SELECT regexp_replace(trim(unnest(regexp_split_to_array(content, '[\r\n]')), ' ' || chr(9)),
                          ',$', '') AS line
    FROM user_files),
pages AS (
    SELECT if(json_valid(line) AND line LIKE '{{%', '[' || line || ']', line) AS content FROM lines)
SELECT * FROM (WITH user_files AS (FROM pages), {FILE_USERS} FROM file_users)
"""

CLOSED_ACCOUNTS_ERASURE = r"""
WITH newest AS (
    FROM chat_users WHERE id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST) = 1),
accounts AS (SELECT coalesce(list(DISTINCT id), []) AS closed FROM newest WHERE deleted)
SELECT * EXCLUDE (closed) REPLACE (
    if(list_contains(closed, parent_user_id), 'erased', parent_user_id) AS parent_user_id,
    if(text LIKE '%<@%', array_to_string(
        [if(piece LIKE '<@%>' AND list_contains(closed, regexp_extract(piece, '<@([^|>]+)', 1)),
            '<@erased>', piece)
         FOR piece IN regexp_extract_all(text, '<@[^<>|]+(\|[^<>]*)?>|[^<]+|<')], ''),
       text) AS text,
    [if(r IS NULL, NULL, {'count': r.count, 'name': r.name,
                          'users': [if(list_contains(closed, u), 'erased', u) FOR u IN r.users]})
     FOR r IN reactions] AS reactions,
    make_timestamp(epoch_us(exported_at)) AS exported_at)
FROM chat_messages, accounts
WHERE NOT coalesce(list_contains(closed, "user"), false)
"""
