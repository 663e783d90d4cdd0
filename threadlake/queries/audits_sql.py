"""DuckDB reference SQL for the export audit queries."""

from threadlake.queries.shared_sql import (
    DAY_FILES_CTE,
    FILE_RECORDS,
    IS_MESSAGE,
    MESSAGES_CTE,
    JSON_OBJECTS_EXPR,
    USER_FLAGS,
    REACTION_USES_CTE,
    clean,
    datetime_text,
    micros,
)

MESSAGE_FILE_VALIDATION = f"""
WITH {FILE_RECORDS}
SELECT file_id, message_files.path,
       CASE WHEN day_files.path IS NULL THEN 'ignored' WHEN latest.path IS NULL THEN 'superseded'
            WHEN objects IS NULL THEN 'damaged' WHEN len(objects) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       len(objects) AS records,
       len([o FOR o IN objects IF coalesce(o ->> 'ts', o ->> 'user') IS NOT NULL]) AS accepted,
       len([o FOR o IN objects IF coalesce(o ->> 'ts', o ->> 'user') IS NULL]) AS rejected
FROM message_files LEFT JOIN day_files USING (file_id) LEFT JOIN latest USING (file_id)
"""

SLICE_AVAILABILITY = f"""
WITH {DAY_FILES_CTE},
present AS (SELECT channel_name, month, count(DISTINCT path) AS n FROM day_files GROUP BY ALL),
requests AS (
    SELECT request_id, channel_name,
           CASE WHEN regexp_full_match(logical_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND TRY_CAST(logical_date AS DATE) >= DATE '0001-01-01'
                THEN left(logical_date, 7) END AS month
    FROM load_requests)
SELECT request_id, channel_name, month, coalesce(n, 0) AS files,
       CASE WHEN channel_name IS NULL OR month IS NULL THEN 'invalid'
            WHEN n IS NULL THEN 'skip' ELSE 'load' END AS decision
FROM requests LEFT JOIN present USING (channel_name, month)
"""

CHANNEL_FILE_SPAN = f"""
WITH {DAY_FILES_CTE},
days AS (
    SELECT *, lead(file_date) OVER (PARTITION BY channel_name ORDER BY file_date) AS next_date
    FROM (SELECT DISTINCT channel_name, file_date FROM day_files))
SELECT channel_name, min(file_date) AS first_date, max(file_date) AS last_date,
       count(*) AS days_with_file, max(file_date) - min(file_date) + 1 - count(*) AS missing_days,
       coalesce(max(next_date - file_date - 1), 0) AS longest_gap
FROM days GROUP BY channel_name
"""

EXPORT_FIELD_INVENTORY = f"""
WITH {FILE_RECORDS},
items AS (
    SELECT 'messages' AS source, file_id, unnest(objects) AS item FROM latest
    UNION ALL SELECT 'users', file_id, unnest({JSON_OBJECTS_EXPR}) FROM user_files),
fields AS (
    SELECT source, file_id, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
    FROM items)
SELECT source, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT file_id) AS files,
       CASE source
            WHEN 'messages' THEN field IN ('client_msg_id', 'parent_user_id', 'text', 'type',
                'subtype', 'user', 'ts', 'thread_ts', 'reply_count', 'reactions')
            ELSE field IN ('id', 'name', 'real_name', 'tz', 'tz_label', 'tz_offset', 'updated')
                OR field IN {USER_FLAGS} END AS declared
FROM fields GROUP BY ALL
"""

DISTINCT_MESSAGE_VALUES = f"""
WITH {FILE_RECORDS}
SELECT field, value, count(*) AS occurrences
FROM (SELECT 'type' AS field, type AS value FROM file_records
      UNION ALL SELECT 'subtype', subtype FROM file_records
      UNION ALL SELECT 'topic', item ->> 'topic' FROM file_records
      UNION ALL SELECT 'reaction_name', unnest([r.name FOR r IN reactions]) FROM file_messages)
GROUP BY ALL
"""

MESSAGE_SPLIT_COUNTS = f"""
SELECT channel_name, count(*) AS raw_rows,
       count(*) FILTER (subtype = 'thread_broadcast') AS broadcasts,
       count(*) FILTER (subtype = 'channel_join') AS joins,
       count(*) FILTER ({IS_MESSAGE}) AS messages,
       count(*) FILTER ({IS_MESSAGE} AND parent_user_id IS NULL) AS root_messages,
       count(parent_user_id) FILTER ({IS_MESSAGE}) AS thread_replies
FROM chat_messages GROUP BY channel_name
"""

UNUSED_COLUMNS = f"WITH {MESSAGES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS row_count,
               count("{column}") AS filled, filled = 0 AS unused
        FROM messages WHERE parent_user_id {null_check}"""
    for dataset, null_check in (
        ("root_messages", "IS NULL"),
        ("thread_replies", "IS NOT NULL"),
    )
    for column in (
        "client_msg_id parent_user_id reactions reply_count subtype text thread_ts ts user".split()
    )
)

MESSAGE_QUALITY_AUDIT = f"""
WITH {MESSAGES_CTE},
judged AS (
    SELECT channel_name, client_msg_id IS NULL AS missing_client_msg_id,
           text IS NULL AS missing_text, "user" IS NULL AS missing_user,
           "user" IS NOT NULL AND NOT EXISTS (FROM chat_users WHERE id = m."user") AS unknown_user,
           sent IS NULL AS invalid_ts,
           parent_user_id IS NOT NULL AND thread_sent IS NULL AS invalid_thread_ts,
           sent IS NOT NULL AND count(*) OVER (PARTITION BY channel_name, ts) > 1 AS repeated_key
    FROM messages m)
SELECT channel_name, rule, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (channel_name)) INTO NAME rule VALUE broken)
GROUP BY ALL
"""

REACTION_COUNT_GAPS = f"""
WITH {REACTION_USES_CTE},
sizes AS (
    SELECT reaction.name AS name, coalesce(reaction.count, 0)::HUGEINT AS claimed,
           coalesce(len(reaction.users), 0) AS size
    FROM entries WHERE reaction.name IS NOT NULL)
SELECT name, count(*) AS entries, sum(claimed)::BIGINT AS stated, sum(size)::BIGINT AS listed,
       sum(greatest(claimed - size, 0))::BIGINT AS unlisted,
       count(*) FILTER (size = 0) AS empty_entries
FROM sizes GROUP BY name
"""

LATE_ARRIVAL_REPORT = """
SELECT channel_name, strftime(file_date, '%Y-%m') AS month, count(*) AS row_count,
       count(*) FILTER (arrived >= date_trunc('month', file_date) + INTERVAL '1 month 1 day')
           AS late_rows,
       max(arrived::DATE - file_date)::INTEGER AS max_delay_days,
       max(arrived) AS last_exported_at, late_rows > 0 AS needs_reload
FROM (SELECT *, make_timestamp(epoch_us(exported_at)) AS arrived FROM chat_messages)
GROUP BY channel_name, month
"""

_DATASET_ROWS_SQL = f"""
WITH {FILE_RECORDS},
cleaned AS MATERIALIZED (
    SELECT * REPLACE ({clean("text")} AS text, reply_count::VARCHAR AS reply_count),
           {datetime_text(micros("ts"))} AS sent, {datetime_text(micros("thread_ts"))} AS began
    FROM file_messages),
entries AS (SELECT *, unnest(reactions) AS reaction FROM cleaned)
SELECT dataset, channel_name, month, fields, count(*) AS copies FROM (
    SELECT 'messages' AS dataset, channel_name, month,
           [client_msg_id, parent_user_id, text, "user", ts, thread_ts, reply_count] AS fields
    FROM cleaned
    UNION ALL
    SELECT 'root_messages', channel_name, month, [client_msg_id, text, "user", sent, reply_count]
    FROM cleaned WHERE parent_user_id IS NULL
    UNION ALL
    SELECT 'thread_replies', channel_name, month,
           [client_msg_id, parent_user_id, text, "user", sent, began, reply_count]
    FROM cleaned WHERE parent_user_id IS NOT NULL
    UNION ALL
    SELECT 'reactions', channel_name, month,
           [client_msg_id, "user", reaction.name, unnest(reaction.users)]
    FROM entries)
GROUP BY ALL
"""

LAKE_RECONCILIATION = f"""
WITH early_files AS (FROM message_files WHERE delivered_at < TIMESTAMPTZ '2021-10-01 00:00:00+00'),
loaded AS (WITH message_files AS (FROM early_files) SELECT * FROM ({_DATASET_ROWS_SQL})),
tallies AS (
    SELECT dataset, channel_name, month, fields, sum(have) AS have, sum(want) AS want
    FROM (SELECT *, copies AS have, 0 AS want FROM loaded
          UNION ALL SELECT *, 0, copies FROM ({_DATASET_ROWS_SQL}))
    GROUP BY ALL)
SELECT dataset, channel_name, month, sum(have)::BIGINT AS stored_rows,
       sum(want)::BIGINT AS expected_rows, sum(greatest(want - have, 0))::BIGINT AS missing,
       sum(greatest(have - want, 0))::BIGINT AS surplus
FROM tallies GROUP BY ALL
"""
