"""Expressions and CTEs shared by the DuckDB reference queries.

The queries read the tables of an `Export` through views of the same names. They favour
readability over scalability and share no code with the Spark jobs they validate.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = (
    r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

DEFAULT_TAG_PATTERNS = ("<@.+?>", r"<http.+?\|.+?>", "<http.+?>")
STRICT_TAG_PATTERNS = ("<@.+?>", "<http[^>]+>")


def clean(expr: str, tag_patterns: tuple[str, ...] = DEFAULT_TAG_PATTERNS) -> str:
    """Return SQL that normalises a text column, removes matching tags and trims whitespace."""
    expr = f"translate({expr}, chr(160) || chr(8226), ' -')"
    expr = f"replace({expr}, chr(10) || chr(10), chr(10))"
    expr = f"translate({expr}, chr(10) || '''`', ' ')"
    for pattern in tag_patterns:
        expr = f"regexp_replace({expr}, '{pattern}', '', 'gs')"
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def micros(expr: str) -> str:
    """Return SQL that parses an epoch-seconds string into microseconds, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,10}}(\.[0-9]{{1,6}})?')
        THEN TRY_CAST(split_part({expr}, '.', 1) || rpad(split_part({expr}, '.', 2), 6, '0')
                      AS BIGINT) END"""


def datetime_text(microseconds: str) -> str:
    """Return SQL that formats epoch microseconds as a UTC string with second precision."""
    return f"strftime(make_timestamp({microseconds}), '%Y-%m-%d %H:%M:%S')"


def json_field(name: str, sql_type: str) -> str:
    """Return SQL that reads a boolean or integer JSON field of `item`, or null on type mismatch."""
    json_types = "'BOOLEAN'" if sql_type == "BOOLEAN" else "'BIGINT', 'UBIGINT'"
    return f"""CASE WHEN json_type(item, '$.{name}') IN ({json_types})
        THEN TRY_CAST(item ->> '{name}' AS {sql_type}) END AS {name}"""


USER_FLAGS = (
    "deleted",
    "is_admin",
    "is_app_user",
    "is_bot",
    "is_email_confirmed",
    "is_invited_user",
    "is_owner",
    "is_primary_owner",
    "is_restricted",
    "is_ultra_restricted",
)

IS_MESSAGE = "coalesce(subtype, '') NOT IN ('thread_broadcast', 'channel_join')"

MESSAGES_CTE = f"""messages AS (
    SELECT *, strftime(file_date, '%Y-%m') AS month,
           {micros("ts")} AS sent, {micros("thread_ts")} AS thread_sent,
           coalesce(flatten([r.users FOR r IN reactions]), []) AS reactors
    FROM chat_messages WHERE {IS_MESSAGE})"""

REACTION_USES_CTE = f"""{MESSAGES_CTE},
entries AS (SELECT *, unnest(reactions) AS reaction FROM messages),
uses AS (SELECT *, reaction.name AS name, unnest(reaction.users) AS reactor FROM entries)"""

INTERACTIONS_CTE = f"""{REACTION_USES_CTE},
actions AS (
    SELECT 'thread_replies' AS network, "user" AS source, parent_user_id AS target, channel_name
    FROM messages WHERE "user" <> parent_user_id
    UNION ALL
    SELECT 'reactions', reactor, "user", channel_name FROM uses WHERE reactor <> "user"),
strong_links AS (
    SELECT network, source, target, count(*) AS weight FROM actions
    GROUP BY ALL HAVING count(*) >= 10)"""

NAMED_EDGES_CTE = f"""{INTERACTIONS_CTE},
named_links AS (
    SELECT strong_links.*, s.name AS source_name, t.name AS target_name
    FROM strong_links
    LEFT JOIN chat_users s ON s.id = source AND s.id <> 'id'
    LEFT JOIN chat_users t ON t.id = target AND t.id <> 'id'),
nodes AS (
    SELECT network, row_number() OVER (PARTITION BY network ORDER BY label NULLS FIRST) - 1 AS id,
           label
    FROM (SELECT network, source_name AS label FROM named_links
          UNION SELECT network, target_name FROM named_links))"""

CURRENT_NAMES_CTE = """current_names AS (
    SELECT id, name FROM chat_users WHERE id <> 'id'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updated DESC NULLS LAST, name DESC NULLS LAST) = 1)"""

TERMS_CTE = rf"""{MESSAGES_CTE},
roots AS MATERIALIZED (
    SELECT row_number() OVER () AS root, channel_name, ts, file_date,
           regexp_extract_all(lower({clean("text")}), '[\pL\pN_]+') AS words
    FROM messages WHERE parent_user_id IS NULL),
terms AS (
    SELECT root, channel_name, file_date, place, coalesce(lemma, word) AS term
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM roots)
    LEFT JOIN word_lemmas ON form = word
    WHERE length(term) >= 3 AND NOT regexp_full_match(term, '\pN+')
      AND coalesce(lemma, word) NOT IN (SELECT term FROM stop_words)
      AND term NOT IN ('use', 'run', 'try', 'work', 'create', 'start', 'help', 'find', 'need',
                       'week', 'error', 'issue', 'question', 'video', 'file', 'course', 'datum',
                       'hello'))"""

# Parse a file's content into JSON objects; null unless it is an array containing only objects.
JSON_OBJECTS_EXPR = """CASE WHEN NOT json_valid(content) THEN NULL
    WHEN json_type(content) = 'ARRAY'
         AND len([t FOR t IN json_type(content, '$[*]') IF t <> 'OBJECT']) = 0
    THEN json_extract(content, '$[*]') END"""

DAY_FILES_CTE = r"""day_files AS (
    SELECT *, split_part(path, '/', 1) AS channel_name,
           TRY_CAST(left(split_part(path, '/', 2), 10) AS DATE) AS file_date,
           left(split_part(path, '/', 2), 7) AS month
    FROM message_files
    WHERE regexp_full_match(path, '[^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2}\.json')
      AND file_date >= DATE '0001-01-01')"""

_REACTIONS_TYPE = '[{"count": "BIGINT", "name": "VARCHAR", "users": ["VARCHAR"]}]'

FILE_RECORDS = f"""{DAY_FILES_CTE},
latest AS MATERIALIZED (
    SELECT *, {JSON_OBJECTS_EXPR} AS objects, count(*) OVER (PARTITION BY path) AS deliveries
    FROM day_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY delivered_at DESC, file_id DESC) = 1),
file_records AS (
    SELECT channel_name, file_date, month,
           item ->> 'client_msg_id' AS client_msg_id, item ->> 'parent_user_id' AS parent_user_id,
           item ->> 'text' AS text, item ->> 'type' AS type, item ->> 'subtype' AS subtype,
           item ->> 'user' AS "user", item ->> 'ts' AS ts, item ->> 'thread_ts' AS thread_ts,
           {json_field("reply_count", "INTEGER")},
           CASE WHEN json_type(item, '$.reactions') = 'ARRAY'
                THEN json_transform(item -> 'reactions', '{_REACTIONS_TYPE}') END AS reactions,
           item
    FROM (SELECT channel_name, file_date, month, unnest(objects) AS item FROM latest)
    WHERE coalesce(item ->> 'ts', item ->> 'user') IS NOT NULL),
file_messages AS (SELECT * FROM file_records WHERE {IS_MESSAGE})"""

FILE_USERS = f"""file_users AS (
    SELECT item ->> 'id' AS id,
           {", ".join(json_field(flag, "BOOLEAN") for flag in USER_FLAGS)},
           item ->> 'name' AS name, item ->> 'real_name' AS real_name,
           item ->> 'tz' AS tz, item ->> 'tz_label' AS tz_label,
           {json_field("tz_offset", "INTEGER")}, {json_field("updated", "BIGINT")}
    FROM (SELECT unnest({JSON_OBJECTS_EXPR}) AS item FROM user_files)
    WHERE (item ->> 'id') IS NOT NULL)"""
