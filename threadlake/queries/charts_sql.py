"""DuckDB reference SQL for the dashboard queries."""

from threadlake.queries.networks_sql import EDGE_WEIGHT_DISTRIBUTION
from threadlake.queries.shared_sql import (
    INTERACTIONS_CTE,
    FILE_RECORDS,
    FILE_USERS,
    MESSAGES_CTE,
    NAMED_EDGES_CTE,
    TERMS_CTE,
    REACTION_USES_CTE,
)
from threadlake.queries.topics_sql import WORD_COLLOCATIONS

MESSAGE_COUNTS_OVER_TIME = f"""
WITH {MESSAGES_CTE},
daily AS (
    SELECT if(parent_user_id IS NULL, 'messages_daily', 'thread_replies_daily') AS series,
           strftime(make_timestamp(sent), '%Y-%m-%d') AS period, count(*)::DOUBLE AS events
    FROM messages WHERE sent IS NOT NULL GROUP BY ALL)
SELECT * FROM daily
UNION ALL
SELECT 'messages_monthly_mean', left(period, 7), avg(events) FROM daily
WHERE series = 'messages_daily' GROUP BY left(period, 7)
"""

USER_TIMEZONES_TOP30 = """
SELECT tz, tz_label, count(*) AS users,
       row_number() OVER (ORDER BY count(*) DESC, tz, tz_label)::INTEGER AS rank
FROM chat_users WHERE id IS NOT NULL AND tz IS NOT NULL AND tz_label IS NOT NULL
GROUP BY tz, tz_label QUALIFY rank <= 30
"""

REACTIONS_TOP10 = f"""
WITH {REACTION_USES_CTE}
SELECT name, count(*) AS uses, row_number() OVER (ORDER BY count(*) DESC, name)::INTEGER AS rank
FROM uses WHERE name IS NOT NULL GROUP BY name QUALIFY rank <= 10
"""

WORD_CLOUD_TERMS = f"""
WITH {TERMS_CTE}
SELECT term, count(*) AS occurrences, count(*) / max(count(*)) OVER () AS relative,
       row_number() OVER (ORDER BY count(*) DESC, term)::INTEGER AS rank
FROM terms GROUP BY term QUALIFY rank <= 200
"""

WORD_CLOUD_PHRASES = f"""
WITH {TERMS_CTE},
phrases AS MATERIALIZED ({WORD_COLLOCATIONS}),
contexts AS (
    SELECT lag(term) OVER in_text AS earlier, term, lead(term) OVER in_text AS later
    FROM terms WINDOW in_text AS (PARTITION BY root ORDER BY place)),
entries AS (
    SELECT first_term || ' ' || second_term AS term, occurrences AS n FROM phrases
    UNION ALL
    SELECT term, count(*) FROM contexts
    ANTI JOIN phrases ending ON ending.first_term = earlier AND ending.second_term = term
    ANTI JOIN phrases opening ON opening.first_term = term AND opening.second_term = later
    GROUP BY term)
SELECT term, n::BIGINT AS occurrences, n / max(n) OVER () AS relative,
       row_number() OVER (ORDER BY n DESC, term)::INTEGER AS rank
FROM entries QUALIFY rank <= 200
"""

CHANNEL_REACTIONS_TOP10 = f"""
WITH {REACTION_USES_CTE}
SELECT channel_name, name, count(*) AS uses,
       row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, name)::INTEGER AS rank
FROM uses WHERE name IS NOT NULL GROUP BY channel_name, name QUALIFY rank <= 10
"""

CHANNEL_WORD_CLOUDS = f"""
WITH {TERMS_CTE}
SELECT channel_name, term, count(*) AS occurrences,
       count(*) / max(count(*)) OVER (PARTITION BY channel_name) AS relative,
       row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, term)::INTEGER AS rank
FROM terms GROUP BY channel_name, term QUALIFY rank <= 200
"""

CHANNEL_NETWORK_GRAPHS = f"""
WITH {INTERACTIONS_CTE},
named AS (
    SELECT links.*, s.name AS source_name, t.name AS target_name
    FROM (SELECT *, count(*) AS weight FROM actions GROUP BY ALL HAVING count(*) >= 10) links
    LEFT JOIN chat_users s ON s.id = source AND s.id <> 'id'
    LEFT JOIN chat_users t ON t.id = target AND t.id <> 'id'),
nodes AS (
    SELECT *, row_number() OVER (
        PARTITION BY channel_name, network ORDER BY label NULLS FIRST) - 1 AS id
    FROM (SELECT channel_name, network, source_name AS label FROM named
          UNION SELECT channel_name, network, target_name FROM named))
SELECT l.channel_name, l.network, f.id AS from_id, t.id AS to_id, f.label AS from_label,
       t.label AS to_label, weight AS value, weight::VARCHAR AS title
FROM named l
JOIN nodes f ON f.channel_name = l.channel_name AND f.network = l.network
            AND f.label = source_name
JOIN nodes t ON t.channel_name = l.channel_name AND t.network = l.network
            AND t.label IS NOT DISTINCT FROM target_name
QUALIFY row_number() OVER (
    PARTITION BY l.channel_name, l.network, least(f.id, t.id), greatest(f.id, t.id)
    ORDER BY f.id, target, source) = 1
"""


def _build_graph_sql(network: str) -> str:
    return f"""
WITH {NAMED_EDGES_CTE}
SELECT f.id AS from_id, t.id AS to_id, f.label AS from_label, t.label AS to_label,
       weight AS value, weight::VARCHAR AS title
FROM named_links l
JOIN nodes f ON f.network = l.network AND f.label = source_name
JOIN nodes t ON t.network = l.network AND t.label IS NOT DISTINCT FROM target_name
WHERE l.network = '{network}'
QUALIFY row_number() OVER (
    PARTITION BY least(f.id, t.id), greatest(f.id, t.id) ORDER BY f.id, target, source) = 1
"""


REPLY_NETWORK_GRAPH = _build_graph_sql("thread_replies")

REACTION_NETWORK_GRAPH = _build_graph_sql("reactions")

DASHBOARD_REFRESH = f"""
SELECT 'message_counts' AS artifact, series AS item, period AS detail, events AS value
FROM ({MESSAGE_COUNTS_OVER_TIME})
UNION ALL SELECT 'time_zones', tz, tz_label, users FROM ({USER_TIMEZONES_TOP30})
UNION ALL SELECT 'popular_reactions', name, NULL, uses FROM ({REACTIONS_TOP10})
UNION ALL SELECT 'word_cloud', term, NULL, occurrences FROM ({WORD_CLOUD_TERMS})
UNION ALL SELECT if(network = 'reactions', 'reaction_weights', 'reply_weights'), weight::VARCHAR,
                 NULL, distribution FROM ({EDGE_WEIGHT_DISTRIBUTION})
UNION ALL SELECT 'reply_graph', from_label, to_label, value FROM ({REPLY_NETWORK_GRAPH})
UNION ALL SELECT 'reaction_graph', from_label, to_label, value FROM ({REACTION_NETWORK_GRAPH})
"""

EXPORT_TO_DASHBOARD = f"""
WITH {FILE_RECORDS}, {FILE_USERS},
chat_messages AS MATERIALIZED (SELECT * EXCLUDE (month, item) FROM file_records),
chat_users AS MATERIALIZED (SELECT * FROM file_users)
SELECT * FROM ({DASHBOARD_REFRESH})
"""
