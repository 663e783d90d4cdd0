"""DuckDB reference SQL for the network queries."""

from threadlake.queries.shared_sql import (
    INTERACTIONS_CTE,
    MESSAGES_CTE,
    NAMED_EDGES_CTE,
)

_STRONG_EDGES_CTE = f"""{INTERACTIONS_CTE},
strong_ties AS MATERIALIZED (
    SELECT source, target
    FROM (SELECT source, target FROM actions UNION ALL SELECT target, source FROM actions)
    GROUP BY ALL HAVING count(*) >= 10)"""

REPLY_EDGES_NAMED = f"""
WITH {NAMED_EDGES_CTE} SELECT * EXCLUDE (network) FROM named_links WHERE network = 'thread_replies'
"""

REACTION_EDGES_NAMED = f"""
WITH {NAMED_EDGES_CTE} SELECT * EXCLUDE (network) FROM named_links WHERE network = 'reactions'
"""

EDGE_WEIGHT_DISTRIBUTION = f"""
WITH {NAMED_EDGES_CTE} SELECT network, weight, count(*) AS distribution FROM named_links GROUP BY ALL
"""

NETWORK_NODES = f"WITH {NAMED_EDGES_CTE} SELECT * FROM nodes"

WORKSPACE_NETWORK = f"""
WITH {INTERACTIONS_CTE}
SELECT least(source, target) AS user_a, greatest(source, target) AS user_b,
       count(*) FILTER (network = 'thread_replies') AS replies,
       count(*) FILTER (network = 'reactions') AS reactions, count(*) AS weight,
       count(DISTINCT channel_name) AS channels, count(DISTINCT source) = 2 AS mutual
FROM actions GROUP BY user_a, user_b
"""

DIRECTED_USER_DEGREES = f"""
WITH {INTERACTIONS_CTE},
sent AS (
    SELECT source AS user_id, list(DISTINCT target) AS targets, count(*) AS n
    FROM actions GROUP BY source),
received AS (
    SELECT target AS user_id, list(DISTINCT source) AS sources, count(*) AS n
    FROM actions GROUP BY target)
SELECT user_id, coalesce(len(targets), 0) AS out_degree, coalesce(len(sources), 0) AS in_degree,
       coalesce(sent.n, 0) AS out_weight, coalesce(received.n, 0) AS in_weight,
       coalesce(len(list_intersect(targets, sources)), 0) AS mutual
FROM sent FULL JOIN received USING (user_id)
"""

CHANNEL_NETWORK_SUMMARY = f"""
WITH {INTERACTIONS_CTE},
pairs AS (SELECT channel_name, source, target, count(*) AS n FROM actions GROUP BY ALL)
SELECT p.channel_name, sum(p.n)::BIGINT AS actions,
       len(list_distinct(list(p.source) || list(p.target))) AS users, count(*) AS links,
       count(*) FILTER (p.n >= 10) AS strong_links, links / (users * (users - 1)) AS density,
       count(back.n) / links AS reciprocity
FROM pairs p LEFT JOIN pairs back
     ON back.channel_name = p.channel_name AND back.source = p.target AND back.target = p.source
GROUP BY p.channel_name
"""

MENTION_EDGES = rf"""
WITH {MESSAGES_CTE},
found AS (
    SELECT message, "user" AS source,
           unnest(regexp_extract_all(text, '<@([A-Z0-9]+)(\|[^<>]*)?>', 1)) AS target
    FROM (SELECT *, row_number() OVER () AS message FROM messages))
SELECT source, target, count(*) AS mentions, count(DISTINCT message) AS messages
FROM found WHERE source <> target GROUP BY ALL
"""

USER_TRIANGLES = f"""
WITH {INTERACTIONS_CTE},
neighbours AS MATERIALIZED (
    SELECT source, target FROM actions UNION SELECT target, source FROM actions),
closed AS (
    SELECT a.source AS user_id, count(*) AS n
    FROM neighbours a
    JOIN neighbours b ON b.source = a.source AND a.target < b.target
    JOIN neighbours c ON c.source = a.target AND c.target = b.target
    GROUP BY a.source)
SELECT user_id, degree, coalesce(n, 0) AS triangles,
       if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM (SELECT source AS user_id, count(*) AS degree FROM neighbours GROUP BY source)
LEFT JOIN closed USING (user_id)
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE {_STRONG_EDGES_CTE},
joined (user_id, other) AS (
    SELECT source, source FROM strong_ties GROUP BY source HAVING source < min(target)
    UNION
    SELECT target, other FROM joined JOIN strong_ties ON source = user_id)
SELECT user_id, min(other) AS component, count(*) OVER (PARTITION BY min(other)) AS size
FROM joined GROUP BY user_id
"""
