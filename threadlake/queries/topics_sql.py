"""DuckDB SQL queries for the term reports."""

from threadlake.queries.shared_sql import TERMS_CTE

_TERM_PAIRS = f"""{TERMS_CTE},
pairs AS (
    SELECT first_term, second_term, count(*) AS occurrences
    FROM (SELECT term AS first_term,
                 lead(term) OVER (PARTITION BY root ORDER BY place) AS second_term FROM terms)
    WHERE second_term IS NOT NULL GROUP BY ALL)"""

MESSAGE_TERMS = f"""
WITH {TERMS_CTE}
SELECT channel_name, ts, coalesce(found, []) AS terms
FROM roots LEFT JOIN (SELECT root, list(term ORDER BY place) AS found FROM terms GROUP BY root)
USING (root)
"""

WORD_PAIR_COUNTS = f"""
WITH {_TERM_PAIRS}
SELECT first_term || ' ' || second_term AS pair, occurrences,
       row_number() OVER (ORDER BY occurrences DESC, pair)::INTEGER AS rank
FROM pairs QUALIFY rank <= 200
"""

WORD_COLLOCATIONS = f"""
WITH {_TERM_PAIRS},
margins AS (
    SELECT *, occurrences::DOUBLE AS o,
           sum(occurrences) OVER (PARTITION BY first_term)::DOUBLE AS a,
           sum(occurrences) OVER (PARTITION BY second_term)::DOUBLE AS b,
           sum(occurrences) OVER ()::DOUBLE AS n
    FROM pairs),
cells AS (
    SELECT first_term, second_term, occurrences,
           unnest([o, a - o, b - o, n - a - b + o]) AS observed,
           unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM margins WHERE o * n > a * b)
SELECT first_term, second_term, occurrences, 2 * sum(observed * ln(observed / expected)) AS score
FROM cells WHERE observed > 0 GROUP BY ALL HAVING score > 30
"""

CHANNEL_DISTINCTIVE_TERMS = f"""
WITH {TERMS_CTE},
counts AS (
    SELECT channel_name, term, count(*) AS occurrences,
           count(*) OVER (PARTITION BY term) AS channels,
           (SELECT count(DISTINCT channel_name) FROM terms) AS all_channels
    FROM terms GROUP BY channel_name, term)
SELECT channel_name, term, occurrences, channels,
       occurrences * ln(all_channels / channels) AS score,
       row_number() OVER (PARTITION BY channel_name ORDER BY round(score, 6) DESC, term)::INTEGER
           AS rank
FROM counts WHERE channels < all_channels QUALIFY rank <= 10
"""

TRENDING_TERMS = f"""
WITH {TERMS_CTE},
counts AS (
    SELECT date_trunc('month', file_date) AS first_day, term, count(*) AS n FROM terms GROUP BY ALL)
SELECT strftime(cur.first_day, '%Y-%m') AS month, cur.term, cur.n AS occurrences,
       coalesce(earlier.n, 0) AS previous, (cur.n + 1) / (previous + 1) AS growth,
       row_number() OVER (PARTITION BY cur.first_day ORDER BY growth DESC, cur.n DESC, cur.term)
           ::INTEGER AS rank
FROM counts cur
LEFT JOIN counts earlier
       ON earlier.term = cur.term AND earlier.first_day = cur.first_day - INTERVAL 1 MONTH
WHERE cur.n >= 5 AND growth > 1
  AND cur.first_day - INTERVAL 1 MONTH IN (SELECT first_day FROM counts)
QUALIFY rank <= 10
"""
