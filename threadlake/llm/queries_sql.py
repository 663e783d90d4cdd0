"""DuckDB reference queries for the corpus operations that can be expressed in SQL.

They implement the definitions directly, evaluating every window and rule, so they are only
suitable for small corpora. Each query is keyed by `documents.doc_id`.
"""

from __future__ import annotations

REPEATED_SUBSTRINGS = r"""
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes
    FROM documents
), chunks AS (
    SELECT doc_id, origin, substring(digits, 2 * origin + 1, 2 * (100 + 99)) AS digits
    FROM (SELECT doc_id, digits, unnest(range(0, n_bytes, 100)) AS origin FROM texts)
), windows AS (
    SELECT doc_id, origin + step AS start, substring(digits, 2 * step + 1, 2 * 100) AS digits
    FROM (SELECT *, unnest(range(least(100, length(digits) // 2))) AS step FROM chunks)
), judged AS (
    SELECT doc_id, start, digits[:2] AS byte, length(digits) = 2 * 100
        AND row_number() OVER (PARTITION BY digits ORDER BY doc_id, start) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY start ROWS 99 PRECEDING) AS gone
    FROM judged
), spans AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY start) AS opens
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY start) FILTER (NOT gone), '')))
        AS kept_sha256
FROM texts LEFT JOIN spans USING (doc_id)
GROUP BY doc_id, n_bytes
"""

# Each `stretch` runs from the end of one match to the end of the next, so the running sum of
# their lengths gives the end offset of each match.
SECRET_SPANS = r"""
WITH rules(number, kind, context, secret, min_bytes) AS (VALUES
    (1, 'assign', '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?',
        '[A-Za-z0-9+/_.=-]+', 8),
    (2, 'access', '', 'AKIA[A-Z0-9]+', 16),
    (3, 'hex', '', '[0-9a-f]+', 32),
    (4, 'bearer', '(?i:authorization: *bearer +)', '[A-Za-z0-9+/_.~=-]+', 16),
    (5, 'service_token', '', '(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza)[\w-]+', 24),
    (6, 'web_token', '', 'eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+', 1),
    (7, 'url_login', '://', '[^\s\v:/@]+:[^\s\v/@]+@', 1),
    (8, 'private_key', '', '-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*', 1)
), searched AS (
    SELECT doc_id, number, kind, min_bytes,
        '(?s).*?(' || context || '(' || secret || '))' AS pattern,
        regexp_extract_all(text, pattern) AS stretches,
        regexp_extract_all(text, pattern, 1) AS wholes,
        regexp_extract_all(text, pattern, 2) AS secrets
    FROM documents, rules
), matches AS (
    SELECT doc_id, number, kind, min_bytes, generate_subscripts(secrets, 1) AS place,
        length(unnest(stretches)) AS stretch, unnest(wholes) AS whole, unnest(secrets) AS secret
    FROM searched
), spans AS (
    SELECT doc_id, number, sum(stretch) OVER (PARTITION BY doc_id, number ORDER BY place) AS stop,
        stop - length(CASE WHEN kind = 'assign' THEN whole ELSE secret END) AS start,
        concat_ws(':', kind, start, stop) AS span
    FROM matches
    QUALIFY strlen(secret) >= min_bytes
)
SELECT doc_id, count(*) FILTER (number = 1) AS n_assign, count(*) FILTER (number = 2) AS n_access,
    count(*) FILTER (number = 3) AS n_hex,
    sha256(coalesce(string_agg(span, ',' ORDER BY start, number) FILTER (number <= 3), ''))
        AS base_sha256,
    coalesce(string_agg(span, ',' ORDER BY start, number), '') AS spans
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, string_split(body, chr(10)) AS lines,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS t
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT * FROM triples WHERE t IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, t) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words,
        row_number() OVER (PARTITION BY doc_id, line) > 1 AS again,
        len([w FOR w IN words IF w IN ('|', '/', '>', '>>', '»', '›', '·', '•', '::')])
            > 0.25 * len(words) AS navigation,
        len(words) <= 30 AND regexp_matches(lower(line),
            'all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)'
            || '|(uses?|accept( all)?) cookies|enable javascript|javascript is (disabled|required)'
            || '|skip to (main )?content|our newsletter|click here|lorem ipsum') AS boilerplate,
        length(line) - length(regexp_replace(line, '[#*$%&|<>]|!!|\?\?', '', 'g'))
            > 0.1 * length(line) AS noisy,
        regexp_matches(line, '[.!?…。！？؟।]( |["'')\]”’»」]*[\s\v\x1C-\x1F\x85\pZ]*$)') AS sentence
    FROM (SELECT doc_id, unnest(lines) AS line FROM texts)
    WHERE len(words) > 0
), losses AS (
    SELECT doc_id, count(*) FILTER (again) AS duplicates,
        sum(strlen(line)) FILTER (again OR navigation OR boilerplate OR noisy OR NOT sentence)
            AS lost
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND coalesce(lost, 0) <= 0.4 * strlen(body) AS kept,
    coalesce(lost, 0) / greatest(strlen(body), 1) AS lost_share
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
"""

# N-grams that are consecutive in both a document and a benchmark item merge into one longer match.
BENCHMARK_OVERLAPS = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, NULL AS item_id, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), items AS MATERIALIZED (
    SELECT row_number() OVER () AS item, item_id, words, least(len(words), 10) AS width
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), item_windows AS (
    SELECT item, item_id, width, item_start, words[item_start + 1 : item_start + width] AS run
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS item_start FROM items)
), suffixes AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM texts WHERE item_id IS NULL
    )
), hits AS (
    SELECT doc_id, start, item, item_id, width, start - item_start AS shift,
        start - row_number() OVER (PARTITION BY doc_id, item, shift ORDER BY start) AS island
    FROM (SELECT *, ahead[:width] AS run FROM suffixes, (SELECT DISTINCT width FROM items))
    JOIN item_windows USING (width, run)
), coverage AS (
    SELECT doc_id, count(DISTINCT place) AS covered, list_sort(list(DISTINCT item_id)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM hits)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(matched) AS matched
    FROM (
        SELECT doc_id, count(*) + width - 1 AS matched
        FROM hits GROUP BY doc_id, item, width, shift, island
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    n_hit > 0 AS contaminated, coalesce(matched, 0)::INTEGER AS longest_match
FROM texts LEFT JOIN coverage USING (doc_id) LEFT JOIN longest USING (doc_id)
WHERE item_id IS NULL
"""
