"""Naive DuckDB SQL reference queries for the deterministic corpus jobs, using default options."""

_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_DOCS_CTE = """docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
        coalesce(doc_id, 9223372036854775807) AS place
    FROM documents)"""
_LINES_CTE = """lines AS (
    SELECT row, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT row, string_split(text, chr(10)) AS parts FROM docs))"""

COMMON_LINES_DROPPED = rf"""
WITH {_DOCS_CTE}, {_LINES_CTE},
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_ASCII}) AS key
    FROM lines JOIN (SELECT row, doc_id, sha256(text) AS digest FROM docs) USING (row)),
common AS (
    SELECT key, true AS dropped FROM keyed WHERE key <> ''
    GROUP BY key HAVING count(DISTINCT (doc_id, digest)) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (dropped IS NULL), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY row, doc_id
"""

REPEATED_STRINGS_REMOVED = f"""
WITH {_DOCS_CTE},
bytes AS (
    SELECT row, place, unnest(pairs) AS byte, generate_subscripts(pairs, 1) AS position
    FROM (SELECT *, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM docs)),
windows AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes),
judged AS (
    SELECT *, length(content) = 100 AND place > min(place) OVER (PARTITION BY content) AS repeats
    FROM windows),
covered AS (
    SELECT row, position, byte,
        bool_or(repeats) OVER (PARTITION BY row ORDER BY position ROWS 49 PRECEDING) AS removed
    FROM judged),
edged AS (
    SELECT *,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY row ORDER BY position) AS opens
    FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY position) FILTER (NOT removed), '')))
        AS kept_sha256
FROM docs LEFT JOIN edged USING (row) GROUP BY row, doc_id
"""

QUALITY_VERDICTS = rf"""
WITH {_DOCS_CTE}, {_LINES_CTE},
listed AS (SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM docs),
words AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM listed),
phrases AS (
    SELECT row, position, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY row ORDER BY position)),
repeats AS (
    SELECT row, count(DISTINCT position + step) AS n
    FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row, phrase) > 1), range(3) t(step)
    GROUP BY row),
filled AS (
    SELECT row, count(*) AS n, count(DISTINCT line) AS different,
        count(*) FILTER (words[1] IN ('-', '*', '•', '·')) AS bullets,
        count(*) FILTER (regexp_matches(words[-1], '(\.\.\.|…)$')) AS ellipses
    FROM (SELECT *, regexp_extract_all(line, {_WORD_PATTERN}) AS words FROM lines)
    WHERE len(words) > 0 GROUP BY row),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(filled.n - different, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
        coalesce(filled.n, 0) AS n_lines, coalesce(bullets, 0) AS n_bullet_lines,
        coalesce(ellipses, 0) AS n_ellipsis_lines,
        len([w FOR w IN words IF regexp_matches(w, '[A-Za-z]|[^\x00-\xBF]')]) AS n_letter_words,
        len(regexp_extract_all(text, '[A-Z]')) AS n_capitals
    FROM listed LEFT JOIN repeats USING (row) LEFT JOIN filled USING (row)),
failed AS (
    SELECT *, (n_words < 50)::BIGINT
        + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 10 * n_words)::INT
        + 8 * (100 * n_dup_lines > 50 * n_lines)::INT
        + 16 * (word_chars < 3 * n_words OR word_chars > 10 * n_words)::INT
        + 32 * (100 * n_letter_words < 80 * n_words)::INT
        + 64 * (100 * n_bullet_lines > 90 * n_lines)::INT
        + 128 * (100 * n_ellipsis_lines > 30 * n_lines)::INT
        + 256 * (100 * n_capitals > 40 * word_chars)::INT AS failures
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures & 3 <> 0 AS base_failed, failures = 0 AS kept, n_lines, n_bullet_lines,
    n_ellipsis_lines, n_letter_words, n_capitals, failures, 'v2' AS policy
FROM failed
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_DOCS_CTE},
words AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n
    FROM (
        SELECT row, regexp_extract_all(translate(text, {_LOWER_ASCII}), {_WORD_PATTERN}) AS words
        FROM docs)),
shingles AS MATERIALIZED (
    SELECT DISTINCT row, string_agg(word, ' ') OVER (
        PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY position <= greatest(1, n - 4)),
sizes AS (SELECT row, count(*) AS n FROM shingles GROUP BY row),
links AS MATERIALIZED (
    SELECT shared.row, other
    FROM (
        SELECT a.row, b.row AS other, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle) WHERE a.row <> b.row GROUP BY ALL) shared
    JOIN sizes a USING (row) JOIN sizes b ON b.row = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached(row, doc_id) AS (
    SELECT row, doc_id FROM docs UNION SELECT other, doc_id FROM reached JOIN links USING (row))
SELECT doc_id, coalesce(n, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row = docs.row) AS component_id,
    (SELECT count(*) FROM links WHERE links.row = docs.row) AS n_links
FROM docs LEFT JOIN sizes USING (row)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id THEN first_id END
        AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""
