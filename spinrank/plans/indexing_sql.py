"""DuckDB reference queries for the indexing jobs."""

from spinrank.plans.common_sql import BASE_TABLES

_ID_INDEX_CTES = f"""{BASE_TABLES},
mentions AS (
    SELECT split, 'user' AS kind, user_id AS id FROM all_pairs
    UNION ALL SELECT split, 'track', track_id FROM all_pairs
),
by_frequency AS (
    SELECT kind, id, count(*) AS pairs,
        row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, id) - 1 AS idx
    FROM mentions WHERE split = 'train' GROUP BY kind, id
),
by_id AS (
    SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
    FROM mentions GROUP BY kind, id
)
"""

ID_INDEX_BY_FREQUENCY = f"{_ID_INDEX_CTES} SELECT * FROM by_frequency"

SHARED_ID_INDEX = f"{_ID_INDEX_CTES} SELECT * FROM by_id"

INDEXED_PAIRS = f"""{_ID_INDEX_CTES}
SELECT split, user_id, track_id, u.idx AS user_idx, t.idx AS track_idx, plays
FROM all_pairs
JOIN by_frequency u ON u.kind = 'user' AND u.id = user_id
JOIN by_frequency t ON t.kind = 'track' AND t.id = track_id
"""

MATRIX_ENTRIES = f"""{_ID_INDEX_CTES}
SELECT split, u.idx AS user_idx, t.idx AS track_idx, 1::DOUBLE AS label, plays
FROM all_pairs
JOIN by_id u ON u.kind = 'user' AND u.id = user_id
JOIN by_id t ON t.kind = 'track' AND t.id = track_id
"""

EXTENDED_ID_INDEX = f"""{_ID_INDEX_CTES},
arrivals AS (
    SELECT 'user' AS kind, user_id AS id, min(received_at) AS arrival FROM updates GROUP BY user_id
    UNION ALL SELECT 'track', track_id, min(received_at) FROM updates GROUP BY track_id
)
SELECT kind, id,
    row_number() OVER (PARTITION BY kind ORDER BY known.idx NULLS LAST, arrival, id) - 1 AS idx,
    known.idx IS NULL AS is_new
FROM by_frequency known FULL JOIN arrivals USING (kind, id)
"""
