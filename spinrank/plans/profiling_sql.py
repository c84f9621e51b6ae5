"""DuckDB SQL equivalents of the exact profiling jobs."""

from spinrank.plans.common_sql import BASE_TABLES

QUALITY_REPORT = f"""{BASE_TABLES}
SELECT split,
    (SELECT count(*) FROM delivered WHERE split = s.split) AS total_rows,
    (SELECT count(*) FROM delivered WHERE split = s.split AND user_id IS NULL) AS null_user_rows,
    (SELECT count(user_id) FROM delivered WHERE split = s.split AND track_id IS NULL)
        AS null_track_rows,
    (SELECT count(user_id) FROM delivered
        WHERE split = s.split AND track_id IS NOT NULL AND coalesce("count", 0) < 1)
        AS bad_count_rows,
    (SELECT count(*) FROM valid WHERE split = s.split) AS valid_rows,
    (SELECT count(*) FROM all_pairs WHERE split = s.split) AS pairs,
    (SELECT count(*) FROM (
        SELECT 1 FROM valid WHERE split = s.split GROUP BY user_id, track_id HAVING count(*) > 1
    )) AS repeated_pairs,
    (SELECT count(DISTINCT user_id) FROM valid
        WHERE split = s.split AND NOT regexp_full_match(user_id, '[0-9a-f]{{40}}')) AS odd_users,
    (SELECT count(DISTINCT track_id) FROM valid
        WHERE split = s.split AND NOT regexp_full_match(track_id, 'TR[A-Z0-9]{{16}}'))
        AS odd_tracks,
    (SELECT count(DISTINCT track_id) FROM valid ANTI JOIN tracks USING (track_id)
        WHERE split = s.split) AS uncataloged_tracks
FROM splits s
"""

MATRIX_SHAPE = f"""{BASE_TABLES},
sizes AS (
    SELECT split, count(plays) AS pairs, count(DISTINCT user_id) AS users,
        count(DISTINCT track_id) AS tracks
    FROM splits LEFT JOIN all_pairs USING (split) GROUP BY split
),
shape AS (
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT track_id) AS n_tracks FROM valid
)
SELECT *, pairs / nullif(n_users::DOUBLE * n_tracks, 0) AS density FROM sizes, shape
"""

COLD_START_SUMMARY = f"""{BASE_TABLES}
SELECT split, known_user, known_track, count(*) AS pairs, sum(plays)::BIGINT AS plays,
    count(DISTINCT user_id) AS users, count(DISTINCT track_id) AS tracks
FROM (
    SELECT *, user_id IN (SELECT user_id FROM train) AS known_user,
        track_id IN (SELECT track_id FROM train) AS known_track
    FROM held_out
)
GROUP BY ALL
"""
