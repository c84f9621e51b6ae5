"""DuckDB SQL equivalent of the play update merge."""

from spinrank.plans.common_sql import BASE_TABLES

MERGED_PLAYS = f"""{BASE_TABLES}
SELECT merged.*,
    CASE WHEN train.plays IS NULL THEN 'inserted' WHEN added_plays > 0 THEN 'updated'
        ELSE 'unchanged' END AS status
FROM merged LEFT JOIN train USING (user_id, track_id)
"""
