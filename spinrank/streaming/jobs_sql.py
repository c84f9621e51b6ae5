"""DuckDB reference queries that compute each streaming job's final state in a single batch."""

from spinrank.plans.common_sql import BASE_TABLES

_DATED_UPDATES_CTES = f"""{BASE_TABLES},
dated AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date,
        make_timestamp(epoch_us(coalesce(played_at, received_at)))::DATE AS play_date
    FROM updates
)
"""

PLAY_COUNTS = f"""{BASE_TABLES}
SELECT user_id, track_id, sum("count")::BIGINT AS plays, count(*) AS updates,
    max(played_at) AS last_played_at
FROM updates GROUP BY ALL
"""

TRACK_BIASES = f"""{BASE_TABLES},
totals AS (
    SELECT track_id, count(*) AS pairs, sum(plays)::BIGINT AS plays FROM merged GROUP BY ALL
),
overall AS (SELECT sum(plays) / count(*) AS global_mean FROM merged)
SELECT *, (plays - pairs * global_mean) / (pairs + 5) AS bias FROM totals, overall
"""

DAILY_PLAYS = f"""{_DATED_UPDATES_CTES}
SELECT play_date, track_id, sum("count")::BIGINT AS plays, count(DISTINCT user_id) AS listeners,
    count(*) FILTER (received_date > play_date) AS late_updates
FROM dated GROUP BY ALL
"""

LIST_HITS = f"""{_DATED_UPDATES_CTES}
SELECT algorithm, received_date, count(*) AS updates, count(*) FILTER (position <= 20) AS hits,
    hits / count(*) AS hit_rate
FROM dated
JOIN (SELECT DISTINCT algorithm, user_id FROM outside_lists) USING (user_id)
LEFT JOIN outside_lists USING (algorithm, user_id, track_id)
GROUP BY algorithm, received_date
"""

REFRESHED_LISTS = f"""{BASE_TABLES}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id)::INT AS rank,
    track_id, score
FROM model_scores SEMI JOIN updates USING (user_id) ANTI JOIN merged USING (user_id, track_id)
QUALIFY rank <= 20
"""
