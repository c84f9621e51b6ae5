"""DuckDB SQL equivalents of the exact jobs on a stored factor model."""

from spinrank.plans.common_sql import BASE_TABLES, METRIC_MEANS, USER_METRICS

TOP_UNSEEN_TRACKS = f"{BASE_TABLES} SELECT * FROM unheard_by_score WHERE rank <= 500"

RERANKED_LISTS = f"""{BASE_TABLES},
candidates AS (
    SELECT algorithm, user_id, track_id, min(rank) AS old_rank,
        list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) + u.bias + t.bias AS score
    FROM rec_lists JOIN user_factors u USING (user_id) JOIN track_factors t USING (track_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY algorithm, user_id ORDER BY round(score, 9) DESC, track_id)::INT
        AS rank
FROM candidates
"""

MODEL_METRICS = f"""{BASE_TABLES},
lists AS (
    SELECT 'model' AS algorithm, user_id, track_id,
        row_number() OVER (PARTITION BY user_id ORDER BY round(dot, 9) DESC, track_id) AS position
    FROM model_scores SEMI JOIN held_out USING (user_id)
    QUALIFY position <= 500
)
{USER_METRICS}
SELECT split, {METRIC_MEANS}
FROM splits LEFT JOIN user_metrics USING (split) WHERE split <> 'train' GROUP BY split
"""

UNSEEN_PRECISION = f"""{BASE_TABLES},
checked AS (
    SELECT split, user_id, train.plays IS NOT NULL AS leaked, rank <= 500 AS hit,
        user_id IN (SELECT user_id FROM user_factors) AS known
    FROM held_out
    LEFT JOIN train USING (user_id, track_id)
    LEFT JOIN unheard_by_score USING (user_id, track_id)
)
SELECT split, count(*) FILTER (leaked) AS leaked_pairs,
    count(DISTINCT user_id) FILTER (known AND NOT leaked) AS users,
    count(DISTINCT user_id) FILTER (NOT known AND NOT leaked) AS skipped_users,
    count(*) FILTER (hit) / nullif(500 * users, 0) AS precision_at_500
FROM splits LEFT JOIN checked USING (split) WHERE split <> 'train' GROUP BY split
"""
