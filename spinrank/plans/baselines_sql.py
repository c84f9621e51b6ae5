"""DuckDB reference queries for the baseline jobs."""

from spinrank.plans.common_sql import BASE_TABLES, METRIC_MEANS, USER_METRICS

_MODEL_CTES = f"""{BASE_TABLES},
overall AS (SELECT count(*) AS pairs, sum(plays) / nullif(count(*), 0) AS global_mean FROM train),
residuals AS (SELECT *, plays - (SELECT global_mean FROM overall) AS residual FROM train),
track_biases AS (
    SELECT track_id, count(*) AS pairs, fsum(residual) / (count(*) + 5) AS track_bias
    FROM residuals GROUP BY track_id
),
user_biases AS (
    SELECT user_id, count(*) AS pairs, fsum(residual - track_bias) / (count(*) + 5) AS user_bias
    FROM residuals JOIN track_biases USING (track_id) GROUP BY user_id
)
"""

_SCORE_EXPR = "(SELECT global_mean FROM overall) + coalesce(track_bias, 0) + coalesce(user_bias, 0)"

# Requires a preceding CTE: charts(algorithm, track_id, merit).
_TOP_TRACK_LISTS_CTES = """,
lists AS (
    SELECT algorithm, user_id, track_id,
        row_number() OVER (PARTITION BY algorithm, user_id ORDER BY round(merit, 9) DESC, track_id)
            AS position
    FROM (FROM (SELECT DISTINCT user_id FROM held_out), charts)
    ANTI JOIN train USING (user_id, track_id)
    QUALIFY position <= 500
)
"""

_BIAS_LISTS_CTES = f"""{_MODEL_CTES},
charts AS (SELECT 'bias' AS algorithm, track_id, track_bias AS merit FROM track_biases)
{_TOP_TRACK_LISTS_CTES}"""

GLOBAL_MEAN = f"{_MODEL_CTES} SELECT * FROM overall"

TRACK_BIASES = f"{_MODEL_CTES} SELECT * FROM track_biases"

USER_BIASES = f"{_MODEL_CTES} SELECT * FROM user_biases"

BIAS_MODEL = f"""{_MODEL_CTES}
SELECT 'global' AS kind, 'all' AS id, pairs, global_mean AS value FROM overall WHERE pairs > 0
UNION ALL SELECT 'track', * FROM track_biases
UNION ALL SELECT 'user', * FROM user_biases
"""

PREDICTED_PLAYS = f"""{_MODEL_CTES}
SELECT held_out.*, {_SCORE_EXPR} AS score,
    user_bias IS NOT NULL AS known_user, track_bias IS NOT NULL AS known_track
FROM held_out LEFT JOIN track_biases USING (track_id) LEFT JOIN user_biases USING (user_id)
"""

BIAS_RECOMMENDATIONS = f"""{_BIAS_LISTS_CTES}
SELECT algorithm, user_id, position::INT AS rank, track_id, {_SCORE_EXPR} AS score
FROM lists JOIN track_biases USING (track_id) LEFT JOIN user_biases USING (user_id)
WHERE user_id IN (SELECT user_id FROM held_out WHERE split = 'test')
"""

BIAS_METRICS = f"""{_BIAS_LISTS_CTES} {USER_METRICS}
SELECT 'bias' AS algorithm, count(*) AS users, avg(hits / list_length) AS "precision",
    avg(dcg / ideal_dcg) AS ndcg
FROM user_metrics WHERE split = 'test'
"""

DAMPING_SCORES = f"""{_MODEL_CTES},
dampings(damping) AS (VALUES (0), (5), (25), (125)),
charts AS (
    SELECT damping AS algorithm, track_id, fsum(residual) / (count(*) + damping) AS merit
    FROM residuals, dampings GROUP BY damping, track_id
)
{_TOP_TRACK_LISTS_CTES} {USER_METRICS},
scores AS (
    SELECT damping, avg(dcg / ideal_dcg) FILTER (split = 'validation') AS valid_ndcg,
        avg(dcg / ideal_dcg) FILTER (split = 'test') AS on_test,
        row_number() OVER (ORDER BY round(valid_ndcg, 9) DESC NULLS LAST, damping) = 1 AS chosen
    FROM dampings LEFT JOIN user_metrics ON algorithm = damping GROUP BY damping
)
SELECT damping, valid_ndcg, chosen, if(chosen, on_test, NULL) AS test_ndcg FROM scores
"""

MOST_LISTENED_METRICS = f"""{BASE_TABLES},
charts AS (SELECT 'listeners' AS algorithm, track_id, count(*) AS merit FROM train GROUP BY ALL)
{_TOP_TRACK_LISTS_CTES} {USER_METRICS}
SELECT split, {METRIC_MEANS}
FROM splits LEFT JOIN user_metrics USING (split) WHERE split <> 'train' GROUP BY split
"""
