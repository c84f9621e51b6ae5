"""DuckDB SQL equivalents of the training log jobs."""

_VALIDATION_CHECKS_CTES = """
WITH last_lines AS (
    FROM run_scores
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
checks AS (FROM last_lines WHERE NOT isnan(valid_score))
"""

FINAL_RESULTS = """
WITH finals AS (
    FROM run_scores
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC, logged_at DESC) = 1
),
by_split AS (
    SELECT *, 'validation' AS split, valid_score AS score FROM finals
    UNION ALL SELECT *, 'test', test_score FROM finals
)
SELECT run_id, split, algorithm, params.*, epoch, if(isnan(score), NULL, score) AS value,
    load_s, train_s
FROM by_split JOIN runs USING (run_id)
"""

EARLY_STOPPING_POINTS = f"""{_VALIDATION_CHECKS_CTES},
matched AS (
    SELECT *, row_number() OVER history > 3
        AND greatest(valid_score, lag(valid_score) OVER history) <= lag(valid_score, 2) OVER history
        AS stalled
    FROM checks WINDOW history AS (PARTITION BY run_id ORDER BY epoch)
),
stops AS (
    SELECT run_id, bool_or(stalled) AS stopped,
        coalesce(min(epoch) FILTER (stalled), max(epoch)) AS stop_epoch
    FROM matched GROUP BY run_id
)
SELECT run_id, stopped, stop_epoch, epoch AS best_epoch, valid_score, test_score
FROM stops JOIN checks USING (run_id) WHERE epoch <= stop_epoch
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY valid_score DESC, epoch) = 1
"""

BEST_RUNS_PER_SWEEP = f"""{_VALIDATION_CHECKS_CTES}
SELECT sweep_id, count(DISTINCT run_id) OVER (PARTITION BY sweep_id) AS candidates, run_id,
    algorithm, params.*, epoch, valid_score, test_score
FROM checks JOIN runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY valid_score DESC, epoch, run_id) = 1
"""
