"""SQL fragments shared by the DuckDB reference queries.

The SQL is deliberately naive, using whole-table windows and user-track cross joins, so that it
verifies the Spark jobs' optimizations instead of repeating them. It never runs on Spark.
"""

BASE_TABLES = """
WITH splits(split) AS (VALUES ('train'), ('validation'), ('test')),
delivered AS (
    SELECT 'train' AS split, user_id, "count", track_id FROM plays_train
    UNION ALL SELECT 'validation', user_id, "count", track_id FROM plays_validation
    UNION ALL SELECT 'test', user_id, "count", track_id FROM plays_test
),
valid AS (FROM delivered WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" >= 1),
all_pairs AS (
    SELECT split, user_id, track_id, sum("count")::BIGINT AS plays FROM valid GROUP BY ALL
),
train AS (SELECT user_id, track_id, plays FROM all_pairs WHERE split = 'train'),
held_out AS (FROM all_pairs WHERE split <> 'train'),
updates AS (
    SELECT DISTINCT * FROM play_updates
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" >= 1
),
merged AS (
    SELECT user_id, track_id, sum("count")::BIGINT AS plays, sum(added)::BIGINT AS added_plays
    FROM (
        SELECT user_id, track_id, plays AS "count", 0 AS added FROM train
        UNION ALL SELECT user_id, track_id, "count", "count" FROM updates
    )
    GROUP BY ALL
),
outside_lists AS (
    SELECT algorithm, user_id, track_id,
        row_number() OVER (PARTITION BY algorithm, user_id ORDER BY min(rank), track_id)::INT
            AS position
    FROM rec_lists WHERE track_id IS NOT NULL GROUP BY algorithm, user_id, track_id
),
model_scores AS NOT MATERIALIZED (
    SELECT user_id, track_id,
        list_dot_product(u.features::DOUBLE[], t.features::DOUBLE[]) AS dot,
        dot + u.bias::DOUBLE + t.bias::DOUBLE AS score
    FROM user_factors u, track_factors t
),
unheard_by_score AS NOT MATERIALIZED (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id)::INT
            AS rank,
        track_id, score
    FROM model_scores ANTI JOIN train USING (user_id, track_id)
)
"""

# Requires a preceding CTE: lists(algorithm, user_id, track_id, position).
USER_METRICS = """,
truth AS (
    SELECT split, user_id, count(*) AS truth_size,
        sum(plays / greatest(1, log2(best))) AS ideal_dcg,
        sum(1 / log2(best + 1)) FILTER (best <= 20) AS binary_ideal
    FROM (
        SELECT *, row_number() OVER (PARTITION BY split, user_id ORDER BY plays DESC) AS best
        FROM held_out
    )
    GROUP BY ALL
),
matched AS (
    SELECT *, count(plays) OVER (PARTITION BY split, algorithm, user_id ORDER BY position) AS so_far
    FROM lists JOIN truth USING (user_id) LEFT JOIN held_out USING (split, user_id, track_id)
),
user_metrics AS (
    SELECT split, algorithm, user_id, truth_size, ideal_dcg,
        count(*) AS list_length,
        count(plays) AS hits,
        count(plays) FILTER (position <= 20) AS top_hits,
        sum(coalesce(plays, 0) / greatest(1, log2(position))) AS dcg,
        sum(if(plays > 0, so_far / position, 0)) / truth_size AS average_precision,
        sum(if(plays > 0 AND position <= 20, 1 / log2(position + 1), 0)) / binary_ideal AS top_ndcg
    FROM matched GROUP BY split, algorithm, user_id, truth_size, ideal_dcg, binary_ideal
)
"""

METRIC_MEANS = """count(user_id) AS users, avg(average_precision) AS "map",
    avg(top_ndcg) AS ndcg_at_20, avg(top_hits / 20) AS precision_at_20"""
