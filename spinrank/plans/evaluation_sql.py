"""DuckDB reference queries for the jobs that evaluate external recommenders."""

from spinrank.plans.common_sql import BASE_TABLES, METRIC_MEANS, USER_METRICS

_METRICS_CTES = f"{BASE_TABLES}, lists AS (FROM outside_lists) {USER_METRICS}"

UNSEEN_ENTRIES = f"""{BASE_TABLES}
SELECT algorithm, user_id, track_id, l.position AS old_position,
    row_number() OVER (PARTITION BY algorithm, user_id ORDER BY l.position)::INT AS position
FROM outside_lists l ANTI JOIN train USING (user_id, track_id)
"""

LIST_ARRAYS = f"""{BASE_TABLES}
SELECT algorithm, user_id, list(track_id ORDER BY position) AS track_ids,
    count(*)::INT AS list_length
FROM outside_lists GROUP BY ALL
"""

GROUND_TRUTH_ARRAYS = f"""{BASE_TABLES}
SELECT split, user_id, list(track_id ORDER BY track_id) AS track_ids, count(*)::INT AS truth_size
FROM held_out GROUP BY ALL
"""

LISTS_WITH_GROUND_TRUTH = f"""
SELECT algorithm, user_id, l.track_ids AS predicted, t.track_ids AS actual
FROM ({LIST_ARRAYS}) l JOIN ({GROUND_TRUTH_ARRAYS}) t USING (user_id) WHERE split = 'validation'
"""

LABELLED_ENTRIES = f"""{BASE_TABLES}
SELECT algorithm, user_id, position, track_id, plays IS NOT NULL AS hit, coalesce(plays, 0) AS gain
FROM outside_lists LEFT JOIN (FROM held_out WHERE split = 'test') USING (user_id, track_id)
"""

AVERAGE_PRECISIONS = f"""{_METRICS_CTES}
SELECT algorithm, user_id, truth_size, average_precision,
    avg(average_precision) OVER (PARTITION BY algorithm) AS "map"
FROM user_metrics WHERE split = 'validation'
"""

BINARY_NDCGS = f"""{_METRICS_CTES}
SELECT algorithm, user_id, top_ndcg AS ndcg,
    avg(top_ndcg) OVER (PARTITION BY algorithm) AS mean_ndcg
FROM user_metrics WHERE split = 'validation'
"""

PRECISIONS_AT_K = f"""{_METRICS_CTES}
SELECT algorithm, user_id, top_hits AS hits, top_hits / 20 AS "precision",
    avg(top_hits / 20) OVER (PARTITION BY algorithm) AS mean_precision
FROM user_metrics WHERE split = 'validation'
"""

LIST_PRECISIONS = f"""{_METRICS_CTES}
SELECT algorithm, user_id, list_length, hits, hits / list_length AS "precision",
    avg(hits / list_length) OVER (PARTITION BY algorithm) AS mean_precision
FROM user_metrics WHERE split = 'test'
"""

GRADED_NDCGS = f"""{_METRICS_CTES}
SELECT algorithm, user_id, dcg, ideal_dcg, dcg / ideal_dcg AS ndcg,
    avg(dcg / ideal_dcg) OVER (PARTITION BY algorithm) AS mean_ndcg
FROM user_metrics WHERE split = 'test'
"""

PAIRED_DIFFERENCES = f"""{_METRICS_CTES},
gaps AS (
    SELECT a.algorithm AS algorithm_a, b.algorithm AS algorithm_b, a.top_hits - b.top_hits AS gap
    FROM user_metrics a JOIN user_metrics b USING (split, user_id)
    WHERE split = 'test' AND a.algorithm < b.algorithm
)
SELECT algorithm_a, algorithm_b, count(*) AS users, count(*) FILTER (gap > 0) AS wins,
    count(*) FILTER (gap = 0) AS "ties", count(*) FILTER (gap < 0) AS losses,
    avg(gap) / 20 AS mean_difference, stddev_samp(gap) / 20 / sqrt(count(*)) AS standard_error
FROM gaps GROUP BY ALL
"""

METRICS_BY_HISTORY_SIZE = f"""{_METRICS_CTES},
bands AS (SELECT user_id, (2 ** floor(log2(count(*))))::BIGINT AS power FROM train GROUP BY user_id)
SELECT algorithm, coalesce(power, 0) AS band, {METRIC_MEANS}
FROM user_metrics LEFT JOIN bands USING (user_id) WHERE split = 'test' GROUP BY ALL
"""

CATALOG_COVERAGE = f"""{BASE_TABLES},
exposures AS (
    SELECT algorithm, track_id, count(user_id) AS exposure
    FROM (SELECT DISTINCT algorithm FROM outside_lists) CROSS JOIN tracks
    LEFT JOIN outside_lists USING (algorithm, track_id) GROUP BY ALL
),
gaps AS (
    SELECT algorithm, sum(abs(a.exposure - b.exposure)) / 2 AS differences
    FROM exposures a JOIN exposures b USING (algorithm) GROUP BY ALL
),
reach AS (
    SELECT algorithm, count(*) AS n, count(*) FILTER (exposure > 0) AS covered,
        sum(exposure) AS total
    FROM exposures GROUP BY ALL
)
SELECT algorithm, count(DISTINCT user_id) AS users, count(*) AS entries,
    count(*) FILTER (track_id NOT IN (SELECT track_id FROM tracks)) AS uncataloged_entries,
    avg(coalesce(listeners, 0)) AS mean_listeners, coalesce(covered, 0) AS covered_tracks,
    covered / n AS coverage, differences / nullif(n * total, 0) AS gini
FROM outside_lists
LEFT JOIN (SELECT track_id, count(*) AS listeners FROM train GROUP BY ALL) USING (track_id)
LEFT JOIN reach USING (algorithm) LEFT JOIN gaps USING (algorithm)
GROUP BY ALL
"""
