"""DuckDB reference queries for the feature engineering jobs."""

STANDARDIZED_FEATURES = """
WITH delivered AS (
    SELECT track_id, 'release_year' AS feature, nullif(release_year, 0)::DOUBLE AS raw FROM tracks
    UNION ALL SELECT track_id, 'duration', duration FROM tracks
    UNION ALL SELECT track_id, 'tempo', tempo FROM tracks
    UNION ALL SELECT track_id, 'loudness', loudness FROM tracks
    UNION ALL SELECT track_id, 'timbre_' || n, if(len(timbre) = 12, timbre[n + 1], NULL)
        FROM tracks, range(12) places(n)
),
present AS (SELECT track_id, feature, if(isfinite(raw), raw, NULL) AS raw FROM delivered),
moments AS (
    SELECT feature, avg(raw) AS mean, if(min(raw) < max(raw), stddev_pop(raw), NULL) AS deviation
    FROM present GROUP BY feature
)
SELECT track_id, feature, coalesce((raw - mean) / deviation, 0) AS value, raw IS NULL AS missing
FROM present JOIN moments USING (feature)
"""

TAG_VECTORS = """
WITH weights AS (
    SELECT track_id, lower(trim(tag, ' ')) AS tag, max(weight) AS weight
    FROM track_tags WHERE trim(tag, ' ') <> '' AND weight >= 1 GROUP BY ALL
),
vocabulary AS (
    SELECT tag, row_number() OVER (ORDER BY count(*) DESC, tag) - 1 AS tag_idx
    FROM weights GROUP BY tag
)
SELECT track_id, tag, tag_idx, weight,
    weight / sqrt(sum(weight::DOUBLE * weight) OVER (PARTITION BY track_id)) AS value
FROM weights JOIN vocabulary USING (tag)
"""
