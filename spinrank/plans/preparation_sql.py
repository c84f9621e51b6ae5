"""DuckDB SQL equivalents of the preparation jobs."""

from spinrank.plans.common_sql import BASE_TABLES

CLEAN_PAIRS = f"""{BASE_TABLES}
SELECT split, user_id, track_id, sum("count")::BIGINT AS plays, count(*) AS source_rows
FROM valid GROUP BY ALL
"""

VALID_TRAINING_ROWS = f"""{BASE_TABLES}
SELECT user_id, track_id, "count" AS plays FROM valid WHERE split = 'train'
"""

ALL_SPLIT_ROWS = f"{BASE_TABLES} SELECT * FROM delivered"

USERS_PER_SPLIT = f"{BASE_TABLES} SELECT DISTINCT split, user_id FROM valid"

USER_ACTIVITY = f"""{BASE_TABLES}
SELECT user_id,
    count(*) FILTER (split = 'train') AS train_pairs,
    count(*) FILTER (split = 'validation') AS valid_pairs,
    count(*) FILTER (split = 'test') AS test_pairs,
    train_pairs > 0 AND valid_pairs > 0 AS overlap
FROM all_pairs GROUP BY user_id
"""

LEAKED_PAIRS = f"""{BASE_TABLES}
SELECT split, user_id, track_id, train.plays AS train_plays, held_out.plays AS heldout_plays
FROM held_out JOIN train USING (user_id, track_id)
"""

VALIDATION_USER_HISTORIES = """
SELECT user_id, "count", track_id FROM plays_train
WHERE user_id IN (SELECT user_id FROM plays_validation)
"""

REPEATEDLY_PLAYED_PAIRS = f"{BASE_TABLES} SELECT * FROM train WHERE plays >= 2"

CONFIDENCE_WEIGHTS = (
    f"{BASE_TABLES} SELECT *, 1 + 0.1::DOUBLE * plays AS weight FROM train"
)
