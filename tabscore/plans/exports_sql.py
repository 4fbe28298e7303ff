"""DuckDB reference SQL for the ``exports`` queries."""

from tabscore.plans.census_sql import (
    BLENDED_TEMPLATE,
    LATEST_SCORES,
    CLEAN_SCORES,
    best_threshold,
)

_THRESHOLDS = best_threshold(CLEAN_SCORES, "model")

WRITE_VALID_PREDICTIONS = f"""
SELECT model, id, actual, probability, (probability >= threshold)::INTEGER AS prediction
FROM {CLEAN_SCORES} JOIN {_THRESHOLDS} USING (model) WHERE model IN ('dt', 'lr', 'gbm')
"""

WRITE_TEST_PREDICTIONS = f"""
SELECT model, id, probability, (probability >= coalesce(threshold, 0.5))::INTEGER AS prediction
FROM {LATEST_SCORES} LEFT JOIN {_THRESHOLDS} USING (model)
WHERE model IN ('dt', 'lr', 'gbm') AND probability BETWEEN 0 AND 1
"""

WRITE_SUBMISSION = f"""
SELECT row_number() OVER (ORDER BY id) - 1 AS row_no, prediction, score FROM {BLENDED_TEMPLATE}
"""

UPSERT_TEST_PREDICTIONS = f"SELECT * FROM {LATEST_SCORES}"
