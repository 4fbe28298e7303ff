"""DuckDB SQL equivalents of the final output tables of ``streams``."""

from tabscore.plans.census_sql import (
    ACCURACY,
    BLENDED_TEMPLATE,
    F1,
    CLEAN_PREDICTIONS,
    confusion,
)
from tabscore.plans.evaluation_sql import BEST_F1_THRESHOLD
from tabscore.plans.stored_models_sql import SCORE_BOOSTED

STREAM_SCORE_ROWS = f"""
SELECT id, probability, CASE WHEN log_odds >= 0 THEN 'yes' ELSE 'no' END AS prediction
FROM ({SCORE_BOOSTED})
"""

STREAM_BLEND_SCORES = f"SELECT * FROM {BLENDED_TEMPLATE}"

STREAM_DAILY_CONFUSION = f"""
SELECT *, {ACCURACY} AS accuracy, {F1} AS f1
FROM (
    SELECT model, make_timestamp(epoch_us(scored_at))::DATE AS day, {confusion("prediction = 1")}
    FROM {CLEAN_PREDICTIONS} GROUP BY ALL
)
"""

STREAM_BEST_THRESHOLD = BEST_F1_THRESHOLD
