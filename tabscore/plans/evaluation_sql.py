"""DuckDB reference SQL for the ``evaluation`` queries."""

from tabscore.plans import census_sql
from tabscore.plans.census_sql import (
    F1,
    PRECISION,
    RECALL,
    CLEAN_PREDICTIONS,
    CLEAN_SCORES,
    auc,
    best_threshold,
    confusion,
    threshold_sweep,
)

ROC_AUC = f"SELECT * FROM {auc(CLEAN_SCORES, 'model')}"

ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT model, score AS threshold,
           count(*) FILTER (actual = 0) OVER falling AS fp,
           count(*) FILTER (actual = 1) OVER falling AS tp
    FROM {CLEAN_SCORES} WINDOW falling AS (PARTITION BY model ORDER BY score DESC)
), corners AS (
    (SELECT * FROM points
     WINDOW along AS (PARTITION BY model ORDER BY threshold DESC)
     QUALIFY coalesce(lag(fp) OVER along + lead(fp) OVER along <> 2 * fp
                      OR lag(tp) OVER along + lead(tp) OVER along <> 2 * tp, true))
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM points
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY fp, tp) - 1 AS point_no,
       threshold, fp, tp,
       fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
FROM corners
"""

_CONFUSION_COUNTS = f"(SELECT model, {confusion('prediction = 1')} FROM {CLEAN_PREDICTIONS} GROUP BY model)"

CONFUSION_MATRIX = f"""
SELECT model, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS prediction,
       unnest([tn, fp, fn, tp]) AS n_rows
FROM {_CONFUSION_COUNTS}
"""

CLASSIFICATION_REPORT = f"""
WITH views AS (
    SELECT model, 'yes' AS line, tp, fp, fn, tn FROM {_CONFUSION_COUNTS}
    UNION ALL SELECT model, 'no', tn, fn, fp, tp FROM {_CONFUSION_COUNTS}
), classes AS (
    SELECT model, line, {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1,
           tp + fn AS support, {census_sql.ACCURACY} AS accuracy
    FROM views WHERE tp + fp + fn > 0
)
SELECT * FROM classes
UNION ALL
SELECT model, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model, accuracy
UNION ALL
SELECT model, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model, accuracy
"""

ACCURACY = f"""
SELECT model, avg((actual = prediction)::INTEGER) AS accuracy FROM {CLEAN_PREDICTIONS} GROUP BY model
"""

F1_SCORE = f"SELECT model, {F1} AS f1 FROM {_CONFUSION_COUNTS}"

THRESHOLD_SWEEP = f"""
SELECT *, {PRECISION} AS "precision", {RECALL} AS recall, {F1} AS f1,
       {census_sql.ACCURACY} AS accuracy
FROM {threshold_sweep(CLEAN_SCORES, "model")}
"""

BEST_F1_THRESHOLD = f"SELECT * FROM {best_threshold(CLEAN_SCORES, 'model')}"

DISTRICT_METRICS = f"""
WITH placed AS (
    SELECT model, district_id, actual, score
    FROM {CLEAN_SCORES} JOIN census_train USING (id) WHERE district_id IS NOT NULL
)
SELECT model, district_id, n_rows, n_positive, auc, threshold, f1
FROM {auc("placed", "model, district_id")}
JOIN {best_threshold("placed", "model, district_id")} USING (model, district_id)
"""
