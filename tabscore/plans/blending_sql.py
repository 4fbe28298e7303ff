"""DuckDB reference SQL for the ``blending`` queries."""

from tabscore.plans.census_sql import (
    F1,
    JOINED_SCORES,
    LATEST_SCORES,
    PRECISION,
    RECALL,
    DEFAULT_BLEND_SCORE,
    TEST_SCORES_WIDE,
    VALID_SCORES_WIDE,
    auc,
    best_threshold,
    confusion,
    split,
)

JOIN_VALID_SCORES = f"SELECT * FROM {VALID_SCORES_WIDE}"

JOIN_TEST_SCORES = f"SELECT * FROM {TEST_SCORES_WIDE}"

SCORE_JOIN_AUDIT = """
WITH delivered AS (
    SELECT id, model, actual, probability, count(*) AS n_rows
    FROM valid_predictions WHERE model IN ('dt', 'lr', 'gbm') GROUP BY ALL
)
SELECT id, model, 'absent' AS problem
FROM (SELECT id, unnest(['dt', 'lr', 'gbm']) AS model FROM delivered
      EXCEPT SELECT id, model FROM delivered)
UNION ALL SELECT id, model, 'repeated' FROM delivered WHERE n_rows > 1
UNION ALL SELECT id, model, 'bad_score' FROM delivered
          WHERE probability IS NULL OR NOT probability BETWEEN 0 AND 1
UNION ALL SELECT id, model, 'bad_label' FROM delivered WHERE actual IS NULL OR actual NOT IN (0, 1)
UNION ALL SELECT id, other.model, 'label_conflict' FROM delivered other JOIN delivered dt USING (id)
          WHERE dt.model = 'dt' AND dt.actual IN (0, 1) AND other.actual = 1 - dt.actual
"""

SCORE_CORRELATION = f"WITH joined AS {VALID_SCORES_WIDE}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS model_a, '{b}' AS model_b, count(*) AS n_rows,
           CASE WHEN count(DISTINCT prob_{a}) > 1 AND count(DISTINCT prob_{b}) > 1
                THEN corr(prob_{a}, prob_{b}) END AS correlation
    FROM joined WHERE prob_{a} BETWEEN 0 AND 1 AND prob_{b} BETWEEN 0 AND 1"""
    for a in ("dt", "lr", "gbm")
    for b in ("dt", "lr", "gbm")
)

BLEND_SCORES = f"SELECT id, actual, {DEFAULT_BLEND_SCORE} AS score FROM {JOINED_SCORES}"

APPLY_THRESHOLD = (
    f"SELECT *, (score >= 0.39)::INTEGER AS prediction FROM ({BLEND_SCORES})"
)

DECODE_LABEL = f"""
SELECT model, id, CASE prediction WHEN 1 THEN 'yes' WHEN 0 THEN 'no' END AS label
FROM {LATEST_SCORES}
"""

CURVE_AREA = f"""
WITH blended AS (SELECT 'blend' AS model, * FROM ({BLEND_SCORES}))
SELECT count(*) AS n_rows, (SELECT auc FROM {auc("blended", "model")}) AS area FROM blended
"""

_WEIGHTED_SCORE = (
    "round(k_dt / 20 * prob_dt + k_lr / 20 * prob_lr + k_gbm / 20 * prob_gbm, 12)"
)


def _weight_search_sql(relation: str) -> str:
    candidate_scores = f"""(
    SELECT actual, k_dt, k_lr, 20 - k_dt - k_lr AS k_gbm, {_WEIGHTED_SCORE} AS score
    FROM (SELECT *, unnest(range(21 - k_dt))::INTEGER AS k_lr
          FROM (SELECT *, unnest(range(21))::INTEGER AS k_dt FROM {relation})))"""
    return f"""(
    SELECT k_dt, k_lr, k_gbm, auc, row_number() OVER (ORDER BY auc DESC, k_dt, k_lr) = 1 AS is_best
    FROM {auc(candidate_scores, "k_dt, k_lr, k_gbm")})"""


BLEND_WEIGHT_SEARCH = f"SELECT * FROM {_weight_search_sql(JOINED_SCORES)}"

_EVALUATION_CTES = f"""
WITH halves AS {split(JOINED_SCORES, 2, "actual", ("tune", "eval"))},
tuning AS (SELECT * FROM halves WHERE subset = 'tune'),
weights AS (SELECT 'blend' AS model, * FROM {_weight_search_sql("tuning")} WHERE is_best),
scored AS (
    SELECT model, subset, actual, CASE model WHEN 'dt' THEN prob_dt WHEN 'lr' THEN prob_lr
                                             WHEN 'gbm' THEN prob_gbm ELSE {_WEIGHTED_SCORE} END AS score
    FROM (SELECT *, unnest(['dt', 'lr', 'gbm', 'blend']) AS model FROM halves)
    LEFT JOIN weights USING (model)
), singles AS (SELECT * FROM scored WHERE subset = 'tune' AND model <> 'blend'),
blended AS (SELECT * FROM scored WHERE subset = 'tune' AND model = 'blend'),
thresholds AS (
    SELECT model, threshold FROM {best_threshold("singles", "model")}
    UNION ALL SELECT model, threshold FROM {best_threshold("blended", "model", 20, 80)}
), counts AS (
    SELECT model, subset, threshold, count(*) AS n_rows, {confusion("score >= threshold")}
    FROM scored JOIN thresholds USING (model) GROUP BY model, subset, threshold
), judged AS (
    SELECT *, {F1} AS f1 FROM counts JOIN {auc("scored", "model, subset")} USING (model, subset)
)"""

BLEND_HOLDOUT_REPORT = f"""{_EVALUATION_CTES}
SELECT tune.n_rows AS n_tune, held.n_rows AS n_eval,
       k_dt / 20 AS w_dt, k_lr / 20 AS w_lr, k_gbm / 20 AS w_gbm, tune.threshold,
       tune.auc AS tune_auc, tune.f1 AS tune_f1, held.auc AS eval_auc, held.f1 AS eval_f1,
       held.tp, held.fp, held.fn, held.tn
FROM weights JOIN judged tune USING (model) JOIN judged held USING (model)
WHERE tune.subset = 'tune' AND held.subset = 'eval'
"""

MODEL_COMPARISON = f"""{_EVALUATION_CTES}
SELECT model, threshold, auc, {RECALL} AS recall, {PRECISION} AS "precision", f1
FROM judged WHERE subset = 'eval'
"""
