"""DuckDB reference SQL for the ``importances`` queries."""

from tabscore.plans.census_sql import CATEGORICAL, NUMERIC, format_each

_STRENGTHS = """(
    SELECT DISTINCT *, CASE WHEN model = 'lr' THEN abs(weight) ELSE weight END AS strength
    FROM encoded_weights WHERE isfinite(weight))"""

ROLLUP_IMPORTANCE = f"""
SELECT *, importance / sum(importance) OVER (PARTITION BY fit_id, model) AS importance_norm
FROM (
    SELECT fit_id, model,
           CASE WHEN term IN ({format_each("'{name}'", NUMERIC)}) THEN term
                {format_each("WHEN starts_with(term, '{name}_') THEN '{name}'", CATEGORICAL, " ")}
                ELSE term END AS feature,
           sum(strength) AS importance
    FROM {_STRENGTHS} GROUP BY ALL
) WHERE importance > 0
"""

TOP_FEATURES = f"""
SELECT fit_id, model,
       row_number() OVER (PARTITION BY fit_id, model ORDER BY strength DESC, term)::INTEGER
           AS rank_no,
       term, weight, strength
FROM {_STRENGTHS} QUALIFY rank_no <= CASE WHEN model = 'lr' THEN 5 ELSE 20 END
"""

NORMALIZE_IMPORTANCE = """
SELECT *, importance / sum(importance) OVER (PARTITION BY run_id, origin) AS importance_norm
FROM (SELECT DISTINCT * FROM feature_importances WHERE isfinite(importance) AND importance > 0)
"""

WRITE_IMPORTANCES = f"""
SELECT *, row_number() OVER (PARTITION BY run_id, origin ORDER BY importance DESC, feature)::INTEGER
          AS rank_no
FROM ({NORMALIZE_IMPORTANCE})
"""

_SHARES = """
WITH listed AS (
    SELECT DISTINCT run_id, origin, feature,
           CASE WHEN isfinite(importance) THEN importance ELSE 0 END AS importance
    FROM feature_importances
    WHERE origin IN ('dt', 'lr', 'gbm_tuned') OR origin = 'gbm_basic'
          AND run_id NOT IN (SELECT run_id FROM feature_importances WHERE origin = 'gbm_tuned')
), shares AS (
    SELECT run_id, origin, feature, importance / sum(importance) OVER own AS share
    FROM listed WINDOW own AS (PARTITION BY run_id, origin) QUALIFY sum(importance) OVER own > 0
)"""

FEATURE_UNION = f"""{_SHARES}
SELECT run_id, feature,
       (row_number() OVER (PARTITION BY run_id ORDER BY feature) - 1)::INTEGER AS feature_no,
       count(*)::INTEGER AS n_models
FROM shares GROUP BY run_id, feature
"""

BLEND_IMPORTANCES = f"""{_SHARES}, given AS (
    SELECT DISTINCT run_id, origin,
           CASE origin WHEN 'dt' THEN w_dt WHEN 'lr' THEN w_lr ELSE w_gbm END AS stated,
           CASE WHEN isfinite(stated) AND stated > 0 THEN stated ELSE 0 END AS weight
    FROM shares JOIN blend_runs USING (run_id)
), rescaled AS (
    SELECT run_id, origin,
           coalesce(weight / nullif(sum(weight) OVER run, 0), 1 / count(*) OVER run) AS weight
    FROM given WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, feature, sum(weight * share) AS importance
FROM shares JOIN rescaled USING (run_id, origin) GROUP BY run_id, feature
"""
