"""DuckDB SQL equivalents of the ``stored_models`` queries."""

from tabscore.plans.census_sql import (
    CATEGORICAL,
    NUMERIC,
    DEFAULT_BLEND_PREDICTION,
    DEFAULT_BLEND_SCORE,
    auc,
    format_each,
    labelled,
    split,
    visited_nodes,
)

_NUMERIC_EFFECTS = """
    SELECT id, coefficient * (CASE WHEN isfinite({name}) THEN {name} ELSE fill_value END - center)
               / spread
    FROM (SELECT *, '{name}' AS feature FROM census_submit) JOIN linear_terms USING (feature)"""

_CATEGORICAL_EFFECTS = """
    SELECT id, coefficient
    FROM (SELECT *, '{name}' AS feature FROM census_submit) JOIN linear_terms USING (feature)
    WHERE coalesce({name} = category, is_fill)"""

SCORE_LOGISTIC = f"""
WITH effects(id, effect) AS (
    SELECT id, (SELECT coefficient FROM linear_terms WHERE kind = 'intercept') FROM census_submit
    UNION ALL {format_each(_NUMERIC_EFFECTS, NUMERIC, " UNION ALL ")}
    UNION ALL {format_each(_CATEGORICAL_EFFECTS, CATEGORICAL, " UNION ALL ")}
)
SELECT id, sum(effect) AS log_odds, 1 / (1 + exp(-log_odds)) AS probability,
       (log_odds > 0)::INTEGER AS prediction
FROM effects GROUP BY id
"""

SCORE_TREE = f"""
SELECT id, node_id AS leaf_id, node_value AS probability, (node_value >= 0.5)::INTEGER AS prediction
FROM {visited_nodes("census_submit", "dt")} WHERE kind = 'leaf'
"""

SCORE_BOOSTED = f"""
SELECT id, round(sum(node_value), 9) AS log_odds, 1 / (1 + exp(-log_odds)) AS probability,
       (log_odds >= 0)::INTEGER AS prediction
FROM {visited_nodes("census_submit", "gbm")} WHERE kind = 'leaf' GROUP BY id
"""

SCORE_AND_BLEND = f"""
SELECT *, {DEFAULT_BLEND_SCORE} AS score, {DEFAULT_BLEND_PREDICTION} AS prediction
FROM (
    SELECT id, dt.probability AS prob_dt, lr.probability AS prob_lr, gbm.probability AS prob_gbm
    FROM ({SCORE_TREE}) dt
    JOIN ({SCORE_LOGISTIC}) lr USING (id)
    JOIN ({SCORE_BOOSTED}) gbm USING (id)
)
"""

TREE_IMPORTANCE = f"""
WITH risks AS (
    SELECT node_id, count(*) / max(count(*)) OVER () * 2 * avg(label) * (1 - avg(label)) AS risk
    FROM {visited_nodes(labelled(), "dt")} JOIN {labelled()} USING (id) GROUP BY node_id
), decreases AS (
    SELECT feature,
           sum(coalesce(own.risk, 0) - coalesce(low.risk, 0) - coalesce(high.risk, 0)) AS decrease
    FROM tree_nodes
    LEFT JOIN risks own ON own.node_id = tree_nodes.node_id
    LEFT JOIN risks low ON low.node_id = left_id
    LEFT JOIN risks high ON high.node_id = right_id
    WHERE model = 'dt' AND kind <> 'leaf' GROUP BY feature
)
SELECT feature, decrease, coalesce(decrease / nullif(sum(decrease) OVER (), 0), 0) AS importance
FROM decreases
"""

GAIN_IMPORTANCE = """
SELECT *, importance / sum(importance) OVER () AS importance_norm,
       row_number() OVER (ORDER BY importance DESC, feature)::INTEGER AS rank_no
FROM (
    SELECT feature, count(*) AS n_splits, sum(gain) AS importance
    FROM tree_nodes WHERE model = 'gbm' AND kind <> 'leaf' GROUP BY feature HAVING sum(gain) > 0
)
"""

BOOSTING_CURVE = f"""
WITH staged AS (
    SELECT tree_no AS round_no, subset, label AS actual,
           round(sum(node_value) OVER (PARTITION BY id ORDER BY tree_no), 9) AS score
    FROM {visited_nodes(labelled(), "gbm")} JOIN {split(labelled())} USING (id) WHERE kind = 'leaf'
), curve AS (
    SELECT round_no, max(auc) FILTER (subset = 'train') AS train_auc,
           max(auc) FILTER (subset = 'valid') AS valid_auc
    FROM {auc("staged", "round_no, subset")} GROUP BY round_no
), records AS (
    SELECT *, valid_auc > max(valid_auc) OVER (
        ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_record
    FROM curve
), leaders AS (
    SELECT *, max(CASE WHEN is_record THEN round_no ELSE 1 END) OVER (ORDER BY round_no) AS leader
    FROM records
), stopped AS (
    SELECT *, coalesce(round_no <= min(round_no) FILTER (round_no - leader >= 50) OVER (), true)
              AS reached
    FROM leaders
)
SELECT round_no, train_auc, valid_auc, reached,
       round_no = max(leader) FILTER (reached) OVER () AS is_best
FROM stopped
"""
