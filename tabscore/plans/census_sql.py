"""Shared SQL fragments for the DuckDB reference queries.

The SQL defines each expected result as simply as possible and is not optimised for scale.
"""

from __future__ import annotations

from collections.abc import Iterable

from tabscore.operators.features import SKEWED_AMOUNTS
from tabscore.sources.tables import CENSUS_FEATURES

NUMERIC = CENSUS_FEATURES.numeric
CATEGORICAL = CENSUS_FEATURES.categorical


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each ``{name}`` and its index ``{no}``, then join the results."""
    return separator.join(
        template.format(name=name, no=i) for i, name in enumerate(names)
    )


def cleaned(columns: Iterable[str]) -> str:
    """Build a select list of census columns that replaces non-finite numbers with null."""
    return ", ".join(
        (
            f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
            if name in NUMERIC
            else name
        )
        for name in columns
    )


_SPACE = r"[\t-\r\x{85}\p{Z}]"
STRIPPED = f"regexp_replace(y, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
STRICT_LABEL = f"CASE {STRIPPED} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END"
LENIENT_LABEL = rf"""CASE
    WHEN lower({STRIPPED}) = 'yes' THEN 1
    WHEN lower({STRIPPED}) = 'no' THEN 0
    WHEN regexp_full_match({STRIPPED}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trunc(TRY_CAST({STRIPPED} AS DOUBLE)) AS INTEGER) END"""


def labelled(label_expr: str = STRICT_LABEL) -> str:
    """Build a subquery for the census records whose label is 0 or 1."""
    return f"(SELECT * FROM (SELECT *, {label_expr} AS label FROM census_train) WHERE label IN (0, 1))"


def split(
    relation: str,
    n_parts: int = 5,
    label_col: str = "label",
    subset_names=("train", "valid"),
) -> str:
    """Build a stratified split that adds a ``subset`` column to ``relation``.

    Holds out ``1 / n_parts`` of the rows, allocated across classes by the largest remainder method.
    """
    return f"""(
    WITH pool AS (SELECT * FROM {relation}),
    classes AS (
        SELECT {label_col}, count(*) AS size, sum(count(*)) OVER () AS total FROM pool GROUP BY ALL
    ), floors AS (
        SELECT {label_col}, (total + {n_parts - 1}) // {n_parts} AS holdout,
               holdout * size // total AS quota, holdout * size % total AS remainder
        FROM classes
    ), quotas AS (
        SELECT {label_col}, quota + (
            row_number() OVER (ORDER BY remainder DESC, {label_col}) <= holdout - sum(quota) OVER ()
        )::INTEGER AS quota
        FROM floors
    )
    SELECT pool.*, CASE
        WHEN row_number() OVER (PARTITION BY {label_col} ORDER BY md5('42:' || id), id) <= quota
        THEN '{subset_names[1]}' ELSE '{subset_names[0]}' END AS subset
    FROM pool JOIN quotas USING ({label_col}))"""


CLEAN_SCORES = """(
    SELECT DISTINCT model, id, actual, probability, probability AS score
    FROM valid_predictions WHERE actual IN (0, 1) AND probability BETWEEN 0 AND 1)"""

CLEAN_PREDICTIONS = """(
    SELECT DISTINCT model, id, actual, prediction, scored_at
    FROM valid_predictions WHERE actual IN (0, 1) AND prediction IN (0, 1))"""

LATEST_SCORES = """(
    SELECT id, model, CASE WHEN NOT isnan(probability) THEN probability END AS probability,
           prediction, scored_at
    FROM test_predictions
    QUALIFY row_number() OVER (PARTITION BY id, model ORDER BY scored_at DESC) = 1)"""


def _pivot_scores(relation: str, truth: str = "") -> str:
    return f"""(
    WITH scores AS {relation}
    SELECT id, {truth}
           dt.probability AS prob_dt, lr.probability AS prob_lr, gbm.probability AS prob_gbm
    FROM scores dt JOIN scores lr USING (id) JOIN scores gbm USING (id)
    WHERE dt.model = 'dt' AND lr.model = 'lr' AND gbm.model = 'gbm')"""


VALID_SCORES_WIDE = _pivot_scores(
    """(SELECT DISTINCT id, model, actual,
               CASE WHEN NOT isnan(probability) THEN probability END AS probability
        FROM valid_predictions)""",
    truth="dt.actual,",
)
TEST_SCORES_WIDE = _pivot_scores(LATEST_SCORES)

ALL_SCORES_VALID = format_each(
    "prob_{name} BETWEEN 0 AND 1", ["dt", "lr", "gbm"], " AND "
)
JOINED_SCORES = (
    f"(SELECT * FROM {VALID_SCORES_WIDE} WHERE actual IN (0, 1) AND {ALL_SCORES_VALID})"
)
DEFAULT_BLEND_SCORE = "round(0.1 * prob_dt + 0.4 * prob_lr + 0.5 * prob_gbm, 12)"
DEFAULT_BLEND_PREDICTION = (
    f"CASE WHEN {DEFAULT_BLEND_SCORE} >= 0.39 THEN 'yes' ELSE 'no' END"
)
BLENDED_TEMPLATE = f"""(
    SELECT id, {DEFAULT_BLEND_SCORE} AS score, {DEFAULT_BLEND_PREDICTION} AS prediction
    FROM {TEST_SCORES_WIDE} WHERE {ALL_SCORES_VALID})"""

PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)"
ACCURACY = "(tp + tn) / (tp + fp + fn + tn)"


def confusion(predicted_positive: str) -> str:
    """Build the aggregate expressions for the four confusion matrix counts."""
    return f"""
        count(*) FILTER (actual = 1 AND {predicted_positive}) AS tp,
        count(*) FILTER (actual = 0 AND {predicted_positive}) AS fp,
        count(*) FILTER (actual = 1 AND NOT ({predicted_positive})) AS fn,
        count(*) FILTER (actual = 0 AND NOT ({predicted_positive})) AS tn"""


def auc(relation: str, group_cols: str) -> str:
    """Build a subquery for AUC per group, using the Mann-Whitney formula with average ranks."""
    return f"""(
    SELECT {group_cols}, count(*) FILTER (actual = 1) AS n_positive,
           count(*) FILTER (actual = 0) AS n_negative,
           (sum(mean_rank * actual) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT {group_cols}, actual, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                   + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mean_rank
        FROM {relation}
    ) GROUP BY {group_cols})"""


def threshold_sweep(
    relation: str, group_cols: str, min_k: int = 10, max_k: int = 89
) -> str:
    """Build a subquery for each group's confusion counts at every threshold ``k / 100``."""
    return f"""(
    SELECT {group_cols}, k, {confusion("score >= k / 100")}
    FROM (SELECT *, unnest(generate_series({min_k}, {max_k}))::INTEGER AS k FROM {relation})
    GROUP BY {group_cols}, k)"""


def best_threshold(
    relation: str, group_cols: str, min_k: int = 10, max_k: int = 89
) -> str:
    """Build a subquery for the lowest threshold that maximises F1 in each group."""
    return f"""(
    SELECT {group_cols}, tp + fp + fn + tn AS n_rows,
           CASE WHEN tp > 0 THEN k / 100 ELSE 0.5 END AS threshold, {F1} AS f1
    FROM {threshold_sweep(relation, group_cols, min_k, max_k)}
    QUALIFY row_number() OVER (PARTITION BY {group_cols} ORDER BY {F1} DESC, k) = 1)"""


AMOUNT_FLAGS = format_each(
    "coalesce({name} > 0, false)::INTEGER AS has_{name}", SKEWED_AMOUNTS
)
AMOUNT_LOGS = format_each(
    "CASE WHEN {name} > -1 THEN ln(1 + {name}::DOUBLE) END AS {name}_log",
    SKEWED_AMOUNTS,
)


def visited_nodes(relation: str, model: str) -> str:
    """Build a subquery for the nodes on each row's decision paths through a stored model."""
    derived_features = [
        "has_capital_gain",
        "has_capital_loss",
        "capital_gain_log",
        "capital_loss_log",
    ]
    return f"""(
    WITH RECURSIVE records AS (SELECT *, {AMOUNT_FLAGS}, {AMOUNT_LOGS} FROM {relation}),
    walk(id, node_id) AS (
        SELECT id, unnest((
            SELECT list(node_id) FROM tree_nodes WHERE model = '{model}' AND node_depth = 0
        )) FROM records
        UNION ALL
        SELECT id, CASE WHEN coalesce(
            CASE WHEN kind = 'number' AND isfinite(amount) THEN amount <= threshold
                 WHEN kind = 'category' THEN list_contains(left_levels, level) END,
            missing_left) THEN left_id ELSE right_id END
        FROM (
            SELECT id, tree_nodes.*,
                CASE feature {format_each("WHEN '{name}' THEN {name}", [*NUMERIC, *derived_features], " ")}
                END::DOUBLE AS amount,
                CASE feature {format_each("WHEN '{name}' THEN {name}", CATEGORICAL, " ")} END AS level
            FROM walk JOIN tree_nodes USING (node_id) JOIN records USING (id)
            WHERE kind <> 'leaf'
        )
    )
    SELECT id, node_id, tree_no, kind, node_value FROM walk JOIN tree_nodes USING (node_id))"""
