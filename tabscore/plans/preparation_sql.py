"""DuckDB SQL equivalents of the ``preparation`` queries."""

from tabscore.plans.census import BOOSTING_FEATURES, TREE_FEATURES
from tabscore.plans.census_sql import (
    AMOUNT_FLAGS,
    AMOUNT_LOGS,
    CATEGORICAL,
    LENIENT_LABEL,
    NUMERIC,
    STRICT_LABEL,
    cleaned,
    format_each,
    labelled,
    split,
)

_BOTH_DATASETS = """(
    SELECT 'train' AS dataset, * FROM census_train
    UNION ALL BY NAME SELECT 'submit' AS dataset, * EXCLUDE (y, probability) FROM census_submit)"""

_NUMERIC_UNPIVOT = """
    SELECT dataset, id, {no} AS feature_no, '{name}' AS feature,
           CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS amount FROM records"""

_CATEGORICAL_UNPIVOT = """
    SELECT dataset, id, {no} AS feature_no, '{name}' AS feature, {name} AS level FROM records"""


def _preprocessing_ctes(relation: str = _BOTH_DATASETS) -> str:
    """Build CTEs that unpivot ``relation`` and fit preprocessing on its ``train`` dataset."""
    return f"""
WITH records AS {relation},
numbers AS ({format_each(_NUMERIC_UNPIVOT, NUMERIC, " UNION ALL ")}),
levels AS ({format_each(_CATEGORICAL_UNPIVOT, CATEGORICAL, " UNION ALL ")}),
medians AS (
    SELECT feature, coalesce(median(amount) FILTER (dataset = 'train'), 0) AS median
    FROM numbers GROUP BY feature
), scales AS (
    SELECT feature, count(*) - count(amount) AS n_missing, median,
           avg(coalesce(amount, median)) AS mean,
           coalesce(nullif(stddev_pop(coalesce(amount, median)), 0), 1) AS deviation
    FROM numbers JOIN medians USING (feature) WHERE dataset = 'train' GROUP BY feature, median
), vocabulary AS (
    SELECT feature_no, feature, level, count(*) AS n_rows,
           (row_number() OVER (PARTITION BY feature ORDER BY level) - 1)::INTEGER AS level_no
    FROM levels WHERE dataset = 'train' AND level IS NOT NULL GROUP BY feature_no, feature, level
), modes AS (
    SELECT feature, first(level ORDER BY n_rows DESC, level) AS mode
    FROM vocabulary GROUP BY feature
), filled_levels AS (
    SELECT dataset, id, feature, coalesce(level, mode) AS level
    FROM levels LEFT JOIN modes USING (feature)
), indicators AS (
    SELECT feature, level, feature || '_' || level AS term,
           (row_number() OVER (ORDER BY feature_no, level) - 1)::INTEGER AS column_no
    FROM vocabulary WHERE level_no > 0
)"""


def _pivot_columns(value_expr: str, features: tuple[str, ...]) -> str:
    return format_each(
        f"max({value_expr}) FILTER (feature = '{{name}}') AS {{name}}", features
    )


DROP_COLUMNS = f"SELECT id, {cleaned(TREE_FEATURES.names)} FROM census_submit"

SELECT_BY_TYPE = f"""{_preprocessing_ctes()}
SELECT feature, 'numeric' AS kind, n_missing FROM scales
UNION ALL
SELECT feature, 'categorical', count(*) - count(level) FROM levels WHERE dataset = 'train'
GROUP BY feature
"""

POSITIVE_FLAG = f"SELECT id, {AMOUNT_FLAGS} FROM census_train"

LOG_FEATURE = f"SELECT id, {AMOUNT_LOGS} FROM census_train"

FIT_PREPARATION = f"""{_preprocessing_ctes(f"(SELECT subset AS dataset, * FROM {split(labelled())})")}
SELECT feature, 'numeric' AS kind, n_missing, median, mean, deviation FROM scales
UNION ALL BY NAME
SELECT feature, 'categorical' AS kind, count(*) - count(level) AS n_missing, mode,
       count(DISTINCT level) AS n_levels
FROM levels LEFT JOIN modes USING (feature) WHERE dataset = 'train' GROUP BY feature, mode
"""

IMPUTE_MEDIAN = f"""{_preprocessing_ctes()}
SELECT dataset, id, {_pivot_columns("coalesce(amount, median)", NUMERIC)}
FROM numbers JOIN medians USING (feature) GROUP BY dataset, id
"""

IMPUTE_MODE = f"""{_preprocessing_ctes()}
SELECT dataset, id, {_pivot_columns("level", CATEGORICAL)} FROM filled_levels GROUP BY dataset, id
"""

_STANDARDISED = "(coalesce(amount, median) - mean) / deviation"

STANDARD_SCALE = f"""{_preprocessing_ctes()}
SELECT dataset, id, {_pivot_columns(_STANDARDISED, NUMERIC)}
FROM numbers JOIN scales USING (feature) GROUP BY dataset, id
"""

DUMMY_COLUMNS = f"""{_preprocessing_ctes()}
SELECT (row_number() OVER (ORDER BY min(column_no)) - 1)::INTEGER AS column_no, term,
       feature AS source_column, level, count(*) AS n_ones
FROM filled_levels JOIN indicators USING (feature, level)
WHERE dataset = 'train' AND feature <> 'education' GROUP BY term, feature, level
"""

ONE_HOT_FITTED = f"""{_preprocessing_ctes()}
SELECT id, feature AS source_column, column_no, term
FROM levels JOIN indicators USING (feature, level) WHERE dataset = 'submit'
"""

CATEGORY_INDEX = f"""{_preprocessing_ctes()}
SELECT dataset, id, {_pivot_columns("level_no", TREE_FEATURES.categorical)}
FROM levels LEFT JOIN vocabulary USING (feature, level) GROUP BY dataset, id
"""

PREPARE_BOOSTED = f"""
SELECT dataset, id, {STRICT_LABEL} AS label, {cleaned(BOOSTING_FEATURES.numeric)},
       {format_each("codes.{name}", BOOSTING_FEATURES.categorical)}
FROM (SELECT *, {AMOUNT_FLAGS}, {AMOUNT_LOGS} FROM {_BOTH_DATASETS})
JOIN ({CATEGORY_INDEX}) codes USING (dataset, id)
"""

_THREE_DATASETS = f"""(
    SELECT subset AS dataset, * FROM {split(labelled(LENIENT_LABEL))}
    UNION ALL BY NAME SELECT 'submit' AS dataset, * FROM census_submit)"""

PREPARE_LINEAR = f"""{_preprocessing_ctes(_THREE_DATASETS)}
SELECT dataset, id, feature_no AS column_no, feature AS term, {_STANDARDISED} AS term_value
FROM numbers JOIN scales USING (feature)
UNION ALL
SELECT dataset, id, column_no + {len(NUMERIC)}, term, 1
FROM filled_levels JOIN indicators USING (feature, level)
"""
