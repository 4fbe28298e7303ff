"""DuckDB SQL equivalents of the ``records`` queries."""

from tabscore.plans.census_sql import (
    LENIENT_LABEL,
    STRICT_LABEL,
    cleaned,
    labelled,
    split,
)
from tabscore.sources.tables import CENSUS_FEATURES

ROW_ID = "SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_no FROM census_train"

PREVIEW_ROWS = f"""
SELECT id, {cleaned(CENSUS_FEATURES.names)}, y FROM census_train ORDER BY id LIMIT 5
"""

LABEL_STRICT = f"SELECT id, {STRICT_LABEL} AS label FROM census_train"

LABEL_LENIENT = f"""
SELECT id, {LENIENT_LABEL} AS label, coalesce(label IN (0, 1), false) AS usable FROM census_train
"""

TABLE_PROFILE = f"""
WITH classified AS (
    SELECT id, CASE {STRICT_LABEL} WHEN 1 THEN 'yes' WHEN 0 THEN 'no' ELSE 'unusable' END
               AS label_class
    FROM census_train
)
SELECT label_class, count(id) AS n_rows,
       CASE WHEN label_class <> 'unusable'
            THEN count(id) / nullif((SELECT count(*) FROM {labelled()}), 0) END AS share,
       (SELECT count(*) FROM census_train) AS total_rows,
       (SELECT count(*) FROM (DESCRIBE census_train))::INTEGER AS n_columns
FROM (VALUES ('yes'), ('no'), ('unusable')) classes(label_class)
LEFT JOIN classified USING (label_class)
GROUP BY label_class
"""

STRATIFIED_SPLIT = f"SELECT id, label, subset FROM {split(labelled())}"

STRATIFIED_FOLDS = f"""
WITH ranked AS (
    SELECT id, label,
           (row_number() OVER (PARTITION BY label ORDER BY md5('42:' || id), id) - 1) % 5
               AS shuffled,
           row_number() OVER (PARTITION BY label ORDER BY id) AS place,
           min(id) OVER (PARTITION BY label) AS first_id
    FROM {labelled()}
), dealt AS (
    SELECT label, (row_number() OVER (ORDER BY first_id) - 1) % 5 AS fold FROM ranked
), places AS (
    SELECT label, fold, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt
)
SELECT id, label, shuffled::INTEGER AS shuffled_fold, fold::INTEGER AS ordered_fold
FROM ranked JOIN places USING (label, place)
"""

SAMPLE_ROWS = f"""
SELECT id, row_number() OVER (ORDER BY md5('42:' || id), id)::INTEGER AS sample_no,
       {cleaned(CENSUS_FEATURES.names)}
FROM census_submit QUALIFY sample_no <= 1000
"""

BALANCE_WEIGHTS = f"""
SELECT id, label, max(size) OVER () / size AS weight
FROM (SELECT id, label, count(*) OVER (PARTITION BY label) AS size FROM {labelled()})
"""
