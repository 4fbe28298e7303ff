"""Assertion and I/O helpers for tests, plus pure-Python reference implementations of metrics."""

import csv
import io
import math
from bisect import bisect_left, bisect_right
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tabscore.cluster import ddl_to_arrow_schema
from tabscore.sources.tables import SCHEMAS, table_path


def collect_rows(table) -> list[tuple]:
    """Return the rows of a Spark DataFrame or Arrow table as tuples."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, rows if isinstance(rows, list) else collect_rows(rows)),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql: str, data_dir: str):
    """Assert that ``result_df`` has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def read_records(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_table(data_dir, name: str, rows) -> str:
    """Write dictionaries or tuples to the named census table and return the data directory."""
    schema = ddl_to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(data_dir).mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), table_path(data_dir, name))
    return str(data_dir)


def get_latest_version_path(output_dir) -> Path:
    """Return the path of the latest complete version in ``output_dir``."""
    return max(marker.parent for marker in Path(output_dir).glob("v*/_COMPLETE"))


def read_csv_folder(folder, encoding="utf-8") -> list[list[str]]:
    """Return the shared header followed by the records of all part files in filename order."""
    parts = [
        list(csv.reader(io.StringIO(path.read_bytes().decode(encoding), newline="")))
        for path in sorted(Path(folder).glob("part-*"))
    ]
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *[record for part in parts for record in part[1:]]]


def compute_pairwise_auc(pairs) -> float | None:
    """Compute the AUC of ``(label, score)`` pairs by counting the negatives below each positive."""
    pairs = list(pairs)
    negatives = sorted(score for label, score in pairs if label == 0)
    positives = [score for label, score in pairs if label == 1]
    if not negatives or not positives:
        return None
    twice_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return twice_u_statistic / (2 * len(positives) * len(negatives))


def compute_f1_at_threshold(pairs, threshold: float) -> float:
    """Compute the F1 score of ``(label, score)`` pairs at ``threshold``."""
    true_positives = sum(label == 1 and score >= threshold for label, score in pairs)
    errors = sum((label == 1) != (score >= threshold) for label, score in pairs)
    return 2 * true_positives / (2 * true_positives + errors) if true_positives else 0.0


def find_best_threshold(pairs, threshold_percents=range(10, 90)) -> float:
    """Return the lowest threshold that maximises F1, or 0.5 if the best F1 is 0."""
    best_threshold = max(
        (k / 100 for k in threshold_percents),
        key=lambda threshold: compute_f1_at_threshold(pairs, threshold),
    )
    return best_threshold if compute_f1_at_threshold(pairs, best_threshold) else 0.5
