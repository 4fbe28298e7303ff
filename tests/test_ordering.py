"""Tests for running totals, row numbering and group joins on skewed data."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tabscore.cluster import create_local_df
from tabscore.operators.batches import sum_arrays, column_to_numpy
from tabscore.operators.ordering import (
    RANGE_COLUMN,
    number_rows,
    prefix_scan,
    with_range_ids,
)
from tabscore.operators.skew import salted_join, with_group_sums
from tests.support import assert_same_rows

SCHEMA = "team string, score double, name string, amount bigint"


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    teams = (
        ["hot"] * 3000
        + [f"team {rng.randrange(200)}" for _ in range(1000)]
        + ["", "𠮷"]
    )
    scores = [0.5, 0.5, 0.5 + 1e-16, -1e300, 5e-324]
    return [
        (team, rng.choice([*scores, rng.random()]), f'"{index}\n', rng.randrange(9))
        for index, team in enumerate(teams)
    ]


def test_prefix_scan_matches_sequential_reference(spark, skewed_rows):
    expected = []
    for _, group_rows in groupby(sorted(skewed_rows), key=lambda row: row[0]):
        group_rows, prefix_sum = list(group_rows), 0
        total = sum(row[3] for row in group_rows)
        for row, next_row in zip(group_rows, [*group_rows[1:], [None] * 4]):
            expected.append((*row, next_row[3], prefix_sum, total))
            prefix_sum += row[3]
    df = create_local_df(spark, skewed_rows, SCHEMA)
    assert_same_rows(
        prefix_scan(df, ["score", "name"], ["team"], ["amount"], ["amount"]), expected
    )


def test_hot_key_with_tied_scores_is_spread_across_ranges(spark, skewed_rows):
    ranged_df = with_range_ids(
        create_local_df(spark, skewed_rows, SCHEMA), ["score", "name"], ["team"]
    )
    range_sizes = [
        row["count"] for row in ranged_df.groupBy(RANGE_COLUMN).count().collect()
    ]
    assert max(range_sizes) < len(skewed_rows) / 8


@pytest.mark.parametrize("ids", [[], [7], [2**63 - 1, 2**63 - 2, -(2**63), 0, 5]])
def test_row_numbers_have_no_gaps(spark, ids):
    df = create_local_df(spark, [(key,) for key in ids], "id bigint").repartition(3)
    assert_same_rows(
        number_rows(df, ["id"]), [(key, index) for index, key in enumerate(sorted(ids))]
    )


def test_group_sums_are_added_to_every_row(spark, skewed_rows):
    totals = Counter()
    for team, _, _, amount in skewed_rows:
        totals[team] += amount
    df = create_local_df(spark, skewed_rows, SCHEMA)
    result_df = with_group_sums(df, ["team"], "name", total="amount").select(
        *df.columns, "total"
    )
    assert_same_rows(result_df, [(*row, totals[row[0]]) for row in skewed_rows])


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    df = create_local_df(spark, [*skewed_rows, (None, 0.0, None, 1)], SCHEMA)
    lookup_df = create_local_df(
        spark, [("hot", 1), ("hot", 2), ("", 3), ("gone", 4)], "team string, n int"
    )
    assert_same_rows(
        salted_join(df, lookup_df, ["team"], "name", how),
        df.join(lookup_df, "team", how),
    )


@pytest.mark.parametrize("width", [1, 50_001])
def test_sum_arrays_aggregates_across_partitions(spark, width):
    def aggregate_partition(batches):
        partial_sums = np.zeros((3, width))
        partial_sums[0, 0] = (
            sum(int(column_to_numpy(batch, "id").sum()) for batch in batches) * 2**40
        )
        partial_sums[2, -1] = -1
        return partial_sums

    sums = sum_arrays(spark.range(0, 100, 1, 37), aggregate_partition, (3, width))
    assert (sums[0, 0], sums[2, -1], np.count_nonzero(sums)) == (4950 * 2**40, -37, 2)
