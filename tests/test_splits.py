"""Tests for holdout splits, folds and class weights on small and imbalanced datasets."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from tabscore.cluster import create_local_df
from tabscore.operators import ordering, splits
from tests.support import assert_same_rows

EDGE_CASE_ROWS = {
    "empty": [],
    "nulls": [(None, 0)] * 4
    + [(2, None), (-(2**63), 0), (2**63 - 1, 0), (5, 1), (None, 1)],
    "repeats": [(key // 2, int(key % 7 == 3)) for key in range(1503)]
    + [(300, 0)] * 700,
}


def labelled(spark, labels):
    return create_local_df(spark, enumerate(labels), "id bigint, label int")


def held_out(rows, fraction):
    """Return holdout ids for ``(id, label)`` rows, using largest-remainder class quotas."""
    size = math.ceil(fraction * len(rows))
    class_counts = Counter(label for _, label in rows)
    quotas = {label: size * count // len(rows) for label, count in class_counts.items()}
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(size * class_counts[label] % len(rows)), label),
    )
    for label in by_remainder[: size - sum(quotas.values())]:
        quotas[label] += 1
    shuffled = sorted(
        rows, key=lambda row: hashlib.md5(f"42:{row[0]}".encode()).hexdigest()
    )
    return {
        key
        for label, quota in quotas.items()
        for key in [key for key, row_label in shuffled if row_label == label][:quota]
    }


@pytest.mark.parametrize(
    "labels", [[], [1], [0, 1], [0] * 8 + [1] * 3, [1] * 9, [0] * 50 + [1]]
)
def test_holdout_has_exact_class_quotas(spark, labels):
    rows = list(enumerate(labels))
    holdout_ids = held_out(rows, Fraction(1, 5))
    expected = [
        (key, label, "valid" if key in holdout_ids else "train") for key, label in rows
    ]
    assert_same_rows(
        splits.stratified_split(labelled(spark, labels).repartition(3)), expected
    )


def test_groups_are_split_independently(spark):
    groups = {
        8 * n_negative
        + n_positive: list(enumerate([0] * n_negative + [1] * n_positive))
        for n_negative in range(8)
        for n_positive in range(8)
    }
    rows = [(group, *row) for group, group_rows in groups.items() for row in group_rows]
    df = create_local_df(spark, rows, "team int, id bigint, label int")
    split_df = splits.stratified_split(df, Fraction(1, 2), groups=["team"])
    expected = [
        (group, key)
        for group, group_rows in groups.items()
        for key in held_out(group_rows, Fraction(1, 2))
    ]
    assert split_df.count() == len(rows)
    assert_same_rows(split_df.filter("subset = 'valid'").select("team", "id"), expected)


def test_ordered_fold_allocation_starts_with_class_of_first_row(spark):
    folds_df = splits.with_ordered_folds(
        labelled(spark, [1, 0, 0, 1, 0, 0, 0, 1, 0, 0])
    )
    assert [row.fold for row in sorted(folds_df.collect())] == [
        0,
        0,
        1,
        1,
        2,
        3,
        3,
        2,
        4,
        4,
    ]


def test_shuffled_folds_are_balanced_and_independent_of_partitioning(spark):
    df = labelled(spark, [0] * 103 + [1] * 12)
    folds_df = splits.with_shuffled_folds(df)
    assert_same_rows(splits.with_shuffled_folds(df.repartition(7)), folds_df)
    sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert [sizes[key] for key in sorted(sizes)] == [21, 21, 21, 20, 20, 3, 3, 2, 2, 2]


def test_hash_columns_are_not_shuffled(spark, capsys):
    splits.with_shuffled_folds(labelled(spark, [0, 1] * 20)).explain("formatted")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert any("id#" in columns for columns in shuffle_inputs)
    assert not any(
        re.search(r"_place|_digest|_w\d", columns) for columns in shuffle_inputs
    )


@pytest.mark.parametrize("rows", EDGE_CASE_ROWS.values(), ids=EDGE_CASE_ROWS)
def test_shuffled_folds_include_every_labelled_row(spark, rows):
    def hash_key(key):
        return "" if key is None else hashlib.md5(f"42:{key}".encode()).hexdigest()

    expected = [
        (key, label, rank % 5)
        for label in (0, 1)
        for rank, key in enumerate(
            sorted((key for key, row_label in rows if row_label == label), key=hash_key)
        )
    ]
    df = create_local_df(spark, rows, "id bigint, label int")
    assert_same_rows(splits.with_shuffled_folds(df), expected)


def test_ordered_folds_sort_only_rows_near_fold_boundaries(spark, monkeypatch):
    sorted_counts = []
    original_scan_ranges = ordering.scan_ranges

    def scan_ranges_spy(ranged_df, *args):
        sorted_counts.append(ranged_df.count())
        return original_scan_ranges(ranged_df, *args)

    monkeypatch.setattr(ordering, "scan_ranges", scan_ranges_spy)
    folds_df = splits.with_ordered_folds(
        spark.range(20_000).selectExpr("id", "int(id % 2) label")
    )
    assert_same_rows(
        folds_df.select("id", "fold"), [(key, key // 4000) for key in range(20_000)]
    )
    assert sum(sorted_counts) < 10_000


@pytest.mark.parametrize("rows", EDGE_CASE_ROWS.values(), ids=EDGE_CASE_ROWS)
def test_ordered_folds_include_every_labelled_row(spark, rows):
    expected = []
    for label in (0, 1):
        ids = [key for key, row_label in rows if row_label == label]
        ids.sort(key=lambda key: -math.inf if key is None else key)
        # The lowest id belongs to class 0 in all these datasets, so class 1 is allocated last.
        class_offset = label * (len(rows) - len(ids))
        folds = sorted((class_offset + index) % 5 for index in range(len(ids)))
        expected += [(key, label, fold) for key, fold in zip(ids, folds)]
    df = create_local_df(spark, rows, "id bigint, label int")
    assert_same_rows(splits.with_ordered_folds(df.repartition(3)), expected)


def test_only_minority_class_is_upweighted():
    assert splits.class_weights(6, 2) == (1.0, 3.0)
    assert splits.class_weights(2, 5) == (2.5, 1.0)
    assert splits.class_weights(4, 4) == splits.class_weights(0, 4) == (1.0, 1.0)
