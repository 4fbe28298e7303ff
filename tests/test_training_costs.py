"""Tests that training does not repeat one-time work per row, pass or node."""

from tabscore.operators.splits import with_ordered_folds


def test_fold_sizes_are_not_recomputed_per_row(spark, capsys):
    folds_df = with_ordered_folds(
        spark.range(11).selectExpr("id", "int(id % 3 = 0) label"), 3
    )
    folds_df.explain("formatted")
    assert "_one_total" not in capsys.readouterr().out
    assert [row.fold for row in folds_df.orderBy("id").collect()] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        2,
        2,
        2,
    ]
