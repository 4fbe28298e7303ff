"""Tests for column expressions on edge-case values."""

import math

import pytest
from pyspark.sql.functions import array, col

from tabscore.cluster import create_local_df
from tabscore.functions import fields
from tabscore.functions.amounts import log_amount, positive_flag
from tabscore.functions.labels import (
    decode_label,
    parse_label_lenient,
    parse_label_strict,
)
from tabscore.functions.numbers import parse_integer, parse_number, parse_whole_number
from tabscore.functions.scores import decide


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = create_local_df(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        actual = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
        assert actual == [expected for _, expected in cases]

    return assert_cases


def test_strict_label_ignores_padding_but_not_case_or_width(check):
    cases = {" yes\t": 1, "　no": 0, "yes\n": 1, "Yes": None, "ｙｅｓ": None, "1": None}
    check(
        parse_label_strict, {**cases, "yes.": None, "y es": None, "": None, None: None}
    )


def test_lenient_label_truncates_numbers_and_never_raises(check):
    numeric_cases = {
        "1.0": 1,
        "0.9": 0,
        "-0.9": 0,
        "2": 2,
        "1e1": 10,
        "2147483647.5": 2147483647,
    }
    invalid_cases = dict.fromkeys(
        ["maybe", "1d", "0x1", "nan", "inf", "１", "yeſ", "2147483648", None]
    )
    check(parse_label_lenient, {" YES ": 1, "nO": 0, **numeric_cases, **invalid_cases})


def test_number_parsers_accept_only_finite_ascii_decimals(check):
    invalid_cases = dict.fromkeys(
        ["1e999", "1f", "Infinity", "1.2.3", "\t1", "1\n", ".", "", "1_0"]
    )
    check(
        parse_number,
        {" 12 ": 12.0, "+.5": 0.5, "5.": 5.0, "-1E-2": -0.01, **invalid_cases},
    )
    check(parse_integer, {" -7": -7, "+7": 7, "7.0": None, str(2**63): None})


def test_parse_whole_number_preserves_precision(check):
    max_long = 2**63 - 1
    valid_cases = {
        "12.0": 12,
        "1.2e1": 12,
        "-0.0": 0,
        f"{max_long}.0": max_long,
        " 3.00 ": 3,
    }
    check(
        parse_whole_number,
        {**valid_cases, "12.5": None, "1e-30": None, "1e19": None, "1e40": None},
    )


def test_positive_flag_and_log_amount_handle_edge_cases(check):
    check(
        positive_flag,
        [(0.0, 0), (5.0, 1), (None, 0), (math.nan, 0), (-1.0, 0)],
        "double",
    )
    check(
        log_amount, [(0.0, 0.0), (-1.0, None), (-9.0, None), (math.inf, None)], "double"
    )


def test_decision_threshold_is_inclusive(check):
    cases = [(0.39, "yes"), (0.38999, "no"), (None, None), (math.nan, None)]
    check(lambda score: decode_label(decide(score, 0.39)), cases, "double")


def test_label_column_is_resolved_by_name_then_position(check):
    cases = [
        (["Y", "a", "y"], 3),
        (["target", "ｙ"], 1),
        (["a", "b"], 2),
        (["ВЩ", "b"], 1),
    ]
    check(fields.find_label_position, cases, "array<string>")


def test_placeholders_are_resolved_by_name_then_position(check):
    cases = [
        ([fields.TEMPLATE_SCORE_HEADER, "y", "a", "b"], [2, 1]),
        (["a", "answer", "p"], [2, 3]),
        (["p", "answer", "p"], [2, 1]),
        (["only"], [None, 1]),
    ]
    check(
        lambda header: array(*fields.find_placeholder_positions(header)),
        cases,
        "array<string>",
    )


def test_to_csv_line_uses_minimal_quoting(check):
    cases = [([" a", None, 'b"c', "d,e", "f\rg"], ' a,,"b""c","d,e","f\rg"')]
    check(fields.to_csv_line, cases, "array<string>")
