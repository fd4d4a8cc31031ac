"""Edge-case tests for SQL expression builders."""

import datetime

import pytest

from tapewise.functions import labels, numbers, text
from tapewise.functions.sql import literal, quoted
from tests.helpers import column, make_df


def evaluate(spark, expression, values, data_type="STRING"):
    df = make_df(spark, list(enumerate(values)), f"n INT, x {data_type}")
    return column(df.selectExpr("n", f"{expression} AS y"), "y", order="n")


def test_quoted_literals_and_identifiers_round_trip(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        0.1,
        float("inf"),
        -3,
        datetime.date(2024, 2, 29),
    ]
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{literal(v)} AS {quoted(f'a`b.{n}')}" for n, v in enumerate(values))
        )
        .first()
    )
    assert list(row) == values
    assert row["a`b.0"] == "it's"


def test_movement_label_boundaries(spark):
    moves = [-0.35, -0.349, -0.15, 0.0, 0.15, 0.349, 0.35, None]
    assert evaluate(spark, labels.movement_label("x"), moves, "DOUBLE") == [
        "Bearish",
        "Somewhat-Bearish",
        "Somewhat-Bearish",
        "Neutral",
        "Somewhat_Bullish",
        "Somewhat_Bullish",
        "Bullish",
        None,
    ]


def test_volatility_bins_are_right_closed(spark):
    regime_expr = labels.right_closed_bin("x", labels.VOLATILITY_EDGES)
    values = [0.0, 0.1, 0.1001, 0.2, 0.3, 1.0, 1.01, None]
    assert evaluate(spark, regime_expr, values, "DOUBLE") == [
        None,
        0,
        1,
        1,
        2,
        3,
        None,
        None,
    ]


def test_market_phases(spark):
    cases = [
        [3, 2, 1],
        [1, 2, 3],
        [3, 2, 4],
        [1, 2, 1.5],
        [2 + 1e-12, 2, 1],
        [3, 2, 2],
        [3, 2, None],
    ]
    assert evaluate(
        spark, labels.market_phase_code("x[0]", "x[1]", "x[2]"), cases, "ARRAY<DOUBLE>"
    ) == [4, 0, 3, 1, 2, 2, 2]


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    values = [
        "1.5",
        "-.5",
        "+2.",
        "1e3",
        "1E-2",
        "1d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "",
        " 1",
        "1\n",
        "\u0661",
        None,
    ]
    assert evaluate(spark, numbers.parse_decimal("x"), values) == [
        1.5,
        -0.5,
        2.0,
        1000.0,
        0.01,
        *[None] * 10,
    ]


def test_parse_day_accepts_only_valid_iso_dates(spark):
    values = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 10:00",
        "0000-01-01",
        "2024",
    ]
    assert evaluate(spark, text.parse_day("x"), values) == [
        datetime.date(2024, 2, 29),
        *[None] * 5,
    ]


def test_parse_publication_date_accepts_only_valid_timestamps(spark):
    timestamps = [
        "20250309T023000",
        "20251203T240000",
        "20251203T101560",
        "20250230T101500",
        "20251203",
        "yesterday",
    ]
    assert evaluate(spark, text.parse_publication_date("x"), timestamps) == [
        datetime.date(2025, 3, 9),
        *[None] * 5,
    ]


def test_label_encoding_round_trips(spark):
    classes = ["b", "a"]
    assert evaluate(
        spark, labels.encode_label("x", classes), ["a", "b", "c", None]
    ) == [1, 0, None, None]
    round_trip_expr = labels.decode_label(labels.encode_label("x", classes), classes)
    assert evaluate(spark, round_trip_expr, ["a", "b", "c"]) == ["a", "b", None]
