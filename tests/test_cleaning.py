"""Tests for schema validation, type coercion and deduplication."""

import pytest

from tapewise.operators import cleaning
from tests.helpers import make_bars, day, make_df, collect_sorted_rows

NAN, INF = float("nan"), float("inf")


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(ValueError, match="low_price, volume, row_id"):
        cleaning.clean_bars(make_bars(spark, [1]).drop("low_price", "volume"))


def test_later_invalid_duplicate_does_not_replace_valid_bar(spark):
    columns = ["symbol", "trade_date", *cleaning.BAR_NUMERIC_COLUMNS]
    schema = ", ".join(f"{name} STRING" for name in columns) + ", row_id BIGINT"
    # The malformed values are synthetic.
    values = [
        ("2024-01-01", "10"),
        ("2024-01-01", "11"),
        ("2024-01-01", "oops"),
        ("2024-01-01", "inf"),
        ("soon", "12"),
    ]
    rows = [
        ("AAA", date, "1", "1", "1", close, "0", row_id)
        for row_id, (date, close) in enumerate(values)
    ]
    cleaned_df = cleaning.clean_bars(make_df(spark, rows + rows, schema))
    assert collect_sorted_rows(cleaned_df) == [
        ("AAA", day(0), 1.0, 1.0, 1.0, 11.0, 0.0, 1)
    ]
    assert collect_sorted_rows(cleaning.clean_bars(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_deduplicate_latest_groups_null_keys_and_preserves_null_values(spark):
    df = make_df(
        spark,
        [(None, 1, "old"), (None, 2, None), ("k", 1, "only")],
        "key STRING, n INT, value STRING",
    )
    assert collect_sorted_rows(cleaning.deduplicate_latest(df, ["key"], ["n"])) == [
        ("k", 1, "only"),
        (None, 2, None),
    ]


def test_deduplicate_latest_does_not_mix_values_from_tied_rows(spark):
    df = make_df(
        spark,
        [("k", 1, 1, 9), ("k", 1, 2, 3), ("k", 0, 7, 7)],
        "key STRING, n INT, a INT, b INT",
    )
    assert collect_sorted_rows(
        cleaning.deduplicate_latest(df.repartition(3), ["key"], ["n"], break_ties=True)
    ) == [("k", 1, 2, 3)]


def test_drop_incomplete_drops_nan_but_keeps_infinity_unless_nullified(spark):
    df = make_df(
        spark,
        [("a", 1.0), ("b", NAN), ("c", -INF), ("d", None)],
        "name STRING, x DOUBLE",
    )
    finite_df = cleaning.nullify_non_finite(df)
    assert [x for _, x in collect_sorted_rows(finite_df)] == [1.0, None, None, None]
    assert collect_sorted_rows(cleaning.drop_incomplete(df)) == [
        ("a", 1.0),
        ("c", -INF),
    ]
    assert collect_sorted_rows(cleaning.drop_incomplete(finite_df)) == [("a", 1.0)]
    assert collect_sorted_rows(
        cleaning.drop_incomplete(finite_df, excused={"x": "name = 'd'"})
    ) == [("a", 1.0), ("d", None)]
    assert cleaning.drop_incomplete(df, ["name"]).count() == 4


def test_features_are_selected_by_name_prefix_or_type(spark):
    df = make_df(
        spark, [], "symbol STRING, label INT, ma_5 DOUBLE, ma_10 DOUBLE, volume BIGINT"
    )
    assert cleaning.select_features(df).columns == ["ma_5", "ma_10", "volume"]
    assert cleaning.select_features(df, prefix="ma_", keep=["label"]).columns == [
        "label",
        "ma_5",
        "ma_10",
    ]
    assert cleaning.select_features(df, ["volume"]).columns == ["volume"]


def test_date_range_filter_is_half_open(spark):
    bars = make_bars(spark, [1, 2, 3, 4]).union(make_bars(spark, [5, 6], symbol="aaa"))
    filtered_df = cleaning.filter_universe(bars, ["AAA"], day(1), day(3))
    assert collect_sorted_rows(filtered_df.select("close_price")) == [(2.0,), (3.0,)]
    assert cleaning.filter_universe(bars, []).count() == 0
