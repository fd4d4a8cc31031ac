"""Tests for profiling and splitting feature datasets."""

import pytest

from tapewise.operators import profiling
from tapewise.operators.cleaning import drop_incomplete, is_complete
from tapewise.operators.splits import chronological_split
from tapewise.plans import features
from tapewise.sources.tables import load_splits, load_table
from tests.helpers import (
    make_bars,
    column,
    day,
    make_df,
    random_walk,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def bars(spark):
    return make_bars(spark, random_walk(40), "IDX").union(
        make_bars(spark, random_walk(40, seed=1), "ABC.B")
    )


@pytest.fixture(scope="module")
def closes(spark):
    return make_bars(spark, random_walk(40, seed=2), "^VOL").filter(
        f"trade_date != '{day(30)}'"
    )


def split_sizes(dataset):
    return dict(dataset.groupBy("split").count().collect())


def test_label_rates_round_half_to_even(spark):
    df = spark.range(20_000).selectExpr("explode(array(1, 3, 5)) AS ups", "id")
    dataset = df.selectExpr(
        "string(ups) symbol",
        "current_date() trade_date",
        "'train' split",
        "int(id < ups) label",
    )
    assert column(
        profiling.dataset_summary(dataset), "positive_label_rate", order="symbol"
    ) == [0, 0.0002, 0.0002]


@pytest.mark.parametrize("bounded", [True, False])
def test_histogram_includes_upper_bound_and_pads_constant_range(spark, bounded):
    df = make_df(
        spark,
        [("a", 0.0), ("a", 1.0), ("a", 2.0), ("a", None), ("b", 3.0)],
        "symbol STRING, x DOUBLE",
    )
    assert collect_sorted_rows(profiling.histogram(df, "x", 2, bounded=bounded)) == [
        ("a", 0, 0, 1, 1),
        ("a", 1, 1, 2, 2),
        ("b", 0, 2.5, 3, 0),
        ("b", 1, 3, 3.5, 1),
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        ("a", "train", 1, 1.0),
        ("a", "train", 0, 3.0),
        ("a", "train", 0, 3.0),
        ("a", "train", 0, 1.0),
    ]
    rows += [
        ("a", "test", 1, 12.0),
        ("b", "train", 1, 5.0),
        ("b", "train", 1, 5.0),
        ("c", "test", 0, 7.0),
    ]
    schema = "trade_date DATE, symbol STRING, split STRING, label INT, x DOUBLE"
    return make_df(spark, [(day(n), *row) for n, row in enumerate(rows)], schema)


def test_chronological_split_can_leave_incomplete_rows_unassigned(spark):
    values = [None, 1.0, float("nan"), 2.0, 3.0, None, 4.0]
    df = make_df(
        spark,
        [("a", day(n), x) for n, x in enumerate(values)],
        "symbol STRING, trade_date DATE, x DOUBLE",
    )
    splits = column(chronological_split(df, 0.5, among=is_complete(df)), "split")
    assert splits == [None, "train", None, "train", "test", None, "test"]
    assert list(filter(None, splits)) == column(
        chronological_split(drop_incomplete(df), 0.5), "split"
    )


def test_class_balance(labelled):
    assert collect_sorted_rows(profiling.class_balance(labelled)) == [
        ("a", 2, 3, 0.4),
        ("b", 2, 0, 1),
        ("c", 0, 1, 0),
    ]


def test_correlation_is_null_for_constant_column(labelled):
    correlations = profiling.target_correlations(
        labelled.filter("split = 'train'"), ["x"]
    )
    assert column(correlations, "abs_correlation", order="symbol") == pytest.approx(
        [3**-0.5, None]
    )


def test_class_distribution_reports_zero_for_unpredicted_class(spark):
    predictions = make_df(
        spark, [("AAA", 1), ("AAA", 1)], "symbol STRING, predicted INT"
    )
    distribution = profiling.class_distribution(
        predictions, "predicted", classes=(0, 1)
    )
    assert collect_sorted_rows(distribution) == [("AAA", 0, 0, 0), ("AAA", 1, 2, 1)]
