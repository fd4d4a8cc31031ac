"""Running totals and dataset splits over range-partitioned groups."""

from collections import Counter

import numpy as np
import pytest

from tapewise.operators import ordering, splits
from tests.helpers import (
    make_bars,
    column,
    day,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    to_pandas,
)


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(0)
    groups = (
        ["hot"] * 2000
        + [None] * 1200
        + [f"g{n}" for n in rng.integers(300, size=1500)]
        + ["single"]
    )
    positions = rng.permutation(len(groups))
    rows = [
        (group, f"é{pos}" if pos else None, int(pos * 7 % 11))
        for group, pos in zip(groups, positions)
    ]
    return make_df(spark, rows, "grp STRING, place STRING, weight BIGINT").repartition(
        5
    )


@pytest.mark.parametrize("by", [["grp"], []])
def test_range_partitioned_totals_match_plain_window(skewed, by):
    weights = {"w": "weight", "n": "1L"}
    totals_df = ordering.running_totals(skewed, by, ["place"], weights)
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        ordering.running_totals(skewed, by, ["place"], weights, bounded=True)
    )


def test_with_position_handles_empty_input(skewed):
    assert (
        ordering.with_position(skewed.where("weight < 0"), ["grp"], ["place"]).count()
        == 0
    )


def test_skewed_groups_are_split_into_small_ranges(skewed):
    skewed_groups = ordering._find_skewed_groups(skewed, ["grp"], ranges=32)
    assert sorted(skewed_groups.values()) == [1200, 2000]
    ranges_pdf = to_pandas(
        ordering._assign_ranges(skewed, ["grp"], ["place"], skewed_groups, ranges=32),
        "_range",
    )
    assert ranges_pdf.groupby(
        ["grp", "_range"], dropna=False
    ).size().max() < 0.05 * len(ranges_pdf)


def test_join_group_values_is_null_safe(spark):
    df = make_df(spark, [("a", 1), (None, 2), ("b", 3)], "key STRING, n INT")
    values_df = make_df(spark, [("a", 10), (None, 20)], "key STRING, value INT")
    assert column(
        ordering.join_group_values(df, values_df, ["key"], "left"), "value", order="n"
    ) == [10, 20, None]


def test_sort_bars_returns_head_and_tail_in_order(spark):
    preview = ordering.sort_bars(
        make_bars(spark, range(10)).repartition(3), head=2, tail=1
    )
    assert [row.close_price for row in preview.collect()] == [0, 1, 9]


@pytest.mark.parametrize(
    ("rows", "share", "train"), [(4013, 0.2, 3210), (90, 0.3, 62), (1, 0.2, 0)]
)
def test_chronological_split_sizes(spark, rows, share, train):
    labels = column(
        splits.chronological_split(make_bars(spark, range(rows)), share), "split"
    )
    assert labels == ["train"] * train + ["test"] * (rows - train)


@pytest.mark.parametrize("share", [0, 1, -0.2, 1.5])
def test_chronological_split_rejects_out_of_range_test_fraction(spark, share):
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.chronological_split(make_bars(spark, [1]), share)


@pytest.mark.parametrize(("rows", "sizes"), [(10, (7, 1, 2)), (3, (1, 1, 1))])
def test_three_way_split_sizes(spark, rows, sizes):
    labels = column(
        splits.three_way_split(spark.range(rows), ["id"]), "split", order="id"
    )
    assert (
        labels
        == ["subtrain"] * sizes[0] + ["validation"] * sizes[1] + ["test"] * sizes[2]
    )


def test_calendar_split_uses_same_cutoff_for_all_symbols(spark):
    split_df = splits.calendar_split(
        make_bars(spark, range(10)).union(make_bars(spark, range(4), "SHORT"))
    )
    assert collect_sorted_rows(
        split_df.where("split = 'test'").select("symbol", "trade_date")
    ) == [("AAA", day(9)), ("AAA", day(8))]


def test_stratified_split_is_exact_random_and_reproducible(spark):
    df = spark.range(2000).selectExpr(
        "id", "if(id < 2, 'pair', if(id < 15, 'few', 'many')) AS label"
    )
    split_rows = collect_sorted_rows(splits.stratified_split(df, ["id"]))
    held_out = [(key, label) for key, label, split in split_rows if split == "test"]
    assert Counter(label for _, label in held_out) == {"many": 397, "few": 3}
    assert 150 < sum(key < 1000 for key, _ in held_out) < 250
    assert (
        collect_sorted_rows(splits.stratified_split(df.repartition(7), ["id"]))
        == split_rows
    )
    assert (
        collect_sorted_rows(splits.stratified_split(df, ["id"], seed=1)) != split_rows
    )


def test_walk_forward_folds_use_expanding_training_window(spark):
    folds = to_pandas(
        splits.walk_forward_folds(make_bars(spark, range(7)), blocks=3),
        "fold",
        "trade_date",
    )
    closes = folds.groupby(["fold", "split"]).close_price.agg(list).to_dict()
    assert closes == {
        (1, "train"): [0, 1, 2],
        (1, "test"): [3, 4],
        (2, "train"): [0, 1, 2, 3, 4],
        (2, "test"): [5, 6],
    }


@pytest.mark.parametrize(
    "words, most_passed", [(ordering.MAX_BROADCAST_GROUPS, 510), (2, 5000)]
)
def test_bloom_filter_split_has_no_false_negatives_or_shuffle(
    spark, monkeypatch, words, most_passed
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_GROUPS", words)
    df = spark.range(5000).selectExpr(
        "id", "nullif(id, 0) AS number", "if(id % 4 = 0, NULL, 'x') AS name"
    )
    candidates_df, unmatched_df = ordering.split_by_bloom_filter(
        df, df.where("id % 10 = 0").drop("id")
    )
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)
    assert (
        set(column(candidates_df, "id", "id")) >= set(range(0, 5000, 10))
        and candidates_df.count() <= most_passed
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
