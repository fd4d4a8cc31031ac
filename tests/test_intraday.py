"""Tests that blockwise training tables match the daily tables, with no look-ahead in features or model fitting."""

import datetime

import numpy as np
import pytest

from tapewise.operators.ordering import union_by_name
from tapewise.operators.splits import (
    chronological_split,
    ordered_split,
    purged_time_split,
)
from tapewise.plans import features, intraday
from tapewise.sources.tables import load_splits, load_table, stage
from tests.helpers import (
    assert_same_table,
    make_bars,
    reference_probabilities,
    make_df,
    get_physical_plan,
    capture_write_plans,
    random_walk,
    collect_sorted_rows,
    to_pandas,
)

DATE_ORDER = ["trade_date"]
QUOTE_SCHEMA = "symbol string, `quoted.at` timestamp_ntz, sequence int, close_price double, volume double"


@pytest.fixture(scope="module")
def bars(spark):
    """Return bars for a benchmark, a longer series, one that barely completes warm-up and one with a single bar."""
    lengths = {"LONG": 1500, "BENCH": 1400, "SHORT": 201, "ONE": 1}
    series = (
        make_bars(spark, random_walk(n, n), symbol, random_walk(n, n + 1))
        for symbol, n in lengths.items()
    )
    return union_by_name(*series).coalesce(2)


def timestamp_at_second(seconds):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=int(seconds))


def test_blockwise_basic_dataset_matches_daily(spark, bars, output):
    saved = intraday.save_dataset(
        intraday.basic_rows(bars, DATE_ORDER, block_rows=7),
        DATE_ORDER,
        output,
        test_share=0.3,
    )
    assert_same_table(
        saved.toArrow(), features.basic_dataset(bars, test_share=0.3).toArrow()
    )
    split_sizes = (
        load_table(spark, f"{output}/reports/splits")
        .where("symbol = 'SHORT'")
        .select("split", "row_count")
    )
    assert collect_sorted_rows(split_sizes) == [("test", 58), ("train", 133)]
    assert load_splits(spark, f"{output}/dataset", "test", ["SHORT"]).count() == 58


def test_blockwise_technical_dataset_matches_daily(bars, output):
    df = intraday.technical_rows(
        bars, DATE_ORDER, block_rows=150, tolerance=datetime.timedelta(0)
    )
    saved = intraday.save_dataset(df, DATE_ORDER, output).toArrow()
    assert_same_table(saved, features.technical_dataset(bars).toArrow())
    assert len(saved) == 2 * (1400 - 199) + 2


def test_indicators_are_written_once_without_extra_shuffle(spark, bars, output):
    def build_dataset():
        intraday.save_dataset(
            intraday.technical_rows(bars, DATE_ORDER, block_rows=500),
            DATE_ORDER,
            output,
        )

    (plan,) = (
        plan
        for columns, plan in capture_write_plans(spark, build_dataset)
        if {"rsi_14", "ma_200", "obv"} & set(columns)
    )
    downstream_plan, _, upstream_plan = plan.partition("FlatMapCoGroupsInArrow")
    assert "Exchange" not in downstream_plan and "Window" in upstream_plan


def test_basic_split_cutoffs_are_computed_from_pruned_columns(spark, bars, output):
    df = intraday.basic_rows(bars, DATE_ORDER)
    write_plans = capture_write_plans(
        spark, lambda: intraday.save_dataset(df, DATE_ORDER, output)
    )
    (keys_plan,) = (
        plan for columns, plan in write_plans if columns == ["symbol", *DATE_ORDER]
    )
    assert (
        "open_price" not in keys_plan
        and sum("ma_10" in columns for columns, _ in write_plans) == 1
    )


def test_ordered_split_uses_ranges_and_matches_chronological_split(bars):
    split_df = ordered_split(bars, DATE_ORDER)
    assert_same_table(split_df.toArrow(), chronological_split(bars).toArrow())
    assert "_range" in get_physical_plan(split_df)


def test_asof_join_matches_latest_benchmark_quote_within_tolerance(spark):
    rng = np.random.default_rng(0)
    tolerance = datetime.timedelta(seconds=2)
    samples = zip(
        rng.choice(["IDX", "AAA", "BBB"], 2400).tolist(), rng.integers(1500, size=2400)
    )
    rows = [
        (symbol, timestamp_at_second(time), n, float(n % 50), 1.0 + n)
        for n, (symbol, time) in enumerate(samples)
    ]
    benchmark = sorted(row[1:] for row in rows if row[0] == "IDX")

    def compute_ratios(symbol, time, _, close, volume):
        matches = [
            quote
            for quote in benchmark
            if time - tolerance <= quote[0] <= time and symbol != "IDX"
        ]
        return (
            (
                close / matches[-1][2] if matches[-1][2] else None,
                volume / matches[-1][3],
            )
            if matches
            else (None, None)
        )

    joined_df = intraday.with_asof_benchmark_ratios(
        make_df(spark, rows, QUOTE_SCHEMA), ["quoted.at", "sequence"], "IDX", tolerance
    )
    assert collect_sorted_rows(joined_df) == sorted(
        ((*row, *compute_ratios(*row)) for row in rows), key=repr
    )
    assert "_range" in get_physical_plan(
        joined_df
    ) and "NestedLoop" not in get_physical_plan(joined_df)


def test_purged_split_uses_global_cutoff_and_purges_last_train_row_per_symbol(spark):
    times = np.random.default_rng(1).integers(2000, size=3000)
    rows = [
        ("ABB"[n % 3], timestamp_at_second(time), n, 1.0, 1.0)
        for n, time in enumerate(times)
    ]
    rows += [
        ("EARLY", timestamp_at_second(0), 0, 1.0, 1.0),
        ("LATE", timestamp_at_second(1999), 0, 1.0, 1.0),
    ]
    cutoff = sorted(row[1] for row in rows)[int(len(rows) * 0.8)]
    purged_by_symbol = {row[0]: row for row in sorted(rows) if row[1] < cutoff}
    expected = (
        (
            *row,
            (
                "test"
                if row[1] >= cutoff
                else "purged" if row == purged_by_symbol[row[0]] else "train"
            ),
        )
        for row in rows
    )
    split_df = purged_time_split(
        make_df(spark, rows, QUOTE_SCHEMA), ["quoted.at", "sequence"]
    )
    assert collect_sorted_rows(split_df) == sorted(expected, key=repr)


def test_purged_split_avoids_hash_repartitioning(session):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = stage(make_bars(session, random_walk(50)), "rows")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        purged_time_split(df, DATE_ORDER)
    )


def test_model_matches_reference_fit_on_purged_training_set(spark, bars, output):
    df = stage(intraday.basic_rows(bars, DATE_ORDER), "rows")
    predictions = to_pandas(
        intraday.train_next_move(df, DATE_ORDER, output), "symbol", "trade_date"
    )
    pdf = to_pandas(df, "symbol", "trade_date")
    cutoff = predictions.trade_date.min()
    train = pdf[pdf.trade_date < cutoff].groupby("symbol").head(-1)
    test = pdf[pdf.trade_date >= cutoff]
    expected = reference_probabilities(
        train, test, list(features.BASIC_FEATURES), train.label
    )
    np.testing.assert_allclose(predictions.probability, expected[:, 0], atol=1e-6)
    assert collect_sorted_rows(
        load_table(spark, f"{output}/reports/metrics").select("symbol")
    ) == [("BENCH",), ("LONG",)]


def test_dataset_is_empty_when_all_quotes_are_invalid(bars, output):
    invalid_bars = bars.withColumn("volume", bars.volume * float("nan"))
    assert (
        intraday.save_dataset(
            intraday.technical_rows(invalid_bars, DATE_ORDER), DATE_ORDER, output
        ).count()
        == 0
    )
