"""Tests that tables bucketed by symbol support per-symbol operations without a shuffle."""

from pathlib import Path

import pytest

from tapewise.models.logistic import LogisticRegression
from tapewise.operators.profiling import label_drift
from tapewise.operators.splits import walk_forward_folds
from tapewise.plans.direction import baseline_metrics
from tapewise.plans.features import (
    BASIC_FEATURES,
    basic_dataset,
    enhanced_dataset,
    technical_dataset,
)
from tapewise.queries import direction, inputs
from tapewise.session import task_count
from tapewise.sources.tables import load_splits, load_table, save_splits, save_table
from tests.helpers import (
    assert_same_table,
    make_bars,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def dataset(spark, odd_dir):
    return inputs.save_bucketed_basic_table(spark, odd_dir)


def test_bucketed_windows_joins_and_fits_avoid_shuffle(session, dataset):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = load_splits(session, dataset)
    bars = load_table(session, str(Path(dataset).with_name("bars")))
    models = LogisticRegression().fit(
        load_splits(session, dataset, "train"), BASIC_FEATURES
    )
    for result in (
        basic_dataset(bars),
        label_drift(df),
        bars.join(baseline_metrics(df), "symbol"),
        models,
    ):
        assert "Exchange" not in get_physical_plan(
            result
        ) and "Bucketed: true" in get_physical_plan(result)


def test_symbol_filter_prunes_to_one_bucket(session, dataset):
    assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
        label_drift(load_splits(session, dataset, "test", ["BENCH"]))
    )


def test_bucketing_is_restored_without_catalog_entry(spark, odd_dir, output):
    expected = inputs.basic_rows(spark, odd_dir)
    table_name = (
        get_physical_plan(save_splits(expected, output, buckets=3))
        .partition("parquet ")[2]
        .partition("[")[0]
    )
    spark.sql(f"DROP TABLE {table_name}")
    drift = label_drift(load_splits(spark, output))
    assert "Exchange" not in get_physical_plan(drift)
    assert collect_sorted_rows(drift) == collect_sorted_rows(label_drift(expected))
    assert len(list(Path(output).glob("v000001/split=train/*.parquet"))) == 3


def test_failed_write_preserves_existing_buckets(spark, output):
    bars = make_bars(spark, [1, 2])
    save_table(bars, output, buckets=2)
    with pytest.raises(Exception, match="stopped"):
        save_table(
            bars.repartition(2).filter("raise_error('stopped') IS NULL"),
            output,
            buckets=2,
        )
    assert collect_sorted_rows(load_table(spark, output)) == collect_sorted_rows(bars)
    save_table(bars.filter("false"), output, buckets=2)
    assert load_table(spark, output).count() == 0
    with pytest.raises(ValueError, match="Only a Parquet table"):
        save_table(bars, output, "csv", buckets=2)


@pytest.mark.runs(query=direction.bucketed_model_comparison, on="odd_dir")
def test_bucketed_model_comparison_matches_unbucketed(result, spark, odd_dir):
    assert_same_table(result, direction.model_comparison(spark, odd_dir).toArrow())


def test_saved_training_table_is_enriched_and_fitted_without_shuffle(session, odd_dir):
    basic_df = load_splits(
        session, inputs.save_training_table(inputs.basic_rows(session, odd_dir))
    )
    enhanced_df = enhanced_dataset(basic_df, inputs.context_closes(session, odd_dir))
    assert "Exchange" not in get_physical_plan(enhanced_df).partition("FileScan")[0]
    train_df = load_splits(session, inputs.save_training_table(enhanced_df), "train")
    assert "Exchange" not in get_physical_plan(
        LogisticRegression().fit(train_df, BASIC_FEATURES)
    )


def test_fitting_walk_forward_folds_avoids_shuffle(session, dataset):
    folds = walk_forward_folds(load_splits(session, dataset).drop("split"))
    assert "Exchange" not in get_physical_plan(
        LogisticRegression().fit(folds, BASIC_FEATURES, ["symbol", "fold"])
    )


def test_technical_dataset_preserves_bucket_partitioning(session, odd_dir):
    session.conf.set("spark.sql.shuffle.partitions", task_count(session) + 1)
    df = technical_dataset(inputs.bars_by_symbol(session, odd_dir)).repartition(
        task_count(session), "symbol"
    )
    assert "Exchange" not in get_physical_plan(df).partition("ArrowAggregatePython")[0]
