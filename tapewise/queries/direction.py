"""Queries that train and compare next-day direction models."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.models.regression import fit_regression
from tapewise.operators.cleaning import QUOTE_ORDER, drop_incomplete
from tapewise.operators.returns import forward_return
from tapewise.operators.splits import IS_TRAIN, chronological_split
from tapewise.plans import direction, features, signals
from tapewise.plans.intraday import basic_rows, train_next_move
from tapewise.queries import inputs
from tapewise.session import work_folder
from tapewise.sources.logs import log_path
from tapewise.sources.tables import COMPRESSION, load_splits, save_splits, stage


def _save_basic_dataset(spark: SparkSession, data_dir: str) -> str:
    return inputs.save_training_table(inputs.basic_rows(spark, data_dir))


def _save_enhanced_dataset(spark: SparkSession, data_dir: str) -> str:
    basic_df = load_splits(spark, _save_basic_dataset(spark, data_dir))
    return inputs.save_training_table(
        features.enhanced_dataset(basic_df, inputs.context_closes(spark, data_dir))
    )


def _train(
    spark: SparkSession, dataset_path: str, model_name: str, **options: bool
) -> DataFrame:
    return direction.train_direction(
        spark,
        dataset_path,
        work_folder(spark, model_name),
        direction.LEARNERS[model_name],
        **options
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for a baseline that always predicts each symbol's majority training class."""
    return direction.baseline_metrics(inputs.basic_rows(spark, data_dir))


def logistic_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a per-symbol logistic regression on the basic features."""
    return _train(
        spark,
        _save_basic_dataset(spark, data_dir),
        "logistic_regression",
        diagnostics=True,
    ).drop("split")


def forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a per-symbol random forest (200 trees) on the basic features."""
    return _train(spark, _save_basic_dataset(spark, data_dir), "random_forest").drop(
        "split"
    )


def boosted_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a per-symbol gradient boosting model (100 trees) on the basic features."""
    return _train(
        spark, _save_basic_dataset(spark, data_dir), "gradient_boosting"
    ).drop("split")


def stochastic_boosted_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test predictions from 400 deep, subsampled boosted trees per symbol to measure overfitting."""
    return _train(
        spark,
        _save_basic_dataset(spark, data_dir),
        "stochastic_boosting",
        score_history=True,
    ).drop("correct")


def enhanced_logistic_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a per-symbol class-balanced logistic model with lagged cross-asset returns added."""
    return _train(
        spark,
        _save_enhanced_dataset(spark, data_dir),
        "balanced_logistic",
        diagnostics=True,
    ).drop("split")


def enhanced_forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a per-symbol random forest with lagged cross-asset returns added."""
    return _train(spark, _save_enhanced_dataset(spark, data_dir), "random_forest").drop(
        "split"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's logistic regression coefficients on standardised features, largest first."""
    train_df = inputs.basic_rows(spark, data_dir).filter(IS_TRAIN)
    return direction.write_coefficients(train_df, work_folder(spark, "coefficients"))


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised gain-based feature importances for each symbol's random forest and boosted trees."""
    train_df = load_splits(spark, _save_basic_dataset(spark, data_dir), "train")
    learners = direction.get_learners(["random_forest", "gradient_boosting"])
    return direction.explain_models(
        train_df, work_folder(spark, "importances"), learners
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for each symbol's baseline, logistic, random forest and gradient boosting models."""
    return direction.compare_models(
        spark, _save_basic_dataset(spark, data_dir), work_folder(spark, "comparison")
    ).drop("train_rows")


def bucketed_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``model_comparison`` on a table bucketed by symbol to avoid a shuffle in each of the four fits."""
    dataset = inputs.save_bucketed_basic_table(spark, data_dir)
    return direction.compare_models(
        spark, dataset, work_folder(spark, "comparison")
    ).drop("train_rows")


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's logistic model across the minimal (daily return only), basic and enhanced feature sets."""
    enhanced_df = load_splits(spark, _save_enhanced_dataset(spark, data_dir))
    feature_sets = {
        "minimal": ["lag_return_1"],
        "basic": features.BASIC_FEATURES,
        "enhanced": features.model_features(enhanced_df),
    }
    return direction.compare_feature_sets(
        enhanced_df, feature_sets, work_folder(spark, "feature-sets")
    )


def reproduce_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four-model comparison end to end from the raw price files."""
    return direction.run_direction_pipeline(
        spark, log_path(data_dir, "price_files"), work_folder(spark, "study")
    )


def walk_forward_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each symbol's logistic model on four expanding windows, testing each fit on the next 20% of data."""
    return direction.walk_forward(
        load_splits(spark, _save_basic_dataset(spark, data_dir))
    )


def pooled_technical_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one logistic model on all symbols' technical features and predict the latest 20% of dates."""
    dataset_path = inputs.save_training_table(
        features.technical_dataset(inputs.bars_by_symbol(spark, data_dir))
    )
    return direction.train_pooled_direction(
        spark, dataset_path, work_folder(spark, "pooled")
    )


def pooled_forest_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest 20% of dates with one random forest for all symbols, so new listings are scored too."""
    dataset_path = work_folder(spark, "dataset")
    output_dir = work_folder(spark, "pooled-forest")
    # MLlib samples rows by file position. Bucketing would change the samples without avoiding a shuffle in this fit.
    save_splits(features.basic_dataset(inputs.bars(spark, data_dir)), dataset_path)
    learner = direction.POOLED_LEARNERS["random_forest"]
    return direction.train_pooled_direction(
        spark, dataset_path, output_dir, learner, features=features.BASIC_FEATURES
    )


def trained_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curves, thresholds and importances for each symbol's linear and three tree models, and return a summary."""
    return direction.diagnose_models(
        spark,
        _save_basic_dataset(spark, data_dir),
        work_folder(spark, "model-diagnostics"),
    )


def return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next-day percentage return on the basic features and report fit diagnostics."""
    features_df = features.basic_table(inputs.bars(spark, data_dir))
    complete_df = drop_incomplete(
        features_df.transform(forward_return()), features_df.columns
    )
    return fit_regression(
        chronological_split(complete_df), features.BASIC_FEATURES, "next_day_return_pct"
    )


def five_level_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict signals (Sell to Strong Buy) for the latest 20% of dates with one softmax model fit on earlier dates."""
    return signals.train_five_level_signal(
        inputs.bars(spark, data_dir), work_folder(spark, "five-levels")
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each symbol's held-out logistic predictions against buy-and-hold and return daily equity curves."""
    predictions_df = _train(
        spark, _save_basic_dataset(spark, data_dir), "logistic_regression"
    )
    return signals.backtest_predictions(
        predictions_df, inputs.bars(spark, data_dir), work_folder(spark, "backtest")
    )


def tape_pooled_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next quote's return exceeds the up threshold.

    One pooled model is trained on the earliest 80% of all quotes and scores the latest 20%.
    """
    features_df = stage(
        basic_rows(inputs.quotes(spark, data_dir), QUOTE_ORDER),
        "quote-features",
        COMPRESSION,
    )
    return train_next_move(
        features_df, QUOTE_ORDER, work_folder(spark, "tape-direction")
    )
