"""Queries that build and profile the training tables."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import preparation, profiling
from tapewise.operators.cleaning import BAR_KEY, QUOTE_ORDER
from tapewise.operators.splits import IS_TRAIN
from tapewise.plans import datasets, features, intraday
from tapewise.plans.audit import audit_lookahead
from tapewise.plans.features import BASIC_FEATURES
from tapewise.queries import inputs
from tapewise.session import work_folder
from tapewise.sources.logs import read_log
from tapewise.sources.tables import load_splits, save_splits


def basic_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten return, price and volume features, with a thresholded up label and a chronological split."""
    return datasets.build_basic(
        inputs.bars(spark, data_dir), work_folder(spark, "basic")
    )


def technical_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all indicators, regimes and benchmark ratios, with a positive-return label and a chronological split."""
    return datasets.build_technical(
        inputs.bars(spark, data_dir), work_folder(spark, "technical")
    )


def enhanced_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the basic table enriched with previous-day context series and fund features."""
    basic_path = inputs.save_training_table(inputs.basic_rows(spark, data_dir))
    return datasets.build_enhanced(
        basic_path,
        inputs.context_closes(spark, data_dir),
        work_folder(spark, "enhanced"),
    )


def context_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the basic table enriched with same-day context series and fund features."""
    bars = inputs.bars(spark, data_dir)
    closes = inputs.context_closes(spark, data_dir)
    return datasets.build_context(bars, closes, work_folder(spark, "context"))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, date ranges, label rate and usable features per symbol in the same-day context table."""
    dataset = features.context_dataset(
        inputs.bars(spark, data_dir), inputs.context_closes(spark, data_dir)
    )
    return datasets.summarize_dataset(dataset, work_folder(spark, "summary"))


def data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class balance, split date and extreme returns per symbol in the saved basic table."""
    return datasets.report_data(
        spark,
        inputs.save_training_table(inputs.basic_rows(spark, data_dir)),
        work_folder(spark, "report"),
    )


def split_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test periods of the basic table after a CSV round trip."""
    reloaded_df = save_splits(
        inputs.basic_rows(spark, data_dir), work_folder(spark, "csv-splits"), "csv"
    )
    return profiling.split_timeline(reloaded_df)


def trainability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol has enough training rows of both classes, and report the reason for any failure."""
    return datasets.trainability(read_log(spark, data_dir, "daily_bars"))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the basic features to z-scores using per-symbol training statistics and add balanced class weights."""
    scaled_df = preparation.standardize(
        inputs.basic_rows(spark, data_dir), BASIC_FEATURES
    )
    weighted_df = preparation.balanced_direction_weights(scaled_df)
    return weighted_df.select(
        *BAR_KEY, "split", "label", *BASIC_FEATURES, "class_weight"
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each symbol's daily returns with 100 equal-width bins."""
    return datasets.return_distribution(inputs.basic_rows(spark, data_dir))


def top_correlated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 technical columns most correlated with next-day direction for each symbol."""
    return profiling.top_correlated(
        features.technical_dataset(inputs.bars(spark, data_dir))
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the basic features over each symbol's training rows."""
    return profiling.correlation_matrix(
        inputs.basic_rows(spark, data_dir).filter(IS_TRAIN), BASIC_FEATURES
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each symbol's recent up-day rate from its training rate, using the bucketed table."""
    return profiling.label_drift(
        load_splits(spark, inputs.save_bucketed_basic_table(spark, data_dir))
    )


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that change in three training tables when they are rebuilt from point-in-time data."""
    bar_log = read_log(spark, data_dir, "daily_bars")
    close_log = read_log(spark, data_dir, "context_closes")
    return audit_lookahead(bar_log, close_log, work_folder(spark, "audit"))


def tape_basic_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the basic table over all quotes in arrival order, distributing skewed symbols across tasks."""
    features_df = intraday.basic_rows(inputs.quotes(spark, data_dir), QUOTE_ORDER)
    return intraday.save_dataset(
        features_df, QUOTE_ORDER, work_folder(spark, "tape-basic")
    )


def tape_technical_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the technical table over all quotes, with benchmark ratios as of each quote's arrival time."""
    features_df = intraday.technical_rows(inputs.quotes(spark, data_dir), QUOTE_ORDER)
    return intraday.save_dataset(
        features_df, QUOTE_ORDER, work_folder(spark, "tape-technical")
    )
