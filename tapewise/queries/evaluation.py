"""Queries that evaluate deployed and historical models from their prediction logs."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import binary, curves, multiclass, significance
from tapewise.operators.binary import PER_MODEL
from tapewise.operators.profiling import class_distribution
from tapewise.operators.splits import IS_TEST
from tapewise.plans.diagnostics import write_diagnostics, write_metrics
from tapewise.plans.history import RUN_KEY, backfill_history
from tapewise.queries import inputs
from tapewise.session import work_folder
from tapewise.sources.logs import read_log
from tapewise.sources.tables import publish

DEPLOYED_MODELS = ("baseline", "linear", "forest", "boosted")


def _build_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_table(inputs.scores(spark, data_dir), PER_MODEL)


def _read_class_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, "class_predictions")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return accuracy, precision, recall, F1, predicted positive rate and exact ROC AUC per symbol and model."""
    return write_metrics(inputs.scores(spark, data_dir), work_folder(spark, "metrics"))


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four confusion matrix counts per symbol and model."""
    return binary.unpivot_confusion_counts(
        binary.confusion_counts(inputs.scores(spark, data_dir), PER_MODEL)
    )


def predicted_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class distribution per symbol and model, to detect models that predict only one class."""
    return class_distribution(
        inputs.scores(spark, data_dir), "predicted", PER_MODEL, classes=(0, 1)
    )


def binary_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a classification report with down, up and overall metrics per symbol and model."""
    return binary.direction_report(
        binary.confusion_counts(inputs.scores(spark, data_dir), PER_MODEL)
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve per symbol and model."""
    return curves.roc_curve(_build_threshold_table(spark, data_dir), PER_MODEL)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full precision-recall curve per symbol and model."""
    return curves.precision_recall_curve(
        _build_threshold_table(spark, data_dir), PER_MODEL
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises F1 per symbol and model."""
    return curves.best_f1_threshold(_build_threshold_table(spark, data_dir), PER_MODEL)


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall near thresholds 0.3 to 0.7 and at up to ten points sampled along each curve."""
    return curves.operating_points(_build_threshold_table(spark, data_dir), PER_MODEL)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin score histogram per symbol, model and actual class."""
    return binary.score_histogram(inputs.scores(spark, data_dir))


def model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all diagnostic tables and return one summary row per symbol and model."""
    return write_diagnostics(
        inputs.scores(spark, data_dir), work_folder(spark, "diagnostics")
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the saved metrics by deployed model and identify the best model per symbol and metric."""
    return binary.leaderboard(binary_metrics(spark, data_dir), DEPLOYED_MODELS)


def pooled_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and PR AUC, pooled across all symbols."""
    thresholds_df = curves.threshold_table(inputs.scores(spark, data_dir), ["model"])
    return curves.curve_areas(thresholds_df, ["model"]).drop("thresholds")


def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy and ROC AUC to detect drift."""
    return binary.monthly_stability(inputs.scores(spark, data_dir))


def chance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the accuracy of daily predictions is significantly above 50% per symbol and model."""
    return significance.compare_with_chance(
        significance.latest_per_day(inputs.scores(spark, data_dir))
    )


def paired_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each of the other models with the linear model on the same days, using McNemar's test."""
    return significance.compare_paired(
        significance.latest_per_day(inputs.scores(spark, data_dir)), rival="linear"
    )


def multiclass_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full test confusion matrix for each five-class run, ordered from bearish to bullish."""
    return multiclass.confusion_matrix(
        _read_class_predictions(spark, data_dir).filter(IS_TEST), RUN_KEY
    )


def multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and overall test metrics for each five-class run and save them as CSV."""
    report_df = multiclass.classification_report(
        _read_class_predictions(spark, data_dir).filter(IS_TEST), RUN_KEY
    )
    return publish(report_df, work_folder(spark, "class-report"), "csv")


def multiclass_metrics_by_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and F1 for each five-class run on its train, validation, test and full data."""
    return multiclass.metrics_by_scope(
        _read_class_predictions(spark, data_dir), RUN_KEY
    )


def run_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new run history table with the row counts and test metrics of all logged runs, and return it."""
    return backfill_history(
        _read_class_predictions(spark, data_dir), work_folder(spark, "history")
    ).drop("run_time")
