"""Per-group binary classification metrics for direction predictions with ``actual``, ``predicted`` and ``score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.labels import DIRECTION_LABELS
from tapewise.functions.numbers import f1_score, share
from tapewise.functions.sql import (
    add_columns,
    literal,
    partition_by,
    quoted,
    aggregate_by,
)
from tapewise.operators.cleaning import require_columns
from tapewise.operators.curves import curve_areas, threshold_table
from tapewise.operators.multiclass import report_from_class_counts
from tapewise.operators.ordering import join_group_values
from tapewise.operators.profiling import histogram

PER_MODEL = ("symbol", "model")
METRICS = (
    "accuracy",
    "precision",
    "recall",
    "f1",
    "predicted_positive_rate",
    "roc_auc",
)
RANKED_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# The four cells of a confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where ``actual`` and ``predicted`` are 0 or 1 and ``score`` is between 0 and 1."""
    require_columns(predictions, ["actual", "predicted", "score"])
    return predictions.filter(
        "actual IN (0, 1) AND predicted IN (0, 1) AND score BETWEEN 0 AND 1"
    )


def confusion_counts(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group with a count column per confusion matrix cell. Supports streaming DataFrames."""
    counts = {
        name: f"count_if(actual = {a} AND predicted = {p})"
        for name, (a, p) in CONFUSION_CELLS.items()
    }
    return aggregate_by(predictions, by, counts)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the row count and all metrics that do not require scores to the output of ``confusion_counts``."""
    row_count = f"({' + '.join(CONFUSION_CELLS)})"
    precision = share("true_positives", "true_positives + false_positives")
    recall = share("true_positives", "true_positives + false_negatives")
    rates = {
        "row_count": row_count,
        "accuracy": share("true_positives + true_negatives", row_count),
        "precision": precision,
        "recall": recall,
        "f1": f1_score(precision, recall, smoothing=1e-12),
        "predicted_positive_rate": share("true_positives + false_positives", row_count),
    }
    return add_columns(counts, rates)


def roc_auc(
    predictions: DataFrame, by: Sequence[str] = PER_MODEL, bounded: bool = False
) -> DataFrame:
    """Compute the exact area under the ROC curve for each group."""
    return curve_areas(threshold_table(predictions, by, bounded), by).selectExpr(
        *map(quoted, by), "roc_auc"
    )


def binary_metrics(
    predictions: DataFrame, by: Sequence[str] = PER_MODEL, bounded: bool = False
) -> DataFrame:
    """Compute ``row_count`` and all ``METRICS`` per group. See ``running_totals`` for ``bounded``."""
    metrics = join_group_values(
        with_rates(confusion_counts(predictions, by)),
        roc_auc(predictions, by, bounded),
        by,
    )
    return metrics.selectExpr(*map(quoted, by), "row_count", *METRICS)


def unpivot_confusion_counts(
    counts: DataFrame, by: Sequence[str] = PER_MODEL
) -> DataFrame:
    """Unpivot the output of ``confusion_counts`` into four rows per group."""
    cells = (
        f"struct({a} AS actual, {p} AS predicted, {name} AS row_count)"
        for name, (a, p) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(*map(quoted, by), f"inline(array({', '.join(cells)}))")


def direction_report(counts: DataFrame, by: Sequence[str] = PER_MODEL) -> DataFrame:
    """Report precision, recall, F1 and support for down and up days, plus summary rows, from ``confusion_counts``."""
    down, up = map(literal, DIRECTION_LABELS)
    class_counts = counts.selectExpr(
        *map(quoted, by),
        f"""stack(2,
            {down}, true_negatives, true_negatives + false_positives, true_negatives + false_negatives,
            {up}, true_positives, true_positives + false_negatives, true_positives + false_positives
        ) AS (label, hits, support, calls)""",
    )
    return add_columns(
        report_from_class_counts(class_counts, by),
        {"label": "if(kind = 'class', label, kind)"},
    ).drop("kind")


def score_histogram(
    predictions: DataFrame,
    by: Sequence[str] = PER_MODEL,
    bins: int = 30,
    bounded: bool = False,
) -> DataFrame:
    """Compute a score histogram per group and actual class, each binned over its own score range."""
    return histogram(predictions, "score", bins, [*by, "actual"], bounded)


def monthly_stability(
    predictions: DataFrame, by: Sequence[str] = ("model",)
) -> DataFrame:
    """Compute accuracy, ROC AUC and ``accuracy_gap`` (monthly minus overall group accuracy) per calendar month."""
    group_keys = [*by, "month_start"]
    with_month_df = add_columns(
        predictions, {"month_start": "trunc(trade_date, 'month')"}
    )
    monthly_counts = aggregate_by(
        with_month_df,
        group_keys,
        {"row_count": "count(1)", "hits": "count_if(actual = predicted)"},
    )
    overall_accuracy = f"sum(hits) OVER ({partition_by(by)}) / sum(row_count) OVER ({partition_by(by)})"
    return join_group_values(
        monthly_counts, roc_auc(with_month_df, group_keys), group_keys
    ).selectExpr(
        *map(quoted, group_keys),
        "row_count",
        "hits / row_count AS accuracy",
        "roc_auc",
        f"hits / row_count - {overall_accuracy} AS accuracy_gap",
    )


def leaderboard(
    metrics: DataFrame,
    models: Sequence[str],
    metric_names: Sequence[str] = RANKED_METRICS,
) -> DataFrame:
    """Return one row per symbol and metric, with a column per model plus the best model and its value.

    Values are compared after rounding to nine decimal places, and ties go to the first model by name.
    """
    filtered_df = metrics.filter(f"model IN ({', '.join(map(literal, models))})")
    long_df = filtered_df.unpivot(
        list(PER_MODEL), list(metric_names), "metric", "value"
    )
    pivot_exprs = {
        model: f"max(if(model = {literal(model)}, value, NULL))" for model in models
    }
    sort_key = "struct(-round(value, 9), model)"
    best_exprs = {
        "best_model": f"min_by(model, {sort_key})",
        "best_value": f"min_by(value, {sort_key})",
    }
    return aggregate_by(long_df, ["symbol", "metric"], pivot_exprs | best_exprs)
