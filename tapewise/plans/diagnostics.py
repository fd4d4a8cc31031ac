"""Jobs that build metrics and diagnostic chart tables from binary direction predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tapewise.operators import binary, curves
from tapewise.operators.binary import PER_MODEL
from tapewise.operators.ordering import join_group_values
from tapewise.session import run_concurrently
from tapewise.sources.tables import load_table, publish, save_tables, stage


def write_metrics(
    predictions: DataFrame, output: str, by: Sequence[str] = PER_MODEL
) -> DataFrame:
    """Write the standard classification metrics for each group as CSV and return the saved table."""
    return publish(
        binary.binary_metrics(predictions, by), f"{output}/reports/metrics", "csv"
    )


def write_diagnostics(
    predictions: DataFrame,
    output: str,
    by: Sequence[str] = PER_MODEL,
    bounded: bool = False,
) -> DataFrame:
    """Write all diagnostic tables under ``output/diagnostics`` and return one summary row per group.

    The threshold table and confusion counts are materialized once and reused. Each output is sorted by group within
    partitions, so a read filtered to one symbol and model can skip the other data pages.
    """
    spark = predictions.sparkSession
    diagnostics_dir = f"{output}/diagnostics"
    shared_tables = {
        "thresholds": curves.threshold_table(predictions, by, bounded),
        "confusion": binary.confusion_counts(predictions, by),
    }
    thresholds, counts = run_concurrently(
        spark, [partial(stage, df, name) for name, df in shared_tables.items()]
    )
    summary = join_group_values(
        binary.with_rates(counts), curves.curve_areas(thresholds, by), by
    )
    tables = {
        "summary": summary.select(
            *by,
            "row_count",
            "thresholds",
            "accuracy",
            "precision",
            "recall",
            "roc_auc",
            "pr_auc",
        ),
        "score_histograms": binary.score_histogram(predictions, by, bounded=bounded),
        "operating_points": curves.operating_points(thresholds, by),
        "class_reports": binary.direction_report(counts, by),
        "best_thresholds": curves.best_f1_threshold(thresholds, by),
        "roc_curves": curves.roc_curve(thresholds, by),
        "precision_recall_curves": curves.precision_recall_curve(thresholds, by),
        "timeline": predictions.select(
            *by, "trade_date", "actual", "predicted", "score"
        ),
        "confusion_matrices": binary.unpivot_confusion_counts(counts, by),
    }
    num_sort_cols = len(by) + 1
    save_tables(
        diagnostics_dir,
        {
            name: df.sortWithinPartitions(*df.columns[:num_sort_cols])
            for name, df in tables.items()
        },
    )
    return load_table(spark, f"{diagnostics_dir}/summary")
