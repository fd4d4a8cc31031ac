"""Forward-chained cross-fitting: out-of-fold predictions for training downstream models without look-ahead bias."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tapewise.functions.sql import add_columns, literal, quoted, aggregate_by
from tapewise.models.pooled_linear import NotTrainable, PooledLinear
from tapewise.operators.ordering import union_by_name
from tapewise.operators.splits import calendar_folds
from tapewise.session import run_concurrently, work_folder
from tapewise.sources.tables import write_files

log = logging.getLogger(__name__)


class LookAheadError(ValueError):
    """Raised when a table depends on data that was not yet available as of its date."""


def cross_fit(
    df: DataFrame,
    learner: PooledLinear,
    features: Sequence[str],
    date_column: str,
    num_folds: int = 5,
) -> DataFrame:
    """Split the dates into ``num_folds`` folds and score each with a model fitted on all earlier folds' labelled rows.

    Scaling and class weights are computed per fit. The feature columns are replaced by ``fold``, ``prediction``,
    ``probability`` and ``trained_through``, the model's last training date. Rows with a null date, the first fold and
    folds preceded by fewer than two distinct ``label`` values are dropped.

    The input is written once, partitioned by fold, so a fit never reads files of later folds. Fits run concurrently.
    """
    spark = df.sparkSession
    date_expr = quoted(date_column)
    folds_df, path = calendar_folds(df, num_folds, date_column), work_folder(
        spark, "folds"
    )
    write_files(folds_df, path, "parquet", ["fold"])
    folds_df = spark.read.schema(folds_df.schema).parquet(path)
    last_label_dates = dict(
        aggregate_by(
            folds_df, ["fold"], {"last": f"max(if(label IS NULL, NULL, {date_expr}))"}
        ).collect()
    )

    def predict_fold(fold: int) -> list[DataFrame]:
        try:
            model = learner.fit(folds_df.filter(f"fold < {fold}"), features)
        except NotTrainable as exc:
            log.warning("Fold %d gets no predictions. %s", fold, exc)
            return []
        trained_through = max(
            date
            for train_fold, date in last_label_dates.items()
            if train_fold < fold and date
        )
        return [
            add_columns(
                model.classify(folds_df.filter(f"fold = {fold}")),
                {"trained_through": literal(trained_through)},
            )
        ]

    results = run_concurrently(
        spark,
        [partial(predict_fold, fold) for fold in sorted(last_label_dates) if fold > 0],
    )
    null_columns = {
        "probability": "double(NULL)",
        "prediction": "string(NULL)",
        "trained_through": "date(NULL)",
    }
    return union_by_name(
        add_columns(folds_df.filter("false"), null_columns), *sum(results, [])
    ).drop(*features)


def check_no_look_ahead(predictions_df: DataFrame, date_column: str) -> DataFrame:
    """Return each fold's row count, date range and training cutoff, or raise ``LookAheadError`` on date leakage."""
    aggregations = {
        "row_count": "count(1)",
        "trained_through": "max(trained_through)",
        "first_date": f"min({quoted(date_column)})",
        "last_date": f"max({quoted(date_column)})",
    }
    summary_df = aggregate_by(predictions_df, ["fold"], aggregations)
    if leak := summary_df.filter("trained_through >= first_date").first():
        raise LookAheadError(
            f"Fold {leak.fold} starts on {leak.first_date}, but its model saw {leak.trained_through}."
        )
    return summary_df
