"""Jobs that train, score and compare next-day direction models."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.sql import add_columns, literal, aggregate_by
from tapewise.models.baseline import Majority
from tapewise.models.ensembles import Boosting, RandomForest
from tapewise.models.logistic import LogisticRegression
from tapewise.models.per_symbol import (
    Learner,
    with_prediction,
    feature_importances,
    pooled_feature_importances,
)
from tapewise.models.pooled_linear import PooledLinear
from tapewise.models.pooled_trees import PooledTrees
from tapewise.operators.binary import (
    CONFUSION_CELLS,
    METRICS,
    PER_MODEL,
    binary_metrics,
    confusion_counts,
    with_rates,
)
from tapewise.operators.cleaning import BAR_KEY, feature_columns, require_columns
from tapewise.operators.multiclass import TRAIN_TEST_SCOPES, explode_scopes
from tapewise.operators.ordering import union_by_name
from tapewise.operators.preparation import check_trainable
from tapewise.operators.profiling import PER_SYMBOL, class_distribution, top_correlated
from tapewise.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    TEST_SHARE,
    calendar_split,
    walk_forward_folds,
)
from tapewise.plans.bars import ingest_price_files
from tapewise.plans.datasets import build_basic, dataset_path
from tapewise.plans.diagnostics import write_diagnostics
from tapewise.plans.features import BENCHMARK_FEATURES, model_features
from tapewise.plans.stages import Run
from tapewise.session import run_concurrently
from tapewise.sources.tables import load_splits, load_table, publish, save_reports

LEARNERS: dict[str, Learner] = {
    "majority_baseline": Majority(),
    "logistic_regression": LogisticRegression(),
    "random_forest": RandomForest(trees=200, depth=5),
    "gradient_boosting": Boosting(iterations=100, depth=3, learning_rate=0.1),
    "balanced_logistic": LogisticRegression(balanced=True),
    "stochastic_boosting": Boosting(
        iterations=400, depth=6, learning_rate=0.02, row_share=0.9, feature_share=0.9
    ),
}
POOLED_LEARNERS = {
    "logistic_regression": PooledLinear(binary=True),
    **{
        name: PooledTrees(LEARNERS[name])
        for name in ("random_forest", "gradient_boosting", "stochastic_boosting")
    },
}
COMPARED_MODELS = (
    "majority_baseline",
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
)

# Models that get diagnostics, mapped to their evaluation scope.
DIAGNOSED_SCOPES = {
    "logistic_regression": "test",
    "random_forest": "test",
    "gradient_boosting": "test",
    "stochastic_boosting": "full",
}


def get_learners(names: Sequence[str]) -> dict[str, Learner]:
    """Return the entries of ``LEARNERS`` with the given names."""
    return {name: LEARNERS[name] for name in names}


def to_evaluation_schema(predictions: DataFrame) -> DataFrame:
    """Rename prediction columns to match the schema that the evaluation operators expect."""
    return predictions.withColumnsRenamed(
        {"label": "actual", "prediction": "predicted", "probability": "score"}
    )


def _with_model_name(df: DataFrame, model: str) -> DataFrame:
    return add_columns(df, {"model": literal(model)})


def _fit_and_score(
    learner: Learner,
    rows: DataFrame,
    features: Sequence[str],
    output: str,
    score_filter: str = IS_TEST,
) -> tuple[DataFrame, DataFrame]:
    """Fit on the train split, score the rows matching ``score_filter``, and save the models and predictions."""
    rows = require_columns(rows, [*BAR_KEY, "split", "label", *features])
    models = publish(learner.fit(rows.filter(IS_TRAIN), features), f"{output}/models")
    predictions = add_columns(
        learner.score(models, rows.filter(score_filter), features),
        {"correct": "prediction = label"},
    )
    return models, publish(predictions, f"{output}/predictions")


def train_direction(
    spark: SparkSession,
    dataset: str,
    output: str,
    learner: Learner,
    features: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    score_history: bool = False,
    diagnostics: bool = False,
) -> DataFrame:
    """Fit one model per symbol on a saved training table and return the predictions for the test split.

    Saves the models and predictions, and reports metrics, the predicted class distribution and ranked importances.
    ``score_history`` also scores the train split and reports train, test and full metrics separately. ``diagnostics``
    also writes the curves and other diagnostic tables for the predictions.
    """
    df = load_splits(spark, dataset, symbols=symbols)
    features = model_features(df) if features is None else features
    models, predictions = _fit_and_score(
        learner, df, features, output, "true" if score_history else IS_TEST
    )
    by = ["symbol", "scope"]
    eval_df = explode_scopes(
        to_evaluation_schema(predictions),
        TRAIN_TEST_SCOPES if score_history else {"test": None},
    )
    reports = {
        "metrics": binary_metrics(eval_df, by, bounded=True),
        "predicted_classes": class_distribution(
            eval_df, "predicted", by, classes=(0, 1)
        ),
        "importances": feature_importances(models),
    }
    jobs = [partial(save_reports, output, reports)]
    if diagnostics:
        jobs.append(partial(write_diagnostics, eval_df, output, by, bounded=True))
    run_concurrently(spark, jobs)
    return predictions


def baseline_metrics(dataset: DataFrame) -> DataFrame:
    """Compute the majority-class baseline and its test metrics for each symbol.

    A constant prediction needs only label counts, so a single pass is enough.
    """
    agg_exprs = {
        "majority_label": f"int(2 * count_if({IS_TRAIN} AND label = 1) > count_if({IS_TRAIN}))",
        "train_rows": f"count_if({IS_TRAIN})",
        "test_rows": f"count_if({IS_TEST})",
        "ups": f"count_if({IS_TEST} AND label = 1)",
    }
    metric_exprs = {
        "true_positives": "majority_label * ups",
        "false_positives": "majority_label * (test_rows - ups)",
        "false_negatives": "(1 - majority_label) * ups",
        "true_negatives": "(1 - majority_label) * (test_rows - ups)",
        "roc_auc": "0.5D",
    }
    label_counts = aggregate_by(dataset, PER_SYMBOL, agg_exprs).filter("train_rows > 0")
    metrics = with_rates(add_columns(label_counts, metric_exprs))
    return metrics.select(
        "symbol", "majority_label", "train_rows", "test_rows", *METRICS
    )


def explain_models(
    train_df: DataFrame, output: str, learners: Mapping[str, Learner]
) -> DataFrame:
    """Fit each learner per symbol and save the ranked coefficients or tree importances as one CSV table."""
    models = (
        _with_model_name(learner.fit(train_df, model_features(train_df)), name)
        for name, learner in learners.items()
    )
    return publish(
        feature_importances(union_by_name(*models), PER_MODEL),
        f"{output}/reports/importances",
        "csv",
    )


def write_coefficients(
    train_df: DataFrame, output: str, learner: LogisticRegression = LogisticRegression()
) -> DataFrame:
    """Fit a logistic regression per symbol and save its ranked coefficients and intercept as CSV."""
    importances = feature_importances(
        learner.fit(train_df, model_features(train_df)), ["symbol", "intercept"]
    )
    coefficients = importances.selectExpr(
        "symbol", "feature", "importance AS coefficient", "intercept", "feature_rank"
    )
    return publish(coefficients, f"{output}/reports/coefficients", "csv")


def compare_models(
    spark: SparkSession,
    dataset: str,
    output: str,
    learners: Mapping[str, Learner] | None = None,
    features: Sequence[str] | None = None,
    diagnostics: bool = False,
) -> DataFrame:
    """Fit several learners per symbol on the same split and return one row of test metrics per symbol and model.

    Reports the metrics, all coefficients and importances, and the symbols that could not be trained.
    """
    df, learners = load_splits(spark, dataset), learners or get_learners(
        COMPARED_MODELS
    )
    features = model_features(df) if features is None else features
    jobs = (
        partial(_fit_and_score, learner, df, features, f"{output}/{name}")
        for name, learner in learners.items()
    )
    models, predictions = (
        union_by_name(*map(_with_model_name, tables, learners))
        for tables in zip(*run_concurrently(spark, jobs))
    )
    eval_df = to_evaluation_schema(predictions)
    metrics = binary_metrics(eval_df, bounded=True).join(
        models.select(*PER_MODEL, "train_rows"), list(PER_MODEL)
    )
    reports = {
        "metrics": metrics.selectExpr(
            *PER_MODEL, "train_rows", "row_count AS test_rows", *METRICS
        ),
        "importances": feature_importances(models, PER_MODEL),
        "untrainable_symbols": check_trainable(df).filter("status != 'ok'"),
    }
    save_reports(output, reports)
    if diagnostics:
        write_diagnostics(eval_df, output, bounded=True)
    return load_table(spark, f"{output}/reports/metrics")


def diagnose_models(
    spark: SparkSession,
    dataset: str,
    output: str,
    scopes: Mapping[str, str] = DIAGNOSED_SCOPES,
) -> DataFrame:
    """Fit the named ``LEARNERS`` per symbol, write all their diagnostic tables, and return a summary row for each.

    A model's scope is ``test``, or ``full`` to also evaluate it on the train split. Ranked coefficients and importances
    are written to ``output/diagnostics`` alongside the tables from ``write_diagnostics``.
    """
    df = load_splits(spark, dataset)
    join_keys = list(PER_MODEL)
    diagnostics_dir = f"{output}/diagnostics"
    scope_filters = {"test": IS_TEST, "full": "true"}
    jobs = (
        partial(
            _fit_and_score,
            LEARNERS[name],
            df,
            model_features(df),
            f"{output}/{name}",
            scope_filters[scope],
        )
        for name, scope in scopes.items()
    )
    models, predictions = (
        union_by_name(*map(_with_model_name, tables, scopes))
        for tables in zip(*run_concurrently(spark, jobs))
    )
    eval_df = to_evaluation_schema(predictions)
    importances = feature_importances(models, PER_MODEL)
    summary, importances = run_concurrently(
        spark,
        [
            partial(write_diagnostics, eval_df, output, bounded=True),
            partial(publish, importances, f"{diagnostics_dir}/importances"),
        ],
    )
    detail_dfs = [
        confusion_counts(eval_df, PER_MODEL),
        load_table(spark, f"{diagnostics_dir}/best_thresholds").select(
            *join_keys, "threshold", "f1"
        ),
        importances.filter("feature_rank = 1").select(*join_keys, "feature"),
    ]
    for detail_df in detail_dfs:
        summary = summary.join(detail_df, join_keys)
    return summary.selectExpr(
        *join_keys,
        f"map_from_arrays({literal(list(scopes))}, {literal(list(scopes.values()))})[model] AS scope",
        "row_count",
        "true_positives + false_negatives AS up_rows",
        *CONFUSION_CELLS,
        "roc_auc",
        "pr_auc",
        "threshold AS best_threshold",
        "f1 AS best_f1",
        "feature AS top_feature",
    )


def compare_feature_sets(
    dataset: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    output: str,
    learner: Learner = LogisticRegression(),
) -> DataFrame:
    """Fit one learner on each feature set, using the same rows and split, and return per-symbol test metrics."""
    jobs = (
        partial(_fit_and_score, learner, dataset, features, f"{output}/{name}")
        for name, features in feature_sets.items()
    )
    predictions = [
        scored_df for _, scored_df in run_concurrently(dataset.sparkSession, jobs)
    ]
    metrics = binary_metrics(
        to_evaluation_schema(
            union_by_name(*map(_with_model_name, predictions, feature_sets))
        ),
        bounded=True,
    )
    report = metrics.withColumnsRenamed(
        {"model": "feature_set", "row_count": "test_rows"}
    )
    return publish(report, f"{output}/reports/metrics", "csv")


def run_direction_pipeline(
    spark: SparkSession, source: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Run the full pipeline: ingest price files into bars, build basic features, then train and evaluate four models.

    Each stage reads the previous stage's saved output. Pass the ``run_id`` of an interrupted run to resume it.
    """
    run = Run(spark, output, run_id)
    run.stage("ingest", lambda: ingest_price_files(spark, source, output))
    run.stage(
        "features", lambda: build_basic(load_table(spark, f"{output}/bars"), output)
    )
    run.stage("models", lambda: compare_models(spark, dataset_path(output), output))
    report = load_table(spark, f"{output}/reports/metrics")
    metrics = require_columns(report, [*PER_MODEL, "train_rows", "test_rows", *METRICS])
    if metrics.isEmpty():
        raise ValueError(
            f"No symbol could be trained. The reports in {output}/reports tell why."
        )
    return metrics


def walk_forward(
    dataset: DataFrame,
    blocks: int = 5,
    learner: LogisticRegression = LogisticRegression(),
) -> DataFrame:
    """Refit each symbol on an expanding window and test on the next block. All folds are fitted in one job."""
    features = model_features(dataset)
    by = ["symbol", "fold"]
    folds = walk_forward_folds(dataset.select(*BAR_KEY, "label", *features), blocks)
    models = learner.fit(folds.filter(IS_TRAIN), features, by)
    scored_df = learner.chances(
        models, folds.filter(IS_TEST), features, by, carry=["train_rows"]
    )
    metric_exprs = {
        "test_rows": "count(1)",
        "test_start": "min(trade_date)",
        "brier_score": "avg(pow(label - probability, 2))",
        "accuracy": "avg(int(prediction = label))",
    }
    return aggregate_by(scored_df, [*by, "train_rows"], metric_exprs)


def train_pooled_direction(
    spark: SparkSession,
    dataset: str,
    output: str,
    learner: PooledLinear | PooledTrees = POOLED_LEARNERS["logistic_regression"],
    top_k: int = 20,
    test_share: float = TEST_SHARE,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Fit one pooled model across all symbols and return its predictions for the latest ``test_share`` of dates.

    Uses ``features`` if given, otherwise the ``top_k`` features by correlation with the label. Feature selection,
    scaling and fitting use training dates only. Reports the coefficients or importances and per-symbol test metrics.
    Returns an empty DataFrame if either class is missing from the training data.
    """
    df = calendar_split(
        load_splits(spark, dataset).drop("split", *BENCHMARK_FEATURES), test_share
    )
    train_df = df.filter(IS_TRAIN)
    test_df = df.filter(IS_TEST)
    if features is None:
        ranking = (
            top_correlated(train_df, top_k, feature_columns(df), by=())
            .select("feature_rank", "feature")
            .collect()
        )
        selected_features = [feature for _, feature in sorted(ranking)]
    else:
        selected_features = (
            features if train_df.select("label").distinct().count() > 1 else []
        )
    if not selected_features:
        return with_prediction(
            test_df.filter("false").selectExpr(*BAR_KEY, "label", "0D AS probability")
        )
    model = learner.fit(train_df, selected_features)
    scored_df = with_prediction(
        model.positive_probability(test_df).select(*BAR_KEY, "label", "probability")
    )
    predictions = publish(scored_df, f"{output}/predictions")
    reports = {
        "importances": pooled_feature_importances(
            spark, model.features, model.importances
        ),
        "metrics": binary_metrics(
            to_evaluation_schema(predictions), PER_SYMBOL, bounded=True
        ),
    }
    save_reports(output, reports)
    return predictions
