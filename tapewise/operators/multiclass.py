"""Multiclass classification metrics computed from ``actual`` and ``predicted`` columns.

Rows are pre-aggregated by label pair, so only the counts are shuffled, regardless of group size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tapewise.functions.labels import ALL_LABELS, decode_label, encode_label
from tapewise.functions.numbers import share
from tapewise.functions.sql import add_columns, literal, quoted, aggregate_by

# The splits included in each reporting scope. Scopes overlap, and None means all rows.
SCOPES = {
    "train": ("subtrain", "validation"),
    "validation": ("validation",),
    "test": ("test",),
    "full": None,
}
TRAIN_TEST_SCOPES = {"train": ("train",), "test": ("test",), "full": None}

_CLASS_RATES = {
    "precision": share("hits", "calls"),
    "recall": share("hits", "support"),
    "f1": share("2 * hits", "support + calls"),
}


def explode_scopes(
    df: DataFrame, scopes: Mapping[str, Sequence[str] | None] = SCOPES
) -> DataFrame:
    """Explode each row into one row per ``scope`` that includes its ``split``."""
    scope_exprs = ", ".join(
        (
            literal(scope)
            if splits is None
            else f"if(array_contains({literal(splits)}, split), {literal(scope)}, NULL)"
        )
        for scope, splits in scopes.items()
    )
    return df.selectExpr("*", f"explode(array_compact(array({scope_exprs}))) AS scope")


def count_label_pairs(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each observed (actual, predicted) pair, ignoring rows with a null label."""
    labelled = predictions.filter("actual IS NOT NULL AND predicted IS NOT NULL")
    return aggregate_by(
        labelled, [*by, "actual", "predicted"], {"row_count": "count(1)"}
    )


def count_class_outcomes(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the output of ``count_label_pairs`` into per-class counts.

    ``support`` counts actual occurrences, ``calls`` counts predictions and ``hits`` counts true positives.
    """
    unpivoted = pair_counts.selectExpr(
        *map(quoted, by),
        """stack(2,
            actual, if(actual = predicted, row_count, 0L), row_count, 0L,
            predicted, 0L, 0L, row_count
        ) AS (label, hits, support, calls)""",
    )
    return aggregate_by(
        unpivoted,
        [*by, "label"],
        {name: f"sum({name})" for name in ("hits", "support", "calls")},
    )


def report_from_class_counts(class_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build a classification report from per-class counts.

    Each group has one row of kind ``class`` per label, plus ``accuracy``, ``macro avg`` and ``weighted avg`` rows.
    """
    group_cols = list(map(quoted, by))
    class_metrics = add_columns(class_counts, _CLASS_RATES)
    class_rows = class_metrics.selectExpr(
        *group_cols,
        "'class' AS kind",
        "string(label) AS label",
        *_CLASS_RATES,
        "support",
    )
    templates = {
        "accuracy": "sum(hits) / sum(support)",
        "macro avg": "avg({rate})",
        "weighted avg": "sum({rate} * support) / sum(support)",
    }

    def build_summary_struct(kind: str) -> str:
        metric_exprs = ", ".join(
            f"{templates[kind].format(rate=metric)} AS {metric}"
            for metric in _CLASS_RATES
        )
        return f"struct('{kind}' AS kind, '' AS label, {metric_exprs}, sum(support) AS support)"

    summary = aggregate_by(
        class_metrics,
        by,
        {"_rows": f"array({', '.join(map(build_summary_struct, templates))})"},
    )
    return class_rows.unionByName(
        summary.selectExpr(*group_cols, "inline(_rows)").filter("support > 0")
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall, F1 and support for every actual or predicted label, plus summary rows."""
    return report_from_class_counts(
        count_class_outcomes(count_label_pairs(predictions, by), by), by
    )


def _metrics_from_pairs(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    f1 = _CLASS_RATES["f1"]
    agg_exprs = {
        "row_count": "coalesce(sum(support), 0L)",
        "accuracy": "sum(hits) / sum(support)",
        "f1_weighted": f"sum({f1} * support) / sum(support)",
        "f1_macro": f"avg({f1})",
        "class_count": "int(count_if(support > 0))",
    }
    return aggregate_by(count_class_outcomes(pair_counts, by), by, agg_exprs)


def multiclass_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, support-weighted F1 and macro F1 over all actual or predicted labels."""
    return _metrics_from_pairs(count_label_pairs(predictions, by), by).drop(
        "class_count"
    )


def _scope_metrics(
    predictions: DataFrame,
    by: Sequence[str],
    scopes: Mapping[str, Sequence[str] | None],
) -> DataFrame:
    return _metrics_from_pairs(
        explode_scopes(count_label_pairs(predictions, [*by, "split"]), scopes),
        [*by, "scope"],
    )


def metrics_by_scope(
    predictions: DataFrame,
    by: Sequence[str] = (),
    scopes: Mapping[str, Sequence[str] | None] = SCOPES,
) -> DataFrame:
    """Compute ``multiclass_metrics`` for each non-empty scope. A train-test gap indicates overfitting."""
    return _scope_metrics(predictions, by, scopes).drop("class_count")


def run_summary(
    predictions: DataFrame, by: Sequence[str], eval_scopes: Sequence[str] = ("test",)
) -> DataFrame:
    """Return one wide row per training run with its split sizes, number of classes and metrics for ``eval_scopes``."""

    def build_pivot_expr(scope: str, column: str) -> str:
        return f"max(if(scope = '{scope}', {column}, NULL))"

    agg_exprs = {
        f"{scope}_rows": f"coalesce({build_pivot_expr(scope, 'row_count')}, 0L)"
        for scope in ("subtrain", "validation", "train", "test")
    }
    agg_exprs["class_count"] = build_pivot_expr("full", "class_count")
    for scope in eval_scopes:
        agg_exprs |= {
            f"{scope}_{metric}": build_pivot_expr(scope, metric)
            for metric in ("accuracy", "f1_weighted", "f1_macro")
        }
    return aggregate_by(
        _scope_metrics(predictions, by, {"subtrain": ("subtrain",), **SCOPES}),
        by,
        agg_exprs,
    )


def _encode_label_pairs(
    predictions: DataFrame, by: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Collect each group's sorted label codes (``_codes``) and a map of label pair counts (``_counts``).

    Labels are encoded by their position in ``labels``. Unknown labels become -1 and are excluded from ``_codes``.
    """
    code_exprs = {
        name: f"if({name} IS NULL, NULL, coalesce({encode_label(name, labels)}, -1))"
        for name in ("actual", "predicted")
    }
    agg_exprs = {
        "_codes": "sort_array(array_remove(array_union(collect_set(actual), collect_set(predicted)), -1))",
        "_counts": "map_from_entries(collect_list(struct(array(actual, predicted), row_count)))",
    }
    return aggregate_by(
        count_label_pairs(add_columns(predictions, code_exprs), by), by, agg_exprs
    )


def observed_labels(
    predictions: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = ALL_LABELS
) -> DataFrame:
    """Return the ``labels`` that occur as actual or predicted values, numbered from 1 in the given order."""
    group_cols = list(map(quoted, by))
    encoded = _encode_label_pairs(predictions, by, labels).selectExpr(
        *group_cols, "posexplode(_codes) AS (_at, _code)"
    )
    return encoded.selectExpr(
        *group_cols,
        f"{decode_label('_code', labels)} AS label",
        "_at + 1 AS label_order",
    )


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str] = (), labels: Sequence[str] = ALL_LABELS
) -> DataFrame:
    """Count rows for every pair of ``observed_labels``, including zero counts. Rows with other labels are excluded."""
    cells = (
        _encode_label_pairs(predictions, by, labels)
        .selectExpr("*", "posexplode(_codes) AS (_row, _actual)")
        .selectExpr("*", "posexplode(_codes) AS (_column, _predicted)")
    )
    return cells.selectExpr(
        *map(quoted, by),
        f"{decode_label('_actual', labels)} AS actual",
        f"{decode_label('_predicted', labels)} AS predicted",
        "_row + 1 AS actual_order",
        "_column + 1 AS predicted_order",
        "coalesce(try_element_at(_counts, array(_actual, _predicted)), 0L) AS row_count",
    )
