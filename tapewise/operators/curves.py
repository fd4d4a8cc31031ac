"""Exact ROC and precision-recall curves, AUC metrics and decision thresholds, computed per group.

``threshold_table`` does the expensive computation once. Every other operator here is a projection or a partial
aggregation of its result, so none of them processes an entire group in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.numbers import f1_score, share
from tapewise.functions.sql import add_columns, literal, quoted, aggregate_by
from tapewise.operators.ordering import running_totals

# Decision thresholds that are always shown on a precision-recall curve.
TARGET_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)

CURVE_F1 = f1_score("precision", "recall", smoothing=1e-10)
_BEST_F1_SORT_KEY = f"struct({CURVE_F1}, -threshold)"


def threshold_table(
    predictions: DataFrame, by: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Compute counts, precision and recall per group, using each distinct ``score`` as a decision threshold.

    A row is predicted positive if its score is at least the threshold. ``point`` is the threshold's 0-based index
    in ascending order, and ``points`` is the number of thresholds in the group. ``positives`` and ``negatives``
    count the rows with exactly this score, ``lower_*`` those with the next lower score and ``all_*`` the whole
    group. See ``running_totals`` for ``bounded``.
    """
    count_exprs = {
        "positives": "count_if(actual = 1)",
        "negatives": "count_if(actual = 0)",
    }
    weights = {"positives": "positives", "negatives": "negatives", "points": "1L"}
    score_counts = aggregate_by(predictions, [*by, "score"], count_exprs)
    totals = running_totals(
        score_counts, by, ["score"], weights, bounded, sized_by=predictions
    )
    thresholds = totals.selectExpr(
        *map(quoted, by),
        "points_through - 1 AS point",
        "points_total AS points",
        "score AS threshold",
        "positives",
        "negatives",
        "positives_previous AS lower_positives",
        "negatives_previous AS lower_negatives",
        "positives_total AS all_positives",
        "negatives_total AS all_negatives",
        "positives_total - positives_through + positives AS true_positives",
        "negatives_total - negatives_through + negatives AS false_positives",
    )
    metric_exprs = {
        "precision": share("true_positives", "true_positives + false_positives"),
        "recall": share("true_positives", "all_positives"),
    }
    return add_columns(thresholds, metric_exprs)


def curve_areas(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute class counts, the number of thresholds and the exact ROC AUC and PR AUC per group.

    ``roc_auc`` is the fraction of correctly ranked positive-negative pairs, with ties counting as half, or 0.5 if
    only one class is present. ``pr_auc`` uses the trapezoidal rule starting at recall 0 and precision 1, which is
    not the same as average precision.
    """
    concordant_pairs = (
        "sum(positives * (all_negatives - false_positives + negatives / 2))"
    )
    count_above = "true_positives + false_positives - positives - negatives"
    precision_above = (
        f"coalesce(try_divide(true_positives - positives, {count_above}), 1D)"
    )
    agg_exprs = {
        "_positives": "sum(positives)",
        "_negatives": "sum(negatives)",
        "thresholds": "count(1)",
        "roc_auc": f"coalesce(try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)), 0.5D)",
        "pr_auc": share(
            f"sum(positives * (precision + {precision_above}) / 2)", "sum(positives)"
        ),
    }
    return aggregate_by(thresholds, by, agg_exprs).withColumnsRenamed(
        {"_positives": "positives", "_negatives": "negatives"}
    )


def _with_end_point(thresholds: DataFrame) -> DataFrame:
    """Duplicate each group's highest threshold as an ``_end`` row, the endpoint with no positive predictions."""
    return thresholds.selectExpr(
        "*", "explode(if(point = points - 1, array(false, true), array(false))) AS _end"
    )


def roc_curve(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all ROC curve points, starting at the origin. Points flagged ``corner`` are sufficient to plot it."""
    is_corner = "point IN (0, points - 1) OR positives != lower_positives OR negatives != lower_negatives"
    false_positives = "if(_end, 0L, false_positives)"
    true_positives = "if(_end, 0L, true_positives)"
    return _with_end_point(thresholds).selectExpr(
        *map(quoted, by),
        "if(_end, 0L, points - point) AS point",
        "if(_end, NULL, threshold) AS threshold",
        f"{false_positives} AS false_positives",
        f"{true_positives} AS true_positives",
        f"try_divide({false_positives}, all_negatives) AS fpr",
        f"try_divide({true_positives}, all_positives) AS tpr",
        f"{is_corner} AS corner",
    )


def precision_recall_curve(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision and recall at each threshold, indexed in ascending threshold order.

    The final point has precision 1, recall 0 and a null threshold.
    """
    return _with_end_point(thresholds).selectExpr(
        *map(quoted, by),
        "if(_end, points, point) AS point",
        "if(_end, NULL, threshold) AS threshold",
        "if(_end, 1D, precision) AS precision",
        "if(_end, 0D, recall) AS recall",
    )


def best_f1_threshold(thresholds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1 for each group, breaking ties by the lowest threshold."""
    best_expr = f"max_by(struct(threshold, precision, recall, {CURVE_F1} AS f1), {_BEST_F1_SORT_KEY})"
    return aggregate_by(thresholds, by, {"_best": best_expr}).selectExpr(
        *map(quoted, by), "_best.*"
    )


def operating_points(
    thresholds: DataFrame,
    by: Sequence[str],
    targets: Sequence[float] = TARGET_THRESHOLDS,
    num_points: int = 10,
) -> DataFrame:
    """Select the operating points to annotate on a precision-recall curve.

    Rows of kind ``target`` are the points nearest each target threshold. Rows of kind ``spread`` are up to
    ``num_points`` points evenly spaced by index, excluding any whose labels would overlap the best-F1 point.
    """
    point_struct = "struct(point, threshold, precision, recall)"
    agg_exprs = {
        "_best": f"max_by(point, {_BEST_F1_SORT_KEY})",
        "_clearance": f"max(points) DIV {num_points}",
    }
    slot_structs = []
    for slot, target in enumerate(targets):
        agg_exprs[f"_target_{slot}"] = (
            f"min_by({point_struct}, struct(abs(threshold - {literal(float(target))}), threshold))"
        )
        slot_structs.append(
            f"struct('target' AS kind, {slot} AS slot, _target_{slot} AS _pick)"
        )
    for slot in range(num_points):
        is_selected = f"{slot} < points AND point = {slot} * (points - 1) DIV greatest(least(points, {num_points}) - 1, 1)"
        agg_exprs[f"_spread_{slot}"] = (
            f"max({point_struct}) FILTER (WHERE {is_selected})"
        )
        slot_structs.append(
            f"struct('spread' AS kind, {slot} AS slot, _spread_{slot} AS _pick)"
        )
    group_cols = list(map(quoted, by))
    return (
        aggregate_by(thresholds, by, agg_exprs)
        .selectExpr(
            *group_cols,
            "_best",
            "_clearance",
            f"inline(array({', '.join(slot_structs)}))",
        )
        .filter("kind = 'target' OR abs(_pick.point - _best) > _clearance")
        .selectExpr(
            *group_cols,
            "kind",
            "slot",
            "_pick.threshold",
            "_pick.precision",
            "_pick.recall",
        )
    )
