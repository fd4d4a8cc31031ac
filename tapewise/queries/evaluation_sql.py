"""DuckDB SQL for the evaluation queries. ROC AUC is computed from average ranks rather than cumulative counts."""

from tapewise.queries.datasets_sql import histogram_sql

USABLE_SCORES = "FROM direction_scores WHERE actual IN (0, 1) AND predicted IN (0, 1) AND score BETWEEN 0 AND 1"

RATES = """
avg((actual = predicted)::INT) AS accuracy, coalesce(avg(actual) FILTER (predicted = 1), 0) AS "precision",
coalesce(avg(predicted) FILTER (actual = 1), 0) AS recall,
2 * "precision" * recall / ("precision" + recall + 1e-12) AS f1, avg(predicted) AS predicted_positive_rate
"""

_ROC_AUC = """
coalesce((sum(place * actual) - sum(actual) * (sum(actual) + 1) / 2) / nullif(sum(actual) * sum(1 - actual), 0), 0.5)
"""


def _rank_scores(group_cols: str) -> str:
    return f"""
SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
          + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS place
FROM (SELECT *, date_trunc('month', trade_date)::DATE AS month_start {USABLE_SCORES})
"""


def _threshold_counts(group_cols: str) -> str:
    """Build a query for the true and false positive counts at or above each distinct score, per group."""
    return f"""
SELECT {group_cols}, score AS threshold, row_number() OVER down AS step, count(*) OVER whole AS steps,
       (sum(sum(actual)) OVER down)::BIGINT AS tp, (sum(sum(1 - actual)) OVER down)::BIGINT AS fp,
       sum(sum(actual)) OVER whole AS ups, sum(sum(1 - actual)) OVER whole AS downs
{USABLE_SCORES} GROUP BY {group_cols}, score
WINDOW whole AS (PARTITION BY {group_cols}), down AS (PARTITION BY {group_cols} ORDER BY score DESC)
"""


def _precision_recall(group_cols: str) -> str:
    return f"""
WITH curve AS ({_threshold_counts(group_cols)})
SELECT {group_cols}, steps - step AS point, threshold, tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(ups, 0), 0) AS recall FROM curve
UNION ALL SELECT {group_cols}, steps, NULL, 1, 0 FROM curve WHERE step = 1
"""


def _precision_recall_area(group_cols: str) -> str:
    return f"""
SELECT {group_cols}, count(threshold) AS thresholds, sum(slice) AS pr_auc
FROM (SELECT *, (recall - lead(recall) OVER up) * ("precision" + lead("precision") OVER up) / 2 AS slice
      FROM ({_precision_recall(group_cols)}) WINDOW up AS (PARTITION BY {group_cols} ORDER BY point))
GROUP BY ALL
"""


BINARY_METRICS = f"""
SELECT symbol, model, count(*) AS row_count, {RATES}, {_ROC_AUC} AS roc_auc
FROM ({_rank_scores("symbol, model")}) GROUP BY symbol, model
"""

PREDICTED_CLASS_SHARES = f"""
SELECT symbol, model, predicted, count(*) FILTER (called = predicted) AS row_count,
       avg((called = predicted)::INT) AS share
FROM (SELECT symbol, model, predicted AS called, unnest([0, 1]) AS class {USABLE_SCORES})
     AS calls(symbol, model, called, predicted)
GROUP BY ALL
"""

BINARY_CONFUSION = f"""
SELECT symbol, model, actual, predicted, count(score) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM (SELECT DISTINCT symbol, model {USABLE_SCORES}))
LEFT JOIN ({USABLE_SCORES}) USING (symbol, model, actual, predicted) GROUP BY ALL
"""


def _class_rates(predictions_sql: str, labels_sql: str, group_cols: str) -> str:
    """Build a query for the precision, recall, F1 and support of each label in ``labels_sql``."""
    return f"""
SELECT {group_cols}, label, coalesce(avg((actual = label)::INT) FILTER (predicted = label), 0) AS "precision",
       coalesce(avg((predicted = label)::INT) FILTER (actual = label), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       count(*) FILTER (actual = label) AS support
FROM ({labels_sql}) JOIN ({predictions_sql}) USING ({group_cols}) GROUP BY {group_cols}, label
"""


def _classification_report(class_metrics_sql: str, group_cols: str) -> str:
    return f"""
WITH classes AS ({class_metrics_sql})
SELECT {group_cols}, 'class' AS kind, label::VARCHAR AS label, "precision", recall, f1, support FROM classes
UNION ALL SELECT {group_cols}, 'macro avg', '', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
          FROM classes GROUP BY {group_cols}
UNION ALL SELECT {group_cols}, 'weighted avg', '', weighted_avg("precision", support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT FROM classes GROUP BY {group_cols}
UNION ALL SELECT {group_cols}, 'accuracy', '', weighted_avg(recall, support), weighted_avg(recall, support),
                 weighted_avg(recall, support), sum(support)::BIGINT FROM classes GROUP BY {group_cols}
"""


_BINARY_LABELS = (
    f"SELECT DISTINCT symbol, model, unnest([0, 1]) AS label {USABLE_SCORES}"
)

BINARY_CLASS_REPORT = f"""
SELECT * EXCLUDE (kind) REPLACE (CASE label WHEN '0' THEN 'Down' WHEN '1' THEN 'Up' ELSE kind END AS label)
FROM ({_classification_report(_class_rates(USABLE_SCORES, _BINARY_LABELS, "symbol, model"), "symbol, model")})
"""

ROC_POINTS = f"""
WITH curve AS ({_threshold_counts("symbol, model")})
SELECT symbol, model, step AS point, threshold, fp AS false_positives, tp AS true_positives,
       fp / nullif(downs, 0) AS fpr, tp / nullif(ups, 0) AS tpr,
       step IN (0, 1, steps) OR lead(fp) OVER w + lag(fp) OVER w <> 2 * fp
                             OR lead(tp) OVER w + lag(tp) OVER w <> 2 * tp AS corner
FROM (FROM curve UNION ALL SELECT symbol, model, NULL, 0, steps, 0, 0, ups, downs FROM curve WHERE step = 1)
WINDOW w AS (PARTITION BY symbol, model ORDER BY step)
"""

PRECISION_RECALL_POINTS = _precision_recall("symbol, model")

_POINTS_WITH_F1 = f"""
SELECT *, 2 * "precision" * recall / ("precision" + recall + 1e-10) AS f1,
       count(*) OVER (PARTITION BY symbol, model) AS m
FROM ({PRECISION_RECALL_POINTS}) WHERE threshold IS NOT NULL
"""

BEST_F1_THRESHOLD = f"""
SELECT * EXCLUDE (point, m) FROM ({_POINTS_WITH_F1})
QUALIFY row_number() OVER (PARTITION BY symbol, model ORDER BY f1 DESC, threshold) = 1
"""

OPERATING_POINTS = f"""
WITH points AS (
  SELECT *, first_value(point) OVER (PARTITION BY symbol, model ORDER BY f1 DESC, threshold) AS best
  FROM ({_POINTS_WITH_F1})
)
SELECT symbol, model, 'target' AS kind, slot, threshold, "precision", recall
FROM (SELECT *, unnest(range(5))::INT AS slot, unnest([3e-1, 4e-1, 5e-1, 6e-1, 7e-1]) AS goal FROM points)
QUALIFY row_number() OVER (PARTITION BY symbol, model, slot ORDER BY abs(threshold - goal), threshold) = 1
UNION ALL
SELECT symbol, model, 'spread', slot, threshold, "precision", recall
FROM (SELECT *, unnest(range(least(m, 10)))::INT AS slot FROM points)
WHERE point = if(m = 1, 0, slot * (m - 1) // (least(m, 10) - 1)) AND abs(point - best) > m // 10
"""

SCORE_HISTOGRAM = histogram_sql(USABLE_SCORES, "symbol, model, actual", "score", 30)

DIAGNOSTIC_SUMMARY = f"""
SELECT symbol, model, row_count, thresholds, accuracy, "precision", recall, roc_auc, pr_auc
FROM ({BINARY_METRICS}) JOIN ({_precision_recall_area("symbol, model")}) USING (symbol, model)
"""

LEADERBOARD = f"""
SELECT symbol, metric, max(x) FILTER (model = 'baseline') AS baseline, max(x) FILTER (model = 'linear') AS linear,
       max(x) FILTER (model = 'forest') AS forest, max(x) FILTER (model = 'boosted') AS boosted,
       first(model ORDER BY round(x, 9) DESC, model) AS best_model,
       first(x ORDER BY round(x, 9) DESC, model) AS best_value
FROM (UNPIVOT ({BINARY_METRICS}) ON accuracy, "precision", recall, f1, roc_auc INTO NAME metric VALUE x)
WHERE model IN ('baseline', 'linear', 'forest', 'boosted') GROUP BY symbol, metric
"""

POOLED_CURVE_AREAS = f"""
SELECT * EXCLUDE (thresholds)
FROM (SELECT model, sum(actual)::BIGINT AS positives, sum(1 - actual)::BIGINT AS negatives, {_ROC_AUC} AS roc_auc
      FROM ({_rank_scores("model")}) GROUP BY model)
JOIN ({_precision_recall_area("model")}) USING (model)
"""

MONTHLY_STABILITY = f"""
SELECT model, month_start, count(*) AS row_count, avg((actual = predicted)::INT) AS accuracy, {_ROC_AUC} AS roc_auc,
       accuracy - any_value(overall) AS accuracy_gap
FROM ({_rank_scores("model, month_start")})
JOIN (SELECT model, avg((actual = predicted)::INT) AS overall {USABLE_SCORES} GROUP BY model) USING (model)
GROUP BY model, month_start
"""

_LATEST_PREDICTIONS = f"""
SELECT *, actual = predicted AS hit {USABLE_SCORES}
QUALIFY row_number() OVER (PARTITION BY symbol, model, trade_date ORDER BY score_id DESC) = 1
"""

CHANCE_COMPARISON = f"""
SELECT symbol, model, count(*) AS day_count, count(*) FILTER (hit) AS right_count, avg(hit::INT) AS accuracy,
       avg(actual) AS always_up_accuracy, (2 * right_count - day_count) / sqrt(day_count) AS z_score,
       z_score > 1.644854 AS beats_chance
FROM ({_LATEST_PREDICTIONS}) GROUP BY symbol, model
"""

PAIRED_COMPARISON = f"""
WITH calls AS ({_LATEST_PREDICTIONS}), counts AS (
  SELECT symbol, a.model, count(*) AS pair_count, count(*) FILTER (a.hit AND NOT l.hit) AS b,
         count(*) FILTER (l.hit AND NOT a.hit) AS c
  FROM calls a JOIN calls l USING (symbol, trade_date) WHERE l.model = 'linear' AND a.model <> 'linear' GROUP BY ALL
)
SELECT symbol, model, pair_count, b AS only_model_right, c AS only_linear_right,
       if(b + c = 0, 0, (b - c) * (b - c) / (b + c)) AS statistic,
       CASE WHEN statistic <= 3.841459 THEN 'undecided' WHEN b > c THEN 'better' ELSE 'worse' END AS verdict
FROM counts
"""

_LABELLED_ROWS = (
    "FROM class_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL"
)
_TEST_ROWS = f"{_LABELLED_ROWS} AND split = 'test'"
_TEST_LABELS = (
    f"SELECT DISTINCT run_id, model, unnest([actual, predicted]) AS label {_TEST_ROWS}"
)
_LABEL_ORDER = [
    "Bearish",
    "Somewhat-Bearish",
    "Neutral",
    "Somewhat-Bullish",
    "Somewhat_Bullish",
    "Bullish",
]
_LABEL_POSITION = f"list_position({_LABEL_ORDER}, label)"

MULTICLASS_CONFUSION = f"""
WITH known AS (
  SELECT *, (row_number() OVER (PARTITION BY run_id, model ORDER BY {_LABEL_POSITION}))::INT AS place
  FROM ({_TEST_LABELS}) WHERE {_LABEL_POSITION} IS NOT NULL
), grid AS (
  SELECT run_id, model, a.label AS actual, p.label AS predicted, a.place AS actual_order, p.place AS predicted_order
  FROM known a JOIN known p USING (run_id, model)
)
SELECT grid.*, count(prediction_id) AS row_count
FROM grid LEFT JOIN ({_TEST_ROWS}) USING (run_id, model, actual, predicted) GROUP BY ALL
"""

MULTICLASS_REPORT = _classification_report(
    _class_rates(_TEST_ROWS, _TEST_LABELS, "run_id, model"), "run_id, model"
)

_SCOPED_ROWS = f"""
SELECT *, 'full' AS scope {_LABELLED_ROWS}
UNION ALL SELECT *, 'train' {_LABELLED_ROWS} AND split IN ('subtrain', 'validation')
UNION ALL SELECT *, split {_LABELLED_ROWS} AND split IN ('validation', 'test')
"""
_SCOPE_LABELS = f"SELECT DISTINCT run_id, model, scope, unnest([actual, predicted]) AS label FROM ({_SCOPED_ROWS})"

METRICS_BY_SCOPE = f"""
SELECT run_id, model, scope, sum(support)::BIGINT AS row_count, weighted_avg(recall, support) AS accuracy,
       weighted_avg(f1, support) AS f1_weighted, avg(f1) AS f1_macro
FROM ({_class_rates(_SCOPED_ROWS, _SCOPE_LABELS, "run_id, model, scope")}) GROUP BY run_id, model, scope
"""

RUN_HISTORY = f"""
SELECT sizes.*, accuracy AS test_accuracy, f1_weighted AS test_f1_weighted, f1_macro AS test_f1_macro
FROM (SELECT run_id, model, count(*) FILTER (split = 'subtrain') AS subtrain_rows,
             count(*) FILTER (split = 'validation') AS validation_rows, subtrain_rows + validation_rows AS train_rows,
             count(*) FILTER (split = 'test') AS test_rows, count(DISTINCT actual)::INT AS class_count
      {_LABELLED_ROWS} GROUP BY run_id, model) sizes
LEFT JOIN (FROM ({METRICS_BY_SCOPE}) WHERE scope = 'test') USING (run_id, model)
"""
