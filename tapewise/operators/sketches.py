"""Single-pass approximations with known error. Tasks shuffle a fixed-size sketch per group instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.sql import add_columns, literal, quoted, aggregate_by

# Accuracy for percentile_approx: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# Number of evenly spaced quantiles that summarize each class's scores. Keeps the TPR and FPR error within 0.0006.
CLASS_QUANTILES = 1000

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14

RETURN_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def yearly_return_quantiles(
    returns: DataFrame, percentiles: Sequence[int] = RETURN_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of ``daily_return`` per calendar year across all symbols."""
    valid_df = returns.filter("daily_return IS NOT NULL").selectExpr(
        "year(trade_date) AS trade_year", "daily_return"
    )
    quantiles_expr = f"percentile_approx(daily_return, {literal([p / 100 for p in percentiles])}, {RANK_ACCURACY})"
    yearly_df = aggregate_by(
        valid_df,
        ["trade_year"],
        {"return_count": "count(1)", "quantiles": quantiles_expr},
    )
    return yearly_df.selectExpr(
        "*", f"posexplode({literal(list(percentiles))}) AS (slot, percentile)"
    ).selectExpr(
        "trade_year", "percentile", "return_count", "quantiles[slot] AS return_value"
    )


def approximate_roc(
    predictions: DataFrame, by: Sequence[str] = ("model",), num_points: int = 100
) -> DataFrame:
    """Approximate the ROC curve and AUC to within 0.002, with ``num_points`` thresholds evenly spaced by rank."""
    midpoints = literal([(i + 0.5) / CLASS_QUANTILES for i in range(CLASS_QUANTILES)])
    threshold_quantiles = literal([(i + 1) / num_points for i in range(num_points)])
    agg_exprs = {
        "row_count": "count(1)",
        "_cuts": f"percentile_approx(-score, {threshold_quantiles}, {RANK_ACCURACY})",
        "_downs": f"percentile_approx(score, {midpoints}, {RANK_ACCURACY}) FILTER (WHERE actual = 0)",
        "_ups": f"percentile_approx(score, {midpoints}, {RANK_ACCURACY}) FILTER (WHERE actual = 1)",
    }

    def mann_whitney_u_expr(tie_order: int) -> str:
        """Build SQL counting the quantile pairs where positive outranks negative. ``tie_order`` breaks ties."""
        positives = f"transform(_ups, x -> struct(x AS score, {tie_order} AS side))"
        merged = f"sort_array(concat({positives}, transform(_downs, x -> struct(x AS score, 0 AS side))))"
        ranks = f"transform({merged}, (x, place) -> if(x.side = 0, 0, place))"
        return f"aggregate({ranks}, {-CLASS_QUANTILES * (CLASS_QUANTILES - 1) // 2}, (total, x) -> total + x)"

    def positive_rate_expr(quantiles_col: str) -> str:
        positive_count = f"size(filter({quantiles_col}, x -> x >= -_cut))"
        return f"CASE WHEN {quantiles_col} IS NOT NULL THEN {positive_count} / {CLASS_QUANTILES} END"

    auc_expr = f"coalesce(({mann_whitney_u_expr(1)} + {mann_whitney_u_expr(-1)}) / {2 * CLASS_QUANTILES**2}, 0.5D)"
    curves = add_columns(
        aggregate_by(predictions, by, agg_exprs), {"roc_auc": auc_expr}
    )
    return curves.selectExpr("*", "posexplode(_cuts) AS (_step, _cut)").selectExpr(
        *map(quoted, by),
        "_step + 1 AS point",
        "row_count",
        "0D - _cut AS threshold",
        f"{positive_rate_expr('_downs')} AS fpr",
        f"{positive_rate_expr('_ups')} AS tpr",
        "roc_auc",
    )


def monthly_news_coverage(news_log: DataFrame) -> DataFrame:
    """Return monthly row counts and approximate distinct articles, symbols and symbol-days for a raw news log.

    A theta sketch keeps the lowest hashes, so duplicates and row order do not affect the estimates.
    """

    def approx_distinct_expr(*exprs: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg(xxhash64({', '.join(exprs)}), {SKETCH_SIZE_LOG2}))"

    valid_df = add_columns(
        news_log.filter("time_published IS NOT NULL"),
        {"month_start": "trunc(time_published, 'month')"},
    )
    agg_exprs = {
        "row_count": "count(1)",
        "articles": approx_distinct_expr(
            "symbol", "coalesce(title, '')", "time_published"
        ),
        "symbols": approx_distinct_expr("symbol"),
        "symbol_days": approx_distinct_expr("symbol", "time_published"),
    }
    return aggregate_by(valid_df, ["month_start"], agg_exprs)
