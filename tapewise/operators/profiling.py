"""Data profiling for training datasets: row counts, class balance, histograms and correlations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from tapewise.functions.numbers import MIN_STDDEV, is_finite
from tapewise.functions.series import aggregate_over_symbol, rolling
from tapewise.functions.sql import (
    add_columns,
    literal,
    partition_by,
    quoted,
    aggregate_by,
)
from tapewise.operators.cleaning import feature_columns
from tapewise.operators.ordering import join_group_values
from tapewise.operators.splits import IS_TEST, IS_TRAIN

PER_SYMBOL = ("symbol",)


def _available_features_expr(dataset: DataFrame, exclude: Sequence[str]) -> str:
    feature_names = sorted(feature_columns(dataset, exclude=exclude))
    name_exprs = ", ".join(
        f"if(count({quoted(name)}) > 0, {literal(name)}, NULL)"
        for name in feature_names
    )
    return f"array_compact(array({name_exprs}))"


def feature_manifest(
    dataset: DataFrame, exclude: Sequence[str] = ("label",)
) -> DataFrame:
    """Return the sorted names of the numeric columns with at least one non-null value, per symbol."""
    return aggregate_by(
        dataset, PER_SYMBOL, {"features": _available_features_expr(dataset, exclude)}
    )


def dataset_summary(dataset: DataFrame) -> DataFrame:
    """Summarize each symbol's split sizes, date range, positive label rate (to four decimal places) and features."""
    # Use decimal arithmetic so that half-even rounding is not affected by floating-point error.
    positive_rate = (
        "CAST(count_if(label = 1) AS DECIMAL(19, 0)) / CAST(count(1) AS DECIMAL(19, 0))"
    )
    agg_exprs = {
        "row_count": "count(1)",
        "train_rows": f"count_if({IS_TRAIN})",
        "test_rows": f"count_if({IS_TEST})",
        "start_date": "min(trade_date)",
        "end_date": "max(trade_date)",
        "positive_label_rate": f"double(bround({positive_rate}, 4))",
    }
    summary = aggregate_by(
        dataset,
        PER_SYMBOL,
        agg_exprs | {"features": _available_features_expr(dataset, ["label"])},
    )
    return summary.selectExpr(
        "symbol", *agg_exprs, "size(features) AS feature_count", "features"
    )


def class_distribution(
    df: DataFrame,
    column: str = "label",
    by: Sequence[str] = PER_SYMBOL,
    classes: Sequence[object] | None = None,
) -> DataFrame:
    """Compute the ``row_count`` and ``share`` of each class within its group.

    If ``classes`` is given, every group has rows for exactly those classes, with zeros for any that are absent.
    """
    if classes is None:
        counts = aggregate_by(df, [*by, column], {"row_count": "count(1)"})
        return add_columns(
            counts, {"share": f"row_count / sum(row_count) OVER ({partition_by(by)})"}
        )

    def build_class_struct(value: object) -> str:
        count_expr = f"count_if({quoted(column)} = {literal(value)})"
        return f"struct({literal(value)} AS {quoted(column)}, {count_expr} AS row_count, {count_expr} / count(1) AS share)"

    class_stats = aggregate_by(
        df,
        by,
        {
            "_cells": f"if(count(1) > 0, array({', '.join(map(build_class_struct, classes))}), NULL)"
        },
    )
    return class_stats.selectExpr(*map(quoted, by), "inline(_cells)")


CLASS_BALANCE = {
    "up_count": "count_if(label = 1)",
    "down_count": "count_if(label = 0)",
    "up_ratio": "try_divide(count_if(label = 1), count(label))",
}


def class_balance(dataset: DataFrame, by: Sequence[str] = PER_SYMBOL) -> DataFrame:
    """Compute the up and down label counts and the positive (up) label rate per group."""
    return aggregate_by(dataset, by, CLASS_BALANCE)


def split_periods(
    df: DataFrame,
    by: Sequence[str] = (),
    date_column: str = "trade_date",
    extra: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the date range and row count of each split, plus any ``extra`` aggregates."""
    quoted_date = quoted(date_column)
    agg_exprs = {
        "first_date": f"min({quoted_date})",
        "last_date": f"max({quoted_date})",
        "row_count": "count(1)",
    }
    return aggregate_by(df, [*by, "split"], {**agg_exprs, **(extra or {})})


def label_drift(dataset: DataFrame, window_size: int = 60) -> DataFrame:
    """Compute the rolling positive label rate and its ``drift`` from the rate in the symbol's training split."""
    rate_exprs = {
        "recent_up_share": rolling("avg", "label", window_size),
        "train_up_share": aggregate_over_symbol(
            "avg(if(split = 'train', label, NULL))"
        ),
    }
    label_rates = add_columns(
        dataset.select("symbol", "trade_date", "split", "label"), rate_exprs
    )
    return add_columns(label_rates, {"drift": "recent_up_share - train_up_share"})


def split_timeline(dataset: DataFrame) -> DataFrame:
    """Return each symbol's train and test periods, their positive label rates and ``split_date`` (last train date)."""
    periods = split_periods(dataset, PER_SYMBOL, extra={"up_share": "avg(label)"})
    return add_columns(
        periods,
        {
            "split_date": f"max(if({IS_TRAIN}, last_date, NULL)) OVER (PARTITION BY symbol)"
        },
    )


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 100,
    by: Sequence[str] = PER_SYMBOL,
    bounded: bool = False,
) -> DataFrame:
    """Count each group's finite values in equal-width bins between its minimum and maximum, including empty bins.

    The last bin includes its upper edge. If a group is constant, its range is padded by 0.5 on both sides. Set
    ``bounded`` if every group fits in a single task; the minimum and maximum then come from a window function
    instead of a second pass.
    """
    if bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {bins}.")
    group_cols = list(map(quoted, by))
    values = df.selectExpr(*group_cols, f"double({quoted(column)}) AS _x").filter(
        is_finite("_x")
    )
    min_max_exprs = {"_min": "min(_x)", "_max": "max(_x)"}
    if bounded:
        with_bounds = add_columns(
            values,
            {
                name: f"{expr} OVER ({partition_by(by)})"
                for name, expr in min_max_exprs.items()
            },
        )
    else:
        with_bounds = join_group_values(
            values, aggregate_by(values, by, min_max_exprs), by
        )
    padding = "if(_min = _max, 0.5D, 0D)"
    with_bounds = add_columns(
        with_bounds, {"_low": f"_min - {padding}", "_high": f"_max + {padding}"}
    )
    bin_index = (
        f"int(least(floor(try_divide(_x - _low, _high - _low) * {bins}), {bins - 1}))"
    )
    bin_counts = aggregate_by(
        add_columns(with_bounds, {"bin": bin_index}),
        [*by, "_low", "_high", "bin"],
        {"n": "count(1)"},
    )
    count_maps = aggregate_by(
        bin_counts,
        [*by, "_low", "_high"],
        {"_counts": "map_from_entries(collect_list(struct(bin, n)))"},
    )
    return count_maps.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *group_cols,
        "bin",
        f"_low + bin * (_high - _low) / {bins} AS bin_low",
        f"_low + (bin + 1) * (_high - _low) / {bins} AS bin_high",
        "coalesce(try_element_at(_counts, bin), 0L) AS row_count",
    )


def _pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str]
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both values are non-null.

    The correlation is null if either column is constant. Each row is exploded into one row per pair and partially
    aggregated in the same task. An aggregation with separate columns for every pair would shuffle just as little,
    but is too wide for whole-stage code generation and runs many times slower.
    """
    group_cols = list(map(quoted, by))
    min_stddev = literal(MIN_STDDEV)
    pair_structs = ", ".join(
        f"struct({index} AS pair, double({quoted(a)}) AS a, double({quoted(b)}) AS b)"
        for index, (a, b) in enumerate(pairs)
    )
    agg_exprs = {
        "row_count": "count(a, b)",
        "spread_a": "stddev_pop(if(b IS NULL, NULL, a))",
        "spread_b": "stddev_pop(if(a IS NULL, NULL, b))",
        "covariance": "covar_pop(a, b)",
    }
    correlation = "greatest(least(covariance / (spread_a * spread_b), 1D), -1D)"
    names_a, names_b = zip(*pairs)
    return aggregate_by(
        df.selectExpr(*group_cols, f"inline(array({pair_structs}))"),
        [*by, "pair"],
        agg_exprs,
    ).selectExpr(
        *group_cols,
        f"{literal(names_a)}[pair] AS feature_a",
        f"{literal(names_b)}[pair] AS feature_b",
        "row_count",
        f"if(spread_a >= {min_stddev} AND spread_b >= {min_stddev}, {correlation}, NULL) AS correlation",
    )


def correlation_matrix(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = PER_SYMBOL
) -> DataFrame:
    """Compute the signed correlation of every feature pair that has at least two complete rows in a group."""
    return _pairwise_correlations(
        df, list(combinations(sorted(features), 2)), by
    ).filter("row_count >= 2")


def target_correlations(
    df: DataFrame,
    features: Sequence[str] | None = None,
    label: str = "label",
    by: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Compute each feature's ``abs_correlation`` with the label, which is null if either is constant.

    ``features`` defaults to all numeric feature columns.
    """
    features = (
        feature_columns(df, exclude=[label, *by]) if features is None else features
    )
    correlations = _pairwise_correlations(df, [(name, label) for name in features], by)
    return correlations.selectExpr(
        *map(quoted, by), "feature_a AS feature", "abs(correlation) AS abs_correlation"
    )


def rank_features(
    scores: DataFrame, score_expr: str, by: Sequence[str], top_n: int | None = None
) -> DataFrame:
    """Add ``feature_rank`` by descending ``score_expr``, breaking ties by name, and keep the ``top_n`` if given."""
    rank_expr = (
        f"row_number() OVER ({partition_by(by)} ORDER BY {score_expr} DESC, feature)"
    )
    ranked = add_columns(scores, {"feature_rank": rank_expr})
    return ranked if top_n is None else ranked.filter(f"feature_rank <= {top_n}")


def top_correlated(
    df: DataFrame,
    top_n: int = 20,
    features: Sequence[str] | None = None,
    by: Sequence[str] = PER_SYMBOL,
) -> DataFrame:
    """Return the ``top_n`` features most correlated with the label. Values equal to nine decimal places are ties."""
    correlations = target_correlations(df, features, by=by).filter(
        "abs_correlation IS NOT NULL"
    )
    return rank_features(correlations, "round(abs_correlation, 9)", by, top_n)
