"""Indicators, training tables and a model for arbitrarily long series, such as minute bars or quotes.

These reuse the daily feature formulas, but no step processes a whole symbol in a single task. Rows are sorted by
``order_by``, which must uniquely identify each row within a symbol. Periods are measured in rows, ``daily_return`` is
the per-row return, and rows with non-finite values are dropped.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.formula import Formula, merge_formulas
from tapewise.functions.numbers import all_finite
from tapewise.functions.sql import add_columns, literal, quoted, aggregate_by
from tapewise.models.per_symbol import with_prediction
from tapewise.models.pooled_linear import PooledLinear
from tapewise.operators import indicators, returns
from tapewise.operators.asof import asof_join
from tapewise.operators.binary import binary_metrics
from tapewise.operators.cleaning import (
    BAR_NUMERIC_COLUMNS,
    drop_incomplete,
    deduplicate_latest,
    require_columns,
)
from tapewise.operators.long_series import BLOCK_ROWS, LongSeries
from tapewise.operators.ordering import union_by_name
from tapewise.operators.smoothing import USUAL_RECURRENCES
from tapewise.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    TEST_SHARE,
    validate_share,
    ordered_split,
    purged_time_split,
)
from tapewise.plans.direction import to_evaluation_schema
from tapewise.plans.features import (
    BASIC_FEATURES,
    TECHNICAL_FEATURES,
    basic_formula,
    rolling_technical_formula,
)
from tapewise.session import with_isolated_session
from tapewise.sources.tables import (
    COMPRESSION,
    SPLITS,
    load_table,
    publish,
    save_reports,
    save_table,
    stage,
)
from tapewise.universe import DEFAULT_UNIVERSE

BENCHMARK_RATIOS = {
    "relative_strength": "try_divide(close_price, _benchmark_close)",
    "relative_volume": "try_divide(volume, _benchmark_volume)",
}

# For a filter on many derived columns above a join, Spark would infer a constraint for every subset of their aliases.
NO_INFERRED_FILTERS = {"spark.sql.constraintPropagation.enabled": "false"}


def _filter_valid_quotes(quotes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    return drop_incomplete(
        require_columns(quotes, ["symbol", *order_by, *BAR_NUMERIC_COLUMNS])
    ).filter(all_finite(BAR_NUMERIC_COLUMNS))


def with_volume_trends(series: LongSeries) -> LongSeries:
    """Add ``daily_return`` and the cumulative volume indicators ``obv`` and ``vpt``."""
    terms = merge_formulas(
        returns.pct_change(), Formula({"obv": indicators.SIGNED_VOLUME}, back=1)
    )
    return series.with_windows(terms).with_running_sums(
        {"obv": "obv", "vpt": indicators.WEIGHTED_RETURN}
    )


def with_asof_benchmark_ratios(
    quotes: DataFrame,
    order_by: Sequence[str],
    benchmark: str,
    tolerance: datetime.timedelta | None = None,
) -> DataFrame:
    """Add close and volume ratios to the latest benchmark quote, using an as-of join on the first ``order_by`` column.

    The ratios are null on benchmark rows and where no benchmark quote is within ``tolerance``. The benchmark can be
    arbitrarily large, so it is not broadcast but forward-filled over all rows, range-partitioned by time.
    """
    time_column = order_by[0]
    is_benchmark = f"symbol = {literal(benchmark)}"
    benchmark_df = quotes.filter(is_benchmark)
    latest_df = deduplicate_latest(
        require_columns(benchmark_df, [*order_by, "close_price", "volume"]),
        [time_column],
        order_by,
    )
    lookup_df = latest_df.select(quoted(time_column), "close_price", "volume")
    lookup_df = lookup_df.toDF(
        "_benchmark_time", "_benchmark_close", "_benchmark_volume"
    )
    joined_df = asof_join(
        quotes.filter(f"NOT {is_benchmark}"),
        lookup_df,
        time_column,
        "_benchmark_time",
        by=(),
        tolerance=tolerance,
    )
    return union_by_name(
        add_columns(joined_df, BENCHMARK_RATIOS).drop(*lookup_df.columns), benchmark_df
    )


def indicator_table(
    quotes: DataFrame, order_by: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add the smoothed, rolling and cumulative indicators to the quotes, preserving all input columns."""
    return_features = merge_formulas(
        returns.rolling_mean(), returns.rolling_std(), indicators.money_flow_index()
    )
    price_features = merge_formulas(
        returns.momentum(),
        returns.ma_distance(),
        indicators.stochastic(),
        indicators.bollinger(),
    )
    window_formula = merge_formulas(
        return_features,
        price_features,
        returns.volume_features(),
        indicators.obv_ratio(),
    )
    series = LongSeries.of(
        quotes.filter(all_finite(BAR_NUMERIC_COLUMNS)), order_by, block_rows
    )
    return (
        with_volume_trends(series.with_recurrences(*USUAL_RECURRENCES))
        .with_windows(window_formula)
        .rows
    )


def basic_rows(
    quotes: DataFrame,
    order_by: Sequence[str],
    threshold: float = returns.UP_RETURN_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the basic features, label each row by the next row's return and drop incomplete rows."""
    valid_df = _filter_valid_quotes(quotes, order_by)
    features_df = (
        LongSeries.of(valid_df, order_by, block_rows)
        .with_windows(basic_formula(threshold))
        .rows
    )
    derived_columns = ["daily_return", "label", *BASIC_FEATURES]
    return drop_incomplete(
        require_columns(features_df, [*valid_df.columns, *derived_columns]),
        derived_columns,
    )


def technical_rows(
    quotes: DataFrame,
    order_by: Sequence[str],
    threshold: float = 0.0,
    block_rows: int = BLOCK_ROWS,
    benchmark: str = DEFAULT_UNIVERSE.benchmark,
    tolerance: datetime.timedelta | None = None,
    periods_per_year: int = returns.TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Compute the technical features and the ratios from ``with_asof_benchmark_ratios``, and drop incomplete rows.

    Volatility is annualised using ``periods_per_year`` rows. Rows without a benchmark quote still contribute to the
    indicators of neighbouring rows, and are dropped only afterwards.
    """
    valid_df = stage(_filter_valid_quotes(quotes, order_by), "quotes", COMPRESSION)
    series = LongSeries.of(
        with_asof_benchmark_ratios(valid_df, order_by, benchmark, tolerance),
        order_by,
        block_rows,
    )
    window_formula = merge_formulas(
        rolling_technical_formula(threshold, periods_per_year), indicators.obv_ratio()
    )
    features_df = (
        with_volume_trends(series)
        .with_windows(window_formula)
        .with_recurrences(*USUAL_RECURRENCES)
        .rows
    )
    features_df = require_columns(
        features_df,
        [
            *valid_df.columns,
            "daily_return",
            "label",
            *TECHNICAL_FEATURES,
            *BENCHMARK_RATIOS,
        ],
    )
    return drop_incomplete(
        features_df,
        excused=dict.fromkeys(BENCHMARK_RATIOS, f"symbol = {literal(benchmark)}"),
    )


def _summarize_splits(
    df: DataFrame, time_column: str, group_by: Sequence[str]
) -> DataFrame:
    time_expr = quoted(time_column)
    aggregations = {
        "row_count": "count(1)",
        "start": f"min({time_expr})",
        "end": f"max({time_expr})",
        "up_share": "avg(label)",
    }
    return aggregate_by(df, [*group_by, "split"], aggregations)


def save_dataset(
    df: DataFrame, order_by: Sequence[str], output: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Split chronologically, write to ``output/dataset`` and report each split's size, time range and label rate.

    To avoid an extra write, the input is computed twice: once to find each symbol's split point and once to save it.
    """
    validate_share(test_share)
    path = f"{output}/dataset"
    split_df = with_isolated_session(
        ordered_split(df, order_by, test_share), NO_INFERRED_FILTERS
    )
    save_table(
        split_df.sortWithinPartitions("split", "symbol", *map(quoted, order_by)),
        path,
        partitions={"split": SPLITS},
    )
    dataset = load_table(df.sparkSession, path)
    save_reports(
        output, {"splits": _summarize_splits(dataset, order_by[0], ["symbol"])}
    )
    return dataset


def train_next_move(
    df: DataFrame,
    order_by: Sequence[str],
    output: str,
    features: Sequence[str] | None = None,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Fit one logistic regression of next-row direction across all symbols and score the rows after a shared cutoff.

    A series may be too large for one task, so training uses MLlib and ROC AUC is summed over range partitions. ``df``
    should be a materialised table, and ``features`` defaults to its derived columns. Saves ``model`` and
    ``predictions``, and reports the ``purged_time_split`` periods and per-symbol test metrics.
    """
    keys = ["symbol", *order_by, "label"]
    spark = df.sparkSession
    excluded_columns = (
        *keys,
        *BAR_NUMERIC_COLUMNS,
        *BENCHMARK_RATIOS,
        "daily_return",
        "split",
    )
    features = features or [name for name in df.columns if name not in excluded_columns]
    split_df = purged_time_split(
        require_columns(df, [*keys, *features]), order_by, test_share
    )
    model = PooledLinear(binary=True, decorrelate=True).fit(
        split_df.filter(IS_TRAIN), features
    )
    model.save(spark, f"{output}/model")
    scored_df = model.positive_probability(split_df.filter(IS_TEST))
    predictions = publish(
        with_prediction(scored_df.select(*map(quoted, keys), "probability")),
        f"{output}/predictions",
    )
    metrics = binary_metrics(to_evaluation_schema(predictions), by=["symbol"])
    save_reports(
        output,
        {"periods": _summarize_splits(split_df, order_by[0], []), "metrics": metrics},
    )
    return predictions
