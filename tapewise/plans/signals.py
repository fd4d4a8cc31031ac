"""Jobs that generate trading signals from price features and backtest them."""

import logging

from pyspark.sql import DataFrame

from tapewise.functions.labels import (
    MOVEMENT_LABELS,
    SIGNAL_LEVELS,
    decode_label,
    encode_label,
    label_column,
)
from tapewise.functions.sql import add_columns
from tapewise.models.pooled_linear import NotTrainable, PooledLinear
from tapewise.operators import multiclass
from tapewise.operators.backtest import backtest, backtest_summary
from tapewise.operators.cleaning import BAR_KEY, drop_incomplete
from tapewise.operators.returns import forward_return
from tapewise.operators.splits import IS_TEST, IS_TRAIN, TEST_SHARE, calendar_split
from tapewise.plans.features import BASIC_FEATURES, basic_table
from tapewise.sources.tables import publish, save_reports, stage

log = logging.getLogger(__name__)

SIGNAL_LINEAR = PooledLinear(balanced=True, max_iterations=3000, decorrelate=True)


def train_five_level_signal(
    bars: DataFrame,
    output: str,
    test_share: float = TEST_SHARE,
    learner: PooledLinear = SIGNAL_LINEAR,
) -> DataFrame:
    """Predict a signal from Sell to Strong Buy for each symbol and test date, and write it to ``output/signals``.

    The latest ``test_share`` of dates is held out. One class-balanced softmax model is trained on the basic features
    of all earlier dates to predict the five next-day movement classes. A level unseen in training has probability 0,
    and ties go to the more bearish level. The result is empty if the training data has fewer than two levels. Saves
    the model and a per-level classification report.
    """
    features_df = basic_table(bars)
    complete_df = drop_incomplete(
        features_df.transform(forward_return()), features_df.columns
    )
    level_expr = decode_label(
        encode_label("movement_label", MOVEMENT_LABELS), SIGNAL_LEVELS
    )
    labelled_df = complete_df.selectExpr(
        *BAR_KEY, "next_day_return_pct", f"{level_expr} AS label", *BASIC_FEATURES
    )
    split_df = calendar_split(stage(labelled_df, "signal-rows"), test_share)
    try:
        model = learner.fit(split_df.filter(IS_TRAIN), BASIC_FEATURES)
        model.save(bars.sparkSession, f"{output}/model")
        scored_df = model.class_probabilities(split_df.filter(IS_TEST), SIGNAL_LEVELS)
    except NotTrainable as exc:
        log.warning("There are no signals. %s", exc)
        scored_df = add_columns(
            split_df.filter("false"), {"probabilities": "cast(NULL AS array<double>)"}
        )
    argmax_expr = "int(array_position(probabilities, array_max(probabilities))) - 1"
    signals = scored_df.selectExpr(
        *BAR_KEY,
        "next_day_return_pct",
        "label AS actual",
        f"{decode_label(argmax_expr, SIGNAL_LEVELS)} AS signal",
        *(
            f"probabilities[{i}] AS p_{label_column(name)}"
            for i, name in enumerate(SIGNAL_LEVELS)
        ),
    )
    signals = publish(signals.sortWithinPartitions(*BAR_KEY), f"{output}/signals")
    eval_df = signals.withColumnRenamed("signal", "predicted")
    save_reports(output, {"test_levels": multiclass.classification_report(eval_df)})
    return signals


def backtest_predictions(
    predictions: DataFrame, bars: DataFrame, output: str
) -> DataFrame:
    """Backtest going long for one bar after each up prediction, and write the results to ``output/backtest``.

    Reports each symbol's final values, maximum drawdowns and trades.
    """
    market_returns = bars.transform(forward_return()).selectExpr(
        *BAR_KEY, "next_day_return_pct / 100 AS market_return"
    )
    positions = predictions.selectExpr(*BAR_KEY, "prediction AS position").join(
        market_returns, list(BAR_KEY)
    )
    daily_results = publish(backtest(positions), f"{output}/backtest")
    save_reports(output, {"backtest_summary": backtest_summary(daily_results)})
    return daily_results
