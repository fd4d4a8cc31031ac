"""Significance tests for direction models: against chance, and paired against each other on the same days."""

from pyspark.sql import DataFrame

from tapewise.functions.numbers import share
from tapewise.functions.sql import add_columns, literal, aggregate_by
from tapewise.operators.binary import PER_MODEL
from tapewise.operators.cleaning import deduplicate_latest, require_columns

# Critical values at the 5% significance level: one-sided z-test, and chi-square with one degree of freedom.
Z_CRITICAL = 1.644854
CHI_SQUARE_CRITICAL = 3.841459


def latest_per_day(predictions: DataFrame) -> DataFrame:
    """Deduplicate to the latest prediction per model, symbol and day, since the tests assume independent rows."""
    keys = [*PER_MODEL, "trade_date"]
    return deduplicate_latest(
        require_columns(predictions, [*keys, "score_id", "actual", "predicted"]),
        keys,
        ["score_id"],
    )


def compare_with_chance(daily_predictions: DataFrame) -> DataFrame:
    """Run a one-sided z-test of each model's accuracy against 0.5, and report the always-up baseline accuracy."""
    agg_exprs = {
        "day_count": "count(1)",
        "right_count": "count_if(actual = predicted)",
        "ups": "count_if(actual = 1)",
    }
    z_score = "(2 * right_count - day_count) / sqrt(day_count)"
    return aggregate_by(daily_predictions, PER_MODEL, agg_exprs).selectExpr(
        *PER_MODEL,
        "day_count",
        "right_count",
        "right_count / day_count AS accuracy",
        "ups / day_count AS always_up_accuracy",
        f"{z_score} AS z_score",
        f"{z_score} > {literal(Z_CRITICAL)} AS beats_chance",
    )


def compare_paired(daily_predictions: DataFrame, rival: str = "linear") -> DataFrame:
    """Run McNemar's test of each other model against the baseline model ``rival`` on the days both predicted."""
    outcomes = daily_predictions.selectExpr(
        "symbol", "trade_date", "model", "actual = predicted AS hit"
    )
    is_baseline = f"model = {literal(rival)}"
    baseline_outcomes = outcomes.filter(is_baseline).selectExpr(
        "symbol", "trade_date", "hit AS rival_hit"
    )
    pairs = outcomes.filter(f"NOT {is_baseline}").join(
        baseline_outcomes, ["symbol", "trade_date"]
    )
    agg_exprs = {
        "pair_count": "count(1)",
        "won": "count_if(hit > rival_hit)",
        "lost": "count_if(hit < rival_hit)",
    }
    stats_df = add_columns(
        aggregate_by(pairs, PER_MODEL, agg_exprs),
        {"statistic": share("pow(won - lost, 2)", "won + lost")},
    )
    verdict_expr = f"if(statistic > {literal(CHI_SQUARE_CRITICAL)}, if(won > lost, 'better', 'worse'), 'undecided')"
    column_renames = {"won": "only_model_right", "lost": f"only_{rival}_right"}
    return add_columns(stats_df, {"verdict": verdict_expr}).withColumnsRenamed(
        column_renames
    )
