"""Tests for look-ahead bias: results for a date must not depend on later data. All articles are synthetic."""

import numpy as np
import pytest
from tapewise.functions.series import aggregate_over_symbol
from tapewise.functions.sql import add_columns
from tapewise.models.cross_fitting import LookAheadError, check_no_look_ahead
from tapewise.operators.news import label_count_columns
from tapewise.operators.profiling import top_correlated
from tapewise.operators.splits import calendar_folds
from tapewise.plans import audit, features
from tapewise.plans.news_signals import (
    label_news_forward,
    train_leak_free_news_to_price,
)
from tapewise.sources.logs import SCHEMAS
from tapewise.sources.tables import load_table, save_table
from tests.helpers import (
    make_bars,
    column,
    day,
    make_df,
    capture_write_plans,
    random_walk,
    collect_sorted_rows,
    to_pandas,
)

EMBEDDED_ARTICLE_SCHEMA = "news_id BIGINT, symbol STRING, time_published DATE, ticker_sentiment_label STRING, text_emb_0 DOUBLE"


def labelled_forward(spark, output_dir, label_fn):
    """Run walk-forward labelling on 100 articles over 50 days, with a 1-D embedding that encodes ID parity."""
    rows = [
        (n, "AAA", day(n // 2), label_fn(n), n % 2 + n / 1000) for n in range(100)
    ] + [(100, "AAA", None, "", 0.0)]
    save_table(
        make_df(spark, rows, EMBEDDED_ARTICLE_SCHEMA), f"{output_dir}/embeddings"
    )
    return to_pandas(
        label_news_forward(spark, f"{output_dir}/embeddings", str(output_dir)),
        "news_id",
    )


def honest(news_id):
    return "Mixed" if news_id % 10 > 7 else ("Bearish", " Bullish")[news_id % 2]


def test_future_labels_do_not_affect_earlier_predictions(spark, tmp_path):
    baseline = labelled_forward(spark, tmp_path / "plain", honest)
    flipped = labelled_forward(
        spark, tmp_path / "turned", lambda n: honest(n if n < 40 else n ^ 1)
    )
    assert baseline.news_id.tolist() == list(range(20, 100))
    assert baseline.prediction.tolist() == ["Bearish", "Bullish"] * 40
    assert baseline.trained_through.tolist() == [
        day(n // 20 * 10 - 2) for n in baseline.news_id
    ]
    np.testing.assert_allclose(
        baseline.probability[:40], flipped.probability[:40], atol=1e-9
    )
    assert baseline.prediction[:40].equals(flipped.prediction[:40])
    assert (abs(baseline.probability - flipped.probability)[40:] > 0.1).all()
    assert (
        column(
            load_table(spark, f"{tmp_path}/plain/reports/folds"),
            "accuracy",
            order="fold",
        )
        == [1] * 4
    )


def test_folds_with_single_class_training_data_are_skipped(spark, tmp_path):
    assert set(
        labelled_forward(
            spark, tmp_path, lambda n: "Neutral" if n < 70 else honest(n)
        ).fold
    ) == {4}


def test_empty_news_input_returns_empty_result(spark, output):
    save_table(make_df(spark, [], EMBEDDED_ARTICLE_SCHEMA), f"{output}/embeddings")
    assert (
        train_leak_free_news_to_price(
            spark, f"{output}/embeddings", make_bars(spark, [1, 2]), output
        ).count()
        == 0
    )


def test_model_trained_through_prediction_date_is_rejected(spark):
    predictions = make_df(
        spark,
        [(1, day(5), day(4)), (2, day(9), day(9))],
        "fold INT, date DATE, trained_through DATE",
    )
    with pytest.raises(LookAheadError, match="Fold 2"):
        check_no_look_ahead(predictions, "date")


def test_fewer_dates_than_folds_leaves_empty_folds(spark):
    assert column(calendar_folds(make_bars(spark, [1, 2, 3]), 5), "fold") == [0, 1, 3]


def make_bar_log(spark, num_days):
    bars = make_bars(spark, random_walk(num_days), volumes=range(1, num_days + 1))
    return bars.selectExpr(
        "*", "1L AS row_id", "to_timestamp_ntz(trade_date) AS loaded_at"
    )


def test_audit_reports_leaky_feature(spark, output):
    def build_leaky_dataset(bars, _):
        return add_columns(
            features.basic_dataset(bars),
            {"centred": f"volume - {aggregate_over_symbol('avg(volume)')}"},
        )

    closes = make_df(spark, [], SCHEMAS["context_closes"])
    builders = {
        "basic": audit.standard_builders()["basic"],
        "peeking": build_leaky_dataset,
    }
    basic, leaky = collect_sorted_rows(
        audit.audit_lookahead(
            make_bar_log(spark, 50), closes, output, builders=builders
        )
    )
    assert basic[:-1] == ("basic", "AAA", day(39), 30, 0, 0, 0) and basic[-1] <= 1
    assert leaky[3:7] == (30, 0, 0, 30)
    differences = load_table(spark, f"{output}/differences").where(
        f"trade_date < '{day(39)}'"
    )
    assert (
        collect_sorted_rows(differences.select("dataset", "changed_columns"))
        == [("peeking", ["centred"])] * 29
    )
    assert audit.audit_lookahead(make_bar_log(spark, 1), closes, output).count() == 0


def test_audit_does_not_write_or_shuffle_compared_tables(spark, output):
    closes, builders = (
        make_df(spark, [], SCHEMAS["context_closes"]),
        audit.standard_builders(),
    )
    builders = {name: builders[name] for name in ("basic", "technical")}
    write_plans = capture_write_plans(
        spark,
        lambda: audit.audit_lookahead(
            make_bar_log(spark, 50), closes, output, None, builders
        ),
    )
    assert not any("daily_return" in columns for columns, _ in write_plans)
    comparison_plans = [
        plan for columns, plan in write_plans if "full_split" in columns
    ]
    assert len(comparison_plans) == 2 and not any(
        "hashpartitioning(symbol" in plan for plan in comparison_plans
    )


def test_audit_checks_split_order_after_cutoff(spark, output):
    builders = {
        "late": lambda bars, _: add_columns(
            bars, {"split": "if(volume = 45, 'test', 'train')"}
        )
    }
    with pytest.raises(LookAheadError, match="in late"):
        audit.audit_lookahead(
            make_bar_log(spark, 50),
            make_df(spark, [], SCHEMAS["context_closes"]),
            output,
            None,
            builders,
        )


def test_non_chronological_split_is_rejected(spark):
    with pytest.raises(LookAheadError, match="AAA trains until 2024-01-03 in shuffled"):
        out_of_order_df = add_columns(
            make_bars(spark, [1, 2, 3]),
            {"split": "if(close_price = 2, 'test', 'train')"},
        )
        audit.check_split_order(out_of_order_df, "shuffled")
