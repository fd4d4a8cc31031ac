"""Compare every query expressible in SQL against DuckDB, on both edge-case and sample data."""

import pytest

from tapewise.queries import (
    bars,
    bars_sql,
    datasets,
    datasets_sql,
    direction,
    direction_sql,
    evaluation,
    evaluation_sql,
    indicators,
    indicators_sql,
    news,
    news_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_table, run_sql

QUERY_SQL_PAIRS = [
    (bars.price_files_ingest, bars_sql.LANDED_BARS),
    (bars.price_file_audit, bars_sql.FILE_AUDIT),
    (bars.bars_clean, bars_sql.CLEAN_BARS),
    (bars.bars_refresh_merge, bars_sql.REFRESHED_BARS),
    (bars.universe_slice, bars_sql.FUND_SLICE),
    (indicators.returns_and_lags, indicators_sql.RETURNS_AND_LAGS),
    (indicators.direction_labels, indicators_sql.DIRECTION_LABELS),
    (indicators.moving_average_distance, indicators_sql.MOVING_AVERAGE_DISTANCE),
    (indicators.volatility_regimes, indicators_sql.VOLATILITY_REGIMES),
    (indicators.market_phases, indicators_sql.MARKET_PHASES),
    (indicators.candles_and_gaps, indicators_sql.CANDLES_AND_GAPS),
    (indicators.benchmark_ratios, indicators_sql.BENCHMARK_RATIOS),
    (indicators.excess_returns, indicators_sql.EXCESS_RETURNS),
    (indicators.rsi_indicator, indicators_sql.RELATIVE_STRENGTH_INDEX),
    (indicators.macd_indicator, indicators_sql.CONVERGENCE_DIVERGENCE),
    (indicators.adx_indicator, indicators_sql.DIRECTIONAL_INDEX),
    (indicators.average_true_range, indicators_sql.AVERAGE_TRUE_RANGE),
    (indicators.stochastic_oscillator, indicators_sql.STOCHASTIC_OSCILLATOR),
    (indicators.bollinger_bands, indicators_sql.BOLLINGER_BANDS),
    (indicators.cumulative_volume_trends, indicators_sql.VOLUME_TRENDS),
    (indicators.money_flow_index, indicators_sql.MONEY_FLOW_INDEX),
    (indicators.tape_smoothed_indicators, indicators_sql.SMOOTHED_QUOTE_INDICATORS),
    (indicators.tape_rolling_indicators, indicators_sql.ROLLING_QUOTE_INDICATORS),
    (indicators.tape_volume_trends, indicators_sql.QUOTE_VOLUME_TRENDS),
    (datasets.tape_basic_dataset, datasets_sql.BASIC_QUOTE_DATASET),
    (datasets.tape_technical_dataset, datasets_sql.TECHNICAL_QUOTE_DATASET),
    (datasets.basic_dataset_build, datasets_sql.BASIC_DATASET),
    (datasets.technical_dataset_build, datasets_sql.TECHNICAL_DATASET),
    (datasets.enhanced_dataset_build, datasets_sql.ENHANCED_DATASET),
    (datasets.context_dataset_build, datasets_sql.CONTEXT_DATASET),
    (datasets.dataset_summary, datasets_sql.DATASET_SUMMARY),
    (datasets.data_report, datasets_sql.CLASS_BALANCE),
    (datasets.split_timeline, datasets_sql.SPLIT_TIMELINE),
    (datasets.trainability_check, datasets_sql.TRAINABILITY),
    (datasets.standardized_features, datasets_sql.STANDARDIZED_FEATURES),
    (datasets.return_histogram, datasets_sql.RETURN_HISTOGRAM),
    (datasets.top_correlated_features, datasets_sql.TOP_CORRELATED_FEATURES),
    (datasets.feature_correlation_matrix, datasets_sql.FEATURE_CORRELATIONS),
    (datasets.label_drift, datasets_sql.LABEL_DRIFT),
    (datasets.lookahead_audit, datasets_sql.CHANGES_SINCE_CUTOFF),
    (direction.majority_baseline, direction_sql.MAJORITY_BASELINE_METRICS),
    (evaluation.binary_metrics, evaluation_sql.BINARY_METRICS),
    (evaluation.binary_confusion, evaluation_sql.BINARY_CONFUSION),
    (evaluation.predicted_class_shares, evaluation_sql.PREDICTED_CLASS_SHARES),
    (evaluation.binary_class_report, evaluation_sql.BINARY_CLASS_REPORT),
    (evaluation.roc_points, evaluation_sql.ROC_POINTS),
    (evaluation.precision_recall_points, evaluation_sql.PRECISION_RECALL_POINTS),
    (evaluation.best_f1_threshold, evaluation_sql.BEST_F1_THRESHOLD),
    (evaluation.operating_points, evaluation_sql.OPERATING_POINTS),
    (evaluation.score_histogram, evaluation_sql.SCORE_HISTOGRAM),
    (evaluation.model_diagnostics, evaluation_sql.DIAGNOSTIC_SUMMARY),
    (evaluation.model_leaderboard, evaluation_sql.LEADERBOARD),
    (evaluation.pooled_curve_areas, evaluation_sql.POOLED_CURVE_AREAS),
    (evaluation.metric_stability, evaluation_sql.MONTHLY_STABILITY),
    (evaluation.chance_test, evaluation_sql.CHANCE_COMPARISON),
    (evaluation.paired_model_test, evaluation_sql.PAIRED_COMPARISON),
    (evaluation.multiclass_confusion, evaluation_sql.MULTICLASS_CONFUSION),
    (evaluation.multiclass_report, evaluation_sql.MULTICLASS_REPORT),
    (evaluation.multiclass_metrics_by_scope, evaluation_sql.METRICS_BY_SCOPE),
    (evaluation.run_history_append, evaluation_sql.RUN_HISTORY),
    (news.news_feed_flatten, news_sql.FLAT_FEED),
    (news.news_feed_upsert, news_sql.MERGED_NEWS),
    (news.news_fetch_ledger, news_sql.FETCH_AUDIT),
    (news.news_embedding_table, news_sql.ARTICLE_EMBEDDINGS),
    (news.token_state_pooling, news_sql.POOLED_TOKEN_STATES),
    (news.news_time_split, news_sql.TIME_SPLIT),
    (news.news_label_counts, news_sql.LABEL_COUNTS),
    (news.daily_sentiment, news_sql.DAILY_SENTIMENT),
    (news.daily_label_mix, news_sql.DAILY_LABEL_MIX),
    (news.news_price_alignment, news_sql.NEWS_PRICE_ALIGNMENT),
    (news.news_date_coverage, news_sql.DATE_COVERAGE),
    (news.news_incremental_refresh, news_sql.REFRESHED_MONTHS),
    (news.news_next_bar_alignment, news_sql.NEWS_PER_NEXT_BAR),
    (news.article_last_quote, news_sql.LAST_QUOTE_PER_ARTICLE),
    (streams.stream_price_files, bars_sql.LANDED_BARS_BY_FILE),
    (streams.stream_basic_features, streams_sql.LIVE_FEATURES),
    (streams.stream_latest_indicators, streams_sql.INDICATOR_BOARD),
    (streams.stream_news_upsert, news_sql.LATEST_FETCHED),
    (streams.stream_daily_sentiment, streams_sql.SYMBOL_DAILY_SENTIMENT),
    (streams.stream_model_monitor, streams_sql.WEEKLY_CONFUSION),
    (streams.stream_news_day_close, streams_sql.CLOSED_NEWS_DAYS),
    (streams.stream_regime_alerts, streams_sql.REGIME_ALERTS),
]


@pytest.mark.parametrize(
    ("sql", "folder"),
    [
        pytest.param(
            sql,
            folder,
            marks=pytest.mark.runs(query=query, on=folder),
            id=f"{query.__name__}-{folder}",
        )
        for query, sql in QUERY_SQL_PAIRS
        for folder in ("odd_dir", "sample_dir")
    ],
)
def test_query_matches_sql(result, sql, folder, request):
    assert_same_table(result, run_sql(request.getfixturevalue(folder), sql))
