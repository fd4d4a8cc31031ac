"""Streaming jobs, each backfilled by replaying a full stored table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.models.logistic import LogisticRegression
from tapewise.operators.splits import IS_TRAIN
from tapewise.plans.features import BASIC_FEATURES
from tapewise.plans.sentiment import fit_sentiment_logistic, split_embeddings
from tapewise.queries import inputs
from tapewise.session import work_folder
from tapewise.sources.tables import save_table
from tapewise.streaming.alerts import RegimeAlertStream
from tapewise.streaming.bars import (
    FeatureStream,
    IndicatorBoard,
    PriceFileStream,
    SignalStream,
)
from tapewise.streaming.day_close import DayCloseStream
from tapewise.streaming.job import replay_log
from tapewise.streaming.monitor import ModelMonitor
from tapewise.streaming.news import (
    DailySentimentStream,
    NewsStream,
    SentimentScoringStream,
)


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all price files and return the resulting bar table."""
    job = PriceFileStream(spark, work_folder(spark, "price-stream"))
    return job.catch_up(replay_log(spark, data_dir, "price_files"))


def stream_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and corrections and return the live feature table."""
    job = FeatureStream(spark, work_folder(spark, "feature-stream"))
    return job.catch_up(replay_log(spark, data_dir, "daily_bars"))


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and corrections and return the latest indicators for each symbol."""
    job = IndicatorBoard(spark, work_folder(spark, "indicator-board"))
    return job.catch_up(replay_log(spark, data_dir, "daily_bars"))


def stream_direction_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save logistic regression models, then use them to generate next-day signals from the bar stream."""
    output_dir = work_folder(spark, "signal-stream")
    train_df = inputs.basic_rows(spark, data_dir).filter(IS_TRAIN)
    save_table(
        LogisticRegression().fit(train_df, BASIC_FEATURES), f"{output_dir}/models"
    )
    return SignalStream(spark, output_dir, f"{output_dir}/models").catch_up(
        replay_log(spark, data_dir, "daily_bars")
    )


def stream_news_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the news table from scratch by upserting the stream of raw API responses."""
    job = NewsStream(spark, work_folder(spark, "news-stream"))
    return job.catch_up(replay_log(spark, data_dir, "news_payloads"))


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all articles, including rescored versions, and return the daily sentiment for each symbol."""
    job = DailySentimentStream(spark, work_folder(spark, "sentiment-stream"))
    return job.catch_up(replay_log(spark, data_dir, "news_articles"))


def stream_news_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a softmax classifier, then use it to predict a sentiment label for each streamed article."""
    output_dir = work_folder(spark, "scoring-stream")
    fit_sentiment_logistic(
        split_embeddings(
            spark, inputs.save_article_embeddings(spark, data_dir), output_dir
        ),
        output_dir,
    )
    job = SentimentScoringStream(
        spark, output_dir, f"{output_dir}/model", inputs.encoder(spark, data_dir)
    )
    return job.catch_up(replay_log(spark, data_dir, "news_articles"))


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prediction log and return weekly confusion matrix counts for each deployed model."""
    job = ModelMonitor(spark, work_folder(spark, "monitor"))
    return job.catch_up(replay_log(spark, data_dir, "direction_scores"))


def stream_news_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily news aggregates per symbol, finalized after three days, with counts of late-arriving rows."""
    job = DayCloseStream(spark, work_folder(spark, "day-close"))
    return job.catch_up(replay_log(spark, data_dir, "news_articles"))


def stream_regime_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars and corrections and return alerts for regime changes, phase changes and gaps of over a week."""
    job = RegimeAlertStream(spark, work_folder(spark, "alerts"))
    return job.catch_up(replay_log(spark, data_dir, "daily_bars"))
