"""Streaming jobs for news: the deduplicated table, daily sentiment and classification of incoming articles."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.sql import aggregate_by
from tapewise.models.pooled_linear import LinearModel
from tapewise.operators.cleaning import deduplicate_latest
from tapewise.operators.embedding import Encoder, embed_articles
from tapewise.operators.news import (
    ARTICLE_KEY,
    DAILY_SENTIMENT,
    FETCH_ORDER,
    NEWS_COLUMNS,
    latest_articles,
)
from tapewise.operators.ordering import union_by_name
from tapewise.session import repartition_small_scan
from tapewise.sources.months import MONTH, months_in, replace_months, with_month
from tapewise.sources.news_feed import flatten_replies
from tapewise.sources.tables import (
    load_partitions,
    load_table,
    partition_column,
    table_exists,
)
from tapewise.streaming.job import StreamJob, cached
from tapewise.streaming.keyed_table import KeyedTable

SYMBOL_DAY_KEY = ("symbol", "time_published")


class NewsStream(StreamJob):
    """Maintains ``output/news`` from raw API responses. A late-arriving older response never overwrites a newer one."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/news", ARTICLE_KEY, order=FETCH_ORDER)

    def apply(self, batch: DataFrame) -> None:
        self.table.merge(
            deduplicate_latest(flatten_replies(batch), ARTICLE_KEY, FETCH_ORDER)
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*NEWS_COLUMNS, "fetch_id")


class DailySentimentStream(StreamJob):
    """Maintains each symbol's mean daily sentiment in ``output/daily_sentiment``.

    Rescoring an article requires retracting its previous score, which a streaming aggregation cannot do. The latest
    score of every article is therefore stored. Both tables are partitioned by month, and a batch reads and overwrites
    only the affected partitions.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.scores = f"{output}/article_scores"
        self.days = f"{output}/daily_sentiment"
        if (
            table_exists(spark, self.scores)
            and partition_column(spark, self.scores) != MONTH
        ):
            raise ValueError(
                f"{self.scores} is not split by month. Backfill this stream into a new folder."
            )

    def apply(self, batch: DataFrame) -> None:
        dated_articles = batch.filter("time_published IS NOT NULL")
        batch_scores = dated_articles.select(
            *ARTICLE_KEY, "news_id", "ticker_sentiment_score", "ticker_sentiment_label"
        )
        with cached(with_month(batch_scores)) as updates:
            affected_months = months_in(updates)
            has_scores = table_exists(self.spark, self.scores)
            versions = (
                union_by_name(
                    updates, load_partitions(self.spark, self.scores, affected_months)
                )
                if has_scores
                else updates
            )
            replace_months(latest_articles(versions), self.scores)
        # Also write days with no valid articles. Otherwise a month that lost its last one would not be overwritten.
        scores = load_partitions(self.spark, self.scores, affected_months)
        replace_months(
            aggregate_by(scores, [*SYMBOL_DAY_KEY, MONTH], DAILY_SENTIMENT), self.days
        )

    def read(self) -> DataFrame:
        return load_table(self.spark, self.days).filter("news_count > 0").drop(MONTH)


class SentimentScoringStream(StreamJob):
    """Embeds each incoming article and appends the label predicted by a saved ``model`` to ``output/predictions``."""

    def __init__(self, spark: SparkSession, output: str, model: str, encoder: Encoder):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/predictions", ["news_id"])
        self.model = LinearModel.load(spark, model)
        self.encoder = encoder

    def apply(self, batch: DataFrame) -> None:
        predictions = self.model.classify(
            embed_articles(repartition_small_scan(batch), self.encoder)
        )
        self.table.merge(
            predictions.select("news_id", *SYMBOL_DAY_KEY, "probability", "prediction")
        )
