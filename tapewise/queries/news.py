"""Queries that ingest, embed, split and aggregate news."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.labels import SENTIMENT_LABELS
from tapewise.models.transformer import TransformerEncoder
from tapewise.operators import embedding, news
from tapewise.operators.asof import asof_join
from tapewise.operators.cleaning import deduplicate_latest, clean_quotes
from tapewise.operators.returns import forward_return
from tapewise.operators.splits import stratified_split
from tapewise.plans.embedded_news import EmbeddedNews
from tapewise.plans.news import (
    article_sort_columns,
    embed_news,
    build_fetch_history,
    labelled_articles,
    refresh_news,
    split_news,
    with_class_weights,
)
from tapewise.plans.news_signals import align_news_to_next_bar
from tapewise.queries import inputs
from tapewise.session import work_folder
from tapewise.sources.logs import log_path, read_log
from tapewise.sources.news_feed import flatten_replies
from tapewise.sources.tables import load_table, stage

TOKEN_STATE_SIZE = 8
MAX_QUOTE_AGE = datetime.timedelta(days=7)


def _stage_article_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = inputs.articles(spark, data_dir).select(
        "news_id", "symbol", "time_published", "ticker_sentiment_label"
    )
    return stage(labels, "article-labels")


def news_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw API responses into articles, each with the sentiment for the requested symbol."""
    return flatten_replies(read_log(spark, data_dir, "news_payloads"))


def news_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw API responses into the stored articles and return the saved news table."""
    responses = read_log(spark, data_dir, "news_payloads")
    stored_articles = read_log(spark, data_dir, "news_articles")
    return refresh_news(responses, work_folder(spark, "news"), initial=stored_articles)


def news_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw API responses into the saved articles and embeddings, and return refresh statistics per month."""
    table = EmbeddedNews(
        spark, work_folder(spark, "embedded-news"), inputs.encoder(spark, data_dir)
    )
    table.start_from(read_log(spark, data_dir, "news_articles"))
    return table.refresh(read_log(spark, data_dir, "news_payloads"))


def news_fetch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched, inserted and resulting total row counts for each fetch."""
    return build_fetch_history(
        read_log(spark, data_dir, "news_articles"),
        read_log(spark, data_dir, "news_payloads"),
    )


def news_embedding_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the embedding table and return each article's combined text and embedding."""
    table = load_table(spark, inputs.save_article_embeddings(spark, data_dir))
    columns = ["news_id", "symbol", "time_published", "combined_text", "token_count"]
    return table.select(*columns, *embedding.embedding_columns(table))


def news_transformer_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each article with the transformer in ``data_dir``, mean-pooling the hidden states of up to 256 tokens."""
    encoder = TransformerEncoder.from_table(
        read_log(spark, data_dir, "transformer_files")
    )
    table = embed_news(
        spark,
        log_path(data_dir, "news_articles"),
        work_folder(spark, "transformer"),
        encoder,
    )
    return table.select(
        "news_id",
        "symbol",
        "time_published",
        "token_count",
        *embedding.embedding_columns(table)
    )


def token_state_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-pool an external encoder's padded token states into one embedding per article."""
    pooled = embedding.mean_pool(
        read_log(spark, data_dir, "token_states"), TOKEN_STATE_SIZE
    )
    return embedding.widen_embedding(
        pooled.select("news_id", "token_count", "embedding"), TOKEN_STATE_SIZE
    )


def news_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled articles by time into subtrain, validation and test sets, with label codes and class weights."""
    df = with_class_weights(
        split_news(
            _stage_article_labels(spark, data_dir), work_folder(spark, "news-split")
        )
    )
    return df.select(
        "news_id",
        "symbol",
        "time_published",
        "label",
        "label_code",
        "split",
        "class_weight",
    )


def news_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled articles with a random 20% holdout, stratified by label."""
    labelled = labelled_articles(_stage_article_labels(spark, data_dir))
    return stratified_split(labelled, article_sort_columns(labelled)).select(
        "news_id", "label", "split"
    )


def news_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles for each of the five sentiment labels."""
    return news.label_counts(inputs.articles(spark, data_dir))


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean article sentiment score per day across all symbols."""
    return news.daily_sentiment(inputs.articles(spark, data_dir))


def daily_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each sentiment label per symbol and day."""
    return news.daily_label_distribution(
        news.clean_labels(inputs.articles(spark, data_dir))
    )


def news_price_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's daily sentiment label proportions to its next-day return."""
    label_proportions = daily_label_mix(spark, data_dir).drop(
        *news.label_count_columns(SENTIMENT_LABELS)
    )
    return news.align_news_to_prices(
        label_proportions, inputs.bars(spark, data_dir).transform(forward_return())
    )


def news_next_bar_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment since each symbol's previous bar, including weekends, and join it to the next-day return."""
    articles = inputs.articles(spark, data_dir)
    bars = inputs.bars(spark, data_dir)
    return align_news_to_next_bar(articles, bars, work_folder(spark, "next-bar"))


def article_last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each article to its symbol's latest loaded close at fetch time, with a tolerance of one week."""
    valid_quotes = clean_quotes(read_log(spark, data_dir, "daily_bars"))
    deduplicated_quotes = deduplicate_latest(
        valid_quotes, ["symbol", "loaded_at"], ["trade_date", "row_id"]
    )
    quotes = deduplicated_quotes.select(
        "symbol", "loaded_at", "trade_date", "close_price"
    )
    articles = read_log(spark, data_dir, "news_articles").select(
        "news_id", "symbol", "fetched_at"
    )
    return asof_join(
        articles,
        stage(quotes, "quotes"),
        "fetched_at",
        "loaded_at",
        tolerance=MAX_QUOTE_AGE,
    )


def news_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each symbol has enough days with both labelled news and a forward return for training."""
    articles = labelled_articles(_stage_article_labels(spark, data_dir))
    return news.date_coverage(
        articles, inputs.bars(spark, data_dir).transform(forward_return())
    )
