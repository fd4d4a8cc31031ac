"""Cleaned inputs shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators.binary import filter_valid_predictions
from tapewise.operators.cleaning import clean_bars, clean_closes, clean_quotes
from tapewise.operators.embedding import VocabularyEncoder
from tapewise.operators.news import latest_articles
from tapewise.plans.features import basic_dataset
from tapewise.plans.news import embed_news
from tapewise.session import task_count, work_folder
from tapewise.sources.logs import log_path, read_log
from tapewise.sources.tables import load_table, save_splits, save_table


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid bar per symbol and day."""
    return clean_bars(read_log(spark, data_dir, "daily_bars")).drop("row_id")


def bars_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars partitioned by symbol to match the buckets of ``save_training_table``, avoiding a second shuffle."""
    return bars(spark, data_dir).repartition(task_count(spark), "symbol")


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid version of each bar as a separate quote."""
    return clean_quotes(read_log(spark, data_dir, "daily_bars")).drop("trade_date")


def context_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid close per external series and day."""
    return clean_closes(read_log(spark, data_dir, "context_closes"))


def basic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic training dataset without materializing it."""
    return basic_dataset(bars_by_symbol(spark, data_dir))


def save_training_table(dataset: DataFrame) -> str:
    """Save a training table to the work folder, bucketed by symbol to avoid later shuffles, and return its path."""
    path = work_folder(dataset.sparkSession, "dataset")
    save_splits(dataset, path, buckets=task_count(dataset.sparkSession))
    return path


def save_bucketed_basic_table(spark: SparkSession, data_dir: str) -> str:
    """Save clean bars bucketed by symbol, build the basic table from them without a shuffle, and return its path."""
    output_dir = work_folder(spark, "bucketed")
    num_buckets = task_count(spark)
    save_table(bars(spark, data_dir), f"{output_dir}/bars", buckets=num_buckets)
    save_splits(
        basic_dataset(load_table(spark, f"{output_dir}/bars")),
        f"{output_dir}/dataset",
        buckets=num_buckets,
    )
    return f"{output_dir}/dataset"


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the deployed models' prediction log."""
    return filter_valid_predictions(read_log(spark, data_dir, "direction_scores"))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each stored article."""
    return latest_articles(read_log(spark, data_dir, "news_articles"))


def encoder(spark: SparkSession, data_dir: str) -> VocabularyEncoder:
    """Load the word-vector encoder from the weights in ``data_dir``."""
    return VocabularyEncoder.from_table(read_log(spark, data_dir, "encoder_vocab"))


def save_article_embeddings(spark: SparkSession, data_dir: str) -> str:
    """Embed the stored articles, save the embeddings to the work folder and return the table's path."""
    output_dir = work_folder(spark, "news")
    embed_news(
        spark, log_path(data_dir, "news_articles"), output_dir, encoder(spark, data_dir)
    )
    return f"{output_dir}/embeddings"
