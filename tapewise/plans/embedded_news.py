"""Incrementally update news articles and embeddings, so cost scales with the fetched batch rather than the corpus.

``output/embeddings`` is partitioned by publication month. A refresh reads and overwrites only the partitions that have
fetched rows. Within those, articles that were not refetched are copied unchanged, and refetched articles with the same
text reuse their stored embeddings.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.sql import format_column_list, aggregate_by
from tapewise.operators import news
from tapewise.operators.cleaning import nullify_non_finite
from tapewise.operators.embedding import (
    BATCH_SIZE,
    MAX_LENGTH,
    Encoder,
    compose_text,
    embed_articles,
    embedding_columns,
)
from tapewise.operators.news import ARTICLE_KEY, NEWS_COLUMNS
from tapewise.operators.ordering import (
    join_group_values,
    split_by_bloom_filter,
    union_by_name,
)
from tapewise.plans.news import report_totals
from tapewise.session import task_count
from tapewise.sources.months import (
    MONTH,
    month_figures,
    months_in,
    replace_months,
    with_month,
)
from tapewise.sources.news_feed import flatten_replies
from tapewise.sources.tables import load_partitions, load_table, stage, table_exists

REFRESH_COUNTS = {
    **news.UPSERT_COUNTS,
    "updated_rows": "count_if(origin = 'updated')",
    "encoded_rows": "count_if(encoded)",
}


class EmbeddedNews:
    """The news embeddings table under ``output``. Every run must use the same ``encoder`` and ``max_length``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        encoder: Encoder,
        batch_size: int = BATCH_SIZE,
        max_length: int = MAX_LENGTH,
    ):
        self.spark = spark
        self.output = output
        self.path = f"{output}/embeddings"
        self.encoder = encoder
        self._encode = partial(
            embed_articles,
            encoder=encoder,
            batch_size=batch_size,
            max_length=max_length,
        )

    def _embed(self, articles: DataFrame) -> DataFrame:
        return self._encode(
            articles.repartition(task_count(self.spark))
            if self.encoder.costly
            else articles
        )

    def read(self) -> DataFrame:
        """Load all articles with their embedding columns. Filter on ``month`` for partition pruning."""
        return load_table(self.spark, self.path)

    def start_from(self, articles: DataFrame) -> None:
        """Initialize the table by embedding ``articles``, unless it already exists.

        An append log is deduplicated to the latest version of each article.
        """
        if not table_exists(self.spark, self.path):
            prepare = (
                news.latest_articles
                if "news_id" in articles.columns
                else news.with_article_key
            )
            replace_months(
                self._embed(
                    with_month(
                        nullify_non_finite(prepare(articles).select(*NEWS_COLUMNS))
                    )
                ),
                self.path,
            )

    def _changes(self, stored_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
        """Return the latest version of each fetched article, with its stored embedding if the text is unchanged.

        The ``encoded`` column flags articles that need a new embedding.
        """
        matched_df = stage(
            join_group_values(
                stored_df, fetched_df.select(*ARTICLE_KEY), ARTICLE_KEY, "left_semi"
            ),
            "refetched",
        )
        join_keys = [*ARTICLE_KEY, "combined_text"]
        embeddings = matched_df.select(
            *join_keys, "token_count", *embedding_columns(matched_df)
        )
        latest_df = compose_text(with_month(news.upsert_news(matched_df, fetched_df)))
        return join_group_values(latest_df, embeddings, join_keys, "left").selectExpr(
            "*", "token_count IS NULL AS encoded"
        )

    def refresh(self, responses: DataFrame) -> DataFrame:
        """Atomically upsert raw API responses and return refresh statistics for every month in the table.

        Each row has the counts before (``stored_rows``) and after (``total_rows``), ``fetched_rows`` including
        duplicates, and the number of articles inserted, updated and encoded. It also has the mean sentiment score and
        mean embedding norm, which help detect vendor or encoder drift. Reports the totals. The upsert is idempotent:
        repeating a refresh inserts and encodes nothing.
        """
        fetched_df = stage(with_month(flatten_replies(responses)), "fetched-news")
        self.start_from(fetched_df.filter("false"))
        stored_df = load_partitions(self.spark, self.path, months_in(fetched_df))
        embedding_cols = embedding_columns(stored_df)
        if len(embedding_cols) != self.encoder.dimension:
            raise ValueError(
                f"{self.path} has {len(embedding_cols)} dimensions, but the encoder {self.encoder.dimension}."
            )
        candidates_df, unmatched_df = split_by_bloom_filter(
            stored_df, fetched_df.select(*ARTICLE_KEY)
        )
        changes_df = stage(self._changes(candidates_df, fetched_df), "changed-news")
        merged_df = union_by_name(
            unmatched_df,
            join_group_values(
                candidates_df, changes_df.select(*ARTICLE_KEY), ARTICLE_KEY, "left_anti"
            ),
            changes_df.filter("NOT encoded"),
            self._embed(
                changes_df.filter("encoded").drop("token_count", *embedding_cols)
            ),
        )
        observed_metrics = replace_months(
            merged_df, self.path, REFRESH_COUNTS, stored_df.columns
        )

        agg_exprs = {
            "total_rows": "count(1)",
            "avg_ticker_sentiment_score": "avg(ticker_sentiment_score)",
            "avg_embedding_norm": f"avg(sqrt(aggregate(array({format_column_list(embedding_cols)}), 0D, (total, x) -> total + x * x)))",
        }
        monthly_stats = month_figures(
            self.spark, self.path, f"{self.output}/embedding_months", agg_exprs
        )
        report_totals(self.output, observed_metrics, monthly_stats)
        summary = monthly_stats.join(
            aggregate_by(changes_df, [MONTH], REFRESH_COUNTS), MONTH, "left"
        ).fillna(0, [*REFRESH_COUNTS])
        return summary.selectExpr(
            MONTH,
            "total_rows - inserted_rows AS stored_rows",
            *REFRESH_COUNTS,
            *agg_exprs,
        )
