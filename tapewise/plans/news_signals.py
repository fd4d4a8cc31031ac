"""Jobs that relate news to subsequent price moves, without look-ahead bias and without dropping weekend news."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.labels import SENTIMENT_LABELS
from tapewise.functions.sql import literal
from tapewise.functions.text import strip_whitespace
from tapewise.models.cross_fitting import check_no_look_ahead, cross_fit
from tapewise.models.ensembles import Boosting
from tapewise.models.pooled_linear import PooledLinear
from tapewise.operators import multiclass, news
from tapewise.operators.returns import forward_return
from tapewise.plans.news import article_sort_columns
from tapewise.plans.sentiment import (
    MOVEMENT_BOOSTING,
    SENTIMENT_LINEAR,
    embedding_features,
    train_news_to_price,
)
from tapewise.session import run_concurrently
from tapewise.sources.tables import load_table, publish, save_reports, stage


def label_news_forward(
    spark: SparkSession,
    embeddings_path: str,
    output: str,
    num_folds: int = 5,
    learner: PooledLinear = SENTIMENT_LINEAR,
) -> DataFrame:
    """Write walk-forward sentiment predictions for all dated articles to ``output/article_labels``.

    Each model is trained on earlier days using the five known labels, and scores every article in the next fold
    regardless of its vendor label. Fails if a model was trained on a day that it scores. Reports each fold's date
    range and its metrics against the vendor labels.
    """
    embeddings_df = load_table(spark, embeddings_path)
    clean_label = strip_whitespace("ticker_sentiment_label")
    features = embedding_features(embeddings_df)
    key_columns = dict.fromkeys(["symbol", *article_sort_columns(embeddings_df)])
    label_expr = f"if(array_contains({literal(SENTIMENT_LABELS)}, {clean_label}), {clean_label}, NULL) AS label"
    predictions = cross_fit(
        embeddings_df.selectExpr(*key_columns, label_expr, *features),
        learner,
        features,
        "time_published",
        num_folds,
    )
    articles = publish(predictions, f"{output}/article_labels")
    eval_df = articles.selectExpr("fold", "label AS actual", "prediction AS predicted")
    fold_metrics = multiclass.multiclass_metrics(eval_df, ["fold"]).drop("row_count")
    save_reports(
        output,
        {
            "folds": check_no_look_ahead(articles, "time_published").join(
                fold_metrics, "fold", "left"
            )
        },
    )
    return articles


def train_leak_free_news_to_price(
    spark: SparkSession,
    embeddings_path: str,
    bars: DataFrame,
    output: str,
    num_folds: int = 5,
    learner: Boosting = MOVEMENT_BOOSTING,
) -> DataFrame:
    """Run ``train_news_to_price`` on labels from ``label_news_forward``, keeping each day's fold and label counts.

    Features cover all five labels, even those never predicted, so the feature count cannot leak future news.
    """
    articles = label_news_forward(spark, embeddings_path, output, num_folds)
    return train_news_to_price(
        articles, bars, output, learner, classes=SENTIMENT_LABELS, per_day=["fold"]
    )


def align_news_to_next_bar(
    articles: DataFrame, bars: DataFrame, output: str
) -> DataFrame:
    """Write the label distribution of the news leading up to each bar, with its forward return, to ``output/aligned``.

    Reports per symbol how many articles matched a same-day bar, were rolled forward to a later one, or were unmatched.
    """
    daily_labels = news.daily_label_distribution(news.clean_labels(articles))
    aligned_df = stage(
        news.with_next_bar(daily_labels, bars.transform(forward_return())),
        "placed-news",
    )
    jobs = [
        partial(
            publish, news.label_distribution_per_bar(aligned_df), f"{output}/aligned"
        ),
        partial(
            save_reports,
            output,
            {"article_placement": news.article_placement(aligned_df)},
        ),
    ]
    return run_concurrently(articles.sparkSession, jobs)[0]
