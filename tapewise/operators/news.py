"""Operators that deduplicate news articles, clean their labels and aggregate them into daily signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.labels import SENTIMENT_LABELS, label_column
from tapewise.functions.numbers import is_finite
from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    literal,
    quoted,
    aggregate_by,
)
from tapewise.functions.text import strip_whitespace
from tapewise.operators.asof import asof_join
from tapewise.operators.cleaning import (
    BAR_KEY,
    deduplicate_latest,
    nullify_non_finite,
    require_columns,
)
from tapewise.operators.ordering import union_by_name

ARTICLE_KEY = ("symbol", "title", "time_published")
ARTICLE_VALUES = (
    "summary",
    "category_within_source",
    "overall_sentiment_score",
    "overall_sentiment_label",
    "ticker_sentiment_score",
    "ticker_sentiment_label",
)
NEWS_COLUMNS = (*ARTICLE_KEY, *ARTICLE_VALUES)
FETCH_ORDER = ("fetch_id", "feed_position")
MOVE_COLUMNS = ("next_day_return_pct", "movement_label")

# An article is included in sentiment metrics if it has a date, a label and a finite score.
IS_RATED = f"time_published IS NOT NULL AND ticker_sentiment_label != '' AND {is_finite('ticker_sentiment_score')}"

# Training requires at least this many days with both news and a price move.
MIN_JOINED_DAYS = 20


def with_article_key(news: DataFrame) -> DataFrame:
    """Normalize a null or missing title to an empty string so that untitled articles have a consistent key."""
    return add_columns(
        news, {"title": "coalesce(title, '')" if "title" in news.columns else "''"}
    )


def latest_articles(news_log: DataFrame) -> DataFrame:
    """Deduplicate an append-only log by symbol, title and day, keeping the row with the highest ``news_id``."""
    require_columns(news_log, ["news_id", "symbol", "time_published"])
    return deduplicate_latest(with_article_key(news_log), ARTICLE_KEY, ["news_id"])


def upsert_news(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert flattened API responses into stored news, keeping only the latest version of each article.

    Fetched rows take precedence over stored rows. ``origin`` is ``stored``, ``inserted`` or ``updated``, and
    ``fetched_copies`` counts the article's fetched rows. The merge uses a single aggregation and no join.
    """
    stored_order = "news_id" if "news_id" in stored.columns else "0L"
    require_columns(stored, NEWS_COLUMNS)
    versions = union_by_name(
        stored.selectExpr(
            *NEWS_COLUMNS,
            "false AS fetched",
            f"{stored_order} AS fetch_id",
            "0 AS feed_position",
        ),
        fetched.selectExpr(*NEWS_COLUMNS, "true AS fetched", *FETCH_ORDER),
    )
    merged = aggregate_by(
        nullify_non_finite(with_article_key(versions)),
        ARTICLE_KEY,
        {
            "newest": f"max_by(struct({format_column_list(ARTICLE_VALUES)}), struct(fetched, {format_column_list(FETCH_ORDER)}))",
            "origin": "CASE WHEN NOT max(fetched) THEN 'stored' WHEN min(fetched) THEN 'inserted' ELSE 'updated' END",
            "fetched_copies": "count_if(fetched)",
        },
    )
    return merged.select(*ARTICLE_KEY, "newest.*", "origin", "fetched_copies")


# Aggregate expressions for the output of ``upsert_news``.
UPSERT_COUNTS = {
    "fetched_rows": "coalesce(sum(fetched_copies), 0L)",
    "inserted_rows": "count_if(origin = 'inserted')",
}


def clean_labels(
    articles: DataFrame, column: str = "ticker_sentiment_label"
) -> DataFrame:
    """Add ``label`` by trimming whitespace from ``column``, and drop rows with a missing date or label."""
    require_columns(articles, ["time_published", column])
    labelled = add_columns(articles, {"label": strip_whitespace(quoted(column))})
    return labelled.filter("time_published IS NOT NULL AND label != ''")


def label_counts(
    articles: DataFrame,
    column: str = "ticker_sentiment_label",
    classes: Sequence[str] = SENTIMENT_LABELS,
) -> DataFrame:
    """Count rated articles per label in ``classes``, in order and including zero counts. Other labels are ignored."""
    count_structs = ", ".join(
        f"struct({literal(label)} AS label, {position} AS label_order, "
        f"count_if({quoted(column)} = {literal(label)}) AS news_count)"
        for position, label in enumerate(classes, start=1)
    )
    return aggregate_by(
        articles.filter(IS_RATED), [], {"counts": f"array({count_structs})"}
    ).selectExpr("inline(counts)")


DAILY_SENTIMENT = {
    "news_count": f"count_if({IS_RATED})",
    "avg_ticker_sentiment_score": f"avg(if({IS_RATED}, ticker_sentiment_score, NULL))",
}


def daily_sentiment(articles: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the daily count and mean score of rated articles, across all symbols unless grouped with ``by``."""
    return aggregate_by(
        articles.filter(IS_RATED), [*by, "time_published"], DAILY_SENTIMENT
    )


def label_count_columns(classes: Sequence[str]) -> list[str]:
    """Return the count column name for each class, using ``class_<index>`` for all of them if any names collide."""
    names = list(map(label_column, classes))
    columns = [
        *names,
        *(f"pct_{name}" for name in names),
        "symbol",
        "time_published",
        "news_count",
    ]
    return (
        names
        if len(set(columns)) == len(columns)
        else [f"class_{index}" for index in range(len(names))]
    )


def daily_label_distribution(
    articles: DataFrame,
    column: str = "label",
    classes: Sequence[str] = SENTIMENT_LABELS,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute class counts, their total (``news_count``) and class proportions (``pct_*``) per symbol and day.

    ``keep_cols`` lists additional columns to retain, which must be constant for each symbol and day.
    """
    count_cols = label_count_columns(classes)
    valid_articles = articles.filter(
        f"array_contains({literal(list(classes))}, {quoted(column)})"
    )
    count_exprs = {
        name: f"count_if({quoted(column)} = {literal(label)})"
        for name, label in zip(count_cols, classes)
    }
    daily_counts = aggregate_by(
        valid_articles,
        ["symbol", "time_published", *keep_cols],
        count_exprs | {"news_count": "count(1)"},
    )
    return add_columns(
        daily_counts,
        {f"pct_{name}": f"{quoted(name)} / news_count" for name in count_cols},
    )


def align_news_to_prices(daily_news: DataFrame, price_moves: DataFrame) -> DataFrame:
    """Join daily news to the price move following that day's bar, dropping days without a labelled bar."""
    labelled_moves = price_moves.filter("movement_label IS NOT NULL").select(
        *BAR_KEY, *MOVE_COLUMNS
    )
    return daily_news.withColumnRenamed("time_published", "trade_date").join(
        labelled_moves, list(BAR_KEY)
    )


def with_next_bar(daily_news: DataFrame, price_moves: DataFrame) -> DataFrame:
    """Add the date and price move of the symbol's first bar on or after each news date.

    Uses a forward as-of join with no limit on the gap between the dates.
    """
    bars = price_moves.select(*BAR_KEY, *MOVE_COLUMNS)
    return asof_join(
        daily_news,
        bars,
        "time_published",
        "trade_date",
        direction="forward",
        bounded=True,
    )


def label_distribution_per_bar(
    aligned_news: DataFrame, classes: Sequence[str] = SENTIMENT_LABELS
) -> DataFrame:
    """Aggregate the output of ``with_next_bar`` for each bar with a known price move.

    ``carried_count`` is the number of articles carried forward from earlier days.
    """
    agg_exprs = {
        "news_count": "sum(news_count)",
        "carried_count": "sum(if(time_published < trade_date, news_count, 0))",
        "first_news_date": "min(time_published)",
        **{
            f"pct_{name}": f"sum({quoted(name)}) / sum(news_count)"
            for name in label_count_columns(classes)
        },
    }
    bars = aggregate_by(
        aligned_news.filter("movement_label IS NOT NULL"),
        [*BAR_KEY, *MOVE_COLUMNS],
        agg_exprs,
    )
    return bars.select(*BAR_KEY, *agg_exprs, *MOVE_COLUMNS)


def article_placement(aligned_news: DataFrame) -> DataFrame:
    """Count the articles per symbol that ``with_next_bar`` matched to a same-day bar, a later bar or no bar."""
    conditions = {
        "same_day_articles": "trade_date = time_published",
        "carried_articles": "trade_date > time_published",
        "unmatched_articles": "trade_date IS NULL",
    }
    return aggregate_by(
        aligned_news,
        ["symbol"],
        {
            name: f"sum(if({condition}, news_count, 0))"
            for name, condition in conditions.items()
        },
    )


def date_coverage(
    articles: DataFrame, price_moves: DataFrame, min_days: int = MIN_JOINED_DAYS
) -> DataFrame:
    """Count articles, news dates, price dates and dates with both news and a known price move, per symbol.

    ``enough`` is true if at least ``min_days`` dates have both.
    """
    combined = union_by_name(
        articles.selectExpr("symbol", "time_published AS trade_date", "1 AS article"),
        price_moves.selectExpr(*BAR_KEY, "movement_label IS NOT NULL AS moved"),
    )
    daily_coverage = aggregate_by(
        combined, BAR_KEY, {"articles": "count(article)", "moved": "max(moved)"}
    )
    count_exprs = {
        "news_rows": "sum(articles)",
        "news_dates": "count_if(articles > 0)",
        "price_dates": "count(moved)",
        "joined_dates": "count_if(articles > 0 AND moved)",
    }
    return add_columns(
        aggregate_by(daily_coverage, ["symbol"], count_exprs),
        {"enough": f"joined_dates >= {min_days}"},
    )
