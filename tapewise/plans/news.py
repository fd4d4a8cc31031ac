"""Jobs that refresh the news table, compute embeddings and prepare the data for classifiers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.sql import add_columns, literal, aggregate_by
from tapewise.operators import news
from tapewise.operators.embedding import BATCH_SIZE, MAX_LENGTH, Encoder, embed_articles
from tapewise.operators.news import ARTICLE_KEY
from tapewise.operators.ordering import join_group_values, running_totals, union_by_name
from tapewise.operators.preparation import balanced_weights, common_classes, label_codes
from tapewise.operators.profiling import class_distribution, split_periods
from tapewise.operators.splits import three_way_split
from tapewise.session import run_concurrently, task_count
from tapewise.sources.months import (
    MONTH,
    month_figures,
    months_in,
    replace_months,
    with_month,
)
from tapewise.sources.news_feed import flatten_replies
from tapewise.sources.tables import (
    load_partitions,
    load_table,
    partition_column,
    publish,
    save_reports,
    stage,
    table_exists,
)

IS_SUBTRAIN = "split = 'subtrain'"


def report_totals(
    output: str, write_metrics: Mapping[str, int], monthly_counts: DataFrame
) -> None:
    """Report the write metrics of a refresh and ``total_rows`` summed over ``monthly_counts``."""
    totals = {name: f"{count}L" for name, count in write_metrics.items()} | {
        "total_rows": "nvl(sum(total_rows), 0L)"
    }
    save_reports(output, {"news_totals": aggregate_by(monthly_counts, [], totals)})


def refresh_news(
    responses: DataFrame, output: str, initial: DataFrame | None = None
) -> DataFrame:
    """Upsert articles from raw API responses into ``output/news`` and report fetched, inserted and total row counts.

    The table is partitioned by publication month, and only partitions with fetched rows are read and overwritten. If
    the table does not exist, it is created and seeded from the article log ``initial``, if given.
    """
    spark = responses.sparkSession
    table_path = f"{output}/news"
    fetched_df = flatten_replies(responses)
    is_rewritten = "true"
    if partition_column(spark, table_path) == MONTH:
        fetched_df = stage(with_month(fetched_df), "fetched-news")
        affected_months = months_in(fetched_df)
        existing_df = load_partitions(spark, table_path, affected_months)
        is_rewritten = f"array_contains({literal(affected_months)}, {MONTH})"
    elif table_exists(spark, table_path):
        existing_df = load_table(spark, table_path)
    else:
        existing_df = fetched_df.filter("false") if initial is None else initial
    merged_df = with_month(news.upsert_news(existing_df, fetched_df))
    write_metrics = replace_months(
        merged_df, table_path, news.UPSERT_COUNTS, [*news.NEWS_COLUMNS, "origin", MONTH]
    )

    def write_reports() -> None:
        monthly_counts = month_figures(
            spark, table_path, f"{output}/news_months", {"total_rows": "count(1)"}
        )
        report_totals(output, write_metrics, monthly_counts)

    saved_df, _ = run_concurrently(
        spark, [partial(load_table, spark, table_path), write_reports]
    )
    return add_columns(
        saved_df, {"origin": f"if({is_rewritten}, origin, 'stored')"}
    ).drop(MONTH)


def build_fetch_history(existing_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the fetched row count, inserted row count and resulting table size for each fetch.

    Fetches are not replayed sequentially. Each article is attributed to the first fetch that returned it, or to the
    initial row count if it already existed, and a running sum over the fetches gives the table sizes.
    """
    fetched_keys = stage(
        flatten_replies(responses).select(*ARTICLE_KEY, "fetch_id"), "fetched-keys"
    )
    all_keys = union_by_name(
        news.with_article_key(existing_df).selectExpr(
            *ARTICLE_KEY, "true AS was_stored"
        ),
        fetched_keys.selectExpr(*ARTICLE_KEY, "fetch_id", "false AS was_stored"),
    )
    first_seen_df = aggregate_by(
        all_keys, ARTICLE_KEY, {"fetch_id": "if(max(was_stored), NULL, min(fetch_id))"}
    )
    fetch_events = union_by_name(
        responses.select("fetch_id", "symbol"),
        fetched_keys.selectExpr("fetch_id", "1 AS brought"),
        first_seen_df.selectExpr("fetch_id", "1 AS added"),
    )
    aggregations = {
        "symbol": "max(symbol)",
        "fetched_rows": "count(brought)",
        "inserted_rows": "count(added)",
    }
    fetch_counts = stage(
        aggregate_by(fetch_events, ["fetch_id"], aggregations), "fetch-counts"
    )
    cumulative_counts = running_totals(
        fetch_counts, [], ["fetch_id"], {"articles": "inserted_rows"}
    )
    return cumulative_counts.filter("fetch_id IS NOT NULL").selectExpr(
        "fetch_id", *aggregations, "articles_through AS total_rows"
    )


def embed_news(
    spark: SparkSession,
    source: str,
    output: str,
    encoder: Encoder,
    batch_size: int = BATCH_SIZE,
    max_length: int = MAX_LENGTH,
    format: str = "parquet",
) -> DataFrame:
    """Embed the news at ``source`` and write it to ``output/embeddings``, adding one column per embedding dimension.

    An append log, detected by its ``news_id`` column, is first deduplicated to the latest version of each article.
    """
    articles = load_table(spark, source)
    if articles.isEmpty():
        raise ValueError(
            f"The news table {source} is empty. Fetch news before embedding it."
        )
    if "news_id" in articles.columns:
        articles = news.latest_articles(articles)
    if encoder.costly:
        articles = articles.repartition(task_count(spark))
    return publish(
        embed_articles(articles, encoder, batch_size, max_length),
        f"{output}/embeddings",
        format,
    )


def article_sort_columns(articles: DataFrame) -> list[str]:
    """Return the columns that uniquely identify articles and sort them chronologically."""
    return [
        "time_published",
        *(["news_id"] if "news_id" in articles.columns else ["symbol", "title"]),
    ]


def labelled_articles(articles: DataFrame) -> DataFrame:
    """Return dated articles whose cleaned ``label`` occurs at least twice, with a ``label_code`` column added.

    The result is empty if fewer than two classes remain. The input is read twice, so it should be materialised.
    """
    labelled_df = news.clean_labels(articles)
    label_lookup = (
        label_codes(common_classes(labelled_df))
        .filter("class_count >= 2")
        .drop("class_count")
    )
    return join_group_values(labelled_df, stage(label_lookup, "label-codes"), ["label"])


def split_news(
    articles: DataFrame, output: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Write a three-way chronological split of ``labelled_articles``, across all symbols, to ``output/split``.

    The output also includes ``extra_columns``. Reports each split's class distribution, size and date range.
    """
    order_by = article_sort_columns(articles)
    columns = dict.fromkeys(
        [*order_by, "symbol", *extra_columns, "label", "label_code"]
    )
    split_df = publish(
        three_way_split(labelled_articles(articles).select(*columns), order_by),
        f"{output}/split",
    )
    reports = {
        "split_classes": class_distribution(split_df, by=["split"]),
        "split_periods": split_periods(split_df, date_column="time_published"),
    }
    save_reports(output, reports)
    return split_df


def with_class_weights(df: DataFrame) -> DataFrame:
    """Add balanced class weights, fitted on the subtrain split, to the output of ``split_news``."""
    return balanced_weights(df, fit_on=IS_SUBTRAIN)
