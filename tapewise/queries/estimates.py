"""Low-cost, single-pass approximate aggregations over all symbols."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import sketches
from tapewise.operators.returns import pct_change
from tapewise.queries import inputs
from tapewise.sources.logs import read_log


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per year."""
    return sketches.yearly_return_quantiles(
        inputs.bars(spark, data_dir).transform(pct_change())
    )


def approx_pooled_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 100 points for plotting."""
    return sketches.approximate_roc(inputs.scores(spark, data_dir))


def approx_news_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of articles, symbols and symbol-days in the news log."""
    return sketches.monthly_news_coverage(read_log(spark, data_dir, "news_articles"))
