"""Monitoring of deployed models from their prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewise.functions.sql import add_columns
from tapewise.operators.binary import (
    CONFUSION_CELLS,
    confusion_counts,
    filter_valid_predictions,
    with_rates,
)
from tapewise.session import with_isolated_session
from tapewise.streaming.job import StreamJob
from tapewise.streaming.keyed_table import KeyedTable

MODEL_WEEK_KEY = ("model", "week_start")

# Each state store partition commits files on every batch, and a few hundred counters need very few partitions.
STATE_PARTITIONS = 4


class ModelMonitor(StreamJob):
    """Maintains each model's weekly confusion matrix in ``output/weekly``. Weeks start on Monday.

    The state is only four counters per model and week, so it is never evicted and late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/weekly", MODEL_WEEK_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        predictions = add_columns(
            filter_valid_predictions(stream),
            {"week_start": "trunc(trade_date, 'week')"},
        )
        return confusion_counts(predictions, MODEL_WEEK_KEY)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start with ``STATE_PARTITIONS`` shuffle partitions, in an isolated session so no other query is affected."""
        return super().start(
            with_isolated_session(
                stream, {"spark.sql.shuffle.partitions": STATE_PARTITIONS}
            ),
            interval,
        )

    def apply(self, batch: DataFrame) -> None:
        self.table.merge(
            with_rates(batch).select(
                *MODEL_WEEK_KEY, *CONFUSION_CELLS, "accuracy", "predicted_positive_rate"
            )
        )
