"""Daily news aggregates that are published once, when their day closes, and never updated."""

import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, session_window

from tapewise.functions.labels import SENTIMENT_LABELS, label_column
from tapewise.functions.sql import add_columns, literal, create_empty_df, aggregate_by
from tapewise.functions.text import strip_whitespace
from tapewise.operators.news import ARTICLE_KEY, DAILY_SENTIMENT, with_article_key
from tapewise.operators.ordering import union_by_name
from tapewise.sources.logs import SCHEMAS
from tapewise.sources.tables import (
    append_idempotent,
    load_table,
    save_table,
    table_exists,
)
from tapewise.streaming.job import StreamJob, cached
from tapewise.streaming.news import SYMBOL_DAY_KEY

ALLOWED_DELAY_DAYS = 3

# Spark's initial watermark, before the first batch.
EPOCH = datetime.date(1970, 1, 1)

_LABEL = strip_whitespace("ticker_sentiment_label")
DAILY_AGGREGATES = {
    **{
        label_column(label): f"count_if({_LABEL} = {literal(label)})"
        for label in SENTIMENT_LABELS
    },
    "news_count": f"count_if(array_contains({literal(SENTIMENT_LABELS)}, {_LABEL}))",
    "avg_ticker_sentiment_score": DAILY_SENTIMENT["avg_ticker_sentiment_score"],
}


class DayCloseStream(StreamJob):
    """Appends each symbol's label counts and mean score to ``output/days`` as each day closes.

    ``clock`` is the maximum fetch date seen so far. A day closes once ``clock`` is more than ``delay_days`` past it.
    Until then, each article's latest version is held in an event-time window that ends when its day closes.
    The watermark tracks ``clock``, so Spark emits each window once and then evicts it. State therefore holds only the
    articles of open days, and its key includes the title, so a symbol with many articles does not cause skew.

    Rejected rows go to ``output/quarantine`` with a ``reason``: ``undated``, ``late`` if fetched after the allowed delay,
    or ``overtaken`` if fetched in time but delivered after the day was published. ``output/progress`` counts them.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, output: str, delay_days: int = ALLOWED_DELAY_DAYS
    ):
        if delay_days < 0:
            raise ValueError(
                f"The allowed delay cannot be negative, but is {delay_days}."
            )
        super().__init__(spark, output)
        self.delay_days = delay_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Use whole epoch days to avoid depending on the session time zone. A row past its deadline opens no window,
        # but it still advances the watermark because it is not filtered out.
        event_time = "timestamp_seconds(86400L * unix_date(date(fetched_at)))"
        watermarked = add_columns(
            with_article_key(stream), {"clock": event_time}
        ).withWatermark("clock", "0 seconds")
        days_left = f"nvl(datediff(time_published, date(fetched_at)) + {self.delay_days + 1}, 0)"
        window = session_window(
            "clock", expr(f"make_interval(0, 0, 0, 0, 24 * {days_left})")
        )
        latest = expr(
            "max_by(struct(ticker_sentiment_score, ticker_sentiment_label), news_id) AS newest"
        )
        closed = (
            watermarked.groupBy(window, *ARTICLE_KEY)
            .agg(latest)
            .select(*SYMBOL_DAY_KEY, "newest.*")
        )
        return union_by_name(
            stream.selectExpr("*", "false AS closed"),
            closed.selectExpr("*", "true AS closed"),
        )

    def _saved(self, name: str) -> DataFrame | None:
        path = f"{self.output}/{name}"
        return load_table(self.spark, path) if table_exists(self.spark, path) else None

    def progress(self) -> Row:
        """Return the last completed ``batch``, the ``clock`` after and before it, and quarantine totals by reason."""
        progress_df = self._saved("progress")
        counts = {"undated": 0, "late": 0, "overtaken": 0}
        return (
            Row(batch=-1, clock=EPOCH, earlier_clock=EPOCH, **counts)
            if progress_df is None
            else progress_df.first()
        )

    def apply(self, batch: DataFrame) -> None:
        previous = self.progress()
        # A batch publishes the days that were closed when it began, so ``earlier_clock`` determines what is published.
        rules = {
            "undated": "time_published IS NULL",
            "late": f"datediff(date(fetched_at), time_published) > {self.delay_days}",
            "overtaken": f"datediff({literal(previous.earlier_clock)}, time_published) > {self.delay_days}",
        }
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
        )
        with cached(
            add_columns(
                batch, {"reason": f"CASE WHEN closed THEN NULL {when_clauses} END"}
            )
        ) as df:
            count_aggs = {
                reason: f"{previous[reason]} + count_if(reason = '{reason}')"
                for reason in rules
            }
            clock_agg = {
                "clock": f"greatest(max(date(fetched_at)), {literal(previous.clock)})"
            }
            flag_aggs = {
                "closes": "count_if(closed) > 0",
                "rejects": "count(reason) > 0",
            }
            stats = aggregate_by(df, [], clock_agg | count_aggs | flag_aggs).first()
            if previous.batch == self.batch_id:
                return
            if stats.closes:
                daily_df = aggregate_by(
                    df.filter("closed"), SYMBOL_DAY_KEY, DAILY_AGGREGATES
                )
                append_idempotent(daily_df, f"{self.output}/days", self.batch_id)
            if stats.rejects:
                append_idempotent(
                    df.filter("reason IS NOT NULL").drop("closed"),
                    f"{self.output}/quarantine",
                    self.batch_id,
                )
        progress = {
            "batch": self.batch_id,
            "clock": stats.clock,
            "earlier_clock": previous.clock,
        }
        values = {name: literal(value) for name, value in progress.items()} | {
            x: f"{stats[x]}L" for x in rules
        }
        save_table(
            add_columns(self.spark.range(1, numPartitions=1), values).drop("id"),
            f"{self.output}/progress",
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows."""
        df = self._saved("quarantine")
        return (
            create_empty_df(self.spark, f"{SCHEMAS['news_articles']}, reason STRING")
            if df is None
            else df
        )

    def read(self) -> DataFrame:
        """Return the published aggregates and current ``late_rows`` count for every closed day that has any rows."""
        late_df = self.quarantine().filter("reason != 'undated'")
        daily_df = self._saved("days")
        daily_df = (
            aggregate_by(late_df.filter("false"), SYMBOL_DAY_KEY, DAILY_AGGREGATES)
            if daily_df is None
            else daily_df
        )
        joined = daily_df.join(
            aggregate_by(late_df, SYMBOL_DAY_KEY, {"late_rows": "count(1)"}),
            list(SYMBOL_DAY_KEY),
            "full",
        )
        return joined.fillna(
            0, [name for name, dtype in joined.dtypes if dtype == "bigint"]
        )
