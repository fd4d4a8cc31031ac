"""Streaming jobs for price files and bars: the bar table, basic features, direction signals and latest indicators."""

import datetime
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.formula import merge_formulas
from tapewise.functions.numbers import all_finite
from tapewise.functions.series import SYMBOL_WINDOW, running_sum
from tapewise.functions.sql import add_columns, literal, aggregate_by
from tapewise.models.logistic import LogisticRegression
from tapewise.operators import indicators
from tapewise.operators.cleaning import BAR_COLUMNS, BAR_KEY, clean_bars
from tapewise.operators.ordering import number_days
from tapewise.operators.returns import pct_change
from tapewise.operators.smoothing import (
    HIGH_LOW_CLOSE,
    WARM_FROM_ROW,
    smoothed_indicators,
)
from tapewise.plans.features import BASIC_FEATURES, BASIC_LOOKBACK, basic_features
from tapewise.session import (
    COPARTITIONED_JOIN_SETTINGS,
    with_isolated_session,
    run_concurrently,
    repartition_small_scan,
    with_min_shuffle_partitions,
)
from tapewise.sources.price_files import (
    PriceLines,
    empty_price_files,
    validate_price_files,
    parse_price_files,
    watched_folder,
)
from tapewise.sources.tables import load_table
from tapewise.streaming.bucketed_table import (
    BUCKETS,
    BY_MONTH_AND_SYMBOL,
    BucketedTable,
)
from tapewise.streaming.job import StreamJob, cached
from tapewise.streaming.keyed_table import KeyedTable

BOARD_COLUMNS = (
    *BAR_KEY,
    "bar_count",
    "close_price",
    "rsi_14",
    "macd",
    "macd_signal",
    "adx",
    "atr",
    "obv",
    "vpt",
)
BOARD_STATE_SCHEMA = "symbol STRING, trade_date DATE, bar_count BIGINT, obv DOUBLE, _smoothed ARRAY<DOUBLE>, _vpt_sum DOUBLE"


class PriceFileStream(StreamJob):
    """Ingests incoming price files into ``output/bars`` and records rejected files in ``output/rejected_files``."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(spark, f"{output}/bars", BAR_KEY)
        self.rejected = KeyedTable(spark, f"{output}/rejected_files", ["file_name"])
        self.landing = None

    def prepare(self, stream: DataFrame) -> DataFrame:
        self.landing = watched_folder(stream)
        return stream

    def apply(self, batch: DataFrame) -> None:
        if self.landing:
            lines = PriceLines(batch)
            already_rejected = self.rejected.read_or_empty("file_name STRING")
            empty_files = empty_price_files(self.spark, [self.landing]).join(
                already_rejected, "file_name", "left_anti"
            )
            bars, statuses = lines.bars(), lines.verdicts().unionByName(
                validate_price_files(empty_files)
            )
        else:
            bars, statuses = parse_price_files(
                repartition_small_scan(batch)
            ), validate_price_files(batch)
        merges = [
            lambda: self.table.merge(bars),
            lambda: self.rejected.merge(statuses, present="status != 'ok'"),
        ]
        run_concurrently(self.spark, merges)


class _BarStream(StreamJob):
    """Upserts deduplicated bars into ``output/bars``. Subclasses recompute the rows derived from changed bars.

    All tables are bucketed by symbol into the same ``buckets``, so a batch reads only the buckets it affects.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int):
        super().__init__(spark, output)
        self.bars = BucketedTable(
            spark,
            f"{output}/bars",
            BAR_KEY,
            ["row_id"],
            buckets,
            sort_by=BY_MONTH_AND_SYMBOL,
        )

    def table_at(self, name: str, keys: Sequence[str]) -> BucketedTable:
        """Return a table under this job's output path with the same bucket count as the bar table."""
        return BucketedTable(
            self.spark, f"{self.output}/{name}", keys, buckets=self.bars.buckets
        )

    @abstractmethod
    def restate(self, changed_keys: DataFrame, buckets: Sequence[int]) -> None:
        """Update the derived tables, given the keys of the upserted bars and the buckets that contain them."""

    def apply(self, batch: DataFrame) -> None:
        batch = with_min_shuffle_partitions(batch, batch.rdd.getNumPartitions())
        changed_keys = self.bars.merge(clean_bars(batch)).select(*BAR_KEY)
        self.restate(
            changed_keys,
            changed_keys.selectExpr(f"collect_set({self.bars.bucket})").first()[0],
        )

    @contextmanager
    def bars_from(self, read_ranges: DataFrame) -> Iterator[DataFrame]:
        """Yield each symbol's bars since ``_from`` (all if null), joined with the other ``read_ranges`` columns."""
        with cached(
            add_columns(
                read_ranges, {"_from": f"coalesce(_from, {literal(datetime.date.min)})"}
            )
        ) as read_ranges:
            # A hash join preserves the bars' sort order, which avoids re-sorting the wider joined rows.
            per_symbol = read_ranges.drop("_from").hint("shuffle_hash")
            yield self.bars.read_from(read_ranges).select(*BAR_COLUMNS).join(
                per_symbol, "symbol"
            )


def _earliest_dates_by_symbol(changed_keys: DataFrame) -> DataFrame:
    return aggregate_by(changed_keys, ["symbol"], {"_first": "min(trade_date)"})


class _BasicFeatureStream(_BarStream):
    """Incrementally recomputes the basic features around changed bars, without scanning the full history.

    Lookback windows are row-based, but files can only be skipped by date. ``output/extents`` therefore tracks each
    symbol's ``reach_days``: the maximum number of calendar days that its lookback window has ever spanned.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int):
        super().__init__(spark, output, buckets)
        self.extents = self.table_at("extents", ["symbol"])

    @abstractmethod
    def merge_features(self, features: DataFrame) -> None:
        """Update ``table`` from every bar whose features or label may have changed, including incomplete rows."""

    def relevant(self, bars: DataFrame) -> DataFrame:
        """Return the bars that ``table`` depends on. Overrides may drop only a symbol's earliest bars."""
        return bars

    def restate(self, changed_keys: DataFrame, buckets: Sequence[int]) -> None:
        extents = self.extents.read_or_empty(
            "symbol STRING, first_date DATE, last_date DATE, reach_days INT", buckets
        )
        start = "date_sub(least(_first, last_date), coalesce(reach_days, 0))"
        read_ranges = (
            _earliest_dates_by_symbol(changed_keys)
            .join(extents, "symbol", "left")
            .selectExpr(
                "symbol",
                "first_date",
                f"{start} AS _from",
                f"if({start} > first_date, reach_days, 0) AS _unread",
            )
        )
        with self.bars_from(read_ranges) as bars:
            self._restate_around(changed_keys, bars)

    def _restate_around(self, changed_keys: DataFrame, bars: DataFrame) -> None:
        # A bar affects the previous row's label and the features of every row whose lookback window includes it.
        window = (
            f"{SYMBOL_WINDOW} ROWS BETWEEN {BASIC_LOOKBACK} PRECEDING AND 1 FOLLOWING"
        )
        flags = changed_keys.repartition("symbol").selectExpr("*", "true AS _arrived")
        flagged = with_isolated_session(
            self.relevant(bars).join(flags, list(BAR_KEY), "left"),
            COPARTITIONED_JOIN_SETTINGS,
        )
        with_affected_flag = add_columns(
            flagged, {"_affected": f"max(_arrived) OVER ({window})"}
        )
        features = basic_features(with_affected_flag, unknown=None).filter("_affected")

        lookback_days = f"datediff(trade_date, min(trade_date) OVER ({SYMBOL_WINDOW} ROWS {BASIC_LOOKBACK + 1} PRECEDING))"
        extent_aggs = {
            "first_date": "min(least(trade_date, first_date))",
            "last_date": "max(trade_date)",
            "reach_days": "max(greatest(_reach, _unread))",
        }
        merges = [
            lambda: self.merge_features(
                features.select(*BAR_KEY, "daily_return", "label", *BASIC_FEATURES)
            ),
            lambda: self.extents.merge(
                aggregate_by(
                    add_columns(bars, {"_reach": lookback_days}),
                    ["symbol"],
                    extent_aggs,
                )
            ),
        ]
        run_concurrently(self.spark, merges)


class FeatureStream(_BasicFeatureStream):
    """Maintains the basic features in ``output/features``. A row's label is null until the next bar arrives."""

    def __init__(self, spark: SparkSession, output: str, buckets: int = BUCKETS):
        super().__init__(spark, output, buckets)
        self.table = self.table_at("features", BAR_KEY)

    def merge_features(self, features: DataFrame) -> None:
        self.table.merge(features, present=all_finite(BASIC_FEATURES))


class SignalStream(_BasicFeatureStream):
    """Maintains ``output/signals`` by applying saved logistic ``models`` to bars after their training periods."""

    def __init__(
        self, spark: SparkSession, output: str, models: str, buckets: int = BUCKETS
    ):
        super().__init__(spark, output, buckets)
        self.table = self.table_at("signals", BAR_KEY)
        self.models = load_table(spark, models)

    def relevant(self, bars: DataFrame) -> DataFrame:
        last_dependent_date = f"lead(trade_date, {BASIC_LOOKBACK}, {literal(datetime.date.max)}) OVER ({SYMBOL_WINDOW})"
        joined = bars.join(self.models.select("symbol", "last_train_date"), "symbol")
        return add_columns(joined, {"_read_until": last_dependent_date}).filter(
            "_read_until > last_train_date"
        )[bars.columns]

    def merge_features(self, features: DataFrame) -> None:
        scored = LogisticRegression.chances(
            self.models, features, BASIC_FEATURES, carry=["last_train_date"]
        )
        signals = scored.filter("trade_date > last_train_date").select(
            *BAR_KEY, "probability", "prediction"
        )
        self.table.merge(signals, present="probability IS NOT NULL")


class IndicatorBoard(_BarStream):
    """Maintains one row per symbol in ``output/board``: its latest bar and indicators over its full history.

    Each row also stores the indicators' smoothing state, so a new day is computed from the previous day alone.
    A symbol's history is re-read only for a late or corrected bar, or when a batch is replayed after a restart.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int = BUCKETS):
        super().__init__(spark, output, buckets)
        self.table = self.table_at("board", ["symbol"])

    def restate(self, changed_keys: DataFrame, buckets: Sequence[int]) -> None:
        board = self.table.read_or_empty(BOARD_STATE_SCHEMA, buckets)
        can_resume = f"_first > trade_date AND bar_count >= {WARM_FROM_ROW}"
        read_ranges = (
            _earliest_dates_by_symbol(changed_keys)
            .join(board, "symbol", "left")
            .selectExpr(
                "symbol",
                f"CASE WHEN trade_date IS NULL THEN _first WHEN {can_resume} THEN trade_date END AS _from",
                f"CASE WHEN {can_resume} THEN _smoothed END AS _smoothed",
                f"CASE WHEN {can_resume} THEN struct(trade_date, bar_count, obv, _vpt_sum) END AS _carried",
            )
        )
        with self.bars_from(read_ranges) as bars:
            self._advance(bars)

    def _advance(self, bars: DataFrame) -> None:
        # When resuming, the first bar is the last one included in the saved totals, so it seeds the running sums.
        is_seed_row = "trade_date = _carried.trade_date"
        df = (
            add_columns(bars, {"volume": f"if({is_seed_row}, _carried.obv, volume)"})
            .transform(merge_formulas(pct_change(), indicators.on_balance_volume()))
            .transform(number_days)
        )
        totals = {
            "bar_count": "day_number + coalesce(_carried.bar_count - 1, 0L)",
            "_vpt_sum": running_sum(
                f"if({is_seed_row}, _carried._vpt_sum, volume * daily_return)"
            ),
            "_smoothed": "if(day_number = 1, _smoothed, NULL)",
        }
        df = add_columns(df, totals).select(
            *BAR_KEY, *HIGH_LOW_CLOSE, "daily_return", "obv", "days_left", *totals
        )
        # Compute the recursive indicators last, because a subsequent window would have to re-sort all rows.
        latest = smoothed_indicators(df, state="_smoothed").filter("days_left = 0")
        latest = add_columns(
            latest, {"vpt": "if(daily_return IS NULL, NULL, _vpt_sum)"}
        )
        self.table.merge(latest.select(*BOARD_COLUMNS, "_smoothed", "_vpt_sum"))

    def read(self) -> DataFrame:
        return self.table.read().select(*BOARD_COLUMNS)
