"""Streaming alerts on incoming bars, using keyed state with each symbol's recent closes and a staleness timeout."""

import datetime
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapewise.functions.sql import add_columns, literal, create_empty_df, aggregate_by
from tapewise.operators.alerts import (
    ALERT_FIELDS,
    ALERT_KEY,
    PHASE_ROWS,
    STALE_AFTER_DAYS,
    detect_alerts,
    regime_history,
)
from tapewise.operators.cleaning import BAR_KEY, filter_valid_bars
from tapewise.operators.ordering import union_by_name
from tapewise.streaming.bucketed_table import (
    BUCKETS,
    BY_MONTH_AND_SYMBOL,
    BucketedTable,
)
from tapewise.streaming.job import StreamJob, cached

CLOSE = {"day": "int32", "close_price": "float64", "row_id": "int64"}
STATE_SCHEMA = (
    "days ARRAY<INT>, closes ARRAY<DOUBLE>, row_ids ARRAY<BIGINT>, is_whole BOOLEAN"
)
RECENT_CLOSES_SCHEMA = (
    "symbol STRING, day INT, close_price DOUBLE, row_id BIGINT, "
    "arrived BOOLEAN, restated BOOLEAN, is_whole BOOLEAN, overdue BOOLEAN"
)

# Number of recent bars per symbol that can be corrected from state alone.
REVISABLE_ROWS = 60

# Event time encodes each day as one second. Watermarks cannot be negative, so shift the minimum day to zero.
EVENT_TIME_OFFSET = 2**31
UNBOUNDED_DELAY = "50000 days"


def _deduplicate_closes(closes: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    """Keep the row with the highest ``row_id`` per key, breaking ties by first occurrence."""
    return closes.sort_values("row_id", ascending=False, kind="stable").drop_duplicates(
        key
    )


def _update_symbol_state(
    stale_after_days: int,
    max_state_rows: int,
    key: tuple,
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Upsert new bars into a symbol's recent closes, set its timeout, and emit the closes if alerts may change.

    ``restated`` flags rows starting one bar before the first ``arrived`` row. ``is_whole`` means the closes cover the
    symbol's full history, and ``overdue`` means the watermark has passed its staleness deadline.
    """
    *columns, has_full_history = state.getOption or ([], [], [], True)
    closes = pd.DataFrame(
        {name: pd.array(values, CLOSE[name]) for name, values in zip(CLOSE, columns)}
    )
    closes["arrived"] = False
    for pdf in () if state.hasTimedOut else batches:
        closes = _deduplicate_closes(
            pd.concat([closes, pdf[list(CLOSE)].assign(arrived=True)]), ["day"]
        )
    closes = closes.sort_values("day")
    state.update(
        (
            *(closes[name].iloc[-max_state_rows:].tolist() for name in CLOSE),
            has_full_history and len(closes) <= max_state_rows,
        )
    )
    deadline_ms = 1000 * (
        int(closes["day"].iloc[-1]) + stale_after_days + EVENT_TIME_OFFSET
    )
    is_stale = deadline_ms < state.getCurrentWatermarkMs()
    if not is_stale:
        state.setTimeoutTimestamp(deadline_ms)
    if is_stale or closes["arrived"].any():
        restated = closes["arrived"].cummax().shift(-1, fill_value=True)
        yield closes.assign(
            symbol=key[0],
            restated=restated,
            is_whole=has_full_history,
            overdue=is_stale,
        )


class RegimeAlertStream(StreamJob):
    """Keeps ``output/alerts`` in sync with ``regime_alerts`` over all bars received, regardless of arrival order.

    The watermark tracks the latest trading day across all symbols, and a timeout raises a staleness alert when it passes
    a symbol's deadline. New bars and recent corrections are evaluated from state, which is bounded in size. A
    symbol's closes are reloaded from ``output/closes`` only for an older correction, or to find a regime that ended
    before the earliest close in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        stale_after_days: int = STALE_AFTER_DAYS,
        buckets: int = BUCKETS,
    ):
        if stale_after_days < 0:
            raise ValueError(
                f"The allowed silence cannot be negative, but is {stale_after_days}."
            )
        super().__init__(spark, output)
        self.silence_days = stale_after_days
        table_options = {"buckets": buckets, "sort_by": BY_MONTH_AND_SYMBOL}
        self.closes = BucketedTable(
            spark, f"{output}/closes", BAR_KEY, ["row_id"], **table_options
        )
        self.table = BucketedTable(
            spark, f"{output}/alerts", ALERT_KEY, **table_options
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_bars = filter_valid_bars(stream).selectExpr(
            "symbol", "unix_date(trade_date) AS day", "close_price", "row_id"
        )
        # The stateful operator has no partial aggregation, so deduplicate before the shuffle to reduce rows for hot keys.
        deduplicated = valid_bars.mapInPandas(
            lambda batches: (
                _deduplicate_closes(pdf, ["symbol", "day"]) for pdf in batches
            ),
            valid_bars.schema,
        )
        with_event_time = add_columns(
            deduplicated, {"clock": f"timestamp_seconds(day + {EVENT_TIME_OFFSET})"}
        )
        # Spark drops a row once the watermark passes its window. An effectively unbounded window keeps all late bars.
        windowed = with_event_time.withWatermark("clock", "0 seconds").select(
            "symbol", *CLOSE, window("clock", UNBOUNDED_DELAY)
        )
        update_state = partial(
            _update_symbol_state, self.silence_days, PHASE_ROWS + 1 + REVISABLE_ROWS
        )
        return windowed.groupBy("symbol", "window").applyInPandasWithState(
            update_state,
            RECENT_CLOSES_SCHEMA,
            STATE_SCHEMA,
            self.output_mode,
            GroupStateTimeout.EventTimeTimeout,
        )

    def apply(self, batch: DataFrame) -> None:
        with_trade_date = add_columns(batch, {"trade_date": "date_from_unix_date(day)"})
        insufficient_history = f"day_number <= {PHASE_ROWS} OR vol_regime IS NOT NULL AND earlier_regime IS NULL"
        aggregations = {
            "overdue": "max(overdue)",
            "rereads": f"max(NOT is_whole AND ({insufficient_history}))",
            "_from": f"if(rereads, {literal(datetime.date.min)}, min(trade_date))",
        }
        with (
            cached(with_trade_date.transform(regime_history())) as recent_history,
            cached(
                aggregate_by(recent_history.where("restated"), ["symbol"], aggregations)
            ) as symbols,
        ):
            self.closes.merge(
                recent_history.where("arrived").select(
                    *BAR_KEY, "close_price", "row_id"
                )
            )
            symbols_to_reload = symbols.where("rereads")
            stored_history = (
                self.closes.read_from(symbols_to_reload)
                .join(symbols_to_reload, "symbol")
                .transform(regime_history())
            )
            history = union_by_name(
                recent_history.where("restated").join(
                    symbols_to_reload, "symbol", "left_anti"
                ),
                stored_history,
            )
            self._replace(detect_alerts(history, "overdue", self.silence_days), symbols)

    def _replace(self, alerts: DataFrame, symbols: DataFrame) -> None:
        """Replace each symbol's alerts from its ``_from`` date onward, writing only the changed rows."""
        existing_alerts = (
            self.table.read_from(symbols)
            if self.table.exists()
            else create_empty_df(self.spark, ALERT_FIELDS)
        )
        old, new = (
            df.selectExpr(*ALERT_KEY, f"struct(old_value, new_value) AS {alias}")
            for alias, df in (("standing", existing_alerts), ("raised", alerts))
        )
        changes = new.join(old, list(ALERT_KEY), "full").where(
            "NOT raised <=> standing"
        )
        self.table.merge(
            changes.selectExpr(
                *ALERT_KEY, "raised.*", "raised IS NOT NULL AS _present"
            ),
            "_present",
        )
