"""Schema checks, type coercion, removal of incomplete rows and de-duplication."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tapewise.functions.numbers import all_finite, finite_or_null
from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    literal,
    quoted,
    aggregate_by,
)

BAR_KEY = ("symbol", "trade_date")
BAR_NUMERIC_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
BAR_COLUMNS = (*BAR_KEY, *BAR_NUMERIC_COLUMNS)
QUOTE_ORDER = ("loaded_at", "row_id")


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project to ``columns``, or fail naming all that are absent. No job is started."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}.")
    return df.selectExpr(*map(quoted, columns))


def coerce_types(
    df: DataFrame, dates: Sequence[str] = (), numbers: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to dates and doubles. What cannot be read as such becomes null."""
    wanted = {**dict.fromkeys(dates, "date"), **dict.fromkeys(numbers, "double")}
    types = dict(df.dtypes)
    casts = {
        name: f"try_cast({quoted(name)} AS {kind})"
        for name, kind in wanted.items()
        if types[name] != kind
    }
    return add_columns(df, casts) if casts else df


def _floating_columns(df: DataFrame) -> list[str]:
    return [name for name, kind in df.dtypes if kind in ("double", "float")]


def nullify_non_finite(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace NaN and infinities by null, in the given or all floating-point columns."""
    columns = _floating_columns(df) if columns is None else columns
    return add_columns(df, {name: finite_or_null(quoted(name)) for name in columns})


def is_complete(df: DataFrame) -> str:
    """The condition that a row has no null or NaN, for marking the rows that ``drop_incomplete`` would keep."""
    floating = _floating_columns(df)
    values = (
        f"nanvl({quoted(name)}, NULL)" if name in floating else quoted(name)
        for name in df.columns
    )
    return " AND ".join(f"{value} IS NOT NULL" for value in values)


def drop_incomplete(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    excused: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop rows with a null or NaN in the given or in any column. This is how the warm-up of rolling features goes.

    ``excused`` maps a column to the condition under which it may be null, such as a fund's own peer column.
    """
    excused = excused or {}
    complete = df.dropna(
        subset=[quoted(name) for name in columns or df.columns if name not in excused]
    )
    tests = [
        f"({quoted(name)} IS NOT NULL OR {condition})"
        for name, condition in excused.items()
    ]
    return complete.filter(" AND ".join(tests)) if tests else complete


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], break_ties: bool = False
) -> DataFrame:
    """One row per key: the last by ``order``. Null keys match each other.

    This is an aggregate and not a window, so each task reduces its copies of a key before the shuffle and a key
    with a third of all rows costs no more than any other. Rows that tie on ``order`` are taken to be copies.
    If they can differ, set ``break_ties`` to choose among them by value.
    """
    values = [name for name in df.columns if name not in keys]
    ranking = [*order, *(name for name in values if break_ties and name not in order)]
    if len(ranking) == 1:
        latest = {
            name: f"max_by({quoted(name)}, {format_column_list(ranking)})"
            for name in values
        }
        return aggregate_by(df, keys, latest).selectExpr(*map(quoted, df.columns))
    winners = aggregate_by(
        df,
        keys,
        {
            "_winner": f"max_by(struct({format_column_list(values)}), struct({format_column_list(ranking)}))"
        },
    )
    return winners.selectExpr(
        *(
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in df.columns
        )
    )


def filter_valid_bars(
    log: DataFrame, order: str = "row_id", numbers: Sequence[str] = BAR_NUMERIC_COLUMNS
) -> DataFrame:
    """The rows of a load log that have a symbol, a date and finite numbers. Also works on a stream."""
    typed = coerce_types(
        require_columns(log, [*BAR_KEY, *numbers, order]), ["trade_date"], numbers
    )
    return typed.filter(
        f"symbol IS NOT NULL AND trade_date IS NOT NULL AND {all_finite(numbers)}"
    )


def _get_latest_valid_bars(
    log: DataFrame, numbers: Sequence[str], order: str
) -> DataFrame:
    return deduplicate_latest(filter_valid_bars(log, order, numbers), BAR_KEY, [order])


def clean_quotes(log: DataFrame) -> DataFrame:
    """Every valid delivery of a load log as a quote of its own, in ``TAPE_ORDER``. Rows that repeat an id count once.

    This is what a live screen showed, corrections included. No calendar bounds a symbol's quotes.
    """
    quotes = require_columns(
        log, ["symbol", *QUOTE_ORDER, "trade_date", *BAR_NUMERIC_COLUMNS]
    ).dropna()
    return quotes.filter(all_finite(BAR_NUMERIC_COLUMNS)).distinct()


def clean_bars(log: DataFrame, order: str = "row_id") -> DataFrame:
    """Reduce a load log to one bar per symbol and day.

    Invalid rows go first, so a broken copy never replaces a good bar. Of the rest the highest ``order`` wins.
    """
    return _get_latest_valid_bars(log, BAR_NUMERIC_COLUMNS, order)


def clean_closes(log: DataFrame, order: str = "quote_id") -> DataFrame:
    """``clean_bars`` for series that only have a close."""
    return _get_latest_valid_bars(log, ["close_price"], order).drop(order)


def feature_columns(
    df: DataFrame, prefix: str = "", exclude: Sequence[str] = ("label",)
) -> list[str]:
    """The names of the numeric columns that start with ``prefix``, in table order."""
    numeric = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric if name.startswith(prefix) and name not in exclude]


def select_features(
    df: DataFrame,
    names: Sequence[str] | None = None,
    prefix: str = "",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project to ``keep`` and the features: those in ``names``, or else all numeric ones with ``prefix``."""
    features = (
        feature_columns(df, prefix, exclude=("label", *keep))
        if names is None
        else names
    )
    return require_columns(df, [*keep, *features])


def filter_universe(
    df: DataFrame,
    symbols: Sequence[str] | None = None,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
    date_column: str = "trade_date",
) -> DataFrame:
    """Keep some symbols from ``start`` up to but not including ``end``. All three tests reach the scan."""
    tests = []
    if symbols is not None:
        tests.append(
            f"symbol IN ({', '.join(map(literal, symbols))})" if symbols else "false"
        )
    if start is not None:
        tests.append(f"{quoted(date_column)} >= {literal(start)}")
    if end is not None:
        tests.append(f"{quoted(date_column)} < {literal(end)}")
    return df.filter(" AND ".join(tests)) if tests else df
