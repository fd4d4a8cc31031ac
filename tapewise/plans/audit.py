"""Audit training tables for look-ahead bias by rebuilding them from the data available as of a past date.

A feature that uses only past data is identical in the full and point-in-time builds. The only expected differences are
each symbol's last label, which depends on the next bar, and values restated by late-arriving or corrected bars.

The bars for both builds are bucketed identically by symbol. Each task builds and compares both versions for its
symbols, so the wide tables are neither written nor shuffled.
"""

import datetime
import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    literal,
    create_empty_df,
    quoted,
    aggregate_by,
)
from tapewise.models.cross_fitting import LookAheadError
from tapewise.operators.cleaning import (
    BAR_KEY,
    clean_bars,
    clean_closes,
    feature_columns,
)
from tapewise.operators.ordering import union_by_name
from tapewise.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    TEST_SHARE,
    collect_distinct_dates,
)
from tapewise.plans import features
from tapewise.session import COPARTITIONED_JOIN_SETTINGS, run_concurrently
from tapewise.sources.tables import (
    COMPRESSION,
    publish,
    save_table,
    stage,
    stage_by_symbol,
)
from tapewise.universe import DEFAULT_UNIVERSE, Universe

# Builds a training table with a split column from cleaned bars and cleaned closing prices of external series.
DatasetBuilder = Callable[[DataFrame, DataFrame], DataFrame]

COUNTS = {
    "shared_rows": "count_if(side = 'both')",
    "full_only_rows": "count_if(side = 'full')",
    "known_only_rows": "count_if(side = 'known')",
    "changed_feature_rows": "count_if(exists(changed_columns, name -> name != 'label'))",
    "changed_label_rows": "count_if(array_contains(changed_columns, 'label'))",
}
SUMMARY_FIELDS = f"dataset STRING, symbol STRING, cutoff_date DATE, {', '.join(f'{name} BIGINT' for name in COUNTS)}"


def standard_builders(
    universe: Universe = DEFAULT_UNIVERSE,
) -> dict[str, DatasetBuilder]:
    """Return builders for the basic, technical and enhanced feature sets."""

    def build_enhanced(bars: DataFrame, closes: DataFrame) -> DataFrame:
        return features.enhanced_dataset(features.basic_dataset(bars), closes, universe)

    return {
        "basic": lambda bars, _: features.basic_dataset(bars),
        "technical": lambda bars, _: features.technical_dataset(bars, universe),
        "enhanced": build_enhanced,
    }


def check_split_order(dataset: DataFrame, name: str) -> None:
    """Raise ``LookAheadError`` unless all train dates of each symbol precede its test dates."""
    boundary_exprs = {
        "last_train": f"max(trade_date) FILTER (WHERE {IS_TRAIN})",
        "first_test": f"min(trade_date) FILTER (WHERE {IS_TEST})",
    }
    if (
        overlap := aggregate_by(dataset, ["symbol"], boundary_exprs)
        .filter("last_train >= first_test")
        .first()
    ):
        raise LookAheadError(
            f"{overlap.symbol} trains until {overlap.last_train} in {name}, but tests from {overlap.first_test}."
        )


def compare_builds(
    full_df: DataFrame,
    as_of_df: DataFrame,
    tolerance: float = 1e-6,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Diff the full and point-in-time builds by symbol and date.

    ``side`` says which build has the row: ``full``, ``known`` (point-in-time) or ``both``. For rows in both,
    ``changed_columns`` lists the numeric columns that differ. The tolerance is relative to the full build's value, or
    absolute for magnitudes below 1. Comparison is null-safe. Columns in ``keep`` are passed through from both builds
    as ``full_{name}`` and ``known_{name}``.
    """
    columns = feature_columns(full_df, exclude=())

    def changed_column_expr(name: str) -> str:
        full_col = f"_full.{quoted(name)}"
        as_of_col = f"_known.{quoted(name)}"
        is_close = f"abs({full_col} - {as_of_col}) <= {literal(tolerance)} * greatest(abs({full_col}), 1)"
        return f"if({full_col} <=> {as_of_col} OR {is_close}, NULL, {literal(name)})"

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        passthrough_exprs = (
            f"{quoted(name)} AS {quoted(f'{side}_{name}')}" for name in keep
        )
        return df.selectExpr(
            *BAR_KEY,
            f"struct({format_column_list(columns)}) AS _{side}",
            *passthrough_exprs,
        )

    joined_df = pack_columns(full_df, "full").join(
        pack_columns(as_of_df, "known"), list(BAR_KEY), "full"
    )
    side_expr = "CASE WHEN _known IS NULL THEN 'full' WHEN _full IS NULL THEN 'known' ELSE 'both' END"
    changed_expr = f"if(side = 'both', array_compact(array({', '.join(map(changed_column_expr, columns))})), array())"
    return joined_df.selectExpr(
        "*", f"{side_expr} AS side", f"{changed_expr} AS changed_columns"
    ).drop("_full", "_known")


def audit_lookahead(
    bar_log: DataFrame,
    close_log: DataFrame,
    output: str,
    cutoff: datetime.date | None = None,
    builders: Mapping[str, DatasetBuilder] | None = None,
) -> DataFrame:
    """Count the rows up to ``cutoff`` that later data added, removed or changed, per dataset and symbol.

    The cutoff defaults to the last date in the first 80% of trading days; with only one day, the result is empty.
    Writes the differing rows and their changed column names to ``output/differences``. Raises ``LookAheadError`` if
    a symbol's train dates do not all precede its test dates in any dataset.
    """
    spark, builders = bar_log.sparkSession, builders or standard_builders()
    bars = stage_by_symbol(clean_bars(bar_log).drop("row_id"), "all-bars")
    if cutoff is None:
        dates = collect_distinct_dates(bars)
        cutoff = max(dates[: math.floor(len(dates) * (1 - TEST_SHARE))], default=None)
    if cutoff is None:
        return create_empty_df(spark, SUMMARY_FIELDS)
    traded_by_cutoff = f"trade_date <= {literal(cutoff)}"
    loaded_by_cutoff = f"date(loaded_at) <= {literal(cutoff)}"
    as_of_bars = stage_by_symbol(
        clean_bars(bar_log.filter(f"{traded_by_cutoff} AND {loaded_by_cutoff}")).drop(
            "row_id"
        ),
        "known-bars",
    )
    inputs = [
        (bars, clean_closes(close_log)),
        (as_of_bars, clean_closes(close_log.filter(traded_by_cutoff))),
    ]

    def audit_dataset(name: str) -> DataFrame:
        full_df, as_of_df = run_concurrently(
            spark, [partial(builders[name], *tables) for tables in inputs]
        )
        staged_df = stage(
            compare_builds(full_df, as_of_df, keep=["split"]),
            "compared",
            COMPRESSION,
            settings=COPARTITIONED_JOIN_SETTINGS,
        )
        for side in ("full", "known"):
            check_split_order(
                staged_df.withColumnRenamed(f"{side}_split", "split"), name
            )
        metadata_exprs = {"dataset": literal(name), "cutoff_date": literal(cutoff)}
        return add_columns(
            staged_df.filter(traded_by_cutoff).drop("full_split", "known_split"),
            metadata_exprs,
        )

    comparison_df = union_by_name(
        *run_concurrently(spark, [partial(audit_dataset, name) for name in builders])
    )
    counts = aggregate_by(comparison_df, ["dataset", "symbol", "cutoff_date"], COUNTS)
    jobs = [
        partial(publish, counts, f"{output}/reports/lookahead", "csv"),
        partial(
            save_table,
            comparison_df.filter("side != 'both' OR size(changed_columns) > 0"),
            f"{output}/differences",
        ),
    ]
    return run_concurrently(spark, jobs)[0]
