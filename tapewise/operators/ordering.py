"""Skew-aware ranks, running totals and other operators that depend on row order.

A window function processes an entire group in a single task. That is fine for a symbol's daily history, but not
for all articles in a corpus or all scores of a model. Such skewed (hot) groups are range-partitioned here so that
their ranges can be processed in parallel.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tapewise.functions.series import DAY_NUMBER, aggregate_over_symbol
from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    literal,
    partition_by,
    quoted,
    aggregate_by,
)
from tapewise.session import task_count
from tapewise.sources.tables import COMPRESSION, stage

# Skewed groups are split into about RANGES_PER_TASK ranges per task. Groups up to MIN_HOT_ROWS are not worth splitting.
RANGES_PER_TASK = 4
MAX_RANGES = 2**14
MIN_HOT_ROWS = 1000

# Number of keys sampled per range boundary. Oversampling keeps the ranges nearly equal in size.
SAMPLES_PER_RANGE = 16

# Broadcasting a few values for this many groups takes tens of megabytes.
MAX_BROADCAST_GROUPS = 500_000


def _group_key(by: Sequence[str]) -> str:
    return f"struct({format_column_list(by) or '0'})"


def _range_count(df: DataFrame) -> int:
    return min(RANGES_PER_TASK * task_count(df.sparkSession), MAX_RANGES)


def _find_skewed_groups(
    rows: DataFrame, by: Sequence[str], ranges: int
) -> dict[int, int]:
    """Return the row count of each skewed group, keyed by group hash.

    A group is skewed if it exceeds both ``MIN_HOT_ROWS`` and ``1 / ranges`` of all rows, so fewer than ``ranges``
    groups are returned.
    """
    group_sizes = (
        rows.selectExpr(f"xxhash64({_group_key(by)}) AS hash").rollup("hash").count()
    )
    largest_groups = dict(
        group_sizes.filter(f"count > {MIN_HOT_ROWS}")
        .orderBy(desc("count"))
        .limit(ranges + 1)
        .collect()
    )
    total_rows = largest_groups.pop(None, 0)
    return {
        group_hash: size
        for group_hash, size in largest_groups.items()
        if size * ranges > total_rows
    }


def _assign_ranges(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    hot: dict[int, int],
    ranges: int,
) -> DataFrame:
    """Flag rows in ``hot`` groups with ``_cut`` and assign a ``_range`` ID that is non-decreasing in ``order``.

    Boundaries are sampled from the keys with low hashes. Unlike the sampling in ``repartitionByRange``, this is
    deterministic, so all branches of a query plan and any retried tasks use the same boundaries.
    """
    group_hash = f"xxhash64({_group_key(by)})"
    sort_key = f"struct({group_hash} AS _hash, {format_column_list(order)})"
    is_hot = f"{group_hash} IN ({', '.join(f'{h}L' for h in hot)})"
    sample_fraction = ranges * SAMPLES_PER_RANGE / sum(hot.values())
    is_sampled = f"shiftrightunsigned(xxhash64({sort_key}), 1) < {literal(sample_fraction * 2**63)}"
    boundaries_expr = f"filter(sort_array(collect_list({sort_key})), (key, i) -> pmod(i + 1, {SAMPLES_PER_RANGE}) = 0)"
    boundaries = (
        df.filter(f"{is_hot} AND {is_sampled}").selectExpr(boundaries_expr).scalar()
    )
    strides = literal(
        [2**exponent for exponent in reversed(range(ranges.bit_length()))]
    )
    binary_search = f"aggregate({strides}, 0, (_low, _by) -> if(get(_boundaries, _low + _by - 1) <= {sort_key}, _low + _by, _low))"
    return df.withColumn("_boundaries", boundaries).selectExpr(
        *map(quoted, df.columns),
        f"if({is_hot}, {binary_search}, 0) AS _range",
        f"{is_hot} AS _cut",
    )


def _window_totals(
    partition_cols: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> dict[str, str]:
    window = f"{partition_by(partition_cols)} ORDER BY {format_column_list(order)}"
    total_exprs = {}
    for name in weights:
        total_exprs[f"{name}_through"] = (
            f"sum({name}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        )
        total_exprs[f"{name}_total"] = (
            f"sum({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )
        total_exprs[f"{name}_previous"] = f"lag({name}) OVER ({window})"
    return total_exprs


def _compute_range_offsets(
    ranged_df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Compute the sum of preceding ranges, the group total and the previous range's last value for each range.

    Only skewed groups are included, so the result has at most one row per boundary plus one per skewed group.
    """
    sum_exprs = {name: f"sum({name})" for name in weights}
    last_value_exprs = {
        f"{name}_last": f"max_by({name}, struct({format_column_list(order)}))"
        for name in weights
    }
    range_totals = aggregate_by(
        ranged_df.filter("_cut"), [*by, "_range"], sum_exprs | last_value_exprs
    ).coalesce(1)
    window = f"{partition_by(by)} ORDER BY _range"
    offset_exprs = []
    for name in weights:
        offset_exprs += [
            f"sum({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _{name}_before",
            f"sum({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _{name}_all",
            f"lag({name}_last) OVER ({window}) AS _{name}_last",
        ]
    return range_totals.selectExpr(
        f"{_group_key(by)} AS _group", "_range AS _group_range", *offset_exprs
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, str],
    bounded: bool = False,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute exact running sums per group in ascending ``order``, which should be unique within a group.

    ``weights`` maps names to the non-null expressions to sum. Each weight ``w`` adds the columns ``w``,
    ``w_through`` (the running sum including the current row), ``w_total`` (the group total) and ``w_previous``
    (the previous row's value, null for the first row).

    Skew detection eagerly runs one job to count group sizes. Pass ``sized_by`` to count a DataFrame that has the
    same groups and is cheaper to scan than ``df``. Splitting skewed groups scans the rows three times, so ``df`` is
    materialized first when ``sized_by`` is given. Set ``bounded`` to skip skew handling if every group fits in a
    single task, for example with one row per trading day.
    """
    weight_cols = list(weights)
    num_ranges = _range_count(df)
    weighted_df = add_columns(df, weights)
    skewed_groups = (
        {}
        if bounded
        else _find_skewed_groups(df if sized_by is None else sized_by, by, num_ranges)
    )
    if not skewed_groups:
        return add_columns(weighted_df, _window_totals(by, order, weight_cols))
    ranged_df = _assign_ranges(
        weighted_df if sized_by is None else stage(weighted_df, "ranked-rows"),
        by,
        order,
        skewed_groups,
        num_ranges,
    )
    partial_totals = add_columns(
        ranged_df, _window_totals([*by, "_range"], order, weight_cols)
    )
    offsets = broadcast(_compute_range_offsets(ranged_df, by, order, weight_cols))
    joined_df = partial_totals.join(
        offsets, expr(f"{_group_key(by)} = _group AND _range = _group_range"), "left"
    )
    total_exprs = []
    for name in weight_cols:
        total_exprs += [
            f"{name}_through + coalesce(_{name}_before, 0) AS {name}_through",
            f"coalesce(_{name}_all, {name}_total) AS {name}_total",
            f"coalesce({name}_previous, _{name}_last) AS {name}_previous",
        ]
    return joined_df.selectExpr(*map(quoted, weighted_df.columns), *total_exprs)


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[str], bounded: bool = False
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``."""
    totals = running_totals(df, by, order, {"_rows": "1L"}, bounded)
    return totals.selectExpr(
        *map(quoted, df.columns),
        "_rows_through AS position",
        "_rows_total AS group_size",
    )


def fill_forward(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    column: str,
    bounded: bool = False,
) -> DataFrame:
    """Forward-fill nulls in ``column`` within each group, in ascending ``order``.

    Skewed groups are split as in ``running_totals``. Each range is filled independently, then its leading nulls
    are filled with the last non-null value from the preceding ranges.
    """
    value_col = quoted(column)
    num_ranges = _range_count(df)

    def build_fill_expr(partition_cols: Sequence[str]) -> str:
        window = f"{partition_by(partition_cols)} ORDER BY {format_column_list(order)} ROWS UNBOUNDED PRECEDING"
        return f"last({value_col}) IGNORE NULLS OVER ({window})"

    skewed_groups = {} if bounded else _find_skewed_groups(df, by, num_ranges)
    if not skewed_groups:
        return add_columns(df, {column: build_fill_expr(by)})
    ranged_df = _assign_ranges(
        stage(df, "filled-rows", COMPRESSION), by, order, skewed_groups, num_ranges
    )
    last_value_expr = f"max_by({value_col}, struct({format_column_list(order)})) FILTER (WHERE {value_col} IS NOT NULL)"
    last_values = aggregate_by(
        ranged_df.filter("_cut"), [*by, "_range"], {"_last": last_value_expr}
    ).coalesce(1)
    previous_value_expr = f"lag(_last) IGNORE NULLS OVER ({partition_by(by)} ORDER BY _range) AS _inherited"
    previous_values = broadcast(
        last_values.selectExpr(
            f"{_group_key(by)} AS _group", "_range AS _group_range", previous_value_expr
        )
    )
    filled_ranges = add_columns(ranged_df, {column: build_fill_expr([*by, "_range"])})
    joined_df = filled_ranges.join(
        previous_values,
        expr(f"{_group_key(by)} = _group AND _range = _group_range"),
        "left",
    )
    return add_columns(
        joined_df, {column: f"coalesce({value_col}, _inherited)"}
    ).selectExpr(*map(quoted, df.columns))


def join_group_values(
    rows: DataFrame, group_values: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``group_values``, which has one row per group, to every row in that group. The join is null-safe.

    No broadcast hint is applied: adaptive query execution (AQE) broadcasts if the runtime size allows, and
    otherwise splits skewed partitions. Its skew join optimization requires a dedicated shuffle on both sides,
    which using a struct as the join key ensures.
    """
    value_cols = [quoted(name) for name in group_values.columns if name not in by]
    if not by:
        scalar_subquery = group_values.selectExpr(
            f"struct({', '.join(value_cols)})"
        ).scalar()
        return rows.withColumn("_values", scalar_subquery).selectExpr(
            *map(quoted, rows.columns), "_values.*"
        )
    keyed_values = group_values.selectExpr(f"{_group_key(by)} AS _group", *value_cols)
    return rows.join(keyed_values, expr(f"{_group_key(by)} = _group"), how).drop(
        "_group"
    )


def broadcast_if_small(df: DataFrame, num_groups: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if ``num_groups`` is small enough, to avoid shuffling the other side."""
    return broadcast(df) if num_groups <= MAX_BROADCAST_GROUPS else df


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches. Only the former need a join.

    A Bloom filter of bounded size is built from all columns of ``keys`` and broadcast, so ``rows`` is not shuffled.
    The false positive rate grows beyond a few million keys, but there are no false negatives.
    """
    word_index = (
        f"pmod(xxhash64({format_column_list(keys.columns)}), {MAX_BROADCAST_GROUPS})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(pmod(xxhash64({salt}, {format_column_list(keys.columns)}), 64)))"
        for salt in range(3)
    )
    bloom_filter = aggregate_by(
        keys.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits"),
        ["_word"],
        {"_bits": "bit_or(_bits)"},
    )
    joined_df = rows.join(
        broadcast(stage(bloom_filter, "key-filter")),
        expr(f"{word_index} = _word"),
        "left",
    )
    might_match = f"(({bitmask}) & ~nvl(_bits, 0L)) = 0"
    return tuple(
        joined_df.filter(condition).drop("_word", "_bits")
        for condition in (might_match, f"NOT {might_match}")
    )


def number_days(bars: DataFrame) -> DataFrame:
    """Add a 1-based ``day_number`` and the number of remaining bars, ``days_left``, within each symbol."""
    numbered_bars = add_columns(
        bars, {"day_number": DAY_NUMBER, "days_left": aggregate_over_symbol("count(1)")}
    )
    return add_columns(numbered_bars, {"days_left": "int(days_left - day_number)"})


def sort_bars(
    bars: DataFrame, head: int | None = None, tail: int | None = None
) -> DataFrame:
    """Sort bars by symbol and date, optionally keeping only each symbol's first ``head`` and last ``tail`` rows."""
    if head is not None or tail is not None:
        is_head_or_tail = f"day_number <= {head or 0} OR days_left < {tail or 0}"
        bars = (
            number_days(bars)
            .filter(is_head_or_tail)
            .selectExpr(*map(quoted, bars.columns))
        )
    return bars.orderBy("symbol", "trade_date")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
