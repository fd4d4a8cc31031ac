"""Assign rows to train, validation and test sets. Each operator adds a ``split`` or a ``fold`` column."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.series import DAY_NUMBER, aggregate_over_symbol, running_sum
from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    literal,
    quoted,
    aggregate_by,
)
from tapewise.operators.ordering import (
    broadcast_if_small,
    join_group_values,
    running_totals,
    with_position,
)
from tapewise.sources.tables import COMPRESSION, stage

TEST_SHARE = 0.2
VALIDATION_SHARE = 0.2
SEED = 42

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def validate_share(share: float) -> float:
    """Return ``share`` as a float, or raise ``ValueError`` if it is not strictly between 0 and 1."""
    if not 0 < share < 1:
        raise ValueError(
            f"A held-out share must lie strictly between 0 and 1, not {share}."
        )
    return float(share)


def _train_size(count_expr: str, test_share: float) -> str:
    return f"floor({count_expr} * {literal(1 - validate_share(test_share))})"


def chronological_split(
    df: DataFrame, test_share: float = TEST_SHARE, among: str | None = None
) -> DataFrame:
    """Assign each symbol's earliest rows to train and its latest rows to test, to avoid look-ahead bias.

    If the SQL predicate ``among`` is given, only matching rows are counted and split. Other rows get a null split.
    """
    position, row_count = (
        (running_sum(f"int({among})"), f"count_if({among})")
        if among
        else (DAY_NUMBER, "count(1)")
    )
    split_expr = f"if({position} <= {_train_size(aggregate_over_symbol(row_count), test_share)}, 'train', 'test')"
    return add_columns(
        df, {"split": f"if({among}, {split_expr}, NULL)" if among else split_expr}
    )


def ordered_split(
    df: DataFrame, order_by: Sequence[str], test_share: float = TEST_SHARE
) -> DataFrame:
    """Split like ``chronological_split``, but for series of any length and with arbitrary sort columns.

    ``order_by`` must be unique within a symbol. Only the sort keys are ranked, with long series spread across tasks,
    and each row is then compared with its symbol's first test key. ``df`` is computed twice but not repartitioned.
    """
    sort_key = f"struct({format_column_list(order_by)})"
    is_first_test = f"position = {_train_size('group_size', test_share)} + 1"
    keys_df = stage(
        df.select("symbol", *map(quoted, order_by)), "split-keys", COMPRESSION
    )
    cutoffs = (
        with_position(keys_df, ["symbol"], order_by)
        .filter(is_first_test)
        .selectExpr("symbol", f"{sort_key} AS _cut")
    )
    cutoffs = broadcast_if_small(cutoffs, keys_df.select("symbol").distinct().count())
    with_cutoff = join_group_values(df, cutoffs, ["symbol"], "left")
    return add_columns(
        with_cutoff, {"split": f"if({sort_key} >= _cut, 'test', 'train')"}
    ).drop("_cut")


def calendar_split(df: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Split all symbols at a single cutoff date, holding out the latest ``test_share`` of distinct dates.

    Pooled models need this to avoid leakage: otherwise one symbol's training dates could be another's test dates.
    """
    calendar = aggregate_by(
        df.select("trade_date").distinct(),
        [],
        {"days": "sort_array(collect_list(trade_date))"},
    )
    (first_test_date,) = calendar.selectExpr(
        f"get(days, int({_train_size('size(days)', test_share)}))"
    ).first()
    return add_columns(
        df, {"split": f"if(trade_date < {literal(first_test_date)}, 'train', 'test')"}
    )


def purged_time_split(
    df: DataFrame, order_by: Sequence[str], test_share: float = TEST_SHARE
) -> DataFrame:
    """Split all symbols at the latest value of the first ``order_by`` column that holds out ``test_share`` of rows.

    Unlike ``calendar_split``, this supports any number of distinct timestamps. Labels look one row ahead, so each
    symbol's last row before the cutoff is marked ``purged`` instead of ``train``. ``df`` should be materialized.
    """
    time_col = quoted(order_by[0])
    sort_key = f"struct({format_column_list(order_by)})"
    counts = stage(
        aggregate_by(df, order_by[:1], {"_rows": "count(1)"}), "rows-by-time"
    )
    totals = running_totals(counts, [], order_by[:1], {"_rows": "_rows"})
    held_out = totals.filter(
        f"_rows_through > {_train_size('_rows_total', test_share)}"
    )
    with_cutoff = join_group_values(
        df, stage(aggregate_by(held_out, [], {"_cut": f"min({time_col})"}), "cut"), []
    )
    purge_keys = stage(
        aggregate_by(
            with_cutoff.filter(f"{time_col} < _cut"),
            ["symbol"],
            {"_last": f"max({sort_key})"},
        ),
        "last-rows",
    )
    purge_keys = broadcast_if_small(purge_keys, purge_keys.count())
    split_expr = f"CASE WHEN {time_col} >= _cut THEN 'test' WHEN {sort_key} = _last THEN 'purged' ELSE 'train' END"
    return add_columns(
        join_group_values(with_cutoff, purge_keys, ["symbol"], "left"),
        {"split": split_expr},
    ).drop("_cut", "_last")


def collect_distinct_dates(
    df: DataFrame, date_column: str = "trade_date"
) -> list[datetime.date]:
    """Collect the distinct dates in ascending order. There are only a few hundred per year, whatever the row count."""
    return df.selectExpr(f"sort_array(collect_set({quoted(date_column)}))").first()[0]


def calendar_folds(
    df: DataFrame, num_folds: int, date_column: str = "trade_date"
) -> DataFrame:
    """Add a zero-based ``fold`` that divides the distinct dates evenly in time order. Drops rows with a null date."""
    if num_folds < 2:
        raise ValueError(f"Chaining forward takes at least two folds, not {num_folds}.")
    dates = collect_distinct_dates(df, date_column)
    date_expr = quoted(date_column)
    fold_end_dates = {num_folds * i // len(dates): date for i, date in enumerate(dates)}
    cases = " ".join(
        f"WHEN {date_expr} <= {literal(date)} THEN {fold}"
        for fold, date in fold_end_dates.items()
    )
    return add_columns(
        df.filter(f"{date_expr} IS NOT NULL"),
        {"fold": f"CASE {cases} END" if dates else "0"},
    )


def three_way_split(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    test_share: float = TEST_SHARE,
    validation_share: float = VALIDATION_SHARE,
) -> DataFrame:
    """Split rows into ``subtrain``, ``validation`` and ``test``, ordered by ``order_by``.

    The validation set is the latest ``validation_share`` of training rows. With three or more rows, no split is empty.
    """
    train_size = (
        f"least(greatest({_train_size('group_size', test_share)}, 1), group_size - 1)"
    )
    validation_size = f"least(greatest(floor({train_size} * {literal(validate_share(validation_share))}), 1), {train_size} - 1)"
    split_expr = (
        f"CASE WHEN position > {train_size} THEN 'test' "
        f"WHEN position > {train_size} - {validation_size} THEN 'validation' ELSE 'subtrain' END"
    )
    return add_columns(with_position(df, by, order_by), {"split": split_expr}).drop(
        "position", "group_size"
    )


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label: str = "label",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Hold out a random ``test_share`` of each class, rounded to the nearest row.

    Rows are sampled by a seeded hash of their unique ``keys``, so row order and task retries do not affect the split.
    """
    hashed_df = add_columns(
        df, {"_draw": f"xxhash64({literal(seed)}, {format_column_list(keys)})"}
    )
    test_size = f"floor(group_size * {literal(validate_share(test_share))} + 0.5D)"
    ranked_df = with_position(hashed_df, [label], ["_draw", *keys])
    split_df = add_columns(
        ranked_df, {"split": f"if(position <= {test_size}, 'test', 'train')"}
    )
    return split_df.drop("_draw", "position", "group_size")


def walk_forward_folds(df: DataFrame, blocks: int = 5) -> DataFrame:
    """Divide each symbol's history into equal blocks and explode the rows into expanding-window folds.

    Each ``fold`` tests on one block and trains on all earlier blocks.
    """
    if blocks < 2:
        raise ValueError(f"Walking forward takes at least two blocks, not {blocks}.")
    with_block = add_columns(
        df,
        {
            "_block": f"int({blocks}L * ({DAY_NUMBER} - 1) DIV {aggregate_over_symbol('count(1)')})"
        },
    )
    folds = with_block.selectExpr(
        "*", f"explode(sequence(greatest(_block, 1), {blocks - 1})) AS fold"
    )
    return add_columns(folds, {"split": "if(_block < fold, 'train', 'test')"}).drop(
        "_block"
    )
