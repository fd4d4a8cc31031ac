"""Deterministic, size-bounded sampling that is reproducible across runs and task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapewise.functions.sql import partition_by, quoted
from tapewise.operators.ordering import join_group_values


def bounded_sample(
    df: DataFrame,
    by: Sequence[str],
    key_expr: str,
    max_rows: int,
    group_counts: DataFrame | None = None,
) -> DataFrame:
    """Return up to ``max_rows`` rows per group with the lowest hash of ``key_expr``, with their rank in ``draw``.

    Each group is first filtered by hash to slightly more than ``max_rows`` rows, so no task has to rank a full group.
    Pass ``group_counts`` to reuse a precomputed ``count`` per group.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({key_expr}), 1)"
    with_counts = join_group_values(
        df, df.groupBy(*by).count() if group_counts is None else group_counts, by
    )
    candidates = with_counts.filter(
        f"{hash_expr} <= {max_rows + 6 * max_rows**0.5 + 20}d / `count` * pow(2, 63)"
    )
    rank_expr = f"row_number() OVER ({partition_by(by)} ORDER BY {hash_expr}) AS draw"
    return candidates.selectExpr(*map(quoted, df.columns), rank_expr).filter(
        f"draw <= {max_rows}"
    )
