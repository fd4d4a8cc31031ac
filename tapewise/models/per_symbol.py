"""Shared utilities for per-symbol classifiers: fitting all symbols in one job, and the model table schema.

MLlib fits one model per call with several cluster-wide jobs per iteration, which does not scale to thousands of
symbols. A symbol has only one row per trading day, so Spark groups the rows and each group is fitted within a task.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewise.functions.sql import add_columns, literal, partition_by, quoted
from tapewise.operators.cleaning import drop_incomplete, require_columns
from tapewise.operators.profiling import PER_SYMBOL, rank_features
from tapewise.session import task_count

# ``importances`` is aligned with ``features``, which excludes columns that have no values for the symbol.
COMMON_FIELDS = "train_rows BIGINT, features ARRAY<STRING>, importances ARRAY<DOUBLE>"

# Approximate number of rows per batch of histories in a task. Batching lets a learner vectorise across histories.
ROWS_PER_BATCH = 2**17

# A model row can approach a megabyte, so keep output batches small.
MODELS_PER_BATCH = 12

Item = TypeVar("Item")


class History(NamedTuple):
    """One group's complete rows in date order: features of shape (features, rows), labels, and model row metadata."""

    columns: np.ndarray
    labels: np.ndarray
    facts: dict


class Learner(Protocol):
    """Interface for a configured classifier that predicts the integer ``label`` column."""

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Return one model row per trainable symbol."""

    def score(
        self, models_df: DataFrame, df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Score complete rows of symbols with a model, replacing features with ``probability`` and ``prediction``."""


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group key with a fixed partition count, as AQE would coalesce by data size, not compute cost."""
    return df.repartition(task_count(df.sparkSession), *by)


def to_column_array(table: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Convert Arrow columns to a float64 array of shape (columns, rows), with NaN for nulls."""
    return np.array([table[name].to_numpy() for name in names], dtype=np.float64)


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], max_size: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items totalling at most ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch


def _iter_group_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per group, splitting the record batches at rows flagged ``_first``."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        starts = np.flatnonzero(table["_first"]).tolist()
        yield from (table[start:stop] for start, stop in pairwise(starts))
        pending_batches = table[starts[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    func: Callable[[Iterator[pa.Table]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's groups to get model rows. Each group is one table sorted by ``order_by``."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for models in batched(func(_iter_group_tables(batches)), MODELS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(models), arrow_schema)

    # The window forces the planner to keep each group in one partition. A repartition alone is not enough: on a
    # bucketed table, the planner may remove it and then also disable the bucketed scan.
    first_row_expr = f"row_number() OVER ({partition_by(by)} ORDER BY {quoted(order_by)}) = 1 AS _first"
    # Co-locate all groups of a symbol, such as its folds, so input already partitioned by symbol needs no shuffle.
    partitioned_df = repartition_by_group(df, PER_SYMBOL if "symbol" in by else by)
    return partitioned_df.selectExpr("*", first_row_expr).mapInArrow(
        map_partition, schema
    )


def _build_history(
    group: pa.Table, by: Sequence[str], features: Sequence[str], min_classes: int
) -> History | None:
    columns, (labels,) = to_column_array(group, features), to_column_array(
        group, ["label"]
    )
    has_values = np.isfinite(columns).any(axis=1)
    is_complete = np.isfinite(columns[has_values]).all(axis=0) & np.isfinite(labels)
    if not has_values.any() or len(np.unique(labels[is_complete])) < min_classes:
        return None
    metadata = {
        **{name: group[name][0].as_py() for name in by},
        "last_train_date": group["trade_date"].filter(is_complete)[-1].as_py(),
        "train_rows": int(is_complete.sum()),
        "features": [name for name, is_used in zip(features, has_values) if is_used],
    }
    return History(
        np.ascontiguousarray(columns[has_values][:, is_complete]),
        labels[is_complete].astype(np.int64),
        metadata,
    )


def fit_groups(
    train_df: DataFrame,
    features: Sequence[str],
    fit_fn: Callable[[Sequence[History]], Iterable[dict]],
    fields: str,
    by: Sequence[str] = PER_SYMBOL,
    min_classes: int = 2,
) -> DataFrame:
    """Return one model row per group. ``fit_fn`` maps a batch of histories to rows of their metadata and ``fields``.

    A feature that is entirely null within a group, such as a fund's own peer column, is dropped for that group. Rows
    with any other missing value are skipped. Groups with fewer than ``min_classes`` distinct labels get no model.
    """
    valid_df = drop_incomplete(
        require_columns(train_df, [*by, "trade_date", "label", *features]), by
    )
    base_schema = valid_df.selectExpr(
        *map(quoted, by), "trade_date AS last_train_date"
    ).schema
    schema = StructType(
        [*base_schema, *StructType.fromDDL(f"{COMMON_FIELDS}, {fields}")]
    ).toNullable()

    def fit_partition(groups: Iterator[pa.Table]) -> Iterator[dict]:
        histories = (
            _build_history(group, by, features, min_classes) for group in groups
        )
        for batch in batch_by_size(
            filter(None, histories), lambda history: len(history.labels), ROWS_PER_BATCH
        ):
            yield from fit_fn(batch)

    return map_groups(valid_df, by, "trade_date", fit_partition, schema)


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column: 1 (up) if ``probability`` exceeds 0.5, otherwise 0."""
    return add_columns(scored_df, {"prediction": "int(probability > 0.5D)"})


def feature_importances(
    models_df: DataFrame, by: Sequence[str] = PER_SYMBOL, top: int | None = None
) -> DataFrame:
    """Return one row per model and feature, ranked by magnitude: signed coefficients, or tree importances summing to 1."""
    explode_expr = "inline(arrays_zip(features, importances)) AS (feature, importance)"
    return rank_features(
        models_df.selectExpr(*map(quoted, by), explode_expr), "abs(importance)", by, top
    )


def pooled_feature_importances(
    spark: SparkSession,
    features: list[str],
    importances: list[float],
    top: int | None = None,
) -> DataFrame:
    """Return ``feature_importances`` for a single pooled model."""
    model_df = spark.sql(
        f"SELECT {literal(features)} AS features, {literal(importances)} AS importances"
    )
    return feature_importances(model_df, by=(), top=top)
