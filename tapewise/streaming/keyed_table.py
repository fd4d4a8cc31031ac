"""A merge-on-read table for streaming output: one current row per key, updated by appending changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapewise.functions.sql import add_columns, create_empty_df
from tapewise.operators.cleaning import deduplicate_latest
from tapewise.sources.tables import (
    current_versions,
    load_table,
    next_version,
    save_table,
    table_exists,
)

# Number of appends after which compaction removes superseded rows, which bounds the read cost.
COMPACT_AFTER = 24


@dataclass(frozen=True)
class KeyedTable:
    """A table that resolves each key to the row with the highest ``order``, by default the most recently merged.

    A merge appends only the changed rows and is idempotent, so Spark can safely replay a micro-batch after a
    restart.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str] = ("_revision",)
    compact_after: int = COMPACT_AFTER

    def merge(self, changes: DataFrame, present: str = "true") -> DataFrame:
        """Upsert ``changes`` (at most one row per key) and return them as written. Non-``present`` rows are deletes."""
        if len(current_versions(self.spark, self.path)) > self.compact_after:
            latest = deduplicate_latest(
                load_table(self.spark, self.path), self.keys, self.order
            )
            save_table(latest.sortWithinPartitions(*self.keys), self.path)
        metadata = {
            "_revision": f"{next_version(self.spark, self.path)}L",
            "_present": f"coalesce({present}, false)",
        }
        version_path = save_table(
            add_columns(changes, metadata).sortWithinPartitions(*self.keys),
            self.path,
            append=True,
        )
        return self.spark.read.schema(changes.schema).parquet(version_path)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters on key columns before deduplication to reduce the shuffle."""
        versions = load_table(self.spark, self.path)
        latest = deduplicate_latest(
            key_filter(versions) if key_filter else versions, self.keys, self.order
        )
        return latest.filter("_present").drop("_revision", "_present")

    def read_or_empty(self, schema: str) -> DataFrame:
        """Return the current rows, or an empty DataFrame with ``schema`` before the first merge."""
        return (
            self.read()
            if table_exists(self.spark, self.path)
            else create_empty_df(self.spark, schema)
        )
