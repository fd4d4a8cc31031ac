"""A keyed table bucketed by symbol, so that a micro-batch reads and rewrites only the affected buckets."""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, floor, log2
from pyspark.sql.types import StructType

from tapewise.functions.sql import (
    add_columns,
    format_column_list,
    create_empty_df,
    aggregate_by,
)
from tapewise.operators.cleaning import filter_universe, deduplicate_latest
from tapewise.operators.ordering import broadcast_if_small, union_by_name
from tapewise.session import TASK_ROWS, with_min_shuffle_partitions
from tapewise.sources.folders import Folder
from tapewise.sources.tables import (
    next_version,
    version_name,
    version_numbers,
    write_files,
)
from tapewise.streaming.keyed_table import COMPACT_AFTER

BUCKETS = 16
MANIFEST_FILE = "_buckets.json"
COMMIT_FILE = "_COMMITTED"

# Sort order for daily rows that enables Parquet data skipping on both date and symbol.
BY_MONTH_AND_SYMBOL = ("trunc(trade_date, 'month')", "symbol", "trade_date")

# Maximum number of symbols listed in a scan's filter.
MAX_FILTER_SYMBOLS = 200


@dataclass(frozen=True)
class BucketedTable:
    """Like ``KeyedTable``, but every version has a subdirectory for each hash bucket of ``symbol`` that it changes.

    A version's manifest lists the versions that make up each bucket, and takes effect once its commit marker exists.
    Buckets are compacted independently after ``compact_after`` appends, and large ones are written by multiple tasks.
    The number of ``buckets`` is fixed at creation. Files are sorted by the ``sort_by`` expressions (default: the keys).
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str] = ("_revision",)
    buckets: int = BUCKETS
    compact_after: int = COMPACT_AFTER
    sort_by: Sequence[str] = ()

    @property
    def bucket(self) -> str:
        """The SQL expression for a row's bucket ID."""
        return f"int(pmod(xxhash64(symbol), {self.buckets}))"

    def _manifest(self) -> dict:
        table_dir = Folder(self.spark, self.path)
        for name in map(version_name, reversed(version_numbers(table_dir))):
            if table_dir.exists(f"{name}/{COMMIT_FILE}"):
                manifest = json.loads(table_dir.read(f"{name}/{MANIFEST_FILE}"))
                if len(manifest["parts"]) != self.buckets:
                    raise ValueError(
                        f"{self.path} has {len(manifest['parts'])} buckets, not {self.buckets}."
                    )
                return manifest
        return {"schema": None, "parts": [[] for _ in range(self.buckets)]}

    def _commit(self, df: DataFrame, replace: bool) -> tuple[str, dict[int, int]]:
        """Commit a new version and return its path and the current part count of each affected bucket."""
        parts = self._manifest()["parts"]
        name = version_name(next_version(self.spark, self.path))
        version_dir = Folder(self.spark, f"{self.path}/{name}")
        bucketed_df = add_columns(df, {"bucket": self.bucket}).hint(
            "rebalance", "bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            "bucket", *map(expr, self.sort_by or self.keys)
        )
        write_files(sorted_df, version_dir.path, "parquet", ["bucket"])
        affected_buckets = [
            int(folder.removeprefix("bucket="))
            for folder in version_dir.names("bucket=*")
        ]
        for bucket in affected_buckets:
            parts[bucket] = [name] if replace else [*parts[bucket], name]
        version_dir.create(
            MANIFEST_FILE,
            json.dumps({"schema": df.schema.jsonValue(), "parts": parts}).encode(),
        )
        version_dir.create(COMMIT_FILE)
        return version_dir.path, {
            bucket: len(parts[bucket]) for bucket in affected_buckets
        }

    def merge(self, changes: DataFrame, present: str = "true") -> DataFrame:
        """Upsert ``changes`` (at most one row per key) and return them as written. Non-``present`` rows are deletes."""
        metadata = {
            "_revision": f"{next_version(self.spark, self.path)}L",
            "_present": f"coalesce({present}, false)",
        }
        version_path, part_counts = self._commit(
            add_columns(changes, metadata), replace=False
        )
        if buckets_to_compact := [
            bucket
            for bucket, count in part_counts.items()
            if count > self.compact_after
        ]:
            self._commit(
                deduplicate_latest(
                    self.versions(buckets_to_compact), self.keys, self.order
                ),
                replace=True,
            )
        return (
            self.spark.read.schema(changes.schema).parquet(version_path).drop("bucket")
        )

    def live_folders(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Return the active directories of ``buckets`` (default: all). Readers open no other bucket directory."""
        parts = self._manifest()["parts"]
        bucket_ids = range(self.buckets) if buckets is None else buckets
        return [
            f"{self.path}/{name}/bucket={bucket}"
            for bucket in bucket_ids
            for name in parts[bucket]
        ]

    def versions(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Return all stored row versions in ``buckets``. Filter them by key columns, then call ``resolve``."""
        schema = self._manifest()["schema"]
        if schema is None:
            raise FileNotFoundError(f"There is no finished table at {self.path}.")
        reader = self.spark.read.schema(StructType.fromJson(schema))
        return reader.parquet(*self.live_folders(buckets), recursiveFileLookup=True)

    def resolve(self, versions: DataFrame) -> DataFrame:
        """Deduplicate ``versions`` to the latest row per key and drop deleted keys."""
        return (
            deduplicate_latest(versions, self.keys, self.order)
            .filter("_present")
            .drop("_revision", "_present")
        )

    def _resolve_in_order(self, versions: DataFrame) -> DataFrame:
        """``resolve`` with one sort that later windows reuse. Compaction leaves too few versions to pre-aggregate."""
        sort_keys = [name for name in self.keys if name != "symbol"]
        key = f"struct({format_column_list(sort_keys)})"
        window = f"PARTITION BY symbol ORDER BY {format_column_list([*sort_keys, *self.order])}"
        # As in ``deduplicate_latest``, ignore a row if its only ordering column is null.
        candidates = (
            versions.dropna(subset=list(self.order))
            if len(self.order) == 1
            else versions
        )
        flagged = add_columns(
            candidates, {"_outdated": f"lead({key}) OVER ({window}) <=> {key}"}
        )
        return flagged.filter("_present AND NOT _outdated").drop(
            "_revision", "_present", "_outdated"
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` filters on key columns before deduplication to reduce the shuffle."""
        return self.resolve(
            key_filter(self.versions()) if key_filter else self.versions()
        )

    def read_from(self, read_ranges: DataFrame) -> DataFrame:
        """Return the current daily rows for each ``symbol`` in ``read_ranges``, starting at its ``_from`` date.

        Small groups of symbols with similar lookbacks share one scan of their buckets, filtered by symbol. A single
        backdated correction in a batch of new bars therefore reads no other symbol's history. Groups too large for a
        symbol filter share a single scan. The matching rows are shuffled once, by symbol, and returned sorted by key.
        """
        latest_start = read_ranges.selectExpr("max(_from)").scalar()
        with_depth = read_ranges.withColumn(
            "depth", floor(log2(datediff(latest_start, "_from") / 32 + 1))
        )
        group_aggs = {
            "start": "min(_from)",
            "buckets": f"collect_set({self.bucket})",
            "symbols": "count(1)",
        }
        scan_groups = aggregate_by(with_depth, ["depth"], group_aggs).collect()
        small_groups_df = with_depth.filter(
            col("depth").isin(
                [row.depth for row in scan_groups if row.symbols <= MAX_FILTER_SYMBOLS]
            )
        )
        symbols_by_depth = dict(
            aggregate_by(
                small_groups_df, ["depth"], {"names": "collect_list(symbol)"}
            ).collect()
        )
        small_groups, large_groups = (
            [row for row in scan_groups if (row.depth in symbols_by_depth) == is_small]
            for is_small in (True, False)
        )
        scans = [
            filter_universe(
                self.versions(row.buckets), symbols_by_depth[row.depth], row.start
            )
            for row in small_groups
        ]
        if large_groups:
            buckets = sorted({bucket for row in large_groups for bucket in row.buckets})
            scans.append(
                filter_universe(
                    self.versions(buckets), None, min(row.start for row in large_groups)
                )
            )
        versions = union_by_name(*scans) if scans else self.versions([])
        versions = with_min_shuffle_partitions(
            versions, -(-versions.count() // TASK_ROWS)
        )
        start_dates = broadcast_if_small(
            read_ranges.select("symbol", "_from"),
            sum(row.symbols for row in scan_groups),
        )
        in_range_df = versions.join(start_dates, "symbol").filter("trade_date >= _from")
        return self._resolve_in_order(in_range_df.drop("_from"))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest()["schema"] is not None

    def read_or_empty(self, schema: str, buckets: Iterable[int]) -> DataFrame:
        """Return the current rows in ``buckets``, or an empty DataFrame with ``schema`` before the first merge."""
        return (
            self.resolve(self.versions(buckets))
            if self.exists()
            else create_empty_df(self.spark, schema)
        )
