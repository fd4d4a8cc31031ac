"""Versioned tables with atomic writes, so an interrupted job never exposes a partial table.

Spark's overwrite mode deletes the old files before it writes new ones. Here each write goes to a new numbered
subfolder of plain Parquet, CSV or JSON (``v000001``, ``v000002``, ...), and is committed once it has a ``_SUCCESS``
marker. Readers use the latest committed version. A job can therefore overwrite the table it is reading, and
nothing is ever deleted; ``superseded_versions`` lists what a retention job can remove. As an alternative to Spark's
dynamic partition overwrite, a version may contain only some partitions and leave the rest in earlier versions.
"""

import json
import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewise.functions.sql import literal
from tapewise.session import (
    with_isolated_session,
    run_concurrently,
    task_count,
    work_folder,
)
from tapewise.sources.buckets import BucketSpec
from tapewise.sources.folders import Folder

log = logging.getLogger(__name__)

METADATA_FILE = "_table.json"
SPLITS = ("train", "test")
SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Unlike Snappy, zstd compresses column values that repeat across symbols, as well as rounded prices.
COMPRESSION = "zstd"

# Compression is applied per page, and the default limit of 20,000 rows covers only a few symbols' histories.
LARGE_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2**17}

# CSV options that let padded, quoted, multi-line, empty and null strings round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0",
    "enforceSchema": False,
}


def _parquet_options(df: DataFrame) -> dict[str, object]:
    # Feature values rarely repeat, and attempting dictionary encoding on them triples the write time.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    return {"compression": COMPRESSION, **encoding_options}


def write_files(
    df: DataFrame,
    folder: str,
    format: str,
    partition_by: Sequence[str] = (),
    **settings: str,
) -> None:
    """Append files to a folder using the library's default write options for the format."""
    options = {
        SUCCESS_MARKER_KEY: True,
        **{"csv": CSV_WRITE_OPTIONS, "parquet": _parquet_options(df)}.get(format, {}),
        **settings,
    }
    df.write.save(folder, format, "append", list(partition_by) or None, **options)


def _read(
    spark: SparkSession,
    folders: str | list[str],
    format: str,
    schema: StructType | str | None,
) -> DataFrame:
    options = (
        {**CSV_READ_OPTIONS, "inferSchema": schema is None} if format == "csv" else {}
    )
    return spark.read.load(folders, format, schema, **options)


def version_numbers(table: Folder) -> list[int]:
    """Return a table's version numbers in ascending order, including uncommitted versions."""
    return sorted(
        int(name[1:]) for name in table.names("v[0-9]*") if re.fullmatch(r"v\d+", name)
    )


def version_name(number: int) -> str:
    """Return the folder name for a version number."""
    return f"v{number:06d}"


def _live_versions(table: Folder) -> Iterator[tuple[str, dict]]:
    """Yield the path and metadata of committed versions, newest first, up to and including the latest overwrite."""
    for name in map(version_name, reversed(version_numbers(table))):
        if table.exists(f"{name}/_SUCCESS"):
            metadata = json.loads(table.read(f"{name}/{METADATA_FILE}"))
            yield f"{table.path}/{name}", metadata
            if not metadata["append"]:
                return


def _get_latest_version(spark: SparkSession, path: str) -> tuple[str | None, dict]:
    return next(_live_versions(Folder(spark, path)), (None, {}))


def partition_column(spark: SparkSession, path: str) -> str | None:
    """Return the partition column used by ``replace_partitions``, or None if the table is missing or was written another way."""
    return _get_latest_version(spark, path)[1].get("column")


def partition_versions(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each partition value written by ``replace_partitions`` to the name of its current version."""
    folder, metadata = _get_latest_version(spark, path)
    if "column" not in metadata:
        return {}
    latest_partitions = Folder(spark, folder).names(f"{metadata['column']}=*")
    return metadata["earlier"] | {
        name.partition("=")[2]: folder.rpartition("/")[2] for name in latest_partitions
    }


def current_versions(spark: SparkSession, path: str) -> list[str]:
    """List the version folders holding the table's current data, newest first. Empty if no write has been committed."""
    table = Folder(spark, path)
    referenced_folders = [
        f"{table.path}/{name}"
        for name in sorted(partition_versions(spark, path).values(), reverse=True)
    ]
    return list(
        dict.fromkeys(
            [*(folder for folder, _ in _live_versions(table)), *referenced_folders]
        )
    )


def superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List the folders of overwritten and aborted writes that new readers no longer use."""
    table = Folder(spark, path)
    folders = [
        f"{table.path}/{version_name(number)}" for number in version_numbers(table)
    ]
    current = current_versions(spark, path)
    return (
        [
            folder
            for folder in folders[: folders.index(current[0])]
            if folder not in current
        ]
        if current
        else []
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a committed version."""
    return next(_live_versions(Folder(spark, path)), None) is not None


def next_version(spark: SparkSession, path: str) -> int:
    """Return the version number for the next write."""
    return max(version_numbers(Folder(spark, path)), default=0) + 1


def _new_version(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path}/{version_name(next_version(spark, path))}")


def _write_metadata(
    version: Folder,
    df: DataFrame,
    format: str = "parquet",
    append: bool = False,
    **extra_metadata: object,
) -> None:
    metadata = {
        "format": format,
        "append": append,
        "schema": df.schema.jsonValue(),
        **extra_metadata,
    }
    version.create(METADATA_FILE, json.dumps(metadata).encode())


def save_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    append: bool = False,
    partitions: Mapping[str, Sequence[str]] | None = None,
    buckets: int | None = None,
) -> str:
    """Atomically overwrite or append to the table at ``path``, and return the new version's folder.

    ``partitions`` maps one partition column to the values that always get a subfolder, even when empty. ``buckets``
    sets the number of files to bucket daily rows into by symbol, so readers can work per symbol without a shuffle.
    """
    spark = df.sparkSession
    partitions = partitions or {}
    if len(partitions) > 1 or (append and partitions):
        raise ValueError(
            "A table takes one partition column, and none if it is appended to."
        )
    if buckets and (append or format != "parquet"):
        raise ValueError(
            "Only a Parquet table that is replaced as a whole can have buckets."
        )
    version = _new_version(spark, path)
    bucket_spec = BucketSpec(buckets, list(partitions)) if buckets else None
    # Spark needs an empty folder for a bucketed write, so write the data first and add the success marker manually.
    if bucket_spec:
        bucket_spec.write(
            df,
            version,
            **{SUCCESS_MARKER_KEY: False},
            **LARGE_PAGE_OPTIONS,
            **_parquet_options(df),
        )
    _write_metadata(
        version, df, format, append, buckets=bucket_spec and asdict(bucket_spec)
    )
    for column, values in partitions.items():
        for value in values:
            version.make(f"{column}={value}")
    if bucket_spec:
        version.create("_SUCCESS")
    else:
        write_files(df, version.path, format, list(partitions))
    log.info("Wrote %s", version.path)
    return version.path


def append_idempotent(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a table, skipping a replay of the last committed batch after a restart."""
    if _get_latest_version(df.sparkSession, path)[1].get("batch") != batch_id:
        version = _new_version(df.sparkSession, path)
        _write_metadata(version, df, append=True, batch=batch_id)
        write_files(df, version.path, "parquet")


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Atomically overwrite the partitions present in ``df``, or the whole table if it is not already partitioned this way.

    Values of ``column`` must be safe to use in a path without escaping.
    """
    spark = df.sparkSession
    previous_versions = (
        partition_versions(spark, path)
        if partition_column(spark, path) == column
        else {}
    )
    version = _new_version(spark, path)
    _write_metadata(version, df, column=column, earlier=previous_versions)
    write_files(df, version.path, "parquet", [column])


def load_partitions(
    spark: SparkSession, path: str, values: Iterable[str] | None = None
) -> DataFrame:
    """Read all or selected partitions written by ``replace_partitions`` in one scan, without listing files in the others."""
    metadata, versions, path = (
        _get_latest_version(spark, path)[1],
        partition_versions(spark, path),
        path.rstrip("/"),
    )
    selected_values = versions if values is None else versions.keys() & set(values)
    folders = [
        f"{path}/{versions[value]}/{metadata['column']}={value}"
        for value in sorted(selected_values)
    ]
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    return reader.options(basePath=path, ignoreInvalidPartitionPaths=True).parquet(
        *folders
    )


def load_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    format: str | None = None,
) -> DataFrame:
    """Read a table written by ``save_table``, using its stored schema and format.

    Any other file or folder is read directly, with ``schema`` if given. Unless ``format`` is set, it is inferred
    from the file extension and defaults to Parquet.
    """
    table = Folder(spark, path)
    versions = list(_live_versions(table))
    if versions:
        folder, latest_metadata = versions[0]
        if "column" in latest_metadata:
            return load_partitions(spark, path)
        if latest_metadata.get("buckets"):
            schema = StructType.fromJson(latest_metadata["schema"])
            return BucketSpec(**latest_metadata["buckets"]).read(
                spark, Folder(spark, folder), schema
            )
        fields = {}
        for _, metadata in versions:
            for field in StructType.fromJson(metadata["schema"]):
                fields.setdefault(field.name, field)
        folders = [folder for folder, _ in versions]
        return _read(
            spark, folders, latest_metadata["format"], StructType(list(fields.values()))
        )
    if not table.exists() or version_numbers(table):
        raise FileNotFoundError(f"There is no finished table at {path}.")
    format = format or next(
        (name for name in ("csv", "json") if table.path.endswith(f".{name}")), "parquet"
    )
    return _read(spark, table.path, format, schema)


def publish(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` and read it back, so downstream steps do not recompute it."""
    return _read(df.sparkSession, save_table(df, path, format), format, df.schema)


def stage(
    df: DataFrame,
    label: str,
    compression: str = "snappy",
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialize an intermediate result in the shared work folder and read it back. It survives executor loss.

    Any Spark ``settings`` apply to this write only.
    """
    path = work_folder(df.sparkSession, label)
    write_files(
        with_isolated_session(df, settings) if settings else df,
        path,
        "parquet",
        compression=compression,
    )
    return _read(df.sparkSession, path, "parquet", df.schema)


def stage_by_symbol(daily_rows: DataFrame, label: str) -> DataFrame:
    """Like ``stage``, but bucketed by symbol so downstream per-symbol jobs need no shuffle."""
    spark = daily_rows.sparkSession
    path = work_folder(spark, label)
    save_table(daily_rows, path, buckets=task_count(spark))
    return load_table(spark, path)


def save_tables(
    folder: str, tables: Mapping[str, DataFrame], format: str = "parquet"
) -> None:
    """Overwrite several tables under one folder, running the writes concurrently."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(save_table, df, f"{folder}/{name}", format)
            for name, df in tables.items()
        ],
    )


def save_reports(output: str, reports: Mapping[str, DataFrame]) -> None:
    """Write a job's reports as CSV tables under ``output/reports``."""
    save_tables(f"{output}/reports", reports, "csv")


def save_splits(
    dataset: DataFrame, path: str, format: str = "parquet", buckets: int | None = None
) -> DataFrame:
    """Overwrite a training table and read it back.

    The ``split=train`` and ``split=test`` partitions serve as the train and test tables and together form the full
    table, so each row is written once. Rows are sorted by symbol, which enables Parquet page skipping without
    a partition for each of a million symbols. See ``save_table`` for ``buckets``.
    """
    output_df = (
        dataset
        if buckets
        else dataset.sortWithinPartitions("split", "symbol", "trade_date")
    )
    save_table(output_df, path, format, partitions={"split": SPLITS}, buckets=buckets)
    return load_table(dataset.sparkSession, path)


def load_splits(
    spark: SparkSession,
    path: str,
    split: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Read the full training table or its ``train`` or ``test`` split, optionally filtered by symbol."""
    df = load_table(spark, path)
    for version in current_versions(spark, path):
        for name in [split] if split else SPLITS:
            if not Folder(spark, version).exists(f"split={name}"):
                raise FileNotFoundError(f"The {name} table of {path} is missing.")
    if split:
        df = df.filter(f"split = {literal(split)}")
    return df if symbols is None else df.filter(df["symbol"].isin(list(symbols)))
