"""Spark session setup, the shared work folder and concurrent submission of independent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8

# TASK_ROWS bars take about 200 MB in a hash aggregate and about TASK_BYTES in Parquet.
TASK_ROWS = 2**20
TASK_BYTES = 2**24

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Wide feature sets overflow the default codegen cache of 100 classes, which forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds jars to its session, and a class loader per session slows every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording Python call sites costs a dozen Py4J calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Avoids a shuffle when joining on symbol and date if the tables are already partitioned by symbol alone.
COPARTITIONED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tapewise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tapewise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path inside the shared folder."""
    return f"{shared_folder(spark)}/tapewise/{prefix}-{uuid.uuid4().hex}"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all cores.

    On a cluster, which may still scale up, this is at least ``spark.sql.shuffle.partitions``.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to parallelize expensive per-row work. Large scans and streams are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= cores
        else df.repartition(cores)
    )


def _create_isolated_session(
    source_session: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    session = source_session.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**source_session.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _move_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    source_session = df.sparkSession
    view_name = f"tapewise_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{source_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view_name)


def with_isolated_session(
    df: DataFrame, settings: Mapping[str, object] | None = None
) -> DataFrame:
    """Bind a batch or streaming DataFrame to a new session so that ``settings`` do not affect other queries.

    The new session inherits the current configuration, with ``settings`` applied as overrides.
    """
    return _move_to_session(
        df, _create_isolated_session(df.sparkSession, settings or {})
    )


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn`` with input splits capped at ``TASK_BYTES``. A scan keeps the split size it was created with."""
    return _move_to_session(
        read_fn(
            _create_isolated_session(
                spark, {"spark.sql.files.maxPartitionBytes": TASK_BYTES}
            )
        ),
        spark,
    )


def with_min_shuffle_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Use at least ``min_partitions`` partitions in downstream shuffles, keeping tasks small to avoid spills."""
    conf_key = "spark.sql.shuffle.partitions"
    has_enough_partitions = int(df.sparkSession.conf.get(conf_key)) >= min_partitions
    return (
        df
        if has_enough_partitions
        else with_isolated_session(df, {conf_key: min_partitions})
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order. The first failure is raised."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
