"""Starting, resuming and backfilling a streaming job."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapewise.session import TASK_BYTES, work_folder
from tapewise.sources.folders import Folder
from tapewise.sources.logs import read_log, stream_log
from tapewise.streaming.bucketed_table import BucketedTable
from tapewise.streaming.keyed_table import KeyedTable

REPLAY_BATCHES = 3


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class StreamJob(ABC):
    """A streaming job that merges each micro-batch into ``table`` and resumes from its checkpoint under ``output``."""

    table: KeyedTable | BucketedTable
    output_mode = "update"

    # ID of the current micro-batch. It stays the same when Spark replays the batch after a restart.
    batch_id = 0

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Return the stream to process. Override to add a streaming aggregation whose updated rows form the batches."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the output tables. Implementations must be idempotent."""

    def _apply_numbered(self, batch: DataFrame, batch_id: int) -> None:
        self.batch_id = batch_id
        self.apply(batch)

    def read(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval``, such as ``"1 minute"``. If omitted, process all available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_numbered)
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.output}/checkpoint"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.read()


def replay_log(
    spark: SparkSession, data_dir: str, name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, to backfill a job before it goes live.

    A file source cannot split a file across batches, so the rows are first staged in the work directory, range
    partitioned by arrival time. The source reads files by modification time, so those times are set in the same order.
    """
    source_df = read_log(spark, data_dir, name)
    arrival_columns = [column for column in source_df.columns if column.endswith("_at")]
    files_per_batch = -(-source_df.rdd.getNumPartitions() // batches) or 1
    staging_path = work_folder(spark, f"replay-{name}")
    # Use the row index as a tiebreaker, so any number of rows with the same arrival time can span partitions.
    indexed_df = source_df.selectExpr("*", "_metadata.row_index AS _place")
    partitioned_df = indexed_df.repartitionByRange(
        batches * files_per_batch, *arrival_columns, "_place"
    ).drop("_place")
    # A file can only be split across tasks at row group boundaries.
    partitioned_df.write.option("parquet.block.size", TASK_BYTES).parquet(staging_path)
    staging_dir = Folder(spark, staging_path)
    for mtime, file_name in enumerate(sorted(staging_dir.names("part-*")), start=1):
        staging_dir.set_modified(file_name, mtime)
    return stream_log(spark, staging_path, name, files_per_batch)
