"""Tables bucketed by symbol, so that per-symbol windows, joins and model fitting need no initial shuffle.

Spark stores bucketing metadata in its catalog, not in the data files. The default catalog does not outlive the session,
so the bucket spec is saved alongside the files and later sessions re-register the external table before reading it.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapewise.functions.sql import format_column_list, literal
from tapewise.sources.folders import Folder


@dataclass(frozen=True)
class BucketSpec:
    """Layout of ``count`` hash buckets on ``symbol``, each one file per partition, sorted by symbol and trade date."""

    count: int
    partition_by: Sequence[str] = ()
    name: str = field(default_factory=lambda: f"tapewise_{uuid.uuid4().hex}")

    def write(self, df: DataFrame, folder: Folder, **options: object) -> None:
        """Write bucketed Parquet files to a new folder. Input with matching bucketing is not shuffled again."""
        writer = df.repartition(self.count, "symbol").write.bucketBy(
            self.count, "symbol"
        )
        partition_by = list(self.partition_by) or None
        writer.sortBy("symbol", "trade_date").saveAsTable(
            self.name, "parquet", "error", partition_by, path=folder.uri, **options
        )

    def read(
        self, spark: SparkSession, folder: Folder, schema: StructType
    ) -> DataFrame:
        """Read the folder as a table, registering it if needed, so that query plans can use its bucketing by symbol."""
        if not spark.catalog.tableExists(self.name):
            partition_clause = (
                f"PARTITIONED BY ({format_column_list(self.partition_by)})"
                if self.partition_by
                else ""
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
                f"CLUSTERED BY (symbol) SORTED BY (symbol, trade_date) INTO {self.count} BUCKETS "
                f"LOCATION {literal(folder.uri)}"
            )
        if self.partition_by:
            spark.catalog.recoverPartitions(self.name)
        return spark.table(self.name)
