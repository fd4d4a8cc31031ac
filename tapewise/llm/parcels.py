"""Shuffle billions of fingerprints in binary batches instead of one Spark row each.

Rows are hash-partitioned into evenly sized blocks, and the block ids also identify fingerprint ranges. A block sends
each range one *message*, a binary row of packed records, and the range replies in the same format. Fingerprints are
deduplicated within each block, so even a hot key costs its range only one record per block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tapewise.llm.arrays import from_binary_array, runs, to_binary_array
from tapewise.session import task_count

MESSAGE_SCHEMA = "block int, sender int, records binary"
BLOCK_BYTES = 2**23
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class Blocks:
    """A partitioning into ``count`` blocks, distributed evenly across ``tasks`` tasks."""

    count: int
    tasks: int

    @classmethod
    def for_size(
        cls, spark: SparkSession, total_bytes: int, block_bytes: int = BLOCK_BYTES
    ) -> "Blocks":
        """Choose enough blocks to keep each under about ``block_bytes`` and to use every core."""
        min_blocks = max(math.ceil(total_bytes / block_bytes), 1)
        n_tasks = max(task_count(spark), math.ceil(min_blocks / BLOCKS_PER_TASK))
        return cls(n_tasks * math.ceil(min_blocks / n_tasks), n_tasks)

    def of(self, key: str) -> str:
        """Return the SQL expression that assigns each row a ``block`` by hashing the expressions in ``key``."""
        return f"int(pmod(xxhash64({key}), {self.count})) AS block"

    def group(self, df: DataFrame) -> GroupedData:
        """Repartition and group by ``block``. Multiple uses of the result in one query reuse the shuffle."""
        return df.repartitionById(self.tasks, "block").groupBy("block")

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map uniform 64-bit hashes to a range id (upper 32 bits) and a fingerprint in that range (lower 32 bits)."""
        return ((hashes >> 32) * self.count >> 32 << 32) | (hashes & 0xFFFFFFFF)


def pack_messages(
    sender: pa.Table, targets: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> pa.Table:
    """Pack records into one message per target block, tagged with the block id of the rows in ``sender``."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    starts, _ = runs(targets[order])
    return pa.table(
        {
            "block": targets[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender["block"][0].as_py(), np.int32),
            "records": to_binary_array(records, np.append(starts, len(records))),
        }
    )


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, ...]:
    """Unpack messages into a sender array and one array per field, sorted by the first field (the fingerprint)."""
    records, offsets = from_binary_array(messages["records"], dtype)
    senders = np.repeat(
        messages["sender"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    sort_keys = records[dtype.names[0]].astype(np.uint64) << 32 | np.arange(
        len(records), dtype=np.uint64
    )
    order = (np.sort(sort_keys) & 0xFFFFFFFF).view(np.int64)
    return senders[order], *(records[name][order] for name in dtype.names)
