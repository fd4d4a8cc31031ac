"""Pack document chunks into sequences using the minimum bin slack heuristic (Gupta and Ho, 1999).

Only chunk lengths matter, and their histogram has at most one entry per length regardless of corpus size. A
subset-sum search picks the remaining lengths that best fill a sequence, and that *pattern* is repeated while enough
chunks remain. Spark then ranks the chunks of each length and joins each rank to its slot.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tapewise.functions.sql import add_columns, format_column_list, aggregate_by
from tapewise.operators.ordering import with_position

ID_BYTES = 4
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# Stepping through a cyclic range by this fraction gives a low-discrepancy sequence: every prefix is evenly spread.
GOLDEN_SECTION = (3 - math.sqrt(5)) / 2


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the chunk counts per length from ``available`` that come closest to ``capacity`` without exceeding it.

    Uses a bitset in which bit ``s`` is set if some subset sums to ``s``. Chunks of each length are added in batches of
    1, 2, 4 and so on (binary splitting), and backtracking recovers the counts. The search stops at the first exact fit,
    so lengths early in ``available`` are preferred.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in available.items():
        if length > capacity:
            continue
        remaining = min(count, capacity // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            steps.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, batch_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += batch_size
            total -= length * batch_size
    return selected


def generate_min_slack_patterns(
    histogram: Mapping[int, int], capacity: int, limits: Mapping[int, int] | None = None
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (length pattern, sequence count) pairs that together use every chunk exactly once.

    Each pattern starts with the longest remaining chunk and prefers long chunks, which reserves short ones for gaps
    that only they can fill. ``limits`` caps the number of chunks of each length in a pattern.
    """
    remaining = {
        length: histogram[length]
        for length in sorted(histogram, reverse=True)
        if histogram[length]
    }
    while remaining:
        longest = next(iter(remaining))
        available = (
            {length: min(count, limits[length]) for length, count in remaining.items()}
            if limits
            else remaining
        )
        available[longest] -= 1
        pattern = Counter({longest: 1}) + solve_subset_sum(
            available, capacity - longest
        )
        available[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def golden_stride(count: int) -> int:
    """Return a stride coprime to ``count`` that visits every index once and spreads consecutive steps evenly."""
    return next(
        step
        for step in range(max(round(GOLDEN_SECTION * count), 1), 0, -1)
        if math.gcd(step, count) == 1
    )


def _strided_index(index: str, stride: str | int, count: str | int) -> str:
    return f"bigint(cast({index} AS decimal(19)) * cast({stride} AS decimal(18)) % {count})"


def _build_slot_table(patterns: Iterable[tuple[Counter[int], int]]) -> pa.Table:
    """Build one row per pattern and length, with its range of chunk ranks and the first chunk's sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in patterns:
        offset = 0
        for length, count in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return pa.table(
        {
            name: pa.array([slot[i] for slot in slots], pa.int64())
            for i, name in enumerate(SLOT_COLUMNS)
        }
    )


def pack(chunks: DataFrame, capacity: int, scatter: bool = False) -> DataFrame:
    """Assign each chunk a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    ``chunks`` has a ``doc_id``, a ``start`` and a ``length`` from 1 to ``capacity``, as produced by ``tokenize``.
    Any other length raises ``ValueError``. The input is read several times, so it should be materialized. All columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows and null ids
    get their own slots, ties in length are broken by id and start, and empty input gives empty output.

    With ``scatter``, the sequences are ready to train on in id order. Any consecutive range of them represents all
    lengths and document ranges proportionally. Two chunks that are adjacent by length, id and start, such as two epochs
    of a document, never share a sequence.
    """
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}."
        )
    # Scattering puts adjacent chunks one stride apart, so a sequence may hold at most that many chunks of their length.
    strides = {
        length: golden_stride(count) for length, count in histogram.items() if scatter
    }
    spark = chunks.sparkSession
    patterns = list(generate_min_slack_patterns(histogram, capacity, strides))
    # Each pattern nearly exhausts one length, so the number of slots depends on the capacity, not the corpus size.
    slots = broadcast(spark.createDataFrame(_build_slot_table(patterns)))
    payload_cols = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    keyed = chunks.selectExpr(
        "length",
        "doc_id",
        "start",
        f"struct({format_column_list(payload_cols)}) AS piece",
    )
    ranked = with_position(keyed, ["length"], ["doc_id", "start"])
    sequence_expr = "first_sequence + (position - 1 - first_rank) div per_sequence"
    if strides:
        strides_df = broadcast(
            spark.createDataFrame(
                pa.table({"length": [*strides], "stride": [*strides.values()]})
            )
        )
        position = f"{_strided_index('position - 1', 'stride', 'group_size')} + 1"
        ranked = add_columns(ranked.join(strides_df, "length"), {"position": position})
        total = sum(n for _, n in patterns)
        sequence_expr = _strided_index(sequence_expr, golden_stride(total), total)
    assigned = ranked.join(
        slots,
        expr("length = slot_length AND position > first_rank AND position <= end_rank"),
    )
    return assigned.selectExpr(
        "piece.*",
        f"{sequence_expr} AS sequence_id",
        "first_offset + (position - 1 - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``pieces`` (for attention masks) and token ``ids``.

    The ids are padded to ``capacity`` unless their count is a power of two, which trainers can batch without padding.
    """
    parts_expr = "array_sort(collect_list(struct(offset, length, doc_id, start, ids)))"
    sequences = aggregate_by(
        packed, ["sequence_id"], {"n_tokens": "sum(length)", "parts": parts_expr}
    )
    ids_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    padded_size = f"int({ID_BYTES} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.start)) AS pieces",
        f"rpad({ids_expr}, {padded_size}, X'{pad_id.to_bytes(ID_BYTES, 'little').hex()}') AS ids",
    )
