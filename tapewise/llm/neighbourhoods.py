"""Group locality-sensitive hashing (LSH) buckets into bounded-size comparisons without materializing candidate pairs.

All buckets with the same minimum member id (``head``) are merged into one *neighbourhood*. Near-duplicates share most
of their buckets, so each is shuffled to a few neighbourhoods rather than to dozens of buckets. A *tile* is the part of
a neighbourhood that one task compares at once: one chunk of members against itself or against another chunk.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tapewise.functions.sql import aggregate_by
from tapewise.llm.arrays import factorize, lengths_to_parent_indices
from tapewise.operators.ordering import join_group_values

TILE_KEYS = ("head", "first_chunk", "second_chunk")

# Maximum number of cells in one incidence matrix.
MATRIX_CELLS = 2**22


def neighbourhoods(items: DataFrame) -> DataFrame:
    """Convert items with an ``id``, a ``weight`` and an array of ``buckets`` to one row per neighbourhood and member.

    ``weight`` is how much of a chunk's capacity the item uses. ``total_weight`` is the sum over the neighbourhood.
    Items that share no bucket with another item produce no rows.
    """
    entries = items.selectExpr("id", "weight", "explode(buckets) AS bucket")
    heads = (
        aggregate_by(entries, ["bucket"], {"head": "min(id)", "tail": "max(id)"})
        .filter("head < tail")
        .drop("tail")
    )
    members = aggregate_by(
        join_group_values(entries, heads, ["bucket"]),
        ["head", "id"],
        {"weight": "max(weight)"},
    )
    return join_group_values(
        members,
        aggregate_by(members, ["head"], {"total_weight": "sum(weight)"}),
        ["head"],
    )


def tiles(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Assign members to tiles so that each required pair in a neighbourhood is compared exactly once.

    Members have a ``head``, an ``id``, an integer ``weight`` and a ``component`` within which no comparison is
    needed. In an oversized neighbourhood, the largest component by weight gets dedicated chunks that are never compared
    with each other. The cost of a large cluster of near-duplicates with a few other members is therefore linear.

    Returns ``id``, the ``TILE_KEYS`` columns and the member's own ``chunk``.
    """
    weights = aggregate_by(members, ["head", "component"], {"weight": "sum(weight)"})
    aggs = {
        "main": "max_by(component, struct(weight, component))",
        "heaviest": "max(weight)",
        "total": "sum(weight)",
    }
    chunk_counts = (
        aggregate_by(weights, ["head"], aggs)
        .filter("heaviest < total")
        .selectExpr(
            "head",
            "main",
            f"if(total > {chunk_weight}, ceil(heaviest / {chunk_weight}), 0) AS main_chunks",
            f"ceil((total - heaviest) / {chunk_weight}) AS other_chunks",
        )
    )
    row_hash = "xxhash64(head, id)"
    in_main_chunk = "main_chunks > 0 AND component = main"
    chunk_expr = f"if({in_main_chunk}, other_chunks + pmod({row_hash}, main_chunks), pmod({row_hash}, other_chunks))"
    paired_chunks = (
        "sequence(0, other_chunks + if(chunk < other_chunks, main_chunks, 0) - 1)"
    )
    return (
        join_group_values(members, chunk_counts, ["head"])
        .selectExpr("*", f"{chunk_expr} AS chunk")
        .selectExpr("id", "head", "chunk", f"explode({paired_chunks}) AS partner")
        .selectExpr(
            "*",
            "least(chunk, partner) AS first_chunk",
            "greatest(chunk, partner) AS second_chunk",
        )
        .select("id", *TILE_KEYS, "chunk")
    )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of every pair of sets by matrix multiplication. The diagonal is not meaningful."""
    codes = factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    mask = is_shared[codes]
    rows = lengths_to_parent_indices([len(members) for members in sets])[mask]
    columns = (np.cumsum(is_shared) - 1)[codes[mask]]
    counts = np.zeros((len(sets), len(sets)), np.int64)
    width = MATRIX_CELLS // len(sets)
    n_shared = is_shared.sum()
    for start in range(0, n_shared, width):
        in_batch = (columns >= start) & (columns < start + width)
        incidence = np.zeros((len(sets), min(width, n_shared - start)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts
