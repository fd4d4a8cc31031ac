"""Exact hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Vectors are quantised to integers, so scores do not depend on summation order. Rows are numbered in label order and
split into equal-sized blocks, regardless of label skew. Each block is indexed as a cover tree and stored as one row.
A *tile* pairs a small group of trees (keyed by ``grove``) with a bounded block of queries, and returns only the top-k
results for each. The positive search visits only trees that contain the anchor's label. The negative search shuffles
and scores each anchor in one pass covering the score ranges of all its positives. Nothing is broadcast or collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapewise.functions.sql import literal, aggregate_by
from tapewise.llm.cover_tree import CoverTree, TopKCandidates
from tapewise.operators.ordering import join_group_values, running_totals
from tapewise.session import task_count
from tapewise.sources.tables import stage

TREE_SCHEMA = (
    "dimension int, tree long, first long, ids array<long>, width int, points binary, "
    "`order` array<long>, starts array<long>, sizes array<long>, children array<long>, caps array<double>"
)
TILE_KEYS = ("dimension", "grove", "block")
TREE_RANGE_AGGREGATES = {"first_tree": "min(tree)", "last_tree": "max(tree)"}

# Upper bound on squared norms, and therefore on scores.
SCORE_LIMIT = 2**62

# Maximum vector elements per tree or query block. Row counts are reduced for high-dimensional vectors to fit.
BLOCK_VALUES = 2**21


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining up to ``positives`` positives per anchor and ``negatives`` negatives per positive.

    A negative scores between ``min_percent`` and ``max_percent`` of its positive's score. Vector components are
    multiplied by ``scale`` and rounded down. The last three settings control task size and do not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: float = 256.0
    tree_rows: int = 2048
    tile_trees: int = 8
    tile_anchors: int = 2048

    def __post_init__(self):
        counts = (
            self.positives,
            self.negatives,
            self.tree_rows,
            self.tile_trees,
            self.tile_anchors,
        )
        if min(counts) < 1 or self.scale <= 0 or self.min_percent > self.max_percent:
            raise ValueError(
                "Counts and the scale must be positive, and the window cannot end before it starts."
            )


def _capped_row_count(rows: int) -> str:
    return f"greatest(least({rows}, {BLOCK_VALUES} div greatest(dimension, 1)), 1)"


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_column)
        .to_numpy()
        .reshape(len(list_column), len(list_column[0]))
    )


def _index_embeddings(
    embeddings: DataFrame, is_anchor: str, settings: MiningConfig
) -> DataFrame:
    """Quantise and deduplicate valid rows, then assign each a ``position``, a ``tree`` and, for anchors, a ``block``."""
    scaled_expr = f"{literal(float(settings.scale))} * double(x)"
    sq_norm_expr = f"aggregate(embedding, 0d, (total, x) -> total + pow(abs({scaled_expr}) + 1, 2))"
    valid_df = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {sq_norm_expr} < {SCORE_LIMIT}"
    )
    vector_expr = f"transform(embedding, x -> floor({scaled_expr})) AS vector"
    rows = valid_df.selectExpr(
        "bigint(vec_id) AS id", "label", vector_expr, f"({is_anchor}) AS asks"
    )
    deduped_df = aggregate_by(
        rows,
        ["id"],
        {"row": "max(struct(label, vector))", "asks": "nvl(max(asks), false)"},
    )
    deduped_df = stage(
        deduped_df.selectExpr("id", "row.*", "size(row.vector) AS dimension", "asks"),
        "integer-vectors",
    )
    numbered_df = running_totals(
        deduped_df,
        ["dimension"],
        ["label", "id"],
        {"rows": "1L", "anchors": "bigint(asks)"},
    )
    return numbered_df.selectExpr(
        *deduped_df.columns,
        "rows_through AS position",
        f"(rows_through - 1) div {_capped_row_count(settings.tree_rows)} AS tree",
        f"(anchors_through - 1) div {_capped_row_count(settings.tile_anchors)} AS block",
    )


def _grow(rows: pa.Table) -> pa.Table:
    """Build and serialise the cover tree for one block, storing points in the narrowest integer type that fits."""
    rows = rows.sort_by("position")
    points = _to_matrix(rows["vector"])
    downcast = points.astype(np.min_scalar_type(-1 - np.abs(points).max(initial=0)))
    tree_columns = {
        name: [values] for name, values in CoverTree.build(points).to_columns().items()
    }
    point_columns = {
        "ids": [rows["id"].to_numpy()],
        "width": np.int32([downcast.itemsize]),
        "points": [downcast.tobytes()],
    }
    key_columns = {
        "dimension": rows["dimension"][:1],
        "tree": rows["tree"][:1],
        "first": rows["position"][:1],
    }
    return pa.table(key_columns | point_columns | tree_columns)


def _deserialize_trees(
    trees: pa.Table,
) -> Iterator[tuple[CoverTree, np.ndarray, np.ndarray, int]]:
    """Yield each tree with its points, their ids and the position of its first point."""
    for row in range(len(trees)):
        dimension, offset, width, data = (
            trees[name][row].as_py()
            for name in ("dimension", "first", "width", "points")
        )
        ids = trees["ids"][row].values.to_numpy()
        tree = CoverTree(
            *(trees[field.name][row].values.to_numpy() for field in fields(CoverTree))
        )
        yield tree, np.frombuffer(data, f"<i{width}").reshape(
            len(ids), dimension
        ), ids, offset


def _top_k_in_score_ranges(
    trees: DataFrame,
    queries: DataFrame,
    settings: MiningConfig,
    keep: int,
    same_label: bool,
) -> DataFrame:
    """Find the top ``keep`` rows for each query and score range, searching trees ``first_tree`` to ``last_tree``.

    Each query has its anchor's ``id`` and its range bounds in ``lows`` and ``highs``. All queries must have the same
    number of ranges. Rows with the anchor's label occupy positions ``own_first`` to ``own_last``. Returns ``id``, the
    range's 1-based ``slot``, ``found`` (the matched id), ``score`` and ``rank``.
    """

    def search_tile(query_block: pa.Table, tree_group: pa.Table) -> pa.Table:
        anchor_ids, label_first, label_last = (
            query_block[name].to_numpy() for name in ("id", "own_first", "own_last")
        )
        vectors, lows, highs = (
            _to_matrix(query_block[name]) for name in ("vector", "lows", "highs")
        )
        top_k = TopKCandidates(lows, highs, keep)
        for tree, points, ids, offset in _deserialize_trees(tree_group.sort_by("tree")):

            def is_allowed(query_idx: np.ndarray, point_idx: np.ndarray) -> np.ndarray:
                label_matches = (label_first[query_idx] <= offset + point_idx) & (
                    offset + point_idx <= label_last[query_idx]
                )
                return (
                    label_matches & (anchor_ids[query_idx] != ids[point_idx])
                    if same_label
                    else ~label_matches
                )

            has_same_label = (label_first < offset + len(ids)) & (label_last >= offset)
            has_other_label = (label_first > offset) | (
                label_last < offset + len(ids) - 1
            )
            tree.search(
                points,
                ids,
                vectors,
                np.flatnonzero(has_same_label if same_label else has_other_label),
                top_k,
                is_allowed,
            )
        query_idx, range_idx = np.divmod(np.nonzero(top_k.filled)[0], lows.shape[1])
        match_columns = {
            "found": top_k.ids[top_k.filled],
            "score": top_k.scores[top_k.filled],
        }
        return pa.table(
            {
                "id": anchor_ids[query_idx],
                "slot": range_idx.astype(np.int32) + 1,
                **match_columns,
            }
        )

    trees_per_tile = settings.tile_trees
    num_partitions = task_count(trees.sparkSession)
    tile_queries = queries.selectExpr(
        "*",
        f"explode(sequence(first_tree div {trees_per_tile}, last_tree div {trees_per_tile})) AS grove",
    )
    tree_groups = trees.selectExpr("*", f"tree div {trees_per_tile} AS grove")
    replicated_trees = join_group_values(
        tree_groups,
        tile_queries.select(*TILE_KEYS).distinct().toDF(*TILE_KEYS),
        TILE_KEYS[:2],
    )
    queries_by_tile, trees_by_tile = (
        df.repartition(num_partitions, *TILE_KEYS).groupBy(*TILE_KEYS)
        for df in (tile_queries, replicated_trees)
    )
    matches = queries_by_tile.cogroup(trees_by_tile).applyInArrow(
        search_tile, "id long, slot int, found long, score long"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY id, slot ORDER BY score DESC, found) AS rank"
    )
    return matches.selectExpr("*", rank_expr).filter(f"rank <= {keep}")


def _negative_score_ranges(positives: DataFrame, settings: MiningConfig) -> DataFrame:
    """Return each anchor's score bounds (``lows``, ``highs``) by slot. Slots without a positive get an empty range."""

    def bounds_expr(rounding: str, percent: int, default: int) -> str:
        rounded = f"nvl({rounding}(cast(scores[slot] AS decimal(19)) * {percent} * 0.01BD), {default})"
        clamped = f"bigint(least(greatest({rounded}, {-SCORE_LIMIT}), {SCORE_LIMIT}))"
        return f"transform(sequence(1, {settings.positives}), slot -> {clamped})"

    scores = aggregate_by(
        positives,
        ["id"],
        {"scores": "map_from_entries(collect_list(struct(slot, positive_score)))"},
    )
    lows = bounds_expr("ceil", settings.min_percent, default=1)
    highs = bounds_expr("floor", settings.max_percent, default=0)
    score_ranges = scores.selectExpr("id", f"{lows} AS lows", f"{highs} AS highs")
    return score_ranges.filter(
        "array_contains(zip_with(lows, highs, (low, high) -> low <= high), true)"
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str = "true",
    settings: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Mine training triplets from rows with an integer ``vec_id``, an ``embedding`` and a sortable ``label``.

    Anchors are the rows matching the SQL predicate ``is_anchor``. Rows are scored by inner product with the anchor and
    ranked by score descending, then id ascending. An anchor's positives are the top other rows with its label, and a
    positive's negatives are the top rows with a different label in its score range. Returns ``anchor_id``,
    ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. An empty range
    produces no rows.

    Rows are dropped if their id, label or vector is null, if a component is null or non-finite, or if their norm is so
    large that a score could overflow 62 bits. Vectors of different lengths are never compared, so a very long one does
    not increase the cost of others. Rows are deduplicated by id, keeping the greatest valid row. Other columns are
    ignored, and empty input produces empty output.
    """
    rows = stage(_index_embeddings(embeddings, is_anchor, settings), "candidates")
    num_partitions = task_count(embeddings.sparkSession)
    blocks = rows.select("dimension", "tree", "position", "id", "vector").repartition(
        num_partitions, "dimension", "tree"
    )
    trees = stage(
        blocks.groupBy("dimension", "tree").applyInArrow(_grow, TREE_SCHEMA),
        "cover-trees",
    )

    label_range_aggs = {
        "own_first": "min(position)",
        "own_last": "max(position)",
        **TREE_RANGE_AGGREGATES,
    }
    label_keys = ["dimension", "label"]
    anchors = join_group_values(
        rows.filter("asks"),
        aggregate_by(rows, label_keys, label_range_aggs),
        label_keys,
    )
    anchors = stage(
        anchors.select("id", "dimension", "block", "vector", *label_range_aggs),
        "anchors",
    )
    positive_queries = anchors.selectExpr(
        "*", f"array({-SCORE_LIMIT}) AS lows", f"array({SCORE_LIMIT}) AS highs"
    )
    positives = _top_k_in_score_ranges(
        trees, positive_queries, settings, settings.positives, same_label=True
    )
    positives = positives.selectExpr(
        "id", "rank AS slot", "found AS positive_id", "score AS positive_score"
    )
    positives = stage(positives, "positives")

    full_tree_ranges = aggregate_by(trees, ["dimension"], TREE_RANGE_AGGREGATES)
    negative_queries = anchors.drop(*TREE_RANGE_AGGREGATES).join(
        _negative_score_ranges(positives, settings), "id"
    )
    negative_queries = stage(
        join_group_values(negative_queries, full_tree_ranges, ["dimension"]), "windows"
    )
    negatives = _top_k_in_score_ranges(
        trees, negative_queries, settings, settings.negatives, same_label=False
    )
    return negatives.join(positives, ["id", "slot"]).selectExpr(
        "id AS anchor_id",
        "positive_id",
        "rank",
        "found AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
