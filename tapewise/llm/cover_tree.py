"""Cover tree (Beygelzimer et al., 2006) over one block of integer vectors, for top-k inner products in a score range.

An extra coordinate gives all vectors the same norm (Bachrach et al., 2014). It is zero for queries, so inner products
are unchanged but now depend only on angles. A node's covering radius then defines a spherical cap, which gives lower
and upper bounds on the scores in its subtree.
"""

from collections.abc import Callable
from dataclasses import dataclass, fields
from heapq import heappop, heappush

import numpy as np

from tapewise.llm.arrays import lengths_to_offsets, runs

# Ratio of a node's covering radius to that of its children.
LEVEL_RATIO = 2.0

# Nodes with at most this many points are leaves, since scoring them directly is cheaper than visiting more nodes.
LEAF_POINTS = 32

# Margin in radians added to every spherical cap. It exceeds the rounding error of arccos.
ANGLE_MARGIN = 1e-6

# Batch size for scoring a node's children. Each batch tightens the pruning threshold for the next.
GROUP_POINTS = 512

NO_ID = np.iinfo(np.int64).max

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TopKCandidates:
    """Track the top ``keep`` candidates for each query and inclusive score range ``[low, high]``.

    ``low`` and ``high`` have one row per query and one column per range, and the top-k lists are stored in row-major
    order. Candidates are sorted by score descending, then id ascending. Empty slots hold the range's lower bound, so
    the last slot is always the threshold for a new candidate.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.lists = np.arange(low.size).reshape(len(low), -1)
        low, high = (
            np.where(low > high, NO_ID, low).ravel(),
            np.where(low > high, -NO_ID, high).ravel(),
        )
        self.high = high
        self.scores = np.repeat(low[:, None], keep, axis=1)
        self.ids, self.filled = np.full(self.scores.shape, NO_ID), np.zeros(
            self.scores.shape, bool
        )

    def _admit(
        self,
        list_idx: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        kth_score = self.scores[list_idx, -1]
        kth_id = self.ids[list_idx, -1]
        return (
            (lower <= self.high[list_idx])
            & (upper >= kth_score)
            & ((upper > kth_score) | (ids <= kth_id))
        )

    def may_improve(
        self,
        query_idx: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """Return, per query and column, whether a candidate with these score bounds and id could enter a top-k list."""
        return self._admit(self.lists[query_idx].T[:, :, None], lower, upper, ids).any(
            axis=0
        )

    def offer(
        self,
        query_idx: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        is_eligible: PairPredicate,
    ) -> None:
        """Merge a query-by-id score matrix into the top-k lists, filtered by ``is_eligible(rows, columns)``.

        Only the few scores between a query's lowest threshold and highest upper bound are checked against each range.
        """
        list_idx = self.lists[query_idx]
        min_score = (
            self.scores[list_idx, -1].min(axis=1, keepdims=True).astype(scores.dtype)
        )
        max_score = self.high[list_idx].max(axis=1, keepdims=True).astype(scores.dtype)
        rows, columns = np.divmod(
            np.flatnonzero((scores >= min_score) & (scores <= max_score)), len(ids)
        )
        eligible = is_eligible(rows, columns)
        rows, columns = rows[eligible], columns[eligible]
        list_idx = list_idx[rows]
        scores = scores[rows, columns].astype(np.int64)
        ids = ids[columns]
        accepted, range_idx = np.nonzero(
            self._admit(list_idx, scores[:, None], scores[:, None], ids[:, None])
        )
        if len(accepted):
            self._add(list_idx[accepted, range_idx], scores[accepted], ids[accepted])

    def _add(self, list_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        affected = np.unique(list_idx)
        keep = self.ids.shape[1]
        existing = (self.scores, self.ids, self.filled)
        incoming = (scores, ids, np.ones(len(ids), bool))
        scores, ids, filled = (
            np.append(old[affected], new) for old, new in zip(existing, incoming)
        )
        list_idx = np.append(affected.repeat(keep), list_idx)
        order = np.lexsort((~filled, ids, -scores, list_idx))
        top_k = order[
            np.searchsorted(list_idx[order], affected)[:, None] + np.arange(keep)
        ]
        self.scores[affected], self.ids[affected], self.filled[affected] = (
            scores[top_k],
            ids[top_k],
            filled[top_k],
        )


def select_exact_dtype(max_norm_product: float) -> type:
    """Return the fastest dtype that keeps all partial sums of integer dot products exact, given the norm bound."""
    return (
        np.float32
        if max_norm_product < 2**23
        else np.float64 if max_norm_product < 2**52 else np.int64
    )


def _build_greedy_net(
    unit_points: np.ndarray, best_cosines: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Cover all points by farthest-first traversal from the first point, and return each point's centre."""
    centres = np.zeros(len(unit_points), np.int64)
    while best_cosines[farthest := best_cosines.argmin()] < min_cosine:
        cosines = unit_points @ unit_points[farthest]
        cosines[farthest] = np.inf
        np.putmask(centres, cosines > best_cosines, farthest)
        np.maximum(best_cosines, cosines, out=best_cosines)
    return centres


@dataclass(frozen=True)
class CoverTree:
    """Array-backed cover tree. Node ``i`` holds ``sizes[i]`` points, starting with its centre ``order[starts[i]]``.

    All of them lie within angle ``caps[i]`` of the centre. Its children are nodes ``children[i]:children[i + 1]``.
    The first child shares its parent's centre, and sibling centres are further apart than their covering radius.
    """

    order: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    children: np.ndarray
    caps: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        sq_norms = np.square(points, dtype=np.float64).sum(axis=1)
        max_sq_norm = max(sq_norms.max(), 1)
        unit_points = np.column_stack(
            [points, np.sqrt(max_sq_norm - sq_norms)]
        ) / np.sqrt(max_sq_norm)
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        fanouts = []
        radii = []
        for start, size in nodes:
            members = order[start : start + size]
            radius = 0.0
            prev_node_count = len(nodes)
            if size > 1:
                distances = np.linalg.norm(
                    unit_points[members] - unit_points[members[0]], axis=1
                )
                radius = distances.max()
            if size > LEAF_POINTS and radius > ANGLE_MARGIN:
                centres = _build_greedy_net(
                    unit_points[members],
                    1 - distances**2 / 2,
                    1 - (radius / LEVEL_RATIO) ** 2 / 2,
                )
                by_centre = np.lexsort((centres != np.arange(size), centres))
                members[:] = members[by_centre]
                offsets, lengths = runs(centres[by_centre])
                nodes += zip((start + offsets).tolist(), lengths.tolist())
            fanouts.append(len(nodes) - prev_node_count)
            radii.append(radius)
        return cls(
            order,
            *np.array(nodes).T,
            1 + lengths_to_offsets(fanouts),
            2 * np.arcsin(np.minimum(radii, 2) / 2),
        )

    def to_columns(self) -> dict[str, np.ndarray]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def search(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        query_idx: np.ndarray,
        top_k: TopKCandidates,
        is_allowed: PairPredicate,
    ) -> int:
        """Update ``top_k`` for the queries in ``query_idx``, and return the number of scores computed.

        ``is_allowed`` filters pairs of query and point indexes. Queries traverse the tree as a batch, so each node
        costs one matrix product for all their score ranges. The search is best-first: it visits the node with the
        largest margin over any range's threshold, and prunes queries whose results that node cannot improve.
        """
        points, ids = points[self.order], ids[self.order]
        norms = [
            np.sqrt(np.square(matrix, dtype=np.float64).sum(axis=1))
            for matrix in (points, queries)
        ]
        max_scores = norms[1][:, None] * max(norms[0].max(), 1)
        points, queries = (
            matrix.astype(select_exact_dtype(max_scores.max()))
            for matrix in (points, queries)
        )
        boundaries = np.column_stack([self.starts, self.starts + self.sizes]).ravel()
        min_ids, heap, num_scored = (
            np.minimum.reduceat(np.append(ids, NO_ID), boundaries)[::2],
            [],
            0,
        )

        def score_points(
            active: np.ndarray, positions: np.ndarray, skip_position: int
        ) -> np.ndarray:
            nonlocal num_scored

            def is_eligible(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
                return is_allowed(active[rows], self.order[positions[columns]]) & (
                    positions[columns] != skip_position
                )

            scores = queries[active] @ points[positions].T
            top_k.offer(active, scores, ids[positions], is_eligible)
            num_scored += scores.size
            return scores

        def enqueue_nodes(
            active: np.ndarray, nodes: np.ndarray, skip_position: int
        ) -> None:
            scores = score_points(active, self.starts[nodes], skip_position)
            has_more = self.sizes[nodes] > 1
            nodes = nodes[has_more]
            angles = np.arccos(
                (scores[:, has_more] / max_scores[active].clip(1)).clip(-1, 1)
            )
            caps = self.caps[nodes] + ANGLE_MARGIN
            lower = np.ceil(
                max_scores[active]
                * (np.cos(np.minimum(angles + caps, np.pi)) - ANGLE_MARGIN**2)
            )
            upper = np.floor(
                max_scores[active]
                * (np.cos(np.maximum(angles - caps, 0)) + ANGLE_MARGIN**2)
            )
            can_improve = top_k.may_improve(active, lower, upper, min_ids[nodes])
            list_idx = top_k.lists[active].T[:, :, None]
            margins = (
                np.minimum(upper, top_k.high[list_idx]) - top_k.scores[list_idx, -1]
            ).max(axis=0)
            for column in np.flatnonzero(can_improve.any(axis=0)):
                rows = can_improve[:, column]
                bounds = lower[rows, column, None], upper[rows, column, None]
                heappush(
                    heap,
                    (-margins[rows, column].max(), nodes[column], active[rows], bounds),
                )

        enqueue_nodes(query_idx, np.zeros(1, np.int64), skip_position=-1)
        while heap:
            _, node, active, bounds = heappop(heap)
            active, centre = (
                active[top_k.may_improve(active, *bounds, min_ids[node])[:, 0]],
                self.starts[node],
            )
            targets, visit = (
                np.arange(self.children[node], self.children[node + 1]),
                enqueue_nodes,
            )
            if not len(targets):
                targets, visit = (
                    np.arange(centre + 1, centre + self.sizes[node]),
                    score_points,
                )
            for offset in range(0, len(targets) if len(active) else 0, GROUP_POINTS):
                visit(active, targets[offset : offset + GROUP_POINTS], centre)
        return num_scored
