"""Tests for cover tree invariants and for hard negative mining against brute-force scoring of every pair."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tapewise.llm.cover_tree import LEVEL_RATIO, CoverTree, TopKCandidates
from tapewise.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import with_job_outcome, with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"
SMALL_TILES = MiningConfig(tree_rows=100, tile_trees=2, tile_anchors=16)


def make_clustered_vectors(count, seed=0, dimension=16, spread=0.05):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(30, dimension)) * rng.uniform(0.1, 0.4, (30, 1))
    return centres[rng.integers(30, size=count)] + rng.normal(
        0, spread / 4, (count, dimension)
    )


def brute_force_triples(rows, is_anchor, settings):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            row = (label, [math.floor(settings.scale * x) for x in vector])
            valid_rows[vec_id] = max(row, valid_rows.get(vec_id, row))
    triples = []
    for anchor, (label, vector) in valid_rows.items():
        ranked = sorted(
            (-math.sumprod(vector, other_vector), vec_id, other_label == label)
            for vec_id, (other_label, other_vector) in (
                valid_rows.items() if is_anchor(anchor) else ()
            )
            if vec_id != anchor and len(other_vector) == len(vector)
        )
        for positive_score, positive in [
            (-cost, vec_id) for cost, vec_id, same_label in ranked if same_label
        ][: settings.positives]:
            low, high = (
                settings.min_percent * positive_score,
                settings.max_percent * positive_score,
            )
            negatives = [
                (vec_id, positive_score, -cost)
                for cost, vec_id, same_label in ranked
                if not same_label and low <= -100 * cost <= high
            ]
            triples += [
                (anchor, positive, rank, *row)
                for rank, row in enumerate(negatives[: settings.negatives], start=1)
            ]
    return sorted(triples, key=repr)


def make_mining_job(rows, settings, every=1):
    def job(spark):
        embeddings_df = with_clashing_columns(make_df(spark, rows, EMBEDDING_SCHEMA))
        actual = collect_sorted_rows(
            mine_hard_negatives(embeddings_df, f"vec_id % {every} = 0", settings)
        )
        return actual, brute_force_triples(
            rows, lambda vec_id: vec_id % every == 0, settings
        )

    return job


def test_tree_satisfies_covering_and_separation_invariants():
    points = np.floor(
        256 * make_clustered_vectors(1500, dimension=3, spread=0.4)
    ).astype(np.int64)
    tree = CoverTree.build(points)
    sq_norms = (points**2).sum(axis=1)
    unit_vectors = (
        np.column_stack([points, np.sqrt(sq_norms.max() - sq_norms)])
        / np.sqrt(sq_norms.max())
    )[tree.order]
    radii = 2 * np.sin(tree.caps / 2)
    assert (
        sorted(tree.order) == list(range(1500))
        and (np.diff(tree.children) > 0).sum() > 10
    )
    for node, (start, size) in enumerate(zip(tree.starts, tree.sizes)):
        assert (
            np.linalg.norm(
                unit_vectors[start : start + size] - unit_vectors[start], axis=1
            ).max()
            <= radii[node] + 1e-9
        )
        if len(children := np.arange(tree.children[node], tree.children[node + 1])):
            centres = unit_vectors[tree.starts[children]]
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                tree.starts[children[0]] == start and tree.sizes[children].sum() == size
            )
            assert (
                radii[children].max() - 1e-9
                <= radii[node] / LEVEL_RATIO
                <= distances.min() + 1e-9
            )


def test_search_prunes_most_points_in_clustered_data():
    points = np.floor(256 * make_clustered_vectors(4000)).astype(np.int64)
    ids = np.arange(4000)[::-1]
    scores = points[:50] @ points.T
    high = np.sort(scores, axis=1)[:, 3000]
    top_k = TopKCandidates(high * 8 // 10, high, 5)
    num_scored = CoverTree.build(points).search(
        points, ids, points[:50], np.arange(50), top_k, lambda query, _: query >= 0
    )
    for row, upper, result_ids, filled in zip(scores, high, top_k.ids, top_k.filled):
        in_window = sorted(
            (-score, vec_id)
            for score, vec_id in zip(row, ids)
            if upper * 8 // 10 <= score <= upper
        )
        assert result_ids[filled].tolist() == [vec_id for _, vec_id in in_window[:5]]
    assert num_scored < scores.size / 4


@pytest.mark.parametrize("scale", [3, 2**8, 2**10, 2**20, 2**29])
def test_multi_window_search_reuses_scores_and_is_exact(scale):
    points = np.floor(scale * make_clustered_vectors(600, spread=1)).astype(np.int64)
    ids = np.arange(600)
    scores = points[:20] @ points.T
    ranked = np.sort(scores, axis=1)
    low = ranked[:, [590, 400, 100, 300, 500]]
    high = ranked[:, [599, 595, 100, 302, 10]]
    top_k = TopKCandidates(low, high, 5)
    num_scored = CoverTree.build(points).search(
        points, ids, points[:20], ids[:20], top_k, lambda query, _: query >= 0
    )
    for row, lower, upper, result_ids, filled in zip(
        scores.repeat(5, axis=0), low.flat, high.flat, top_k.ids, top_k.filled
    ):
        in_window = sorted(
            (-score, vec_id)
            for score, vec_id in zip(row, ids)
            if lower <= score <= upper
        )
        assert result_ids[filled].tolist() == [vec_id for _, vec_id in in_window[:5]]
    assert num_scored < 1.2 * scores.size


def make_skewed_rows():
    """Generate skewed rows: a third share one vector and about half share one label."""
    vectors = make_clustered_vectors(900, spread=0.3)
    rng = np.random.default_rng(1)
    vectors[::3] = vectors[0]
    labels = np.where(rng.random(900) < 0.5, 0, rng.integers(40, size=900))
    return [
        (int(n), vector.tolist(), str(x))
        for n, vector, x in zip(rng.permutation(900), vectors, labels)
    ]


@with_job_outcome(make_mining_job(make_skewed_rows(), SMALL_TILES, every=7))
def test_matches_brute_force_on_skewed_data_across_many_tiles(outcome):
    assert outcome[0] == outcome[1] and len(outcome[0]) > 1000


@with_job_outcome(
    make_mining_job(
        make_skewed_rows(),
        replace(
            MiningConfig(),
            positives=2,
            negatives=9,
            min_percent=50,
            max_percent=95,
            scale=4,
        ),
        5,
    )
)
def test_matches_brute_force_with_custom_window_and_tied_scores(outcome):
    assert outcome[0] == outcome[1] and len(outcome[0]) > 1000


EDGE_CASE_ROWS = [
    *(
        (n, vector, "a")
        for n, vector in enumerate(
            [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], [1e30, 1.0]]
        )
    ),
    *((10 + n, [0.0, 0.0], "ab"[n % 2]) for n in range(4)),
    *((20 + n, [], "ab"[n % 2]) for n in range(3)),
    *((30 + n, [0.01] * 100_000, "ab"[n % 2]) for n in range(3)),
    *((40 + n, [4e6 + n / 256, -3e6, 1.0], "ba"[n > 0]) for n in range(3)),
    (50, [1.0, 0.0], None),
    (None, [1.0, 0.0], "a"),
    (51, [1.0, 0.0], "c"),
    (51, [1.0, 0.0], "c"),
    (51, [0.5, 0.0], "c"),
    (52, [-1.0, 0.0], "c"),
    (53, [100 / 256, -0.001], "c"),
    (54, [80 / 256, 0.0], "d"),
    (55, [79 / 256, 0.0], "e"),
    (2**63 - 1, [80 / 256, 0.0], "f"),
]


@with_job_outcome(make_mining_job(EDGE_CASE_ROWS, MiningConfig()))
def test_edge_case_rows(outcome):
    assert outcome[0] == outcome[1]
    assert [row[3] for row in outcome[0] if row[:2] == (51, 53)] == [54, 2**63 - 1]
    assert {10, 20, 30, 41} <= {row[0] for row in outcome[0]}


@with_job_outcome(make_mining_job([], MiningConfig()))
def test_empty_table(outcome):
    assert outcome == ([], [])


def test_rejects_inverted_score_window():
    with pytest.raises(ValueError, match="window"):
        MiningConfig(min_percent=90, max_percent=80)
