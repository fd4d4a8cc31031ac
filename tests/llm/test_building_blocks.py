"""Tests for word tokenization, sampling, tiling and connected components."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewise.llm.components import connected_components, union_find
from tapewise.llm.neighbourhoods import pairwise_intersection_sizes, tiles
from tapewise.llm.sampling import bounded_sample
from tapewise.llm.texts import WordTokens, iter_slices
from tests.helpers import make_df
from tests.llm.corpus import (
    with_job_outcome,
    records,
    reference_components,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("aAzZ@[é\x00\x08\x0e\x1c\x85\xa0 \t\n\x0b\x0c\r", max_size=40),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_tokens_match_regex_tokenization(texts):
    tokens = WordTokens(pa.array([""] + texts, pa.string())[1:])
    words = [word.decode()[:-1] for word in tokens.to_arrow().to_pylist()]
    assert [words[start:end] for start, end in pairwise(tokens.bounds)] == [
        split_words(text) for text in texts
    ]
    assert (
        len(set(words))
        == len(set(tokens.hashes()))
        == len(set(zip(words, tokens.hashes())))
    )
    starts = tokens.source_offsets(np.arange(len(words)))
    assert all(
        tokens.source.tobytes().startswith(word.encode(), start)
        for word, start in zip(words, starts)
    )


def test_similar_long_words_have_distinct_hashes():
    texts = pa.array(
        [
            " ".join(
                "x" * position + "y" + "x" * (99 - position) for position in range(100)
            )
        ]
    )
    assert len(set(WordTokens(texts).hashes())) == 100


def test_slices_cover_every_row_once():
    texts = pa.array([None, "x" * 5000, "", *["y" * 300] * 20])
    assert [
        row
        for row_slice in iter_slices(texts, 1000)
        for row in range(row_slice.start, row_slice.stop)
    ] == list(range(23))
    assert not list(iter_slices(texts[:0]))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_union_find_matches_label_propagation(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(union_find(20, left, right))) == reference_components(
        range(20), edges
    )


def test_pairwise_intersection_sizes_are_exact(monkeypatch):
    monkeypatch.setattr("tapewise.llm.neighbourhoods.MATRIX_CELLS", 64)
    sets = [set(random.Random(seed).sample(range(60), 5 * seed)) for seed in range(8)]
    counts = pairwise_intersection_sizes(
        [np.array(sorted(members), np.int64) for members in sets]
    )
    assert all(
        counts[a, b] == counts[b, a] == len(sets[a] & sets[b])
        for a, b in combinations(range(8), 2)
    )


CHAIN = random.Random(1).sample(range(-200, 200), 400)
EDGES = [
    *pairwise(CHAIN),
    *((5000, leaf) for leaf in range(1000, 1300)),
    (7000, 7000),
    (8001, 8000),
    (8000, 8001),
]


def components_over_many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return connected_components(
        make_df(session, EDGES, "id long, root long").repartition(8), len(EDGES)
    ).collect()


@with_job_outcome(components_over_many_tasks)
def test_chains_and_stars_are_connected_across_partitions(outcome):
    roots = reference_components({node for edge in EDGES for node in edge}, EDGES)
    assert sorted(map(tuple, outcome)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


MEMBERS = [(0, member, 1, 0 if member < 300 else member) for member in range(320)]


@with_job_outcome(
    lambda spark: records(
        tiles(
            make_df(spark, MEMBERS, "head long, id long, weight long, component long"),
            10,
        )
    )
)
def test_tiles_cover_cross_component_pairs_once_and_skip_pairs_within_main_component(
    outcome,
):
    members_by_tile = defaultdict(list)
    pair_counts = Counter()
    for row in outcome:
        members_by_tile[row["first_chunk"], row["second_chunk"]].append(
            (row["id"], row["chunk"])
        )
    for (first, second), tile in members_by_tile.items():
        pair_counts.update(
            (a, b)
            for (a, x), (b, y) in combinations(sorted(tile), 2)
            if first == second or x != y
        )
    assert pair_counts == {
        (a, b): 1 for a, b in combinations(range(320), 2) if b >= 300
    }
    assert len(outcome) < 4 * len(MEMBERS)


def samples_of_two_layouts(spark):
    input_df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'rare' WHEN id < 900 THEN 'usual' END AS kind"
    )
    return [
        set(bounded_sample(df, ["kind"], "id", 50).collect())
        for df in (input_df, input_df.repartition(3))
    ]


@with_job_outcome(samples_of_two_layouts)
def test_samples_are_bounded_per_group_and_deterministic(outcome):
    assert outcome[0] == outcome[1]
    assert Counter(row.kind for row in outcome[0]) == {"rare": 5, "usual": 50, None: 50}
