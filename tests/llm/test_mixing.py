"""Tests for source mixing against iterative budget redistribution and the guarantees of fair queueing."""

from collections import Counter
from itertools import accumulate

import pytest

from tapewise.llm import queries
from tapewise.llm.mixing import MixConfig, mix_documents, weights_by_name, plan_mix
from tests.llm.corpus import (
    with_job_outcome,
    documents,
    records,
    sample_folder,
    sample_rows,
    split_words,
)

SOURCES = ["hot"] * 6 + ["Z", "a", "é", "￿", "😀", None]
ROWS = [
    (doc_id, "w " * (1 + doc_id * 7 % 19), "aa", SOURCES[doc_id % 12])
    for doc_id in range(3000)
]
ROWS += [
    (4000, None, None, "silent"),
    (4001, " ", None, "a"),
    (4002, "w " * 30_000, None, "long"),
]
ROWS += [
    (None, "x y", None, "a"),
    (4003, "x", None, "a"),
    (4003, "x", None, "a"),
    (4003, "y z", None, None),
]


def reference_targets(sizes, budget_ratio=1.5, max_epochs=2):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(names)
    }, {}
    while True:
        budget_per_weight = (
            budget_ratio * sum(sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = {
            name: max_epochs * sizes[name]
            for name in weights
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {
                name: budget_per_weight * weight for name, weight in weights.items()
            }
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_mix_matches_targets(plan, docs):
    sizes, sampled_sizes = Counter(), Counter()
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (key, len(split_words(t))) for key, t in docs
    )
    for row in plan:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(sizes)
    max_doc_sizes = {
        source: max(row["size"] for row in plan if row["source"] == source)
        for source in sizes
    }
    for row in plan:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    assert all(
        abs(sampled_sizes[name] - target) <= max_doc_sizes[name]
        for name, target in targets.items()
    )
    assert abs(sampled_sizes.total() - 1.5 * sizes.total()) <= max(
        max_doc_sizes.values()
    )


def planned(spark):
    return records(plan_mix(documents(spark, ROWS), queries.TRAINING_MIX))


@with_job_outcome(planned)
def test_sampled_sizes_approximate_capped_source_targets(outcome):
    assert_mix_matches_targets(outcome, [row[:2] for row in ROWS])


def planned_with_lots(spark):
    docs = documents(spark, ROWS[:3000])
    sample_key = queries.TRAINING_MIX.lot
    sample_keys_df = docs.selectExpr(
        "doc_id",
        f"{sample_key} AS own",
        f"array(xxhash64(0, {sample_key}), xxhash64(1, {sample_key})) AS places",
    )
    return records(plan_mix(docs, queries.TRAINING_MIX).join(sample_keys_df, "doc_id"))


@with_job_outcome(planned_with_lots)
def test_positions_match_sequential_fair_queueing(outcome):
    served, queue = Counter(), []
    for epoch in range(2):
        for row in sorted(outcome, key=lambda row: row["places"][epoch]):
            if served[row["source"]] < row["target"]:
                served[row["source"]] += row["size"]
                queue.append(
                    (
                        served[row["source"]] / row["target"],
                        row["own"],
                        row["doc_id"],
                        row["size"],
                    )
                )
    positions = {row["doc_id"]: [] for row in outcome}
    offset = 0
    budget = 1.5 * sum(row["size"] for row in outcome)
    for _, _, doc_id, size in sorted(queue):
        if offset + size / 2 <= budget:
            positions[doc_id].append(offset)
        offset += size
    assert {row["doc_id"]: row["positions"] for row in outcome} == positions


@with_job_outcome(lambda spark: records(queries.source_mix(spark, sample_folder())))
def test_source_mix_query_on_sample_corpus(outcome):
    assert_mix_matches_targets(
        outcome, [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    )


def planned_and_mixed(spark):
    docs = documents(spark, ROWS[:3000])
    config = MixConfig(weights_by_name({"hot": 1, None: 3, "a": -1}), 0.2, max_epochs=3)
    return records(plan_mix(docs, config)), records(
        mix_documents(docs.repartition(5), config).orderBy("mix_position")
    )


@with_job_outcome(planned_and_mixed)
def test_mix_matches_plan_regardless_of_partitioning(outcome):
    plan, mixed = outcome
    starts = sorted(
        (position, row["doc_id"]) for row in plan for position in row["positions"]
    )
    assert starts == [(row["mix_position"], row["doc_id"]) for row in mixed]
    assert {(row["size"], row["position"], row["lot"]) for row in mixed} == {
        ("extra",) * 3
    }


@with_job_outcome(planned_and_mixed)
def test_every_mix_prefix_preserves_source_proportions(outcome):
    mixed = outcome[1]
    sizes = [len(split_words(row["text"])) for row in mixed]
    assert [row["mix_position"] for row in mixed] == [0, *accumulate(sizes)][:-1]
    hot_totals = accumulate(
        size * (row["source"] == "hot") for size, row in zip(sizes, mixed)
    )
    assert all(
        abs(hot_total - total / 4) <= max(sizes)
        for hot_total, total in zip(hot_totals, accumulate(sizes))
    )
    assert {(row["source"], row["mix_epoch"]) for row in mixed} == {
        ("hot", 0),
        (None, 0),
        (None, 1),
    }


@with_job_outcome(
    lambda spark: plan_mix(documents(spark, []), queries.TRAINING_MIX).collect()
)
def test_empty_table(outcome):
    assert outcome == []
