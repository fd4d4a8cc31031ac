"""Tests for MinHash near-duplicate detection against a brute-force comparison of all pairs."""

import random
import string
from itertools import combinations

import numpy as np
import pytest

from tapewise.llm.arrays import lengths_to_offsets, scramble
from tapewise.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    super_minhash,
)
from tests.llm.corpus import (
    with_job_outcome,
    documents,
    perturb_text,
    generate_text,
    records,
    reference_components,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PAGE = generate_text(0, 120)
PASSAGE = generate_text(1, 70)
NUMBERS = [f"w{number}" for number in range(400)]
TEXTS = [
    *[None, "", " \n"] * 2,
    *["one", "ONE", "one two", "two one", "É x", "é x"],
    " ".join(NUMBERS[:13]),
    " ".join(NUMBERS[:11]),
    " ".join(NUMBERS[20:42]),
    " ".join(NUMBERS[20:38]),
    *(" ".join(NUMBERS[start : start + 100]) for start in range(100, 300, 10)),
    generate_text(2, 60_000),
    perturb_text(generate_text(2, 60_000), 3, 900),
    *[PAGE] * 30,
    *(perturb_text(PAGE, seed, 1 + seed % 5) for seed in range(120)),
    *(f"{PASSAGE} {generate_text(seed, 25)}" for seed in range(200, 260)),
]
ROWS = list(zip(random.Random(4).sample(range(-500, 500), len(TEXTS)), TEXTS))
ROWS += [
    (None, PAGE),
    (None, PAGE),
    (900, "a b c"),
    (900, "a b c"),
    (901, "a b c"),
    (901, "d e"),
    (902, "d e"),
]


def shingles(text, width):
    words = split_words((text or "").translate(LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    valid_sets = [
        (doc_id, members)
        for doc_id, members in shingle_sets
        if doc_id is not None and members
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_sets, 2)
        if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    roots = reference_components([doc_id for doc_id, _ in rows], edges)
    return sorted(
        (
            (key, len(members), roots[key], roots[key] == key)
            for key, members in shingle_sets
        ),
        key=repr,
    )


@with_job_outcome(
    lambda spark: find_near_duplicates(
        documents(spark, ROWS), MinHashConfig(4)
    ).collect()
)
def test_duplicate_groups_match_brute_force(outcome):
    assert sorted(map(tuple, outcome), key=repr) == brute_force(ROWS, 4)


@with_job_outcome(
    lambda spark: find_near_duplicates(
        documents(spark, ROWS), MinHashConfig(4, chunk_documents=6)
    ).collect()
)
def test_chunking_large_neighbourhoods_preserves_duplicate_groups(outcome):
    assert sorted(map(tuple, outcome), key=repr) == brute_force(ROWS, 4)


@with_job_outcome(lambda spark: records(drop_near_duplicates(documents(spark, ROWS))))
def test_keeps_one_document_per_group_and_preserves_columns(outcome):
    expected_ids = [doc_id for doc_id, _, _, is_kept in brute_force(ROWS, 5) if is_kept]
    expected_ids.remove(900)
    assert (
        sorted((row["doc_id"] for row in outcome), key=repr)
        == sorted(expected_ids, key=repr)
        and 900 in expected_ids
    )
    assert {row["kept"] for row in outcome} == {"extra"}


DUPLICATED_ROWS = [(1, PAGE), (1, "other text"), (2, PAGE), (3, None), (None, PAGE)] * 2


@with_job_outcome(
    lambda spark: records(drop_near_duplicates(documents(spark, DUPLICATED_ROWS)))
)
def test_deduplicates_identical_rows_with_non_null_ids(outcome):
    expected = [(1, PAGE), (1, "other text"), (3, None), (None, PAGE), (None, PAGE)]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in outcome), key=repr
    ) == sorted(expected, key=repr)


@with_job_outcome(lambda spark: find_near_duplicates(documents(spark, [])).collect())
def test_empty_table(outcome):
    assert outcome == []


def signature_without_early_stop(elements, size):
    signature = [2**64 - 1] * size
    for element in elements:
        slots = list(range(size))
        for rank in range(size):
            hash_value = int(scramble(np.array([element]), rank)[0])
            swap_index = rank + ((hash_value >> 32) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], rank << 32 | hash_value & 0xFFFFFFFF
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [scramble(np.arange(size), size) for size in (1, 0, 2, 7, 60)]
    signatures = super_minhash(
        np.concatenate(sets), lengths_to_offsets([len(members) for members in sets]), 16
    )
    assert signatures.tolist() == [
        signature_without_early_stop(members, 16) for members in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = scramble(np.arange(2000 * 40)).reshape(2000, 40)
    left, right = (
        super_minhash(part.ravel(), np.arange(2001) * 30, 128)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128
