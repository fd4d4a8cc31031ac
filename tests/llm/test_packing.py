"""Tests for sequence packing: subset sum is checked against brute force, and token ids by an exact round trip."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapewise.llm import queries, tokenizing
from tapewise.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack,
    generate_min_slack_patterns,
)
from tapewise.llm.tokenizing import TextEncoder, WordEncoder, tokenize
from tapewise.sources.tables import stage
from tests.helpers import make_df
from tests.llm.corpus import (
    with_job_outcome,
    documents,
    generate_text,
    records,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)

ODD = [
    None,
    "",
    " \n",
    "IT'S é́ ́x ΟΔΟΣ 東京\xa0a\x1cb\x85c 12",
    "a <|endoftext|> b",
    "w" * 900,
    generate_text(0, 40_000),
]
ROWS = [
    *enumerate([*ODD, *(generate_text(seed, seed % 23) for seed in range(300))]),
    (None, "no id"),
    *[(900, "twice")] * 2,
]


def tokenizer_file(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(texts, name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def sequence_count_lower_bound(lengths, capacity):
    """Return the Martello-Toth lower bound: long pieces need a sequence each, and short ones do not fit every gap."""
    long_lengths = [n for n in lengths if 2 * n > capacity]
    short_lengths = [n for n in lengths if 2 * n <= capacity]
    overflows = (
        sum(n for n in short_lengths if n >= min_length)
        - sum(capacity - n for n in long_lengths if capacity - n >= min_length)
        for min_length in set(short_lengths)
    )
    return len(long_lengths) + math.ceil(max([0, *overflows]) / capacity)


def assert_packed(pieces, docs, capacity):
    """Assert that each token is packed once, without gaps, in at most one more sequence than the lower bound."""
    expected = Counter(
        (
            doc_id,
            start,
            len(ids[start : start + capacity]),
            zlib.crc32(ids[start : start + capacity]),
            len(ids),
        )
        for (doc_id, _), ids in zip(docs, token_ids([text for _, text in docs]))
        for start in range(0, len(ids), capacity)
    )
    columns = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    assert (
        Counter(tuple(piece[name] for name in columns) for piece in pieces) == expected
    )
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for offsets, lengths in (zip(*sorted(sequence)) for sequence in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        len(sequences)
        <= sequence_count_lower_bound([piece["length"] for piece in pieces], capacity)
        + 1
    )


def packed(spark):
    pieces_df = tokenize(
        documents(spark, ROWS), tokenizer_file(), 2, 48, word_by_word=True
    )
    packed_df = pack(
        with_clashing_columns(
            stage(pieces_df.selectExpr("*", "crc32(ids) AS ids_crc32"), "pieces")
        ),
        48,
    )
    return records(packed_df), records(assemble_sequences(packed_df, 48, pad_id=7))


@with_job_outcome(packed)
def test_packs_each_token_of_edge_case_rows_once(outcome):
    assert_packed(outcome[0], ROWS, 48)
    assert {(piece["position"], piece["piece"]) for piece in outcome[0]} == {
        ("extra", "extra")
    }


@with_job_outcome(packed)
def test_sequences_contain_pieces_followed_by_padding(outcome):
    pieces = outcome[0]
    sequences = {row["sequence_id"]: row for row in outcome[1]}
    assert all(
        sequences[row["sequence_id"]]["ids"].startswith(row["ids"], 4 * row["offset"])
        for row in pieces
    )
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 48 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
            == [7] * padding
        )


@with_job_outcome(lambda spark: records(queries.packed_pieces(spark, sample_folder())))
def test_query_packs_sample_corpus(outcome):
    assert_packed(
        outcome,
        [(row["doc_id"], row["text"]) for row in sample_rows("documents")],
        4096,
    )


@with_job_outcome(
    lambda spark: records(
        tokenize(documents(spark, ROWS[:5]), tokenizer_file("byte_bpe_50k.json"), 2, 99)
    )
)
def test_whitespace_sensitive_tokenizer_requires_full_text_encoding(spark, outcome):
    assert [row["ids"] for row in outcome] == [
        ids.tobytes() for ids in token_ids(ODD[:5], "byte_bpe_50k.json")
    ]
    with pytest.raises(ValueError, match="white space"):
        tokenize(
            documents(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            2,
            99,
            word_by_word=True,
        )


@with_job_outcome(
    lambda spark: pack(
        tokenize(documents(spark, []), tokenizer_file(), 2, 8), 8
    ).collect()
)
def test_pack_accepts_empty_input_and_rejects_invalid_lengths(spark, outcome):
    assert outcome == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(
            make_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, start long, length long",
            ),
            8,
        )


@pytest.fixture(scope="module")
def definition():
    return Path(tokenizer_file()).read_text("utf-8")


@pytest.fixture(scope="module")
def simplifying_encoder(definition):
    return WordEncoder(definition, simplify=True)


EDGE_CASE_FRAGMENTS = [
    *"aAHIJTWsz,.'1 \n<éßσςıж\u0301\u0307\u0308\u030c\u0331",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
def test_simplification_preserves_token_ids(simplifying_encoder, text):
    texts = pa.array([text.encode()])
    assert np.array_equal(
        simplifying_encoder.encode(texts)[0],
        TextEncoder.encode(simplifying_encoder, texts)[0],
    )


def test_word_cache_handles_hash_collisions_and_memory_limit(monkeypatch, definition):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 6)
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 20_000)
    encoder = WordEncoder(definition, simplify=False)
    for seed in range(12):
        texts = pa.array(
            [
                generate_text(seed, 150).encode(),
                None,
                generate_text(seed % 2, 40, "cc").encode(),
            ]
        )
        assert all(
            map(
                np.array_equal,
                encoder.encode(texts),
                TextEncoder.encode(encoder, texts),
            )
        )


LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4)


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 70))
def test_subset_sum_matches_brute_force(length_counts, capacity):
    totals = [
        np.dot(counts, list(length_counts))
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    ]
    subset = solve_subset_sum(length_counts, capacity)
    assert sum(subset.elements()) == max(
        total for total in totals if total <= capacity
    ) and subset <= Counter(length_counts)


@settings(deadline=None)
@given(LENGTH_HISTOGRAMS, st.sampled_from([1, 10**12]))
def test_bounded_number_of_patterns_covers_each_piece_once(length_counts, scale):
    histogram = Counter(
        {length: count * scale for length, count in length_counts.items()}
    )
    used_counts = Counter()
    patterns = list(generate_min_slack_patterns(histogram, 40))
    for pattern, n_sequences in patterns:
        assert sum(pattern.elements()) <= 40
        used_counts.update(
            {length: count * n_sequences for length, count in pattern.items()}
        )
    assert used_counts == histogram and len(patterns) <= 3 * len(length_counts)
