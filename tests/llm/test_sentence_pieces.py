"""Tests that priority-queue BPE produces the same ids as the sentencepiece library and decodes to the same texts."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tapewise.llm import queries
from tapewise.llm.sentence_pieces import (
    UNUSED,
    USER_DEFINED,
    PieceCodec,
    SentencePieceTokenizer,
    merge_pairs,
)
from tests.helpers import make_df, get_physical_plan
from tests.llm.corpus import (
    with_job_outcome,
    documents,
    generate_text,
    records,
    sample_folder,
    sample_rows,
)

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_FILE)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " " * 37 + "indented  twice ",
    "<s> and </s>, <unk> or <0x41>",
    "a ▁marked▁▁ space",
    "tabs\tand\r\nbreaks\x00\x7f",
    "東京 🙂 𝔘 é ΟΔΟΣ �﻿",
    "12345.678",
    "a" * 30_001,
    "international" * 3000,
    generate_text(1, 60_000, "cc"),
]

# Serialised trainer specs that set the model type to unigram and BPE, respectively.
UNIGRAM = b"\x12\x02\x18\x01"
MERGES = b"\x12\x02\x18\x02"


def piece(text, score, piece_type):
    """Serialise one vocabulary piece. When appended to a model, it gets the next id."""
    body = b"\x0a%c%b\x15%b\x18%c" % (
        len(text.encode()),
        text.encode(),
        struct.pack("<f", score),
        piece_type,
    )
    return b"\x0a%c%b" % (len(body), body)


def tiny_model(scores):
    """Build a serialised BPE model with a synthetic vocabulary and no byte fallback."""
    return b"".join(
        [
            piece("<unk>", 0, 2),
            *(piece(text, score, 1) for text, score in scores.items()),
            MERGES,
        ]
    )


@pytest.fixture(scope="module")
def coder():
    return PieceCodec(Path(MODEL_FILE).read_bytes(), memory_bytes=20_000)


@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
)
def test_merge_pairs_matches_naive_bpe(text, costs):
    symbols = list(text)
    while pairs := [
        (costs[a + b], index)
        for index, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in costs
    ]:
        index = min(pairs)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert merge_pairs(text, costs) == symbols


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.text(" ▁theing.,\n=-é’"), min_size=1, max_size=5))
def test_encode_matches_sentencepiece_on_arbitrary_texts(coder, texts):
    assert coder.encode(pa.array(texts)).to_pylist() == REFERENCE_PROCESSOR.encode(
        texts
    )


def test_cache_is_cleared_when_full(coder):
    coder.encode(pa.array([generate_text(2, 2000)]))
    coder.encode(pa.array(["one word"]))
    assert sorted(coder.known) == [" one", " word"]


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback():
    model = tiny_model(
        {"▁a": -1, "ab": -1, "bb": -2, "▁ab": -3, "▁": -4, "a": -5, "b": -6}
    )
    texts = ["xyz", "qq", "  abbb  aéüb ab ", "", "z"]
    ids = PieceCodec(model).encode(pa.array(texts)).to_pylist()
    assert ids == SentencePieceProcessor(model_proto=model).encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.tuples(
            st.integers(-3, 0), st.sampled_from([1, 1, UNUSED, UNUSED, USER_DEFINED])
        ),
        min_size=6,
        max_size=40,
    ),
    st.lists(st.text("aabb é", min_size=8, max_size=60), min_size=1, max_size=8),
)
def test_encode_matches_sentencepiece_with_user_defined_and_unused_pieces(
    vocabulary, texts
):
    model = tiny_model({"c": -9}) + b"".join(
        piece(text, *entry) for text, entry in vocabulary.items()
    )
    ids = PieceCodec(model).encode(pa.array(texts)).to_pylist()
    assert ids == SentencePieceProcessor(model_proto=model).encode(texts)


def test_turn_markers_added_to_real_vocabulary_are_not_split(spark, tmp_path):
    # The markers and the chat turn are synthetic.
    markers = ["<turn>", "<turn>user", "</turn>", "(.*)"]
    text = "<turn>user hello</turn><turn>model(.*) there</tur"
    model_file = tmp_path / "chat.model"
    model_file.write_bytes(
        Path(MODEL_FILE).read_bytes()
        + b"".join(piece(x, 0, USER_DEFINED) for x in markers)
    )
    ids = (
        SentencePieceTokenizer(spark, model_file)
        .encode(make_df(spark, [(text,)], "text string"))
        .first()
        .ids
    )
    assert ids == SentencePieceProcessor(model_file=str(model_file)).encode(text)
    assert [token_id for token_id in ids if token_id >= 32000] == [
        32001,
        32002,
        32000,
        32003,
    ]


def test_encode_raises_on_mismatch_with_sentencepiece():
    codec = PieceCodec(Path(MODEL_FILE).read_bytes())
    del codec.costs[" the"]
    with pytest.raises(ValueError, match="disagrees with sentencepiece"):
        codec.encode(pa.array(["over the hill"]))


def test_rejects_unigram_model(spark, tmp_path):
    (tmp_path / "unigram.model").write_bytes(Path(MODEL_FILE).read_bytes() + UNIGRAM)
    with pytest.raises(ValueError, match="merge type"):
        SentencePieceTokenizer(spark, tmp_path / "unigram.model")


def odd_round_trips(spark):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (3, "x"), (None, "y")]
    )
    tokenizer = SentencePieceTokenizer(spark, MODEL_FILE)
    docs_df = docs_df.selectExpr("*", "0 AS IDS", "0 AS decoded")
    return records(tokenizer.encode(docs_df, with_decoded=True)), records(
        tokenizer.decode(tokenizer.encode(docs_df))
    )


@with_job_outcome(odd_round_trips)
def test_edge_case_rows_round_trip_in_one_and_two_passes(outcome):
    for rows in outcome:
        assert len(rows) == len(EDGE_CASE_TEXTS) + 3
        for row in rows:
            assert row["ids"] == REFERENCE_PROCESSOR.encode(row["text"] or "")
            assert row["decoded"] == (row["text"] or "").replace("▁", " ")
            assert row["a.b"] == "extra" and "IDS" not in row


def broken_input(spark):
    tokenizer = SentencePieceTokenizer(spark, MODEL_FILE)
    ids_df = make_df(
        spark,
        [(None,), ([],), ([1, 500, 2],), ([32000],), ([-1],), ([5, None],)],
        "ids array<long>",
    )
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(X'6162FF63') AS text")
    return (
        records(tokenizer.decode(ids_df)),
        tokenizer.encode(malformed_df).first().ids,
        tokenizer.encode(malformed_df.filter("false")).count(),
    )


@with_job_outcome(broken_input)
def test_handles_invalid_ids_invalid_utf8_and_empty_input(outcome):
    decoded, ids, count = outcome
    assert [row["decoded"] for row in decoded] == [
        None,
        "",
        REFERENCE_PROCESSOR.decode([1, 500, 2]),
        None,
        None,
        None,
    ]
    assert (ids, count) == (REFERENCE_PROCESSOR.encode("ab�c"), 0)


def sample_digests(spark):
    result_df = queries.sentence_piece_round_trip(spark, sample_folder())
    return get_physical_plan(result_df), records(result_df)


@with_job_outcome(sample_digests)
def test_query_matches_sentencepiece_on_full_documents(outcome):
    def build_expected_row(row):
        ids = REFERENCE_PROCESSOR.encode(row["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        )
        return row["doc_id"], len(ids), *digests

    plan, rows = outcome
    assert sorted(tuple(row.values()) for row in rows) == sorted(
        map(build_expected_row, sample_rows("documents"))
    )
    assert plan.count("ArrowEvalPython") == 1
