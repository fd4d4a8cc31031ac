"""Tests for language identification: held-out accuracy, the FTRL learner and calibration."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tapewise.llm import language, queries
from tapewise.llm.language import (
    HASH_BITS,
    HASH_MULTIPLIER,
    LanguageModel,
    fit_language_model,
    count_ngrams,
)
from tapewise.llm.linear import Ftrl, SparseRows, fit_platt, fit_temperature, softmax
from tapewise.session import work_folder
from tests.llm.corpus import (
    SYLLABLES,
    with_job_outcome,
    documents,
    generate_text,
    records,
    sample_folder,
    sample_rows,
)

TRAINING_ROWS = [
    (seed, generate_text(seed, 30, lang), lang)
    for lang in SYLLABLES
    for seed in range(60)
]
TRAINING_ROWS += [
    (None, generate_text(0, 9), "aa"),
    (100, None, "dd"),
    (101, "123", "dd"),
    (102, generate_text(1, 9), None),
    TRAINING_ROWS[0],
]
HELD_OUT_ROWS = [
    *(
        (seed, generate_text(seed, 8, lang), lang)
        for seed, lang in enumerate(list(SYLLABLES) * 5, 1000)
    ),
    (1, generate_text(1, 300, "aa") + " " + generate_text(2, 50_000, "bb"), "bb"),
    (2, generate_text(3, 20, "cc").upper(), "cc"),
    (None, generate_text(4, 20), "aa"),
    *(
        (doc_id, text, "und")
        for doc_id, text in enumerate([None, "", " \n", "12 ?! ½ ́"], 10)
    ),
]


def identified(spark):
    model = fit_language_model(
        documents(spark, TRAINING_ROWS), examples_per_language=40
    )
    path = work_folder(spark, "model")
    model.save(spark, path)
    held_out_df = documents(spark, HELD_OUT_ROWS)
    results = [
        model.identify(held_out_df),
        LanguageModel.load(spark, path).identify(held_out_df),
    ]
    return (
        model,
        *map(records, results),
        records(model.keep_identified(held_out_df, wanted=["aa", "bb"])),
    )


@with_job_outcome(identified)
def test_identifies_held_out_and_edge_case_texts(outcome):
    model, rows, _, _ = outcome
    assert model.languages == ("aa", "bb", "cc") and len(rows) == len(HELD_OUT_ROWS)
    assert all(row["lang_pred"] == row["lang"] for row in rows)
    assert all(
        row["score"] == 0 if row["lang"] == "und" else 0.5 < row["score"] <= 1
        for row in rows
    )


def reference_ngram_counts(text):
    """Count the hashed n-grams of up to three characters in a text, without vectorization."""
    codes = [ord(x.lower()) if x.isalpha() else 0 for x in f"  {text}    "]
    counts = Counter()
    for start in range(len(codes) - 2):
        state = 1
        for code in codes[start : start + 3]:
            state = (state ^ state >> 15 ^ code << 8) * HASH_MULTIPLIER % 2**32
            counts[state >> 32 - HASH_BITS] += 1
    return counts


@with_job_outcome(identified)
def test_idf_and_scores_match_reference_implementation(outcome):
    model = outcome[0]
    train_texts = [text for _, text, lang in TRAINING_ROWS if lang in SYLLABLES]
    doc_freqs = Counter(
        feature for text in train_texts for feature in reference_ngram_counts(text)
    )
    idf = {
        feature: 1 + math.log((1 + len(train_texts)) / (1 + doc_freqs[feature]))
        for feature in sorted(doc_freqs)
    }
    assert {
        feature: model.idf[feature] for feature in np.flatnonzero(model.idf)
    } == pytest.approx(idf)
    for row in (row for row in outcome[1] if row["lang"] != "und"):
        counts = reference_ngram_counts(row["text"])
        vector = np.array(
            [
                (1 + math.log(counts[key])) * value if key in counts else 0
                for key, value in idf.items()
            ]
        )
        probabilities = softmax(
            vector / np.linalg.norm(vector) @ model.weights[1:] / model.temperature
        )
        assert row["lang_pred"] == model.languages[probabilities.argmax()]
        assert row["score"] == pytest.approx(probabilities.max(), rel=1e-4)


@with_job_outcome(identified)
def test_tie_resolves_to_first_language(outcome, spark):
    row = (
        replace(outcome[0], weights=0 * outcome[0].weights)
        .identify(documents(spark, [(1, "ung")]))
        .first()
    )
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(1 / 3))


def identified_among_stray_labels(spark):
    mislabelled_rows = [
        (seed, generate_text(seed, 30), f"typo{seed}") for seed in range(200, 600)
    ]
    model = fit_language_model(documents(spark, TRAINING_ROWS + mislabelled_rows))
    return model.languages, records(model.identify(documents(spark, HELD_OUT_ROWS)))


@with_job_outcome(identified_among_stray_labels)
def test_identifies_common_languages_despite_many_noisy_labels(outcome):
    assert outcome[0] == (
        "aa",
        "bb",
        "cc",
        *(f"typo{seed}" for seed in range(200, 453)),
    )
    assert all(row["lang_pred"] == row["lang"] for row in outcome[1])


@with_job_outcome(identified)
def test_save_and_load_preserves_predictions(outcome):
    assert outcome[1] == outcome[2]


@with_job_outcome(identified)
def test_filter_returns_rows_in_requested_languages_unchanged(outcome):
    assert [(row["doc_id"], row["text"], row["lang"]) for row in outcome[3]] == [
        r for r in HELD_OUT_ROWS if r[2] in "aabb"
    ]
    assert {row["score"] for row in outcome[3]} == {"extra"}


def identified_without_training(spark):
    model = fit_language_model(documents(spark, []))
    return (
        records(model.identify(documents(spark, HELD_OUT_ROWS))),
        model.identify(documents(spark, [])).collect(),
    )


@with_job_outcome(identified_without_training)
def test_empty_tables(outcome):
    assert {(row["lang_pred"], row["score"]) for row in outcome[0]} == {
        ("und", 0)
    } and outcome[1] == []


@with_job_outcome(
    lambda spark: records(
        fit_language_model(docs := documents(spark, [(1, "kalo")])).identify(docs)
    )
)
def test_model_trained_on_single_document_predicts_its_language(outcome):
    assert [(row["lang_pred"], row["score"]) for row in outcome] == [("aa", 1)]


@with_job_outcome(
    lambda spark: records(queries.language_predictions(spark, sample_folder()))
)
def test_held_out_accuracy_on_sample_corpus(outcome):
    languages = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    assert sorted(row["doc_id"] for row in outcome) == sorted(languages)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in outcome
    )
    held_out = [row for row in outcome if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == languages[row["doc_id"]] for row in held_out]
    )
    assert accuracy > 0.98 and np.mean(
        [row["score"] for row in held_out]
    ) == pytest.approx(accuracy, abs=0.03)


def test_training_shuffle_size_grows_at_most_linearly_with_language_count(
    spark, monkeypatch
):
    learner = Ftrl()
    shuffle_bytes = []
    shard_changes = language.shard_changes

    def record_shuffle_bytes(examples, shards, rule, state, epoch):
        changes_df = shard_changes(examples, shards, rule, state, epoch)
        if rule is learner:
            shuffle_bytes.append(
                changes_df.selectExpr("sum(octet_length(changes))").first()[0]
            )
        return changes_df

    monkeypatch.setattr(language, "shard_changes", record_shuffle_bytes)
    for num_languages in (4, 64):
        columns = (
            "id AS doc_id",
            "concat('ka', char(97 + id % 23)) AS text",
            f"string(id % {num_languages}) AS lang",
        )
        fit_language_model(
            spark.range(2000 * num_languages).selectExpr(*columns),
            epochs=1,
            learner=learner,
        )
    assert shuffle_bytes[1] <= 64 / 4 * shuffle_bytes[0]


def test_ngrams_do_not_depend_on_neighbouring_texts():
    single = count_ngrams(pa.array([b"Abab"]), 3)[0]
    batched = count_ngrams(pa.array([b"\xff", b"aBAB", b"x"]), 3)[0]
    row_slice = slice(*batched.offsets[1:3])
    assert batched.features[row_slice].tolist() == single.features.tolist()
    assert batched.values[row_slice].tolist() == single.values.tolist()


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.3, beta=1.0, l1=0.8, l2=0.5)
    dense = (rng.random((60, 4)) * [1, 1, 1, 0.05]).astype(np.float32)
    labels = dense.argmax(axis=1)
    state = learner.new_state(4, 3)
    learner.learn(
        state,
        SparseRows(np.tile(np.arange(4), 60), dense.ravel(), np.arange(61) * 4),
        labels,
        range(60),
    )

    def compute_weight(z, n):
        return (
            0.0
            if abs(z) <= 0.8
            else -(z - math.copysign(0.8, z)) / ((1.0 + math.sqrt(n)) / 0.3 + 0.5)
        )

    z, n = np.zeros((2, 4, 3))
    for row, label in zip(dense, labels):
        weights = np.vectorize(compute_weight)(z, n)
        gradient = np.outer(row, softmax(row @ weights) - np.eye(3)[label])
        z, n = (
            z + gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / 0.3 * weights,
            n + gradient**2,
        )
    np.testing.assert_allclose(
        learner.weights(state), np.vectorize(compute_weight)(z, n), atol=1e-5
    )
    assert learner.weights(state)[:3].any() and not learner.weights(state)[3].any()


def test_calibration_recovers_known_parameters():
    rng = np.random.default_rng(0)
    scores = 2 * rng.standard_normal((20_000, 3))
    labels = (scores + rng.gumbel(size=scores.shape)).argmax(axis=1)
    assert fit_temperature(5 * scores, labels) == pytest.approx(5, rel=0.05)
    binary_labels = (
        scores @ [1.5, -0.5, 0] + 1 + rng.logistic(size=len(scores)) > 0
    ).astype(int)
    np.testing.assert_allclose(
        fit_platt(scores, binary_labels), [1.5, -0.5, 0, 1], atol=0.08
    )
