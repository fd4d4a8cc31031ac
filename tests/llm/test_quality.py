"""Tests for the quality rules (against reference counts and brute force) and the classifier (by held-out accuracy)."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tapewise.llm import queries
from tapewise.llm.cotraining import CoTrainingConfig, score_quality
from tapewise.llm.outliers import (
    STATISTICS,
    QualityRules,
    apply_quality_rules,
    chi_square_quantile,
    consistency_factor,
    whitening_to_covariance,
    fit_robust_profiles,
    fit_fast_mcd,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    with_job_outcome,
    documents,
    generate_text,
    records,
    sample_folder,
    sample_rows,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, quality int"
COVARIANCE_FLOOR = np.diag(np.linspace(0.001, 0.5, len(STATISTICS)))


def make_corrupted_text(seed, n_words=80):
    """Generate synthetic, deliberately corrupted text."""
    return " ".join(
        word.upper() + "###" for word in split_words(generate_text(seed, n_words))
    )


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


ODD = [
    None,
    "",
    " \n \n \n",
    "a\na\n a\n\n\nb\r\nb",
    "x x x",
    "x x x x",
    "é😀\xa0<b> &",
]
ODD += ["p q r s p q r", generate_text(0, 70_000)]
ROWS = [
    *((doc_id, text, None, None) for doc_id, text in enumerate(ODD)),
    *(
        (seed, generate_text(seed, 60 + seed % 200), "aa", "web")
        for seed in range(100, 260)
    ),
    *((seed, make_corrupted_text(seed), "aa", "web") for seed in range(300, 340)),
    *((seed, make_corrupted_text(seed), "aa", "forum") for seed in range(400, 520)),
    (600, generate_text(600, 90), "aa", "forum"),
    *(
        (seed, generate_text(seed, 90, "bb"), "bb", f"site{seed % 9}")
        for seed in range(700, 820)
    ),
    (900, make_corrupted_text(900), "bb", None),
    *[(None, generate_text(1, 90, "bb"), "bb", None)] * 2,
]


def judged(spark):
    return records(apply_quality_rules(documents(spark, ROWS)))


@with_job_outcome(judged)
def test_counts_match_reference_on_edge_case_texts(outcome):
    texts = {row[0]: row[1] for row in ROWS}
    assert len(outcome) == len(ROWS)
    assert all(
        tuple(row[name] for name in BASE_COLUMNS) == base_counts(texts[row["doc_id"]])
        for row in outcome
    )
    assert not any(row["kept"] for row in outcome if row["base_failed"])


@with_job_outcome(judged)
def test_detects_outliers_within_each_peer_group(outcome):
    rows = {row["doc_id"]: row for row in outcome if not row["base_failed"]}
    assert {doc_id for doc_id, row in rows.items() if not row["kept"]} - set(
        range(len(ODD))
    ) == {*range(300, 340), 600, 900}
    assert [rows[doc_id]["peers"] for doc_id in (100, 700, 8)] == [
        '{"lang":"aa","source":"web"}',
        '{"lang":"bb","source":"site7"}',
        '{"lang":null,"source":null}',
    ]


def reference_distances(rows):
    """Compute each row's squared Mahalanobis distance, holding each group in a single NumPy array."""
    words = rows.n_words
    chars = rows.word_chars
    lines = rows.n_line_breaks + 1
    counts = rows[
        [
            "n_symbols",
            "n_punctuation",
            "n_upper",
            "n_digits",
            "n_dup_lines",
            "n_repeat_words",
        ]
    ].to_numpy()
    totals = np.column_stack([chars, chars, chars, chars, lines, words])
    points = np.column_stack(
        [np.log([words, chars / words, words / lines]).T, np.sqrt(counts / totals)]
    )
    noise = np.exp(
        -np.log(np.column_stack([words, chars, lines, 4 * totals])).mean(axis=0)
    )
    geomean_squares = np.exp(np.ma.log(points**2).mean(axis=0)).filled(0)
    covariance_floor = np.diag(noise + (points == 0).mean(axis=0) * geomean_squares / 4)

    def squared_mahalanobis(members, centre, covariance):
        return (
            (members - centre)
            @ np.linalg.inv(covariance + covariance_floor)
            * (members - centre)
        ).sum(axis=1)

    def fit_profile(members):
        raw_mcd = fit_fast_mcd(
            members, covariance_floor, math.ceil(2 * len(members) / 3), 30
        )
        inliers = members[
            squared_mahalanobis(members, *raw_mcd)
            <= consistency_factor(2 / 3) * chi_square_quantile(0.975, 9)
        ]
        return np.vstack(
            [
                inliers.mean(axis=0),
                consistency_factor(0.975) * np.cov(inliers.T, bias=True),
            ]
        )

    distances = np.zeros(len(rows))
    for (lang, _), group_indices in rows.groupby(["lang", "source"]).indices.items():
        profile = fit_profile(points)
        for members in (points[rows.lang == lang], points[group_indices]):
            profile += (fit_profile(members) - profile) / (1 + (30 / len(members)) ** 2)
        distances[group_indices] = squared_mahalanobis(
            points[group_indices], profile[0], profile[1:]
        )
    return distances


@with_job_outcome(judged)
def test_distances_and_kept_flags_match_reference(outcome):
    groups = {
        doc_id: {"lang": str(lang), "source": str(source)}
        for doc_id, _, lang, source in ROWS
    }
    rows = pd.DataFrame(
        row | groups[row["doc_id"]] for row in outcome if not row["base_failed"]
    )
    expected = reference_distances(rows)
    np.testing.assert_allclose(rows.distance, np.sqrt(expected), rtol=0.01)
    assert rows.kept.tolist() == (expected <= chi_square_quantile(1 - 1e-6, 9)).tolist()


def make_outlier_rejection_job(n_docs, n_outliers):
    rows = [
        (
            seed,
            (
                make_corrupted_text(seed)
                if seed < n_outliers
                else generate_text(seed, 60 + seed)
            ),
        )
        for seed in range(n_docs)
    ]
    return lambda spark: {
        row.doc_id
        for row in apply_quality_rules(documents(spark, rows)).collect()
        if not row.kept
    }


@with_job_outcome(
    lambda spark: [
        make_outlier_rejection_job(n_docs, 10)(spark) for n_docs in (99, 100)
    ]
)
def test_adding_one_document_does_not_change_outliers(outcome):
    assert outcome == [set(range(10))] * 2


@with_job_outcome(make_outlier_rejection_job(7, 2))
def test_detects_outliers_in_small_corpus(outcome):
    assert outcome == {0, 1}


def judged_copies(spark):
    datasets = [], [*[(1, make_corrupted_text(1))] * 10, (2, "")]
    return [apply_quality_rules(documents(spark, rows)).collect() for rows in datasets]


@with_job_outcome(judged_copies)
def test_handles_empty_input_and_duplicates_tied_at_mcd_cutoff(outcome):
    results = sorted((row.doc_id, row.kept, row.distance) for row in outcome[1])
    assert outcome[0] == [] and results == [
        *[(1, True, pytest.approx(0, abs=1e-9))] * 10,
        (2, False, None),
    ]


def test_fast_mcd_finds_minimum_determinant_subset():
    points = (
        np.random.default_rng(0).standard_normal((14, len(STATISTICS)))
        * COVARIANCE_FLOOR.diagonal() ** 0.5
    )
    points[:4] += 5 * COVARIANCE_FLOOR.diagonal() ** 0.5
    subsets = [points[list(indices)] for indices in combinations(range(14), 10)]
    best_subset = min(
        subsets,
        key=lambda subset: np.linalg.det(
            np.cov(subset.T, bias=True) + COVARIANCE_FLOOR
        ),
    )
    np.testing.assert_allclose(
        fit_fast_mcd(points, COVARIANCE_FLOOR, 10, 30)[0], best_subset.mean(axis=0)
    )


def profile_of_a_spoiled_normal_group(spark):
    points = 3 * np.random.default_rng(1).standard_normal((8000, len(STATISTICS)))
    points[:1600] += 12
    schema = ", ".join(
        ["peers string", "doc_id long", *(f"{name} double" for name in STATISTICS)]
    )
    vectors_df = make_df(
        spark,
        [("all", doc_id, *point) for doc_id, point in enumerate(points.tolist())],
        schema,
    )
    return fit_robust_profiles(
        vectors_df, COVARIANCE_FLOOR, QualityRules(start_rows=60)
    ).first()


@with_job_outcome(profile_of_a_spoiled_normal_group)
def test_full_data_iterations_refine_small_sample_estimate(outcome):
    np.testing.assert_allclose(outcome.centre, 0, atol=0.15)
    np.testing.assert_allclose(
        whitening_to_covariance(outcome.whitening) - COVARIANCE_FLOOR,
        9 * np.eye(len(COVARIANCE_FLOOR)),
        atol=0.8,
    )


@with_job_outcome(
    lambda spark: records(queries.quality_outliers(spark, sample_folder()))
)
def test_rules_match_counts_and_labels_on_sample_corpus(outcome):
    rows = {row["doc_id"]: row for row in outcome}
    assert {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in rows.items()
    } == {row["doc_id"]: base_counts(row["text"]) for row in sample_rows("documents")}
    labelled = [
        (rows[label["doc_id"]], label["quality"]) for label in sample_rows("labels")
    ]
    assert (
        np.mean(
            [
                row["kept"] == quality
                for row, quality in labelled
                if not row["base_failed"]
            ]
        )
        > 0.99
    )


def scored_from_half_the_labels(spark):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_folder(), name)
        for name in ("documents", "labels")
    )
    return records(score_quality(docs_df, labels_df.where("doc_id % 2 = 0")))


@with_job_outcome(scored_from_half_the_labels)
def test_classifier_held_out_accuracy(outcome):
    kept_by_id = {row["doc_id"]: row["kept"] for row in outcome}
    held_out = [label for label in sample_rows("labels") if label["doc_id"] % 2]
    assert len(kept_by_id) == len(outcome) == len(sample_rows("documents"))
    assert (
        np.mean([kept_by_id[label["doc_id"]] for label in held_out if label["quality"]])
        > 0.98
    )
    assert (
        np.mean(
            [kept_by_id[label["doc_id"]] for label in held_out if not label["quality"]]
        )
        < 0.2
    )


@with_job_outcome(lambda spark: records(queries.quality_scores(spark, sample_folder())))
def test_query_scores_all_documents_and_agrees_with_labels(outcome):
    kept_by_id = {row["doc_id"]: row["kept"] for row in outcome}
    assert sorted(row["doc_id"] for row in outcome) == sorted(
        row["doc_id"] for row in sample_rows("documents")
    )
    assert (
        np.mean(
            [
                kept_by_id[label["doc_id"]] == label["quality"]
                for label in sample_rows("labels")
            ]
        )
        > 0.95
    )


def scored_with_and_without_rounds(spark):
    """Return the content scores after zero and one co-training rounds.

    Only the source indicates the quality of the unlabelled words, and only those words can classify the last two rows.
    """
    vocabularies = {
        (0, 0): "bad junk",
        (1, 0): "top text",
        (0, 1): "ill spam",
        (1, 1): "apt gold",
    }
    vocab_keys = [(doc_id % 2, int(doc_id >= 200)) for doc_id in range(600)]
    rows = [
        (doc_id, vocabularies[key], "aa", f"site{key[0]}")
        for doc_id, key in enumerate(vocab_keys)
    ]
    docs_df = documents(
        spark, [*rows, (600, "ill spam", "aa", "new"), (601, "apt gold", "aa", "new")]
    )
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    scored_dfs = (
        score_quality(
            docs_df, labels_df, settings=CoTrainingConfig(rounds=rounds, confidence=0.9)
        )
        for rounds in (0, 1)
    )
    return [
        {row.doc_id: row.content_score for row in df.collect()} for df in scored_dfs
    ]


@with_job_outcome(scored_with_and_without_rounds)
def test_content_view_learns_new_words_from_page_view_pseudo_labels(outcome):
    baseline_scores, cotrained_scores = outcome
    assert baseline_scores[600] == pytest.approx(baseline_scores[601])
    assert cotrained_scores[600] < 0.2 and cotrained_scores[601] > 0.8


def scored_with_odd_labels(spark):
    labels = [
        *((doc_id, 1) for doc_id in range(100, 200)),
        *((doc_id, 0) for doc_id in range(300, 340)),
    ]
    labels += [(None, 1), (200, None), (201, 0), (201, 1), (100, 1), (5000, 0), (0, 1)]
    labels = with_clashing_columns(make_df(spark, labels, LABEL_SCHEMA))
    config = CoTrainingConfig(rounds=1)
    return records(
        score_quality(documents(spark, [*ROWS, ROWS[10]]), labels, settings=config)
    )


@with_job_outcome(scored_with_odd_labels)
def test_classifier_handles_edge_case_rows(outcome):
    scores = {row["doc_id"]: row["score"] for row in outcome}
    assert len(outcome) == len(ROWS) + 1 and [
        scores[doc_id] for doc_id in range(3)
    ] == [0, 0, 0]
    assert (
        min(scores[doc_id] for doc_id in range(200, 260))
        > 0.5
        > max(scores[doc_id] for doc_id in range(400, 520))
    )


def scored_without_labels(spark):
    return [
        score_quality(
            documents(spark, rows), make_df(spark, [], LABEL_SCHEMA)
        ).collect()
        for rows in ([], [(1, "a")])
    ]


@with_job_outcome(scored_without_labels)
def test_classifier_without_labels_or_documents(outcome):
    assert [list(map(tuple, rows)) for rows in outcome] == [
        [],
        [(1, 0.5, 0.5, 0.5, True)],
    ]
