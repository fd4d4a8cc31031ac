"""Tests for the corpus pipeline, where each stage consumes the output of the previous stage."""

from collections import Counter

import pandas as pd
import pytest

from corpus_pipeline import (
    STAGES,
    keep_known_languages,
    mix_sources,
    pack_sequences,
    run_pipeline,
)
from tapewise.session import work_folder
from tapewise.sources.tables import stage
from tests.llm.corpus import (
    with_job_outcome,
    documents,
    perturb_text,
    generate_text,
    records,
)
from tests.llm.test_packing import assert_packed

PASSAGE = generate_text(0, 60)
CLEAN_DOCS = [
    (seed, generate_text(seed, 150, lang), lang, f"site{seed % 3}")
    for seed, lang in enumerate(["aa", "bb"] * 30, 1)
]
INJECTED_DOCS = [
    (100, None, None, None),
    (101, "", "aa", "site0"),
    (102, "1234 5678", "aa", "site0"),
    (200, *CLEAN_DOCS[0][1:]),
    (201, perturb_text(CLEAN_DOCS[1][1], 0, 1), "bb", None),
    (300, f"{generate_text(300, 99)}\t{PASSAGE}", None, None),
    (301, f"{generate_text(301, 99)} {PASSAGE}", "aa", "site1"),
    (400, generate_text(400, 60_000), "aa", "site2"),
    (None, generate_text(401, 50), "aa", "site2"),
    CLEAN_DOCS[5],
]


def make_pipeline_job(rows):
    def run_stages(spark):
        stage_dfs = [documents(spark, rows)]
        for name, transform in STAGES:
            stage_dfs.append(stage(transform(spark, stage_dfs[-1], ""), name))
        return [df.dtypes for df in stage_dfs], [records(df) for df in stage_dfs]

    return run_stages


planted = make_pipeline_job(CLEAN_DOCS + INJECTED_DOCS)


@with_job_outcome(planted)
def test_removes_injected_defects_and_keeps_clean_documents(outcome):
    inputs, lang_filtered, doc_deduped, span_deduped = (
        {row["doc_id"]: row for row in rows} for rows in outcome[1][:4]
    )
    assert lang_filtered == {
        doc_id: row for doc_id, row in inputs.items() if doc_id not in (100, 101, 102)
    }
    assert doc_deduped == {
        doc_id: row for doc_id, row in lang_filtered.items() if doc_id not in (200, 201)
    }
    assert span_deduped == doc_deduped | {
        301: doc_deduped[301] | {"text": generate_text(301, 99) + " "}
    }


@with_job_outcome(planted)
def test_near_duplicate_stage_removes_duplicate_rows(outcome):
    assert [
        sum(row["doc_id"] == CLEAN_DOCS[5][0] for row in rows)
        for rows in outcome[1][:4]
    ] == [2, 2, 1, 1]


def identify_without_labels(spark):
    rows = [
        (doc_id, text, None, source)
        for doc_id, text, _, source in CLEAN_DOCS[:3] + INJECTED_DOCS[:3]
    ]
    return records(keep_known_languages(spark, documents(spark, rows), ""))


@with_job_outcome(identify_without_labels)
def test_language_filter_keeps_prose_in_unlabelled_corpus(outcome):
    assert sorted(row["doc_id"] for row in outcome) == [1, 2, 3]


@with_job_outcome(planted)
def test_mix_upsamples_documents_and_is_fully_packed(outcome):
    dtypes, (*_, span_deduped, mixed, pieces) = outcome
    assert all(stage_dtypes == dtypes[0] for stage_dtypes in dtypes[:-1])
    assert (
        all(row in span_deduped for row in mixed)
        and max(Counter(row["doc_id"] for row in mixed).values()) == 2
    )
    assert_packed(pieces, [(row["doc_id"], row["text"]) for row in mixed], 4096)


def mixed_and_packed(spark):
    """Mix and pack sources with disjoint id and length ranges, so that sorting by either would separate them."""
    rows = [
        (n, "word " * (50 + n // 2000 * 300 + n % 97), "aa", f"site{n // 2000}")
        for n in range(6000)
    ]
    mixed_df = stage(mix_sources(spark, documents(spark, rows), ""), "mixed")
    return pd.DataFrame(records(pack_sequences(spark, mixed_df, "").drop("ids")))


@with_job_outcome(mixed_and_packed)
def test_first_tenth_of_sequences_matches_overall_source_proportions(outcome):
    first_tenth = outcome[outcome.sequence_id < outcome.sequence_id.max() / 10]
    actual, expected = (
        rows.groupby(rows.doc_id // 2000).length.sum() / rows.length.sum()
        for rows in (first_tenth, outcome)
    )
    assert actual.tolist() == pytest.approx(expected.tolist(), abs=0.03)


@with_job_outcome(mixed_and_packed)
def test_upsampled_copies_are_packed_in_different_sequences(outcome):
    assert (
        outcome.duplicated("doc_id").sum() > 1000
        and not outcome.duplicated(["doc_id", "sequence_id"]).any()
    )


def run_on_no_documents(spark):
    folder = work_folder(spark, "corpus")
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    return run_pipeline(spark, folder).collect()


@with_job_outcome(run_on_no_documents)
def test_empty_corpus_produces_no_pieces(outcome):
    assert outcome == []
