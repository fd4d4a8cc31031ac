"""News classifiers on edge-case data, and the end-to-end experiment on the sample tables."""

from dataclasses import replace

import numpy as np
import pytest

from tapewise.models.ensembles import Boosting
from tapewise.queries import news, news_sql, streams
from tapewise.sources.tables import load_table, save_table
from tests.helpers import reference_probabilities, run_sql, to_pandas, to_tuples

EMBEDDING_COLUMNS = [f"text_emb_{dim}" for dim in range(16)]


@pytest.fixture(scope="module")
def articles(odd_dir):
    sql = f"FROM ({news_sql.TIME_SPLIT}) JOIN ({news_sql.ARTICLE_EMBEDDINGS}) USING (news_id, symbol, time_published)"
    return run_sql(odd_dir, sql).to_pandas().sort_values("news_id", ignore_index=True)


def reference_softmax_predictions(train, rows, weights=None, scale=True):
    classes, class_indices = np.unique(train.label, return_inverse=True)
    probabilities = reference_probabilities(
        train, rows, EMBEDDING_COLUMNS, class_indices, weights, len(classes), scale
    )
    return classes[probabilities.argmax(axis=1)].tolist(), probabilities.max(axis=1)


def assert_balanced_optimum(result, articles):
    train = articles[articles.split == "subtrain"]
    labels, probabilities = reference_softmax_predictions(
        train, articles, train.class_weight
    )
    scored = to_pandas(result, "news_id").set_index("news_id", verify_integrity=True)
    assert scored.prediction[articles.news_id].tolist() == labels
    np.testing.assert_allclose(
        scored.probability[articles.news_id], probabilities, atol=1e-7
    )


@pytest.mark.runs(query=streams.stream_news_scoring, on="odd_dir")
def test_stream_scores_every_row_with_saved_softmax_model(result, articles, odd_dir):
    assert len(result) == len(run_sql(odd_dir, "FROM news_articles"))
    assert_balanced_optimum(result, articles)


@pytest.mark.runs(query=news.news_stratified_split, on="odd_dir")
def test_stratified_split_holds_out_20_percent_per_label(result, articles):
    split_pdf = to_pandas(result, "news_id")
    assert split_pdf[["news_id", "label"]].equals(articles[["news_id", "label"]])
    assert all(
        abs((rows.split == "test").sum() - len(rows) / 5) < 1
        for _, rows in split_pdf.groupby("label")
    )
