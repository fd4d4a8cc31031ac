"""Tests for API responses, the news table and embeddings. All test data, valid or malformed, is synthetic."""

import datetime
import json
import os

import numpy as np
import pytest
from tapewise.operators import news
from tapewise.plans.news import labelled_articles, refresh_news
from tapewise.sources.tables import load_table, save_table
from tests.helpers import column, day, make_df, collect_sorted_rows

RESPONSE_SCHEMA = "fetch_id BIGINT, symbol STRING, payload STRING"


def item(title="T", score="0.5", **fields):
    mentions = [
        {
            "ticker": "AAA",
            "ticker_sentiment_score": score,
            "ticker_sentiment_label": "Bullish",
        }
    ]
    return {
        "title": title,
        "time_published": "20240102T133000",
        "ticker_sentiment": mentions,
        **fields,
    }


def make_payload(*items):
    return json.dumps({"feed": list(items)})


def make_responses(spark, *payloads, first_id=1):
    return make_df(
        spark,
        [(n, "AAA", payload) for n, payload in enumerate(payloads, first_id)],
        RESPONSE_SCHEMA,
    )


def mentioning_items(payload):
    """Return the indices of feed items that mention AAA, using a strict JSON parser."""

    def get_list_field(obj, key):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if isinstance(value, list) else []

    try:
        feed = get_list_field(json.loads(payload), "feed")
    except ValueError:
        return []
    mentions_per_item = (get_list_field(entry, "ticker_sentiment") for entry in feed)
    return [
        n
        for n, mentions in enumerate(mentions_per_item)
        if any(isinstance(m, dict) and m.get("ticker") == "AAA" for m in mentions)
    ]


def test_refresh_news_creates_table_and_upserts_without_duplicates(spark, output):
    def load_totals():
        return tuple(load_table(spark, f"{output}/reports/news_totals").first())

    refresh_news(
        make_responses(
            spark, make_payload(item("a", "0.1"), item("a", "0.2"), item("b"))
        ),
        output,
    )
    assert load_totals() == (3, 2, 2)
    updates_df = make_responses(
        spark, make_payload(item("b", None), item(None, time_published="")), first_id=2
    )
    merged_rows = collect_sorted_rows(
        refresh_news(updates_df, output).select(
            "title", "ticker_sentiment_score", "origin"
        )
    )
    assert (merged_rows, load_totals()) == (
        [("", 0.5, "inserted"), ("a", 0.2, "stored"), ("b", None, "updated")],
        (2, 1, 3),
    )
    rerun_rows = collect_sorted_rows(
        refresh_news(updates_df, output).select("title", "ticker_sentiment_score")
    )
    assert (rerun_rows, load_totals()) == ([row[:2] for row in merged_rows], (2, 0, 3))


def test_labelled_articles_requires_two_frequent_classes(spark):
    labels = ["Bullish", " Bullish\n", "Mixed", " ", None]
    articles = make_df(
        spark,
        [(day(0), label) for label in labels],
        "time_published DATE, ticker_sentiment_label STRING",
    )
    assert collect_sorted_rows(news.clean_labels(articles).select("label")) == [
        ("Bullish",),
        ("Bullish",),
        ("Mixed",),
    ]
    assert labelled_articles(articles).count() == 0


def test_label_count_columns_are_numbered_on_name_collision():
    assert news.label_count_columns(["Somewhat-Bullish", "Neutral"]) == [
        "somewhat_bullish",
        "neutral",
    ]
    assert news.label_count_columns(["Bullish", "bullish"]) == ["class_0", "class_1"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return make_df(
        spark,
        [("up", [1, 0]), ("down", [0, 4]), ("k", [9, 9])],
        "token STRING, weights ARRAY<FLOAT>",
    )


class LetterModel:
    """Stub model that uses each byte as its token ID and hidden state. Padding is NaN and must be masked out."""

    def __init__(self):
        self.batch_shapes = []

    def token_ids(self, texts):
        return [list(text.encode()) for text in texts]

    def hidden_states(self, ids, mask):
        self.batch_shapes.append(ids.shape)
        return np.where(mask == 1, ids, np.nan)[:, :, None]
