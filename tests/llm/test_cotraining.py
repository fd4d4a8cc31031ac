"""Tests for co-training against a reference implementation with dict-based features. All texts are synthetic."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tapewise.llm.cotraining import CoTrainingConfig, score_quality
from tests.helpers import make_df
from tests.llm.corpus import with_job_outcome, documents, records, split_words

SETTINGS = CoTrainingConfig(rounds=2, pseudo_labels=1000, confidence=0.8)
VOCABULARIES = (
    "WIN $$$ 100% click! FREE #1 the of and".split(),
    "river stone valley light, winter the of and".split(),
)


def make_document(doc_id):
    rng, label = random.Random(doc_id), doc_id % 2
    words = [
        rng.choice(VOCABULARIES[label ^ (rng.random() < 0.2)])
        for _ in range(rng.randint(5, 40))
    ]
    return doc_id, " ".join(words), "aa", f"site{label ^ (rng.random() < 0.2)}"


ROWS = [make_document(doc_id) for doc_id in range(240)]
LABELS = {doc_id: doc_id % 2 for doc_id in range(80)}


def l2_normalize(features):
    norm = math.hypot(*features.values())
    return {name: value / norm for name, value in features.items()}


def content_view(text, *metadata):
    return l2_normalize(
        {
            word: 1 + math.log(count)
            for word, count in Counter(split_words(text.lower())).items()
        }
    )


def page_view(text, *metadata):
    words = split_words(text.lower())
    num_words = len(words) + 1
    num_chars = len("".join(words)) + 1
    char_classes = (
        "#*$%&|<>",
        string.punctuation,
        string.ascii_uppercase,
        string.digits,
        "\n",
    )
    layout = [
        math.log2(num_words),
        8 * math.log2(num_chars / num_words),
        8 * (len(set(words)) + 1) / num_words,
    ]
    layout += [
        math.log2(sum(map(text.count, char_class)) / num_chars + 1 / 256)
        for char_class in char_classes
    ]
    bins = [
        (index, width, value // width)
        for index, value in enumerate(layout)
        for width in (0.5, 2)
    ]
    return l2_normalize(dict.fromkeys(["bias", *metadata, *bins], 1))


def platt_scale(margins, held_out):
    """Fit Platt scaling on the held-out rows by gradient descent and return the log odds for all rows."""
    inputs = np.column_stack([*margins, np.ones(len(ROWS))])
    labels = np.array([LABELS[row] for row in held_out])
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2)
    )
    held_out_inputs = inputs[held_out]
    weights = np.zeros(len(margins) + 1)
    penalty = np.array([*[0.1] * len(margins), 1e-6])
    learning_rate = 4 / (held_out_inputs**2).sum()
    for _ in range(20_000):
        weights -= learning_rate * (
            held_out_inputs.T @ (1 / (1 + np.exp(-held_out_inputs @ weights)) - targets)
            + penalty * weights
        )
    return inputs @ weights


class ReferenceClassifier:
    """Follow-the-regularised-leader (FTRL) for the positive class. The negative class has the negated weights."""

    def __init__(self, view):
        self.rows = [view(*row[1:]) for row in ROWS]
        self.random = np.random.default_rng(SETTINGS.seed)
        self.sums = defaultdict(float)
        self.squares = defaultdict(float)

    def weight(self, name):
        learner, z = SETTINGS.learner, self.sums[name]
        thresholded = math.copysign(max(abs(z) - learner.l1, 0), -z)
        return thresholded / (
            (learner.beta + self.squares[name] ** 0.5) / learner.alpha + learner.l2
        )

    def margin(self, row):
        return 2 * sum(
            value * self.weight(name) for name, value in self.rows[row].items()
        )

    def study(self, examples):
        for row, label in (
            examples[index] for index in self.random.permutation(len(examples))
        ):
            error = 1 / (1 + math.exp(-self.margin(row))) - label
            for name, value in self.rows[row].items():
                squares = self.squares[name] + (error * value) ** 2
                sigma = (
                    squares**0.5 - self.squares[name] ** 0.5
                ) / SETTINGS.learner.alpha
                self.sums[name] += error * value - sigma * self.weight(name)
                self.squares[name] = squares
        return [self.margin(row) for row in range(len(ROWS))]


def reference_scores(sample_order):
    """Return the content, page and combined scores per row, given the sampling order of the labelled rows."""
    rows_by_class = [
        [row for row in sample_order if LABELS[row] == label] for label in (0, 1)
    ]
    held_out = [row for rows in rows_by_class for row in rows[3::4]]
    train_set = [
        (row, LABELS[row])
        for rows in rows_by_class
        for row in rows
        if row not in held_out
    ]
    models = [ReferenceClassifier(content_view), ReferenceClassifier(page_view)]
    # Each pass trains on the labelled rows plus pseudo-labels. The first has none, so it repeats the labelled rows.
    log_odds = [
        platt_scale([model.study(train_set + train_set)], held_out) for model in models
    ]
    threshold = math.log(SETTINGS.confidence / (1 - SETTINGS.confidence))

    def select_pseudo_labels(teacher, student):
        candidates = np.flatnonzero(
            (abs(teacher) >= threshold) & (student * np.sign(teacher) > -threshold)
        )
        assert len(LABELS) < len(candidates) < len(ROWS)
        return [(row, int(teacher[row] > 0)) for row in candidates if row not in LABELS]

    for _ in range(SETTINGS.rounds):
        pseudo_labels = select_pseudo_labels(
            log_odds[1], log_odds[0]
        ), select_pseudo_labels(log_odds[0], log_odds[1])
        log_odds = [
            platt_scale([model.study(train_set + examples)], held_out)
            for model, examples in zip(models, pseudo_labels)
        ]
    return 1 / (
        1 + np.exp(-np.column_stack([*log_odds, platt_scale(log_odds, held_out)]))
    )


def scored(spark):
    labels_df = make_df(spark, list(LABELS.items()), "doc_id long, quality int")
    sample_keys = labels_df.selectExpr(
        f"xxhash64({SETTINGS.seed}, doc_id)", "doc_id"
    ).collect()
    rows = records(
        score_quality(
            documents(spark, ROWS).repartition(3), labels_df, settings=SETTINGS
        )
    )
    return [doc_id for _, doc_id in sorted(sample_keys)], sorted(
        rows, key=lambda row: row["doc_id"]
    )


@with_job_outcome(scored)
def test_scores_match_reference_implementation(outcome):
    sample_order, rows = outcome
    expected = reference_scores(sample_order)
    scores = np.array(
        [[row["content_score"], row["page_score"], row["score"]] for row in rows]
    )
    assert scores == pytest.approx(expected, abs=1e-4)
    assert [row["kept"] for row in rows] == (expected[:, 2] >= 0.5).tolist()
