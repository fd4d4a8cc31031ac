"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

One linear classifier uses the *content* view: bag-of-words features. The other uses only the *page* view: metadata
and layout features. In each round both score the whole corpus, and a sample of each one's high-confidence predictions
on unlabelled documents becomes pseudo-labels for the other. A labelled holdout set is used to calibrate the two views
and combine them into one probability.

Spark extracts features once and scores the corpus in every round. The classifiers are updated on the driver,
using samples whose size is bounded by the settings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, inline
from pyspark.sql.types import NumericType

from tapewise.functions.sql import literal, quoted, aggregate_by
from tapewise.llm.arrays import lengths_to_parent_indices, scramble
from tapewise.llm.linear import Ftrl, SparseRows, fit_platt
from tapewise.llm.measures import count_characters
from tapewise.llm.sampling import bounded_sample
from tapewise.llm.texts import WordTokens, sliced_udf
from tapewise.sources.tables import stage

FEATURE_VIEWS = ("content", "page")
FEATURE_COLUMNS = tuple(
    f"{view}_{suffix}" for view in FEATURE_VIEWS for suffix in ("features", "values")
)
HASH_BITS = 18


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are used, with a quarter of each class held out for calibration.
    In each of the ``rounds``, a view pseudo-labels up to ``pseudo_labels`` documents per class whose calibrated
    probability is at least ``confidence``. ``metadata`` lists the columns used by the page view, if present.
    """

    metadata: Sequence[str] = ("source", "lang", "n_chars")
    max_labelled: int = 4000
    rounds: int = 3
    pseudo_labels: int = 250
    confidence: float = 0.95
    learner: Ftrl = Ftrl()
    seed: int = 0


def _extract_view_features(
    texts: pa.Array, metadata_hashes: pa.Array
) -> list[np.ndarray | pa.Array]:
    """Compute the ``has_words`` flag and ``FEATURE_COLUMNS`` from each text and its hashed metadata."""
    words = WordTokens(texts, lower=True)
    n_rows = len(texts)
    content = SparseRows.count(
        lengths_to_parent_indices(np.diff(words.bounds)),
        words.hashes() >> (64 - HASH_BITS),
        n_rows,
        HASH_BITS,
    )

    counts = count_characters(words)
    n_words = counts.pop("n_words")
    n_chars = counts.pop("word_chars") + 1
    type_token_ratio = (np.diff(content.offsets) + 1) / (n_words + 1)
    layout = [
        np.log2(n_words + 1),
        8 * np.log2(n_chars / (n_words + 1)),
        8 * type_token_ratio,
    ]
    layout += [np.log2(count / n_chars + 2**-8) for count in counts.values()]
    # Bin each metric at a fine and a coarse width, so that nearby values share a feature.
    bins = [
        np.floor(values / width).astype(np.int64)
        for values in layout
        for width in (0.5, 2)
    ]
    hashes = [
        *map(scramble, bins, range(len(bins))),
        *metadata_hashes.flatten().to_numpy().view(np.uint64).reshape(n_rows, -1).T,
    ]
    page = SparseRows.count(
        np.arange(n_rows), np.array(hashes) >> (64 - HASH_BITS), n_rows, HASH_BITS
    )
    return [
        n_words > 0,
        *content.normalized().to_arrow(),
        *page.normalized().to_arrow(),
    ]


def _build_feature_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    hash_exprs = ["0L"]
    for field in (docs.schema[name] for name in metadata_cols if name in docs.columns):
        column = quoted(field.name)
        binned = f"signum({column}) * rint(log2(abs(double({column})) + 1))"
        hash_exprs.append(
            f"xxhash64({literal(field.name)}, {binned if isinstance(field.dataType, NumericType) else column})"
        )
    extract_udf = sliced_udf(
        _extract_view_features,
        ", ".join(
            ["has_words boolean", *(f"{name} binary" for name in FEATURE_COLUMNS)]
        ),
    )
    features = extract_udf(
        F.expr("binary(text)"), F.expr(f"array({', '.join(hash_exprs)})")
    )
    return docs.select("doc_id", inline(array(features)))


class _ViewClassifier:
    """Linear classifier for one view. Stores ``weights`` for the log odds of good quality and its holdout log odds."""

    def __init__(self, view: str, settings: CoTrainingConfig, labelled: pa.Table):
        self.view = view
        self.learner = settings.learner
        self.random = np.random.default_rng(settings.seed)
        self.state = self.learner.new_state(2**HASH_BITS, 2)
        self.labelled = labelled.filter(~pc.field("held_back"))
        self.held_back = labelled.filter(pc.field("held_back"))
        self.study(self.labelled)

    def _rows(self, examples: pa.Table) -> SparseRows:
        return SparseRows.from_arrow(
            examples[f"{self.view}_features"], examples[f"{self.view}_values"]
        )

    def study(self, new_examples: pa.Table) -> None:
        """Train one epoch on ``new_examples``, mixed with ground-truth examples to prevent drift, then recalibrate."""
        columns = [*FEATURE_COLUMNS, "label"]
        examples = pa.concat_tables(
            [self.labelled.select(columns), new_examples.select(columns)],
            promote_options="default",
        )
        order = self.random.permutation(len(examples))
        self.learner.learn(
            self.state, self._rows(examples), examples["label"].to_numpy(), order
        )
        self.weights = self.learner.weights(self.state) @ np.float32([-1, 1])
        margins = self._rows(self.held_back).dot(self.weights)
        slope, self.intercept = _fit_calibration(
            margins[:, None], self.held_back["label"].to_numpy()
        )
        self.weights, self.held_back_odds = (
            self.weights * np.float32(slope),
            margins * slope + self.intercept,
        )


def _fit_calibration(margins: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit Platt scaling slopes and an intercept. Fall back to averaging the margins if the holdout set lacks a class."""
    if len(np.unique(labels)) < 2:
        return [1 / margins.shape[1]] * margins.shape[1] + [0.0]
    return fit_platt(margins, labels).tolist()


def _predict_log_odds(
    features_df: DataFrame, classifiers: Sequence[_ViewClassifier]
) -> DataFrame:
    """Predict each document's calibrated log odds, with one column per view."""
    broadcast_models = features_df.sparkSession.sparkContext.broadcast(
        [(clf.weights, clf.intercept) for clf in classifiers]
    )

    def score_batch(*columns: pa.Array) -> list[np.ndarray]:
        matrices = map(SparseRows.from_arrow, columns[0::2], columns[1::2])
        return [
            matrix.dot(weights) + intercept
            for matrix, (weights, intercept) in zip(matrices, broadcast_models.value)
        ]

    log_odds_udf = sliced_udf(
        score_batch, ", ".join(f"{view} double" for view in FEATURE_VIEWS), 2**22
    )
    return features_df.select(
        "doc_id", "has_words", inline(array(log_odds_udf(*FEATURE_COLUMNS)))
    )


def _collect_sample_features(features_df: DataFrame, sample_df: DataFrame) -> pa.Table:
    """Collect features for a bounded sample of ids to the driver, with one row per sample row."""
    aggregates = {"features": f"min(struct({', '.join(FEATURE_COLUMNS)}))"}
    deduplicated_df = aggregate_by(
        features_df.filter("has_words").join(broadcast(sample_df), "doc_id"),
        sample_df.columns,
        aggregates,
    )
    examples = deduplicated_df.select(*sample_df.columns, "features.*").toArrow()
    return examples.sort_by([(name, "ascending") for name in sample_df.columns])


def _collect_labelled_examples(
    features_df: DataFrame, resolved_labels: DataFrame, settings: CoTrainingConfig
) -> pa.Table:
    usable_labels = resolved_labels.filter("label IS NOT NULL").join(
        features_df.filter("has_words"), "doc_id", "left_semi"
    )
    sample_df = usable_labels.selectExpr(
        "label", f"xxhash64({settings.seed}, doc_id) AS lot", "doc_id"
    )
    examples = _collect_sample_features(
        features_df, sample_df.orderBy("lot").limit(settings.max_labelled)
    )
    labels = examples["label"].to_numpy()
    return examples.append_column(
        "held_back",
        [(np.arange(len(labels)) - np.searchsorted(labels, labels)) % 4 == 3],
    )


def _sample_pseudo_labels(
    log_odds: DataFrame, settings: CoTrainingConfig, round_index: int
) -> DataFrame:
    """Sample each ``teacher`` view's confident predictions, excluding those the other view confidently contradicts."""
    min_log_odds = literal(
        float(np.log(settings.confidence / (1 - settings.confidence)))
    )
    unpivot_expr = "stack(2, 'content', content, page, 'page', page, content) AS (teacher, own, other)"
    candidates = log_odds.selectExpr("doc_id", unpivot_expr).filter(
        f"abs(own) >= {min_log_odds} AND other * signum(own) > -{min_log_odds}"
    )
    candidates = stage(
        candidates.selectExpr("doc_id", "teacher", "int(own > 0) AS label"),
        "pseudo-labels",
    )
    sampling_key = f"{settings.seed}, {round_index}, teacher, doc_id"
    return bounded_sample(
        candidates, ["teacher", "label"], sampling_key, settings.pseudo_labels
    ).drop("draw")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on the 0/1 ``label_col`` column of ``labels``, joined on ``doc_id``, and score each untruncated ``text``.

    Returns one row per row of ``docs``: ``doc_id``, the probabilities ``content_score`` and ``page_score``, the
    combined ``score``, and a ``kept`` flag for whether it meets the threshold. Additional non-metadata columns
    are ignored, and null metadata is treated as its own category.

    A null or blank text scores 0 and is not kept. Null, conflicting and unmatched labels are ignored, and duplicate
    labels count once. Rows that share an id are all scored but form a single training example. Rows with a null id
    are scored but excluded from training. With no labels, every non-blank text scores 0.5. Empty input returns
    an empty DataFrame.
    """
    features_df = stage(_build_feature_views(docs, settings.metadata), "views")
    valid_labels = labels.filter(f"int({quoted(label_col)}) IN (0, 1)").selectExpr(
        "doc_id", f"int({quoted(label_col)}) AS mark"
    )
    resolved_labels = aggregate_by(
        valid_labels,
        ["doc_id"],
        {"label": "if(min(mark) = max(mark), min(mark), NULL)"},
    )
    labelled = _collect_labelled_examples(features_df, resolved_labels, settings)
    classifiers = [_ViewClassifier(view, settings, labelled) for view in FEATURE_VIEWS]

    for round_index in range(settings.rounds):
        log_odds = _predict_log_odds(
            features_df.filter("has_words AND doc_id IS NOT NULL"), classifiers
        )
        pseudo_labelled = _collect_sample_features(
            features_df,
            _sample_pseudo_labels(
                log_odds.join(valid_labels, "doc_id", "left_anti"),
                settings,
                round_index,
            ),
        )
        if not len(pseudo_labelled):
            break
        for clf in classifiers:
            clf.study(pseudo_labelled.filter(pc.field("teacher") != clf.view))

    holdout_log_odds = np.column_stack([clf.held_back_odds for clf in classifiers])
    *slopes, intercept = _fit_calibration(
        holdout_log_odds, classifiers[0].held_back["label"].to_numpy()
    )
    combined_expr = " + ".join(
        [
            *(
                f"{literal(slope)} * {view}"
                for slope, view in zip(slopes, FEATURE_VIEWS)
            ),
            literal(intercept),
        ]
    )
    log_odds = {
        **{f"{view}_score": view for view in FEATURE_VIEWS},
        "score": combined_expr,
    }
    score_exprs = [
        f"if(has_words, 1 / (1 + exp(-({expr}))), 0) AS {name}"
        for name, expr in log_odds.items()
    ]
    scored_df = _predict_log_odds(features_df, classifiers).selectExpr(
        "doc_id", *score_exprs, "has_words"
    )
    return scored_df.selectExpr(
        "doc_id",
        *log_odds,
        f"has_words AND score >= {literal(float(threshold))} AS kept",
    )
