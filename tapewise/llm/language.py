"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. FTRL (follow-the-regularised-leader) then trains in
parallel on shards of a bounded sample, and the shard states are averaged after each epoch. A fifth of the sample is
held out for temperature scaling, which calibrates scores as probabilities. Inference is a single pass with no shuffle.
"""

import logging
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, desc, expr, inline, struct

from tapewise.functions.sql import literal, quoted, aggregate_by
from tapewise.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_binary_array,
)
from tapewise.llm.linear import Ftrl, SparseRows, fit_temperature, softmax
from tapewise.llm.sampling import bounded_sample
from tapewise.llm.texts import sliced_udf, iter_slices
from tapewise.session import run_concurrently
from tapewise.sources.tables import load_table, save_table, stage

log = logging.getLogger(__name__)

UNDETERMINED = "und"
HAS_LETTER = r"text RLIKE '\\p{L}'"
HASH_BITS = 18
SLICE_BYTES = 2**17

# Each shard emits updates for every language, so capping the shard count keeps total output linear in the languages.
SHARD_EXAMPLES = 500
MAX_SHARDS = 16

# State deltas are packed into binary rows of about this many values for the shuffle.
PACKED_VALUES = 2**16

# An odd multiplier near 2^32 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B1


def count_ngrams(texts: pa.Array, longest_ngram: int) -> tuple[SparseRows, np.ndarray]:
    """Return log-scaled counts of hashed n-grams for each UTF-8 text, and a mask of the texts that contain a letter.

    N-grams have 1 to ``longest_ngram`` characters. Letters are lowercased, and all other characters except combining
    marks map to the same separator.
    """
    padding = " " * max(longest_ngram - 1, 1)
    padded = [
        padding + (text or b"").decode(errors="replace") + padding
        for text in texts.to_pylist()
    ]
    lengths = [len(text) for text in padded]
    code_points = np.frombuffer(
        "".join([*padded, padding]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    histogram = np.bincount(code_points)
    lowercase_map = np.zeros(len(histogram), np.uint32)
    is_letter = np.zeros(len(histogram), bool)
    for code_point in np.flatnonzero(histogram).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    characters = lowercase_map[code_points]
    total_length = sum(lengths)
    features = np.empty((longest_ngram, total_length), np.uint32)
    hashes = np.ones(total_length, np.uint32)
    for position in range(longest_ngram):
        hashes = (
            hashes ^ hashes >> 15 ^ characters[position : position + total_length] << 8
        ) * HASH_MULTIPLIER
        features[position] = hashes >> (32 - HASH_BITS)
    has_letter = np.logical_or.reduceat(
        is_letter[code_points], lengths_to_offsets(lengths)[:-1]
    )
    return (
        SparseRows.count(
            lengths_to_parent_indices(lengths), features, len(texts), HASH_BITS
        ),
        has_letter,
    )


def _build_feature_index(idf: np.ndarray) -> np.ndarray:
    """Map n-grams seen in training to consecutive indices starting at 1. Unseen n-grams map to 0."""
    return (np.cumsum(idf > 0) * (idf > 0)).astype(np.uint32)


def _tf_idf(
    counts: SparseRows, idf: np.ndarray, feature_index: np.ndarray
) -> SparseRows:
    return replace(counts.normalized(idf), features=feature_index[counts.features])


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has one column per language. Row 0 is all zeros, then one row per n-gram with a positive ``idf``."""

    languages: tuple[str, ...]
    longest_ngram: int
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(
            (self.idf, _build_feature_index(self.idf), self.weights)
        )
        languages = np.array(self.languages, object)
        longest_ngram = self.longest_ngram
        temperature = self.temperature

        def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            if not len(languages):
                return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
            (idf, feature_index, weights), (counts, has_letter) = (
                broadcast_model.value,
                count_ngrams(texts, longest_ngram),
            )
            probs = softmax(
                _tf_idf(counts, idf, feature_index).dot(weights) / temperature
            )
            return (
                np.where(has_letter, languages[probs.argmax(axis=1)], UNDETERMINED),
                probs.max(axis=1) * has_letter,
            )

        return sliced_udf(predict, "lang_pred string, score double", SLICE_BYTES)(
            expr("binary(text)")
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language, ``lang_pred``, and its probability, ``score``, using only the full ``text``.

        Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages. Ties
        are broken by language name. All rows are retained, and existing columns with either name are replaced.
        """
        other_columns = [
            quoted(name)
            for name in docs.columns
            if name.lower() not in ("lang_pred", "score")
        ]
        return docs.select(
            *other_columns, inline(array(self._prediction(docs.sparkSession)))
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        wanted: Iterable[str] | None = None,
    ) -> DataFrame:
        """Filter to rows predicted as a ``wanted`` language (any by default) with probability at least ``min_score``.

        Texts that are null or have no letters are always dropped. A model with no languages cannot classify the
        remaining rows, so it retains them unless ``wanted`` is given.
        """
        if not self.languages and wanted is None:
            return docs.filter(HAS_LETTER)
        accepted = sorted(
            set(self.languages if wanted is None else wanted) - {UNDETERMINED}
        )
        predictions = docs.select(
            struct("*").alias("row"), self._prediction(docs.sparkSession).alias("guess")
        )
        is_accepted = col("guess.lang_pred").isin(accepted) & (
            col("guess.score") >= min_score
        )
        return predictions.filter(is_accepted).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table with one row per n-gram seen in training."""
        features = np.union1d(np.flatnonzero(self.idf), [0])
        weights = pa.array(
            self.weights[_build_feature_index(self.idf)[features]].tolist(),
            pa.list_(pa.float32()),
        )
        model_df = spark.createDataFrame(
            pa.table(
                {"feature": features, "idf": self.idf[features], "weights": weights}
            )
        )
        metadata_exprs = [
            f"cast({literal(self.languages)} AS array<string>) AS languages",
            f"{self.longest_ngram} AS longest_ngram",
            f"{literal(self.temperature)} AS temperature",
        ]
        save_table(model_df.selectExpr("*", *metadata_exprs), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        model_df = load_table(spark, path)
        metadata = model_df.first()
        table = model_df.select("feature", "idf", "weights").toArrow()
        idf = np.zeros(2**HASH_BITS, np.float32)
        idf[table["feature"]] = table["idf"]
        weights = np.zeros(
            (np.count_nonzero(idf) + 1, len(metadata.languages)), np.float32
        )
        weights[_build_feature_index(idf)[table["feature"]]] = table[
            "weights"
        ].to_pylist()
        return cls(
            tuple(metadata.languages),
            metadata.longest_ngram,
            idf,
            weights,
            metadata.temperature,
        )


def _compute_idf(labelled: DataFrame, num_docs: int, longest_ngram: int) -> np.ndarray:
    """Compute the smoothed IDF of each n-gram. Unseen n-grams get 0 so that they do not affect normalisation."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(2**HASH_BITS, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"], SLICE_BYTES)
        ):
            np.add.at(doc_freqs, count_ngrams(texts, longest_ngram)[0].features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = aggregate_by(
        partial_counts, ["feature"], {"holders": "sum(holders)"}
    ).toArrow()
    idf = np.zeros(2**HASH_BITS, np.float32)
    idf[totals["feature"].to_numpy()] = 1 + np.log(
        (1 + num_docs) / (1 + totals["holders"].to_numpy())
    )
    return idf


def shard_changes(
    examples: DataFrame, num_shards: int, learner: Ftrl, state: Broadcast, epoch: int
) -> DataFrame:
    """Train each shard from ``state`` and return its packed deltas, ``changes``, one row per ``part`` of the state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.value.copy()
        rows = SparseRows.from_arrow(shard["features"], shard["values"])
        learner.learn(
            local_state, rows, shard["label"].to_numpy(), np.argsort(shard["lot"])
        )
        local_state -= state.value
        deltas = to_binary_array(
            local_state.ravel(),
            np.append(np.arange(0, local_state.size, PACKED_VALUES), local_state.size),
        )
        return pa.table({"part": np.arange(len(deltas)), "changes": deltas})

    hashed = examples.selectExpr("*", f"xxhash64({epoch}, label, draw) AS lot")
    sharded = hashed.selectExpr(
        "*", f"int(pmod(lot, {num_shards})) AS shard"
    ).repartitionById(num_shards, "shard")
    return sharded.groupBy("shard").applyInArrow(
        train_shard, "part long, changes binary"
    )


def _train_epoch(
    examples: DataFrame, num_shards: int, learner: Ftrl, state: np.ndarray, epoch: int
) -> np.ndarray:
    """Train for one epoch and return the mean of the shards' final states."""

    def average_deltas(part: pa.Table) -> pa.Table:
        mean = (
            from_binary_array(part["changes"], np.float32)[0]
            .reshape(len(part), -1)
            .mean(axis=0, dtype=np.float64)
        )
        return pa.table(
            {"part": part["part"][:1], "changes": [mean.astype(np.float32).tobytes()]}
        )

    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    deltas = shard_changes(examples, num_shards, learner, broadcast_state, epoch)
    mean = (
        deltas.groupBy("part")
        .applyInArrow(average_deltas, deltas.schema)
        .toArrow()
        .sort_by("part")
    )
    broadcast_state.destroy()
    return (
        state + from_binary_array(mean["changes"], np.float32)[0].reshape(state.shape)
        if len(mean)
        else state
    )


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 2000,
    longest_ngram: int = 3,
    epochs: int = 3,
    learner: Ftrl = Ftrl(),
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, on at most ``examples_per_language`` full documents per language.

    Sampling is deterministic, based on a hash of ``doc_id`` and text. Rows with no language or no letters are
    skipped, duplicate rows each count, and other columns are ignored. If there are no usable rows, the model has no
    languages.

    ``max_languages`` limits the model size. If ``lang`` has more distinct values, as a dirty column may, only the
    most frequent are learned (ties broken by name) and a warning is logged. Rows with other values are skipped.
    """
    spark = docs.sparkSession
    labelled = docs.filter(f"lang IS NOT NULL AND {HAS_LETTER}")
    labelled = labelled.selectExpr(
        "doc_id", "string(lang) AS lang", "binary(text) AS text"
    )
    top_langs = (
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    lang_counts = top_langs[:max_languages].sort_by("lang")
    languages = tuple(lang_counts["lang"].to_pylist())
    if len(top_langs) > max_languages:
        log.warning(
            "The lang column has more than %d values. Only the commonest are learned.",
            max_languages,
        )
        labelled = labelled.filter(col("lang").isin(*languages))
    if not languages:
        return LanguageModel(
            (),
            longest_ngram,
            np.zeros(2**HASH_BITS, np.float32),
            np.zeros((1, 0), np.float32),
            1.0,
        )

    lang_counts_df = broadcast(spark.createDataFrame(lang_counts))
    sample = bounded_sample(
        labelled, ["lang"], "doc_id, text", examples_per_language, lang_counts_df
    )
    sample_size = lang_counts["count"].to_numpy().clip(max=examples_per_language).sum()
    num_shards = int(np.clip(sample_size // SHARD_EXAMPLES, 1, MAX_SHARDS))
    sample = sample.selectExpr(
        f"array_position({literal(languages)}, lang) - 1 AS label", "draw", "text"
    )
    idf, sample = run_concurrently(
        spark,
        [
            lambda: _compute_idf(
                labelled, pc.sum(lang_counts["count"]).as_py(), longest_ngram
            ),
            lambda: stage(
                sample.repartitionById(num_shards, "draw"), "language-sample"
            ),
        ],
    )
    state = learner.new_state(np.count_nonzero(idf) + 1, len(languages))
    feature_index = _build_feature_index(idf)
    vectorize = sliced_udf(
        lambda texts: _tf_idf(
            count_ngrams(texts, longest_ngram)[0], idf, feature_index
        ).to_arrow(),
        "features binary, values binary",
    )
    examples = stage(
        sample.select("label", "draw", inline(array(vectorize("text")))),
        "language-examples",
    )
    for epoch in range(epochs):
        state = _train_epoch(
            examples.filter("draw % 5 != 0"), num_shards, learner, state, epoch
        )

    weights = learner.weights(state)
    score = sliced_udf(
        lambda *columns: [SparseRows.from_arrow(*columns).dot(weights).tolist()],
        "scores array<double>",
    )
    holdout = examples.filter("draw % 5 = 0").select(
        "label", "draw", inline(array(score("features", "values")))
    )
    holdout = holdout.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    scores = np.array(holdout["scores"].to_pylist()).reshape(-1, len(languages))
    return LanguageModel(
        languages,
        longest_ngram,
        idf,
        weights,
        fit_temperature(scores, holdout["label"].to_numpy()),
    )
