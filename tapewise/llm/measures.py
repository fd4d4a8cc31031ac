"""Exact text statistics: character, line and repetition counts."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline

from tapewise.llm.arrays import (
    factorize,
    first_occurrence_indices,
    lengths_to_parent_indices,
    pair_names,
    sliding_reduce,
)
from tapewise.llm.texts import WORD_PATTERN, WordTokens, sliced_udf

REPEAT_WINDOW = 3

# Byte values included in each count. Word characters are all bytes except whitespace and UTF-8 continuation bytes.
BYTE_CLASSES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if chr(byte) not in string.whitespace and byte >> 6 != 0b10
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_line_breaks": b"\n",
}
COUNTS = ("n_words", *BYTE_CLASSES, "n_dup_lines", "n_repeat_words")


def count_characters(words: WordTokens) -> dict[str, np.ndarray]:
    """Return ``n_words`` and the ``BYTE_CLASSES`` counts for each text."""
    spans = pairwise(words.source_bounds.tolist())
    histograms = np.array(
        [np.bincount(words.source[start:end], minlength=256) for start, end in spans]
    )
    counts = {
        name: histograms[:, list(byte_values)].sum(axis=1)
        for name, byte_values in BYTE_CLASSES.items()
    }
    return {"n_words": np.diff(words.bounds), **counts}


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, b"\n")
    lines = split.flatten()
    text_indices = lengths_to_parent_indices(
        split.value_lengths().fill_null(0).to_numpy()
    )
    is_duplicate = first_occurrence_indices(
        text_indices << 32 | factorize(lines)
    ) < np.arange(len(lines))
    has_word = pc.match_substring_regex(
        lines.filter(is_duplicate), WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    return np.bincount(text_indices[is_duplicate][has_word], minlength=len(texts))


def _count_repeated_words(words: WordTokens) -> np.ndarray:
    lengths = np.diff(words.bounds)
    text_indices = lengths_to_parent_indices(lengths)
    starts = np.flatnonzero(words.window_starts(REPEAT_WINDOW))
    ngram_ids = sliding_reduce(
        pair_names(text_indices, factorize(words.to_arrow())), REPEAT_WINDOW, pair_names
    )[starts]
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1][:, None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(text_indices[is_repeated], minlength=len(lengths))


def text_counts(text_col: str = "text") -> Column:
    """Compute the ``COUNTS`` columns over the full text. All counts are 0 for a null text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any word trigram that occurs more than once in the text, including its first occurrence.
    """

    def compute_counts(texts: pa.Array) -> list[np.ndarray]:
        words = WordTokens(texts)
        return [
            *count_characters(words).values(),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
        ]

    counts_udf = sliced_udf(
        compute_counts, ", ".join(f"{name} long" for name in COUNTS)
    )
    return inline(array(counts_udf(col(text_col).cast("binary"))))
