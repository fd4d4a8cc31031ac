"""Tokenize documents into chunks of token ids with a pretrained ``tokenizers`` vocabulary."""

import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapewise.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    to_binary_array,
)
from tapewise.llm.texts import SPACE_BYTE, WordTokens, iter_slices

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SLICE_BYTES = 2**20

# Each worker caches words in 2**SLOT_BITS hash slots and clears the cache once the words and ids exceed MEMORY_BYTES.
SLOT_BITS = 22
MEMORY_BYTES = 2**26

# Mixes scripts, punctuation and whitespace characters to detect tokenizers that use context across whitespace.
PROBE_TEXT = (
    "The cat's  3rd\tnap, (again)\n\nΟΔΟΣ Σ e ́ Naïve. It's, \r\n東京\x0bend\x0c. "
)


def _encode_each(
    encode_fn: Callable[[str], list[int]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encode_fn((text or b"").decode(errors="replace"))
        for text in texts.to_numpy(zero_copy_only=False)
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        list(map(len, ids))
    )


class TextEncoder:
    """Runs a tokenizer on whole texts."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def text_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the offset of each text."""
        return _encode_each(self.text_ids, texts)


class _RaggedBuffer:
    """A growable buffer of variable-length arrays, stored as flat values and offsets."""

    def __init__(self, dtype: type):
        self.values = np.zeros(0, dtype)
        self.offsets = np.zeros(1, np.int32)
        self.count = 0

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        end_offset = self.offsets[self.count]
        self.values = self._put(self.values, end_offset, values)
        self.offsets = self._put(self.offsets, self.count, end_offset + offsets)
        self.count += len(offsets) - 1

    @staticmethod
    def _put(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
        if start + len(values) > len(array):
            array = np.concatenate(
                [array[:start], np.zeros(start // 8 + len(values), array.dtype)]
            )
        array[start : start + len(values)] = values
        return array

    @property
    def nbytes(self) -> int:
        return self.values.nbytes + self.offsets.nbytes


def _gather(
    ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the concatenated ids of ``rows`` and the offset of each group of rows delimited by ``bounds``."""
    starts = offsets[rows]
    lengths = offsets[rows + 1] - starts
    return ids[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[bounds]


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase a leading A-Z followed by ASCII (so no accent), and split off a trailing comma or period after a-z."""
    data, offsets = from_binary_array(words)
    data = data.copy()
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 2
    data[
        first_pos[(data[first_pos] - ord("A") < 26) & (data[first_pos + 1] < 0x80)]
    ] += ord("a") - ord("A")
    is_split = np.isin(data[last_pos], list(b",.")) & (
        data[last_pos - 1] - ord("a") < 26
    )
    return to_binary_array(
        np.insert(data, last_pos[is_split], SPACE_BYTE),
        offsets + lengths_to_offsets(is_split),
    )


class WordEncoder(TextEncoder):
    """Tokenizes each distinct word once and caches the ids. The tokenizer must not use context across whitespace.

    Each word hashes to two candidate slots, whose entries are compared byte by byte, so collisions only affect
    speed. Use ``simplify`` for case-insensitive tokenizers that split off punctuation. A word then shares its cache
    entry with its capitalised and punctuated forms, and words of only lowercase letters go straight to the subword model.
    """

    def __init__(self, definition: str, simplify: bool):
        super().__init__(definition)
        self.simplify, letter_map = simplify, (
            dict(self._letter_spellings()) if simplify else {}
        )
        self.letters, self.spelling, self.model = (
            frozenset(letter_map),
            str.maketrans(letter_map),
            self.tokenizer.model,
        )
        self._forget()

    def _letter_spellings(self) -> Iterator[tuple[str, str]]:
        """Yield each lowercase Latin, Greek or Cyrillic letter with its normalised form, unless it splits a word."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        for letter in map(
            chr,
            (
                range(0x530)
                if normalizer is not None and pre_tokenizer is not None
                else ()
            ),
        ):
            if unicodedata.category(letter) == "Ll":
                pre_tokens = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(f"a{letter}a")
                )
                if len(pre_tokens) == 1:
                    yield letter, pre_tokens[0][0][1:-1]

    def _word_ids(self, padded_word: str) -> list[int]:
        if self.letters.issuperset(word := padded_word[:-1]):
            return [
                token.id for token in self.model.tokenize(word.translate(self.spelling))
            ]
        return self.text_ids(word)

    def _forget(self) -> None:
        self.slots, self.words, self.ids = (
            np.zeros(2**SLOT_BITS, np.int32),
            _RaggedBuffer(np.uint8),
            _RaggedBuffer(np.uint32),
        )
        # Unused slots point to an empty sentinel entry that never matches a word.
        for buffer in (self.words, self.ids):
            buffer.extend(buffer.values, np.zeros(2, np.int64))

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        slots = (WordTokens(distinct_words).hashes() >> (64 - SLOT_BITS)).view(np.int64)
        cached = to_binary_array(
            self.words.values, self.words.offsets[: self.words.count + 1]
        )
        entries = np.zeros(len(slots), np.int64)
        misses = np.arange(len(slots))
        for _ in range(2):
            entries[misses] = self.slots[slots[misses]]
            misses = misses[
                np.flatnonzero(
                    pc.not_equal(
                        cached.take(entries[misses]), distinct_words.take(misses)
                    )
                )
            ]
            slots[misses] ^= entries[misses] > 0
        new_words = distinct_words.take(misses)
        entries[misses] = self.slots[slots[misses]] = self.words.count + np.arange(
            len(misses)
        )
        self.words.extend(*from_binary_array(new_words))
        self.ids.extend(*_encode_each(self._word_ids, new_words))
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes + self.ids.nbytes > MEMORY_BYTES:
            self._forget()
        words = WordTokens(texts)
        word_forms = words.to_arrow().dictionary_encode()
        parts = WordTokens(
            _normalize_words(word_forms.dictionary)
            if self.simplify
            else word_forms.dictionary
        )
        distinct_parts = parts.to_arrow().dictionary_encode()
        entries = self._entries(distinct_parts.dictionary)[
            distinct_parts.indices.to_numpy()
        ]
        encoded_forms = _gather(
            self.ids.values, self.ids.offsets, entries, parts.bounds
        )
        return _gather(
            *encoded_forms, word_forms.indices.to_numpy().astype(np.intp), words.bounds
        )

    def passes_probe(self) -> bool:
        """Check that word-level and whole-text encoding give the same ids on edge cases, including added tokens."""
        added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [
                PROBE_TEXT,
                *(f"{token} {token.capitalize()} A{token}," for token in added),
            ],
            pa.binary(),
        )
        return np.array_equal(self.encode(probe)[0], super().encode(probe)[0])


def tokenize(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Encode each ``text`` in full, append ``eos_id``, and split the result into chunks of up to ``max_length`` ids.

    Returns one row per chunk: the integer ``doc_id``, ``start`` (the token offset in the document), ``length``,
    ``doc_tokens`` and the ``ids`` as little-endian unsigned 32-bit integers. No other special token is added.
    ``tokenizer_file`` is read on the driver and broadcast to the executors.

    ``word_by_word`` is several times faster and gives the same ids, but requires a tokenizer that drops whitespace
    and never merges across it. Raises ``ValueError`` if the tokenizer fails a check for this.

    A null or empty text encodes to ``eos_id`` alone. Every row is encoded, even with a null or duplicate ``doc_id``,
    and other columns are ignored. Empty input produces an empty DataFrame.
    """
    if max_length < 1:
        raise ValueError("A piece needs room for at least one id.")
    definition, encoder_factory = Path(tokenizer_file).read_text("utf-8"), TextEncoder
    if word_by_word:
        simplify = next(
            (
                option
                for option in (True, False)
                if WordEncoder(definition, option).passes_probe()
            ),
            None,
        )
        if simplify is None:
            raise ValueError(
                "This tokenizer depends on white space, so it cannot be run word by word."
            )
        encoder_factory = partial(WordEncoder, simplify=simplify)
    # Python workers keep broadcast values across tasks, so the encoder stored here and its cache are reused.
    worker_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[rows]
            for batch in batches
            for rows in iter_slices(batch["text"], SLICE_BYTES)
        ):
            if "encoder" not in worker_state.value:
                # Each task has one core, so tokenizer threads would only cause contention.
                os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
                worker_state.value["encoder"] = encoder_factory(
                    worker_state.value["definition"]
                )
            ids, offsets = worker_state.value["encoder"].encode(sub_batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            chunk_counts = -(-token_counts // max_length)
            rows, starts = (
                lengths_to_parent_indices(chunk_counts),
                concat_ranges(0, chunk_counts) * max_length,
            )
            lengths = np.minimum(token_counts[rows] - starts, max_length)
            columns = [
                sub_batch["doc_id"].take(rows),
                starts,
                lengths,
                token_counts[rows],
                to_binary_array(ids, lengths_to_offsets(lengths)),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs_df.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(text) AS text"
    ).mapInArrow(tokenize_partition, PIECE_SCHEMA)
