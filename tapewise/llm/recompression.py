"""Find repeated word sequences by recompression (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round replaces every run of identical symbols with a new symbol, partitions the alphabet into left and right
symbols, and then replaces every left-right pair. At each step, surrounding text can only affect a window's boundary
symbols, so identical windows have the same *interior* symbols at every level.

1. ``recompress`` runs the rounds over the corpus, one Spark job per round. Each job counts adjacent symbol pairs
   (bigrams), and the totals determine which pairs are merged. A symbol is identified by the hash of its children, so
   all tasks agree without shuffling a dictionary. Levels are recomputed from the text instead of being stored.
2. A window's anchor is the widest symbol formed by three adjacent interior symbols. Spark counts the anchors across
   the corpus, and shared anchors identify candidate duplicates.
3. Candidates are verified symbol by symbol. The boundary symbols dropped at each level fully determine a window's
   content, and they are compared using collision-free ids.

See ``repeats`` for the job that implements the last two steps, its output and its handling of edge cases.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewise.functions.sql import aggregate_by
from tapewise.llm.arrays import (
    factorize,
    first_occurrence_indices,
    pair_hashes,
    pair_names,
    concat_ranges,
    run_start_mask,
    scramble,
    sliding_reduce,
)
from tapewise.llm.texts import WordTokens, iter_slices

# Number of adjacent symbols per anchor. This covers enough words to make chance matches rare.
ANCHOR_SYMBOLS = 3

# Anchor candidates are ranked by a bit-packed integer: width, then hash prefix, then index.
WIDTH_SHIFT = 52
INDEX_BITS = 20

# Each round hashes symbols into classes and partitions those, so the count matrix has a fixed size for any alphabet.
CLASS_BITS = 7
NUM_CLASSES = 2**CLASS_BITS

# One flag per class, true if the class contains left symbols.
ClassSplit = tuple[bool, ...]
MIDPOINT_SPLIT: ClassSplit = tuple(
    class_id >= NUM_CLASSES // 2 for class_id in range(NUM_CLASSES)
)


def _hash_to_class(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - CLASS_BITS)).view(np.int64)


@dataclass
class Level:
    """The symbols of a text at one compression level, along with the interior of each window.

    Symbol ``i`` has the hash ``names[i]`` and covers the words ``[edges[i], edges[i + 1])``. The interior of window
    ``windows[j]`` is the symbol range ``[low[j], high[j])``. A window is dropped once it has fewer than ``fewest``
    interior symbols. ``numbers`` optionally holds collision-free symbol ids, which are valid only within this text.
    """

    names: np.ndarray
    edges: np.ndarray
    windows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    fewest: int
    numbers: np.ndarray | None

    @classmethod
    def of_spans(
        cls,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        fewest: int,
        symbol_ids: np.ndarray | None = None,
    ) -> "Level":
        return cls(
            hashes,
            np.arange(len(hashes) + 1),
            np.arange(len(starts)),
            starts,
            ends,
            fewest,
            symbol_ids,
        )

    @classmethod
    def of_words(cls, hashes: np.ndarray, window: int) -> "Level":
        starts = np.arange(len(hashes) - window + 1)
        return cls.of_spans(hashes, starts, starts + window, ANCHOR_SYMBOLS)

    def _renumber(self, starts: np.ndarray, by_length: bool) -> np.ndarray:
        """Assign unused ids to merged symbols, keyed by their first child and either run length or second child."""
        symbol_ids = self.numbers[starts]
        lengths = np.diff(starts, append=len(self.numbers))
        merged = np.flatnonzero(lengths > 1)
        second_keys = lengths[merged] if by_length else self.numbers[starts[merged] + 1]
        symbol_ids[merged] = (
            symbol_ids.max(initial=0) + 1 + pair_names(symbol_ids[merged], second_keys)
        )
        return symbol_ids

    def _next(
        self,
        hashes: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        of_runs: bool,
    ) -> "Level":
        active = np.flatnonzero(high - low >= self.fewest)
        edges = np.append(self.edges[starts], self.edges[-1])
        symbol_ids = (
            None if self.numbers is None else self._renumber(starts, by_length=of_runs)
        )
        return Level(
            hashes,
            edges,
            self.windows[active],
            low[active],
            high[active],
            self.fewest,
            symbol_ids,
        )

    def compress_runs(self) -> "Level":
        """Replace each run with a hash of its symbol and length. A window's first and last runs may extend past it."""
        is_start = run_start_mask(self.names if self.numbers is None else self.numbers)
        starts = np.flatnonzero(is_start)
        parents = np.cumsum(is_start) - 1
        hashes = pair_hashes(
            self.names[starts], np.diff(starts, append=len(is_start)).view(np.uint64)
        )
        return self._next(
            hashes, starts, parents[self.low] + 1, parents[self.high - 1], of_runs=True
        )

    def compress_pairs(self, seed: int, split: ClassSplit = MIDPOINT_SPLIT) -> "Level":
        """Merge each left-right pair. A leading right or trailing left symbol may merge across the window boundary."""
        hashes = scramble(self.names, seed)
        is_left = np.array(split)[_hash_to_class(hashes)]
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        hashes[pair_starts] = pair_hashes(hashes[pair_starts], hashes[pair_starts + 1])
        is_start = np.ones(len(hashes) + 1, bool)
        is_start[pair_starts + 1] = False
        starts = np.flatnonzero(is_start[:-1])
        parents = np.cumsum(is_start) - 1
        low = self.low + ~is_left[self.low]
        high = self.high - is_left[self.high - 1]
        return self._next(
            hashes[starts], starts, parents[low], parents[high], of_runs=False
        )

    def count_neighbours(self, seed: int) -> np.ndarray:
        """Count class bigrams within the window interiors and return them as a flattened matrix."""
        classes = _hash_to_class(scramble(self.names, seed))
        starts = concat_ranges(self.low, self.high - self.low - 1)
        return np.bincount(
            classes[starts] << CLASS_BITS | classes[starts + 1],
            minlength=NUM_CLASSES**2,
        )

    def outer_symbols(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of each interior's first and last symbols, the only ones ``compress_pairs`` can drop."""
        return self.numbers[self.low], self.numbers[self.high - 1]

    def outer_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed id and length of each interior's first and last runs, which ``compress_runs`` drops."""
        is_start = run_start_mask(self.numbers)
        bounds = np.append(np.flatnonzero(is_start), len(is_start))
        parents = np.cumsum(is_start) - 1
        first_length = np.minimum(bounds[parents[self.low] + 1], self.high) - self.low
        last_length = self.high - np.maximum(bounds[parents[self.high - 1]], self.low)
        first_id, last_id = self.outer_symbols()
        return first_id << 32 | first_length, last_id << 32 | last_length


@dataclass(frozen=True)
class RecompressionMatcher:
    """A matcher for ``find_repeats`` that compares windows of words, ignoring whitespace differences.

    ``splits`` holds the class split for each round that ``recompress`` ran on a corpus. Any further rounds fall back
    to ``MIDPOINT_SPLIT``. The choice of splits does not affect which repeats are found.
    """

    window: int = 20
    within_document: bool = True
    splits: tuple[ClassSplit, ...] = ()

    def split(self, texts: pa.ChunkedArray) -> WordTokens:
        return WordTokens(texts)

    def _pair_up(self, level: Level, round_idx: int) -> Level:
        return level.compress_pairs(
            round_idx,
            self.splits[round_idx] if round_idx < len(self.splits) else MIDPOINT_SPLIT,
        )

    def count_neighbours(self, texts: pa.Array) -> np.ndarray:
        """Count class bigrams for the next round, using only each text's interior so adjacent texts have no effect."""
        words = WordTokens(texts)
        eligible_rows = np.flatnonzero(np.diff(words.bounds) >= self.window)
        level = Level.of_spans(
            words.hashes(),
            words.bounds[eligible_rows],
            words.bounds[eligible_rows + 1],
            fewest=2,
        )
        for round_idx in range(len(self.splits)):
            level = self._pair_up(level.compress_runs(), round_idx)
        return level.compress_runs().count_neighbours(len(self.splits))

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Fall back to the full window hash for windows with no interior after one round, such as a single run.
        candidates = sliding_reduce(hashes, self.window, pair_hashes)
        best_ranks = np.arange(len(candidates), dtype=np.uint64)
        level = Level.of_words(hashes, self.window)
        for round_idx in count():
            level = self._pair_up(level.compress_runs(), round_idx)
            if not len(level.windows):
                break
            anchor_hashes = sliding_reduce(level.names, ANCHOR_SYMBOLS, pair_hashes)
            widths = level.edges[ANCHOR_SYMBOLS:] - level.edges[:-ANCHOR_SYMBOLS]
            widths = np.minimum(widths, 2 ** (64 - WIDTH_SHIFT) - 1).view(np.uint64)
            indices = np.arange(
                len(candidates), len(candidates) + len(anchor_hashes), dtype=np.uint64
            )
            ranks = np.append(
                widths << WIDTH_SHIFT | anchor_hashes >> 32 << INDEX_BITS | indices,
                np.uint64(0),
            )
            interiors = np.column_stack(
                [level.low, level.high - ANCHOR_SYMBOLS + 1]
            ).ravel()
            best_ranks[level.windows] = np.maximum(
                best_ranks[level.windows], np.maximum.reduceat(ranks, interiors)[::2]
            )
            candidates = np.concatenate([candidates, anchor_hashes])
        best_indices = (best_ranks & (2**INDEX_BITS - 1)).view(np.int64)
        return candidates[best_indices], best_indices

    def _shed_symbols(
        self, tokens: WordTokens, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each step, yield the windows with a non-empty interior and their boundary symbols, one end at a time."""
        level = Level.of_spans(
            tokens.hashes(),
            starts,
            starts + self.window,
            1,
            factorize(tokens.to_arrow()),
        )
        for round_idx in count():
            yield from ((level.windows, runs) for runs in level.outer_runs())
            level = level.compress_runs()
            if not len(level.windows):
                return
            yield from ((level.windows, symbols) for symbols in level.outer_symbols())
            level = self._pair_up(level, round_idx)

    def earliest_equal(self, tokens: WordTokens, starts: np.ndarray) -> np.ndarray:
        # Start with one group, and split off windows whose boundary symbol differs from their group's first member.
        earliest, boundary_symbols = np.zeros((2, len(starts)), np.int64)
        for windows, symbols in self._shed_symbols(tokens, starts):
            boundary_symbols[windows] = symbols
            mismatched = windows[symbols != boundary_symbols[earliest[windows]]]
            earliest[mismatched] = mismatched[
                first_occurrence_indices(
                    earliest[mismatched] << 32 | factorize(boundary_symbols[mismatched])
                )
            ]
        return earliest


def choose_split(bigram_counts: np.ndarray) -> np.ndarray:
    """Return a mask of left classes such that at least a quarter of the cross-class bigrams are left-right pairs.

    Uses a greedy max-cut: in descending order of frequency, each class is assigned to the side opposite most of its
    already assigned neighbours. This cuts at least half of the bigrams, and the better direction covers half of those.
    """
    symmetric_counts = bigram_counts + bigram_counts.T
    sides = np.zeros(len(bigram_counts), np.int64)
    for class_id in np.argsort(-symmetric_counts.sum(axis=1), kind="stable"):
        sides[class_id] = -1 if symmetric_counts[class_id] @ sides > 0 else 1
    return max(
        sides > 0, sides < 0, key=lambda is_left: is_left @ bigram_counts @ ~is_left
    )


def count_class_bigrams(docs: DataFrame, matcher: RecompressionMatcher) -> np.ndarray:
    """Return the corpus-wide matrix of class bigram counts after applying the rounds in ``matcher``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_CLASSES**2, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                counts += matcher.count_neighbours(batch["text"][row_slice])
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "pairs": counts[counts > 0]}
        )

    partial_counts = docs.selectExpr("binary(text) AS text").mapInArrow(
        count_partition, "cell long, pairs long"
    )
    totals = aggregate_by(partial_counts, ["cell"], {"pairs": "sum(pairs)"}).toArrow()
    bigram_counts = np.zeros(NUM_CLASSES**2, np.int64)
    bigram_counts[totals["cell"].to_numpy()] = totals["pairs"].to_numpy()
    return bigram_counts.reshape(NUM_CLASSES, NUM_CLASSES)


def recompress(
    docs: DataFrame, window: int = 20, within_document: bool = True
) -> RecompressionMatcher:
    """Fit a matcher by compressing each full ``text`` in rounds until the average window has no pairs left.

    Each round runs one Spark job and collects one count per pair of classes. The result does not depend on row order
    or partitioning. Null texts and texts shorter than a window are skipped, duplicate rows are each counted, and
    other columns are ignored. If the input contains no windows, the matcher has no rounds.
    """
    matcher = RecompressionMatcher(window, within_document)
    interior_size = float(window)
    # Run compression drops a window's two boundary symbols, and pair compression drops one more on average.
    while (
        interior_size - 2 >= 2
        and (bigram_counts := count_class_bigrams(docs, matcher)).any()
    ):
        is_left = choose_split(bigram_counts)
        matcher = replace(matcher, splits=(*matcher.splits, tuple(is_left.tolist())))
        interior_size = (interior_size - 3) * (
            1 - is_left @ bigram_counts @ ~is_left / bigram_counts.sum()
        )
    return matcher
