"""Exact deduplication of token windows: the Spark job shared by ``suffix_sort`` and ``recompression``.

Shuffling every window would move many times the corpus size. Instead, a ``Matcher`` assigns each window an *anchor*,
a fingerprint that depends only on the window's content and is usually shared by adjacent windows. Then:

1. The texts are shuffled once into evenly sized blocks.
2. Each block emits six bytes of statistics per anchor. If an anchor occurs only once, its windows are unique. Every
   other anchor is assigned a shuffle key (the ``home`` column) that co-locates all of its windows.
3. Those windows are shuffled by key as *segments*, which are runs of consecutive windows with their content.
4. The matcher compares the windows for each key by content, so hash collisions cannot cause false removals.
5. The positions of later occurrences are sent back to their blocks, which remove them from the text.

Most anchors are keyed by one text region that contains them, so a copied passage is shuffled as one segment. To
handle skew, a *frequent* anchor gets its own key and is first deduplicated within each block. The windows of a *hot*
anchor, such as those around a line shared by a third of all pages, are then also partitioned individually. Segments
are streamed, and a task retains only the distinct windows of the current key.
"""

from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tapewise.functions.sql import format_column_list, literal, quoted
from tapewise.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    runs,
    scramble,
    to_binary_array,
)
from tapewise.llm.parcels import (
    BLOCK_BYTES,
    MESSAGE_SCHEMA,
    Blocks,
    unpack_messages,
    pack_messages,
)
from tapewise.llm.texts import WORD_PATTERN, ByteTokens, iter_slices

# Number of windows per chunk when computing anchors. This is also the maximum segment length.
CHUNK_WINDOWS = 2**14

# Occurrence counts above which an anchor is considered frequent and hot, respectively.
SKEW_THRESHOLDS = (2**8, 2**15)

# Shuffle keys are odd for regular anchors and even for frequent ones. This sentinel key marks all hot anchors.
HOT_ANCHOR_MARKER = 0

ANCHOR_STATS_DTYPE = np.dtype(
    [("anchor", "<u4"), ("stretch", "u1"), ("log_count", "u1")]
)
ANCHOR_ROUTE_DTYPE = np.dtype([("anchor", "<u4"), ("home", "<u4")])

# A segment covers ``windows`` windows starting at token ``offset`` of its block. Null content marks them as repeats.
SEGMENT_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "offset": pa.int64(),
        "windows": pa.int64(),
        "home": pa.int64(),
        "doc_id": pa.int64(),
        "content": pa.binary(),
        "edges": pa.list_(pa.int32()),
    }
)
REPEAT_SCHEMA = pa.schema(list(SEGMENT_SCHEMA)[:3])
RESULT_SCHEMA = "n_tokens long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"


class Matcher(Protocol):
    """Finds identical windows of ``window`` tokens. ``within_document`` includes repeats within the same document."""

    window: int
    within_document: bool

    def split(self, texts: pa.ChunkedArray) -> ByteTokens:
        """Tokenize the texts."""

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor and an id below 2^32 that identifies that occurrence of the anchor."""

    def earliest_equal(self, tokens: ByteTokens, starts: np.ndarray) -> np.ndarray:
        """For each window, return the index in ``starts`` of the first window with the same content."""


def _build_segment_table(
    rows: int, **columns: np.ndarray | pa.Array | list | None
) -> pa.Table:
    arrays = [
        pa.nulls(rows) if columns.get(name) is None else columns[name]
        for name in SEGMENT_SCHEMA.names
    ]
    return pa.Table.from_arrays(arrays, schema=SEGMENT_SCHEMA)


def _extract_span_bytes(
    tokens: ByteTokens, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    # Memoryview slices would avoid a copy, but PyArrow never releases them, which leaks the whole block.
    data = tokens.data.tobytes()
    spans = zip(
        tokens.data_offsets(starts).tolist(), tokens.data_offsets(ends).tolist()
    )
    return [data[start:end] for start, end in spans]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted intervals that touch or overlap and have equal ``keys``. Return ``(starts, ends, *keys)``."""
    is_start = run_start_mask(np.zeros(len(starts), bool), *keys)
    is_start[1:] |= starts[1:] > ends[:-1]
    return (
        starts[is_start],
        ends[np.roll(is_start, -1)],
        *(key[is_start] for key in keys),
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that token offsets are the same in every pass, regardless of input row order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_anchor_runs(
    matcher: Matcher, blocks: Blocks, tokens: ByteTokens
) -> tuple[np.ndarray, ...]:
    """Return the start, length, occurrence id and address of each run of windows sharing an anchor occurrence."""
    hashes = tokens.hashes()
    is_window_start = tokens.window_starts(matcher.window)
    chunk_results = [(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(hashes) - matcher.window + 1, CHUNK_WINDOWS):
        anchors, occurrences = matcher.anchors(
            hashes[offset : offset + CHUNK_WINDOWS + matcher.window - 1]
        )
        is_valid = is_window_start[offset : offset + len(anchors)]
        starts, lengths = runs(occurrences, is_valid)
        starts, lengths = starts[is_valid[starts]], lengths[is_valid[starts]]
        chunk_results.append(
            (
                offset + starts,
                lengths,
                (offset << 32) + occurrences[starts],
                anchors[starts],
            )
        )
    starts, lengths, occurrences, anchors = map(np.concatenate, zip(*chunk_results))
    return starts, lengths, occurrences, blocks.addresses(scramble(anchors))


def _emit_anchor_stats(matcher: Matcher, blocks: Blocks, block: pa.Table) -> pa.Table:
    tokens = matcher.split(_sort_block(block)["text"])
    starts, _, occurrences, addresses = _find_anchor_runs(matcher, blocks, tokens)
    order = np.argsort(addresses)
    group_starts, _ = runs(addresses[order])
    counts = np.add.reduceat(
        run_start_mask(addresses[order], occurrences[order]),
        group_starts,
        dtype=np.int64,
    )
    unique_addresses = addresses[order[group_starts]]
    regions = (
        np.minimum.reduceat(starts[order], group_starts) * 256 // tokens.bounds[-1]
    )
    return pack_messages(
        block,
        unique_addresses >> 32,
        ANCHOR_STATS_DTYPE,
        unique_addresses,
        regions,
        np.ceil(np.log2(counts)),
    )


def _route_anchors(skew_thresholds: tuple[int, int], messages: pa.Table) -> pa.Table:
    """Assign a shuffle key to each shared anchor and send it to every block containing that anchor."""
    senders, anchors, regions, log_counts = unpack_messages(
        messages, ANCHOR_STATS_DTYPE
    )
    starts, block_counts = runs(anchors)
    totals = np.add.reduceat(1 << log_counts.astype(np.int64), starts)
    region_keys = (
        np.minimum.reduceat(scramble(senders << 8 | regions), starts).astype(np.uint32)
        | 1
    )
    shuffle_keys = np.where(
        totals > skew_thresholds[1],
        HOT_ANCHOR_MARKER,
        np.where(totals > skew_thresholds[0], anchors[starts] << 1, region_keys),
    )
    is_shared = np.repeat(totals > 1, block_counts)
    return pack_messages(
        messages,
        senders[is_shared],
        ANCHOR_ROUTE_DTYPE,
        anchors[is_shared],
        np.repeat(shuffle_keys, block_counts)[is_shared],
    )


class _WindowComparison:
    """Detects duplicate windows in a batch of segments sorted by shuffle key and position.

    ``carryover`` holds the distinct windows seen in earlier batches for the first shuffle key.
    """

    def __init__(self, matcher: Matcher, carryover: pa.Table, segments: list[pa.Table]):
        self.window = matcher.window
        self.segments = pa.concat_tables([carryover, *segments])
        self.tokens = matcher.split(self.segments["content"])
        window_counts = self.segments["windows"].to_numpy()
        self.starts = concat_ranges(self.tokens.bounds[:-1], window_counts)
        self.rows = lengths_to_parent_indices(window_counts)
        earliest = matcher.earliest_equal(self.tokens, self.starts)
        doc_ids = self._per_window("doc_id")
        self.is_earliest = earliest == np.arange(len(earliest))
        self.is_repeat = (
            ~self.is_earliest
            if matcher.within_document
            else doc_ids[earliest] < doc_ids
        )
        self.is_new = self.rows >= len(carryover)

    def _per_window(self, column: str) -> np.ndarray:
        return self.segments[column].to_numpy()[self.rows]

    def _select(self, mask: np.ndarray, with_content: bool) -> pa.Table:
        starts, ends, rows = _merge_intervals(
            self.starts[mask], self.starts[mask] + 1, self.rows[mask]
        )
        columns = {
            name: self.segments[name].to_numpy()[rows]
            for name in ("block", "offset", "home", "doc_id")
        }
        columns["offset"] += starts - self.tokens.bounds[rows]
        if with_content:
            columns["content"] = _extract_span_bytes(
                self.tokens, starts, ends + self.window - 1
            )
            counts = np.where(
                columns["home"] == HOT_ANCHOR_MARKER, ends - starts + self.window, 0
            )
            edges = self.tokens.data_offsets(
                concat_ranges(starts, counts)
            ) - self.tokens.data_offsets(starts).repeat(counts)
            columns["edges"] = pa.ListArray.from_arrays(
                lengths_to_offsets(counts), edges.astype(np.int32)
            )
        return _build_segment_table(len(rows), windows=ends - starts, **columns)

    def repeats(self) -> pa.Table:
        return self._select(self.is_repeat, with_content=False)

    def survivors(self) -> pa.Table:
        return self._select(self.is_new & ~self.is_repeat, with_content=True)

    def last_home(self) -> pa.Table:
        shuffle_keys = self._per_window("home")
        return self._select(
            self.is_earliest & (shuffle_keys == shuffle_keys[-1]), with_content=True
        )


def _compare_segments(
    matcher: Matcher, tables: Iterable[pa.Table]
) -> Iterator[_WindowComparison]:
    """Stream sorted segments through the matcher.

    Buffering at least as many new windows as were carried over keeps the total work linear.
    """
    carryover = SEGMENT_SCHEMA.empty_table()
    pending = []
    windows_needed = 0
    for segments in (
        table[row_slice]
        for table in tables
        for row_slice in iter_slices(table["content"])
    ):
        pending.append(segments)
        windows_needed -= segments["windows"].to_numpy().sum()
        if windows_needed <= 0:
            yield (comparison := _WindowComparison(matcher, carryover, pending))
            carryover, pending = comparison.last_home(), []
            windows_needed = carryover["windows"].to_numpy().sum()
    if pending:
        yield _WindowComparison(matcher, carryover, pending)


def _emit_segments(
    matcher: Matcher, blocks: Blocks, block: pa.Table, routes: pa.Table
) -> pa.Table:
    """Build a block's segments, deduplicating those of frequent and hot anchors locally before the shuffle."""
    if not len(routes):
        return SEGMENT_SCHEMA.empty_table()
    block, block_id = _sort_block(block), block["block"][0].as_py()
    tokens = matcher.split(block["text"])
    starts, lengths, _, addresses = _find_anchor_runs(matcher, blocks, tokens)
    senders, anchors, shuffle_keys = unpack_messages(routes, ANCHOR_ROUTE_DTYPE)
    route_idx = (
        pc.index_in(addresses, pa.array(senders << 32 | anchors))
        .fill_null(-1)
        .to_numpy()
    )
    starts = starts[route_idx >= 0]
    lengths = lengths[route_idx >= 0]
    shuffle_keys = shuffle_keys[route_idx[route_idx >= 0]]
    starts, ends, shuffle_keys, _ = _merge_intervals(
        starts, starts + lengths, shuffle_keys, starts // CHUNK_WINDOWS
    )
    segments = _build_segment_table(
        len(starts),
        block=np.full(len(starts), block_id),
        offset=starts,
        windows=ends - starts,
        home=shuffle_keys,
        doc_id=block["doc_id"].to_numpy()[
            np.searchsorted(tokens.bounds, starts, "right") - 1
        ],
        content=_extract_span_bytes(tokens, starts, ends + matcher.window - 1),
    )
    candidates = [segments.filter(shuffle_keys % 2 == 1)]
    repeats = [SEGMENT_SCHEMA.empty_table()]
    for comparison in _compare_segments(
        matcher, [segments.filter(shuffle_keys % 2 == 0).sort_by("home")]
    ):
        candidates.append(comparison.survivors())
        repeats.append(comparison.repeats())
    starts, ends = _merge_intervals(*_to_window_intervals(pa.concat_tables(repeats)))
    block_ids = np.full(len(starts), block_id)
    local_repeats = _build_segment_table(
        len(starts),
        block=block_ids,
        offset=starts,
        windows=ends - starts,
        home=block_ids,
    )
    return pa.concat_tables([*candidates, local_repeats])


def _to_window_intervals(repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ordered = repeats.sort_by("offset")
    return (
        ordered["offset"].to_numpy(),
        ordered["offset"].to_numpy() + ordered["windows"].to_numpy(),
    )


def _split_skewed_segments(segments: DataFrame, window: int) -> DataFrame:
    """Explode hot-anchor segments (those with ``edges``) into single windows, each keyed by its content hash."""
    content_expr = (
        f"substring(content, edges[step] + 1, edges[step + {window}] - edges[step])"
    )
    flagged = segments.selectExpr("*", "coalesce(array_size(edges), 0) > 0 AS crowded")
    return flagged.selectExpr(
        "*", "explode(sequence(0, if(crowded, int(windows) - 1, 0))) AS step"
    ).selectExpr(
        "block",
        "offset + step AS offset",
        "if(crowded, 1, windows) AS windows",
        f"if(crowded, xxhash64({content_expr}), home) AS home",
        "doc_id",
        f"if(crowded, {content_expr}, content) AS content",
    )


def _detect_repeated_windows(
    matcher: Matcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats found for each shuffle key, and pass through those already found within their blocks."""
    local_repeats = []

    def iter_candidates() -> Iterator[pa.Table]:
        for batch in batches:
            segments = _build_segment_table(
                len(batch), **dict(zip(batch.schema.names, batch.columns))
            )
            local_repeats.append(segments.filter(segments["content"].is_null()))
            yield segments.filter(segments["content"].is_valid())

    for comparison in _compare_segments(matcher, iter_candidates()):
        yield from pa.concat_tables([*local_repeats, comparison.repeats()]).select(
            REPEAT_SCHEMA.names
        ).to_batches()
        local_repeats.clear()
    for repeats in local_repeats:
        yield from repeats.select(REPEAT_SCHEMA.names).to_batches()


def _cut(
    matcher: Matcher,
    whole_characters: bool,
    schema: pa.Schema,
    block: pa.Table,
    repeats: pa.Table,
) -> pa.Table:
    block = _sort_block(block)
    tokens = matcher.split(block["text"])
    source = tokens.source
    bounds = tokens.source_bounds
    starts, ends = _to_window_intervals(repeats)
    starts, ends, rows = _merge_intervals(
        starts,
        ends + matcher.window - 1,
        np.searchsorted(tokens.bounds, starts, "right") - 1,
    )
    n_removed = np.bincount(rows, ends - starts, len(block))
    starts, ends = np.minimum(
        tokens.source_offsets(np.stack([starts, ends])), bounds[rows + 1]
    )
    if whole_characters:
        is_continuation = np.append(source & 0xC0 == 0x80, False)
        is_continuation[bounds] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
        starts, ends, rows = _merge_intervals(starts, ends, rows)
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - bounds[rows], ends - bounds[rows]], ["start", "end"]
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(source)
    )
    kept_bytes = source[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    kept_bytes = pc.if_else(
        block["text"].is_valid(),
        to_binary_array(
            kept_bytes, bounds - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        None,
    )
    result_columns = [
        np.diff(tokens.bounds),
        n_removed,
        pa.ListArray.from_arrays(span_offsets, spans),
        kept_bytes,
    ]
    return pa.Table.from_arrays([block["others"], *result_columns], schema=schema)


def find_repeats(
    docs: DataFrame,
    matcher: Matcher,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    skew_thresholds: tuple[int, int] = SKEW_THRESHOLDS,
) -> DataFrame:
    """Find all tokens covered by a window that duplicates one starting earlier in the corpus.

    Returns one row per input row, with all columns except ``text``, followed by ``n_tokens``, ``n_removed``, the
    maximal removed ``spans`` as UTF-8 offsets, and the remaining ``kept_bytes``. Input columns with any of those
    four names are replaced. ``whole_characters`` expands spans to UTF-8 character boundaries.

    Documents are ordered by integer ``doc_id``, nulls last. Rows with the same id are treated as parts of one
    document, in a deterministic order. Empty and null texts have no tokens, and ``kept_bytes`` is null for a null
    text. Texts are processed in full regardless of length. Empty input produces empty output.

    ``block_bytes`` and ``skew_thresholds`` only affect how work is distributed, never the result. Larger blocks need
    more memory (about 20 times the block size) but pack more records per message, which pays off from about 1 TB.
    """
    if matcher.window < 2:
        raise ValueError("A window needs at least two tokens.")
    result_fields = StructType.fromDDL(RESULT_SCHEMA)
    passthrough_columns = [
        name
        for name in docs.columns
        if name.lower() not in ("text", *result_fields.names)
    ]
    blocks = Blocks.for_size(
        docs.sparkSession,
        docs.selectExpr("sum(octet_length(text))").first()[0] or 0,
        block_bytes,
    )
    blocked_docs = docs.selectExpr(
        blocks.of("doc_id, text"),
        f"coalesce(bigint(doc_id), {2**63 - 1}) AS doc_id",
        "binary(text) AS text",
        f"struct({format_column_list(passthrough_columns)}) AS others",
    )
    schema = StructType([blocked_docs.schema["others"], *result_fields])
    arrow_schema = to_arrow_schema(schema)
    grouped_docs = blocks.group(blocked_docs)

    anchor_stats = grouped_docs.applyInArrow(
        lambda block: _emit_anchor_stats(matcher, blocks, block), MESSAGE_SCHEMA
    )
    routes = blocks.group(anchor_stats).applyInArrow(
        lambda messages: _route_anchors(skew_thresholds, messages), MESSAGE_SCHEMA
    )
    segments = grouped_docs.cogroup(blocks.group(routes)).applyInArrow(
        lambda block, messages: _emit_segments(matcher, blocks, block, messages),
        from_arrow_schema(SEGMENT_SCHEMA),
    )
    repeats = (
        _split_skewed_segments(segments, matcher.window)
        .repartition(blocks.tasks, "home")
        .sortWithinPartitions("home", "doc_id", "block", "offset")
        .mapInArrow(
            lambda batches: _detect_repeated_windows(matcher, batches),
            from_arrow_schema(REPEAT_SCHEMA),
        )
    )
    deduplicated = grouped_docs.cogroup(blocks.group(repeats)).applyInArrow(
        lambda block, block_repeats: _cut(
            matcher, whole_characters, arrow_schema, block, block_repeats
        ),
        schema,
    )
    return deduplicated.select("others.*", *result_fields.names)


def remove_repeats(
    docs: DataFrame, matcher: Matcher, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, respecting character boundaries.

    A document is dropped if the removal leaves no words. Documents without repeats are unchanged, including null and
    empty texts. All columns are preserved regardless of name, and ``n_chars`` is updated if present.
    """
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    wrapped = docs.selectExpr(
        "doc_id", "text", f"struct({format_column_list(passthrough_columns)}) AS row"
    )
    deduplicated = find_repeats(
        wrapped, matcher, whole_characters=True, block_bytes=block_bytes
    )
    columns = {
        name: (
            f"row.{quoted(name)}"
            if name in passthrough_columns
            else "string(kept_bytes)"
        )
        for name in docs.columns
    }
    if "n_chars" in columns:
        length_expr = (
            f"cast(length(string(kept_bytes)) AS {dict(docs.dtypes)['n_chars']})"
        )
        columns["n_chars"] = f"if(n_removed = 0, row.n_chars, {length_expr})"
    remaining_docs = deduplicated.where(
        f"n_removed = 0 OR string(kept_bytes) RLIKE {literal(WORD_PATTERN)}"
    )
    return remaining_docs.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in columns.items())
    )
