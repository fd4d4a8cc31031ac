"""Near-duplicate detection using SuperMinHash (Ertl, 2017), LSH banding, exact verification and union-find.

1. Compute a signature per document. Documents with identical shingle sets are linked and reduced to one representative.
2. Compare documents whose signatures match in a band, within their neighbourhood. Large neighbourhoods are first
   compared in random chunks, which is enough to connect a large cluster of near-duplicates.
3. Resolve the remaining candidates exactly. A member of a large neighbourhood cannot have further edges if too few of
   its shingles occur in other components, which prunes pages that only share a passage. The rest are compared in tiles.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tapewise.functions.sql import format_column_list, aggregate_by
from tapewise.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pair_hashes,
    concat_ranges,
    run_start_mask,
    runs,
    scramble,
    sliding_reduce,
    to_binary_array,
)
from tapewise.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_find,
    with_component,
)
from tapewise.llm.neighbourhoods import (
    TILE_KEYS,
    neighbourhoods,
    pairwise_intersection_sizes,
    tiles,
)
from tapewise.llm.parcels import MESSAGE_SCHEMA, Blocks, unpack_messages, pack_messages
from tapewise.llm.texts import WordTokens, sliced_udf, iter_slices
from tapewise.operators.ordering import join_group_values
from tapewise.session import task_count
from tapewise.sources.tables import stage

# Approximate maximum number of shingles per chunk.
CHUNK_SHINGLES = 2**19

SHINGLE_POSTING_DTYPE = np.dtype(
    [("shingle", "<u4"), ("component", "<i8"), ("mixed", "?")]
)
FOREIGN_SHINGLE_DTYPE = np.dtype([("shingle", "<u4")])


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets."""
    words = WordTokens(texts, lower=True)
    lengths = np.diff(words.bounds)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    starts = lengths_to_offsets(padded_lengths)[:-1]
    counts = np.maximum(padded_lengths - width + 1, 0)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.hashes()
    shingles = sliding_reduce(padded, width, pair_hashes)[concat_ranges(starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles, lengths_to_parent_indices(counts))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def super_minhash(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int, seed: int = 0
) -> np.ndarray:
    """Compute one signature per set. Two sets match in a slot with probability equal to their Jaccard similarity.

    Each element generates its own permutation of the slots and a candidate value between ``j`` and ``j + 1`` for the
    slot of rank ``j``. This keeps one element from supplying many minima by chance, so variance is lower than with
    independent hashes. All elements advance one Fisher-Yates step at a time, and a set stops early once all its slots
    are filled, since later ranks cannot produce smaller values.
    """
    unset = np.iinfo(np.uint64).max
    signatures = np.full((len(offsets) - 1, num_slots), unset)
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
    )
    set_indices = lengths_to_parent_indices(np.diff(offsets))
    perm_offsets = np.arange(len(elements)) * num_slots
    is_active = np.diff(offsets) > 0
    for rank in range(num_slots):
        hashes = scramble(elements, seed * num_slots + rank)
        swap_indices = (
            perm_offsets
            + rank
            + ((hashes >> 32) * (num_slots - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_indices * num_slots + slots,
            hashes & 0xFFFFFFFF | rank << 32,
        )
        still_active = signatures[is_active].max(axis=1) == unset
        if not still_active.any():
            break
        if not still_active.all():
            is_active[is_active] = still_active
            mask = is_active[set_indices]
            elements = elements[mask]
            set_indices = set_indices[mask]
            perm_offsets = perm_offsets[mask]
    return signatures


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``. A shingle is
    ``shingle_words`` consecutive words, with ASCII letters lowercased. The number of bands, each of ``band_rows``
    slots, keeps the false negative rate below ``miss_rate`` at the threshold, and far lower for more similar pairs.
    ``chunk_documents`` is the number of documents a task compares at once, and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 5e-6
    chunk_documents: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) >= 1
        ):
            raise ValueError(
                "The threshold and the miss rate lie between 0 and 1, and the sizes are at least 1."
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    def reaches_threshold(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Check ``overlap / total >= threshold`` in integer arithmetic, so rounding cannot reject the boundary case."""
        ratio = Fraction(str(self.threshold)).limit_denominator()
        return overlap * ratio.denominator >= total * ratio.numerator

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], pa.Array]:
        """Return the size and digest of each text's shingle set, and its LSH bucket in every band."""
        shingles, offsets = build_shingle_sets(texts, self.shingle_words)
        signatures = super_minhash(
            shingles, offsets, self.bands * self.band_rows, self.seed
        )
        buckets = np.tile(scramble(np.arange(self.bands)), len(texts))
        for slots in signatures.reshape(-1, self.band_rows).T:
            buckets = pair_hashes(buckets, slots)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets.tolist())
        ]
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.bands, buckets.view(np.int64)
        )
        return np.diff(offsets), digests, bucket_lists

    def link(
        self, ids: np.ndarray, sets: list[np.ndarray]
    ) -> Iterator[tuple[int, int]]:
        """Cluster the sets by exact Jaccard similarity and return an ``(id, root)`` edge for each non-root member."""
        overlap = pairwise_intersection_sizes(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        is_similar = self.reaches_threshold(
            overlap, sizes[:, None] + sizes - overlap
        ) & (overlap > 0)
        roots = ids[union_find(len(ids), *np.nonzero(is_similar))]
        return zip(ids[ids != roots].tolist(), roots[ids != roots].tolist())


def _verify_candidates(settings: MinHashConfig, candidates: DataFrame) -> DataFrame:
    """Return the verified edges within each ``tile``, given candidates with an ``id`` and ``text`` or ``shingles``.

    Candidates flagged ``save`` also emit a row with a null root that contains their shingles.
    """
    schema = pa.schema({"id": pa.int64(), "root": pa.int64(), "shingles": pa.binary()})

    def iter_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for part in (
            batch[rows] for batch in batches for rows in iter_slices(batch.columns[-1])
        ):
            tile_ids, ids, save_flags, content = part.columns
            sets = (
                to_binary_array(*build_shingle_sets(content, settings.shingle_words))
                if "text" in part.schema.names
                else content
            )
            yield from zip(
                tile_ids.to_pylist(),
                ids.to_pylist(),
                save_flags.to_pylist(),
                sets.to_pylist(),
            )

    def iter_results(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for _, tile_rows in groupby(iter_candidates(batches), itemgetter(0)):
            _, ids, save_flags, sets = zip(*dict.fromkeys(tile_rows))
            edges = settings.link(
                np.array(ids), [np.frombuffer(shingles, np.uint64) for shingles in sets]
            )
            yield from ((doc_id, root, None) for doc_id, root in edges)
            yield from (
                (doc_id, None, shingles)
                for doc_id, save, shingles in zip(ids, save_flags, sets)
                if save
            )

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(iter_results(batches), 1024):
            yield pa.record_batch(list(map(list, zip(*results))), schema)

    tiled = candidates.repartition(
        task_count(candidates.sparkSession), "tile"
    ).sortWithinPartitions("tile", "id")
    return tiled.mapInArrow(verify_partition, f"{EDGE_SCHEMA}, shingles binary")


def _compare_chunks(
    settings: MinHashConfig, members: DataFrame, texts: DataFrame
) -> DataFrame:
    """Verify small neighbourhoods in full and large ones in chunks, assigning each member to up to two chunks."""
    num_chunks = f"if(total_weight > {CHUNK_SHINGLES}, ceil(2 * total_weight / {CHUNK_SHINGLES}), 1)"
    first_tile, second_tile = (
        f"xxhash64(head, pmod(xxhash64({salt}, head, id), {num_chunks}))"
        for salt in (1, 2)
    )
    aggregations = {
        "tiles": f"array_distinct(flatten(collect_list(array({first_tile}, {second_tile}))))",
        "crowded": f"max(total_weight) > {CHUNK_SHINGLES}",
    }
    tiled = texts.join(aggregate_by(members, ["id"], aggregations), "id").selectExpr(
        "*", "explode(tiles) AS tile"
    )
    return _verify_candidates(
        settings,
        tiled.selectExpr(
            "tile", "id", "crowded AND tile = array_min(tiles) AS save", "text"
        ),
    )


def _find_cross_component_candidates(
    settings: MinHashConfig, docs: DataFrame, blocks: Blocks
) -> DataFrame:
    """Return the id and component of documents sharing enough shingles with other components to reach the threshold."""

    def get_addresses(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = from_binary_array(block["shingles"], np.uint64)
        return blocks.addresses(scramble(shingles)), np.diff(offsets)

    def spans_components(components: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(components, starts) < np.maximum.reduceat(
            components, starts
        )

    def emit_postings(block: pa.Table) -> pa.Table:
        addresses, sizes = get_addresses(block)
        order = np.argsort(addresses)
        addresses = addresses[order]
        components = block["component"].to_numpy().repeat(sizes)[order]
        starts, _ = runs(addresses)
        distinct = addresses[starts]
        return pack_messages(
            block,
            distinct >> 32,
            SHINGLE_POSTING_DTYPE,
            distinct,
            components[starts],
            spans_components(components, starts),
        )

    def find_shared_shingles(messages: pa.Table) -> pa.Table:
        senders, shingles, components, is_mixed = unpack_messages(
            messages, SHINGLE_POSTING_DTYPE
        )
        starts, run_lengths = runs(shingles)
        is_shared = (
            spans_components(components, starts)
            | np.logical_or.reduceat(is_mixed, starts)
        ).repeat(run_lengths)
        return pack_messages(
            messages, senders[is_shared], FOREIGN_SHINGLE_DTYPE, shingles[is_shared]
        )

    def filter_candidates(block: pa.Table, messages: pa.Table) -> pa.Table:
        (addresses, sizes), (senders, shingles) = get_addresses(block), unpack_messages(
            messages, FOREIGN_SHINGLE_DTYPE
        )
        is_shared = pc.is_in(addresses, pa.array(senders << 32 | shingles)).to_numpy(
            zero_copy_only=False
        )
        overlap = np.bincount(
            lengths_to_parent_indices(sizes)[is_shared], minlength=len(sizes)
        )
        return block.select(["id", "component"]).filter(
            settings.reaches_threshold(overlap, sizes)
        )

    grouped = blocks.group(
        docs.selectExpr(blocks.of("id"), "id", "component", "shingles")
    )
    responses = blocks.group(
        grouped.applyInArrow(emit_postings, MESSAGE_SCHEMA)
    ).applyInArrow(find_shared_shingles, MESSAGE_SCHEMA)
    return grouped.cogroup(blocks.group(responses)).applyInArrow(
        filter_candidates, "id long, component long"
    )


def _resolve_large_neighbourhoods(
    settings: MinHashConfig, members: DataFrame, sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Merge components connected by edges that the chunked comparison of large neighbourhoods missed."""
    num_sets, total_bytes = sets.selectExpr(
        "count(1)", "sum(octet_length(shingles))"
    ).first()
    if not num_sets:
        return roots
    blocks = Blocks.for_size(sets.sparkSession, total_bytes)
    candidates = stage(
        _find_cross_component_candidates(
            settings, with_component(sets, roots), blocks
        ).distinct(),
        "undecided",
    )
    if candidates.isEmpty():
        return roots
    tile_assignments = tiles(
        members.filter(f"total_weight > {CHUNK_SHINGLES}").join(candidates, "id"),
        CHUNK_SHINGLES,
    )
    tiled = tile_assignments.join(sets.join(candidates, "id"), "id").selectExpr(
        f"xxhash64({format_column_list(TILE_KEYS)}) AS tile",
        "component AS id",
        "false AS save",
        "shingles",
    )
    merged = connected_components(
        stage(_verify_candidates(settings, tiled).drop("shingles"), "late-links"),
        num_sets,
    )
    relabelled = with_component(roots.selectExpr("id AS member", "root AS id"), merged)
    return merged.union(relabelled.select("member", "component"))


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether this document has that id). Columns other than the integer ``doc_id`` and ``text`` are ignored.

    A text shorter than a shingle forms a single shingle, and long texts are never truncated. Null and blank texts
    have no shingles and never match. Rows with a null id never match either, and are kept with a null component.
    Rows that share an id are one document, which can match through any of its texts. Empty input gives empty output.
    """
    texts = docs.selectExpr("bigint(doc_id) AS id", "binary(text) AS text")
    sketch_udf = sliced_udf(
        settings.sketch, "n_shingles long, digest binary, buckets array<long>", 2**19
    )
    sketches = stage(
        texts.select("id", sketch_udf("text").alias("sketch")).select("id", "sketch.*"),
        "sketches",
    )

    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    weight = f"least(greatest(max(n_shingles), {CHUNK_SHINGLES // settings.chunk_documents}), {CHUNK_SHINGLES // 2})"
    distinct_sets = aggregate_by(
        eligible,
        ["digest"],
        {"id": "min(id)", "weight": weight, "buckets": "first(buckets)"},
    )
    exact_matches = join_group_values(
        eligible, distinct_sets.selectExpr("digest", "id AS root"), ["digest"]
    )
    members = stage(neighbourhoods(distinct_sets), "neighbourhoods")

    chunk_results = stage(_compare_chunks(settings, members, texts), "links")
    edges = (
        chunk_results.select("id", "root")
        .union(exact_matches.select("id", "root"))
        .filter("id != root")
    )
    roots = connected_components(edges, sketches.count())
    roots = _resolve_large_neighbourhoods(
        settings, members, chunk_results.filter("root IS NULL").drop("root"), roots
    )
    return with_component(sketches.select("id", "n_shingles"), roots).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns regardless of name.

    Rows with the same id and text are deduplicated deterministically. Rows with a null id are all retained.
    """
    flagged = find_near_duplicates(docs, settings).filter("doc_id IS NOT NULL")
    doc_status = aggregate_by(
        flagged, ["doc_id"], {"kept": "min(kept)", "copies": "count(1)"}
    )
    duplicate_ids = stage(
        doc_status.filter("NOT kept OR copies > 1").selectExpr("doc_id AS id", "kept"),
        "duplicates",
    )
    keyed = docs.select("doc_id", struct("*").alias("row"))
    join_condition = expr("bigint(doc_id) = id")
    unique_docs = keyed.join(duplicate_ids, join_condition, "left_anti").select("row.*")
    if (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        return unique_docs
    repeated_docs = keyed.join(repeated_ids, join_condition, "left_semi").selectExpr(
        "*", "sha2(binary(row.text), 256) AS digest"
    )
    deduplicated = aggregate_by(
        repeated_docs,
        ["doc_id", "digest"],
        {"row": "min_by(row, sha2(to_json(row), 256))"},
    )
    return unique_docs.union(deduplicated.select("row.*"))
