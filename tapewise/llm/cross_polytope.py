"""Near-duplicate embedding detection using multiprobe cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms) and returns the
nearest signed axis. A table's bucket key combines several hashes, more for larger datasets, and each vector also
probes its next-closest buckets. Vectors that share a bucket are compared in double precision.

Embeddings often share a dominant direction, which would skew most of them into a few buckets. Collision rates measured
on a sample therefore determine whether to mean-centre them, and how many hashes and tables to use.

Links (near-duplicate pairs) are counted, never materialised. Identical vectors are hashed once. In a large
neighbourhood, vectors within half the threshold angle of one centre form a *clique*: the triangle inequality
guarantees that they are all linked, so they need no pairwise comparison.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewise.functions.sql import literal, create_empty_df, aggregate_by
from tapewise.llm.arrays import pair_hashes, scramble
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
from tapewise.llm.sampling import bounded_sample
from tapewise.operators.ordering import join_group_values, union_by_name
from tapewise.session import task_count
from tapewise.sources.tables import stage

ROTATION_ROUNDS = 3

# Hadamard rotations are far from random in fewer dimensions, so shorter vectors are zero-padded.
MIN_DIMENSION = 32

# Maximum hashes per table, and the number of sample strata whose recall is estimated separately.
MAX_HASHES = 16
STRATA = 4

# Limits on simulated pairs at the threshold, on elements per simulation or sample, and on elements hashed per batch.
TRIAL_PAIRS = 4096
SAMPLE_VALUES = 2**21
SLICE_VALUES = 2**16

HASHED_SCHEMA = "id long, buckets array<long>"


class HashParams(NamedTuple):
    """The ``centre`` to subtract from unit vectors, and random ``signs`` by table, hash, round and padded dimension."""

    centre: np.ndarray
    signs: np.ndarray


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the unnormalised Walsh-Hadamard transform of each column. The column length must be a power of two."""
    result = columns.copy()
    buffer = np.empty(columns.shape, columns.dtype)
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        np.add(result[:half], result[half:], out=buffer[0::2])
        np.subtract(result[:half], result[half:], out=buffer[1::2])
        result, buffer = buffer, result
    return result


def compute_table_buckets(
    columns: np.ndarray, signs: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return one table's bucket keys for column vectors, one row per probe. ``signs`` has one entry per hash.

    The first row is each vector's primary bucket. The others replace one hash with its second or third nearest axis,
    in order of increasing gap from the nearest axis.
    """
    vector_idx = np.arange(columns.shape[1])
    primary = np.zeros(len(vector_idx), np.uint64)
    deltas = []
    gaps = []
    for hash_idx, hash_signs in enumerate(signs):
        rotated = columns
        for round_signs in hash_signs:
            rotated = hadamard_transform(rotated * round_signs[:, None])
        magnitudes, axis_hashes, top_magnitudes = np.abs(rotated.T, order="C"), [], []
        for _ in range(3):
            axes = magnitudes.argmax(axis=1)
            axis_hashes.append(
                scramble(2 * axes + (rotated[axes, vector_idx] < 0), hash_idx)
            )
            top_magnitudes.append(magnitudes[vector_idx, axes])
            magnitudes[vector_idx, axes] = -1
        primary += axis_hashes[0]
        deltas += [axis_hash - axis_hashes[0] for axis_hash in axis_hashes[1:]]
        gaps += [top_magnitudes[0] - magnitude for magnitude in top_magnitudes[1:]]
    nearest = np.argsort(gaps, axis=0, kind="stable")[: num_probes - 1]
    return np.vstack(
        [primary, primary + np.take_along_axis(np.array(deltas), nearest, axis=0)]
    )


@dataclass(frozen=True)
class CrossPolytopeConfig:
    """LSH settings for linking vectors whose cosine similarity is at least ``threshold``.

    Each vector probes ``probes`` buckets per table. The number of tables gives a false negative rate of about
    ``miss_rate`` for pairs exactly at the threshold, and a much lower one for closer pairs. Tables are tuned on at most
    ``sample_vectors`` vectors per padded dimension, but index every vector. ``chunk_vectors`` is the number of vectors
    a task compares at once, and does not affect the result.
    """

    threshold: float = 0.95
    probes: int = 3
    miss_rate: float = 1e-4
    chunk_vectors: int = 512
    seed: int = 0
    sample_vectors: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1 and self.probes >= 1):
            raise ValueError(
                "The threshold and the miss rate lie between 0 and 1, and there is at least one probe."
            )

    def _tables(self, left: np.ndarray, right: np.ndarray, signs: np.ndarray) -> int:
        """Estimate the table count that meets ``miss_rate`` on these pairs. Recall is lowest near the centre."""
        left_keys = compute_table_buckets(left, signs, self.probes)
        right_keys = compute_table_buckets(right, signs, self.probes)
        collides = (left_keys[:, None] == right_keys).any(axis=(0, 1))[
            np.argsort(np.linalg.norm(left, axis=0))
        ]
        miss_rates = np.array(
            [
                1 - (stratum.sum() + 1) / (len(stratum) + 2)
                for stratum in np.array_split(collides, STRATA)
            ]
        )
        return next(
            num_tables
            for num_tables in count(1)
            if (miss_rates**num_tables).mean() <= self.miss_rate
        )

    def _chance_meetings(
        self, columns: np.ndarray, below_threshold: np.ndarray, signs: np.ndarray
    ) -> np.ndarray:
        """Return the fraction of all pairs that are ``below_threshold`` but collide on k hashes, for k = 1, 2, ..."""
        collision_counts = np.zeros(below_threshold.shape, np.uint8)
        for (buckets,) in (
            compute_table_buckets(columns, hash_signs[None], 1) for hash_signs in signs
        ):
            collision_counts += buckets[:, None] == buckets
        fractions = (
            np.bincount(collision_counts[below_threshold], minlength=len(signs) + 1)
            / below_threshold.size
        )
        num_matching, num_drawn = np.ogrid[: len(signs) + 1, : len(signs)]
        return fractions @ np.cumprod(
            (num_matching - num_drawn) / (len(signs) - num_drawn), axis=1
        )

    def plan(self, sample: np.ndarray, num_vectors: int) -> HashParams:
        """Choose the cheapest parameters that meet ``miss_rate`` for ``num_vectors`` rows like the padded ``sample``."""
        rng = np.random.default_rng(self.seed)
        unit_vectors = _to_unit_columns(sample)
        left = unit_vectors[
            :,
            np.arange(np.clip(SAMPLE_VALUES // len(unit_vectors), STRATA, TRIAL_PAIRS))
            % len(sample),
        ]
        orthogonal = rng.standard_normal(left.shape, np.float32)
        orthogonal -= left * (left * orthogonal).sum(axis=0)
        right = self.threshold * left + math.sqrt(
            1 - self.threshold**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=0)
        signs = rng.choice(
            np.float32([-1, 1]), (MAX_HASHES, ROTATION_ROUNDS, len(unit_vectors))
        )
        candidates = []
        for centre in (
            0 * unit_vectors[:, :1],
            unit_vectors.mean(axis=1, keepdims=True),
        ):
            collision_rates = self._chance_meetings(
                unit_vectors - centre,
                unit_vectors.T @ unit_vectors < self.threshold,
                signs,
            )
            min_cost = math.inf
            for num_hashes, collision_rate in enumerate(collision_rates, start=1):
                num_tables = self._tables(
                    left - centre, right - centre, signs[:num_hashes]
                )
                if (
                    cost := _estimate_cost(
                        num_tables,
                        num_tables * self.probes**2 * num_vectors * collision_rate,
                    )
                ) >= min_cost:
                    break
                candidates.append(
                    (
                        min_cost := cost,
                        centre,
                        (num_tables, num_hashes, *signs.shape[1:]),
                    )
                )
        _, centre, shape = min(candidates, key=itemgetter(0))
        return HashParams(centre, rng.choice(np.float32([-1, 1]), shape))


def _estimate_cost(num_tables: int, false_positives: float) -> float:
    """Estimate per-vector cost in table units. False positives each shuffle a copy and are compared pairwise."""
    return num_tables + 2 * false_positives + false_positives**2 / 4


def _to_unit_columns(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        (rows / np.linalg.norm(rows, axis=1, keepdims=True)).T, np.float32
    )


def _to_padded_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return _to_scaled_matrix(
        vectors.flatten().to_numpy(), vectors.value_lengths().to_numpy(), dimension
    )


def _to_scaled_matrix(
    values: np.ndarray, lengths: np.ndarray, dimension: int
) -> np.ndarray:
    """Pack vectors into matrix rows, scaling each by a power of two to avoid overflow or underflow in products."""
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_vectors(
    settings: CrossPolytopeConfig, vectors: DataFrame, params: HashParams
) -> DataFrame:
    """Return each ``id`` with its LSH ``buckets``. Vectors of different lengths never share a bucket."""
    (centre, rotations), dimension = params, len(params.centre)
    chunk_size = max(SLICE_VALUES // dimension, min(SAMPLE_VALUES // dimension, 64), 1)

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            columns = (
                _to_unit_columns(_to_padded_matrix(chunk["vector"], dimension)) - centre
            )
            lengths = chunk["vector"].value_lengths().to_numpy()
            tables = [
                compute_table_buckets(columns, signs, settings.probes)
                for signs in rotations
            ]
            buckets = np.vstack(
                [
                    pair_hashes(table, scramble(lengths, i))
                    for i, table in enumerate(tables)
                ]
            )
            bucket_lists = pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * len(buckets),
                buckets.T.ravel().view(np.int64),
            )
            yield pa.record_batch({"id": chunk["id"], "buckets": bucket_lists})

    return vectors.select("id", "vector").mapInArrow(hash_partition, HASHED_SCHEMA)


def find_candidate_neighbourhoods(
    vectors: DataFrame, settings: CrossPolytopeConfig
) -> DataFrame:
    """Return the ``neighbourhoods`` of distinct vectors, with separate tables per padded (power-of-two) dimension."""
    padded_expr = (
        f"greatest(shiftleft(1L, length(bin(size(vector) - 1))), {MIN_DIMENSION})"
    )
    sized_df = vectors.selectExpr("id", "vector", f"{padded_expr} AS padded")
    hashed_dfs = [create_empty_df(vectors.sparkSession, HASHED_SCHEMA)]
    for padded_dim, num_vectors in (
        sized_df.groupBy("padded").count().filter("count > 1").collect()
    ):
        group_df = sized_df.filter(f"padded = {padded_dim}")
        sample_size = min(settings.sample_vectors, SAMPLE_VALUES // padded_dim + 1)
        sample = (
            bounded_sample(group_df, ["padded"], "id", sample_size)
            .toArrow()
            .sort_by("draw")["vector"]
            .combine_chunks()
        )
        hashed_dfs.append(
            _hash_vectors(
                settings,
                group_df,
                settings.plan(_to_padded_matrix(sample, padded_dim), num_vectors),
            )
        )
    return neighbourhoods(
        stage(union_by_name(*hashed_dfs), "buckets").selectExpr("*", "1 AS weight")
    )


def _assign_cliques(
    settings: CrossPolytopeConfig, members: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Assign members of large neighbourhoods a ``root``: the smallest ``head`` within half the threshold angle."""

    def dot_expr(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0d, (total, term) -> total + term)"

    oversized_df = members.filter(f"total_weight > {settings.chunk_vectors}").join(
        vectors, "id"
    )
    centres = oversized_df.filter("id = head").selectExpr("head", "vector AS centre")
    scored_df = join_group_values(oversized_df, centres, ["head"]).selectExpr(
        "id",
        "head",
        f"{dot_expr('vector', 'centre')} AS product",
        f"{dot_expr('vector', 'vector')} * {dot_expr('centre', 'centre')} AS scale",
    )
    min_cosine = math.sqrt((1 + settings.threshold) / 2) + 1e-9
    clique_members = scored_df.filter(
        f"scale BETWEEN 1e-100 AND 1e100 AND product >= {literal(min_cosine)} * sqrt(scale)"
    )
    return aggregate_by(clique_members, ["id"], {"root": "min(head)"})


def _verify_candidates(
    settings: CrossPolytopeConfig, tile_members: DataFrame
) -> DataFrame:
    """Return each linked member's per-tile ``root`` and number of ``links`` not counted in another tile."""
    schema = pa.schema({"id": pa.int64(), "root": pa.int64(), "links": pa.int64()})

    def iter_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            int_columns = (
                batch[name].to_numpy().tolist()
                for name in (*TILE_KEYS, "id", "chunk", "component", "copies")
            )
            yield from zip(
                *int_columns,
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("heads", "vector")
                ),
            )

    def iter_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (head, first_chunk, second_chunk), tile in groupby(
            iter_members(batches), itemgetter(0, 1, 2)
        ):
            *int_columns, heads, vectors = zip(*tile)
            (ids, chunks, cliques, copies), lengths = np.array(
                int_columns[len(TILE_KEYS) :]
            ), np.array(list(map(len, vectors)))
            matrix = _to_scaled_matrix(np.concatenate(vectors), lengths, lengths.max())
            products = matrix @ matrix.T
            norms = np.sqrt(products.diagonal())
            linked = (products / (norms[:, None] * norms) >= settings.threshold) & (
                cliques[:, None] != cliques
            )
            linked &= lengths[:, None] == lengths
            if first_chunk != second_chunk:
                linked &= chunks[:, None] != chunks
            if linked.any():
                # A pair can share several neighbourhoods. Count it only in the first to avoid double counting.
                unique_links = linked & (
                    pairwise_intersection_sizes(
                        [head_ids[head_ids < head] for head_ids in heads]
                    )
                    == 0
                )
                matches = np.column_stack(
                    [
                        ids,
                        ids[union_find(len(ids), *np.nonzero(linked))],
                        unique_links @ copies,
                    ]
                )
                yield from matches[linked.any(axis=1)].tolist()

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matches in batched(iter_matches(batches), 8192):
            yield pa.record_batch(list(map(list, zip(*matches))), schema)

    partitioned_df = tile_members.repartition(
        task_count(tile_members.sparkSession), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, "id")
    return partitioned_df.mapInArrow(verify_partition, f"{EDGE_SCHEMA}, links long")


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: CrossPolytopeConfig = CrossPolytopeConfig()
) -> DataFrame:
    """Link ``embedding`` vectors whose cosine similarity meets the threshold, and find their connected components.

    Returns one row per integer ``vec_id``: ``n_links`` (number of other vectors directly linked), ``component_id``
    (the smallest id in the component) and ``kept`` (whether this row has that id). Other columns are ignored.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are invalid and have no links.
    Vectors of different lengths are never linked. Rows are deduplicated by id, keeping the greatest valid vector. Rows
    with a null id produce a single row with no links or component. Empty input produces empty output.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_valid = f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS id", f"if({is_valid}, embedding, NULL) AS vector"
    )
    digest_expr = (
        "struct(xxhash64(max(vector)) AS first, xxhash64(1, max(vector)) AS second)"
    )
    rows = stage(
        aggregate_by(rows, ["id"], {"vector": "max(vector)", "digest": digest_expr}),
        "embeddings",
    )
    dedup_aggs = {"id": "min(id)", "copies": "count(1)", "digest": "min(digest)"}
    vectors = stage(
        aggregate_by(rows.filter("vector IS NOT NULL"), ["vector"], dedup_aggs),
        "distinct-vectors",
    )

    members = stage(find_candidate_neighbourhoods(vectors, settings), "neighbourhoods")
    cliques = stage(_assign_cliques(settings, members, vectors), "cliques")
    heads = aggregate_by(members, ["id"], {"heads": "collect_list(head)"})
    tile_assignments = tiles(with_component(members, cliques), settings.chunk_vectors)
    vectors_with_clique = with_component(vectors.drop("digest"), cliques)
    matches = stage(
        _verify_candidates(
            settings, tile_assignments.join(vectors_with_clique.join(heads, "id"), "id")
        ),
        "links",
    )

    roots = connected_components(
        matches.drop("links").union(cliques).filter("id != root"), vectors.count()
    )
    clique_sizes = aggregate_by(
        vectors_with_clique, ["component"], {"clique_size": "sum(copies)"}
    )
    link_counts = join_group_values(
        with_component(vectors.select("id", "digest"), cliques),
        clique_sizes,
        ["component"],
    )
    link_counts = link_counts.join(
        aggregate_by(matches, ["id"], {"links": "sum(links)"}), "id", "left"
    )
    link_counts = with_component(
        link_counts.selectExpr(
            "id", "digest", "clique_size - 1 + nvl(links, 0) AS n_links"
        ),
        roots,
    )
    return join_group_values(
        rows.select("id", "digest"), link_counts.drop("id"), ["digest"], "left"
    ).selectExpr(
        "id AS vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(component, id) AS component_id",
        "nvl(component = id, true) AS kept",
    )
