"""Build a prefix trie of conversation turns and compute how much a prefix cache would save.

Each sequence of turns has a polynomial hash, its *fingerprint*. Fingerprints form a monoid: the fingerprint of a
concatenation follows from those of both parts and the length of the first. A *fork* inherits its leading turns from
another conversation, so all its prefix fingerprints can be derived from those of the stored head and its own suffix.
Its text is never concatenated, and only references to stored turns are shuffled.

Prefixes with equal fingerprints form a node. A node is correct if its members have the same parent and their last
references resolve to equal turns, so checking these two conditions verifies the whole trie by induction.

There is no iteration over depth. Each node is attributed to its member with the smallest id, its *owner*, so a subtree
sum becomes a running total per conversation followed by an aggregation by node. Long conversations are summed in
ranges, and nodes with many members are partially aggregated before the shuffle.
"""

import hashlib
import random
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tapewise.functions.sql import create_empty_df, aggregate_by
from tapewise.operators.ordering import (
    join_group_values,
    running_totals,
    union_by_name,
    with_position,
)
from tapewise.session import run_concurrently
from tapewise.sources.tables import stage

FORK_SCHEMA = "conv_id long, base_id long, head_turns long"
NODE_KEYS = ("owner", "depth")

# A stored turn's conversation and position, plus the turn number and hash used to look it up in the input table.
TURN_REFERENCE_COLUMNS = ("source_id", "source_position", "turn", "mark")

# Ids are concatenated into strings in blocks of 2**ID_BLOCK_BITS consecutive values.
ID_BLOCK_BITS = 14


@dataclass(frozen=True)
class PolynomialHasher:
    """Builds SQL for polynomial hashes of sequences, in independent ``lanes`` modulo a ``prime`` below 2^31."""

    lanes: int = 3
    prime: int = 2**31 - 1

    def columns(self, prefix: str) -> list[str]:
        return [f"{prefix}_{lane}" for lane in range(self.lanes)]

    def of_turn(self, lane: int) -> str:
        """Return SQL for the fingerprint of a row's ``role`` and ``text``."""
        return f"pmod(xxhash64({self.lanes}, {lane}, role, text), {self.prime})"

    def shifted(self, lane: int, fingerprint: str, offset: str) -> str:
        """Return SQL for a sequence's contribution to a fingerprint when ``offset`` turns precede it."""
        base = random.Random(lane).randrange(2, self.prime)
        step = f"(power, digit) -> power * power % {self.prime} * if(digit = '1', {base}, 1) % {self.prime}"
        return f"{fingerprint} * aggregate(split(bin({offset}), ''), 1L, {step}) % {self.prime}"

    def joined(self, lane: int, head: str, head_turns: str, suffix: str) -> str:
        """Return SQL for the fingerprint of a head concatenated with a suffix (the monoid operation)."""
        return f"({head} + {self.shifted(lane, suffix, head_turns)}) % {self.prime}"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest conversation id through the node.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, ``n_leaves`` (leaves in the
    subtree), ``saved_tokens`` (the subtree sum of last-turn size times ``n_convs - 1``), and ``source_id`` and
    ``source_position``, which reference the node's last turn. The root has depth 0, no parent and no turn.

    ``ends`` maps each conversation (``member_id``) to its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-separated ids that end at each node.

        Ids are concatenated in parallel in bounded blocks. Hashing is sequential, so a node's blocks are then streamed
        through a single task one at a time.
        """
        ends_with_block = self.ends.selectExpr(
            "*", f"shiftright(member_id, {ID_BLOCK_BITS}) AS block"
        )
        ids_expr = "array_join(sort_array(collect_list(member_id)), ',')"
        blocks = aggregate_by(
            ends_with_block, ["conv_id", "depth", "block"], {"ids": ids_expr}
        )
        sorted_blocks = blocks.repartition("conv_id", "depth").sortWithinPartitions(
            "conv_id", "depth", "block"
        )
        digests = sorted_blocks.mapInArrow(
            _digest_blocks, "conv_id long, depth long, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, ["conv_id", "depth"], "left").fillna(
            empty_digest, "ends_sha256"
        )


def _digest_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest(blocks: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(blocks)["ids"].encode())
        for block in blocks:
            hasher.update(f",{block['ids']}".encode())
        return hasher.hexdigest()

    nodes = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("conv_id", "depth"),
    )
    for rows in batched(((*node, digest(blocks)) for node, blocks in nodes), 4096):
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
        )


def _index_turns(
    stored_turns: DataFrame, size: str, prints: PolynomialHasher
) -> DataFrame:
    """Compute each stored turn's reference, size and fingerprint. Text is shuffled only when needed to break a tie."""
    ties = aggregate_by(
        stored_turns, ["conv_id", "turn"], {"tied": "count(1) > 1"}
    ).filter("tied")
    hashed = join_group_values(
        stored_turns, stage(ties, "tied-turns"), ["conv_id", "turn"], "left"
    ).selectExpr(
        "conv_id",
        "turn",
        "if(tied, struct(role, text), NULL) AS tie",
        f"nvl(bigint({size}), 0) AS size",
        *(f"{prints.of_turn(lane)} AS turn_{lane}" for lane in range(prints.lanes)),
    )
    # The staged file name and row index distinguish duplicate rows, so they too can be numbered across several ranges.
    keyed = stage(hashed, "turn-hashes").selectExpr(
        "*", "xxhash64(_metadata.file_name, _metadata.row_index) AS copy"
    )
    return stage(
        with_position(keyed, ["conv_id"], ["turn", "tie", "copy"]).drop("tie", "copy"),
        "numbered-turns",
    )


def _build_prefixes(
    indexed_turns: DataFrame, forks: DataFrame, prints: PolynomialHasher
) -> DataFrame:
    """Return one row per conversation and ``depth`` (from 0) with the prefix fingerprint and last-turn reference."""
    lanes, terms = range(prints.lanes), {}
    for lane in lanes:
        terms[f"whole_{lane}"] = prints.shifted(lane, f"turn_{lane}", "position - 1")
        suffix_term = prints.shifted(lane, f"turn_{lane}", "position - head_turns - 1")
        terms[f"suffix_{lane}"] = f"if(position > head_turns, {suffix_term}, 0)"
    with_forks = join_group_values(indexed_turns, forks, ["conv_id"], "left").fillna(
        0, "head_turns"
    )
    hashes = running_totals(
        with_forks, ["conv_id"], ["position"], terms, sized_by=indexed_turns
    ).selectExpr(
        "conv_id AS source_id",
        "position AS source_position",
        "turn",
        "int(turn_0) AS mark",
        "size",
        "base_id",
        "head_turns",
        *(f"int({name}_through % {prints.prime}) AS {name}" for name in terms),
    )
    hashes = stage(hashes, "turn-products")
    keys = prints.columns("key")

    roots = hashes.filter("source_position = 1").selectExpr(
        "source_id AS conv_id", "base_id", "head_turns"
    )
    base_lengths = indexed_turns.filter("position = 1").selectExpr(
        "conv_id AS base_id", "group_size AS base_turns"
    )
    head_lengths = join_group_values(
        roots.filter("head_turns > 0"), base_lengths, ["base_id"]
    ).selectExpr(
        "conv_id", "base_id AS source_id", "least(head_turns, base_turns) AS taken"
    )
    # Explode in two stages to keep the arrays small and the tasks balanced, regardless of head length.
    head_refs = head_lengths.selectExpr(
        "*", "explode(sequence(1L, taken, 4096L)) AS first"
    ).hint("rebalance")
    head_refs = head_refs.selectExpr(
        "*", "explode(sequence(first, least(first + 4095, taken))) AS source_position"
    )
    heads = join_group_values(head_refs, hashes, TURN_REFERENCE_COLUMNS[:2]).selectExpr(
        "conv_id",
        "source_position AS depth",
        *TURN_REFERENCE_COLUMNS,
        "size",
        *(f"whole_{lane} AS key_{lane}" for lane in lanes),
    )
    head_ends = join_group_values(
        head_lengths.selectExpr("*", "taken AS source_position"),
        hashes,
        TURN_REFERENCE_COLUMNS[:2],
    )
    head_hashes = head_ends.selectExpr(
        "conv_id AS source_id", "taken", *(f"whole_{x} AS head_{x}" for x in lanes)
    )
    key_exprs = (
        prints.joined(lane, f"nvl(head_{lane}, 0)", "nvl(taken, 0)", f"suffix_{lane}")
        for lane in lanes
    )
    suffixes = join_group_values(
        hashes.filter("source_position > head_turns"),
        head_hashes,
        ["source_id"],
        "left",
    )
    suffixes = suffixes.selectExpr(
        "source_id AS conv_id",
        "nvl(taken, 0) + source_position - head_turns AS depth",
        *TURN_REFERENCE_COLUMNS,
        "size",
        *(f"int({expr}) AS {key}" for expr, key in zip(key_exprs, keys)),
    )
    return union_by_name(
        heads, suffixes, roots.selectExpr("conv_id", "0L AS depth", "0L AS size")
    )


def _assign_nodes(prefixes: DataFrame, prints: PolynomialHasher) -> DataFrame:
    """Add each prefix's node ``owner`` and a ``merges`` flag for nodes that reference multiple stored turns."""
    group_keys = ["depth", *prints.columns("key")]
    turn_ref = "struct(source_id, source_position)"
    nodes = aggregate_by(
        prefixes,
        group_keys,
        {"owner": "min(conv_id)", "merges": f"min({turn_ref}) != max({turn_ref})"},
    )
    return join_group_values(prefixes, nodes, group_keys).drop(*prints.columns("key"))


def _is_collision_free(
    visits: DataFrame, stored_turns: DataFrame, prints: PolynomialHasher
) -> bool:
    """Check that each node's references resolve to equal turns. Nodes with a single reference need no lookup."""
    refs = stage(
        visits.filter("merges")
        .select(*NODE_KEYS, "source_id", "turn", "mark")
        .distinct(),
        "claimed-turns",
    )
    turns = stored_turns.selectExpr(
        "conv_id AS source_id",
        "turn",
        f"int({prints.of_turn(0)}) AS mark",
        "role",
        "text",
    )
    resolved = (
        join_group_values(refs, turns, ["source_id", "turn", "mark"])
        .select(*NODE_KEYS, "role", "text")
        .distinct()
    )
    return resolved.groupBy(*NODE_KEYS).count().filter("count > 1").count() == 0


def _build_paths(visits: DataFrame) -> DataFrame:
    """Compute ``parent``, ``ends``, ``founds`` and ``reuses`` for each node visit.

    ``ends`` marks a conversation's last node, ``founds`` means that it owns the next node, and ``reuses`` is the size
    of the turns it reuses from this node on. A conversation that owns a node owns all later nodes on its path, so the
    number of owned nodes is enough to identify them.
    """
    is_owner = "conv_id = owner"
    terms = {
        "by": "owner",
        "owned": f"bigint({is_owner})",
        "step": "1L",
        "reused": f"if({is_owner}, 0, size)",
    }
    return running_totals(visits, ["conv_id"], ["depth"], terms).selectExpr(
        "conv_id",
        *NODE_KEYS,
        *TURN_REFERENCE_COLUMNS[:2],
        "by_previous AS parent",
        "step_through = step_total AS ends",
        "step_total - step_through BETWEEN 1 AND owned_total AS founds",
        "reused_total - reused_through + reused AS reuses",
    )


def _aggregate_nodes(paths: DataFrame) -> DataFrame:
    leaves = aggregate_by(paths, NODE_KEYS, {"has_leaf": "every(ends)"}).filter(
        "has_leaf"
    )
    with_leaf_flag = join_group_values(
        paths, leaves.selectExpr("owner AS conv_id", "has_leaf"), ["conv_id"], "left"
    )
    aggs = {
        "parent_conv_id": "min(parent)",
        "n_convs": "count(1)",
        "n_children": "count_if(founds)",
        "n_leaves": "count(has_leaf)",
        "saved_tokens": "sum(reuses)",
        **{name: f"min_by({name}, conv_id)" for name in TURN_REFERENCE_COLUMNS[:2]},
        "one_parent": "min(parent) <=> max(parent)",
    }
    return aggregate_by(with_leaf_flag, NODE_KEYS, aggs).withColumnRenamed(
        "owner", "conv_id"
    )


def build_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    size: str = "octet_length(text)",
    prints: PolynomialHasher = PolynomialHasher(),
) -> PrefixTrie:
    """Build the exact trie of ``turns``, whose rows have an integer ``conv_id``, a ``turn``, a ``role`` and a ``text``.

    A row of ``forks`` replaces the first ``head_turns`` turns of ``conv_id`` with the same number of stored turns from
    ``base_id``: all of them if it has fewer, none if it is missing or null. ``size`` is a SQL expression over role and
    text that gives a turn's size. On a fingerprint collision, the trie is rebuilt with one more hash lane.

    A null role or text is treated as empty, and texts of any length are compared in full. Rows with a null turn sort
    first, ties are ordered by role and text, and duplicate rows count as separate turns. Rows with a null ``conv_id``
    are ignored, as are other columns and forks of conversations that have no rows. A null or negative ``head_turns`` is
    treated as 0. If a conversation has several forks, the one with the longest head is used, with ties going to the
    largest ``base_id``. Empty input produces no nodes.
    """
    spark = turns.sparkSession
    stored_turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    )
    fork_expr = "max(struct(greatest(bigint(head_turns), 0) AS head_turns, bigint(base_id) AS base_id))"
    forks = aggregate_by(
        create_empty_df(spark, FORK_SCHEMA) if forks is None else forks,
        ["conv_id"],
        {"fork": fork_expr},
    )
    forks = forks.selectExpr("bigint(conv_id) AS conv_id", "fork.*")

    def build_paths_and_nodes(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
        paths = stage(_build_paths(visits), "paths")
        return paths, stage(_aggregate_nodes(paths), "trie")

    while True:
        prefixes = stage(
            _build_prefixes(_index_turns(stored_turns, size, prints), forks, prints),
            "prefixes",
        )
        visits = stage(_assign_nodes(prefixes, prints), "visits")
        jobs = [
            lambda: build_paths_and_nodes(visits),
            lambda: _is_collision_free(visits, stored_turns, prints),
        ]
        (paths, nodes), texts_match = run_concurrently(spark, jobs)
        if texts_match and not nodes.filter("NOT one_parent").count():
            ends = paths.filter("ends").selectExpr(
                "conv_id AS member_id", "owner AS conv_id", "depth"
            )
            return PrefixTrie(nodes.drop("one_parent"), ends)
        prints = replace(prints, lanes=prints.lanes + 1)
