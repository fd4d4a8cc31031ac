"""Tests for the prefix trie against a reference built from fully expanded conversations. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from tapewise.llm.prefix_trie import FORK_SCHEMA, PolynomialHasher, build_trie
from tests.helpers import make_df
from tests.llm.corpus import with_job_outcome, records, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

EDGE_CASE_TURNS = [
    (1, 0, "user", "hé"),
    (1, 1, "assistant", "x" * 300_000 + "a"),
    (2, 5, "user", "hé"),
    (2, 7, "assistant", "x" * 300_000 + "b"),
    (3, None, "user", "hé"),
    (3, 0, None, None),
    (4, 0, "user", "hé"),
    (4, 1, "", ""),
    (5, 0, "use", "rhé"),
    (6, 0, "user", "z"),
    (6, 0, "user", "hé"),
    (6, 0, "user", "hé"),
    (7, 0, "user", "lost"),
    (8, 0, "user", "lost"),
    (-(2**63), 0, "user", "hé"),
    (2**63 - 1, 0, "user", "hé"),
    (None, 0, "user", "nobody"),
]
EDGE_CASE_FORKS = [
    (7, 99, 3),
    (8, 1, 1),
    (8, 6, 2**40),
    (5, None, None),
    (4, 2, -1),
    (2, 2, 1),
    (50, 1, 1),
    (None, 1, 1),
]


def stored_turns(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, _, _, *turn in sorted(
        (c, t is not None, t, r or "", x or "") for c, t, r, x in rows if c is not None
    ):
        turns_by_conv[conv_id].append(tuple(turn))
    return dict(turns_by_conv)


def reference_trie(rows, forks):
    """Return each node's statistics and last turn, keyed by (lowest conv_id, depth)."""
    turns_by_conv = stored_turns(rows)
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(turns_by_conv.items()):
        prefix_len, base_id = max(
            ((max(n or 0, 0), b) for c, b, n in forks if c == conv_id),
            default=(0, None),
        )
        node = ()
        members[node].append(conv_id)
        for turn in turns_by_conv.get(base_id, [])[:prefix_len] + turns[prefix_len:]:
            children[node].add(node := (*node, turn))
            members[node].append(conv_id)
    leaf_counts, saved_bytes, nodes = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        child_nodes = children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_bytes[node] = sum(map(saved_bytes.get, child_nodes)) + (
            len(members[node]) - 1
        ) * len(node[-1][1].encode() if node else b"")
        terminal_ids = sorted(
            set(members[node]).difference(*map(members.get, child_nodes))
        )
        nodes[members[node][0], len(node)] = (
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(child_nodes),
            leaf_counts[node],
            saved_bytes[node],
            hashlib.sha256(",".join(map(str, terminal_ids)).encode()).hexdigest(),
            node[-1] if node else None,
        )
    return nodes


def make_trie_job(rows, forks, **options):
    """Create a job that returns the actual and expected tries, both in the format of ``reference_trie``."""

    def job(spark):
        forks_df = (
            with_clashing_columns(make_df(spark, forks, FORK_SCHEMA)) if forks else None
        )
        trie = build_trie(
            with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)),
            forks_df,
            **options,
        )
        turns_by_conv = stored_turns(rows)
        node_rows = records(trie.with_end_digests())
        nodes = {}
        for row in node_rows:
            source_id = row.pop("source_id")
            position = row.pop("source_position")
            node_key = row.pop("conv_id"), row.pop("depth")
            nodes[node_key] = (
                *row.values(),
                position and turns_by_conv[source_id][position - 1],
            )
        assert len(nodes) == len(node_rows)
        return nodes, reference_trie(rows, forks)

    return job


def random_conversations(count):
    rng = random.Random(count)
    ids = rng.sample(range(10**6), count)
    rows = [
        (c, n, rng.choice("uua"), rng.choice(["", "é", "long"]))
        for c in ids
        for n in range(rng.randint(1, 7))
    ]
    return rows, [(c, rng.choice([*ids[:5], -1]), rng.randint(0, 8)) for c in ids[::2]]


@with_job_outcome(make_trie_job(EDGE_CASE_TURNS, EDGE_CASE_FORKS))
def test_edge_case_turns_and_forks_match_reference(outcome):
    assert outcome[0] == outcome[1]


@with_job_outcome(make_trie_job(*random_conversations(400)))
def test_forked_and_unforked_conversations_share_common_prefixes(outcome):
    assert outcome[0] == outcome[1]


@with_job_outcome(
    make_trie_job(
        *random_conversations(60), prints=PolynomialHasher(lanes=1, prime=101)
    )
)
def test_detects_collisions_and_widens_hash(outcome):
    assert outcome[0] == outcome[1]


@with_job_outcome(
    make_trie_job(
        [
            (c, n, "u", f"{c % 3} {n // 700}")
            for c in range(900)
            for n in range(1 if c else 1500)
        ],
        [(3, 0, 1200)],
    )
)
def test_handles_long_conversation_and_skewed_first_turns(outcome):
    assert outcome[0] == outcome[1]


@with_job_outcome(make_trie_job([], []))
def test_empty_input_produces_no_nodes(outcome):
    assert outcome == ({}, {})


def test_hash_concatenation_is_associative(spark):
    hasher = PolynomialHasher()
    left = hasher.joined(0, hasher.joined(0, "a", "m", "b"), "m + n", "c")
    right = hasher.joined(0, "a", "m", f"({hasher.joined(0, 'b', 'n', 'c')})")
    operand_exprs = (
        f"pmod(xxhash64(id, '{name}'), {hasher.prime}) AS {name}" for name in "abcmn"
    )
    assert (
        spark.range(200).selectExpr(*operand_exprs).filter(f"{left} = {right}").count()
        == 200
    )
