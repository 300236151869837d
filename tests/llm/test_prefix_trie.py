"""Tests for the conversation trie against a dictionary of all prefixes. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm.parentheses import NOT_FOUND, BalancedParentheses
from grantloom.llm.prefix_trie import build_prefix_trie, build_trie_from_paths
from grantloom.llm.queries import build_trie_report
from grantloom.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import make_df, in_order, rows


def brute_force_trie_nodes(records):
    conversations = defaultdict(list)
    ids_by_prefix = defaultdict(list)
    for conv_id, _, *message in in_order(
        (c, turn, role or "", text or "") for c, turn, role, text in records
    ):
        if conv_id is not None:
            conversations[conv_id].append(tuple(message))
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_stats, nodes = defaultdict(list), []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, children = ids_by_prefix[prefix], child_stats[prefix]
        leaf_count = sum(child[0] for child in children) or 1
        saved_tokens = sum(child[1] for child in children) + (len(ids) - 1) * len(
            prefix[-1][1].encode() if prefix else ""
        )
        terminal_digest = hashlib.sha256(
            ",".join(
                str(c) for c in ids if len(conversations[c]) == len(prefix)
            ).encode()
        ).hexdigest()
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                len(children),
                leaf_count,
                saved_tokens,
                terminal_digest,
            )
        )
        child_stats[prefix[:-1]].append((leaf_count, saved_tokens))
    return in_order(nodes)


def make_turns_df(spark, records):
    return make_df(spark, SCHEMAS["conversations"], records)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([1, 1, 1, 1, 0, -1, -2, -40]), max_size=700), st.booleans()
)
def test_find_close_and_rank_match_naive_reference(depth_deltas, ends_in_leaf):
    tree = BalancedParentheses(np.cumsum([0, *depth_deltas]), ends_in_leaf)
    parens = (
        "("
        + "".join(")" * (1 - delta) + "(" for delta in depth_deltas)
        + ")" * ends_in_leaf
    )
    close_positions, stack = {}, []
    for position, char in enumerate(parens):
        if char == "(":
            close_positions[position] = NOT_FOUND
            stack.append(position)
        elif stack:
            close_positions[stack.pop()] = position
    assert (
        dict(zip(tree.opens, tree.find_close(tree.opens), strict=True))
        == close_positions
    )
    positions = np.arange(len(parens) + 1)
    assert tree.rank_open(positions).tolist() == [
        parens.count("(", 0, end) for end in positions
    ]
    assert tree.rank_leaf(positions).tolist() == [
        parens.count("()", 0, end + 1) for end in positions
    ]


@pytest.mark.parametrize("shard_nodes", [1, 11])
def test_shared_prefixes_merge_across_shards(spark, like_a_cluster, shard_nodes):
    rng = random.Random(shard_nodes)
    lengths = {conv_id * 997: rng.randint(1, 9) for conv_id in range(-20, 130)}
    records = [
        (c, n, "user", rng.choice(["a", "bé", "ccc"]))
        for c in lengths
        for n in range(lengths[c])
    ]
    assert rows(
        build_trie_report(build_prefix_trie(make_turns_df(spark, records), shard_nodes))
    ) == brute_force_trie_nodes(records)


def test_handles_long_and_heavily_duplicated_conversations(spark):
    records = [
        (c, n, "user", f"turn {n if n < 400 * c else -c}")
        for c in (1, 2, 3)
        for n in range(900)
    ]
    records += [
        (c * 50, n, "user", f"turn {n}") for c in range(1, 1_500) for n in range(2)
    ]
    assert rows(
        build_trie_report(build_prefix_trie(make_turns_df(spark, records), 300))
    ) == brute_force_trie_nodes(records)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    records = [
        (c, n, "user", text)
        for c in (-(2**63), 2**63 - 1)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    records += [
        (1, None, None, "first"),
        (1, -3, "", None),
        (2, 0, "", "first"),
        (2, 1, None, ""),
        (None, 0, "a", "b"),
    ]
    records += [
        (3, 0, "user", "z"),
        (3, 0, "user", "y"),
        (3, 0, "user", "y"),
        (3, 0, "assistant", "z"),
    ]
    records += [
        (4, 0, "assistant", "z"),
        (4, 1, "user", "y"),
        (4, 2, "user", "y"),
        (5, 0, "ab", "c"),
        (6, 0, "a", "bc"),
    ]
    turns_df = with_clashing_columns(
        make_turns_df(spark, records), "depth", "symbol", "tie", "slot", "tokens"
    )
    assert rows(
        build_trie_report(build_prefix_trie(turns_df))
    ) == brute_force_trie_nodes(records)


def test_conversation_without_turns_ends_at_root(spark):
    paths = [(8, 0, b"", 0), (9, 0, b"", 0), (9, 1, b"x", 5)]
    trie = build_trie_from_paths(
        make_df(spark, "conv_id bigint, depth int, symbol binary, tokens int", paths)
    )
    assert rows(trie.nodes) == [(8, 0, None, 2, 1, 1, 0), (9, 1, 8, 1, 0, 1, 0)]
    assert rows(trie.ends) == [(8, 0, 8), (9, 1, 9)]


def test_empty_input_has_no_root(spark):
    assert rows(build_trie_report(build_prefix_trie(make_turns_df(spark, [])))) == []
