"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from claimlens.llm.trie import contraction, ending_digests, prefix_trie, subtree_totals
from tests.compare import sorted_values, values
from tests.llm.samples import with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OUTPUT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved",
    "ends_sha256",
)


def brute_force_trie_nodes(chats):
    """Return the expected output row for each trie node, given each conversation's list of (role, text) turns."""
    ids_by_prefix = defaultdict(list)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            ids_by_prefix[tuple(chat[:depth])].append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves = Counter()
    saved_chars = Counter()
    for node, conv_ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            saved_chars[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )

    def build_row(node, conv_ids):
        ending_ids = ",".join(
            str(conv_id) for conv_id in conv_ids if len(chats[conv_id]) == len(node)
        )
        parent = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        return (
            conv_ids[0],
            len(node),
            parent,
            len(conv_ids),
            n_children[node],
            n_leaves[node],
            saved_chars[node],
            digest,
        )

    return sorted(build_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items())


def test_trie_matches_brute_force_with_duplicate_and_long_conversations(sharded):
    rng = random.Random(1)
    messages = [
        ("user", "hi"),
        ("user", ""),
        ("use", "rhi"),
        ("assistant", "\U0001f600 ok"),
        ("", "user hi"),
    ]
    chats = {
        conv_id: rng.choices(messages, [5, 1, 1, 3, 1], k=rng.randint(0, 7))
        for conv_id in range(-50, 100)
    }
    chats |= {conv_id * 9: messages[:1] for conv_id in range(100, 300)}
    chats[2**62] = rng.choices(messages, k=300)
    chats[7] = chats[2**62][:40]
    rows = [
        (conv_id, 3 * turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    ids_df = sharded.createDataFrame(
        [(conv_id,) for conv_id in [*chats, None, 7]], "conv_id bigint"
    )
    trie = prefix_trie(sharded.createDataFrame(rows, TURNS_SCHEMA), ids_df)
    assert sorted_values(
        ending_digests(trie, ids_per_piece=8), *OUTPUT_COLUMNS
    ) == brute_force_trie_nodes(chats)
    assert dict(values(trie.endings, "conv_id", "node.depth")) == {
        key: len(chat) for key, chat in chats.items()
    }


def test_trie_handles_nulls_ties_duplicate_rows_and_long_text(spark):
    long_text = "\xe9" * 2_000_000
    rows = [
        (1, 0, "a", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "a", long_text),
        (2, 6, "a", long_text),
    ]
    turns_df = spark.createDataFrame([*rows, (None, 0, "a", "b")], TURNS_SCHEMA)
    trie = prefix_trie(
        with_clashing_columns(turns_df, "node", "size", "said", "earlier")
    )
    chats = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text), ("a", long_text)],
    }
    assert sorted_values(
        ending_digests(trie), *OUTPUT_COLUMNS
    ) == brute_force_trie_nodes(chats)

    tied_df = spark.createDataFrame(
        [(1, 0, "a", "x"), (1, 0, "a", "yy"), (2, 0, "a", "yy"), (2, 0, "a", "x")],
        TURNS_SCHEMA,
    )
    nodes_df = prefix_trie(tied_df, size=lambda text: length(text) * 10).nodes
    assert nodes_df.count() == 3 and values(nodes_df.filter("depth = 0"), "saved") == [
        (30,)
    ]


def test_trie_handles_empty_turns(spark):
    turns_df = spark.createDataFrame([], TURNS_SCHEMA)
    assert ending_digests(prefix_trie(turns_df)).isEmpty()
    root_only_df = ending_digests(
        prefix_trie(turns_df, spark.range(9, 11).toDF("conv_id"))
    )
    assert values(root_only_df, *OUTPUT_COLUMNS) == brute_force_trie_nodes(
        {9: [], 10: []}
    )


TREE_SHAPES = {
    "chain": lambda rng, node_id: node_id - 1,
    "thickets": lambda rng, node_id: (
        None if node_id % 1500 == 0 else max(node_id - rng.randint(1, 4), 0)
    ),
}


@pytest.mark.parametrize("shape", TREE_SHAPES)
def test_tree_contraction_sums_deep_forests_in_bounded_rounds(
    spark, monkeypatch, shape
):
    rng, size = random.Random(1), 2048
    parents = [None] + [TREE_SHAPES[shape](rng, node_id) for node_id in range(1, size)]
    node_values = [rng.choice([None, -3, 10]) for _ in range(size)]
    keys = {None: None}
    n_children = Counter(parents)
    for node_id, parent in enumerate(parents):
        keys[node_id] = (0 if parent is None else keys[parent][0] + 1, node_id)
    totals = Counter()
    for node_id in reversed(range(size)):
        totals[node_id] += node_values[node_id] or 0
        totals[parents[node_id]] += totals[node_id]

    rake_calls, original_rake = [], contraction._rake
    monkeypatch.setattr(
        contraction, "_rake", lambda *args: rake_calls.append(1) or original_rake(*args)
    )
    rows = [
        (
            keys[node_id],
            keys[parents[node_id]],
            n_children[node_id],
            node_values[node_id],
        )
        for node_id in range(size)
    ]
    key_type = "struct<depth: bigint, id: bigint>"
    df = spark.createDataFrame(
        rows, f"node {key_type}, parent {key_type}, n_children bigint, value int"
    )
    assert sorted_values(subtree_totals(df, ["value"]), "node.id", "value") == [
        (n, totals[n]) for n in range(size)
    ]
    assert len(rake_calls) <= 16
