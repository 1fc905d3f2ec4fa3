"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import trie_nodes
from tests.llm.corpora import to_multiset, read_rows, with_conflicting_columns
from wickmill.llm import queries
from wickmill.llm.prefix_trie import PrefixTrie
from wickmill.operators.ordered import BLOCK_ROWS

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * i - 5, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows, TURNS_SCHEMA)


def generate_branching_conversations(seed, n_conversations):
    """Generate conversations that each extend a prefix of an earlier one. Ids are unrelated to generation order."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(n_conversations - 1):
        parent = rng.choice(conversations)
        new_turns = [
            (rng.choice("ua"), rng.choice(["", "hi", "é" * 9]))
            for _ in range(rng.randrange(7))
        ]
        conversations.append(
            parent[: rng.randint(len(parent) // 2, len(parent))] + new_turns
        )
    return dict(zip(rng.sample(range(-3000, 3000), n_conversations), conversations))


def test_report_matches_brute_force(spark, recorded):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(read_rows(recorded, "conversations")):
        conversations[conv_id].append((role, text))
    assert to_multiset(queries.conversation_trie(spark, recorded)) == to_multiset(
        trie_nodes(conversations)
    )


@pytest.mark.parametrize("block_turns", [1, 4, 7])
def test_handles_branches_within_and_between_blocks(spark, block_turns):
    conversations = generate_branching_conversations(block_turns, 300)
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = PrefixTrie(create_turns_df(spark, conversations), conv_ids_df, block_turns)
    expected = trie_nodes(conversations)
    assert to_multiset(trie.nodes().select(*NODE_COLUMNS)) == to_multiset(
        row[:-1] for row in expected
    )
    assert trie.endings().agg(F.sum("shared_bytes")).first()[0] == expected[-1][-2]


def test_handles_long_conversations_and_many_duplicates(spark):
    turns = [("u", str(i % 3)) for i in range(4200)]
    conversations = {
        7: turns,
        5: turns[:4150] + turns[:9],
        9: turns[:4100],
    } | dict.fromkeys(range(10, 3000), turns[:5])
    conversations |= dict.fromkeys(range(-1100, 0), turns[:5])
    assert to_multiset(
        queries.build_trie_report(create_turns_df(spark, conversations))
    ) == to_multiset(trie_nodes(conversations))


def test_prefix_is_shared_between_single_block_and_multi_block_scans(spark):
    turns = [("u", str(i % 7)) for i in range(BLOCK_ROWS + 2)]
    conversations = {
        length: turns[:length] for length in range(BLOCK_ROWS - 1, BLOCK_ROWS + 3)
    }
    assert to_multiset(
        queries.build_trie_report(create_turns_df(spark, conversations))
    ) == to_multiset(trie_nodes(conversations))


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    large_text = "🙂" * 500_000
    rows = [
        (1, 0, "u", large_text),
        (1, None, None, None),
        (2, -9, "", ""),
        (2, 5, "u", large_text),
        (2, 5, "u", large_text),
    ]
    rows += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "u", "lost")]
    rows += [(5, 1, "u", "x"), (5, 1, "u", "y"), (6, 2, "u", "y"), (6, 2, "u", "x")]
    conversations = {
        1: [("", ""), ("u", large_text)],
        2: [("", ""), ("u", large_text), ("u", large_text)],
        3: [("ab", "c")],
    }
    conversations |= {4: [("a", "bc")], 0: []} | dict.fromkeys(
        (5, 6), [("u", "x"), ("u", "y")]
    )
    conv_ids_df = spark.createDataFrame([(0,), (0,), (1,), (None,)], "conv_id long")
    report = queries.build_trie_report(
        with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA)),
        with_conflicting_columns(conv_ids_df),
    )
    assert to_multiset(report) == to_multiset(trie_nodes(conversations))


def test_empty_conversations_produce_only_root_node(spark):
    report = queries.build_trie_report(
        create_turns_df(spark, {}), spark.range(3).toDF("conv_id")
    )
    assert to_multiset(report) == to_multiset(trie_nodes(dict.fromkeys(range(3), [])))
