"""The conversation trie against a dictionary of all prefixes. All chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from swathkit.llm import prefix_trie as trie_module
from swathkit.llm.frames import create_local_df
from swathkit.llm.prefix_trie import (
    SEGMENT_TURNS,
    build_prefix_trie,
    turn_paths,
    with_end_digests,
)
from swathkit.llm.tables import SCHEMAS
from swathkit.llm.trie_texts import with_last_turns
from tests.support.compare import assert_same_rows, group_by, to_tuples


def group_turns_by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    """Return the ordered (role, text) turns of each conversation, keyed by conversation ID."""
    turns = sorted(
        (row[0], row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
        for row in rows
    )
    return {
        conv_id: [turn[3:] for turn in conv_turns]
        for conv_id, conv_turns in group_by(turns, lambda turn: turn[0]).items()
    }


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    conv_ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in conv_ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_words = Counter()
    nodes = []
    for prefix in sorted(conv_ids_by_prefix, key=len, reverse=True):
        ids, parent = conv_ids_by_prefix[prefix], prefix[:-1] if prefix else None
        leaf_counts[prefix] += not child_counts[prefix]
        saved_words[prefix] += (len(ids) - 1) * len(
            prefix[-1][1].encode().split() if prefix else ()
        )
        leaf_counts[parent] += leaf_counts[prefix]
        saved_words[parent] += saved_words[prefix]
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        counts = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_words[prefix],
        )
        parent_id = conv_ids_by_prefix[parent][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                *counts,
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return nodes


def build_trie_nodes(
    spark, rows: list[tuple], segment_turns: int = SEGMENT_TURNS, **options
):
    turns_df = create_local_df(spark, rows, SCHEMAS["conversations"])
    name_collision_df = turns_df.withColumns(
        dict.fromkeys(("place", "count", "turns", "entry"), F.lit("own"))
    )
    paths_df = turn_paths(name_collision_df, segment_turns=segment_turns)
    return with_end_digests(
        build_prefix_trie(paths_df, segment_turns=segment_turns, **options)
    ).drop("n_words")


def test_small_trie_matches_hand_computed_result(spark):
    texts = {
        5: ["hi there", "yes"],
        7: ["hi there", "no"],
        8: ["hi there"],
        9: ["hi there", "no"],
    }
    rows = [
        (conv_id, n, "user", text)
        for conv_id, conv_texts in texts.items()
        for n, text in enumerate(conv_texts)
    ]
    trie = build_prefix_trie(
        turn_paths(create_local_df(spark, rows, SCHEMAS["conversations"]))
    )
    assert sorted(to_tuples(trie.nodes)) == [
        (5, 0, None, 4, 1, 2, 7, 0),
        (5, 1, 5, 4, 2, 2, 7, 2),
        (5, 2, 5, 1, 0, 1, 0, 1),
        (7, 2, 5, 2, 0, 1, 1, 1),
    ]
    ends_df = trie.ends.select("conv_id", "depth", F.explode("conv_ids"))
    assert sorted(to_tuples(ends_df)) == [(5, 1, 8), (5, 2, 5), (7, 2, 7), (7, 2, 9)]


@pytest.mark.parametrize(
    "shard_turns, segment_turns",
    [(800, SEGMENT_TURNS), (250_000, SEGMENT_TURNS), (800, 5)],
)
def test_branching_conversations_match_brute_force_regardless_of_sharding(
    spark, shard_turns, segment_turns
):
    rng, conversations = random.Random(1), [[]]
    for _ in range(500):
        base_turns = rng.choice(conversations)
        new_turns = rng.choices(
            ["a", "b c", "d e f", ""], k=rng.choice([0, 0, 1, 2, 5, 40])
        )
        conversations.append(
            base_turns[: rng.choice([rng.randint(0, len(base_turns)), len(base_turns)])]
            + new_turns
        )
    ids = rng.sample(range(-1000, 1000), len(conversations))
    rows = [
        (conv_id, n, "user", text)
        for conv_id, conv_texts in zip(ids, conversations)
        for n, text in enumerate(conv_texts)
    ]
    assert max(map(len, conversations)) > 64
    assert_same_rows(
        build_trie_nodes(spark, rows, segment_turns, shard_turns=shard_turns),
        build_reference_trie(group_turns_by_conversation(rows)),
    )


@pytest.mark.parametrize("segment_turns", [SEGMENT_TURNS, 1])
def test_edge_case_rows_match_reference_trie(spark, segment_turns):
    rows = [
        *(
            (1, None, None, None),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "tool", "c"),
            (1, 0, "user", "a"),
        ),
        *(
            (2, -5, "", ""),
            (2, 1, "tool", "c"),
            (2, 2, "user", "a"),
            (2, 3, "user", "a"),
            (2, 4, "user", "b"),
        ),
        *(
            (3, 0, "a:b", "c"),
            (4, 0, "a", "b:c"),
            (-(2**63), 0, "user", "one\x0btwo\xa0too \U0001f600"),
        ),
        *(
            (2**63 - 1, 0, "user", "one\x0btwo\xa0too \U0001f600"),
            (5, 0, "user", "long " * 500_000),
        ),
        (6, 0, "user", "long " * 500_000),
    ]
    assert_same_rows(
        build_trie_nodes(spark, [*rows, (None, 0, "user", "lost")], segment_turns),
        build_reference_trie(group_turns_by_conversation(rows)),
    )
    assert build_trie_nodes(spark, []).isEmpty()


def test_empty_conversations_end_at_root(spark):
    paths_df = create_local_df(
        spark,
        [(3, []), (2, None)],
        "conv_id bigint, turns array<struct<id binary, words bigint>>",
    )
    assert_same_rows(
        with_end_digests(build_prefix_trie(paths_df)).drop("n_words"),
        build_reference_trie({2: [], 3: []}),
    )


def test_duplicate_conversations_are_spread_across_shards(spark):
    rows = [
        (n, turn, "user", "the same" if n % 3 else f"own {n}")
        for n in range(3000)
        for turn in range(2)
    ]
    trie = build_prefix_trie(
        turn_paths(create_local_df(spark, rows, SCHEMAS["conversations"])),
        shard_turns=600,
    )
    assert trie.ends.agg(F.max(F.size("conv_ids"))).first()[0] < 400
    assert_same_rows(
        with_end_digests(trie).drop("n_words"),
        build_reference_trie(group_turns_by_conversation(rows)),
    )


def test_short_conversations_are_not_padded_to_longest(spark):
    turns_df = spark.range(120_000).selectExpr(
        "if(id < 100000, -1, id) AS conv_id", "id AS turn", "'user' AS role"
    )
    nodes_df = build_prefix_trie(
        turn_paths(turns_df.withColumn("text", F.col("turn").cast("string"))), 10**9
    ).nodes
    assert to_tuples(nodes_df.agg(F.count("*"), F.max("depth"), F.max("n_leaves"))) == [
        (120_001, 100_000, 20_001)
    ]


def test_long_conversations_are_split_across_rows_and_shards(spark, monkeypatch):
    original_shard_nodes = trie_module._shard_nodes
    shard_sizes = []

    def spy_shard_nodes(*args):
        nodes_df = original_shard_nodes(*args)
        shard_sizes.extend(
            n_nodes for _, n_nodes in to_tuples(nodes_df.groupBy("shard").count())
        )
        return nodes_df

    monkeypatch.setattr(trie_module, "_shard_nodes", spy_shard_nodes)
    turns_df = spark.range(60_000).selectExpr(
        "id % 3 AS conv_id", "id div 3 AS turn", "'user' AS role"
    )
    paths_df = turn_paths(
        turns_df.withColumn(
            "text", F.expr("if(conv_id = 1 AND turn >= 15000, 'own', 'the same')")
        )
    )
    assert paths_df.agg(F.max(F.size("turns"))).first()[0] <= SEGMENT_TURNS
    nodes_df = build_prefix_trie(paths_df, shard_turns=3000).nodes
    assert to_tuples(nodes_df.filter("depth = 0")) == [
        (0, 0, None, 3, 1, 2, 2 * (2 * 15_000 + 5000), 0)
    ]
    assert to_tuples(nodes_df.filter("n_children > 1").select("depth")) == [(15_000,)]
    assert nodes_df.count() == 25_001 and max(shard_sizes) < 6000


@pytest.mark.parametrize(
    "segment_turns, broadcast_bytes", [(3, 1 << 30), (SEGMENT_TURNS, 0)]
)
def test_every_conversation_can_be_reconstructed_from_trie(
    spark, configure, segment_turns, broadcast_bytes
):
    rng = random.Random(6)
    texts = ["Thanks", "yes", "", None]
    roles = ["user", None]
    rows = [
        (n, turn, rng.choice(roles), rng.choice(texts))
        for n in range(80)
        for turn in range(1 + n % 6)
    ]
    rows += [rows[0], (1, None, "tool", "long " * 100_000)]
    turns_df = create_local_df(spark, rows, SCHEMAS["conversations"])
    paths_df = turn_paths(turns_df, segment_turns=segment_turns)
    trie = build_prefix_trie(paths_df, segment_turns=segment_turns)
    configure("spark.swathkit.broadcastBytes", broadcast_bytes)
    configure("spark.swathkit.rowsPerSalt", 5)
    name_collision_df = trie.nodes.withColumns(
        dict.fromkeys(("text", "node", "turn_id"), F.lit("own"))
    )
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_last_turns(name_collision_df, paths_df, turns_df).collect()
    }

    def reconstruct_turns(conv_id: int, depth: int) -> list[tuple[str, str]]:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    assert {
        conv_id: reconstruct_turns(*node_key)
        for *node_key, conv_ids in to_tuples(trie.ends)
        for conv_id in conv_ids
    } == group_turns_by_conversation(rows)
    assert (
        len(nodes) < len(rows)
        and nodes[0, 0].text is None
        and nodes[0, 0].turn_id == "own"
    )
    assert with_last_turns(trie.nodes.limit(0), paths_df, turns_df).isEmpty()
