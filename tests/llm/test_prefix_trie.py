"""Tests the sharded trie against brute-force prefix enumeration. All chat turns are synthetic."""

import random
import re

import pytest

from starmill.llm import jobs, prefix_trie
from starmill.llm.prefix_trie import build_trie, number_turns
from starmill.llm.ternary_tree import ROOT, Path, TernaryTree
from tests.llm.samples import prose, sha256, with_conflicting_columns
from tests.support import assert_rows, create_df, largest_partition_share

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_conversations(rows):
    """Return a mapping from conversation ID to its (role, text) pairs in turn order."""
    conversations = {}
    sortable_rows = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(sortable_rows):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def reference_trie(conversations):
    """Yield the expected trie row for each distinct conversation prefix."""
    members, children = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
            children.setdefault(tuple(turns[:depth]), set()).update(
                turns[depth : depth + 1]
            )

    def count_saved_tokens(node):
        words = re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]) if node else []
        return (len(members[node]) - 1) * len(words)

    for node, conv_ids in members.items():
        subtree = [prefix for prefix in members if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        yield (
            *(conv_ids[0], len(node), members[node[:-1]][0] if node else None),
            *(
                len(conv_ids),
                len(children[node]),
                sum(not children[prefix] for prefix in subtree),
            ),
            *(sum(map(count_saved_tokens, subtree)), sha256(terminal_ids.encode())),
        )


def test_median_insertion_balances_siblings():
    tree = TernaryTree(
        [Path([7, turn_id], [1, 1], [turn_id]) for turn_id in range(1023)]
    )
    level, height = [tree.equal[tree.equal[ROOT]]], 0
    while level:
        level = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ]
        height += 1
    assert height == 10


@pytest.mark.parametrize("shard_turns", [15, 10_000])
def test_merges_subtrees_and_duplicates_across_shards(
    spark, no_broadcasts, shard_turns
):
    rng, rows = random.Random(1), []
    for conv_id in rng.sample(range(-50, 1000), 300):
        texts = rng.choices(
            ["hi", "two words", "", "a b c"], [6, 2, 1, 1], k=rng.randint(1, 5)
        )
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
    trie = build_trie(create_df(spark, rows, TURNS_SCHEMA), shard_turns=shard_turns)
    assert_rows(trie.with_end_digests(), reference_trie(group_conversations(rows)))


def test_handles_edge_cases_empty_conversations_and_conflicting_columns(spark):
    long_text = prose(1, 60_000)
    rows = [(1, None, None, None), (1, -5, "user", "a\tb\x0bc\xa0d"), (2, 9, "", "")]
    rows += [(2, 10, "user", "a\tb\x0bc\xa0d"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    rows += [
        (None, 0, "user", "lost"),
        *[(5, 1, "u", "x")] * 2,
        (6, 0, "u", "y"),
        (6, 0, "u", "x"),
    ]
    rows += [
        (2**63 - 1, 0, "u", long_text),
        (-(2**63), 0, "u", long_text),
        (7, 0, "u", long_text + "!"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA),
        "depth",
        "said",
        "tokens",
        "turn_id",
        "step",
    )
    conv_ids_df = create_df(
        spark, [(100,), (20,), (20,), (1,), (None,)], "conv_id bigint"
    )
    expected = reference_trie(group_conversations(rows) | {20: [], 100: []})
    assert_rows(build_trie(turns_df, conv_ids_df).with_end_digests(), expected)


def test_duplicates_avoid_skew_and_long_conversation_avoids_recursion(spark):
    duplicates_df = spark.range(4000).selectExpr(
        "id AS conv_id", "0L AS turn", "'u' role", "'hi' text"
    )
    long_conversation_df = spark.range(3000).selectExpr("-1L", "id", "'u'", "'hi'")
    trie = build_trie(duplicates_df.union(long_conversation_df), shard_turns=500)
    assert trie.endings.selectExpr("max(size(members))").first()[0] < 600
    end_digest = sha256(",".join(map(str, range(4000))).encode())
    first_level_df = trie.with_end_digests().filter("depth = 1")
    assert_rows(first_level_df, [(-1, 1, -1, 4001, 1, 1, 4000, end_digest)])
    assert trie.nodes.count() == 3001


def test_handles_conversations_exceeding_shard_size(spark, no_broadcasts):
    base_texts = [f"line {i % 9}" for i in range(40)]
    texts_by_conv = {
        1: base_texts,
        2: base_texts[:30],
        3: [*base_texts[:25], "aside", *base_texts],
        4: ["hi", *base_texts],
        5: base_texts[:3],
    }
    texts_by_conv |= {
        6: ["twin"] * 20,
        7: ["twin"] * 20,
        8: [*base_texts[:10], "last"],
        -9: ["alone"] * 12,
    }
    rows = [
        (conv_id, turn, "u", text)
        for conv_id in texts_by_conv
        for turn, text in enumerate(texts_by_conv[conv_id])
    ]
    rows += [(4, None, None, None), (4, 7, "u", "tie"), (4, 7, "u", "tie")]
    random.Random(1).shuffle(rows)
    trie = build_trie(create_df(spark, rows, TURNS_SCHEMA), shard_turns=10)
    assert_rows(trie.with_end_digests(), reference_trie(group_conversations(rows)))


def test_skewed_conversation_is_split_across_tasks(spark, many_tasks, monkeypatch):
    original_sharded_paths = prefix_trie._sharded_paths
    max_path_lengths = []

    def record_max_path_length(*args):
        paths_df = original_sharded_paths(*args)
        max_path_lengths.extend(paths_df.selectExpr("max(size(turn_ids))").first())
        return paths_df

    monkeypatch.setattr(prefix_trie, "_sharded_paths", record_max_path_length)
    columns = ("id % 2 * id AS conv_id", "id AS turn", "'u' AS role", "'hi' AS text")
    turns_df = spark.range(0, 20_000, 1, 16).selectExpr(*columns)
    assert largest_partition_share(number_turns(turns_df, 1000)) < 0.3
    leaves_df = (
        build_trie(turns_df, shard_turns=1000)
        .with_end_digests()
        .filter("n_children = 0")
    )
    assert_rows(leaves_df, [(0, 10_000, 0, 1, 0, 1, 0, sha256(b"0"))])
    assert max_path_lengths == [1001]


def test_job_matches_reference_on_sample_conversations(spark, larger_dir):
    rows = spark.read.parquet(f"{larger_dir}/conversations.parquet").collect()
    assert_rows(
        jobs.conversation_prefixes(spark, larger_dir),
        reference_trie(group_conversations(rows)),
    )
