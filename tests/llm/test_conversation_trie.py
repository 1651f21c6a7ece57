import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revsense.llm.conversation_trie import prefix_trie, turn_sequences


def plain_trie(talks):
    """All nodes by definition, from {conv_id: [(role, text)]}."""
    members = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node, *[x for c in children[node] for x in below(c)]]

    rows = set()
    for node, convs in members.items():
        tree = below(node)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  sum(not children[x] for x in tree), sum((len(members[x]) - 1) * len(x[-1][1]) for x in tree if x),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("container_rows", [1, 3, 10_000])
def test_nodes_equal_their_definition(spark, container_rows):
    # Conversations made up for this test: many copies, common openings, one long one.
    draw = random.Random(7)
    talks = {c: [draw.choice([("user", "a"), ("assistant", "bb"), ("", "ccc")]) for _ in range(draw.randrange(1, 5))] for c in range(-5, 150)}
    talks |= {c: [("user", "same")] * 3 for c in range(1000, 4000, 7)}
    talks[9999] = [("user", str(i)) for i in range(40)]
    df = spark.createDataFrame([(c, i or None, r or None, t, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)],
                               "conv_id long, turn long, role string, text string, depth string")
    got = prefix_trie(turn_sequences(df), container_rows).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == plain_trie(talks)


def test_missing_texts_ids_and_tables(spark):
    df = spark.createDataFrame([(1, None, None, None), (None, 1, "user", "x"), (2, 0, "", "")], "conv_id int, turn int, role string, text string")
    sequences = turn_sequences(df)
    assert [(r.conv_id, r.depth, r.n_convs) for r in prefix_trie(sequences).orderBy("depth").collect()] == [(1, 0, 2), (1, 1, 2)]
    assert prefix_trie(turn_sequences(df.limit(0))).count() == 0
    without_turns = sequences.withColumn("turns", F.slice("turns", 1, 0))
    root, = prefix_trie(without_turns).collect()
    assert tuple(root) == (1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,2").hexdigest())
