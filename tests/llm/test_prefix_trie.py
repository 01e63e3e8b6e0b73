"""The tree of conversation beginnings against a plain-Python version.  All turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np

from brisa.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, words int"


def plain(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node, *(n for child in children[node] for n in below(child))]

    rows = {}
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saves = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        leaves = sum(not children[n] for n in below(node))
        parent = min(members[node[:-1]]) if node else None
        rows[min(convs), len(node)] = (parent, len(convs), len(children[node]), leaves, saves, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def found(turns, ids=None):
    rows = prefix_trie(turns, ids).collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


def test_equals_plain_version(spark):
    random = np.random.default_rng(5)
    conversations = {}
    for c in range(150):  # few different turns, so that beginnings are shared; some conversations span several blocks
        length = int(random.choice([0, 1, 2, 3, 7, 8, 9, 16, 17, 30]))
        conversations[c] = [(("user", "bot")[i % 2], "word " * int(random.integers(0, 2) if i < 3 or random.random() < 0.02 else 1)) for i in range(length)]
    conversations[70_000] = conversations[200_000] = conversations[3]
    rows = [(c, i, *turn, "clash", 7) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.shuffle(rows)
    rows = [(int(c), int(i), r, t, d, int(w)) for c, i, r, t, d, w in rows]
    ids = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    assert found(spark.createDataFrame(rows, SCHEMA), ids) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, 0, "u", None), (1, 0, "u", None), (2, None, "", "a"), (2, 5, "u", ""), (None, 1, "u", "lost")]
    got = found(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert got == plain({1: [("", "a"), ("u", ""), ("u", "")], 2: [("", "a"), ("u", "")]})
    assert found(spark.createDataFrame([], SCHEMA)) == {}
