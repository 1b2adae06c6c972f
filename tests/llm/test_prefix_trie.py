"""The prefix trie against a plain count of all beginnings, on small made-up conversations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from wardline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string, path int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(conversations):
    """Rows of the trie over ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    low = {node: min((c for c in ids if c is not None), default=None) for node, ids in members.items()}
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def leaves(node):
        return sum(map(leaves, children[node])) or 1

    def saved(node):
        return (len(members[node]) - 1) * (len(WORD.findall(node[-1][1])) if node else 0) + sum(map(saved, children[node]))

    def ends(node):
        ids = sorted(c for c in members[node] if c is not None and len(conversations[c]) == len(node))
        return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()

    return Counter(
        (low[n], len(n), low[n[:-1]] if n else None, len(ids), len(children[n]), leaves(n), saved(n), ends(n)) for n, ids in members.items()
    )


def made_up_conversations():
    pick = random.Random(3)
    texts = ["", "yes", "yes please", "no \n no", "a b c d", "é ü", "x" * 4000, None]
    found = {None: [("user", "lost")], 7: [], 8: []}
    for conv_id in range(10, 200):
        found[conv_id] = [(pick.choice(["user", "assistant", None]), pick.choice(texts[: 2 + depth])) for depth in range(pick.choice([1, 2, 2, 3, 6]))]
    found |= {conv_id: found[20] for conv_id in range(1000, 1100)}  # copies
    found[-3] = [("user", "yes")] * 300
    return found


@pytest.mark.parametrize("block", [12, 20_000])
def test_every_beginning_has_its_node(spark, block):
    made = made_up_conversations()
    rows = [(c, None if k == 0 else k, role, text, "x", 1) for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    named = spark.createDataFrame([(7,), (8,), (7,), (20,)], "conv_id bigint")
    plain = {c: [(role or "", text or "") for role, text in turns] for c, turns in made.items()}
    assert Counter(tuple(r) for r in prefix_trie(turns, named, block).collect()) == expected(plain)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
