"""Shared beginnings of made-up conversations against a plain reading of every prefix."""

import hashlib
import random
from collections import Counter, defaultdict

from raidlens.llm.prefix_trie import LAYOUTS, Node, prefix_trie


def plain(conversations):
    members = defaultdict(list)
    for conv in sorted(conversations):
        turns = conversations[conv]
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(convs) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((convs[0], len(p), members[p[:-1]][0] if p else -1, len(convs), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(str(c) for c in convs if conversations[c] == p).encode()).hexdigest())
                  for p, convs in members.items())


def found(turns):
    return sorted(tuple(-1 if x is None else x for x in r) for r in prefix_trie(turns).collect())


def test_nodes_equal_all_prefixes(spark):
    rng = random.Random(3)
    conversations = {c: tuple((rng.choice(["user", ""]), rng.choice(["", "a", "né", "long text"])) for _ in range(rng.randint(0, 4)))
                     for c in range(400)}
    conversations |= {c: (("user", "same"), ("bot", "copy")) for c in range(1000, 1400)}
    conversations[7] = tuple(("user", str(i)) for i in range(300))
    rows = [(c, None, None, None, 1) for c in conversations]
    rows += [(c, i or None, r or None, t or None, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)
             if i or r or t]
    # A first turn without number, role and text would only name its conversation, so it gets a number.
    rows += [(c, -1, None, None, 1) for c, turns in conversations.items() if turns and turns[0] == ("", "")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int")
    assert found(turns) == plain(conversations)


def test_repeated_rows_and_no_rows(spark):
    ddl = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi")], ddl)
    assert found(turns) == plain({1: (("user", "hi"),) * 2, 2: (("user", "hi"),)})
    assert prefix_trie(turns.limit(0)).count() == 0


def test_radix_tree_layouts():
    rng = random.Random(8)
    keys = {bytes(rng.choices(range(rng.choice([3, 12, 40, 256])), k=rng.randint(0, 4))) for _ in range(3000)}
    tree = Node(b"", [])
    for key in keys:
        tree.insert(key, key)
    layouts, stack, seen = set(), [(tree, b"")], set()
    while stack:
        node, before = stack.pop()
        layouts.add(len(node.slots))
        assert node.ends in ([], [before + node.path])
        seen.update(node.ends)
        assert [b for b, _ in node.children()] == sorted(b for b, _ in node.children())
        stack += [(child, before + node.path + bytes([b])) for b, child in node.children()]
    assert seen == keys and layouts == set(LAYOUTS)
