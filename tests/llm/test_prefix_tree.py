"""The tree of conversations' beginnings against a plain count of all of them."""

import hashlib
import random
from collections import defaultdict

import pytest

from flowtally.llm import prefix_tree


def tree(conversations):
    members, whole = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or ())
        whole[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        spared = (len(own) - 1) * len(path[-1][1]) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += spared
    return sorted(
        (min(own), len(path), min(members[path[:-1]]) if path else -1, len(own), children[path], leaves[path], saved[path])
        for path, own in members.items()
    ), sorted(hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for c in whole.values())


def made_up():
    """Conversations that branch, a very long one, copies, and some without turns."""
    dice = random.Random(4)
    out = [(1000 + k, [("user", "a")] * k) for k in (0, 1, 120)]
    out += [(2000, None), (2001, [(None, None), ("user", "é")]), (2002, [("", ""), ("user", "é")])]
    # The border between role and text counts.
    out += [(2003, [("ab", "c")]), (2004, [("a", "bc")])]
    out += [(k, [(dice.choice(["user", "bot"]), dice.choice("abc") * 3) for _ in range(dice.randint(0, 7))]) for k in range(300)]
    return out + [(3000 + k, [("user", "same"), ("bot", "same")]) for k in range(200)]


@pytest.mark.parametrize("conversations", [made_up(), [(5, [("user", "alone")])], []])
def test_tree_matches_a_plain_count(spark, conversations):
    kind = "conv_id long, turns array<struct<role: string, text: string>>, node int"
    rows = prefix_tree.beginnings(spark.createDataFrame([(*c, 1) for c in conversations], kind))
    nodes, digests = tree(conversations)
    got = prefix_tree.prefix_tree(rows).drop("node").collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == nodes
    assert sorted(r.digest for r in prefix_tree.digest_members(rows.where("whole")).collect()) == digests
