"""The trie of conversation openings against a plain tree of dictionaries."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from moraflow.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn long, role string, text string, place string, weight int"


def made_up_turns():
    """Invented chats: families, copies, one very long chat, NULLs and repeated rows."""
    rng = random.Random(5)
    rows = []
    for c in [*range(0, 120), 200, 205, 299, 401, 402, 1000]:
        for t in range(rng.choice([1, 1, 2, 3, 5, 7])):
            rows.append((c, t if t else None, rng.choice(["user", None]), rng.choice(["hi", "höw?", "", None])))
    rows += [(77, 9, "user", "hi")] * 2 + [(1100, t, "user", "on and on") for t in range(300)] + [(None, 1, "user", "lost")]
    return rows


def expected_nodes(rows):
    own = defaultdict(list)
    for c, t, role, text in rows:
        if c is not None:
            own[c].append((-1 if t is None else t, role or "", text or ""))
    # Equal turn numbers occur on equal rows only, so their order does not matter.
    own = {c: [turn[1:] for turn in sorted(turns)] for c, turns in own.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 6
        whole = tuple(own.get(c - c % 100, [])[:h] + own[c][h:])
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
        ends[whole].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), children.get(n, 0), leaves[n], saved[n], hashlib.sha256(",".join(map(str, ends.get(n, []))).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("most", [3, 40, 1 << 15])
def test_trie_of_made_up_chats(spark, most):
    rows = made_up_turns()
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS).repartition(4)
    found = prefix_trie.prefix_trie(prefix_trie.with_shared_openings(prefix_trie.turn_hashes(turns)), most)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == expected_nodes(rows)


def test_no_chats(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(prefix_trie.with_shared_openings(prefix_trie.turn_hashes(turns))).count() == 0


def test_subtree_sums_of_random_forests():
    rng = np.random.default_rng(2)
    for shape in ("chain", "star", "any", "any", "any"):
        n = int(rng.integers(1, 400))
        parent = {"chain": np.arange(n) - 1, "star": np.minimum(np.arange(n), 1) - 1, "any": np.array([int(rng.integers(-1, k)) for k in range(n)])}[shape]
        weight, values = rng.integers(1, 9, n), rng.integers(0, 50, (n, 2))
        expected = values.copy()
        for k in range(n - 1, -1, -1):
            if parent[k] >= 0:
                weight[parent[k]] += weight[k]
                expected[parent[k]] += expected[k]
        assert (prefix_trie.subtree_sums(parent, weight, values) == expected).all()
