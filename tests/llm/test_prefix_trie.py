import hashlib
import random

import numpy as np
import pytest

from bizframe.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string"


def plain_trie(convs):
    """Every node by brute force, from {id: [(role, text), ...]}."""
    nodes = {tuple(c[:d]) for c in convs.values() for d in range(len(c) + 1)}
    out = []
    for node in nodes:
        members = sorted(k for k, c in convs.items() if tuple(c[:len(node)]) == node)
        under = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in under)]
        saved = sum((sum(tuple(c[:len(n)]) == n for c in convs.values()) - 1) * len(n[-1][1].split()) for n in under if n)
        above = min(k for k, c in convs.items() if tuple(c[:len(node) - 1]) == node[:-1]) if node else None
        ends = ",".join(str(k) for k in members if len(convs[k]) == len(node))
        out.append((members[0], len(node), above, len(members), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def as_rows(convs):
    return [(k, t, role, text, "mine") for k, c in convs.items() for t, (role, text) in enumerate(c)]


@pytest.mark.parametrize("steps", [1, 12, 10**6])
def test_trie_matches_brute_force_however_it_is_cut(spark, monkeypatch, steps):
    rng = random.Random(steps)
    convs = {}
    for k in range(70):  # made-up chats that share beginnings, with a few exact copies
        base = convs[rng.randrange(k)][:rng.randint(0, 6)] if k and rng.random() < .8 else []
        convs[k * 700] = convs[k * 700 - 700] if k % 9 == 8 else base + [
            (rng.choice(["user", "assistant"]), " ".join("ab"[rng.randrange(2)] for _ in range(rng.randint(0, 2))))
            for _ in range(rng.randint(0, 3))]
        convs[k] = convs[k * 700]
    turns = spark.createDataFrame(as_rows(convs), TURNS).repartition(5)
    ids = spark.createDataFrame([(k,) for k in convs], "conv_id long")
    shards = prefix_trie._shards
    pieces = {"SHARD_STEPS": steps}

    def cut(batches):
        prefix_trie.SHARD_STEPS = pieces["SHARD_STEPS"]
        yield from shards(batches)

    monkeypatch.setattr(prefix_trie, "_shards", cut)
    found = sorted(tuple(r) for r in prefix_trie.prefix_trie(turns, ids).collect())
    assert found == plain_trie(convs)


def test_partners_of_parentheses():
    rng = random.Random(3)
    steps, depth = [1], 1
    while len(steps) < 5000:
        up = depth == 1 or rng.random() < .52
        steps.append(1 if up else -1)
        depth += steps[-1]
    steps += [-1] * depth
    stack, want = [], {}
    for k, s in enumerate(steps):
        if s == 1:
            stack.append(k)
        else:
            want[stack.pop()] = k
    opens = np.array(sorted(want))
    assert prefix_trie.find_close(np.array(steps), opens).tolist() == [want[k] for k in opens.tolist()]


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, 0, "user", "hi there", ""), (2, None, "", "", ""), (None, 1, "user", "x", ""),
            (3, 5, "user", "hi " * 50_000, ""), (3, 6, "user", "hi", ""), (3, 6, "user", "hi", "")]
    turns = spark.createDataFrame(rows, TURNS)
    want = {1: [("", ""), ("user", "hi there")], 2: [("", "")], 3: [("user", "hi " * 50_000), ("user", "hi"), ("user", "hi")]}
    assert sorted(tuple(r) for r in prefix_trie.prefix_trie(turns).collect()) == plain_trie(want)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
