import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from bizframe.llm import embeddings, exact_dedup, simhash
from bizframe.operators.components import components

DOCS = "doc_id long, text string, n long, length string"


def rows(texts):
    """Made-up documents, with an extra column whose name an operator might use itself."""
    return [(k, t, k * 10, "mine") for k, t in texts]


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 102), (102, 101), (7, 7), (3, 4)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_groups_keep_the_longest_then_the_first(spark):
    texts = [(1, "a b"), (2, "ab"), (3, "a  b"), (4, "a\tb\n "), (5, "abc"), (6, None), (7, " "), (8, "ab\u00a0"),
             (9, "x" * 70 + "1"), (10, "x" * 70 + "2"), (11, "a  b"), (12, "A b")]
    docs = spark.createDataFrame(rows(texts), DOCS)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in
             exact_dedup.exact_groups(docs, carry=["n"]).collect()}
    same = {1: 4, 2: 4, 3: 4, 4: 4, 11: 4, 6: 7, 7: 7}
    assert found == {k: (same.get(k, k), [*same.values()].count(same.get(k)) or 1, same.get(k, k) == k)
                     for k, _ in texts}
    left = exact_dedup.drop_exact_copies(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [4, 5, 7, 8, 9, 10, 12]


def test_exact_groups_stay_right_when_all_survive_the_first_steps(spark):
    docs = spark.createDataFrame(rows([(k, f"text {k % 30}") for k in range(90)]), DOCS)
    found = exact_dedup.exact_groups(docs, slots=1).collect()
    assert all((r["keep_id"], r["group_size"]) == (r["doc_id"] % 30, 3) for r in found)


def plain_fingerprint(text, words):
    parts = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ")
             .replace("\x0c", " ").replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(parts[k:k + words]) for k in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a B c", "É É\u00a0x ß a b c d e", "w1 w2 w3 w4 w5 " * 400])
def test_fingerprint_counts_bits_over_all_shingles(text):
    found = simhash.fingerprint(None if text is None else text.encode(), 4)
    assert found % (1 << 64) == plain_fingerprint(text, 4)


def test_trees_find_every_close_fingerprint():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base.copy()
    for k in range(len(near)):
        for bit in rng.choice(64, k % 5, replace=False):
            near[k] ^= np.uint64(1 << int(bit))
    shards = simhash.shards_of(np.unique(np.concatenate([base, near])), 4, depth=7)
    home, seen = defaultdict(set), defaultdict(set)
    for r in shards.itertuples():
        seen[r.print % (1 << 64)].add((r.view, r.leaf))
        if r.lives:
            home[r.print % (1 << 64)].add((r.view, r.leaf))
    assert all(len(h) == 15 for h in home.values())
    assert len(shards) == 15 * len(home)  # however deep the trees, no fingerprint is copied again
    assert all(seen[a] & home[b] or seen[b] & home[a] for a, b in zip(base.tolist(), near.tolist(), strict=True))


def test_near_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    texts = []
    for _ in range(40):  # made-up texts with a few changed words
        words = [rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(rng.choice([3, 60, 200]))]
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    texts += [None, "", "  ", texts[0], texts[0]]
    docs = spark.createDataFrame(rows(enumerate(texts)), DOCS).repartition(3)
    prints = {k: plain_fingerprint(t, 4) for k, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    whole = simhash.near_links
    # Tiny shards and cells, so that trees split and large shards are dealt out.
    monkeypatch.setattr(simhash, "near_links", lambda p, bits: whole(p, bits, leaf_rows=10, cell_rows=8))
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_groups(docs, 4, 4).collect()}
    assert found == smallest_reachable(prints, linked)
    left = simhash.drop_near_copies(docs, 4, 4)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == set(found.values())


def test_one_row_of_each_near_group_stays_when_ids_repeat(spark):
    tea, rain = "tea with milk and a biscuit", "rain falls on the old harbour wall"
    data = [(1, tea), (2, tea), (2, rain), (3, "one more text of its own"), (3, "one more text of its own"), (None, "no id here")]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    kept = simhash.drop_near_copies(docs, words=4, max_bits=4).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({data[0], *data[2:]}, key=str)


def test_near_groups_of_an_empty_table(spark):
    assert simhash.near_groups(spark.createDataFrame([], DOCS), 4, 4).count() == 0


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    vectors = []
    for group in range(60):
        centre = rng.normal(size=16)
        for k in range(group % 7 + 1):
            noise = rng.normal(size=16) * 0.35 * (k > 1)
            vectors.append(((centre + noise) * (1 + k)).astype(np.float32).tolist())
    inf = float("inf")
    vectors += [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [inf] * 16, [None] + [1.0] * 15, vectors[3], [1.0, 2.0]]
    data = [(k, v, None if k % 17 == 0 else k % 2, "x") for k, v in enumerate(vectors)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, node string")

    def cosine(a, b):
        if a is None or b is None or len(a) != len(b) or not a or None in a or None in b:
            return -1
        a, b = np.array(a, float), np.array(b, float)
        with np.errstate(all="ignore"):
            value = a @ b / np.linalg.norm(a) / np.linalg.norm(b)
        return value if np.isfinite(value) else -1

    linked = [(i, j) for i, a, x, _ in data for j, b, y, _ in data
              if i < j and x is not None and x == y and cosine(a, b) >= 0.93]
    assert len(linked) > 40
    roots = smallest_reachable([r[0] for r in data], linked)
    found = embeddings.linked_vectors(table, 0.93, leaf_rows=8, cell_rows=16).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        k: (sum(k in pair for pair in linked), roots[k], roots[k] == k) for k in roots}
    assert embeddings.linked_vectors(table.limit(0), 0.93).count() == 0
