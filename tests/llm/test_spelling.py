import random
from collections import Counter

import pytest

from bizframe.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts):
    forms = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 2 * n else None, len(close))
    out = []
    for word, n in counts.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        form, close = forms[word]
        out.append((word, form, root, n, close, counts.get(form)))
    return sorted(out)


def made_up_words(seed, letters, count):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(count)} | {"aaaa", "aaaaa"})


@pytest.mark.parametrize("letters", ["ab", "abcé", "abcdefgh"])
def test_composition_gives_each_near_pair_once(letters):
    words = made_up_words(1, letters, 150)
    found = [tuple(sorted(p)) for p in spelling.one_edit_apart(words, 99)]
    assert sorted(found) == sorted((a, b) for a in words for b in words if a < b and near(a, b))


def test_acceptor_is_minimal_and_accepts_its_words_only():
    words = made_up_words(2, "ab", 60)
    machine = spelling.Acceptor(words)
    assert sorted(machine.common(machine.start, machine.start)) == words
    assert len({tuple(sorted(machine.common(s, s))) for s in range(len(machine.states))}) == len(machine.states)


@pytest.mark.parametrize("most", [3, 40, 20_000])
def test_variants_match_all_pairs_however_parts_are_split(spark, most):
    rng = random.Random(most)
    counts = {}
    while len(counts) < 250:
        base = rng.choice(["harbour", "letters", "straße", "aaaaaaa", "colour"]) if rng.random() < .7 else rng.choice([*counts, "tea pot"])
        at = rng.randrange(len(base))
        word = base[:at] + rng.choice(["", "a", "é", base[at] * 2]) + base[at + 1:]
        if len(word) >= 5:
            counts[word] = rng.choice([3, 4, 5, 8, 20, 90, 400])
    rows = [(w, 7) for w, n in counts.items() for _ in range(n)] + [("seldom", 1), ("seldom", 1), (None, 1)] + [("tiny", 1)] * 9
    runs = spark.createDataFrame(rows, "word string, n long").repartition(4)
    found = sorted(tuple(r) for r in spelling.spelling_variants(runs, most=most).collect())
    assert found == plain_variants(counts)


def test_runs_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Tea, TEA_x Éİb"), (1, None), (2, ""), (3, "word " * 30_000), (4, "y" * 50_000)],
                                 "doc_id long, text string")
    found = Counter(tuple(r) for r in spelling.word_runs(docs).collect())
    assert found == {(1, "tea"): 2, (1, "x"): 1, (1, "É"): 1, (1, "b"): 1, (3, "word"): 30_000, (4, "y" * 50_000): 1}
    again = spelling.spelling_variants(spelling.word_runs(docs.unionByName(docs).unionByName(docs)))
    assert [tuple(r) for r in again.collect()] == [("y" * 50_000, None, "y" * 50_000, 3, 0, None)]
    assert spelling.spelling_variants(spelling.word_runs(docs.limit(0))).count() == 0
