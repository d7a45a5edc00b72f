import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizframe.llm import packing


@pytest.fixture(scope="module")
def path():
    return packing.default_tokenizer()


def plain_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [None, "", " ", "tea  with\n\n milk ", "<|endoftext|> don't", "É ß\x1c x\x85 y 123 \U0001f600!",
                                  "a" * 70_000, "one two " + " " * 150_000 + "three"])
def test_ids_equal_those_of_the_tokenizer_file(path, text, monkeypatch):
    assert packing.encode(text, path).tolist() == plain_ids(path, text)
    monkeypatch.setattr(packing, "PART", 3)
    assert packing.encode(text, path).tolist() == plain_ids(path, text)


def fewest(lengths, capacity):
    """The fewest sequences, by trying every way to place the pieces."""
    def fits(rest, rooms):
        if not rest:
            return True
        return any(fits(rest[1:], [*rooms[:k], room - rest[0], *rooms[k + 1:]])
                   for k, room in enumerate(rooms) if room >= rest[0] and room not in rooms[:k])

    return next(n for n in range(len(lengths) + 1) if fits(sorted(lengths, reverse=True), [capacity] * n))


def test_configurations_cover_all_pieces_in_about_the_fewest_sequences():
    rng = random.Random(2)
    extra = 0
    for _ in range(60):
        capacity = rng.choice([7, 10, 24])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 9))]
        plan = packing.configurations({k: lengths.count(k) for k in lengths}, capacity)
        assert sorted(x for times, chosen in plan for x in chosen * times) == sorted(lengths)
        assert all(sum(chosen) <= capacity for _, chosen in plan)
        more = sum(times for times, _ in plan) - fewest(lengths, capacity)
        assert more <= 1
        extra += more
    assert extra <= 6


def test_many_pieces_leave_almost_no_gaps():
    rng = random.Random(4)
    lengths = [min(1024, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(30_000)]
    plan = packing.configurations({k: lengths.count(k) for k in set(lengths)}, 1024)
    assert sum(times for times, _ in plan) <= 1.001 * sum(lengths) / 1024 + 1
    assert sum(times for times, chosen in packing.configurations({400: 3_000_000_000, 600: 3_000_000_000}, 1024)) == 3_000_000_000


def test_packed_documents_can_be_read_back(spark, path):
    texts = [None, "", "short", "short", "word " * 40, "é" * 33, "x y z " * 7, "end"] * 6
    docs = spark.createDataFrame([(k // 2, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.token_pieces(docs, 16, path)
    placed = packing.pack(pieces.repartition(3), 16).checkpoint()
    rows = [r.asDict() for r in placed.collect()]
    sequences = {r["sequence_id"]: np.frombuffer(r["tokens"], "<u4").tolist() for r in packing.sequences(placed).collect()}
    assert all(len(s) <= 16 for s in sequences.values())
    assert sum(map(len, sequences.values())) == sum(r["length"] for r in rows)
    for r in rows:
        assert sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == np.frombuffer(r["tokens"], "<u4").tolist()
        assert r["length"] == 16 or r["piece"] == 0
    # Rows that share an id are documents of their own, so their pieces are compared as a multiset.
    found = sorted((r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["tokens"], "<u4"))) for r in rows)
    want = []
    for k, text in enumerate(texts):
        ids = [*plain_ids(path, text), packing.END_ID]
        at, piece, end = 0, 0, (len(ids) - 1) % 16 + 1
        while at < len(ids):
            want.append((k // 2, piece, at, tuple(ids[at:end])))
            at, piece, end = end, piece + 1, end + 16
    assert found == sorted(want)
    assert len(sequences) <= 1 + -(-sum(r["length"] for r in rows) // 16) * 1.1


def test_pack_keeps_other_columns_and_refuses_odd_lengths(spark):
    rows = spark.createDataFrame([(5, "a", 1), (5, "b", 2), (3, "c", 3)], "length long, task string, rank long")
    found = packing.pack(rows.withColumn("offset", F.lit("old")), 8)
    assert found.columns == ["length", "task", "rank", "sequence_id", "offset"]
    assert sorted(r["task"] for r in found.collect()) == ["a", "b", "c"]
    assert found.select("sequence_id").distinct().count() == 2
    assert packing.pack(rows.limit(0), 8).count() == 0
    for length in ("0", "9", "NULL"):
        with pytest.raises(ValueError):
            packing.pack(rows.withColumn("length", F.expr(f"CAST({length} AS long)")), 8)
