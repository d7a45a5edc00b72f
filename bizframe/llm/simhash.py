"""Near-duplicate texts: SimHash fingerprints linked through vantage-point trees.

A fingerprint has 64 bits.  Texts are linked when their fingerprints differ in
at most ``max_bits`` bits.  Over all bits nearly every fingerprint lies that near to a
border, and would visit both sides of it at every level of a tree.  So the bits are cut
into two blocks more than ``max_bits``, and each pair of blocks is a view with a tree of its
own.  Linked fingerprints agree in full in at least one view, where the search radius
shrinks to zero: no border parts them, and a tree of any depth holds each only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm.shards import CELL, in_cells, smallest_linked
from bizframe.llm.steps import hand_back_memory, packed, settled, unpacked
from bizframe.operators.components import components
from bizframe.sources.tables import read_table

HASH_SEED = 42
SHARD = ["view", "leaf"]


def fingerprint(text: bytes | None, words: int) -> int:
    """The SimHash of one UTF-8 text over shingles of ``words`` words, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  Shorter texts form
    one shingle; a text without words, or null, has fingerprint zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(parts) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Columns ``id_col`` and ``print`` for every row."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
        hand_back_memory()
        return found

    return docs.select(id_col, prints(F.col(text_col).cast("binary")).alias("print"))


def _mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number: where a node's vantage point lies."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _views(max_bits: int) -> list[np.uint64]:
    """The bits of each view: every pair of ``max_bits`` + 2 blocks.  Differing bits spoil at most ``max_bits`` blocks."""
    count = max_bits + 2
    edges = [round(64 * k / count) for k in range(count + 1)]
    blocks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [np.uint64(a | b) for a, b in combinations(blocks, 2)]


def shards_of(prints: np.ndarray, max_bits: int, depth: int, radius: int = 0) -> pd.DataFrame:
    """Every leaf that each fingerprint lives in or must be compared with.

    Each node has a vantage point and sends fingerprints within half of the
    view's bits to one side, the rest to the other.  By the triangle inequality
    a partner within ``radius`` bits of the view can lie across the border only if the
    fingerprint's own distance is within the radius of it; then it visits the other side too.  Of two
    partners that a border parts, the inner one visits the outer one.
    """
    out = []
    for view, mask in enumerate(_views(max_bits)):
        half = int(mask).bit_count() // 2
        own, path, lives = prints, np.ones(len(prints), np.uint64), np.ones(len(prints), bool)
        for _ in range(depth):
            point = _mixed(path + np.uint64((view + 1) << 56))
            away = np.bitwise_count((own ^ point) & mask).astype(np.int64)
            inside = np.where(lives, away <= half, away - radius <= half)
            outside = away + radius > half
            own, stays = np.concatenate([own[inside], own[outside]]), lives & (away > half)
            path = np.concatenate([path[inside] * 2, path[outside] * 2 + 1]).astype(np.uint64)
            lives = np.concatenate([lives[inside], stays[outside]])
        out.append(pd.DataFrame({"view": np.int32(view), "leaf": path.view(np.int64),
                                 "print": own.view(np.int64), "lives": lives}))
    return pd.concat(out)


def near_links(prints: DataFrame, max_bits: int, leaf_rows: int = 1000, cell_rows: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds distinct values in ``print``.  The depth of the trees follows
    from their number.  A group of similar values that no tree can split is
    compared in cells of ``cell_rows`` rows.  Within a cell each value is linked
    with the smallest one that it reaches, not with every partner.
    """
    depth = max(0, math.ceil(math.log2(max(1, prints.count()) / leaf_rows)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                yield shards_of(batch["print"].to_numpy()[at:at + 2000].view(np.uint64), max_bits, depth)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        mine = cell.loc[cell["asks"], "print"].to_numpy()
        other = cell.loc[cell["answers"], "print"].to_numpy()
        a, b = smallest_linked(mine, other, lambda i, j: np.bitwise_count(
            mine[i].view(np.uint64)[:, None] ^ other[j].view(np.uint64)[None, :]) <= max_bits)
        if len(cell) > leaf_rows:
            hand_back_memory()
        return pd.DataFrame({"a": a, "b": b})

    routed = prints.select("print").mapInPandas(route, "view int, leaf long, print long, lives boolean")
    return (in_cells(routed, SHARD, "print", cell_rows, "lives")
            .groupBy(*SHARD, *CELL).applyInPandas(compare, "a long, b long"))


def near_groups(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per document: id, ``print`` and ``component_id``, the smallest id reachable by links.

    Rows with equal fingerprints are one class; links are sought between classes
    only, so thousands of copies cost as much as one.  Texts without words share
    fingerprint zero and are linked like any other.  Rows that repeat an id are
    treated as rows of their own.
    """
    prints = settled(fingerprints(docs, id_col, text_col, words))
    classes = settled(prints.groupBy("print").agg(F.min(id_col).alias("first_id")))
    roots = components(near_links(classes, max_bits)).withColumnRenamed("node", "print")
    labelled = settled(classes.join(roots, "print", "left")
                       .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = settled(labelled.join(smallest, "root").select("print", "component_id"))
    return prints.join(named, "print").select(id_col, "print", "component_id")


def drop_near_copies(docs: DataFrame, words: int, max_bits: int, id_col: str = "doc_id",
                     text_col: str = "text", slots: int = 1 << 20) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest id.

    Rows are told apart by id and text, since different texts may share an id.  Of rows that
    are equal in both, one stays.

    Groups are formed from ids and hashes.  The rows to drop or to merge reach the
    tasks as a set of at most ``slots`` small numbers; documents outside that set pass
    without a shuffle, and only those inside it are looked up one by one.
    """
    key, text = F.col(f"doc.`{id_col}`"), F.col(f"doc.`{text_col}`")
    row = F.struct(key.isNull().alias("no_id"), key.alias("id"), F.xxhash64(text).alias("text"))
    slot = F.pmod(F.xxhash64("row"), F.lit(slots)).cast("int")
    rows = packed(docs).withColumn("row", row)
    groups = near_groups(rows.select("row", text.alias("text")), words, max_bits, "row", "text")
    touched = settled(groups.groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.min("component_id").alias("first"))
                      .where("n > 1 OR row <> first").select("row", (F.col("row") == F.col("first")).alias("stays")))
    marked = touched.select(slot.alias("slot")).distinct().withColumn("marked", F.lit(True))
    sorted_out = rows.withColumn("slot", slot).join(F.broadcast(marked), "slot", "left")
    clear = sorted_out.where("marked IS NULL").select("doc")
    looked_up = sorted_out.where("marked").select("row", "doc").join(touched, "row", "left").where("coalesce(stays, true)")
    return unpacked(clear.unionByName(looked_up.dropDuplicates(["row"]).select("doc")), docs.columns)


def near_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group at four bits or fewer."""
    groups = near_groups(read_table(spark, data_dir, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
