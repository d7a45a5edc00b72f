"""Near-duplicate vectors through a forest of random-projection trees.

Every tree splits the vectors of one label again and again along random
directions.  A vector close to a split goes to both sides, and several trees
look for partners independently, so a linked pair all but surely shares a leaf.
Pairs are verified by their exact cosine within leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.llm.shards import CELL, in_cells, smallest_linked
from bizframe.llm.steps import settled
from bizframe.operators.components import components
from bizframe.sources.tables import read_table

SHARD = ["label", "dims", "tree", "leaf"]


def _unit(vectors: pd.Series) -> np.ndarray:
    out = np.stack(vectors.to_numpy()).astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps the squares of very large and small values in range
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _paths(unit: np.ndarray, trees: int, depth: int, spill: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Per vector and tree: the side taken at each level, and the levels at which it takes both, as bits."""
    dims = unit.shape[1]
    ways = np.random.RandomState([seed, dims]).normal(size=(dims, trees, max(1, depth)))
    ways /= np.linalg.norm(ways, axis=0)
    along = np.einsum("nd,dtl->ntl", unit, ways)[:, :, :depth]
    bits = 1 << np.arange(depth, dtype=np.int64)
    return ((along > 0) * bits).sum(axis=2), ((np.abs(along) < spill / math.sqrt(dims)) * bits).sum(axis=2)


def linked_vectors(vectors: DataFrame, cosine: float, trees: int = 6, leaf_rows: int = 2000,
                   cell_rows: int = 4096, seed: int = 0, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links`` (other vectors linked directly), ``component_id`` and ``kept``.

    Vectors of equal, non-null labels and equal length are linked when their
    cosine in double precision is at least ``cosine``.  Null and zero vectors and
    those with null or non-finite components link with nothing.  Equal
    vectors form one class that is compared once.  Within a leaf, links are
    counted and joined to groups but never listed; a pair that shares several
    leaves counts in the first only.  Rows that repeat an id count as one item.
    """
    x = F.col(vector_col)
    sound = (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), x.alias("vector"),
                          F.coalesce(sound & F.exists(x, lambda v: v != 0) & F.col(label_col).isNotNull(),
                                     F.lit(False)).alias("sound"))
    classes = settled(rows.where("sound").groupBy("label", "vector")
                      .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("weight")))
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, largest) / leaf_rows)))
    # Half of the greatest distance between linked vectors, as seen along a random direction.
    spill = 0.5 * math.sqrt(max(0.0, 2 - 2 * cosine))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(same), 500):
                    part = same.iloc[at:at + 500]
                    sides, both = _paths(_unit(part["vector"]), trees, depth, spill, seed)
                    for tree in range(trees):
                        row, leaf = np.arange(len(part)), sides[:, tree]
                        for level in range(depth):
                            twin = (both[row, tree] >> level & 1) == 1
                            row, leaf = np.concatenate([row, row[twin]]), np.concatenate([leaf, leaf[twin] ^ 1 << level])
                        out = part.iloc[row].assign(dims=dims, tree=tree, leaf=leaf)
                        yield out[["label", "dims", "tree", "leaf", "node", "weight", "vector"]]

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        tree, leaf, unit = int(cell["tree"].iloc[0]), int(cell["leaf"].iloc[0]), _unit(cell["vector"])
        sides, both = _paths(unit, trees, depth, spill, seed)
        asks, answers = (np.flatnonzero(cell[c].to_numpy()) for c in ("asks", "answers"))
        node, weight = cell["node"].to_numpy(), cell["weight"].to_numpy()
        count = np.zeros(len(asks), np.int64)
        for at in range(0, len(asks), 256):
            i = asks[at:at + 256]
            a, b = np.nonzero(unit[i] @ unit[answers].T >= cosine)
            p, q = i[a], answers[b]
            first = (node[p] != node[q]) & (leaf & both[p, tree] & both[q, tree] == 0)
            for t in range(tree):
                first &= (sides[p, t] ^ sides[q, t]) & ~(both[p, t] | both[q, t]) != 0
            count[at:at + 256] = np.bincount(a, weight[q] * first, len(i))
        low, root = smallest_linked(node[asks], node[answers], lambda i, j: unit[asks[i]] @ unit[answers[j]].T >= cosine)
        some = count > 0
        return pd.DataFrame({"a": np.concatenate([node[asks][some], low]), "b": np.concatenate([node[asks][some], root]),
                             "n": np.concatenate([count[some], np.zeros(len(low), np.int64)])})

    kind = classes.schema["vector"].dataType.simpleString()
    label = classes.schema["label"].dataType.simpleString()
    routed = classes.mapInPandas(route, f"label {label}, dims int, tree int, leaf long, node long, weight long, vector {kind}")
    found = settled(in_cells(routed, SHARD, "node", cell_rows).groupBy(*SHARD, *CELL)
                    .applyInPandas(compare, "a long, b long, n long"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = components(found.select("a", "b"))
    named = settled(classes.join(counts, "node", "left").join(roots, "node", "left")
                    .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                            F.coalesce("root", "node").alias("component_id"), F.lit(True).alias("sound")))
    return (rows.join(named, ["label", "vector", "sound"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def linked_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored vector with its links at a cosine of 0.93 or more within its label."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)
