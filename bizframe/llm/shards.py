"""Comparing all rows of a shard with each other in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["cell_row", "cell_col"]


def in_cells(df: DataFrame, shard: Sequence[str], rows: str, limit: int,
             answers: str | None = None) -> DataFrame:
    """Deal each shard out to cells in which askers meet answerers.

    Every row asks; rows with ``answers`` set (all, by default) also answer.  A
    shard of at most ``limit`` rows is one cell.  A larger one is cut into
    chunks by a hash of ``rows``, and each chunk of askers meets each chunk of
    answerers in a cell of its own, so no task holds more than two chunks and
    no pair is lost.  Adds ``cell_row``, ``cell_col``, ``asks`` and ``answers``.
    """
    sizes = (df.groupBy(*shard).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > limit)
             .withColumn("__k", F.ceil(F.col("__n") / limit).cast("int")).drop("__n"))
    reply = F.col(answers) if answers else F.lit(True)
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), rows), F.col("__k")).cast("int")

    def cell(row, col, asks, replies):
        return F.struct(row.alias(CELL[0]), col.alias(CELL[1]), asks.alias("asks"), replies.alias("answers"))

    one = F.array(cell(F.lit(0), F.lit(0), F.lit(True), reply))
    each = F.sequence(F.lit(0), F.col("__k") - 1)
    many = F.concat(F.transform(each, lambda j: cell(chunk, j, F.lit(True), F.lit(False))),
                    F.when(reply, F.transform(each, lambda i: cell(i, chunk, F.lit(False), F.lit(True))))
                    .otherwise(F.filter(one, lambda _: F.lit(False))))
    dealt = df.join(sizes, list(shard), "left").withColumn(
        "__cell", F.explode(F.when(F.col("__k").isNull(), one).otherwise(many)))
    kept = [c for c in df.columns if c != answers]
    return dealt.select(*kept, "__cell.*")


def smallest_linked(asking: np.ndarray, answering: np.ndarray,
                    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                    block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """For one cell: pairs (node, smallest node reachable within the cell).

    ``near(i, j)`` gives the matrix of links between askers ``i`` and answerers
    ``j``, and is called on at most ``block`` pairs at once.  Labels spread
    along links until they settle, so a dense group costs a few passes and
    gives one pair per node instead of one per link.
    """
    def blocks(i: np.ndarray, j: np.ndarray):
        step = max(1, block // max(1, len(j)))
        for at in range(0, len(i), step):
            part = slice(at, at + step)
            yield part, near(i[part], j)

    rows, cols = np.arange(len(asking)), np.arange(len(answering))
    linked, reached = np.zeros(len(asking), bool), np.zeros(len(answering), bool)
    for part, hit in blocks(rows, cols):
        hit = hit & (asking[part][:, None] != answering[None, :])
        linked[part], reached = hit.any(axis=1), reached | hit.any(axis=0)
    rows, cols = rows[linked], cols[reached]
    if not len(rows):
        return asking[:0], asking[:0]
    nodes, place = np.unique(np.concatenate([asking[rows], answering[cols]]), return_inverse=True)
    of_row, of_col, label = place[:len(rows)], place[len(rows):], np.arange(len(nodes))
    while True:
        old = label.copy()
        for part, hit in blocks(rows, cols):
            mine = of_row[part]
            np.minimum.at(label, mine, np.where(hit, label[of_col][None, :], len(nodes)).min(axis=1))
            np.minimum.at(label, of_col, np.where(hit, label[mine][:, None], len(nodes)).min(axis=0))
        label = label[label]
        if (label == old).all():
            break
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]
