"""Shared beginnings of conversations as a trie, built in shards from balanced parentheses.

Sorted by their turns, conversations list the trie's nodes in preorder.  A shard is a
run of such paths.  It writes its part of the trie as parentheses, one pair per node,
and keeps the least and greatest excess of opening ones per block.  The partner of an
opening parenthesis then delimits a subtree, so cumulative sums over nodes give its
members, leaves and savings.  Nodes on a shard's first or last path may go on in
other shards; these spines are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizframe.llm.mixing import word_count
from bizframe.llm.steps import settled

BLOCK = 64
SHARD_STEPS = 200_000
IDS_PER_ROW = 4096
STEP_CHARS = 32
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ("key string, parent_key string, chain string, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string")


def find_close(steps: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Positions of the partners of the opening parentheses at ``opens``; ``steps`` holds 1 and -1.

    The partner is the first later position whose excess is below that of the opening
    one.  Blocks whose least excess stays above are skipped whole.
    """
    excess = np.cumsum(steps)
    blocks = -(-len(steps) // BLOCK)
    table = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
    table[:len(steps)] = excess
    table = table.reshape(blocks, BLOCK)
    least = table.min(axis=1)
    # Least excess over runs of 1, 2, 4, ... blocks, to skip far in few steps.
    runs = [least]
    while 1 << len(runs) <= blocks:
        half = 1 << (len(runs) - 1)
        runs.append(np.minimum(runs[-1][:-half], runs[-1][half:]))
    out = np.empty(len(opens), np.int64)
    for at in range(0, len(opens), 1 << 14):
        start = opens[at:at + (1 << 14)]
        goal, block = excess[start] - 1, start // BLOCK
        hit = (table[block] <= goal[:, None]) & (np.arange(BLOCK) > (start % BLOCK)[:, None])
        far = ~hit.any(axis=1)
        block = block + far
        for size in range(len(runs) - 1, -1, -1):
            run = runs[size]
            skip = far & (block < len(run))
            skip[skip] = run[block[skip]] > goal[skip]
            block = block + (skip << size)
        hit[far] = table[block[far]] <= goal[far, None]
        out[at:at + (1 << 14)] = block * BLOCK + hit.argmax(axis=1)
    return out


def _least_within(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[start:end]`` for each range, from tables over runs of 1, 2, 4, ... values."""
    out, size, table = np.empty(len(start), values.dtype), np.frexp(end - start)[1] - 1, values
    for level in range(int(size.max()) + 1):
        mine = size == level
        out[mine] = np.minimum(table[start[mine]], table[end[mine] - (1 << level)])
        if len(table) > 1 << level:
            table = np.minimum(table[:-(1 << level)], table[1 << level:])
    return out


def _shard(paths: list[tuple]) -> pd.DataFrame:
    """The nodes of consecutive paths (steps, words, first id, members, digest of ids).

    Nodes on the first and last path have a ``key`` and a ``chain``; their sums leave out
    each other's share, which is only known once all shards are merged.
    """
    parens, opens, parent, depth, words, first, ends, digest = [1], [0], [-1], [0], [0], [], [], []
    stack, before = [0], []
    first.append(np.iinfo(np.int64).max)
    ends.append(0)
    digest.append(None)
    last_nodes: list[list[int]] = []
    for steps, sizes, conv, members, ids in paths:
        shared = next((k for k, (a, b) in enumerate(zip(steps, before, strict=False)) if a != b), min(len(steps), len(before)))
        parens += [-1] * (len(stack) - 1 - shared)
        del stack[shared + 1:]
        for k in range(shared, len(steps)):
            opens.append(len(parens))
            parens.append(1)
            parent.append(stack[-1])
            depth.append(k + 1)
            words.append(sizes[k])
            first.append(np.iinfo(np.int64).max)
            ends.append(0)
            digest.append(None)
            stack.append(len(opens) - 1)
        first[stack[-1]], ends[stack[-1]], digest[stack[-1]] = conv, members, ids
        before = steps
        if len(last_nodes) < 2:
            last_nodes.append(list(stack))
        else:
            last_nodes[1] = list(stack)
    parens += [-1] * len(stack)

    parens, opens, parent, words = (np.array(x, np.int64) for x in (parens, opens, parent, words))
    close = find_close(parens, opens)
    node = np.arange(len(opens))
    after = node + (close - opens + 1) // 2
    spine = np.zeros(len(opens), bool)
    spine[np.concatenate(last_nodes)] = True

    def within(per_node: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(per_node)])
        return sums[after] - sums[node]

    n_convs = within(np.array(ends, np.int64))
    conv = _least_within(np.array(first, np.int64), node, after)
    inner = ~spine
    out = pd.DataFrame({
        "key": None, "parent_key": None, "chain": None, "depth": depth, "conv_id": conv,
        "parent_conv_id": pd.array(np.where(parent < 0, 0, conv[parent]), "Int64"), "n_convs": n_convs,
        "n_children": np.bincount(parent[inner], minlength=len(opens)), "n_leaves": within(inner & (close == opens + 1)),
        "saved_tokens": within(inner * (n_convs - 1) * words), "words": words, "ends_sha256": digest})
    out.loc[spine[parent] | spine, "parent_conv_id"] = pd.NA

    keys, chains = {}, []
    for nodes, steps in zip(last_nodes, [paths[0][0], paths[-1][0]], strict=False):
        running = hashlib.md5()
        for place, k in enumerate(nodes):
            if place:
                running.update(steps[place - 1].encode())
            keys[k] = running.hexdigest()
        # Nodes that both paths share are on both chains, but bring their sums only once.
        chain = out.loc[nodes].assign(chain=keys[nodes[-1]], key=[keys[k] for k in nodes],
                                      parent_key=[None, *(keys[k] for k in nodes[:-1])])
        if chains:
            chain.loc[chain.index.isin(last_nodes[0]), SUMS] = 0
        chains.append(chain)
    rest = out[inner]
    rest = rest.assign(parent_key=[keys.get(p) for p in parent[inner]])
    return pd.concat([*chains, rest])


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Read sorted rows of (path, id range) and hand on the nodes of every shard."""
    paths, held, path, now = [], 0, None, None

    def close_path() -> None:
        paths.append((now[0], now[1], now[2], now[3], now[4].hexdigest()))

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.path != path:
                if path is not None:
                    close_path()
                    held += len(now[0]) + 1
                    if held >= SHARD_STEPS:
                        yield _shard(paths)
                        paths, held = [], 0
                path = row.path
                steps = [path[k:k + STEP_CHARS] for k in range(0, len(path), STEP_CHARS)]
                now = [steps, row.words, row.first_id, row.members, hashlib.sha256(row.ids.encode())]
            else:
                now[3] += row.members
                now[4].update(b"," + row.ids.encode())
    if path is not None:
        close_path()
        yield _shard(paths)


def _paths(turns: DataFrame, others: DataFrame | None, id_col: str) -> DataFrame:
    """Per path and range of ids: ``path`` (a digest per turn), ``words`` per turn and the conversations that end there."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("step"),
                    word_count(text).alias("words"))
    rows = turns.select(F.col(id_col).alias("conv"), turn.alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select(F.col(id_col).alias("conv")), allowMissingColumns=True)
    convs = (rows.where("conv IS NOT NULL").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select(F.col("conv").cast("long").alias("conv"), F.array_join("turns.step", "").alias("path"),
                     F.col("turns.words").alias("words")))
    return (convs.groupBy("path", F.floor(F.col("conv") / IDS_PER_ROW).alias("range"))
            .agg(F.first("words").alias("words"), F.min("conv").alias("first_id"), F.count(F.lit(1)).alias("members"),
                 F.sort_array(F.collect_list("conv")).alias("ids"))
            .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")))


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one (depth 0) on.

    ``turns`` has the id, ``turn`` (their order, null first; then role), ``role`` and ``text``;
    null roles and texts are empty, rows without an id are left out.  ``others`` may
    name conversations without turns.  Columns: ``conv_id``, the smallest id of the
    conversations that begin so (the members); ``depth``; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``; ``saved_tokens``, the words that need not be read again
    if the subtree's shared turns are read once; and ``ends_sha256``, a digest of
    the comma-joined ids of members without further turns.  No conversations, no rows.

    Turns are gathered per conversation as digests, never as texts.  The ids of equal
    conversations are joined in ranges first, so a very common one is a few long rows.
    """
    sorted_paths = settled(_paths(turns, others, id_col)).repartitionByRange("path").sortWithinPartitions("path", "range")
    nodes = settled(sorted_paths.mapInPandas(_shards, NODE))
    links = nodes.where("chain IS NOT NULL")
    spine = links.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in SUMS], F.max("words").alias("words"), F.max("ends_sha256").alias("ends_sha256"),
        F.min("chain").alias("owner"))
    below = spine.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    spine = settled(spine.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))))

    # Each node hands its own leaf and savings to the nodes above it, along one of its chains only.
    own = spine.select("key", "owner", (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    upward = Window.partitionBy("chain").orderBy(F.desc("depth"))
    mine = F.col("chain") == F.col("owner")
    shares = (links.select("chain", "depth", "key").join(own, "key")
              .select("key", *[F.sum(F.when(mine, F.col(c)).otherwise(0)).over(upward).alias(c) for c in ("leaf", "saved")])
              .groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    parents = spine.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    whole = (spine.join(shares, "key").withColumn("n_leaves", F.col("n_leaves") + F.col("leaf"))
             .withColumn("saved_tokens", F.col("saved_tokens") + F.col("saved")))
    rest = nodes.where("chain IS NULL")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS,
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return (whole.drop("parent_conv_id").unionByName(rest.where("parent_key IS NOT NULL"), allowMissingColumns=True)
            .join(parents, "parent_key", "left").withColumn("parent_conv_id", F.col("parent")).select(columns)
            .unionByName(rest.where("parent_key IS NULL").select(columns)))
