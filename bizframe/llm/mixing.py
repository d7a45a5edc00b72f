"""Mixing overlapping sources to target amounts by min-cost flow.

A document may belong to several sources.  Documents with the same set of
sources form a pattern.  Words flow from patterns to the sources they belong
to, up to each source's target.  Passing over a pattern's words again costs more
every time, so text is repeated only where first passes can't fill a target.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bizframe.llm.steps import SPACE_CLASS, packed, settled, unpacked
from bizframe.operators.keys import dense_keys
from bizframe.sources.tables import read_table

BUCKETS = 4096
MAX_PATTERNS = 20_000
SMALL_ROWS = 100_000


def word_count(text: Column) -> Column:
    """Number of words that ASCII white space separates; null gives 0."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def route_words(supply: Mapping[tuple, int], targets: Mapping[object, int], max_passes: int) -> dict[tuple, int]:
    """Words to take from each pattern of sources, at most ``max_passes`` times its supply.

    The cost of a pass rises with its number, and routing words to one more
    source never takes them from a pattern that is already in use.  So the
    cheapest flow of all first passes, extended by second passes and so on, is
    the cheapest flow overall, and each extension is a plain maximum flow.
    """
    room = {s: int(t) for s, t in targets.items()}
    sent = {p: dict.fromkeys(p, 0) for p in supply}
    taken = dict.fromkeys(supply, 0)
    members: dict[object, list[tuple]] = {}
    for pattern in supply:
        for source in pattern:
            members.setdefault(source, []).append(pattern)
    for turn in range(1, max_passes + 1):
        for first in supply:
            while (left := turn * supply[first] - taken[first]) > 0:
                # Breadth-first from the pattern to a source with room, going back
                # over patterns that could serve another of their sources instead.
                came: dict[object, tuple] = {}
                queue, seen, goal = deque([first]), {first}, None
                while queue and goal is None:
                    pattern = queue.popleft()
                    for source in pattern:
                        if source in came or source not in room:
                            continue
                        came[source] = pattern
                        if room[source] > 0:
                            goal = (source,)
                            break
                        for other in members[source]:
                            if other not in seen and sent[other][source] > 0:
                                seen.add(other)
                                came[("from", other)] = (source,)
                                queue.append(other)
                if goal is None:
                    break
                path, source = [], goal[0]
                amount = min(left, room[source])
                while True:
                    pattern = came[source]
                    path.append((pattern, source))
                    if pattern == first:
                        break
                    source = came[("from", pattern)][0]
                    amount = min(amount, sent[pattern][source])
                for k, (pattern, source) in enumerate(path):
                    sent[pattern][source] += amount
                    if k + 1 < len(path):
                        sent[pattern][path[k + 1][1]] -= amount
                room[goal[0]] -= amount
                taken[first] += amount
    return taken


def if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``SMALL_ROWS`` rows, else as it is."""
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df


def _routed(overlapping: DataFrame, lone: DataFrame, targets: DataFrame, max_passes: int) -> tuple[DataFrame, DataFrame]:
    """Words to take from the patterns that share sources, and the patterns left over, which share none.

    The flow runs on the driver, over the patterns with several sources and those of
    these sources alone.
    """
    spark = overlapping.sparkSession
    schema = "key long, words long, taken long"
    rows = overlapping.limit(MAX_PATTERNS + 1).collect()
    if not rows:
        return spark.createDataFrame([], schema), lone
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of several sources")
    shared = settled(overlapping.select(F.explode("pattern").alias("shared")).distinct())
    mine = F.col("source").eqNullSafe(F.col("shared"))
    rows += lone.join(shared, mine, "left_semi").select(overlapping.columns).collect()
    room = {r["source"]: r["target"] for r in targets.join(shared, mine, "left_semi").collect()}
    supply = {tuple(r["pattern"]): int(r["words"] or 0) for r in rows}
    taken = route_words(supply, room, max_passes)
    plan = [(r["key"], supply[p], taken[p]) for r in rows for p in [tuple(r["pattern"])]]
    return spark.createDataFrame(plan, schema), lone.join(shared, mine, "left_anti")


def mix(docs: DataFrame, targets: Mapping[object, int] | DataFrame, sources: str, size: str, id_col: str = "doc_id",
        max_passes: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``passes``: how often the mix takes the document, 0 to ``max_passes``.

    ``sources`` is an array column, ``size`` a non-negative count of words and
    ``targets`` the words wanted from each source (a null source is ``None``), as a mapping or,
    for many sources, as a table of ``source`` and ``target``.
    Sources without a target, documents without a source and documents without
    words are taken 0 times.  What a pattern gives beyond whole passes comes
    from the documents with the smallest seeded hash of their id, so reruns
    agree; rows that repeat an id are taken alike.

    A source that shares no document with another gives what its target asks for, which a
    join works out for any number of sources.  Only patterns that share sources go
    to the driver: more than ``MAX_PATTERNS`` of several sources raise an error.  The words of
    a pattern are summed in ``BUCKETS`` ranges of the hash, and the range at which the wanted
    amount is met is the cut, so no source is ever sorted or gathered in one task.
    """
    columns = docs.columns
    if not isinstance(targets, DataFrame):
        targets = docs.sparkSession.createDataFrame([(s, int(t)) for s, t in targets.items()], "source string, target long")
    docs = packed(docs)
    sources, size, id_col = (F.col(f"doc.`{c}`") for c in (sources, size, id_col))
    pattern = F.array_sort(F.array_distinct(F.coalesce(sources, F.array().cast("array<string>"))))
    key = F.xxhash64(pattern, F.size(F.filter(pattern, lambda s: s.isNull())))
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(BUCKETS))
    sums = settled(docs.groupBy(pattern.alias("pattern"), key.alias("key"), bucket.alias("bucket"))
                   .agg(F.sum(size).alias("words")))
    totals = settled(sums.groupBy("pattern", "key").agg(F.sum("words").alias("words")))
    lone = totals.where(F.size("pattern") == 1).withColumn("source", F.col("pattern")[0])
    routed, lone = _routed(totals.where(F.size("pattern") > 1), lone, targets, max_passes)
    wants = targets.select(F.col("source").alias("wanting"), F.greatest(F.col("target").cast("long"), F.lit(0)).alias("target"))
    given = (lone.join(wants, F.col("source").eqNullSafe(F.col("wanting")))
             .select("key", "words", F.least("target", F.col("words") * max_passes).alias("taken")))
    wanted = routed.unionByName(given).where("words > 0").select(
        "key", F.expr("taken div words").alias("whole"), F.expr("taken % words").alias("rest"))

    upto = Window.partitionBy("key").orderBy("bucket")
    miss = F.abs(F.col("upto") - F.col("rest"))
    cuts = settled(sums.withColumn("upto", F.sum("words").over(upto)).join(wanted, "key")
                   .groupBy("key", "whole", "rest").agg(F.min(F.struct(miss.alias("miss"), "bucket")).alias("best"))
                   .select("key", "whole", F.when(F.col("rest") <= F.col("best.miss"), -1)
                           .otherwise(F.col("best.bucket")).alias("last")))
    extra = (bucket <= F.col("last")).cast("int")
    return unpacked(
        docs.withColumn("key", key).join(if_small(cuts), "key", "left")
        .withColumn("passes", F.when(size > 0, F.coalesce(F.col("whole") + extra, F.lit(0)))
                    .otherwise(0).cast("int")),
        columns, "passes")


def targets_by_weight(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``weighted_targets`` for any number of sources: ``source``, ``words`` and ``target``.

    The words per unit of weight rise from round to round, as more sources reach their
    limit.  A round is one sum over all sources, and the rounds end when no more do.
    """
    factors = F.array(*[F.lit(float(w)) for w in weights])
    ordered = dense_keys(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "place")
    rows = settled(ordered.select("source", "words", F.get(factors, (F.col("place") - 1) % len(weights)).alias("weight")))
    limit, unit, before = F.col("words") * F.lit(float(most)), 0.0, None
    while unit != before:
        full = F.col("weight") * F.lit(unit) > limit
        total, taken, open_ = rows.agg(F.sum("words"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        unit, before = ((share * total - (taken or 0.0)) / open_ if open_ else unit), unit
    return rows.select("source", "words", F.least(F.col("weight") * F.lit(unit), limit).alias("target"))


def weighted_targets(sizes: Mapping[object, int], weights: Sequence[float], share: float,
                     most: float) -> dict[object, float]:
    """Words wanted per source: ``share`` times all words, split by weight.

    The weights repeat over the sources in code-point order, null last.  No target
    exceeds ``most`` times its source; the excess goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets, left, open_ = {}, share * sum(sizes.values()), list(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > most * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_ = [s for s in open_ if s not in targets]
    return targets


def source_sizes(docs: DataFrame, source: str, size: str) -> dict[object, int]:
    """Words per source, null included: one small row each."""
    return {r[0]: int(r[1] or 0) for r in docs.groupBy(source).agg(F.sum(size)).collect()}


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighing 3, 1, 2 in turn."""
    docs = settled(read_table(spark, data_dir, "documents")
                   .select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("words"))
    targets = settled(targets_by_weight(sizes, weights=(3, 1, 2), share=1.5, most=2.0))
    mixed = mix(docs.withColumn("sources", F.array("source")), targets.select("source", F.round("target").alias("target")),
                "sources", "size")
    facts = if_small(targets.select(F.col("source").alias("from"), F.col("words").alias("source_size"), "target"))
    return (mixed.join(facts, F.col("source").eqNullSafe(F.col("from")), "left")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("passes")).alias("taken"), "source", "passes"))
