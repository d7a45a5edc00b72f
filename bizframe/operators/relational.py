"""Relational building blocks that Spark lacks as a single call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (a scalar subquery).

    ``one_row`` must be a global aggregate (``df.agg(...)`` always yields
    exactly one row) or a ``limit(1)``; its size is therefore fixed and it is
    broadcast, so the fact side is never shuffled for it.
    """
    return df.crossJoin(F.broadcast(one_row))


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their key; ties all kept.

    The maximum is a grouped aggregate (map-side partial aggregation absorbs a
    hot key) and the rows are found again by an equi-join on key *and* time,
    so a key holding a large share of the rows is spread over its timestamps
    instead of landing in one window task.  Rows with NULL time never match.
    """
    latest = df.groupBy(*keys).agg(F.max(ts).alias(ts))
    return df.join(latest, [*keys, ts], "inner")


def not_in_count(left: DataFrame, col: str, values: DataFrame, value_col: str) -> DataFrame:
    """``count(*) WHERE left.col NOT IN (SELECT value_col FROM values)`` with SQL semantics.

    A NULL among the values makes every comparison unknown (count 0 unless the
    value set is empty); an empty value set keeps every row, NULLs included.
    The values are reduced to their distinct set once (which also tells
    whether it is empty or holds a NULL); the left rows are read once through
    an outer join against that set, never by broadcasting the raw values.
    """
    distinct = values.select(F.col(value_col).alias("__v")).distinct()
    summary = distinct.agg(F.count(F.lit(1)).alias("__n_values"),
                           F.max(F.col("__v").isNull().cast("int")).alias("__has_null"))
    probed = left.select(F.col(col).alias("__k")).join(
        distinct.where(F.col("__v").isNotNull()), F.col("__k") == F.col("__v"), "left")
    counts = probed.agg(
        F.count(F.lit(1)).alias("__all"),
        F.count(F.when(F.col("__k").isNotNull() & F.col("__v").isNull(), 1)).alias("__misses"))
    return (with_scalars(summary, counts)
            .select(F.when(F.col("__n_values") == 0, F.col("__all"))
                    .when(F.col("__has_null") == 1, F.lit(0).cast("long"))
                    .otherwise(F.col("__misses")).alias("count")))


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per group: the first in ``order`` (give a total order)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def ranked_top(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
               ties: bool = True) -> DataFrame:
    """Best ``k`` rows per group; ``ties`` keeps every row ranked within ``k``.

    Catalyst turns the rank filter into a WindowGroupLimit, so each task keeps
    only its local top ``k`` before the final window.
    """
    fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("__rank", fn.over(w)).where(F.col("__rank") <= k).drop("__rank")
