"""Data-quality checks that report offending rows instead of rejecting writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows",
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per key value held by more than one row, with the row count."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [c.alias(n) for n, c in (extra or {}).items()]
    return df.groupBy(*keys).agg(*aggs).where(F.col(count_name) > 1)


def orphan_keys(child: DataFrame, child_key: Column, parent: DataFrame, parent_key: Column,
                relation: str) -> DataFrame:
    """Non-NULL child key values without a parent row, with their child row count.

    The child is first reduced to one row per key value (partial aggregation
    absorbs hot keys), so the anti join shuffles distinct keys, not rows.
    """
    counted = (child.select(child_key.alias("__k")).where(F.col("__k").isNotNull())
               .groupBy("__k").agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(parent_key.alias("__k"))
    return (counted.join(parents, "__k", "left_anti")
            .select(F.lit(relation).alias("relation"), F.col("__k").cast("string").alias("key"),
                    "rows"))


def rule_violations(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str],
                    rule_col: str = "rule") -> DataFrame:
    """One row per input row and broken rule.

    Each rule is a condition that is true when the row breaks it; a rule that
    evaluates to NULL passes, as a SQL CHECK constraint does.
    """
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    return (df.select(*keep, flags.alias("__broken"))
            .select(*keep, F.explode("__broken").alias(rule_col)))


def fail_if(cond: Column, message: str, value: Column) -> Column:
    """``value``, or a job failure where ``cond`` is true.

    Put the guard inside a column that is always used, because Catalyst
    prunes an unused column together with its check.
    """
    return F.when(cond, F.raise_error(F.lit(message))).otherwise(value)
