"""Row-level table operations: defaults, updates, routing, folds, lookups, versions.

These replace what a row-at-a-time database does with procedures and
constraints: each takes whole DataFrames and returns new ones, so a batch of a
billion requests is one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizframe.operators.keys import dense_keys
from bizframe.operators.quality import fail_if


def column_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add every *omitted* column with its default; a present column, NULLs
    included, is left as it is (an explicit NULL stays NULL)."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """New snapshot of ``df`` where rows matching ``cond`` take the assigned values.

    A NULL condition leaves the row unchanged, as in SQL ``UPDATE ... WHERE``.
    """
    return df.withColumns({name: F.when(cond, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def route_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], reason_col: str = "reason"
               ) -> DataFrame:
    """Tag each row with the message of the first rule it breaks (NULL if none).

    Rules are (message, condition-that-rejects).  A condition that is NULL
    does not reject, as an ``IF`` on NULL does not branch.  Split the result
    with ``where(reason IS NULL)`` and ``where(reason IS NOT NULL)``.
    """
    reason = None
    for message, cond in rules:
        reason = F.when(cond, F.lit(message)) if reason is None else reason.when(cond, F.lit(message))
    return df.withColumn(reason_col, reason if reason is not None else F.lit(None).cast("string"))


def ordered_fold(df: DataFrame, key: str, order: str, value: str, start: DataFrame, start_col: str,
                 step: Callable[[Column, Column], Column], out_type: str = "int") -> DataFrame:
    """Apply each key's values in ``order``, each step seeing the previous result.

    ``start`` holds (key, start_col), the value before the first step.
    Returns (key, step number 1.., result after that step).  Use it where the
    steps do not commute (rounding or a floor at each step), so they cannot be
    combined up front.  The values of one key are folded in one task; the
    group is bounded by that key's number of changes in the batch.
    """
    return ordered_steps(df, key, order, value, start, start_col, step, out_type).select(key, "step", "result")


def ordered_steps(df: DataFrame, key: str, order: str, value: str, start: DataFrame, start_col: str,
                  step: Callable[[Column, Column], Column], out_type: str = "int") -> DataFrame:
    """``ordered_fold`` with each step's ``order`` and ``value``, and the result ``before`` it."""
    per_key = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("__steps"))
    joined = start.select(key, F.col(start_col).cast(out_type).alias("__start")).join(per_key, key)
    trail = F.aggregate(
        F.col("__steps"), F.array("__start"),
        lambda done, s: F.concat(done, F.array(step(F.element_at(done, -1), s[value]))))
    each = F.transform("__steps", lambda s, i: F.struct(
        (i + 1).cast("int").alias("step"), F.col("__trail")[i + 1].alias("result"), s[order].alias(order),
        s[value].alias(value), F.col("__trail")[i].alias("before")))
    return joined.withColumn("__trail", trail).select(key, F.explode(each).alias("__s")).select(key, "__s.*")


def lookup_unique(fact: DataFrame, dim: DataFrame, on: Sequence[str], value: str, alias: str,
                  required: bool = False) -> DataFrame:
    """Add ``dim.value`` as ``alias`` to each fact row by key, like a scalar subquery.

    No match gives NULL (or fails when ``required``); a key matching several
    dimension rows fails the job.  The dimension is reduced to one row per key
    before the join, and the check sits inside the looked-up value.
    """
    per_key = dim.groupBy(*on).agg(F.count(F.lit(1)).alias("__n"), F.max(value).alias("__v"))
    checked = per_key.select(*on, fail_if(F.col("__n") > 1, f"lookup of {alias} matches several rows",
                                          F.col("__v")).alias(alias))
    out = fact.join(checked, list(on), "left")
    if required:
        out = out.withColumn(alias, fail_if(F.col(alias).isNull(), f"lookup of {alias} found nothing",
                                            F.col(alias)))
    return out


def extract_dimension(df: DataFrame, value: Column, name: str, id_type: str = "int") -> DataFrame:
    """Distinct non-NULL values of ``value`` as (id, name), ids 1..n in value order."""
    names = df.select(value.alias(name)).where(F.col(name).isNotNull()).distinct()
    return dense_keys(names, [name]).select(F.col("id").cast(id_type).alias("id"), name)


def valid_versions(versions: Column, as_of: Column) -> Column:
    """Versions (structs with date_begin, date_end) valid on ``as_of``: both ends
    inclusive, a NULL end open.  Overlapping versions are all kept."""
    return F.filter(versions, lambda v: (v["date_begin"] <= as_of)
                    & (v["date_end"].isNull() | (v["date_end"] >= as_of)))


def current_versions(versions: Column) -> Column:
    """Versions still open (date_end NULL)."""
    return F.filter(versions, lambda v: v["date_end"].isNull())
