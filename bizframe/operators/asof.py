"""As-of joins: for each row, the latest earlier row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, since: str, order: str,
                  found: Sequence[str], period: str = "month") -> DataFrame:
    """``left`` with the columns ``found`` of the right row that holds at time ``at``.

    That is the row with equal ``keys`` and the latest ``since`` on or before ``at``; if
    several share that time, the one with the greatest ``order``.  Without such a row,
    or with a NULL key or time, the columns are NULL.

    Rows meet within one ``period`` of one key, and what earlier periods hand on comes
    from a table with one row per key and period.  So no task sorts all rows
    of a busy key, and no left row is multiplied by the versions it could match.
    """
    versions = (right.where(F.col(since).isNotNull()).dropna(subset=list(keys))
                .groupBy(*keys, F.col(since).alias("__at"))
                .agg(F.max_by(F.struct(*found), F.struct(F.lit(1), order)).alias("__found")))
    rows = left.select(*keys, F.col(at).alias("__at"), F.struct(*left.columns).alias("__left"))
    both = (rows.unionByName(versions, allowMissingColumns=True)
            .withColumn("__period", F.trunc("__at", period)))
    part = [*keys, "__period"]
    so_far = (Window.partitionBy(*part).orderBy("__at", F.col("__left").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy(*keys).orderBy("__period").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by("__found", F.when(F.col("__found").isNotNull(), F.col("__at")))
    carried = (both.groupBy(*part).agg(last.alias("__last"))
               .select(*part, F.last("__last", ignorenulls=True).over(before).alias("__carried"))
               .where("__carried IS NOT NULL"))
    return (both.withColumn("__now", F.last("__found", ignorenulls=True).over(so_far)).where("__left IS NOT NULL")
            .join(carried, part, "left").withColumn("__found", F.coalesce("__now", "__carried"))
            .select("__left.*", *[F.col("__found")[c].alias(c) for c in found]))
