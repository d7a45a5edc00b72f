"""Key assignment: dense ordered ids, repeatable UUIDs and insert-if-new."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__key_part"
_MONO = "__key_mono"


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def dense_keys(df: DataFrame, order: Sequence[str | Column], name: str = "id",
               start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows ``start+1 .. start+n`` in ``order``.

    A global ``row_number`` would run in one task.  Instead the rows are
    range-partitioned on the order, sorted inside each partition and tagged
    with their partition and position; the tagged rows are checkpointed to
    the shared checkpoint folder so that the count per partition and the
    numbering read the very same rows (two separate range shuffles could
    sample different bounds).  A running sum over the per-partition counts
    (one row per partition) gives each partition its offset.  Only those
    counts are broadcast, so the broadcast is bounded by the partition
    count, not the data.  Give a total order (add a unique column as the
    last key) when the ids must be the same on every run.
    """
    order_cols = _cols(order)
    # Without a fixed count adaptive execution sizes the range partitions from
    # the data; it only merges neighbouring ranges, so partition order stays
    # the sort order.
    ranged = (df.repartitionByRange(int(partitions), *order_cols) if partitions
              else df.repartitionByRange(*order_cols))
    tagged = (ranged.sortWithinPartitions(*order_cols)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MONO, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__key_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__key_n").over(
            Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__key_off"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
            .withColumn(name, F.lit(start).cast("long") + F.col("__key_off") + local + 1)
            .drop(_PART, _MONO, "__key_off"))


def stable_uuid(*cols: str | Column, namespace: str = "") -> Column:
    """A UUID-shaped string derived from the given values, equal on every run.

    The MD5 digest of the namespace and the values (NULL spelled distinctly) is
    laid out as 8-4-4-4-12 hex digits, so unique inputs give unique ids.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000"))
             for c in cols]
    digest = F.md5(F.concat_ws("\u0001", F.lit(namespace), *parts))
    return F.concat_ws("-", *[F.substring(digest, pos, length)
                              for pos, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def new_keys_only(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target`` (NULL matches NULL).

    Matching NULL to NULL makes a repeated load a no-op.
    """
    cond = [incoming[k].eqNullSafe(target[k]) for k in keys]
    return incoming.join(target.select(*keys), cond, "left_anti")
