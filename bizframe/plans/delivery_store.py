"""The delivery area's stored tables: built as a whole, and kept up to date as orders arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.functions.dates import as_date, next_day, ts_ntz
from bizframe.plans.delivery import add_payments, append_orders, retype_users, taste_by_age, taste_by_age_pct
from bizframe.plans.user_logs import in_quarters
from bizframe.sources.snapshots import latest_version, publish_snapshot, read_published
from bizframe.sources.tables import read_table, table_path

BUILT = ["users", "orders", "order_statuses", "payments", "user_logs", "stat_orders"]


def build_delivery(spark: SparkSession, data_dir: str, store: str, new_orders: DataFrame, payments: DataFrame,
                   now: str, as_of: str) -> DataFrame:
    """Build or continue the stored delivery tables; returns table_name and row_count of each.

    ``new_orders`` is a batch for ``append_orders`` and ``payments`` one for ``add_payments``, both
    dated ``now``.  The report covers the orders before the day ``as_of``.
    Users are retyped, the event log goes into one folder per quarter (other rows to
    ``user_logs_rejected``) and the taste report is stored as ``stat_orders``.  All tables
    change in one version: if any part fails, readers find every table as it was.
    """
    orders = read_table(spark, data_dir, "delivery_orders")
    version, earlier = latest_version(spark, store), None
    if version is not None:
        orders, earlier = (read_published(spark, store, t, version) for t in ("orders", "payments"))
    paid_statuses, paid, _ = add_payments(payments, earlier, now)
    logs, rejected = in_quarters(read_table(spark, data_dir, "user_logs"))
    items, dishes = (read_table(spark, data_dir, t) for t in ("order_items", "dishes"))
    published = publish_snapshot(
        spark, store,
        {"users": retype_users(read_table(spark, data_dir, "delivery_users")), "user_logs": logs, "user_logs_rejected": rejected,
         "stat_orders": lambda written: taste_by_age(items, dishes, orders, written["users"], as_of)},
        appends={"orders": append_orders(orders, new_orders, now).drop("source_order_id"), "order_statuses": paid_statuses,
                 "payments": paid},
        adopt={"orders": table_path(data_dir, "delivery_orders"), "order_statuses": table_path(data_dir, "order_statuses")},
        partition_by={"user_logs": "quarter"})
    return published.where(F.col("table_name").isin(BUILT))


def store_with_report(spark: SparkSession, store: str, orders: DataFrame, items: DataFrame, dishes: DataFrame,
                      users: DataFrame, as_of: str) -> None:
    """Store ``orders``, ``order_items`` and their taste report ``taste_by_age_pct``, which fit together."""
    publish_snapshot(spark, store, {
        "orders": orders, "order_items": items,
        "taste_by_age_pct": lambda written: taste_by_age_pct(written["order_items"], dishes, written["orders"], users, as_of)})


def add_late_orders(spark: SparkSession, store: str, late_orders: DataFrame, late_items: DataFrame, dishes: DataFrame,
                    users: DataFrame, as_of: str) -> DataFrame:
    """Append late orders with their lines, and recompute the report for the days that they touch.

    A day is touched if a late order of that day has a line.  Only orders of these days
    are read, and only lines in the range of their ids, which rise with time.  All
    other days of the report stay as they are.  Orders, lines and report change in one
    version.  Returns the report's rows for the touched days with the figures before.
    """
    figures = ["spicy", "fish", "meat"]
    before = read_published(spark, store, "taste_by_age_pct")
    day = F.to_date("order_dt")
    days = (late_orders.where(F.col("order_dt") < ts_ntz(as_date(as_of))).join(late_items.select("order_id"), "order_id", "left_semi")
            .select(day.alias("date")).distinct())
    first, last = days.agg(F.min("date"), F.max("date")).first()

    def recomputed(written: dict[str, DataFrame]) -> DataFrame:
        if first is None:
            return before.limit(0)
        touched = (written["orders"].where((F.col("order_dt") >= ts_ntz(first)) & (F.col("order_dt") < ts_ntz(next_day(last))))
                   .withColumn("date", day).join(days, "date", "left_semi").drop("date"))
        low, high = touched.agg(F.min("order_id"), F.max("order_id")).first()
        lines = written["order_items"].where(F.col("order_id").between(low, high)).join(touched.select("order_id"), "order_id", "left_semi")
        return taste_by_age_pct(lines, dishes, touched, users, as_of)

    publish_snapshot(spark, store, {"touched_days": recomputed, "taste_by_age_pct": lambda written: before.join(
        days, "date", "left_anti").unionByName(written["touched_days"])}, appends={"orders": late_orders, "order_items": late_items})
    old = before.select("date", "age", *[F.col(c).alias(f"old_{c}") for c in figures])
    return read_published(spark, store, "touched_days").join(old, ["date", "age"], "left")
