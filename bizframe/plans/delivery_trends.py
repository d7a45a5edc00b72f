"""How delivery customers and orders develop: retention, status steps and dishes ordered together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.sources.tables import read_table


def retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who order again in later months, and what they spend.

    Orders are first added up per customer and month, so a corporate account with
    many orders is a few rows before its first month is looked up.
    """
    months = (orders.groupBy(F.lower(F.trim("user_id")).alias("customer"), F.trunc("order_dt", "month").alias("month"))
              .agg(F.sum("final_cost").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer"))
    after = F.months_between("month", "cohort").cast("int")
    cohorts = (months.withColumn("cohort", first).groupBy("cohort", after.alias("months_after"))
               .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").cast("decimal(24,2)").alias("revenue")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return cohorts.select("cohort", "months_after", size.alias("customers"), "active", "revenue")


RETENTION_SQL = """
WITH o AS (SELECT lower(trim(user_id)) AS customer, CAST(date_trunc('month', order_dt) AS DATE) AS month, final_cost
           FROM delivery_orders),
f AS (SELECT customer, min(month) AS cohort FROM o GROUP BY customer),
s AS (SELECT cohort, count(*) AS customers FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, any_value(customers) AS customers,
       count(DISTINCT customer) AS active, CAST(sum(final_cost) AS DECIMAL(24,2)) AS revenue
FROM o JOIN f USING (customer) JOIN s USING (cohort) GROUP BY cohort, month
"""


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention(read_table(spark, data_dir, "delivery_orders"))


def status_transitions(statuses: DataFrame) -> DataFrame:
    """Steps from status to status: how often, in how many orders, and the mean time in seconds.

    The last event of an order leads to NULL.  Repeated events count once.  Events
    are shuffled once, by order, which serves the repeats, the order of events and the
    first sums.
    """
    events = (statuses.where("order_id IS NOT NULL").select("order_id", "status_id", "status_dt")
              .repartition("order_id").distinct())
    in_order = Window.partitionBy("order_id").orderBy("status_dt", "status_id")

    def micros(moment: Column) -> Column:
        return F.unix_micros(moment.cast("timestamp_ltz"))

    steps = events.select(
        "order_id", F.col("status_id").alias("from_status"), F.lead("status_id").over(in_order).alias("to_status"),
        (micros(F.lead("status_dt").over(in_order)) - micros(F.col("status_dt"))).alias("pause"))
    step = ["from_status", "to_status"]
    per_order = steps.groupBy("order_id", *step).agg(F.count(F.lit(1)).alias("n"), F.sum("pause").alias("pause"))
    return (per_order.groupBy(*step)
            .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("orders"),
                 (F.sum("pause") / F.sum("n") / 1e6).alias("mean_s")))


STATUS_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT order_id, status_id, status_dt FROM order_statuses WHERE order_id IS NOT NULL),
t AS (SELECT order_id, status_id, lead(status_id) OVER w AS to_status,
             epoch_us(lead(status_dt) OVER w) - epoch_us(status_dt) AS pause
      FROM e WINDOW w AS (PARTITION BY order_id ORDER BY status_dt, status_id))
SELECT status_id AS from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(pause) / 1e6 AS mean_s
FROM t GROUP BY status_id, to_status
"""


def status_transitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions(read_table(spark, data_dir, "order_statuses"))


def dish_pairs(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Pairs of dishes that orders hold together, and how much more often than by chance (lift).

    Orders with the same dishes are counted first, so pairs are listed once per
    different choice of dishes and not once per order.  One order's list is at most
    as long as the catalogue.
    """
    names = dishes.select(F.col("object_id").alias("item"), "name")
    chosen = (items.where("order_id IS NOT NULL").join(names.select("item"), "item", "left_semi")
              .groupBy("order_id").agg(F.sort_array(F.collect_set("item")).alias("choice"))
              .groupBy("choice").agg(F.count(F.lit(1)).alias("n")))
    single = (chosen.select(F.explode("choice").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("orders"))
              .join(names, "item"))
    pairs = (chosen.select("n", "choice", F.posexplode("choice").alias("at", "item1"))
             .select("n", "item1", F.explode(F.slice("choice", F.col("at") + 2, F.size("choice"))).alias("item2"))
             .groupBy("item1", "item2").agg(F.sum("n").alias("orders_both")))
    for side in "12":
        pairs = pairs.join(single.select(F.col("item").alias(f"item{side}"), F.col("name").alias(f"name{side}"),
                                         F.col("orders").alias(f"orders{side}")), f"item{side}")
    lift = (F.col("orders_both").cast("double") * F.col("all_orders")
            / (F.col("orders1").cast("double") * F.col("orders2")))
    return (pairs.crossJoin(chosen.agg(F.sum("n").alias("all_orders")))
            .select("item1", "item2", "name1", "name2", "orders_both", "orders1", "orders2", lift.alias("lift")))


DISH_PAIRS_SQL = """
WITH h AS (SELECT DISTINCT order_id, item, name FROM order_items JOIN dishes ON object_id = item
           WHERE order_id IS NOT NULL),
s AS (SELECT item, count(*) AS orders FROM h GROUP BY item),
p AS (SELECT a.item AS item1, b.item AS item2, a.name AS name1, b.name AS name2, count(*) AS orders_both
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL)
SELECT item1, item2, name1, name2, orders_both, s1.orders AS orders1, s2.orders AS orders2,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM h)
       / (CAST(s1.orders AS DOUBLE) * s2.orders) AS lift
FROM p JOIN s s1 ON s1.item = item1 JOIN s s2 ON s2.item = item2
"""


def dish_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dish_pairs(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "dishes"))
