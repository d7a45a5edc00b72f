"""Who uses the service: active visitors per day, and the people behind visitor ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.operators.components import components
from bizframe.sources.tables import read_table


def active_visitors(logs: DataFrame) -> DataFrame:
    """Distinct visitors per day, and over the 7 and 30 days that end with it.  All three are exact.

    A visitor is active in a period from each day with an event until the period has
    passed or the next such day takes over.  So every visitor and day adds one at its
    start and takes one away at its end, and running sums over the days give the
    counts; no row is copied into the days of its periods.  Only the sums, one row per
    calendar day, are put in order in one task.
    """
    seen = logs.select("visitor_uuid", F.to_date("datetime").alias("day")).where("day IS NOT NULL").distinct()
    following = F.lead("day").over(Window.partitionBy("visitor_uuid").orderBy("day"))
    one = F.col("visitor_uuid").isNotNull().cast("long")
    none = F.lit(0).cast("long")

    def change(day: Column, visitors: Column, week: Column, month: Column, logged: bool) -> Column:
        return F.struct(day.alias("day"), visitors.alias("d"), week.alias("w"), month.alias("m"),
                        F.lit(logged).alias("logged"))

    changes = seen.withColumn("next", following).select(F.explode(F.array(
        change(F.col("day"), one, one, one, True),
        change(F.least("next", F.date_add("day", 7)), none, -one, none, False),
        change(F.least("next", F.date_add("day", 30)), none, none, -one, False))).alias("c")).select("c.*")
    days = changes.groupBy("day").agg(F.sum("d").alias("day_visitors"), F.sum("w").alias("w"), F.sum("m").alias("m"),
                                      F.max("logged").alias("logged"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select("day", "day_visitors", F.sum("w").over(so_far).cast("double").alias("week_visitors"),
                        F.sum("m").over(so_far).cast("double").alias("month_visitors"), "logged")
            .where("logged").drop("logged"))


ACTIVE_VISITORS_SQL = """
WITH s AS (SELECT DISTINCT visitor_uuid, CAST(datetime AS DATE) AS day FROM user_logs),
d AS (SELECT DISTINCT day FROM s)
SELECT d.day, count(DISTINCT CASE WHEN s.day = d.day THEN visitor_uuid END) AS day_visitors,
       CAST(count(DISTINCT CASE WHEN s.day > d.day - 7 THEN visitor_uuid END) AS DOUBLE) AS week_visitors,
       CAST(count(DISTINCT visitor_uuid) AS DOUBLE) AS month_visitors
FROM d JOIN s ON s.day <= d.day AND s.day > d.day - 30 GROUP BY d.day
"""


def active_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_visitors(read_table(spark, data_dir, "user_logs"))


def people(logs: DataFrame) -> DataFrame:
    """Visitor ids that shared user accounts join, directly or through others, as one person.

    Each visitor of an account is linked to the account's smallest visitor id only, so
    an account that many visitors use gives as many links as visitors.  Visitors
    without an account are a person each; rows without a visitor id are left out.
    """
    pairs = logs.select("visitor_uuid", "user_id").where("visitor_uuid IS NOT NULL").distinct()
    accounts = (pairs.where("user_id IS NOT NULL").groupBy("user_id")
                .agg(F.min("visitor_uuid").alias("first_visitor")))
    links = pairs.join(accounts, "user_id").select(F.col("visitor_uuid").alias("a"), F.col("first_visitor").alias("b"))
    roots = components(links).withColumnRenamed("node", "visitor_uuid")
    known = (pairs.select("visitor_uuid").distinct().join(roots, "visitor_uuid", "left")
             .select("visitor_uuid", F.coalesce("root", "visitor_uuid").alias("person_id")))
    owned = (accounts.withColumnRenamed("first_visitor", "visitor_uuid").join(known, "visitor_uuid")
             .groupBy("person_id").agg(F.count(F.lit(1)).alias("users")))
    sizes = (known.groupBy("person_id").agg(F.count(F.lit(1)).alias("visitors")).join(owned, "person_id", "left")
             .select("person_id", "visitors", F.coalesce("users", F.lit(0)).cast("long").alias("users")))
    return known.join(sizes, "person_id").select("visitor_uuid", "person_id", "visitors", "users")


def people_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return people(read_table(spark, data_dir, "user_logs"))
