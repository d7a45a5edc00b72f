"""Event-log jobs: lookups, de-duplication, key checks and storage layouts.

``user_logs`` is the largest table.  Lookups by visitor or by day must not
scan it all, so two layouts are provided: a copy partitioned by calendar
quarter of ``log_date`` (readers add the quarter predicate and prune whole
folders) and a copy cut into periods and clustered by visitor within each
(Parquet min/max statistics let a lookup of a visitor or a day skip most files).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.functions.dates import as_date, date_lit, next_day, ts_ntz
from bizframe.operators.quality import duplicate_keys
from bizframe.session import run_dir
from bizframe.sources.tables import read_table

LOG_COLUMNS = ["visitor_uuid", "user_id", "event", "datetime", "log_date", "log_id"]
QUARTER_RANGE = ("2021-01-01", "2024-01-01")
ROWS_PER_FILE = 4_000_000  # some 200 MB of log rows
DEFAULT_DAY = "2022-03-15"
DEFAULT_VISITOR = "4b1d9e2f-8a7c-4e6b-b5d4-3c2a1f0e9d8c"


def visitor_timeline(logs: DataFrame, visitor: str) -> DataFrame:
    """One visitor's events (event, datetime) in time order, repeats kept."""
    return (logs.where(F.col("visitor_uuid") == visitor)
            .select("event", "datetime").orderBy("datetime"))


VISITOR_TIMELINE_SQL = f"""
SELECT event, datetime FROM user_logs WHERE visitor_uuid = '{DEFAULT_VISITOR}' ORDER BY datetime
"""


def visitor_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visitor_timeline(read_table(spark, data_dir, "user_logs"), DEFAULT_VISITOR)


def day_logs(logs: DataFrame, day: str | dt.date, by: str = "datetime") -> DataFrame:
    """All rows of one day, chosen by the event time (``by='datetime'``) or by
    the stored ``log_date`` (``by='log_date'``).

    The event-time form is a half-open timestamp range, so it is pushed to
    the Parquet scan instead of casting every timestamp to a date.  The two
    forms agree only where an event was stored on the day it happened.
    """
    if by == "datetime":
        cond = (F.col("datetime") >= ts_ntz(as_date(day))) & (F.col("datetime") < ts_ntz(next_day(day)))
    elif by == "log_date":
        cond = F.col("log_date") == date_lit(day)
    else:
        raise ValueError(f"by must be 'datetime' or 'log_date', not {by!r}")
    return logs.where(cond).select(*LOG_COLUMNS)


DAY_LOGS_SQL = f"""
SELECT * FROM user_logs WHERE CAST(datetime AS DATE) = DATE '{DEFAULT_DAY}'
"""
DAY_LOGS_BY_LOG_DATE_SQL = f"""
SELECT * FROM user_logs WHERE log_date = DATE '{DEFAULT_DAY}'
"""


def day_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_logs(read_table(spark, data_dir, "user_logs"), DEFAULT_DAY, "datetime")


def day_logs_by_log_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_logs(read_table(spark, data_dir, "user_logs"), DEFAULT_DAY, "log_date")


def dedup_logs(logs: DataFrame) -> DataFrame:
    """One row per distinct log row (all columns equal, NULL equal to NULL)."""
    return logs.select(*LOG_COLUMNS).distinct()


DEDUP_SQL = """
SELECT DISTINCT visitor_uuid, user_id, event, datetime, log_date, log_id FROM user_logs
"""


def dedup_logs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_logs(read_table(spark, data_dir, "user_logs"))


def log_duplicate_keys(logs: DataFrame) -> DataFrame:
    """(log_id, log_date) pairs held by more than one row, with the row count."""
    return duplicate_keys(logs, ["log_id", "log_date"], "rows")


DUPLICATE_KEYS_SQL = """
SELECT log_id, log_date, count(*) AS rows FROM user_logs GROUP BY log_id, log_date HAVING count(*) > 1
"""


def log_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_duplicate_keys(read_table(spark, data_dir, "user_logs"))


# --------------------------------------------------------------------------- quarterly layout

def quarter_of(date_col: Column) -> Column:
    """First day of the calendar quarter of ``date_col``."""
    return F.trunc(date_col, "quarter")


def file_count(logs: DataFrame, rows_per_file: int, least: int = 1) -> int:
    """Files to write ``logs`` to.  On a stored table the count comes from Parquet footers."""
    return max(least, math.ceil(logs.count() / rows_per_file))


def split_by_quarter_range(logs: DataFrame, lo: str, hi: str) -> tuple[DataFrame, DataFrame]:
    """(rows with log_date in [lo, hi) plus their quarter, rejected rows)."""
    inside = (F.col("log_date") >= date_lit(lo)) & (F.col("log_date") < date_lit(hi))
    kept = logs.where(inside).withColumn("quarter", quarter_of(F.col("log_date")))
    rejected = logs.where(~inside | F.col("log_date").isNull())
    return kept, rejected


def quarterly_write(logs: DataFrame, path: str, lo: str = QUARTER_RANGE[0], hi: str = QUARTER_RANGE[1],
                    id_start: int = 0, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the log into one folder per calendar quarter of ``log_date``, with fresh ids.

    Rows outside [lo, hi) go to ``<path>_rejected``.  Returns the written table as read back.
    """
    fresh, rejected = in_quarters(logs, lo, hi, id_start, rows_per_file)
    fresh.write.mode("errorifexists").partitionBy("quarter").parquet(path)
    rejected.write.mode("errorifexists").parquet(f"{path}_rejected")
    return read_quarterly(logs.sparkSession, path)


def in_quarters(logs: DataFrame, lo: str = QUARTER_RANGE[0], hi: str = QUARTER_RANGE[1], id_start: int = 0,
                rows_per_file: int = ROWS_PER_FILE) -> tuple[DataFrame, DataFrame]:
    """Rows to write by ``quarter``, with fresh ids, and those outside [lo, hi).

    Fresh ids are ``id_start`` plus Spark's monotonically increasing id:
    unique across the write, also when a task is retried, their order
    being open.  Each task gets a range of ``log_date`` and writes one file per quarter it
    holds, mostly one or two, in whatever order the log arrived.
    """
    kept, rejected = split_by_quarter_range(logs.select(*LOG_COLUMNS), lo, hi)
    ranged = kept.repartitionByRange(file_count(logs, rows_per_file), "log_date", "log_id")
    fresh = ranged.withColumn("log_id", F.monotonically_increasing_id() + F.lit(id_start + 1))
    return fresh.sortWithinPartitions("quarter", "log_date"), rejected


def read_quarterly(spark: SparkSession, path: str, lo: str | None = None, hi: str | None = None
                   ) -> DataFrame:
    """Read the quarterly table; a [lo, hi) log_date filter also prunes quarter folders."""
    df = spark.read.option("basePath", path).parquet(path)
    df = df.withColumn("quarter", F.col("quarter").cast("date"))
    if lo is not None:
        df = df.where((F.col("log_date") >= date_lit(lo)) & (F.col("quarter") >= quarter_of(date_lit(lo))))
    if hi is not None:
        df = df.where((F.col("log_date") < date_lit(hi)) & (F.col("quarter") <= quarter_of(date_lit(hi))))
    return df.select(*LOG_COLUMNS, "quarter")


def quarterly_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_write(read_table(spark, data_dir, "user_logs"), run_dir(spark, "user_logs_quarterly"))


# --------------------------------------------------------------------------- clustered layout

def clustered_write(logs: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, least_files: int = 64,
                    most_periods: int = 64) -> DataFrame:
    """Store the log for lookups of one visitor or one day; the rows stay unchanged.

    The log is cut into periods with about equally many rows, and every period is
    clustered by visitor and time.  With as many periods as files in each, up to
    ``most_periods``, one day touches the files of its period and one visitor about one
    file per period; their min/max statistics and a bloom filter on visitor_uuid
    let a lookup skip the rest.  A hot visitor spreads over several files.
    """
    files = file_count(logs, rows_per_file, least_files)
    periods = min(most_periods, max(1, math.isqrt(files)))
    shares = [k / periods for k in range(1, periods)]
    ends = logs.agg(F.percentile_approx("log_date", shares)).first()[0] if shares else []
    period = sum(((F.col("log_date") > F.lit(day)).cast("int") for day in sorted(set(ends or []))), F.lit(0))
    order = ["__period", "visitor_uuid", "datetime"]
    (logs.select(*LOG_COLUMNS, period.alias("__period"))
     .repartitionByRange(files, *order).sortWithinPartitions(*order).drop("__period")
     .write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#visitor_uuid", "true")
     .parquet(path))
    return logs.sparkSession.read.parquet(path)


def read_visitor(spark: SparkSession, path: str, visitor: str) -> DataFrame:
    """One visitor's rows from the clustered layout, in time order.

    The equality filter is pushed into the Parquet scan, where row-group
    statistics and the visitor bloom filter skip the groups of other visitors.
    """
    return (spark.read.parquet(path).where(F.col("visitor_uuid") == visitor)
            .select("event", "datetime").orderBy("datetime"))


CLUSTERED_WRITE_SQL = """
SELECT visitor_uuid, user_id, event, datetime, log_date, log_id FROM user_logs
"""
STREAM_INGEST_SQL = """
SELECT visitor_uuid, user_id, event, datetime, log_date, log_id,
       CAST(date_trunc('quarter', log_date) AS DATE) AS quarter
FROM user_logs WHERE log_date >= DATE '2021-01-01' AND log_date < DATE '2024-01-01'
"""


def clustered_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustered_write(read_table(spark, data_dir, "user_logs"), run_dir(spark, "user_logs_clustered"))


# --------------------------------------------------------------------------- two-way layout

def _cuts(values: Column, sides: int) -> Column:
    return F.percentile_approx(values, [k / sides for k in range(1, sides)])


def two_way_write(logs: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE, least_files: int = 64,
                  most_sides: int = 64) -> DataFrame:
    """Store the log so that one visitor and one day each lie in few files; the rows stay unchanged.

    Visitors in text order and times are each cut into ranges with about equally many
    rows.  Files follow a space-filling curve through the grid of both (its cells
    numbered by the alternating bits of their places), so every file covers a small
    part of either range and a lookup skips the others by their min/max statistics.
    A hot visitor's rows are spread over the files of its range by time.
    """
    files = file_count(logs, rows_per_file, least_files)
    bits = max(1, math.ceil(math.log2(min(files, most_sides ** 2)) / 2))
    # The first seven bytes as a number keep the order of the texts.
    head = F.rpad(F.hex(F.substring(F.encode("visitor_uuid", "UTF-8"), 1, 7)), 14, "0")
    axes = [F.conv(head, 16, 10).cast("long"), F.unix_seconds(F.col("datetime").cast("timestamp_ltz"))]
    cuts = logs.agg(*[_cuts(axis, 1 << bits) for axis in axes]).first()
    places = [sum(((axis > F.lit(cut)).cast("int") for cut in sorted(set(found or []))), F.lit(0))
              for axis, found in zip(axes, cuts, strict=True)]
    placed = logs.select(*LOG_COLUMNS, places[0].alias("__v"), places[1].alias("__t"))

    def bit(place: str, k: int, to: int) -> Column:
        return F.shiftleft(F.shiftright(place, k).bitwiseAND(1), to)

    cell = sum((bit("__v", k, 2 * k + 1) + bit("__t", k, 2 * k) for k in range(bits)), F.lit(0))
    order = ["__cell", "visitor_uuid", "datetime"]
    (placed.withColumn("__cell", cell).repartitionByRange(files, *order).sortWithinPartitions(*order)
     .select(*LOG_COLUMNS).write.mode("errorifexists").parquet(path))
    return logs.sparkSession.read.parquet(path)


def two_way_write_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return two_way_write(read_table(spark, data_dir, "user_logs"), run_dir(spark, "user_logs_two_way"))


# --------------------------------------------------------------------------- sessions

def sessions(logs: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits: a visitor's events without a gap longer than ``pause`` between them.

    Events are compared within one visitor's day.  What a day needs to know of
    earlier ones, the last event and the start of the open visit, comes from a
    table with one row per visitor and day, so a crawler with a tenth of the log is
    never sorted in one task.  Repeated rows count once.
    """
    key = ["visitor_uuid", "day"]
    rows = logs.select(*LOG_COLUMNS).distinct().withColumn("day", F.to_date("datetime"))
    earlier = Window.partitionBy("visitor_uuid").orderBy("day")
    ends = (rows.groupBy(*key).agg(F.max("datetime").alias("end"))
            .select(*key, F.lag("end").over(earlier).alias("before")))
    in_day = Window.partitionBy(*key).orderBy("datetime")
    previous = F.coalesce(F.lag("datetime").over(in_day), F.col("before"))
    fresh = previous.isNull() | (F.col("datetime") > previous + F.expr(f"INTERVAL {pause}"))
    marked = rows.join(ends, key).withColumn("start", F.when(fresh, F.col("datetime")))
    opened = (marked.groupBy(*key).agg(F.max("start").alias("latest"))
              .select(*key, F.last("latest", ignorenulls=True).over(
                  earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("open")))
    current = F.last("start", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("current", current).join(opened, key)
            .groupBy("visitor_uuid", F.coalesce("current", "open").alias("session_start"))
            .agg(F.max("datetime").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"), F.max(F.col("event") == "payment").alias("paid")))


SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT visitor_uuid, user_id, event, datetime, log_date, log_id FROM user_logs),
g AS (SELECT *, coalesce(datetime > lag(datetime) OVER w + INTERVAL 30 MINUTE, true) AS fresh FROM d
      WINDOW w AS (PARTITION BY visitor_uuid ORDER BY datetime)),
s AS (SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY visitor_uuid ORDER BY datetime) AS n FROM g)
SELECT visitor_uuid, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS events,
       count(DISTINCT user_id) AS users, bool_or(event = 'payment') AS paid
FROM s GROUP BY visitor_uuid, n
"""


def sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(read_table(spark, data_dir, "user_logs"))
