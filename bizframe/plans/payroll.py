"""Payroll over all months: at the rates of the time, and as a job that books, pays and marks hours.

Inputs are those of ``plans.hr``, and ``employee_rate_history`` (id, employee_id, rate,
from_date): a rate applies from its date until the employee's next row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframe.operators.asof import latest_before
from bizframe.plans.hr import log_work
from bizframe.plans.hr_functions import register_over
from bizframe.session import run_dir
from bizframe.sources.snapshots import latest_version, publish_snapshot, read_published
from bizframe.sources.tables import read_table

OVERTIME_FROM = 160


def payable(logs: DataFrame) -> DataFrame:
    """Logs neither flagged for review nor paid; unknown flags don't qualify."""
    return logs.where((F.col("required_review") == F.lit(False)) & (F.col("is_paid") == F.lit(False)))


def with_overtime(hours: Column, pay: Column) -> Column:
    """The whole pay, a quarter more above ``OVERTIME_FROM`` hours, rounded half away from zero."""
    return F.round(F.when(hours > OVERTIME_FROM, pay * F.lit(5) / F.lit(4)).otherwise(pay), 0).cast("int")


def payroll_by_history(employees: DataFrame, logs: DataFrame, history: DataFrame) -> DataFrame:
    """Hours and pay per employee and month, each hour at the rate that was valid on its day.

    Hours are summed per employee and day first, so a busy employee brings at most one
    row per day to the search for rates.  If hours have no rate, the month's pay is NULL.
    """
    daily = (payable(logs).groupBy("employee_id", "work_date").agg(F.sum("work_hours").alias("hours"))
             .join(employees.select(F.col("id").alias("employee_id"), "name"), "employee_id"))
    priced = latest_before(daily, history, ["employee_id"], "work_date", "from_date", "id", ["rate"])
    pay = F.sum(F.col("hours").cast("decimal(20,0)") * F.col("rate").cast("decimal(10,0)"))
    unpriced = F.count(F.when(F.col("hours").isNotNull() & F.col("rate").isNull(), 1))
    months = (priced.groupBy(F.trunc("work_date", "month").alias("month"), F.col("employee_id").alias("id"), F.col("name").alias("employee"))
              .agg(F.sum("hours").alias("hours"), F.when(unpriced == 0, pay).alias("pay")))
    return months.select("month", "id", "employee", F.col("hours").cast("int").alias("worked_hours"),
                         with_overtime(F.col("hours"), F.col("pay")).alias("salary"))


PAYROLL_BY_HISTORY_SQL = """
WITH v AS (SELECT employee_id, from_date, arg_max(struct_pack(r := rate), id) AS found FROM employee_rate_history GROUP BY ALL),
l AS (SELECT w.employee_id, w.work_date, w.work_hours, v.found.r AS rate
      FROM work_logs w ASOF LEFT JOIN v ON w.employee_id = v.employee_id AND w.work_date >= v.from_date
      WHERE NOT w.required_review AND NOT w.is_paid)
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, e.id, e.name AS employee, CAST(sum(work_hours) AS INTEGER) AS worked_hours,
       CAST(CASE WHEN count(*) FILTER (work_hours IS NOT NULL AND l.rate IS NULL) = 0 THEN
            round(sum(work_hours * l.rate) * CASE WHEN sum(work_hours) > 160 THEN 1.25 ELSE 1.00 END, 0) END AS INTEGER) AS salary
FROM l JOIN employees e ON e.id = l.employee_id GROUP BY 1, 2, 3
"""


def payroll_by_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payroll_by_history(*(read_table(spark, data_dir, t) for t in ("employees", "work_logs", "employee_rate_history")))


# --------------------------------------------------------------------------- booking and paying

def monthly_payroll(employees: DataFrame, logs: DataFrame) -> DataFrame:
    """Hours and pay per employee and month at the current rates; known employees only."""
    hours = (payable(logs).groupBy(F.trunc("work_date", "month").alias("month"), F.col("employee_id").alias("id"))
             .agg(F.sum("work_hours").alias("hours")))
    pay = F.col("hours").cast("decimal(20,0)") * F.col("rate").cast("decimal(10,0)")
    return (hours.join(employees.select("id", F.col("name").alias("employee"), "rate"), "id")
            .select("month", "id", "employee", F.col("hours").cast("int").alias("worked_hours"),
                    with_overtime(F.col("hours"), pay).alias("salary")))


def book_hours(spark: SparkSession, store: str, requests: DataFrame, projects: DataFrame) -> None:
    """Store the accepted requests as ``work_logs`` and the others, with reasons, as ``rejected_requests``.

    Accepted hours that need no review are marked so, and payroll pays them.
    """
    columns = ["employee_id", "project_id", "work_date", "work_hours", "logged_at"]
    checked = log_work(requests, projects, unflagged=False, carry=["is_paid"])
    publish_snapshot(spark, store, {
        "work_logs": checked.where("accepted").select(*columns, "required_review", "is_paid"),
        "rejected_requests": checked.where(~F.col("accepted")).select(*columns, "reason")})


def pay_hours(spark: SparkSession, store: str, employees: DataFrame) -> DataFrame:
    """Pay all stored hours that are due, and mark them as paid in the same version.

    Returns this run's payroll, which is also appended to ``payroll``.  A second
    run finds nothing due and pays nobody.
    """
    logs = read_published(spark, store, "work_logs")
    # What was paid is read back from the version being written, so both tables agree.
    paid = ["employee_id", "__month"]

    def marked(written: dict[str, DataFrame]) -> DataFrame:
        settled = written["last_payroll"].where("salary IS NOT NULL").select(
            F.col("id").alias("employee_id"), F.col("month").alias("__month"), F.lit(True).alias("__settled"))
        due = (F.col("required_review") == F.lit(False)) & (F.col("is_paid") == F.lit(False)) & F.col("__settled")
        return (logs.withColumn("__month", F.trunc("work_date", "month")).join(settled, paid, "left")
                .withColumn("is_paid", F.when(due, F.lit(True)).otherwise(F.col("is_paid"))).select(logs.columns))

    publish_snapshot(spark, store, {"last_payroll": monthly_payroll(employees, logs), "work_logs": marked},
                     appends={"payroll": lambda written: written["last_payroll"]})
    return read_published(spark, store, "last_payroll")


def book_and_pay(spark: SparkSession, store: str, requests: DataFrame, projects: DataFrame, employees: DataFrame) -> DataFrame:
    """Book all requested hours, pay every month from them, and report per month.

    The report has the requests, those rejected and in review, and the employees,
    hours and pay of the payroll.  Afterwards ``best_project_workers`` and
    ``calculate_month_salary`` answer SQL queries from the stored hours.
    """
    book_hours(spark, store, requests, projects)
    booked = latest_version(spark, store)
    payroll = pay_hours(spark, store, employees)
    register_over(spark, employees, read_published(spark, store, "work_logs"))
    month = F.trunc("work_date", "month").alias("month")
    accepted, rejected = (read_published(spark, store, t, booked) for t in ("work_logs", "rejected_requests"))
    counts = (accepted.select(month, F.lit(0).alias("rejected"), F.coalesce("required_review", F.lit(False)).cast("int").alias("in_review"))
              .unionByName(rejected.select(month, F.lit(1).alias("rejected"), F.lit(0).alias("in_review")))
              .groupBy("month").agg(F.count(F.lit(1)).alias("requests"), F.sum("rejected").alias("rejected"), F.sum("in_review").alias("in_review")))
    paid = payroll.where("salary IS NOT NULL").groupBy("month").agg(
        F.count(F.lit(1)).alias("paid_employees"), F.sum("worked_hours").alias("paid_hours"), F.sum("salary").alias("salary"))
    return counts.join(paid, "month", "left").fillna(0, ["paid_employees", "paid_hours", "salary"])


BOOK_AND_PAY_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', l.work_date) AS DATE) AS month, l.employee_id, l.work_hours, l.is_paid,
         coalesce(p.is_active = false, false) OR coalesce(l.work_hours NOT BETWEEN 1 AND 24, false) AS rejected,
         coalesce(l.work_hours > 16, false) OR l.work_date > CAST(l.logged_at AS DATE) OR l.work_date < CAST(l.logged_at AS DATE) - 7 AS review
  FROM work_logs l LEFT JOIN projects p ON p.id = l.project_id),
h AS (SELECT month, employee_id, sum(work_hours) AS h FROM r WHERE NOT rejected AND NOT review AND NOT is_paid GROUP BY ALL),
s AS (SELECT month, h, (CAST(h * rate AS HUGEINT) * CASE WHEN h > 160 THEN 5 ELSE 4 END + 2) // 4 AS pay
      FROM h JOIN employees e ON e.id = h.employee_id WHERE h * rate IS NOT NULL),
m AS (SELECT month, count(*) AS n, sum(h) AS h, sum(pay) AS pay FROM s GROUP BY month)
SELECT r.month, count(*) AS requests, count(*) FILTER (rejected) AS rejected, count(*) FILTER (NOT rejected AND review) AS in_review,
       CAST(coalesce(any_value(m.n), 0) AS BIGINT) AS paid_employees, CAST(coalesce(any_value(m.h), 0) AS BIGINT) AS paid_hours,
       CAST(coalesce(any_value(m.pay), 0) AS BIGINT) AS salary
FROM r LEFT JOIN m USING (month) GROUP BY r.month
"""


def book_and_pay_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Treat every stored log as a request, and pay all months; tables go to ``store``, by default a new folder."""
    logs, projects, employees = (read_table(spark, data_dir, t) for t in ("work_logs", "projects", "employees"))
    return book_and_pay(spark, store or run_dir(spark, "hr_payroll"), logs, projects, employees)
