"""Timesheet and payroll rules, applied to whole tables of requests at once.

Inputs: ``employees`` (id, name, hourly ``rate``), ``projects`` (id,
``estimated_time`` hours, ``is_active``) and ``work_logs`` (hours booked per
employee, project and day, with review and paid flags).  Each rule takes a
DataFrame of requests and returns new tables instead of changing rows in
place; the ``*_job`` runners publish them as one snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizframe.functions.dates import date_lit
from bizframe.operators.quality import rule_violations
from bizframe.operators.relational import with_scalars
from bizframe.operators.rows import ordered_fold, ordered_steps, route_rows, update_where
from bizframe.session import run_dir
from bizframe.sources.snapshots import adopt_tables, publish_snapshot, read_added, read_published
from bizframe.sources.tables import read_table, table_path

MIN_RATE = 500
HISTORY_SEED_DATE = "2020-12-26"
CLOSED_NOTICE = "Project closed"
BAD_HOURS_NOTICE = "Valid hour value: 1-24"
# The shared internal project that a large share of all work logs book to.
INTERNAL_PROJECT = "9e8d7c6b-5a4f-4e3d-a2c1-b0a9f8e7d6c5"


# --------------------------------------------------------------------------- rates

def rate_step(rate: Column, pct: Column) -> Column:
    """One change: greatest(rate * (1 + pct/100), 500), exact, then rounded half
    away from zero to an integer.  A NULL rate or change gives 500."""
    exact = (rate.cast("decimal(20,0)") * (F.lit(100) + pct).cast("decimal(14,4)")) / F.lit(100)
    return F.round(F.greatest(exact, F.lit(MIN_RATE).cast("decimal(20,0)")), 0).cast("int")


def changes_from_json(payload: DataFrame, col: str = "payload", order: str | None = None) -> DataFrame:
    """Rows (pos, employee_id, rate_change) from JSON arrays of change objects.

    ``pos`` is the 0-based position in the array.  With several arrays, name the
    column that puts them in ``order``; ``pos`` then holds it and the position.
    Changes may have decimals and a missing or null one stays NULL.  Anything else than
    one array of such objects fails the job: a single object, text before or
    after the array, empty text, or a change that is no number.
    """
    # Read as the first of a list that ends in null: text after the array then breaks the list.
    text = F.col(col)
    listed = F.parse_json(F.concat(F.lit("["), text, F.lit(",null]")))
    kinds = F.schema_of_variant(listed)
    items = F.variant_get(listed, "$[0]", "array<variant>")

    def is_change(item: Column) -> Column:
        value = F.schema_of_variant(F.variant_get(item, "$.rate_change", "variant"))
        who = F.schema_of_variant(F.variant_get(item, "$.employee_id", "variant"))
        return (F.schema_of_variant(item).startswith("OBJECT") & (who == "STRING")
                & F.coalesce(value.rlike("^(VOID|BIGINT|DECIMAL.*|DOUBLE)$"), F.lit(True)))

    sound = (kinds.startswith("ARRAY<") & (F.size(F.variant_get(listed, "$", "array<variant>")) == 2)
             & F.forall(items, lambda item: F.coalesce(is_change(item), F.lit(False))))
    changes = F.transform(items, lambda item: F.struct(
        F.variant_get(item, "$.employee_id", "string").alias("employee_id"),
        F.variant_get(item, "$.rate_change", "decimal(12,4)").alias("rate_change")))
    checked = F.when(text.isNull() | F.coalesce(sound, F.lit(False)), changes).otherwise(
        F.raise_error(F.concat(F.lit("not an array of rate changes: "), F.substring(text, 1, 200))))
    found = F.posexplode(checked).alias("at", "c")
    return payload.select(*([order] if order else []), found).select(
        (F.struct(order, "at") if order else F.col("at")).alias("pos"), "c.employee_id", "c.rate_change")


def apply_rate_changes(employees: DataFrame, changes: DataFrame, skip_first: bool = True
                       ) -> tuple[DataFrame, DataFrame]:
    """Apply ordered percent changes per employee; returns (employees, applied steps).

    ``changes`` has (pos, employee_id, rate_change) with ``pos`` the position
    in the batch.  With ``skip_first`` (the established behaviour of this rule,
    kept so results stay comparable) the element at the smallest position is
    not applied.  Each employee's changes are folded
    in position order; rounding happens after every step, so the factors
    cannot be multiplied up front.  The steps frame has one row per applied
    change (employee_id, step 1.., rate after it).
    """
    applied = changes
    if skip_first:
        first_pos = changes.agg(F.min("pos").alias("__p0"))
        applied = with_scalars(changes, first_pos).where(F.col("pos") != F.col("__p0")).drop("__p0")
    steps = ordered_fold(applied.withColumnRenamed("employee_id", "id"), "id", "pos", "rate_change",
                         employees, "rate", rate_step).select(
        F.col("id").alias("employee_id"), "step", F.col("result").alias("rate"))
    final = steps.groupBy("employee_id").agg(F.max_by("rate", "step").alias("__new"))
    updated = (employees.join(final, employees.id == final.employee_id, "left")
               .select("id", "name", F.coalesce(F.col("__new"), F.col("rate")).alias("rate")))
    return updated, steps


def apply_payloads(spark: SparkSession, store: str, employees: DataFrame, payloads: DataFrame, as_of: str) -> DataFrame:
    """Apply JSON arrays of rate changes and return every applied change with the rate before and after.

    ``payloads`` has (batch, payload); batches apply in their order, and the first
    element of each array is skipped, as ``apply_rate_changes`` does.  All payloads are read
    and checked before anything is written.  Then one version of ``store`` gets the new
    ``employees``, this run's ``rate_changes`` and one more row per change in
    ``employee_rate_history``.  Unknown employees are left out.
    """
    changes = changes_from_json(payloads, order="batch")
    changes.agg(F.count("employee_id"), F.sum("rate_change")).collect()
    steps = ordered_steps(changes.where("pos.at > 0").withColumnRenamed("employee_id", "id"), "id", "pos", "rate_change",
                          employees, "rate", rate_step)
    applied = steps.select(F.col("pos.batch").alias("batch"), (F.col("pos.at") + 1).alias("pos"), F.col("id").alias("employee_id"),
                           "rate_change", F.col("before").alias("old_rate"), F.col("result").alias("new_rate"), "step")

    def updated(written: dict[str, DataFrame]) -> DataFrame:
        last = written["rate_changes"].groupBy(F.col("employee_id").alias("id")).agg(
            F.max_by(F.struct("new_rate"), "step").alias("last"))
        return employees.join(last, "id", "left").select(
            *[F.when(F.col("last").isNotNull(), F.col("last.new_rate")).otherwise(F.col("rate")).alias("rate") if c == "rate" else c
              for c in employees.columns])

    publish_snapshot(spark, store, {"rate_changes": applied, "employees": updated}, appends={
        "employee_rate_history": lambda written: history_steps(written["rate_changes"].withColumnRenamed("new_rate", "rate"), as_of)})
    return read_published(spark, store, "rate_changes").drop("step")


def history_seed(employees: DataFrame, seed_date: str = HISTORY_SEED_DATE) -> DataFrame:
    """The first history row of every employee: its rate before any change, step 0."""
    return employees.select(F.col("id").alias("employee_id"), F.lit(0).alias("step"), "rate",
                            date_lit(seed_date).alias("from_date"))


def history_steps(steps: DataFrame, as_of: str) -> DataFrame:
    """One history row per applied change, dated ``as_of``, even if the rate did not change."""
    return steps.select("employee_id", F.col("step").cast("int"), "rate", date_lit(as_of).alias("from_date"))


def rate_history(employees: DataFrame, steps: DataFrame, as_of: str, seed_date: str = HISTORY_SEED_DATE,
                 only_changed: bool = False) -> DataFrame:
    """Seed rows (step 0 at ``seed_date``) plus one row per applied change at ``as_of``.

    With ``only_changed``, steps that leave the rate as it was are left out.
    """
    rows = history_seed(employees, seed_date).unionByName(history_steps(steps, as_of))
    if not only_changed:
        return rows
    before = F.lag("rate").over(Window.partitionBy("employee_id").orderBy("step"))
    return rows.withColumn("__same", before.eqNullSafe(F.col("rate"))).where("step = 0 OR NOT __same").drop("__same")


def index_rates(employees: DataFrame, pct: int = 10, bonus_pct: int = 2) -> DataFrame:
    """Raise rates by ``pct`` %, or ``pct + bonus_pct`` % when below the prior mean.

    The mean (of non-NULL rates, rounded to 2 decimals) is one aggregate row
    joined to every employee; NULL rates stay NULL.
    """
    mean = employees.agg(F.round(F.sum("rate").cast("decimal(30,0)") / F.count("rate"), 2).alias("__mean"))
    factor = F.when(F.col("rate") < F.col("__mean"), F.lit(100 + pct + bonus_pct)).otherwise(F.lit(100 + pct))
    raised = F.round(F.col("rate").cast("decimal(20,0)") * factor / F.lit(100), 0).cast("int")
    return with_scalars(employees, mean).select("id", "name", raised.alias("rate"))


# --------------------------------------------------------------------------- projects and logs

def close_projects(projects: DataFrame, logs: DataFrame, request_ids: DataFrame, as_of: str
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Close the requested projects.  Returns (outcome per project, new projects, bonus logs).

    An inactive project only gets the notice.  An open one (true or NULL)
    closes; if it has an estimate above the hours spent, every distinct
    worker gets one bonus log of least(floor(0.75 * unused / workers), 16)
    hours dated ``as_of`` (0 still adds rows), 16 when no log has hours.  No logs: closed without rows.
    Hours are summed per project once; bonus rows come from the distinct
    (project, employee) pairs, so a busy project is never held in one task.
    """
    wanted = request_ids.select("id").distinct()
    per_project = logs.groupBy(F.col("project_id").alias("id")).agg(
        F.sum("work_hours").alias("spent_hours"))
    workers = (logs.select(F.col("project_id").alias("id"), "employee_id").distinct()
               .groupBy("id").agg(F.count(F.lit(1)).alias("__workers")))
    p = (projects.join(wanted, "id", "left_semi").join(per_project, "id", "left").join(workers, "id", "left"))
    inactive = F.col("is_active") == F.lit(False)
    gets_bonus = (~inactive | F.col("is_active").isNull()) & F.col("estimated_time").isNotNull() \
        & ~(F.col("estimated_time") <= F.col("spent_hours")).eqNullSafe(F.lit(True))
    bonus = F.least(F.expr("(3 * (estimated_time - spent_hours)) div (4 * __workers)"), F.lit(16))
    outcome = p.select(
        "id", F.col("is_active").alias("was_active"), F.lit(False).alias("is_active"), "spent_hours",
        F.when(gets_bonus & F.col("__workers").isNotNull(), bonus).cast("int").alias("bonus_hours"),
        F.when(gets_bonus & F.col("__workers").isNotNull(), F.coalesce(F.col("__workers"), F.lit(0)))
        .otherwise(F.lit(0)).cast("long").alias("bonus_rows"),
        F.when(inactive, F.lit(CLOSED_NOTICE)).alias("notice"))
    new_projects = update_where(
        projects.join(outcome.select("id", F.lit(True).alias("__closed")), "id", "left"),
        F.col("__closed"), {"is_active": F.lit(False)}).select("id", "estimated_time", "is_active")
    bonus_logs = (outcome.where(F.col("bonus_hours").isNotNull()).select(F.col("id").alias("project_id"), "bonus_hours")
                  .join(logs.select("project_id", "employee_id").distinct(), "project_id")
                  .select("employee_id", "project_id", date_lit(as_of).alias("work_date"),
                          F.col("bonus_hours").alias("work_hours"), F.lit(False).alias("required_review"),
                          F.lit(False).alias("is_paid")))
    return outcome, new_projects, bonus_logs


def log_work(requests: DataFrame, projects: DataFrame, unflagged: bool | None = None,
             carry: Sequence[str] = ()) -> DataFrame:
    """Validate booking requests; one row per request with accepted, reason, required_review.

    The first failing rule wins: a closed project, then hours outside 1-24.
    A test that is NULL (unknown project, NULL hours) does not reject.
    Accepted rows are flagged for review when over 16 hours, in the future,
    or more than 7 days old, relative to the day the entry was logged.  The
    other accepted rows get ``unflagged``: NULL as established, though payroll then
    skips them, or False to have them paid.  ``carry`` names more columns to keep.
    """
    today = F.to_date("logged_at")
    joined = requests.join(projects.select(F.col("id").alias("project_id"), F.col("is_active").alias("__active")),
                           "project_id", "left")
    routed = route_rows(joined, [(CLOSED_NOTICE, F.col("__active") == F.lit(False)),
                                 (BAD_HOURS_NOTICE, ~F.col("work_hours").between(1, 24))])
    review = (F.col("work_hours") > 16) | (F.col("work_date") > today) | (F.col("work_date") < F.date_sub(today, 7))
    return (routed
            .select("employee_id", "project_id", "work_date", "work_hours", "logged_at",
                    F.col("reason").isNull().alias("accepted"), "reason",
                    F.when(F.col("reason").isNull(), F.when(review, F.lit(True)).otherwise(F.lit(unflagged)))
                    .cast("boolean").alias("required_review"), *carry))


def best_workers(employees: DataFrame, logs: DataFrame, project_id: str, k: int = 3) -> DataFrame:
    """The ``k`` names with the most hours on one project; namesakes merge."""
    per_emp = (logs.where(F.col("project_id") == project_id)
               .groupBy("employee_id").agg(F.sum("work_hours").alias("h"), F.count(F.lit(1)).alias("n")))
    named = per_emp.join(employees.select(F.col("id").alias("employee_id"), "name"), "employee_id")
    return (named.groupBy(F.col("name").alias("employee")).agg(F.sum("h").cast("int").alias("work_hours"))
            .orderBy(F.col("work_hours").desc_nulls_first(), F.col("employee")).limit(k))


def payroll(employees: DataFrame, logs: DataFrame, start: str, end: str) -> DataFrame:
    """Hours and pay over [start, end] from logs neither flagged for review nor paid.

    Above 160 hours the whole pay is multiplied by 1.25, at the current rate.
    Hours are summed per employee before the join to employees.
    """
    hours = (logs.where(F.col("work_date").between(date_lit(start), date_lit(end))
                        & (F.col("required_review") == F.lit(False)) & (F.col("is_paid") == F.lit(False)))
             .groupBy(F.col("employee_id").alias("id")).agg(F.sum("work_hours").alias("h")))
    pay = F.col("h").cast("decimal(20,0)") * F.col("rate").cast("decimal(20,0)")
    salary = F.when(F.col("h") > 160, pay * F.lit(5) / F.lit(4)).otherwise(pay)
    return (hours.join(employees.select("id", "name", "rate"), "id")
            .select("id", F.col("name").alias("employee"), F.col("h").cast("int").alias("worked_hours"),
                    F.round(salary, 0).cast("int").alias("salary")))


def review_warnings(employees: DataFrame, logs: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct names of employees with hours flagged for review in [start, end]."""
    flagged = logs.where(F.col("work_date").between(date_lit(start), date_lit(end))
                         & (F.col("required_review") == F.lit(True))).select(F.col("employee_id").alias("id"))
    return employees.join(flagged, "id", "left_semi").select("name").distinct()


def work_log_violations(logs: DataFrame, employees: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per work log row and broken rule: NULL or impossible hours,
    unknown employee or project (ids compared exactly)."""
    emp = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("__emp")).distinct()
    prj = projects.select(F.col("id").alias("project_id"), F.lit(True).alias("__prj")).distinct()
    flagged = logs.join(emp, "employee_id", "left").join(prj, "project_id", "left")
    rules = {
        "null_hours": F.col("work_hours").isNull(),
        "bad_hours": ~F.col("work_hours").between(1, 24),
        "unknown_employee": F.col("__emp").isNull(),
        "unknown_project": F.col("__prj").isNull(),
    }
    return rule_violations(flagged, rules, ["employee_id", "project_id", "work_date", "work_hours", "logged_at"])


def impossible_days(logs: DataFrame, max_hours: int = 24) -> DataFrame:
    """Employee-days whose logged hours, summed over all projects, exceed ``max_hours``.

    Each single entry may pass the 1-24 check while the day as a whole is
    impossible.  Repeated rows count, as they would be paid.
    """
    return (logs.groupBy("employee_id", "work_date")
            .agg(F.sum("work_hours").alias("hours"), F.count(F.lit(1)).alias("entries"))
            .where(F.col("hours") > max_hours))


IMPOSSIBLE_DAYS_SQL = """
SELECT employee_id, work_date, sum(work_hours) AS hours, count(*) AS entries FROM work_logs
GROUP BY employee_id, work_date HAVING sum(work_hours) > 24
"""


def impossible_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (logs,) = _hr(spark, data_dir, "work_logs")
    return impossible_days(logs)


# --------------------------------------------------------------------------- runners

OCTOBER_2023 = ("2023-10-01", "2023-10-31")
AS_OF = "2024-01-01"


def _hr(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def index_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every rate by 10 % (12 % below the mean); publish employees and history rows."""
    (employees,) = _hr(spark, data_dir, "employees")
    updated = index_rates(employees, 10)
    history = updated.select(F.col("id").alias("employee_id"), "rate", date_lit(AS_OF).alias("from_date"))
    root = run_dir(spark, "hr_index")
    publish_snapshot(spark, root, {"employees": updated}, appends={"employee_rate_history": history})
    return read_published(spark, root, "employees")


def close_projects_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Close every project as of 2024-01-01; returns the outcome per project.

    In one version, the tables published under ``store`` (by default a new folder)
    get the closed projects, the outcome with its notices, and the bonus rows after the
    stored work logs.
    """
    projects, logs = _hr(spark, data_dir, "projects", "work_logs")
    outcome, new_projects, bonus = close_projects(projects, logs, projects.select("id"), AS_OF)
    root = store or run_dir(spark, "hr_close")
    adopt_tables(spark, root, {"work_logs": table_path(data_dir, "work_logs")})
    publish_snapshot(spark, root, {"outcome": outcome, "projects": new_projects}, appends={"work_logs": bonus})
    return read_published(spark, root, "outcome")


def log_work_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Validate every stored log as a booking request; returns each with its outcome.

    In one version, the tables published under ``store`` (by default a new folder)
    get the accepted rows after the stored work logs (with their review flag,
    unpaid) and the rejected ones with their reason.
    """
    logs, projects = _hr(spark, data_dir, "work_logs", "projects")
    checked = log_work(logs.select("employee_id", "project_id", "work_date", "work_hours", "logged_at"), projects)
    accepted = checked.where("accepted").select("employee_id", "project_id", "work_date", "work_hours",
                                                 "required_review", F.lit(False).alias("is_paid"), "logged_at")
    root = store or run_dir(spark, "hr_log_work")
    adopt_tables(spark, root, {"work_logs": table_path(data_dir, "work_logs")})
    publish_snapshot(spark, root, {}, appends={"work_logs": accepted,
                                               "rejected_requests": checked.where(~F.col("accepted"))})
    added = read_added(spark, root, "work_logs").select(
        "employee_id", "project_id", "work_date", "work_hours", "logged_at", F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"), "required_review")
    return added.unionByName(read_added(spark, root, "rejected_requests"))


def best_workers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    employees, logs = _hr(spark, data_dir, "employees", "work_logs")
    return best_workers(employees, logs, INTERNAL_PROJECT, 3)


def payroll_job(spark: SparkSession, data_dir: str) -> DataFrame:
    employees, logs = _hr(spark, data_dir, "employees", "work_logs")
    return payroll(employees, logs, *OCTOBER_2023)


def review_warnings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    employees, logs = _hr(spark, data_dir, "employees", "work_logs")
    return review_warnings(employees, logs, *OCTOBER_2023)


def work_log_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return work_log_violations(*_hr(spark, data_dir, "work_logs", "employees", "projects"))


# --------------------------------------------------------------------------- SQL statements of the results

INDEX_RATES_SQL = """
WITH m AS (SELECT round(avg(CAST(rate AS DECIMAL(18,0))), 2) AS mean FROM employees)
SELECT id, name, CAST(CASE WHEN rate < mean THEN round(CAST(rate AS DECIMAL(18,2)) * 1.12, 0)
                            ELSE round(CAST(rate AS DECIMAL(18,2)) * 1.10, 0) END AS INTEGER) AS rate
FROM employees, m
"""
BEST_WORKERS_SQL = f"""
SELECT e.name AS employee, CAST(sum(l.work_hours) AS INTEGER) AS work_hours
FROM work_logs l JOIN employees e ON e.id = l.employee_id
WHERE l.project_id = '{INTERNAL_PROJECT}'
GROUP BY e.name ORDER BY work_hours DESC NULLS FIRST, employee LIMIT 3
"""
PAYROLL_SQL = """
WITH h AS (SELECT employee_id, sum(work_hours) AS h FROM work_logs
           WHERE work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
             AND required_review = false AND is_paid = false GROUP BY employee_id)
SELECT e.id, e.name AS employee, CAST(h.h AS INTEGER) AS worked_hours,
       CAST(CASE WHEN h.h > 160 THEN (CAST(h.h * e.rate AS HUGEINT) * 5 + 2) // 4 ELSE h.h * e.rate END AS INTEGER) AS salary
FROM h JOIN employees e ON e.id = h.employee_id
"""
REVIEW_WARNINGS_SQL = """
SELECT DISTINCT e.name FROM employees e
WHERE e.id IN (SELECT employee_id FROM work_logs WHERE work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31'
               AND required_review = true)
"""
WORK_LOG_VIOLATIONS_SQL = """
WITH l AS (SELECT employee_id, project_id, work_date, work_hours, logged_at FROM work_logs)
SELECT *, 'null_hours' AS rule FROM l WHERE work_hours IS NULL
UNION ALL SELECT *, 'bad_hours' FROM l WHERE work_hours NOT BETWEEN 1 AND 24
UNION ALL SELECT *, 'unknown_employee' FROM l WHERE employee_id NOT IN (SELECT id FROM employees)
UNION ALL SELECT *, 'unknown_project' FROM l WHERE project_id NOT IN (SELECT id FROM projects)
"""
LOG_WORK_SQL = """
WITH r AS (
  SELECT l.employee_id, l.project_id, l.work_date, l.work_hours, l.logged_at,
         CASE WHEN p.is_active = false THEN 'Project closed'
              WHEN l.work_hours NOT BETWEEN 1 AND 24 THEN 'Valid hour value: 1-24' END AS reason,
         CAST(l.logged_at AS DATE) AS today
  FROM work_logs l LEFT JOIN projects p ON p.id = l.project_id)
SELECT employee_id, project_id, work_date, work_hours, logged_at, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL AND (work_hours > 16 OR work_date > today OR work_date < today - 7) THEN true END
       AS required_review
FROM r
"""
CLOSE_PROJECTS_SQL = """
WITH s AS (SELECT project_id, sum(work_hours) AS spent, count(DISTINCT employee_id) AS workers
           FROM work_logs GROUP BY project_id),
p AS (SELECT p.id, p.is_active, p.estimated_time, s.spent, s.workers,
             coalesce(p.is_active, true) AND p.estimated_time IS NOT NULL
               AND NOT coalesce(p.estimated_time <= s.spent, false) AND s.workers IS NOT NULL AS bonus
      FROM projects p LEFT JOIN s ON s.project_id = p.id)
SELECT id, is_active AS was_active, false AS is_active, CAST(spent AS BIGINT) AS spent_hours,
       CAST(CASE WHEN bonus THEN least((3 * (estimated_time - spent)) // (4 * workers), 16) END AS INTEGER) AS bonus_hours,
       CAST(CASE WHEN bonus THEN workers ELSE 0 END AS BIGINT) AS bonus_rows,
       CASE WHEN is_active = false THEN 'Project closed' END AS notice
FROM p
"""
RATE_HISTORY_STREAM_SQL = """
SELECT id AS employee_id, rate, DATE '2024-01-01' AS from_date FROM employees
"""


# --------------------------------------------------------------------------- budgets

def project_budget(projects: DataFrame, logs: DataFrame) -> DataFrame:
    """Hours spent against the estimate per project, and the day that used it up.

    Hours are summed per project and day first, so the running sum of a busy
    project goes over its days, not over its log rows.  Later corrections with
    negative hours don't move the day.  Without an estimate, overrun and day are NULL.
    """
    daily = logs.groupBy(F.col("project_id").alias("id"), "work_date").agg(F.sum("work_hours").alias("hours"))
    running = F.sum("hours").over(Window.partitionBy("id").orderBy("work_date"))
    days = (projects.select("id", "estimated_time").join(daily, "id")
            .withColumn("reached", F.coalesce(running, F.lit(0)) >= F.col("estimated_time")))
    spent = days.groupBy("id").agg(F.sum("hours").alias("hours"),
                                   F.min(F.when(F.col("reached"), F.col("work_date"))).alias("exhausted_on"))
    hours = F.coalesce("hours", F.lit(0))
    return projects.join(spent, "id", "left").select(
        "id", "is_active", "estimated_time", hours.alias("spent_hours"),
        F.when(F.col("estimated_time").isNotNull(), F.greatest(hours - F.col("estimated_time"), F.lit(0)))
        .alias("overrun_hours"), "exhausted_on")


PROJECT_BUDGET_SQL = """
WITH d AS (SELECT project_id, work_date, coalesce(sum(work_hours), 0) AS h FROM work_logs GROUP BY ALL),
r AS (SELECT *, sum(h) OVER (PARTITION BY project_id ORDER BY work_date) AS upto FROM d)
SELECT p.id, p.is_active, p.estimated_time, CAST(coalesce(sum(h), 0) AS BIGINT) AS spent_hours,
       CASE WHEN p.estimated_time IS NOT NULL
            THEN CAST(greatest(coalesce(sum(h), 0) - p.estimated_time, 0) AS BIGINT) END AS overrun_hours,
       min(work_date) FILTER (upto >= p.estimated_time) AS exhausted_on
FROM projects p LEFT JOIN r ON r.project_id = p.id GROUP BY p.id, p.is_active, p.estimated_time
"""


def project_budget_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_budget(read_table(spark, data_dir, "projects"), read_table(spark, data_dir, "work_logs"))
