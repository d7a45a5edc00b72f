"""The payroll reports as Spark SQL table functions, callable from ``FROM``.

``register_hr_functions`` creates session views over the stored tables and two
temporary SQL table functions:

* ``best_project_workers(project STRING)`` – the three names with the most
  hours on a project (namesakes merge, NULL hours first);
* ``calculate_month_salary(start_date DATE, end_date DATE)`` – hours and pay
  from unreviewed, unpaid logs in the range, the whole pay times 1.25 above
  160 hours.

Both are plain SQL bodies, so Catalyst inlines them into the calling query,
pushes the arguments into the scans and plans them like the DataFrame jobs in
``plans.hr``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bizframe.plans.hr import INTERNAL_PROJECT, OCTOBER_2023
from bizframe.sources.tables import read_table


def register_hr_functions(spark: SparkSession, data_dir: str, prefix: str = "hr_") -> None:
    """The functions over the stored tables in ``data_dir``."""
    register_over(spark, read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "work_logs"), prefix)


def register_over(spark: SparkSession, staff: DataFrame, work_logs: DataFrame, prefix: str = "hr_") -> None:
    """Create views ``<prefix>employees`` and ``<prefix>work_logs`` and the two functions over them."""
    employees, logs = f"{prefix}employees", f"{prefix}work_logs"
    staff.createOrReplaceTempView(employees)
    work_logs.createOrReplaceTempView(logs)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION best_project_workers(project STRING)
        RETURNS TABLE (employee STRING, work_hours INT)
        RETURN SELECT e.name, CAST(sum(l.work_hours) AS INT)
               FROM {logs} l JOIN {employees} e ON e.id = l.employee_id
               WHERE l.project_id = best_project_workers.project
               GROUP BY e.name ORDER BY 2 DESC NULLS FIRST, 1 LIMIT 3""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION calculate_month_salary(start_date DATE, end_date DATE)
        RETURNS TABLE (id STRING, employee STRING, worked_hours INT, salary INT)
        RETURN WITH h AS (
                 SELECT employee_id, sum(work_hours) AS hours FROM {logs}
                 WHERE work_date BETWEEN calculate_month_salary.start_date AND calculate_month_salary.end_date
                   AND required_review = false AND is_paid = false
                 GROUP BY employee_id)
               SELECT e.id, e.name, CAST(h.hours AS INT),
                      CAST(round(CAST(h.hours AS DECIMAL(20,0)) * CAST(e.rate AS DECIMAL(20,0))
                                 * CASE WHEN h.hours > 160 THEN 1.25 ELSE 1 END, 0) AS INT)
               FROM h JOIN {employees} e ON e.id = h.employee_id""")


def month_salary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """October's pay through the SQL function, joined in SQL to each employee's hourly rate."""
    register_hr_functions(spark, data_dir)
    return spark.sql(f"""
        SELECT s.id, s.employee, e.rate, s.worked_hours, s.salary
        FROM calculate_month_salary(DATE'{OCTOBER_2023[0]}', DATE'{OCTOBER_2023[1]}') s JOIN hr_employees e ON e.id = s.id""")


def project_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest workers of the internal project through the SQL function."""
    register_hr_functions(spark, data_dir)
    return spark.sql(f"SELECT employee, work_hours FROM best_project_workers('{INTERNAL_PROJECT}')")


MONTH_SALARY_SQL = f"""
WITH h AS (SELECT employee_id, sum(work_hours) AS h FROM work_logs
           WHERE work_date BETWEEN DATE '{OCTOBER_2023[0]}' AND DATE '{OCTOBER_2023[1]}'
             AND NOT required_review AND NOT is_paid GROUP BY employee_id)
SELECT id, name AS employee, rate, CAST(h AS INTEGER) AS worked_hours,
       CAST((CAST(h * rate AS HUGEINT) * CASE WHEN h > 160 THEN 5 ELSE 4 END + 2) // 4 AS INTEGER) AS salary
FROM h JOIN employees ON id = employee_id
"""
