from bizframe.plans import hr
from bizframe.plans.hr_functions import register_hr_functions


def test_sql_table_functions_equal_dataframe_jobs(spark, sf01):
    register_hr_functions(spark, sf01)
    got = spark.sql("SELECT * FROM calculate_month_salary(DATE'2023-10-01', DATE'2023-10-31')").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, hr.payroll_job(spark, sf01).collect()), key=repr)
    got = spark.sql(f"SELECT * FROM best_project_workers('{hr.INTERNAL_PROJECT}')").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, hr.best_workers_job(spark, sf01).collect()), key=repr)
