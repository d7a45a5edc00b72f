"""Jobs over stored tables: all tables change together, or none."""

import datetime as dt
import os

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bizframe.plans import delivery_store, hr, payroll, user_logs
from bizframe.sources.snapshots import latest_version, publish_snapshot, read_published, refresh
from bizframe.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_second_payroll_pays_nobody(spark, sf01, scratch):
    report = payroll.book_and_pay_job(spark, sf01, scratch).agg(F.sum("paid_employees"), F.sum("salary")).first()
    employees = read_table(spark, sf01, "employees")
    first = read_published(spark, scratch, "payroll")
    assert report[0] == first.where("salary IS NOT NULL").count() > 0
    salaries = "SELECT count(salary) FROM calculate_month_salary(DATE'2021-01-01', DATE'2023-12-31')"
    assert spark.sql(salaries).first()[0] == 0
    again = payroll.pay_hours(spark, scratch, employees)
    assert again.where("salary IS NOT NULL").count() == 0
    logs = read_published(spark, scratch, "work_logs")
    assert logs.count() + read_published(spark, scratch, "rejected_requests").count() == read_table(spark, sf01, "work_logs").count()
    unpaid = logs.where("NOT required_review AND NOT is_paid").join(employees.where("rate IS NOT NULL"), F.col("employee_id") == F.col("id"))
    assert unpaid.groupBy("employee_id", F.trunc("work_date", "month")).agg(F.sum("work_hours").alias("h")).where("h IS NOT NULL").count() == 0


def test_one_bad_payload_changes_no_table(spark, scratch):
    employees = spark.createDataFrame([("a", "Ann", 1000), ("b", "Bob", None)], "id string, name string, rate int")
    good = '[{"employee_id":"b"},{"employee_id":"a","rate_change":2.5},{"employee_id":"b","rate_change":3},{"employee_id":"a"}]'
    payloads = spark.createDataFrame([("1", good)], "batch string, payload string")
    found = hr.apply_payloads(spark, scratch, employees, payloads, "2024-01-01")
    assert [(r["pos"], r["employee_id"], r["old_rate"], r["new_rate"]) for r in found.orderBy("pos").collect()] == [
        (2, "a", 1000, 1025), (3, "b", None, 500), (4, "a", 1025, 500)]
    before = {t: rows(read_published(spark, scratch, t)) for t in ("employees", "employee_rate_history", "rate_changes")}
    assert before["employees"] == [("a", "Ann", 500), ("b", "Bob", 500)] and len(before["employee_rate_history"]) == 3
    bad = payloads.unionByName(spark.createDataFrame([("2", '{"employee_id":"a","rate_change":1}')], payloads.schema))
    with pytest.raises((PySparkException, Py4JError)):
        hr.apply_payloads(spark, scratch, employees, bad, "2024-01-02")
    assert before == {t: rows(read_published(spark, scratch, t)) for t in before}


def delivery_batches(spark, folder):
    orders = read_table(spark, folder, "delivery_orders").orderBy("order_id").limit(3)
    new = orders.select(F.col("order_id").alias("source_order_id"), "user_id", "device_type", "city_id", "total_cost", "discount", "final_cost")
    return new, orders.select("order_id", F.col("final_cost").alias("payment_sum"))


def test_delivery_tables_change_together_or_not_at_all(spark, data_root, scratch, monkeypatch):
    folder, now = os.path.join(data_root, "sf0.001"), ("2024-01-01 00:00:00", "2024-01-01")
    batches = delivery_batches(spark, folder)

    def counts():
        return {t: read_published(spark, scratch, t).count() for t in delivery_store.BUILT}

    for _ in range(2):
        built = {r["table_name"]: r["row_count"] for r in delivery_store.build_delivery(spark, folder, scratch, *batches, *now).collect()}
        assert built == counts()
    assert built["payments"] == 6 and built["orders"] == read_table(spark, folder, "delivery_orders").count() + 6
    ids = read_published(spark, scratch, "orders").select("order_id")
    assert ids.distinct().count() == ids.count()
    pruned = read_published(spark, scratch, "user_logs").where("quarter = DATE'2022-04-01'").select(F.input_file_name().alias("f")).distinct().collect()
    assert pruned and all("quarter=2022-04-01" in r["f"] for r in pruned)
    version = latest_version(spark, scratch)
    # The report comes last; when it fails, every other table was already written.
    monkeypatch.setattr(delivery_store, "taste_by_age", lambda *a: spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("x")))
    with pytest.raises((PySparkException, Py4JError)):
        delivery_store.build_delivery(spark, folder, scratch, *batches, *now)
    assert latest_version(spark, scratch) == version and counts() == built
    assert refresh(spark.range(2), scratch, "stat_orders").count() == 2


def test_versions_may_go_on_from_an_existing_table(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/old")
    for total in (5, 7):
        publish_snapshot(spark, f"{scratch}/store", {}, appends={"t": spark.range(2)}, adopt={"t": f"{scratch}/old"})
        assert read_published(spark, f"{scratch}/store", "t").count() == total


def test_a_visitor_and_a_day_each_lie_in_few_files(spark, data_root, scratch):
    logs = read_table(spark, os.path.join(data_root, "sf0.1"), "user_logs")
    stored = user_logs.two_way_write(logs, f"{scratch}/logs", least_files=400)
    spans = stored.groupBy(F.input_file_name()).agg(F.min("visitor_uuid").alias("v0"), F.max("visitor_uuid").alias("v1"),
                                                    F.min("datetime").alias("t0"), F.max("datetime").alias("t1")).cache()
    files = spans.count()
    for visitor in [r[0] for r in logs.where("log_id % 40000 = 7").select("visitor_uuid").distinct().collect()]:
        if visitor != user_logs.DEFAULT_VISITOR:
            assert spans.where((F.col("v0") <= visitor) & (F.col("v1") >= visitor)).count() < files / 8
    assert spans.where("t0 < '2022-03-16' AND t1 >= '2022-03-15'").count() < files / 8
