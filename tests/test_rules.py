"""Hand-computed cases for rules that the stored tables rarely touch."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from bizframe.functions.geodesy import vincenty_m
from bizframe.functions.menus import parse_menu
from bizframe.plans import cafe, hr, user_logs
from bizframe.streaming import runners

REPORT = "cafe_name string, type string, longitude double, latitude double, manager string, manager_phone string, report_date date"


def test_shared_phone_fails_every_report_on_managers(spark):
    reports = spark.createDataFrame(
        [("A", "bar", 37.0, 55.0, "Ann", "8 (900) 000-00-01", date(2023, 1, 1)),
         ("A", "bar", 37.0, 55.0, "Bob", "+7 900 000 00 01", date(2023, 1, 2))], REPORT)
    venues = spark.createDataFrame([("A",)], "restaurant_name string")
    with pytest.raises(Exception, match="shared by two names"):
        cafe.manager_tenure(reports, venues, cafe.managers(reports)).collect()


@pytest.mark.parametrize("menu", ["", "[]", "{", '{"Пицца": null}', '{"Пицца": {"a": null}}', '{"Пицца": {"a": 1}} more'])
def test_menus_that_are_not_priced_objects_fail(spark, menu):
    with pytest.raises(Exception):
        spark.createDataFrame([(menu,)], "m string").select(parse_menu(F.col("m"))).collect()


def test_fractional_rate_change(spark):
    staff = spark.createDataFrame([("a", "A", 1000)], "id string, name string, rate int")
    payload = spark.createDataFrame([('[{"employee_id": "a", "rate_change": 2.5}]',)], "payload string")
    assert hr.apply_rate_changes(staff, hr.changes_from_json(payload), skip_first=False)[0].first()["rate"] == 1025
    broken = spark.createDataFrame([('[{"employee_id": "a", "rate_change": ',)], "payload string")
    with pytest.raises(Exception):
        hr.changes_from_json(broken).collect()


def test_closing_a_project_whose_hours_are_all_unknown(spark):
    projects = spark.createDataFrame([("p", 40, True)], "id string, estimated_time int, is_active boolean")
    logs = spark.createDataFrame([("p", "a", None), ("p", "b", None)], "project_id string, employee_id string, work_hours int")
    outcome, _, bonus = hr.close_projects(projects, logs, projects.select("id"), "2024-01-01")
    assert (outcome.first()["bonus_hours"], outcome.first()["bonus_rows"]) == (16, 2)
    assert sorted((r["employee_id"], r["work_hours"]) for r in bonus.collect()) == [("a", 16), ("b", 16)]


def test_distances_of_nearly_antipodal_points(spark):
    # Checked against the least sum of two well-conditioned halves over all points halfway.
    cases = [(0.0, 0.0, 180.0, 0.0, 20003931.4586), (0.0, 0.0, 179.7, 0.0, 19995624.8900),
             (0.0, 40.0, 180.0, -40.0, 20003931.4586), (-179.0, 5.0, 179.0, 5.0, None), (10.0, 90.0, 30.0, -90.0, 20003931.4586),
             (0.0, 18.0, 179.4, -17.3, 19912247.6471), (10.0, -52.0, -170.7, 52.2, 19960328.5940)]
    df = spark.createDataFrame(cases, "x1 double, y1 double, x2 double, y2 double, want double")
    got = df.select(vincenty_m(*map(F.col, ("x1", "y1", "x2", "y2"))).alias("d"), "want").collect()
    assert all(r["want"] is None or abs(r["d"] - r["want"]) < 1e-3 for r in got), got
    assert 221_000 < got[3]["d"] < 223_000  # over the date line, not around the world


def test_streams_read_tables_stored_as_folders(spark, sf01, scratch):
    for name in ("employees", "user_logs"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert runners.rate_history_stream_job(spark, scratch).count() == spark.read.parquet(f"{sf01}/employees.parquet").count()
    assert runners.log_ingest_stream_job(spark, scratch).count() == runners.log_ingest_stream_job(spark, sf01).count()


def test_budget_is_used_up_on_the_third_day(spark):
    projects = spark.createDataFrame([("p", 20, True), ("q", None, None), ("r", 5, True)],
                                     "id string, estimated_time int, is_active boolean")
    logs = spark.createDataFrame([("p", date(2023, 1, d), 8) for d in (1, 2, 3)] + [("p", date(2023, 1, 4), None)],
                                 "project_id string, work_date date, work_hours int")
    found = {r["id"]: (r["spent_hours"], r["overrun_hours"], r["exhausted_on"]) for r in
             hr.project_budget(projects, logs).collect()}
    assert found == {"p": (24, 4, date(2023, 1, 3)), "q": (0, None, None), "r": (0, 0, None)}


def test_a_visit_runs_past_midnight_and_ends_after_a_pause(spark):
    start = datetime(2023, 1, 1, 23, 0)
    minutes = [0, 30, 59, 80, 111, 111]  # made-up events: only the last gap is longer than half an hour
    rows = [("v", None if k else "u", "payment" if k == 2 else "view", start + timedelta(minutes=m), start.date(), k)
            for k, m in enumerate(minutes)]
    logs = spark.createDataFrame(rows + rows[:2], "visitor_uuid string, user_id string, event string, "
                                                  "datetime timestamp_ntz, log_date date, log_id long")
    found = sorted(tuple(r)[1:] for r in user_logs.sessions(logs).collect())
    assert found == [(start, start + timedelta(minutes=80), 4, 1, True),
                     (start + timedelta(minutes=111), start + timedelta(minutes=111), 2, 0, False)]
