import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bizframe.plans import cafe, cars, hr, user_logs

D = dt.date
T = dt.datetime


def test_rate_changes_fold_in_order_with_floor(spark):
    # Employees, ids and rates here and below are made up for the tests.
    emp = spark.createDataFrame([("e1", "Ann", 520), ("e2", "Bob", None), ("e3", "Cid", 1000)],
                                "id string, name string, rate int")
    changes = spark.createDataFrame([(0, "e3", 50), (1, "e1", -10), (2, "e1", 10), (3, "e2", 5)],
                                    "pos int, employee_id string, rate_change int")
    updated, steps = hr.apply_rate_changes(emp, changes, skip_first=True)
    rates = {r["id"]: r["rate"] for r in updated.collect()}
    assert rates == {"e1": 550, "e2": 500, "e3": 1000}     # first element skipped
    trail = sorted((r["employee_id"], r["step"], r["rate"]) for r in steps.collect())
    assert trail == [("e1", 1, 500), ("e1", 2, 550), ("e2", 1, 500)]
    hist = hr.rate_history(emp, steps, "2024-01-01").where("employee_id = 'e1'").collect()
    assert sorted((r["step"], r["rate"]) for r in hist) == [(0, 520), (1, 500), (2, 550)]


def test_index_rates(spark):
    emp = spark.createDataFrame([("a", "A", 1000), ("b", "B", 2000), ("c", "C", 3000), ("d", "D", None)],
                                "id string, name string, rate int")
    got = {r["id"]: r["rate"] for r in hr.index_rates(emp, 10).collect()}
    assert got == {"a": 1120, "b": 2200, "c": 3300, "d": None}


def test_close_projects_bonus_rules(spark):
    logs = spark.createDataFrame(
        [(f"w{w}", p, D(2023, 1, 1), 15, False, True, T(2023, 1, 1)) for p in ("p1", "p2", "p3", "p4", "p5")
         for w in range(4)],
        "employee_id string, project_id string, work_date date, work_hours int, required_review boolean,"
        " is_paid boolean, logged_at timestamp_ntz")
    projects = spark.createDataFrame([("p1", 100, True), ("p2", 1000, True), ("p3", 61, None), ("p4", 60, True),
                                      ("p5", None, True), ("p6", 10, False), ("p7", 50, True)],
                                     "id string, estimated_time int, is_active boolean")
    outcome, new_projects, bonus = hr.close_projects(projects, logs, projects.select("id"), "2024-01-01")
    got = {r["id"]: (r["bonus_hours"], r["bonus_rows"], r["notice"]) for r in outcome.collect()}
    assert got == {"p1": (7, 4, None), "p2": (16, 4, None), "p3": (0, 4, None), "p4": (None, 0, None),
                   "p5": (None, 0, None), "p6": (None, 0, "Project closed"), "p7": (None, 0, None)}
    assert bonus.count() == 12 and bonus.where("work_hours = 0").count() == 4
    assert new_projects.where("is_active").count() == 0


def test_log_work_routes_requests(spark):
    req = spark.createDataFrame([
        ("e", "closed", D(2023, 5, 1), 8, T(2023, 5, 1, 10)),
        ("e", "open", D(2023, 5, 1), 30, T(2023, 5, 1, 10)),
        ("e", "open", D(2023, 5, 1), 17, T(2023, 5, 1, 10)),
        ("e", "open", D(2023, 4, 1), 8, T(2023, 5, 1, 10)),
        ("e", "open", D(2023, 5, 1), 8, T(2023, 5, 1, 10)),
        ("e", "unknown", D(2023, 5, 1), None, T(2023, 5, 1, 10))],
        "employee_id string, project_id string, work_date date, work_hours int, logged_at timestamp_ntz")
    projects = spark.createDataFrame([("closed", 1, False), ("open", 1, True)], "id string, estimated_time int, is_active boolean")
    got = [(r["accepted"], r["reason"], r["required_review"]) for r in hr.log_work(req, projects).collect()]
    assert sorted(got, key=repr) == sorted([
        (False, "Project closed", None), (False, "Valid hour value: 1-24", None), (True, None, True),
        (True, None, True), (True, None, None), (True, None, None)], key=repr)


def test_payroll_overtime_multiplies_whole_pay(spark):
    emp = spark.createDataFrame([("a", "A", 1000), ("b", "B", 1000), ("c", "C", None)], "id string, name string, rate int")
    rows = [("a", D(2023, 10, 2), 160, False, False), ("b", D(2023, 10, 2), 161, False, False),
            ("c", D(2023, 10, 2), 10, False, False), ("a", D(2023, 10, 3), 5, None, False),
            ("a", D(2023, 11, 1), 5, False, False)]
    logs = spark.createDataFrame(rows, "employee_id string, work_date date, work_hours int, required_review boolean, is_paid boolean")
    got = {r["id"]: r["salary"] for r in hr.payroll(emp, logs, "2023-10-01", "2023-10-31").collect()}
    assert got == {"a": 160000, "b": 201250, "c": None}


def test_yearly_change_uses_previous_present_year(spark):
    sales = spark.createDataFrame([(D(2020, 5, 1), "v", Decimal("100.00")), (D(2022, 5, 1), "v", Decimal("110.00")),
                                   (D(2023, 5, 1), "v", Decimal("120.00"))],
                                  "date date, restaurant_name string, avg_check decimal(6,2)")
    rest = spark.createDataFrame([("v", "bar")], "restaurant_name string, restaurant_type string")
    got = {r["year"]: r["diff_to_prev_year"] for r in cafe.yearly_change(sales, rest, 2023).collect()}
    assert got == {2020: None, 2022: Decimal("10.00")}


def test_daily_sales_latest_report_wins(spark):
    rep = spark.createDataFrame([
        (D(2022, 1, 1), "v", Decimal("10.00"), T(2022, 1, 1, 20)),
        (D(2022, 1, 1), "v", Decimal("12.00"), T(2022, 1, 3, 9)),
        (D(2022, 1, 2), "v", None, T(2022, 1, 2, 20)),
        (D(2022, 1, 2), "v", Decimal("5.00"), T(2022, 1, 2, 20))],
        "report_date date, cafe_name string, avg_check decimal(6,2), received_at timestamp_ntz")
    rest = spark.createDataFrame([("v",)], "restaurant_name string")
    got = {r["date"]: r["avg_check"] for r in cafe.daily_sales(rep, rest).collect()}
    assert got == {D(2022, 1, 1): Decimal("12.00"), D(2022, 1, 2): Decimal("5.00")}


def test_null_consumption_formula_is_a_product(spark):
    models = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 2.0), ("d", 3.0)], "name string, gasoline_consumption float")
    got = cars.null_consumption_pct(models).first()[0]
    assert abs(got - 0.04) < 1e-6


def test_price_range_integer_division_formula(spark):
    inv = spark.createDataFrame([(1, Decimal("99.00"), 40), (1, Decimal("99.00"), 100)],
                                "car int, price decimal(9,2), discount smallint")
    model = spark.createDataFrame([(1, 1)], "id int, brand smallint")
    brand = spark.createDataFrame([(1, 1)], "id smallint, country smallint")
    country = spark.createDataFrame([(1, "X")], "id smallint, name string")
    r = cars.price_range_origin(inv, model, brand, country).first()
    assert (r["price_max"], r["price_min"]) == (Decimal("100.00"), Decimal("99.00"))


def test_day_logs_two_forms(spark):
    logs = spark.createDataFrame([("v", None, "e", T(2022, 3, 14, 23), D(2022, 3, 15), 1),
                                  ("v", None, "e", T(2022, 3, 15, 1), D(2022, 3, 17), 2)],
                                 "visitor_uuid string, user_id string, event string, datetime timestamp_ntz, log_date date, log_id long")
    assert [r["log_id"] for r in user_logs.day_logs(logs, "2022-03-15", "datetime").collect()] == [2]
    assert [r["log_id"] for r in user_logs.day_logs(logs, "2022-03-15", "log_date").collect()] == [1]


def test_client_dimension_capitalises_and_keeps_phones_apart(spark):
    # Names and phone numbers are made up for the test.
    sales = spark.createDataFrame([(1, "dr. anna-maria o'varra", "+1 1"), (2, "Anna-Maria O'VARRA", "+1 1"),
                                   (3, "bo ek", "+7 2"), (4, "Bo Ek", "+7 3"), (5, "x y", None)],
                                  "line_id long, person_name string, phone string")
    got = sorted((r["id"], r["first_name"], r["last_name"], r["phone"]) for r in cars.clients(sales).collect())
    assert [g[1:] for g in got] == [("Anna-Maria", "O'Varra", "+1 1"), ("Bo", "Ek", "+7 3"),
                                    ("Bo", "Ek", "+7 2"), ("Dr.", "O'Varra", "+1 1"), ("X", "Y", None)]
    assert [g[0] for g in got] == [1, 2, 3, 4, 5]


def test_report_corrections_first_and_final(spark):
    rep = spark.createDataFrame([
        (D(2022, 1, 1), "v", Decimal("10.00"), T(2022, 1, 1, 20)),
        (D(2022, 1, 1), "v", Decimal("12.00"), T(2022, 1, 3, 9)),
        (D(2022, 1, 2), "v", Decimal("5.00"), T(2022, 1, 2, 20)),
        (D(2022, 1, 2), "v", Decimal("5.00"), T(2022, 1, 2, 20)),
        (D(2022, 1, 3), "v", None, T(2022, 1, 3, 20)),
        (D(2022, 1, 3), "v", Decimal("7.00"), T(2022, 1, 3, 20)),
        (D(2022, 1, 4), "v", Decimal("8.00"), T(2022, 1, 4, 20)),
        (D(2022, 1, 4), "v", None, T(2022, 1, 5, 20))],
        "report_date date, cafe_name string, avg_check decimal(6,2), received_at timestamp_ntz")
    got = {r["report_date"]: (r["first_check"], r["final_check"], r["rows"]) for r in cafe.report_corrections(rep).collect()}
    assert got == {D(2022, 1, 1): (Decimal("10.00"), Decimal("12.00"), 2),
                   D(2022, 1, 3): (None, Decimal("7.00"), 2),
                   D(2022, 1, 4): (Decimal("8.00"), None, 2)}


def test_rate_changes_from_json_payload(spark):
    # A made-up change request for the test, as a JSON array in one column.
    payload = spark.createDataFrame(
        [('[{"employee_id": "a", "rate_change": 10}, {"employee_id": "a", "rate_change": -5},'
          ' {"employee_id": "b", "rate_change": 20}, {"employee_id": "c"}]',)], "payload string")
    changes = hr.changes_from_json(payload)
    assert [tuple(r) for r in changes.orderBy("pos").collect()] == [
        (0, "a", 10), (1, "a", -5), (2, "b", 20), (3, "c", None)]
    emp = spark.createDataFrame([("a", "A", 1000), ("b", "B", 1000), ("c", "C", 900)],
                                "id string, name string, rate int")
    updated, _ = hr.apply_rate_changes(emp, changes, skip_first=True)
    # The first element is skipped; a missing change gives the 500 floor.
    assert {r["id"]: r["rate"] for r in updated.collect()} == {"a": 950, "b": 1200, "c": 500}
