"""Reports on a few rows whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bizframe.plans import cafe, cars, hr

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales; Cora bought the same car twice.
    rows = [(1, "Lumo Lumo Air, blue", None, "100.00", D(2022, 1, 5), "cora dane", "+1 5", 0, " Norway"),
            (2, "Lumo Lumo Air, red", None, "200.00", D(2022, 1, 9), "cora dane", "+1 5", 50, "norway"),
            (3, "Veld X3, red", 7.1, "40.01", D(2022, 2, 1), "Ed Fox", "+44 7", 20, None),
            (4, "Veld X3, red", 7.1, "40.02", D(2021, 2, 1), "Ed Fox", "+44 8", 100, None)]
    return spark.createDataFrame(
        [(line, line, auto, None if gc is None else Decimal(str(gc)), Decimal(price), day, who, phone, off, origin)
         for line, auto, gc, price, day, who, phone, off, origin in rows],
        "line_id long, id int, auto string, gasoline_consumption decimal(3,1), price decimal(9,2), date date,"
        " person_name string, phone string, discount smallint, brand_origin string")


def test_car_tables(sales):
    t = {name: df.collect() for name, df in cars.normalise(sales.where("line_id <> 1")).items()}
    assert [(r["id"], r["name"], r["country"]) for r in sorted(t["brand"])] == [(1, "LUMO", 1), (2, "VELD", None)]
    assert [(r["id"], r["name"], r["brand"]) for r in sorted(t["cars"])] == [(1, "Air", 1), (2, "X3", 2)]
    assert [(r["id"], r["first_name"], r["phone"]) for r in sorted(t["clients"])] == [
        (1, "Ed", "+44 7"), (2, "Ed", "+44 8"), (3, "Cora", "+1 5")]
    assert sorted((r["id"], r["source_line_id"], r["car"], r["color"], r["client"]) for r in t["invoice"]) == [
        (1, 4, 2, 1, 2), (2, 2, 1, 1, 3), (3, 3, 2, 1, 1)]


@pytest.mark.parametrize("build", [cars.normalise, cars.report_tables])
def test_car_reports_need_no_numbers(sales, build):
    t = build(sales.withColumn("brand_origin", F.upper(F.trim("brand_origin"))))
    mean = cars.avg_price_brand_year(t["cars"], t["invoice"], t["brand"]).collect()
    assert sorted(map(tuple, mean)) == [("LUMO", 2022, Decimal("150.00")), ("VELD", 2021, Decimal("40.02")),
                                        ("VELD", 2022, Decimal("40.01"))]
    lists = cars.cars_by_client(t["invoice"], t["clients"], t["cars"], t["brand"]).collect()
    assert sorted(map(tuple, lists)) == [("Cora Dane", "LUMO Air, LUMO Air"), ("Ed Fox", "VELD X3, VELD X3")]
    origin = [t["invoice"], t["cars"], t["brand"], t["country"]]
    assert [tuple(r) for r in cars.price_range_origin(*origin).collect()] == [
        ("NORWAY", Decimal("200.00"), Decimal("100.00"))]
    assert [tuple(r) for r in cars.price_range_origin(*origin, full_discount=True).collect()] == [
        ("NORWAY", Decimal("400.00"), Decimal("100.00"))]


def test_share_of_models_without_consumption(spark):
    models = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 2.0), ("d", 3.0)],
                                   "name string, gasoline_consumption float")
    assert cars.null_consumption_pct(models, as_share=True).first()[0] == 25.0
    assert cars.null_consumption_pct(models.limit(0), as_share=True).first()[0] is None


def test_manager_tenure_and_turnover(spark):
    # Made-up managers: two people are called Ann.
    reports = spark.createDataFrame([
        (D(2022, 1, 1), "A", "Ann", "8 (900) 1"), (D(2022, 3, 1), "A", "Ann", "8 (900) 1"),
        (D(2022, 2, 1), "A", "Bob", "8 (900) 3"), (D(2022, 2, 1), "B", "Ann", "8 (900) 2"),
        (D(2022, 2, 1), "no menu", "Bob", "8 (900) 3")],
        "report_date date, cafe_name string, manager string, manager_phone string")
    venues = spark.createDataFrame([("A",), ("B",)], "restaurant_name string")
    tenure = cafe.manager_tenure(reports, venues, cafe.managers(reports))
    assert sorted((r["restaurant_name"], r["manager_phone"], r["experience"]) for r in tenure.collect()) == [
        ("A", "+79001", "59"), ("A", "+79002", "59"), ("A", "+79003", "0"), ("B", "+79001", "0"), ("B", "+79002", "0")]
    assert [tuple(r) for r in cafe.manager_turnover(tenure).collect()] == [("A", 3), ("B", 2)]


def test_pizza_reports(spark):
    venues = spark.createDataFrame([
        ("A", "pizzeria", {"Пицца": {"Nord": "500", "Alba": "500"}}),
        ("B", "pizzeria", {"Пицца": {"Sol": "450"}, "Soup": {"x": "1", "y": "2", "z": "3"}}),
        ("C", "bar", {"Пицца": {"p": "900", "q": "1", "r": "2"}}), ("D", "pizzeria", {"Soup": {"x": "1"}})],
        "restaurant_name string, restaurant_type string, restaurant_menu map<string,map<string,string>>")
    assert [tuple(r) for r in cafe.largest_menu(venues).collect()] == [("A", 2)]
    assert sorted((r["name"], r["pizza_name"], r["price"]) for r in cafe.priciest_item(venues).collect()) == [
        ("A", "Alba", 500), ("B", "Sol", 450)]


def _users(spark, **changes):
    # A made-up user; every field is text as in the raw table.
    row = {"user_id": " 0A1B2C3D-0000-4000-8000-00000000000A ", "first_name": "Ann", "last_name": None, "city_id": " 7",
           "gender": "female", "birth_date": "1990-02-03 ", "registration_date": "2022-01-02 03:04:05"} | changes
    return spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))


def test_best_workers_merge_namesakes(spark):
    staff = spark.createDataFrame([("1", "Ann"), ("2", "Ann"), ("3", "Bob"), ("4", "Cy"), ("5", "Di")], "id string, name string")
    logs = spark.createDataFrame([("1", "p", 5), ("2", "p", 4), ("3", "p", 8), ("4", "p", None), ("5", "p", 8), ("3", "q", 99)],
                                 "employee_id string, project_id string, work_hours int")
    assert [tuple(r) for r in hr.best_workers(staff, logs, "p").collect()] == [("Cy", None), ("Ann", 9), ("Bob", 8)]


def test_ordinary_entries_are_paid_when_unflagged_ones_are_false(spark):
    asked = spark.createDataFrame([("e", "p", D(2023, 10, 2), 8, T(2023, 10, 2)), ("e", "p", D(2023, 10, 3), 20, T(2023, 10, 3))],
                                  "employee_id string, project_id string, work_date date, work_hours int, logged_at timestamp_ntz")
    staff = spark.createDataFrame([("e", "Ann", 1000)], "id string, name string, rate int")
    projects = spark.createDataFrame([("p", True)], "id string, is_active boolean")

    def paid(**option):
        logs = hr.log_work(asked, projects, **option).withColumn("is_paid", F.lit(False))
        return [r["salary"] for r in hr.payroll(staff, logs, "2023-10-01", "2023-10-31").collect()]

    assert paid() == [] and paid(unflagged=False) == [8000]


def test_history_of_changed_rates_only(spark):
    staff = spark.createDataFrame([("a", "Ann", 500), ("b", "Bob", None)], "id string, name string, rate int")
    changes = spark.createDataFrame([(0, "a", -5), (1, "a", 10), (2, "a", 0)], "pos int, employee_id string, rate_change int")
    _, steps = hr.apply_rate_changes(staff, changes, skip_first=False)
    assert hr.rate_history(staff, steps, "2024-01-01").count() == 5
    got = hr.rate_history(staff, steps, "2024-01-01", only_changed=True).collect()
    assert sorted((r["employee_id"], r["step"], r["rate"]) for r in got) == [("a", 0, 500), ("a", 2, 550), ("b", 0, None)]


def test_rate_messages_apply_in_their_order(spark):
    texts = [(2, '[{"employee_id": "a", "rate_change": 100}]'),
             (1, '[{"employee_id": "a", "rate_change": -90}, {"employee_id": "a", "rate_change": 2.5}]')]
    changes = hr.changes_from_json(spark.createDataFrame(texts, "n int, payload string"), order="n")
    staff = spark.createDataFrame([("a", "Ann", 1000)], "id string, name string, rate int")
    # 1000 falls to the floor of 500, then 512.5 rounds to 513, then doubles.
    assert hr.apply_rate_changes(staff, changes, skip_first=False)[0].first()["rate"] == 1026
