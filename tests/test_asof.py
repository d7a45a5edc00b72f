"""Values looked up as of each row's own date: rates, dish prices and menu prices."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from bizframe.operators.asof import latest_before
from bizframe.plans import cafe, payroll

DAY = dt.date(2022, 1, 1)


@pytest.mark.parametrize("period", ["week", "year"])
def test_latest_before_matches_a_search_per_row(spark, period):
    rng = random.Random(7)
    day = lambda: None if rng.random() < .05 else DAY + dt.timedelta(days=rng.randrange(120))
    key = lambda: rng.choice([None, "a", "a", "a", "b", "c"])
    left = [(n, key(), day()) for n in range(200)]
    right = [(n, key(), day(), None if rng.random() < .1 else n * 10) for n in range(60)]
    found = latest_before(spark.createDataFrame(left, "row int, who string, at date"),
                          spark.createDataFrame(right, "id int, who string, since date, value int"),
                          ["who"], "at", "since", "id", ["value"], period).collect()
    want = []
    for n, who, at in left:
        fits = [(since, i, value) for i, k, since, value in right if who and k == who and at and since and since <= at]
        want.append((n, who, at, max(fits, key=lambda f: f[:2])[2] if fits else None))
    assert sorted(map(tuple, found)) == sorted(want)


def test_hours_are_paid_at_the_rate_of_their_day(spark):
    employees = spark.createDataFrame([("e", "Ann", 1), ("f", "Bob", 1), ("g", "Cy", 1)], "id string, name string, rate int")
    history = spark.createDataFrame(
        [(1, "e", 1000, dt.date(2021, 5, 1)), (3, "e", 1200, dt.date(2022, 1, 10)), (2, "e", 9999, dt.date(2022, 1, 10)),
         (4, "f", None, DAY), (5, "g", 100, dt.date(2022, 2, 1))], "id long, employee_id string, rate int, from_date date")
    logs = [("e", dt.date(2022, 1, 9), 10), ("e", dt.date(2022, 1, 10), 10), ("f", DAY, 5), ("f", dt.date(2022, 2, 1), None),
            ("g", dt.date(2022, 2, 1), 161), ("g", dt.date(2022, 1, 31), 1), ("unknown", DAY, 3)]
    logs = spark.createDataFrame([(*row, False, False) for row in logs],
                                 "employee_id string, work_date date, work_hours int, required_review boolean, is_paid boolean")
    found = {(r["month"].month, r["id"]): (r["worked_hours"], r["salary"]) for r in payroll.payroll_by_history(employees, logs, history).collect()}
    assert found == {(1, "e"): (20, 22000), (1, "f"): (5, None), (2, "f"): (None, None), (2, "g"): (161, 20125), (1, "g"): (1, None)}


def test_prices_are_compared_with_the_menu_that_last_had_the_dish(spark):
    menus = ['{"x":{"tea":300}}', '{"x":{"tea":"300"}}', '{"x":{"tea":1,"tea":350}}', '{"x":{}, "y":{"tea":1}}', '{"x":{"tea":300}}']
    rows = [("c", DAY + dt.timedelta(days=k), m) for k, m in enumerate(menus)]
    found = cafe.menu_price_changes(spark.createDataFrame(rows + rows[:2], "cafe_name string, valid_from date, menu string")).collect()
    assert sorted((r["valid_from"].day, r["new_price"], r["old_from"].day, r["old_price"], r["category"]) for r in found) == [
        (3, 350, 2, 300, "x"), (5, 300, 3, 350, "x")]
