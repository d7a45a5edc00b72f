"""Worked examples for visitors, people, retention, status steps, dish pairs and discounts."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from bizframe.plans import audience, cars, delivery_trends


def log_rows(spark, rows):
    return spark.createDataFrame(rows, "visitor_uuid string, user_id string, datetime timestamp_ntz")


def test_active_visitors_follow_periods_across_empty_days(spark):
    def at(month, day):
        return dt.datetime(2022, month, day, 12)

    rows = [("a", None, at(5, 1)), ("a", None, at(5, 1)), ("a", None, at(5, 5)), ("b", None, at(5, 5)),
            ("c", None, at(5, 12)), ("c", None, at(6, 4)), (None, None, at(6, 5))]
    got = {r[0].isoformat()[5:]: tuple(r[1:]) for r in audience.active_visitors(log_rows(spark, rows)).collect()}
    assert got == {"05-01": (1, 1, 1), "05-05": (2, 2, 2), "05-12": (1, 1, 3), "06-04": (1, 1, 1), "06-05": (0, 1, 1)}


def people_by_hand(rows):
    """(visitor, person, visitors, users) by walking from visitor to account and back."""
    accounts, visitors = defaultdict(set), defaultdict(set)
    for visitor, user in rows:
        visitors[visitor] |= {user} - {None}
        if user is not None:
            accounts[user].add(visitor)
    out = {}
    for start in sorted(visitors):
        if start in out:
            continue
        found, used, open_ = {start}, set(), [start]
        while open_:
            for user in visitors[open_.pop()] - used:
                used.add(user)
                open_ += accounts[user] - found
                found |= accounts[user]
        out |= {v: (start, len(found), len(used)) for v in found}
    return {(v, *rest) for v, rest in out.items()}


def test_people_join_over_a_chain_of_accounts(spark):
    now = dt.datetime(2022, 5, 1)
    pairs = [("d", "u3"), ("b", "u1"), ("a", "u2"), ("c", "u1"), ("c", "u2"), ("c", None), ("c", "u2"), ("e", None),
             ("f", "U3"), ("g", "")]
    got = audience.people(log_rows(spark, [(v, u, now) for v, u in pairs])).collect()
    assert {tuple(r) for r in got} == people_by_hand(pairs) and len(got) == 7
    assert ("b", "a", 3, 2) in {tuple(r) for r in got}
    assert audience.people(log_rows(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_of_the_whole_log(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = audience.people_job(spark, folder).collect()
    logs = spark.read.parquet(os.path.join(folder, "user_logs.parquet")).where("visitor_uuid IS NOT NULL")
    assert {tuple(r) for r in got} == people_by_hand(map(tuple, logs.select("visitor_uuid", "user_id").collect()))


def test_retention_counts_calendar_months(spark):
    rows = [(" U1", dt.datetime(2022, 1, 31, 23), 10), ("u1 ", dt.datetime(2022, 2, 1), 5), ("u1", dt.datetime(2022, 2, 2), 5),
            ("u2", dt.datetime(2022, 1, 1), 1)]
    orders = spark.createDataFrame([(u, t, Decimal(c)) for u, t, c in rows],
                                   "user_id string, order_dt timestamp_ntz, final_cost decimal(14,2)")
    january = dt.date(2022, 1, 1)
    assert {tuple(r) for r in delivery_trends.retention(orders).collect()} == {(january, 0, 2, 2, 11), (january, 1, 2, 1, 10)}


def test_steps_back_are_transitions(spark):
    rows = [(1, 4, 0), (1, 3, 10), (1, 3, 10), (1, 4, 30), (None, 1, 0)]
    events = spark.createDataFrame([(o, s, dt.datetime(2022, 1, 1, 0, 0, t)) for o, s, t in rows],
                                   "order_id long, status_id int, status_dt timestamp_ntz")
    got = {tuple(r) for r in delivery_trends.status_transitions(events).collect()}
    assert got == {(4, 3, 1, 1, 10.0), (3, 4, 1, 1, 20.0), (4, None, 1, 1, None)}


def test_lift_of_a_pair(spark):
    # Ten orders: four hold dish 1, five hold dish 2, three hold both; dish 9 isn't in the catalogue.
    lines = [(o, 1) for o in range(4)] + [(o, 2) for o in range(1, 6)] + [(o, 3) for o in range(6, 10)] + [(0, 9), (1, 1)]
    items = spark.createDataFrame(lines, "order_id long, item long")
    dishes = spark.createDataFrame([(1, "soup"), (2, "soup"), (3, "tea")], "object_id long, name string")
    assert [tuple(r) for r in delivery_trends.dish_pairs(items, dishes).collect()] == [(1, 2, "soup", "soup", 3, 4, 5, 1.5)]


def test_discount_cost_skips_what_has_no_list_price(spark):
    day = dt.date(2022, 3, 1)
    rows = [(1, day, "1900.00", 5), (1, day, "10.00", 100), (1, day, None, 5), (1, day, "7.00", None), (1, None, "1.00", 0)]
    invoice = spark.createDataFrame([(c, d, p and Decimal(p), s) for c, d, p, s in rows],
                                    "car int, date date, price decimal(9,2), discount int")
    model = spark.createDataFrame([(1, 7)], "id int, brand int")
    brand = spark.createDataFrame([(7, "Lada")], "id int, name string")
    assert {tuple(r) for r in cars.discount_cost(invoice, model, brand).collect()} == {
        ("Lada", 2022, 1, Decimal("1900.00"), Decimal("100.00"), 3), ("Lada", None, 1, Decimal("1.00"), Decimal(0), 0)}
