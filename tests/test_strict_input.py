"""Malformed menus, payloads and lines fail the job that reads them."""

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from bizframe.functions.menus import parse_menu, price_int
from bizframe.plans import hr
from bizframe.sources.csv_lines import parse_csv_lines

FAILURES = (PySparkException, Py4JError)


@pytest.mark.parametrize("menu", ['{"a":{"b":1}} junk}', '{"a":{"b":1}}{"a":{"b":1}}', '{"a":{"b":1}},{"a":{"b":1}}',
                                  '{"a":{"b":1}}],[{}', '[{"a":{"b":1}}]', '{"a":1}', '{"a":null}', '{"a":{"b":null}}', "", " ", "null", "{"])
def test_malformed_menus_fail(spark, menu):
    with pytest.raises(FAILURES):
        spark.createDataFrame([(menu,)], "m string").select(parse_menu(F.col("m"))).collect()


@pytest.mark.parametrize("price", [" 450 ", "450.5", "", "4 5", "1e3", "true"])
def test_only_digits_are_a_price(spark, price):
    with pytest.raises(FAILURES):
        spark.createDataFrame([(price,)], "p string").select(price_int(F.col("p"))).collect()


def test_menus_keep_their_last_values(spark):
    rows = spark.createDataFrame([(' {"a":{"b":1,"b":"2"},"c":{}} ',), (None,)], "m string")
    assert [r[0] for r in rows.select(parse_menu(F.col("m"))).collect()] == [{"a": {"b": "2"}, "c": {}}, None]


@pytest.mark.parametrize("payload", [
    '{"employee_id":"a","rate_change":1}', '[{"employee_id":"a","rate_change":1}] x', '[{"employee_id":"a"}],[{"employee_id":"a"}]',
    '[{"employee_id":"a"}]],[[{"employee_id":"a"}]', "", " ", "null", "[1]", "[[]]", '[{"employee_id":"a","rate_change":"2.5"}]',
    '[{"employee_id":"a","rate_change":true}]', '[{"rate_change":1}]', '[{"employee_id":7,"rate_change":1}]', '[{"employee_id":"a"'])
def test_malformed_rate_changes_fail(spark, payload):
    with pytest.raises(FAILURES):
        hr.changes_from_json(spark.createDataFrame([(payload,)], "payload string")).collect()


def test_rate_changes_keep_missing_and_decimal_values(spark):
    payload = '[{"employee_id":"a","rate_change":2.5},{"employee_id":"b"},{"rate_change":null,"employee_id":"a"},{"employee_id":"c","rate_change":-3}]'
    rows = hr.changes_from_json(spark.createDataFrame([(payload,), ("[]",), (None,)], "payload string")).collect()
    assert [(r["pos"], r["employee_id"], r["rate_change"] and float(r["rate_change"])) for r in rows] == [
        (0, "a", 2.5), (1, "b", None), (2, "a", None), (3, "c", -3.0)]


def test_a_line_may_hold_any_number_of_quotes(spark):
    line = '"' + '""' * 100_000 + ',",7'
    found = parse_csv_lines(spark.createDataFrame([(line,)], "line string"), [("text", "string"), ("n", "int")]).first()
    assert found["text"] == '"' * 100_000 + "," and found["n"] == 7
