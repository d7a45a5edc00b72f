import datetime as dt

import pytest
from pyspark.sql import functions as F

from bizframe.operators.rows import (column_defaults, current_versions, extract_dimension, lookup_unique,
                                     ordered_fold, route_rows, update_where, valid_versions)

D = dt.date


def test_column_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    out = column_defaults(df, {"b": F.lit(7), "c": F.lit(9)}).first()
    assert (out["a"], out["b"], out["c"]) == (1, None, 9)


def test_update_where_leaves_null_conditions_alone(spark):
    df = spark.createDataFrame([(1, True), (2, None), (3, False)], "v int, flag boolean")
    got = sorted(tuple(r) for r in update_where(df, F.col("flag"), {"v": F.lit(0)}).collect())
    assert got == [(0, True), (2, None), (3, False)]


def test_route_rows_first_reason_wins_and_null_passes(spark):
    df = spark.createDataFrame([(0,), (30,), (-1,), (None,), (5,)], "h int")
    out = route_rows(df, [("negative", F.col("h") < 0), ("range", ~F.col("h").between(1, 24))])
    assert sorted((r["h"], r["reason"]) for r in out.collect() if r["h"] is not None) == [
        (-1, "negative"), (0, "range"), (5, None), (30, "range")]
    assert out.where("h IS NULL").first()["reason"] is None


def test_ordered_fold_applies_steps_in_order(spark):
    changes = spark.createDataFrame([("a", 2, 10), ("a", 1, 5), ("b", 1, 1)], "k string, pos int, v int")
    start = spark.createDataFrame([("a", 100), ("b", None), ("c", 1)], "k string, s int")
    out = ordered_fold(changes, "k", "pos", "v", start, "s",
                       lambda acc, v: F.coalesce(acc, F.lit(0)) * 2 + v)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 205), ("a", 2, 420), ("b", 1, 1)]


def test_lookup_unique(spark):
    fact = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    assert sorted(tuple(r) for r in lookup_unique(fact, dim, ["k"], "v", "v").collect()) == [
        (1, "x"), (2, "y"), (3, None)]
    with pytest.raises(Exception):
        lookup_unique(fact, dim, ["k"], "v", "v", required=True).collect()
    twice = dim.unionByName(spark.createDataFrame([(1, "z")], "k int, v string"))
    with pytest.raises(Exception):
        lookup_unique(fact, twice, ["k"], "v", "v").collect()


def test_extract_dimension(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "s string")
    assert [tuple(r) for r in extract_dimension(df, F.upper("s"), "name").orderBy("id").collect()] == [
        (1, "A"), (2, "B")]


def test_versions(spark):
    df = spark.createDataFrame([([(1, D(2020, 1, 1), D(2020, 12, 31)), (2, D(2020, 12, 31), None),
                                  (3, D(2021, 6, 1), D(2021, 6, 30))],)],
                               "p array<struct<price:int, date_begin:date, date_end:date>>")
    row = df.select(F.transform(valid_versions(F.col("p"), F.lit(D(2020, 12, 31))), lambda v: v["price"]).alias("a"),
                    F.transform(current_versions(F.col("p")), lambda v: v["price"]).alias("b")).first()
    assert row["a"] == [1, 2] and row["b"] == [2]
