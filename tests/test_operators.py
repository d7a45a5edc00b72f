import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from bizframe.operators.keys import dense_keys, new_keys_only, stable_uuid
from bizframe.operators.quality import duplicate_keys, orphan_keys, rule_violations
from bizframe.operators.relational import latest_per_key, not_in_count, ranked_top


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=0, max_size=60), st.integers(1, 6))
def test_dense_keys_are_dense_and_ordered(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, u int")
    rows = dense_keys(df, ["v", "u"], "id", start=10, partitions=parts).collect()
    ids = sorted(r["id"] for r in rows)
    assert ids == list(range(11, 11 + len(values)))
    by_id = [(r["v"], r["u"]) for r in sorted(rows, key=lambda r: r["id"])]
    assert by_id == sorted(by_id)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "v int, u int")
    a = {(r["v"], r["u"]): r["id"] for r in dense_keys(df, ["v", "u"], partitions=1).collect()}
    b = {(r["v"], r["u"]): r["id"] for r in dense_keys(df.repartition(5), ["v", "u"], partitions=7).collect()}
    assert a == b


def test_stable_uuid_shape_and_repeatability(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    one = [r[0] for r in df.select(stable_uuid("k", namespace="x")).collect()]
    two = [r[0] for r in df.select(stable_uuid("k", namespace="x")).collect()]
    assert one == two and len(set(one)) == 3
    assert all(len(u) == 36 and u.count("-") == 4 for u in one)


def test_new_keys_only_matches_null_to_null(spark):
    target = spark.createDataFrame([("a", None), ("b", "1")], "x string, y string")
    incoming = spark.createDataFrame([("a", None), ("b", "2"), ("c", None)], "x string, y string")
    got = sorted(tuple(r) for r in new_keys_only(target, incoming, ["x", "y"]).collect())
    assert got == [("b", "2"), ("c", None)]


def test_latest_per_key_keeps_ties_and_repeats(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 3, 20), (1, 4, 20), (1, 4, 20), (2, 5, None), (2, 6, 5)],
                               "k int, s int, t int")
    got = sorted((r["k"], r["s"]) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == [(1, 3), (1, 4), (1, 4), (2, 6)]


@pytest.mark.parametrize("values, expected", [
    ([1, 2], 2),        # rows 3, 4 and a NULL row: only 3 and 4 count
    ([1, None], 0),     # a NULL among the values makes every test unknown
    ([], 5),            # an empty set keeps every row, NULL included
])
def test_not_in_count_has_sql_semantics(spark, values, expected):
    left = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "k int")
    right = spark.createDataFrame([(v,) for v in values], "k int")
    assert not_in_count(left, "k", right, "k").first()["count"] == expected


def test_rule_violations_null_passes(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, h int")
    got = rule_violations(df, {"big": F.col("h") > 10, "missing": F.col("h").isNull()}, ["id"]).collect()
    assert sorted((r["id"], r["rule"]) for r in got) == [(2, "missing"), (3, "big")]


def test_orphans_and_duplicates(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "p int")
    parent = spark.createDataFrame([(1,), (2,)], "p int")
    got = orphan_keys(child, F.col("p"), parent, F.col("p"), "rel").collect()
    assert [(r["relation"], r["key"], r["rows"]) for r in got] == [("rel", "9", 2)]
    assert duplicate_keys(child, ["p"]).where("p = 9").first()["rows"] == 2


def test_ranked_top_keeps_ties(spark):
    df = spark.createDataFrame([("t", m) for m in (9, 8, 7, 7, 6)], "g string, m int")
    got = ranked_top(df, ["g"], [F.col("m").desc()], 3).collect()
    assert sorted(r["m"] for r in got) == [7, 7, 8, 9]
