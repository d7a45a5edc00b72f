import pytest
from pyspark.sql import functions as F

from bizframe.functions.text import initcap_runs
from bizframe.sources.csv_lines import parse_csv_lines
from bizframe.sources.snapshots import (KeyCheckFailed, adopt_tables, latest_version, publish_snapshot, read_added,
                                        read_published, refresh)

COLS = [("id", "int"), ("name", "string"), ("price", "decimal(9,2)"), ("day", "date")]


def lines(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id long, line string")


def test_initcap_runs(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("dr. anna-maria o'varra",), ("ÉLAN 2nd",), (None,)], "s string")
    got = [r[0] for r in df.select(initcap_runs(F.col("s"))).collect()]
    assert got == ["Dr. Anna-Maria O'Varra", "Élan 2nd", None]


def test_csv_quotes_and_null_token(spark):
    # Made-up export lines for the test.
    df = lines(spark, '1,"Brand X, red",10.50,2022-01-02', '2,"say ""hi""",null,2022-01-03',
               '3,"null",1,2022-01-04', '4,,2.00,2022-01-05')
    got = {r["id"]: r for r in parse_csv_lines(df, COLS, keep=["line_id"]).collect()}
    assert got[1]["name"] == "Brand X, red" and str(got[1]["price"]) == "10.50"
    assert got[2]["name"] == 'say "hi"' and got[2]["price"] is None
    assert got[3]["name"] == "null"          # a quoted null is text
    assert got[4]["name"] == ""              # an empty field is an empty string


@pytest.mark.parametrize("bad", ['1,a,2.0', '1,a,2.0,2022-01-01,extra', 'x,a,2.0,2022-01-01', '1,a,2.0,2022-13-01'])
def test_csv_bad_line_fails_the_load(spark, bad):
    with pytest.raises(Exception):
        parse_csv_lines(lines(spark, bad), COLS).collect()


def test_snapshot_publishes_only_when_checks_pass(spark, scratch):
    good = spark.createDataFrame([(1,), (2,)], "id int")
    out = publish_snapshot(spark, scratch, {"t": good},
                           lambda t: {"unique": t["t"].groupBy("id").count().where("count > 1")})
    assert [tuple(r) for r in out.collect()] == [("t", 2)]
    bad = spark.createDataFrame([(1,), (1,)], "id int")
    with pytest.raises(KeyCheckFailed):
        publish_snapshot(spark, scratch, {"t": bad},
                         lambda t: {"unique": t["t"].groupBy("id").count().where("count > 1")})
    assert read_published(spark, scratch, "t").count() == 2


def test_refresh_replaces_the_report_and_a_failed_one_keeps_it(spark, scratch):
    refresh(spark.range(3), scratch, "report")
    assert refresh(spark.range(5), scratch, "report").count() == 5
    with pytest.raises(Exception):
        refresh(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), scratch, "report")
    assert read_published(spark, scratch, "report").count() == 5


def test_append_to_an_adopted_table_shows_old_and_new_rows(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string").write.parquet(f"{scratch}/old")
    store = f"{scratch}/store"
    adopt_tables(spark, store, {"t": f"{scratch}/old"})
    first = latest_version(spark, store)
    new = spark.createDataFrame([(3,)], "id long")
    out = publish_snapshot(spark, store, {"other": spark.range(4)}, appends={"t": new})
    assert sorted(map(tuple, out.collect())) == [("other", 4), ("t", 3)]
    assert sorted(map(tuple, read_published(spark, store, "t").collect())) == [(1, "a"), (2, "b"), (3, None)]
    assert [tuple(r) for r in read_added(spark, store, "t").collect()] == [(3, None)]
    # A reader that keeps to one version sees neither the append nor the new table.
    assert read_published(spark, store, "t", first).count() == 2
    with pytest.raises(FileNotFoundError):
        read_published(spark, store, "other", first)
    assert spark.read.parquet(f"{scratch}/old").count() == 2


def test_append_fails_as_a_whole_when_a_key_breaks(spark, scratch):
    publish_snapshot(spark, scratch, {"a": spark.range(3), "b": spark.range(3)})
    with pytest.raises(KeyCheckFailed):
        publish_snapshot(spark, scratch, {}, lambda t: {"unique": t["a"].groupBy("id").count().where("count > 1")},
                         appends={"b": spark.range(3, 5), "a": spark.range(2, 4)})
    assert read_published(spark, scratch, "a").count() == read_published(spark, scratch, "b").count() == 3


def test_read_csv_files_declared_schema_fails_fast(spark, scratch):
    from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructField, StructType

    from bizframe.sources.csv_lines import read_csv_files
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("price", DecimalType(9, 2)), StructField("day", DateType())])
    good = f"{scratch}/good.csv"
    with open(good, "w", encoding="utf-8") as fh:
        # Made-up export for the test.
        fh.write('id,name,price,day\n1,"a, b",1.50,2022-01-01\n2,null,null,2022-01-02\n')
    rows = {r["id"]: r for r in read_csv_files(spark, good, schema).collect()}
    assert rows[1]["name"] == "a, b" and rows[2]["name"] is None and rows[2]["price"] is None
    bad = f"{scratch}/bad.csv"
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write("id,name,price,day\nx,a,1.0,2022-01-01\n")
    with pytest.raises(Exception):
        read_csv_files(spark, bad, schema).collect()
