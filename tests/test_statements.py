"""Each job against its SQL statement, run by DuckDB over the same stored tables."""

import decimal
import math
import os

import duckdb
import pytest

from bizframe.plans import cafe, payroll


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def as_set(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restaurant_dimension_with_menu_map(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = cafe.restaurants_job(spark, folder).collect()
    want = duck(folder).execute(cafe.RESTAURANTS_SQL).fetchall()
    assert len(got) > 0 and as_set(got) == as_set(want)


def test_odd_tables_daily_sales(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert as_set(cafe.daily_sales_job(spark, odd).collect()) == as_set(duck(odd).execute(cafe.SALES_SQL).fetchall())
