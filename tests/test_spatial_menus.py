import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from bizframe.functions.geodesy import vincenty_m
from bizframe.functions.menus import parse_menu
from bizframe.operators.spatial import closest_pair, cover, pairs_within, points_in_polygons

POINT = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])
SHAPES = StructType([StructField("district", StringType()),
                     StructField("geometry", ArrayType(ArrayType(ArrayType(POINT))))])


def geodesic(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    return [r[0] for r in df.select(vincenty_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]


def test_vincenty_known_values(spark):
    got = geodesic(spark, [(0.0, 0.0, 1.0, 0.0), (37.6, 55.7, 37.6, 55.7), (0.0, 0.0, 0.0, 1.0)])
    assert round(got[0], 3) == 111319.491
    assert got[1] == 0.0
    assert abs(got[2] - 110574.389) < 0.01


def test_menu_parse_last_key_wins_and_numbers_as_text(spark):
    df = spark.createDataFrame([('{"Пицца": {"A": 1, "B": "2", "A": 3}, "Напитки": {}}',)], "m string")
    menu = df.select(parse_menu(F.col("m")).alias("m")).first()["m"]
    assert menu["Пицца"] == {"A": "3", "B": "2"} and menu["Напитки"] == {}


@pytest.mark.parametrize("doc", ['[1, 2]', '{"Пицца": [1]}', '{"Пицца": 5}'])
def test_menu_that_is_not_objects_fails(spark, doc):
    df = spark.createDataFrame([(doc,)], "m string")
    with pytest.raises(Exception):
        df.select(parse_menu(F.col("m"))).collect()


def _square(x0, y0, x1, y1):
    return [[[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]]


def test_point_in_polygon_excludes_edges_and_holes(spark):
    shapes = spark.createDataFrame([
        ("A", _square(0.0, 0.0, 1.0, 1.0)),
        ("B", [[[(2.0, 0.0), (4.0, 0.0), (4.0, 2.0), (2.0, 2.0), (2.0, 0.0)],
                [(2.5, 0.5), (3.5, 0.5), (3.5, 1.5), (2.5, 1.5), (2.5, 0.5)]]]),
    ], SHAPES)
    points = spark.createDataFrame([("in_a", 0.5, 0.5), ("edge_a", 1.0, 0.5), ("corner", 0.0, 0.0),
                                    ("in_b", 2.2, 1.0), ("hole", 3.0, 1.0), ("out", 9.0, 9.0)],
                                   "name string, lon double, lat double")
    got = sorted(tuple(r) for r in points_in_polygons(points, shapes, "district", "geometry", cell_deg=0.3)
                 .select("name", "district").collect())
    assert got == [("in_a", "A"), ("in_b", "B")]


def _brute(points, spark):
    rows = [(a, b) for a, b in itertools.combinations(points, 2) if a[1] == b[1] and a[0] != b[0]]
    if not rows:
        return []
    dist = geodesic(spark, [(a[2], a[3], b[2], b[3]) for a, b in rows])
    out = []
    for (a, b), d in zip(rows, dist):
        n1, n2 = sorted([a[0], b[0]])
        out.append((n1, n2, a[1], d))
    return out


def _venues(seed, n, coincident=False):
    # Made-up venue points for the test, clustered around one city.
    rnd = random.Random(seed)
    pts = [(f"v{i:03d}", rnd.choice(["bar", "cafe"]), 37.6 + rnd.uniform(-0.01, 0.01),
            55.7 + rnd.uniform(-0.01, 0.01)) for i in range(n)]
    if coincident:
        pts.append(("zz_twin", pts[0][1], pts[0][2], pts[0][3]))
    return pts


@pytest.mark.parametrize("seed, coincident", [(1, False), (2, False), (3, True)])
def test_grid_distance_joins_equal_brute_force(spark, seed, coincident):
    pts = _venues(seed, 40, coincident)
    df = spark.createDataFrame(pts, "name string, type string, lon double, lat double")
    brute = _brute(pts, spark)
    want = sorted((a, b, t) for a, b, t, d in brute if d <= 300)
    got = sorted((r["name1"], r["name2"], r["type"]) for r in pairs_within(df, "type", "name", 300.0).collect())
    assert got == want
    best = min(brute, key=lambda r: (r[3], r[0], r[1]))
    row = closest_pair(df, "type", "name").first()
    assert (row["name1"], row["name2"], row["type"]) == best[:3]
    assert math.isclose(row["distance"], best[3], abs_tol=1e-6)


def test_closest_pair_empty_without_two_of_a_type(spark):
    df = spark.createDataFrame([("a", "bar", 37.6, 55.7), ("b", "cafe", 37.7, 55.8)],
                               "name string, type string, lon double, lat double")
    assert closest_pair(df, "type", "name").count() == 0


def test_point_in_multipolygon(spark):
    shapes = spark.createDataFrame([
        ("M", [[[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]],
               [[(5.0, 5.0), (6.0, 5.0), (6.0, 6.0), (5.0, 6.0), (5.0, 5.0)]]]),
    ], SHAPES)
    points = spark.createDataFrame([("p1", 0.5, 0.5), ("p2", 5.5, 5.5), ("p3", 3.0, 3.0)],
                                   "name string, lon double, lat double")
    got = sorted(r["name"] for r in points_in_polygons(points, shapes, "district", "geometry", cell_deg=1.0).collect())
    assert got == ["p1", "p2"]


def _ring(rng, x, y, radius, corners):
    points = [(x + radius * rng.uniform(.4, 1) * math.cos(2 * math.pi * k / corners),
               y + radius * rng.uniform(.4, 1) * math.sin(2 * math.pi * k / corners)) for k in range(corners)]
    return [*points, points[0]]


def test_shapes_of_all_sizes_contain_the_right_points(spark):
    rng = random.Random(11)
    data = [("country", [[_ring(rng, 60, 60, 50, 300), _ring(rng, 62, 58, 8, 7)]]), ("islands", [[_ring(rng, 30, 50, 3, 40)], [_ring(rng, 40, 50, 3, 5)]]),
            ("spot", [[_ring(rng, 37.61, 55.7, .004, 6)]]), ("none", []), ("square", _square(32.0, 48.0, 64.0, 64.0))]
    places = [(k, rng.uniform(10, 110), rng.uniform(10, 110)) for k in range(1500)]
    places += [(k, rng.uniform(37.6, 37.62), rng.uniform(55.69, 55.71)) for k in range(1500, 1800)] + [(1800, 32.0, 50.0), (1801, 48.0, 56.0)]

    def inside(x, y, rings):
        hits = [x < (x2 - x1) * (y - y1) / (y2 - y1) + x1 for r in rings for (x1, y1), (x2, y2) in itertools.pairwise(r) if (y1 > y) != (y2 > y)]
        return sum(hits) % 2 == 1

    want = {(k, name) for k, x, y in places for name, shape in data if inside(x, y, list(itertools.chain(*shape)))} - {(1800, "square")}
    for most in (10, 500):
        found = points_in_polygons(spark.createDataFrame(places, "k long, lon double, lat double"), spark.createDataFrame(data, SHAPES),
                                   "district", "geometry", most_cells=most).collect()
        assert len(found) == len(want) and {(r["k"], r["district"]) for r in found} == want


def test_large_shapes_are_mostly_whole_cells():
    ring = [(60 + 20 * math.cos(k / 50 * math.pi), 50 + 20 * math.sin(k / 50 * math.pi)) for k in range(101)]
    cells = cover(np.array([[*a, *b] for a, b in itertools.pairwise(ring)]), .05, 500)
    assert len(cells) <= 500 and sum(4.0 ** size for size, _, _, whole in cells if whole) > .7 * sum(4.0 ** size for size, *_ in cells)
