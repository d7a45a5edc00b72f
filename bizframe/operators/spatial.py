"""Spatial joins expressed as equi-joins on grid cells plus an exact test.

Spark has no spatial index, so both joins first put points and shapes on a
grid and join on the cell key (a hash or sort-merge equi-join that Catalyst
distributes), then run the exact predicate only on the candidates:

* ``points_in_polygons``: each shape is covered by large cells inside and small ones
  along its outline, so every (point, shape) pair meets at most once; the exact
  test is even-odd ray casting with points on an edge excluded.
* ``pairs_within`` / ``closest_pair``: points are bucketed in Earth-centred
  coordinates (metres).  A chord is never longer than the geodesic, so two
  points closer than the cell width always sit in neighbouring cells.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizframe.functions.geodesy import ecef, vincenty_m
from bizframe.operators.relational import with_scalars

_NEIGHBOURS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


# --------------------------------------------------------------------------- point in polygon

def _edges_crossed(px: Column, py: Column, ring: Column) -> Column:
    """Number of ring edges crossed by the ray from (px, py) towards +lon."""
    n = F.size(ring)

    def crossing(i: Column) -> Column:
        a, b = ring[i], ring[i + 1]
        x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
        straddles = (y1 > py) != (y2 > py)
        x_at = (x2 - x1) * (py - y1) / (y2 - y1) + x1
        return F.when(straddles & (px < x_at), 1).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), n - 2), F.lit(0), lambda acc, i: acc + crossing(i))


def _on_edge(px: Column, py: Column, ring: Column) -> Column:
    """True when (px, py) lies on one of the ring's edges."""
    n = F.size(ring)

    def touches(i: Column) -> Column:
        a, b = ring[i], ring[i + 1]
        x1, y1, x2, y2 = a["lon"], a["lat"], b["lon"], b["lat"]
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        inside_box = (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2)) \
            & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
        return (cross == 0) & inside_box

    return F.exists(F.sequence(F.lit(0), n - 2), touches)


def strictly_inside(px: Column, py: Column, rings: Column) -> Column:
    """Even-odd containment over all rings (outer rings and holes); edges are outside."""
    crossings = F.aggregate(rings, F.lit(0), lambda acc, r: acc + _edges_crossed(px, py, r))
    touching = F.exists(rings, lambda r: _on_edge(px, py, r))
    return (crossings % 2 == 1) & ~touching


def cover(edges: np.ndarray, smallest: float, most: int) -> list[tuple[int, int, int, bool]]:
    """Grid cells that cover the shape with these ``edges`` (x1, y1, x2, y2): (size, column, row, inside).

    A cell of size k is 2**k degrees wide.  Cells that no edge touches are kept whole,
    with ``inside`` set, or dropped; the others are cut into four, the largest first,
    until they are no wider than ``smallest`` or there are ``most`` cells.
    """
    low, high = edges.reshape(-1, 2).min(axis=0), edges.reshape(-1, 2).max(axis=0)
    size = math.ceil(math.log2(max(*(high - low), smallest, 2.0 ** -30)))
    first, last = np.floor(low / 2.0 ** size).astype(int), np.floor(high / 2.0 ** size).astype(int)
    cells = deque((size, x, y, edges) for x in range(first[0], last[0] + 1) for y in range(first[1], last[1] + 1))
    out = []
    while cells:
        size, x, y, near = cells.popleft()
        width = 2.0 ** size
        x0, y0, x1, y1 = x * width, y * width, (x + 1) * width, (y + 1) * width
        ax, ay, bx, by = near.T
        # An edge touches the cell if their boxes meet and the cell's corners aren't all on one side of it.
        sides = np.array([(bx - ax) * (cy - ay) - (by - ay) * (cx - ax) for cx in (x0, x1) for cy in (y0, y1)])
        slack = 1e-9 * (np.abs(sides).max(axis=0, initial=0) + 1e-9)
        near = near[(np.minimum(ax, bx) <= x1) & (np.maximum(ax, bx) >= x0) & (np.minimum(ay, by) <= y1) & (np.maximum(ay, by) >= y0)
                    & (sides.min(axis=0, initial=np.inf) <= slack) & (sides.max(axis=0, initial=-np.inf) >= -slack)]
        if not len(near):
            ax, ay, bx, by = edges.T
            cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
            across = (ay > cy) != (by > cy)
            at = ax[across] + (bx - ax)[across] * (cy - ay[across]) / (by - ay)[across]
            if np.count_nonzero(at > cx) % 2:
                out.append((size, x, y, True))
        elif width <= smallest or len(out) + len(cells) + 4 > most:
            out.append((size, x, y, False))
        else:
            cells.extend((size - 1, 2 * x + i, 2 * y + j, near) for i in (0, 1) for j in (0, 1))
    return out


def points_in_polygons(points: DataFrame, shapes: DataFrame, shape_key: str, geometry: str,
                       lon: str = "lon", lat: str = "lat", cell_deg: float = 0.05, most_cells: int = 500) -> DataFrame:
    """Pair every point with each shape that strictly contains it.

    ``geometry`` is ``array<polygon>``, a polygon ``array<ring>``, a ring a
    closed ``array<struct<lon,lat>>`` (first ring outer, others holes).
    Returns the point columns plus ``shape_key``.

    Every shape is covered by at most about ``most_cells`` cells of different sizes, down to
    ``cell_deg``.  Points meet the cells, not the shapes.  Those in a cell that lies inside its
    shape need no further test; only those near an outline are tested against its points.
    """
    rings = F.flatten(F.col(geometry))
    keyed = shapes.select(shape_key, rings.alias("__rings")).withColumn("__shape", F.xxhash64(shape_key, "__rings"))
    edges = F.flatten(F.transform("__rings", lambda r: F.transform(
        F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), lambda p, i: F.array(r[i]["lon"], r[i]["lat"], p["lon"], p["lat"]))))

    def covered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shape, found in zip(batch["__shape"], batch["edges"], strict=True):
                if found is not None and len(found):
                    cells = cover(np.array(found.tolist(), float).reshape(-1, 4), cell_deg, most_cells)
                    yield pd.DataFrame(cells, columns=["__size", "__cx", "__cy", "__inside"]).assign(__shape=shape)

    cells = (keyed.select("__shape", edges.alias("edges")).dropDuplicates(["__shape"])
             .mapInPandas(covered, "__size int, __cx long, __cy long, __inside boolean, __shape long"))
    # One row: the few sizes in use, at each of which a point lies in one cell.
    sizes = cells.agg(F.collect_set("__size").alias("__sizes"))
    width = F.pow(F.lit(2.0), F.col("__size"))
    px, py = F.col(lon), F.col(lat)
    located = (with_scalars(points, sizes).withColumn("__size", F.explode("__sizes")).drop("__sizes")
               .withColumn("__cx", F.floor(px / width)).withColumn("__cy", F.floor(py / width)))
    return (located.join(cells, ["__size", "__cx", "__cy"]).join(keyed, "__shape")
            .where(F.when(F.col("__inside"), F.lit(True)).otherwise(strictly_inside(px, py, F.col("__rings"))))
            .select(*points.columns, shape_key))


# --------------------------------------------------------------------------- distance joins

def _cell(df: DataFrame, width_m: float, lon: str, lat: str) -> DataFrame:
    x, y, z = ecef(F.col(lon), F.col(lat))
    return df.select("*", F.array(x, y, z).alias("__at"), F.floor(x / width_m).alias("__gx"), F.floor(y / width_m).alias("__gy"),
                     F.floor(z / width_m).alias("__gz"))


def _candidate_pairs(points: DataFrame, group: str, name: str, lon: str, lat: str, width_m: float,
                     chord_m: float | None = None) -> DataFrame:
    """Same-group pairs (name1 < name2) in the same or adjacent cells of width ``width_m``.

    Pairs more than ``chord_m`` apart in a straight line drop out before their
    distance on the ellipsoid is worked out.
    """
    base = _cell(points.select(group, name, lon, lat), width_m, lon, lat)
    left = base.select(F.col(group), F.col(name).alias("name1"), F.col(lon).alias("lon1"),
                       F.col(lat).alias("lat1"), F.col("__at").alias("at1"), "__gx", "__gy", "__gz")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in _NEIGHBOURS])
    right = base.select(F.col(group), F.col(name).alias("name2"), F.col(lon).alias("lon2"),
                        F.col(lat).alias("lat2"), F.col("__at").alias("at2"), F.explode(offsets).alias("o"),
                        "__gx", "__gy", "__gz").select(
        group, "name2", "lon2", "lat2", "at2", (F.col("__gx") + F.col("o.dx")).alias("__gx"),
        (F.col("__gy") + F.col("o.dy")).alias("__gy"), (F.col("__gz") + F.col("o.dz")).alias("__gz"))
    pairs = left.join(right, [group, "__gx", "__gy", "__gz"]).where(F.col("name1") < F.col("name2"))
    if chord_m is not None:
        apart = sum(F.pow(F.col("at1")[i] - F.col("at2")[i], 2) for i in range(3))
        pairs = pairs.where(apart <= (chord_m + 1e-3) ** 2)  # a millimetre for rounding
    return pairs.select("name1", "name2", group,
                        vincenty_m(F.col("lon1"), F.col("lat1"), F.col("lon2"), F.col("lat2")).alias("distance"))


def pairs_within(points: DataFrame, group: str, name: str, max_m: float, lon: str = "lon",
                 lat: str = "lat") -> DataFrame:
    """All same-group pairs (name1 < name2) at most ``max_m`` metres apart, with distance.

    Candidates come from adjacent cells only, so the work follows the number
    of close pairs, not the square of the group size.
    """
    return (_candidate_pairs(points, group, name, lon, lat, max(max_m, 1.0), chord_m=max_m)
            .where(F.col("distance") <= max_m))


def _best(pairs: DataFrame) -> DataFrame:
    return pairs.orderBy("distance", "name1", "name2").limit(1)


def closest_pair(points: DataFrame, group: str, name: str, lon: str = "lon", lat: str = "lat",
                 start_m: float = 1.0, growth: float = 8.0) -> DataFrame:
    """The single closest same-group pair (name1 < name2), ties by name1 then name2.

    Coincident points are resolved by grouping on the exact location: the
    best zero-distance pair of a location is its two smallest names, found by
    two aggregates, never by listing pairs.  Otherwise rounds of the grid
    join run with a growing cell width w.  A round whose best candidate lies
    within w has found the true closest pair (it is then in adjacent cells).
    Otherwise the closest distance exceeds w, so cells hold only a handful
    of points (no two are within w) and the round was linear in the input;
    the next width is the best distance seen (at most about 3.5 w, since
    candidates sit in adjacent cells) or ``growth`` times w if none was seen.
    Each round brings one row to the driver to decide whether to stop; the
    point set is cached for the rounds.
    """
    pts = (points.select(group, name, lon, lat)
           .where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).cache())
    try:
        loc = [group, lon, lat]
        first = pts.groupBy(*loc).agg(F.min(name).alias("name1"))
        second = (pts.join(first, loc).where(F.col(name) > F.col("name1"))
                  .groupBy(*loc, "name1").agg(F.min(name).alias("name2")))
        zero = second.select("name1", "name2", group, F.lit(0.0).alias("distance"))
        row = _best(zero).first()
        if row is not None:
            return _rows_frame(points, [row], group)
        width = start_m
        while True:
            row = _best(_candidate_pairs(pts, group, name, lon, lat, width)).first()
            if row is not None and row["distance"] <= width:
                return _rows_frame(points, [row], group)
            if width > 2.6e7:
                # Every same-group pair was a candidate: the best one is the answer.
                return _rows_frame(points, [row] if row is not None else [], group)
            width = max(row["distance"], width * 1.000001) if row is not None else width * growth
    finally:
        pts.unpersist()


def _rows_frame(points: DataFrame, rows: list, group: str) -> DataFrame:
    """A frame holding the chosen pair (at most one row)."""
    schema = f"name1 string, name2 string, {group} string, distance double"
    return points.sparkSession.createDataFrame(
        [(r["name1"], r["name2"], r[group], float(r["distance"])) for r in rows], schema)
