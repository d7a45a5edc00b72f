"""Geodesy on the WGS84 ellipsoid as Spark Column expressions.

Distances use Vincenty's inverse formula (T. Vincenty, 1975), iterated
inside ``F.aggregate`` so each pair is solved JVM-side without a UDF.  Nearly
antipodal pairs, for which the iteration swings, are solved by bisection.  Earth-
centred (ECEF) coordinates give a chord length that never exceeds the
geodesic, which is what the grid joins use to prune candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A
_E2 = WGS84_F * (2 - WGS84_F)

_MAX_ITER = 20
_HALVINGS = 110
_EPS = 1e-12


def ecef(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Earth-centred x, y, z in metres of a point on the ellipsoid surface."""
    phi, lam = F.radians(lat), F.radians(lon)
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(_E2) * F.pow(F.sin(phi), 2))
    return (n * F.cos(phi) * F.cos(lam), n * F.cos(phi) * F.sin(lam),
            n * F.lit(1 - _E2) * F.sin(phi))


_FIELDS = ("lam", "done", "ss", "cs", "sa", "sig", "csa", "c2m")


def _with(acc: Column, **changes: Column) -> Column:
    """A copy of the iteration state with some fields replaced."""
    return F.struct(*[(changes[k] if k in changes else acc[k]).alias(k) for k in _FIELDS])


def _let(values: dict[str, Column], use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct of ``values``, each of which is computed once."""
    return F.transform(F.array(F.struct(*[v.alias(n) for n, v in values.items()])), use)[0]


def _longitude_term(p: Column) -> Column:
    """How far the longitude difference on the sphere exceeds that on the ellipsoid."""
    c = F.lit(WGS84_F / 16) * p["csa"] * (F.lit(4.0) + F.lit(WGS84_F) * (F.lit(4.0) - F.lit(3.0) * p["csa"]))
    return (F.lit(1.0) - c) * F.lit(WGS84_F) * p["sa"] * (
        p["sig"] + c * p["ss"] * (p["c2m"] + c * p["cs"] * (F.lit(-1.0) + F.lit(2.0) * p["c2m"] * p["c2m"])))


def _length(p: Column) -> Column:
    """Metres along the geodesic whose angles are in ``p``."""
    u_sq = p["csa"] * F.lit((WGS84_A ** 2 - WGS84_B ** 2) / WGS84_B ** 2)
    a_coef = F.lit(1.0) + u_sq / 16384 * (F.lit(4096.0) + u_sq * (F.lit(-768.0) + u_sq * (F.lit(320.0) - F.lit(175.0) * u_sq)))
    b_coef = u_sq / 1024 * (F.lit(256.0) + u_sq * (F.lit(-128.0) + u_sq * (F.lit(74.0) - F.lit(47.0) * u_sq)))
    c2 = p["c2m"]
    delta = b_coef * p["ss"] * (c2 + b_coef / 4 * (
        p["cs"] * (F.lit(-1.0) + F.lit(2.0) * c2 * c2)
        - b_coef / 6 * c2 * (F.lit(-3.0) + F.lit(4.0) * p["ss"] * p["ss"]) * (F.lit(-3.0) + F.lit(4.0) * c2 * c2)))
    return F.lit(WGS84_B) * a_coef * (p["sig"] - delta)


def _nearly_antipodal_m(k: Column) -> Column:
    """Distance of a pair whose longitudes differ by nearly half a turn.

    The unknown is what the difference on the sphere lacks to half a turn.  It lies
    between 0 and the same gap on the ellipsoid, where the two sides of the
    longitude equation cross once.  Half sines keep their precision near 0.
    """
    gap = F.lit(math.pi) - F.abs(k["L"])
    # Exactly opposite latitudes leave the direction open; a hair's breadth settles it.
    both = F.when(F.abs(k["u1"] + k["u2"]) < 1e-14, F.lit(1e-14)).otherwise(k["u1"] + k["u2"])

    def at(x: Column, use: Callable[[Column], Column]) -> Column:
        across = k["cu2"] * F.sin(x)
        along = F.sin(both) - F.lit(2.0) * k["su1"] * k["cu2"] * F.pow(F.sin(x / 2), 2)
        return _let({"ss": F.hypot(across, along), "cs": k["su1"] * k["su2"] - k["cu1"] * k["cu2"] * F.cos(x),
                     "s": k["cu1"] * across}, lambda q: _let(
            {"ss": q["ss"], "cs": q["cs"], "sig": F.atan2(q["ss"], q["cs"]), "sa": q["s"] / q["ss"],
             "csa": F.lit(1.0) - F.pow(q["s"] / q["ss"], 2)}, lambda p: _let(
                {n: p[n] for n in ("ss", "cs", "sig", "sa", "csa")} | {"c2m": F.when(
                    p["csa"] > 1e-12, p["cs"] - F.lit(2.0) * k["su1"] * k["su2"] / p["csa"]).otherwise(F.lit(0.0))}, use)))

    def halve(acc: Column, _: Column) -> Column:
        x = (acc["lo"] + acc["hi"]) / 2
        return _let({"x": x, "above": at(x, lambda p: gap - _longitude_term(p) > x)}, lambda h: F.struct(
            F.when(h["above"], h["x"]).otherwise(acc["lo"]).alias("lo"),
            F.when(h["above"], acc["hi"]).otherwise(h["x"]).alias("hi")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(_HALVINGS)), F.struct(F.lit(0.0).alias("lo"), gap.alias("hi")), halve,
                        lambda acc: (acc["lo"] + acc["hi"]) / 2)
    return _let({"x": found}, lambda f: at(f["x"], _length))


def vincenty_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Ellipsoidal (WGS84) distance in metres between two points; 0 for equal points.

    Vincenty's inverse method, iterated until lambda changes by less than
    1e-12, which takes a few steps unless the points are nearly antipodal.  Each
    iteration is split into three phases that only read the previous state's
    fields, which keeps the expression small to plan.
    """
    f = WGS84_F
    turn = F.radians(lon2 - lon1)
    big_l = F.when(F.abs(turn) > math.pi, F.pmod(turn + math.pi, F.lit(2 * math.pi)) - math.pi).otherwise(turn)
    u1 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat1)))
    u2 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat2)))
    consts = F.struct(big_l.alias("L"), u1.alias("u1"), u2.alias("u2"), F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"),
                      F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"))

    def run(k: Column) -> Column:
        zero = F.lit(0.0)
        init = F.struct(k["L"].alias("lam"), F.lit(False).alias("done"), *[zero.alias(n) for n in _FIELDS[2:]])

        def phase_a(acc: Column) -> Column:
            sl, cl = F.sin(acc["lam"]), F.cos(acc["lam"])
            ss = F.sqrt(F.pow(k["cu2"] * sl, 2) + F.pow(k["cu1"] * k["su2"] - k["su1"] * k["cu2"] * cl, 2))
            cs = k["su1"] * k["su2"] + k["cu1"] * k["cu2"] * cl
            return _with(acc, ss=ss, cs=cs, sa=k["cu1"] * k["cu2"] * sl)

        def phase_b(acc: Column) -> Column:
            sa = F.when(acc["ss"] == 0, zero).otherwise(acc["sa"] / acc["ss"])
            csa = F.lit(1.0) - sa * sa
            c2m = F.when(csa == 0, zero).otherwise(acc["cs"] - F.lit(2.0) * k["su1"] * k["su2"] / csa)
            return _with(acc, sa=sa, sig=F.atan2(acc["ss"], acc["cs"]), csa=csa, c2m=c2m)

        def phase_c(acc: Column) -> Column:
            lam = k["L"] + _longitude_term(acc)
            return _with(acc, lam=lam, done=(F.abs(lam - acc["lam"]) < _EPS) | (acc["ss"] == 0))

        def step(acc: Column, i: Column) -> Column:
            ph = i % 3
            return F.when(acc["done"], acc).when(ph == 0, phase_a(acc)).when(
                ph == 1, phase_b(acc)).otherwise(phase_c(acc))

        def finish(acc: Column) -> Column:
            solved = acc["done"] & (F.abs(acc["lam"]) <= math.pi)
            return F.when(solved & (acc["ss"] == 0), zero).when(solved, _length(acc)).otherwise(_nearly_antipodal_m(k))

        return F.aggregate(F.sequence(F.lit(0), F.lit(3 * _MAX_ITER - 1)), init, step, finish)

    same = (lon1 == lon2) & (lat1 == lat2)
    return F.when(same, F.lit(0.0)).otherwise(F.transform(F.array(consts), run)[0])
