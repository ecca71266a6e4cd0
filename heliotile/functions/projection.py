"""WGS84 longitude/latitude <-> EPSG:25832 (UTM zone 32N, GRS80) as column expressions.

Transverse Mercator by the Krueger series to sixth order in the third
flattening n (Karney 2011, "Transverse Mercator with an accuracy of a few
nanometers").  Accuracy is far below a millimetre inside the zone.

The formula is split into stages chained by ``transform``, so each
intermediate value is computed once per vertex and the expression tree stays
linear.  Scalar columns (:func:`to_utm`, :func:`from_utm`) run the same stages
over a one-element array; vertex arrays use :func:`ring_to_utm`.  ``*_sql`` twins render the same formula as SQL text for
reference queries in other engines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and the UTM zone 32N parameters.
SEMI_MAJOR = 6378137.0
FLATTENING = 1 / 298.257222101
CENTRAL_MERIDIAN = 9.0
SCALE = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING = 0.0

_N = FLATTENING / (2 - FLATTENING)
_E = math.sqrt(FLATTENING * (2 - FLATTENING))
_E2M = 1 - _E * _E
_A = SEMI_MAJOR / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
_KA = SCALE * _A


def _series(n: float) -> tuple[list[float], list[float]]:
    """Krueger coefficients alpha (forward) and beta (inverse), orders 1..6 (Karney 2011, eqs. 35-36)."""
    alpha = [
        n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180 - 127 * n**5 / 288 + 7891 * n**6 / 37800,
        13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440 + 281 * n**5 / 630 - 1983433 * n**6 / 1935360,
        61 * n**3 / 240 - 103 * n**4 / 140 + 15061 * n**5 / 26880 + 167603 * n**6 / 181440,
        49561 * n**4 / 161280 - 179 * n**5 / 168 + 6601661 * n**6 / 7257600,
        34729 * n**5 / 80640 - 3418889 * n**6 / 1995840,
        212378941 * n**6 / 319334400,
    ]
    beta = [
        n / 2 - 2 * n**2 / 3 + 37 * n**3 / 96 - n**4 / 360 - 81 * n**5 / 512 + 96199 * n**6 / 604800,
        n**2 / 48 + n**3 / 15 - 437 * n**4 / 1440 + 46 * n**5 / 105 - 1118711 * n**6 / 3870720,
        17 * n**3 / 480 - 37 * n**4 / 840 - 209 * n**5 / 4480 + 5569 * n**6 / 90720,
        4397 * n**4 / 161280 - 11 * n**5 / 504 - 830251 * n**6 / 7257600,
        4583 * n**5 / 161280 - 108847 * n**6 / 3991680,
        20648693 * n**6 / 638668800,
    ]
    return alpha, beta


ALPHA, BETA = _series(_N)


# ---------------------------------------------------------------- forward stages
def _fwd_conformal(lon: Column, lat: Column) -> dict[str, Column]:
    """Stage 1: tangent of the conformal latitude and the longitude from the meridian."""
    tau = F.tan(F.radians(lat))
    sig = F.sinh(F.lit(_E) * F.atanh(F.lit(_E) * tau / F.sqrt(1 + tau * tau)))
    taup = tau * F.sqrt(1 + sig * sig) - sig * F.sqrt(1 + tau * tau)
    return {"taup": taup, "lam": F.radians(lon - F.lit(CENTRAL_MERIDIAN))}


def _fwd_sphere(taup: Column, lam: Column) -> dict[str, Column]:
    """Stage 2: Gauss-Schreiber (spherical) transverse Mercator coordinates."""
    cl = F.cos(lam)
    return {
        "xip": F.atan2(taup, cl),
        "etap": F.asinh(F.sin(lam) / F.sqrt(taup * taup + cl * cl)),
    }


def _fwd_series(xip: Column, etap: Column) -> dict[str, Column]:
    """Stage 3: Krueger series to the ellipsoid, scaled and offset to metres."""
    xi = xip
    eta = etap
    for j, a in enumerate(ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(2 * j * xip) * F.cosh(2 * j * etap)
        eta = eta + F.lit(a) * F.cos(2 * j * xip) * F.sinh(2 * j * etap)
    return {"x": F.lit(FALSE_EASTING) + F.lit(_KA) * eta, "y": F.lit(FALSE_NORTHING) + F.lit(_KA) * xi}


# ---------------------------------------------------------------- inverse stages
def _inv_series(x: Column, y: Column) -> dict[str, Column]:
    xi = (y - F.lit(FALSE_NORTHING)) / F.lit(_KA)
    eta = (x - F.lit(FALSE_EASTING)) / F.lit(_KA)
    xip = xi
    etap = eta
    for j, b in enumerate(BETA, start=1):
        xip = xip - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        etap = etap - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    return {"xip": xip, "etap": etap}


def _inv_sphere(xip: Column, etap: Column) -> dict[str, Column]:
    se = F.sinh(etap)
    cx = F.cos(xip)
    return {"taup": F.sin(xip) / F.sqrt(se * se + cx * cx), "lam": F.atan2(se, cx)}


def _tau_step(tau: Column, taup: Column) -> Column:
    """One Newton step solving the conformal-latitude equation for tan(latitude)."""
    sig = F.sinh(F.lit(_E) * F.atanh(F.lit(_E) * tau / F.sqrt(1 + tau * tau)))
    tpi = tau * F.sqrt(1 + sig * sig) - sig * F.sqrt(1 + tau * tau)
    d = (taup - tpi) / F.sqrt(1 + tpi * tpi) * (1 + F.lit(_E2M) * tau * tau) / (
        F.lit(_E2M) * F.sqrt(1 + tau * tau)
    )
    return tau + d


def _inv_latlon(tau: Column, lam: Column) -> dict[str, Column]:
    return {
        "lon": F.lit(CENTRAL_MERIDIAN) + F.degrees(lam),
        "lat": F.degrees(F.atan(tau)),
    }


_NEWTON_STEPS = 3


# ---------------------------------------------------------------- staging
def _staged(arr: Column, stages, carry: tuple[str, ...] = ()) -> Column:
    """Apply stage functions to each element of an array of structs, one transform per stage.

    Each stage reads named fields of the previous stage's struct, so every
    intermediate value is computed once per element and the expression tree
    stays linear in the number of stages.
    """
    out = arr
    for fn, args, keep in stages:
        out = F.transform(out, _stage_lambda(fn, args, keep))
    return out


def _stage_lambda(fn, args, keep):
    def lam(v):
        res = fn(*[v[a] for a in args])
        fields = [c.alias(k) for k, c in res.items()]
        fields += [v[c].alias(c) for c in keep if c not in res]
        return F.struct(*fields)

    return lam


_FORWARD = [
    (_fwd_conformal, ("x", "y"), ()),
    (_fwd_sphere, ("taup", "lam"), ()),
    (_fwd_series, ("xip", "etap"), ()),
]


def _tau_stage(tau: Column, taup: Column) -> dict[str, Column]:
    return {"tau": _tau_step(tau, taup)}


_INVERSE = (
    [
        (_inv_series, ("x", "y"), ()),
        (_inv_sphere, ("xip", "etap"), ()),
        (lambda taup, lam: {"tau": taup, "taup": taup, "lam": lam}, ("taup", "lam"), ()),
    ]
    + [(_tau_stage, ("tau", "taup"), ("taup", "lam"))] * _NEWTON_STEPS
    + [(_inv_latlon, ("tau", "lam"), ())]
)


# ---------------------------------------------------------------- scalar API
def to_utm(lon: Column, lat: Column) -> Column:
    """struct<x, y> in EPSG:25832 metres of a WGS84 point (null in, null out)."""
    one = F.array(F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y")))
    return _staged(one, _FORWARD)[0]


def from_utm(x: Column, y: Column) -> Column:
    """struct<lon, lat> in WGS84 degrees of an EPSG:25832 point."""
    one = F.array(F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    return _staged(one, _INVERSE)[0]


# ---------------------------------------------------------------- array API
def ring_to_utm(ring: Column) -> Column:
    """array<struct<x=lon, y=lat>> -> array<struct<x, y>> in EPSG:25832."""
    return _staged(ring, _FORWARD)


def ring_from_utm(ring: Column) -> Column:
    """array<struct<x, y>> in EPSG:25832 -> array<struct<lon, lat>> in WGS84."""
    return _staged(ring, _INVERSE)


def geom_to_utm(geom: Column) -> Column:
    """Project every vertex of a parts/rings/vertices geometry from WGS84 to EPSG:25832."""
    return F.transform(geom, lambda part: F.transform(part, ring_to_utm))
