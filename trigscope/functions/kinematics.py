"""Four-vector arithmetic as Column expressions (all in double precision)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def _d(c: Column) -> Column:
    return c.cast("double")


def cartesian(pt: Column, eta: Column, phi: Column, mass: Column | None = None) -> Column:
    """``struct(x, y, z, t)`` from (pt, eta, phi, mass); a missing mass means a massless object."""
    pt, eta, phi = _d(pt), _d(eta), _d(phi)
    energy_p = pt * F.cosh(eta)
    t = energy_p if mass is None else F.sqrt(energy_p * energy_p + _d(mass) * _d(mass))
    return F.struct(
        (pt * F.cos(phi)).alias("x"),
        (pt * F.sin(phi)).alias("y"),
        (pt * F.sinh(eta)).alias("z"),
        t.alias("t"),
    )


def wrap_phi(dphi: Column) -> Column:
    """Angle difference wrapped into [-pi, pi)."""
    return F.pmod(dphi + F.lit(math.pi), F.lit(TWO_PI)) - F.lit(math.pi)


def delta_r(eta1: Column, phi1: Column, eta2: Column, phi2: Column) -> Column:
    deta = _d(eta1) - _d(eta2)
    dphi = wrap_phi(_d(phi1) - _d(phi2))
    return F.sqrt(deta * deta + dphi * dphi)


def invariant_mass(v: Column) -> Column:
    """Mass of a Cartesian four-vector; a slightly negative square (collinear legs) gives 0."""
    m2 = v["t"] * v["t"] - v["x"] * v["x"] - v["y"] * v["y"] - v["z"] * v["z"]
    return F.sqrt(F.greatest(m2, F.lit(0.0)))


def transverse(v: Column) -> Column:
    return F.hypot(v["x"], v["y"])


def pseudorapidity(v: Column) -> Column:
    """asinh(z/pt); signed infinity when pt is 0, NaN when z is also 0."""
    pt = transverse(v)
    return (
        F.when(pt > 0, F.asinh(v["z"] / F.when(pt > 0, pt)))
        .when(v["z"] > 0, F.lit(float("inf")))
        .when(v["z"] < 0, F.lit(float("-inf")))
        .otherwise(F.lit(float("nan")))
    )


def azimuth(v: Column) -> Column:
    return F.atan2(v["y"], v["x"])


def add(v1: Column, v2: Column) -> Column:
    return F.struct(*[(v1[c] + v2[c]).alias(c) for c in ("x", "y", "z", "t")])


def leg_vector(o: Column, mass_field: str | None) -> Column:
    return cartesian(o["pt"], o["eta"], o["phi"], None if mass_field is None else o[mass_field])


def pair_observables(o1: Column, o2: Column, mass1: str | None, mass2: str | None) -> Column:
    """Summed-vector mass, pt, eta, phi, the legs' deltaR and each leg's pt, eta, phi."""
    v = add(leg_vector(o1, mass1), leg_vector(o2, mass2))
    return F.struct(
        invariant_mass(v).alias("mass"),
        transverse(v).alias("pt"),
        pseudorapidity(v).alias("eta"),
        azimuth(v).alias("phi"),
        delta_r(o1["eta"], o1["phi"], o2["eta"], o2["phi"]).alias("deltaR"),
        _d(o1["pt"]).alias("obj1_pt"), _d(o1["eta"]).alias("obj1_eta"), _d(o1["phi"]).alias("obj1_phi"),
        _d(o2["pt"]).alias("obj2_pt"), _d(o2["eta"]).alias("obj2_eta"), _d(o2["phi"]).alias("obj2_phi"),
    )


def signed_charge(o: Column, charge_field: str) -> Column:
    """Charge as stored, or from a hardware code: ``hwCharge`` 1 means -1, anything else +1."""
    if charge_field == "hwCharge":
        return F.when(o["hwCharge"] == 1, F.lit(-1)).otherwise(F.lit(1))
    return o[charge_field].cast("int")
