"""Histogram axes as Column expressions.

Bins follow one rule everywhere: for a regular axis (n, lo, hi),
``bin = floor(n * (x - lo) / (hi - lo))`` for ``lo <= x < hi``, ``-1`` below
``lo`` and ``n`` at or above ``hi`` or for NaN.  The multiplication comes before
the division so that values on a bin edge land in the bin that starts there.
Null values give a null bin, and fills drop them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def regular_bin(x: Column, n: int, lo: float, hi: float) -> Column:
    x = x.cast("double")
    return (
        F.when(F.isnan(x) | (x >= F.lit(float(hi))), F.lit(n))
        .when(x < F.lit(float(lo)), F.lit(-1))
        .otherwise(F.floor(F.lit(float(n)) * (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))).cast("int"))
    )


def log_bin(x: Column, n: int, lo: float, hi: float) -> Column:
    """Bins equal in ln x; ``x < lo`` (zero and negatives included) is underflow."""
    x = x.cast("double")
    llo, lhi = F.log(F.lit(float(lo))), F.log(F.lit(float(hi)))
    return (
        F.when(F.isnan(x) | (x >= F.lit(float(hi))), F.lit(n))
        .when(x < F.lit(float(lo)), F.lit(-1))
        .otherwise(F.floor(F.lit(float(n)) * (F.log(x) - llo) / (lhi - llo)).cast("int"))
    )


def variable_bin(x: Column, edges: list[float]) -> Column:
    """Index of the last edge not above x: -1 below the first edge, len(edges)-1 at or above the last."""
    x = x.cast("double")
    return (
        F.when(F.isnan(x), F.lit(len(edges) - 1))
        .otherwise(F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e <= x)) - 1)
        .cast("int")
    )


def circular_bin(x: Column, n: int, lo: float = -math.pi, hi: float = math.pi) -> Column:
    """Wrap x into [lo, hi) and bin it into n equal bins; there are no flow bins."""
    x = x.cast("double")
    span = float(hi) - float(lo)
    wrapped = F.pmod(x - F.lit(float(lo)), F.lit(span))
    return F.least(F.floor(F.lit(float(n)) * wrapped / F.lit(span)).cast("int"), F.lit(n - 1))


@dataclass(frozen=True)
class Axis:
    """A regular axis, optionally equal in ln x (``transform='log'``)."""

    name: str
    bins: int
    lo: float
    hi: float
    transform: str = "none"

    def bin(self, x: Column) -> Column:
        if self.transform == "log":
            return log_bin(x, self.bins, self.lo, self.hi)
        return regular_bin(x, self.bins, self.lo, self.hi)

    def renamed(self, name: str) -> "Axis":
        return Axis(name, self.bins, self.lo, self.hi, self.transform)


def score_axis(detector: str, version: str, top: float | None = None) -> Axis:
    """Score axes: 1000 bins from 0 to ``top``, by default the detector's maximum for that version."""
    tops = {("axo", "v3"): 3000.0, ("axo", "v4"): 4000.0, ("cicada", "2024"): 256.0, ("cicada", "2025"): 256.0}
    key = (detector.lower(), str(version))
    if top is None and key not in tops:
        raise ValueError(f"no score axis for {detector} {version}")
    return Axis(f"{detector.lower()}_score_{version}", 1000, 0.0, float(tops[key] if top is None else top))


# Default kinematic axes: name, bins, lower edge, upper edge.  The mult axis is
# 201 wide on purpose, so that counts 0 and 1 share bin 0.
AXES: dict[str, Axis] = {
    "mult": Axis("mult", 200, 0.0, 201.0),
    "pt": Axis("pt", 500, 0.0, 5000.0),
    "eta": Axis("eta", 50, -5.0, 5.0),
    "phi": Axis("phi", 30, -4.0, 4.0),
    "met": Axis("met", 100, 0.0, 1000.0),
    "ht": Axis("ht", 200, 0.0, 4000.0),
    "mass": Axis("mass", 300, 0.0, 3000.0),
    "deltaR": Axis("deltaR", 300, 0.0, 6.5),
    "minv_log": Axis("minv_log", 1000, 0.01, 3000.0, "log"),
    "minv_low": Axis("minv_low", 500, 0.0, 5.0),
    "minv_mid": Axis("minv_mid", 500, 50.0, 150.0),
}


def axis_for(var: str) -> Axis:
    """The axis of a variable; leg variables such as ``obj1_pt`` use the axis after the underscore."""
    if var in AXES:
        return AXES[var]
    tail = var.rsplit("_", 1)[-1]
    if tail in AXES:
        return AXES[tail].renamed(var)
    raise KeyError(f"no axis for variable {var!r}")
