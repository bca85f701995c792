"""Particle collections: building, cleaning and per-collection sums.

A collection ``C`` is stored either flat, as list columns ``C_pt``, ``C_eta``, ...
of equal length per row, or nested, as one ``array<struct>`` column ``C``.
:func:`collection` zips only the fields a computation asks for, which keeps
Parquet column pruning intact (filtering a struct array reads every field in it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of each known collection, in the order nested records carry them.
COLLECTION_FIELDS: dict[str, tuple[str, ...]] = {
    "L1Jet": ("pt", "eta", "phi", "bx"),
    "L1EG": ("pt", "eta", "phi", "bx"),
    "L1Mu": ("pt", "eta", "phi", "bx", "hwCharge"),
    "L1EtSum": ("pt", "etSumType", "bx"),
    "ScoutingPFJet": ("pt", "eta", "phi", "m"),
    "ScoutingElectron": ("pt", "eta", "phi", "m"),
    "ScoutingPhoton": ("pt", "eta", "phi", "m"),
    "ScoutingMuonVtx": ("pt", "eta", "phi", "m", "charge"),
    "ScoutingMuonNoVtx": ("pt", "eta", "phi", "m", "charge"),
    "Jet": ("pt", "eta", "phi", "mass"),
    "Photon": ("pt", "eta", "phi", "mass"),
    "Electron": ("pt", "eta", "phi", "mass", "charge"),
    "Muon": ("pt", "eta", "phi", "mass", "charge"),
}

# Object cleaning: field -> (lower, upper), both strict, None for no bound.
CLEANING: dict[str, dict[str, tuple[float | None, float | None]]] = {
    "ScoutingPFJet": {"pt": (30.0, None), "eta": (-2.5, 2.5)},
    "ScoutingElectron": {"pt": (30.0, None), "eta": (-2.5, 2.5)},
    "ScoutingMuonNoVtx": {"pt": (3.0, None), "eta": (-10.0, 10.0)},
    "ScoutingMuonVtx": {"pt": (3.0, None), "eta": (-2.4, 2.4)},
    "ScoutingPhoton": {"pt": (5.0, None), "eta": (-1.44, 1.44)},
    "L1Jet": {"pt": (0.1, None), "eta": (-10.0, 10.0)},
    "L1EG": {"pt": (0.1, None), "eta": (-10.0, 10.0)},
    "L1Mu": {"pt": (0.1, None), "eta": (-10.0, 10.0)},
    "Jet": {"pt": (30.0, None), "eta": (-2.5, 2.5)},
    "Muon": {"pt": (3.0, None), "eta": (-2.4, 2.4)},
    "Electron": {"pt": (30.0, None), "eta": (-2.5, 2.5)},
}

# Collections counted by the per-event multiplicity and pt sum of each level.
LEVEL_COLLECTIONS: dict[str, tuple[str, ...]] = {
    "l1": ("L1Jet", "L1EG", "L1Mu"),
    "scouting": ("ScoutingPFJet", "ScoutingElectron", "ScoutingPhoton", "ScoutingMuonNoVtx"),
    "full_reco": ("Jet", "Electron", "Photon", "Muon"),
}

# The eight collections of the online (scouting) format that have cleaning cuts.
SCOUTING_CLEANED = (
    "L1Jet", "L1EG", "L1Mu", "ScoutingPFJet", "ScoutingElectron",
    "ScoutingMuonVtx", "ScoutingMuonNoVtx", "ScoutingPhoton",
)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a lambda variable.

    Higher-order functions run interpreted and Catalyst does not share
    subexpressions inside them, so a cleaned array used twice would be filtered twice.
    """
    return F.get(F.transform(F.array(value), body), 0)


def is_l1(name: str) -> bool:
    return name.startswith("L1")


def _field_types(df: DataFrame, name: str) -> dict[str, T.DataType]:
    schema = df.schema
    if name in schema.names and isinstance(schema[name].dataType, T.ArrayType):
        element = schema[name].dataType.elementType
        if isinstance(element, T.StructType):
            return {f.name: f.dataType for f in element.fields}
    out = {}
    prefix = name + "_"
    for f in schema.fields:
        if f.name.startswith(prefix) and isinstance(f.dataType, T.ArrayType):
            out[f.name[len(prefix):]] = f.dataType.elementType
    return out


def has_collection(df: DataFrame, name: str, fields: tuple[str, ...] | list[str] = ("pt",)) -> bool:
    types = _field_types(df, name)
    return all(f in types for f in fields)


def mass_field(df: DataFrame, name: str) -> str | None:
    """``mass`` where the collection has it, else ``m``, else None (massless)."""
    types = _field_types(df, name)
    for f in ("mass", "m"):
        if f in types:
            return f
    return None


def charge_field(df: DataFrame, name: str) -> str | None:
    types = _field_types(df, name)
    for f in ("charge", "hwCharge"):
        if f in types:
            return f
    return None


def collection(df: DataFrame, name: str, fields: list[str] | tuple[str, ...]) -> Column:
    """``array<struct<fields>>`` of collection ``name``; a null list counts as empty."""
    types = _field_types(df, name)
    missing = [f for f in fields if f not in types]
    if missing:
        raise ValueError(f"collection {name} has no field(s) {missing}")
    element = T.StructType([T.StructField(f, types[f]) for f in fields])
    empty = F.array().cast(T.ArrayType(element))
    if name in df.schema.names and isinstance(df.schema[name].dataType, T.ArrayType):
        arr = F.transform(F.col(name), lambda o: F.struct(*[o[f].alias(f) for f in fields]))
    else:
        arr = F.arrays_zip(*[F.col(f"{name}_{f}").alias(f) for f in fields])
    return F.coalesce(arr.cast(T.ArrayType(element)), empty)


def _cut_literal(value: float, dtype: T.DataType | None) -> Column:
    # A bound is compared in the field's own type: float32 0.1 is not above float32 0.1.
    lit = F.lit(float(value))
    return lit.cast(dtype) if isinstance(dtype, (T.FloatType, T.DoubleType)) else lit


def object_passes(o: Column, name: str, types: dict[str, T.DataType], in_time: bool,
                  cuts: dict[str, tuple[float | None, float | None]] | None = None) -> Column:
    """Predicate on one object: strict cuts on every configured field, plus ``bx == 0`` if asked."""
    cuts = CLEANING.get(name, {}) if cuts is None else cuts
    cond = F.lit(True)
    for field, (lo, hi) in cuts.items():
        if field not in types:
            continue
        if isinstance(types[field], (T.FloatType, T.DoubleType)):
            # NaN compares above every number in Spark, so it would pass a lower bound.
            cond = cond & ~F.isnan(o[field])
        if lo is not None:
            cond = cond & (o[field] > _cut_literal(lo, types[field]))
        if hi is not None:
            cond = cond & (o[field] < _cut_literal(hi, types[field]))
    if in_time:
        cond = cond & (o["bx"] == 0)
    return F.coalesce(cond, F.lit(False))


def cleaned(df: DataFrame, name: str, fields: list[str] | tuple[str, ...], in_time: bool | None = None,
            cuts: dict[str, tuple[float | None, float | None]] | None = None) -> Column:
    """Objects of ``name`` passing its cleaning cuts, in stored order.

    ``in_time`` defaults to True for hardware (L1) collections, which then also
    keep only ``bx == 0``.  Fields the cuts need are read even if not requested.
    """
    default_time = in_time is None or in_time == is_l1(name)
    in_time = is_l1(name) if in_time is None else in_time
    prepared = PREPARED_PREFIX + name
    if cuts is None and default_time and prepared in df.columns and set(fields) <= set(PREPARED_FIELDS):
        if tuple(fields) == PREPARED_FIELDS:
            return F.col(prepared)
        return F.transform(F.col(prepared), lambda o: F.struct(*[o[f].alias(f) for f in fields]))
    cuts = CLEANING.get(name, {}) if cuts is None else cuts
    types = _field_types(df, name)
    needed = list(dict.fromkeys([*fields, *[f for f in cuts if f in types], *(["bx"] if in_time else [])]))
    arr = collection(df, name, needed)
    kept = F.filter(arr, lambda o: object_passes(o, name, types, in_time, cuts))
    if list(needed) == list(fields):
        return kept
    return F.transform(kept, lambda o: F.struct(*[o[f].alias(f) for f in fields]))


PREPARED_PREFIX = "_cleaned_"
PREPARED_FIELDS = ("pt", "eta", "phi")


Cuts = dict[str, dict[str, tuple[float | None, float | None]]]


def with_cleaned(df: DataFrame, names: list[str] | tuple[str, ...], cuts: Cuts | None = None) -> DataFrame:
    """Add each collection's cleaned (pt, eta, phi) array as a column, computed once per row.

    Histograms that read the same cleaned collection then share one filter instead
    of repeating it; Catalyst keeps this projection separate because its
    expressions are not cheap and are referenced more than once.  ``cuts`` replaces the
    built-in cuts of all collections; one that it lacks is not cut.
    """
    cols = [cleaned(df, n, list(PREPARED_FIELDS), cuts=None if cuts is None else cuts.get(n, {})).alias(PREPARED_PREFIX + n) for n in names
            if PREPARED_PREFIX + n not in df.columns]
    return df.select("*", *cols) if cols else df


def in_time(df: DataFrame, name: str, fields: list[str] | tuple[str, ...]) -> Column:
    """Hardware objects with ``bx == 0``, no other cut, in stored order."""
    arr = collection(df, name, list(dict.fromkeys([*fields, "bx"])))
    kept = F.filter(arr, lambda o: F.coalesce(o["bx"] == 0, F.lit(False)))
    return F.transform(kept, lambda o: F.struct(*[o[f].alias(f) for f in fields]))


def pt_sum(arr: Column) -> Column:
    """Scalar pt sum in double; 0 for an empty array."""
    return F.aggregate(arr, F.lit(0.0), lambda acc, o: acc + F.coalesce(o["pt"].cast("double"), F.lit(0.0)))


def count(arr: Column) -> Column:
    return F.size(arr).cast("int")


def ranked(arr: Column, k: int) -> Column:
    """The first k objects (rank = stored position among kept objects)."""
    return F.slice(arr, 1, k)
