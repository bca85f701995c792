"""Pairs of objects inside one event: no shuffle, only array functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import kinematics as K
from ..functions import objects as O
from ..functions.objects import let

PAIR_ARRAY = ("array<struct<mass:double,pt:double,eta:double,phi:double,deltaR:double,obj1_pt:double,"
              "obj1_eta:double,obj1_phi:double,obj2_pt:double,obj2_eta:double,obj2_phi:double>>")

PREPARED_PREFIX = "_pair_"


def _pair_fields(df: DataFrame, name: str) -> tuple[list[str], str | None, str | None]:
    mass = None if O.is_l1(name) else O.mass_field(df, name)
    charge = O.charge_field(df, name)
    fields = ["pt", "eta", "phi"] + ([mass] if mass else []) + ([charge] if charge else [])
    return fields, mass, charge


def pair_candidates(df: DataFrame, name: str, in_time_only: bool = False, cuts: O.Cuts | None = None) -> Column:
    """Objects of ``name`` eligible for pairing: cleaning cuts, and ``bx == 0`` only if asked.

    Hardware objects keep their mass at 0; online and offline objects use their
    ``mass`` (or ``m``) field.
    """
    fields, _, _ = _pair_fields(df, name)
    return O.cleaned(df, name, fields, in_time=in_time_only and O.is_l1(name),
                     cuts=None if cuts is None else cuts.get(name, {}))


def with_pairs(df: DataFrame, pairings: list[tuple[str, str]], cuts: O.Cuts | None = None) -> DataFrame:
    """Add each pairing's leading pair as a column, so that its histograms share one computation per event."""
    cols = {PREPARED_PREFIX + f"{a}_{b}": leading_pair(df, a, b, cuts=cuts) for a, b in dict.fromkeys(pairings)}
    return df.select("*", *[pair.alias(name) for name, pair in cols.items()]) if cols else df


def opposite_charge(df: DataFrame, name: str, o1: Column, o2: Column) -> Column:
    """Charges sum to zero; ``charge`` where stored, else from ``hwCharge``."""
    field = O.charge_field(df, name)
    if field is None:
        raise ValueError(f"collection {name} has no charge field")
    return (K.signed_charge(o1, field) + K.signed_charge(o2, field)) == 0


def leading_pair(df: DataFrame, t1: str, t2: str, *, in_time_only: bool = False,
                 charge_rule: bool = True, cuts: O.Cuts | None = None) -> Column:
    """The pair of an event as a 0-or-1 element array of pair observables.

    Same type: the first and second kept objects; for a muon type (name holding
    ``Mu``) the pair exists only if their charges sum to zero, and a third muon is
    never tried.  Different types: the first kept object of each.  A pair that
    :func:`with_pairs` added to ``df`` is taken from there.
    """
    prepared = PREPARED_PREFIX + f"{t1}_{t2}"
    if prepared in df.columns and charge_rule and not in_time_only:
        return F.col(prepared)
    _, m1, _ = _pair_fields(df, t1)
    _, m2, _ = _pair_fields(df, t2)
    a = pair_candidates(df, t1, in_time_only, cuts)
    if t1 == t2:
        def build(arr):
            o1, o2 = F.get(arr, 0), F.get(arr, 1)
            ok = F.size(arr) >= 2
            if charge_rule and "Mu" in t1:
                ok = ok & F.coalesce(opposite_charge(df, t1, o1, o2), F.lit(False))
            return F.filter(F.transform(F.array(F.struct(o1.alias("l1"), o2.alias("l2"))), lambda p: F.when(
                ok, K.pair_observables(p["l1"], p["l2"], m1, m2))), lambda p: p.isNotNull())
        return let(a, build).cast(PAIR_ARRAY)
    b = pair_candidates(df, t2, in_time_only, cuts)

    def build2(ab):
        o1, o2 = F.get(ab["a"], 0), F.get(ab["b"], 0)
        ok = (F.size(ab["a"]) >= 1) & (F.size(ab["b"]) >= 1)
        return F.filter(F.transform(F.array(F.struct(o1.alias("l1"), o2.alias("l2"))), lambda p: F.when(
            ok, K.pair_observables(p["l1"], p["l2"], m1, m2))), lambda p: p.isNotNull())
    return let(F.struct(a.alias("a"), b.alias("b")), build2).cast(PAIR_ARRAY)


def all_pairs(df: DataFrame, t1: str, t2: str, *, in_time_only: bool = False) -> Column:
    """Every (i, j) of kept ``t1`` and ``t2`` objects with pair observables; i, j from 0."""
    _, m1, _ = _pair_fields(df, t1)
    _, m2, _ = _pair_fields(df, t2)
    a = pair_candidates(df, t1, in_time_only)
    b = pair_candidates(df, t2, in_time_only)
    return F.flatten(F.transform(a, lambda o1, i: F.transform(
        b, lambda o2, j: F.struct(i.alias("i"), j.alias("j"), K.pair_observables(o1, o2, m1, m2).alias("p")))))
