"""Observables at the four grains, each as the :class:`Values` an event gives.

An event gives zero or more entries: event scalars give one entry (none when
null), collection variables one per kept object, ranked objects one if the
object exists, pairs one if the pair exists.  Event-level observables use the
uncleaned collections; collection-level ones use the cleaned collections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import objects as O
from ..functions import scores as S
from .histograms import Values, field_values, values_of
from .pairs import leading_pair

EVENT_VARS = ("axo_score", "cicada_score", "ht", "met", "mult", "pt")
COLLECTION_VARS = ("ht", "mult", "pt", "eta", "phi")
OBJECT_VARS = ("pt", "eta", "phi")
PAIR_VARS = ("mass", "pt", "eta", "phi", "deltaR", "obj1_pt", "obj2_pt", "obj1_eta", "obj2_eta",
             "obj1_phi", "obj2_phi")
# How many ranked objects per collection get their own histograms.
MAX_RANK: dict[str, int] = {"L1Jet": 10}
DEFAULT_MAX_RANK = 4


def l1_energy_sums(df: DataFrame, kind: str) -> Values:
    """In-time ``L1EtSum`` pts of type 1 (ht) or 2 (met), flattened, not summed."""
    code = {"ht": 1, "met": 2}[kind]
    sums = O.collection(df, "L1EtSum", ["pt", "etSumType", "bx"])
    kept = F.filter(sums, lambda o: F.coalesce((o["bx"] == 0) & (o["etSumType"] == code), F.lit(False)))
    return field_values(kept, "pt")


def level_objects(df: DataFrame, level: str, name: str) -> Column:
    """Uncleaned objects of one level's fixed list; hardware objects must be in time."""
    return O.in_time(df, name, ["pt"]) if level == "l1" else O.collection(df, name, ["pt"])


def event_mult(df: DataFrame, level: str) -> Column:
    return sum((O.count(level_objects(df, level, n)) for n in O.LEVEL_COLLECTIONS[level]), F.lit(0)).cast("int")


def event_sum_pt(df: DataFrame, level: str) -> Column:
    return sum((O.pt_sum(level_objects(df, level, n)) for n in O.LEVEL_COLLECTIONS[level]), F.lit(0.0))


def event_ht(df: DataFrame, level: str) -> Column:
    """Scalar jet pt sum, uncleaned, for the online and offline levels."""
    jets = {"scouting": "ScoutingPFJet", "full_reco": "Jet"}[level]
    return O.pt_sum(O.collection(df, jets, ["pt"]))


def event_met(df: DataFrame, level: str) -> Column:
    column = {"scouting": "ScoutingMET_pt", "full_reco": "MET_pt"}[level]
    if column in df.schema.names:
        return F.col(column).cast("double")
    record = column.split("_")[0]
    return F.col(record)["pt"].cast("double")


def event_values(df: DataFrame, level: str, var: str, axo_version: str = "v4",
                 cicada_version: str = "2024") -> Values:
    if var == "axo_score":
        return values_of(S.axo_score(df, axo_version))
    if var == "cicada_score":
        return values_of(S.cicada_score(df, cicada_version))
    if var in ("ht", "met"):
        if level == "l1":
            return l1_energy_sums(df, var)
        return values_of(event_ht(df, level) if var == "ht" else event_met(df, level))
    if var == "mult":
        return values_of(event_mult(df, level))
    if var == "pt":
        return values_of(event_sum_pt(df, level))
    raise ValueError(f"unknown per-event variable {var!r}")


def event_hist_name(level: str, var: str, axo_version: str = "v4", cicada_version: str = "2024") -> str:
    if var == "axo_score":
        return f"axo_score_{axo_version}"
    if var == "cicada_score":
        return f"cicada_score_{cicada_version}"
    return f"{level}_{var}"


def collection_values(df: DataFrame, name: str, var: str) -> Values:
    kept = O.cleaned(df, name, ["pt", "eta", "phi"])
    if var == "ht":
        return values_of(O.pt_sum(kept))
    if var == "mult":
        return values_of(O.count(kept))
    if var in OBJECT_VARS:
        return field_values(kept, var)
    raise ValueError(f"unknown per-collection variable {var!r}")


def ranked_values(df: DataFrame, name: str, rank: int, var: str) -> Values:
    kept = O.cleaned(df, name, ["pt", "eta", "phi"])
    return field_values(F.slice(kept, rank + 1, 1), var)


def pair_values(df: DataFrame, t1: str, t2: str, var: str, in_time_only: bool = False,
                cuts: O.Cuts | None = None) -> Values:
    if var not in PAIR_VARS:
        raise ValueError(f"unknown pair variable {var!r}")
    return field_values(leading_pair(df, t1, t2, in_time_only=in_time_only, cuts=cuts), var)
