"""The analysis request: which datasets, triggers, objects and histograms a study fills.

It carries the same keys as the YAML requests analysts already write, so an
existing request file loads unchanged with :meth:`Request.from_dict`.  The
request is immutable: selection labels derived from it never leak between runs.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame

from ..functions import objects as O
from ..functions.axes import AXES, Axis, axis_for, score_axis
from ..operators import observables as V
from ..operators.histograms import Hist
from ..operators.selections import ANY_L1, has_bit

# Keys of request files about where files lie and how a run is carried out; they change no result.
RUN_KEYS = ("json_filename", "coffea_step_size", "coffea_files_per_batch", "coffea_max_chunks", "do_preprocessing",
            "preprocessing_file", "visualize_task_graph", "save_hists", "branch_writing_path", "note")
DEFAULT_TRIGGERS = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight", "DST_PFScouting_ZeroBias")


@dataclass(frozen=True)
class Request:
    dataset_name: tuple[str, ...] | None = None
    module: str = "default"
    triggers: tuple[str, ...] = DEFAULT_TRIGGERS
    orthogonal_trigger: str = "L1_ZeroBias"
    has_scores: bool = True
    is_l1nano: bool = False
    axo_versions: tuple[str, ...] = ("v4",)
    cicada_versions: tuple[str, ...] = ("2024",)
    use_axo_emulated_score: bool = False
    axo_version_trig: str = "v4"
    use_cicada_emulated_score: bool = False
    cicada_version_trig: str = "2024"
    objects: dict[str, tuple[str, ...]] = field(default_factory=lambda: {"l1": ("L1Jet", "L1EG")})
    diobject_pairings: dict[str, tuple[tuple[str, str], ...]] = field(default_factory=dict)
    histograms_1d: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "per_event": ("axo_score", "ht", "met", "mult", "pt"),
        "per_object_type": ("ht", "mult", "pt", "eta", "phi"),
    })
    histograms_2d: tuple[dict[str, str], ...] = ()
    objects_max_i: dict[str, int] = field(default_factory=dict)
    n_files: int = -1
    # Cuts per collection and field, (lower, upper), both strict; None for the built-in cuts.
    object_cleaning: O.Cuts | None = None
    # Upper ends of the score axes per detector ("AXO", "CICADA") and version.
    anomaly_score_max: dict[str, dict[str, float]] = field(default_factory=dict)
    # Whether the observables of the pairings are saved with their event ids, next to the histograms.
    save_branches: bool = False

    @classmethod
    def from_dict(cls, d: dict[str, Any]) -> "Request":
        """A request from the keys of a request file.  An unknown key is an error: a misspelt cut would change the results."""
        known = {k: v for k, v in d.items() if k in cls.__dataclass_fields__}
        if unknown := sorted(set(d) - set(known) - set(RUN_KEYS)):
            raise ValueError("unknown request keys: " + ", ".join(unknown))
        if known.get("object_cleaning") is not None:
            known["object_cleaning"] = {name: {f: tuple(bounds) for f, bounds in (cuts or {}).items()}
                                        for name, cuts in known["object_cleaning"].items()}
        known["anomaly_score_max"] = {detector: {str(v): float(top) for v, top in (tops or {}).items()}
                                      for detector, tops in (known.get("anomaly_score_max") or {}).items()}
        if "dataset_name" in known and isinstance(known["dataset_name"], str):
            known["dataset_name"] = (known["dataset_name"],)
        for k in ("triggers", "axo_versions", "cicada_versions", "dataset_name"):
            if known.get(k) is not None:
                known[k] = tuple(str(x) for x in known[k])
        if "objects" in known:
            known["objects"] = {lvl: tuple(v or ()) for lvl, v in (known["objects"] or {}).items()}
        if "diobject_pairings" in known:
            known["diobject_pairings"] = {lvl: tuple(tuple(p) for p in (v or ()))
                                          for lvl, v in (known["diobject_pairings"] or {}).items()}
        if "histograms_1d" in known:
            known["histograms_1d"] = {g: tuple(v or ()) for g, v in (known["histograms_1d"] or {}).items()}
        if "histograms_2d" in known:
            known["histograms_2d"] = tuple(known["histograms_2d"] or ())
        return cls(**known)

    def with_(self, **changes: Any) -> "Request":
        return replace(self, **changes)

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    def max_rank(self, name: str) -> int:
        return int(self.objects_max_i.get(name, V.MAX_RANK.get(name, V.DEFAULT_MAX_RANK)))

    def score_max(self, detector: str, version: str) -> float | None:
        return self.anomaly_score_max.get(detector, {}).get(version)

    def levels(self) -> list[str]:
        return list(self.objects.keys())


def _event_sources(df: DataFrame, req: Request, var: str, levels: list[str]) -> list[tuple[str, Axis, Any, Any]]:
    if var == "axo_score":
        return [(f"axo_score_{v}", score_axis("axo", v, req.score_max("AXO", v)), V.event_values(df, "l1", var, axo_version=v), None)
                for v in req.axo_versions]
    if var == "cicada_score":
        return [(f"cicada_score_{v}", score_axis("cicada", v, req.score_max("CICADA", v)), V.event_values(df, "l1", var, cicada_version=v), None)
                for v in req.cicada_versions]
    return [(V.event_hist_name(lvl, var), AXES[var] if var in AXES else axis_for("ht" if var == "pt" else var),
             V.event_values(df, lvl, var), None) for lvl in levels]


def _event_axis(var: str) -> Axis:
    return {"ht": AXES["ht"], "met": AXES["met"], "mult": AXES["mult"], "pt": AXES["pt"]}[var]


def _sources(df: DataFrame, req: Request, category: str, var: str, level: str | None = None) -> list[tuple]:
    """(name, axis, values, alignment key, family) for every histogrammed variable of a category."""
    levels = [level] if level else req.levels()
    out = []
    if category == "per_event":
        if var in ("axo_score", "cicada_score"):
            for name, axis, values, _ in _event_sources(df, req, var, levels):
                out.append((name, axis, values, None, "score"))
        else:
            for lvl in levels:
                out.append((V.event_hist_name(lvl, var), _event_axis(var), V.event_values(df, lvl, var), None, "event"))
    elif category == "per_object_type":
        for lvl in levels:
            for t in req.objects.get(lvl, ()):
                align = t if var in V.OBJECT_VARS else None
                out.append((f"{t}_{var}", axis_for(var), V.collection_values(df, t, var), align, "collection"))
    elif category == "per_object":
        for lvl in levels:
            for t in req.objects.get(lvl, ()):
                for i in range(req.max_rank(t)):
                    out.append((f"{t}_{i}_{var}", axis_for(var), V.ranked_values(df, t, i, var), (t, i), "rank"))
    elif category == "per_diobject_pair":
        for lvl in levels:
            for t1, t2 in req.diobject_pairings.get(lvl, ()):
                axis = axis_for("mass" if var.startswith("minv_") else var)
                if var.startswith("minv_"):
                    axis = AXES[var]
                values = V.pair_values(df, t1, t2, "mass" if var.startswith("minv_") else var, cuts=req.object_cleaning)
                out.append((f"{t1}_{t2}_{var}", axis, values, (t1, t2), "pair"))
    else:
        raise ValueError(f"unknown histogram category {category!r}")
    return out


def hists_1d(df: DataFrame, req: Request) -> list[Hist]:
    hists: list[Hist] = []
    for category, variables in req.histograms_1d.items():
        for var in variables or ():
            if category == "per_event" and var in ("axo_score", "cicada_score") and not req.has_scores:
                raise ValueError("score histograms need has_scores")
            for name, axis, values, _, _ in _sources(df, req, category, var):
                hists.append(Hist.one_d(name, axis, values))
    return hists


def hists_2d(df: DataFrame, req: Request) -> list[Hist]:
    """2D histograms of the request.  Pairs never mix with object grains or non-score event
    variables, ranked objects never mix with whole collections, and two ranked variables
    must belong to the same object."""
    hists: list[Hist] = []
    for spec in req.histograms_2d:
        xs = _sources(df, req, spec["x_category"], spec["x_var"], spec.get("x_level"))
        ys = _sources(df, req, spec["y_category"], spec["y_var"], spec.get("y_level"))
        for xname, xaxis, xv, xalign, xfam in xs:
            for yname, yaxis, yv, yalign, yfam in ys:
                fams = {xfam, yfam}
                if "pair" in fams and (fams & {"collection", "rank", "event"}):
                    continue
                if fams == {"rank", "collection"}:
                    continue
                if xfam == yfam == "rank" and xalign != yalign:
                    continue
                if xfam == yfam == "pair" and xalign != yalign:
                    continue
                if xfam == yfam == "collection":
                    same_type = xname.split("_")[0] == yname.split("_")[0]
                    if same_type and spec["x_var"] == spec["y_var"]:
                        continue
                    if not same_type and xalign is not None and yalign is not None:
                        continue
                aligned = xalign is not None and xalign == yalign
                if fams == {"score", "pair"}:
                    pair_name = "_".join((xalign or yalign))
                    score_name = xname if xfam == "score" else yname
                    pair_var = spec["y_var"] if yfam == "pair" else spec["x_var"]
                    name = (f"{pair_name}_{score_name}_{pair_var}" if xfam == "score"
                            else f"{pair_name}_{pair_var}_{score_name}")
                else:
                    name = f"{xname}_{yname}"
                hists.append(Hist.two_d(name, xaxis, xv, yaxis, yv, aligned=aligned))
    return hists


def validate(df: DataFrame, req: Request, extra_paths: tuple[str, ...] = ()) -> None:
    """Fail before any work if a collection, bit or score the request uses is missing."""
    missing = []
    for lvl, types in req.objects.items():
        for t in types:
            if not O.has_collection(df, t, ("pt", "eta", "phi")):
                missing.append(f"collection {t}")
    for lvl, pairs in req.diobject_pairings.items():
        for t1, t2 in pairs:
            for t in (t1, t2):
                if not O.has_collection(df, t, ("pt", "eta", "phi")):
                    missing.append(f"collection {t}")
    for path in (*req.triggers, *extra_paths):
        if path == ANY_L1:
            continue
        emulated = (req.use_axo_emulated_score and "AXO" in path) or (req.use_cicada_emulated_score and "CICADA" in path)
        if not emulated and not has_bit(df, path):
            missing.append(f"trigger bit {path}")
    if missing:
        raise ValueError("request uses what the events lack: " + ", ".join(sorted(set(missing))))
