"""End-to-end studies: validate the request, fill cutflow and histograms in one pass, save the run.

Rather than repeating the pipeline once per trigger, every selection of a study
is evaluated in the same pass over the events (see
:mod:`trigscope.operators.histograms`), and results are written as tables
partitioned by dataset and run label together with the request text.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import objects as O
from ..functions import scores as S
from ..functions.axes import AXES, score_axis
from ..operators import curves as C
from ..operators import observables as V
from ..operators import selections as SEL
from ..operators.histograms import Hist, fill, values_of
from ..operators.pairs import leading_pair, with_pairs
from ..session import checkpoint_root, new_output_dir
from ..sources import results as R
from ..sources.manifests import manifest_files
from ..sources.tables import EVENT_KEY, distinct_events, read_table, table_path
from .common import l1nano, scouting
from .request import Request, hists_1d, hists_2d, validate
from .histograms import hist_1d_sql
from .selections import CONVENTIONAL_L1_SQL, THRESHOLDS, emulated_axo, emulated_cicada
from .sql_text import DISTINCT_L1NANO, DISTINCT_SCOUTING, KEY, bin_sql, bit, kept_sql, value_sql
from .common import DEFAULT_TRIGGERS

VERTICES = "nScoutingPrimaryVertex"
HIST_COLUMNS = ["dataset", "trigger", "hist", "bin_x", "sumw", "sumw2"]
EFFICIENCY_PROBES = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight", "DST_PFScouting_ZeroBias",
                     "L1_AXO_Nominal", SEL.ANY_L1)
PURITY_TRIGGERS = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight", "L1_AXO_Nominal", "L1_CICADA_Medium")


def axis_rows(hists: list[Hist]) -> list[tuple]:
    """Axis definitions of the filled histograms, as saved next to their contents."""
    axes = {(h.name, dim): axis for h in hists for dim, axis in (("x", h.x_axis), ("y", h.y_axis)) if axis is not None}
    return [(*key, a.name, a.bins, float(a.lo), float(a.hi), a.transform) for key, a in axes.items()]


def run_study(spark: SparkSession, root: str, req: Request, started: _dt.datetime | None = None) -> str:
    """Validate a request, fill what it asks for in one pass and save it; returns the folder of the saved runs."""
    started = started or _dt.datetime.now(_dt.timezone.utc)
    extra = (req.orthogonal_trigger,) if req.module == "efficiency" else ()
    ev = _checked(spark, root, req, extra_paths=extra)
    selections, hists = requested_selections(spark, root, ev, req), _default_hists(ev, req)
    filled = fill(ev, selections, hists, cutflow=True, materialize=True)
    if filled.cutflow.isEmpty():
        raise ValueError("no events match the request")
    h = filled.hists.select("dataset", "trigger", "hist", "object", "bin_x", "bin_y",
                            F.col("n").cast("double").alias("sumw"), F.col("n").cast("double").alias("sumw2"))
    out = R.save_run(spark, h, filled.cutflow, axis_rows(hists), req.to_json(), req.module, started)
    if req.save_branches:
        pair_branches(ev, selections, req).write.partitionBy("trigger").parquet(table_path(out, "pair_branches"))
    return out


def pair_branches(ev: DataFrame, selections: list[tuple[str, Column]], req: Request) -> DataFrame:
    """Observables of each requested pairing in every event a selection takes, with the event's identity."""
    pairings = [pair for pairs in req.diobject_pairings.values() for pair in pairs]
    if not pairings:
        raise ValueError("save_branches needs diobject_pairings")

    def named(a: str, b: str) -> Column:
        return F.transform(leading_pair(ev, a, b, cuts=req.object_cleaning), lambda p: F.struct(F.lit(f"{a}_{b}").alias("pairing"), p.alias("pair")))

    found = F.concat(*[named(a, b) for a, b in pairings])
    taken = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in selections]))
    rows = distinct_events(ev.select("dataset", *EVENT_KEY, taken.alias("_taken"), found.alias("_found")))
    rows = rows.select("dataset", *EVENT_KEY, F.explode("_taken").alias("trigger"), "_found")
    return rows.select("dataset", "trigger", *EVENT_KEY, F.inline("_found")).select(
        "dataset", "trigger", *EVENT_KEY, "pairing", "pair.*")


def requested_selections(spark: SparkSession, root: str, ev: DataFrame, req: Request) -> list[tuple[str, Column]]:
    """Labels and predicates of a request's module.

    ``default`` takes each trigger.  ``efficiency`` takes the orthogonal trigger and its overlap with each probe
    (plain probes are not filled).  ``purity`` takes each trigger and its events that no conventional L1 bit took.
    """
    chosen = {t: selection(spark, root, ev, req, t) for t in req.triggers}
    if req.module == "efficiency":
        o = req.orthogonal_trigger
        ortho = selection(spark, root, ev, req, o)
        return [(o, ortho)] + [(SEL.orthogonal_label(o, t), ortho & cond) for t, cond in chosen.items()]
    if req.module == "purity":
        return [row for t, cond in chosen.items() for row in ((t, cond), (SEL.pure_label(t), SEL.pure(ev, t, cond)))]
    if req.module != "default":
        raise ValueError(f"unknown module {req.module!r}")
    return list(chosen.items())


def _default_hists(ev: DataFrame, req: Request) -> list[Hist]:
    """Every histogram the request asks for, 1D and 2D, filled in the same pass."""
    return hists_1d(ev, req) + hists_2d(ev, req)


def _columns(req: Request) -> list[str]:
    """Output columns of a study: ``bin_y`` joins them when the request has 2D histograms."""
    return HIST_COLUMNS if not req.histograms_2d else [*HIST_COLUMNS[:4], "bin_y", *HIST_COLUMNS[4:]]


def requested_events(spark: SparkSession, root: str, ev: DataFrame, req: Request) -> DataFrame:
    """The events a request covers: its datasets (all when it names none) and, when
    ``n_files`` is not -1, only events read from each dataset's first n manifest files."""
    if req.dataset_name:
        ev = ev.filter(F.col("dataset").isin(list(req.dataset_name)))
    if req.n_files >= 0:
        files = (manifest_files(read_table(spark, root, "manifests")).filter(F.col("file_pos") < req.n_files)
                 .select(F.col("path").alias("source_file")).distinct())
        ev = ev.join(files, "source_file", "left_semi")
    return ev


def _raw_events(spark: SparkSession, root: str, req: Request) -> DataFrame:
    """The event table of the request's format: hardware-format events when ``is_l1nano``."""
    return l1nano(spark, root) if req.is_l1nano else scouting(spark, root)


def _prepared(spark: SparkSession, root: str, req: Request, raw: DataFrame | None = None) -> DataFrame:
    raw = _raw_events(spark, root, req) if raw is None else raw
    names = dict.fromkeys(t for types in req.objects.values() for t in types)
    cleaned = O.with_cleaned(requested_events(spark, root, raw, req), list(names), req.object_cleaning)
    pairings = [tuple(pair) for pairs in req.diobject_pairings.values() for pair in pairs]
    return with_pairs(cleaned, pairings, req.object_cleaning)


def selection(spark: SparkSession, root: str, ev: DataFrame, req: Request, path: str) -> Column:
    """The predicate of one trigger path under a request: AXO (CICADA) paths are emulated
    from the score when the request says so, every other path is its stored bit."""
    if req.use_axo_emulated_score and "AXO" in path:
        return emulated_axo(ev, read_table(spark, root, THRESHOLDS), path, req.axo_version_trig)
    if req.use_cicada_emulated_score and "CICADA" in path:
        return emulated_cicada(ev, read_table(spark, root, THRESHOLDS), path, req.cicada_version_trig)
    return SEL.stored_bit(ev, path)


def _checked(spark: SparkSession, root: str, req: Request, extra_paths: tuple[str, ...] = ()) -> DataFrame:
    """Validate the request against the events' columns (no data is read), then prepare the events."""
    raw = _raw_events(spark, root, req)
    validate(raw, req, extra_paths)
    missing = []
    if req.use_axo_emulated_score and any("AXO" in p for p in (*req.triggers, *extra_paths)):
        if not S.has_axo_score(raw, req.axo_version_trig):
            missing.append(f"AXO {req.axo_version_trig} score")
    if req.use_cicada_emulated_score and any("CICADA" in p for p in (*req.triggers, *extra_paths)):
        if not S.has_cicada_score(raw, req.cicada_version_trig):
            missing.append(f"CICADA {req.cicada_version_trig} score")
    if missing:
        raise ValueError("request uses what the events lack: " + ", ".join(missing))
    return _prepared(spark, root, req, raw)


def _study(spark: SparkSession, root: str, req: Request) -> DataFrame:
    return R.saved_rows(spark, run_study(spark, root, req), "saved_hists").select(*_columns(req))


def study_default(spark: SparkSession, root: str, req: Request | None = None) -> DataFrame:
    """Cutflow and the request's histograms under each trigger, saved under dataset and run label."""
    return _study(spark, root, (req or Request()).with_(module="default"))


def study_efficiency(spark: SparkSession, root: str, req: Request | None = None) -> DataFrame:
    """Histograms for the orthogonal trigger and for its overlap with each probe trigger, saved like the default study."""
    return _study(spark, root, (req or Request(triggers=EFFICIENCY_PROBES)).with_(module="efficiency"))


def study_purity(spark: SparkSession, root: str, req: Request | None = None) -> DataFrame:
    """Histograms for each trigger and for its events that no conventional L1 bit took, saved like the default study."""
    return _study(spark, root, (req or Request(triggers=PURITY_TRIGGERS)).with_(module="purity"))


# Pair observables and the observables of single objects that a full request fills.
PAIR_HISTS = ("mass", "deltaR", "pt", "eta", "phi", "obj1_pt", "obj1_eta", "obj1_phi", "obj2_pt", "obj2_eta", "obj2_phi")
CUSTOM_REQUEST = {
    "module": "default",
    "triggers": ["DST_PFScouting_AXONominal", "DST_PFScouting_ZeroBias"],
    "objects": {"l1": ["L1Jet"], "scouting": ["ScoutingMuonVtx"]},
    "diobject_pairings": {"l1": [["L1Jet", "L1Jet"]], "scouting": [["ScoutingMuonVtx", "ScoutingMuonVtx"]]},
    "histograms_1d": {"per_event": ["axo_score"], "per_object_type": ["ht", "mult", "pt", "eta", "phi"],
                      "per_object": ["pt", "eta", "phi"], "per_diobject_pair": list(PAIR_HISTS)},
    "objects_max_i": {"L1Jet": 10, "ScoutingMuonVtx": 4},
    "object_cleaning": {"L1Jet": {"pt": [30, 999.5], "eta": [-2.5, 2.5]},
                        "ScoutingMuonVtx": {"pt": [5, None], "eta": [-2.4, 2.4]}},
    "anomaly_score_max": {"AXO": {"v4": 400}},
    "save_branches": True,
}


def study_custom_request(spark: SparkSession, root: str, request: dict | None = None) -> DataFrame:
    """A study from a full request: its own cuts, score range, ranked objects and pairs, whose observables are saved too.

    ``request`` has the keys of a request file.  The default looks at hardware jets and online muons above
    stricter cuts than the built-in ones.
    """
    return _study(spark, root, Request.from_dict(CUSTOM_REQUEST if request is None else request))


# Adjacent bins merged in the report, by histogram.
REPORT_REBIN = {"l1_ht": 5, "l1_met": 2}
REPORT_COLUMNS = ("dataset", "module", "trigger", "hist", "bin_x", "n", "k", "share", "err_lo", "err_hi")


def study_curves(spark: SparkSession, out: str, factors: dict[str, int] | None = None) -> DataFrame:
    """Efficiency or purity of every trigger in each bin of each 1D histogram of the saved runs in ``out``.

    Which labels belong together follows from the saved requests.  Each run's labels are paired in one
    aggregate, without joining the contents to themselves.
    """
    contents = C.rebin_1d(R.saved_contents(spark, out), R.axes(read_table(spark, out, "hist_axes")), factors or {})
    runs = read_table(spark, out, "hist_runs")
    request = F.from_json("request", "struct<triggers: array<string>, orthogonal_trigger: string>")
    runs = runs.where(F.col("module").isin("efficiency", "purity")).select("run_id", "dataset", "module", request.alias("r"))
    efficiency = F.col("module") == "efficiency"
    base = lambda t: F.when(efficiency, F.col("r.orthogonal_trigger")).otherwise(t)
    part = lambda t: F.when(efficiency, F.concat("r.orthogonal_trigger", F.lit("_"), t)).otherwise(F.concat(F.lit(SEL.pure_label("")), t))
    # Every label counts as whole (part = 0) or part (part = 1) for one or more triggers.
    roles = F.transform("r.triggers", lambda t: F.array(
        F.struct(base(t).alias("label"), t.alias("trigger"), F.lit(0).alias("part")),
        F.struct(part(t).alias("label"), t.alias("trigger"), F.lit(1).alias("part"))))
    roles = runs.select("run_id", "dataset", "module", F.inline(F.flatten(roles)))
    rows = contents.withColumnRenamed("trigger", "label").join(roles, ["run_id", "label"])
    total = lambda part: F.sum(F.when(F.col("part") == part, F.col("sumw")).otherwise(0.0))
    curves = rows.groupBy("run_id", "dataset", "module", "trigger", "hist", "object", "bin_x").agg(total(0).alias("n"), total(1).alias("k"))
    share, lo, hi = C.ratio_with_errors(F.col("k"), F.col("n"))
    return curves.where(F.col("n") > 0).withColumns({"share": share, "err_lo": lo, "err_hi": hi})


def saved_study_report(spark: SparkSession, root: str) -> DataFrame:
    """From events to curves through storage: save the efficiency and purity studies, read them back, give every curve."""
    folders = [run_study(spark, root, Request(module="efficiency", triggers=EFFICIENCY_PROBES)),
               run_study(spark, root, Request(module="purity", triggers=PURITY_TRIGGERS))]
    efficiency, purity = (study_curves(spark, out, REPORT_REBIN).select(*REPORT_COLUMNS) for out in folders)
    return efficiency.unionByName(purity)


def study_pileup(spark: SparkSession, root: str, req: Request | None = None) -> DataFrame:
    """How the request's 1D observables change with the number of recorded vertices, under the efficiency study's selections."""
    return save_pileup_study(spark, root, (req or Request(triggers=EFFICIENCY_PROBES)).with_(module="efficiency"))[1]


def save_pileup_study(spark: SparkSession, root: str, req: Request, started: _dt.datetime | None = None) -> tuple[str, DataFrame]:
    """Save the means of every observable by selection and number of vertices; returns the folder and the saved rows.

    ``means`` and ``events`` (events by dataset, selection and vertices) lie under dataset and run label.  Entries are
    summed for each set of selections that events pass, in one pass, and those few sums are then dealt to the selections.
    """
    ev = _checked(spark, root, req, extra_paths=(req.orthogonal_trigger,))
    if VERTICES not in ev.columns:
        raise ValueError(f"events lack column(s) ['{VERTICES}']")
    selections, hists = requested_selections(spark, root, ev, req), hists_1d(ev, req)
    entries = [F.transform(h.values.array(), lambda v: F.struct(F.lit(i).alias("h"), v.alias("v"))) for i, h in enumerate(hists)]
    # Each event enters once more under -1, which counts the events themselves.
    entries.append(F.array(F.struct(F.lit(-1).alias("h"), F.lit(0.0).alias("v"))))
    passed = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in selections]))
    taken = ev.where(reduce(or_, [cond for _, cond in selections]))
    events = distinct_events(taken.select("dataset", *EVENT_KEY, F.col(VERTICES).cast("int").alias("vertices"), passed.alias("_passed"), F.concat(*entries).alias("_entries")))
    values = events.select("dataset", "vertices", "_passed", F.inline("_entries")).where("v is not null and not isnan(v)")
    sums = values.groupBy("dataset", "vertices", "_passed", "h").agg(F.count("*").alias("n"), F.avg("v").alias("mean"), (F.var_pop("v") * F.count("*")).alias("squares"))
    checkpoint_root(spark)
    sums = sums.checkpoint()
    # Squared deviations add up once each part's are taken from the common mean.
    key = ["dataset", "trigger", "h", "vertices"]
    parts = sums.select("dataset", "vertices", "h", "n", "mean", "squares", F.explode("_passed").alias("trigger"))
    one = Window.partitionBy(*key)  # one row for each set of selections
    parts = parts.withColumn("all", F.sum(F.col("n") * F.col("mean")).over(one) / F.sum("n").over(one))
    deviations = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("all"), 2))
    rows = parts.groupBy(*key).agg(F.sum("n").alias("n"), F.first("all").alias("mean"), deviations.alias("d")).select(
        *key, "n", "mean", F.when(F.col("n") > 1, F.sqrt(F.col("d") / (F.col("n") - 1) / F.col("n"))).alias("err"))
    out, label = new_output_dir(spark, "pileup"), F.lit(R.run_label(started or _dt.datetime.now(_dt.timezone.utc)))
    names = F.array(*[F.lit(h.name) for h in hists])
    means = rows.where("h >= 0").select("dataset", "trigger", F.get(names, F.col("h")).alias("hist"), "vertices", "n", "mean", "err")
    counts = rows.where("h < 0").select("dataset", "trigger", "vertices", F.col("n").alias("n_events"))
    for name, table in (("events", counts), ("means", means)):
        table.withColumn("run_label", label).write.partitionBy("dataset", "run_label").parquet(f"{out}/{name}")
    saved = means.withColumn("run_label", label)
    return out, spark.read.schema(saved.schema).parquet(f"{out}/means").select(*means.columns)


def emulated_trigger_study(spark: SparkSession, root: str) -> DataFrame:
    """The default study with the AXO paths replaced by the v4 score above their working points."""
    return study_default(spark, root, Request(use_axo_emulated_score=True, axo_version_trig="v4"))


def l1nano_score_study(spark: SparkSession, root: str) -> DataFrame:
    """Score histograms of hardware-format events under emulated AXO and CICADA triggers and zero bias."""
    ev = l1nano(spark, root)
    for ok, what in ((S.has_axo_score(ev, "v4"), "AXO v4 score"), (S.has_cicada_score(ev, "2024"), "CICADA 2024 score")):
        if not ok:
            raise ValueError(f"events lack the {what}")
    thresholds = read_table(spark, root, THRESHOLDS)
    sels = [("L1_AXO_Nominal", emulated_axo(ev, thresholds, "L1_AXO_Nominal", "v4")),
            ("L1_CICADA_Medium", emulated_cicada(ev, thresholds, "L1_CICADA_Medium", "2024")),
            ("L1_ZeroBias", SEL.stored_bit(ev, "L1_ZeroBias"))]
    hists = [Hist.one_d("axo_score_v4", score_axis("axo", "v4"), values_of(S.axo_score(ev, "v4"))),
             Hist.one_d("cicada_score_2024", score_axis("cicada", "2024"), values_of(S.cicada_score(ev, "2024")))]
    out = fill(ev, sels, hists).hists
    return out.select("dataset", "trigger", "hist", "bin_x", F.col("n").cast("double").alias("sumw"),
                      F.col("n").cast("double").alias("sumw2"))


def efficiency_study_curves(spark: SparkSession, root: str, ortho: str = "L1_ZeroBias",
                            probes: tuple[str, ...] = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight",
                                                       "L1_AXO_Nominal")) -> DataFrame:
    """Efficiency of each probe per bin of cleaned hardware-jet HT, computed straight from events."""
    ev = scouting(spark, root)
    sels = [(ortho, SEL.stored_bit(ev, ortho))] + [(t, SEL.orthogonal(ev, ortho, t)) for t in probes]
    h = fill(ev, sels, [Hist.one_d("L1Jet_ht", AXES["ht"], V.collection_values(ev, "L1Jet", "ht"))]).hists
    den = h.filter(F.col("trigger") == ortho).select("dataset", "bin_x", "n")
    num = h.filter(F.col("trigger") != ortho).select("dataset", F.col("trigger").alias("probe"), "bin_x",
                                                     F.col("n").alias("k"))
    pairs = den.select("*", F.explode(F.array(*[F.lit(t) for t in probes])).alias("probe"))
    j = pairs.join(num, ["dataset", "probe", "bin_x"], "left").withColumn("k", F.coalesce("k", F.lit(0)).cast("bigint"))
    eff, lo, hi = C.ratio_with_errors(F.col("k").cast("double"), F.col("n").cast("double"))
    return j.select("dataset", "probe", "bin_x", "n", "k", eff.alias("eff"), lo.alias("err_lo"), hi.alias("err_hi"))


OVERALL_BIN = -2


def purity_study_curves(spark: SparkSession, root: str,
                        triggers: tuple[str, ...] = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight")) -> DataFrame:
    """Purity per AXO-score bin, and overall in bin -2 (null scores included), computed straight from events."""
    ev = scouting(spark, root)
    sels = []
    for t in triggers:
        bit = SEL.stored_bit(ev, t)
        sels += [(t, bit), (SEL.pure_label(t), SEL.pure(ev, t, bit))]
    filled = fill(ev, sels, [Hist.one_d("axo_score_v4", score_axis("axo", "v4"), values_of(S.axo_score(ev, "v4")))],
                  cutflow=True)
    per_bin = filled.hists.select("dataset", "trigger", "bin_x", "n")
    overall = filled.cutflow.filter(F.col("selection") != "start").select(
        "dataset", F.col("selection").alias("trigger"), F.lit(OVERALL_BIN).alias("bin_x"), F.col("n_events").alias("n"))
    rows = per_bin.unionByName(overall)
    prefix = SEL.pure_label("")
    den = rows.filter(~F.col("trigger").startswith(prefix))
    num = rows.filter(F.col("trigger").startswith(prefix)).select(
        "dataset", F.expr(f"substring(trigger, {len(prefix) + 1})").alias("trigger"), "bin_x", F.col("n").alias("k"))
    j = den.filter(F.col("n") > 0).join(num, ["dataset", "trigger", "bin_x"], "left").withColumn(
        "k", F.coalesce("k", F.lit(0)).cast("bigint"))
    return j.select("dataset", "trigger", "bin_x", F.col("n").cast("bigint").alias("n"), "k",
                    (F.lit(100.0) * F.col("k") / F.col("n")).alias("purity"))


def save_results(spark: SparkSession, root: str, dataset: str | None = None) -> DataFrame:
    """Run the default study for ``dataset`` (for each one if none is named) and save it; one summary row per saved run."""
    out = run_study(spark, root, Request(dataset_name=None if dataset is None else (dataset,)))
    rows = lambda table: read_table(spark, out, table).groupBy("run_id").agg(F.count("*").alias(table))
    runs = read_table(spark, out, "hist_runs").join(rows("saved_hists"), "run_id", "left").join(rows("saved_cutflows"), "run_id", "left")
    return runs.select("dataset", "run_label", "module", F.coalesce("saved_hists", F.lit(0)).cast("bigint").alias("n_hist_rows"),
                       F.coalesce("saved_cutflows", F.lit(0)).cast("bigint").alias("n_cutflow_rows"))


# ---------------------------------------------------------------- DuckDB restatements

def _rows_sql(selections: list[tuple[str, str]], table: str = "ev") -> str:
    """(dataset, label, event key) of every event passing each (label, SQL predicate)."""
    return " UNION ALL ".join(f"SELECT dataset, '{label}' AS trigger, {KEY} FROM {table} WHERE {cond}"
                              for label, cond in selections)


_ANY_L1_SQL = "(" + " OR ".join(bit(b) for b in CONVENTIONAL_L1_SQL) + ")"


def _threshold_sql(seed: str, version: str, column: str = "threshold") -> str:
    return (f"(SELECT {column} FROM score_thresholds WHERE seed = '{seed}' AND CAST(version AS VARCHAR) = '{version}')")


def _emulated_sql(score: str, seed: str, version: str, column: str = "threshold") -> str:
    x = value_sql(score)
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND {x} > {_threshold_sql(seed, version, column)})"


STUDY_DEFAULT_SQL = hist_1d_sql(_rows_sql([(p, bit(p)) for p in DEFAULT_TRIGGERS]), weights=True)
_EFFICIENCY_ROWS = _rows_sql(
    [("L1_ZeroBias", bit("L1_ZeroBias"))]
    + [(f"L1_ZeroBias_{t}", f"{bit('L1_ZeroBias')} AND {_ANY_L1_SQL if t == SEL.ANY_L1 else bit(t)}")
       for t in EFFICIENCY_PROBES])
STUDY_EFFICIENCY_SQL = hist_1d_sql(_EFFICIENCY_ROWS, weights=True)
STUDY_PILEUP_SQL = hist_1d_sql(_EFFICIENCY_ROWS, entry=lambda x, *axis: value_sql(x), select=f"""
SELECT sel.dataset, sel.trigger, fills.hist, ev.{VERTICES} AS vertices, count(*) AS n, avg(fills.b) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(fills.b) / sqrt(count(*)) END AS err
FROM sel JOIN fills USING (run, luminosityBlock, event) JOIN ev USING (run, luminosityBlock, event)
WHERE NOT isnan(fills.b) GROUP BY ALL
""")
STUDY_PURITY_SQL = hist_1d_sql(_rows_sql(
    [row for t in PURITY_TRIGGERS for row in ((t, bit(t)), (f"pure_L1_{t}", f"{bit(t)} AND NOT {_ANY_L1_SQL}"))]),
    weights=True)
_MERGED_BIN = ("CASE WHEN hist = 'l1_ht' THEN CASE WHEN bin_x < 0 THEN -1 WHEN bin_x >= 200 THEN 40 ELSE bin_x // 5 END "
               "WHEN hist = 'l1_met' THEN CASE WHEN bin_x < 0 THEN -1 WHEN bin_x >= 100 THEN 50 ELSE bin_x // 2 END ELSE bin_x END")
SAVED_STUDY_REPORT_SQL = f"""
WITH c AS (SELECT 'efficiency' AS module, * FROM ({STUDY_EFFICIENCY_SQL}) UNION ALL SELECT 'purity', * FROM ({STUDY_PURITY_SQL})),
m AS (SELECT module, dataset, trigger AS label, hist, CAST({_MERGED_BIN} AS INTEGER) AS bin_x, sum(sumw) AS c FROM c GROUP BY ALL),
t AS (SELECT 'efficiency' AS module, t AS trigger, 'L1_ZeroBias' AS whole, 'L1_ZeroBias_' || t AS part FROM (SELECT unnest({list(EFFICIENCY_PROBES)}) AS t)
      UNION ALL SELECT 'purity', t, t, 'pure_L1_' || t FROM (SELECT unnest({list(PURITY_TRIGGERS)}) AS t)),
r AS (SELECT m.dataset, m.module, t.trigger, m.hist, m.bin_x, m.c AS n, coalesce(k.c, 0) AS k
      FROM m JOIN t ON m.module = t.module AND m.label = t.whole
      LEFT JOIN m k ON k.module = m.module AND k.dataset = m.dataset AND k.label = t.part AND k.hist = m.hist AND k.bin_x = m.bin_x)
SELECT *, 100 * k / n AS share, least(100 * sqrt(k / n * (1 - k / n) / n), 100 * k / n) AS err_lo,
       least(100 * sqrt(k / n * (1 - k / n) / n), 100 - 100 * k / n) AS err_hi
FROM r
"""
EMULATED_TRIGGER_STUDY_SQL = hist_1d_sql(_rows_sql([
    ("DST_PFScouting_AXONominal", _emulated_sql("axol1tl_score_v4", "AXONominal", "v4")),
    ("DST_PFScouting_AXOVTight", _emulated_sql("axol1tl_score_v4", "AXOVTight", "v4")),
    ("DST_PFScouting_ZeroBias", bit("DST_PFScouting_ZeroBias"))]), weights=True)

L1NANO_SCORE_STUDY_SQL = f"""
WITH ev AS ({DISTINCT_L1NANO}),
sel AS ({_rows_sql([
    ("L1_AXO_Nominal", _emulated_sql("axol1tl_v4_AXOScore", "AXONominal", "v4", "hw_threshold")),
    ("L1_CICADA_Medium", _emulated_sql("CICADA2024_CICADAScore", "CICADAMedium", "2024")),
    ("L1_ZeroBias", bit("L1_ZeroBias"))])}),
fills AS (SELECT {KEY}, 'axo_score_v4' AS hist, {bin_sql('CAST(axol1tl_v4_AXOScore AS DOUBLE) / 16', 1000, 0.0, 4000.0)} AS b
          FROM ev WHERE axol1tl_v4_AXOScore IS NOT NULL
          UNION ALL
          SELECT {KEY}, 'cicada_score_2024', {bin_sql('CICADA2024_CICADAScore', 1000, 0.0, 256.0)}
          FROM ev WHERE CICADA2024_CICADAScore IS NOT NULL)
SELECT sel.dataset, sel.trigger, fills.hist, fills.b AS bin_x, CAST(count(*) AS DOUBLE) AS sumw,
       CAST(count(*) AS DOUBLE) AS sumw2
FROM sel JOIN fills USING ({KEY}) GROUP BY ALL
"""

_HT_BIN = bin_sql("coalesce(jet.ht, 0)", 200, 0.0, 4000.0)
EFFICIENCY_STUDY_CURVES_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
jet AS (SELECT {KEY}, sum(CAST(pt AS DOUBLE)) AS ht FROM {kept_sql('L1Jet', 0.1, 10.0, in_time=True)} GROUP BY ALL),
e AS (SELECT ev.*, {_HT_BIN} AS b FROM ev LEFT JOIN jet USING ({KEY}) WHERE {bit('L1_ZeroBias')}),
c AS ({' UNION ALL '.join(f"SELECT dataset, '{t}' AS probe, b, count(*) AS n, count(*) FILTER (WHERE {bit(t)}) AS k FROM e GROUP BY ALL"
                          for t in ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight", "L1_AXO_Nominal"))})
SELECT dataset, probe, b AS bin_x, n, k, 100.0 * k / n AS eff,
       least(100.0 * sqrt((k / n) * (1 - k / n) / n), 100.0 * k / n) AS err_lo,
       least(100.0 * sqrt((k / n) * (1 - k / n) / n), 100.0 - 100.0 * k / n) AS err_hi
FROM c
"""

_SCORE_BIN = bin_sql("axol1tl_score_v4", 1000, 0.0, 4000.0)
PURITY_STUDY_CURVES_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
c AS ({' UNION ALL '.join(
    f"SELECT dataset, '{t}' AS trigger, {_SCORE_BIN} AS bin_x, count(*) AS n, "
    f"count(*) FILTER (WHERE NOT {_ANY_L1_SQL}) AS k FROM ev WHERE {bit(t)} AND axol1tl_score_v4 IS NOT NULL GROUP BY ALL "
    f"UNION ALL SELECT dataset, '{t}', -2, count(*), count(*) FILTER (WHERE NOT {_ANY_L1_SQL}) FROM ev "
    f"WHERE {bit(t)} GROUP BY ALL"
    for t in ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight"))})
SELECT dataset, trigger, CAST(bin_x AS INTEGER) AS bin_x, n, k, 100.0 * k / n AS purity FROM c WHERE n > 0
"""
