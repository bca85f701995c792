"""Histogram jobs over online-format events: 1D, by object type, and the 2D families."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import objects as O
from ..functions.axes import AXES, Axis, circular_bin, variable_bin
from ..operators import observables as V
from ..operators.histograms import Hist, fill
from ..sources.candidates import candidates
from ..sources.tables import EVENT_KEY, distinct_events
from .common import DEFAULT_TRIGGERS, scouting, stored_selections
from .request import Request, hists_1d, hists_2d
from .sql_text import DISTINCT_SCOUTING, KEY, bin_sql, bit, cut_sql, kept_sql, pair_sql, value_sql

HT = Axis("ht", 200, 0.0, 4000.0)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return O.with_cleaned(scouting(spark, root), ("L1Jet", "L1EG", "L1Mu"))


def l1jet_ht_by_trigger(spark: SparkSession, root: str) -> DataFrame:
    """Events per bin of cleaned hardware-jet HT under each default trigger."""
    ev = scouting(spark, root)
    ht = V.collection_values(ev, "L1Jet", "ht")
    out = fill(ev, stored_selections(ev, DEFAULT_TRIGGERS), [Hist.one_d("L1Jet_ht", HT, ht)]).hists
    return out.select("dataset", "trigger", "bin_x", "n")


def hist_1d(spark: SparkSession, root: str) -> DataFrame:
    """The default request's fifteen 1D histograms per dataset and trigger."""
    ev = _events(spark, root)
    req = Request()
    out = fill(ev, stored_selections(ev, req.triggers), hists_1d(ev, req)).hists
    return out.select("dataset", "trigger", "hist", "bin_x", "n")


def hist_by_object(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned hardware-object pt with the object type as a category axis."""
    ev = _events(spark, root)
    hists = [Hist.one_d("object_pt", AXES["pt"], V.collection_values(ev, t, "pt"), object=t)
             for t in ("L1Jet", "L1EG", "L1Mu")]
    out = fill(ev, stored_selections(ev, DEFAULT_TRIGGERS), hists).hists
    return out.select("dataset", "trigger", "hist", "bin_x", "n", "object")


def _fill_2d(spark: SparkSession, root: str, req: Request) -> DataFrame:
    ev = _events(spark, root)
    out = fill(ev, stored_selections(ev, req.triggers), hists_2d(ev, req)).hists
    return out.select("dataset", "trigger", "hist", "bin_x", "bin_y", "n")


def _spec(xc: str, xv: str, yc: str, yv: str, xl: str | None = None, yl: str | None = None) -> dict:
    d = {"x_category": xc, "x_var": xv, "y_category": yc, "y_var": yv}
    if xl:
        d["x_level"] = xl
    if yl:
        d["y_level"] = yl
    return d


def hist_2d(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned hardware-jet HT against the AXO score, one entry per event."""
    req = Request(histograms_1d={}, objects={"l1": ("L1Jet",)},
                  histograms_2d=(_spec("per_object_type", "ht", "per_event", "axo_score"),))
    return _fill_2d(spark, root, req)


def hist_2d_event_event(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of uncleaned per-event online variables (and the score against itself)."""
    names = [("axo_score", None), ("ht", "scouting"), ("met", "scouting"), ("mult", "scouting")]
    specs = []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            (xv, xl), (yv, yl) = names[i], names[j]
            specs.append(_spec("per_event", xv, "per_event", yv, xl, yl))
    specs.append(_spec("per_event", "axo_score", "per_event", "axo_score"))
    req = Request(histograms_1d={}, objects={"scouting": ()}, histograms_2d=tuple(specs))
    return _fill_2d(spark, root, req)


def hist_2d_event_collection(spark: SparkSession, root: str) -> DataFrame:
    """AXO score against cleaned hardware-jet variables; the score repeats for each jet."""
    specs = tuple(_spec("per_event", "axo_score", "per_object_type", v) for v in V.COLLECTION_VARS)
    req = Request(histograms_1d={}, objects={"l1": ("L1Jet",)}, histograms_2d=specs)
    return _fill_2d(spark, root, req)


def hist_2d_event_rank(spark: SparkSession, root: str) -> DataFrame:
    """AXO score against the kinematics of the i-th cleaned hardware jet, ranks 0 to 9."""
    specs = tuple(_spec("per_event", "axo_score", "per_object", v) for v in V.OBJECT_VARS)
    req = Request(histograms_1d={}, objects={"l1": ("L1Jet",)}, histograms_2d=specs, objects_max_i={"L1Jet": 10})
    return _fill_2d(spark, root, req)


def hist_2d_collection_collection(spark: SparkSession, root: str) -> DataFrame:
    """Joint per-collection variables of cleaned hardware jets and e/gammas."""
    ev = _events(spark, root)
    jet_ht = V.collection_values(ev, "L1Jet", "ht")
    hists = [
        Hist.two_d("L1Jet_ht_L1EG_ht", AXES["ht"], jet_ht, AXES["ht"], V.collection_values(ev, "L1EG", "ht")),
        Hist.two_d("L1Jet_mult_L1EG_mult", AXES["mult"], V.collection_values(ev, "L1Jet", "mult"),
                   AXES["mult"], V.collection_values(ev, "L1EG", "mult")),
        Hist.two_d("L1Jet_ht_L1EG_pt", AXES["ht"], jet_ht, AXES["pt"], V.collection_values(ev, "L1EG", "pt")),
    ]
    out = fill(ev, stored_selections(ev, DEFAULT_TRIGGERS), hists).hists
    return out.select("dataset", "trigger", "hist", "bin_x", "bin_y", "n")


def hist_2d_rank_rank(spark: SparkSession, root: str) -> DataFrame:
    """pt against eta of the same ranked cleaned hardware jet, ranks 0 to 3."""
    specs = (_spec("per_object", "pt", "per_object", "eta"),)
    req = Request(histograms_1d={}, objects={"l1": ("L1Jet",)}, histograms_2d=specs, objects_max_i={"L1Jet": 4})
    return _fill_2d(spark, root, req)


def hist_2d_score_pair(spark: SparkSession, root: str) -> DataFrame:
    """AXO score against the mass of the leading hardware jet-e/gamma pair."""
    req = Request(histograms_1d={}, objects={"l1": ()}, diobject_pairings={"l1": (("L1Jet", "L1EG"),)},
                  histograms_2d=(_spec("per_event", "axo_score", "per_diobject_pair", "mass"),))
    return _fill_2d(spark, root, req)


def hist_2d_pair_pair(spark: SparkSession, root: str) -> DataFrame:
    """Mass against deltaR of the leading hardware jet-e/gamma pair."""
    req = Request(histograms_1d={}, objects={"l1": ()}, diobject_pairings={"l1": (("L1Jet", "L1EG"),)},
                  histograms_2d=(_spec("per_diobject_pair", "mass", "per_diobject_pair", "deltaR"),))
    return _fill_2d(spark, root, req)


def bin_regular(spark: SparkSession, root: str) -> DataFrame:
    """The met-axis bin of every event's online MET."""
    ev = scouting(spark, root)
    rows = distinct_events(ev.select(*EVENT_KEY, AXES["met"].bin(F.col("ScoutingMET_pt")).alias("bin")))
    return rows.select(*EVENT_KEY, "bin")


def bin_log(spark: SparkSession, root: str) -> DataFrame:
    """Saved candidate masses on the log-spaced minv_log axis."""
    c = candidates(spark, root)
    return (c.select("dataset", "trigger", AXES["minv_log"].bin(F.col("e_mu_mass")).alias("bin"))
            .groupBy("dataset", "trigger", "bin").agg(F.count(F.lit(1)).alias("n")))


# Variable pt edges of the bin_custom job.
PT_EDGES = [0.0, 10.0, 20.0, 30.0, 50.0, 80.0, 120.0, 200.0, 500.0]


def bin_custom(spark: SparkSession, root: str) -> DataFrame:
    """Hardware-jet counts on a variable-edge pt axis, an integer bx axis and a circular phi axis."""
    ev = scouting(spark, root)
    kept = O.cleaned(ev, "L1Jet", ["pt", "phi"])
    stored = O.collection(ev, "L1Jet", ["bx"])
    fills = F.concat(
        F.transform(kept, lambda o: F.struct(F.lit("pt_var").alias("axis"), variable_bin(o["pt"], PT_EDGES).alias("bin"))),
        F.transform(stored, lambda o: F.struct(F.lit("bx").alias("axis"), o["bx"].cast("int").alias("bin"))),
        F.transform(kept, lambda o: F.struct(F.lit("phi_circ").alias("axis"),
                                             circular_bin(o["phi"], 16, -math.pi, math.pi).alias("bin"))),
    )
    rows = distinct_events(ev.select(*EVENT_KEY, fills.alias("_f")))
    return (rows.select(F.inline("_f")).filter(F.col("bin").isNotNull())
            .groupBy("axis", "bin").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- DuckDB restatements

_TRIGGER_ROWS = " UNION ALL ".join(
    f"SELECT dataset, '{t}' AS trigger, run, luminosityBlock, event FROM ev WHERE {bit(t)}" for t in DEFAULT_TRIGGERS)

L1JET_HT_BY_TRIGGER_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
jets AS (SELECT run, luminosityBlock, event, unnest(L1Jet_pt) AS pt, unnest(L1Jet_eta) AS eta,
                unnest(L1Jet_bx) AS bx FROM ev),
ht AS (SELECT run, luminosityBlock, event, sum(CAST(pt AS DOUBLE)) AS ht FROM jets
       WHERE bx = 0 AND {cut_sql('', 0.1, 10.0)} GROUP BY run, luminosityBlock, event),
sel AS ({_TRIGGER_ROWS})
SELECT sel.dataset, sel.trigger, {bin_sql('coalesce(ht.ht, 0)', 200, 0.0, 4000.0)} AS bin_x, count(*) AS n
FROM sel LEFT JOIN ht USING (run, luminosityBlock, event)
GROUP BY ALL
"""

def _object_fills(coll: str) -> str:
    fields = f"unnest({coll}_pt) AS pt, unnest({coll}_eta) AS eta, unnest({coll}_phi) AS phi, unnest({coll}_bx) AS bx"
    return f"""
{coll}_obj AS (SELECT run, luminosityBlock, event, {fields} FROM ev),
{coll}_kept AS (SELECT * FROM {coll}_obj WHERE bx = 0 AND {cut_sql('', 0.1, 10.0)}),
{coll}_sums AS (SELECT ev.run, ev.luminosityBlock, ev.event, coalesce(sum(CAST(k.pt AS DOUBLE)), 0) AS ht,
                       count(k.pt) AS mult
                FROM ev LEFT JOIN {coll}_kept k USING (run, luminosityBlock, event) GROUP BY ALL)"""


def hist_1d_sql(selection_rows: str = _TRIGGER_ROWS, weights: bool = False, entry=bin_sql, select: str | None = None) -> str:
    """The default fifteen 1D histograms under the selections of ``selection_rows``
    (dataset, trigger, run, luminosityBlock, event over ``ev``); ``weights`` gives sumw, sumw2.
    ``entry`` turns a value into what is counted, and ``select`` takes the place of the counting."""
    parts = [f"""
l1_obj AS (SELECT run, luminosityBlock, event, unnest(L1Jet_pt) AS pt, unnest(L1Jet_bx) AS bx FROM ev
           UNION ALL SELECT run, luminosityBlock, event, unnest(L1EG_pt), unnest(L1EG_bx) FROM ev
           UNION ALL SELECT run, luminosityBlock, event, unnest(L1Mu_pt), unnest(L1Mu_bx) FROM ev),
l1_sums AS (SELECT ev.run, ev.luminosityBlock, ev.event, count(o.pt) AS mult,
                   coalesce(sum(CAST(o.pt AS DOUBLE)), 0) AS pt
            FROM ev LEFT JOIN (SELECT * FROM l1_obj WHERE bx = 0) o USING (run, luminosityBlock, event) GROUP BY ALL),
etsum AS (SELECT run, luminosityBlock, event, unnest(L1EtSum_pt) AS pt, unnest(L1EtSum_etSumType) AS typ,
                 unnest(L1EtSum_bx) AS bx FROM ev)"""]
    parts += [_object_fills("L1Jet"), _object_fills("L1EG")]
    fills = [
        f"SELECT run, luminosityBlock, event, 'axo_score_v4' AS hist, {entry('axol1tl_score_v4', 1000, 0.0, 4000.0)} AS b FROM ev WHERE axol1tl_score_v4 IS NOT NULL",
        f"SELECT run, luminosityBlock, event, 'l1_ht', {entry('pt', 200, 0.0, 4000.0)} FROM etsum WHERE bx = 0 AND typ = 1",
        f"SELECT run, luminosityBlock, event, 'l1_met', {entry('pt', 100, 0.0, 1000.0)} FROM etsum WHERE bx = 0 AND typ = 2",
        f"SELECT run, luminosityBlock, event, 'l1_mult', {entry('mult', 200, 0.0, 201.0)} FROM l1_sums",
        f"SELECT run, luminosityBlock, event, 'l1_pt', {entry('pt', 500, 0.0, 5000.0)} FROM l1_sums",
    ]
    for c in ("L1Jet", "L1EG"):
        fills += [
            f"SELECT run, luminosityBlock, event, '{c}_ht', {entry('ht', 200, 0.0, 4000.0)} FROM {c}_sums",
            f"SELECT run, luminosityBlock, event, '{c}_mult', {entry('mult', 200, 0.0, 201.0)} FROM {c}_sums",
            f"SELECT run, luminosityBlock, event, '{c}_pt', {entry('pt', 500, 0.0, 5000.0)} FROM {c}_kept",
            f"SELECT run, luminosityBlock, event, '{c}_eta', {entry('eta', 50, -5.0, 5.0)} FROM {c}_kept",
            f"SELECT run, luminosityBlock, event, '{c}_phi', {entry('phi', 30, -4.0, 4.0)} FROM {c}_kept",
        ]
    return (f"WITH ev AS ({DISTINCT_SCOUTING}),\n" + ",\n".join(p.strip() for p in parts)
            + ",\nfills AS (" + "\nUNION ALL ".join(fills) + f"),\nsel AS ({selection_rows})\n"
            + (select or "SELECT sel.dataset, sel.trigger, fills.hist, fills.b AS bin_x, "
               + ("CAST(count(*) AS DOUBLE) AS sumw, CAST(count(*) AS DOUBLE) AS sumw2\n" if weights else "count(*) AS n\n")
               + "FROM sel JOIN fills USING (run, luminosityBlock, event) GROUP BY ALL"))


HIST_1D_SQL = hist_1d_sql()

BIN_REGULAR_SQL = f"""
SELECT run, luminosityBlock, event, {bin_sql('ScoutingMET_pt', 100, 0.0, 1000.0)} AS bin
FROM ({DISTINCT_SCOUTING})
"""

_L1_KEPT = {c: kept_sql(c, 0.1, 10.0, in_time=True) for c in ("L1Jet", "L1EG", "L1Mu")}
_AX = {"score": (1000, 0.0, 4000.0), "ht": (200, 0.0, 4000.0), "met": (100, 0.0, 1000.0), "mult": (200, 0.0, 201.0),
       "pt": (500, 0.0, 5000.0), "eta": (50, -5.0, 5.0), "phi": (30, -4.0, 4.0), "mass": (300, 0.0, 3000.0),
       "deltaR": (300, 0.0, 6.5)}


def _b(x: str, axis: str) -> str:
    return bin_sql(x, *_AX[axis])


def _fills_2d_sql(ctes: str, fills: list[str]) -> str:
    """Count (hist, b1, b2) fills of each event under every trigger it passes."""
    return (f"WITH ev AS ({DISTINCT_SCOUTING}),\nsel AS ({_TRIGGER_ROWS}),\n{ctes},\n"
            f"f AS ({' UNION ALL '.join(fills)})\n"
            f"SELECT sel.dataset, sel.trigger, f.hist, f.b1 AS bin_x, f.b2 AS bin_y, count(*) AS n\n"
            f"FROM sel JOIN f USING ({KEY}) GROUP BY ALL")


_JET_SUMS = f"""jet AS (SELECT {KEY}, sum(CAST(pt AS DOUBLE)) AS ht, count(*) AS mult FROM {_L1_KEPT['L1Jet']} GROUP BY ALL),
eg AS (SELECT {KEY}, sum(CAST(pt AS DOUBLE)) AS ht, count(*) AS mult FROM {_L1_KEPT['L1EG']} GROUP BY ALL),
sums AS (SELECT ev.run, ev.luminosityBlock, ev.event, ev.axol1tl_score_v4 AS score,
                coalesce(jet.ht, 0) AS jet_ht, coalesce(jet.mult, 0) AS jet_mult,
                coalesce(eg.ht, 0) AS eg_ht, coalesce(eg.mult, 0) AS eg_mult
         FROM ev LEFT JOIN jet USING ({KEY}) LEFT JOIN eg USING ({KEY})),
jets AS (SELECT j.*, s.score FROM {_L1_KEPT['L1Jet']} j JOIN sums s USING ({KEY})),
egs AS (SELECT g.*, s.jet_ht FROM {_L1_KEPT['L1EG']} g JOIN sums s USING ({KEY}))"""

HIST_BY_OBJECT_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
sel AS ({_TRIGGER_ROWS}),
o AS ({' UNION ALL '.join(f"SELECT {KEY}, pt, '{c}' AS object FROM {q}" for c, q in _L1_KEPT.items())})
SELECT sel.dataset, sel.trigger, 'object_pt' AS hist, {_b('pt', 'pt')} AS bin_x, count(*) AS n, o.object
FROM sel JOIN o USING ({KEY}) GROUP BY ALL
"""

HIST_2D_SQL = _fills_2d_sql(_JET_SUMS, [
    f"SELECT {KEY}, 'L1Jet_ht_axo_score_v4' AS hist, {_b('jet_ht', 'ht')} AS b1, {_b('score', 'score')} AS b2 "
    f"FROM sums WHERE score IS NOT NULL"])

HIST_2D_COLLECTION_COLLECTION_SQL = _fills_2d_sql(_JET_SUMS, [
    f"SELECT {KEY}, 'L1Jet_ht_L1EG_ht' AS hist, {_b('jet_ht', 'ht')} AS b1, {_b('eg_ht', 'ht')} AS b2 FROM sums",
    f"SELECT {KEY}, 'L1Jet_mult_L1EG_mult', {_b('jet_mult', 'mult')}, {_b('eg_mult', 'mult')} FROM sums",
    f"SELECT {KEY}, 'L1Jet_ht_L1EG_pt', {_b('jet_ht', 'ht')}, {_b('pt', 'pt')} FROM egs"])

HIST_2D_EVENT_COLLECTION_SQL = _fills_2d_sql(_JET_SUMS, [
    f"SELECT {KEY}, 'axo_score_v4_L1Jet_ht' AS hist, {_b('score', 'score')} AS b1, {_b('jet_ht', 'ht')} AS b2 "
    f"FROM sums WHERE score IS NOT NULL",
    f"SELECT {KEY}, 'axo_score_v4_L1Jet_mult', {_b('score', 'score')}, {_b('jet_mult', 'mult')} FROM sums "
    f"WHERE score IS NOT NULL",
    *[f"SELECT {KEY}, 'axo_score_v4_L1Jet_{v}', {_b('score', 'score')}, {_b(v, v)} FROM jets WHERE score IS NOT NULL"
      for v in ("pt", "eta", "phi")]])

HIST_2D_EVENT_RANK_SQL = _fills_2d_sql(_JET_SUMS, [
    f"SELECT {KEY}, 'axo_score_v4_L1Jet_' || rank || '_{v}' AS hist, {_b('score', 'score')} AS b1, {_b(v, v)} AS b2 "
    f"FROM jets WHERE score IS NOT NULL AND rank < 10" for v in ("pt", "eta", "phi")])

HIST_2D_RANK_RANK_SQL = _fills_2d_sql(_JET_SUMS, [
    f"SELECT {KEY}, 'L1Jet_' || rank || '_pt_L1Jet_' || rank || '_eta' AS hist, {_b('pt', 'pt')} AS b1, "
    f"{_b('eta', 'eta')} AS b2 FROM jets WHERE rank < 4"])

_EVENT_VARS = f"""pf AS (SELECT {KEY}, sum(CAST(pt AS DOUBLE)) AS ht FROM (SELECT {KEY}, unnest(ScoutingPFJet_pt) AS pt FROM ev)
       GROUP BY ALL),
ev_vars AS (SELECT ev.run, ev.luminosityBlock, ev.event, CAST(ev.axol1tl_score_v4 AS DOUBLE) AS score,
                   coalesce(pf.ht, 0) AS ht, CAST(ev.ScoutingMET_pt AS DOUBLE) AS met,
                   len(ev.ScoutingPFJet_pt) + len(ev.ScoutingElectron_pt) + len(ev.ScoutingPhoton_pt)
                   + len(ev.ScoutingMuonNoVtx_pt) AS mult
            FROM ev LEFT JOIN pf USING ({KEY}))"""
_EV_NAMES = [("score", "axo_score_v4", "score"), ("ht", "scouting_ht", "ht"), ("met", "scouting_met", "met"),
             ("mult", "scouting_mult", "mult")]
HIST_2D_EVENT_EVENT_SQL = _fills_2d_sql(_EVENT_VARS, [
    f"SELECT {KEY}, '{nx}_{ny}' AS hist, {_b(cx, ax)} AS b1, {_b(cy, ay)} AS b2 FROM ev_vars "
    f"WHERE {cx} IS NOT NULL AND {cy} IS NOT NULL"
    for i, (cx, nx, ax) in enumerate(_EV_NAMES) for (cy, ny, ay) in (_EV_NAMES[i + 1:] + ([_EV_NAMES[0]] if i == 0 else []))])

_LEAD = {c: kept_sql(c, 0.1, 10.0, in_time=False) for c in ("L1Jet", "L1EG")}
_PAIR = pair_sql(None, None)
_LEADING_PAIR = f"""lp AS (SELECT a.run, a.luminosityBlock, a.event, a.pt AS a_pt, a.eta AS a_eta, a.phi AS a_phi,
                   b.pt AS b_pt, b.eta AS b_eta, b.phi AS b_phi
            FROM (SELECT * FROM {_LEAD['L1Jet']} WHERE rank = 0) a
            JOIN (SELECT * FROM {_LEAD['L1EG']} WHERE rank = 0) b USING ({KEY})),
pv AS (SELECT lp.run, lp.luminosityBlock, lp.event, {_PAIR['mass']} AS mass, {_PAIR['deltaR']} AS dr,
              ev.axol1tl_score_v4 AS score FROM lp JOIN ev USING ({KEY}))"""

HIST_2D_SCORE_PAIR_SQL = _fills_2d_sql(_LEADING_PAIR, [
    f"SELECT {KEY}, 'L1Jet_L1EG_axo_score_v4_mass' AS hist, {_b('score', 'score')} AS b1, {_b('mass', 'mass')} AS b2 "
    f"FROM pv WHERE score IS NOT NULL"])

HIST_2D_PAIR_PAIR_SQL = _fills_2d_sql(_LEADING_PAIR, [
    f"SELECT {KEY}, 'L1Jet_L1EG_mass_L1Jet_L1EG_deltaR' AS hist, {_b('mass', 'mass')} AS b1, "
    f"{_b('dr', 'deltaR')} AS b2 FROM pv"])

_CANDIDATE_MASSES = " UNION ALL ".join(
    f"SELECT dataset, '{t}' AS trigger, unnest(e_mu_mass_{t}) AS m FROM (SELECT DISTINCT ON (chunk_id) * FROM candidate_chunks)"
    for t in ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOTight", "DST_PFScouting_AXOVTight",
              "DST_PFScouting_ZeroBias"))

BIN_LOG_SQL = f"""
WITH c AS ({_CANDIDATE_MASSES}), v AS (SELECT dataset, trigger, {value_sql('m')} AS x FROM c)
SELECT dataset, trigger,
       CASE WHEN isnan(x) OR x >= 3000.0 THEN 1000 WHEN x < 0.01 THEN -1
            ELSE TRY_CAST(floor(1000.0 * (ln(x) - ln(0.01)) / (ln(3000.0) - ln(0.01))) AS INTEGER) END AS bin,
       count(*) AS n
FROM v GROUP BY ALL
"""

BIN_CUSTOM_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
k AS {kept_sql('L1Jet', 0.1, 10.0, in_time=True)},
b AS (SELECT 'pt_var' AS axis, CAST((SELECT count(*) FROM unnest([{', '.join(repr(e) for e in PT_EDGES)}]) t(e)
                                     WHERE e <= k.pt) - 1 AS INTEGER) AS bin FROM k
      UNION ALL
      SELECT 'bx', CAST(unnest(L1Jet_bx) AS INTEGER) FROM ev
      UNION ALL
      SELECT 'phi_circ', CAST(least(floor(16 * (d - 2 * pi() * floor(d / (2 * pi()))) / (2 * pi())), 15) AS INTEGER)
      FROM (SELECT CAST(phi AS DOUBLE) + pi() AS d FROM k))
SELECT axis, bin, count(*) AS n FROM b WHERE bin IS NOT NULL GROUP BY ALL
"""
