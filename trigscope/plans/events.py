"""Per-event and per-object jobs: reading, nesting, scores, event sums and cleaned collections.

Every job first derives the few values it returns, then keeps one row per event
key, so the de-duplicating shuffle carries derived values rather than raw lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import kinematics as K
from ..functions import objects as O
from ..functions import scores as S
from ..operators import observables as V
from ..sources.events import nest, scan_events as _scan_events
from ..sources.tables import EVENT_KEY, distinct_events
from .common import l1nano, scouting
from .sql_text import DISTINCT_L1NANO, DISTINCT_SCOUTING, KEY, cut_sql, kept_sql, vector_sql

ID = ("dataset", *EVENT_KEY)


def scan_events(spark: SparkSession, root: str, datasets: list[str] | None = None) -> DataFrame:
    """Events of the named datasets (all by default), one row per event, tagged with the dataset."""
    ev = _scan_events(spark, [f"{root.rstrip('/')}/scouting_events.parquet"], datasets,
                      required=("dataset", "source_file"))
    return distinct_events(ev.select(*ID, "source_file"))


def nest_collections(spark: SparkSession, root: str) -> DataFrame:
    """Flat ``Prefix_field`` branches grouped into collections and records, one row per event."""
    nested = nest(scouting(spark, root))
    keep = ["run", "luminosityBlock", "event", "L1Jet", "L1EG", "L1Mu", "L1EtSum", "ScoutingPFJet",
            "ScoutingElectron", "ScoutingPhoton", "ScoutingMuonVtx", "ScoutingMuonNoVtx", "ScoutingMET", "axol1tl"]
    return distinct_events(nested.select(*keep))


def axo_score(spark: SparkSession, root: str, version: str = "v4") -> DataFrame:
    """Physical AXO score of every event of both formats."""
    parts = []
    for source, ev in (("scouting", scouting(spark, root)), ("l1nano", l1nano(spark, root))):
        parts.append(distinct_events(ev.select(*ID, F.lit(source).alias("source"),
                                               S.axo_score(ev, version).alias("score"))))
    return parts[0].unionByName(parts[1])


def cicada_score(spark: SparkSession, root: str, version: str = "2024") -> DataFrame:
    """CICADA score of every hardware-format event."""
    ev = l1nano(spark, root)
    return distinct_events(ev.select(*ID, S.cicada_score(ev, version).alias("score")))


def event_ht(spark: SparkSession, root: str) -> DataFrame:
    """Scalar pt sum of all online jets per event, uncleaned."""
    ev = scouting(spark, root)
    return distinct_events(ev.select(*ID, V.event_ht(ev, "scouting").alias("ht")))


def event_met(spark: SparkSession, root: str) -> DataFrame:
    """Missing transverse momentum of every event of both formats."""
    parts = []
    for source, level, ev in (("scouting", "scouting", scouting(spark, root)), ("l1nano", "full_reco", l1nano(spark, root))):
        parts.append(distinct_events(ev.select(*ID, F.lit(source).alias("source"),
                                               V.event_met(ev, level).alias("met"))))
    return parts[0].unionByName(parts[1])


def event_mult(spark: SparkSession, root: str) -> DataFrame:
    """Object counts per event over the hardware (in time) and online collection lists, uncleaned."""
    ev = scouting(spark, root)
    return distinct_events(ev.select(*ID, V.event_mult(ev, "l1").alias("l1_mult"),
                                     V.event_mult(ev, "scouting").alias("scouting_mult")))


def event_sum_pt(spark: SparkSession, root: str) -> DataFrame:
    """Summed pt per event over the hardware (in time) and online collection lists, uncleaned."""
    ev = scouting(spark, root)
    return distinct_events(ev.select(*ID, V.event_sum_pt(ev, "l1").alias("l1_pt"),
                                     V.event_sum_pt(ev, "scouting").alias("scouting_pt")))


def full_reco_observables(spark: SparkSession, root: str) -> DataFrame:
    """Offline per-event HT (all jets), MET, multiplicity and summed pt of the jets,
    electrons, photons and muons of hardware-format events, uncleaned."""
    ev = l1nano(spark, root)
    return distinct_events(ev.select(*ID, V.event_ht(ev, "full_reco").alias("ht"), V.event_met(ev, "full_reco").alias("met"),
                                     V.event_mult(ev, "full_reco").alias("mult"),
                                     V.event_sum_pt(ev, "full_reco").alias("sum_pt")))


def l1_energy_sums(spark: SparkSession, root: str) -> DataFrame:
    """In-time hardware HT (type 1) and MET (type 2) records, one row each, not summed."""
    ev = scouting(spark, root)
    sums = O.collection(ev, "L1EtSum", ["pt", "etSumType", "bx"])
    tagged = F.filter(F.transform(sums, lambda o, i: F.struct(
        F.when(o["bx"] == 0, F.when(o["etSumType"] == 1, F.lit("ht")).when(o["etSumType"] == 2, F.lit("met"))).alias("kind"),
        i.alias("pos"), o["pt"].cast("double").alias("value"))), lambda r: r["kind"].isNotNull())
    rows = distinct_events(ev.select(*ID, tagged.alias("_r")))
    return rows.select(*ID, F.inline("_r"))


def _per_collection(ev: DataFrame, names: tuple[str, ...], make) -> DataFrame:
    """One row per event and collection: ``make(name)`` gives that collection's value."""
    arr = F.array(*[F.struct(F.lit(n).alias("collection"), make(n).alias("v")) for n in names])
    rows = distinct_events(ev.select(*ID, arr.alias("_c")))
    return rows.select(*ID, F.inline("_c"))


def collection_ht(spark: SparkSession, root: str) -> DataFrame:
    """pt sum of each cleaned collection per event, 0 when nothing is kept."""
    ev = scouting(spark, root)
    out = _per_collection(ev, O.SCOUTING_CLEANED, lambda n: O.pt_sum(O.cleaned(ev, n, ["pt"])))
    return out.withColumnRenamed("v", "ht")


def collection_mult(spark: SparkSession, root: str) -> DataFrame:
    """Number of kept objects of each cleaned collection per event."""
    ev = scouting(spark, root)
    out = _per_collection(ev, O.SCOUTING_CLEANED, lambda n: O.count(O.cleaned(ev, n, ["pt"])))
    return out.withColumnRenamed("v", "mult")


def clean_objects(spark: SparkSession, root: str) -> DataFrame:
    """pts of the objects passing the kinematic cuts (no bx cut), per event and collection."""
    ev = scouting(spark, root)
    out = _per_collection(ev, O.SCOUTING_CLEANED,
                          lambda n: F.transform(O.cleaned(ev, n, ["pt"], in_time=False), lambda o: o["pt"]))
    return out.withColumnRenamed("v", "pt")


def filter_in_time(spark: SparkSession, root: str) -> DataFrame:
    """pts of in-time hardware objects per event and collection; events are never dropped."""
    ev = scouting(spark, root)
    out = _per_collection(ev, ("L1Jet", "L1EG", "L1Mu"),
                          lambda n: F.transform(O.in_time(ev, n, ["pt"]), lambda o: o["pt"]))
    return out.withColumnRenamed("v", "pt")


def _tagged(arr, name: str, pos_name: str):
    return F.transform(arr, lambda o, i: F.struct(F.lit(name).alias("collection"), i.alias(pos_name),
                                                  o["pt"].alias("pt"), o["eta"].alias("eta"), o["phi"].alias("phi")))


def flatten_objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per cleaned object with its position among the kept objects."""
    ev = scouting(spark, root)
    parts = F.concat(*[_tagged(O.cleaned(ev, n, ["pt", "eta", "phi"]), n, "pos") for n in O.SCOUTING_CLEANED])
    rows = distinct_events(ev.select(*ID, parts.alias("_o")))
    return rows.select(*ID, F.inline("_o"))


def ranked_objects(spark: SparkSession, root: str) -> DataFrame:
    """The i-th cleaned object per collection, for ranks below 10 (hardware jets) or 4."""
    ev = scouting(spark, root)
    parts = F.concat(*[_tagged(F.slice(O.cleaned(ev, n, ["pt", "eta", "phi"]), 1, V.MAX_RANK.get(n, V.DEFAULT_MAX_RANK)),
                               n, "rank") for n in O.SCOUTING_CLEANED])
    rows = distinct_events(ev.select(*ID, parts.alias("_o")))
    return rows.select(*ID, F.inline("_o"))


def four_vector(spark: SparkSession, root: str) -> DataFrame:
    """Cartesian four-vectors of every stored hardware jet (massless) and online jet (mass m)."""
    ev = scouting(spark, root)

    def vectors(name: str, mass: str | None):
        fields = ["pt", "eta", "phi"] + ([mass] if mass else [])
        return F.transform(O.collection(ev, name, fields), lambda o, i: F.struct(
            F.lit(name).alias("collection"), i.alias("pos"),
            K.cartesian(o["pt"], o["eta"], o["phi"], o[mass] if mass else None).alias("v")))

    rows = distinct_events(ev.select(*ID, F.concat(vectors("L1Jet", None), vectors("ScoutingPFJet", "m")).alias("_v")))
    flat = rows.select(*ID, F.inline("_v"))
    return flat.select(*ID, "collection", "pos", "v.x", "v.y", "v.z", "v.t")


# ---------------------------------------------------------------- DuckDB restatements

def _sum_sql(cols: list[str], pt_filter: str = "") -> str:
    parts = " UNION ALL ".join(
        f"SELECT run, luminosityBlock, event, unnest({c}_pt) AS pt{', unnest(' + c + '_bx) AS bx' if pt_filter else ''} FROM ev"
        for c in cols)
    where = f"WHERE {pt_filter}" if pt_filter else ""
    return f"(SELECT run, luminosityBlock, event, count(pt) AS m, sum(CAST(pt AS DOUBLE)) AS s FROM ({parts}) {where} GROUP BY ALL)"


EVENT_HT_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
j AS (SELECT run, luminosityBlock, event, unnest(ScoutingPFJet_pt) AS pt FROM ev)
SELECT ev.dataset, ev.run, ev.luminosityBlock, ev.event, coalesce(sum(CAST(j.pt AS DOUBLE)), 0) AS ht
FROM ev LEFT JOIN j USING (run, luminosityBlock, event) GROUP BY ALL
"""

EVENT_MET_SQL = f"""
SELECT dataset, run, luminosityBlock, event, 'scouting' AS source, CAST(ScoutingMET_pt AS DOUBLE) AS met
FROM ({DISTINCT_SCOUTING})
UNION ALL
SELECT dataset, run, luminosityBlock, event, 'l1nano', CAST(MET_pt AS DOUBLE) FROM ({DISTINCT_L1NANO})
"""

EVENT_MULT_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
l1 AS {_sum_sql(["L1Jet", "L1EG", "L1Mu"], "bx = 0")},
sc AS {_sum_sql(["ScoutingPFJet", "ScoutingElectron", "ScoutingPhoton", "ScoutingMuonNoVtx"])}
SELECT ev.dataset, ev.run, ev.luminosityBlock, ev.event, CAST(coalesce(l1.m, 0) AS INTEGER) AS l1_mult,
       CAST(coalesce(sc.m, 0) AS INTEGER) AS scouting_mult
FROM ev LEFT JOIN l1 USING (run, luminosityBlock, event) LEFT JOIN sc USING (run, luminosityBlock, event)
"""

EVENT_SUM_PT_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
l1 AS {_sum_sql(["L1Jet", "L1EG", "L1Mu"], "bx = 0")},
sc AS {_sum_sql(["ScoutingPFJet", "ScoutingElectron", "ScoutingPhoton", "ScoutingMuonNoVtx"])}
SELECT ev.dataset, ev.run, ev.luminosityBlock, ev.event, coalesce(l1.s, 0) AS l1_pt, coalesce(sc.s, 0) AS scouting_pt
FROM ev LEFT JOIN l1 USING (run, luminosityBlock, event) LEFT JOIN sc USING (run, luminosityBlock, event)
"""

AXO_SCORE_SQL = f"""
SELECT dataset, run, luminosityBlock, event, 'scouting' AS source, CAST(axol1tl_score_v4 AS DOUBLE) AS score
FROM ({DISTINCT_SCOUTING})
UNION ALL
SELECT dataset, run, luminosityBlock, event, 'l1nano', CAST(axol1tl_v4_AXOScore AS DOUBLE) / 16 FROM ({DISTINCT_L1NANO})
"""

CICADA_SCORE_SQL = f"""
SELECT dataset, run, luminosityBlock, event, CAST(CICADA2024_CICADAScore AS DOUBLE) AS score FROM ({DISTINCT_L1NANO})
"""

L1_ENERGY_SUMS_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING}),
s AS (SELECT dataset, run, luminosityBlock, event, unnest(L1EtSum_pt) AS pt, unnest(L1EtSum_etSumType) AS typ,
             unnest(L1EtSum_bx) AS bx, unnest(range(len(L1EtSum_pt))) AS pos FROM ev)
SELECT dataset, run, luminosityBlock, event, CASE typ WHEN 1 THEN 'ht' ELSE 'met' END AS kind,
       CAST(pos AS INTEGER) AS pos, CAST(pt AS DOUBLE) AS value
FROM s WHERE bx = 0 AND typ IN (1, 2)
"""


def _collection_sql(value: str) -> str:
    blocks = []
    for name in O.SCOUTING_CLEANED:
        lo, hi = O.CLEANING[name]["pt"][0], O.CLEANING[name]["eta"][1]
        bx = f", unnest({name}_bx) AS bx" if O.is_l1(name) else ", 0 AS bx"
        blocks.append(f"""SELECT ev.dataset, ev.run, ev.luminosityBlock, ev.event, '{name}' AS collection, {value}
FROM ev LEFT JOIN (SELECT run, luminosityBlock, event, pt FROM (
    SELECT run, luminosityBlock, event, unnest({name}_pt) AS pt, unnest({name}_eta) AS eta{bx} FROM ev)
  WHERE bx = 0 AND {cut_sql('', lo, hi)}) k USING (run, luminosityBlock, event) GROUP BY ALL""")
    return f"WITH ev AS ({DISTINCT_SCOUTING})\n" + "\nUNION ALL\n".join(blocks)


COLLECTION_HT_SQL = _collection_sql("coalesce(sum(CAST(k.pt AS DOUBLE)), 0) AS ht")
COLLECTION_MULT_SQL = _collection_sql("CAST(count(k.pt) AS INTEGER) AS mult")

SCAN_EVENTS_SQL = f"""
SELECT dataset, run, luminosityBlock, event, source_file FROM ({DISTINCT_SCOUTING})
"""


def _lists_sql(names: tuple[str, ...], kept: dict[str, str]) -> str:
    """One row per event and collection with the kept pts in stored order (empty list if none)."""
    blocks = []
    for name in names:
        blocks.append(f"""SELECT ev.dataset, ev.run, ev.luminosityBlock, ev.event, '{name}' AS collection,
       coalesce(k.pt, CAST([] AS FLOAT[])) AS pt
FROM ev LEFT JOIN (SELECT {KEY}, list(pt ORDER BY pos) AS pt FROM {kept[name]} GROUP BY ALL) k
     USING ({KEY})""")
    return f"WITH ev AS ({DISTINCT_SCOUTING})\n" + "\nUNION ALL\n".join(blocks)


def _cuts(name: str) -> tuple[float, float]:
    return O.CLEANING[name]["pt"][0], O.CLEANING[name]["eta"][1]


CLEAN_OBJECTS_SQL = _lists_sql(O.SCOUTING_CLEANED, {
    n: kept_sql(n, *_cuts(n), in_time=False) for n in O.SCOUTING_CLEANED})

_IN_TIME = {n: f"""(SELECT {KEY}, pt, pos FROM (SELECT {KEY}, unnest({n}_pt) AS pt, unnest({n}_bx) AS bx,
                    unnest(range(len({n}_pt))) AS pos FROM ev) WHERE bx = 0)""" for n in ("L1Jet", "L1EG", "L1Mu")}
FILTER_IN_TIME_SQL = _lists_sql(("L1Jet", "L1EG", "L1Mu"), _IN_TIME)


def _objects_sql(rank_limit: bool) -> str:
    blocks = []
    for n in O.SCOUTING_CLEANED:
        limit = f" WHERE rank < {V.MAX_RANK.get(n, V.DEFAULT_MAX_RANK)}" if rank_limit else ""
        blocks.append(f"SELECT ev.dataset, k.*, '{n}' AS collection FROM {kept_sql(n, *_cuts(n), in_time=O.is_l1(n))} k "
                      f"JOIN ev USING ({KEY}){limit}")
    col = "rank" if rank_limit else "rank AS pos"
    return (f"WITH ev AS ({DISTINCT_SCOUTING}),\no AS ({' UNION ALL '.join(blocks)})\n"
            f"SELECT dataset, run, luminosityBlock, event, collection, {col}, pt, eta, phi FROM o")


FLATTEN_OBJECTS_SQL = _objects_sql(False)
RANKED_OBJECTS_SQL = _objects_sql(True)


def _vectors_sql(name: str, mass: str | None) -> str:
    fields = ["pt", "eta", "phi"] + ([mass] if mass else [])
    x, y, z, t = vector_sql("", mass)
    cols = ", ".join(f"unnest({name}_{f}) AS {f}" for f in fields)
    return (f"SELECT dataset, {KEY}, '{name}' AS collection, CAST(pos AS INTEGER) AS pos, {x} AS x, {y} AS y, "
            f"{z} AS z, {t} AS t FROM (SELECT dataset, {KEY}, {cols}, unnest(range(len({name}_pt))) AS pos FROM ev)")


FOUR_VECTOR_SQL = (f"WITH ev AS ({DISTINCT_SCOUTING})\n{_vectors_sql('L1Jet', None)}\nUNION ALL\n"
                   f"{_vectors_sql('ScoutingPFJet', 'm')}")

_OFFLINE = ("Jet", "Electron", "Photon", "Muon")
FULL_RECO_OBSERVABLES_SQL = f"""
WITH ev AS ({DISTINCT_L1NANO}),
j AS (SELECT {KEY}, sum(CAST(pt AS DOUBLE)) AS ht FROM (SELECT {KEY}, unnest(Jet_pt) AS pt FROM ev) GROUP BY ALL),
o AS (SELECT {KEY}, sum(CAST(pt AS DOUBLE)) AS s FROM ({' UNION ALL '.join(f"SELECT {KEY}, unnest({c}_pt) AS pt FROM ev" for c in _OFFLINE)})
      GROUP BY ALL)
SELECT ev.dataset, ev.run, ev.luminosityBlock, ev.event, coalesce(j.ht, 0) AS ht, CAST(ev.MET_pt AS DOUBLE) AS met,
       CAST({' + '.join(f"len(ev.{c}_pt)" for c in _OFFLINE)} AS INTEGER) AS mult, coalesce(o.s, 0) AS sum_pt
FROM ev LEFT JOIN j USING ({KEY}) LEFT JOIN o USING ({KEY})
"""
