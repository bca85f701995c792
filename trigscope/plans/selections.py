"""Trigger selection jobs: stored bits, emulated working points, pure and orthogonal sets, cutflows."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scores as S
from ..operators import selections as SEL
from ..operators.histograms import cutflow as _cutflow
from ..sources.tables import EVENT_KEY, distinct_events, read_table
from ..sources.thresholds import threshold_table as _threshold_table
from ..sources.thresholds import working_point
from .common import DEFAULT_TRIGGERS, l1nano, scouting, stored_selections
from .sql_text import DISTINCT_L1NANO, DISTINCT_SCOUTING, bit, value_sql

ID = ("dataset", *EVENT_KEY)
THRESHOLDS = "score_thresholds"


def _passing(ev: DataFrame, predicate) -> DataFrame:
    return distinct_events(ev.filter(predicate).select(*ID))


def select_trigger(spark: SparkSession, root: str, path: str = "DST_PFScouting_AXONominal") -> DataFrame:
    """Events whose stored bit ``path`` is set; ``all_available_triggers`` keeps every event."""
    ev = scouting(spark, root)
    return _passing(ev, SEL.stored_bit(ev, path))


def emulated_axo(ev: DataFrame, thresholds: DataFrame, path: str, version: str = "v4"):
    """Predicate emulating an AXO path from the score: strictly above the seed's working point.

    Hardware-format events compare their stored score with the hardware threshold.
    The cut reaches the Parquet scan as a pushed filter.
    """
    seed = SEL.seed_of(path, "AXO")
    raw, hardware = S.axo_score_raw(ev, version)
    cut = working_point(thresholds, "AXO", seed, version, hardware_units=hardware)
    return SEL.score_above(raw, cut)


def emulated_cicada(ev: DataFrame, thresholds: DataFrame, path: str, version: str = "2024"):
    seed = SEL.seed_of(path, "CICADA")
    score = S.cicada_score(ev, version)
    cut = working_point(thresholds, "CICADA", seed, version, hardware_units=False)
    return SEL.score_above(score, cut)


def emulate_axo_trigger(spark: SparkSession, root: str, path: str = "DST_PFScouting_AXONominal",
                        version: str = "v4") -> DataFrame:
    """Events whose AXO score is strictly above the path's working point."""
    ev = scouting(spark, root)
    return _passing(ev, emulated_axo(ev, read_table(spark, root, THRESHOLDS), path, version))


def emulate_cicada_trigger(spark: SparkSession, root: str, path: str = "L1_CICADA_Medium",
                           version: str = "2024") -> DataFrame:
    """Hardware-format events whose CICADA score is strictly above the path's working point."""
    ev = l1nano(spark, root)
    return _passing(ev, emulated_cicada(ev, read_table(spark, root, THRESHOLDS), path, version))


def select_any_l1(spark: SparkSession, root: str) -> DataFrame:
    """Events with at least one conventional L1 bit set."""
    ev = scouting(spark, root)
    # A plain OR of the bits reaches the Parquet reader, unlike the array test that studies use.
    return _passing(ev, reduce(or_, [SEL.stored_bit(ev, b) for b in SEL.conventional_l1_bits(ev)], F.lit(False)))


def select_pure(spark: SparkSession, root: str, path: str = "DST_PFScouting_AXONominal") -> DataFrame:
    """Events passing ``path`` and no conventional L1 bit, labelled ``pure_L1_{path}``."""
    ev = scouting(spark, root)
    return _passing(ev, SEL.pure(ev, path)).withColumn("label", F.lit(SEL.pure_label(path)))


def select_orthogonal(spark: SparkSession, root: str, ortho: str = "L1_ZeroBias",
                      path: str = "DST_PFScouting_AXONominal") -> DataFrame:
    """Events passing both the orthogonal trigger and the probe, labelled ``{ortho}_{path}``."""
    ev = scouting(spark, root)
    return _passing(ev, SEL.orthogonal(ev, ortho, path)).withColumn("label", F.lit(SEL.orthogonal_label(ortho, path)))


def cutflow(spark: SparkSession, root: str, paths: tuple[str, ...] = DEFAULT_TRIGGERS) -> DataFrame:
    """``start`` and one independent count per trigger path, per dataset."""
    ev = scouting(spark, root)
    return _cutflow(ev, stored_selections(ev, paths))


def cutflow_l1nano(spark: SparkSession, root: str) -> DataFrame:
    """Hardware-format events per dataset: ``start``, the emulated AXO and CICADA working
    points (v4 AXONominal in hardware units, 2024 CICADAMedium) and zero bias, each counted
    independently."""
    ev = l1nano(spark, root)
    thresholds = read_table(spark, root, THRESHOLDS)
    sels = [("L1_AXO_Nominal", emulated_axo(ev, thresholds, "L1_AXO_Nominal", "v4")),
            ("L1_CICADA_Medium", emulated_cicada(ev, thresholds, "L1_CICADA_Medium", "2024")),
            ("L1_ZeroBias", SEL.stored_bit(ev, "L1_ZeroBias"))]
    return _cutflow(ev, sels)


def threshold_table(spark: SparkSession, root: str, is_l1nano: bool = False,
                    versions: list[str] | None = None) -> DataFrame:
    """Working points per detector version, in hardware units for AXO on hardware-format events."""
    return _threshold_table(read_table(spark, root, THRESHOLDS), is_l1nano, versions)


# ---------------------------------------------------------------- DuckDB restatements

# Conventional L1 bits of the online-format tables.
CONVENTIONAL_L1_SQL = ("L1_SingleMu22", "L1_DoubleMu_15_7", "L1_HTT280er", "L1_SingleJet180", "L1_SingleEG36er",
                       "L1_ETMHF90")
_ANY_L1 = " OR ".join(bit(b) for b in CONVENTIONAL_L1_SQL)


def _passing_sql(cond: str, table: str = DISTINCT_SCOUTING, extra: str = "") -> str:
    return f"SELECT dataset, run, luminosityBlock, event{extra} FROM ({table}) WHERE {cond}"


SELECT_TRIGGER_SQL = _passing_sql(bit("DST_PFScouting_AXONominal"))
SELECT_ANY_L1_SQL = _passing_sql(f"({_ANY_L1})")
SELECT_PURE_SQL = _passing_sql(f"{bit('DST_PFScouting_AXONominal')} AND NOT ({_ANY_L1})",
                               extra=", 'pure_L1_DST_PFScouting_AXONominal' AS label")
SELECT_ORTHOGONAL_SQL = _passing_sql(f"{bit('L1_ZeroBias')} AND {bit('DST_PFScouting_AXONominal')}",
                                     extra=", 'L1_ZeroBias_DST_PFScouting_AXONominal' AS label")
EMULATE_AXO_TRIGGER_SQL = _passing_sql(
    f"NOT isnan({value_sql('axol1tl_score_v4')}) AND {value_sql('axol1tl_score_v4')} > "
    "(SELECT threshold FROM score_thresholds WHERE detector = 'AXO' AND seed = 'AXONominal' AND version = 'v4')")
EMULATE_CICADA_TRIGGER_SQL = _passing_sql(
    f"NOT isnan({value_sql('CICADA2024_CICADAScore')}) AND {value_sql('CICADA2024_CICADAScore')} > "
    "(SELECT threshold FROM score_thresholds WHERE detector = 'CICADA' AND seed = 'CICADAMedium' AND version = '2024')",
    table=DISTINCT_L1NANO)

CUTFLOW_SQL = f"""
WITH ev AS ({DISTINCT_SCOUTING})
SELECT dataset, 'start' AS selection, count(*) AS n_events FROM ev GROUP BY dataset
""" + "".join(f"UNION ALL SELECT dataset, '{p}', count(*) FILTER (WHERE {bit(p)}) FROM ev GROUP BY dataset\n"
              for p in DEFAULT_TRIGGERS)

THRESHOLD_TABLE_SQL = """
SELECT detector, CAST(version AS VARCHAR) AS version, seed, CAST(threshold AS DOUBLE) AS cut FROM score_thresholds
"""


def _above_sql(score: str, seed: str, version: str, column: str) -> str:
    x = value_sql(score)
    return (f"{x} IS NOT NULL AND NOT isnan({x}) AND {x} > (SELECT {column} FROM score_thresholds "
            f"WHERE seed = '{seed}' AND CAST(version AS VARCHAR) = '{version}')")


CUTFLOW_L1NANO_SQL = f"""
WITH ev AS ({DISTINCT_L1NANO})
SELECT dataset, 'start' AS selection, count(*) AS n_events FROM ev GROUP BY dataset
UNION ALL SELECT dataset, 'L1_AXO_Nominal', count(*) FILTER (WHERE {_above_sql('axol1tl_v4_AXOScore', 'AXONominal', 'v4', 'hw_threshold')})
FROM ev GROUP BY dataset
UNION ALL SELECT dataset, 'L1_CICADA_Medium', count(*) FILTER (WHERE {_above_sql('CICADA2024_CICADAScore', 'CICADAMedium', '2024', 'threshold')})
FROM ev GROUP BY dataset
UNION ALL SELECT dataset, 'L1_ZeroBias', count(*) FILTER (WHERE {bit('L1_ZeroBias')}) FROM ev GROUP BY dataset
"""
