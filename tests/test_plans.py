"""Physical plans: one pruned scan per input, selections pushed to Parquet, no Python in the
event path, and broadcasts only for bounded tables."""

import os
import re

import pytest

from trigscope.operators.histograms import fill
from trigscope.plans import histograms, saved, selections
from trigscope.plans.common import DEFAULT_TRIGGERS, scouting, stored_selections
from trigscope.plans.request import Request, hists_1d


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Plan strings abbreviate scan metadata (read schema, pushed filters) unless told not to."""
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str, table: str) -> list[str]:
    return [m.group(1) for m in re.finditer(table + r"\.parquet\].*?ReadSchema: (struct<[^\n]*>)", plan)]


def test_histogram_fill_reads_one_pruned_scan_with_pushed_selections(spark, folder):
    plan = _plan(histograms.hist_1d(spark, folder))
    schemas = _read_schemas(plan, "scouting_events")
    assert len(schemas) == 1
    read = schemas[0]
    for needed in ("L1Jet_pt", "L1Jet_bx", "L1EG_eta", "L1EtSum_etSumType", "axol1tl_score_v4"):
        assert needed in read
    for unused in ("ScoutingPFJet", "ScoutingElectron", "L1Mu_eta", "source_file", "axol1tl_score_v3"):
        assert unused not in read
    assert "EqualNullSafe(DST_PFScouting_AXONominal,true)" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in plan


def test_selections_prune_everything_but_bits_and_identity(spark, folder):
    plan = _plan(selections.cutflow(spark, folder))
    (read,) = _read_schemas(plan, "scouting_events")
    assert "L1Jet_pt" not in read and "ScoutingPFJet_pt" not in read
    assert "DST_PFScouting_ZeroBias" in read


def test_saved_run_joins_broadcast_the_small_tables(spark, data_root):
    plan = _plan(saved.efficiency_curve(spark, os.path.join(data_root, "sf0.1")))
    assert "BroadcastHashJoin" in plan
    # the runs table is read pruned to the two columns the join and the module filter need
    assert all(s == "struct<run_id:bigint,module:string>" for s in _read_schemas(plan, "hist_runs"))


def test_emulated_triggers_push_their_working_points(spark, folder):
    assert "GreaterThan(axol1tl_score_v4," in _plan(selections.emulate_axo_trigger(spark, folder))
    assert "GreaterThan(CICADA2024_CICADAScore," in _plan(selections.emulate_cicada_trigger(spark, folder))


def test_any_conventional_trigger_is_pushed_to_the_scan(spark, folder):
    assert "PushedFilters: [Or(" in _plan(selections.select_any_l1(spark, folder))


def test_a_study_derives_each_events_fills_once(spark, folder):
    ev = scouting(spark, folder)
    plan = _plan(fill(ev, stored_selections(ev, DEFAULT_TRIGGERS), hists_1d(ev, Request()), cutflow=True).hists)
    assert "transform(" in plan
    assert not [line for line in plan.splitlines() if re.search(r"^\W*(\(\d+\) )?Filter .*transform\(", line)]
