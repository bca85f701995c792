"""Saved studies: read back as curves, run again from their requests, and written with pair observables."""

import datetime
import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_frame
from trigscope.plans import saved, studies
from trigscope.plans.request import Request
from trigscope.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def custom(spark, folder):
    """Folder of the saved runs of the custom request."""
    return studies.run_study(spark, folder, Request.from_dict(studies.CUSTOM_REQUEST))


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_the_report_matches_its_restatement(spark, folder):
    assert_same(studies.saved_study_report(spark, folder), duckdb_frame(folder, studies.SAVED_STUDY_REPORT_SQL))


def test_saved_studies_serve_the_jobs_over_saved_runs(spark, folder):
    probes = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOVTight", "L1_AXO_Nominal")
    out = studies.run_study(spark, folder, Request(module="efficiency", triggers=probes))
    columns = ("dataset", "probe", "bin_x", "n", "k", "eff")
    found = studies.study_curves(spark, out).where("hist = 'L1Jet_ht'").select(
        "dataset", F.col("trigger").alias("probe"), "bin_x", F.col("n").cast("long").alias("n"), F.col("k").cast("long").alias("k"), F.col("share").alias("eff"))
    assert rows(found, *columns) == rows(studies.efficiency_study_curves(spark, folder), *columns)
    curve = saved.efficiency_curve(spark, out)
    assert curve.count() > 0 and saved.load_latest_results(spark, out).count() > 0


def test_dataset_names_come_back_letter_for_letter(spark, folder, tmp_path):
    # An invented name that looks like a number.
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        if not path.endswith("scouting_events.parquet"):
            shutil.copy(path, tmp_path)
    read_table(spark, folder, "scouting_events").withColumn("dataset", F.lit("02024")).write.parquet(str(tmp_path / "scouting_events.parquet"))
    summary = studies.save_results(spark, str(tmp_path), "02024").collect()
    assert [r.dataset for r in summary] == ["02024"]
    with pytest.raises(ValueError, match="no events"):
        studies.save_results(spark, str(tmp_path), "2024")


def test_custom_cuts_and_pairs_match_plain_counts(spark, folder, custom):
    objects = duckdb_frame(folder, """
        WITH ev AS (SELECT DISTINCT ON (run, luminosityBlock, event) * FROM scouting_events WHERE DST_PFScouting_ZeroBias),
        o AS (SELECT dataset, unnest(L1Jet_pt) AS pt, unnest(L1Jet_eta) AS eta, unnest(L1Jet_bx) AS bx FROM ev)
        SELECT dataset, count(*) AS n FROM o WHERE bx = 0 AND pt > 30 AND pt < 999.5 AND abs(eta) < 2.5 GROUP BY ALL""")
    contents = studies.R.saved_rows(spark, custom, "saved_hists").where("trigger = 'DST_PFScouting_ZeroBias'").cache()
    total = lambda hist: contents.where(F.col("hist") == hist).groupBy("dataset").agg(F.sum("sumw").cast("long").alias("n"))
    assert_same(total("L1Jet_pt"), objects)
    ranks = contents.where(F.col("hist").rlike("^L1Jet_[0-9]_pt$")).select("hist").distinct().count()
    assert 1 < ranks <= 10
    branches = read_table(spark, custom, "pair_branches")
    assert branches.groupBy("trigger", "run", "luminosityBlock", "event", "pairing").count().where("count > 1").count() == 0
    pairs = branches.where("trigger = 'DST_PFScouting_ZeroBias' and pairing = 'L1Jet_L1Jet'")
    assert rows(pairs.groupBy("dataset").count(), "dataset", "count") == rows(total("L1Jet_L1Jet_mass"), "dataset", "n")
    assert {r.pairing for r in branches.select("pairing").distinct().collect()} == {"L1Jet_L1Jet", "ScoutingMuonVtx_ScoutingMuonVtx"}
    assert pairs.where("not (obj1_pt > 30 and obj1_pt < 999.5 and abs(obj2_eta) < 2.5)").count() == 0


def test_the_pileup_study_counts_the_entries_of_the_efficiency_study(spark, folder):
    out, means = studies.save_pileup_study(spark, folder, Request(module="efficiency", triggers=studies.EFFICIENCY_PROBES))
    entries = means.groupBy("dataset", "trigger", "hist").agg(F.sum("n").cast("double").alias("n"))
    saved_entries = studies.study_efficiency(spark, folder).groupBy("dataset", "trigger", "hist").agg(F.sum("sumw").alias("n"))
    assert entries.join(saved_entries.withColumnRenamed("n", "m"), ["dataset", "trigger", "hist"], "full").where("not n <=> m and hist not like 'axo%'").count() == 0
    taken = spark.read.parquet(out + "/events").where("trigger = 'L1_ZeroBias'").agg(F.sum("n_events")).first()[0]
    assert taken == duckdb_frame(folder, "SELECT count(DISTINCT (run, luminosityBlock, event)) FROM scouting_events WHERE L1_ZeroBias").rows[0][0]
    with pytest.raises(ValueError, match="L1_Missing"):
        studies.save_pileup_study(spark, folder, Request(module="efficiency", triggers=("L1_Missing",)))
