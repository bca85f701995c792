"""Properties the jobs must keep whatever the data: conservation, normalisation, bounds,
independence from partitioning, and exact round trips."""

import os

import pytest
from pyspark.sql import functions as F

from trigscope.plans import events, histograms, saved, selections, studies
from trigscope.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_rebinning_conserves_totals(spark, folder):
    key = ["run_id", "trigger", "hist", "object"]
    before = (saved._contents(spark, folder).filter(F.col("bin_y").isNull())
              .groupBy(*key).agg(F.sum("sumw").alias("a")))
    after = saved.hist_rebin(spark, folder).groupBy(*key).agg(F.sum("sumw").alias("b"))
    j = before.join(after, [before[k].eqNullSafe(after[k]) for k in key], "full")
    assert j.filter(before["a"].isNull() | after["b"].isNull()).count() == 0
    assert j.filter(F.abs(F.col("a") - F.col("b")) > 1e-9).count() == 0


def test_densities_integrate_to_one(spark, folder):
    pts = saved.hist_points(spark, folder).select("run_id", "trigger", "hist", "object", "bin_x",
                                                  (F.col("hi_edge") - F.col("lo_edge")).alias("w"))
    dens = saved.hist_density(spark, folder)
    key = ["run_id", "trigger", "hist", "object", "bin_x"]
    j = dens.join(pts, [dens[k].eqNullSafe(pts[k]) for k in key])
    sums = j.groupBy(dens["run_id"], dens["trigger"], dens["hist"], dens["object"]).agg(
        F.sum(F.col("density") * F.col("w")).alias("area"), F.count_if(F.col("density").isNull()).alias("nulls"))
    bad = sums.filter((F.col("nulls") == 0) & (F.abs(F.col("area") - 1.0) > 1e-9))
    assert bad.count() == 0
    assert sums.filter(F.col("nulls") == 0).count() > 0


def test_curves_stay_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    eff = saved.efficiency_curve(spark, folder)
    assert eff.count() > 0
    assert eff.filter((F.col("k") > F.col("n")) | (F.col("eff") < 0) | (F.col("eff") > 100)).count() == 0
    assert eff.filter((F.col("err_lo") > F.col("eff")) | (F.col("err_hi") > 100 - F.col("eff"))).count() == 0


def test_histograms_do_not_depend_on_partitioning(spark, folder):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in histograms.hist_1d(spark, folder).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_scalar_histogram_totals_equal_the_cutflow(spark, folder):
    hists = histograms.hist_1d(spark, folder).filter(F.col("hist") == "l1_mult")
    totals = {(r["dataset"], r["trigger"]): r["n"] for r in
              hists.groupBy("dataset", "trigger").agg(F.sum("n").alias("n")).collect()}
    flow = {(r["dataset"], r["selection"]): r["n_events"] for r in selections.cutflow(spark, folder).collect()
            if r["selection"] != "start" and r["n_events"] > 0}
    assert totals == flow


def test_nesting_round_trips_to_the_flat_lists(spark, folder):
    nested = events.nest_collections(spark, folder)
    flat = read_table(spark, folder, "scouting_events").dropDuplicates(["run", "luminosityBlock", "event"])
    back = nested.select("run", "luminosityBlock", "event",
                         F.transform("L1Mu", lambda o: o["hwCharge"]).alias("L1Mu_hwCharge"),
                         F.transform("ScoutingMuonVtx", lambda o: o["eta"]).alias("ScoutingMuonVtx_eta"),
                         F.col("ScoutingMET.pt").alias("ScoutingMET_pt"),
                         F.col("axol1tl.score_v4").alias("axol1tl_score_v4"))
    cols = ["L1Mu_hwCharge", "ScoutingMuonVtx_eta", "ScoutingMET_pt", "axol1tl_score_v4"]
    key = ["run", "luminosityBlock", "event"]
    diff = back.select(*key, *cols).exceptAll(flat.select(*key, *cols))
    assert diff.count() == 0
    assert nested.count() == flat.count()


def test_saved_study_reads_back_what_it_computed(spark, folder):
    summary = {r["dataset"]: r for r in studies.save_results(spark, folder).collect()}
    direct = {r["dataset"]: r["n"] for r in
              studies.study_default(spark, folder).groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {d: r["n_hist_rows"] for d, r in summary.items()} == direct
    assert all(r["module"] == "default" and len(r["run_label"]) == 15 for r in summary.values())
    flow = selections.cutflow(spark, folder).groupBy("dataset").count().collect()
    assert {d: r["n_cutflow_rows"] for d, r in summary.items()} == {r["dataset"]: r["count"] for r in flow}


def test_studies_refuse_requests_the_events_cannot_serve(spark, folder):
    from trigscope.plans.request import Request

    with pytest.raises(ValueError, match="trigger bit DST_PFScouting_NoSuchPath"):
        studies.study_default(spark, folder, Request(triggers=("DST_PFScouting_NoSuchPath",)))
    with pytest.raises(ValueError, match="collection NoSuchJet"):
        studies.study_default(spark, folder, Request(objects={"l1": ("NoSuchJet",)}))
    with pytest.raises(ValueError, match="trigger bit L1_NoSuchOrthogonal"):
        studies.study_efficiency(spark, folder, Request(module="efficiency", orthogonal_trigger="L1_NoSuchOrthogonal"))


def test_a_yaml_request_drives_a_study(spark, folder):
    import yaml
    from pyspark.sql import functions as F

    from trigscope.plans.request import Request

    # A made-up request in the YAML layout analysts write.
    text = """
    dataset_name: scout_2024F
    module: default
    triggers: [DST_PFScouting_ZeroBias]
    objects: {l1: [L1Jet]}
    histograms_1d:
      per_event: [ht]
      per_object_type: [mult]
    coffea_step_size: 200000
    """
    req = Request.from_dict(yaml.safe_load(text))
    with pytest.raises(ValueError, match="unknown_option"):
        Request.from_dict(yaml.safe_load(text) | {"unknown_option": 1})
    assert req.triggers == ("DST_PFScouting_ZeroBias",) and req.objects == {"l1": ("L1Jet",)}
    out = studies.study_default(spark, folder, req)
    assert {r["hist"] for r in out.select("hist").distinct().collect()} == {"l1_ht", "L1Jet_mult"}
    assert out.filter(F.col("trigger") != "DST_PFScouting_ZeroBias").count() == 0
    assert {r["dataset"] for r in out.select("dataset").distinct().collect()} == {"scout_2024F"}


def test_a_file_limit_keeps_the_events_of_the_first_files(spark, folder):
    from trigscope.plans import files
    from trigscope.plans.common import scouting
    from trigscope.plans.request import Request

    ev = scouting(spark, folder)
    limited = studies.requested_events(spark, folder, ev, Request(n_files=1))
    got = {r["dataset"]: r["n"] for r in limited.select("dataset", "run", "luminosityBlock", "event").distinct()
           .groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}
    online = {r["dataset"] for r in ev.select("dataset").distinct().collect()}
    want = {r["dataset"]: r["n_events"] for r in files.limit_files(spark, folder, n=1).collect()
            if r["dataset"] in online and r["n_events"] > 0}
    assert want and got == want
    assert studies.requested_events(spark, folder, ev, Request()).count() == ev.count()


def test_request_options_select_format_and_emulation(spark, folder):
    from trigscope.plans.request import Request

    req = Request(is_l1nano=True, triggers=("L1_AXO_Nominal", "L1_ZeroBias"), use_axo_emulated_score=True,
                  histograms_1d={"per_event": ("axo_score",)})
    via_request = (studies.study_default(spark, folder, req)
                   .select("dataset", "trigger", "hist", "bin_x", "sumw"))
    direct = (studies.l1nano_score_study(spark, folder)
              .filter(F.col("trigger").isin("L1_AXO_Nominal", "L1_ZeroBias") & (F.col("hist") == "axo_score_v4"))
              .select("dataset", "trigger", "hist", "bin_x", "sumw"))
    assert direct.count() > 0
    assert sorted(via_request.collect()) == sorted(direct.collect())
    with pytest.raises(ValueError, match="CICADA 2025 score|trigger bit"):
        studies.study_default(spark, folder, Request(triggers=("DST_PFScouting_CICADAMedium",),
                                                     use_cicada_emulated_score=True, cicada_version_trig="2025"))


def test_a_study_fills_the_requests_2d_histograms_in_the_same_pass(spark, folder):
    from trigscope.plans.request import Request

    spec = {"x_category": "per_object_type", "x_var": "ht", "y_category": "per_event", "y_var": "axo_score"}
    req = Request(objects={"l1": ("L1Jet",)}, histograms_1d={"per_object_type": ("ht",)}, histograms_2d=(spec,))
    out = studies.study_default(spark, folder, req)
    assert "bin_y" in out.columns
    two_d = out.filter(F.col("hist") == "L1Jet_ht_axo_score_v4").select(
        "dataset", "trigger", "hist", "bin_x", "bin_y", F.col("sumw").cast("bigint").alias("n"))
    assert sorted(two_d.collect()) == sorted(histograms.hist_2d(spark, folder).collect())
    assert out.filter((F.col("hist") == "L1Jet_ht") & F.col("bin_y").isNotNull()).count() == 0


def test_2d_marginals_equal_the_1d_histograms_of_the_same_events(spark, folder):
    from trigscope.plans.request import Request

    req = Request(objects={"l1": ("L1Jet",)}, diobject_pairings={"l1": (("L1Jet", "L1EG"),)},
                  histograms_1d={"per_object": ("pt",), "per_diobject_pair": ("mass",)},
                  objects_max_i={"L1Jet": 4})
    one_d = {(r["dataset"], r["trigger"], r["hist"], r["bin_x"]): int(r["sumw"])
             for r in studies.study_default(spark, folder, req).collect()}

    def marginal(df, hist_1d):
        rows = df.groupBy("dataset", "trigger", "hist", "bin_x").agg(F.sum("n").alias("n")).collect()
        return {(r["dataset"], r["trigger"], hist_1d(r["hist"]), r["bin_x"]): r["n"] for r in rows}

    pair = marginal(histograms.hist_2d_pair_pair(spark, folder), lambda h: "L1Jet_L1EG_mass")
    assert pair and pair == {k: v for k, v in one_d.items() if k[2] == "L1Jet_L1EG_mass"}
    ranks = marginal(histograms.hist_2d_rank_rank(spark, folder), lambda h: h.split("_pt_")[0] + "_pt")
    assert ranks and ranks == {k: v for k, v in one_d.items() if k[2].startswith("L1Jet_") and k[2].endswith("_pt")
                               and k[2] != "L1Jet_pt"}


def test_purity_stays_within_bounds(spark, data_root):
    pur = saved.purity_curve(spark, os.path.join(data_root, "sf0.1"))
    assert pur.count() > 0
    assert pur.filter((F.col("k") > F.col("n")) | (F.col("purity") < 0) | (F.col("purity") > 100)).count() == 0
    direct = studies.purity_study_curves(spark, os.path.join(data_root, "sf0.01"))
    assert direct.filter(F.col("k") > F.col("n")).count() == 0
    overall = {(r["dataset"], r["trigger"]): r["n"] for r in direct.filter(F.col("bin_x") == -2).collect()}
    per_bin = {(r["dataset"], r["trigger"]): r["n"] for r in
               direct.filter(F.col("bin_x") != -2).groupBy("dataset", "trigger").agg(F.sum("n").alias("n")).collect()}
    # the overall figure counts events with a null score too, so it is never below the per-bin total
    assert all(overall[k] >= n for k, n in per_bin.items())


def test_a_request_sets_its_cuts_and_score_axes(spark, folder):
    from trigscope.plans.request import Request

    text = {"triggers": ["DST_PFScouting_ZeroBias"], "objects": {"l1": ["L1Jet"]}, "save_hists": True,
            "histograms_1d": {"per_event": ["axo_score"], "per_object_type": ["pt"]}}
    cuts = {"L1Jet": {"pt": [100.0, None], "eta": [-10, 10]}}

    def filled(**more):
        rows = studies.study_default(spark, folder, Request.from_dict(text | more))
        return {(r["hist"], r["bin_x"]): r["n"] for r in rows.groupBy("hist", "bin_x").agg(F.sum("sumw").alias("n")).collect()}

    plain, changed = filled(), filled(object_cleaning=cuts, anomaly_score_max={"AXO": {"v4": 1e6}})
    jets = {k: v for k, v in plain.items() if k[0] == "L1Jet_pt"}
    kept = {k: v for k, v in changed.items() if k[0] == "L1Jet_pt"}
    assert min(b for _, b in jets) < 10 <= min(b for _, b in kept)
    assert all(kept[k] == v for k, v in jets.items() if k[1] > 10)
    assert max(b for h, b in changed if h == "axo_score_v4" and b < 1000) < max(b for h, b in plain if h == "axo_score_v4" and b < 1000)
    with pytest.raises(ValueError, match="object_cleanin"):
        Request.from_dict(text | {"object_cleanin": cuts})
