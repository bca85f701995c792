"""Jobs against their DuckDB restatements over the same tables."""

import os

import pytest

from compare import assert_same, duckdb_frame
from trigscope.plans import  saved, scan

SAVED_CASES = [
    ("hist_slice", saved.hist_slice, saved.HIST_SLICE_SQL),
    ("hist_project", saved.hist_project, saved.HIST_PROJECT_SQL),
    ("load_latest_results", saved.load_latest_results, saved.LOAD_LATEST_RESULTS_SQL),
    ("cutflow_merge", saved.cutflow_merge, saved.CUTFLOW_MERGE_SQL),
    ("mean_purity", saved.mean_purity, saved.MEAN_PURITY_SQL),
    ("efficiency_curve", saved.efficiency_curve, saved.EFFICIENCY_CURVE_SQL),
    ("purity_curve", saved.purity_curve, saved.PURITY_CURVE_SQL),
    ("hist_rebin", saved.hist_rebin, saved.HIST_REBIN_SQL),
    ("hist_points", saved.hist_points, saved.HIST_POINTS_SQL),
    ("hist_density", saved.hist_density, saved.HIST_DENSITY_SQL),
    ("hist_2d_grid", saved.hist_2d_grid, saved.HIST_2D_GRID_SQL),
    ("hist_occupied_range", saved.hist_occupied_range, saved.HIST_OCCUPIED_RANGE_SQL),
    ("efficiency_ratio", saved.efficiency_ratio, saved.EFFICIENCY_RATIO_SQL),
    ("baseline_comparison", saved.baseline_comparison, saved.BASELINE_COMPARISON_SQL),
    ("dataset_overlay", saved.dataset_overlay, saved.DATASET_OVERLAY_SQL),
    ("hist_rebin_2d", saved.hist_rebin_2d, saved.HIST_REBIN_2D_SQL),
    ("request_coverage", saved.request_coverage, saved.REQUEST_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", SAVED_CASES, ids=[c[0] for c in SAVED_CASES])
def test_saved_job_matches_oracle(spark, data_root, name, job, sql):
    # The larger tables hold several saved runs of each module.
    folder = os.path.join(data_root, "sf0.1")
    assert_same(job(spark, folder), duckdb_frame(folder, sql))
