"""Significance of a whole scan and scans by file, on small invented tables."""

import datetime
import math

import pytest

from trigscope.plans import scan

SCAN = "dataset string, trigger string, hyp int, mass double, s double, s_err double, b double, z double"


def test_global_significance_counts_rises_and_keeps_small_probabilities(spark):
    # Invented scan: two rises above the level, a deficit and an empty window, and a very strong excess in "t2".
    z = [0.1, 1.0, 1.2, 0.2, 3.0, 3.0, 2.0, None]
    s = [1, 1, 1, 1, 5, 5, -4, None]
    rows = [("d", "t", i, 15.0 + i, None if s[i] is None else float(s[i]), 1.0, 9.0, z[i]) for i in range(8)]
    rows += [("d", "t2", 0, 15.0, 99.0, 1.0, 9.0, 30.0), ("d", "t2", 1, 16.0, 1.0, 1.0, 9.0, 0.0)]
    found = {r.trigger: r for r in scan.global_significance(spark, "", spark.createDataFrame(rows, SCAN)).collect()}
    p = 0.5 * math.erfc(3 / math.sqrt(2))
    assert (found["t"].hyp, found["t"].mass, found["t"].z_local, found["t"].n_up) == (4, 19.0, 3.0, 2)
    assert found["t"].p_local == pytest.approx(p, rel=1e-12) and found["t"].p_global == pytest.approx(p + 2 * math.exp(-4.25), rel=1e-12)
    assert found["t2"].p_global == found["t2"].p_local == pytest.approx(4.906713927148187e-198, rel=1e-9)
    pulls = {(r.trigger, r.hyp): r.pull for r in scan.yield_significance(spark, "", spark.createDataFrame(rows, SCAN)).collect()}
    assert pulls["t", 4] == 5.0
