"""Resonance-scan jobs on saved electron-muon candidates (and on pairs built from events)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import fits as FT
from ..operators import limits as LM
from ..operators import pullfit as PF
from ..sources.tables import read_back, read_table
from ..session import new_output_dir
from ..sources.candidates import candidates as _candidates
from ..sources.candidates import dataset_triggers
from .common import scouting
from .files import from_listed_files, save_census
from .pairs import emu_pairs

KEY = ["dataset", "trigger", "hyp"]


def candidate_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Flat candidate table, written partitioned by trigger and read back."""
    out = new_output_dir(spark, "candidates")
    _candidates(spark, root).write.partitionBy("trigger").parquet(out)
    back = read_back(spark, out)
    return back.select("chunk_id", "dataset", "trigger", "pos", "e_mu_mass", "e_pt", "mu_pt")


def _masses(spark: SparkSession, root: str) -> DataFrame:
    c = _candidates(spark, root)
    return c.filter(~F.isnan("e_mu_mass") & F.col("e_mu_mass").isNotNull()).select(
        "dataset", "trigger", F.col("e_mu_mass").alias("x"))


def count_above(spark: SparkSession, root: str, t: float = 50.0) -> DataFrame:
    """Candidates strictly above t per dataset and trigger, zeros kept; NaN never counts."""
    c = _candidates(spark, root)
    counts = c.groupBy("dataset", "trigger").agg(
        F.count_if(~F.isnan("e_mu_mass") & (F.col("e_mu_mass") > F.lit(float(t)))).alias("n"))
    return (dataset_triggers(spark, root).join(counts, ["dataset", "trigger"], "left")
            .select("dataset", "trigger", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def mass_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """100 one-GeV bins over [0, 100] (100 itself in the last bin), empty bins with n = 0."""
    m = _masses(spark, root).filter((F.col("x") >= 0) & (F.col("x") <= 100))
    binned = m.select("dataset", "trigger", F.least(F.floor(F.col("x")).cast("int"), F.lit(99)).alias("bin"))
    counts = binned.groupBy("dataset", "trigger", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = dataset_triggers(spark, root).select("dataset", "trigger",
                                                F.explode(F.sequence(F.lit(0), F.lit(99))).alias("bin"))
    return (grid.join(counts, ["dataset", "trigger", "bin"], "left")
            .select("dataset", "trigger", "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def mass_window_join(spark: SparkSession, root: str) -> DataFrame:
    """Candidates per hypothesis window (a candidate may sit in several), empty windows kept."""
    grid = FT.crystal_ball_grid()
    g = grid.to_spark(spark)
    counts = (FT.window_join(_masses(spark, root), g, ["dataset", "trigger"])
              .groupBy("dataset", "trigger", "hyp").agg(F.count(F.lit(1)).alias("n_candidates")))
    windows = dataset_triggers(spark, root).select(
        "dataset", "trigger", F.explode(F.sequence(F.lit(0), F.lit(len(grid.rows) - 1))).alias("hyp"))
    windows = windows.join(F.broadcast(g.select("hyp", "lo", "hi")), "hyp")
    return (windows.join(counts, KEY, "left")
            .select("dataset", "trigger", "hyp", "lo", "hi",
                    F.coalesce("n_candidates", F.lit(0)).cast("bigint").alias("n_candidates")))


def _scan(spark: SparkSession, root: str, grid: FT.Grid | None = None, scanned: DataFrame | None = None) -> DataFrame:
    """The fits of every window, or those of a saved scan table."""
    if scanned is not None:
        return scanned
    grid = grid or FT.crystal_ball_grid()
    return FT.scan(spark, _masses(spark, root), dataset_triggers(spark, root), grid)


SCAN_COLUMNS = ["dataset", "trigger", "hyp", "mass", "n", "s", "s_err", "b", "b_err", "slope", "nll_b", "nll_sb",
                "status"]


def _z(nll_b, nll_sb):
    # greatest() skips nulls, so an empty window is tested explicitly.
    return F.when(nll_b.isNotNull() & nll_sb.isNotNull(),
                  F.sqrt(F.greatest(F.lit(0.0), F.lit(2.0) * (nll_b - nll_sb))))


def resonance_scan_table(spark: SparkSession, cands: DataFrame, present: DataFrame) -> DataFrame:
    res = FT.scan(spark, cands, present, FT.crystal_ball_grid())
    return res.select(*SCAN_COLUMNS, _z(F.col("nll_b"), F.col("nll_sb")).alias("z"))


def resonance_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every hypothesis fitted for every dataset and trigger; the scan table is written and read back."""
    res = resonance_scan_table(spark, _masses(spark, root), dataset_triggers(spark, root))
    out = new_output_dir(spark, "scan")
    res.write.partitionBy("dataset", "trigger").parquet(out)
    return read_back(spark, out).select(*SCAN_COLUMNS, "z")


def fit_background(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form background-only fit per window; its status is "ok" unless the window is empty."""
    res = FT.background_scan(spark, _masses(spark, root), dataset_triggers(spark, root), FT.crystal_ball_grid())
    status = F.when(F.col("n") > 0, F.lit("ok")).otherwise(F.lit("empty"))
    return res.select(*KEY, "n", F.col("slope_b").alias("slope"), "nll_b", status.alias("status"))


def fit_crystal_ball_signal(spark: SparkSession, root: str) -> DataFrame:
    """Signal-plus-background fit per window with the fixed double-sided Crystal Ball signal."""
    return _scan(spark, root).select(*SCAN_COLUMNS)


def fit_gaussian_signal(spark: SparkSession, root: str) -> DataFrame:
    """Low-mass hypotheses (5 to 14 GeV) with a Gaussian signal shape."""
    return _scan(spark, root, FT.gaussian_grid()).select(*SCAN_COLUMNS)


def local_significance(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """q = 2 (nll_b - nll_sb), clamped at 0, and z = sqrt(q) per window."""
    res = _scan(spark, root, scanned=scanned)
    q = F.when(F.col("nll_sb").isNotNull(), F.greatest(F.lit(0.0), F.lit(2.0) * (F.col("nll_b") - F.col("nll_sb"))))
    return res.select(*KEY, q.alias("q"), F.sqrt(q).alias("z"))


def _pull(s, s_err):
    return F.when(s_err.isNotNull() & (s_err != 0), s / F.when(s_err != 0, s_err))


def yield_significance(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """Signed pull s / s_err of the fitted signal yield per window."""
    res = _scan(spark, root, scanned=scanned)
    return res.select(*KEY, _pull(F.col("s"), F.col("s_err")).alias("pull"))


def asimov(s, b):
    """sqrt(2*((s+b)*ln((s+b)/b) - s)); null outside its domain."""
    ok = (b > 0) & ((s + b) > 0)
    bracket = (s + b) * F.log(F.when(ok, (s + b) / F.when(b > 0, b))) - s
    return F.when(ok & (bracket >= 0), F.sqrt(F.lit(2.0) * bracket))


def asimov_with_error(s, b, sigma_b):
    """Expected significance with background uncertainty sigma_b; equals :func:`asimov` when sigma_b is 0."""
    v = sigma_b * sigma_b
    ok = (b > 0) & ((s + b) > 0)
    arg1 = F.when(ok, (s + b) * (b + v) / (b * b + (s + b) * v))
    arg2 = F.when(ok & (v > 0), F.lit(1.0) + v * s / (b * (b + v)))
    bracket = (s + b) * F.log(F.when(arg1 > 0, arg1)) - b * b / F.when(v > 0, v) * F.log(F.when(arg2 > 0, arg2))
    general = F.when(ok & (arg1 > 0) & (arg2 > 0) & (bracket >= 0), F.sqrt(F.lit(2.0) * bracket))
    return F.when(v == 0, asimov(s, b)).otherwise(general)


def asimov_significance(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """Expected discovery significance per window from the fitted signal and background yields."""
    res = _scan(spark, root, scanned=scanned)
    return res.select(*KEY, asimov(F.col("s"), F.col("b")).alias("z"))


def asimov_with_uncertainty(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """Expected significance per window with the fitted background error as its uncertainty."""
    res = _scan(spark, root, scanned=scanned)
    return res.select(*KEY, asimov_with_error(F.col("s"), F.col("b"), F.col("b_err")).alias("z"))


def fit_goodness(spark: SparkSession, root: str, n_bins: int = 100) -> DataFrame:
    """Pearson chi-square per degree of freedom of both fitted models, on 100 equal bins per window."""
    grid = FT.crystal_ball_grid()
    res = _scan(spark, root, grid)
    # Signal fraction of each bin of each window, from the shape's integral (a fixed 100 x 100 table).
    rows = []
    for r in grid.rows.to_dict("records"):
        total = FT.shape_integral(FT.WINDOW_SIGMAS, r, grid.shape)
        cuts = [FT.shape_integral(-FT.WINDOW_SIGMAS + 2 * FT.WINDOW_SIGMAS * k / n_bins, r, grid.shape)
                for k in range(n_bins + 1)]
        rows.extend((r["hyp"], k, (cuts[k + 1] - cuts[k]) / total) for k in range(n_bins))
    frac = F.broadcast(spark.createDataFrame(rows, "hyp int, k int, sig_frac double"))
    cands = FT.window_join(_masses(spark, root), grid.to_spark(spark), ["dataset", "trigger"])
    w = F.col("hi") - F.col("lo")
    obs = (cands.select(*KEY, F.least(F.floor(F.lit(float(n_bins)) * (F.col("x") - F.col("lo")) / w).cast("int"),
                                      F.lit(n_bins - 1)).alias("k"))
           .groupBy(*KEY, "k").agg(F.count(F.lit(1)).alias("obs")))
    fitted = res.filter(F.col("status") != "empty").select(*KEY, "lo", "hi", "n", "s", "b", "slope", "slope_b")
    bins = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("k")).join(frac, ["hyp", "k"])
    width = F.col("hi") - F.col("lo")
    u1 = F.col("k") * width / n_bins
    u2 = (F.col("k") + 1) * width / n_bins

    def bkg_fraction(a):
        return F.when(F.abs(a * width) < 1e-12, (u2 - u1) / width).otherwise(
            (F.exp(a * u2) - F.exp(a * u1)) / F.when(F.abs(a * width) >= 1e-12, F.expm1(a * width)))

    bins = bins.select(*KEY, "k", (F.col("n") * bkg_fraction(F.col("slope_b"))).alias("exp_b"),
                       (F.col("b") * bkg_fraction(F.col("slope")) + F.col("s") * F.col("sig_frac")).alias("exp_sb"))
    j = bins.join(obs, [*KEY, "k"], "left").withColumn("obs", F.coalesce("obs", F.lit(0)).cast("double"))

    def chi(e):
        return F.sum(F.when(F.col(e) > 0, (F.col("obs") - F.col(e)) ** 2 / F.when(F.col(e) > 0, F.col(e))))

    chi2 = j.groupBy(*KEY).agg(chi("exp_b").alias("cb"), chi("exp_sb").alias("csb"))
    ndf = float(n_bins - 3)
    return (res.select(*KEY).join(chi2, KEY, "left")
            .select(*KEY, (F.col("cb") / ndf).alias("chi2_ndf_b"), (F.col("csb") / ndf).alias("chi2_ndf_sb")))


def pull_distribution(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """Density of the signal pulls of the scan per dataset and trigger, with a fitted Gaussian.

    Each group holds at most one pull per hypothesis (100), so it is fitted in one task."""
    res = _scan(spark, root, scanned=scanned)
    pulls = res.select("dataset", "trigger", _pull(F.col("s"), F.col("s_err")).alias("pull"))
    return pulls.groupBy("dataset", "trigger").applyInPandas(PF.fit_pulls, PF.PULL_SCHEMA)


def emu_scan_from_events(spark: SparkSession, root: str) -> DataFrame:
    """From events to significance: build the electron-muon skim, write it, scan it, write the scan."""
    skim_dir = new_output_dir(spark, "pair_skims")
    emu_pairs(scouting(spark, root)).write.partitionBy("trigger").parquet(skim_dir)
    skim = read_back(spark, skim_dir)
    cands = skim.filter(~F.isnan("e_mu_mass")).select("dataset", "trigger", F.col("e_mu_mass").alias("x"))
    res = resonance_scan_table(spark, cands, skim.select("dataset", "trigger"))
    out = new_output_dir(spark, "scan")
    res.write.partitionBy("dataset", "trigger").parquet(out)
    back = read_back(spark, out)
    return back.select("dataset", "trigger", "hyp", "mass", "n", "s", "s_err", "b", "b_err", "nll_b", "nll_sb", "z",
                       "status")


def signal_upper_limits(spark: SparkSession, root: str) -> DataFrame:
    """The largest signal yield each window still allows at 95% confidence, next to the one expected without a signal."""
    limits = LM.upper_limits(spark, _masses(spark, root), dataset_triggers(spark, root), FT.crystal_ball_grid())
    out = new_output_dir(spark, "limits")
    limits.write.partitionBy("dataset", "trigger").parquet(out)
    return read_back(spark, out).select(*limits.columns)


UP_CROSSING = 0.5  # level of u^2 whose up-crossings are counted


def upper_tail(z: float) -> float:
    """Probability of a standard normal above z, precise to the smallest double."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def global_significance(spark: SparkSession, root: str, scanned: DataFrame | None = None) -> DataFrame:
    """The strongest excess of each dataset and trigger, and how likely background alone gives one anywhere.

    The local probability is corrected for having searched all masses by the number of times the significance
    rises through a low level between neighbouring hypotheses.  ``scanned`` is a saved scan table.
    """
    res = resonance_scan(spark, root) if scanned is None else scanned
    u = F.when((F.col("s") > 0) & F.col("z").isNotNull(), F.col("z")).otherwise(0.0)
    rows = res.select("dataset", "trigger", "hyp", "mass", u.alias("u"))
    before = F.lag("u").over(Window.partitionBy("dataset", "trigger").orderBy("hyp"))  # one row for each hypothesis
    up = (F.col("u") * F.col("u") > UP_CROSSING) & (before * before <= UP_CROSSING)
    best = rows.withColumn("up", up).groupBy("dataset", "trigger").agg(
        F.max(F.struct("u", (-F.col("hyp")).alias("first"), "mass")).alias("b"), F.count_if("up").cast("int").alias("n_up"))
    rows = best.select("dataset", "trigger", (-F.col("b.first")).alias("hyp"), F.col("b.mass").alias("mass"), F.col("b.u").alias("z_local"), "n_up")
    tail = F.udf(upper_tail, "double", useArrow=False)  # on one row for each dataset and trigger
    rows = rows.withColumn("p_local", tail("z_local"))
    crossed = F.col("n_up") * F.exp(-(F.col("z_local") * F.col("z_local") - UP_CROSSING) / 2)
    return rows.select("dataset", "trigger", "hyp", "mass", "z_local", "p_local", "n_up", F.least(F.lit(1.0), F.col("p_local") + crossed).alias("p_global"))


def pair_skim_scan_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Resonance scan of all electron-muon pairs next to that of pairs from files that can be read.

    The usable files are listed first, and the second scan takes them from the saved list.  Both scans are
    fitted together, as groups of their own, and the scan table is written.
    """
    usable = spark.read.parquet(save_census(spark, root, read_table(spark, root, "file_checks")) + "/ok_files")
    out = new_output_dir(spark, "scan_by_file")
    emu_pairs(scouting(spark, root), more=("source_file",)).write.parquet(out + "/pairs")
    pairs = spark.read.parquet(out + "/pairs")
    part = lambda rows, name: rows.withColumn("trigger", F.concat(F.lit(name), "trigger"))
    both = part(pairs, "all:").unionByName(part(from_listed_files(pairs, usable), "ok:"))
    present = pairs.select("dataset", "trigger").distinct()
    cands = both.filter(~F.isnan("e_mu_mass")).select("dataset", "trigger", F.col("e_mu_mass").alias("x"))
    res = resonance_scan_table(spark, cands, part(present, "all:").unionByName(part(present, "ok:")))
    res.write.parquet(out + "/scan")
    res = spark.read.parquet(out + "/scan").withColumns({"part": F.substring_index("trigger", ":", 1), "trigger": F.expr("substring(trigger, locate(':', trigger) + 1)")})
    of = lambda name, column: F.max(F.when(F.col("part") == name, F.col(column))).alias(f"{column}_{name}")
    return res.groupBy("dataset", "trigger", "hyp", "mass").agg(*[of(name, c) for name in ("all", "ok") for c in ("n", "s", "nll_b", "nll_sb", "z")])


# ---------------------------------------------------------------- DuckDB restatements

_CANDIDATES_SQL = " UNION ALL ".join(
    f"""SELECT dataset, '{t}' AS trigger, unnest(e_mu_mass_{t}) AS m
        FROM (SELECT DISTINCT ON (chunk_id) * FROM candidate_chunks)"""
    for t in ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOTight", "DST_PFScouting_AXOVTight",
              "DST_PFScouting_ZeroBias"))
_PRESENT_SQL = """SELECT DISTINCT dataset, t.trigger FROM candidate_chunks, (VALUES ('DST_PFScouting_AXONominal'),
    ('DST_PFScouting_AXOTight'), ('DST_PFScouting_AXOVTight'), ('DST_PFScouting_ZeroBias')) t(trigger)"""

COUNT_ABOVE_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}), p AS ({_PRESENT_SQL})
SELECT p.dataset, p.trigger, count(c.m) FILTER (WHERE NOT isnan(c.m) AND c.m > 50) AS n
FROM p LEFT JOIN c USING (dataset, trigger) GROUP BY ALL
"""

MASS_SPECTRUM_SQL = f"""
WITH c AS ({_CANDIDATES_SQL}), p AS ({_PRESENT_SQL}),
b AS (SELECT dataset, trigger, CAST(least(floor(m), 99) AS INTEGER) AS bin FROM c
      WHERE NOT isnan(m) AND m >= 0 AND m <= 100),
grid AS (SELECT dataset, trigger, CAST(unnest(range(100)) AS INTEGER) AS bin FROM p)
SELECT grid.dataset, grid.trigger, grid.bin, count(b.bin) AS n
FROM grid LEFT JOIN b USING (dataset, trigger, bin) GROUP BY ALL
"""

_TRIGGERS = ("DST_PFScouting_AXONominal", "DST_PFScouting_AXOTight", "DST_PFScouting_AXOVTight",
             "DST_PFScouting_ZeroBias")

CANDIDATE_TUPLES_SQL = " UNION ALL ".join(
    f"""SELECT chunk_id, dataset, '{t}' AS trigger, CAST(unnest(range(len(e_mu_mass_{t}))) AS INTEGER) AS pos,
           CAST(unnest(e_mu_mass_{t}) AS DOUBLE) AS e_mu_mass, CAST(unnest(e_pt_{t}) AS DOUBLE) AS e_pt,
           CAST(unnest(mu_pt_{t}) AS DOUBLE) AS mu_pt
    FROM (SELECT DISTINCT ON (chunk_id) * FROM candidate_chunks)""" for t in _TRIGGERS)

_W = FT.WIDTH_COEFFS
MASS_WINDOW_JOIN_SQL = f"""
WITH c AS (SELECT dataset, trigger, m FROM ({_CANDIDATES_SQL}) WHERE NOT isnan(m)),
p AS ({_PRESENT_SQL}),
h AS (SELECT CAST(hyp AS INTEGER) AS hyp, 15.0 + 85.0 * hyp / 99 AS mass FROM range(100) t(hyp)),
w AS (SELECT hyp, mass - 4.0 * ({_W[0]!r} * mass * mass + {_W[1]!r} * mass + {_W[2]!r}) AS lo,
             mass + 4.0 * ({_W[0]!r} * mass * mass + {_W[1]!r} * mass + {_W[2]!r}) AS hi FROM h)
SELECT p.dataset, p.trigger, w.hyp, w.lo, w.hi,
       (SELECT count(*) FROM c WHERE c.dataset = p.dataset AND c.trigger = p.trigger
        AND c.m >= w.lo AND c.m <= w.hi) AS n_candidates
FROM p, w
"""

# Background-only fit restated: window sums, then the slope by bisection of the monotone
# mean equation (100 halvings of [-10, 0]) in a recursive CTE, and the closed-form NLL.
_MEAN_U_SQL = ("CASE WHEN abs({a} * w) < 1e-6 THEN w / 2 + {a} * w * w / 12 "
               "ELSE w / (1 - exp(-{a} * w)) - 1 / {a} END")
FIT_BACKGROUND_SQL = f"""
WITH RECURSIVE c AS (SELECT dataset, trigger, m FROM ({_CANDIDATES_SQL}) WHERE NOT isnan(m)),
p AS ({_PRESENT_SQL}),
h AS (SELECT CAST(hyp AS INTEGER) AS hyp, 15.0 + 85.0 * hyp / 99 AS mass FROM range(100) t(hyp)),
win AS (SELECT hyp, mass - 4.0 * ({_W[0]!r} * mass * mass + {_W[1]!r} * mass + {_W[2]!r}) AS lo,
               mass + 4.0 * ({_W[0]!r} * mass * mass + {_W[1]!r} * mass + {_W[2]!r}) AS hi FROM h),
s AS (SELECT p.dataset, p.trigger, win.hyp, win.hi - win.lo AS w,
             count(c.m) AS n, coalesce(sum(c.m - win.lo), 0) AS su
      FROM p CROSS JOIN win LEFT JOIN c ON c.dataset = p.dataset AND c.trigger = p.trigger
           AND c.m >= win.lo AND c.m <= win.hi
      GROUP BY ALL),
bis AS (SELECT dataset, trigger, hyp, w, n, su, CAST(-10.0 AS DOUBLE) AS a_lo, CAST(0.0 AS DOUBLE) AS a_hi, 0 AS it
        FROM s WHERE n > 0
        UNION ALL
        SELECT dataset, trigger, hyp, w, n, su,
               CASE WHEN {_MEAN_U_SQL.format(a='((a_lo + a_hi) / 2)')} < su / n THEN (a_lo + a_hi) / 2 ELSE a_lo END,
               CASE WHEN {_MEAN_U_SQL.format(a='((a_lo + a_hi) / 2)')} < su / n THEN a_hi ELSE (a_lo + a_hi) / 2 END,
               it + 1
        FROM bis WHERE it < 100),
fit AS (SELECT dataset, trigger, hyp, w, n, su,
               CASE WHEN su / n >= w / 2 THEN 0.0
                    WHEN su / n <= {_MEAN_U_SQL.format(a='(-10.0)')} THEN -10.0
                    ELSE (a_lo + a_hi) / 2 END AS a
        FROM bis WHERE it = 100),
nll AS (SELECT *, CASE WHEN abs(a * w) < 1e-3 THEN -ln(w) - a * w / 2 - (a * w) * (a * w) / 24
                       ELSE ln(a / (exp(a * w) - 1)) END AS cterm FROM fit)
SELECT s.dataset, s.trigger, s.hyp, s.n, nll.a AS slope,
       nll.n - nll.n * ln(nll.n) - nll.n * nll.cterm - nll.a * nll.su AS nll_b,
       CASE WHEN s.n > 0 THEN 'ok' ELSE 'empty' END AS status
FROM s LEFT JOIN nll USING (dataset, trigger, hyp)
"""
