"""Jobs over saved analysis runs: slices, rebinning, densities, efficiency and purity curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curves as C
from ..sources import results as R
from ..sources.tables import read_table

ORTHOGONAL = "L1_ZeroBias"
PURE_PREFIX = "pure_L1_"
# Default rebinning factors by exact histogram name.
REBIN_FACTORS = {"L1Jet_pt": 5, "axo_score_v4": 10, "l1_ht": 4}


def _contents(spark: SparkSession, root: str) -> DataFrame:
    return R.saved_contents(spark, root)


def _axes(spark: SparkSession, root: str) -> DataFrame:
    return R.axes(read_table(spark, root, "hist_axes"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hist_runs")


def hist_slice(spark: SparkSession, root: str, trigger: str = "DST_PFScouting_AXONominal",
               obj: str | None = None) -> DataFrame:
    """Contents under one exact trigger label and object category (None: rows without object)."""
    c = _contents(spark, root)
    sel = c.filter((F.col("trigger") == trigger) & F.col("object").eqNullSafe(F.lit(obj).cast("string")))
    return sel.select("run_id", "hist", "bin_x", "bin_y", "sumw", "sumw2")


def hist_rebin(spark: SparkSession, root: str, factors: dict[str, int] | None = None) -> DataFrame:
    """Merge k adjacent bins of saved 1D histograms, k per histogram by exact name."""
    return C.rebin_1d(_contents(spark, root), _axes(spark, root), REBIN_FACTORS if factors is None else factors)


# Default 2D rebinning factors (x, y) by exact histogram name.
REBIN_FACTORS_2D = {"l1_ht_axo_score_v4": (4, 10)}


def hist_rebin_2d(spark: SparkSession, root: str, factors: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Merge kx x ky adjacent cells of saved 2D histograms; leftover cells join the overflow."""
    return C.rebin_2d(_contents(spark, root), _axes(spark, root), REBIN_FACTORS_2D if factors is None else factors)


def hist_project(spark: SparkSession, root: str, trigger: str = "DST_PFScouting_ZeroBias") -> DataFrame:
    """Sum over runs, triggers and objects, keeping dataset, hist and the bin axes."""
    c = _contents(spark, root).filter(F.col("trigger") == trigger)
    runs = _runs(spark, root).select("run_id", "dataset")
    return (c.join(runs, "run_id").groupBy("dataset", "hist", "bin_x", "bin_y")
            .agg(F.sum("sumw").alias("sumw"), F.sum("sumw2").alias("sumw2")))


GROUP = ["run_id", "trigger", "hist", "object"]


def _dense(spark: SparkSession, root: str) -> DataFrame:
    c = _contents(spark, root).filter(F.col("bin_y").isNull()).withColumn("c", F.col("sumw"))
    return C.dense_1d(c, _axes(spark, root), GROUP)


def hist_points(spark: SparkSession, root: str) -> DataFrame:
    """Every in-range bin with edges, centre, count and Poisson error."""
    d = _dense(spark, root)
    return d.select(*GROUP, "bin_x", "lo_edge", "hi_edge", ((F.col("lo_edge") + F.col("hi_edge")) / 2).alias("centre"),
                    "c", F.sqrt("c").alias("err"))


def hist_density(spark: SparkSession, root: str) -> DataFrame:
    """Normalised density and error of every in-range bin of saved 1D histograms."""
    d = C.densities(_dense(spark, root), GROUP)
    return d.select(*GROUP, "bin_x", "density", "err")


def hist_2d_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense in-range grid of each saved 2D histogram; empty cells take the grid's smallest non-zero count."""
    c = (_contents(spark, root).filter(F.col("bin_y").isNotNull())
         .groupBy("run_id", "trigger", "hist", "bin_x", "bin_y").agg(F.sum("sumw").alias("c")))
    ax = _axes(spark, root).filter(F.col("bins_y").isNotNull()).select("hist", "bins_x", "bins_y")
    in_range = c.join(ax, "hist").filter((F.col("bin_x") >= 0) & (F.col("bin_x") < F.col("bins_x"))
                                         & (F.col("bin_y") >= 0) & (F.col("bin_y") < F.col("bins_y")))
    groups = c.select("run_id", "trigger", "hist").distinct().join(ax, "hist")
    grid = (groups.select("run_id", "trigger", "hist", "bins_y",
                          F.explode(F.sequence(F.lit(0), F.col("bins_x") - 1)).alias("bin_x"))
            .select("run_id", "trigger", "hist", "bin_x", F.explode(F.sequence(F.lit(0), F.col("bins_y") - 1)).alias("bin_y")))
    floor_c = (in_range.filter(F.col("c") != 0).groupBy("run_id", "trigger", "hist")
               .agg(F.min("c").alias("min_c")))
    cells = grid.join(in_range.select("run_id", "trigger", "hist", "bin_x", "bin_y", "c"),
                      ["run_id", "trigger", "hist", "bin_x", "bin_y"], "left")
    cells = cells.join(floor_c, ["run_id", "trigger", "hist"], "left").withColumn("c", F.coalesce("c", F.lit(0.0)))
    return cells.select("run_id", "trigger", "hist", "bin_x", "bin_y", "c",
                        F.when(F.col("c") == 0, F.col("min_c")).otherwise(F.col("c")).alias("filled"))


def hist_occupied_range(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest edge of occupied in-range bins per run and 1D histogram, over all triggers."""
    ax = _axes(spark, root).filter(F.col("bins_y").isNull())
    c = _contents(spark, root).filter(F.col("bin_y").isNull() & (F.col("sumw") > 0)).join(ax, "hist")
    c = c.filter((F.col("bin_x") >= 0) & (F.col("bin_x") < F.col("bins_x")))
    span = c.groupBy("run_id", "hist", "bins_x", "lo_x", "hi_x", "transform_x").agg(
        F.min("bin_x").alias("b_lo"), F.max("bin_x").alias("b_hi"))
    lo_e, _ = C.edges(F.col("b_lo"), F.col("bins_x"), F.col("lo_x"), F.col("hi_x"), F.col("transform_x"))
    _, hi_e = C.edges(F.col("b_hi"), F.col("bins_x"), F.col("lo_x"), F.col("hi_x"), F.col("transform_x"))
    return span.select("run_id", "hist", lo_e.alias("x_lo"), hi_e.alias("x_hi"))


def _module_contents(spark: SparkSession, root: str, module: str) -> DataFrame:
    runs = _runs(spark, root).filter(F.col("module") == module).select("run_id")
    return _contents(spark, root).filter(F.col("bin_y").isNull()).join(runs, "run_id", "left_semi")


def efficiency_curve(spark: SparkSession, root: str, ortho: str = ORTHOGONAL) -> DataFrame:
    """Per bin of the orthogonal trigger's histograms: share of its events also passing each probe."""
    c = _module_contents(spark, root, "efficiency")
    prefix = ortho + "_"
    probes = (c.filter(F.col("trigger").startswith(prefix)).select("run_id", "trigger").distinct()
              .select("run_id", F.expr(f"substring(trigger, {len(prefix) + 1})").alias("probe"), F.col("trigger").alias("label")))
    den = c.filter(F.col("trigger") == ortho).select("run_id", "hist", "object", "bin_x", F.col("sumw").alias("n"))
    num = c.select(F.col("trigger").alias("label"), "run_id", "hist", "object", "bin_x", F.col("sumw").alias("k"))
    pairs = den.join(probes, "run_id")
    joined = C.null_safe_join(pairs, num, ["run_id", "label", "hist", "object", "bin_x"], "left")
    k = F.coalesce(F.col("k"), F.lit(0.0))
    eff, lo, hi = C.ratio_with_errors(k, F.col("n"))
    return joined.select("run_id", "probe", "hist", "object", "bin_x", "n", k.alias("k"), eff.alias("eff"),
                         lo.alias("err_lo"), hi.alias("err_hi"))


def efficiency_ratio(spark: SparkSession, root: str, ortho: str = ORTHOGONAL) -> DataFrame:
    """100*eff1/eff2 of two probes of one run over the shared orthogonal denominator (T1 < T2)."""
    c = _module_contents(spark, root, "efficiency")
    prefix = ortho + "_"
    probes = (c.filter(F.col("trigger").startswith(prefix)).select("run_id", "trigger").distinct()
              .select("run_id", F.expr(f"substring(trigger, {len(prefix) + 1})").alias("probe")))
    couples = (probes.alias("a").join(probes.alias("b"), "run_id")
               .filter(F.col("a.probe") < F.col("b.probe"))
               .select("run_id", F.col("a.probe").alias("probe1"), F.col("b.probe").alias("probe2")))
    den = c.filter(F.col("trigger") == ortho).select("run_id", "hist", "object", "bin_x", F.col("sumw").alias("n"))
    num = c.select("trigger", "run_id", "hist", "object", "bin_x", "sumw")
    j = den.join(couples, "run_id").withColumn("l1", F.concat(F.lit(prefix), "probe1")).withColumn(
        "l2", F.concat(F.lit(prefix), "probe2"))
    j = C.null_safe_join(j, num.withColumnRenamed("trigger", "l1").withColumnRenamed("sumw", "k1"),
                         ["run_id", "l1", "hist", "object", "bin_x"], "left")
    j = C.null_safe_join(j, num.withColumnRenamed("trigger", "l2").withColumnRenamed("sumw", "k2"),
                         ["run_id", "l2", "hist", "object", "bin_x"], "left")
    k1, k2 = F.coalesce("k1", F.lit(0.0)), F.coalesce("k2", F.lit(0.0))
    ratio = F.when((k2 != 0) & (F.col("n") != 0), F.lit(100.0) * k1 / F.when(k2 != 0, k2))
    return j.select("run_id", "probe1", "probe2", "hist", "object", "bin_x", ratio.alias("ratio"))


def purity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per bin of each trigger: share of its events that no conventional L1 bit took."""
    c = _module_contents(spark, root, "purity")
    bases = (c.filter(F.col("trigger").startswith(PURE_PREFIX)).select("run_id", "trigger").distinct()
             .select("run_id", F.expr(f"substring(trigger, {len(PURE_PREFIX) + 1})").alias("base"),
                     F.col("trigger").alias("label")))
    den = c.select("run_id", F.col("trigger").alias("base"), "hist", "object", "bin_x", F.col("sumw").alias("n"))
    den = den.join(bases, ["run_id", "base"])
    num = c.select(F.col("trigger").alias("label"), "run_id", "hist", "object", "bin_x", F.col("sumw").alias("k"))
    joined = C.null_safe_join(den, num, ["run_id", "label", "hist", "object", "bin_x"], "left")
    k = F.coalesce(F.col("k"), F.lit(0.0))
    pur, lo, hi = C.ratio_with_errors(k, F.col("n"))
    return joined.select("run_id", F.col("base").alias("trigger"), "hist", "object", "bin_x", "n", k.alias("k"),
                         pur.alias("purity"), lo.alias("err_lo"), hi.alias("err_hi"))


REQUEST_SCHEMA = "struct<triggers: array<string>, orthogonal_trigger: string, histograms: array<string>>"


def request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per saved run and requested histogram: saved content rows, and how many of the
    requested triggers have any content for it.  Efficiency runs save a probe under the label of
    its overlap with the orthogonal trigger.  Requests are parsed on the executors; a
    histogram requested but never saved shows zero rows."""
    runs = _runs(spark, root).select("run_id", "dataset", "module",
                                     F.from_json("request", REQUEST_SCHEMA).alias("r"))
    probe = lambda t: F.concat(F.coalesce("r.orthogonal_trigger", F.lit(ORTHOGONAL)), F.lit("_"), t)
    labels = F.when(F.col("module") == "efficiency", F.transform("r.triggers", probe)).otherwise(F.col("r.triggers"))
    wanted = runs.select("run_id", "dataset", "module", labels.alias("triggers"),
                         F.explode(F.array_distinct(F.coalesce(F.col("r.histograms"), F.array().cast("array<string>"))))
                         .alias("hist"))
    hists = read_table(spark, root, "saved_hists").select("run_id", "hist", "trigger")
    per_trigger = hists.groupBy("run_id", "hist", "trigger").agg(F.count(F.lit(1)).alias("n"))
    j = wanted.join(per_trigger, ["run_id", "hist"], "left")
    return j.groupBy("run_id", "dataset", "module", "hist").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(F.array_contains(F.col("triggers"), F.col("trigger"))).cast("bigint").alias("n_requested_triggers_saved"))


def _cutflows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_cutflows").dropDuplicates(["run_id", "selection"])


def mean_purity(spark: SparkSession, root: str) -> DataFrame:
    """100 * N(pure_L1_T) / N(T) from each run's cutflow."""
    cf = _cutflows(spark, root)
    pure = cf.filter(F.col("selection").startswith(PURE_PREFIX)).select(
        "run_id", F.expr(f"substring(selection, {len(PURE_PREFIX) + 1})").alias("trigger"), F.col("n_events").alias("k"))
    base = cf.select("run_id", F.col("selection").alias("trigger"), F.col("n_events").alias("n"))
    j = base.join(pure, ["run_id", "trigger"])
    return j.select("run_id", "trigger",
                    F.when(F.col("n") != 0, F.lit(100.0) * F.col("k") / F.when(F.col("n") != 0, F.col("n"))).alias("purity"))


def _newest(spark: SparkSession, root: str) -> DataFrame:
    return R.newest_runs(_runs(spark, root))


def cutflow_merge(spark: SparkSession, root: str) -> DataFrame:
    """The newest cutflow of every dataset in one table, keyed by dataset."""
    newest = _newest(spark, root).select("dataset", "run_id")
    return _cutflows(spark, root).join(newest, "run_id").select("dataset", "run_id", "selection", "n_events")


def load_latest_results(spark: SparkSession, root: str) -> DataFrame:
    """Histogram contents of each dataset's newest run, split bins added."""
    newest = _newest(spark, root).select("dataset", "run_id")
    return _contents(spark, root).join(newest, "run_id").select(
        "dataset", "run_id", "trigger", "hist", "object", "bin_x", "bin_y", "sumw", "sumw2")


def _latest_density(spark: SparkSession, root: str, hist: str) -> DataFrame:
    latest = load_latest_results(spark, root).filter((F.col("hist") == hist) & F.col("bin_y").isNull())
    c = latest.groupBy("dataset", "trigger", "hist").agg(F.sum("sumw").alias("_t")).select("dataset", "trigger", "hist")
    rows = latest.groupBy("dataset", "trigger", "hist", "bin_x").agg(F.sum("sumw").alias("c"))
    dense = C.dense_1d(rows.join(c, ["dataset", "trigger", "hist"]), _axes(spark, root), ["dataset", "trigger", "hist"])
    return C.densities(dense, ["dataset", "trigger", "hist"])


def dataset_overlay(spark: SparkSession, root: str, trigger: str = "DST_PFScouting_AXONominal",
                    baseline: str = "scout_2024I", hist: str = "axo_score_v4") -> DataFrame:
    """Score density of every dataset under one trigger, plus one dataset's zero-bias density as baseline."""
    d = _latest_density(spark, root, hist)
    series = d.filter(F.col("trigger") == trigger).select("dataset", F.lit(trigger).alias("label"), "bin_x", "density")
    base = d.filter((F.col("dataset") == baseline) & (F.col("trigger") == "DST_PFScouting_ZeroBias")).select(
        "dataset", F.lit("baseline").alias("label"), "bin_x", "density")
    return series.unionByName(base)


def baseline_comparison(spark: SparkSession, root: str, hist: str = "axo_score_v4") -> DataFrame:
    """Zero-bias score density of every dataset whose newest run has it."""
    d = _latest_density(spark, root, hist).filter(F.col("trigger") == "DST_PFScouting_ZeroBias")
    return d.select("dataset", "bin_x", "density", "err")


# ---------------------------------------------------------------- DuckDB restatements

_CONTENTS_SQL = """SELECT run_id, trigger, hist, object, bin_x, bin_y, sum(sumw) AS sumw, sum(sumw2) AS sumw2
                   FROM saved_hists GROUP BY ALL"""
_NEWEST_SQL = """SELECT dataset, arg_max(run_id, (started_at, run_id)) AS run_id FROM hist_runs GROUP BY dataset"""

HIST_SLICE_SQL = f"""
SELECT run_id, hist, bin_x, bin_y, sumw, sumw2 FROM ({_CONTENTS_SQL})
WHERE trigger = 'DST_PFScouting_AXONominal' AND object IS NULL
"""

HIST_PROJECT_SQL = f"""
SELECT r.dataset, c.hist, c.bin_x, c.bin_y, sum(c.sumw) AS sumw, sum(c.sumw2) AS sumw2
FROM ({_CONTENTS_SQL}) c JOIN hist_runs r USING (run_id)
WHERE c.trigger = 'DST_PFScouting_ZeroBias' GROUP BY ALL
"""

LOAD_LATEST_RESULTS_SQL = f"""
SELECT n.dataset, c.run_id, c.trigger, c.hist, c.object, c.bin_x, c.bin_y, c.sumw, c.sumw2
FROM ({_CONTENTS_SQL}) c JOIN ({_NEWEST_SQL}) n USING (run_id)
"""

CUTFLOW_MERGE_SQL = f"""
SELECT n.dataset, f.run_id, f.selection, f.n_events
FROM (SELECT DISTINCT ON (run_id, selection) * FROM saved_cutflows) f JOIN ({_NEWEST_SQL}) n USING (run_id)
"""

MEAN_PURITY_SQL = """
WITH f AS (SELECT DISTINCT ON (run_id, selection) * FROM saved_cutflows)
SELECT b.run_id, b.selection AS trigger,
       CASE WHEN b.n_events = 0 THEN NULL ELSE 100.0 * p.n_events / b.n_events END AS purity
FROM f b JOIN f p ON p.run_id = b.run_id AND p.selection = 'pure_L1_' || b.selection
"""


def _curve_sql(module: str, base_sql: str, label_sql: str, name: str) -> str:
    return f"""
WITH c AS (SELECT * FROM ({_CONTENTS_SQL}) WHERE bin_y IS NULL
           AND run_id IN (SELECT run_id FROM hist_runs WHERE module = '{module}')),
probes AS ({label_sql}),
den AS (SELECT c.run_id, p.probe, p.label, c.hist, c.object, c.bin_x, c.sumw AS n
        FROM c JOIN probes p ON c.run_id = p.run_id AND {base_sql}),
j AS (SELECT den.*, coalesce(num.sumw, 0) AS k FROM den LEFT JOIN c num
      ON num.run_id = den.run_id AND num.trigger = den.label AND num.hist = den.hist
      AND num.object IS NOT DISTINCT FROM den.object AND num.bin_x = den.bin_x)
SELECT run_id, probe AS {name}, hist, object, bin_x, n, k,
       CASE WHEN n = 0 THEN NULL ELSE 100.0 * k / n END AS v,
       CASE WHEN n = 0 THEN NULL ELSE least(100.0 * sqrt((k / n) * (1 - k / n) / n), 100.0 * k / n) END AS err_lo,
       CASE WHEN n = 0 THEN NULL ELSE least(100.0 * sqrt((k / n) * (1 - k / n) / n), 100.0 - 100.0 * k / n) END AS err_hi
FROM j
"""


EFFICIENCY_CURVE_SQL = _curve_sql(
    "efficiency", "c.trigger = 'L1_ZeroBias'",
    "SELECT DISTINCT run_id, substr(trigger, 13) AS probe, trigger AS label FROM c WHERE starts_with(trigger, 'L1_ZeroBias_')",
    "probe").replace(" AS v,", " AS eff,")
PURITY_CURVE_SQL = _curve_sql(
    "purity", "c.trigger = p.probe",
    "SELECT DISTINCT run_id, substr(trigger, 9) AS probe, trigger AS label FROM c WHERE starts_with(trigger, 'pure_L1_')",
    "trigger").replace(" AS v,", " AS purity,")

_AXES_1D_SQL = """SELECT hist, bins, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi, transform
                  FROM (SELECT DISTINCT ON (hist, dim) * FROM hist_axes) WHERE dim = 'x'
                  AND hist NOT IN (SELECT hist FROM hist_axes WHERE dim = 'y')"""


def _edge_sql(b: str) -> str:
    return (f"CASE WHEN transform = 'log' THEN exp(ln(lo) + ({b}) * ((ln(hi) - ln(lo)) / bins)) "
            f"ELSE lo + ({b}) * ((hi - lo) / bins) END")


HIST_REBIN_SQL = f"""
WITH c AS ({_CONTENTS_SQL}),
ax AS (SELECT hist, bins, CASE hist WHEN 'L1Jet_pt' THEN 5 WHEN 'axo_score_v4' THEN 10 WHEN 'l1_ht' THEN 4
                                    ELSE 1 END AS k FROM ({_AXES_1D_SQL}))
SELECT run_id, trigger, hist, object,
       CAST(CASE WHEN bin_x < 0 THEN -1 WHEN bin_x >= bins THEN bins // k
                 ELSE least(bin_x // k, bins // k) END AS INTEGER) AS bin_x,
       sum(sumw) AS sumw, sum(sumw2) AS sumw2
FROM c JOIN ax USING (hist) WHERE bin_y IS NULL GROUP BY ALL
"""

_DENSE_SQL = f"""
c AS (SELECT * FROM ({_CONTENTS_SQL}) WHERE bin_y IS NULL),
ax AS ({_AXES_1D_SQL}),
g AS (SELECT DISTINCT run_id, trigger, hist, object FROM c),
grid AS (SELECT g.*, ax.bins, ax.lo, ax.hi, ax.transform, unnest(range(ax.bins)) AS b FROM g JOIN ax USING (hist)),
dense AS (SELECT grid.run_id, grid.trigger, grid.hist, grid.object, CAST(grid.b AS INTEGER) AS bin_x,
                 {_edge_sql('grid.b')} AS lo_edge, {_edge_sql('grid.b + 1')} AS hi_edge,
                 coalesce(c.sumw, 0) AS c
          FROM grid LEFT JOIN c ON c.run_id = grid.run_id AND c.trigger = grid.trigger AND c.hist = grid.hist
               AND c.object IS NOT DISTINCT FROM grid.object AND c.bin_x = grid.b)"""

HIST_POINTS_SQL = f"""
WITH {_DENSE_SQL}
SELECT run_id, trigger, hist, object, bin_x, lo_edge, hi_edge, (lo_edge + hi_edge) / 2 AS centre, c, sqrt(c) AS err
FROM dense
"""

HIST_DENSITY_SQL = f"""
WITH {_DENSE_SQL},
t AS (SELECT *, sum(c) OVER (PARTITION BY run_id, trigger, hist, object) AS total FROM dense)
SELECT run_id, trigger, hist, object, bin_x,
       CASE WHEN total > 0 THEN c / (total * (hi_edge - lo_edge)) END AS density,
       CASE WHEN total > 0 THEN sqrt(c) / (total * (hi_edge - lo_edge)) END AS err
FROM t
"""

HIST_2D_GRID_SQL = f"""
WITH c AS (SELECT run_id, trigger, hist, bin_x, bin_y, sum(sumw) AS c FROM ({_CONTENTS_SQL})
           WHERE bin_y IS NOT NULL GROUP BY ALL),
ax AS (SELECT x.hist, x.bins AS nbx, y.bins AS nby
       FROM (SELECT DISTINCT ON (hist) * FROM hist_axes WHERE dim = 'x') x
       JOIN (SELECT DISTINCT ON (hist) * FROM hist_axes WHERE dim = 'y') y USING (hist)),
inr AS (SELECT c.* FROM c JOIN ax USING (hist) WHERE bin_x >= 0 AND bin_x < nbx AND bin_y >= 0 AND bin_y < nby),
m AS (SELECT run_id, trigger, hist, min(c) FILTER (WHERE c != 0) AS min_c FROM inr GROUP BY ALL),
g AS (SELECT DISTINCT run_id, trigger, hist FROM c),
gx AS (SELECT g.*, ax.nby, unnest(range(ax.nbx)) AS bin_x FROM g JOIN ax USING (hist)),
grid AS (SELECT run_id, trigger, hist, bin_x, unnest(range(nby)) AS bin_y FROM gx)
SELECT grid.run_id, grid.trigger, grid.hist, CAST(grid.bin_x AS INTEGER) AS bin_x, CAST(grid.bin_y AS INTEGER) AS bin_y,
       coalesce(inr.c, 0) AS c, CASE WHEN coalesce(inr.c, 0) = 0 THEN m.min_c ELSE inr.c END AS filled
FROM grid
LEFT JOIN inr ON inr.run_id = grid.run_id AND inr.trigger = grid.trigger AND inr.hist = grid.hist
     AND inr.bin_x = grid.bin_x AND inr.bin_y = grid.bin_y
LEFT JOIN m ON m.run_id = grid.run_id AND m.trigger = grid.trigger AND m.hist = grid.hist
"""

HIST_OCCUPIED_RANGE_SQL = f"""
WITH c AS (SELECT * FROM ({_CONTENTS_SQL}) WHERE bin_y IS NULL AND sumw > 0),
ax AS ({_AXES_1D_SQL}),
s AS (SELECT run_id, hist, bins, lo, hi, transform, min(bin_x) AS b_lo, max(bin_x) AS b_hi
      FROM c JOIN ax USING (hist) WHERE bin_x >= 0 AND bin_x < bins GROUP BY ALL)
SELECT run_id, hist, {_edge_sql('b_lo')} AS x_lo, {_edge_sql('b_hi + 1')} AS x_hi FROM s
"""

EFFICIENCY_RATIO_SQL = f"""
WITH c AS (SELECT * FROM ({_CONTENTS_SQL}) WHERE bin_y IS NULL
           AND run_id IN (SELECT run_id FROM hist_runs WHERE module = 'efficiency')),
probes AS (SELECT DISTINCT run_id, substr(trigger, 13) AS probe FROM c WHERE starts_with(trigger, 'L1_ZeroBias_')),
couples AS (SELECT a.run_id, a.probe AS probe1, b.probe AS probe2 FROM probes a JOIN probes b
            ON a.run_id = b.run_id AND a.probe < b.probe),
den AS (SELECT run_id, hist, object, bin_x, sumw AS n FROM c WHERE trigger = 'L1_ZeroBias'),
j AS (SELECT d.run_id, u.probe1, u.probe2, d.hist, d.object, d.bin_x, d.n,
             coalesce(k1.sumw, 0) AS k1, coalesce(k2.sumw, 0) AS k2
      FROM den d JOIN couples u USING (run_id)
      LEFT JOIN c k1 ON k1.run_id = d.run_id AND k1.trigger = 'L1_ZeroBias_' || u.probe1 AND k1.hist = d.hist
           AND k1.object IS NOT DISTINCT FROM d.object AND k1.bin_x = d.bin_x
      LEFT JOIN c k2 ON k2.run_id = d.run_id AND k2.trigger = 'L1_ZeroBias_' || u.probe2 AND k2.hist = d.hist
           AND k2.object IS NOT DISTINCT FROM d.object AND k2.bin_x = d.bin_x)
SELECT run_id, probe1, probe2, hist, object, bin_x,
       CASE WHEN k2 = 0 OR n = 0 THEN NULL ELSE 100.0 * k1 / k2 END AS ratio
FROM j
"""


def _latest_density_sql(hist: str) -> str:
    return f"""
latest AS (SELECT n.dataset, c.trigger, c.bin_x, sum(c.sumw) AS c
           FROM ({_CONTENTS_SQL}) c JOIN ({_NEWEST_SQL}) n USING (run_id)
           WHERE c.hist = '{hist}' AND c.bin_y IS NULL GROUP BY ALL),
ax AS (SELECT * FROM ({_AXES_1D_SQL}) WHERE hist = '{hist}'),
g AS (SELECT DISTINCT dataset, trigger FROM latest),
grid AS (SELECT g.*, ax.bins, ax.lo, ax.hi, ax.transform, unnest(range(ax.bins)) AS b FROM g, ax),
dense AS (SELECT grid.dataset, grid.trigger, CAST(grid.b AS INTEGER) AS bin_x,
                 {_edge_sql('grid.b + 1')} - {_edge_sql('grid.b')} AS width, coalesce(l.c, 0) AS c
          FROM grid LEFT JOIN latest l ON l.dataset = grid.dataset AND l.trigger = grid.trigger AND l.bin_x = grid.b),
dens AS (SELECT *, sum(c) OVER (PARTITION BY dataset, trigger) AS total FROM dense),
d AS (SELECT dataset, trigger, bin_x, CASE WHEN total > 0 THEN c / (total * width) END AS density,
             CASE WHEN total > 0 THEN sqrt(c) / (total * width) END AS err FROM dens)"""


BASELINE_COMPARISON_SQL = f"""
WITH {_latest_density_sql('axo_score_v4')}
SELECT dataset, bin_x, density, err FROM d WHERE trigger = 'DST_PFScouting_ZeroBias'
"""

DATASET_OVERLAY_SQL = f"""
WITH {_latest_density_sql('axo_score_v4')}
SELECT dataset, 'DST_PFScouting_AXONominal' AS label, bin_x, density FROM d WHERE trigger = 'DST_PFScouting_AXONominal'
UNION ALL
SELECT dataset, 'baseline', bin_x, density FROM d
WHERE dataset = 'scout_2024I' AND trigger = 'DST_PFScouting_ZeroBias'
"""

HIST_REBIN_2D_SQL = f"""
WITH c AS ({_CONTENTS_SQL}),
ax AS (SELECT x.hist, x.bins AS nbx, y.bins AS nby,
              CASE x.hist WHEN 'l1_ht_axo_score_v4' THEN 4 ELSE 1 END AS kx,
              CASE x.hist WHEN 'l1_ht_axo_score_v4' THEN 10 ELSE 1 END AS ky
       FROM (SELECT DISTINCT ON (hist) * FROM hist_axes WHERE dim = 'x') x
       JOIN (SELECT DISTINCT ON (hist) * FROM hist_axes WHERE dim = 'y') y USING (hist))
SELECT run_id, trigger, hist, object,
       CAST(CASE WHEN bin_x < 0 THEN -1 WHEN bin_x >= nbx THEN nbx // kx ELSE least(bin_x // kx, nbx // kx) END AS INTEGER)
           AS bin_x,
       CAST(CASE WHEN bin_y < 0 THEN -1 WHEN bin_y >= nby THEN nby // ky ELSE least(bin_y // ky, nby // ky) END AS INTEGER)
           AS bin_y,
       sum(sumw) AS sumw, sum(sumw2) AS sumw2
FROM c JOIN ax USING (hist) WHERE bin_y IS NOT NULL GROUP BY ALL
"""

REQUEST_COVERAGE_SQL = """
WITH q AS (SELECT *, CAST(json_extract(request, '$.triggers') AS VARCHAR[]) AS asked,
                  coalesce(json_extract_string(request, '$.orthogonal_trigger'), 'L1_ZeroBias') AS ortho FROM hist_runs),
r AS (SELECT run_id, dataset, module,
             CASE WHEN module = 'efficiency' THEN list_transform(asked, lambda t: ortho || '_' || t) ELSE asked END AS triggers,
                  CAST(json_extract(request, '$.histograms') AS VARCHAR[]) AS histograms FROM q),
w AS (SELECT DISTINCT run_id, dataset, module, triggers, unnest(histograms) AS hist FROM r),
t AS (SELECT run_id, hist, trigger, count(*) AS n FROM saved_hists GROUP BY ALL)
SELECT w.run_id, w.dataset, w.module, w.hist, CAST(coalesce(sum(t.n), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE list_contains(w.triggers, t.trigger)) AS BIGINT) AS n_requested_triggers_saved
FROM w LEFT JOIN t ON t.run_id = w.run_id AND t.hist = w.hist
GROUP BY w.run_id, w.dataset, w.module, w.hist
"""
