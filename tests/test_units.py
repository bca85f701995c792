"""Axes, cleaning, selections and the histogram fill on rows built here, edge values included."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trigscope.functions import objects as O
from trigscope.functions.axes import AXES, Axis, circular_bin, log_bin, regular_bin, variable_bin
from trigscope.operators import observables as V
from trigscope.operators.histograms import Hist, Values, fill, values_of
from trigscope.operators.selections import stored_bit

NAN = float("nan")


def _bins(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_regular_bins_multiply_before_dividing(spark):
    got = _bins(spark, [0.0, -0.5, 3999.999, 4000.0, 1e9, NAN, 580.0, None],
                lambda x: regular_bin(x, 200, 0.0, 4000.0))
    # 580 sits on the lower edge of bin 29; dividing first would put it in bin 28.
    assert got == [0, -1, 199, 200, 200, 200, 29, None]


def test_log_bins(spark):
    got = _bins(spark, [0.0, -1.0, 0.01, 2999.0, 3000.0, NAN], lambda x: log_bin(x, 1000, 0.01, 3000.0))
    assert got[:3] == [-1, -1, 0]
    assert got[3] == math.floor(1000 * (math.log(2999.0) - math.log(0.01)) / (math.log(3000.0) - math.log(0.01)))
    assert got[4:] == [1000, 1000]


def test_variable_and_circular_bins(spark):
    edges = [0.0, 10.0, 20.0, 30.0, 50.0, 80.0, 120.0, 200.0, 500.0]
    assert _bins(spark, [-1.0, 0.0, 9.99, 10.0, 499.0, 500.0, 1e6], lambda x: variable_bin(x, edges)) == [
        -1, 0, 0, 1, 7, 8, 8]
    got = _bins(spark, [-math.pi, math.pi, 3 * math.pi, 0.0, -0.001], lambda x: circular_bin(x, 16))
    assert got == [0, 0, 0, 8, 7]


# Made-up hardware-jet rows: cut edges in float32, NaN, empty lists, a null bit and an exact copy.
JET_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("run", T.IntegerType()),
    T.StructField("luminosityBlock", T.IntegerType()), T.StructField("event", T.LongType()),
    T.StructField("L1Jet_pt", T.ArrayType(T.FloatType())), T.StructField("L1Jet_eta", T.ArrayType(T.FloatType())),
    T.StructField("L1Jet_phi", T.ArrayType(T.FloatType())), T.StructField("L1Jet_bx", T.ArrayType(T.IntegerType())),
    T.StructField("DST_A", T.BooleanType()), T.StructField("DST_B", T.BooleanType()),
    T.StructField("axol1tl_score_v4", T.FloatType()),
])
ROWS = [
    # pt 0.1 equals the float32 bound and fails; eta 10 fails; bx 1 fails; NaN pt fails; 50 and 30.5 pass
    ("d", 1, 1, 1, [0.1, 50.0, 20.0, 30.5, NAN, 7.0], [0.0, 9.99, 10.0, -1.0, 0.0, 0.0],
     [0.0] * 6, [0, 0, 0, 0, 0, 1], True, None, 12.5),
    ("d", 1, 1, 2, [], [], [], [], True, True, NAN),
    ("d", 1, 1, 3, [100.0], [0.0], [0.0], [0], None, True, None),
    ("d", 1, 1, 3, [100.0], [0.0], [0.0], [0], None, True, None),   # copy of event 3
    ("e", 2, 5, 1, [4000.0], [0.0], [0.0], [0], False, False, 1.0),
]


@pytest.fixture(scope="module")
def jets(spark):
    return spark.createDataFrame(ROWS, JET_SCHEMA)


def test_cleaning_is_strict_in_float32_and_drops_nan(jets):
    kept = {(r["dataset"], r["event"]): r["pts"] for r in jets.select(
        "dataset", "event", F.transform(O.cleaned(jets, "L1Jet", ["pt"]), lambda o: o["pt"]).alias("pts")).collect()}
    assert kept[("d", 1)] == [50.0, 30.5]
    assert kept[("d", 2)] == []
    assert kept[("d", 3)] == [100.0]
    assert kept[("e", 1)] == [4000.0]


def test_fill_counts_copies_once_and_null_bits_as_false(jets):
    ht = Hist.one_d("L1Jet_ht", AXES["ht"], V.collection_values(jets, "L1Jet", "ht"))
    score = Hist.one_d("axo_score_v4", Axis("axo_score_v4", 1000, 0.0, 4000.0), values_of(F.col("axol1tl_score_v4")))
    sels = [("DST_A", stored_bit(jets, "DST_A")), ("DST_B", stored_bit(jets, "DST_B"))]
    out = fill(jets, sels, [ht, score], cutflow=True)
    rows = {(r["dataset"], r["trigger"], r["hist"], r["bin_x"]): r["n"] for r in out.hists.collect()}
    assert rows == {
        ("d", "DST_A", "L1Jet_ht", 4): 1,          # event 1: ht 80.5 -> floor(200 * 80.5 / 4000) = 4
        ("d", "DST_A", "L1Jet_ht", 0): 1,          # event 2: no jets, ht 0
        ("d", "DST_B", "L1Jet_ht", 0): 1,          # event 2
        ("d", "DST_B", "L1Jet_ht", 5): 1,          # event 3 once, not twice
        ("d", "DST_A", "axo_score_v4", 3): 1,      # 12.5 -> floor(1000 * 12.5 / 4000) = 3
        ("d", "DST_A", "axo_score_v4", 1000): 1,   # NaN score -> overflow
        ("d", "DST_B", "axo_score_v4", 1000): 1,   # null score of event 3 gives no entry
    }
    flow = {(r["dataset"], r["selection"]): r["n_events"] for r in out.cutflow.collect()}
    assert flow == {("d", "start"): 3, ("d", "DST_A"): 2, ("d", "DST_B"): 2,
                    ("e", "start"): 1, ("e", "DST_A"): 0, ("e", "DST_B"): 0}


def test_events_without_entries_fill_nothing_and_still_count(spark):
    rows = [("a", 1, 1, 1, True, None, None), ("a", 1, 1, 2, True, None, []), ("a", 1, 1, 3, True, None, [None]),
            ("a", None, None, None, True, 3.0, [5.0, None]), ("a", None, None, None, True, 3.0, [5.0, None]), ("a", None, None, None, None, 3.0, [5.0])]
    ev = spark.createDataFrame(rows, "dataset string, run int, luminosityBlock int, event long, DST_A boolean, score double, pts array<double>")
    hists = [Hist.one_d("score", Axis("x", 10, 0.0, 10.0), values_of(F.col("score"))), Hist.one_d("pt", Axis("x", 10, 0.0, 10.0), Values(objects=F.col("pts")))]
    sels = [("DST_A", stored_bit(ev, "DST_A"))]
    for filled in (fill(ev, sels, hists), fill(ev, sels, hists, cutflow=True)):
        assert sorted((r.hist, r.bin_x, r.n) for r in filled.hists.collect()) == [("pt", 5, 1), ("score", 3, 1)]
    assert {r.selection: r.n_events for r in filled.cutflow.collect()} == {"start": 5, "DST_A": 4}


def test_two_d_repeats_a_scalar_against_each_object(jets):
    h = Hist.two_d("score_pt", Axis("s", 4, 0.0, 16.0), values_of(F.col("axol1tl_score_v4")),
                   Axis("pt", 10, 0.0, 100.0), V.collection_values(jets, "L1Jet", "pt"))
    out = fill(jets, [("DST_A", stored_bit(jets, "DST_A"))], [h]).hists
    rows = sorted((r["bin_x"], r["bin_y"], r["n"]) for r in out.collect())
    assert rows == [(3, 3, 1), (3, 5, 1)]      # event 1: score 12.5 against pts 30.5 and 50


def test_positions_match_a_window_numbering_with_a_hot_group(spark):
    from pyspark.sql import Window

    from trigscope.operators.positions import positions

    # Made-up rows: group "hot" holds 80% of them, so it must span several tasks.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") * 7919 % 100003).alias("k"))
    got = positions(df, ["g"], ["k"], "p", partitions=9)
    ref = df.withColumn("p", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).cast("int"))
    assert got.count() == 20000
    assert got.exceptAll(ref.select(*got.columns)).count() == 0


def test_pull_fit_recovers_a_known_gaussian_and_refuses_too_few_pulls():
    import numpy as np
    import pandas as pd

    from trigscope.operators.pullfit import _gauss, fit_pulls, gaussian_least_squares

    x = np.linspace(-4, 4, 25)
    p, err = gaussian_least_squares(x, _gauss(x, 2.0, 0.3, 1.2), np.array([1.0, 0.0, 1.0]))
    assert p == pytest.approx([2.0, 0.3, 1.2], abs=1e-6)
    few = fit_pulls(pd.DataFrame({"dataset": "d", "trigger": "t", "pull": [1.0, 1.0, 2.0, float("nan")]}))
    assert few[["amplitude", "mu", "sigma", "mu_err", "sigma_err"]].isna().all().all()
    # made-up pulls drawn from a unit normal: the fitted mean and width land near 0 and 1
    pulls = np.random.default_rng(5).normal(0.0, 1.0, 2000)
    got = fit_pulls(pd.DataFrame({"dataset": "d", "trigger": "t", "pull": pulls})).iloc[0]
    assert abs(got.mu) < 0.15 and abs(got.sigma - 1.0) < 0.15 and got.mu_err > 0


def test_a_hot_group_of_copies_counts_once(spark):
    from trigscope.sources.tables import distinct_events

    # Made-up rows: event 7 is copied 600 times, spread over every partition, among 400 single events.
    rows = [("d", 1, 1, 7, 3.5)] * 600 + [("d", 1, 2, i, float(i)) for i in range(400)]
    df = spark.createDataFrame(rows, "dataset string, run int, luminosityBlock int, event bigint, x double")
    df = df.repartition(9)
    out = distinct_events(df)
    assert out.count() == 401
    assert out.filter((F.col("luminosityBlock") == 1) & (F.col("event") == 7)).count() == 1


def test_significance_formulas_and_their_domains(spark):
    from trigscope.plans.scan import _pull, _z, asimov, asimov_with_error

    # made-up yields: (s, b, sigma_b, nll_b, nll_sb)
    rows = [(10.0, 100.0, 0.0, 50.0, 45.5), (10.0, 100.0, 5.0, 50.0, 50.2), (-5.0, 100.0, 3.0, 1.0, 1.0),
            (5.0, 0.0, 1.0, None, None), (-120.0, 100.0, 2.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "s double, b double, sb double, nb double, nsb double")
    got = df.select(asimov(F.col("s"), F.col("b")).alias("z0"),
                    asimov_with_error(F.col("s"), F.col("b"), F.col("sb")).alias("z1"),
                    _pull(F.col("s"), F.col("sb")).alias("pull"),
                    _z(F.col("nb"), F.col("nsb")).alias("z")).collect()

    def z0(s, b):
        return math.sqrt(2 * ((s + b) * math.log(1 + s / b) - s))

    def z1(s, b, sb):
        v = sb * sb
        return math.sqrt(2 * ((s + b) * math.log((s + b) * (b + v) / (b * b + (s + b) * v))
                              - b * b / v * math.log(1 + v * s / (b * (b + v)))))

    assert got[0]["z0"] == pytest.approx(z0(10, 100), rel=1e-12)
    assert got[0]["z1"] == pytest.approx(z0(10, 100), rel=1e-12)        # no uncertainty: same as z0
    assert got[1]["z1"] == pytest.approx(z1(10, 100, 5), rel=1e-12)
    assert got[1]["z1"] < got[1]["z0"]                                   # an uncertainty lowers it
    assert got[0]["z"] == pytest.approx(3.0)                             # sqrt(2 * 4.5)
    assert got[1]["z"] == 0.0                                            # a worse fit clamps to 0
    assert got[2]["pull"] == pytest.approx(-5 / 3)                       # pulls keep their sign
    assert got[0]["pull"] is None                                        # zero error: no pull
    assert got[3]["z0"] is None and got[3]["z1"] is None and got[3]["z"] is None  # b = 0, empty window
    assert got[4]["z0"] is None                                          # s + b <= 0
